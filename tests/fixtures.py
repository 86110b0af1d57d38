"""A hand-made table set where common misreadings of the reports change the answer."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tillroll.schema import TABLES

D = Decimal


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def edge_tables(spark: SparkSession) -> dict[str, DataFrame]:
    """Titles, products, people, accounts, receipts and lines of the report edge cases."""
    rows = {
        "product_title": [(1, "Water"), (2, "carp"), (3, "Bread")],
        "product": [(1, 99, D("5.00")), (2, 3, D("9.99")), (3, 2, D("10.00")), (4, 1, D("10.00")),
                    (5, 1, D("10.00")), (6, 3, None), (7, 3, D("25.00"))],
        "person": [(1, "Lee", "Sam", dt.date(2000, 1, 1)), (2, "Lee", "Sam", dt.date(2010, 12, 31)),
                   (3, "Ito", "Kai", dt.date(2005, 6, 15)), (4, "Roy", "Max", dt.date(1999, 12, 31)),
                   (5, "Fox", "Ash", dt.date(2011, 1, 1)), (6, "Day", "Jo", dt.date(2005, 1, 1)),
                   (7, "Kim", "Lou", dt.date(2005, 1, 1))],
        "customer_account": [(1, "C1", ts("2019-01-01")), (2, "C2", ts("2019-01-01")), (3, "C3", ts("2019-01-01")),
                             (4, "C4", ts("2019-01-01")), (5, "C5", ts("2019-01-01")), (6, None, ts("2019-01-01")),
                             (7, "C7", ts("2019-01-01"))],
        "customer_order": [(1, 1, 1, ts("2021-01-01 00:00:00"), ts("2021-01-01 00:10:00")),
                           (2, 2, 1, ts("2021-12-31 18:30:00"), ts("2021-12-31 18:40:00")),
                           (3, 3, 2, ts("2021-06-01 12:00:00"), ts("2021-06-03 12:00:01")),
                           (4, 4, 2, ts("2022-01-01 00:00:00"), ts("2022-01-01 00:00:00")),
                           (5, 5, 1, ts("2020-05-05 09:00:00"), ts("2020-05-05 09:30:00")),
                           (6, 6, 1, ts("2020-07-07 09:00:00"), ts("2020-07-07 09:30:00")),
                           (7, None, 1, ts("2020-03-03 09:00:00"), ts("2020-03-03 09:30:00")),
                           (8, 1, 1, ts("2021-08-08 09:00:00"), ts("2021-08-08 09:30:00"))],
        "order_details": [(1, 3, D("10.00"), 4), (1, 3, D("10.00"), 1), (1, 7, D("25.00"), 2), (2, 3, D("10.00"), 1),
                          (2, 4, D("10.00"), 1), (2, 7, D("25.00"), 4), (3, 3, D("10.00"), 3), (3, 4, D("10.00"), 4),
                          (3, None, D("10.00"), 1), (4, 3, D("10.00"), 3), (4, 4, D("10.00"), 3),
                          (4, 5, D("10.00"), 3), (5, 3, D("10.00"), 1), (6, 7, D("25.00"), 40),
                          (7, 7, D("25.00"), 20)],
    }
    return {name: spark.createDataFrame(data, TABLES[name]) for name, data in rows.items()}


def write_table_set(tables: dict[str, DataFrame], folder: str) -> str:
    """Store tables as ``<folder>/<name>.parquet`` so table-set jobs can read them."""
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
