"""tillroll: retail analytics on Spark.

The library finds the products, customers and receipts that stand out against a
statistic of their whole population, and around those reports offers the table
work a retail data team needs: typed loading and validation of the table set,
bulk table changes, key audits, a change-feed merge, the chain's typed text
exports, table reconciliation, sales summaries and streaming versions of the
incremental jobs. Every job is a DataFrame plan that Spark optimises and runs.
"""

__version__ = "0.1.0"
