"""Find people who were registered twice with a typing error.

Two texts that differ by one typing error agree exactly in some derived key:
the same text without the letter at one place, one text with a letter left out,
or one text with two neighbours swapped. Joining on these keys, together with
the fields that agree, gives the pairs themselves and nothing to sort out, so a
common name makes no more rows than it has true pairs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import stage

FIELDS = ["surname", "name", "birth_date"]


def _places(text: Column, fewer: int = 0) -> Column:
    """The places of the letters of ``text`` from 1, without the last ``fewer``; none for a shorter text."""
    places = F.sequence(F.lit(0), F.greatest(F.length(text) - fewer, F.lit(0)))
    return F.filter(places, lambda place: place > 0)


def _without(text: Column, place: Column) -> Column:
    return F.concat(F.left(text, place - 1), F.substr(text, place + 1))


def _swapped(text: Column, place: Column) -> Column:
    return F.concat(F.left(text, place - 1), F.substr(text, place + 1, F.lit(1)), F.substr(text, place, F.lit(1)),
                    F.substr(text, place + 2))


def _key(place: Column, text: Column, ordered: bool) -> Column:
    """A key: the place of a replaced letter (0 if the text is whole), the text, and whether the pair is met both ways."""
    return F.struct(place.cast("int").alias("place"), text.alias("text"), F.lit(ordered).alias("ordered"))


def one_error_apart(values: DataFrame, same: list[str], field: str) -> DataFrame:
    """Pairs of ``values`` that are equal in the columns ``same`` and one typing error apart in ``field``.

    An error is a letter added, left out or replaced, or two neighbours swapped.
    Returns the columns ``same``, ``field`` and ``other``, each pair once. Rows of
    ``values`` must be distinct and without nulls.
    """
    text = F.col(field)
    replaced = F.transform(_places(text), lambda p: _key(p, _without(text, p), True))
    shortened = F.transform(_places(text), lambda p: _key(F.lit(0), _without(text, p), False))
    swapped = F.transform(_places(text, 1), lambda p: _key(F.lit(0), _swapped(text, p), True))
    whole = F.array(_key(F.lit(0), text, False))
    # a letter next to its equal gives the same key at either place
    left = values.select(*same, field, F.explode(F.array_distinct(F.concat(replaced, shortened, swapped))).alias("key"))
    right = values.select(*same, F.col(field).alias("other"), F.explode(F.concat(replaced, whole)).alias("key"))
    left, right = (side.select("*", "key.place", "key.text").withColumn("ordered", F.col("key.ordered")).drop("key") for side in (left, right))
    # Spark takes exploded rows for as few as the texts they come from, and would send them all to every executor.
    met = left.join(right.drop("ordered").hint("merge"), [*same, "place", "text"])
    return met.where(F.when(F.col("ordered"), text < F.col("other")).otherwise(True)).select(*same, field, "other")


def misspelled_duplicates(person: DataFrame) -> DataFrame:
    """Pairs of people who agree in two of surname, first name and birth date and are one typing error apart in the third.

    Returns ``person_id`` (the smaller id), ``other_id`` and the differing
    ``field``. Letter case and spaces around names don't count, and people with
    an unknown field have no pairs. Names are compared once however many people
    share them, and their ids join only the pairs found.
    """
    people = stage(person.select(F.col("id").alias("person_id"), F.lower(F.trim("surname")).alias("surname"),
                                 F.lower(F.trim("name")).alias("name"), F.col("birth_date").cast("string").alias("birth_date"))
                   .dropna(), "people")
    values = people.select(*FIELDS).distinct()
    found = []
    for field in FIELDS:
        same = [other for other in FIELDS if other != field]
        near = one_error_apart(values, same, field)
        one = people.select("person_id", *FIELDS)
        two = people.select(F.col("person_id").alias("other_id"), *same, F.col(field).alias("other"))
        pairs = near.join(one.hint("merge"), FIELDS).join(two.hint("merge"), [*same, "other"])
        found.append(pairs.select(F.least("person_id", "other_id").alias("person_id"), F.greatest("person_id", "other_id").alias("other_id"),
                                  F.lit(field).alias("field")))
    return reduce(DataFrame.unionAll, found)
