"""Films that the catalogue lists under several ids, brought together under one.

Ids that share a title with its year are one film, also in a chain: if A shares a title with
B and B another with C, all three are.  Each title links its ids to its smallest one only, so
a title with many ids gives no pairs; the links are then hung onto the smallest id that can be
reached, in a number of steps that grows with the logarithm of the longest chain.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelfit.operators.relational import fits_broadcast
from reelfit.session import write_measured, write_table


class UnifiedTables(NamedTuple):
    """Written tables: ``item_id`` is the film's one id, ``listed_id`` the id it had before."""

    ratings: DataFrame
    catalogue: DataFrame
    replaced: DataFrame  # listed_id, film_id of every id that is no longer used


def title_key(title: Column) -> Column:
    """The title in lower case with single spaces; null if it does not end in a year in brackets."""
    key = F.trim(F.regexp_replace(F.lower(title), r"[\t-\r ]+", " "))
    return F.when(key.rlike(r"\([0-9]{4}\)\z"), key)


def _hang_high(links: DataFrame) -> DataFrame:
    """Link the greater neighbours of each id to the smallest one."""
    near = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    near = near.select(F.col("high").alias("id"), F.col("low").alias("other"))
    least = near.groupBy("id").agg(F.least("id", F.min("other")).alias("least"))
    hung = near.filter(F.col("other") > F.col("id")).join(least, "id")
    return hung.select(F.col("other").alias("high"), F.col("least").alias("low"))


def _hang_low(links: DataFrame) -> DataFrame:
    """Link each id and its smaller neighbours to the smallest one."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    both = links.join(least, "high").select(F.explode(F.array("high", "low")).alias("high"), F.col("least").alias("low"))
    return both.filter(F.col("high") != F.col("low")).distinct()


def replaced_ids(catalogue: DataFrame, work: str) -> DataFrame:
    """(listed_id, film_id) of every id of ``catalogue`` whose film also has a smaller one."""
    titles = catalogue.select("item_id", title_key(F.col("title")).alias("key")).filter("item_id is not null and key is not null")
    first = titles.groupBy("key").agg(F.min("item_id").alias("low"))
    links = titles.join(first, "key").filter(F.col("item_id") != F.col("low"))
    links = write_table(links.select(F.col("item_id").alias("high"), "low").distinct(), f"{work}/links_0")
    step = 0
    while True:
        # Done when each id has one link, and that leads to an id without any.
        heads = links.select(F.col("high").alias("low")).distinct()
        if links.join(heads, "low", "left_semi").isEmpty() and links.groupBy("high").count().filter("count > 1").isEmpty():
            return links.select(F.col("high").alias("listed_id"), F.col("low").alias("film_id"))
        step += 1
        links = write_table(_hang_low(_hang_high(links)), f"{work}/links_{step}")


def unify_films(ratings: DataFrame, catalogue: DataFrame, folder: str) -> UnifiedTables:
    """Write ``ratings`` and ``catalogue`` below ``folder`` with one id for each film.

    All rows stay, and so do their other columns.  Running it again on the written tables
    replaces nothing.
    """
    replaced, n, _ = write_measured(replaced_ids(catalogue, f"{folder}/steps"), f"{folder}/replaced_ids")
    lookup = F.broadcast(replaced) if fits_broadcast(n) else replaced

    def renamed(table: DataFrame, name: str) -> DataFrame:
        rows = table.withColumnRenamed("item_id", "listed_id").join(lookup, "listed_id", "left")
        item_id = F.coalesce("film_id", "listed_id").alias("item_id")
        columns = [item_id if c == "item_id" else F.col(c) for c in table.columns]
        return write_table(rows.select(*columns, "listed_id"), f"{folder}/{name}")

    return UnifiedTables(renamed(ratings, "ratings"), renamed(catalogue, "catalogue"), replaced)
