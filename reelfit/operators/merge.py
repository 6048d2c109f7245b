"""Upserts that keep one current row per key.

The winner of each key is chosen with one ``max_by`` aggregate over an
ordering struct, so Spark combines partial winners inside each task before
the shuffle and a hot key reaches the shuffle as one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: list[str], order: list[str], values: list[str] | None = None
) -> DataFrame:
    """One row per ``keys``: the values of the row greatest in ``order``.

    ``values`` defaults to every column that is not a key.  Rows tied on the
    whole order are interchangeable.
    """
    values = values or [c for c in df.columns if c not in keys]
    best = F.max_by(F.struct(*values), F.struct(*order))
    return df.groupBy(*keys).agg(best.alias("__best")).select(*keys, "__best.*")


def upsert_latest(
    current: DataFrame | None, updates: DataFrame, keys: list[str], order: list[str]
) -> DataFrame:
    """Merge ``updates`` into ``current``: the row latest in ``order`` wins per key.

    A later row replaces the earlier one whatever its values, empty ones
    included.  The caller writes the result as the table's next version.
    """
    rows = updates if current is None else current.unionByName(updates)
    return latest_per_key(rows, keys, order)


def merge_rating_pairs(
    current: DataFrame | None, ratings: DataFrame, keys: tuple[str, ...] = ("user_id", "item_id")
) -> DataFrame:
    """Upsert ratings into a table of one row per (user_id, item_id).

    The table holds the latest rating and its time (greatest ts, then
    greatest rating) and n_rows, the pair's rows so far.  ``ratings`` are raw
    rows (user_id, item_id, rating, ts); they are reduced per pair first, so
    only one row per pair and task reaches the shuffle.  ``keys`` may name further
    columns that follow from the pair; rows dealt by one of them are not moved again.
    """
    updates = ratings.groupBy(*keys).agg(
        F.max(F.struct("ts", "rating")).alias("best"), F.count(F.lit(1)).alias("n_rows")
    )
    if current is not None:
        updates = updates.unionByName(current.select(*keys, F.struct("ts", "rating").alias("best"), "n_rows"))
        updates = updates.groupBy(*keys).agg(F.max("best").alias("best"), F.sum("n_rows").alias("n_rows"))
    return updates.select(*keys, "best.rating", "best.ts", "n_rows")


def newest_ratings(current: DataFrame, delivered: DataFrame) -> DataFrame:
    """One rating per user and film: the latest, and of equally late ones the greatest."""
    best = F.max(F.struct("ts", "rating")).alias("best")
    merged = current.unionByName(delivered).groupBy("user_id", "item_id").agg(best)
    return merged.select("user_id", "item_id", "best.rating", "best.ts")


def replace_items(current: DataFrame, delivered: DataFrame) -> DataFrame:
    """``current`` without the rows of delivered items, and the delivered rows."""
    return current.join(delivered.select("item_id"), "item_id", "left_anti").unionByName(delivered)
