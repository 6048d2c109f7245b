"""Joins and group filters shared by the jobs.

Lookups attach one small table (one row per key) to a large one.  The small
side is broadcast only when its row count is known and below a limit; beyond
it the join is a shuffle join, and adaptive execution splits partitions of
hot keys on the large side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelfit.session import write_measured, write_table

# Row limit for broadcasting a lookup table whose row count has been measured.
# Lookup rows are a key and a few numbers, so this bounds the broadcast to
# some hundreds of megabytes, which is less than moving every row of a table
# that has so many users or films.
MAX_BROADCAST_ROWS = 5_000_000
# Byte limit for broadcasting a measured table that also carries text.
MAX_BROADCAST_BYTES = 512 * 1024 * 1024
# Bytes a broadcast row takes besides its text: fixed-width fields and row overhead.
ROW_OVERHEAD_BYTES = 96


def can_broadcast(table: DataFrame, text_columns: tuple[str, ...] = ()) -> bool:
    """Measure ``table`` and say whether it is small enough to broadcast.

    One aggregate counts the rows and the UTF-8 bytes of ``text_columns``;
    pass a materialised table, since it is read for the measure.
    """
    text = F.lit(0).cast("long")
    for c in text_columns:
        text = text + F.coalesce(F.octet_length(c), F.lit(0))
    row = table.agg(F.count(F.lit(1)).alias("rows"), F.sum(text).alias("text")).first()
    return fits_broadcast(int(row["rows"]), int(row["text"] or 0))


def fits_broadcast(rows: int, text_bytes: int = 0) -> bool:
    """True when a table of ``rows`` rows and ``text_bytes`` bytes of text may be broadcast."""
    return rows <= MAX_BROADCAST_ROWS and rows * ROW_OVERHEAD_BYTES + text_bytes <= MAX_BROADCAST_BYTES


def null_safe_condition(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    """Equality on every key where null matches null."""
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def lookup(
    df: DataFrame,
    table: DataFrame,
    keys: str | list[str],
    table_rows: int | None = None,
    null_safe: bool = True,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Left-join ``table`` (one row per key) onto ``df``; row count of ``df`` is kept.

    ``table_rows`` is the measured row count of ``table``; when it is at most
    ``max_broadcast_rows`` the table is broadcast, so ``df`` is not shuffled.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    right = table
    if table_rows is not None and table_rows <= max_broadcast_rows:
        right = F.broadcast(table)
    if not null_safe:
        return df.join(right, keys, "left")
    renamed = right.select(
        *[F.col(k).alias(f"__key_{k}") for k in keys],
        *[c for c in table.columns if c not in keys],
    )
    cond = reduce(
        lambda a, b: a & b, [df[k].eqNullSafe(renamed[f"__key_{k}"]) for k in keys]
    )
    joined = df.join(renamed, cond, "left")
    return joined.drop(*[f"__key_{k}" for k in keys])


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """The distinct values of ``key`` with a marker column ``__seen``."""
    return df.select(key).distinct().withColumn("__seen_" + key, F.lit(True))


def flag_known(df: DataFrame, known: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``known``: True when each key value of the row occurs in ``known``.

    Each key is checked on its own (a held-out pair need not occur, only its
    user and its item).  Null keys match null keys.
    """
    out = df
    for k in keys:
        marks = distinct_keys(known, k)
        out = lookup(out, marks, k)
    seen = [F.col("__seen_" + k).isNotNull() for k in keys]
    out = out.withColumn("known", reduce(lambda a, b: a & b, seen))
    return out.drop(*["__seen_" + k for k in keys])


def keep_known(df: DataFrame, known: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``df`` whose every key value occurs in ``known`` (a semi-join per key)."""
    return flag_known(df, known, keys).filter("known").drop("known")


def anti_join_all_columns(x: DataFrame, y: DataFrame) -> DataFrame:
    """Rows of ``x`` that match no row of ``y`` on all shared columns, nulls equal.

    Duplicates in ``x`` are all kept.
    """
    shared = [c for c in x.columns if c in y.columns]
    ys = y.select(*[F.col(c).alias(f"__y_{c}") for c in shared])
    cond = reduce(lambda a, b: a & b, [x[c].eqNullSafe(ys[f"__y_{c}"]) for c in shared])
    return x.join(ys, cond, "left_anti")


def filter_by_group_size(df: DataFrame, key: str, more_than: int) -> DataFrame:
    """Keep rows whose ``key`` group has more than ``more_than`` rows.

    The sizes come from one aggregate (partial counts per task, then one row
    per key), which is joined back; no group is ever gathered into one task.
    """
    sizes = df.groupBy(key).agg(F.count(F.lit(1)).alias("__group_rows"))
    big = sizes.filter(F.col("__group_rows") > more_than).select(key)
    return df.join(big, key, "left_semi")


def number_rows(df: DataFrame, order: list[str | Column], name: str, work: str) -> tuple[DataFrame, int]:
    """``df``, written, with column ``name``: each row's place, from 1, in the given order.

    The rows are sorted in ranges, and a range's places follow on those of the ranges before,
    so no task sees all rows.  They are written once, with their places in the range.  Also
    returns the number of rows.
    """
    # Spark numbers the rows of each partition in order, from a multiple of 2**33 on.
    number = F.monotonically_increasing_id()
    ranges = df.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = ranges.select(
        *df.columns, F.shiftright(number, 33).alias("__range"), number.bitwiseAND((1 << 33) - 1).alias("__inside")
    )
    placed, rows, _ = write_measured(placed, f"{work}/ranges")
    before = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("__range").agg(F.count(F.lit(1)).alias("__n"))
    starts = sizes.select("__range", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start"))
    starts = write_table(starts, f"{work}/starts")
    place = (F.col("__start") + F.col("__inside") + 1).alias(name)
    # One row for each range.
    return placed.join(F.broadcast(starts), "__range").select(*df.columns, place), rows
