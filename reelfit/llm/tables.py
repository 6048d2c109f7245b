"""Small helpers for tables that operators write between their steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelfit.session import run_folder, write_table

# Bits of a membership filter: per key, and at most (128 MiB, the bound of what is broadcast).
BITS_PER_KEY = 16
MAX_FILTER_BITS = 1 << 30
# Bits in one row of a filter, as Spark's bitmap functions lay them out.
BITMAP_BITS = 32768


class Steps:
    """Writes an operator's steps below one new shared folder and reads them back.

    Reading back cuts the lineage, so a lost executor repeats one step at most.
    """

    def __init__(self, spark, name: str):
        self.folder = run_folder(spark, name)
        self.count = 0

    def write(self, df: DataFrame, name: str) -> DataFrame:
        self.count += 1
        return write_table(df, f"{self.folder}/{self.count:03d}-{name}")


def filter_bits(keys: int) -> int:
    """Size of the filter for so many keys: a power of two, bounded."""
    return min(MAX_FILTER_BITS, max(BITMAP_BITS, 1 << (keys * BITS_PER_KEY - 1).bit_length() if keys else 1))


def positions(key: Column, bits: int, hashes: int = 2) -> list[Column]:
    """The bits of a filter that stand for ``key``."""
    return [F.pmod(F.xxhash64(key, F.lit(i)), F.lit(bits)) for i in range(hashes)]


def build_filter(marked: DataFrame) -> DataFrame:
    """Bitmaps of the distinct values of column ``bit``, one row per 32,768 bits."""
    return marked.groupBy(F.expr("bitmap_bucket_number(bit)").alias("__bucket")).agg(
        F.expr("bitmap_construct_agg(bitmap_bit_position(bit))").alias("__bitmap")
    )


def in_filter(df: DataFrame, bitmaps: DataFrame, bits: list[Column]) -> DataFrame:
    """Add ``__maybe``: False where one of the row's ``bits`` is not set.

    The filter is broadcast: it has at most ``MAX_FILTER_BITS`` bits.  The rows
    are not shuffled.
    """
    df = df.withColumn("__maybe", F.lit(True))
    for bit in bits:
        df = df.withColumn("__bit", bit).withColumn("__bucket", F.expr("bitmap_bucket_number(__bit)"))
        df = df.join(F.broadcast(bitmaps), "__bucket", "left")
        byte = F.expr(
            "cast(conv(hex(substring(__bitmap, cast(bitmap_bit_position(__bit) div 8 as int) + 1, 1)), 16, 10) as int)"
        )
        is_set = F.expr("cast(bitmap_bit_position(__bit) % 8 as int)")
        found = F.coalesce(F.call_function("getbit", byte, is_set) == 1, F.lit(False))
        df = df.withColumn("__maybe", F.col("__maybe") & found).drop("__bit", "__bucket", "__bitmap")
    return df


def texts_of(docs: DataFrame) -> DataFrame:
    """doc_id and text of the rows that have a doc_id; a null text becomes an empty one."""
    return docs.filter(F.col("doc_id").isNotNull()).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
