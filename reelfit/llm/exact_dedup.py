"""Exact removal of repeated texts with a two-pass Bloom filter.

The first pass hashes every text and marks, in a Bloom filter, the bits that
more than one row sets.  The second pass tests each row: only rows whose bits
are all marked can have an equal text, so only they are grouped (and shuffled);
all other rows pass straight through.  A false alarm only costs a shuffled row.

The filter is bounded (``tables.MAX_FILTER_BITS``), so it can be broadcast.
Over more than about 10**8 rows it fills up and more rows take the grouped way;
the result stays the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfit.llm.tables import Steps, build_filter, filter_bits, in_filter, positions, texts_of
from reelfit.sources.tables import read_table

# Characters that do not count when texts are compared: the ASCII space and 0x09-0x0D.
IGNORED = " \t\n\x0b\x0c\r"


def mark_copies(docs: DataFrame) -> DataFrame:
    """Find rows of ``docs`` (doc_id, text) whose texts are equal but for white space.

    Returns one row per document: doc_id, keep_id (the row of its group that
    stays: the longest original text, then the smallest doc_id), group_size,
    kept, text_sha256 (of the text without white space).  A null text counts
    as an empty one; rows without a doc_id are left out, and other columns are
    not read.  An empty table
    gives an empty result.
    """
    text = F.col("text")
    steps = Steps(docs.sparkSession, "exact-dedup")
    keys = steps.write(
        texts_of(docs).select(
            "doc_id",
            F.length(text).alias("length"),
            F.unhex(F.sha2(F.translate(text, IGNORED, ""), 256)).alias("digest"),
        ),
        "keys",
    )
    bits = filter_bits(keys.count())
    hits = keys.select(F.explode(F.array(*positions(F.col("digest"), bits))).alias("bit"))
    repeated = steps.write(
        build_filter(hits.groupBy("bit").count().filter("count > 1")), "repeated-bits"
    )
    tested = in_filter(keys, repeated, positions(F.col("digest"), bits))

    alone = tested.filter(~F.col("__maybe")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "digest"
    )
    maybe = tested.filter("__maybe")
    groups = maybe.groupBy("digest").agg(
        F.max(F.struct("length", (-F.col("doc_id")).alias("order"))).alias("best"),
        F.count(F.lit(1)).alias("group_size"),
    )
    grouped = maybe.select("doc_id", "digest").join(groups, "digest").select(
        "doc_id", (-F.col("best.order")).alias("keep_id"), "group_size", "digest"
    )
    return alone.unionByName(grouped).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts in ``documents``; see :func:`mark_copies`."""
    return mark_copies(read_table(spark, data_dir, "documents"))
