"""Prepare the ``documents`` table for training: from raw texts to padded batches.

Each stage reads what the one before kept.  :func:`run` writes every stage's result
as Parquet below the shared folder and reads it again, so an interrupted run loses
one stage at most.  Columns beyond ``doc_id`` and ``text`` pass through.  Rows without
a doc_id cannot be judged and pass the stages unchanged.  Rows that share a doc_id, as
after a delivery that was loaded twice, count as documents of their own when texts are
compared, so one of them stays.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfit.llm.exact_dedup import mark_copies
from reelfit.llm.line_quality import GOOD_FROM, text_scorer
from reelfit.llm.near_dedup import find_near_duplicates
from reelfit.llm.packing import pack, read_tokenizer
from reelfit.llm.repeated_passages import remove_repeats
from reelfit.llm.tables import Steps
from reelfit.sources.tables import read_table


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is not in ``dropped``."""
    return docs.join(dropped.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def row_by_row(stage):
    """Let ``stage``, which tells documents apart by doc_id, do so for rows that share one.

    Only if there are such rows, all get new ids for the time of the stage, in the order
    of doc_id and then of the table.  They are written once, so every read sees the same.
    """

    @functools.wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        if docs.filter("doc_id is not null").groupBy("doc_id").count().filter("count > 1").isEmpty():
            return stage(spark, docs, data_dir)
        # The place in the table also spreads a very frequent doc_id over the partitions.
        ordered = (
            docs.withColumn("__place", F.monotonically_increasing_id())
            .repartitionByRange("doc_id", "__place")
            .sortWithinPartitions("doc_id", "__place")
        )
        number = F.when(F.col("doc_id").isNotNull(), F.monotonically_increasing_id())
        rows = ordered.select("*", F.col("doc_id").alias("__given"), number.alias("__number"))
        rows = rows.withColumn("doc_id", F.col("__number")).drop("__place", "__number")
        rows = Steps(spark, "numbered-rows").write(rows, "rows")
        return stage(spark, rows, data_dir).withColumn("doc_id", F.col("__given")).select(*docs.columns)

    return run_stage


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality model rejects, each row by its own text."""
    score = text_scorer(docs, read_table(spark, data_dir, "labels"))
    scored = docs.withColumn("__score", F.when(F.col("doc_id").isNotNull(), score(F.coalesce("text", F.lit("")))))
    return scored.filter(F.col("__score").isNull() | (F.col("__score") >= GOOD_FROM)).select(*docs.columns)


@row_by_row
def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return without(docs, mark_copies(docs).filter("not kept"))


@row_by_row
def different_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return without(docs, find_near_duplicates(docs).filter("not kept"))


@row_by_row
def unrepeated_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that occurred earlier out of the texts; drop documents with no text left."""
    left = remove_repeats(docs, whole_characters=True).filter("n_removed > 0")
    changed = left.select("doc_id", F.col("kept").cast("string").alias("__left"))
    columns = [F.coalesce("__left", "text").alias("text") if c == "text" else F.col(c) for c in docs.columns]
    if "n_chars" in docs.columns:
        length = F.when(F.col("__left").isNotNull(), F.length("__left")).otherwise(F.col("n_chars"))
        columns[docs.columns.index("n_chars")] = length.cast(docs.schema["n_chars"].dataType).alias("n_chars")
    return docs.join(changed, "doc_id", "left").filter("__left is null or trim(__left) <> ''").select(*columns)


def packed_batches(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assign the remaining texts to padded batches."""
    return pack(docs, read_tokenizer())


STAGES = [
    ("quality", good_documents),
    ("exact duplicates", distinct_documents),
    ("near duplicates", different_documents),
    ("repeated passages", unrepeated_texts),
    ("packing", packed_batches),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the batches."""
    steps = Steps(spark, "corpus-pipeline")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = steps.write(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
