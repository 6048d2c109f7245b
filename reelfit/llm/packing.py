"""Pack documents of different lengths into batches with little padding.

Lengths are counts of a tokenizer's ids, the tokens that a model reads.
The lengths of all pieces form one histogram.  Dynamic programming over it
chooses the bucket lengths for which padding every piece to its bucket costs
the fewest tokens.  Inside each bucket, pieces are gathered into batches that
hold at most ``token_budget`` padded tokens.
"""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelfit.llm.tables import Steps
from reelfit.llm.text_arrays import row_blocks
from reelfit.llm.word_encoder import worker_encoder
from reelfit.sources.tables import read_table

MAX_LENGTH = 2048
BUCKETS = 12
TOKEN_BUDGET = 65536
# Pieces numbered in one task; a bucket with more is split into several parts.
PIECES_PER_PART = 100_000
ENCODE_BYTES = 8 << 20
TOKENIZER = "byte_bpe_50k.json"


def bucket_lengths(lengths, counts, buckets: int) -> list[int]:
    """At most ``buckets`` lengths to pad to, with the least padding over all pieces.

    ``lengths`` are distinct and ascending, ``counts`` says how many pieces have
    each.  Every piece is padded to the smallest chosen length that holds it.
    """
    lengths, counts = np.asarray(lengths, np.int64), np.asarray(counts, np.int64)
    n = len(lengths)
    if n == 0:
        return []
    pieces = np.concatenate([[0], np.cumsum(counts)])
    # best[j]: fewest padded tokens for the j shortest lengths.
    best = np.concatenate([[0], lengths * pieces[1:]])
    choices = []
    for _ in range(min(buckets, n) - 1):
        cost, choice = best.copy(), np.zeros(n + 1, np.int64)
        for j in range(1, n + 1):
            options = best[:j] + lengths[j - 1] * (pieces[j] - pieces[:j])
            choice[j] = options.argmin()
            cost[j] = options[choice[j]]
        best = cost
        choices.append(choice)
    chosen, j = [], n
    for choice in reversed(choices):
        if j:
            chosen.append(int(lengths[j - 1]))
            j = int(choice[j])
    if j:
        chosen.append(int(lengths[j - 1]))
    return sorted(chosen)


def count_tokens(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """doc_id and the number of ids (``tokens``) of every row; a null text has none."""

    def count(batches):
        encoder = None
        for batch in batches:
            encoder = encoder or worker_encoder(tokenizer_json)
            for first, last, texts in row_blocks(batch["text"], ENCODE_BYTES):
                counts = pa.array(encoder.count(texts), pa.int64())
                yield pa.RecordBatch.from_arrays([batch["doc_id"][first:last], counts], names=["doc_id", "tokens"])

    schema = docs.select("doc_id", F.lit(0).cast("long").alias("tokens")).schema
    return docs.select("doc_id", "text").mapInArrow(count, schema)


def pack(
    docs: DataFrame,
    tokenizer_json: str,
    max_length: int = MAX_LENGTH,
    buckets: int = BUCKETS,
    token_budget: int = TOKEN_BUDGET,
) -> DataFrame:
    """Assign every piece of ``docs`` (doc_id, text) to a batch.

    Tokens are the ids that the tokenizer, given as the content of its file,
    makes of a text, without special ones around it.  A document longer than
    ``max_length`` tokens is cut into pieces of that length and a rest.
    Returns one row per piece: doc_id, piece (from 0), first_token, n_tokens,
    bucket_length, batch (numbered within its bucket) and slot (the place in
    the batch).  A document with an empty or null text gives one piece
    of no tokens in the shortest bucket.  Repeated rows are packed once each;
    other columns are not read.  An empty table gives an empty result.
    """
    steps = Steps(docs.sparkSession, "packing")
    last = F.floor(F.greatest(F.col("tokens") - 1, F.lit(0)) / max_length)
    pieces = steps.write(
        count_tokens(docs, tokenizer_json)
        .select("doc_id", "tokens", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("piece"))
        .select(
            "doc_id",
            "piece",
            (F.col("piece") * max_length).alias("first_token"),
            F.least(F.col("tokens") - F.col("piece") * max_length, F.lit(max_length)).cast("long").alias("n_tokens"),
        ),
        "pieces",
    )
    # At most max_length + 1 rows.
    histogram = sorted(tuple(r) for r in pieces.groupBy("n_tokens").count().collect())
    chosen = bucket_lengths([n for n, _ in histogram], [c for _, c in histogram], buckets)
    parts = 1 + sum(c for _, c in histogram) // PIECES_PER_PART

    bucket = F.array_min(F.filter(F.lit(chosen).cast("array<bigint>"), lambda b: b >= F.col("n_tokens")))
    placed = pieces.withColumn("bucket_length", bucket).withColumn(
        "part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts))
    )
    # The parts of a bucket follow each other: each starts where the one before ends.
    before = Window.partitionBy("bucket_length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy("bucket_length", "part")
        .count()
        .select("bucket_length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    )
    inside = Window.partitionBy("bucket_length", "part").orderBy("doc_id", "piece")
    number = F.col("start") + F.row_number().over(inside) - 1
    capacity = F.greatest(F.floor(F.lit(token_budget) / F.greatest("bucket_length", F.lit(1))), F.lit(1))
    return (
        placed.join(starts, ["bucket_length", "part"])
        .withColumn("number", number)
        .select(
            "doc_id",
            "piece",
            "first_token",
            "n_tokens",
            "bucket_length",
            F.floor(F.col("number") / capacity).alias("batch"),
            (F.col("number") % capacity).alias("slot"),
        )
    )


def read_tokenizer(tokenizer_dir: str | None = None) -> str:
    """Content of the tokenizer file that lengths are counted with."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER).read_text()


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Batches for all of ``documents``; see :func:`pack`."""
    return pack(read_table(spark, data_dir, "documents"), read_tokenizer(tokenizer_dir))
