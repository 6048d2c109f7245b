"""Shared pieces of the streaming jobs: sources, batch-keyed sinks and runs.

Sources are the folders where deliveries land: a job reads the Parquet files
whose names start with its table name (``ratings*.parquet`` and so on), so
files that arrive later are picked up by the next run.  Spark records the
files of every micro-batch in the checkpoint before the batch runs.

Sinks are exactly-once by construction: each micro-batch writes its rows to
its own folder, ``<table>/batch_id=<n>``, replacing whatever a failed attempt
of the same batch left there.  After a crash Spark replays the unfinished
batch with the same id and the same files, so the folder ends up with the
same rows once.  Readers see every batch folder as one table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Input of one micro-batch.
BATCH_BYTES = 1 << 30


def table_stream(spark: SparkSession, landing_dir: str, name: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A stream of what lands in ``landing_dir`` as ``<name>*.parquet``, be it a file or a folder.

    A micro-batch takes files in the order they were written, up to ``batch_bytes``
    (at least one file).
    """
    path = f"{landing_dir.rstrip('/')}/{name}*.parquet"
    schema: StructType = spark.read.parquet(path).schema
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes).parquet(path)


def batch_folder(table_dir: str, batch_id: int) -> str:
    return f"{table_dir}/batch_id={int(batch_id)}"


def write_batch(df: DataFrame, table_dir: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's rows, replacing a failed attempt of the same batch."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(batch_folder(table_dir, batch_id))


def run_until_caught_up(
    stream: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    timeout_s: float | None = None,
) -> None:
    """Process every file available now in micro-batches, then stop.

    Progress lives in ``checkpoint``; running again with the same checkpoint
    resumes after the last finished batch, replaying an unfinished one.
    """
    query = (
        stream.writeStream.foreachBatch(handle_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
        raise TimeoutError(f"stream did not catch up within {timeout_s} s")
    if query.exception() is not None:
        raise query.exception()


def read_batches(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """All batch folders of a sink as one table, or None before the first batch."""
    try:
        return spark.read.parquet(table_dir)
    except Exception as err:  # no batch folder yet
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise
