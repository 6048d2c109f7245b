"""Rating lines parsed as a stream, with exactly-once typed and quarantine output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfit.session import run_folder
from reelfit.sources.lines import outcome, QUARANTINE_COLUMNS, RATING_LINE_COLUMNS, parse_lines
from reelfit.streaming.common import BATCH_BYTES, read_batches, run_until_caught_up, table_stream, write_batch

def run_rating_lines_stream(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str, batch_bytes: int = BATCH_BYTES
) -> None:
    """Parse newly landed rating-line files into ``out_dir/lines`` (by batch and outcome)."""
    lines = table_stream(spark, landing_dir, "rating_lines", batch_bytes)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(batch.select("file_name", "line_no", "line"), "ratings")
        write_batch(parsed.withColumn("outcome", outcome()), f"{out_dir}/lines", batch_id, ["outcome"])

    run_until_caught_up(lines, handle, checkpoint)


def streamed_rating_lines(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """(typed, quarantine) rows written so far by :func:`run_rating_lines_stream`."""
    table = read_batches(spark, f"{out_dir}/lines")
    if table is None:
        empty = spark.createDataFrame([], "file_name string, line_no bigint, user_id bigint, "
                                      "item_id bigint, rating double, ts bigint, line string, reason string")
        return empty.select(*RATING_LINE_COLUMNS), empty.select(*QUARANTINE_COLUMNS)
    typed = table.filter(F.col("outcome") == "typed").select(*RATING_LINE_COLUMNS)
    bad = table.filter(F.col("outcome") == "quarantine").select(*QUARANTINE_COLUMNS)
    return typed, bad


def stream_rating_lines_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the rating lines of ``data_dir`` to completion and return the typed rows."""
    work = run_folder(spark, "stream_lines")
    run_rating_lines_stream(spark, data_dir, f"{work}/out", f"{work}/checkpoint")
    typed, _ = streamed_rating_lines(spark, f"{work}/out")
    return typed
