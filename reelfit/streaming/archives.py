"""Zip archives ingested incrementally as they are uploaded.

Each micro-batch records the uploads it saw (id, name, time, content digest)
and parses the rating member of every readable archive in it, keeping the
archive id on each row.  Whether an archive is a repeat upload is decided
when the table is read, against every upload recorded so far, so a repeat
is skipped even when it arrives in a later batch than the original, and
even when uploads arrive out of time order.

A landed file may hold many uploads.  Each micro-batch is therefore worked off in slices, in
the order of upload, so a slice bounds what is open at a time whatever the size of a file.
Both records are written per batch id and slice.  A batch replayed after a crash, even one
inside a slice, meets the same slices again and replaces their output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfit.session import run_folder, write_table
from reelfit.sources.archives import (
    RATING_MEMBER,
    archive_members,
    is_top_member,
    member_lines,
)
from reelfit.sources.lines import outcome, QUARANTINE_COLUMNS, RATING_LINE_COLUMNS, parse_lines
from reelfit.streaming.common import (
    BATCH_BYTES,
    batch_folder,
    read_batches,
    run_until_caught_up,
    table_stream,
)


# Archives of one slice.
SLICE_ARCHIVES = 256


def slices_by_upload(archives: DataFrame, slice_archives: int):
    """Cut ``archives`` into DataFrames of at most ``slice_archives`` rows, earliest uploads first.

    Only the last upload of each slice comes to the Spark driver.
    """
    order = F.struct("received_at", "archive_id")
    rest = archives
    while True:
        last = rest.select(order.alias("upload")).orderBy("upload").limit(slice_archives).agg(F.max("upload")).first()[0]
        if last is None:
            return
        upto = F.struct(F.lit(last["received_at"]).alias("received_at"), F.lit(last["archive_id"]).alias("archive_id"))
        yield rest.filter(order <= upto)
        rest = rest.filter(order > upto)


def run_archive_stream(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint: str,
    batch_bytes: int = BATCH_BYTES,
    slice_archives: int = SLICE_ARCHIVES,
) -> None:
    """Record and parse newly landed archives into ``out_dir``.

    Keep ``slice_archives`` as it is while a batch is unfinished, so that its slices stay the same.
    """
    archives = table_stream(spark, landing_dir, "archives", batch_bytes)

    def handle(batch: DataFrame, batch_id: int) -> None:
        for i, part in enumerate(slices_by_upload(batch, slice_archives)):
            handle_slice(part, lambda table: f"{batch_folder(f'{out_dir}/{table}', batch_id)}/slice={i}")

    def handle_slice(part: DataFrame, folder) -> None:
        uploads = part.select(
            "archive_id", "file_name", "received_at", F.sha2(F.col("content"), 256).alias("digest")
        )
        # The archives are opened once: their member chunks are written to the
        # slice's own folder (replaced on replay) and read for both outputs.
        members = write_table(archive_members(part), folder("members"))
        readable = members.groupBy("archive_id").agg(F.bool_or("readable").alias("readable"))
        write_table(uploads.join(readable, "archive_id", "left"), folder("uploads"))
        lines = member_lines(members.filter(is_top_member(F.col("member"), RATING_MEMBER)))
        parsed = parse_lines(lines.select("archive_id", "file_name", "line_no", "line"), "ratings")
        write_table(parsed.withColumn("outcome", outcome()), folder("parsed"), ["outcome"])

    run_until_caught_up(archives, handle, checkpoint)


def ingested_archive_ratings(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """(typed, quarantine) rows of first uploads among all archives recorded so far."""
    uploads = read_batches(spark, f"{out_dir}/uploads")
    parsed = read_batches(spark, f"{out_dir}/parsed")
    if uploads is None or parsed is None:
        empty = spark.createDataFrame([], ", ".join(
            ["file_name string", "line_no bigint", "user_id bigint", "item_id bigint",
             "rating double", "ts bigint", "line string", "reason string"]))
        return empty.select(*RATING_LINE_COLUMNS), empty.select(*QUARANTINE_COLUMNS)
    first = uploads.groupBy("file_name", "digest").agg(
        F.min(F.struct("received_at", "archive_id")).alias("first")
    ).select(F.col("first.archive_id").alias("archive_id"))
    kept = parsed.join(first, "archive_id", "left_semi")
    typed = kept.filter(F.col("outcome") == "typed").select(*RATING_LINE_COLUMNS)
    bad = kept.filter(F.col("outcome") == "quarantine").select(*QUARANTINE_COLUMNS)
    return typed, bad


def incremental_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archives of ``data_dir`` as a stream and return the typed ratings."""
    work = run_folder(spark, "archive_stream")
    run_archive_stream(spark, data_dir, f"{work}/out", f"{work}/checkpoint")
    typed, _ = ingested_archive_ratings(spark, f"{work}/out")
    return typed
