"""Running item statistics and item effects over ratings arriving as a stream.

The per-item count and rating sum are a streaming aggregation: Spark keeps
them in its state store, saved with the checkpoint, and each micro-batch
emits only the items it changed (update mode).  Those rows are written to
the batch's own folder; the current statistics of an item are its row from
the latest batch that touched it.  Because the emitted rows are running
totals, replaying a batch rewrites the same totals.

The item effect is mean(rating) - mu with mu the mean of all usable ratings,
so every effect moves when mu moves.  When effects are refreshed, the stream
runs in complete mode instead: each micro-batch emits the current statistics
of every item (one row per item, bounded by the catalogue, not by the
ratings), and the effect table is computed from those rows and written as
that batch's version, without reading earlier batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfit.operators.merge import latest_per_key
from reelfit.session import run_folder
from reelfit.sources.tables import usable_ratings
from reelfit.streaming.common import BATCH_BYTES, batch_folder, read_batches, run_until_caught_up, table_stream, write_batch

STATS_SCHEMA = "item_id bigint, n bigint, s double, batch_id bigint"


def _running_sums(spark: SparkSession, landing_dir: str, batch_bytes: int) -> DataFrame:
    ratings = usable_ratings(table_stream(spark, landing_dir, "ratings", batch_bytes))
    return ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))


def current_item_sums(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per item seen so far: its running n and rating sum s."""
    table = read_batches(spark, f"{out_dir}/item_sums")
    if table is None:
        return spark.createDataFrame([], STATS_SCHEMA).drop("batch_id")
    return latest_per_key(table, ["item_id"], ["batch_id"], ["n", "s"])


def effects_from_sums(sums: DataFrame) -> DataFrame:
    """item_id, effect (mean rating minus the global mean) and n."""
    totals = sums.agg((F.sum("s") / F.sum("n")).alias("mu"))
    # One row of totals joins every item.
    return sums.crossJoin(F.broadcast(totals)).select(
        "item_id", (F.col("s") / F.col("n") - F.col("mu")).alias("effect"), "n"
    )


def run_item_stream(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint: str,
    refresh_effects: bool = False,
    batch_bytes: int = BATCH_BYTES,
) -> None:
    """Update running item sums from newly landed rating files; optionally refresh effects.

    Without refresh, each batch writes the items it changed (update mode).
    With refresh, each batch writes the sums of every item (complete mode) and
    the effects computed from them.  Either way the latest row of an item
    across batches is its current statistics.  A checkpoint belongs to one
    mode: Spark does not let a query switch its output mode on restart.
    """
    sums = _running_sums(spark, landing_dir, batch_bytes)

    def handle(rows: DataFrame, batch_id: int) -> None:
        write_batch(rows.select("item_id", "n", "s"), f"{out_dir}/item_sums", batch_id)
        if refresh_effects:
            current = spark.read.parquet(batch_folder(f"{out_dir}/item_sums", batch_id))
            write_batch(effects_from_sums(current), f"{out_dir}/item_effects", batch_id)

    mode = "complete" if refresh_effects else "update"
    run_until_caught_up(sums, handle, checkpoint, output_mode=mode)


def latest_effects(spark: SparkSession, out_dir: str) -> DataFrame:
    """The effect table written after the latest finished batch."""
    table = read_batches(spark, f"{out_dir}/item_effects")
    if table is None:
        return spark.createDataFrame([], "item_id bigint, effect double, n bigint")
    last = table.agg(F.max("batch_id")).first()[0]
    return spark.read.parquet(batch_folder(f"{out_dir}/item_effects", last))


def stream_item_running_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ratings of ``data_dir`` and return running n and mean rating per item."""
    work = run_folder(spark, "stream_item_stats")
    run_item_stream(spark, data_dir, f"{work}/out", f"{work}/checkpoint")
    sums = current_item_sums(spark, f"{work}/out")
    return sums.select("item_id", "n", (F.col("s") / F.col("n")).alias("mean_rating"))


def stream_item_effect_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ratings of ``data_dir``, refreshing item effects after every batch."""
    work = run_folder(spark, "stream_item_effects")
    run_item_stream(spark, data_dir, f"{work}/out", f"{work}/checkpoint", refresh_effects=True)
    return latest_effects(spark, f"{work}/out").select("item_id", "effect", "n")
