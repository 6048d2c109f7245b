"""Errors of a stored model by month, followed while rating lines are delivered.

Each micro-batch is parsed and scored with the model as stored, and its sums by month are
added to the totals that the batch before left.  The new totals are the batch's own table, so
a replayed batch starts from the same totals and counts once, and a batch reads one small
table however long the stream has run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfit.operators.effects import EffectsModel
from reelfit.plans.deliveries import score_ratings
from reelfit.plans.ingest import catalogue_from_lines_latest
from reelfit.plans.modelling import fit_on_training_rows
from reelfit.session import run_folder, write_table
from reelfit.sources.lines import RATING_LINE_COLUMNS, parse_lines
from reelfit.sources.tables import read_catalogue
from reelfit.streaming.common import BATCH_BYTES, batch_folder, read_batches, run_until_caught_up, table_stream, write_batch

# Times outside these Unix seconds (1995 to 2009) are no rating times.
FIRST_TIME, LAST_TIME = 788918400, 1262303999
TOTALS = "month date, n bigint, n_unknown bigint, squares double, errors double"


def month_of(ts: Column) -> Column:
    """First day of the month of a Unix time, in UTC whatever the session's zone."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(ts / 86400).cast("int"))
    return F.when(ts.between(FIRST_TIME, LAST_TIME), F.trunc(day, "month"))


def month_sums(model: EffectsModel, scored: DataFrame) -> DataFrame:
    """Rows, rows whose user or item the model does not know, and sums of errors by month."""
    rows = scored.withColumn("unknown", F.lit(False))
    for effect in model.effects[:2]:
        known = model.tables[effect.name].select(effect.key, F.lit(True).alias("known"))
        known = F.broadcast(known) if model.broadcastable(effect.name) else known
        rows = rows.join(known, effect.key, "left").withColumn("unknown", F.col("unknown") | F.col("known").isNull()).drop("known")
    error = F.col("rating") - F.col("pred")
    return rows.groupBy(month_of(F.col("ts")).alias("month")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("unknown").alias("n_unknown"),
        F.sum(error * error).alias("squares"),
        F.sum(error).alias("errors"),
    )


def run_model_watch(
    spark: SparkSession,
    landing_dir: str,
    model_path: str,
    films: tuple[DataFrame, DataFrame],
    out_dir: str,
    checkpoint: str,
    batch_bytes: int = BATCH_BYTES,
) -> None:
    """Score newly landed rating lines with the model at ``model_path`` and update the totals.

    ``films`` are the new films and the catalogue, as for ``score_ratings``.  ``checkpoint``
    and ``out_dir`` belong together.
    """
    model = EffectsModel.load(spark, model_path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(batch.select("file_name", "line_no", "line"), "ratings").filter(F.col("reason").isNull())
        write_batch(parsed.select(*RATING_LINE_COLUMNS), f"{out_dir}/lines", batch_id)
        lines = spark.read.parquet(batch_folder(f"{out_dir}/lines", batch_id))
        sums = month_sums(model, score_ratings(model, lines, *films))
        if batch_id:
            sums = sums.unionByName(spark.read.schema(TOTALS).parquet(batch_folder(f"{out_dir}/totals", batch_id - 1)))
        totals = sums.groupBy("month").agg(*[F.sum(c).alias(c) for c in sums.columns[1:]])
        write_batch(totals, f"{out_dir}/totals", batch_id)
        # Readers see a batch's totals only after they are complete.
        marker = spark.createDataFrame([(batch_id,)], "last bigint")
        write_batch(marker, f"{out_dir}/finished", batch_id)

    run_until_caught_up(table_stream(spark, landing_dir, "rating_lines", batch_bytes), handle, checkpoint)


def monthly_errors(spark: SparkSession, out_dir: str, limit: float | None = None) -> DataFrame:
    """The month table after the last batch; with ``limit``, ``refit`` marks months whose rmse exceeds it."""
    finished = read_batches(spark, f"{out_dir}/finished")
    if finished is None:
        totals = spark.createDataFrame([], TOTALS)
    else:
        last = finished.agg(F.max("last")).first()[0]
        totals = spark.read.schema(TOTALS).parquet(batch_folder(f"{out_dir}/totals", last))
    months = totals.select(
        "month",
        "n",
        "n_unknown",
        F.sqrt(F.col("squares") / F.col("n")).alias("rmse"),
        (F.col("errors") / F.col("n")).alias("mean_error"),
    )
    return months if limit is None else months.withColumn("refit", F.col("rmse") > limit)


def watch_stored_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store the model, then follow its errors by month over the delivered rating lines."""
    work = run_folder(spark, "model_watch")
    stored = fit_on_training_rows(spark, data_dir).path
    new_films = write_table(catalogue_from_lines_latest(spark, data_dir), f"{work}/new_films")
    films = new_films, read_catalogue(spark, data_dir)
    run_model_watch(spark, data_dir, stored, films, f"{work}/out", f"{work}/checkpoint")
    return monthly_errors(spark, f"{work}/out")
