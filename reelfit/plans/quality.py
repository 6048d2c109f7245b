"""Data-quality checks of the typed tables, used to gate downstream jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfit.operators.enrich import item_features
from reelfit.session import run_folder, write_table
from reelfit.sources.tables import RATING_COLUMNS, on_scale, read_catalogue, read_ratings

# Plausible rating times: 1995-01-01 00:00:00 to 2009-12-31 23:59:59 UTC.
TS_MIN, TS_MAX = 788918400, 1262303999
# Ratings that one task of the report groups.
ROWS_PER_TASK = 250_000
QUALITY_CHECKS = (
    "total", "null_item", "null_rating", "null_ts", "off_scale", "bad_ts",
    "exact_repeat", "rerate", "orphan_item",
)


class QualityGateError(RuntimeError):
    """Raised when a quality check counts more rows than its limit allows."""


def rating_quality_report(spark: SparkSession, data_dir: str, limits: dict[str, int] | None = None) -> DataFrame:
    """Fault counts of the ratings table, one row per check, zeros included.

    With ``limits`` (check -> most rows allowed) the run fails when a count is over its
    limit; see :func:`gate_quality`.

    The ratings are dealt out once by (user, item), in portions of about
    ``ROWS_PER_TASK`` rows, so that a task's memory does not grow with the
    table.  A chain of aggregates follows, each smaller than the one before:
    copies per distinct row; per (user, item) the copy-weighted checks, the
    repeats and the number of distinct times (a pair rated at k distinct
    times holds k - 1 re-rates); per item the sums, joined to the distinct
    catalogue ids to count orphans; then one row of totals.
    """
    ratings = read_ratings(spark, data_dir)
    ratings = ratings.repartition(ratings.count() // ROWS_PER_TASK + 1, "user_id", "item_id")
    per_row = ratings.groupBy(*RATING_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    copies = F.col("copies")

    def weighted(condition) -> F.Column:
        return F.sum(F.when(condition, copies).otherwise(0))

    simple = {
        "null_item": F.col("item_id").isNull(),
        "null_rating": F.col("rating").isNull(),
        "null_ts": F.col("ts").isNull(),
        "off_scale": F.col("rating").isNotNull() & ~on_scale(F.col("rating")),
        "bad_ts": F.col("ts").isNotNull() & ~F.col("ts").between(TS_MIN, TS_MAX),
    }
    pairs = per_row.groupBy("user_id", "item_id").agg(
        F.sum(copies).alias("total"),
        *[weighted(cond).alias(name) for name, cond in simple.items()],
        F.sum(copies - 1).alias("exact_repeat"),
        F.count_distinct("ts").alias("times"),
    )
    complete_pair = F.col("user_id").isNotNull() & F.col("item_id").isNotNull() & (F.col("times") > 0)
    summed = ["total", *simple, "exact_repeat"]
    items = pairs.groupBy("item_id").agg(
        *[F.sum(c).alias(c) for c in summed],
        F.sum(F.when(complete_pair, F.col("times") - 1).otherwise(0)).alias("rerate"),
    )
    listed = read_catalogue(spark, data_dir).select("item_id").distinct().withColumn("listed", F.lit(True))
    flagged = items.join(listed, "item_id", "left")
    orphan = F.col("item_id").isNotNull() & F.col("listed").isNull()
    wide = flagged.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in [*summed, "rerate"]],
        F.coalesce(F.sum(F.when(orphan, F.col("total")).otherwise(0)), F.lit(0)).alias("orphan_item"),
    )
    stack = ", ".join(f"'{c}', CAST({c} AS BIGINT)" for c in QUALITY_CHECKS)
    report = wide.selectExpr(f"stack({len(QUALITY_CHECKS)}, {stack}) AS (check, rows)")
    if limits:
        report = write_table(report, f"{run_folder(spark, 'rating_quality')}/report")
        gate_quality(report, limits)
    return report


def gate_quality(report: DataFrame, limits: dict[str, int]) -> dict[str, int]:
    """Raise QualityGateError when a check exceeds its limit; return all counts.

    The report has one row per check, so collecting it is bounded.
    """
    counts = {r["check"]: int(r["rows"]) for r in report.collect()}
    over = {k: counts.get(k, 0) for k, v in limits.items() if counts.get(k, 0) > v}
    if over:
        raise QualityGateError(f"quality checks over their limits: {over} (limits {limits})")
    return counts


def catalogue_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items with more than one catalogue row, and how many distinct versions they have."""
    catalogue = read_catalogue(spark, data_dir)
    return (
        catalogue.groupBy("item_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            # A struct is never null, so rows whose title or genres is null count too.
            F.count_distinct(F.struct("title", "genres")).alias("n_versions"),
        )
        .filter(F.col("n_rows") > 1)
    )


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated items with no catalogue row: all their rows and distinct users."""
    ratings = read_ratings(spark, data_dir).filter(F.col("item_id").isNotNull())
    listed = read_catalogue(spark, data_dir).select("item_id")
    return (
        ratings.join(listed, "item_id", "left_anti")
        .groupBy("item_id")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("user_id").alias("n_users"))
    )


def year_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue rows whose positional release year is not four ASCII digits."""
    features = item_features(read_catalogue(spark, data_dir))
    bad = F.col("year").isNull() | ~F.col("year").rlike("^[0-9]{4}$")
    return features.filter(bad).select("item_id", "title", "year")


def genre_order_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre strings that list the same genres as another string, in another order.

    The canonical form is the distinct genre names sorted by code point.
    """
    strings = (
        read_catalogue(spark, data_dir)
        .filter(F.col("genres").isNotNull() & (F.col("genres") != ""))
        .groupBy("genres")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .withColumn(
            "canonical",
            F.array_join(F.array_sort(F.array_distinct(F.split("genres", r"\|", -1))), "|"),
        )
    )
    shared = strings.groupBy("canonical").agg(F.count(F.lit(1)).alias("forms")).filter("forms > 1")
    return strings.join(shared.select("canonical"), "canonical", "left_semi").select(
        "genres", "canonical", "n_rows"
    )
