"""Profiles of the rating set: counts and means per feature, per item, per user.

Most profiles group the modelling table (each usable rating joined to every
catalogue row of its item) by a catalogue feature.  Joining every rating to
the catalogue is not needed for that: ratings are first reduced to one row per
item (count and sum of ratings, combined partially in every task), the
per-item rows are joined to the catalogue features, and the feature groups are
summed from there.  The result equals grouping the joined ratings, because an
item's k catalogue rows each receive all of its ratings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelfit.operators.enrich import ENRICHED_COLUMNS, enrich, item_features
from reelfit.operators.relational import filter_by_group_size
from reelfit.sources.tables import RATING_COLUMNS, read_catalogue, read_usable_ratings

PREVIEW_ORDER = ("user_id", "ts", "item_id", "rating", "title", "genres")


def item_rollup(ratings: DataFrame) -> DataFrame:
    """One row per item of ``ratings``: n (rows) and s (sum of ratings)."""
    return ratings.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")
    )


def item_level_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-item rating sums joined to every catalogue row of the item, or to none.

    Columns: item_id, n, s, title, genres and the catalogue features.  Summing
    n and s over any grouping of these rows gives the count and rating sum of
    the same grouping of the modelling table.
    """
    rollup = item_rollup(read_usable_ratings(spark, data_dir))
    features = item_features(read_catalogue(spark, data_dir))
    return rollup.join(features, "item_id", "left")


def feature_profile(spark: SparkSession, data_dir: str, key: str, key_expr=None) -> DataFrame:
    """Rows and mean rating per value of a catalogue feature, null being one value."""
    rows = item_level_rows(spark, data_dir)
    key_col = (key_expr if key_expr is not None else F.col(key)).alias(key)
    return (
        rows.groupBy(key_col)
        .agg(F.sum("n").alias("n"), (F.sum("s") / F.sum("n")).alias("mean_rating"))
        .orderBy(F.asc_nulls_last(key))
    )


def profile_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean rating per release year (the text before a title's last character)."""
    return feature_profile(spark, data_dir, "year")


def profile_by_title_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean rating per number of spaces in the title."""
    return feature_profile(spark, data_dir, "title_spaces")


def profile_by_title_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean rating per title length in characters."""
    return feature_profile(spark, data_dir, "title_len")


def profile_by_genre_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean rating per number of listed genres (separators plus one)."""
    return feature_profile(spark, data_dir, "genre_count", (F.col("genre_seps") + 1).cast("int"))


def genre_string_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean rating per whole genre string ('A|B' and 'B|A' differ)."""
    return feature_profile(spark, data_dir, "genres")


def item_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct users and mean rating per rated item, flagged by catalogue presence.

    The distinct-user count is planned as two aggregates, first per (item,
    user) and then per item, both combined partially before their shuffles,
    so a hot item does not gather its users in one task.
    """
    ratings = read_usable_ratings(spark, data_dir)
    stats = ratings.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("user_id").alias("n_users"),
        F.avg("rating").alias("mean_rating"),
    )
    listed = read_catalogue(spark, data_dir).select("item_id").distinct().withColumn("listed", F.lit(True))
    return stats.join(listed, "item_id", "left").select(
        "item_id", "n", "n_users", "mean_rating",
        F.coalesce(F.col("listed"), F.lit(False)).alias("in_catalogue"),
    )


def user_activity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct items, mean rating and active period of every rating user."""
    ratings = read_usable_ratings(spark, data_dir)
    return ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("item_id").alias("n_items"),
        F.avg("rating").alias("mean_rating"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        (F.count(F.lit(1)) > 3).alias("has_user_effect"),
    )


def active_user_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable ratings of users with more than three usable ratings, repeats included."""
    return filter_by_group_size(read_usable_ratings(spark, data_dir), "user_id", 3).select(*RATING_COLUMNS)


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per star value and their share of all usable ratings."""
    counts = read_usable_ratings(spark, data_dir).groupBy("rating").agg(F.count(F.lit(1)).alias("n"))
    # At most ten star values reach this window.
    total = F.sum("n").over(Window.partitionBy())
    return counts.select("rating", "n", (F.col("n") / total).alias("share")).orderBy("rating")


def approx_rating_percentiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate rating quartiles; the 0 and 1 points are the exact minimum and maximum.

    ``percentile_approx`` keeps a bounded quantile summary per task and merges
    them, so its state does not grow with the rows; the rank error is at most
    1/accuracy of the row count.
    """
    ratings = read_usable_ratings(spark, data_dir)
    agg = ratings.agg(
        F.min("rating").alias("p0"),
        F.percentile_approx("rating", [0.25, 0.5, 0.75], accuracy).alias("mid"),
        F.max("rating").alias("p1"),
    )
    return agg.select(
        F.explode(
            F.array(
                F.struct(F.lit(0.0).alias("p"), F.col("p0").alias("rating")),
                F.struct(F.lit(0.25).alias("p"), F.get("mid", 0).alias("rating")),
                F.struct(F.lit(0.5).alias("p"), F.get("mid", 1).alias("rating")),
                F.struct(F.lit(0.75).alias("p"), F.get("mid", 2).alias("rating")),
                F.struct(F.lit(1.0).alias("p"), F.col("p1").alias("rating")),
            )
        ).alias("q")
    ).select("q.p", "q.rating")


def _distinct_with_null(col: str, approx: bool) -> F.Column:
    """Distinct values of ``col``, null counting as one value when present."""
    distinct = F.approx_count_distinct(col, 0.02) if approx else F.count_distinct(col)
    return distinct + F.max(F.col(col).isNull().cast("int"))


def _overview(spark: SparkSession, data_dir: str, approx: bool) -> DataFrame:
    ratings = read_usable_ratings(spark, data_dir)
    users = ratings.agg(
        (F.approx_count_distinct("user_id", 0.02) if approx else F.count_distinct("user_id")).alias("n_users")
    )
    items = item_level_rows(spark, data_dir).agg(
        F.sum("n").alias("n_rows"),
        F.count_distinct("item_id").alias("n_items"),
        _distinct_with_null("title", approx).alias("n_titles"),
        _distinct_with_null("genres", approx).alias("n_genres"),
        (F.sum("s") / F.sum("n")).alias("mean_rating"),
    )
    return users.crossJoin(items)


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape and distinct counts of the modelling table, with its mean rating."""
    out = _overview(spark, data_dir, approx=False)
    return out.select(
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.lit(len(ENRICHED_COLUMNS[:6])).cast("bigint").alias("n_columns"),
        F.col("n_users").cast("bigint"),
        F.col("n_items").cast("bigint"),
        F.col("n_titles").cast("bigint"),
        F.col("n_genres").cast("bigint"),
        "mean_rating",
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimates of distinct users, items, titles and genre strings."""
    out = _overview(spark, data_dir, approx=True)
    return out.select(*[F.col(c).cast("bigint") for c in ("n_users", "n_items", "n_titles", "n_genres")])


def preview_rows(spark: SparkSession, data_dir: str, n: int = 6) -> DataFrame:
    """The first ``n`` rows of the modelling table in a fixed order.

    Sorting with a limit is planned as a top-k: each task keeps its best n
    rows and only those reach the final merge.
    """
    rows = enrich(read_usable_ratings(spark, data_dir), read_catalogue(spark, data_dir))
    return rows.select(*ENRICHED_COLUMNS[:6]).orderBy(
        *[F.asc_nulls_last(c) for c in PREVIEW_ORDER]
    ).limit(n)
