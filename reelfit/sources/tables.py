"""Typed rating and catalogue tables.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``).
Only the columns a job needs are selected, so the scan reads just those
columns, and filters on them are pushed into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The valid star values of the rating scale: 0.5 to 5 in steps of 0.5.
RATING_SCALE = (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)

RATING_COLUMNS = ("user_id", "item_id", "rating", "ts")
CATALOGUE_COLUMNS = ("item_id", "title", "genres")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed ratings table: user_id, item_id, rating, ts."""
    return read_table(spark, data_dir, "ratings").select(*RATING_COLUMNS)


def read_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed film catalogue: item_id, title, genres (ids may repeat)."""
    return read_table(spark, data_dir, "movies").select(*CATALOGUE_COLUMNS)


def on_scale(rating: Column) -> Column:
    """True when a rating is one of the ten valid star values."""
    return rating.isin(*RATING_SCALE)


def usable_ratings(ratings: DataFrame) -> DataFrame:
    """Rows with a user, an item and an on-scale rating.

    Exact repeats and re-rates are kept: every such row counts.
    """
    return ratings.filter(
        F.col("user_id").isNotNull()
        & F.col("item_id").isNotNull()
        & on_scale(F.col("rating"))
    )


def read_usable_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return usable_ratings(read_ratings(spark, data_dir))
