"""Jobs that bring the catalogue's films together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfit.operators.films import unify_films
from reelfit.session import run_folder
from reelfit.sources.tables import read_catalogue, read_ratings


def unify_duplicate_films(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """All ratings with the one id of their film, where the catalogue lists films several times.

    Writes the ratings and the catalogue under these ids, and the list of replaced ids, below
    ``folder`` (by default a new one).
    """
    folder = folder or run_folder(spark, "unified_films")
    ratings = unify_films(read_ratings(spark, data_dir), read_catalogue(spark, data_dir), folder).ratings
    return ratings.select("user_id", F.col("listed_id").alias("item_id"), "rating", "ts", F.col("item_id").alias("film_id"))
