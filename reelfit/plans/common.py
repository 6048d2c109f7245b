"""Inputs shared by the jobs: the modelling table and its written copy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelfit.operators.enrich import enrich, number_versions
from reelfit.operators.relational import can_broadcast
from reelfit.session import write_table
from reelfit.sources.tables import read_catalogue, read_usable_ratings


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable ratings joined to the catalogue, with title and genre features."""
    return enrich(read_usable_ratings(spark, data_dir), number_versions(read_catalogue(spark, data_dir)))


def written_training_rows(spark: SparkSession, data_dir: str, work: str) -> DataFrame:
    """The modelling table written to ``work`` and read back."""
    return write_table(training_rows(spark, data_dir), f"{work}/rating_set")


def joined_films(ratings: DataFrame, catalogue: DataFrame, path: str) -> DataFrame:
    """:func:`enrich` for jobs that read the result several times.

    A catalogue that can be broadcast is joined anew by each read, which costs less than storing
    its texts with every rating.  With a larger one, the ratings are shuffled once and the result
    is written to ``path``.
    """
    rows = enrich(ratings, catalogue)
    return rows if can_broadcast(catalogue, ("title", "genres")) else write_table(rows, path)
