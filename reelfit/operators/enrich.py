"""The modelling table: usable ratings joined to the catalogue, with features."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelfit.functions.text import FEATURE_COLUMNS, feature_select_list, with_item_features
from reelfit.operators.relational import can_broadcast

ENRICHED_COLUMNS = (
    "user_id", "item_id", "rating", "ts", "title", "genres",
    "title_len", "title_spaces", "genre_seps", "year",
)


def item_features(catalogue: DataFrame) -> DataFrame:
    """Features once per catalogue row (repeated rows kept)."""
    return with_item_features(catalogue.select("item_id", "title", "genres"))


def number_versions(catalogue: DataFrame) -> DataFrame:
    """The catalogue with ``version``, which numbers the rows of an item from 1 by title and genres."""
    return catalogue.withColumn("version", F.row_number().over(Window.partitionBy("item_id").orderBy("title", "genres")))


def enrich(ratings: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Join each rating to every catalogue row of its item, or to none.

    An item with k catalogue rows gives k rows per rating; a rating with no
    catalogue row keeps null title, genres and features.  Features are
    computed on the catalogue, once per catalogue row, before the join.  The
    catalogue is measured first (rows and text bytes, one small scan) and
    broadcast when within the limits of ``can_broadcast``, so the ratings are
    not shuffled; a larger catalogue is joined by shuffle, with adaptive
    execution splitting hot items.  Columns of ``ratings`` beyond the four
    rating columns are kept at the end.

    With a catalogue from :func:`number_versions` the rows also carry
    ``version``; ratings that have it already meet just that catalogue row.
    """
    extra = [c for c in ratings.columns if c not in ENRICHED_COLUMNS]
    extra_sql = "".join(f", r.{c}" for c in extra)
    version = ["version"] if "version" in catalogue.columns else []
    one_row = "AND r.version = c.version" if "version" in extra else ""
    if version and not one_row:
        extra_sql += ", c.version"
    catalogue = catalogue.select("item_id", "title", "genres", *version)
    hint = "/*+ BROADCAST(c) */" if can_broadcast(catalogue, ("title", "genres")) else ""
    return ratings.sparkSession.sql(
        f"""
        SELECT {hint} r.user_id, r.item_id, r.rating, r.ts, c.title, c.genres,
               {", ".join("c." + f for f in FEATURE_COLUMNS)}{extra_sql}
        FROM {{ratings}} r
        LEFT JOIN (SELECT {", ".join(catalogue.columns)}, {feature_select_list(names=FEATURE_COLUMNS)}
                   FROM {{catalogue}}) c
          ON r.item_id = c.item_id {one_row}
        """,
        ratings=ratings,
        catalogue=catalogue,
    )
