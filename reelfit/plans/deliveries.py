"""Jobs that take later deliveries in: merged tables, a refitted model, scores of new ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfit.operators.effects import EffectsModel, fit_effects
from reelfit.operators.enrich import enrich
from reelfit.operators.export import export_tables
from reelfit.operators.merge import latest_per_key, merge_rating_pairs, newest_ratings, replace_items
from reelfit.operators.stored import Store
from reelfit.plans.common import joined_films
from reelfit.plans.ingest import catalogue_from_lines_latest, ingest_archive_member, parse_delivery
from reelfit.plans.modelling import fit_on_training_rows
from reelfit.session import run_folder, write_table
from reelfit.sources.archives import CATALOGUE_MEMBER, RATING_MEMBER, read_archives
from reelfit.sources.lines import RATING_LINE_COLUMNS
from reelfit.sources.tables import CATALOGUE_COLUMNS, RATING_COLUMNS, read_catalogue, read_usable_ratings

LATEST_CATALOGUE_VALUES = ["title", "genres"]


def rating_deliveries(spark: SparkSession, data_dir: str, work: str) -> list[DataFrame]:
    """The typed ratings of the line delivery and of the archives; other lines are quarantined."""
    lines, _ = parse_delivery(spark, data_dir, "rating_lines", "ratings", f"{work}/rating_lines")
    archived, _ = ingest_archive_member(spark, data_dir, RATING_MEMBER, "ratings", f"{work}/archive_ratings")
    return [lines.select(*RATING_COLUMNS), archived.select(*RATING_COLUMNS)]


def catalogue_deliveries(spark: SparkSession, data_dir: str, work: str) -> list[DataFrame]:
    """The last row of each film in the line delivery and in the archives.

    Lines count in the order of file_name and line_no, archives in that of their upload.
    """
    lines, _ = parse_delivery(spark, data_dir, "movie_lines", "movies", f"{work}/movie_lines")
    archived, _ = ingest_archive_member(spark, data_dir, CATALOGUE_MEMBER, "movies", f"{work}/archive_movies")
    uploads = read_archives(spark, data_dir).select("archive_id", "received_at")
    archived = archived.join(uploads, "archive_id")
    last = []
    for rows, order in ((lines, ["file_name", "line_no"]), (archived, ["received_at", "archive_id", "line_no"])):
        last.append(latest_per_key(rows, ["item_id"], order, LATEST_CATALOGUE_VALUES).select(*CATALOGUE_COLUMNS))
    return [write_table(rows, f"{work}/catalogue_{i}") for i, rows in enumerate(last)]


def stored_ratings(spark: SparkSession, data_dir: str, store: Store) -> dict:
    """Store the latest rating of each user for each film."""
    rows = read_usable_ratings(spark, data_dir).filter(F.col("ts").isNotNull())
    return store.create(
        rows, ["user_id", "item_id"], reduce=lambda dealt, keys: merge_rating_pairs(None, dealt, keys).drop("n_rows")
    )


def stored_catalogue(spark: SparkSession, data_dir: str, store: Store) -> dict:
    """Store the film catalogue as it is, repeated films included."""
    return store.create(read_catalogue(spark, data_dir), ["item_id"])


def merge_rating_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ratings table after all deliveries: one current rating per user and film.

    A delivered rating replaces an older one, or an equally old one with fewer stars.  Each
    delivery gives a version of the stored table; merging one again changes nothing.
    """
    work = run_folder(spark, "merged_ratings")
    store = Store(spark, f"{work}/store")
    store.publish(ratings=stored_ratings(spark, data_dir, store))
    for delivery in rating_deliveries(spark, data_dir, work):
        store.take_in("ratings", delivery, ["user_id", "item_id"], newest_ratings)
    return store.read("ratings")


def merge_catalogue_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The film catalogue after all deliveries.

    A film's last delivered row replaces all rows that the catalogue has for it, even if its
    title or genres are empty.  Films that no delivery names keep their rows.
    """
    work = run_folder(spark, "merged_catalogue")
    store = Store(spark, f"{work}/store")
    store.publish(catalogue=stored_catalogue(spark, data_dir, store))
    for delivery in catalogue_deliveries(spark, data_dir, work):
        store.take_in("catalogue", delivery, ["item_id"], replace_items)
    return store.read("catalogue")


def export_merged_tables(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write ratings and catalogue, with all deliveries merged, as delivery files again.

    The files are written below ``folder`` (by default a new one); returns their lines.
    """
    folder = folder or run_folder(spark, "export")
    return export_tables(merge_rating_deliveries(spark, data_dir), merge_catalogue_deliveries(spark, data_dir), folder)


def refresh(store: Store, ratings: list[DataFrame], catalogue: list[DataFrame]) -> EffectsModel:
    """Merge deliveries into the stored tables, refit the model and publish all as one version.

    ``store`` holds ``ratings`` and ``catalogue``.  Until the model is fitted, readers see
    the version before; a run that stops can simply be started again.
    """
    _, content = store.latest()
    tables = {"ratings": content["ratings"], "catalogue": content["catalogue"]}
    for name, deliveries, combine in (
        ("ratings", ratings, newest_ratings), ("catalogue", catalogue, replace_items),
    ):
        for delivery in deliveries:
            tables[name] = store.merge(tables[name], delivery, combine)
    work = run_folder(store.spark, "refreshed_model")
    rows = joined_films(store.rows(tables["ratings"]), store.rows(tables["catalogue"]), f"{work}/rating_set")
    model = fit_effects(rows, f"{work}/model")
    store.publish(**tables, model=model.path)
    return model


def refresh_after_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take in all waiting deliveries and refit the model; returns its effects.

    Ratings and catalogue are merged as in :func:`merge_rating_deliveries` and
    :func:`merge_catalogue_deliveries`.  Lines that do not parse and archives that cannot be
    read are set aside and hold nothing else up.
    """
    work = run_folder(spark, "refresh")
    store = Store(spark, f"{work}/store")
    store.publish(ratings=stored_ratings(spark, data_dir, store), catalogue=stored_catalogue(spark, data_dir, store))
    refresh(store, rating_deliveries(spark, data_dir, work), catalogue_deliveries(spark, data_dir, work))
    return EffectsModel.load(spark, store.latest()[1]["model"]).long_table()


def score_ratings(model: EffectsModel, ratings: DataFrame, new_films: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Score delivered ``ratings`` with a stored model.

    A film's title and genres come from ``new_films`` (one row per item_id), else from each of
    its rows in ``catalogue``; without either they are null.
    """
    known = catalogue.join(new_films.select("item_id"), "item_id", "left_anti")
    films = new_films.select(*CATALOGUE_COLUMNS).unionByName(known.select(*CATALOGUE_COLUMNS))
    rows = enrich(ratings, films)
    return model.score(rows, keep=[*RATING_LINE_COLUMNS, "title", "genres"])


def score_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the delivered rating lines with the model fitted and stored before they came."""
    work = run_folder(spark, "score_delivery")
    stored = fit_on_training_rows(spark, data_dir).path
    lines, _ = parse_delivery(spark, data_dir, "rating_lines", "ratings", work)
    scored = score_ratings(
        EffectsModel.load(spark, stored),
        lines.select(*RATING_LINE_COLUMNS),
        catalogue_from_lines_latest(spark, data_dir),
        read_catalogue(spark, data_dir),
    )
    return scored.select(*RATING_LINE_COLUMNS, "title", "genres", "raw", "pred")
