"""Titles and genres belong to films; storing them with every rating makes large jobs write many times their input."""

import glob

import pyarrow.parquet as pq
import pytest

from table_helpers import data_dir

from reelfit.operators.relational import fits_broadcast
from reelfit.plans import deliveries, modelling
from reelfit.plans.common import training_rows
from reelfit.session import shared_folder


def stored_rows(spark, job, column: str) -> int:
    """Rows with ``column`` in all tables that ``job`` writes, its result included."""
    runs = f"{shared_folder(spark)}/reelfit-runs/*"
    before = set(glob.glob(runs))
    job(spark, data_dir("sf0.001")).collect()
    files = [f for run in set(glob.glob(runs)) - before for f in glob.glob(f"{run}/**/*.parquet", recursive=True)]
    return sum(t.metadata.num_rows for t in map(pq.ParquetFile, files) if column in t.schema_arrow.names)


@pytest.mark.parametrize(
    "job, copies",
    [
        (modelling.validation_rmse, 0),
        (modelling.model_ladder_in_sample, 0),
        (modelling.model_ladder, 0),
        (modelling.propagate_missing_ladder, 0),
        (modelling.penalty_search, 0),
        (deliveries.refresh_after_deliveries, 0),
        (modelling.score_final_predictions, 0),
        (modelling.predict_additive, 0),
        (modelling.in_sample_ladder, 0),
    ],
)
def test_titles_are_stored_no_more_often_than_the_result_needs(spark, job, copies):
    n = training_rows(spark, data_dir("sf0.001")).count()
    assert stored_rows(spark, job, "title") < (copies + 0.5) * n


def test_exported_lines_are_stored_as_text_only(spark):
    n = deliveries.merge_rating_deliveries(spark, data_dir("sf0.001")).count()
    assert stored_rows(spark, deliveries.export_merged_tables, "line") < n


def test_lookups_of_a_few_million_users_or_films_move_no_ratings():
    assert fits_broadcast(4_200_000) and fits_broadcast(1_200_000, text_bytes=60_000_000)
    assert not fits_broadcast(10_000_000) and not fits_broadcast(1_000_000, text_bytes=1_000_000_000)
