import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from table_helpers import assert_same, data_dir, duck, rows_of

from reelfit.plans import ingest, modelling
from reelfit.plans import reference_queries as sql
from reelfit.sources.tables import read_catalogue
from reelfit.streaming import archives, items, lines, model_watch


def _land(table: str, landing: str, parts: int, upto: int) -> None:
    """Copy slices 0..upto-1 of a test table into the landing folder as separate files."""
    data = pq.read_table(f"{data_dir('sf0.001')}/{table}.parquet")
    size = -(-data.num_rows // parts)
    for i in range(upto):
        path = f"{landing}/{table}-{i:03d}.parquet"
        if not os.path.exists(path):
            pq.write_table(data.slice(i * size, size), path)


def _drop_last_commit(checkpoint: str) -> None:
    commits = sorted(int(f) for f in os.listdir(f"{checkpoint}/commits") if f.isdigit())
    for name in (str(commits[-1]), f".{commits[-1]}.crc"):
        if os.path.exists(f"{checkpoint}/commits/{name}"):
            os.remove(f"{checkpoint}/commits/{name}")


def test_rating_line_stream_is_exactly_once_across_restarts(spark, scratch):
    landing, out, cp = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/cp"
    os.makedirs(landing)
    _land("rating_lines", landing, 3, 2)
    lines.run_rating_lines_stream(spark, landing, out, cp)
    _land("rating_lines", landing, 3, 3)
    lines.run_rating_lines_stream(spark, landing, out, cp)
    # Forget that the last batch finished: the restart replays it.
    _drop_last_commit(cp)
    lines.run_rating_lines_stream(spark, landing, out, cp)
    typed, bad = lines.streamed_rating_lines(spark, out)
    want = ingest.ingest_rating_lines(spark, data_dir("sf0.001"))
    assert_same(rows_of(typed), rows_of(want))
    total = pq.read_metadata(f"{data_dir('sf0.001')}/rating_lines.parquet").num_rows
    assert typed.count() + bad.count() == total


def test_item_stream_matches_batch_statistics(spark, scratch):
    landing, out, cp = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/cp"
    os.makedirs(landing)
    _land("ratings", landing, 4, 2)
    items.run_item_stream(spark, landing, out, cp, refresh_effects=True)
    _land("ratings", landing, 4, 4)
    _drop_last_commit(cp)
    items.run_item_stream(spark, landing, out, cp, refresh_effects=True)
    sums = items.current_item_sums(spark, out)
    stats = sums.select("item_id", "n", (F.col("s") / F.col("n")).alias("mean_rating"))
    folder = data_dir("sf0.001")
    assert_same(rows_of(stats), duck(folder, sql.STREAM_ITEM_RUNNING_STATS_SQL))
    effects = items.latest_effects(spark, out).select("item_id", "effect", "n")
    assert_same(rows_of(effects), duck(folder, sql.STREAM_ITEM_EFFECT_REFRESH_SQL))


def test_item_stream_without_refresh_keeps_changed_rows_only(spark, scratch):
    landing, out, cp = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/cp"
    os.makedirs(landing)
    _land("ratings", landing, 4, 2)
    items.run_item_stream(spark, landing, out, cp)
    _land("ratings", landing, 4, 4)
    _drop_last_commit(cp)
    items.run_item_stream(spark, landing, out, cp)
    sums = items.current_item_sums(spark, out)
    stats = sums.select("item_id", "n", (F.col("s") / F.col("n")).alias("mean_rating"))
    assert_same(rows_of(stats), duck(data_dir("sf0.001"), sql.STREAM_ITEM_RUNNING_STATS_SQL))


def test_item_stream_reads_a_table_stored_as_a_folder(spark, scratch):
    ratings = spark.read.parquet(f"{data_dir('sf0.001')}/ratings.parquet")
    ratings.repartition(3).write.parquet(f"{scratch}/landing/ratings.parquet")
    items.run_item_stream(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/cp")
    stats = items.current_item_sums(spark, f"{scratch}/out").select("item_id", "n", (F.col("s") / F.col("n")).alias("mean_rating"))
    assert_same(rows_of(stats), duck(data_dir("sf0.001"), sql.STREAM_ITEM_RUNNING_STATS_SQL))


def test_archives_of_one_file_are_taken_in_slices_by_upload_time(spark, scratch, monkeypatch):
    folder, out, cp = data_dir("odd"), f"{scratch}/out", f"{scratch}/cp"
    handled, original = [], archives.archive_members

    def stopping(part):
        handled.append([r["received_at"] for r in part.select("received_at").collect()])
        if len(handled) == 2:
            raise RuntimeError("stopped inside the batch")
        return original(part)

    monkeypatch.setattr(archives, "archive_members", stopping)
    with pytest.raises(Exception, match="stopped inside the batch"):
        archives.run_archive_stream(spark, folder, out, cp, slice_archives=1)
    archives.run_archive_stream(spark, folder, out, cp, slice_archives=1)
    seen = handled[2:]
    assert len(seen) > 2 and seen[:2] == handled[:2]
    assert all(max(a) <= min(b) for a, b in zip(seen, seen[1:]))
    typed, _ = archives.ingested_archive_ratings(spark, out)
    assert_same(rows_of(typed), rows_of(ingest.ingest_archive_ratings(spark, folder)))


def test_monthly_errors_match_sql_across_restarts(spark, scratch):
    landing, out, cp = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/cp"
    os.makedirs(landing)
    folder = data_dir("sf0.001")
    stored = modelling.fit_on_training_rows(spark, folder).path
    films = ingest.catalogue_from_lines_latest(spark, folder), read_catalogue(spark, folder)
    assert model_watch.monthly_errors(spark, out).isEmpty()
    _land("rating_lines", landing, 3, 2)
    model_watch.run_model_watch(spark, landing, stored, films, out, cp, batch_bytes=1)
    _land("rating_lines", landing, 3, 3)
    model_watch.run_model_watch(spark, landing, stored, films, out, cp)
    _drop_last_commit(cp)
    model_watch.run_model_watch(spark, landing, stored, films, out, cp)
    want = duck(folder, sql.WATCH_STORED_MODEL_SQL)
    assert_same(rows_of(model_watch.monthly_errors(spark, out)), want)
    limit = sorted(r[3] for r in want)[len(want) // 2]
    flagged = model_watch.monthly_errors(spark, out, limit - 1e-6).filter("refit").count()
    assert flagged == sum(r[3] > limit - 1e-6 for r in want)


def test_months_of_odd_delivered_lines_match_sql(spark):
    folder = data_dir("odd")
    assert_same(rows_of(model_watch.watch_stored_model(spark, folder)), duck(folder, sql.WATCH_STORED_MODEL_SQL))
