import pytest

from table_helpers import assert_same, data_dir, duck, rows_of

from reelfit.plans import ingest, profiling, quality
from reelfit.plans import reference_queries as sql

CASES = [
    (profiling.profile_by_year, sql.PROFILE_BY_YEAR_SQL),
    (profiling.profile_by_genre_count, sql.PROFILE_BY_GENRE_COUNT_SQL),
    (profiling.dataset_overview, sql.DATASET_OVERVIEW_SQL),
    (profiling.item_rating_stats, sql.ITEM_RATING_STATS_SQL),
    (profiling.user_activity_stats, sql.USER_ACTIVITY_STATS_SQL),
    (quality.rating_quality_report, sql.RATING_QUALITY_REPORT_SQL),
    (quality.catalogue_key_check, sql.CATALOGUE_KEY_CHECK_SQL),
    (quality.genre_order_variants, sql.GENRE_ORDER_VARIANTS_SQL),
    (ingest.latest_rating_per_pair, sql.LATEST_RATING_PER_PAIR_SQL),
    (ingest.catalogue_from_lines_latest, sql.CATALOGUE_FROM_LINES_LATEST_SQL),
    (ingest.ingest_movie_lines, sql.INGEST_MOVIE_LINES_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_dirty_tables(spark, job, query):
    folder = data_dir("odd")
    assert_same(rows_of(job(spark, folder)), duck(folder, query))


def test_profile_keys_are_ordered_with_null_last(spark):
    keys = [r[0] for r in profiling.profile_by_genre_count(spark, data_dir("odd")).collect()]
    assert keys[-1] is None and keys[:-1] == sorted(keys[:-1])


def test_approximate_counts_are_close(spark):
    folder = data_dir("odd")
    exact = rows_of(profiling.dataset_overview(spark, folder))[0]
    approx = rows_of(profiling.approx_distinct_counts(spark, folder))[0]
    for e, a in zip(exact[2:6], approx):
        assert abs(a - e) <= 0.05 * e


def test_quality_gate_flags_counts_over_limits(spark):
    report = quality.rating_quality_report(spark, data_dir("odd"))
    counts = quality.gate_quality(report, {"total": 10**12})
    assert counts["total"] > 0 and set(counts) == set(quality.QUALITY_CHECKS)
    with pytest.raises(quality.QualityGateError):
        quality.gate_quality(report, {"exact_repeat": 0})


def test_pair_upsert_in_two_deliveries_equals_one(spark):
    from pyspark.sql import functions as F

    from reelfit.operators.merge import merge_rating_pairs
    from reelfit.sources.tables import read_usable_ratings

    rows = read_usable_ratings(spark, data_dir("odd")).filter(F.col("ts").isNotNull())
    early, late = rows.filter(F.col("ts") < 1100000000), rows.filter(F.col("ts") >= 1100000000)
    twice = merge_rating_pairs(merge_rating_pairs(None, late), early)
    assert_same(rows_of(twice), rows_of(merge_rating_pairs(None, rows)))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rating_line_quarantine_matches_sql(spark, folder):
    path = data_dir(folder)
    assert_same(rows_of(ingest.rating_lines_quarantine(spark, path)), duck(path, sql.RATING_LINES_QUARANTINE_SQL))
    assert_same(rows_of(ingest.ingest_rating_lines(spark, path)), duck(path, sql.INGEST_RATING_LINES_SQL))


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_approximate_quartiles_are_within_the_rank_bound(spark, folder):
    path = data_dir(folder)
    got = dict(rows_of(profiling.approx_rating_percentiles(spark, path)))
    [(n, lo, hi)] = duck(path, f"SELECT count(*), min(rating), max(rating) FROM ({sql.USABLE_RATINGS_SQL})")
    assert got[0.0] == lo and got[1.0] == hi
    slack = n / 10_000
    for p in (0.25, 0.5, 0.75):
        v = got[p]
        [(below, upto)] = duck(
            path,
            f"SELECT count(*) FILTER (WHERE rating < {v}), count(*) FILTER (WHERE rating <= {v}) "
            f"FROM ({sql.USABLE_RATINGS_SQL})",
        )
        assert below <= p * n + slack and upto >= p * n - slack


def test_unified_ratings_keep_every_row_of_each_source(spark):
    folder = data_dir("odd")
    unified = ingest.unified_ratings(spark, folder)
    by_source = dict(rows_of(unified.groupBy("source").count()))
    assert by_source.get("lines", 0) == ingest.ingest_rating_lines(spark, folder).count()
    assert by_source.get("archive", 0) == ingest.ingest_archive_ratings(spark, folder).count()
    table = rows_of(unified.filter("source = 'table'").select("user_id", "item_id", "rating", "ts"))
    assert_same(table, duck(folder, sql.USABLE_RATINGS_SQL))


def test_quality_report_deals_ratings_out_once_in_small_portions(spark, monkeypatch):
    folder = data_dir("odd")
    monkeypatch.setattr(quality, "ROWS_PER_TASK", 500)
    report = quality.rating_quality_report(spark, folder)
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(user_id") == 1
    assert_same(rows_of(report), duck(folder, sql.RATING_QUALITY_REPORT_SQL))
