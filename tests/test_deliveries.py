import itertools

import pytest

from table_helpers import assert_same, data_dir, duck, rows_of

from reelfit.operators.merge import newest_ratings, replace_items
from reelfit.operators.stored import Store
from reelfit.plans import deliveries, ingest
from reelfit.plans import reference_queries as sql

RATINGS = "user_id bigint, item_id bigint, rating double, ts bigint"
FILMS = "item_id bigint, title string, genres string"


def test_merged_ratings_do_not_depend_on_the_order_of_deliveries(spark, scratch):
    # Made-up ratings: re-rates, equal times and repeated rows.
    current = [(u, i, 3.0, 100) for u in range(20) for i in range(3)]
    parts = [[(1, 1, 4.0, 100), (1, 1, 2.0, 100), (50, 1, 1.0, 5)], [(1, 1, 5.0, 99), (2, 0, 1.0, 101)], [(2, 0, 0.5, 101)] * 2]
    want = {(u, i): (t, r) for u, i, r, t in current}
    for u, i, r, t in itertools.chain(*parts):
        want[u, i] = max(want.get((u, i), (t, r)), (t, r))
    for n, order in enumerate(([0, 1, 2], [2, 1, 0, 0])):
        store = Store(spark, f"{scratch}/{n}")
        table = store.create(spark.createDataFrame(current, RATINGS), ["user_id", "item_id"], rows_per_part=10)
        for k in order:
            table = store.merge(table, spark.createDataFrame(parts[k], RATINGS), newest_ratings)
        assert {(u, i): (t, r) for u, i, r, t in rows_of(store.rows(table))} == want


def test_a_delivery_rewrites_only_the_parts_it_touches(spark, scratch):
    films = [(i, f"Film {i}", "Drama") for i in range(100)] + [(7, "FILM 7", None)]
    store = Store(spark, scratch)
    assert store.latest() == (0, {})
    table = store.create(spark.createDataFrame(films, FILMS), ["item_id"], rows_per_part=10)
    store.publish(catalogue=table)
    delivery = spark.createDataFrame([(7, "", ""), (1000, "New", "Comedy")], FILMS)
    merged = store.merge(table, delivery, replace_items)
    assert len(table["parts"]) > 5
    assert sum(path not in table["parts"].values() for path in merged["parts"].values()) <= 2
    assert store.read("catalogue").count() == 101  # the new version is not out yet
    assert store.publish(catalogue=merged) == 2
    want = sorted([f for f in films if f[0] != 7] + [(7, "", ""), (1000, "New", "Comedy")])
    assert sorted(rows_of(store.read("catalogue"))) == want
    again = store.merge(merged, delivery, replace_items)
    assert sorted(rows_of(store.rows(again))) == want
    assert store.merge(merged, delivery.limit(0), replace_items) == merged


def test_a_merge_moves_only_rows_whose_user_and_film_are_delivered(spark, scratch):
    # Made-up ratings.
    current = [(u, i, 3.0, 100) for u in range(20) for i in range(3)] + [(None, 1, 1.0, 1)]
    store = Store(spark, scratch)
    table = store.create(spark.createDataFrame(current, RATINGS), ["user_id", "item_id"])
    moved = []

    def combine(present, delivered):
        moved.extend((r["user_id"], r["item_id"]) for r in present.collect())
        return newest_ratings(present, delivered)

    merged = store.merge(table, spark.createDataFrame([(1, 1, 4.0, 101), (7, 2, 1.0, 5)], RATINGS), combine)
    assert set(moved) == {(1, 1), (1, 2), (7, 1), (7, 2), (None, 1)}
    want = {(1, 1, 4.0, 101)} | {r for r in current if r[:2] != (1, 1)}
    assert set(rows_of(store.rows(merged))) == want and store.rows(merged).count() == len(want)


def test_a_refresh_that_stops_leaves_the_old_version(spark, scratch, monkeypatch):
    store = Store(spark, scratch)
    ratings = spark.createDataFrame([(1, 1, 3.0, 1), (2, 1, 4.0, 1)], RATINGS)
    films = spark.createDataFrame([(1, "A (2000)", "Drama")], FILMS)
    store.publish(ratings=store.create(ratings, ["user_id", "item_id"]), catalogue=store.create(films, ["item_id"]))
    new = spark.createDataFrame([(1, 1, 5.0, 2), (3, 2, 1.0, 2)], RATINGS)
    with monkeypatch.context() as patched:
        patched.setattr(deliveries, "fit_effects", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            deliveries.refresh(store, [new], [])
    assert store.latest()[0] == 1 and sorted(rows_of(store.read("ratings"))) == sorted(rows_of(ratings))
    model = deliveries.refresh(store, [new], [])
    assert store.latest()[0] == 2 and store.latest()[1]["model"] == model.path
    assert model.n_rows == 3 and abs(model.mu - 10 / 3) < 1e-12


def test_merged_tables_keep_their_laws(spark):
    folder = data_dir("odd")
    before = {(u, i): t for u, i, _, t, _ in duck(folder, sql.LATEST_RATING_PER_PAIR_SQL)}
    after = {(r["user_id"], r["item_id"]): r["ts"] for r in deliveries.merge_rating_deliveries(spark, folder).collect()}
    assert all(after[pair] >= ts for pair, ts in before.items()) and len(after) > len(before)
    films = [r["item_id"] for r in deliveries.merge_catalogue_deliveries(spark, folder).collect()]
    delivered = {i for (i,) in duck(folder, f"SELECT item_id FROM ({sql.CATALOGUE_FROM_LINES_LATEST_SQL})")}
    assert {i for (i,) in duck(folder, "SELECT item_id FROM movies")} <= set(films)
    assert all(films.count(i) == 1 for i in delivered)


def test_delivery_scores_match_sql(spark):
    folder = data_dir("odd")
    assert_same(rows_of(deliveries.score_delivery(spark, folder)), duck(folder, sql.SCORE_DELIVERY_SQL))


def test_a_second_delivery_is_merged_into_the_stored_table(spark, scratch):
    store = Store(spark, scratch)
    small, large = data_dir("odd"), data_dir("sf0.001")
    ingest.latest_rating_per_pair(spark, small, store)
    got = rows_of(ingest.latest_rating_per_pair(spark, large, store))
    both = f"SELECT * FROM '{small}/ratings.parquet' UNION ALL SELECT * FROM '{large}/ratings.parquet'"
    assert_same(got, duck(large, sql.LATEST_RATING_PER_PAIR_SQL.replace("FROM ratings", f"FROM ({both})")))
