"""What the fitted model is used for: recommendations, penalties, half-star predictions."""

import pytest

from table_helpers import assert_same, data_dir, duck, rows_of

from reelfit.operators import recommend
from reelfit.operators.effects import fit_effects
from reelfit.plans import modelling
from reelfit.plans import reference_queries as sql


@pytest.mark.parametrize("first_block", [2, recommend.FIRST_BLOCK])
def test_recommendations_match_sql(spark, monkeypatch, first_block):
    monkeypatch.setattr(recommend, "FIRST_BLOCK", first_block)  # the small one takes several blocks
    monkeypatch.setattr(recommend, "BLOCK_GROWTH", 4)
    folder = data_dir("sf0.001")
    assert_same(rows_of(modelling.recommend_unseen_items(spark, folder)), duck(folder, sql.RECOMMEND_UNSEEN_ITEMS_SQL))


def test_users_with_few_films_left_get_them_all(spark, scratch):
    # Made-up: user 1 has rated all films, user 2 all but one, user 3 none of the catalogue.
    films = spark.createDataFrame([(i, f"F{i} (2000)", "Drama") for i in (1, 2, 3, 3)], "item_id bigint, title string, genres string")
    rows = [(1, 1, 4.0), (1, 2, 3.0), (1, 3, 5.0), (2, 1, 2.0), (2, 3, 1.0), (3, 9, 1.0)]
    ratings = spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating double")
    model = fit_effects(ratings.join(films.dropDuplicates(["item_id"]), "item_id", "left"), f"{scratch}/model")
    users = ratings.select("user_id").distinct()
    got = recommend.recommend_items(model, films, ratings, users, f"{scratch}/lists").collect()
    assert sorted((r["user_id"], r["rank"]) for r in got) == [(2, 1), (3, 1), (3, 2), (3, 3)]
    assert {r["item_id"] for r in got if r["user_id"] == 2} == {2}
    none = recommend.recommend_items(model, films.limit(0), ratings, users, f"{scratch}/none")
    assert none.count() == 0


def test_penalties_match_sql_and_start_with_the_plain_model(spark):
    folder = data_dir("odd")
    got = rows_of(modelling.penalty_search(spark, folder))
    assert_same(got, duck(folder, sql.PENALTY_SEARCH_SQL))
    plain = duck(folder, f"SELECT rmse FROM ({sql.TIME_HOLDOUT_LADDER_SQL}) WHERE step = 8")[0][0]
    assert abs(got[0][1] - plain) < 1e-9 and sum(best for *_, best in got) == 1


def test_half_stars_match_sql(spark):
    folder = data_dir("odd")
    assert_same(rows_of(modelling.half_star_confusion(spark, folder)), duck(folder, sql.HALF_STAR_CONFUSION_SQL))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_backtest_matches_sql(spark, folder):
    folder = data_dir(folder)
    got = rows_of(modelling.recommendation_backtest(spark, folder))
    assert_same(got, duck(folder, sql.RECOMMENDATION_BACKTEST_SQL))
    assert len(got) == 2 and all(hit_users <= n_hits <= n_listed for _, _, n_listed, n_hits, hit_users, _ in got)


def test_backtest_counts_nothing_without_lists(spark):
    none = spark.createDataFrame([], "user_id bigint, item_id bigint, rating double")
    assert rows_of(recommend.count_hits(none, none)) == [(0, 0, 0, None)]
