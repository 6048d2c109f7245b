import pytest

from pyspark.sql import functions as F

from table_helpers import assert_same, data_dir, duck, rows_of

from reelfit.operators.effects import fit_effects
from reelfit.plans import modelling
from reelfit.plans import reference_queries as sql
from reelfit.plans.common import training_rows


def test_fitted_effects_match_sequential_sql(spark):
    folder = data_dir("odd")
    assert_same(rows_of(modelling.fit_effects_table(spark, folder)), duck(folder, sql.FIT_EFFECTS_SQL))


def test_final_scores_match_sql(spark):
    folder = data_dir("sf0.001")
    got = modelling.score_final_predictions(spark, folder)
    assert_same(rows_of(got), duck(folder, sql.SCORE_FINAL_PREDICTIONS_SQL))


def test_each_effect_centres_its_residuals(spark, scratch):
    rows = training_rows(spark, data_dir("odd"))
    model = fit_effects(rows, f"{scratch}/model")
    # Item effects weighted by rows sum to zero: the item means average to mu.
    item = model.tables["item"].agg(F.sum(F.col("n") * F.col("effect"))).first()[0]
    assert abs(item) < 1e-6
    scored = model.score(rows)
    # Within every user group the residual after the user effect averages to zero.
    resid = scored.withColumn("r", F.col("rating") - F.col("pred_2"))
    users = model.tables["user"].select("user_id")
    worst = resid.join(users, "user_id", "left_semi").groupBy("user_id").agg(F.avg("r").alias("m"))
    assert worst.agg(F.max(F.abs("m"))).first()[0] < 1e-9


def test_final_prediction_is_clamped_and_snapped(spark):
    scored = modelling.score_final_predictions(spark, data_dir("odd"))
    bad = scored.filter(
        (F.col("pred") < 0.5) | (F.col("pred") > 5)
        | ((F.col("pred") > 4.75) & (F.col("pred") < 4.95))
        | ((F.col("pred") > 0.55) & (F.col("pred") < 0.75))
    )
    assert bad.count() == 0


def test_in_sample_ladder_does_not_rise_early(spark):
    ladder = sorted(rows_of(modelling.in_sample_ladder(spark, data_dir("sf0.001"))))
    assert [r[1] for r in ladder][:3] == ["mean", "+item", "+user"]
    assert ladder[0][2] >= ladder[1][2] >= ladder[2][2]


def test_time_holdout_ladder_matches_sql(spark):
    folder = data_dir("odd")
    assert_same(rows_of(modelling.time_holdout_ladder(spark, folder)), duck(folder, sql.TIME_HOLDOUT_LADDER_SQL))


def test_in_sample_propagate_ladder_matches_sql(spark):
    folder = data_dir("odd")
    got = modelling.in_sample_propagate_ladder(spark, folder)
    assert_same(rows_of(got), duck(folder, sql.IN_SAMPLE_PROPAGATE_LADDER_SQL))


def test_propagate_mode_voids_groups_that_a_missing_effect_reaches(spark, scratch):
    # Made-up ratings: user 1 rates four films, user 2 rates one film and so
    # gets no user effect.  Films 10 and 11 share 1999; film 12 is from 2000.
    rows = spark.createDataFrame(
        [
            (1, 10, 4.0, 1, "Aa (1999)", "Drama"),
            (1, 11, 3.0, 2, "Bb (1999)", "Drama|War"),
            (1, 12, 5.0, 3, "Cc Dd (2000)", "Comedy"),
            (1, 12, 2.0, 4, "Cc Dd (2000)", "Comedy"),
            (2, 10, 1.0, 5, "Aa (1999)", "Drama"),
        ],
        "user_id long, item_id long, rating double, ts long, title string, genres string",
    )
    zero = fit_effects(rows, f"{scratch}/zero")
    prop = fit_effects(rows, f"{scratch}/prop", missing="propagate")
    years_zero = dict(rows_of(zero.tables["year"].select("year", "effect")))
    years_prop = dict(rows_of(prop.tables["year"].select("year", "effect")))
    assert years_prop["1999"] is None
    assert abs(years_prop["2000"] - years_zero["2000"]) < 1e-12
    assert all(v is not None for v in years_zero.values())
    # Title spaces: 1 space for films 10 and 11 (reached by user 2), 2 for film 12.
    spaces = dict(rows_of(prop.tables["title_spaces"].select("title_spaces", "effect")))
    assert spaces[1] is None and spaces[2] is not None
    scored = {r["ts"]: r for r in prop.score(rows).collect()}
    lone = scored[5]
    assert lone["pred_1"] is not None and lone["pred_2"] is not None
    assert lone["pred_3"] is None and lone["pred_6"] is None
    assert lone["raw"] is not None
    # Under zero mode nothing is missing.
    assert all(r["pred_6"] is not None for r in zero.score(rows).collect())


def test_propagate_mode_gives_no_final_prediction_without_genres(spark, scratch):
    # Made-up ratings; the second film has no genre string, as an uncatalogued film would.
    rows = spark.createDataFrame(
        [(1, 10, 4.0, 1, "Aa (1999)", "Drama"), (1, 11, 3.0, 2, "Bb (1999)", None)],
        "user_id long, item_id long, rating double, ts long, title string, genres string",
    )
    prop = fit_effects(rows, f"{scratch}/prop", missing="propagate")
    raw = {r["ts"]: r["raw"] for r in prop.score(rows).collect()}
    assert raw[1] is not None and raw[2] is None
    zero = {r["ts"]: r["raw"] for r in prop.score(rows, missing="zero").collect()}
    assert zero[2] is not None


def test_scores_are_the_same_when_lookups_are_too_large_to_broadcast(spark, scratch, monkeypatch):
    from reelfit.operators import relational

    rows = training_rows(spark, data_dir("odd"))
    model = fit_effects(rows, f"{scratch}/model")
    cols = ["user_id", "item_id", "rating", "ts", "title", "genres", "raw", "pred"]
    broadcast = rows_of(model.score(rows).select(*cols))
    monkeypatch.setattr(relational, "MAX_BROADCAST_ROWS", 0)
    shuffled = model.score(rows).select(*cols)
    assert_same(rows_of(shuffled), broadcast)


@pytest.mark.parametrize("missing", ["zero", "propagate"])
def test_saved_model_loads_back_and_scores_the_same(spark, scratch, missing):
    from reelfit.operators.effects import EffectsModel

    rows = training_rows(spark, data_dir("odd"))
    model = fit_effects(rows, f"{scratch}/model", missing=missing)
    loaded = EffectsModel.load(spark, f"{scratch}/model")
    assert (loaded.mu, loaded.n_rows, loaded.effects, loaded.missing) == (
        model.mu, model.n_rows, model.effects, model.missing
    )
    assert loaded.table_rows == model.table_rows
    for e in model.effects:
        cols = [e.key, "effect", "n"]
        assert_same(rows_of(loaded.tables[e.name].select(*cols)), rows_of(model.tables[e.name].select(*cols)))
    cols = ["user_id", "item_id", "rating", "ts", "title", "genres", "pred_1", "pred_3", "raw", "pred"]
    assert_same(rows_of(loaded.score(rows).select(*cols)), rows_of(model.score(rows).select(*cols)))
