"""Jobs of the rating model: the modelling table, effects, scores and ladders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfit.functions.scoring import nearest_star, rmse
from reelfit.operators.effects import STANDARD_EFFECTS, EffectsModel, fit_effects
from reelfit.operators.enrich import ENRICHED_COLUMNS, enrich
from reelfit.operators.enrich import item_features as catalogue_features
from reelfit.operators.evaluation import (
    ladder_frame,
    ladder_rows,
    range_audit,
    rmse_by_group,
    worst_errors,
)
from reelfit.operators.penalties import penalised_errors
from reelfit.operators.recommend import best_unrated, count_hits, rating_counts, recommend_items
from reelfit.plans.common import joined_films, written_training_rows
from reelfit.plans.splitting import SHORT_ROW_COLUMNS, build_three_way_split, split_inputs, time_holdout_sides
from reelfit.session import run_folder, write_measured, write_table
from reelfit.sources.tables import read_catalogue, read_ratings, read_usable_ratings

SCORE_KEEP = ["user_id", "item_id", "rating", "ts", "title", "genres"]


def build_rating_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the enriched modelling table and return it."""
    work = run_folder(spark, "rating_set")
    return written_training_rows(spark, data_dir, work).select(*ENRICHED_COLUMNS)


def item_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title and genre features once per catalogue row."""
    return catalogue_features(read_catalogue(spark, data_dir))


def fit_on_training_rows(spark: SparkSession, data_dir: str, upto: int | None = None) -> EffectsModel:
    work = run_folder(spark, "fit")
    rows = joined_films(read_usable_ratings(spark, data_dir), read_catalogue(spark, data_dir), f"{work}/rating_set")
    effects = STANDARD_EFFECTS if upto is None else STANDARD_EFFECTS[:upto]
    return fit_effects(rows, f"{work}/model", effects)


def _effect_output(spark: SparkSession, data_dir: str, position: int) -> DataFrame:
    model = fit_on_training_rows(spark, data_dir, upto=position)
    e = model.effects[position - 1]
    return model.tables[e.name].select(e.key, "effect", "n")


def item_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-item mean deviation from the global mean: item_id, effect, n."""
    return _effect_output(spark, data_dir, 1)


def user_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user mean residual after the item effect, users with more than 3 rows."""
    return _effect_output(spark, data_dir, 2)


def year_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release-year effect after item and user effects: year, effect, n."""
    return _effect_output(spark, data_dir, 3)


def title_spaces_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effect of the number of spaces in the title, after item, user and year."""
    return _effect_output(spark, data_dir, 4)


def genre_count_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effect of the number of genre separators, after the first four effects."""
    return _effect_output(spark, data_dir, 5)


def title_length_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title-length effect, after the first five effects."""
    return _effect_output(spark, data_dir, 6)


def genres_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-genre-string effect, after the first six effects."""
    return _effect_output(spark, data_dir, 7)


def fit_effects_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """mu and all seven effect tables, as (effect_name, key, effect, n) rows."""
    return fit_on_training_rows(spark, data_dir).long_table()


def _scored_training_rows(
    spark: SparkSession, data_dir: str, missing: str = "zero"
) -> tuple[EffectsModel, DataFrame]:
    """The model and the rows it was fitted on, scored whenever they are read.

    Scores are worked out from two small tables, so a job pays only for the columns it uses.
    """
    work = run_folder(spark, "score")
    rows = joined_films(read_usable_ratings(spark, data_dir), read_catalogue(spark, data_dir), f"{work}/rating_set")
    model = fit_effects(rows, f"{work}/model", missing=missing)
    return model, model.score(rows, keep=SCORE_KEEP)


def score_final_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every training row scored with the full model, clamped and snapped."""
    _, scored = _scored_training_rows(spark, data_dir)
    return scored.select(*SCORE_KEEP, "raw", "pred")


def predict_additive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every training row scored with each prefix of the model, unclamped."""
    _, scored = _scored_training_rows(spark, data_dir)
    return scored.select(
        "user_id", "item_id", "rating", "ts", *[f"pred_{k}" for k in range(1, 7)]
    )


def in_sample_ladder(spark: SparkSession, data_dir: str, missing: str = "zero") -> DataFrame:
    """RMSE of the mean, the six prefixes and the final model on the training rows."""
    model, scored = _scored_training_rows(spark, data_dir, missing)
    metrics = rmse_by_group(scored, model.mu)
    plan = [(f"m{k}", None) for k in range(7)] + [("final", None)]
    rows = [(s, m, None, v) for s, m, _, v in ladder_rows(metrics, plan)]
    return ladder_frame(spark, rows).select("step", "method", "rmse")


def prediction_range_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range of the raw training-row predictions and counts off the scale or in the bands."""
    _, scored = _scored_training_rows(spark, data_dir)
    return range_audit(scored)


def max_absolute_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose |rating - pred| reaches the maximum (within 1e-9)."""
    _, scored = _scored_training_rows(spark, data_dir)
    return worst_errors(scored.select("user_id", "item_id", "rating", "ts", "pred")).select(
        "user_id", "item_id", "rating", "ts", "pred", "abs_error"
    )


def effect_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted effect against key for title spaces and genre separators."""
    model = fit_on_training_rows(spark, data_dir, upto=5)
    parts = []
    for name in ("title_spaces", "genre_seps"):
        parts.append(
            model.tables[name].select(
                F.lit(name).alias("curve"),
                F.col(name).cast("int").alias("key"),
                "effect",
                "n",
            )
        )
    return parts[0].unionByName(parts[1]).orderBy("curve", F.asc_nulls_last("key"))


# --------------------------------------------------------------- held-out ladders
def _split_and_fit(spark: SparkSession, data_dir: str, seed: int = 1, missing: str = "zero"):
    work = run_folder(spark, "ladder")
    rows, catalogue = split_inputs(spark, data_dir, work)
    labelled = build_three_way_split(rows, f"{work}/split", seed=seed, keep=SHORT_ROW_COLUMNS)
    split = joined_films(labelled.select(*SHORT_ROW_COLUMNS, "split"), catalogue, f"{work}/labelled")
    model = fit_effects(split.filter(F.col("split") == "train"), f"{work}/model", missing=missing)
    return work, split, model


# Which metric scores which split at each step: mean, six prefixes, final on test,
# then the final model on validation.
HELD_OUT_PLAN = [(f"m{k}", "test") for k in range(7)] + [("final", "test"), ("final", "validation")]
AS_WRITTEN_PLAN = (
    [(f"m{k}", "test") for k in range(3)]
    + [(f"m{k}", "train") for k in range(3, 7)]
    + [("final", "train"), ("final", "validation")]
)


def _ladder(spark: SparkSession, data_dir: str, plan, splits: list[str], missing: str = "zero") -> DataFrame:
    work, split, model = _split_and_fit(spark, data_dir, missing=missing)
    scored = model.score(split.filter(F.col("split").isin(*splits)), keep=[*SCORE_KEEP, "split"])
    metrics = rmse_by_group(scored, model.mu, "split")
    table = ladder_frame(spark, ladder_rows(metrics, plan))
    return write_table(table.coalesce(1), f"{work}/results").orderBy("step")


def model_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """The results table: eight models on the test split, the final one on validation."""
    return _ladder(spark, data_dir, HELD_OUT_PLAN, ["test", "validation"])


def model_ladder_in_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """As model_ladder, with steps 4 to 8 scored on the train split."""
    return _ladder(spark, data_dir, AS_WRITTEN_PLAN, ["test", "train", "validation"])


def propagate_missing_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """The results table with missing effects handled as the original analysis does.

    Same split, fit and steps as :func:`model_ladder`, but a group whose rows
    lack an earlier effect gets no effect, and the one-effect and three- to
    six-effect predictions are missing wherever an effect is; such a step's
    RMSE is then null.  Set beside ``model_ladder`` it shows how far the
    mixed handling moves the scores.
    """
    return _ladder(spark, data_dir, HELD_OUT_PLAN, ["test", "validation"], missing="propagate")


def in_sample_propagate_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`in_sample_ladder` with missing effects propagated as in the original analysis."""
    return in_sample_ladder(spark, data_dir, missing="propagate")


def validation_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of the final clamped model on the validation split, with its row count."""
    work, split, model = _split_and_fit(spark, data_dir)
    scored = model.score(split.filter(F.col("split") == "validation"), keep=SCORE_KEEP)
    return scored.agg(
        rmse(F.col("rating"), F.col("pred")).alias("rmse"),
        F.count(F.lit(1)).alias("n"),
    )


def _time_holdout_rows(spark: SparkSession, data_dir: str, work: str) -> tuple[DataFrame, DataFrame]:
    """The modelling rows of ratings before 2009 and of those held out from 2009 on."""
    sides = time_holdout_sides(spark, data_dir, work).select("user_id", "item_id", "rating", "ts", "split")
    rows = joined_films(sides, read_catalogue(spark, data_dir), f"{work}/rows")
    return rows.filter(F.col("split") == "train"), rows.filter(F.col("split") == "holdout")


def time_holdout_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ladder of a model fitted on pre-2009 ratings and scored on 2009 ratings."""
    work = run_folder(spark, "time_ladder")
    train, holdout = _time_holdout_rows(spark, data_dir, work)
    model = fit_effects(train, f"{work}/model")
    metrics = rmse_by_group(model.score(holdout, keep=[*SCORE_KEEP, "split"]), model.mu, "split")
    plan = [(f"m{k}", "holdout") for k in range(7)] + [("final", "holdout")]
    return ladder_frame(spark, ladder_rows(metrics, plan))


def half_star_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each held-out rating of 2009 met each prediction, both in half stars.

    Predictions are rounded to the nearest star value as users give them, before clamping
    and snapping; of two equally near ones the greater counts.
    """
    work = run_folder(spark, "half_stars")
    train, holdout = _time_holdout_rows(spark, data_dir, work)
    scored = fit_effects(train, f"{work}/model").score(holdout, keep=["rating"])
    return scored.groupBy("rating", nearest_star(F.col("raw")).alias("star")).agg(F.count(F.lit(1)).alias("n"))


PENALTIES = list(range(11))


def penalty_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error on 2009 ratings for each penalty on the effects of small groups, and the best one.

    Errors within 1e-9 of each other are ties, which the smallest penalty wins.
    """
    work = run_folder(spark, "penalties")
    train, holdout = _time_holdout_rows(spark, data_dir, work)
    errors = penalised_errors(train, holdout, PENALTIES, f"{work}/models")
    known = {p: e for p, e in errors.items() if e is not None}
    best = min((p for p, e in known.items() if e < min(known.values()) + 1e-9), default=None)
    rows = [(p, e, p == best) for p, e in errors.items()]
    return spark.createDataFrame(rows, "penalty int, rmse double, best boolean")


def recommendation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many films recommended from the ratings before 2009 users went on to rate in 2009.

    One row for the model's lists and one for lists of the most rated films, ten films each.
    """
    work = run_folder(spark, "backtest")
    sides = time_holdout_sides(spark, data_dir, work).select("user_id", "item_id", "rating", "ts", "split")
    before, later = (sides.filter(F.col("split") == side).drop("split") for side in ("train", "holdout"))
    catalogue = read_catalogue(spark, data_dir)
    model = fit_effects(write_table(enrich(before, catalogue), f"{work}/rows"), f"{work}/model")
    users, n_users, _ = write_measured(later.select("user_id").distinct(), f"{work}/users")
    popular = rating_counts(catalogue, before)
    lists = {
        "model": recommend_items(model, catalogue, before, users, f"{work}/model_lists"),
        "popular": best_unrated(popular, before, users.withColumn("effect", F.lit(0.0)), f"{work}/popular_lists"),
    }
    hits = [
        count_hits(listed, later).select(F.lit(name).alias("list"), F.lit(n_users).cast("bigint").alias("n_users"), "*")
        for name, listed in lists.items()
    ]
    return hits[0].unionByName(hits[1])


def recommend_unseen_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten films of the catalogue with the greatest predictions that each user has not rated.

    Users are those with a usable rating; a film counts as rated by any row of the ratings.
    """
    work = run_folder(spark, "recommendations")
    ratings = read_ratings(spark, data_dir)
    users = read_usable_ratings(spark, data_dir).select("user_id").distinct()
    model = fit_on_training_rows(spark, data_dir)
    return recommend_items(model, read_catalogue(spark, data_dir), ratings, users, work)
