"""Recommendations from the additive model: the best films that a user has not rated.

The model adds a user's effect to a film's score, so all users share one ranking of the
films, and a user's list is the top of it without the films already rated.  The ranking is
read in blocks from its top: a user who has left enough films of the first block unrated,
as nearly all have, is served from it, and only the others go on to the next, larger block.
So only ratings of the best films are moved, and users never meet films they won't get.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfit.functions.scoring import finalize_prediction
from reelfit.operators.effects import EffectsModel
from reelfit.operators.relational import fits_broadcast, number_rows
from reelfit.session import write_table

FIRST_BLOCK = 128
BLOCK_GROWTH = 32
# Predictions that agree to this many decimals are ties.
TIE_DECIMALS = 9


def predicted_scores(model: EffectsModel, catalogue: DataFrame) -> DataFrame:
    """(item_id, score): every film with its prediction for a user without effect.

    A film listed several times has its greatest score.
    """
    rows = catalogue.select("item_id", "title", "genres", F.lit(None).cast("bigint").alias("user_id"))
    return model.score(rows, keep=["item_id"]).groupBy("item_id").agg(F.max("raw").alias("score"))


def rating_counts(catalogue: DataFrame, ratings: DataFrame) -> DataFrame:
    """(item_id, score): how many of ``ratings`` each film of the catalogue has."""
    counts = ratings.groupBy("item_id").agg(F.count(F.lit(1)).cast("double").alias("score"))
    films = catalogue.select("item_id").distinct()
    return films.join(counts, "item_id", "left").select("item_id", F.coalesce("score", F.lit(0.0)).alias("score"))


def rank_items(scores: DataFrame, work: str) -> tuple[DataFrame, int]:
    """(item_id, score, place): the films of ``scores`` in order, and their number.

    Places count from 1, greatest score first, ties by item_id.
    """
    scores = scores.withColumn("down", -F.round("score", TIE_DECIMALS))
    ranked, n_items = number_rows(scores, ["down", "item_id"], "place", work)
    return ranked.select("item_id", "score", F.col("place").cast("int").alias("place")), n_items


def recommend_items(
    model: EffectsModel, catalogue: DataFrame, ratings: DataFrame, users: DataFrame, work: str, per_user: int = 10
) -> DataFrame:
    """The ``per_user`` films with the greatest predictions that each of ``users`` has not rated.

    ``ratings`` (user_id, item_id) says who has rated what, ``users`` (user_id) has one row
    for each user.  Returns user_id, rank (from 1), item_id, raw and pred.  A user with fewer
    unrated films gets them all.
    """
    user_effects = model.tables[model.effects[1].name].select("user_id", "effect")
    if model.broadcastable(model.effects[1].name):
        user_effects = F.broadcast(user_effects)
    effects = users.join(user_effects, "user_id", "left").select("user_id", F.coalesce("effect", F.lit(0.0)).alias("effect"))
    listed = best_unrated(predicted_scores(model, catalogue), ratings, effects, work, per_user)
    return listed.withColumn("pred", finalize_prediction(F.col("raw")))


def best_unrated(scores: DataFrame, ratings: DataFrame, waiting: DataFrame, work: str, per_user: int = 10) -> DataFrame:
    """The ``per_user`` films with the greatest ``scores`` that each user has not rated.

    ``waiting`` has a row for each user, with the effect that is added to the scores.
    Returns user_id, rank (from 1), item_id and raw, the sum.
    """
    ranked, n_items = rank_items(scores, work)
    lists, size = [], FIRST_BLOCK
    while True:
        block = ranked.filter(F.col("place") <= size)
        if fits_broadcast(min(size, n_items)):
            block = F.broadcast(block)
        rated = ratings.select("user_id", "item_id").join(block.select("item_id", "place"), "item_id")
        rated = rated.groupBy("user_id").agg(F.collect_set("place").alias("rated"))
        states = waiting.join(rated, "user_id", "left").select(
            "user_id", "effect", F.coalesce("rated", F.array().cast("array<int>")).alias("rated")
        )
        # Among the first rated + per_user places, per_user are free.
        reach = F.least(F.size("rated") + per_user, F.lit(n_items))
        places = F.when(reach > 0, F.array_except(F.sequence(F.lit(1), F.greatest(reach, F.lit(1))), "rated"))
        served = (F.size("rated") + per_user <= size) | F.lit(size >= n_items)
        states = write_table(
            states.select("user_id", "effect", served.alias("served"), F.when(served, F.slice(places, 1, per_user)).alias("places")),
            f"{work}/block_{size}",
        )
        listed = states.filter("served").select("user_id", "effect", F.posexplode("places").alias("before", "place"))
        raw = F.col("score") + F.col("effect")
        lists.append(
            listed.join(block, "place").select(
                "user_id", (F.col("before") + 1).alias("rank"), "item_id", raw.alias("raw")
            )
        )
        waiting = states.filter("not served").select("user_id", "effect")
        if size >= n_items or waiting.isEmpty():
            break
        ratings = ratings.join(waiting.select("user_id"), "user_id", "left_semi")
        size *= BLOCK_GROWTH
    result = lists[0]
    for more in lists[1:]:
        result = result.unionByName(more)
    return result


def count_hits(listed: DataFrame, later: DataFrame) -> DataFrame:
    """One row that says how many of the films ``listed`` for users were rated ``later`` by them.

    n_listed, n_hits, hit_users (users with a hit) and mean_rating of the rows behind the hits.
    """
    rated = later.groupBy("user_id", "item_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
    met = listed.select("user_id", "item_id").join(rated, ["user_id", "item_id"], "left")
    per_user = met.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("listed"), F.count("n").alias("hits"), F.sum("n").alias("n"), F.sum("s").alias("s")
    )
    return per_user.agg(
        F.coalesce(F.sum("listed"), F.lit(0)).alias("n_listed"),
        F.coalesce(F.sum("hits"), F.lit(0)).alias("n_hits"),
        F.count_if(F.col("hits") > 0).alias("hit_users"),
        (F.sum("s") / F.sum("n")).alias("mean_rating"),
    )
