"""Films under several ids brought together under one."""

import pytest

from table_helpers import assert_same, data_dir, duck, rows_of

from reelfit.operators.films import replaced_ids, unify_films
from reelfit.plans import films
from reelfit.plans import reference_queries as sql

CATALOGUE = "item_id bigint, title string, genres string"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_film_ids_match_sql(spark, folder):
    folder = data_dir(folder)
    assert_same(rows_of(films.unify_duplicate_films(spark, folder)), duck(folder, sql.UNIFY_DUPLICATE_FILMS_SQL))


def test_titles_link_films_in_chains_whatever_their_order(spark, scratch):
    # Made-up: each id shares one title with the next in a shuffled chain; the ids from 100 stay alone.
    chain = [17 * i % 41 + 1 for i in range(41)]
    rows = [(a, f"Part {i} (1999)") for i, pair in enumerate(zip(chain, chain[1:])) for a in pair]
    rows += [(100, "Part 1"), (101, "Part 1"), (102, None), (103, ""), (None, "Part 1 (1999)"), (104, "Part 1 (1999) "), (104, "x")]
    rows += [(105, "Café (2001)"), (106, "Cafe (2001)"), (107, "CAFÉ \t(2001)")]
    catalogue = spark.createDataFrame([(*r, "Drama") for r in rows], CATALOGUE)
    got = {tuple(r) for r in replaced_ids(catalogue, f"{scratch}/steps").collect()}
    assert got == {(i, 1) for i in [*range(2, 42), 104]} | {(107, 105)}


def test_a_second_run_changes_nothing_and_keeps_all_rows(spark, scratch):
    films_listed = [(3, "Up (2009)", "A"), (1, "up  (2009)", "B"), (2, "Down (2009)", "C"), (2, "Down (2009)", "C")]
    ratings = [(1, 3, 4.0), (1, 3, 4.0), (2, 1, 1.0), (2, None, 2.0), (3, 9, 5.0), (None, 2, None)]
    tables = [
        spark.createDataFrame(ratings, "user_id bigint, item_id bigint, rating double"),
        spark.createDataFrame(films_listed, CATALOGUE),
    ]
    first = unify_films(*tables, f"{scratch}/first")
    assert_same(rows_of(first.ratings), [(u, 1 if i == 3 else i, r, i) for u, i, r in ratings])
    assert_same(rows_of(first.catalogue), [(1 if i == 3 else i, t, g, i) for i, t, g in films_listed])
    assert rows_of(first.replaced) == [(3, 1)]
    again = unify_films(first.ratings.drop("listed_id"), first.catalogue.drop("listed_id"), f"{scratch}/second")
    assert again.replaced.isEmpty()
    assert_same(rows_of(again.ratings.drop("listed_id")), rows_of(first.ratings.drop("listed_id")))
