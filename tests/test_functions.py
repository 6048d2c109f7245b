from pyspark.sql import functions as F

from table_helpers import rows_of

from reelfit.functions.scoring import finalize_prediction, rmse
from reelfit.functions.text import (
    genre_separators,
    is_multi_genre,
    release_year,
    split_fixed,
    title_length,
    title_spaces,
)
from reelfit.operators.relational import anti_join_all_columns, keep_known, lookup


def test_clamp_and_snap_bounds(spark):
    raw = [6.0, 5.0, 4.96, 4.95, 4.9, 4.75, 0.8, 0.75, 0.6, 0.55, 0.2, None]
    df = spark.createDataFrame([(x,) for x in raw], "raw double")
    got = [r[0] for r in df.select(finalize_prediction(F.col("raw"))).collect()]
    assert got == [5.0, 5.0, 4.96, 4.95, 4.75, 4.75, 0.8, 0.75, 0.75, 0.55, 0.5, None]
    again = df.select(finalize_prediction(finalize_prediction(F.col("raw"))).alias("p"))
    assert [r[0] for r in again.collect()] == got


def test_rmse_is_null_when_a_prediction_is_missing(spark):
    df = spark.createDataFrame([(1.0, 2.0), (3.0, 3.0)], "y double, p double")
    assert abs(df.agg(rmse(F.col("y"), F.col("p"))).first()[0] - 0.5 ** 0.5) < 1e-12
    df2 = spark.createDataFrame([(1.0, 2.0), (3.0, None)], "y double, p double")
    assert df2.agg(rmse(F.col("y"), F.col("p"))).first()[0] is None


def test_split_fixed_keeps_the_remainder(spark):
    df = spark.createDataFrame([("a::b::c::d",), ("a",), ("",)], "s string")
    got = rows_of(df.select(*split_fixed("s", 3)))
    assert got == [("a", "b", "c::d"), ("a", "", ""), ("", "", "")]


def test_feature_columns(spark):
    df = spark.createDataFrame([("Ab Cd (1999)", "A|B")], "title string, genres string")
    got = df.select(title_length(), title_spaces(), genre_separators(), release_year(), is_multi_genre()).first()
    assert tuple(got) == (12, 2, 1, "1999", True)


def test_null_safe_semi_anti_and_lookup(spark):
    rows = spark.createDataFrame(
        [(1, 10, "x"), (1, 10, "x"), (2, None, "y"), (3, 30, None)], "user_id bigint, item_id bigint, t string"
    )
    known = spark.createDataFrame([(1, 10, "x"), (2, None, "z")], "user_id bigint, item_id bigint, t string")
    kept = sorted(rows_of(keep_known(rows, known, ["user_id", "item_id"])), key=str)
    assert kept == [(1, 10, "x"), (1, 10, "x"), (2, None, "y")]
    rest = rows_of(anti_join_all_columns(rows, known))
    assert sorted(rest, key=str) == [(2, None, "y"), (3, 30, None)]
    table = spark.createDataFrame([(None, 0.5), (10, 1.0)], "item_id bigint, effect double")
    got = sorted(rows_of(lookup(rows, table, "item_id", table_rows=2)), key=str)
    assert [r[-1] for r in got] == [1.0, 1.0, 0.5, None]


def test_written_tables_keep_partition_types_and_read_back_empty(spark, scratch):
    from reelfit.session import write_table

    # Made-up rows, partitioned by a boolean column.
    df = spark.createDataFrame([(1, True), (2, False)], "id long, flag boolean")
    back = write_table(df, f"{scratch}/flags", partition_by=["flag"])
    assert back.columns == ["id", "flag"] and dict(back.dtypes)["flag"] == "boolean"
    assert sorted(tuple(r) for r in back.filter("flag").collect()) == [(1, True)]
    empty = write_table(df.limit(0), f"{scratch}/empty", partition_by=["flag"])
    assert empty.count() == 0 and empty.columns == ["id", "flag"]
