"""Tables written as delivery files and read back."""

from table_helpers import assert_same, data_dir, rows_of

from reelfit.operators.export import export_tables
from reelfit.plans import deliveries
from reelfit.sources.lines import parse_lines


def test_rows_are_numbered_in_order_and_odd_ones_set_aside(spark, scratch):
    # Made-up rows; the last three films and the last two ratings cannot be read back as they are.
    ratings = [(2, 1, 3.5, 9), (1, 10, 4.0, 8), (1, 9, 0.5, 7), (3, 3, 3.25, 1), (4, None, 3.0, 1)]
    films = [(10, "B", "Drama"), (9, None, ""), (10, "A", None), (10, "A", None), (1, '"Up" é', "A|B")]
    films += [(5, "a::b", "C"), (6, "two\nlines", "C"), (7, "end", "C\r")]
    lines = export_tables(
        spark.createDataFrame(ratings, "user_id bigint, item_id bigint, rating double, ts bigint"),
        spark.createDataFrame(films, "item_id bigint, title string, genres string"),
        scratch,
    )
    got = {(r["file_name"], r["line_no"]): r["line"] for r in lines.collect()}
    want = {
        "ratings.dat": ["1::9::0.5::7", "1::10::4::8", "2::1::3.5::9"],
        "movies.dat": ['1::"Up" é::A|B', "9::::", "10::A::", "10::A::", "10::B::Drama"],
    }
    assert got == {(name, i): line for name, text in want.items() for i, line in enumerate(text, 1)}
    for name, text in want.items():
        assert [r["value"] for r in spark.read.text(f"{scratch}/{name}").coalesce(1).collect()] == text
        aside = spark.read.parquet(f"{scratch}/quarantine/{name}").count()
        assert aside + len(text) == len(ratings if name == "ratings.dat" else films)


def test_merged_tables_read_back_from_their_files(spark, scratch):
    folder = data_dir("sf0.001")
    lines = deliveries.export_merged_tables(spark, folder, scratch)
    back = parse_lines(lines.filter("file_name = 'ratings.dat'"), "ratings")
    assert_same(
        rows_of(back.select("user_id", "item_id", "rating", "ts")),
        rows_of(deliveries.merge_rating_deliveries(spark, folder).select("user_id", "item_id", "rating", "ts")),
    )
    order = [(r["user_id"], r["item_id"]) for r in back.orderBy("line_no").collect()]
    assert order == sorted(order)
    assert sorted(r["line_no"] for r in back.collect()) == list(range(1, len(order) + 1))
