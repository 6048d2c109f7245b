from table_helpers import rows_of

from reelfit.sources.lines import parse_lines, quarantined_rows, typed_rows

# Made-up delivery lines covering the faults of real deliveries.
RATING_LINES = [
    ("r.dat", 1, "1::10::4::900000000"),
    ("r.dat", 2, "2::10::4.0::900000001\r"),
    ("r.dat", 3, " 3 :: 11 :: 0.5 :: 900000002 "),
    ("r.dat", 4, ""),
    ("r.dat", 5, "4\t10\t4\t900000003"),
    ("r.dat", 6, "5::10::4"),
    ("r.dat", 7, "5::10::4::900000004::web"),
    ("r.dat", 8, "6::x123::4::900000005"),
    ("r.dat", 9, "7::10::NA::900000006"),
    ("r.dat", 10, "8::10::3,5::900000007"),
    ("r.dat", 11, "9::10::5.5::900000008"),
    ("r.dat", 12, "#" + "=" * 300),
    ("r.dat", 13, "1::10::4::900000000"),
    ("r.dat", 14, "10::12::3.5::abc"),
]

MOVIE_LINES = [
    ("m.dat", 1, "\ufeff1::\"Quoted\" Tale (1999)::A|B"),
    ("m.dat", 2, "2::Odd::Name (2000)::C"),
    ("m.dat", 3, "3::Short"),
    ("m.dat", 4, "007::Lead Zero (2001)::D\r"),
    ("m.dat", 5, "tt0042::Prefixed (2002)::E"),
    ("m.dat", 6, ""),
    ("m.dat", 7, "8::Empty Genres (2003)::"),
]


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_rating_lines_parse_or_quarantine(spark):
    parsed = parse_lines(_lines(spark, RATING_LINES), "ratings").cache()
    good = {r[1]: r for r in rows_of(typed_rows(parsed, "ratings"))}
    bad = {r[1]: r[3] for r in rows_of(quarantined_rows(parsed))}
    assert sorted(good) == [1, 2, 3, 13]
    assert good[1][2:] == (1, 10, 4.0, 900000000)
    assert good[2][2:] == (2, 10, 4.0, 900000001)
    assert good[3][2:] == (3, 11, 0.5, 900000002)
    assert bad == {
        4: "empty", 5: "field_count", 6: "field_count", 7: "field_count", 8: "bad_item",
        9: "bad_rating", 10: "bad_rating", 11: "off_scale", 12: "field_count", 14: "bad_ts",
    }
    assert set(good) | set(bad) == {r[1] for r in RATING_LINES}
    assert not set(good) & set(bad)


def test_movie_lines_keep_text_as_is(spark):
    parsed = parse_lines(_lines(spark, MOVIE_LINES), "movies").cache()
    good = {r[1]: r[2:] for r in rows_of(typed_rows(parsed, "movies"))}
    bad = {r[1]: r[3] for r in rows_of(quarantined_rows(parsed))}
    assert good[1] == (1, '"Quoted" Tale (1999)', "A|B")
    assert good[2] == (2, "Odd", "Name (2000)::C")
    assert good[3] == (3, "Short", "")
    assert good[4] == (7, "Lead Zero (2001)", "D")
    assert good[7] == (8, "Empty Genres (2003)", "")
    assert bad == {5: "bad_id", 6: "empty"}


def test_only_one_carriage_return_is_dropped(spark):
    from pyspark.sql import functions as F

    from reelfit.sources.lines import parse_movie_line, parse_rating_line

    # Made-up lines with doubled and inner carriage returns.
    lines = spark.createDataFrame([("1::2::3.5::99\r",), ("1::2::3.5::99\r\r",), ("1\r::2::3.5::99",)], "line string")
    assert [r[0] for r in rows_of(lines.select(parse_rating_line(F.col("line"))["reason"]))] == [None, "bad_ts", "bad_user"]
    films = spark.createDataFrame([("12::T::A\r\r",), ("12\r::T::A",)], "line string")
    parsed = rows_of(films.select(parse_movie_line(F.col("line")).alias("p")).select("p.genres", "p.reason"))
    assert parsed == [("A\r", None), ("A", "bad_id")]
