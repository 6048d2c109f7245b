import datetime as dt
import io
import zipfile

from table_helpers import rows_of

from reelfit.plans import ingest
from reelfit.session import write_table

UTC = dt.timezone.utc


def _zip(members: dict[str, str]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, text in members.items():
            z.writestr(name, text)
    return buf.getvalue()


def _archives(spark, folder):
    # Made-up uploads: a normal one, an old folder name, one without catalogue,
    # a truncated one, and a repeat upload of the first an hour later.
    good = _zip({
        "export/ratings.dat": "1::10::4::900000000\n2::10::x::900000001\n1::10::4::900000000\n",
        "export/movies.dat": "﻿10::Title (1999)::A|B\r\ntt11::Bad::C\n",
        "export/README.txt": "made up\n",
    })
    old = _zip({"export-old/ratings.dat": "3::12::3.5::900000002", "export-old/movies.dat": "12::T (2000)::A\n"})
    no_movies = _zip({"export/ratings.dat": "4::10::5::900000003\n"})
    broken = good[: len(good) // 2]
    t0 = dt.datetime(2009, 1, 1, tzinfo=UTC)
    rows = [
        (1, "d-1.zip", t0, good),
        (2, "d-2.zip", t0 + dt.timedelta(minutes=1), old),
        (3, "d-3.zip", t0 + dt.timedelta(minutes=2), no_movies),
        (4, "d-4.zip", t0 + dt.timedelta(minutes=3), broken),
        (5, "d-1.zip", t0 + dt.timedelta(hours=1), good),
    ]
    df = spark.createDataFrame(rows, "archive_id bigint, file_name string, received_at timestamp, content binary")
    write_table(df, f"{folder}/archives.parquet")
    return folder


def test_archive_inventory_statuses(spark, scratch):
    folder = _archives(spark, scratch)
    got = {r[0]: (r[3], *r[4:]) for r in rows_of(ingest.archive_inventory(spark, folder))}
    assert got[1] == ("ok", 2, 1, 1, 1)
    assert got[2] == ("ok", 1, 0, 1, 0)
    assert got[3] == ("missing_movies", 1, 0, 0, 0)
    assert got[4] == ("unreadable", None, None, None, None)
    assert got[5] == ("repeat_upload", 2, 1, 1, 1)


def test_archive_ratings_skip_repeats(spark, scratch):
    folder = _archives(spark, scratch)
    got = sorted(rows_of(ingest.ingest_archive_ratings(spark, folder)))
    assert got == [
        ("d-1.zip", 1, 1, 10, 4.0, 900000000),
        ("d-1.zip", 3, 1, 10, 4.0, 900000000),
        ("d-2.zip", 1, 3, 12, 3.5, 900000002),
        ("d-3.zip", 1, 4, 10, 5.0, 900000003),
    ]
    movies = sorted(rows_of(ingest.ingest_archive_movies(spark, folder)))
    assert movies == [("d-1.zip", 1, 10, "Title (1999)", "A|B"), ("d-2.zip", 1, 12, "T (2000)", "A")]


def test_member_lines_keep_text(spark, scratch):
    folder = _archives(spark, scratch)
    lines = rows_of(ingest.archive_member_lines(spark, folder))
    first = sorted(r[1:] for r in lines if r[0] == 1)
    assert ("export/movies.dat", 1, "﻿10::Title (1999)::A|B\r") in first
    assert ("export/README.txt", 1, "made up") in first
    assert len([r for r in lines if r[0] == 1]) == 3 + 2 + 1
    assert {r[0] for r in lines} == {1, 2, 3, 5}


def test_incremental_ingest_skips_repeats_from_later_batches(spark, scratch):
    import os

    import pyarrow as pa
    import pyarrow.parquet as pq

    from reelfit.streaming import archives as stream

    folder = _archives(spark, f"{scratch}/all")
    table = pq.read_table(f"{folder}/archives.parquet").sort_by("archive_id")
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    pq.write_table(table.slice(0, 3), f"{landing}/archives-000.parquet", coerce_timestamps="us")
    stream.run_archive_stream(spark, landing, f"{scratch}/out", f"{scratch}/cp")
    pq.write_table(pa.Table.from_batches(table.slice(3).to_batches()), f"{landing}/archives-001.parquet", coerce_timestamps="us")
    stream.run_archive_stream(spark, landing, f"{scratch}/out", f"{scratch}/cp")
    typed, bad = stream.ingested_archive_ratings(spark, f"{scratch}/out")
    assert sorted(rows_of(typed)) == sorted(rows_of(ingest.ingest_archive_ratings(spark, folder)))
    assert [r[3] for r in rows_of(bad)] == ["bad_rating"]


def _zip_bytes(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for name, data in members.items():
            z.writestr(name, data)
    return buf.getvalue()


def test_chunked_members_give_the_lines_of_the_whole_text(spark):
    from reelfit.sources.archives import MEMBER_SCHEMA, member_lines, member_reader

    # Made-up member bytes: multi-byte characters, CRLF, a truncated UTF-8
    # sequence before a line feed, a line longer than a chunk, no final line
    # feed, and an empty member.
    members = {
        "x/a.dat": "é€ line one\r\nzwei::ü\n\n".encode() + b"bad \xe2\x82\nlast without feed",
        "x/b.dat": b"long " + b"y" * 40 + b"\nshort\n",
        "x/empty.dat": b"",
    }
    content = _zip_bytes(members)
    df = spark.createDataFrame([(7, "a.zip", content)], "archive_id bigint, file_name string, content binary")
    chunked = df.mapInArrow(member_reader(chunk_bytes=5), MEMBER_SCHEMA)
    assert chunked.filter("member = 'x/a.dat'").count() > 3
    got = sorted(rows_of(member_lines(chunked).select("member", "line_no", "line")))
    want = []
    for name, data in members.items():
        text = data.decode("utf-8", errors="replace")
        pieces = text.split("\n")
        if text.endswith("\n"):
            pieces = pieces[:-1]
        if text == "":
            pieces = []
        want += [(name, i + 1, line) for i, line in enumerate(pieces)]
    assert got == sorted(want)
    present = {r[0] for r in rows_of(chunked.select("member"))}
    assert present == set(members)


def test_damaged_member_leaves_the_others_readable(spark, scratch):
    # A made-up archive whose README is corrupted in place.
    content = _zip({"export/ratings.dat": "1::10::4::900000000\n", "export/movies.dat": "10::T::A\n", "export/README.txt": "made up text"})
    damaged = content.replace(b"made up text", b"made up TEXT")
    t0 = dt.datetime(2009, 1, 1, tzinfo=UTC)
    rows = [(1, "d-1.zip", t0, damaged), (2, "d-2.zip", t0, b"no zip")]
    df = spark.createDataFrame(rows, "archive_id bigint, file_name string, received_at timestamp, content binary")
    write_table(df, f"{scratch}/archives.parquet")
    lines = {tuple(r) for r in rows_of(ingest.archive_member_lines(spark, scratch))}
    assert {r[1] for r in lines} == {"export/ratings.dat", "export/movies.dat"}
    assert {r[0]: r[3] for r in rows_of(ingest.archive_inventory(spark, scratch))} == {1: "ok", 2: "unreadable"}


def test_lines_are_split_in_linear_time(spark):
    from reelfit.sources.archives import MEMBER_SCHEMA, member_lines

    text = "1::10::4::900000000\n" * 300_000
    members = spark.createDataFrame([(1, "a.zip", True, "x/ratings.dat", 1, text)], MEMBER_SCHEMA)
    last = member_lines(members).selectExpr("count(*)", "max(line_no)").first()
    assert tuple(last) == (300_000, 300_000)
