"""Ingestion jobs: line deliveries, zip archives, merges and the unified fact table.

Every job writes its tables in a fresh run folder below the session's shared
folder and returns the main table read back.  Parsing writes one table
partitioned by ``outcome`` ('typed' or 'quarantine'), so each input line is
read and parsed once and lands in exactly one partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfit.operators.merge import merge_rating_pairs, upsert_latest
from reelfit.operators.stored import Store
from reelfit.session import run_folder, write_table
from reelfit.sources.archives import (
    CATALOGUE_MEMBER,
    RATING_MEMBER,
    archive_members,
    first_uploads,
    is_top_member,
    member_lines,
    read_archives,
    upload_flags,
)
from reelfit.sources.lines import (
    outcome,
    MOVIE_LINE_COLUMNS,
    QUARANTINE_COLUMNS,
    RATING_LINE_COLUMNS,
    parse_lines,
)
from reelfit.sources.tables import RATING_COLUMNS, read_table, read_usable_ratings


def write_parsed(parsed: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write parsed lines partitioned by outcome; return (typed, quarantine) read back."""
    table = write_table(parsed.withColumn("outcome", outcome()), path, partition_by=["outcome"])
    return table.filter(F.col("outcome") == "typed"), table.filter(F.col("outcome") == "quarantine")


def parse_delivery(spark: SparkSession, data_dir: str, name: str, kind: str, work: str):
    lines = read_table(spark, data_dir, name).select("file_name", "line_no", "line")
    return write_parsed(parse_lines(lines, kind), f"{work}/parsed")


def ingest_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ratings from delivered ``user::item::rating::ts`` lines.

    Unparsable lines go to the quarantine partition with their reason.
    """
    typed, _ = parse_delivery(spark, data_dir, "rating_lines", "ratings", run_folder(spark, "rating_lines"))
    return typed.select(*RATING_LINE_COLUMNS)


def rating_lines_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating lines that do not parse, with file_name, line_no, line and reason."""
    _, bad = parse_delivery(spark, data_dir, "rating_lines", "ratings", run_folder(spark, "rating_lines"))
    return bad.select(*QUARANTINE_COLUMNS)


def ingest_movie_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed catalogue rows from delivered ``item::title::genres`` lines."""
    typed, _ = parse_delivery(spark, data_dir, "movie_lines", "movies", run_folder(spark, "movie_lines"))
    return typed.select(*MOVIE_LINE_COLUMNS)


def catalogue_from_lines_latest(spark: SparkSession, data_dir: str, store: Store | None = None) -> DataFrame:
    """One current catalogue row per item: its last line in delivery order.

    Delivery order is file_name, then line_no.  The lines are merged into the table
    ``catalogue_lines`` of ``store`` (by default a new one), which keeps the last line of
    each item over all deliveries.
    """
    work = run_folder(spark, "catalogue_latest")
    typed, _ = parse_delivery(spark, data_dir, "movie_lines", "movies", work)

    def last_lines(current: DataFrame | None, lines: DataFrame) -> DataFrame:
        return upsert_latest(current, lines, ["item_id"], ["file_name", "line_no"])

    store = store or Store(spark, f"{work}/store")
    merged = store.take_in("catalogue_lines", typed.select(*MOVIE_LINE_COLUMNS), ["item_id"], last_lines)
    return merged.select(*MOVIE_LINE_COLUMNS)


def latest_rating_per_pair(spark: SparkSession, data_dir: str, store: Store | None = None) -> DataFrame:
    """The latest rating of each user for each item, with the pair's row count.

    Only usable rows with a time take part; among rows tied on time the greatest rating
    wins.  The ratings are merged into the table ``latest_ratings`` of ``store`` (by default a
    new one), keyed by user_id and item_id.
    """
    store = store or Store(spark, f"{run_folder(spark, 'latest_pair')}/store")
    rows = read_usable_ratings(spark, data_dir).filter(F.col("ts").isNotNull())
    return store.take_in("latest_ratings", rows, ["user_id", "item_id"], merge_rating_pairs)


# ------------------------------------------------------------------ archives
def archive_member_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of every member of every readable archive, repeat uploads included."""
    lines = member_lines(archive_members(read_archives(spark, data_dir)))
    return lines.select("archive_id", "member", "line_no", "line")


def _archive_inputs(spark: SparkSession, data_dir: str, work: str):
    archives = read_archives(spark, data_dir)
    flags = write_table(upload_flags(archives), f"{work}/uploads")
    n_flags = flags.count()
    members = write_table(archive_members(first_uploads(archives, flags, n_flags)), f"{work}/members")
    damaged = F.col("member").isNotNull() & F.col("text").isNull()
    unreadable = members.filter(~F.col("readable") | damaged).select("archive_id", "file_name", "member")
    write_table(unreadable, f"{work}/unreadable")
    return flags, members


def ingest_archive_member(spark: SparkSession, data_dir: str, member: str, kind: str, work: str):
    """(typed, quarantined) lines of one member of each first upload, with their archive_id."""
    _, members = _archive_inputs(spark, data_dir, work)
    chosen = members.filter(is_top_member(F.col("member"), member))
    lines = member_lines(chosen).select("archive_id", "file_name", "line_no", "line")
    return write_parsed(parse_lines(lines, kind), f"{work}/parsed")


def ingest_archive_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ratings from the ratings.dat member of each first upload.

    Repeat uploads are skipped, unreadable archives and members are recorded, and lines
    that do not parse are quarantined with their archive and line number.
    """
    typed, _ = ingest_archive_member(spark, data_dir, RATING_MEMBER, "ratings", run_folder(spark, "archive_ratings"))
    return typed.select(*RATING_LINE_COLUMNS)


def ingest_archive_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed catalogue rows from the movies.dat member of each first upload."""
    typed, _ = ingest_archive_member(spark, data_dir, CATALOGUE_MEMBER, "movies", run_folder(spark, "archive_movies"))
    return typed.select(*MOVIE_LINE_COLUMNS)


def archive_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """One status and line-count row per archive, for delivery monitoring.

    Status is the first that applies: unreadable, repeat_upload,
    missing_ratings, missing_movies, ok.  Line counts come from the content,
    so a repeat upload reports the counts of the archive it repeats.
    """
    work = run_folder(spark, "archive_inventory")
    archives = read_archives(spark, data_dir)
    flags = write_table(upload_flags(archives), f"{work}/uploads")
    members = write_table(archive_members(archives), f"{work}/members")
    lines = member_lines(
        members.filter(
            is_top_member(F.col("member"), RATING_MEMBER) | is_top_member(F.col("member"), CATALOGUE_MEMBER)
        )
    )
    is_ratings = is_top_member(F.col("member"), RATING_MEMBER)
    rating_parse = parse_lines(lines.filter(is_ratings), "ratings").select("archive_id", "member", "reason")
    movie_parse = parse_lines(lines.filter(~is_ratings), "movies").select("archive_id", "member", "reason")
    counts = (
        rating_parse.unionByName(movie_parse)
        .withColumn("kind", F.when(is_ratings, "rating").otherwise("movie"))
        .groupBy("archive_id")
        .agg(
            F.count_if((F.col("kind") == "rating") & F.col("reason").isNull()).alias("good_rating_lines"),
            F.count_if((F.col("kind") == "rating") & F.col("reason").isNotNull()).alias("bad_rating_lines"),
            F.count_if((F.col("kind") == "movie") & F.col("reason").isNull()).alias("good_movie_lines"),
            F.count_if((F.col("kind") == "movie") & F.col("reason").isNotNull()).alias("bad_movie_lines"),
        )
    )
    usable = members.withColumn("member", F.when(F.col("text").isNotNull(), F.col("member")))
    presence = usable.groupBy("archive_id").agg(
        F.bool_or(F.col("readable")).alias("readable"),
        F.bool_or(F.coalesce(is_top_member(F.col("member"), RATING_MEMBER), F.lit(False))).alias("has_ratings"),
        F.bool_or(F.coalesce(is_top_member(F.col("member"), CATALOGUE_MEMBER), F.lit(False))).alias("has_movies"),
    )
    joined = flags.join(presence, "archive_id", "left").join(counts, "archive_id", "left")
    readable = F.coalesce(F.col("readable"), F.lit(True))
    status = (
        F.when(~readable, "unreadable")
        .when(F.col("repeat_upload"), "repeat_upload")
        .when(~F.coalesce(F.col("has_ratings"), F.lit(False)), "missing_ratings")
        .when(~F.coalesce(F.col("has_movies"), F.lit(False)), "missing_movies")
        .otherwise("ok")
    )
    count_cols = ["good_rating_lines", "bad_rating_lines", "good_movie_lines", "bad_movie_lines"]
    return joined.select(
        "archive_id",
        "file_name",
        "received_at",
        status.alias("status"),
        *[F.when(readable, F.coalesce(F.col(c), F.lit(0))).cast("bigint").alias(c) for c in count_cols],
    )


# ------------------------------------------------------------------ fact table
def unified_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ratings of the table, the line deliveries and the archives, appended.

    Each row is labelled with its source; rows are never merged, so repeats
    within and across sources stay.
    """
    work = run_folder(spark, "unified")
    table_rows = read_usable_ratings(spark, data_dir).select(
        F.lit("table").alias("source"),
        F.lit(None).cast("string").alias("file_name"),
        F.lit(None).cast("bigint").alias("line_no"),
        *RATING_COLUMNS,
    )
    lines, _ = parse_delivery(spark, data_dir, "rating_lines", "ratings", f"{work}/lines")
    archived, _ = ingest_archive_member(spark, data_dir, RATING_MEMBER, "ratings", f"{work}/archives")
    parts = [table_rows]
    for source, typed in (("lines", lines), ("archive", archived)):
        parts.append(typed.select(F.lit(source).alias("source"), *RATING_LINE_COLUMNS))
    combined = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return write_table(combined, f"{work}/ratings", partition_by=["source"]).select(
        "source", "file_name", "line_no", *RATING_COLUMNS
    )


__all__ = [
    "archive_inventory",
    "archive_member_lines",
    "catalogue_from_lines_latest",
    "ingest_archive_movies",
    "ingest_archive_ratings",
    "ingest_movie_lines",
    "ingest_rating_lines",
    "latest_rating_per_pair",
    "rating_lines_quarantine",
    "unified_ratings",
]
