"""Delimited line deliveries: ``user::item::rating::ts`` and ``item::title::genres``.

A delivery is a table of (file_name, line_no, line).  Parsing is a set of
built-in column expressions, so it runs inside Spark's generated code with no
Python on the executors.  Every line gets exactly one outcome: a typed row, or
a quarantine row that keeps the raw line and the reason it was rejected.

Rating lines parse when, after one trailing carriage return is dropped, they
split at ``::`` into exactly four fields which, trimmed of surrounding spaces,
are: user and item as decimal digits, a rating written with ``.`` as decimal
mark that lies on the 0.5-step scale, and a time in decimal digits.

Catalogue lines parse when, after a leading byte-order mark and one trailing
carriage return are dropped, the text before the first ``::`` is decimal
digits.  The line splits into at most three fields, the last keeping any
further ``::``; title and genres are kept as they are (quotes are text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelfit.functions.text import FIELD_DELIMITER
from reelfit.sources.tables import on_scale

LINE_COLUMNS = ("file_name", "line_no", "line")
RATING_LINE_COLUMNS = ("file_name", "line_no", "user_id", "item_id", "rating", "ts")
MOVIE_LINE_COLUMNS = ("file_name", "line_no", "item_id", "title", "genres")
QUARANTINE_COLUMNS = ("file_name", "line_no", "line", "reason")

# \A and \z: unlike ^ and $, they do not pass over a final line break.
DIGITS = r"\A[0-9]+\z"
# A decimal number with '.' as mark: '4', '4.0', '4.', '.5'.
DECIMAL = r"\A([0-9]+\.?[0-9]*|\.[0-9]+)\z"
BYTE_ORDER_MARK = "\ufeff"


def drop_trailing_cr(line: Column) -> Column:
    """Remove one carriage return at the end of the line."""
    return F.regexp_replace(line, r"\r\z", "")


def _field(parts: Column, i: int) -> Column:
    return F.trim(F.get(parts, i))


def parse_rating_line(line: Column) -> Column:
    """A struct (user_id, item_id, rating, ts, reason); reason is null for a good line."""
    text = drop_trailing_cr(line)
    parts = F.split(text, FIELD_DELIMITER, -1)
    user, item, rating, ts = (_field(parts, i) for i in range(4))
    user_id = F.when(user.rlike(DIGITS), user.try_cast("bigint"))
    item_id = F.when(item.rlike(DIGITS), item.try_cast("bigint"))
    value = F.when(rating.rlike(DECIMAL), rating.try_cast("double"))
    when = F.when(ts.rlike(DIGITS), ts.try_cast("bigint"))
    reason = (
        F.when(text == "", "empty")
        .when(F.size(parts) != 4, "field_count")
        .when(user_id.isNull(), "bad_user")
        .when(item_id.isNull(), "bad_item")
        .when(value.isNull(), "bad_rating")
        .when(~on_scale(value), "off_scale")
        .when(when.isNull(), "bad_ts")
    )
    return F.struct(
        user_id.alias("user_id"),
        item_id.alias("item_id"),
        value.alias("rating"),
        when.alias("ts"),
        reason.alias("reason"),
    )


def parse_movie_line(line: Column) -> Column:
    """A struct (item_id, title, genres, reason); reason is null for a good line."""
    text = drop_trailing_cr(F.regexp_replace(line, "^" + BYTE_ORDER_MARK, ""))
    parts = F.split(text, FIELD_DELIMITER, 3)
    head = F.get(parts, 0)
    item_id = F.when(head.rlike(DIGITS), head.try_cast("bigint"))
    reason = F.when(text == "", "empty").when(item_id.isNull(), "bad_id")
    return F.struct(
        item_id.alias("item_id"),
        F.coalesce(F.get(parts, 1), F.lit("")).alias("title"),
        F.coalesce(F.get(parts, 2), F.lit("")).alias("genres"),
        reason.alias("reason"),
    )


def parse_lines(lines: DataFrame, kind: str) -> DataFrame:
    """Parse every line once: the input columns plus the typed fields and ``reason``.

    ``kind`` is 'ratings' or 'movies'.  Extra input columns are kept in front.
    """
    parser = {"ratings": parse_rating_line, "movies": parse_movie_line}[kind]
    return lines.withColumn("__p", parser(F.col("line"))).select(
        *lines.columns, "__p.*"
    )


def outcome() -> Column:
    """'typed' for a line that parsed, 'quarantine' for one that did not."""
    return F.when(F.col("reason").isNull(), "typed").otherwise("quarantine")


def typed_rows(parsed: DataFrame, kind: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """The lines that parsed, with the typed columns of ``kind``."""
    cols = RATING_LINE_COLUMNS if kind == "ratings" else MOVIE_LINE_COLUMNS
    return parsed.filter(F.col("reason").isNull()).select(*keep, *cols)


def quarantined_rows(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The lines that did not parse, with the raw line and the reason."""
    return parsed.filter(F.col("reason").isNotNull()).select(*keep, *QUARANTINE_COLUMNS)
