"""Features derived from a film's title and genre string.

Each feature is defined once, as a Spark SQL expression over the columns
``title`` and ``genres``; the Column helpers wrap the same text.  All of them
are built-in functions, so they run inside Spark's generated code.  A null
input gives a null feature.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GENRE_SEPARATOR = "|"
FIELD_DELIMITER = "::"

# Feature name -> SQL expression over title and genres.
#   title_len:      characters (code points) of the title, year suffix included
#   title_spaces:   count of U+0020 spaces in the title (not words)
#   genre_seps:     count of '|' in the genre string
#   year:           the four characters ending just before the title's last one,
#                   as text and unvalidated ('A (1999) ' gives '999)', 'abcd' gives 'abc')
#   is_multi_genre: the genre string lists more than one genre
FEATURE_SQL = {
    "title_len": "CAST(length(title) AS INT)",
    "title_spaces": "CAST(regexp_count(title, ' ') AS INT)",
    "genre_seps": "CAST(regexp_count(genres, '[|]') AS INT)",
    "year": "substring(title, -5, 4)",
    "is_multi_genre": "contains(genres, '|')",
}
FEATURE_COLUMNS = ("title_len", "title_spaces", "genre_seps", "year")


def feature_exprs(prefix: str = "", names=tuple(FEATURE_SQL)) -> list[str]:
    """``expr AS name`` items for a SELECT, over columns qualified by ``prefix``."""
    items = []
    for name in names:
        expr = FEATURE_SQL[name]
        if prefix:
            expr = expr.replace("title", f"{prefix}.title").replace("genres", f"{prefix}.genres")
        items.append(f"{expr} AS {name}")
    return items


def feature_select_list(prefix: str = "", names=tuple(FEATURE_SQL)) -> str:
    """The items of :func:`feature_exprs` joined for a SQL select list."""
    return ", ".join(feature_exprs(prefix, names))


def _feature(name: str, title: Column | str, genres: Column | str) -> Column:
    frame_cols = {"title": title, "genres": genres}
    expr = FEATURE_SQL[name]
    for col_name, value in frame_cols.items():
        if isinstance(value, str) and value != col_name:
            expr = expr.replace(col_name, value)
    return F.expr(expr)


def title_length(title: str = "title") -> Column:
    return _feature("title_len", title, "genres")


def title_spaces(title: str = "title") -> Column:
    return _feature("title_spaces", title, "genres")


def genre_separators(genres: str = "genres") -> Column:
    return _feature("genre_seps", "title", genres)


def release_year(title: str = "title") -> Column:
    return _feature("year", title, "genres")


def is_multi_genre(genres: str = "genres") -> Column:
    return _feature("is_multi_genre", "title", genres)


def split_fixed(text: Column | str, parts: int, delimiter: str = FIELD_DELIMITER) -> list[Column]:
    """Split into exactly ``parts`` fields; the last keeps any further delimiters.

    Missing fields are empty strings, and no quote handling is applied.
    """
    col = F.col(text) if isinstance(text, str) else text
    pieces = F.split(col, re.escape(delimiter), parts)
    return [F.coalesce(F.get(pieces, i), F.lit("")) for i in range(parts)]


def with_item_features(catalogue: DataFrame) -> DataFrame:
    """Add title_len, title_spaces, genre_seps, year and is_multi_genre."""
    return catalogue.selectExpr("*", *feature_exprs())
