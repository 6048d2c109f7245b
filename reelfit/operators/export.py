"""Ratings and films written as delivery files, ``ratings.dat`` and ``movies.dat``.

A file is a folder of text parts whose names are in line order, so that reading them one after
the other gives the file.  A row whose line would not be read back as the same row, such as a
film with ``::`` in its title, is set aside instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelfit.functions.text import FIELD_DELIMITER
from reelfit.operators.relational import number_rows
from reelfit.session import write_table
from reelfit.sources.lines import LINE_COLUMNS, parse_movie_line, parse_rating_line
from reelfit.sources.tables import CATALOGUE_COLUMNS, RATING_COLUMNS


def _as_text(df: DataFrame, column: str) -> Column:
    """The value as a line holds it: null as nothing, numbers without needless zeros."""
    text = F.col(column).cast("string")
    if dict(df.dtypes)[column] == "double":
        text = F.regexp_replace(text, r"\.0\z", "")
    return F.coalesce(text, F.lit(""))


def _export(rows: DataFrame, columns: list[str], order: list[str], parse: Callable, name: str, folder: str) -> DataFrame:
    # concat_ws takes the delimiter as plain text.  Lines are longer than the values they are
    # made of, so only values are stored and moved.
    line = F.concat_ws(FIELD_DELIMITER, *[_as_text(rows, c) for c in columns])
    checked = rows.select(*columns, line.alias("line")).withColumn("read", parse(F.col("line")))
    same = F.col("read.reason").isNull() & ~F.col("line").rlike(r"[\r\n]")
    for column, kind in rows.select(*columns).dtypes:
        value = F.coalesce(column, F.lit("")) if kind == "string" else F.col(column)
        same = same & value.eqNullSafe(F.col(f"read.{column}"))
    checked = write_table(checked.select(*columns, same.alias("same")), f"{folder}/steps/{name}")
    aside = checked.filter("not same").select(F.lit(name).alias("file_name"), line.alias("line"))
    aside.write.parquet(f"{folder}/quarantine/{name}")
    kept = checked.filter("same").select(*columns)
    numbered, _ = number_rows(kept, [*order, line], "line_no", f"{folder}/steps/{name}_numbered")
    ordered = numbered.repartitionByRange("line_no").sortWithinPartitions("line_no")
    ordered.select(line.alias("line")).write.text(f"{folder}/{name}")
    return numbered.select(F.lit(name).alias("file_name"), "line_no", line.alias("line")).select(*LINE_COLUMNS)


def export_tables(ratings: DataFrame, catalogue: DataFrame, folder: str) -> DataFrame:
    """Write both tables below ``folder`` and return all lines: file_name, line_no (from 1), line.

    Ratings are in the order of user_id and item_id, films in that of item_id; equal ones in
    that of their lines.  Rows that would not read back are in ``quarantine``.
    """
    lines = _export(ratings, list(RATING_COLUMNS), ["user_id", "item_id"], parse_rating_line, "ratings.dat", folder)
    return lines.unionByName(
        _export(catalogue, list(CATALOGUE_COLUMNS), ["item_id"], parse_movie_line, "movies.dat", folder)
    )
