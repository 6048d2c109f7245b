"""Stored tables that deliveries are merged into, in versions that appear as a whole.

A store is a folder.  Each of its tables is kept in parts by a hash of its keys.  Merging a
delivery rewrites only the parts that the delivery's keys fall into, and moves only the rows
whose key values all occur in the delivery; a new version lists
the new parts beside the untouched ones.  Several tables, and a model fitted on them, can
be published as one version, with a single small file.  So a reader always sees a complete
version, and a run that stops midway changes nothing.

One writer at a time is assumed.  Parts of older versions stay where they are.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelfit.operators.relational import fits_broadcast, lookup
from reelfit.session import write_measured, write_table

# Rows of one part when a table is created.
ROWS_PER_PART = 4_000_000


class Store:
    """The tables and models stored below ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    # ---------------------------------------------------------------- versions
    def latest(self) -> tuple[int, dict]:
        """Number and content of the latest version; 0 and nothing before the first."""
        try:
            versions = self.spark.read.text(f"{self.path}/versions")
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err):
                return 0, {}
            raise
        row = versions.orderBy(F.desc("version")).first()
        return (int(row["version"]), json.loads(row["value"])) if row else (0, {})

    def publish(self, **content) -> int:
        """Make a new version: the latest one with ``content`` in place of its namesakes."""
        number, known = self.latest()
        line = self.spark.createDataFrame([(json.dumps(known | content),)], "value string")
        line.coalesce(1).write.mode("overwrite").text(f"{self.path}/versions/version={number + 1}")
        return number + 1

    def read(self, name: str) -> DataFrame:
        """Table ``name`` of the latest version."""
        return self.rows(self.latest()[1][name])

    def take_in(self, name: str, delivery: DataFrame, keys: list[str], combine: Callable) -> DataFrame:
        """Publish table ``name`` with ``delivery`` merged in, and return it.

        ``combine`` is as for :meth:`merge`; its first argument is None for a new table.
        """
        table = self.latest()[1].get(name)
        if table is None:
            first = write_table(combine(None, delivery), f"{self.path}/first/{uuid.uuid4().hex}")
            table = self.create(first, keys)
        else:
            table = self.merge(table, delivery, combine)
        self.publish(**{name: table})
        return self.read(name)

    # ------------------------------------------------------------------ tables
    def create(
        self, df: DataFrame, keys: list[str], rows_per_part: int = ROWS_PER_PART, reduce: Callable | None = None
    ) -> dict:
        """Write ``df``, which is read twice, in parts and return its entry for :meth:`publish`.

        ``reduce`` gets the rows as dealt to their parts, and the columns to group them by; it
        returns the rows to keep, so that they are moved once for both.
        """
        table = {"keys": keys, "n_parts": df.count() // rows_per_part + 1, "schema": df.schema.jsonValue(), "parts": {}}
        dealt = self._dealt(table, df)
        return self._written(table, reduce(dealt, ["__part", *keys]) if reduce else dealt)

    def rows(self, table: dict, parts: list[str] | None = None) -> DataFrame:
        """The rows of an entry, or of some of its parts."""
        schema = StructType.fromJson(table["schema"])
        paths = [path for part, path in table["parts"].items() if parts is None or part in parts]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def merge(self, table: dict, delivery: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame]) -> dict:
        """Merge ``delivery`` into an entry and return the new entry, not yet published.

        ``combine`` gets the present rows that share keys with the delivery, perhaps with others,
        and the delivery; it returns their new rows and must keep to the keys it is given.
        """
        touched = delivery.select(self._part(table).cast("string").alias("part")).distinct().collect()
        if not touched:
            return table
        rows, reached = self._reached(table, self.rows(table, [r["part"] for r in touched]), delivery)
        columns = StructType.fromJson(table["schema"]).names
        changed = self._dealt(table, combine(rows.filter(reached).select(*columns), delivery))
        others = rows.filter(~reached).select(*columns).withColumn("__part", self._part(table))
        return self._written(table, others.unionByName(changed))

    def _reached(self, table: dict, rows: DataFrame, delivery: DataFrame) -> tuple[DataFrame, Column]:
        """``rows``, with marks, and a condition true for all that share their keys with ``delivery``.

        Each key column is looked up on its own, as its values are far fewer than whole keys.
        """
        reached = F.lit(True)
        for i, key in enumerate(table["keys"]):
            values, n, _ = write_measured(delivery.select(key).distinct(), f"{self.path}/keys/{uuid.uuid4().hex}")
            if fits_broadcast(n):
                rows = lookup(rows, values.withColumn(f"__known_{i}", F.lit(True)), key, n)
                reached = reached & (F.col(key).isNull() | F.col(f"__known_{i}").isNotNull())
        return rows, reached

    @staticmethod
    def _part(table: dict):
        return F.pmod(F.xxhash64(*table["keys"]), F.lit(table["n_parts"])).cast("int")

    def _dealt(self, table: dict, df: DataFrame) -> DataFrame:
        return df.withColumn("__part", self._part(table)).repartition("__part")

    def _written(self, table: dict, df: DataFrame) -> dict:
        folder = f"{self.path}/parts/{uuid.uuid4().hex}"
        df.write.partitionBy("__part").parquet(folder)
        parts = self.spark.read.schema("__part int").parquet(folder).distinct().collect()
        new = {str(r["__part"]): f"{folder}/__part={r['__part']}" for r in parts}
        return table | {"parts": table["parts"] | new}
