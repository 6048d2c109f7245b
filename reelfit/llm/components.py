"""Connected components of a graph held in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfit.llm.tables import Steps
from reelfit.session import write_observed


def connected_components(links: DataFrame, steps: Steps) -> DataFrame:
    """The smallest id that each linked id can reach: (id, component).

    ``links`` has columns a and b (bigint, not null); ids without a link to
    another id are not in the result.  Each round hooks every id to its smallest
    neighbour, follows the hooks to their roots and replaces the ids of the
    links by the roots; the rounds needed grow with the logarithm of the ids.
    """
    links = steps.write(links.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    found = None
    while not links.isEmpty():
        ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        roots = steps.write(
            ends.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("b")).select("id", F.least("id", "b").alias("root")),
            "hooks",
        )
        moved = 1
        while moved:
            up = roots.select(F.col("id").alias("root"), F.col("root").alias("next"))
            followed = roots.join(up, "root").select("id", F.col("next").alias("root"), (F.col("next") != F.col("root")).alias("moved"))
            steps.count += 1
            followed, seen = write_observed(
                followed, f"{steps.folder}/{steps.count:03d}-roots", moved=F.count_if(F.col("moved"))
            )
            roots, moved = followed.select("id", "root"), seen["moved"]
        if found is None:
            found = roots.withColumnRenamed("root", "component")
        else:
            later = roots.select(F.col("id").alias("component"), "root")
            found = found.join(later, "component", "left").select("id", F.coalesce("root", "component").alias("component"))
        a, b = (roots.select(F.col("id").alias(x), F.col("root").alias(f"root_{x}")) for x in "ab")
        merged = links.join(a, "a").join(b, "b").filter("root_a <> root_b")
        links = steps.write(
            merged.select(F.least("root_a", "root_b").alias("a"), F.greatest("root_a", "root_b").alias("b")).distinct(), "links"
        )
    if found is None:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return steps.write(found, "components")
