"""Near-duplicate vectors by an exact metric range join.

Vectors of one label are compared by cosine.  On the unit sphere a least cosine
is a greatest distance r, so finding partners is a range join in a metric space:

1. Equal vectors are joined into one class first.
2. Some vectors of each label serve as pivots.  Every vector belongs to the cell
   of its nearest pivot, its home.
3. A vector also visits each other cell that can hold a partner: by the triangle
   inequality, one whose pivot is at most 2r farther than its own pivot, and at
   most r farther than that cell's farthest resident.
4. Cells are joined independently, residents against residents and visitors.  All
   partners of a vector are present in its home cell, so its links are counted
   there, once each.

A crowded cell is cut into tiles that are joined in different tasks.  A task
returns one row per resident, whatever the number of links.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfit.llm.components import connected_components
from reelfit.llm.tables import Steps
from reelfit.sources.tables import read_table

LEAST_COSINE = 0.98
# Vectors for each pivot, pivots of one label at most (they are broadcast), and rows of a tile.
CELL_ROWS = 2_000
MAX_PIVOTS = 256
TILE_ROWS = 2_000
# Distances are compared with this much room for rounding; the cosine itself decides.
SLACK = 1e-6


def unit_rows(vectors) -> np.ndarray:
    """Vectors of one length as unit vectors, in double precision."""
    rows = np.stack([np.asarray(v, np.float64) for v in vectors])
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # no overflow in the squares
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def distances(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * rows @ others.T, 0))


def usable(vector) -> F.Column:
    """True for vectors that have a direction: finite components, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def link_vectors(vectors: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """Link ``vectors`` (vec_id, embedding, label) of equal label and cosine >= ``least_cosine``.

    Returns one row per vector: vec_id, n_links (other vectors linked directly),
    component_id (the smallest vec_id reachable by links, itself included) and
    kept (vec_id = component_id).  A vector links with nothing if its label is
    null, or if it is null, empty or zero, or has a null or non-finite component;
    vectors of different lengths never link.  Equal vectors are linked.  Rows
    without a vec_id are left out; other columns are not read.
    """
    reach = float(np.sqrt(2 - 2 * least_cosine)) + SLACK
    steps = Steps(vectors.sparkSession, "vector-dedup")
    vectors = vectors.filter(F.col("vec_id").isNotNull()).select(
        "vec_id", F.col("embedding").cast("array<double>").alias("vector"), F.col("label").cast("string").alias("label")
    )
    good = vectors.filter(F.col("label").isNotNull() & usable(F.col("vector")))
    # -0.0 and 0.0 are the same component.
    good = good.withColumn("vector", F.transform("vector", lambda x: x + F.lit(0.0)))
    good = steps.write(good.withColumn("label", F.concat_ws(":", F.size("vector"), "label")), "vectors")
    classes = steps.write(
        good.groupBy("label", "vector").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")), "classes"
    )

    # The first of the classes in a random order, as many as the label's size asks for.
    sizes = classes.groupBy("label").count()
    wanted = F.least(F.ceil(F.col("count") / CELL_ROWS), F.lit(MAX_PIVOTS)).cast("int")
    draws = classes.withColumn("slot", F.pmod(F.xxhash64("id"), F.lit(MAX_PIVOTS)).cast("int"))
    pivots = draws.join(sizes.withColumn("wanted", wanted), "label").filter("slot < wanted").groupBy("label", "slot")
    pivots = pivots.agg(F.min_by("vector", F.xxhash64("id", F.lit(1))).alias("pivot"))
    pivots = steps.write(pivots.groupBy("label").agg(F.collect_list("pivot").alias("pivots")), "pivots")

    def place(batches):
        """Each vector with its cell and its distances to all pivots of the label."""
        for batch in batches:
            parts = []
            for _, rows in batch.groupby("label"):
                pivot = rows["pivots"].iloc[0]
                if pivot is None or len(pivot) == 0:  # no pivot was drawn: one cell
                    away = np.zeros((len(rows), 1))
                else:
                    away = distances(unit_rows(rows["vector"]), unit_rows(pivot))
                rows = rows.drop(columns="pivots")
                rows["home"], rows["away"] = away.argmin(axis=1), list(away)
                parts.append(rows)
            if parts:
                yield pd.concat(parts)

    schema = "label string, vector array<double>, id bigint, copies bigint, home int, away array<double>"
    placed = steps.write(
        classes.join(pivots, "label", "left").select("label", "vector", "id", "copies", "pivots").mapInPandas(place, schema),
        "placed",
    )
    radius = placed.groupBy("label", F.col("home").alias("cell")).agg(F.max(F.array_min("away")).alias("radius"))
    near = placed.select(
        "label", "vector", "id", "copies", "home", F.array_min("away").alias("own"), F.posexplode("away").alias("cell", "distance")
    )
    near = near.filter(F.col("distance") <= F.col("own") + 2 * reach).join(radius, ["label", "cell"])
    near = near.filter(F.col("distance") <= F.col("radius") + reach)
    # A cell becomes a grid of tiles: residents choose a row and go to all its tiles, everyone a column.
    resident = F.col("home") == F.col("cell")
    grid = near.groupBy("label", "cell").agg(
        F.ceil(F.count_if(resident) / TILE_ROWS).cast("int").alias("rows"),
        F.ceil(F.count(F.lit(1)) / TILE_ROWS).cast("int").alias("columns"),
    )
    near = near.join(steps.write(grid, "grid"), ["label", "cell"])

    def side(rows, row, column, is_resident):
        return rows.select(
            "label", "cell", "vector", "id", "copies", F.lit(is_resident).alias("resident"), row.alias("row"), column.alias("column")
        )

    def one(of):
        return F.array(F.pmod(F.xxhash64("id"), F.col(of)).cast("int"))

    def every(of):
        return F.sequence(F.lit(0), F.col(of) - 1)

    tiles = side(near.filter(resident), one("rows"), every("columns"), True).unionByName(
        side(near, every("rows"), one("columns"), False)
    )
    tiles = tiles.withColumn("row", F.explode("row")).withColumn("column", F.explode("column"))

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        """The links of a tile's residents as (id, other, links).

        ``links`` is the number of vectors a resident links with.  Each linked
        row also names the smallest id that it reaches within the tile, which
        keeps connected what the links connect.
        """
        left, right = rows[rows["resident"]], rows[~rows["resident"]]
        if not len(left) or not len(right):
            return pd.DataFrame({"id": [], "other": [], "links": []})
        ids, others = left["id"].to_numpy(), right["id"].to_numpy()
        linked = unit_rows(left["vector"]) @ unit_rows(right["vector"]).T >= least_cosine
        linked &= ids[:, None] != others
        count = linked @ right["copies"].to_numpy()
        rows_hit, columns_hit = np.flatnonzero(count), np.flatnonzero(linked.any(axis=0))
        linked = linked[np.ix_(rows_hit, columns_hit)]
        ids, others, count = ids[rows_hit], others[columns_hit], count[rows_hit]
        smallest, reached, before = others, ids, None
        while len(ids) and (before is None or (before != smallest).any()):
            before, far = smallest, np.iinfo(np.int64).max
            reached = np.minimum(reached, np.where(linked, smallest, far).min(axis=1))
            smallest = np.minimum(smallest, np.where(linked, reached[:, None], far).min(axis=0))
        return pd.DataFrame(
            {
                "id": np.concatenate([ids, others]),
                "other": np.concatenate([reached, smallest]),
                "links": np.concatenate([count, np.zeros(len(others), np.int64)]),
            }
        )

    links = steps.write(
        tiles.groupBy("label", "cell", "row", "column").applyInPandas(join, "id bigint, other bigint, links bigint"), "links"
    )
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(links.select(F.col("id").alias("a"), F.col("other").alias("b")), steps)

    members = good.join(classes, ["label", "vector"]).select("vec_id", "id", "copies")
    found = members.join(counts, "id", "left").join(groups, "id", "left").select(
        "vec_id",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    alone = vectors.filter(~(F.col("label").isNotNull() & usable(F.col("vector")))).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")
    )
    return found.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def linked_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links among all of ``embeddings``; see :func:`link_vectors`."""
    return link_vectors(read_table(spark, data_dir, "embeddings"))
