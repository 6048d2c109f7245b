"""Near-duplicate documents from bottom-k sketches, confirmed by exact overlap.

A document is the set of its distinct shingles (runs of a few words).  One hash
function orders all shingles, and the ``SKETCH`` smallest values of a document
are its sketch.

1. Documents with equal sets form one class; its smallest doc_id stands for it.
2. Inverted lists over the retained values propose pairs.  Two documents with a
   similarity of 0.8 share at least ``LEAST_SHARED`` values of their sketches (all but one
   pair in 10**7).  So a document stands only under its rarest values: as many as it takes
   for such a pair to meet under the rarest value that they share.  Most documents have
   so many values of their own that they stand in no list at all, and a common passage
   in otherwise different documents makes no list either.
3. The members of a list are compared with one of them, the hub.  The sketch of a pair's
   union estimates its similarity and drops clear misses; the full sets confirm links.
4. Members of a list that are still in different groups meet again, now under the
   rarest shingles of their full sets: first each list's members with a hub, then with each
   other.  Where two of them meet, their places in both sets bound what they can still
   share.  Hardly any pair but the missing links remains.

So a large group of near copies costs a few comparisons for each copy, and no link between
groups is lost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfit.llm.components import connected_components
from reelfit.llm.tables import Steps, build_filter, filter_bits, in_filter, positions, texts_of
from reelfit.llm.text_arrays import mix, text_blocks, word_hashes
from reelfit.sources.tables import read_table

SHINGLE_WORDS = 5
# Least similarity in per cent of the union; the recall above holds from 80 on.
LEAST_PERCENT = 80
SKETCH = 40
# Of the first 40 values of a union with a similarity of 0.8, fewer are shared in 3 of 10**8 cases.
LEAST_SHARED = 17
# Estimates below this are clear misses: almost five standard errors under 0.8.
LEAST_ESTIMATE = 0.5
# Different hubs for lists with the same members.
HUBS = 4
# Members compared with one hub in one task.
HUB_MEMBERS = 500


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int):
    """The sorted distinct shingle hashes (below 2**63) of each text.

    A text with fewer words has its whole sequence as its one shingle.
    """
    hashes, firsts = word_hashes(data, offsets)
    count = np.diff(firsts)
    runs = np.zeros(len(hashes), np.uint64)
    for i in range(words):
        runs[: len(hashes) - i] = mix(runs[: len(hashes) - i] + hashes[i:] + np.uint64(i))
    for first, n in zip(firsts, count):
        if n >= words:
            found = np.sort(runs[first : first + n - words + 1] >> np.uint64(1))
            yield found[np.append(True, found[1:] != found[:-1])]
        elif n:
            value = np.uint64(n)
            for h in hashes[first : first + n]:
                value = mix(np.array([value + h]))[0]
            yield np.array([value >> np.uint64(1)])
        else:
            yield hashes[:0]


def signatures(texts: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, set_key (equal for equal sets) and sketch."""

    def sign(batches):
        np.seterr(over="ignore")
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch["text"]):
                sets = list(shingle_sets(data, offsets, words))
                sketches = [s[:SKETCH] for s in sets]
                keys = [
                    np.array([mix(s + np.uint64(i)).sum(dtype=np.uint64) for i in (1, 2)] + [len(s)], np.uint64).tobytes()
                    for s in sets
                ]
                ends = np.cumsum([0, *map(len, sketches)])
                flat = np.concatenate(sketches).astype(np.int64)
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch["doc_id"][first:last],
                        "n_shingles": np.fromiter(map(len, sets), np.int64, len(sets)),
                        "set_key": pa.array(keys, pa.binary()),
                        "sketch": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat)),
                    }
                )

    return texts.mapInArrow(sign, "doc_id bigint, n_shingles bigint, set_key binary, sketch array<bigint>")


def rarest_first(sets: DataFrame, values: str, prefix: F.Column) -> DataFrame:
    """(value, id, size, own, place): the ids of ``sets`` under their rarest values that others have too.

    ``sets`` has columns id, size and the array ``values``.  A set's values are ordered by
    the number of sets that have them; ``place`` (from 0) counts in that order, and only the
    first ``prefix`` places are returned.  ``own`` counts the values that no other set has.
    """
    each = sets.select("id", F.explode(values).alias("value"))
    counts = each.groupBy("value").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    shared = each.join(counts, "value").groupBy("id").agg(F.array_sort(F.collect_list(F.struct("n", "value"))).alias("shared"))
    own = F.size(values) - F.size("shared")  # values that no other set has come first
    listed = sets.join(shared, "id").select("id", "size", own.alias("own"), F.slice("shared", 1, F.greatest(prefix - own, F.lit(0))).alias("shared"))
    return listed.select("id", "size", "own", F.posexplode("shared").alias("at", "entry")).select(
        F.col("entry.value").alias("value"), "id", "size", "own", (F.col("own") + F.col("at")).alias("place")
    )


def least_part(percent: int) -> F.Column:
    """The fewest shingles of a set that a partner must share."""
    return F.ceil(F.col("size") * percent / 100).cast("int")


def likely(pairs: DataFrame, signed: DataFrame) -> DataFrame:
    """Pairs whose sizes allow a link and whose union's sketch does not rule it out."""
    for side in "ab":
        own = signed.select(F.col("doc_id").alias(side), F.col("n_shingles").alias(f"n_{side}"), F.col("sketch").alias(f"sketch_{side}"))
        pairs = pairs.join(own, side)
    fits = 100 * F.least("n_a", "n_b") >= LEAST_PERCENT * F.greatest("n_a", "n_b")
    union = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, SKETCH)
    shared = F.size(F.array_intersect(F.array_intersect(union, F.col("sketch_a")), F.col("sketch_b")))
    return pairs.filter(fits).filter(shared >= LEAST_ESTIMATE * F.size(union)).select("a", "b")


def full_sets(texts: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """(id, size, shingles) of the documents in ``ids``; the texts of others are not moved."""
    bits = filter_bits(2 * ids.count())
    marked = ids.select(F.explode(F.array(*positions(F.col("id"), bits))).alias("bit"))
    maybe = in_filter(texts, build_filter(marked), positions(F.col("doc_id"), bits)).filter("__maybe")

    def sets(batches):
        np.seterr(over="ignore")
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch["text"]):
                found = list(shingle_sets(data, offsets, words))
                ends = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
                shingles = pa.array(np.concatenate(found).astype(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][first:last], pa.ListArray.from_arrays(ends, shingles)], names=["id", "shingles"]
                )

    found = maybe.select("doc_id", "text").mapInArrow(sets, "id bigint, shingles array<bigint>")
    return found.join(ids, "id", "left_semi").dropDuplicates(["id"]).select("id", F.size("shingles").alias("size"), "shingles")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle ``sets`` overlap enough.

    The members of a hub ``a`` meet it in one task, or in several tasks if they are many.
    """
    parts = pairs.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / HUB_MEMBERS).cast("int").alias("parts"))
    members = pairs.join(parts, "a").select(
        F.col("a").alias("hub"), F.pmod(F.xxhash64("b"), F.col("parts")).cast("int").alias("part"), F.col("b").alias("id")
    )
    hubs = parts.select(F.col("a").alias("hub"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("a").alias("id"))

    def compare(batches):
        place = hub = None
        for batch in batches:
            links = []
            ends = batch["shingles"].offsets.to_numpy()
            shingles = batch["shingles"].values.to_numpy()
            keys = zip(*(batch[c].to_pylist() for c in ("hub", "part", "id")))
            for (a, part, b), first, end in zip(keys, ends, ends[1:]):
                if (a, part) != place:  # the hub comes first
                    place, hub = (a, part), shingles[first:end].copy()
                if a != b:
                    both = np.sort(np.concatenate([hub, shingles[first:end]]))
                    shared = int((both[1:] == both[:-1]).sum())
                    if 100 * shared >= percent * (len(both) - shared):
                        links.append((a, b))
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], names=["a", "b"])

    ready = members.unionByName(hubs).join(sets.select("id", "shingles"), "id").select("hub", "part", "id", "shingles")
    ordered = ready.repartition("hub", "part").sortWithinPartitions("hub", "part", F.col("hub") != F.col("id"))
    return ordered.mapInArrow(compare, "a bigint, b bigint")


def with_components(entries: DataFrame, groups: DataFrame) -> DataFrame:
    """``entries`` with the present group of each id."""
    return entries.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))


def hub_pairs(lists: DataFrame) -> DataFrame:
    """(a, b): the hub of each list, and each member of another group.

    The hub has the fewest values of its own: as a rule the document that others copy.
    """
    order = F.struct("own", F.xxhash64("id", F.pmod("value", F.lit(HUBS))).alias("chance"), "id", "component")
    hubs = lists.groupBy("value").agg(F.min(order).alias("hub"))
    pairs = lists.join(hubs, "value").filter("component <> hub.component")
    return pairs.select(F.col("hub.id").alias("a"), F.col("id").alias("b")).distinct()


def close_pairs(lists: DataFrame, percent: int) -> DataFrame:
    """(a, b): members of a list in different groups whose places leave enough for a link."""
    a, b = lists.alias("a"), lists.alias("b")
    left = F.least(F.col("a.size") - F.col("a.place"), F.col("b.size") - F.col("b.place"))
    fits = (100 + percent) * left >= percent * (F.col("a.size") + F.col("b.size"))
    meet = (F.col("a.value") == F.col("b.value")) & (F.col("a.component") < F.col("b.component")) & fits
    return a.join(b, meet).select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct()


def find_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = LEAST_PERCENT) -> DataFrame:
    """Link ``docs`` (doc_id, text) whose shingle sets share ``percent`` of their union.

    Words are lower-cased (A-Z) runs without white space.  Returns one row per
    document: doc_id, n_shingles, component_id (the smallest doc_id reachable by
    links, itself included) and kept (doc_id = component_id).  A null text, or
    one without words, has no shingles and links with nothing.  Rows without a
    doc_id are left out; repeated rows stay, as equal documents; other columns
    are not read.
    """
    if percent < LEAST_PERCENT:
        raise ValueError(f"The sketches find links from {LEAST_PERCENT} per cent on")
    steps = Steps(docs.sparkSession, "near-dedup")
    texts = texts_of(docs)
    signed = steps.write(signatures(texts, words), "signatures")
    classes = steps.write(
        signed.filter("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("id")), "classes"
    )
    leaders = signed.join(classes.select(F.col("id").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    leaders = steps.write(leaders.select("doc_id", "n_shingles", "sketch"), "leaders")

    # Sets of up to 0.8 * SKETCH shingles have partners that lie whole in their sketches.
    small = F.col("size") * 100 <= SKETCH * LEAST_PERCENT
    prefix = F.size("sketch") - F.when(small, least_part(percent)).otherwise(LEAST_SHARED) + 1
    sketches = leaders.select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("size"), "sketch")
    entries = steps.write(rarest_first(sketches, "sketch", prefix).select("value", "id", "own"), "lists")

    pairs = steps.write(hub_pairs(entries.withColumn("component", F.col("id"))), "pairs")
    met = steps.write(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "met")
    sets = steps.write(full_sets(texts, met, words), "sets")
    links = steps.write(confirmed(steps.write(likely(pairs, leaders), "likely"), sets, percent), "links")
    groups = connected_components(links, steps)

    # Documents of lists that still hold several groups.
    now = with_components(entries, groups)
    several = now.groupBy("value").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    apart = steps.write(now.join(several.select("value"), "value").select("id").distinct(), "apart")
    prefix = F.col("size") - least_part(percent) + 1
    entries = steps.write(rarest_first(sets.join(apart, "id", "left_semi"), "shingles", prefix), "rare-shingles")
    for pairs_of in (hub_pairs, lambda lists: close_pairs(lists, percent)):
        pairs = steps.write(pairs_of(with_components(entries, groups)), "pairs")
        if not pairs.isEmpty():
            links = links.unionByName(steps.write(confirmed(pairs, sets, percent), "links"))
            groups = connected_components(links, steps)

    return (
        signed.select("doc_id", "n_shingles", "set_key")
        .join(classes, "set_key", "left")
        .join(groups, "id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicates in ``documents`` over four-word shingles; see :func:`find_near_duplicates`."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"), words=4)
