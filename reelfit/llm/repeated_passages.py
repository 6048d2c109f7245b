"""Remove passages that already occurred earlier in the corpus.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts earlier:
in a document with a smaller doc_id, or earlier in the same one.  The places of
the corpus are sorted into buckets of equal strings as in suffix sorting by
bucket-pointer refinement, coarse buckets first:

1. Each window of ``LENGTH`` bytes is represented by its least q-gram, the anchor.
   Equal windows have equal anchors at equal places, so all repeats lie in
   buckets of equal anchors, although these are few (about one in 30 bytes).
   Windows with the same anchor follow each other and form one segment.
2. A bucket is refined by what stands at the later offsets, the whole segment.
   Members equal to an earlier one are settled: all their windows repeat.  A bucket
   with one member is settled too: none repeats.
3. What is left, mostly the edges of repeats, is refined once more by the same
   step, now with one bucket for each window.

Equal members within a task's batch are settled there, so a passage that stands in
a third of all documents sends a row or two per batch, not one per document.  Strings
are compared by 64-bit hashes.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfit.llm.tables import Steps, texts_of
from reelfit.llm.text_arrays import mix, powers, prefix_hashes, span_hashes, text_blocks, BASE_INVERSE
from reelfit.llm.word_encoder import gather
from reelfit.sources.tables import read_table

LENGTH = 100
GRAM = 40
# Texts hashed at a time: small enough for a processor's cache.
HASH_BYTES = 1 << 17
# What is known of a member: nothing yet, its windows repeat, or they need finer buckets.
UNKNOWN, REPEATS, OPEN = 0, 1, 2
MEMBER = "bucket bigint, same bigint, doc_id bigint, start bigint, windows bigint, state tinyint"
RANGE = "doc_id bigint, start bigint, windows bigint, state tinyint"


def segments(data: np.ndarray, offsets: np.ndarray):
    """Anchor hash, segment hash, first window and number of windows of every segment."""
    none = np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return none
    prefix = prefix_hashes(data, lower=False)
    grams = mix((prefix[GRAM:] - prefix[:-GRAM]) * powers(BASE_INVERSE, len(prefix) - GRAM))
    # The leftmost least gram of each window: 32 bits of hash, then the place.
    least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    span, wanted = 1, LENGTH - GRAM + 1
    while span < wanted:
        step = min(span, wanted - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    inside = np.ones(len(anchor) + 1, bool)
    for end in offsets[1:]:  # no window crosses into the next text
        inside[max(end - LENGTH + 1, 0) : end] = False
    inside[-1] = False
    first = inside[:-1].copy()
    first[1:] &= (anchor[1:] != anchor[:-1]) | ~inside[:-2]
    starts = np.flatnonzero(first)
    if not len(starts):
        return none
    last = inside[:-1] & ~np.append(inside[1:-1] & ~first[1:], False)
    ends = np.flatnonzero(last)
    anchors = anchor[starts]
    shape = ((ends - starts) * LENGTH + anchors - starts).astype(np.uint64)
    return grams[anchors], mix(span_hashes(prefix, starts, ends + LENGTH) + shape), starts, ends - starts + 1


def combine(bucket, same, doc_id, start, windows) -> pa.RecordBatch:
    """Settle what a batch shows by itself; every bucket keeps two unknown members at most."""
    order = np.lexsort((start, doc_id, same, bucket))
    bucket, same, doc_id, start, windows = (x[order] for x in (bucket, same, doc_id, start, windows))
    new_bucket, new_class = np.ones(len(bucket), bool), np.ones(len(bucket), bool)
    new_bucket[1:] = bucket[1:] != bucket[:-1]
    new_class[1:] = new_bucket[1:] | (same[1:] != same[:-1])
    leader = np.flatnonzero(new_class)[np.cumsum(new_class) - 1] if len(bucket) else order
    again = ~new_class & (doc_id == doc_id[leader]) & (start == start[leader])  # a repeated row, not a repeat
    state = np.where(new_class | again, UNKNOWN, REPEATS).astype(np.int8)
    number = np.cumsum(new_bucket) - 1
    several = np.bincount(number, new_class)[number] > 1 if len(number) else new_class
    state[new_class & several] = OPEN
    # Two different members go on as marks, so that members in other batches are opened too.
    leaders = np.flatnonzero(new_class)
    last_class = np.zeros(len(bucket), bool)
    last_class[leaders[np.append(new_bucket[leaders[1:]], True)] if len(leaders) else leaders] = True
    marks = np.flatnonzero((new_bucket | last_class) & several)
    known = state != UNKNOWN
    joined = merge(doc_id[known], start[known], windows[known], state[known])
    unknown = np.concatenate([np.flatnonzero(~known & ~again), marks])
    spread = mix(joined[0].astype(np.uint64) * np.uint64(31) + joined[1].astype(np.uint64))
    columns = [
        np.concatenate([bucket[unknown], spread]).view(np.int64),
        np.concatenate([same[unknown], spread]).view(np.int64),
        *(np.concatenate([x[unknown], y]) for x, y in zip((doc_id, start, windows), joined)),
        np.concatenate([np.zeros(len(unknown), np.int8), joined[3]]),
    ]
    return pa.RecordBatch.from_arrays(
        [pa.array(x) for x in columns], names=["bucket", "same", "doc_id", "start", "windows", "state"]
    )


def merge(doc_id, start, windows, state):
    """Join ranges of windows that follow each other."""
    order = np.lexsort((start, state, doc_id))
    doc_id, start, windows, state = (x[order] for x in (doc_id, start, windows, state))
    new = np.ones(len(start), bool)
    new[1:] = (doc_id[1:] != doc_id[:-1]) | (state[1:] != state[:-1]) | (start[1:] != start[:-1] + windows[:-1])
    firsts = np.flatnonzero(new)
    total = np.add.reduceat(windows, firsts) if len(firsts) else windows
    return doc_id[firsts], start[firsts], total, state[firsts]


def refine(members: DataFrame) -> DataFrame:
    """Settle the members of all buckets: ranges of windows that repeat or are open.

    Rows arrive sorted, so one pass with one remembered row decides: the first of
    equal members is no repeat, and it is open if its bucket has other members.
    """

    def settle(batches):
        bucket_before = same_before = None
        leader_before = (0, 0)  # doc_id and start of the first of the last equal members
        waiting = np.zeros((0, 3), np.int64)  # first member of the last bucket, if no other was seen yet
        for batch in batches:
            if not batch.num_rows:
                continue
            bucket, same, doc_id, start, windows, state = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            state = state.copy()
            in_bucket, in_class = np.zeros(len(bucket), bool), np.zeros(len(bucket), bool)
            in_bucket[1:] = bucket[1:] == bucket[:-1]
            in_class[1:] = in_bucket[1:] & (same[1:] == same[:-1])
            in_bucket[0] = bucket[0] == bucket_before
            in_class[0] = in_bucket[0] and same[0] == same_before
            unknown = state == UNKNOWN
            leads = np.append(-1, np.flatnonzero(~in_class))[np.cumsum(~in_class)]
            led_by = [np.where(leads < 0, old, x[leads]) for old, x in zip(leader_before, (doc_id, start))]
            state[unknown & in_class & ((doc_id != led_by[0]) | (start != led_by[1]))] = REPEATS
            other = in_bucket & ~in_class
            state[unknown & other] = OPEN
            number = np.cumsum(~in_bucket)
            several = np.bincount(number, other) > 0
            state[unknown & ~in_bucket & several[number]] = OPEN
            found = state != UNKNOWN
            rows = [doc_id[found], start[found], windows[found], state[found]]
            if several[0] and len(waiting):
                rows = [np.append(x, y) for x, y in zip(rows, (*waiting[0], np.int8(OPEN)))]
            if several[0] or number[-1] > 0:
                waiting = waiting[:0]
            firsts = np.flatnonzero(~in_bucket)
            if len(firsts) and state[firsts[-1]] == UNKNOWN:
                waiting = np.array([[x[firsts[-1]] for x in (doc_id, start, windows)]])
            bucket_before, same_before, leader_before = bucket[-1], same[-1], (led_by[0][-1], led_by[1][-1])
            rows = merge(*rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(rows, (pa.int64(),) * 3 + (pa.int8(),))],
                names=["doc_id", "start", "windows", "state"],
            )

    ordered = members.repartition("bucket").sortWithinPartitions("bucket", "same", "doc_id", "start")
    return ordered.mapInArrow(settle, RANGE)


def coarse_members(texts: DataFrame) -> DataFrame:
    """The segments of all texts, in buckets of equal anchors."""

    def cut(batches):
        np.seterr(over="ignore")
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            parts = []
            for first, last, data, offsets in text_blocks(batch["text"], HASH_BYTES):
                anchors, content, starts, windows = segments(data, offsets)
                text = np.searchsorted(offsets, starts, "right") - 1
                parts.append((anchors, content, ids[first + text], starts - offsets[text], windows))
            if parts:
                yield combine(*(np.concatenate(x) for x in zip(*parts)))

    return texts.mapInArrow(cut, MEMBER)


def ranges_by_document(ranges: DataFrame) -> DataFrame:
    return ranges.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("ranges"))


def fine_members(texts: DataFrame) -> DataFrame:
    """The single windows of the ``ranges`` of each text, in buckets of equal windows."""

    def cut(batches):
        np.seterr(over="ignore")
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            parts = []
            for first, last, data, offsets in text_blocks(batch["text"], HASH_BYTES):
                lists = batch["ranges"][first:last]
                text = np.repeat(np.arange(last - first), lists.value_lengths().to_numpy(zero_copy_only=False))
                start, windows = (lists.flatten().field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
                # Ranges may overlap; each window counts once.
                wanted = np.zeros(len(data), bool)
                wanted[gather(np.arange(len(data)), start + offsets[text], windows)] = True
                places = np.flatnonzero(wanted)
                text = np.searchsorted(offsets, places, "right") - 1
                hashes = span_hashes(prefix_hashes(data, lower=False), places, places + LENGTH)
                parts.append((hashes, hashes, ids[first + text], places - offsets[text], np.ones_like(places)))
            if parts:
                yield combine(*(np.concatenate(x) for x in zip(*parts)))

    return texts.mapInArrow(cut, MEMBER)


def cut_passages(texts: DataFrame, whole_characters: bool) -> DataFrame:
    """Cut the windows in ``ranges`` out of each text: doc_id, text bytes left, and counts."""

    def cut(batches):
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch["text"]):
                lists = batch["ranges"][first:last]
                text = np.repeat(np.arange(last - first), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
                start, windows = (lists.flatten().field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
                start = start + offsets[text]
                depth = np.zeros(len(data) + 1, np.int64)
                np.add.at(depth, start, 1)
                np.add.at(depth, start + windows - 1 + LENGTH, -1)
                gone = np.cumsum(depth[:-1]) > 0
                if whole_characters and len(data):  # a character stays if any of its bytes stays
                    begins = np.flatnonzero(data & 0xC0 != 0x80)
                    gone = np.repeat(np.logical_and.reduceat(gone, begins), np.diff(np.append(begins, len(data))))
                begins = gone.copy()
                begins[1:] &= ~gone[:-1]
                begins[offsets[:-1][offsets[:-1] < len(data)]] = gone[offsets[:-1][offsets[:-1] < len(data)]]
                removed, spans = (np.diff(np.concatenate([[0], np.cumsum(x)])[offsets]) for x in (gone, begins))
                left, n_bytes = data[~gone].tobytes(), np.diff(offsets)
                ends = np.cumsum(n_bytes - removed)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"][first:last],
                        *(pa.array(x, pa.int64()) for x in (n_bytes, removed, spans)),
                        pa.array([left[e - n : e] for e, n in zip(ends, n_bytes - removed)], pa.binary()),
                    ],
                    names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
                )

    return texts.mapInArrow(cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def remove_repeats(docs: DataFrame, whole_characters: bool = False) -> DataFrame:
    """Cut every passage of ``docs`` (doc_id, text) that occurred earlier.

    Returns one row per document: doc_id, n_bytes, n_removed, n_spans (maximal
    removed runs) and kept (the remaining UTF-8 bytes).  A cut may fall inside a
    character; with ``whole_characters`` such a character stays.  A null text is an empty one; texts under ``LENGTH`` bytes stay
    whole.  Rows without a doc_id are left out; rows that repeat a doc_id count
    as the same places, so all of them stay or go alike.  Other columns are not
    read.
    """
    steps = Steps(docs.sparkSession, "repeated-passages")
    texts = texts_of(docs)
    ranges = steps.write(refine(coarse_members(texts)), "ranges")
    open_texts = texts.join(ranges_by_document(ranges.filter(F.col("state") == OPEN).drop("state")), "doc_id")
    fine = refine(fine_members(open_texts)).filter(F.col("state") == REPEATS)
    repeats = ranges.filter(F.col("state") == REPEATS).unionByName(fine)
    return cut_passages(texts.join(ranges_by_document(repeats), "doc_id", "left"), whole_characters)


def unrepeated_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """What :func:`remove_repeats` leaves of ``documents``, with a digest in place of the bytes."""
    left = remove_repeats(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
