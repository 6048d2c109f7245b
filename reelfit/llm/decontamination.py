"""Find passages of benchmark items in documents, many patterns at a time.

The patterns are the items' windows: runs of a few consecutive words.  They are
searched as Wu and Manber search many strings, with words in place of letters:

* A *shift table* tells for the last two words under a window how far the window can
  move at least before any pattern can end there.  Most word pairs occur in no pattern,
  so most positions are skipped.
* Where the shift is zero, a *bucket* holds the patterns with the same two last and two
  first words.
* Their text is compared with the document's, byte by byte.

One search runs over many places at once: texts are cut into stretches whose cursors
move in step, as numpy arrays.  So a very long text is no slower than many short ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfit.llm.tables import Steps, texts_of
from reelfit.llm.text_arrays import mix, prefix_hashes, span_hashes, text_blocks, word_spans
from reelfit.llm.word_encoder import gather
from reelfit.sources.tables import read_table

WINDOW_WORDS = 10
# Words that one cursor searches.
STRETCH = 64
# Item text in one set of tables; a larger benchmark is searched in several passes.
ITEM_BYTES = 4 << 20
# Words consist of bytes that stand for 0-9, A-Z, a-z or a part of a character beyond ASCII.
BETWEEN_WORDS = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)

SEARCHED = "doc_id bigint, text string, n_words bigint, first array<bigint>, end array<bigint>, items array<string>"


class Words:
    """The words of a block of texts: their lower-cased bytes, places and hashes."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data = LOWER[data]
        self.starts, ends, self.firsts = word_spans(data, offsets, BETWEEN_WORDS)
        self.sizes = ends - self.starts
        self.hashes = span_hashes(prefix_hashes(self.data, lower=False), self.starts, ends)

    def pair(self, at: np.ndarray, length: int) -> np.ndarray:
        """One hash for the words at ``at`` and before it (only the word itself if ``length`` is 1)."""
        return self.hashes[at] if length == 1 else mix(self.hashes[at] + mix(self.hashes[at - 1]))

    def both_ends(self, last: np.ndarray, length: int) -> np.ndarray:
        """One hash for the first and the last words of the windows that end at ``last``."""
        return mix(self.pair(last, length) + mix(self.pair(last - length + min(length, 2), length)))


class Patterns:
    """The distinct windows of one length, with the tables to search them."""

    def __init__(self, items: Words, last: np.ndarray, owner: np.ndarray, length: int):
        """``last``: where the windows end in ``items``; ``owner``: the number of each one's item."""
        self.length = length
        bits = min(24, max(12, int(8 * len(last)).bit_length()))
        self.mask = np.uint64((1 << bits) - 1)
        self.shift = np.full(1 << bits, max(length - 1, 1), np.uint8)
        for i in range(min(length, 2) - 1, length):
            ends = np.unique(last - (length - 1 - i))
            np.minimum.at(self.shift, items.pair(ends, length) & self.mask, length - 1 - i)
        keys = items.both_ends(last, length)
        order = np.argsort(keys, kind="stable")
        self.keys, self.last, self.owner = keys[order], last[order], owner[order]
        self.items = items
        # Equal windows of several items become one pattern with several owners.
        same, open_ = np.zeros(len(order), np.int64), np.arange(len(order))
        while len(open_):
            _, first, group = np.unique(self.keys[open_], return_index=True, return_inverse=True)
            sample = open_[first][group]
            fits = self._equal(items, self.last[open_], self.last[sample])
            same[open_[fits]] = sample[fits]
            open_ = open_[~fits]
        self.owner = self.owner[np.argsort(same, kind="stable")]
        distinct, self.owners = np.unique(same, return_counts=True)
        self.first_owner = np.cumsum(self.owners) - self.owners
        self.keys, self.last = self.keys[distinct], self.last[distinct]

    def _equal(self, texts: Words, here: np.ndarray, there: np.ndarray) -> np.ndarray:
        """Whether the window of ``texts`` ending at ``here`` reads like the pattern ending at ``there``."""
        back = np.arange(self.length)
        a, b = (here[:, None] - back).ravel(), (there[:, None] - back).ravel()
        sizes = texts.sizes[a]
        alike = sizes == self.items.sizes[b]
        sizes = np.where(alike, sizes, 0)
        differ = gather(texts.data, texts.starts[a], sizes) != gather(self.items.data, self.items.starts[b], sizes)
        wrong = np.bincount(np.repeat(np.arange(len(a)), sizes)[differ], minlength=len(a))
        return (alike & (wrong == 0)).reshape(-1, self.length).all(axis=1)

    def search(self, texts: Words) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence in ``texts``: where it ends, and which pattern it is."""
        begin, end = texts.firsts[:-1] + self.length - 1, texts.firsts[1:]
        stretches = np.maximum(end - begin + STRETCH - 1, 0) // STRETCH
        stop = np.repeat(end, stretches)
        before = np.cumsum(stretches) - stretches
        at = np.repeat(begin - before * STRETCH, stretches) + np.arange(len(stop)) * STRETCH
        stop = np.minimum(stop, at + STRETCH)
        possible = []
        while len(at):
            shift = self.shift[texts.pair(at, self.length) & self.mask]
            possible.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            left = at < stop
            at, stop = at[left], stop[left]
        at = np.concatenate([np.zeros(0, np.int64), *possible])
        keys = texts.both_ends(at, self.length)
        low, high = np.searchsorted(self.keys, keys), np.searchsorted(self.keys, keys, "right")
        found = [(at[:0], low[:0])]
        while len(at := at[low < high]):
            low, high = low[low < high], high[low < high]
            fits = self._equal(texts, at, self.last[low])
            found.append((at[fits], low[fits]))
            low = low + 1
        return tuple(np.concatenate(x) for x in zip(*found))


def item_patterns(texts: pa.Array, length: int) -> list[Patterns]:
    """Patterns of all items: windows of ``length`` words, or all words of an item with fewer."""
    data = [(block, offsets) for _, _, block, offsets in text_blocks(texts, 1 << 62)]
    if not data:
        return []
    items = Words(*data[0])
    count = np.diff(items.firsts)
    patterns = []
    for size in np.unique(np.minimum(count[count > 0], length)):
        chosen = np.flatnonzero(np.minimum(count, length) == size)
        windows = count[chosen] - size + 1
        last = gather(np.arange(len(items.hashes)), items.firsts[chosen] + size - 1, windows)
        patterns.append(Patterns(items, last, np.repeat(chosen, windows), int(size)))
    return patterns


def find_passages(docs: DataFrame, items: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """Find windows of ``items`` (item_id, text) in ``docs`` (doc_id, text).

    Words are lower-cased (A-Z) runs of letters and digits; every character beyond ASCII
    counts as a letter.  A window is ``length`` consecutive words of an item; an item with
    fewer words is one window.

    Returns one row per document: doc_id, n_words, hits (the runs of words inside an
    occurrence, as structs of ``first`` and ``end``, the word behind the run; counted from
    0) and items (the distinct item_ids whose windows occur, as strings).  A null text and
    one without words have no hits; such an item is never found.  An item without an
    item_id marks words but is not listed.  Documents without a doc_id are left out,
    repeated rows stay, other columns are not read.
    """
    steps = Steps(docs.sparkSession, "benchmark-passages")
    wanted = items.select(F.col("item_id").cast("string").alias("item_id"), "text").filter("text is not null")
    total = wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(total // ITEM_BYTES) + 1
    none = F.array().cast("array<bigint>")
    rows = texts_of(docs).select(
        "doc_id", "text", F.lit(0).cast("bigint").alias("n_words"), none.alias("first"), none.alias("end"),
        F.array().cast("array<string>").alias("items"),
    )
    for i in range(blocks):
        part = wanted.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == i).toArrow().combine_chunks()
        last = i == blocks - 1
        search = passage_search(part["item_id"].to_pylist(), item_patterns(part["text"], length), keep_text=not last)
        rows = rows.mapInArrow(search, SEARCHED)
        if not last:
            rows = steps.write(rows, "searched")
    return rows.select("doc_id", "n_words", F.arrays_zip("first", "end").alias("hits"), "items")


def passage_search(names: list, patterns: list[Patterns], keep_text: bool):
    """The search for one block of items; it adds to the hits and items found before."""

    def search(batches):
        np.seterr(over="ignore")
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch["text"]):
                texts = Words(data, offsets)
                count = np.diff(texts.firsts)
                rows = batch.slice(first, last - first)
                # +1 where a hit run begins, -1 behind its end, with one spare place per text.
                shifted = texts.firsts + np.arange(len(texts.firsts))
                edge = np.zeros(shifted[-1] + 1, np.int64)
                for column, sign in (("first", 1), ("end", -1)):
                    known = rows[column]  # hits of the passes before
                    np.add.at(edge, np.repeat(shifted[:-1], known.value_lengths()) + known.flatten().to_numpy(), sign)
                listed = [set(x) for x in rows["items"].to_pylist()]
                for p in patterns:
                    at, which = p.search(texts)
                    text = np.searchsorted(texts.firsts, at, "right") - 1
                    np.add.at(edge, at - p.length + 1 + text, 1)
                    np.add.at(edge, at + 1 + text, -1)
                    for t, w in np.unique(np.stack([text, which], 1), axis=0):
                        begin = p.first_owner[w]
                        listed[t].update(names[o] for o in p.owner[begin : begin + p.owners[w]] if names[o] is not None)
                hit = np.concatenate([[0], np.cumsum(edge) > 0]).astype(np.int8)
                begins, ends = np.flatnonzero(np.diff(hit) == 1), np.flatnonzero(np.diff(hit) == -1)
                runs = np.searchsorted(begins, shifted)
                text = np.repeat(np.arange(len(count)), np.diff(runs))
                yield pa.RecordBatch.from_arrays(
                    [
                        rows["doc_id"],
                        rows["text"] if keep_text else pa.nulls(len(rows), pa.string()),
                        pa.array(count, pa.int64()),
                        *(pa.ListArray.from_arrays(pa.array(runs, pa.int32()), pa.array(x - shifted[text])) for x in (begins, ends)),
                        pa.array([sorted(x) for x in listed], pa.list_(pa.string())),
                    ],
                    names=["doc_id", "text", "n_words", "first", "end", "items"],
                )

    return search


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of ``documents`` hold passages of ``benchmark``, and how much of their text they are.

    Returns doc_id, n_words, n_hit (words inside passages), n_items, items_sha256 (of the
    sorted item_ids, comma-joined) and contaminated; see :func:`find_passages`.
    """
    found = find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("bigint"), lambda total, run: total + run["end"] - run["first"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("items")), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )
