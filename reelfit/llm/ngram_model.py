"""Score texts with an n-gram model held in Elias-Fano tries.

The model is a mixture of two: one takes each word by itself, the other by the
words before it.  A text's probability is the mean of what both give it, so a new
text keeps the score of its words, and one that follows known passages gains.

An n-gram is a path in a trie: its first word, then one successor after the other.
All nodes of a level form one monotone sequence of (parent, word), in Elias-Fano
form: the words' hashes are stored as they are, and the parents in unary, which
makes them pointers from each context to the run of its successors.  A search goes
to the context's run and looks only there.  A node holds two bytes: the smoothed
probability of its word after its context, and the weight that is left to shorter
contexts when its own successors are asked for.  Both are rounded down.

The trie is spread over shards by ranges of the first word's hash; each shard is a
file that is mapped into memory.  A word with more than ``BLOCK_TOKENS`` occurrences
has its successors split over several shards.  Documents are dealt into blocks.  A
block asks each shard for its distinct n-grams, as a small trie, so a frequent
n-gram costs a shard one entry per block.
"""

from __future__ import annotations

import os
import uuid

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs, ipc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfit.llm.tables import Steps, texts_of
from reelfit.llm.text_arrays import mix, text_blocks, word_hashes
from reelfit.sources.tables import read_table

# Documents whose checksum leaves HELD_OUT when divided by FOLDS are not learned from.
FOLDS, HELD_OUT = 7, 2
END = np.uint64(0x5EED0FE2D0C5)  # stands for the end of a text
BLOCK_TOKENS = 2_000_000
# Words in an n-gram of the model.
ORDER = 2
# Weight of shorter contexts against what was seen after a context.
PRIOR = 2.0
# Steps of the quantised logarithms (base 10); UNSEEN stands for an n-gram never seen.
QUANTUM, UNSEEN = 1 / 24, 255
# Only words with at least this share of all tokens are split, so these are 100,000 at most.
SPLIT_SHARE = 1e-5
# Numbers that are looked up at a time.
FIND_TOGETHER = 1 << 17


class EliasFano:
    """A sorted sequence of distinct 64-bit numbers in compact form.

    The low bytes are stored as they are; the high parts are counted in unary.
    """

    def __init__(self, low: np.ndarray, high: np.ndarray):
        self.low, self.high = low, high
        self.bits = 8 * low.shape[1]
        zeros = 8 - np.bitwise_count(high).astype(np.int64)
        self.zeros = np.concatenate([[0], np.cumsum(zeros)])

    @classmethod
    def encode(cls, values: np.ndarray, width: int | None = None) -> EliasFano:
        """Encode sorted values with ``width`` low bytes each (by default, what takes least room)."""
        width = width or min(7, (64 - len(values).bit_length()) // 8)
        low = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
        high = values >> np.uint64(8 * width)
        bits = np.zeros(len(values) + int(high[-1] if len(high) else 0) + 2, bool)
        bits[high.astype(np.int64) + np.arange(len(values))] = True
        return cls(np.ascontiguousarray(low), np.packbits(bits, bitorder="little"))

    def _start(self, high: np.ndarray) -> np.ndarray:
        """Place of the first number whose high part is at least ``high``."""
        zero = np.clip(high, 1, self.zeros[-1])
        byte = np.searchsorted(self.zeros, zero, "left") - 1
        start = byte * 8 + NTH_ZERO[self.high[byte], zero - self.zeros[byte] - 1] + 1 - zero
        return np.where(high == 0, 0, np.where(high > self.zeros[-1], len(self.low), np.minimum(start, len(self.low))))

    def _low(self, places: np.ndarray) -> np.ndarray:
        wide = np.zeros((len(places), 8), np.uint8)
        wide[:, : self.low.shape[1]] = self.low[places]
        return wide.view("<u8").ravel()

    def find(self, values: np.ndarray) -> np.ndarray:
        """Place of each value in the sequence, or -1."""
        parts = [self._find(values[i : i + FIND_TOGETHER]) for i in range(0, len(values), FIND_TOGETHER)]
        return np.concatenate([np.zeros(0, np.int32), *parts])

    def _find(self, values: np.ndarray) -> np.ndarray:
        """The high part leads to the numbers that share it, halving to the first not smaller."""
        high = (values >> np.uint64(self.bits)).astype(np.int64)
        low = values & np.uint64((1 << self.bits) - 1)
        first, end = self._start(high), self._start(high + 1)
        found, last = np.full(len(values), -1), end.copy()
        live = np.flatnonzero(first < last)
        while len(live):
            middle = (first[live] + last[live]) // 2
            smaller = self._low(middle) < low[live]
            first[live[smaller]] = middle[smaller] + 1
            last[live[~smaller]] = middle[~smaller]
            live = live[first[live] < last[live]]
        hit = np.flatnonzero(first < end)
        hit = hit[self._low(first[hit]) == low[hit]]
        found[hit] = first[hit]
        return found.astype(np.int32)


# Place of the n-th zero (from 0) in each byte.
_bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
NTH_ZERO = np.argsort(_bits, axis=1, kind="stable")


def write_trie(path: str, levels: dict[str, np.ndarray]) -> None:
    store, path = fs.FileSystem.from_uri(path)
    store.create_dir(os.path.dirname(path), recursive=True)
    names, parts = list(levels), [np.ascontiguousarray(x).tobytes() for x in levels.values()]
    batch = pa.record_batch([pa.array(names), pa.array(parts, pa.large_binary())], names=["level", "data"])
    with store.open_output_stream(path) as sink, ipc.new_file(sink, batch.schema) as file:
        file.write_batch(batch)


def open_trie(path: str) -> dict[str, np.ndarray]:
    """The levels of a trie file as bytes; of a local file, only what is used is read."""
    store, path = fs.FileSystem.from_uri(path)
    local = isinstance(store, fs.LocalFileSystem)
    batch = ipc.open_file(pa.memory_map(path) if local else store.open_input_file(path)).get_batch(0)
    return {n.as_py(): np.frombuffer(d.as_buffer(), np.uint8) for n, d in zip(batch["level"], batch["data"])}


def tokens(texts: pa.Array):
    """Hash of every token, an end behind each text, and each text's first token (with the end)."""
    hashes, firsts = [], [np.zeros(1, np.int64)]
    total = 0
    for _, _, data, offsets in text_blocks(texts):
        words, starts = word_hashes(data, offsets)
        hashes.append(np.insert(words, starts[1:], END))
        firsts.append(total + starts[1:] + np.arange(1, len(starts)))
        total = firsts[-1][-1]
    return np.concatenate([np.zeros(0, np.uint64), *hashes]), np.concatenate(firsts)


def distinct(values: np.ndarray, weights: np.ndarray):
    """Sorted distinct values, the sum of their weights, and the place of every value."""
    order = np.argsort(values)
    ordered = values[order]
    new = np.ones(len(values), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    ordered = ordered[new]
    place = np.empty(len(values), np.int32)
    place[order] = np.cumsum(new, dtype=np.int32) - 1
    del order
    return ordered, np.bincount(place, weights, len(ordered)).astype(np.int64), place


def node_keys(parents: np.ndarray, words: np.ndarray) -> np.ndarray:
    """A node's number in its level: its parent's place, then 32 bits of its word."""
    return (parents.astype(np.uint64) << np.uint64(32)) | words


def parents_of(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(32)).astype(np.int32)


def quantise(chances: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return np.minimum(np.ceil(-np.log10(chances) / QUANTUM - 1e-9), UNSEEN).astype(np.uint8)


# The chance that each step stands for.
CHANCES = np.append(10.0 ** (-QUANTUM * np.arange(UNSEEN)), 0.0)


def planes(values: np.ndarray) -> bytes:
    """The numbers' first bytes, then their second bytes and so on, which compresses well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T).tobytes()


def from_planes(data: bytes, kind) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def joined(column, kind) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *(from_planes(x, kind) for x in column)])


def held_out() -> F.Column:
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS == HELD_OUT


def block_trie(rows: pd.DataFrame, order: int, split: tuple[np.ndarray, np.ndarray, np.ndarray]):
    """All n-grams of a block's texts as a trie, and each token's path in it.

    ``split`` names the words whose successors are spread: hashes, occurrences and parts.
    Returns the levels (keys, learned counts), the occurrences of split contexts, and for
    each level the node and the parent of every token; then the places of the texts' tokens
    and each text's first token among them.
    """
    words, firsts = tokens(pa.array(rows["text"], pa.large_string()))
    learned = np.repeat(~rows["held_out"].to_numpy(bool), np.diff(firsts))
    # Ends stand before each text too, so that its first words have a context.
    gaps = np.repeat(firsts[:-1], order - 1)
    real = np.insert(np.ones(len(words), bool), gaps, False)
    learned, words = np.insert(learned, gaps, False), np.insert(words, gaps, END)

    before = np.append(END, words[:-1])
    hashes, occurrences, parts = split
    at = np.minimum(np.searchsorted(hashes, before), max(len(hashes) - 1, 0))
    spread = np.flatnonzero(hashes[at] == before) if len(hashes) else np.zeros(0, np.int64)
    at = at[spread]
    part = mix(words[spread]) % parts[at]
    keys, counts, place = distinct(
        np.concatenate([words, mix(before[spread] + part + np.uint64(1))]),
        np.append(learned, np.zeros(len(spread), bool)),
    )
    nodes = place[: len(words)]
    parents = np.append(nodes[-1:], nodes[:-1])  # the last token is an end, as before the first
    parents[spread] = place[len(words) :]
    totals = np.zeros(len(keys), np.int64)
    totals[parents[spread]] = occurrences[at]

    levels, paths = [(keys, counts)], [(nodes, None)]
    del before, place
    short = mix(words) >> np.uint64(32)
    for _ in range(1, order):
        keys, counts, nodes = distinct(node_keys(parents, short), learned)
        levels.append((keys, counts))
        paths.append((nodes, parents))
        parents = np.append(nodes[-1:], nodes[:-1])
    return levels, totals, paths, np.flatnonzero(real), firsts


def shard_requests(levels, totals: np.ndarray, shards: int):
    """Cut a block's trie into one for each shard that keeps some of its first words."""
    shard = ((levels[0][0] >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)
    cuts = [np.searchsorted(shard, np.arange(shards + 1))]
    for keys, _ in levels[1:]:
        cuts.append(np.searchsorted(keys, cuts[-1].astype(np.uint64) << np.uint64(32)))
    for s in np.flatnonzero(np.diff(cuts[0])):
        spans = [slice(c[s], c[s + 1]) for c in cuts]
        below = list(zip(levels[1:], spans[1:], spans))
        yield (
            int(s),
            planes(levels[0][0][spans[0]]),
            planes(totals[spans[0]]),
            [planes(counts[span].astype(np.uint32)) for (_, counts), span in zip(levels, spans)],
            [planes(keys[span].astype(np.uint32)) for (keys, _), span, _ in below],
            [
                planes(np.bincount(parents_of(keys[span]) - up.start, minlength=up.stop - up.start).astype(np.uint32))
                for (keys, _), span, up in below
            ],
        )


def build_trie(first: np.ndarray, totals: np.ndarray, counts: list, words: list, parents: list) -> dict[str, np.ndarray]:
    """Merge what all blocks sent into the levels of one trie; n-grams never learned are left out."""
    keys, n, place = distinct(first, counts[0])
    levels = [(keys, n)]
    given = np.zeros(len(keys), np.int64)
    given[place[totals > 0]] = totals[totals > 0]
    for k in range(1, len(counts)):
        keys, n, place = distinct(node_keys(place[parents[k - 1]], words[k - 1]), counts[k])
        levels.append((keys, n))
    keep = [n > 0 for _, n in levels]
    for k in range(len(levels) - 1, 0, -1):
        keep[k - 1][parents_of(levels[k][0][keep[k]])] = True

    trie = {"n": levels[0][1][keep[0]]}
    for k, (keys, n) in enumerate(levels):
        if k:
            up = parents_of(keys)
            follow = np.bincount(up, n, len(levels[k - 1][0]))
            if k == 1:
                follow = np.where(given > 0, given, follow)
            trie[f"weight{k - 1}"] = quantise(PRIOR / (follow + PRIOR))[keep[k - 1]]
            trie[f"chance{k}"] = quantise(n / (follow[up] + PRIOR))[keep[k]]
            keys = node_keys((np.cumsum(keep[k - 1]) - 1)[up], keys & np.uint64(0xFFFFFFFF))
        level = EliasFano.encode(keys[keep[k]], 4 if k else None)
        trie |= {f"low{k}": level.low, f"high{k}": level.high, f"width{k}": np.array([level.low.shape[1]])}
    return trie


def look_up(trie: dict[str, np.ndarray], first: np.ndarray, words: list, parents: list):
    """Follow n-grams from their first words on: counts of these, then chances and weights by level."""

    def level(k):
        return EliasFano(trie[f"low{k}"].reshape(-1, int(trie[f"width{k}"].view(np.int64)[0])), trie[f"high{k}"])

    found = level(0).find(first)
    n = np.append(trie["n"].view(np.int64), 0)[found]
    steps, weights = [], []
    for k in range(1, len(words) + 1):
        weights.append(np.append(trie[f"weight{k - 1}"], np.uint8(0))[found])
        context = found[parents[k - 1]]
        found = np.full(len(context), -1, np.int32)
        known = np.flatnonzero(context >= 0)
        found[known] = level(k).find(node_keys(context[known], words[k - 1][known]))
        steps.append(np.append(trie[f"chance{k}"], np.uint8(UNSEEN))[found])
    return n, steps, weights


def score_texts(docs: DataFrame, order: int = ORDER, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Learn a model of n-grams of ``order`` words (2 or more) from ``docs`` (doc_id, text) and score them all.

    Tokens are the words between white space, with A-Z in lower case, and one end
    per text.  Returns one row per document: doc_id, held_out (not learned from),
    n_tokens, n_known (tokens seen in training), train_tokens, base_score (log10
    probability from word counts plus one) and score (that of the model).  A null
    or empty text is just its end.  Rows without a doc_id are left out, repeated
    rows stay, other columns are not read.  An empty table gives an empty result.
    """
    steps = Steps(docs.sparkSession, "ngram-model")
    texts = texts_of(docs).withColumn("held_out", held_out())

    def count(batches):
        np.seterr(over="ignore")
        for batch in batches:
            words, firsts = tokens(batch["text"])
            learned = np.repeat(~batch["held_out"].to_numpy(zero_copy_only=False), np.diff(firsts))
            words, n, _ = distinct(words[learned], np.ones(int(learned.sum()), bool))
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], names=["word", "n"])

    vocabulary = steps.write(
        texts.mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")), "vocabulary"
    )
    learned = vocabulary.agg(F.count(F.lit(1)).alias("words"), F.coalesce(F.sum("n"), F.lit(0)).alias("tokens")).first()
    train_tokens, outcomes = learned["tokens"], learned["tokens"] + learned["words"] + 1
    blocks = shards = 1 + train_tokens // block_tokens
    frequent = vocabulary.filter(F.col("n") > max(block_tokens, train_tokens * SPLIT_SHARE)).toPandas()
    hashes, occurrences = frequent["word"].to_numpy(np.int64).view(np.uint64), frequent["n"].to_numpy(np.int64)
    by_hash = np.argsort(hashes)
    split = hashes[by_hash], occurrences[by_hash], (1 + occurrences[by_hash] // block_tokens).astype(np.uint64)
    folder = f"{steps.folder}/tries"

    def ask(rows: pd.DataFrame) -> pd.DataFrame:
        """One row for each shard, with the n-grams that it keeps."""
        np.seterr(over="ignore")
        levels, totals = block_trie(rows.sort_values(["doc_id", "text"]), order, split)[:2]
        out = pd.DataFrame(shard_requests(levels, totals, shards), columns=["shard", "first", "totals", "n", "words", "successors"])
        return out.assign(block=rows["block"].iloc[0])

    def answer(rows: pd.DataFrame) -> pd.DataFrame:
        """Build the shard's trie from what all blocks sent, then look their n-grams up."""
        np.seterr(over="ignore")
        first, totals = joined(rows["first"], np.uint64), joined(rows["totals"], np.int64)
        counts = [joined(rows["n"].str[k], np.uint32) for k in range(order)]
        words = [joined(rows["words"].str[k], np.uint32) for k in range(order - 1)]
        parents = [np.repeat(np.arange(len(counts[k]), dtype=np.int32), joined(rows["successors"].str[k], np.uint32)) for k in range(order - 1)]
        path = f"{folder}/{uuid.uuid4().hex}.arrow"
        write_trie(path, build_trie(first, totals, counts, words, parents))
        n, found, weights = look_up(open_trie(path), first, words, parents)
        ends = [np.cumsum([len(x) // 4 for x in rows["n"].str[k]])[:-1] for k in range(order)]
        return pd.DataFrame(
            {
                "block": rows["block"].to_numpy(),
                "shard": rows["shard"].to_numpy(),
                "n": [planes(x) for x in np.split(n, ends[0])],
                "chances": list(zip(*([x.tobytes() for x in np.split(f, e)] for f, e in zip(found, ends[1:])))),
                "weights": list(zip(*([x.tobytes() for x in np.split(w, e)] for w, e in zip(weights, ends)))),
            }
        )

    def score(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        """Put the shards' answers back in the block's order and add up its texts."""
        np.seterr(over="ignore")
        rows = rows.sort_values(["doc_id", "text"])
        paths, real, firsts = block_trie(rows, order, split)[2:]
        answers = answers.sort_values("shard")
        seen = joined(answers["n"], np.int64)[paths[0][0]]
        alone = (seen + 1) / outcomes
        after = alone
        for k in range(1, order):
            found, weights = (
                np.frombuffer(b"".join(answers[c].str[k - 1]), np.uint8) for c in ("chances", "weights")
            )
            nodes, parents = paths[k]
            after = CHANCES[found[nodes]] + CHANCES[weights[parents]] * after
        total = [
            np.add.reduceat(x[real], firsts[:-1]) for x in (np.log10(alone), np.log10(after), (seen > 0).astype(np.int64))
        ]
        return pd.DataFrame(
            {
                "doc_id": rows["doc_id"],
                "held_out": rows["held_out"],
                "n_tokens": np.diff(firsts),
                "n_known": total[2],
                "train_tokens": train_tokens,
                "base_score": total[0],
                "score": np.logaddexp(total[0] * np.log(10), total[1] * np.log(10)) / np.log(10) - np.log10(2),
            }
        )

    dealt = texts.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int"))
    asked = dealt.groupBy("block").applyInPandas(
        ask,
        "shard int, block int, first binary, totals binary, n array<binary>, words array<binary>, successors array<binary>",
    )
    answers = asked.groupBy("shard").applyInPandas(
        answer, "block int, shard int, n binary, chances array<binary>, weights array<binary>"
    )
    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(
        score,
        "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double",
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all of ``documents``; see :func:`score_texts`."""
    return score_texts(read_table(spark, data_dir, "documents"))
