"""Document quality from a linear-chain conditional random field over lines.

Every line of a document is labelled good or bad.  A label depends on features
of the line and of its two neighbours, and on the labels next to it.  The
forward-backward algorithm gives each line's probability of being good; their
mean, weighted by the lines' lengths, is the quality of the document.

The weights are fitted by gradient ascent on a bounded sample of labelled
documents (``TRAINING_DOCS``), each with its whole text; all lines of a document
carry its label.  Every document is then scored in parallel.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfit.llm.tables import texts_of
from reelfit.llm.text_arrays import text_blocks, word_hashes
from reelfit.sources.tables import read_table

# The fit uses at most so many documents.
TRAINING_DOCS = 6_000
STEPS = 150
RIDGE = 1e-5
STICKY = 5.0
# Documents that score less are rejected.
GOOD_FROM = 0.3
# One in HELD_OUT_EVERY labelled documents is never learned from.
HELD_OUT_EVERY = 5

# Shares of a line's bytes: capitals, digits, marks of ordinary prose, bars, other marks.
BYTE_CLASSES = [
    np.isin(np.arange(256), list(members))
    for members in (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'\"-", b"|", b"!?", b"#$%&*+/<=>@[\\]^_`{}~")
]
N_FEATURES = 3 * (len(BYTE_CLASSES) + 5) + 1


def line_features(data: np.ndarray, offsets: np.ndarray):
    """Features of every line, the lines' lengths, and each text's first line (with the end).

    A text has one line more than it has line feeds, so an empty text has one line.
    """
    feeds = np.flatnonzero(data == 10) + 1
    # A line starts at each text's start and after each line feed within the text.
    starts = np.sort(np.concatenate([offsets[:-1], feeds]), kind="stable")
    text_of = np.concatenate([np.arange(len(offsets) - 1), np.searchsorted(offsets[1:], feeds - 1, "right")])
    firsts = np.concatenate([[0], np.cumsum(np.bincount(text_of, minlength=len(offsets) - 1))])
    edges = np.append(starts, len(data))
    length = np.diff(edges)

    def share(flags):
        return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[edges]) / np.maximum(length, 1)

    columns = [share(members[data]) for members in BYTE_CLASSES]
    accented = np.zeros(len(data), bool)  # Latin capitals with accents, in UTF-8
    accented[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)
    columns[0] += share(accented)
    words, first_words = word_hashes(data, edges)
    n_words = np.diff(first_words)
    repeats = np.zeros(len(words), bool)
    repeats[1:] = words[1:] == words[:-1]
    repeats[first_words[:-1][n_words > 0]] = False
    repeated = np.diff(np.concatenate([[0], np.cumsum(repeats)])[first_words])
    columns += [
        repeated / np.maximum(n_words, 1),
        np.minimum(length / np.maximum(n_words, 1), 40) / 10,
        np.log1p(length) / 10,
        n_words == 0,
        np.minimum(columns[0] * 4, 1),
    ]
    own = np.stack(columns, axis=1).astype(np.float64)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[firsts[:-1]] = 0
    after[firsts[1:] - 1] = 0
    return np.hstack([own, before, after, np.ones((len(own), 1))]), length, firsts


def marginals(scores: np.ndarray, transitions: np.ndarray, firsts: np.ndarray):
    """Probability that each line is good, and the expected counts of label pairs.

    ``scores`` are the lines' log-odds of good; ``transitions[a, b]`` scores
    label b after label a.  Sequences are advanced together, line by line.
    """
    step = np.exp(transitions - transitions.max())
    node = np.stack([1 / (1 + np.exp(np.clip(scores, -50, 50))), 1 / (1 + np.exp(-np.clip(scores, -50, 50)))], axis=1)
    lengths = np.diff(firsts)
    order = np.argsort(-lengths, kind="stable")
    longest_first, counts = firsts[:-1][order], lengths[order]
    active = np.searchsorted(-counts, -np.arange(counts.max(initial=0)), "left")
    forward, backward = node.copy(), np.full_like(node, 0.5)
    for i in range(len(active)):
        at = longest_first[: active[i]] + i
        if i:
            forward[at] *= forward[at - 1] @ step
        forward[at] /= forward[at].sum(axis=1, keepdims=True)
    for i in range(len(active) - 1, 0, -1):
        at = longest_first[: active[i]] + i
        back = (node[at] * backward[at]) @ step.T
        backward[at - 1] = back / back.sum(axis=1, keepdims=True)
    both = forward * backward
    inner = np.setdiff1d(np.arange(1, len(node)), firsts)
    pairs = forward[inner - 1][:, :, None] * step * (node[inner] * backward[inner])[:, None, :]
    pairs /= pairs.sum(axis=(1, 2), keepdims=True)
    return both[:, 1] / both.sum(axis=1), pairs.sum(axis=0)


def fit(features: np.ndarray, firsts: np.ndarray, good: np.ndarray):
    """Weights and transition scores that make the labels of the sequences likely."""
    weights, transitions = np.zeros(features.shape[1]), np.zeros((2, 2))
    if len(good) == 0:
        return weights, transitions
    lengths = np.diff(firsts)
    label = np.repeat(good, lengths).astype(np.float64)
    seen = np.diag([(lengths - 1)[good == 0].sum(), (lengths - 1)[good == 1].sum()]).astype(np.float64)
    # Start from lines that mostly have the label of the line before.
    theta = np.concatenate([weights, [STICKY, 0, 0, STICKY]])
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for i in range(1, STEPS + 1):  # Adam
        likely, pairs = marginals(features @ theta[:-4], theta[-4:].reshape(2, 2), firsts)
        slope = np.concatenate([features.T @ (label - likely), (seen - pairs).ravel()]) / len(label) - RIDGE * theta
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        theta = theta + 0.2 * (mean / (1 - 0.9**i)) / (np.sqrt(square / (1 - 0.99**i)) + 1e-8)
    return theta[:-4], theta[-4:].reshape(2, 2)


def held_out() -> F.Column:
    """Documents whose labels are never learned from, by a checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string")) % HELD_OUT_EVERY == 0


def train(docs: DataFrame, labels: DataFrame):
    """Fit the model on documents whose ``labels.quality`` is 0 or 1."""
    chosen = (
        labels.filter(F.col("quality").isin(0, 1) & ~held_out())
        .select("doc_id", "quality")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(TRAINING_DOCS)
    )

    def features(batches):
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch["text"]):
                rows, _, firsts = line_features(data, offsets)
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch["doc_id"][first:last],
                        "quality": batch["quality"][first:last],
                        "rows": [rows[a:b].astype(np.float32).tobytes() for a, b in zip(firsts, firsts[1:])],
                    }
                )

    rows = (
        texts_of(docs)
        .join(F.broadcast(chosen), "doc_id")
        .select("doc_id", "text", F.col("quality").cast("int"))
        .mapInArrow(features, "doc_id bigint, quality int, rows binary")
        .limit(TRAINING_DOCS)
        .toArrow()
        .sort_by("doc_id")
    )
    parts = [np.frombuffer(r, np.float32).reshape(-1, N_FEATURES) for r in rows["rows"].to_pylist()]
    firsts = np.concatenate([[0], np.cumsum([len(p) for p in parts], dtype=np.int64)])
    table = np.concatenate([np.zeros((0, N_FEATURES)), *parts])
    return fit(table, firsts, rows["quality"].to_numpy())


def text_scorer(docs: DataFrame, labels: DataFrame):
    """A function of a text column: the quality of each text by a model fitted on ``labels``.

    It judges a row by its own text, so rows that share a doc_id may differ.  A null or
    empty text is scored as one empty line; without labelled documents every score is 0.5.
    """
    weights, transitions = train(docs, labels)

    def scores(texts: pa.Array) -> pa.Array:
        found = [np.zeros(0)]
        for _, _, data, offsets in text_blocks(texts):
            rows, length, firsts = line_features(data, offsets)
            likely, _ = marginals(rows @ weights, transitions, firsts)
            weight = length + 1.0
            found.append(np.add.reduceat(likely * weight, firsts[:-1]) / np.add.reduceat(weight, firsts[:-1]))
        return pa.array(np.concatenate(found).clip(0, 1))

    return F.arrow_udf(scores, "double")


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score ``docs`` (doc_id, text) by a model fitted on ``labels`` (doc_id, quality).

    Returns one row per document: doc_id, held_out (its label was not learned
    from), score (0 to 1, higher is better) and predicted (1 from ``GOOD_FROM``
    on); see :func:`text_scorer`.  Rows without a doc_id are left out, repeated
    rows stay, other columns are not read.
    """
    scored = texts_of(docs).select("doc_id", text_scorer(docs, labels)("text").alias("score"))
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all of ``documents``; see :func:`score_documents`."""
    return score_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
