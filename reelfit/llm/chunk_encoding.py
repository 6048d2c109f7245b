"""BPE encoding and decoding of a corpus that reuses repeated passages.

Texts are cut into content-defined chunks: a rolling hash over the last
``WINDOW`` bytes proposes the cuts, so the same passage gets the same chunks in
every document that holds it, wherever it stands.  Of the texts that a task
holds in memory, each distinct chunk is encoded once.

A chunk's ids may only be used if its neighbours do not change them.  So the
words on both sides of every cut are also encoded together; where that differs
from encoding them apart, the cut moves on to the next white space and is tested
again, until all joins agree.
"""

from __future__ import annotations

import hashlib
import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from reelfit.llm.tables import texts_of
from reelfit.llm.text_arrays import prefix_hashes, row_blocks, span_hashes, text_bytes
from reelfit.llm.word_encoder import gather, worker_encoder
from reelfit.sources.tables import read_table

WINDOW = 16
# Mean distance of proposed cuts in bytes, a power of two.
CHUNK_BYTES = 512
ENCODE_BYTES = 8 << 20
TOKENIZER = "word_bpe_49k.json"
RESULT_SCHEMA = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"


def spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.LargeStringArray:
    """The byte spans [start, end) as a string column."""
    counts = ends - starts
    offsets = np.concatenate([[0], np.cumsum(counts)])
    return pa.LargeStringArray.from_buffers(
        len(starts), pa.py_buffer(offsets), pa.py_buffer(gather(data, starts, counts))
    )


def proposed_cuts(data: np.ndarray) -> np.ndarray:
    """Places whose preceding window has a hash that ends in zeros."""
    if len(data) < WINDOW:
        return np.zeros(0, np.int64)
    starts = np.arange(len(data) - WINDOW + 1)
    hashes = span_hashes(prefix_hashes(data, lower=False), starts, starts + WINDOW)
    return np.flatnonzero(hashes & np.uint64(CHUNK_BYTES - 1) == 0) + WINDOW


class ChunkEncoder:
    """Encodes columns of texts chunk by chunk, and decodes ids."""

    def __init__(self, tokenizer_json: str):
        self.words = worker_encoder(tokenizer_json)
        self.tokenizer = self.words.tokenizer
        # Without a decoder of its own, a tokenizer decodes to its tokens with spaces between them.
        self.plain = json.loads(tokenizer_json).get("decoder") is None
        self.tokens = pa.array(
            [self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size())], pa.string()
        )

    def _agree(self, data, left, cut, right) -> np.ndarray:
        """Whether the words [left, cut) and [cut, right) have the same ids together and apart."""
        joined = spans(data, left, right).dictionary_encode()
        _, example = np.unique(joined.indices.to_numpy(), return_index=True)
        example = example.astype(np.int64)
        whole, n_whole = self.words.encode_whole(joined.dictionary.to_pylist())
        # The words before and after the cut, one after the other.
        edges = np.stack([left[example], cut[example], right[example]], axis=1)
        apart, n_apart = self.words.encode(spans(data, edges[:, :2].ravel(), edges[:, 1:].ravel()))
        n_apart = n_apart.reshape(-1, 2).sum(axis=1)
        parts = zip(np.split(whole, np.cumsum(n_whole)[:-1]), np.split(apart, np.cumsum(n_apart)[:-1]))
        same = np.array([np.array_equal(a, b) for a, b in parts])
        # The same joined text can be cut at another place; those cuts are tested on their own.
        place = cut - left
        usual = place == place[example][joined.indices.to_numpy()]
        agree = same[joined.indices.to_numpy()] & usual
        if not usual.all():
            agree[~usual] = self._agree(data, left[~usual], cut[~usual], right[~usual])
        return agree

    def cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Places inside the texts where they can be encoded apart."""
        space = data == 0x20
        # A space between two other characters; runs of white space stay whole.
        blank = np.isin(data, np.frombuffer(b" \t\n\x0b\x0c\r", np.uint8))
        single = np.flatnonzero(space[1:-1] & ~blank[:-2] & ~blank[2:]) + 1
        edge = np.append(space, True)
        edge[offsets] = True
        word_ends = np.flatnonzero(edge)
        settled, open_cuts = [offsets[:0]], proposed_cuts(data)
        while len(open_cuts):
            at = np.searchsorted(single, open_cuts)
            found = np.unique(single[at[at < len(single)]])
            text = np.searchsorted(offsets, found, "right")
            found = found[(found > offsets[text - 1]) & (found + 1 < offsets[text])]
            if not len(found):
                break
            i = np.searchsorted(word_ends, found)
            agree = self._agree(data, word_ends[i - 1], found, word_ends[i + 1])
            settled.append(found[agree])
            open_cuts = found[~agree] + 1
        return np.unique(np.concatenate(settled))

    def encode(self, texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row (unsigned 32-bit), and how many each text has."""
        data, offsets = text_bytes(texts)
        edges = np.union1d(self.cuts(data, offsets), offsets)
        chunks = spans(data, edges[:-1], edges[1:]).dictionary_encode()
        ids, counts = self.words.encode(chunks.dictionary)
        starts, used = np.cumsum(counts) - counts, chunks.indices.to_numpy()
        before = np.concatenate([[0], np.cumsum(counts[used])])[np.searchsorted(edges, offsets)]
        return gather(ids, starts[used], counts[used]), np.diff(before)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> pa.LargeStringArray:
        """The texts that the ids stand for, special tokens included."""
        ends = np.concatenate([[0], np.cumsum(counts)])
        if self.plain:
            tokens = self.tokens.take(pa.array(ids))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), tokens)
            return pc.binary_join(lists, " ").cast(pa.large_string())
        parts = [ids[a:b].tolist() for a, b in zip(ends, ends[1:])]
        return pa.array(self.tokenizer.decode_batch(parts, skip_special_tokens=False), pa.large_string())


def encode_and_decode(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Encode ``docs`` (doc_id, text) and decode the ids again.

    Returns one row per document: doc_id, n_tokens, and the SHA-256 digests of
    the ids (little-endian unsigned 32-bit integers) and of the decoded text.
    A null or empty text has no ids and decodes to an empty text.  Rows without
    a doc_id are left out, repeated rows stay, other columns are not read.
    """

    def run(batches):
        encoder = None
        for batch in batches:
            encoder = encoder or ChunkEncoder(tokenizer_json)
            for first, last, texts in row_blocks(batch["text"], ENCODE_BYTES):
                ids, counts = encoder.encode(texts)
                decoded = encoder.decode(ids, counts)
                raw, ends = memoryview(ids.astype("<u4").tobytes()), np.cumsum(counts) * 4
                text, edges = text_bytes(decoded)
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch["doc_id"][first:last],
                        "n_tokens": counts.astype(np.int64),
                        "ids_sha256": [hashlib.sha256(raw[e - 4 * c : e]).hexdigest() for e, c in zip(ends, counts)],
                        "decoded_sha256": [hashlib.sha256(text[a:b]).hexdigest() for a, b in zip(edges, edges[1:])],
                    }
                )

    return texts_of(docs).mapInArrow(run, RESULT_SCHEMA)


def encoding_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode all of ``documents``; see :func:`encode_and_decode`."""
    tokenizer = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER).read_text()
    return encode_and_decode(read_table(spark, data_dir, "documents"), tokenizer)
