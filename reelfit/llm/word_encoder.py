"""Encode texts with a BPE tokenizer, each distinct word once.

Merging is the slow part of BPE, and merges never cross the white space between
words.  So texts are cut before white space (and before a full stop or comma), each distinct piece is encoded
once by the tokenizers library, and the ids of whole texts are put together
from the pieces.  Texts where such a cut could change the ids go through the
library whole.
"""

from __future__ import annotations

import itertools
import os
import re
import sys
import types

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Words kept for the next texts; about 100 MB.
CACHE_WORDS = 500_000
# Name under which a Python worker keeps its encoders.
WORKER_ENCODERS = "reelfit_worker_encoders"
# White space that the tokenizer may see as one run.
LONG_RUN = r"[\s\v\x{85}\p{Z}]{3}|[\s\v\x{85}\p{Z}]{2}$"
# A full stop or comma is never merged with the letter before it.  The dotted capital I is
# left out: its lower-case form ends in a combining dot, which is no letter.
LETTER_AND_MARK = r"([^\PL\x{130}])([.,])"
RARE_SPACE = re.compile("[\x1c-\x1f\x85\xa0  -     　\0]")
RUN_AND_WORD = re.compile(r"[ \t-\r]+[^ \t-\r]*|[^ \t-\r]+")


def gather(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the runs values[start : start + count]."""
    ends = np.cumsum(counts)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.repeat(starts - ends + counts, counts) + np.arange(total)]


class WordEncoder:
    """Encodes columns of texts; ``tokenizer_json`` is the content of a tokenizer file."""

    def __init__(self, tokenizer_json: str, cache_words: int = CACHE_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.marks = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.cache_words = cache_words
        self._forget()

    def _forget(self):
        self.known: dict[str, int] = {}
        self.ids = np.zeros(1 << 16, np.uint32)
        self.starts = np.zeros(1 << 16, np.int64)
        self.n_ids = 0

    def encode_whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, straight from the library, and how many each text has."""
        coded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = [e.ids for e in coded]
        counts = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter(itertools.chain.from_iterable(ids), np.uint32, int(counts.sum())), counts

    def _learn(self, words: list[str]) -> np.ndarray:
        """Numbers of the words in the cache; new ones are encoded first."""
        if len(self.known) + len(words) > self.cache_words:
            self._forget()
        known = self.known
        new = [w for w in words if w not in known]
        for first in range(0, len(new), 20_000):
            some = new[first : first + 20_000]
            flat, counts = self.encode_whole(some)
            n = len(known)
            while self.n_ids + len(flat) > len(self.ids):
                self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
            while n + len(some) + 1 > len(self.starts):
                self.starts = np.concatenate([self.starts, np.zeros_like(self.starts)])
            self.ids[self.n_ids : self.n_ids + len(flat)] = flat
            self.starts[n + 1 : n + len(some) + 1] = self.n_ids + np.cumsum(counts)
            self.n_ids += len(flat)
            known.update(zip(some, range(n, n + len(some))))
        return np.fromiter(map(known.__getitem__, words), np.int64, len(words))

    def _pieces(self, texts: pa.LargeStringArray):
        """Pieces of all texts in a row, and how many each text has."""
        hard = pc.or_(pc.match_substring_regex(texts, LONG_RUN), pc.match_substring(texts, "\0"))
        for mark in self.marks:
            hard = pc.or_(hard, pc.match_substring(texts, mark))
        cut = pc.replace_substring(pc.replace_substring(texts, " ", "\0 "), "\n", "\0\n")
        pieces = pc.split_pattern(pc.replace_substring_regex(cut, LETTER_AND_MARK, "\\1\0\\2"), "\0")
        if pc.any(hard).as_py():
            rows = pieces.to_pylist()
            for i in np.flatnonzero(hard.to_numpy(zero_copy_only=False)):
                text = texts[int(i)].as_py()
                whole = RARE_SPACE.search(text) or any(mark in text for mark in self.marks)
                rows[i] = [text] if whole else RUN_AND_WORD.findall(text)
            pieces = pa.array(rows, pa.large_list(pa.large_string()))
        return pieces.flatten(), pc.list_value_length(pieces).to_numpy(zero_copy_only=False)

    def encode(self, texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row (unsigned 32-bit), and how many each text has."""
        words, counts, per_text = self._known_words(texts)
        return gather(self.ids, self.starts[words], counts), per_text

    def count(self, texts: pa.LargeStringArray) -> np.ndarray:
        """How many ids each text has."""
        return self._known_words(texts)[2]

    def _known_words(self, texts: pa.LargeStringArray):
        """Cache numbers of all pieces in a row, how many ids each has, and how many each text has."""
        pieces, n_pieces = self._pieces(texts)
        coded = pieces.dictionary_encode()
        words = self._learn(coded.dictionary.to_numpy(zero_copy_only=False).tolist())[coded.indices.to_numpy(zero_copy_only=False)]
        counts = self.starts[words + 1] - self.starts[words]
        before = np.concatenate([[0], np.cumsum(counts)])
        ends = np.cumsum(n_pieces)
        return words, counts, before[ends] - before[ends - n_pieces]


def worker_encoder(tokenizer_json: str) -> WordEncoder:
    """The encoder of this Python worker, with the words that its earlier tasks have learned.

    Each task gets the functions of this package anew, with fresh globals.  A module made
    here outlives the task, as Spark reuses its workers.
    """
    kept = sys.modules.setdefault(WORKER_ENCODERS, types.ModuleType(WORKER_ENCODERS))
    if getattr(kept, "tokenizer_json", None) != tokenizer_json:
        kept.tokenizer_json, kept.encoder = tokenizer_json, WordEncoder(tokenizer_json)
    return kept.encoder
