"""Allow or block URLs by many wildcard rules at once.

All rules are packed into one bit-parallel automaton (Shift-And over several
64-bit words): one bit stands for one place in one rule, and one step per
character advances every rule of every URL of a batch.  The cost per URL does
not depend on which rules it meets.

The automaton reads a URL's canonical form: a dot, the host in lower case, an
end-of-host mark and the path.  A rule's host therefore fits that host and all
its subdomains, and its path fits every path that starts with it.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfit.sources.tables import read_table

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
HOST_END = 256  # a symbol of its own, so that no URL can hold it
RESULT_SCHEMA = "page_id bigint, host string, path string, rule string, verdict string"


class Rule(NamedTuple):
    """``host`` and ``path`` may hold ``*`` (any characters) and ``?`` (one character)."""

    verdict: str
    host: str
    path: str


# The rules of the crawl: commercial and national sections that are in or out.
CRAWL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


class Automaton:
    """The packed masks of a set of rules; earlier rules win, so order them by rank."""

    def __init__(self, rules):
        places = []  # (symbols that enter the place, symbols that keep it)
        self.first, self.last = [], []
        no_host_end = np.arange(257) != HOST_END
        anything, nothing = np.ones(257, bool), np.zeros(257, bool)
        for rule in rules:
            self.first.append(len(places))
            places.append([nothing, no_host_end.copy()])  # any subdomain before the host
            for part, any_char in ((f".{rule.host}", no_host_end), (None, None), (rule.path, anything)):
                if part is None:
                    places.append([np.arange(257) == HOST_END, nothing.copy()])
                    continue
                for byte in part.encode():
                    if byte == ord("*"):
                        places[-1][1] |= any_char
                    else:
                        enters = any_char if byte == ord("?") else np.arange(257) == byte
                        places.append([enters, nothing.copy()])
            places[-1][1] |= anything  # any rest of the path
            self.last.append(len(places) - 1)
        self.words = -(-max(len(places), 1) // 64)
        self.enter, self.keep = (
            self._pack(np.array([p[i] for p in places], bool).reshape(-1, 257)) for i in (0, 1)
        )
        self.start = self._pack(self._marks(self.first, len(places)))[0]
        self.final = self._pack(self._marks(self.last, len(places)))[0]

    @staticmethod
    def _marks(places, n):
        marks = np.zeros((n, 1), bool)
        marks[places] = True
        return marks

    def _pack(self, table):
        """Rows are places, columns symbols: gives one row of 64-bit words per symbol."""
        bits = np.zeros((table.shape[1], self.words * 64), bool)
        bits[:, : table.shape[0]] = table.T
        return np.packbits(bits, axis=1, bitorder="little").view(np.uint64)

    def match(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Index of the first rule that fits each string, or -1."""
        state = np.repeat(self.start[None, :], len(offsets) - 1, axis=0)
        at, end = offsets[:-1].copy(), offsets[1:]
        live = np.flatnonzero(at < end)
        while len(live):
            symbol, now = symbols[at[live]], state[live]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            now = (moved & self.enter[symbol]) | (now & self.keep[symbol])
            state[live] = now
            at[live] += 1
            # A string is settled at its end, or when only fitted or no rules are left.
            live = live[(at[live] < end[live]) & (now & ~self.final).any(axis=1)]
        found = np.full(len(state), -1)
        for i in reversed(range(len(self.last))):
            word, bit = divmod(self.last[i], 64)
            found[(state[:, word] >> np.uint64(bit)) & np.uint64(1) == 1] = i
        return found


def judge_urls(pages: DataFrame, rules=CRAWL_RULES, default: str = "allow") -> DataFrame:
    """Judge every row of ``pages`` (page_id, url): page_id, host, path, rule, verdict.

    The longest fitting rule (host and path together) decides; among equally
    long ones, the first given.  Without one, ``rule`` is null and ``verdict``
    is ``default``.  A URL that is null or lacks ``://`` has an empty host and
    path and fits no rule.  Every row gives one row, repeated ones too; other
    columns are not read.
    """
    ranked = sorted(rules, key=lambda r: -len(r.host + r.path))
    automaton = Automaton(ranked)
    names = pa.array([r.host + r.path for r in ranked], pa.string())
    verdicts = pa.array([r.verdict for r in ranked] + [default], pa.string())

    def judge(batches):
        for batch in batches:
            texts = [
                b"." + host.encode() + b"\0" + path.encode()
                for host, path in zip(batch["host"].to_pylist(), batch["path"].to_pylist())
            ]
            offsets = np.cumsum([0, *map(len, texts)])
            symbols = np.frombuffer(b"".join(texts), np.uint8).astype(np.int16)
            hosts = pc.binary_length(batch["host"]).to_numpy(zero_copy_only=False)
            symbols[offsets[:-1] + 1 + hosts] = HOST_END
            found = automaton.match(symbols, offsets)
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns,
                    names.take(pa.array(found, mask=found < 0)),
                    verdicts.take(pa.array(np.where(found < 0, len(ranked), found))),
                ],
                names=["page_id", "host", "path", "rule", "verdict"],
            )

    url = F.coalesce("url", F.lit(""))
    host = F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, UPPER.lower())
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    return parts.mapInArrow(judge, RESULT_SCHEMA)


def crawl_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of the crawl rules on every URL of ``pages``; see :func:`judge_urls`."""
    return judge_urls(read_table(spark, data_dir, "pages"))
