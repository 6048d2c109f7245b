"""Words and rolling hashes of many texts at once, as numpy arrays.

The functions run inside Spark tasks.  A column of texts is cut into blocks of
whole texts, about ``BLOCK_BYTES`` each, so that the arrays stay small whatever
the size of an Arrow batch; one text longer than that is a block of its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
# An odd multiplier and its inverse modulo 2**64, for polynomial hashes.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)


def row_blocks(texts, block_bytes: int = BLOCK_BYTES):
    """Cut a string column into runs of whole texts: (first row, last row + 1, texts).

    A null text is an empty one.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = text_offsets(texts)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, last, texts[first:last]
        first = last


def text_offsets(texts: pa.LargeStringArray) -> np.ndarray:
    """Where each text starts in the column's bytes, and where the last one ends."""
    if len(texts) == 0:
        return np.zeros(1, np.int64)
    return np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]


def text_bytes(texts: pa.LargeStringArray):
    """All bytes of a column, and the offsets of its texts in them."""
    offsets = text_offsets(texts)
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_blocks(texts, block_bytes: int = BLOCK_BYTES):
    """Blocks of a string column as (first row, last row + 1, bytes, offsets)."""
    for first, last, block in row_blocks(texts, block_bytes):
        yield first, last, *text_bytes(block)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES: dict[tuple[bool, int], np.ndarray] = {}


def byte_values(lower: bool, seed: int = 0) -> np.ndarray:
    """A random 64-bit value for each byte; with ``lower``, A-Z count as a-z."""
    if (lower, seed) in _BYTE_VALUES:
        return _BYTE_VALUES[lower, seed]
    code = np.arange(256, dtype=np.uint64)
    if lower:
        code[65:91] += np.uint64(32)
    values = _BYTE_VALUES[lower, seed] = mix((code + np.uint64(1 + 1000 * seed)) * np.uint64(BASE))
    return values


_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n-1) modulo 2**64; kept for the next block."""
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, BLOCK_BYTES + 2), base, np.uint64)
        known[0] = 1
        _POWERS[base] = known = np.multiply.accumulate(known)
    return known[:n]


def prefix_hashes(data: np.ndarray, lower: bool, seed: int = 0) -> np.ndarray:
    """Running polynomial hash: entry i covers the first i bytes."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(byte_values(lower, seed)[data] * powers(BASE, len(data)), out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte spans [start, end): equal bytes give equal hashes."""
    return mix((prefix[ends] - prefix[starts]) * powers(BASE_INVERSE, len(prefix))[starts])


SEPARATOR = np.zeros(256, bool)
SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True


def word_spans(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray = SEPARATOR):
    """Start and end of every word, and the index of each text's first word (with the end).

    A word is a run of bytes that ``separator`` does not mark, within one text; by default,
    the ASCII space and 0x09-0x0D separate words.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~separator[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside[1:] & (cut | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (cut | ~inside[1:]))
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray):
    """Hash of every lower-cased word (A-Z only), and the index of each text's first word."""
    starts, ends, firsts = word_spans(data, offsets)
    hashes = span_hashes(prefix_hashes(data, lower=True), starts, ends)
    return mix(hashes + (ends - starts).astype(np.uint64)), firsts
