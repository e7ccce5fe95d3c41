"""Words and word shingles of whole Arrow text columns, as 64-bit hashes, without a Python loop over words.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage return;
A-Z count as a-z. Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text hashed at once; the working arrays take about 30 times as much.
SLICE_BYTES = 2 << 20
SPACES = b" \t\n\v\f\r"

_rng = np.random.default_rng(20240229)
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_BYTE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)[_LOWER]
_IS_WORD = np.ones(256, bool)
_IS_WORD[list(SPACES)] = False
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """Powers of ``base`` modulo 2^64, at least ``size`` of them, kept for later calls."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, SLICE_BYTES + 1), base, np.uint64)
        table[0] = 1
        _powers[base] = table = np.multiply.accumulate(table)
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of whole rows with at most ``size`` bytes of text, or one longer row."""
    lengths = np.asarray(pc.fill_null(pc.binary_length(batch[column]), 0))
    ends, start = np.cumsum(lengths, dtype=np.int64), 0
    while start < len(lengths):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and where each begins, with the end of the last."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[bounds[0] : bounds[-1]], bounds - bounds[0]


def word_bounds(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and end byte of each word, and for each text the number of words before it (one more at the end)."""
    word = np.zeros(len(data) + 2, bool)
    word[1:-1] = _IS_WORD[data]
    begins, ends = word[1:-1] & ~word[:-2], word[1:-1] & ~word[2:]
    inner = bounds[(bounds > 0) & (bounds < len(data))]
    begins[inner] = word[1:-1][inner]
    ends[inner - 1] = word[1:-1][inner - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, bounds)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of all texts, and for each text the number of words before it (one more at the end)."""
    data, bounds = text_bytes(texts)
    starts, ends, firsts = word_bounds(data, bounds)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * _power_table(_BASE, len(data) + 1)[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table(_INVERSE, len(data) + 1)[starts]), firsts


def shingle_hashes(words: np.ndarray, firsts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each run of ``n`` words within a text; a text of fewer words is one shingle, one without words none.

    Returns the hashes and the index of the text each comes from, in text order; repeats stay.
    """
    counts = np.diff(firsts)
    rows = np.repeat(np.arange(len(counts)), counts)
    sums = np.zeros(len(words) + 1 - min(n, len(words) + 1) + 1, np.uint64)[: max(0, len(words) - n + 1)]
    for k in range(n):
        sums = sums * np.uint64(_BASE) + words[k : k + len(sums)]
    inside = np.flatnonzero(np.arange(len(sums)) + n <= firsts[1:][rows[: len(sums)]])
    short = np.flatnonzero((counts > 0) & (counts < n))
    whole = np.zeros(len(short), np.uint64)
    for k in range(n - 1):
        more = counts[short] > k
        whole[more] = whole[more] * np.uint64(_BASE) + words[firsts[short[more]] + k]
    hashes = np.concatenate([mix(sums[inside]), mix(whole + np.uint64(n) - counts[short].astype(np.uint64))])
    owners = np.concatenate([rows[inside], short])
    order = np.argsort(owners, kind="stable")
    return hashes[order], owners[order]


def shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text in rising order, end to end, and for each text the number before its own."""
    hashes, owners = shingle_hashes(*word_hashes(texts), n)
    order = np.lexsort((hashes, owners))
    hashes, owners = hashes[order], owners[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    hashes, owners = hashes[new], owners[new]
    return hashes, np.searchsorted(owners, np.arange(len(texts) + 1))
