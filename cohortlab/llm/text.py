"""Vectorised views of text columns: bytes, words and fingerprints of word or byte runs.

Everything here works on whole Arrow batches with numpy. A word is a maximal
run of bytes that are not ASCII white space (space, tab to carriage return).
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
_rng = np.random.default_rng(20240229)
BYTE_CODES = _rng.integers(1, 2**63, 256, dtype=U64) | U64(1)
WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
WORD_CODES = np.where(WHITE, U64(0), BYTE_CODES)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``n``; kept between calls."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, 1 << 20), base, U64)
        steps[0] = 1
        known = _powers[base] = np.cumprod(steps, dtype=U64)
    return known[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    shifted = h >> U64(32)
    h = h ^ shifted
    h *= U64(0xD6E8FEB86659FD93)
    h ^= np.right_shift(h, U64(29), out=shifted)
    h *= U64(0xBF58476D1CE4E5B9)
    h ^= np.right_shift(h, U64(32), out=shifted)
    return h


def runs(h: np.ndarray, n: int) -> np.ndarray:
    """Fingerprints of every ``n`` consecutive items of ``h`` (ignoring document borders)."""
    total = len(h) - n + 1
    if total <= 0:
        return np.empty(0, U64)
    out, done, block, width = None, 0, h, 1
    while True:
        if n & 1:
            part = block[done:done + total]
            out = part if out is None else mix(out * U64(_BASE) + part)
            done += width
        n >>= 1
        if not n:
            return out
        block = mix(block[:-width] * U64(_INVERSE) + block[width:])
        width *= 2


def column_bytes(column) -> tuple[np.ndarray, np.ndarray]:
    """A text or binary Arrow column as (bytes, offsets); row i is ``bytes[offsets[i]:offsets[i + 1]]``, null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    column = column.cast(pa.large_binary())
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def spans(offsets: np.ndarray, size: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` bytes each (a longer row makes a range of its own)."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, last
        first = last


def release_memory() -> None:
    """Hand freed memory back to the system.

    Spark keeps Python workers for later tasks, also of other jobs; without this, each holds on to the most it ever used.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
    if trim:
        trim(0)


def parts(batches: Iterable[pa.RecordBatch], column: int, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about ``size`` bytes of text each, so that working arrays stay small."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        for first, last in spans(np.concatenate(([0], np.cumsum(lengths, dtype=np.int64))), size):
            yield batch.slice(first, last - first)
        release_memory()


def word_starts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(byte position of every word, index of each row's first word, with the word count at the end)."""
    white = WHITE[data]
    begins = ~white
    begins[1:] &= white[:-1]
    borders = offsets[:-1][offsets[:-1] < len(data)]
    begins[borders] = ~white[borders]
    starts = np.flatnonzero(begins)
    return starts, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit fingerprint of every word; white space after a word weighs nothing."""
    if not len(starts):
        return np.empty(0, U64)
    weighted = WORD_CODES[data] * powers(_BASE, len(data))
    return mix(np.add.reduceat(weighted, starts) * powers(_INVERSE, len(data))[starts])


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running sums from which ``span_hashes`` takes the fingerprint of any range of bytes or code points."""
    sums = np.zeros(len(data) + 1, U64)
    codes = BYTE_CODES[data] if data.dtype == np.uint8 else mix(data.astype(U64) + U64(_BASE))
    np.cumsum(codes * powers(_BASE, len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, begins: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
    """Fingerprints of the ranges ``begins:ends``."""
    return mix((sums[ends] - sums[begins]) * powers(_INVERSE, len(sums))[begins])


def inside(starts_of_rows: np.ndarray, width: int, total: int) -> np.ndarray:
    """For each of the first ``total - width + 1`` items: does a run of ``width`` from there stay in its row?"""
    keep = np.ones(max(0, total - width + 1), bool)
    for back in range(1, width):
        at = starts_of_rows - back
        keep[at[(at >= 0) & (at < len(keep))]] = False
    return keep
