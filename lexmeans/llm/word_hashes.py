"""Hashes of all words of a column of texts, computed on the column's bytes as one array.

A word is a run without ASCII white space; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes worked on at once; a longer text is still taken whole (about 60 bytes of memory per byte).
SLICE_BYTES = 2 << 20
_random = np.random.Generator(np.random.PCG64(20260101))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = False
_BYTE = np.where(_IS_WORD, _random.integers(1, 2**63, 256, dtype=np.uint64) * 2 + 1, 0).astype(np.uint64)[_LOWER]
_BYTE_STEP = np.uint64(0x9E3779B97F4A7C15)
_WORD_STEP = np.uint64(0xD6E8FEB86659FD93)
_MIX = np.uint64(0xFF51AFD7ED558CCD)
_SHIFT = np.uint64(32)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads differences in any bits of 64-bit values over all bits."""
    for _ in range(2):
        values = (values ^ (values >> _SHIFT)) * _MIX
    return values ^ (values >> _SHIFT)


def powers(step: np.uint64, count: int) -> np.ndarray:
    out = np.full(count, step, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def hashed_words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yields ``first_row, hashes, bounds`` for successive runs of rows.

    Row ``first_row + i`` has the words ``hashes[bounds[i]:bounds[i + 1]]``.  Null is empty.
    """
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    ends = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64) if len(texts) else np.zeros(1, np.int64)
    content = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + SLICE_BYTES, "right")) - 1)
        rows = ends[first : last + 1] - ends[first]
        values = content[ends[first] : ends[last]]
        inside = _IS_WORD[values]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        row_starts = rows[:-1][rows[:-1] < len(values)]
        begins[row_starts] = inside[row_starts]
        starts = np.flatnonzero(begins)
        if len(starts):
            lengths = np.diff(starts, append=len(values))
            place = np.arange(starts[0], len(values)) - np.repeat(starts, lengths)
            weighted = _BYTE[values[starts[0] :]] * powers(_BYTE_STEP, int(lengths.max()))[place]
            hashes = mixed(np.add.reduceat(weighted, starts - starts[0]))
        else:
            hashes = np.zeros(0, np.uint64)
        yield first, hashes, np.searchsorted(starts, rows)
        first = last


def sequence_hashes(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One hash of each row's whole word sequence; 0 for rows without words."""
    counts = np.diff(bounds)
    out = np.zeros(len(counts), np.uint64)
    full = np.flatnonzero(counts)
    if len(full):
        place = np.arange(len(hashes)) - np.repeat(bounds[:-1], counts)
        sums = np.add.reduceat(hashes * powers(_WORD_STEP, int(counts.max()))[place], bounds[:-1][full])
        out[full] = mixed(sums + counts[full].astype(np.uint64))
    return out


def shingle_hashes(hashes: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words of each row, with their bounds.

    A row with fewer words has one: its whole sequence.
    """
    words = np.diff(bounds)
    counts = np.where(words >= width, words - width + 1, np.minimum(words, 1))
    ends = np.concatenate([[0], np.cumsum(counts)])
    steps = powers(_WORD_STEP, width)
    padded = np.concatenate([hashes, np.zeros(width - 1, np.uint64)])
    rolled = np.zeros(len(hashes), np.uint64)
    for k in range(width):
        rolled += padded[k : k + len(hashes)] * steps[k]
    out = rolled[np.arange(ends[-1]) + np.repeat(bounds[:-1] - ends[:-1], counts)]
    for length in range(1, width):
        short = np.flatnonzero(words == length)
        sums = sum(hashes[bounds[short] + k] * steps[k] for k in range(length))
        out[ends[short]] = sums + np.uint64(length)
    return mixed(out), ends
