"""Texts of an Arrow batch as code points, with hashed runs (words), in NumPy.

The document operators that cannot be written with Spark's own functions share
this module inside ``mapInArrow`` tasks. Spark partitions the rows; a task works
through a batch in slices of bounded size, so memory follows ``SLICE_BYTES`` or
the longest single text, whichever is larger.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_tables = {"size": 0}

# Character classes by code point; index 128 stands for everything outside ASCII.
# Words are maximal runs of anything but blank, tab, and the line controls 0x0A-0x0D.
SPACED = np.ones(129, np.uint8)
SPACED[[0x20, *range(0x09, 0x0E)]] = 0
# Letter runs: ASCII letters and everything outside ASCII.
LETTERS = np.zeros(129, np.uint8)
LETTERS[[*range(65, 91), *range(97, 123), 128]] = 1
# Letters and digits apart from punctuation: each kind forms its own runs.
MARKED = np.where(SPACED == 0, 0, 2).astype(np.uint8)
MARKED[[*range(48, 58), *range(65, 91), *range(97, 123), 128]] = 1


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others."""
    v = values.astype(np.uint64, copy=True)
    v ^= v >> np.uint64(30)
    v *= np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    v ^= v >> np.uint64(31)
    return v


def slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, lower-cased code points, bounds) for successive slices of the rows.

    Text i of a slice is ``codes[bounds[i]:bounds[i + 1]]``. A null text is
    empty. Only A-Z are lower-cased, so the case of other letters is kept.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False)
    piece = np.cumsum(sizes) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(piece[1:] != piece[:-1]) + 1).tolist(), len(texts)] if len(texts) else [0]
    for first, last in zip(cuts, cuts[1:]):
        rows = texts.slice(first, last - first)
        bounds = np.concatenate(([0], np.cumsum(pc.utf8_length(rows).to_numpy(zero_copy_only=False)))).astype(np.int64)
        codes = np.frombuffer("".join(rows.to_pylist()).encode("utf-32-le", "surrogatepass"), np.uint32)
        yield first, codes, bounds


def lower(codes: np.ndarray) -> np.ndarray:
    return codes + np.where((codes >= 65) & (codes <= 90), np.uint32(32), np.uint32(0))


def runs(codes: np.ndarray, bounds: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each maximal run of one class, and the first run of each text."""
    if not len(codes):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(len(bounds), np.int64)
    kind = classes[np.minimum(codes, 128)]
    edge = np.ones(len(codes) + 1, bool)
    np.not_equal(kind[1:], kind[:-1], out=edge[1:-1])
    edge[bounds] = True
    cut = np.flatnonzero(edge)
    real = kind[cut[:-1]] > 0
    start, end = cut[:-1][real], cut[1:][real]
    return start, end, np.searchsorted(start, bounds)


def run_hashes(codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run, the same wherever the run stands.

    Prefix sums of ``code * base**position`` give every run's polynomial by one
    subtraction; the inverse power moves it to position 0.
    """
    if not len(start):
        return np.empty(0, np.uint64)
    if _tables["size"] < len(codes) + 1:
        size = max(len(codes) + 1, SLICE_BYTES + 1)
        for name, base in (("power", _BASE), ("inverse", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _tables[name] = np.cumprod(steps, dtype=np.uint64)
        _tables["size"] = size
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes + np.uint32(1)).astype(np.uint64) * _tables["power"][: len(codes)], out=sums[1:])
    return mix((sums[end] - sums[start]) * _tables["inverse"][start])


def gram_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the ``size`` code points that start at each position; the last ones wrap to zeros."""
    total = np.zeros(len(codes), np.uint64)
    values = (codes + np.uint32(1)).astype(np.uint64)
    done, block, width, power = 0, values, 1, _BASE
    shift = lambda a, by: np.concatenate((a[by:], np.zeros(min(by, len(a)), np.uint64)))
    factor = 1
    while width <= size:  # binary powers: blocks of 1, 2, 4, ... code points
        if size & width:
            total += shift(block, done) * np.uint64(factor)
            done += width
            factor = factor * power % (1 << 64)
        block = block + shift(block, width) * np.uint64(power)
        power = power * power % (1 << 64)
        width *= 2
    return mix(total)
