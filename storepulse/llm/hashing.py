"""Words, hashes and shingles of many texts at once, on Arrow buffers.

Texts are handled as one run of UTF-8 bytes per block.  A word's hash is a
polynomial over its bytes modulo 2**64, taken as the difference of two running
sums, so the cost follows the bytes and not the number of Python objects.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts that are worked on at once: hashing them takes about 80 times their size.
BLOCK_BYTES = 1 << 20
SPACES = b" \t\n\x0b\x0c\r"

_BASE = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}
_GAMMA = 0x9E3779B97F4A7C15


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scatter 64-bit values; each seed gives another, independent-looking hash."""
    x = x + np.uint64((seed * _GAMMA + _GAMMA) % (1 << 64))
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(256, dtype=np.uint64), 7)


def _power_table(base: int, n: int) -> np.ndarray:
    """base**0 to base**(n-1) modulo 2**64, kept for the next block."""
    table = _powers[base]
    if len(table) < n:
        steps = np.full(1 << (n - 1).bit_length(), base, np.uint64)
        steps[0] = 1
        table = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return table[:n]


def text_blocks(batches: Iterator[pa.RecordBatch], column: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each part hold about ``limit`` bytes (one row at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(byte_lengths(batch.column(column)))
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """UTF-8 length of each text; null: 0."""
    return pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, and the n + 1 positions where they begin and end; null: empty."""
    array = pc.fill_null(texts, b"" if pa.types.is_binary(texts.type) else "").cast(pa.large_binary())
    if not len(array):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = array.buffers()
    at = np.frombuffer(offsets, np.int64)[array.offset : array.offset + len(array) + 1]
    held = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return held[at[0] : at[-1]], at - at[0]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z to a-z; every other byte stays."""
    return np.where((data >= 65) & (data <= 90), data | 32, data).astype(np.uint8)


def find_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word between white space, and the n + 1 word positions where texts begin and end."""
    table = np.ones(256, bool)
    table[list(SPACES)] = False
    inside = table[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each word's bytes."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power_table(_BASE, max(1, len(data)))[: len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * _power_table(_INVERSE, len(data) + 1)[starts])


def running_total(words: np.ndarray) -> np.ndarray:
    """Running sums over word hashes, for ``hash_runs``."""
    total = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * _power_table(_BASE, max(1, len(words)))[: len(words)], out=total[1:])
    return total


def hash_runs(total: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the word sequence from each start to each end; equal sequences have equal hashes wherever they stand."""
    return mix((total[ends] - total[starts]) * _power_table(_INVERSE, len(total))[starts], 3)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of each text's lower-case word shingles, and the n + 1 positions where sets begin and end.

    A text of fewer than ``width`` words, but one at least, has its whole
    sequence as its only shingle; one without words has an empty set.
    """
    data, offsets = text_bytes(texts)
    data = lower_ascii(data)
    starts, ends, at = find_words(data, offsets)
    words = hash_words(data, starts, ends)
    n = np.diff(at)
    place = np.arange(len(words)) - np.repeat(at[:-1], n)
    left = np.repeat(n, n) - place
    combined = np.zeros(len(words), np.uint64)
    for k in range(width):
        part = np.zeros(len(words), np.uint64)
        part[: max(0, len(words) - k)] = words[k:]
        combined = mix(combined + np.where(left > k, part, np.uint64(0)), k + 1)
    keep = (left >= width) | (place == 0)
    held = combined[keep]
    bounds = np.concatenate([[0], np.cumsum(keep)])[at]
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        held[a:b].sort()
    new = np.ones(len(held), bool)
    new[1:] = held[1:] != held[:-1]
    new[bounds[:-1][bounds[:-1] < len(held)]] = True
    return held[new], np.concatenate([[0], np.cumsum(new)])[bounds]
