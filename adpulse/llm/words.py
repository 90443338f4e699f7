"""Vectorised word splitting and hashing of whole text columns.

The functions work on Arrow string arrays inside Spark tasks. Each text is read
to its end; long columns are cut into blocks of a quarter megabyte between rows (or,
for a single long text, between words) so that memory stays bounded.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18

_SPACES = np.zeros(256, dtype=bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True
#: Bytes of words that are separated by ASCII white space only.
SPACED = ~_SPACES
#: Bytes of words made of ASCII letters, digits and any non-ASCII character.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[0x41:0x5B] += 32
_LOWER += 1

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)


class Words(NamedTuple):
    """Words of a block of rows: ``hashes[bounds[i]:bounds[i + 1]]`` are those of row i."""

    hashes: np.ndarray
    bounds: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the row offsets into them; null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def _spans(raw: np.ndarray, cuts: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word; no word runs across a cut."""
    inside = np.zeros(len(raw) + 2, dtype=bool)
    inside[1:-1] = word_bytes[raw]
    starts = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    both = inside[:-1] & inside[1:]
    cut = np.zeros(len(raw) + 1, dtype=bool)
    cut[cuts] = True
    starts |= cut & both
    ends |= cut & both
    return np.flatnonzero(starts), np.flatnonzero(ends)


def _hash_words(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of the lower-cased bytes of each word."""
    if len(starts) == 0:
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    place = np.arange(len(raw)) - np.repeat(
        np.r_[0, starts], np.diff(np.r_[0, starts, len(raw)])
    )
    powers = np.multiply.accumulate(np.full(int(lengths.max()) + 1, _BASE, np.uint64))
    np.minimum(place, len(powers) - 1, out=place)
    sums = np.r_[np.uint64(0), np.cumsum(_LOWER[raw] * powers[place], dtype=np.uint64)]
    return mix(sums[ends] - sums[starts])


def word_blocks(column: pa.Array, word_bytes: np.ndarray, most: int | None = None) -> Iterator[tuple[int, int, Words]]:
    """Yield (first row, end row, words) for blocks of rows that cover the whole column.

    With ``most``, only so many first bytes of a word are hashed.
    """

    def hashed(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _hash_words(data, starts, ends if most is None else np.minimum(ends, starts + most))

    raw, offsets = text_bytes(column)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1
        end = min(max(end, row + 1), len(column))
        data = raw[offsets[row] : offsets[end]]
        if len(data) > 2 * BLOCK_BYTES:  # one long text
            parts = [hashed(part, *_spans(part, np.zeros(0, int), word_bytes)) for part in _pieces(data, word_bytes)]
            hashes = np.concatenate(parts)
            bounds = np.array([0, len(hashes)])
        else:
            cuts = offsets[row : end + 1] - offsets[row]
            starts, ends = _spans(data, cuts, word_bytes)
            hashes, bounds = hashed(data, starts, ends), np.searchsorted(starts, cuts)
        yield row, end, Words(hashes, bounds)
        row = end


def _pieces(data: np.ndarray, word_bytes: np.ndarray) -> Iterator[np.ndarray]:
    """Cut one long text between words into pieces of about a block."""
    at = 0
    while at < len(data):
        to = min(at + BLOCK_BYTES, len(data))
        while to < len(data) and word_bytes[data[to]]:
            gap = np.flatnonzero(~word_bytes[data[to : to + BLOCK_BYTES]])
            to = to + int(gap[0]) if len(gap) else min(to + BLOCK_BYTES, len(data))
        yield data[at:to]
        at = to


def windows(words: Words, size: int) -> Words:
    """Hash every run of ``size`` words; a row of fewer words (but not none) gives one run."""
    hashes, bounds = words
    counts = np.diff(bounds)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_bounds = np.r_[0, np.cumsum(runs)]
    # The k-th word of a run is weighted by the k-th power, so order matters.
    total = np.zeros(int(out_bounds[-1]), np.uint64)
    first = np.arange(len(total)) - np.repeat(out_bounds[:-1], runs) + np.repeat(bounds[:-1], runs)
    last = np.repeat(bounds[1:], runs)
    weight = np.uint64(1)
    for k in range(size):
        weight = np.uint64((int(weight) * 0xD1342543DE82EF95) & 0xFFFFFFFFFFFFFFFF)
        at = first + k
        there = at < last
        total += np.where(there, hashes[np.minimum(at, max(len(hashes) - 1, 0))], np.uint64(0)) * weight if len(hashes) else np.uint64(0)
    return Words(mix(total), out_bounds)
