"""Find passages of benchmark items in documents by multi-pattern search.

Every run of 13 words of an item is a pattern. The search is that of Wu and Manber
with words as symbols: a table over blocks of words says how far the end of a window
may move before any pattern can end there, so most positions are never looked at.
Where it says zero, a hash of the window's last words names the patterns to try, and
these are compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.words import ALPHANUMERIC, word_blocks

WINDOW = 13
BLOCK = 3
#: A document is contaminated when at least one in so many of its words is hit.
ONE_IN = 20
#: Patterns searched for at a time: bounds the tables that every task holds.
PATTERNS_AT_A_TIME = 250_000
SHIFT_BITS = 18


class Patterns(NamedTuple):
    """Search tables for patterns of one length."""

    length: int
    block: int
    words: np.ndarray  # one pattern a row, sorted by the hash of its last words
    items: np.ndarray  # place of each pattern's item in the list of items
    suffixes: np.ndarray
    shift: np.ndarray


def _block_hash(words: np.ndarray, ends: np.ndarray, block: int) -> np.ndarray:
    """Hash of the ``block`` words up to and including each end."""
    total = words[ends]
    for k in range(1, block):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[ends - k]
    return total ^ (total >> np.uint64(29))


def _cell(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64((1 << SHIFT_BITS) - 1)).astype(np.int64)


def build_patterns(items: list[np.ndarray], window: int = WINDOW) -> list[Patterns]:
    """Search tables for all windows of the items, each given by its word hashes.

    An item of fewer words than a window is one pattern; an item without words has none.
    """
    by_length: dict[int, list[tuple[np.ndarray, int]]] = {}
    for place, words in enumerate(items):
        length = min(window, len(words))
        for at in range(len(words) - length + 1 if length else 0):
            by_length.setdefault(length, []).append((words[at : at + length], place))
    out = []
    for length, found in sorted(by_length.items()):
        block = min(BLOCK, length)
        words = np.stack([x[0] for x in found])
        owner = np.array([x[1] for x in found])
        firsts = np.arange(len(words)) * length
        shift = np.full(1 << SHIFT_BITS, length - block + 1, np.int64)
        for end in range(block - 1, length):
            np.minimum.at(shift, _cell(_block_hash(words.ravel(), firsts + end, block)), length - 1 - end)
        suffixes = _block_hash(words.ravel(), firsts + length - 1, block)
        order = np.argsort(suffixes, kind="stable")
        out.append(Patterns(length, block, words[order], owner[order], suffixes[order], shift.astype(np.int16)))
    return out


def search(words: np.ndarray, bounds: np.ndarray, patterns: Patterns) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, first word, item) of every occurrence in rows of words.

    All rows move ahead side by side, each by its own shifts.
    """
    length = patterns.length
    row = np.flatnonzero(np.diff(bounds) >= length)
    at = bounds[row] + length - 1
    none = np.zeros(0, np.int64)
    found = [(none, none)]
    while len(row):
        shift = patterns.shift[_cell(_block_hash(words, at, patterns.block))].astype(np.int64)
        stop = np.flatnonzero(shift == 0)
        if len(stop):
            found.append((row[stop], at[stop]))
            shift[stop] = 1
        at = at + shift
        inside = at < bounds[row + 1]
        row, at = row[inside], at[inside]
    rows, ends = (np.concatenate(x) for x in zip(*found, strict=True))
    hashes = _block_hash(words, ends, patterns.block) if len(ends) else np.zeros(0, np.uint64)
    low = np.searchsorted(patterns.suffixes, hashes, "left")
    high = np.searchsorted(patterns.suffixes, hashes, "right")
    hits = [(none, none, none)]
    tries = np.flatnonzero(high > low)
    step = 0
    while len(tries):  # the next pattern of each bucket in turn
        pattern, start = low[tries] + step, ends[tries] - length + 1
        same = np.ones(len(tries), dtype=bool)
        for k in range(length):
            same &= words[start + k] == patterns.words[pattern, k]
        hits.append((rows[tries][same], start[same], patterns.items[pattern[same]]))
        step += 1
        tries = tries[low[tries] + step < high[tries]]
    return tuple(np.concatenate(x) for x in zip(*hits, strict=True))


def _merge(own: np.ndarray, runs: list[int]) -> list[int]:
    """Runs of hit words: those of ``own`` and the earlier ``runs`` together."""
    own = own.copy()
    for a, b in zip(runs[::2], runs[1::2], strict=True):
        own[a:b] = True
    return np.flatnonzero(np.diff(np.r_[False, own, False].astype(np.int8))).tolist()


def _find(batches: Iterator[pa.RecordBatch], tables: list[Patterns], names: list[str], more: bool) -> Iterator[pa.RecordBatch]:
    """Add the hits of one block of items to those found so far."""
    for batch in batches:
        runs, items = batch["runs"].to_pylist(), batch["items"].to_pylist()
        counts = np.zeros(batch.num_rows, np.int64)
        for first, end, (words, bounds) in word_blocks(batch["text"], ALPHANUMERIC):
            counts[first:end] = np.diff(bounds)
            edges = np.zeros(len(words) + 1, np.int64)
            owners: dict[int, set[str]] = {}
            for table in tables:
                rows, starts, places = search(words, bounds, table)
                np.add.at(edges, starts, 1)
                np.add.at(edges, starts + table.length, -1)
                for r, p in set(zip(rows.tolist(), places.tolist(), strict=True)):
                    owners.setdefault(r, set()).add(names[p])
            hit = np.cumsum(edges[:-1]) > 0
            for r, own in owners.items():
                runs[first + r] = _merge(hit[bounds[r] : bounds[r + 1]], runs[first + r])
                items[first + r] = sorted({*items[first + r], *own})
        text = batch["text"] if more else pa.nulls(batch.num_rows, pa.string())
        yield pa.RecordBatch.from_arrays(
            [batch["key"], text, pa.array(counts), pa.array(runs, pa.list_(pa.int64())), pa.array(items, pa.list_(pa.string()))],
            ["key", "text", "n_words", "runs", "items"],
        )


def _item_blocks(items: DataFrame, text: str, key: str, at_a_time: int) -> Iterator[tuple[list[Patterns], list[str], bool]]:
    """Search tables and keys of the items, in blocks, and whether another block follows."""
    held: list[np.ndarray] = []
    names: list[str] = []
    for row in items.select(F.col(key).cast("string"), F.col(text)).toLocalIterator():
        if sum(map(len, held[-1:])) and sum(map(len, held)) >= at_a_time:
            yield build_patterns(held), names, True
            held, names = [], []
        blocks = word_blocks(pa.array([row[1]], pa.string()), ALPHANUMERIC)
        held.append(np.concatenate([words.hashes for _, _, words in blocks]))
        names.append(row[0] or "")
    yield build_patterns(held), names, False


def find_items(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    item_text: str = "text",
    item_key: str = "item_id",
    at_a_time: int = PATTERNS_AT_A_TIME,
) -> DataFrame:
    """Search every document for the items' windows of 13 words.

    Words are runs of ASCII letters, digits and non-ASCII characters, compared by their
    64-bit hashes without regard to ASCII case. Returns for each row of ``docs``: the
    key, ``n_words``, ``hit_runs`` (first word of each run of hit words and the word
    after it, in turn) and ``items`` (the distinct keys of the items found, as sorted
    strings). Null and empty texts have no words and no hits; items without words find
    nothing, and without items nothing is hit. Only the named columns are read. Items
    are searched in blocks, so that any number of them will do with bounded memory.
    """
    found = docs.select(
        F.col(key).alias("key"),
        F.col(text).alias("text"),
        F.array().cast("array<bigint>").alias("runs"),
        F.array().cast("array<string>").alias("items"),
    )
    kind = docs.schema[key].dataType.simpleString()
    columns = f"key {kind}, text string, n_words long, runs array<long>, items array<string>"
    for tables, names, more in _item_blocks(items, item_text, item_key, at_a_time):
        shared = docs.sparkSession.sparkContext.broadcast((tables, names))
        found = found.mapInArrow(lambda x, s=shared, m=more: _find(x, *s.value, m), columns)
    return found.select(F.col("key").alias(key), "n_words", F.col("runs").alias("hit_runs"), "items")


def n_hit() -> F.Column:
    """Number of hit words, from ``hit_runs``."""
    ends = F.transform("hit_runs", lambda x, i: F.when(i % 2 == 1, x).otherwise(-x))
    return F.aggregate(ends, F.lit(0).cast("long"), lambda a, x: a + x)


def contaminated(one_in: int = ONE_IN) -> F.Column:
    """Whether hits make up at least one in ``one_in`` of a document's words."""
    return (n_hit() > 0) & (one_in * n_hit() >= F.col("n_words"))


def without_contaminated(docs: DataFrame, items: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Remove documents that hold benchmark passages, keeping all columns of the others.

    Only the keys of the removed documents are joined back; a null key is never removed.
    """
    bad = find_items(docs, items, text, key).filter(contaminated()).select(F.col(key).alias("_removed")).distinct()
    return docs.join(bad, F.col(key) == F.col("_removed"), "left_anti")
