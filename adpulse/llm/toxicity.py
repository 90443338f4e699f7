"""Score documents for toxicity with a Kneser-Ney model of toxic and one of ordinary texts.

Both models know expressions of up to three words by the number of texts that hold them. They
discount these counts as Kneser and Ney do and leave what was taken off, evenly, to all
expressions that were seen; that count is shared by both models. A rare expression thus has
nearly the same probability in either and says little, and ordinary words may form a toxic
expression. A text is as toxic as its worst expression, whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.components import pass_few_rows, saved
from adpulse.llm.words import ALPHANUMERIC, mix, word_blocks

#: Words of the longest expression.
LONGEST = 3
#: Taken off each count. An expression of a single text is no evidence.
DISCOUNT = 1.0
#: Rows of one block of a look-up table. A task keeps a table of one block; of others it reads
#: one block after the other, for more words at a time.
BLOCK_ROWS = 4_000_000
CHUNK_WORDS = 50_000
MANY_WORDS = 300_000
#: Bits of a key that a block's filter goes by.
FILTER_BITS = 24
#: One in so many labelled texts sets the scale of scores and is not counted.
SCALE_PART = 5
TOXIC_FROM = 0.7


def _slot(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte of a filter that a key goes by, and its bit there."""
    slot = (keys >> np.uint64(64 - FILTER_BITS)).astype(np.uint32)
    return slot >> 3, np.uint8(1) << (slot & 7).astype(np.uint8)


class Table(NamedTuple):
    """Figures by 64-bit key, in blocks by remainder of the key."""

    blocks: list[Broadcast]
    width: int

    def look_up(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One row of figures for each key, 0 for unknown ones, and which are known."""
        out, known = np.zeros((len(wanted), self.width), np.float32), np.zeros(len(wanted), dtype=bool)
        block_of = wanted.view(np.int64) % max(len(self.blocks), 1)
        for b, block in enumerate(self.blocks):
            mine = np.flatnonzero(block_of == b)
            # Broadcast.value would keep every block in memory.
            path = getattr(block, "_path", None) if len(self.blocks) > 1 else None
            keys, values, filled = block.load_from_path(path) if path else block.value
            byte, bit = _slot(wanted[mine])
            mine = mine[(filled[byte] & bit) > 0]  # most expressions are unknown
            if len(mine):
                at = np.minimum(np.searchsorted(keys, wanted[mine]), len(keys) - 1)
                found = keys[at] == wanted[mine]
                out[mine[found]], known[mine[found]] = values[at[found]], True
        return out, known


def shared_table(rows: DataFrame, block_rows: int = BLOCK_ROWS) -> Table:
    """Hand all rows (a key and its figures) to the tasks, one block after the other."""
    key, *figures = rows.columns
    rows = saved(rows, "table")
    count = -(-rows.count() // block_rows)
    if count > 1:
        rows = saved(rows.withColumn("block", F.pmod(key, F.lit(count))).repartition(count, "block").sortWithinPartitions("block"), "table-blocks")
    blocks = []
    for b in range(count):
        found = (rows.filter(F.col("block") == b) if count > 1 else rows).toArrow()
        keys = found[key].to_numpy().view(np.uint64)
        order = np.argsort(keys)
        values = np.stack([found[f].to_numpy().astype(np.float32) for f in figures], axis=1)
        filled = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
        np.bitwise_or.at(filled, *_slot(keys))
        blocks.append(rows.sparkSession.sparkContext.broadcast((keys[order], values[order], filled)))
    return Table(blocks, len(figures))


class ToxicityModel(NamedTuple):
    """Log-likelihood ratios of expressions, and the scale that turns a text's into a score."""

    ratios: Table
    slope: float = 1.0
    offset: float = 0.0


class Labelled(NamedTuple):
    """Documents (key, text, part) and the labels of some of them, which tasks look up.

    A task that goes through the texts also picks those with a label, so texts are handed to
    Python once and need no shuffle.
    """

    texts: DataFrame
    labels: Table

    @classmethod
    def find(cls, docs: DataFrame, labels: DataFrame, text: str, key: str, label: str) -> Labelled:
        hashed = F.xxhash64(F.col(key).cast("string"))
        known = labels.filter(F.col(label).isNotNull() & F.col(key).isNotNull()).groupBy(hashed.alias("key"))
        texts = docs.filter(F.col(key).isNotNull() & F.col(text).isNotNull()).select(hashed.alias("key"), F.col(text).alias("text"))
        return cls(
            texts.withColumn("part", F.pmod(F.xxhash64("text"), F.lit(SCALE_PART))),
            shared_table(known.agg(F.max((F.col(label) > 0).cast("int")).alias("toxic"))),
        )

    def counted(self) -> DataFrame:
        return self.texts.filter("part > 0").select("key", "text")


def _with_labels(batches: Iterator[pa.RecordBatch], labels: Table) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """The texts of each batch that have a label, and whether they are toxic."""
    for batch in batches:
        toxic, found = labels.look_up(batch["key"].to_numpy().view(np.uint64))
        yield batch["text"].filter(pa.array(found)), toxic[found, 0] > 0


def _chunks(texts: pa.Array, table: Table | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, words, row bounds) for runs of rows with few enough words to look up at once."""
    most = MANY_WORDS if table and len(table.blocks) > 1 else CHUNK_WORDS
    held, first, size = [], 0, 0
    for _, end, (hashes, bounds) in word_blocks(texts, ALPHANUMERIC):
        held.append((hashes, bounds[1:] + size))
        size += len(hashes)
        if size >= most or end == len(texts):
            hashes, bounds = (np.concatenate(x) for x in zip(*held, strict=True))
            yield first, hashes, np.r_[0, bounds]
            held, first, size = [], end, 0


def expressions(hashes: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each size: the hash of each word with those before it, and whether the text has as many."""
    place = np.arange(len(hashes)) - np.repeat(bounds[:-1], np.diff(bounds))
    keys = hashes
    for size in range(1, LONGEST + 1):
        yield size, mix(keys), place >= size - 1
        keys = keys * np.uint64(0xD1342543DE82EF95)
        keys[size:] += hashes[:-size]


def _count(batches: Iterator[pa.RecordBatch], labels: Table, known: Table | None) -> Iterator[pa.RecordBatch]:
    """In how many texts each expression stands: in toxic ones, or in others if it is ``known``.

    Rows without a key have the sum over all expressions of a size.
    """
    for texts, toxic in _with_labels(batches, labels):
        texts = texts.filter(pa.array(toxic if known is None else ~toxic))
        for _, hashes, bounds in _chunks(texts, known):
            row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            for size, keys, there in expressions(hashes, bounds):
                found, of = keys[there], row[there]
                order = np.lexsort((of, found))
                found, of = found[order], of[order]
                new = np.ones(len(order), dtype=bool)
                new[1:] = (found[1:] != found[:-1]) | (of[1:] != of[:-1])
                values, n = np.unique(found[new], return_counts=True)
                total = int(n.sum())
                if known is not None:
                    wanted = known.look_up(values)[1]
                    values, n = values[wanted], n[wanted]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([size] * (len(n) + 1), pa.int32()), pa.array([None, *values.view(np.int64).tolist()], pa.int64()), pa.array(np.r_[total, n])],
                    ["size", "key", "n"],
                )


def _learn_ratios(labelled: Labelled) -> Table | None:
    """Log-likelihood ratios of all expressions that speak for toxicity; None without toxic texts.

    Those in fewer than two toxic texts have no discounted count there, so they never speak
    for toxicity more than unknown ones, whose ratio is 0, and need no row.
    """

    def counted(known: Table | None, name: str) -> tuple[DataFrame, dict[int, int]]:
        rows = labelled.counted().mapInArrow(partial(_count, labels=labelled.labels, known=known), "size int, key long, n long")
        rows = saved(rows.groupBy("size", "key").agg(F.sum("n").alias("n")), name)
        return rows.filter("key is not null"), {r["size"]: r["n"] for r in rows.filter("key is null").collect()}

    toxic, in_toxic = counted(None, "toxic-counts")
    if not in_toxic.get(1):
        return None
    evidence = toxic.filter("n > 1")
    other, in_other = counted(shared_table(evidence.select("key", "size")), "other-counts")
    both = evidence.join(other.select("size", "key", F.col("n").alias("others")), ["size", "key"], "left").fillna(0, "others")

    def ratio(size: int) -> Column:
        t, o = float(max(in_toxic.get(size, 0), 1)), float(max(in_other.get(size, 0), 1))
        left = DISCOUNT / t
        return F.log((F.greatest(F.col("n") - DISCOUNT, F.lit(0.0)) / t + left) / (F.greatest(F.col("others") - DISCOUNT, F.lit(0.0)) / o + left))

    ratios = F.coalesce(*[F.when(F.col("size") == size, ratio(size)) for size in range(1, LONGEST + 1)])
    return shared_table(both.select("key", ratios.alias("ratio")).filter("ratio > 0"))


def worst_expressions(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    """Per text, the largest log-likelihood ratio of an expression; 0 if none speaks for toxicity."""
    out = np.zeros(len(texts))
    for first, hashes, bounds in _chunks(texts, model.ratios):
        if len(hashes):
            ratios = np.zeros(len(hashes))
            for _, keys, there in expressions(hashes, bounds):
                np.maximum(ratios, np.where(there, model.ratios.look_up(keys)[0][:, 0], 0.0), out=ratios)
            full = np.flatnonzero(np.diff(bounds))
            out[first + full] = np.maximum.reduceat(ratios, bounds[full])
    return out


def _fit_scale(ratios: np.ndarray, toxic: np.ndarray, counts: np.ndarray) -> tuple[float, float]:
    """Logistic regression on one feature, by Newton's method with a weak prior."""
    x = np.c_[ratios, np.ones(len(ratios))]
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (counts * (toxic - p)) - 0.01 * w
        bend = (x * (counts * p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2)
        step = np.linalg.solve(bend, slope)
        w += step * min(1.0, 5 / (1e-9 + np.abs(step).max()))
    return float(w[0]), float(w[1])


def learn_toxicity(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "toxic") -> ToxicityModel | None:
    """Count the expressions of documents with a label and weigh them; None without toxic ones.

    A fifth of these documents is not counted but sets the scale of scores.

    Labels above 0 are toxic. Null texts, keys and labels are passed over; of several
    labels of one key the highest counts.
    """
    pass_few_rows(docs)
    labelled = Labelled.find(docs, labels, text, key, label)
    ratios = _learn_ratios(labelled)
    if ratios is None:
        return None
    model, labels_of = ToxicityModel(ratios), labelled.labels

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found, toxic in _with_labels(batches, labels_of):
            yield pa.RecordBatch.from_arrays([pa.array(worst_expressions(found, model)), pa.array(toxic)], ["x", "y"])

    scored = labelled.texts.filter("part = 0").select("key", "text").mapInArrow(score, "x double, y boolean")
    scale = scored.groupBy(F.round("x", 2).alias("x"), "y").count().toArrow()
    if len(set(scale["y"].to_pylist())) < 2:
        return model
    x, y, n = (scale[c].to_numpy().astype(float) for c in ("x", "y", "count"))
    # Toxic texts are rare; so that missing one costs more, they weigh as much more as the root of that.
    n[y > 0] *= np.sqrt(n[y == 0].sum() / n[y > 0].sum())
    return ToxicityModel(ratios, *_fit_scale(x, y, n))


def toxicity(docs: DataFrame, model: ToxicityModel | None, text: str = "text") -> Column:
    """Score from 0 to 1 of each text; null and empty texts have that of a text that says nothing.

    Without a model all scores are 0.
    """
    if model is None:
        return F.lit(0.0)

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(1 / (1 + np.exp(-np.clip(model.slope * worst_expressions(column, model) + model.offset, -30, 30))))

    return score(F.col(text))
