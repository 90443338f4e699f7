"""Classify document quality without labelled examples.

Several simple rules vote good, bad or nothing on each document. Expectation-maximisation
finds how far each rule can be trusted from how their votes overlap, and so how likely
each pattern of votes marks a good document. These posterior labels train a linear scorer
on hashed character shapes, which also judges documents that no rule speaks on.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.components import pass_few_rows
from adpulse.llm.words import BLOCK_BYTES, SPACED, text_bytes, word_blocks

#: Documents of either kind, about, that the scorer is trained on.
SAMPLE = 2000
SLOTS = 1 << 15
#: Characters of one shape.
SHAPE = 5
GOOD_FROM = 0.5

_KIND = np.zeros(256, np.uint32)
_KIND[:0x80] = np.arange(0x80)
_KIND[0x61:0x7B] = 1
_KIND[0x80:] = 1
_KIND[0x41:0x5B] = 2
_KIND[0x30:0x3A] = 3
_KIND[[0x20, 0x09, 0x0B, 0x0C, 0x0D]] = 4
_MARK = np.zeros(256, dtype=bool)
_MARK[[x for x in range(0x21, 0x7F) if not chr(x).isalnum() and chr(x) not in ".,;:'\"()-?/"]] = True
_UPPER = _KIND == 2
_LETTER = (_KIND == 1) | _UPPER
_STOP = np.zeros(256, dtype=bool)
_STOP[[ord(x) for x in ".?"]] = True

#: Each share has a rule: (share, bad from, good below). Between the two it doesn't vote.
SHARES = (
    ("marks among characters", 0.08, 0.02),
    ("capitals among letters", 0.60, 0.20),
    ("words seen earlier among words", 0.85, 0.75),
    ("words equal to the one before", 0.20, 0.05),
    ("words without a sentence end among words", 0.995, 0.99),
    ("characters other than letters and blanks", 0.20, 0.10),
)
RULES = len(SHARES)
#: Rules on words don't speak on shorter texts.
FEW_WORDS = 20
MANY_WORDS = 2000


class QualityModel(NamedTuple):
    weights: np.ndarray
    offset: float


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.r_[0, np.cumsum(values, dtype=np.float64)]
    return total[bounds[1:]] - total[bounds[:-1]]


def _word_shares(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of each text, and the shares seen earlier in it and equal to the word before."""
    count, earlier, same = (np.zeros(len(texts)) for _ in range(3))
    for first, end, (hashes, bounds) in word_blocks(texts, SPACED):
        row = np.repeat(np.arange(end - first), np.diff(bounds))
        order = np.lexsort((hashes, row))
        again = np.zeros(len(row))
        again[1:] = (hashes[order][1:] == hashes[order][:-1]) & (row[order][1:] == row[order][:-1])
        repeat = np.zeros(len(row))
        repeat[1:] = (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])
        count[first:end] = np.diff(bounds)
        earlier[first:end], same[first:end] = _sums(again, bounds), _sums(repeat, bounds)
    some = np.maximum(count, 1)
    return count, earlier / some, same / some


def _blocks(texts: pa.Array, size: int = BLOCK_BYTES):
    """Rows in blocks of about ``size`` bytes: (first row, end row, bytes, row offsets)."""
    raw, offsets = text_bytes(texts)
    row = 0
    while row < len(texts):
        end = min(max(int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1, row + 1), len(texts))
        yield row, end, raw[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def votes(texts: pa.Array) -> np.ndarray:
    """One column for each rule: 1 good, 0 bad, 2 no vote."""
    count, earlier, same = _word_shares(texts)
    share = np.zeros((len(texts), len(SHARES)))
    for first, end, raw, bounds in _blocks(texts):
        letters, size = _sums(_LETTER[raw], bounds), np.maximum(np.diff(bounds), 1)
        share[first:end, 0] = _sums(_MARK[raw], bounds) / size
        share[first:end, 1] = _sums(_UPPER[raw], bounds) / np.maximum(letters, 1)
        share[first:end, 4] = 1 - _sums(_STOP[raw], bounds) / np.maximum(count[first:end], 1)
        share[first:end, 5] = 1 - (letters + _sums((_KIND[raw] == 4) | (raw == 0x0A), bounds)) / size
    share[:, 2], share[:, 3] = earlier, same
    bad, good = (np.array([x[k] for x in SHARES]) for k in (1, 2))
    out = np.where(share >= bad, 0, np.where(share < good, 1, 2))
    # Short texts say little about words, and long ones repeat them anyway.
    out[count < FEW_WORDS, 2:5] = 2
    out[count > MANY_WORDS, 2] = 2
    out[count == 0] = 2
    return out


def trust(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each pattern of votes marks a good text, and how often each rule calls
    bad and good texts good.

    Rules are taken to err independently, and a rule that doesn't vote says nothing. At first
    any bad vote is believed; the rates that follow from this decide how far it stays so.
    """
    says_good, says_bad = (patterns == 1).astype(float), (patterns == 0).astype(float)
    good = np.where(says_bad.any(axis=1), 0.1, 0.9)
    rates = np.zeros((2, patterns.shape[1]))
    for _ in range(rounds):
        weight = np.stack([1 - good, good]) * counts
        rates = (weight @ says_good + 0.5) / (weight @ (says_good + says_bad) + 1)
        prior = (weight.sum(axis=1) + 1) / (counts.sum() + 2)
        chance = np.log(prior)[:, None] + np.log(rates) @ says_good.T + np.log(1 - rates) @ says_bad.T
        good = 1 / (1 + np.exp(np.clip(chance[0] - chance[1], -50, 50)))
    return good, rates


def _slots(raw: np.ndarray) -> np.ndarray:
    """Slot of the shape that starts at each character."""
    kind = _KIND[raw]
    code = np.zeros(len(raw), np.uint32)
    for k in range(SHAPE):
        code *= np.uint32(0x01000193)
        code[: len(raw) - k] ^= kind[k:]
    code = (code ^ (code >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    return (code >> np.uint32(17)).astype(np.int64)


def _repetition_slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Two slots for how much a text repeats itself, beyond those of shapes."""
    count, earlier, same = _word_shares(texts)
    long = np.where(count < FEW_WORDS, 0, np.where(count > MANY_WORDS, 2, 1))
    return SLOTS + 16 * long + (earlier * 10).astype(int), SLOTS + 48 + (same * 10).astype(int)


def shape_scores(texts: pa.Array, model: QualityModel) -> np.ndarray:
    """Probability of being good for each text; 0 for a text without words."""
    out = np.zeros(len(texts))
    for first, end, raw, bounds in _blocks(texts):
        out[first:end] = _sums(model.weights[_slots(raw)], bounds) / np.maximum(np.diff(bounds), 1)
    a, b = _repetition_slots(texts)
    out += model.offset + (model.weights[a] + model.weights[b]) / 2
    count = np.zeros(len(texts))
    for first, end, words in word_blocks(texts, SPACED):
        count[first:end] = np.diff(words.bounds)
    return np.where(count > 0, 1 / (1 + np.exp(-np.clip(out, -30, 30))), 0.0)


def _example(texts: pa.Array) -> pa.Array:
    """Slots of each text with their shares, as pairs."""
    a, b = _repetition_slots(texts)
    rows = []
    for first, end, raw, bounds in _blocks(texts):
        slots = _slots(raw)
        for i in range(end - first):
            own, uses = np.unique(slots[bounds[i] : bounds[i + 1]], return_counts=True)
            shares = uses / max(uses.sum(), 1)
            rows.append(np.r_[own, a[first + i], b[first + i], shares, 0.5, 0.5])
    return pa.array(rows, pa.list_(pa.float64()))


def fit(rows: list[np.ndarray], good: np.ndarray, rounds: int = 300, rate: float = 20.0, decay: float = 1e-4) -> QualityModel:
    """Logistic regression on slot shares by gradient descent with momentum."""
    half = [len(r) // 2 for r in rows]
    slot = np.concatenate([r[:h] for r, h in zip(rows, half, strict=True)]).astype(np.int64)
    share = np.concatenate([r[h:] for r, h in zip(rows, half, strict=True)])
    row = np.repeat(np.arange(len(rows)), half)
    weights, speed, offset = np.zeros(SLOTS + 64), np.zeros(SLOTS + 64), 0.0
    # Both kinds weigh the same, so that the scorer doesn't lean to the frequent one.
    balance = np.where(good >= 0.5, 0.5 / max((good >= 0.5).sum(), 1), 0.5 / max((good < 0.5).sum(), 1))
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(np.bincount(row, weights[slot] * share, len(rows)) + offset, -30, 30)))
        miss = balance * (good - p)
        speed = 0.9 * speed + np.bincount(slot, miss[row] * share, len(weights)) - decay * weights
        weights += rate * speed
        offset += miss.sum()
    return QualityModel(weights, float(offset))


def learn_quality(docs: DataFrame, text: str = "text", sample: int = SAMPLE) -> QualityModel | None:
    """Learn from the votes on all documents; None if they never tell two kinds apart.

    At most about ``sample`` different texts of either kind, chosen by a hash of the text, train the
    scorer; the rules' trust comes from the votes on every document.
    """
    pass_few_rows(docs)

    @F.arrow_udf("int")
    def pattern(column: pa.Array) -> pa.Array:
        return pa.array(votes(column) @ (3 ** np.arange(RULES)), pa.int32())

    found = docs.select(F.col(text).alias("text"), pattern(F.col(text)).alias("pattern"))
    counts = found.groupBy("pattern").count().toArrow()
    if not counts.num_rows:
        return None
    codes, uses = counts["pattern"].to_numpy(), counts["count"].to_numpy()
    patterns = codes[:, None] // 3 ** np.arange(RULES) % 3
    good, _ = trust(patterns, uses)
    totals = uses[good < 0.5].sum(), uses[good >= 0.5].sum()
    if not all(totals):
        return None
    share = np.minimum(1.0, sample / np.where(good >= 0.5, totals[1], totals[0]))
    table = F.create_map(*[F.lit(x) for c, g, s in zip(codes, good, share, strict=True) for x in (int(c), F.struct(F.lit(float(g)).alias("good"), F.lit(float(s)).alias("share")))])

    @F.arrow_udf("array<double>")
    def example(column: pa.Array) -> pa.Array:
        return _example(column)

    drawn = (
        found.withColumn("own", table[F.col("pattern")])
        .filter(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < F.col("own.share") * 1_000_003)
        .filter(F.col("text").rlike(r"\S"))
        .select(F.xxhash64("text").alias("id"), F.col("own.good").alias("good"), example("text").alias("slots"))
        .groupBy("id").agg(F.first("good").alias("good"), F.first("slots").alias("slots"))  # copies of a text come together
        .sort("id")
        .toArrow()
    )
    return fit([np.array(x.as_py()) for x in drawn["slots"]], drawn["good"].to_numpy())


def quality(docs: DataFrame, model: QualityModel | None, text: str = "text") -> Column:
    """Probability from 0 to 1 that each text is good; null and wordless texts have 0.

    Without a model every text counts as good, with 1.
    """
    if model is None:
        return F.lit(1.0)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(shape_scores(column, shared.value))

    return score(F.col(text))
