"""Score texts with a Katz backoff model: how likely is each word after the one before it?

Pairs of words have Good-Turing counts: what rare pairs are discounted goes to words that
never followed, in proportion to how common they are alone; in the same way single words
leave something for unknown ones. The weights of the backoff are exact, so the probabilities
of all words (unknown ones count as one) after any word add up to 1.

Nothing is looked up row by row and no table passes through the driver:

1. texts are cut into chunks of about ``CHUNK_TOKENS`` tokens. A chunk lists its distinct
   words and stores its texts as positions in that list;
2. words are counted in ranges of their hash and numbered, the most frequent first, so a
   number tells its count too. Every chunk gets the numbers of its words;
3. pairs are counted in ranges of their first word, which therefore know all that follows
   it. Pairs after one of the ``COMMON`` most frequent words, or at the start of a text, are
   spread over all ranges, and only a few figures for each of those words are added up;
4. every chunk gets the counts of its pairs and scores its texts.

The counts are kept as tables below the checkpoint folder, partitioned as said.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.components import pass_few_rows, saved
from adpulse.llm.words import SPACED, mix, word_blocks

CHUNK_TOKENS = 500_000
#: Bytes of text for each range of words or pairs.
RANGE_BYTES = 12 << 20
COMMON = 4096
#: Counts up to this one are discounted.
RARE = 5
END = np.uint64(0)


class Discount(NamedTuple):
    """Discounted counts of 0 to ``RARE``; without them every count loses a half."""

    rare: np.ndarray | None

    def of(self, count: np.ndarray) -> np.ndarray:
        if self.rare is None:
            return np.maximum(count - 0.5, 0.0)
        return np.where(count <= RARE, self.rare[np.minimum(count, RARE)], count)

    def left(self, kinds: np.ndarray) -> np.ndarray:
        """What is taken off in all; ``kinds``: how many have a count of 1 to ``RARE``, and any."""
        if self.rare is None:
            return 0.5 * kinds[..., RARE]
        return kinds[..., :RARE] @ (np.arange(1, RARE + 1) - self.rare[1:])


def good_turing(kinds: list[int]) -> Discount:
    """Katz's discounts from how many things have a count of 1 to ``RARE`` + 1.

    If copied texts or chance make these numbers uneven, a straight line through their
    logarithms takes their place. Tables too small for either lose a half for each count.
    """
    found, r = np.array(kinds, dtype=float), np.arange(1, RARE + 2)
    there = found > 0
    lines = [found] if there.all() else []
    if there.sum() > 1:
        slope, start = np.polyfit(np.log(r[there]), np.log(found[there]), 1)
        lines.append(np.exp(start + slope * np.log(r)))
    for n in lines:
        rest = (RARE + 1) * n[RARE] / n[0]
        if rest < 1:
            share = (r[1:] * n[1:] / n[:-1] / r[:-1] - rest) / (1 - rest)
            if ((share > 0) & (share < 1)).all():
                return Discount(np.r_[0.0, r[:-1] * share])
    return Discount(None)


class Words(NamedTuple):
    """The vocabulary: numbers from ``first[i]`` on have the count ``count[i]``.

    After all ``size`` words come one number for unknown words and one for the start of a text.
    """

    first: np.ndarray
    count: np.ndarray
    size: int
    tokens: int
    discount: Discount
    unknown: float
    common: int

    def counts(self, words: np.ndarray) -> np.ndarray:
        return self.count[np.searchsorted(self.first, words, "right") - 1]

    def share(self, words: np.ndarray) -> np.ndarray:
        """Probability of each word alone."""
        known = self.discount.of(self.counts(words)) / max(self.tokens, 1)
        return np.where(words == self.size, self.unknown, known)


def _cells(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Binary cells that hold the values between each two bounds.

    A cell has the lowest bytes of all its values first, then the next ones: most numbers are
    small, and runs of zeros take no room once compressed.
    """
    bounds = np.asarray(bounds, np.int64)
    size, lengths = values.itemsize, np.diff(bounds)
    at = np.arange(len(values)) + np.repeat((size - 1) * bounds[:-1], lengths)
    step = np.repeat(lengths, lengths)
    single, out = np.ascontiguousarray(values).view(np.uint8).reshape(-1, size), np.empty(len(values) * size, np.uint8)
    for k in range(size):
        out[at] = single[:, k]
        at += step
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer((bounds * size).astype(np.int32)), pa.py_buffer(out)])


def _cell(values: np.ndarray) -> bytes:
    return np.ascontiguousarray(values.reshape(-1)).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _open(cell: bytes | None, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(cell or b"", np.uint8).reshape(size, -1).T).view(kind).reshape(-1)


def _values(cells: pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The values of all cells, and the bounds of each cell in them."""
    parts = [_open(x.as_py(), kind) for x in cells]
    return np.concatenate([np.zeros(0, kind), *parts]), np.cumsum([0, *map(len, parts)])


def _range_of(hashes: np.ndarray, ranges: int) -> np.ndarray:
    return (((hashes >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)).astype(np.int64)


def _encode(batches: Iterator[pa.RecordBatch], ranges: int, most: int) -> Iterator[pa.RecordBatch]:
    """Chunks of texts as rows for texts (with a key) and for their words (with a range)."""
    number, held, size = TaskContext.get().partitionId() << 32, [], 0
    for batch in batches:
        for first, end, (hashes, bounds) in word_blocks(batch["text"], SPACED):
            rows = batch.slice(first, end - first)
            held.append((rows["key"], rows["learn"].to_numpy(zero_copy_only=False), hashes, np.diff(bounds) + 1))
            size += len(hashes) + len(rows)
            if size >= most:
                yield from _chunk(held, number, ranges)
                number, held, size = number + 1, [], 0
    if held:
        yield from _chunk(held, number, ranges)


def _chunk(held: list, number: int, ranges: int) -> Iterator[pa.RecordBatch]:
    keys, learn, hashes, lengths = zip(*held, strict=True)
    learn, lengths = np.concatenate(learn).astype(bool), np.concatenate(lengths)
    bounds = np.r_[0, np.cumsum(lengths)]
    tokens = np.full(bounds[-1], END)
    inside = np.ones(len(tokens), dtype=bool)
    inside[bounds[1:] - 1] = False
    tokens[inside] = np.concatenate(hashes)
    words, place, uses = np.unique(tokens, return_inverse=True, return_counts=True)
    taught = np.bincount(place, np.repeat(learn, lengths), len(words)).astype(np.int64)
    cell = _range_of(words, ranges)
    order = np.lexsort((-uses, cell))
    of_range = np.r_[0, np.cumsum(np.bincount(cell, minlength=ranges))]
    # Frequent words get small positions, which take little room when compressed.
    position = np.empty(len(words), np.int32)
    position[order] = (np.arange(len(words)) - of_range[cell[order]]) * ranges + cell[order]
    texts, n = pa.concat_arrays(keys), len(lengths)
    names = ["chunk", "key", "learn", "range", "a", "b"]
    yield pa.RecordBatch.from_arrays(
        [pa.array([number] * n, pa.int64()), texts, pa.array(learn), pa.nulls(n, pa.int32()), _cells(position[place], bounds), pa.nulls(n, pa.binary())], names
    )
    yield pa.RecordBatch.from_arrays(
        [
            pa.array([number] * ranges, pa.int64()), pa.nulls(ranges, texts.type), pa.nulls(ranges, pa.bool_()), pa.array(range(ranges), pa.int32()),
            _cells(words[order], of_range), _cells(taught[order], of_range),
        ],
        names,
    )


def _count_words(cells: pa.Table) -> pa.Table:
    """All learned words of a range with their counts, and how many have each count."""
    words, place = np.unique(_values(cells["a"], np.uint64)[0], return_inverse=True)
    counts = np.bincount(place, _values(cells["b"], np.int64)[0], len(words)).astype(np.int64)
    words, counts = words[counts > 0], counts[counts > 0]
    count, n = np.unique(counts, return_counts=True)
    return pa.table({
        "range": cells["range"][:1], "words": _cells(words, [0, len(words)]), "counts": _cells(counts, [0, len(words)]),
        "count": pa.array([count.tolist()], pa.list_(pa.int64())), "n": pa.array([n.tolist()], pa.list_(pa.int64())),
    })


def _number_words(cells: pa.Table, words: pa.Table, size: int) -> pa.Table:
    """The numbers of each chunk's words; ``size`` for words that were not learned."""
    known, counts = _values(words["words"], np.uint64)[0], _values(words["counts"], np.int64)[0]
    first = {x["count"]: x["first"] for x in words["firsts"][0].as_py() or []}
    order = np.argsort(counts, kind="stable")
    count, at, n = np.unique(counts[order], return_index=True, return_counts=True)
    numbers = np.empty(len(known) + 1, np.int64)
    numbers[order] = np.arange(len(known)) - np.repeat(at, n) + np.repeat([first[c] for c in count.tolist()], n).astype(np.int64)
    numbers[-1] = size
    asked, bounds = _values(cells["a"], np.uint64)
    at = np.searchsorted(known, asked)
    found = np.r_[known, END][at] == asked
    found &= at < len(known)
    return pa.table({"chunk": cells["chunk"], "range": cells["range"], "a": _cells(numbers[np.where(found, at, len(known))], bounds)})


class Pairs(NamedTuple):
    """The distinct pairs of a chunk, in the order of the ranges that count them."""

    before: np.ndarray
    word: np.ndarray
    bounds: np.ndarray
    place: np.ndarray
    words: np.ndarray
    lengths: np.ndarray


def _pairs(texts: pa.Table, numbers: pa.Table, words: Words, ranges: int) -> Pairs:
    """``place``: the pair of each token; ``words``: its number; ``lengths``: tokens of each text."""
    tokens, bounds = _values(texts["a"], np.int32)
    most = int(tokens.max()) + 1
    number = np.full(most + 1, words.size + 1, np.int64)  # the last one stands for the start
    for at, cell in zip(numbers["range"].to_pylist(), numbers["a"], strict=True):
        own = _open(cell.as_py(), np.int64)
        number[at : at + len(own) * ranges : ranges][: len(own)] = own
    before = np.r_[most, tokens[:-1]].astype(np.int64)
    before[bounds[:-1]] = most
    pairs, place = np.unique(before * (most + 1) + tokens, return_inverse=True)
    a, w = number[pairs // (most + 1)], number[pairs % (most + 1)]
    spread = mix(a.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + w.astype(np.uint64))
    cell = np.where(_common(a, words), _range_of(spread, ranges), a % ranges)
    order = np.argsort(cell, kind="stable")
    back = np.empty(len(order), np.int64)
    back[order] = np.arange(len(order))
    return Pairs(a[order], w[order], np.r_[0, np.cumsum(np.bincount(cell, minlength=ranges))], back[place], number[tokens], np.diff(bounds))


def _common(words: np.ndarray, known: Words) -> np.ndarray:
    return (words < min(known.common, known.size)) | (words == known.size + 1)


def _ask_pairs(texts: pa.Table, numbers: pa.Table, words: Words, ranges: int) -> pa.Table:
    """What a chunk has for each range of pairs: both words and how often they are to be learned."""
    pairs = _pairs(texts, numbers, words, ranges)
    learn = np.repeat(texts["learn"].to_numpy().astype(bool), pairs.lengths)
    taught = np.bincount(pairs.place, learn, len(pairs.word)).astype(np.int32)
    kind = np.uint32 if words.size < 2**32 - 2 else np.int64
    return pa.table({
        "chunk": pa.array([texts["chunk"][0].as_py()] * ranges, pa.int64()), "range": pa.array(range(ranges), pa.int32()),
        "a": _cells(pairs.before.astype(kind), pairs.bounds), "b": _cells(pairs.word.astype(kind), pairs.bounds), "n": _cells(taught, pairs.bounds),
    })


def _followers(before: np.ndarray, word: np.ndarray, count: np.ndarray, n: int, words: Words) -> np.ndarray:
    """Per word, how many others follow it 1 to ``RARE`` times and at all, and their share alone."""
    out = np.zeros((n, RARE + 2))
    for r in range(1, RARE + 1):
        out[:, r - 1] = np.bincount(before[count == r], minlength=n)
    out[:, RARE] = np.bincount(before, minlength=n)
    out[:, RARE + 1] = np.bincount(before, words.share(word), n)
    return out


def _count_pairs(cells: pa.Table, words: Words) -> pa.Table:
    """Count the pairs of a range. The first row is the table of pairs; the others answer the chunks.

    An answer has the count of each pair, negative if no pair after its first word is rare,
    and the figures of ``_followers`` for first words of pairs that were never learned.
    """
    kind = np.uint32 if words.size < 2**32 - 2 else np.int64
    (a, bounds), (w, _), (n, _) = (_values(cells[c], k) for c, k in (("a", kind), ("b", kind), ("n", np.int32)))
    first, of = np.unique(a, return_inverse=True)
    keys, place = np.unique(of * (words.size + 2) + w, return_inverse=True)
    count = np.bincount(place, n, len(keys)).astype(np.int64)
    before, word = keys // (words.size + 2), keys % (words.size + 2)
    seen = count > 0
    figures = _followers(before[seen], word[seen], count[seen], len(first), words)
    common = _common(first.astype(np.int64), words)
    plain = ~common & (figures[:, :RARE].sum(axis=1) == 0)
    count_of = np.where(plain[before], -count, count)[place]
    answers, extra = [], []
    for start, end in zip(bounds[:-1], bounds[1:], strict=True):
        mine = count_of[start:end]
        answers.append(_cell(mine))
        missing = np.unique(of[start:end][mine == 0])
        extra.append(_cell(figures[missing[~common[missing]]]))
    shared = pa.array([np.c_[first[common], figures[common]].tolist(), *[None] * len(answers)], pa.list_(pa.list_(pa.float64())))
    kinds = np.bincount(np.minimum(count[seen], RARE + 2), minlength=RARE + 3)[1 : RARE + 2]
    return pa.table({
        "chunk": pa.array([None, *cells["chunk"].to_pylist()], pa.int64()), "range": pa.array([cells["range"][0].as_py()] * (len(answers) + 1), pa.int32()),
        "a": pa.array([_cell(first[before[seen]]), *answers], pa.binary()), "b": pa.array([_cell(word[seen].astype(kind)), *extra], pa.binary()),
        "n": pa.array([_cell(count[seen]), *[None] * len(answers)], pa.binary()), "common": shared,
        "kinds": pa.array([kinds.tolist(), *[None] * len(answers)], pa.list_(pa.int64())),
    })


class Model(NamedTuple):
    words: Words
    discount: Discount
    common: np.ndarray
    ranges: int


def _score(texts: pa.Table, answers: pa.Table, model: Model) -> pa.Table:
    """Log-likelihoods of the texts of a chunk."""
    words = model.words
    is_number = np.array(answers["is_number"].to_pylist(), dtype=bool)
    pairs = _pairs(texts, answers.filter(pa.array(is_number)), words, model.ranges)
    count, figures = np.zeros(len(pairs.word), np.int64), np.zeros((len(pairs.word), RARE + 2))
    counted = answers.filter(pa.array(~is_number))
    for at, own, extra in zip(counted["range"].to_pylist(), counted["a"].to_pylist(), counted["b"].to_pylist(), strict=True):
        start, end = pairs.bounds[at : at + 2]
        if end > start:
            count[start:end] = _open(own, np.int64)
            missing = start + np.flatnonzero((count[start:end] == 0) & ~_common(pairs.before[start:end], words))
            if len(missing):
                figures[missing] = _open(extra, np.float64).reshape(-1, RARE + 2)[np.unique(pairs.before[missing], return_inverse=True)[1]]
    common = _common(pairs.before, words)
    figures[common] = model.common[np.minimum(pairs.before[common], len(model.common) - 1)]
    left = model.discount.left(figures)
    # Where nothing was taken off, one more is counted after the word and left to the others.
    whole = np.where(common | (count == 0), left <= 0, (count < 0) & (model.discount.rare is not None))
    uses = words.counts(pairs.before) + whole
    back = np.where(words.counts(pairs.before) > 0, (left + whole) / np.maximum(uses, 1) / np.maximum(1 - figures[:, RARE + 1], 1e-300), 1.0)
    share = np.where(count != 0, model.discount.of(np.abs(count)) / np.maximum(uses, 1), back * words.share(pairs.word))
    of_token = words.counts(pairs.words)
    base = np.log10((of_token + 1) / (words.tokens + words.size + 1))
    ends = np.r_[0, np.cumsum(pairs.lengths)[:-1]]
    return pa.table({
        "key": texts["key"], "n_tokens": pairs.lengths, "n_known": np.add.reduceat((of_token > 0).astype(np.int64), ends),
        "base_score": np.add.reduceat(base, ends), "score": np.add.reduceat(np.log10(share)[pairs.place], ends),
    })


def _vocabulary(counted: DataFrame, learned: int, common: int) -> tuple[Words, DataFrame]:
    """The words' figures, and for each range the first number that it gives to words of a count.

    Different counts are few: with N tokens there are at most the square root of 2 N.
    """
    sizes = counted.select("range", F.inline(F.arrays_zip("count", "n")))
    before = Window.partitionBy("count").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("offset", F.coalesce(F.sum("n").over(before), F.lit(0)))
    found = sizes.groupBy("count").agg(F.sum("n").alias("n")).toArrow().sort_by([("count", "descending")])
    count, n = found["count"].to_numpy(), found["n"].to_numpy()
    first, size = np.r_[0, np.cumsum(n)].astype(np.int64), int(n.sum())
    kinds = {int(c): int(k) for c, k in zip(count, n, strict=True)}
    discount = good_turing([kinds.get(r, 0) for r in range(1, RARE + 2)])
    tokens = int((count * n).sum())
    left = float(discount.left(np.array([*[kinds.get(r, 0) for r in range(1, RARE + 1)], size])))
    words = Words(np.r_[first, size + 1], np.r_[count, 0, learned].astype(np.int64), size, tokens, discount, left / tokens if tokens else 1.0, common)
    starts = counted.sparkSession.createDataFrame([(int(c), int(f)) for c, f in zip(count, first)], "count long, start long")
    firsts = offsets.join(starts, "count").groupBy("range").agg(
        F.collect_list(F.struct("count", (F.col("start") + F.col("offset")).alias("first"))).alias("firsts")
    )
    return words, firsts


def _keyed(function: Callable, *more) -> Callable:
    """The function with settings bound, as Spark wants it: taking tables only."""
    return (lambda x: function(x, *more)) if function is _count_pairs else (lambda x, y: function(x, y, *more))


def score_texts(
    docs: DataFrame, learn: Column, key: str = "doc_id", text: str = "text", chunk_tokens: int = CHUNK_TOKENS, common: int = COMMON
) -> DataFrame:
    """Log10 probability of each text under a model of those texts for which ``learn`` holds.

    Returns ``key``, ``n_tokens`` (words and one end), ``n_known`` (those that were learned),
    ``train_tokens``, ``base_score`` (the same of single words with one added to each count)
    and ``score``. Words are separated by ASCII white space, and A-Z is lower-cased. A null
    text is empty and has only its end. Repeated rows are learned and scored as often as they
    stand there. With nothing to learn from, every text has a score of 0.
    """
    pass_few_rows(docs)
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    ranges = 8 + size // RANGE_BYTES
    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    chunks = saved(rows.mapInArrow(partial(_encode, ranges=ranges, most=chunk_tokens), f"chunk long, key {kind}, learn boolean, range int, a binary, b binary"), "chunks")
    texts, cells = chunks.filter("range is null").select("chunk", "key", "learn", "a"), chunks.filter("range is not null").select("chunk", "range", "a", "b")
    counted = saved(cells.groupBy("range").applyInArrow(_count_words, "range int, words binary, counts binary, count array<long>, n array<long>"), "word-counts")
    words, firsts = _vocabulary(counted, texts.filter("learn").count(), common)
    numbers = saved(
        cells.select("chunk", "range", "a").groupBy("range")
        .cogroup(counted.select("range", "words", "counts").join(firsts, "range", "left").groupBy("range"))
        .applyInArrow(_keyed(_number_words, words.size), "chunk long, range int, a binary"),
        "word-numbers",
    )
    asked = texts.groupBy("chunk").cogroup(numbers.groupBy("chunk")).applyInArrow(
        _keyed(_ask_pairs, words, ranges), "chunk long, range int, a binary, b binary, n binary"
    )
    pairs = saved(
        asked.groupBy("range").applyInArrow(
            _keyed(_count_pairs, words), "chunk long, range int, a binary, b binary, n binary, common array<array<double>>, kinds array<long>"
        ),
        "pair-counts",
    )
    tables = pairs.filter("chunk is null")
    kinds = tables.agg(*[F.coalesce(F.sum(F.col("kinds")[r]), F.lit(0)) for r in range(RARE + 1)]).first()
    sums_of = np.zeros((min(common, words.size) + 1, RARE + 2))
    figures = tables.select(F.explode("common").alias("x")).groupBy(F.col("x")[0].alias("word")).agg(*[F.sum(F.col("x")[i + 1]) for i in range(RARE + 2)])
    for word, *sums in figures.collect():  # common words and the start of a text
        sums_of[min(int(word), len(sums_of) - 1)] = sums
    model = Model(words, good_turing(list(kinds)), sums_of, ranges)
    answers = numbers.withColumns({"b": F.lit(None).cast("binary"), "is_number": F.lit(True)}).unionByName(
        pairs.filter("chunk is not null").select("chunk", "range", "a", "b", F.lit(False).alias("is_number"))
    )
    scored = texts.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        _keyed(_score, model), f"key {kind}, n_tokens long, n_known long, base_score double, score double"
    )
    return scored.select(
        F.col("key").alias(key), "n_tokens", "n_known", F.lit(words.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
