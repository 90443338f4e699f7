"""Name the language of a text by cross-parsing.

For each language a suffix automaton holds every part of its labelled texts' unbroken runs of
letters: words, or whole clauses in languages that put no blanks between words. A text is cut
into phrases, each the longest part that the automaton knows; a language that knows the
text's words needs few phrases. The language with the fewest phrases per letter wins.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cached_property
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Documents of each language that its words are learned from, about. All their words count.
SAMPLE = 250
UNKNOWN = "und"
#: Words whose phrases a task remembers.
REMEMBERED = 400_000
SLICE = 1 << 20

_LETTERS = re.compile(r"[^\W\d_]+")


class SuffixAutomaton:
    """The smallest automaton that reads every part of the given words."""

    def __init__(self, words: list[str]):
        self.next: list[dict[str, int]] = [{}]
        self.link, self.length = [-1], [0]
        for word in words:
            last = 0
            for letter in word:
                last = self._extend(last, letter)

    def _state(self, length: int, edges: dict[str, int], link: int) -> int:
        self.next.append(edges)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, at: int, letter: str, old: int) -> int:
        """Make the state that reads exactly the shorter parts of ``old``."""
        new = self._state(self.length[at] + 1, dict(self.next[old]), self.link[old])
        self.link[old] = new
        while at >= 0 and self.next[at].get(letter) == old:
            self.next[at][letter] = new
            at = self.link[at]
        return new

    def _extend(self, last: int, letter: str) -> int:
        known = self.next[last].get(letter)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, letter, known)
        new = self._state(self.length[last] + 1, {}, 0)
        at = last
        while at >= 0 and letter not in self.next[at]:
            self.next[at][letter] = new
            at = self.link[at]
        if at >= 0:
            old = self.next[at][letter]
            self.link[new] = old if self.length[old] == self.length[at] + 1 else self._split(at, letter, old)
        return new


def phrases(text: str, edges: list[dict[str, int]]) -> int:
    """Number of longest known parts that a text falls into; an unknown letter is one."""
    count = state = 0
    for letter in text:
        onward = edges[state].get(letter) if state else None
        if onward is None:  # a new phrase
            count += 1
            onward = edges[0].get(letter, 0)
        state = onward
    return count


class Parser:
    """Phrases that a text needs in each language, remembered by word.

    The automata are built when the first text is read, so once in each Python worker.
    """

    def __init__(self, vocabularies: dict[str, dict[str, int]]):
        self.languages = sorted(vocabularies)
        self.words = [vocabularies[x] for x in self.languages]
        self.totals = [sum(v.values()) + 1 for v in self.words]
        self._forget()

    @cached_property
    def edges(self) -> list[list[dict[str, int]]]:
        return [SuffixAutomaton([f" {w} " for w in sorted(v)]).next for v in self.words]

    def _forget(self) -> None:
        self.place: dict[str, int] = {}
        self.known = np.zeros((1 << 12, 2 * len(self.languages)), np.float32)

    def _learn(self, word: str) -> int:
        place = self.place[word] = len(self.place)
        if place == len(self.known):
            self.known = np.concatenate([self.known, np.zeros_like(self.known)])
        enclosed = f" {word} "
        self.known[place] = [phrases(enclosed, e) for e in self.edges] + [
            log((v.get(word, 0) + 0.5) / n) for v, n in zip(self.words, self.totals, strict=True)
        ]
        return place

    def read(self, text: str) -> tuple[str, float]:
        """The language of a text and how sure that is, from 0 to 1."""
        total = np.zeros(2 * len(self.languages))
        letters = 0
        for part in _slices(text):
            found = _LETTERS.findall(part.lower())
            if len(self.place) > REMEMBERED:
                self._forget()
            get = self.place.get
            places = [p if (p := get(w)) is not None else self._learn(w) for w in found]
            total += self.known[places].sum(axis=0, dtype=np.float64)
            letters += sum(map(len, found))
        if not letters or not self.languages:
            return UNKNOWN, 0.0
        half = len(self.languages)
        needed, frequency = total[:half] / letters, total[half:]
        best = min(range(half), key=lambda k: (round(needed[k], 9), -frequency[k]))
        weights = np.exp((needed[best] - needed) * 25)
        return self.languages[best], float(1 / weights.sum())


def _slices(text: str) -> Iterator[str]:
    """A text in parts of about a million characters, cut at blanks."""
    at = 0
    while at < len(text):
        to = at + SLICE
        to = len(text) if to >= len(text) or (gap := text.find(" ", to)) < 0 else gap
        yield text[at:to]
        at = to


def learn_vocabularies(docs: DataFrame, text: str, language: str, key: str, sample: int = SAMPLE) -> dict[str, dict[str, int]]:
    """All words, with their counts, of about ``sample`` whole documents of each language."""
    known = docs.filter(F.col(language).isNotNull() & F.col(text).isNotNull())
    share = F.create_map(
        *[F.lit(x) for r in known.groupBy(language).count().collect() for x in (r[0], min(1.0, sample / r[1]))]
    ) if not known.isEmpty() else None
    if share is None:
        return {}
    drawn = known.filter(F.pmod(F.xxhash64(F.col(key)), F.lit(1_000_003)) < share[F.col(language)] * 1_000_003)
    words = F.explode(F.split(F.lower(text), r"[^\p{L}]+")).alias("word")
    counts = drawn.select(F.col(language).alias("language"), words).filter("word <> ''").groupBy("language", "word").count()
    found: dict[str, dict[str, int]] = {}
    for name, word, count in zip(*counts.toArrow().to_pydict().values(), strict=True):
        found.setdefault(name, {})[word] = count
    return found


def _name(batches: Iterator[pa.RecordBatch], parser: Parser) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [parser.read(t.as_py() or "") for t in batch["text"]]
        yield pa.RecordBatch.from_arrays(
            [batch["key"], pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
            ["key", "lang_pred", "score"],
        )


def name_languages(
    docs: DataFrame, labelled: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id"
) -> DataFrame:
    """Predict the language of every document from its text alone.

    ``labelled`` has texts of known language to learn from; rows without text or language
    are passed over. Returns the key, ``lang_pred`` and ``score`` (0 to 1) for each row of
    ``docs``. Texts that are null or have no letter, and all texts if nothing was
    learned, are ``und`` with a score of 0. Equal phrase counts are decided by how
    frequent the text's words are in each language. Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Parser(learn_vocabularies(labelled, text, language, key)))
    kind = docs.schema[key].dataType.simpleString()
    named = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        lambda x: _name(x, shared.value), f"key {kind}, lang_pred string, score double"
    )
    return named.withColumnRenamed("key", key)
