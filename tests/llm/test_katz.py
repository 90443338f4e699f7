"""The backoff model against a plain version that keeps every count in a dictionary."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from adpulse.llm import katz


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + ["</s>"]


class Plain:
    """Katz's model as the textbook has it."""

    def __init__(self, texts):
        self.single, self.pair = Counter(), Counter()
        for text in texts:
            before = "<s>"
            for word in words_of(text):
                self.single[word] += 1
                self.pair[before, word] += 1
                before = word
        self.total = sum(self.single.values())
        self.one, self.two = (self.discount(Counter(c.values())) for c in (self.single, self.pair))
        self.after = defaultdict(dict)
        for (a, b), c in self.pair.items():
            self.after[a][b] = c

    @staticmethod
    def discount(n):
        n = {r: n[r] for r in range(1, 7)}
        there = [r for r in n if n[r]]
        choices = [n] if len(there) == 6 else []
        if len(there) > 1:  # least squares on logarithms
            x, y = ([math.log(v) for v in values] for values in (there, [n[r] for r in there]))
            mx, my = sum(x) / len(x), sum(y) / len(y)
            slope = sum((a - mx) * (b - my) for a, b in zip(x, y, strict=True)) / sum((a - mx) ** 2 for a in x)
            choices.append({r: math.exp(my + slope * (math.log(r) - mx)) for r in n})
        for m in choices:
            rest = 6 * m[6] / m[1]
            d = {r: ((r + 1) * m[r + 1] / m[r] / r - rest) / (1 - rest) if rest < 1 else 0 for r in range(1, 6)}
            if all(0 < x < 1 for x in d.values()):
                return lambda c: c * d.get(c, 1)
        return lambda c: c - 0.5

    def alone(self, word):
        if word in self.single:
            return self.one(self.single[word]) / self.total
        return 1 - sum(self.one(c) for c in self.single.values()) / self.total

    def share(self, before, word):
        after = self.after.get(before)
        if not after:
            return self.alone(word)
        total = sum(after.values())
        left = total - sum(self.two(c) for c in after.values())
        if left <= 1e-12:
            total, left = total + 1, 1
        if word in after:
            return self.two(after[word]) / total
        return left / total / (1 - sum(self.alone(w) for w in after)) * self.alone(word)

    def score(self, text):
        words = words_of(text)
        return sum(math.log10(self.share(a, b)) for a, b in zip(["<s>", *words], words, strict=False))


@pytest.mark.parametrize("settings", [{}, {"chunk_tokens": 300, "common": 5}])
def test_scores_equal_a_plain_model(documents, prose, settings):
    texts = [prose(n) for n in (1, 40, 300, 700, 5, 90, 1500, 60)] * 2 + [None, "", " \t", "Unknown words here", "a a a a a a a a a a", "É é"]
    learn = F.col("doc_id") % 3 != 1
    docs = documents(texts).repartition(3)
    got = {r["doc_id"]: r for r in katz.score_texts(docs, learn, **settings).collect()}
    plain = Plain([t for i, t in enumerate(texts) if i % 3 != 1])
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = words_of(text)
        assert got[i]["n_tokens"] == len(words)
        assert got[i]["n_known"] == sum(w in plain.single for w in words)
        assert got[i]["train_tokens"] == plain.total
        base = sum(math.log10((plain.single[w] + 1) / (plain.total + len(plain.single) + 1)) for w in words)
        assert got[i]["base_score"] == pytest.approx(base)
        assert got[i]["score"] == pytest.approx(plain.score(text), rel=1e-9), i


def test_probabilities_add_up_to_one(documents, prose):
    texts = [prose(n) for n in (200, 400, 900)]
    plain = Plain(texts)
    probes = sorted(w for w in plain.single if w != "</s>") + ["never-seen"]
    before = words_of(texts[0])[3]
    # Two texts that differ in their last word only by having it or not give its probability.
    docs = documents(texts + [before] + [f"{before} {w}" for w in probes])
    rows = {r["doc_id"]: r["score"] for r in katz.score_texts(docs, F.col("doc_id") < 3).collect()}
    ends = {w: plain.share(w if w in plain.single else None, "</s>") for w in probes}
    start = plain.share("<s>", before)
    total = 10 ** rows[3] / start + sum(10 ** rows[4 + i] / start / ends[w] for i, w in enumerate(probes))
    assert total == pytest.approx(1)


def test_discounts_follow_good_turing():
    found = katz.good_turing([1000, 400, 200, 120, 80, 55])
    assert found.rare is not None and (found.rare[1:] < [1, 2, 3, 4, 5]).all()
    uneven = katz.good_turing([1000, 400, 100, 300, 80, 55])
    assert uneven.rare is not None and (uneven.rare[1:] < [1, 2, 3, 4, 5]).all()
    assert katz.good_turing([3, 0, 0, 0, 0, 0]).rare is None


def test_without_texts_to_learn_from(documents):
    rows = katz.score_texts(documents(["some words", None]), F.lit(None).cast("boolean")).collect()
    assert [(r["n_known"], r["train_tokens"], r["score"]) for r in rows] == [(0, 0, 0.0)] * 2
    assert katz.score_texts(documents([]), F.lit(True)).count() == 0


def test_repeated_rows_and_other_columns(documents):
    docs = documents(["one two", "one two"]).drop("n_chars").withColumns({"key": F.lit(1), "score": F.lit("x"), "range": F.lit(2)})
    rows = katz.score_texts(docs.union(docs), F.lit(True)).collect()
    assert len(rows) == 4 and {r["train_tokens"] for r in rows} == {12} and len({r["score"] for r in rows}) == 1
