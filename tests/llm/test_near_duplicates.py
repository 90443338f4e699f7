"""Near-duplicate groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from adpulse.llm.components import components
from adpulse.llm.near_duplicates import one_of_each, similar_components


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(texts):
    sets, label = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return {i: (len(s), label[i]) for i, s in enumerate(sets)}


def found(docs):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in similar_components(docs).collect()}


def altered(text, share, draw):
    words = text.split()
    for i in range(len(words)):
        if draw.random() < share:
            words[i] = f"new{draw.randint(0, 10**6)}"
    return " ".join(words)


def test_equals_brute_force(documents, prose):
    draw = random.Random(1)
    base, passage = [prose(120) for _ in range(12)], prose(60)
    texts = [None, "", " \t\n", "one", "ONE", "one two", *base, *base[:4]]
    texts += [altered(t, share, draw) for t in base for share in (0.01, 0.03, 0.05, 0.08)]
    texts += [f"{prose(30)} {passage}" for _ in range(20)] + [passage] * 3
    assert found(documents(texts)) == brute_force(texts)


def test_large_group_of_near_copies(documents, prose):
    draw = random.Random(2)
    base = prose(150)
    texts = [altered(base, 0.03, draw) for _ in range(300)] + [base] * 50
    assert found(documents(texts)) == brute_force(texts)


def test_similarity_at_the_threshold(documents):
    words = [f"w{i}" for i in range(60)]
    # 52 and 39 shingles, the smaller set within the larger: exactly three quarters.
    texts = [" ".join(words[:56]), " ".join(words[:43]), " ".join(words[:42])]
    got = found(documents(texts))
    assert got[1][1] == 0
    assert got == brute_force(texts)


def test_empty_table_and_one_of_each(documents, prose):
    assert found(documents([])) == {}
    text = prose(80)
    docs = documents([text, text, None, "", prose(80)]).withColumn("component_id", F.lit("clash"))
    kept = one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3, 4]


def test_repeated_rows(documents, prose):
    text = prose(40)
    docs = documents([text, prose(40)])
    rows = similar_components(docs.unionByName(docs)).collect()
    assert sorted((r.doc_id, r.component_id) for r in rows) == [(0, 0), (0, 0), (1, 1), (1, 1)]


def test_components_of_a_long_chain(spark):
    chain = spark.range(500).select(F.xxhash64("id").alias("a"), F.xxhash64(F.col("id") + 1).alias("b"))
    labels = components(chain)
    assert labels.count() == 501
    assert labels.select("label").distinct().count() == 1


def test_repeated_rows_stay_once(documents, prose):
    docs = documents([prose(40), prose(30), None])
    twice = docs.unionByName(docs).unionByName(docs.filter("doc_id = 0").selectExpr("9L as doc_id", "text", "lang", "source", "n_chars"))
    assert sorted(r.doc_id for r in one_of_each(twice).collect()) == [0, 1, 2]
    assert one_of_each(twice).columns == docs.columns
