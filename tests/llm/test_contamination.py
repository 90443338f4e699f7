"""Benchmark passages in documents against a plain search."""

from __future__ import annotations

import re

from adpulse.llm.contamination import contaminated, find_items, n_hit, without_contaminated

ITEM = "item_id long, text string"


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain(texts, items):
    out = {}
    for doc, text in enumerate(texts):
        own, hit, found = words(text), set(), set()
        for key, item in items:
            parts = words(item)
            size = min(13, len(parts))
            for at in range(len(parts) - size + 1 if size else 0):
                for i in range(len(own) - size + 1):
                    if own[i : i + size] == parts[at : at + size]:
                        hit.update(range(i, i + size))
                        found.add(str(key))
        out[doc] = (len(own), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(own))
    return out


def found(docs, items, **options):
    rows = find_items(docs, items, **options).withColumns({"hit": n_hit(), "bad": contaminated()})
    return {r.doc_id: (r.n_words, r.hit, r["items"], r.bad) for r in rows.collect()}


def test_equals_a_plain_search(spark, documents, prose):
    item = [(1, prose(30)), (2, prose(13)), (10, prose(5)), (3, "Élan"), (4, None), (5, "--"), (6, prose(40))]
    long = words(item[0][1])
    texts = [
        None, "", "...", item[0][1], item[0][1].upper(), f"{prose(20)} {item[1][1]} {prose(300)}",
        " ".join(long[:12]), "-".join(long[3:17]), f"{prose(9)} {item[2][1]}, {item[2][1]}", "ÉLAN élan Élan", "elan",
        prose(500), f"{item[6][1]} {item[0][1]} {item[6][1]}",
    ]
    docs, items = documents(texts), spark.createDataFrame(item, ITEM)
    expected = plain(texts, item)
    assert found(docs, items) == expected
    assert found(docs, items, at_a_time=20) == expected


def test_no_items_and_no_documents(spark, documents, prose):
    none = spark.createDataFrame([], ITEM)
    assert found(documents([prose(20), None]), none) == {0: (20, 0, [], False), 1: (0, 0, [], False)}
    assert found(documents([]), none) == {}


def test_contaminated_documents_go(spark, documents, prose):
    item = prose(20)
    docs = documents([prose(50), f"{prose(30)} {item}", None, f"{prose(3000)} {item}"])
    kept = without_contaminated(docs, spark.createDataFrame([(1, item)], ITEM))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3]
