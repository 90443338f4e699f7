"""The Merkle manifest and the trie of conversations against plain versions."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from adpulse.llm.merkle import folded_root, merkle_manifest, row_hash, siblings
from adpulse.llm.ordering import numbered
from adpulse.llm.prefix_trie import prefix_trie

TURNS = "conv_id long, turn int, role string, text string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_numbers_follow_the_order_within_each_group(spark):
    draw = random.Random(3)
    rows = [(draw.choice("aab"), draw.randrange(1000)) for _ in range(3000)]
    got = numbered(spark.createDataFrame(rows, "g string, x int").repartition(7), "g", ["x"]).collect()
    for group in "ab":
        own = sorted((r["place"], r["x"]) for r in got if r["g"] == group)
        assert [p for p, _ in own] == list(range(len(own)))
        assert [x for _, x in own] == sorted(x for g, x in rows if g == group)


def test_row_hash_keeps_values_apart(spark):
    row = spark.createDataFrame([(7, "é", None)], "a int, b string, c string")
    assert row.select(row_hash("a", "b", "c")).first()[0] == sha("1:72:é-")


def tree(nodes):
    """The root and, for each leaf, its (left, right) neighbours by level."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, proof in enumerate(proofs):
            group, place = divmod(at[i], 16)
            run = nodes[16 * group : 16 * group + 16]
            proof.append(("".join(run[:place]), "".join(run[place + 1 :])))
            at[i] = group
        nodes = [sha("".join(nodes[i : i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0], proofs


@pytest.mark.parametrize("sizes", [[1], [16, 17], [600, 1, 33], [300] + [1] * 20])
@pytest.mark.parametrize("levels", [1, 3])
def test_manifest_equals_a_plain_tree(spark, sizes, levels):
    sources = [None, "", *(f"s{i:03}" for i in range(len(sizes)))][: len(sizes)]
    rows = [(1000 * s + i, source, f"text {i}") for s, (source, n) in enumerate(zip(sources, sizes, strict=True)) for i in range(n)]
    docs = spark.createDataFrame(rows, "id long, source string, text string").withColumn("root", F.lit("clash"))
    got = {r["id"]: r for r in merkle_manifest(docs, "id", "source", row_hash("id", "text"), levels, same=F.col("text"))
           .withColumns({"folded": folded_root(F.col("leaf"), F.col("proof")), "side": siblings(F.col("proof"))}).collect()}
    below = [tree([sha(f"{len(str(i))}:{i}{len(t)}:{t}") for i, s, t in rows if s == source]) for source in sources]
    root, above = tree([subroot for subroot, _ in below])
    assert len(got) == len(rows)
    for s, (subroot, proofs) in enumerate(below):
        for i, proof in enumerate(proofs):
            row = got[1000 * s + i]
            assert (row["subroot"], row["root"], row["folded"], row["same"]) == (subroot, root, root, f"text {i}")
            assert row["side"] == "".join(a + b for a, b in proof + above[s])


def test_manifest_of_repeated_rows_and_of_none(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, None)], "id int, source string")
    rows = merkle_manifest(docs, "id", "source", row_hash("id", "source")).withColumn("folded", folded_root(F.col("leaf"), F.col("proof"))).collect()
    assert len(rows) == 3 and all(r["folded"] == r["root"] for r in rows)
    assert merkle_manifest(docs.limit(0), "id", "source", row_hash("id")).count() == 0


def plain_trie(conversations):
    nodes, children = {}, {}
    for number, turns in conversations.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(turns[:d], []).append(number)
    for node in nodes:
        if node:
            children.setdefault(node[:-1], []).append(node)
    leaves, kept = {}, {}
    for node in sorted(nodes, key=len, reverse=True):
        below = children.get(node, [])
        leaves[node] = sum(leaves[c] for c in below) or 1
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        kept[node] = sum(kept[c] for c in below) + (len(nodes[node]) - 1) * words
    return {
        (min(m), len(n), min(nodes[n[:-1]]) if n else None, len(m), len(children.get(n, [])), leaves[n], kept[n],
         sha(",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(n))))
        for n, m in nodes.items()
    }


def test_trie_equals_a_plain_one(spark):
    draw = random.Random(5)
    turns = [("user", "hello there"), ("assistant", "hello"), ("user", ""), ("", "one two  three")]
    made_up = {c: tuple(draw.choice(turns[:2] if d < 4 else turns) for d in range(draw.randrange(12))) for c in range(-5, 60)}
    made_up |= {100 + c: made_up[7] for c in range(40)}  # copies
    made_up |= {200: tuple(turns[i % 4] for i in range(300)), 201: tuple(turns[i % 4] for i in range(290))}
    rows = [(c, d, role or None, text or None) for c, ts in made_up.items() for d, (role, text) in enumerate(ts)]
    frame = spark.createDataFrame(rows, TURNS).withColumns({"node": F.lit(1), "depth": F.lit("x")})
    every = spark.createDataFrame([(c,) for c in made_up], "conv_id long")
    got = prefix_trie(frame, every).collect()
    assert {tuple(r) for r in got} == plain_trie(made_up) and len(got) == len(plain_trie(made_up))


def test_trie_of_odd_rows(spark):
    rows = [(1, None, "user", "b"), (1, 0, "user", "a"), (1, 0, "user", "a"), (None, 0, "user", "x")]
    got = {(r["depth"], r["conv_id"], r["n_leaves"]) for r in prefix_trie(spark.createDataFrame(rows, TURNS)).collect()}
    assert got == {(0, 1, 1), (1, 1, 1), (2, 1, 1), (3, 1, 1)}
    assert prefix_trie(spark.createDataFrame([], TURNS)).count() == 0
    only = prefix_trie(spark.createDataFrame([], TURNS), spark.createDataFrame([(4,)], "conv_id long")).collect()
    assert [(r["conv_id"], r["depth"], r["n_convs"], r["n_leaves"]) for r in only] == [(4, 0, 1, 1)]
