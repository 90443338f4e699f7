"""A Merkle manifest of a dataset: prove that a stored row is the one that was published.

Rows are leaves. Those of one source, in key order, are hashed in runs of 16 until one
hash is left, the source's subroot; subroots are hashed in the same way to the root. Every
row gets its proof: for each level, the hashes left and right of its own in their run.
Whoever holds a row, its proof and the published root can check the row alone.

The tree is built by a butterfly exchange. A block of 4,096 leaves is hashed in one task.
Then groups of 16 neighbouring blocks swap their hashes, and each block works out the hash
above by itself; in the next round it swaps with the blocks that stand at its own place in
the 15 neighbouring groups, and so on. After each round a block knows another
level of its proof, so nothing has to be sent back down the tree.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.components import saved
from adpulse.llm.ordering import numbered

FANOUT = 16
#: Levels that one task hashes by itself: 16 * 16 * 16 leaves are a block.
BLOCK_LEVELS = 3

LEVELS = "array<struct<left: string, right: string>>"


def row_hash(*values: str | Column) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and its text; null as ``-``."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to; equal to the published root if the row is untouched."""
    return F.aggregate(proof, leaf, lambda own, level: F.sha2(F.concat(level["left"], own, level["right"]).cast("binary"), 256))


def siblings(proof: Column) -> Column:
    """All hashes of a proof in one text, level by level and from left to right."""
    return F.array_join(F.transform(proof, lambda level: F.concat(level["left"], level["right"])), "")


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _block_levels(leaves: list[str], leaves_in_source: int, most: int) -> tuple[list[list[str]], str]:
    """The joined runs of each level within a block, and the hash that is left of the block."""
    levels, nodes, left = [], leaves, leaves_in_source
    while left > 1 and len(levels) < most:
        runs = ["".join(nodes[i : i + FANOUT]) for i in range(0, len(nodes), FANOUT)]
        levels.append(runs)
        nodes, left = [_hash(run) for run in runs], -(-left // FANOUT)
    return levels, nodes[0]


def _in_order(block: pa.Table) -> pa.Table:
    return block.sort_by("place")


def _block_root(block: pa.Table, most: int) -> pa.Table:
    block = _in_order(block)
    size = block["n_leaves"][0].as_py()
    node = _block_levels(block["leaf"].to_pylist(), size, most)[1]
    return pa.table({"source_no": block["source_no"][:1], "block": block["block"][:1], "n_blocks": [-(-size // FANOUT**most)], "node": [node]})


def _proofs(leaves: pa.Table, above: pa.Table, most: int) -> pa.Table:
    """Join the levels within a block to those that the block learned by swapping."""
    leaves = _in_order(leaves)
    levels, _ = _block_levels(leaves["leaf"].to_pylist(), leaves["n_leaves"][0].as_py(), most)
    upper = above["levels"][0].as_py()
    left, right = [], []
    for i in range(len(leaves)):
        for runs in levels:
            i, at = divmod(i, FANOUT)
            left.append(runs[i][: 64 * at])
            right.append(runs[i][64 * at + 64 :])
        left += [level["left"] for level in upper]
        right += [level["right"] for level in upper]
    depth = len(levels) + len(upper)
    proof = pa.ListArray.from_arrays(
        pa.array(range(0, depth * len(leaves) + 1, depth) if depth else [0] * (len(leaves) + 1), pa.int32()),
        pa.StructArray.from_arrays([pa.array(left, pa.string()), pa.array(right, pa.string())], ["left", "right"]),
    )
    kept = leaves.drop_columns(["source_no", "block", "n_leaves", "place"])
    return kept.append_column("subroot", pa.array([above["subroot"][0].as_py()] * len(leaves))).append_column(
        "root", pa.array([above["node"][0].as_py()] * len(leaves))
    ).append_column("proof", proof)


def _swap(blocks: DataFrame, tree: str, place: str, count: str, span: int, answers: Column) -> DataFrame:
    """One round: every block gets the hashes of its run and works out the hash above.

    ``place`` counts the members of a ``tree`` from 0 to ``count`` - 1, and ``span`` of them
    stand below each hash of this level. The member that answers for a neighbouring group
    has the asker's own place in it, or, in a last group that is shorter, that place modulo
    its length. Blocks whose tree has a single hash left are returned as they are.
    """
    own, last = F.floor(F.col(place) / span), F.floor((F.col(count) - 1) / span)
    first = own - own % FANOUT
    asked = blocks.filter(F.col(count) > span).select(
        "source_no", "block", tree, F.lit(span).alias("span"), F.col(place).alias("asker"), count, own.alias("own"),
        F.explode(F.sequence(first, F.least(first + FANOUT - 1, last))).alias("group"),
    )
    length = F.least(F.lit(span), F.col(count) - F.col("group") * span)
    asked = asked.select("source_no", "block", tree, "own", "group", (F.col("group") * span + F.col("asker") % span % length).alias("partner"))
    answer = blocks.filter(answers).select(tree, F.col(place).alias("partner"), "node")
    run = (
        asked.join(answer, [tree, "partner"]).groupBy("source_no", "block", "own")
        .agg(F.array_sort(F.collect_list(F.struct("group", "node"))).alias("run"))
    )

    def side(keep) -> Column:
        return F.array_join(F.transform(F.filter("run", keep), lambda x: x["node"]), "")

    level = F.struct(side(lambda x: x["group"] < F.col("own")).alias("left"), side(lambda x: x["group"] > F.col("own")).alias("right"))
    above = run.select("source_no", "block", level.alias("level"), F.sha2(F.array_join("run.node", "").cast("binary"), 256).alias("above"))
    kept = [c for c in blocks.columns if c not in ("source_no", "block", "node", "levels")]
    levels = F.when(F.col("level").isNull(), F.col("levels")).otherwise(F.concat("levels", F.array("level")))
    return saved(
        blocks.join(above, ["source_no", "block"], "left").select(
            "source_no", "block", *kept, F.coalesce("above", "node").alias("node"), levels.alias("levels")
        ),
        "swapped",
    )


def _source_numbers(leaves: DataFrame) -> DataFrame:
    """(source key, number in order, leaves); sources may be as many as rows."""
    counted = leaves.groupBy("_source").agg(F.count("*").alias("n_leaves"))
    return numbered(counted.withColumn("_all", F.lit(0)), "_all", ["_source"]).select("_source", "n_leaves", F.col("place").alias("source_no"))


def merkle_manifest(rows: DataFrame, key: str, source: str, leaf: Column, block_levels: int = BLOCK_LEVELS, **carried: Column) -> DataFrame:
    """Key, leaf, subroot, root and proof of each row, and what is ``carried`` along.

    ``leaf`` is the row's hash (see ``row_hash``). Rows stand in the order of ``key`` within
    their ``source``, null first; rows of equal key in that of their leaf. A null source is a
    source of its own and comes first. Repeated rows are leaves of their own. Only the named
    columns are read, so others may have any name. An empty table has no rows and no root.
    """
    # "" for null and a mark before any other source keep null first and apart from "".
    mark = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))
    leaves = saved(rows.select(F.col(key).alias("key"), mark.alias("_source"), leaf.alias("leaf"), *[c.alias(n) for n, c in carried.items()]), "leaves")
    sources = saved(_source_numbers(leaves), "sources")
    n_sources = sources.count()
    leaves = (
        numbered(leaves, "_source", ["key", "leaf"]).join(sources, "_source").drop("_source")
        .withColumn("block", F.floor(F.col("place") / FANOUT**block_levels))
    )
    blocks = leaves.select("source_no", "block", "place", "n_leaves", "leaf").groupBy("source_no", "block").applyInArrow(
        lambda block: _block_root(block, block_levels), "source_no long, block long, n_blocks long, node string"
    )
    blocks = saved(blocks.withColumn("levels", F.array().cast(LEVELS)), "blocks")
    most, span = blocks.agg(F.max("n_blocks")).first()[0] or 0, 1
    while span < most:
        blocks, span = _swap(blocks, "source_no", "block", "n_blocks", span, F.lit(True)), span * FANOUT
    blocks = blocks.select("*", F.col("node").alias("subroot"), F.lit(n_sources).cast("long").alias("n_sources"), F.lit(0).alias("top"))
    span = 1
    while span < n_sources:
        # A source's blocks all know its subroot; its first one answers for it.
        blocks = _swap(blocks.withColumn("number", F.col("source_no")), "top", "number", "n_sources", span, F.col("block") == 0)
        span *= FANOUT
    kept = [f"{f.name} {f.dataType.simpleString()}" for f in leaves.select("key", "leaf", *carried).schema]
    by_block = ["source_no", "block"]
    return (
        leaves.groupBy(*by_block).cogroup(blocks.select(*by_block, "subroot", "node", "levels").groupBy(*by_block))
        .applyInArrow(lambda own, above: _proofs(own, above, block_levels), ", ".join([*kept, "subroot string", "root string", f"proof {LEVELS}"]))
        .withColumnRenamed("key", key)
    )
