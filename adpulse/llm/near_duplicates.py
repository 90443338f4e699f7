"""Similarity join of documents on word shingles through groups of similar documents.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold. The join is exact:

1. Shingles are counted over all documents. A document that shares too few shingles
   with any other cannot link and leaves here, which is nearly every document.
2. The others are put into small groups by a shingle that similar documents share.
   Links within a group are found directly and give first components.
3. Documents are grouped anew by these, and each group is stored with its shingles. Two
   groups can hold a further link only if they share one of a document's rarest
   shingles. Then the overlap of each document with the union of the other group's
   shingles is an upper bound, and the group is opened only for documents that reach the
   threshold. Documents of one component are not compared again, so a large group of
   copies never costs all of its pairs.

Copies with equal shingle sets are one node throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.components import components, pass_few_rows, saved
from adpulse.llm.words import SPACED, Words, mix, windows, word_blocks

SHINGLE = 5
PERCENT = 75
#: Shingles that a task holds before it passes them on.
HELD = 1_000_000
#: Documents of one task from which on a shingle counts as common everywhere.
COMMON = 256
GROUP_SIZE = 64
#: Of a document's shingles, so many of the smallest may name its group.
SMALLEST = 4
COMMON_COUNT = 2**31 - 1


def shingle_sets(column: pa.Array, size: int) -> Iterator[tuple[int, int, Words, np.ndarray]]:
    """Yield (first row, end row, sorted distinct shingles, id of each set) over a column."""
    for first, end, words in word_blocks(column, SPACED):
        hashes, bounds = windows(words, size)
        row = np.repeat(np.arange(end - first), np.diff(bounds))
        order = np.lexsort((hashes, row))
        hashes, row = hashes[order], row[order]
        new = np.ones(len(hashes), dtype=bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
        hashes, row = hashes[new], row[new]
        bounds = np.searchsorted(row, np.arange(end - first + 1))
        total = np.r_[np.uint64(0), np.cumsum(mix(hashes), dtype=np.uint64)]
        ids = mix(total[bounds[1:]] - total[bounds[:-1]] + np.diff(bounds).astype(np.uint64))
        yield first, end, Words(hashes, bounds), ids.view(np.int64)


def _pack(values: np.ndarray) -> bytes:
    """Bytes of equal rank side by side: sorted values then compress well."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _unpack(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


_DEALT = "range int, passed boolean, shingles binary, places binary, nodes binary, sizes binary"


def _deal(batches: Iterator[pa.RecordBatch], size: int, ranges: int) -> Iterator[pa.RecordBatch]:
    """Deal the shingles of each distinct set out by ranges of their hash."""
    seen: set[int] = set()
    held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    count = 0
    for batch in batches:
        for _, _, (hashes, bounds), ids in shingle_sets(batch.column(0), size):
            sizes = np.diff(bounds)
            fresh = np.zeros(len(ids), dtype=bool)
            for i in np.flatnonzero(sizes):
                if (node := int(ids[i])) not in seen:
                    seen.add(node)
                    fresh[i] = True
            held.append((hashes[np.repeat(fresh, sizes)], ids[fresh], sizes[fresh]))
            count += len(held[-1][0])
            if count >= HELD:
                yield _dealt(held, ranges)
                held, count = [], 0
    if count:
        yield _dealt(held, ranges)


def _dealt(held: list[tuple[np.ndarray, np.ndarray, np.ndarray]], ranges: int) -> pa.RecordBatch:
    hashes, nodes, sizes = (np.concatenate(x) for x in zip(*held, strict=True))
    place = np.repeat(np.arange(len(nodes), dtype=np.uint32), sizes)
    order = np.argsort(hashes, kind="stable")
    hashes, place = hashes[order], place[order]
    sizes = sizes.astype(np.int32)
    starts = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]])
    common = np.diff(np.r_[starts, len(hashes)]) > COMMON
    is_common = np.repeat(common, np.diff(np.r_[starts, len(hashes)]))
    rows: list[tuple] = []

    def add(target: int, passed: bool, h: np.ndarray, p: np.ndarray) -> None:
        own, local = np.unique(p, return_inverse=True)
        rows.append((target, passed, _pack(h), _pack(local.astype(np.uint32)), nodes[own].tobytes(), sizes[own].tobytes()))

    which = _range_of(hashes, ranges)
    cuts = np.searchsorted(which, np.arange(ranges + 1))
    marks, mark_cuts = hashes[starts[common]], np.searchsorted(which[starts[common]], np.arange(ranges + 1))
    for k in range(ranges):
        part = slice(cuts[k], cuts[k + 1])
        rest = ~is_common[part]
        if rest.any():
            add(k, False, hashes[part][rest], place[part][rest])
        if mark_cuts[k] < mark_cuts[k + 1]:
            rows.append((k, False, _pack(marks[mark_cuts[k] : mark_cuts[k + 1]]), b"", b"", b""))
    if common.any():  # known as common already: dealt evenly, for counting isn't needed
        h, p = hashes[is_common], place[is_common]
        order = np.argsort(p, kind="stable")
        for piece in np.array_split(order, max(1, len(order) // 20_000)):
            add(int(nodes[p[piece[0]]] % ranges), True, h[piece], p[piece])
    names = ["range", "passed", "shingles", "places", "nodes", "sizes"]
    types = [pa.int32(), pa.bool_(), *[pa.binary()] * 4]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)


def _range_of(hashes: np.ndarray, ranges: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)


_SHARED = "node long, size int, shingle long, documents int"


def _shared(table: pa.Table) -> pa.Table:
    """Of one range: each shingle found in two sets or more, with each of its sets."""
    found: list[tuple[np.ndarray, ...]] = []
    out: list[tuple[np.ndarray, ...]] = []
    marks = [np.zeros(0, np.uint64)]
    for row in table.select(["passed", "shingles", "places", "nodes", "sizes"]).to_pylist():
        hashes = _unpack(row["shingles"], np.uint64)
        if not row["places"]:
            marks.append(hashes)
            continue
        place = _unpack(row["places"], np.uint32)
        nodes, sizes = np.frombuffer(row["nodes"], np.int64)[place], np.frombuffer(row["sizes"], np.int32)[place]
        if row["passed"]:
            out.append((nodes, sizes, hashes, np.full(len(nodes), COMMON_COUNT, np.int32)))
        else:
            found.append((nodes, sizes, hashes))
    if found:
        nodes, sizes, hashes = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.argsort(hashes, kind="stable")
        edge = np.flatnonzero(np.r_[True, hashes[order][1:] != hashes[order][:-1]])
        runs = np.diff(np.r_[edge, len(order)])
        common = np.unique(np.concatenate(marks))
        marked = np.isin(hashes[order][edge], common)
        keep = np.repeat((runs > 1) | marked, runs)
        order = order[keep]
        order = order[np.lexsort((nodes[order], hashes[order]))]
        nodes, sizes, hashes = nodes[order], sizes[order], hashes[order]
        new = np.ones(len(order), dtype=bool)  # a set that several tasks met counts once
        new[1:] = (hashes[1:] != hashes[:-1]) | (nodes[1:] != nodes[:-1])
        nodes, sizes, hashes = nodes[new], sizes[new], hashes[new]
        _, back, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        counts = np.where(np.isin(hashes, common), COMMON_COUNT, counts[back]).astype(np.int32)
        keep = counts > 1
        out.append((nodes[keep], sizes[keep], hashes[keep], counts[keep]))
    cols = [np.concatenate(x) for x in zip(*out, strict=True)] if out else [np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.uint64), np.zeros(0, np.int32)]
    return pa.table({"node": cols[0], "size": cols[1], "shingle": cols[2].view(np.int64), "documents": cols[3]})


def _overlaps(own: np.ndarray, codes: np.ndarray, bounds: np.ndarray, top: int) -> np.ndarray:
    """Number of shingles that one document shares with each of several (none is empty)."""
    there = np.zeros(top, dtype=np.int32)
    there[own] = 1
    return np.add.reduceat(there[codes], bounds[:-1])


def _links(shared: np.ndarray, size: int, sizes: np.ndarray, percent: int) -> np.ndarray:
    return 100 * shared.astype(np.int64) >= percent * (size + sizes.astype(np.int64) - shared)


def _edges(a: np.ndarray, b: np.ndarray) -> pa.Table:
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _link_group(table: pa.Table, percent: int) -> pa.Table:
    """Compare all documents of one small group; each of its linked parts gives a star of edges."""
    nodes, sizes = table["node"].to_numpy(), table["size"].to_numpy()
    sets = table["shingles"].combine_chunks()
    codes = np.unique(sets.flatten().to_numpy(), return_inverse=True)[1]
    bounds = np.r_[0, np.cumsum(sets.value_lengths().to_numpy())]
    label = np.arange(len(nodes))
    for i in range(len(nodes) if len(nodes) > 1 else 0):
        shared = _overlaps(codes[bounds[i] : bounds[i + 1]], codes, bounds, len(codes))
        linked = np.unique(label[_links(shared, int(sizes[i]), sizes, percent)])
        if len(linked) > 1:
            label[np.isin(label, linked)] = linked[0]
    apart = label != np.arange(len(nodes))
    return _edges(nodes[label[apart]], nodes[apart])


def _open_groups(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links between documents with different labels in each pair of groups."""
    for batch in batches:
        for i in range(batch.num_rows):
            found = _open(*(batch[c][i].values.to_numpy() for c in batch.schema.names), percent)
            if found.num_rows:
                yield from found.to_batches()


def _open(labels_a, sizes_a, counts_a, shingles_a, labels_b, sizes_b, counts_b, shingles_b, percent: int) -> pa.Table:
    values, codes = np.unique(np.concatenate([shingles_a, shingles_b]), return_inverse=True)
    own, other = codes[: len(shingles_a)], codes[len(shingles_a) :]
    union = np.zeros(len(values), dtype=np.int64)
    union[other] = 1
    bounds_a, bounds_b = np.r_[0, np.cumsum(counts_a)], np.r_[0, np.cumsum(counts_b)]
    most = np.add.reduceat(union[own], bounds_a[:-1])
    a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for i in np.flatnonzero(100 * most >= percent * sizes_a.astype(np.int64)):
        shared = _overlaps(own[bounds_a[i] : bounds_a[i + 1]], other, bounds_b, len(values))
        linked = np.unique(labels_b[_links(shared, int(sizes_a[i]), sizes_b, percent)])
        linked = linked[linked != labels_a[i]]
        a.append(np.full(len(linked), labels_a[i]))
        b.append(linked)
    pairs = np.unique(np.stack([np.concatenate(a), np.concatenate(b)]), axis=1)
    return _edges(*pairs)


def _grouped(rows: DataFrame, key: str, seed: int) -> DataFrame:
    """Split the rows of each key evenly into groups of about ``GROUP_SIZE``."""
    blocks = rows.groupBy(key).agg(F.ceil(F.count("*") / GROUP_SIZE).alias("blocks"))
    block = F.pmod(F.xxhash64("node", F.lit(seed)), F.col("blocks"))
    # One column, so that the rows of a frequent key are dealt anew.
    return rows.join(blocks, key).withColumn("group", F.xxhash64(key, block)).drop("blocks")


def _similar_key(nodes: DataFrame) -> DataFrame:
    """Give each document the one of its smallest shingles that most others have there too."""
    lowest = nodes.select("node", F.explode(F.slice(F.sort_array("shingles"), 1, SMALLEST)).alias("key"))
    counts = lowest.groupBy("key").agg(F.count("*").alias("n"))
    keys = lowest.join(counts, "key").groupBy("node").agg(F.max(F.struct("n", "key"))["key"].alias("key"))
    return nodes.join(keys, "node")


def shingle_nodes(docs: DataFrame, text: str, key: str, size: int) -> DataFrame:
    """(key, n_shingles, node): equal shingle sets have the same node."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, (_, bounds), ids in shingle_sets(batch.column(1), size):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:end], pa.array(np.diff(bounds), pa.int64()), pa.array(ids)],
                    ["key", "n_shingles", "node"],
                )

    return docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).mapInArrow(
        sets, "key long, n_shingles long, node long"
    )


def similar_components(
    docs: DataFrame, text: str = "text", key: str = "doc_id", size: int = SHINGLE, percent: int = PERCENT
) -> DataFrame:
    """Group documents that are linked by near-equal text.

    Returns one row for each row of ``docs``: the key, ``n_shingles`` (distinct runs of
    ``size`` words; a shorter text is one run) and ``component_id``, the smallest key
    that links reach. Null and wordless texts have no shingles and link with nothing:
    they are their own component. Rows with the same text fall into one component, also
    if they repeat a key. Other columns of ``docs`` are not read. Similarity is exact up
    to equal 64-bit hashes of different shingles.
    """
    spark = docs.sparkSession
    pass_few_rows(docs)
    ranges = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    nodes = saved(shingle_nodes(docs, text, key, size), "shingle-nodes")

    shared = (
        docs.select(F.col(text).alias("text"))
        .mapInArrow(lambda x: _deal(x, size, ranges), _DEALT)
        .groupBy("range")
        .applyInArrow(_shared, _SHARED)
    )
    # A link needs this share of a document's shingles in the other document.
    open_nodes = saved(
        shared.groupBy("node", "size")
        .agg(F.sort_array(F.collect_set(F.struct("documents", "shingle"))).alias("s"))
        .filter(100 * F.size("s") >= percent * F.col("size"))
        .select("node", "size", F.col("s.shingle").alias("shingles")),
        "open-nodes",
    )
    keyed = saved(_similar_key(open_nodes), "keyed-nodes")
    edges = None
    for seed in range(2):  # dealt twice, so that the groups of a key grow together
        found = _grouped(keyed, "key", seed).groupBy("group").applyInArrow(lambda t: _link_group(t, percent), "a long, b long")
        edges = found if edges is None else edges.unionByName(found)
    local = components(edges)
    labelled = keyed.join(local, "node", "left").withColumn("key", F.coalesce("label", "key")).withColumn("label", F.coalesce("label", "node"))
    # Shingles come rarest first; those of a single document would stand before them.
    rare = F.col("size") + 1 - F.ceil(percent * F.col("size") / 100) - (F.col("size") - F.size("shingles"))
    placed = saved(
        _grouped(labelled, "key", 0).withColumn("rare", F.slice("shingles", 1, F.greatest(rare, F.lit(0)).cast("int"))), "placed-nodes"
    )
    groups = saved(
        placed.groupBy("group")
        .agg(F.collect_list(F.struct("label", "size", F.size("shingles").alias("count"), "shingles")).alias("m"))
        .select("group", F.col("m.label").alias("labels"), F.col("m.size").alias("sizes"), F.col("m.count").alias("counts"), F.flatten("m.shingles").alias("shingles")),
        "groups",
    )
    postings = placed.select(F.explode("rare").alias("shingle"), "group", "label").distinct()
    postings = postings.groupBy("shingle", "group").agg(F.min("label").alias("low"), F.max("label").alias("high"))
    other = postings.toDF("shingle", "b", "low_b", "high_b")
    pairs = (
        postings.withColumnRenamed("group", "a").join(other, "shingle")
        .filter((F.col("a") <= F.col("b")) & ((F.col("low") != F.col("high_b")) | (F.col("high") != F.col("low_b"))))
        .select("a", "b").distinct()
    )
    side = ["labels", "sizes", "counts", "shingles"]
    opened = (
        pairs.join(groups.toDF("a", *[f"{c}_a" for c in side]), "a").join(groups.toDF("b", *[f"{c}_b" for c in side]), "b")
        .select(*[f"{c}_a" for c in side], *[f"{c}_b" for c in side])
        .mapInArrow(lambda x: _open_groups(x, percent), "a long, b long")
    )
    final = components(opened).toDF("label", "final")
    of_node = placed.join(final, "label", "left").select("node", F.coalesce("final", "label").alias("label"))
    first_key = (
        nodes.filter("n_shingles > 0").groupBy("node").agg(F.min("key").alias("key")).join(of_node, "node", "left")
        .withColumn("label", F.coalesce("label", "node"))
    )
    smallest = first_key.groupBy("label").agg(F.min("key").alias("component_id"))
    of_set = saved(first_key.join(smallest, "label").select("node", "component_id"), "set-components")
    alone = F.when(F.col("n_shingles") == 0, F.col("key")).otherwise(F.col("component_id"))
    return nodes.join(of_set, "node", "left").select(F.col("key").alias(key), "n_shingles", alone.alias("component_id"))


def one_of_each(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Keep one document of each component: the one with the smallest key.

    All columns are returned. Texts without words are kept. Of rows that repeat both key and
    text, one stays.
    """
    found = similar_components(docs, text, key)
    own = F.col(key).cast("long")
    kept = found.filter(F.col("component_id").eqNullSafe(F.col(key))).groupBy(F.col(key).alias("_kept")).agg(F.count("*").alias("_rows"))
    repeated = saved(kept.filter("_rows > 1").select("_kept"), "repeated-keys")
    if repeated.isEmpty():
        return docs.join(kept, own.eqNullSafe(F.col("_kept")), "left_semi")
    once = docs.join(kept.filter("_rows = 1"), own.eqNullSafe(F.col("_kept")), "left_semi")
    same = Window.partitionBy(own, F.xxhash64(text)).orderBy(F.lit(0))
    again = docs.join(repeated, own.eqNullSafe(F.col("_kept")), "left_semi").withColumn("_row", F.row_number().over(same))
    return once.unionByName(again.filter("_row = 1").drop("_row"))
