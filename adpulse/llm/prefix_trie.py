"""Find what conversations have in common: a trie of their beginnings, with totals.

Each distinct sequence of first turns is a node. Turns that many conversations share need
to be read by a model only once, and the trie tells how much that saves and where.

The trie is built by the recursion of van Emde Boas: sequences are cut at half their depth,
the first halves form an upper trie and what follows each distinct first half forms a trie
of its own below. All parts of one height are worked on together, so a table whose longest
conversation has d turns takes log2(d) rounds, however its turns are spread:

1. upwards, the two halves of every stretch of turns are joined to one hash;
2. downwards, every stretch gets the name of all that stands before it. Stretches of equal
   name and content are one part of the trie;
3. upwards again, the totals of each lower trie are grafted on the nodes above it.

No round gathers a conversation or the members of a node in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.components import saved
from adpulse.llm.ordering import numbered

#: Turns of a path that one row stands for when totals are handed up.
STRETCH = 64
#: Conversation ids of one piece of a list, as a power of two.
PIECE_BITS = 13
WORD = r"[^\x20\x09-\x0D]+"


def _named(*parts: Column) -> Column:
    return F.unhex(F.md5(F.concat(*parts)))


def _root() -> Column:
    return F.unhex(F.md5(F.lit("").cast("binary")))


def ordered_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, place from 0, content, words) of every turn, by turn number with null first.

    Turns of equal number go by role and text. A null role or text is empty; rows without a
    conversation id are passed over.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    size = F.concat(F.octet_length(role).cast("string"), F.lit(":")).cast("binary")
    content = F.unhex(F.md5(F.concat(size, role.cast("binary"), text.cast("binary"))))
    rows = turns.filter("conv_id is not null").select(
        "conv_id", F.struct(F.col("turn").isNotNull().alias("known"), "turn", content.alias("content")).alias("at"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words")
    )
    return numbered(rows, "conv_id", ["at"]).select("conv_id", "place", F.col("at.content").alias("content"), "words")


def _name_prefixes(turns: DataFrame, height: int) -> DataFrame:
    """(conv_id, place, words, parent, node): a node is named by all turns up to it."""
    pairs, part = [], turns.select("conv_id", F.col("place").alias("part"), F.col("content").alias("hash"))
    for _ in range(height):
        odd = F.col("part") % 2 == 1
        halves = part.groupBy("conv_id", F.shiftright("part", 1).alias("part")).agg(
            F.max(F.when(~odd, F.col("hash"))).alias("first"), F.max(F.when(odd, F.col("hash"))).alias("second")
        )
        pairs.append(saved(halves, "halves"))
        part = pairs[-1].select("conv_id", "part", _named(F.col("first"), F.coalesce("second", F.lit(b""))).alias("hash"))
    names = part.select("conv_id", "part", _root().alias("before"))
    for halves in reversed(pairs):
        first = F.struct((F.col("part") * 2).alias("part"), F.col("before").alias("before"))
        second = F.struct((F.col("part") * 2 + 1).alias("part"), _named(F.col("before"), F.col("first")).alias("before"))
        both = F.when(F.col("second").isNull(), F.array(first)).otherwise(F.array(first, second))
        names = names.join(halves, ["conv_id", "part"]).select("conv_id", F.inline(both))
    nodes = saved(
        turns.join(names.withColumnRenamed("part", "place"), ["conv_id", "place"]).select(
            "conv_id", "place", "words", _named(F.col("before"), F.col("content")).alias("node")
        ),
        "named",
    )
    above = nodes.select("conv_id", (F.col("place") + 1).alias("place"), F.col("node").alias("parent"))
    return saved(nodes.join(above, ["conv_id", "place"], "left").withColumn("parent", F.coalesce("parent", _root())), "paths")


def _graft(totals: DataFrame, paths: DataFrame, height: int) -> DataFrame:
    """Add up ``n_leaves`` and ``saved_tokens`` over the part of the trie below each node.

    After a round with tries of ``span`` turns, each node has the totals of all that stands
    below it within a trie of twice the height.
    """
    paths = paths.select("conv_id", "place", "node", F.floor(F.col("place") / STRETCH).alias("stretch"))
    for span in (1 << k for k in range(height)):
        top = F.col("place") - span
        roots = totals.filter(F.col("place") % (2 * span) == span).select(
            "conv_id", top.alias("top"), F.col("place").alias("end"), "n_leaves", "saved_tokens",
            F.explode(F.sequence(F.floor(top / STRETCH), F.floor((F.col("place") - 1) / STRETCH))).alias("stretch"),
        )
        upper = paths.filter(F.col("place") % (2 * span) < span)
        more = (
            upper.join(roots, ["conv_id", "stretch"]).filter("place >= top and place < end")
            .groupBy("node").agg(F.sum("n_leaves").alias("more_leaves"), F.sum("saved_tokens").alias("more_saved"))
        )
        totals = saved(
            totals.join(more, "node", "left").select(
                *[c for c in totals.columns if c not in ("n_leaves", "saved_tokens")],
                (F.col("n_leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
                (F.col("saved_tokens") + F.coalesce("more_saved", F.lit(0))).alias("saved_tokens"),
            ),
            "grafted",
        )
    return totals


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's pieces, which follow each other; only one hash is held."""
    node, digest = None, None
    for batch in batches:
        done = []
        for name, text in zip(batch["node"].to_pylist(), batch["ids"].to_pylist(), strict=True):
            if name == node:
                digest.update(b",")
            else:
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = name, hashlib.sha256()
            digest.update(text.encode())
        yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in done], pa.binary()), pa.array([x[1] for x in done], pa.string())], ["node", "ends_sha256"])
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def _ends(conversations: DataFrame, paths: DataFrame) -> DataFrame:
    """Per node, the digest of the ids of the conversations that end there."""
    last = paths.groupBy("conv_id").agg(F.max(F.struct("place", "node")).alias("last"))
    ends = conversations.join(last, "conv_id", "left").select("conv_id", F.coalesce("last.node", _root()).alias("node"))
    pieces = ends.groupBy("node", F.shiftright("conv_id", PIECE_BITS).alias("piece")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids")
    )
    ordered = pieces.repartition("node").sortWithinPartitions("node", "piece").select("node", "ids")
    return ordered.mapInArrow(_digests, "node binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations, the empty one included.

    - ``conv_id``: the smallest conversation that begins so; ``depth``: turns of the beginning;
      ``parent_conv_id``: the same for the beginning without its last turn (null for the root);
    - ``n_convs``: conversations that begin so; ``n_children``: distinct next turns;
      ``n_leaves``: nodes without children from here down;
    - ``saved_tokens``: words that need not be read again if each node from here down is read once;
    - ``ends_sha256``: SHA-256 of the ids of conversations that end here, ascending and joined
      by commas.

    Turns go by number, null first, then by content; repeated rows are turns of their own.
    A null role or text is empty. ``conversations`` may name ones without turns: they end at
    the root. Without any conversation there are no rows. Other columns are not read.
    """
    turns = saved(ordered_turns(turns), "turns")
    known = turns.select("conv_id").distinct()
    if conversations is not None:
        known = known.union(conversations.filter("conv_id is not null").select("conv_id")).distinct()
    known = saved(known, "conversations")
    height = int(turns.agg(F.max("place")).first()[0] or 0).bit_length()
    paths = _name_prefixes(turns, height)
    nodes = saved(
        paths.groupBy("node").agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("place").alias("place"), F.first("parent").alias("parent"),
            F.first("words").alias("words"),
        ),
        "nodes",
    )
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    totals = nodes.select(
        "node", "parent", "conv_id", "place", "n_convs", "n_children",
        (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"),
    )
    totals = _graft(saved(totals, "grafted"), paths, height)
    top = totals.filter("place = 0").agg(
        F.count("*").alias("n_children"), F.greatest(F.coalesce(F.sum("n_leaves"), F.lit(0)), F.lit(1)).alias("n_leaves"),
        F.coalesce(F.sum("saved_tokens"), F.lit(0)).alias("saved_tokens"),
    )
    root = known.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).filter("n_convs > 0").join(top)
    root = root.select(_root().alias("node"), F.lit(None).cast("binary").alias("parent"), "conv_id", F.lit(-1).cast("long").alias("place"), "n_convs", "n_children", "n_leaves", "saved_tokens")
    every = saved(totals.select(*root.columns).unionByName(root), "trie")
    parents = every.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return every.join(parents, "parent", "left").join(_ends(known, paths), "node", "left").select(
        "conv_id", (F.col("place") + 1).alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
