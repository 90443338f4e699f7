"""Pack documents into training sequences of several permitted lengths.

Pieces go longest first into the open sequence they fill best. When none has room, a
new sequence opens with the permitted length that costs least for the tokens it is
likely to hold. At the end each sequence shrinks to the shortest permitted length that
holds its contents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.components import saved

LENGTHS = (2048, 4096, 8192, 16384)
#: Sequence length at which attention costs as much as all other work on a token.
ATTENTION_PARITY = 65536
#: Pieces packed together: enough to fill gaps well, few enough for one task.
GROUP = 50_000


def sequence_cost(length: int) -> float:
    """Relative cost of training on one sequence."""
    return length * (1 + length / ATTENTION_PARITY)


def best_fit(tokens: np.ndarray, lengths: tuple[int, ...] = LENGTHS) -> list[tuple[int, list[int]]]:
    """Pack pieces of 1 to max(lengths) tokens: (length, places of the pieces) of each sequence."""
    lengths = tuple(sorted(lengths))
    sizes = tokens.tolist()
    left = np.bincount(tokens, minlength=lengths[-1] + 1).tolist()
    waiting = sum(1 << n for n, c in enumerate(left) if c)  # bit n: a piece of n tokens waits
    room: dict[int, list[int]] = {}
    rooms = 0  # bit n: a sequence has room for n tokens
    bins: list[list[int]] = []
    used: list[int] = []
    for place in np.argsort(-tokens, kind="stable").tolist():
        size = sizes[place]
        left[size] -= 1
        if not left[size]:
            waiting ^= 1 << size
        fitting = rooms >> size
        if fitting:
            free = size + (fitting & -fitting).bit_length() - 1
            own = room[free].pop()
            if not room[free]:
                rooms ^= 1 << free
        else:

            def cost(length: int) -> float:
                gap = length - size
                filler = (waiting & ((1 << (gap + 1)) - 1)).bit_length() - 1
                return sequence_cost(length) / (size + max(filler, 0))

            free = min((x for x in lengths if x >= size), key=cost)
            own = len(bins)
            bins.append([])
            used.append(0)
        bins[own].append(place)
        used[own] += size
        if free > size:
            room.setdefault(free - size, []).append(own)
            rooms |= 1 << (free - size)
    return [(next(x for x in lengths if x >= n), places) for n, places in zip(used, bins, strict=True)]


_SEQUENCES = "sequence_id long, length int, n_tokens int, doc_ids array<long>, starts array<long>, tokens array<int>"


def _pack_group(table: pa.Table, lengths: tuple[int, ...]) -> pa.Table:
    table = table.sort_by("place").combine_chunks()
    tokens, starts = table["tokens"].to_numpy(), table["start"].to_numpy()
    keys, group = table["key"].to_pylist(), table["group"][0].as_py()
    rows = []
    for number, (length, places) in enumerate(best_fit(tokens, lengths)):
        own = tokens[places]
        rows.append(((group << 32) + number, length, int(own.sum()), [keys[p] for p in places], starts[places], own))
    types = [pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int32())]
    names = ["sequence_id", "length", "n_tokens", "doc_ids", "starts", "tokens"]
    return pa.table([pa.array(list(c), t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)


def byte_tokens(text: Column) -> Column:
    """Tokens of a text in a byte vocabulary, with an end mark."""
    return F.coalesce(F.octet_length(text), F.lit(0)) + 1


def pack(
    docs: DataFrame,
    tokens: Column | None = None,
    key: str = "doc_id",
    lengths: tuple[int, ...] = LENGTHS,
    group: int = GROUP,
) -> DataFrame:
    """Pack all documents; one row for each sequence.

    ``tokens`` counts a document's tokens (default: bytes of ``text`` and an end mark, so
    null and empty texts take one token). A document longer than the longest permitted
    length is cut into pieces of that length and a rest. Each row has the sequence's
    ``length``, its ``n_tokens``, and for each piece the document's key, the token that
    it starts at and its number of tokens. A document without tokens is left out; no
    other is. Documents are dealt evenly over groups of about ``group`` pieces, whatever
    their keys, and each group is packed in one task that sees lengths only.
    """
    longest = max(lengths)
    count = (byte_tokens(F.col("text")) if tokens is None else tokens).cast("long")
    pieces = saved(
        docs.select(F.col(key).cast("long").alias("key"), count.alias("all"))
        .filter("all > 0")
        .select("key", "all", F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("all") - 1, F.lit(0)), F.lit(longest).cast("long"))).alias("start"))
        .select("key", "start", F.least(F.col("all") - F.col("start"), F.lit(longest)).cast("int").alias("tokens"))
        .withColumn("place", F.monotonically_increasing_id()),
        "pieces",
    )
    groups = max(1, round(pieces.count() / group))
    return (
        pieces.withColumn("group", F.pmod(F.xxhash64("place"), F.lit(groups)))
        .groupBy("group")
        .applyInArrow(lambda t: _pack_group(t, lengths), _SEQUENCES)
    )
