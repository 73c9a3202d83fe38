"""Packing of documents into training sequences of several permitted lengths.

Documents are dealt into groups of about equal size, and each group is packed
on its own: pieces are placed longest first into the open sequence that they
fill best. When none has room, the length with the least expected cost per
token is opened, and at the end every sequence shrinks to the shortest
permitted length that holds its contents.

A long sequence costs more per token, because attention grows with the square of
its length; a short one leaves less room for the pieces that would fill it up.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LENGTHS = (1024, 2048, 4096, 8192)
OVERHEAD = 32  # cost of a sequence besides its length, in tokens
ATTENTION = 24_576  # length at which attention costs as much as all else (six times a model width of 4,096)
GROUP_DOCS = 20_000  # documents packed together, on average


def byte_tokens(text: str) -> Column:
    """Tokens of ``text`` for a byte-level model: its UTF-8 bytes and an end mark; null for a null or empty text."""
    size = F.octet_length(text)
    return F.when(size > 0, size + 1)


def cost(length: int) -> float:
    """The cost of training on a sequence, in tokens of a very short one."""
    return OVERHEAD + length * (1 + length / ATTENTION)


def pack(sizes: Sequence[int], lengths: Sequence[int] = LENGTHS) -> tuple[list[int], list[int]]:
    """Pack pieces into sequences: the sequence of each piece, and the length of each sequence.

    No piece may be longer than the greatest of ``lengths``. Equal pieces keep
    their order, so the result depends on the input alone.
    """
    lengths = sorted(lengths)
    falling = -np.sort(-np.asarray(sizes, dtype=np.int64))
    order = np.argsort(-np.asarray(sizes, dtype=np.int64), kind="stable").tolist()
    rising, smaller = falling[::-1].tolist(), [0, *np.cumsum(falling[::-1]).tolist()]
    place, room, chosen = [0] * len(sizes), [], []
    open_: list[tuple[int, int]] = []  # (room, sequence), ascending
    for done, k in enumerate(order):
        size = sizes[k]
        at = bisect_left(open_, (size, -1))
        if at < len(open_):
            free, sequence = open_.pop(at)
        else:
            def per_token(length: int) -> float:
                # The room left over can only be filled by later pieces that are small enough.
                later = smaller[min(bisect_right(rising, length - size), len(order) - done - 1)]
                return cost(length) / (size + min(length - size, later))

            free = min((c for c in lengths if c >= size), key=per_token)
            sequence = len(chosen)
            chosen.append(free)
            room.append(free)
        place[k] = sequence
        room[sequence] = free - size
        if room[sequence]:
            insort(open_, (room[sequence], sequence))
    used = [c - r for c, r in zip(chosen, room)]
    return place, [lengths[bisect_left(lengths, n)] for n in used]


def pack_documents(docs: DataFrame, size: Column, id: str = "doc_id", lengths: Sequence[int] = LENGTHS,
                   group_docs: int = GROUP_DOCS) -> DataFrame:
    """One row per training sequence: ``sequence, length, used, pieces``.

    ``size`` is a document's length in tokens, its end mark included. A document
    longer than the greatest length is cut into pieces of that length and a
    rest. ``pieces`` lists ``(id, start, size)`` in the order of the sequence.
    Documents of null or no size take no room and appear nowhere.
    """
    most = max(lengths)
    docs = docs.select(F.col(id).cast("long").alias("id"), size.cast("long").alias("size")).filter("size > 0")
    groups = max(1, round(docs.count() / group_docs))
    pieces = docs.select(
        "id", "size", F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(most).cast("long"))).alias("start"))
    pieces = pieces.select(F.pmod(F.xxhash64("id", "start"), F.lit(groups)).alias("group"), "id", "start",
                           F.least(F.col("size") - F.col("start"), F.lit(most)).alias("size"))

    def packed(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["id", "start"], ignore_index=True)
        place, chosen = pack(rows["size"].tolist(), lengths)
        return rows.assign(sequence=place, length=np.array(chosen)[place])

    placed = pieces.groupBy("group").applyInPandas(
        packed, "group long, id long, start long, size long, sequence long, length long")
    return (placed.groupBy("group", "sequence", "length")
            .agg(F.sum("size").alias("used"), F.array_sort(F.collect_list(F.struct("id", "start", "size"))).alias("pieces"))
            .select(F.format_string("%d-%d", "group", "sequence").alias("sequence"), "length", "used", "pieces"))
