"""Packing of documents into training windows that keeps their order.

The documents of a partition form one stream of tokens, and dynamic programming
chooses where to cut it into windows. A window costs its padding; a cut inside a
document costs a penalty, small after a sentence and larger within one. Padding
falls with every token that a window holds, so the best start of a window is the
least of a sliding range of earlier cuts, kept in a monotone queue: the work
grows with the number of places to cut. Windows whose length is a power of two
need no padding and are looked up one by one.
"""

from __future__ import annotations

import base64
from collections import deque
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 2048
SENTENCE_CUT = 4  # penalty of a cut between two sentences of a document, in tokens of padding
FORCED_CUT = 24  # penalty of a cut within a sentence
STRIDE = 64  # a longer sentence may also be cut after every so many tokens
BLOCK_TOKENS = 1 << 18  # tokens whose cuts are chosen together
END = 1  # id that closes each document
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}


@cache
def encoding(vocabulary: str):
    """The byte-level tokenizer whose ranks stand in the file ``vocabulary``, and the ids that end a sentence."""
    import tiktoken

    with open(vocabulary, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    ends = np.zeros(max(ranks.values()) + 2, bool)
    for token, rank in ranks.items():
        ends[rank] = token.rstrip(b"\"')").endswith((b".", b"!", b"?", b"\n", "。".encode(), "।".encode()))
    return tiktoken.Encoding("byte_level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL), ends


def places_to_cut(sentence_end: np.ndarray, document_end: np.ndarray, last: bool,
                  window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Token counts after which a stream may be cut, ascending, and the penalty of each.

    The two masks say for each token whether it closes a sentence or a document.
    In the last two windows of a stream (``last``) any place will do, because
    nothing follows that could fill them up.
    """
    n = len(document_end)
    penalty = np.full(n + 1, -1.0)
    ends = np.flatnonzero(sentence_end | document_end) + 1
    begins = np.append(0, ends)[:len(ends)]
    for a, b in zip(begins[ends - begins > STRIDE].tolist(), ends[ends - begins > STRIDE].tolist()):
        penalty[a + STRIDE:b:STRIDE] = FORCED_CUT
    if last:
        penalty[max(0, n - 2 * window):] = FORCED_CUT
    penalty[np.flatnonzero(sentence_end) + 1] = SENTENCE_CUT
    penalty[np.flatnonzero(document_end) + 1] = 0
    penalty[0] = penalty[n] = 0
    places = np.flatnonzero(penalty >= 0)
    return places, penalty[places]


def best_cuts(places: np.ndarray, penalties: np.ndarray, window: int = WINDOW) -> list[int]:
    """The cuts, first and last place included, of the windows that cost least in padding and penalties.

    No two neighbouring places may be further apart than ``window``.
    """
    at, penalty = places.tolist(), penalties.tolist()
    index = {place: k for k, place in enumerate(at)}
    powers = [1 << k for k in range(window.bit_length())]
    cost, start = [0.0] * len(at), [0] * len(at)
    queue: deque[int] = deque([0])  # earlier cuts by falling place; cost plus place rises from the front
    for j in range(1, len(at)):
        here = at[j]
        while at[queue[0]] < here - window:
            queue.popleft()
        i = queue[0]
        least = cost[i] + at[i] + window - here
        for length in powers:
            k = index.get(here - length)
            if k is not None and cost[k] <= least:
                least, i = cost[k], k
        cost[j], start[j] = least + penalty[j], i
        value = cost[j] + here
        while queue and cost[queue[-1]] + at[queue[-1]] >= value:
            queue.pop()
        queue.append(j)
    cuts, j = [at[-1]], len(at) - 1
    while j:
        j = start[j]
        cuts.append(at[j])
    return cuts[::-1]


class _Stream:
    """Documents of one partition that are not packed yet."""

    def __init__(self, first_sequence: int, window: int):
        self.rows, self.tokens, self.sentence_ends = [], [], []
        self.size, self.begun, self.sequence, self.window = 0, 0, first_sequence, window

    def add(self, row, tokens: np.ndarray, sentence_ends: np.ndarray) -> None:
        self.rows.append((row, len(tokens)))
        self.tokens.append(tokens)
        self.sentence_ends.append(sentence_ends)
        self.size += len(tokens)

    def pack(self, last: bool) -> Iterator[tuple]:
        """Pieces ``row, start, length, tokens of the document, sequence, offset, ids``; unless ``last``, the last two windows wait."""
        if not self.size:
            return
        tokens, sentence_ends = np.concatenate(self.tokens), np.concatenate(self.sentence_ends)
        # The first document may have begun in an earlier block.
        bounds = np.cumsum([0] + [size for _, size in self.rows]) - self.begun
        document_end = np.zeros(len(tokens), bool)
        document_end[bounds[1:] - 1] = True
        cuts = best_cuts(*places_to_cut(sentence_ends, document_end, last, self.window), self.window)
        cuts = cuts if last else cuts[:-2]
        document = 0
        for low, high in zip(cuts, cuts[1:]):
            at = low
            while at < high:
                while bounds[document + 1] <= at:
                    document += 1
                to = min(high, int(bounds[document + 1]))
                yield (self.rows[document][0], at - int(bounds[document]), to - at, self.rows[document][1],
                       self.sequence, at - low, tokens[at:to].tobytes())
                at = to
            self.sequence += 1
        done = cuts[-1]
        left = int(np.searchsorted(bounds, done, side="right")) - 1
        self.begun = done - int(bounds[left]) if left < len(self.rows) else 0
        self.rows, self.tokens, self.sentence_ends = self.rows[left:], [tokens[done:]], [sentence_ends[done:]]
        self.size = len(tokens) - done


def pack_in_order(docs: DataFrame, vocabulary: str, id: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """``id, start, length, doc_tokens, sequence, offset, tokens`` for every piece of every document.

    ``tokens`` are the ids of the piece as little-endian 32-bit numbers, by the
    byte-level ``vocabulary`` (a file of ranks that every executor can open),
    with the id ``END`` after each document. ``start`` is where the piece begins in its document
    and ``offset`` where it lies in its training sequence, which holds ``window``
    tokens at most. Each partition is packed by itself, in the order of its rows,
    without a shuffle. A null or empty text is a document of the closing id
    alone, rows that repeat an id are documents of their own, other columns play no
    part, and an empty table gives no pieces.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, ends = encoding(vocabulary)
        stream = _Stream(TaskContext.get().partitionId() << 40, window)

        def pieces(last: bool) -> Iterator[pa.RecordBatch]:
            found = list(zip(*stream.pack(last)))
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found[0], pa.int64()), *[pa.array(x, pa.int64()) for x in found[1:6]], pa.array(found[6], pa.binary())],
                    ["id", "start", "length", "doc_tokens", "sequence", "offset", "tokens"])

        for batch in batches:
            for row, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.array(encode.encode(content.as_py() or "", allowed_special="all"), "<u4")
                stream.add(row, np.append(ids, np.uint32(END)), np.append(ends[ids], True))
                if stream.size >= max(BLOCK_TOKENS, 8 * window):
                    yield from pieces(last=False)
        yield from pieces(last=True)

    return docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(
        packed, "id long, start long, length long, doc_tokens long, sequence long, offset long, tokens binary")
