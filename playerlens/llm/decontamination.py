"""Removal of benchmark texts from training documents.

The benchmark's word windows form a set that is broadcast in blocks of bounded
size; each document is scanned once per block (one block for any usual
benchmark). A window of the document is looked up only where all its words
occur in the benchmark, and a hit compares the words themselves, so it is exact.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 10
BLOCK_WORDS = 5_000_000  # benchmark words broadcast at once

#: Runs of digits, letters a-z and bytes of non-ASCII characters.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def words_of(text: bytes | None) -> list[bytes]:
    """The words of UTF-8 ``text``, A-Z lower-cased; none for a null."""
    return _WORD.findall(text.lower()) if text else []


class Windows:
    """The word windows of benchmark items: ``window`` words, or all words of a shorter item."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.vocabulary: dict[bytes, int] = {}
        self.owners: dict[int, dict[bytes, set[str]]] = {}
        for item, words in items:
            size = min(window, len(words))
            for word in words:
                self.vocabulary.setdefault(word, len(self.vocabulary))
            for k in range(len(words) - size + 1 if size else 0):
                self.owners.setdefault(size, {}).setdefault(b" ".join(words[k:k + size]), set()).add(item)

    def hits(self, words: list[bytes]) -> tuple[np.ndarray, set[str]]:
        """Positions of the words inside any window that occurs, and the items it comes from."""
        unknown = np.fromiter(map(self.vocabulary.get, words, repeat(-1)), np.int64, len(words)) < 0
        before = np.append(0, np.cumsum(unknown))
        hit, items = np.zeros(len(words), bool), set()
        for size, owners in self.owners.items():
            if size <= len(words):
                for k in np.flatnonzero(before[size:] == before[:-size]).tolist():
                    if found := owners.get(b" ".join(words[k:k + size])):
                        hit[k:k + size] = True
                        items |= found
        return np.flatnonzero(hit), items


def _items(benchmark: DataFrame, item_id: str, item_text: str) -> DataFrame:
    return benchmark.select(F.col(item_id).cast("string"), F.col(item_text).cast("binary")).dropna()


def _blocks(benchmark: DataFrame, block_words: int) -> Iterator[list[tuple[str, list[bytes]]]]:
    block, size = [], 0
    for item, text in benchmark.toLocalIterator():
        block.append((item, words_of(bytes(text))))
        size += len(block[-1][1])
        if size >= block_words:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text",
                        item_id: str = "item_id", item_text: str = "text", window: int = WINDOW,
                        block_words: int = BLOCK_WORDS) -> DataFrame:
    """``id, n_words, hits, items`` for every document.

    ``hits`` lists the positions of words that lie inside a benchmark window,
    ``items`` the ids of the items they come from, as sorted strings. Items
    without an id or a word, and null documents, match nothing. Every row is
    judged by itself, also where an id repeats.
    """
    docs = docs.select(F.col(id).cast("long").alias("id"), F.col(text).cast("binary").alias("text"))

    def scanner(block: list) -> Callable[[Column], Column]:
        sent = docs.sparkSession.sparkContext.broadcast(Windows(block, window))

        @F.arrow_udf("n_words long, hits array<long>, items array<string>")
        def scan(texts: pa.Array) -> pa.Array:
            words = [words_of(x.as_py()) for x in texts]
            hits, owners = zip(*map(sent.value.hits, words))
            return pa.StructArray.from_arrays(
                [pa.array(map(len, words), pa.int64()), pa.array(hits, pa.list_(pa.int64())),
                 pa.array(map(sorted, owners), pa.list_(pa.string()))], ["n_words", "hits", "items"])

        return scan

    blocks = list(map(scanner, _blocks(_items(benchmark, item_id, item_text), block_words))) or [scanner([])]
    found = docs.select("id", *[scan(F.col("text")).alias(f"found{k}") for k, scan in enumerate(blocks)])
    union = lambda name: F.array_sort(reduce(F.array_union, [F.col(f"found{k}")[name] for k in range(len(blocks))])).alias(name)
    return found.select("id", "found0.n_words", union("hits"), union("items"))


def _without_words(text: bytes, hits: list[int]) -> str:
    """``text`` without the words at positions ``hits`` and what stands between neighbours among them."""
    spans = [found.span() for found in _WORD.finditer(text.lower())]
    left, at, hit = [], 0, set(hits)
    for k in hits:
        if k - 1 not in hit:
            left.append(text[at:spans[k][0]])
        at = spans[k][1]
    return b"".join([*left, text[at:]]).decode("utf-8", "replace")


def remove_benchmark_text(docs: DataFrame, benchmark: DataFrame, max_share: float = 0.0, text: str = "text",
                          item_id: str = "item_id", item_text: str = "text", window: int = WINDOW,
                          block_words: int = BLOCK_WORDS) -> DataFrame:
    """``docs`` without benchmark text, with the same columns, in one pass and without a shuffle.

    Documents of which more than ``max_share`` of the words are benchmark text
    are removed; the others lose the benchmark passages and keep the rest. With
    the default every document that holds a passage goes. Null texts stay.
    """

    def finder(block: list) -> Callable[[Column], Column]:
        sent = docs.sparkSession.sparkContext.broadcast(Windows(block, window))

        @F.arrow_udf("array<long>")
        def hits(texts: pa.Array) -> pa.Array:
            return pa.array([sent.value.hits(words_of(x.as_py()))[0] for x in texts], pa.list_(pa.int64()))

        return hits

    def remainder(text: bytes | None, hits: list[int]) -> str | None:
        return _without_words(text, hits) if hits and len(hits) <= max_share * len(words_of(text)) else None

    @F.arrow_udf("string")
    def rest(texts: pa.Array, hits: pa.Array) -> pa.Array:
        return pa.array([remainder(x.as_py(), found.as_py()) for x, found in zip(texts, hits)], pa.string())

    found = F.array().cast("array<long>")
    source = F.col("row")[text].cast("binary")
    for block in _blocks(_items(benchmark, item_id, item_text), block_words):
        found = F.array_union(found, finder(block)(source))
    rows = docs.select(F.struct("*").alias("row")).withColumn("hits", F.array_sort(found))
    clean = F.size("hits") == 0
    if max_share > 0:
        rows = rows.withColumn("rest", F.when(clean, F.col("row")[text]).otherwise(rest(source, "hits")))
        rows = rows.filter(clean | F.col("rest").isNotNull())
        return rows.select(*[F.col("rest" if c == text else f"row.`{c}`").alias(c) for c in docs.columns])
    return rows.filter(clean).select("row.*")
