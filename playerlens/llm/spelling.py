"""Grouping of spelling variants: words one edit apart, found with k-d trees over letter counts.

An edit moves the letter counts of a word by at most two in total: a replaced
letter takes one away and adds one, an added letter adds one. So the words
around a given one lie in a small box of the space of letter counts. A k-d tree
per word length splits that space; a search enters only the half-spaces that
such a step can reach, and the order of letters is compared for what is left.

The tops of the trees are grown from a bounded sample and deal the words out to
tasks; each task grows the rest of its branch from the words that it received.
The sample decides how even the branches are, never which words are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerlens.llm.storage import written

MIN_LETTERS = 7
MIN_COUNT = 2
TIMES = 10  # a form is at least this many times as frequent as its variant
BRANCH_WORDS = 16_384  # words of one branch, searched in one task
LEAF_WORDS = 64
SAMPLE_WORDS = 262_144  # words that the tops of the trees are grown from, at most
LETTERS, MOST = 32, 4  # letters are told apart by their code modulo 32, and counted up to four


def words_in(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, word`` for every maximal run of Latin letters, A-Z lower-cased; a null text has none."""
    lower = F.translate(F.col(text), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return docs.select(F.col(id).alias("id"), F.explode(F.regexp_extract_all(lower, F.lit("([a-zÀ-ÿ]+)"))).alias("word"))


def code_points(words: np.ndarray) -> np.ndarray:
    """One row of code points for each word of an array of NumPy strings, padded with zeros."""
    return words.view(np.uint32).reshape(len(words), -1)


def letter_counts(words: np.ndarray) -> np.ndarray:
    """How often each of ``LETTERS`` classes of letters stands in each word, up to ``MOST``."""
    codes = code_points(words)
    counts = np.zeros((len(words), LETTERS), np.uint8)
    for column in codes.T:
        at = np.flatnonzero(column)
        letter = column[at] % LETTERS
        counts[at, letter] = np.minimum(counts[at, letter] + 1, MOST)
    return counts


def bitmaps(counts: np.ndarray) -> np.ndarray:
    """Letter counts in unary, so that the bits in which two words differ are the distance of their counts."""
    unary = counts[:, :, None] > np.arange(MOST)
    return np.packbits(unary.reshape(len(counts), -1), axis=1).view(np.uint64)


class Tree:
    """A k-d tree over letter counts; ``leaves`` holds the row numbers of each leaf."""

    def __init__(self, counts: np.ndarray, leaf_size: int):
        self.leaves: list[np.ndarray] = []
        self.root = self._grow(counts, np.arange(len(counts)), leaf_size)

    def _grow(self, counts: np.ndarray, rows: np.ndarray, leaf_size: int):
        if len(rows) > leaf_size:
            below = (counts[rows][:, :, None] <= np.arange(MOST)).mean(axis=0)
            letter, cut = np.unravel_index(np.abs(below - 0.5).argmin(), below.shape)
            left = counts[rows, letter] <= cut
            if 0 < np.count_nonzero(left) < len(rows):
                return (letter, int(cut), self._grow(counts, rows[left], leaf_size), self._grow(counts, rows[~left], leaf_size))
        self.leaves.append(rows)
        return len(self.leaves) - 1

    def search(self, counts: np.ndarray, more: int, fewer: int) -> Iterator[tuple[int, np.ndarray]]:
        """``(leaf, rows of counts)`` for the leaves that may hold words with up to ``more`` added and ``fewer`` removed letters."""
        n = len(counts)
        start = (self.root, np.arange(n), np.full(n, more, np.int8), np.full(n, fewer, np.int8), {})
        stack = [start]
        while stack:
            node, rows, more_left, fewer_left, box = stack.pop()
            if not len(rows):
                continue
            if isinstance(node, int):
                yield node, rows
                continue
            letter, cut, left, right = node
            low, high = box.get(letter, (0, MOST))
            own = counts[rows, letter].astype(np.int8)
            # What a half-space costs on top of the letters already given up for this node's box.
            down = fewer_left - (np.maximum(own - cut, 0) - np.maximum(own - high, 0))
            up = more_left - (np.maximum(cut + 1 - own, 0) - np.maximum(low - own, 0))
            keep = down >= 0
            stack.append((left, rows[keep], more_left[keep], down[keep], box | {letter: (low, cut)}))
            keep = up >= 0
            stack.append((right, rows[keep], up[keep], fewer_left[keep], box | {letter: (cut + 1, high)}))


def one_edit_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the words of ``a`` and ``b`` (rows of code points, ``b`` as long or one longer) differ by one edit."""
    size = a.shape[1]
    ahead = np.logical_and.accumulate(a == b[:, :size], axis=1).sum(axis=1)
    behind = np.logical_and.accumulate(a[:, ::-1] == b[:, ::-1][:, :size], axis=1).sum(axis=1)
    return (ahead + behind >= size) if b.shape[1] > size else (ahead + behind == size - 1)


def near_pairs(words: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions ``(query, word)`` of all pairs one edit apart; ``queries`` are as long as ``words`` or one letter shorter."""
    longer = words.dtype != queries.dtype
    counts, asked = letter_counts(words), letter_counts(queries)
    bits, asked_bits = bitmaps(counts), bitmaps(asked)
    codes, asked_codes = code_points(words), code_points(queries)
    tree = Tree(counts, LEAF_WORDS)
    found = [np.empty((2, 0), np.int64)]
    for leaf, rows in tree.search(asked, more=1, fewer=0 if longer else 1):
        members = tree.leaves[leaf]
        for k in range(0, len(rows), 4096):
            some = rows[k:k + 4096]
            distance = np.zeros((len(some), len(members)), np.uint8)
            for word in range(bits.shape[1]):
                distance += np.bitwise_count(asked_bits[some, None, word] ^ bits[None, members, word])
            q, w = np.nonzero(distance <= 2)
            pairs = np.stack([some[q], members[w]])
            found.append(pairs[:, one_edit_apart(asked_codes[pairs[0]], codes[pairs[1]])])
    return tuple(np.concatenate(found, axis=1))


def _branches(words: DataFrame) -> dict[int, Tree]:
    """The top of the k-d tree of each word length, grown from a sample of ``words``."""
    total = words.count()
    every = max(1, -(-total // SAMPLE_WORDS))
    sample = (words.filter(F.pmod(F.xxhash64("word"), F.lit(every)) == 0) if every > 1 else words).select("word").toPandas()["word"]
    sizes = sample.str.len()
    return {int(size): Tree(letter_counts(np.array(group.tolist(), f"U{size}")), max(1, BRANCH_WORDS // every))
            for size, group in sample.groupby(sizes)}


def _deal(batches: Iterator[pa.RecordBatch], trees: dict[int, Tree]) -> Iterator[pa.RecordBatch]:
    """Send every word to its own branch, and to the branches that may hold words one edit away."""
    whole = Tree(np.zeros((0, LETTERS), np.uint8), 1)  # of lengths that the sample lacks
    for batch in batches:
        texts, n = np.array(batch.column(0).to_pylist(), object), batch.column(1).to_numpy()
        sizes = np.array([len(x) for x in texts], np.int64)
        for size in np.unique(sizes).tolist():
            at = np.flatnonzero(sizes == size)
            counts = letter_counts(np.array(texts[at].tolist(), f"U{size}"))
            tree = trees.get(size, whole)
            home = np.zeros(len(at), np.int64)
            for branch, rows in tree.search(counts, more=0, fewer=0):
                home[rows] = branch
            visits = [(size, *visit) for visit in tree.search(counts, more=1, fewer=1)]
            visits += [(size + 1, *visit) for visit in trees.get(size + 1, whole).search(counts, more=1, fewer=0)]
            for length, branch, rows in visits:
                resident = (home[rows] == branch) & (length == size)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(rows), length)), pa.array(np.full(len(rows), branch)), pa.array(resident),
                     pa.array(texts[at[rows]], pa.string()), pa.array(n[at[rows]])], ["length", "branch", "resident", "word", "n"])


def _neighbours(rows: pd.DataFrame) -> pd.DataFrame:
    """Per word of a branch and per visitor: how many near words it has here, and the most frequent of them."""
    rows = rows.sort_values("word", ignore_index=True)  # code-point order, which decides ties
    length, texts, n = int(rows["length"].iloc[0]), rows["word"], rows["n"].to_numpy()
    sizes, resident = texts.str.len().to_numpy(), np.flatnonzero(rows["resident"])
    words = np.array(texts[resident].tolist(), f"U{length}")
    found = [np.empty((2, 0), np.int64)]
    for size in (length, length - 1):
        asking = np.flatnonzero(sizes == size)
        if len(asking) and len(resident):
            q, w = near_pairs(words, np.array(texts[asking].tolist(), f"U{size}"))
            q, w = asking[q], resident[w]
            found.append(np.stack([q, w]))
            if size < length:
                found.append(np.stack([w, q]))
    word, near = np.concatenate(found, axis=1)
    order = np.lexsort((near, -n[near], word))
    word, near = word[order], near[order]
    _, first, count = np.unique(word, return_index=True, return_counts=True)
    best = near[first]
    return pd.DataFrame({"word": texts[word[first]].to_numpy(), "n_near": count, "near_n": n[best], "near": texts[best].to_numpy()})


def near_words(words: DataFrame) -> DataFrame:
    """``word, n_near, near, near_n`` for every word of ``words`` (``word``, ``n``) that has words one edit away.

    ``near`` is the most frequent of them, the smallest in code-point order where several are.
    """
    trees = _branches(words)
    dealt = words.select("word", F.col("n").cast("long")).mapInArrow(
        lambda batches: _deal(batches, trees), "length long, branch long, resident boolean, word string, n long")
    partial = dealt.groupBy("length", "branch").applyInPandas(_neighbours, "word string, n_near long, near_n long, near string")
    best = F.min(F.struct((-F.col("near_n")).alias("minus"), F.col("near").alias("near")))
    return (partial.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.minus")).alias("near_n")))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for ``forms`` (``word``, ``form``): the last form reached from each word.

    Every step jumps as far as all steps before it together. A form is ``TIMES``
    times as frequent as its word, so no chain is longer than a count has digits.
    """
    now = written(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        after = written(now.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                F.col("next").isNotNull().alias("moved")), "roots")
        now = after.select("word", "root")
        if after.filter("moved").isEmpty():
            return now


def spelling_variants(occurrences: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT,
                      times: int = TIMES) -> DataFrame:
    """``word, n, n_near, form, form_n, root`` for every word of ``occurrences`` (``word``, a row for each time it stands).

    Words of at least ``min_letters`` letters that occur ``min_count`` times are
    compared; ``n_near`` counts those that differ from a word by exactly one
    inserted, deleted or replaced letter. ``form`` is the most frequent of them
    if it is at least ``times`` as frequent as the word, otherwise null. ``root``
    follows the forms to the last one and is the word itself where it has no form. Null
    words are ignored, an empty table gives no rows, and other columns play no part.
    """
    words = written(occurrences.filter(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n"))
                    .filter(F.col("n") >= min_count), "words")
    is_form = F.col("near_n") >= times * F.col("n")
    near = words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("near")).alias("form"), F.when(is_form, F.col("near_n")).alias("form_n"))
    near = written(near, "near-words")
    roots = _roots(near.filter("form is not null"))
    return near.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
