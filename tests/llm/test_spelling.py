"""Spelling variants against a search through all pairs of words."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from playerlens.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def expected(occurrences: list[str | None]) -> set[tuple]:
    n = {w: k for w, k in Counter(occurrences).items() if w and len(w) >= 7 and k >= 2}
    near = {w: [x for x in n if one_edit(w, x)] for w in n}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda x: (-n[x], x), default=None)
        form[w] = best if best and n[best] >= 10 * n[w] else None

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {(w, n[w], len(near[w]), form[w], n.get(form[w]), root(w)) for w in n}


def invented_words() -> list[str | None]:
    """Words made up for the test: random edits of a few stems, so that most have many neighbours."""
    rng = np.random.default_rng(3)
    letters = list("abcdeé")
    words: list[str | None] = [None, "", "kurz", "a" * 3000, "a" * 3000, "a" * 2999, "a" * 2999]
    for stem in ["abcabcab", "deadbeef", "ébaucheé", "aaaaaaaa"]:
        words += [stem] * 400
        for _ in range(120):
            word = list(stem)
            for _ in range(rng.integers(1, 4)):
                at, kind = rng.integers(len(word)), rng.integers(3)
                word[at:at + (kind < 2)] = [] if kind == 0 else [letters[rng.integers(6)]]
            words += ["".join(word)] * int(rng.integers(1, 40))
    return words


@pytest.mark.parametrize("branch, leaf", [(16_384, 64), (20, 3)])
def test_equals_a_search_through_all_pairs(spark, monkeypatch, branch, leaf):
    monkeypatch.setattr(spelling, "BRANCH_WORDS", branch)
    monkeypatch.setattr(spelling, "LEAF_WORDS", leaf)
    words = invented_words()
    rows = spark.createDataFrame([(w, 1) for w in words], "word string, n int")  # an extra column named like the count
    found = spelling.spelling_variants(rows).select("word", "n", "n_near", "form", "form_n", "root").collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == expected(words)


def test_chains_lead_to_the_last_form(spark):
    words = ["abcdefgh"] * 500 + ["abcdefg"] * 50 + ["bcdefg" + "x"] * 2 + ["abcdef" + "x"] * 5
    rows = spark.createDataFrame([(w,) for w in words], "word string")
    found = {r["word"]: r for r in spelling.spelling_variants(rows).collect()}
    assert found["abcdefx"]["form"] == "abcdefg" and found["abcdefx"]["root"] == "abcdefgh"
    assert found["abcdefgh"]["form"] is None and found["abcdefgh"]["root"] == "abcdefgh"


def test_no_words_no_rows(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).count() == 0
    assert spelling.spelling_variants(spark.createDataFrame([(None,), ("einmalig",)], "word string")).count() == 0


def test_words_are_runs_of_latin_letters(spark):
    docs = spark.createDataFrame([(1, "Ärger ÉTÉ it's x2y"), (2, None), (3, "")], "doc_id long, text string")
    assert [r["word"] for r in spelling.words_in(docs).collect()] == ["Ärger", "ÉtÉ", "it", "s", "x", "y"]
