"""Order-preserving packing: an exact round trip, and cuts against a search through all of them."""

from __future__ import annotations

import os
from functools import cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from playerlens.llm import ordered_packing as packing


def least_cost(places: list[int], penalties: list[float], window: int) -> float:
    @cache
    def cost(j: int) -> float:
        if j == 0:
            return 0.0
        starts = [i for i in range(j) if places[j] - places[i] <= window]
        return penalties[j] + min(cost(i) + padding(places[j] - places[i], window) for i in starts)
    return cost(len(places) - 1)


def padding(length: int, window: int) -> int:
    return 0 if length & (length - 1) == 0 else window - length


@pytest.mark.parametrize("seed", range(30))
def test_cuts_cost_least(seed):
    rng = np.random.default_rng(seed)
    places = np.append(0, np.cumsum(rng.integers(1, 20, 40)))
    penalties = rng.choice([0.0, 4.0, 24.0], len(places))
    penalties[0] = 0
    cuts = packing.best_cuts(places, penalties, 32)
    at = {p: c for p, c in zip(places.tolist(), penalties.tolist())}
    assert cuts[0] == 0 and cuts[-1] == places[-1] and max(np.diff(cuts)) <= 32
    cost = sum(padding(b - a, 32) + at[b] for a, b in zip(cuts, cuts[1:]))
    assert cost == least_cost(places.tolist(), penalties.tolist(), 32)


def test_every_token_is_packed_once_in_order(spark):
    folder = os.environ["TOKENIZER_DIR"]
    rng = np.random.default_rng(4)
    sentences = ["Made up for the test, with a few words.", "Noch ein Satz!", "これは文です。", "no end", "<|endoftext|>", "\n"]
    texts = [" ".join(rng.choice(sentences, rng.integers(1, 300))) for _ in range(60)]
    texts += [None, "", "x" * 20_000, "one endless sentence " * 4000, texts[0]]
    rows = [(k, t, 0) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int").coalesce(1)
    found = packing.pack_in_order(docs, os.path.join(folder, "byte_bpe_50k.tiktoken")).toPandas()
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    ids = [tokenizer.encode(t or "", add_special_tokens=False).ids + [packing.END] for t in texts]
    found = found.sort_values(["sequence", "offset"])
    assert found["id"].is_monotonic_increasing  # documents keep their order
    for k, pieces in found.groupby("id"):
        assert np.frombuffer(b"".join(pieces["tokens"]), "<u4").tolist() == ids[k]
        assert pieces["start"].tolist() == [0, *pieces["length"].cumsum()[:-1]] and set(pieces["doc_tokens"]) == {len(ids[k])}
    assert set(found["id"]) == set(range(len(texts)))
    lengths = found.groupby("sequence")["length"].sum()
    assert lengths.max() <= packing.WINDOW
    assert sum(padding(n, packing.WINDOW) for n in lengths.tolist()) < 0.02 * lengths.sum()


def test_small_blocks_hand_over_what_is_open(spark, monkeypatch):
    docs = spark.createDataFrame([(k, "Some words. " * (k % 7)) for k in range(400)], "doc_id long, text string").coalesce(1)
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    whole = packing.pack_in_order(docs, vocabulary, window=64).toPandas()
    monkeypatch.setattr(packing, "BLOCK_TOKENS", 1)
    blocks = packing.pack_in_order(docs, vocabulary, window=64).toPandas()
    for found in (whole, blocks):
        assert found["length"].sum() == found.drop_duplicates("id")["doc_tokens"].sum()
        assert found.groupby("sequence")["length"].sum().max() <= 64
        assert (found.groupby("id")["length"].sum() == found.groupby("id")["doc_tokens"].first()).all()


def test_no_documents(spark):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    assert packing.pack_in_order(spark.createDataFrame([], "doc_id long, text string"), vocabulary).count() == 0
