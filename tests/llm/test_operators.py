"""The corpus operators against brute-force versions, round trips and planted cases.

All texts here are made up for the tests, from random words.
"""

from __future__ import annotations

import gzip
import hashlib
import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from playerlens.llm import (chunk_dedup, components, decontamination, language, line_dedup, near_duplicates, packing,
                            quality, token_files, url_filter, warc)

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def words(n: int, seed: int, letters: str = "abcdefghijklmnop") -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n)]


def text(n: int, seed: int, **options: str) -> str:
    return " ".join(words(n, seed, **options))


def frame(spark, texts: list[str | None], **columns: list):
    rows = [(k, t, columns.get("lang", ["xx"] * len(texts))[k], columns.get("source", ["s"] * len(texts))[k], len(t or ""))
            for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


ODD = [None, "", " \t\n ", "one", "a b c d e", "a a a a a a", "Ünï çödé — ½ 漢字仮名\u3000交じり", "x\n\nx\nX\n x\n", "the " * 300,
       text(60, 1) + "\n" + text(60, 1), text(3000, 2), "# | <b> % & * $", "no\u00a0break\x0bspace\x1fhere"]


def test_quality_counts_match_a_plain_count(spark):
    got = {r["id"]: r for r in quality.judge(frame(spark, ODD), [0.0] * 10).collect()}
    for k, t in enumerate(ODD):
        found = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        lines = [x for x in (t or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(found[i:i + 3]) for i in range(len(found) - 2)]
        repeated = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)} if len(found) < 1000 else set()
        expected = (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", t or "")),
                    len(lines) - len(set(lines)), len(repeated))
        assert tuple(got[k][1:6]) == expected, t
        assert got[k]["base_failed"] == (len(found) < 50 or 2 * len(repeated) > len(found))


def test_quality_score_prefers_text_like_the_trusted(spark):
    good, junk = [text(80, s) for s in range(30)], [" ".join(w + "***" for w in words(80, s, letters="ab")) for s in range(30)]
    good = [g + " of the and to in is it" * 5 for g in good]
    docs = frame(spark, good + junk).withColumnRenamed("doc_id", "id")
    trusted, others, nobody = (spark.createDataFrame([(k,) for k in ids], "id long") for ids in (range(15), range(15, 22), []))
    ratios = quality.log_ratios(docs, trusted, buckets=500)
    least = quality.score_threshold(docs, others, ratios)
    judged = {r["id"]: r for r in quality.judge(docs, ratios, id="id", min_score=least).collect()}
    assert {k for k, r in judged.items() if r["kept"]} == set(range(30))
    assert max(judged[k]["score"] for k in range(30, 60)) < least < min(judged[k]["score"] for k in range(30))
    assert set(quality.log_ratios(docs, nobody, buckets=50)) == {0.0} and quality.score_threshold(docs, nobody, ratios) == 0


def test_quality_learns_from_every_trusted_document(spark):
    many = 120_000
    docs = spark.range(many).select("id", F.concat(F.lit("w"), F.col("id") % 97, F.lit(" v"), F.col("id") % 89).alias("text"))
    assert set(quality.log_ratios(docs, docs.select("id"), buckets=50)) == {0.0}  # trusted text and all text are the same
    ratios = [math.sin(k) for k in range(50)]
    scores = [r["score"] for r in quality.judge(docs, ratios, id="id").select("score").collect()]
    percent, thousandth = np.quantile(scores, [0.01, 0.001])
    expected = min(np.mean(scores) - 4.265 * np.std(scores), thousandth - 2 * (percent - thousandth))
    assert len(scores) == many and quality.score_threshold(docs, docs.select("id"), ratios, min_words=1) == pytest.approx(expected, rel=1e-9)


def test_quality_score_is_the_mean_log_ratio(spark):
    texts = ["a b a", "b b c", "a", "", None]
    docs = frame(spark, texts).withColumnRenamed("doc_id", "id")
    size = 100_000  # so many buckets that these few n-grams have one each
    ratios = quality.log_ratios(docs, spark.createDataFrame([(0,), (9,)], "id long"), buckets=size)
    # The last word of a text counts twice by itself.
    ngrams = [[n for a, b in zip(t, [*t[1:], ""]) for n in (a, f"{a} {b}".strip())] for t in ((x or "").split() for x in texts)]
    raw, target = Counter(n for t in ngrams for n in t), Counter(ngrams[0])
    share = lambda n, counts: (counts[n] + 1) / (counts.total() + size)
    got = {r["id"]: r["score"] for r in quality.judge(docs, ratios, id="id").collect()}
    for k, t in enumerate(ngrams):
        assert got[k] == pytest.approx(sum(math.log(share(n, target) / share(n, raw)) for n in t) / len(t) if t else 0)


def test_quality_needs_no_python(spark):
    plan = quality.judge(frame(spark, ODD), [0.0] * 10)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_boilerplate_is_judged_by_site(spark):
    menu = "Home | News | About"
    texts = [f"{menu}\n{text(30, k)}" for k in range(10)] + [f"{menu}\n{text(30, 50 + k)}" for k in range(2)] + [text(40, 99)] * 8 + [None, menu]
    sites = ["a"] * 10 + ["b"] * 2 + ["c"] * 8 + ["c", None]
    got = {r["doc_id"]: r for r in line_dedup.drop_boilerplate(frame(spark, texts, source=sites)).select(
        "row.doc_id", "text", "n_lines", "n_boilerplate", "n_dropped").collect()}
    assert [got[k]["text"] for k in range(10)] == [text(30, k) for k in range(10)]
    assert all(got[k]["text"] == texts[k] for k in range(10, 22))  # too few pages; whole copies; null; no site
    assert tuple(got[0][2:]) == (2, 1, 1) and tuple(got[12][2:]) == (1, 0, 0)  # copies of one page are no frame


def test_frames_of_a_site_with_many_templates_are_dropped(spark):
    own = [text(30, k) for k in range(72)]
    texts = [f"Section {k % 12} | Home\n{t}" for k, t in enumerate(own)]  # each frame is on 6 of 72 pages
    got = line_dedup.drop_boilerplate(frame(spark, texts)).orderBy("row.doc_id").select("text").collect()
    assert [r["text"] for r in got] == own


def test_short_pages_lose_a_large_frame_and_copies_stay_whole(spark):
    menu, copied = text(60, 1), f"{text(40, 2)}\n{text(40, 3)}"
    own = [text(5, 10 + k) for k in range(20)]
    texts = [f"{menu}\n{t}" for t in own] + [menu] + [copied] * 30
    got = line_dedup.drop_boilerplate(frame(spark, texts)).orderBy("row.doc_id").select("text").collect()
    assert [r["text"] for r in got] == own + [""] + [copied] * 30


def test_passages_are_cut_alike_after_insertions(spark):
    passage = text(60, 555)
    texts = [f"{text(90, k)} {text(k, 700 + k)} {passage} {text(50, 100 + k)}" for k in range(20)] + [text(200, 300), None, "", "kurz"]
    got = {r["id"]: r for r in chunk_dedup.drop_repeated_passages(frame(spark, texts)).collect()}
    assert got[0]["text"] == texts[0] and got[20]["text"] == texts[20] and got[21]["text"] is None and got[22]["text"] == ""
    for k in range(1, 20):
        assert 0 in got[k]["kept_in"] and got[k]["removed_bytes"] > len(passage) / 2
        assert got[k]["text"].startswith(text(85, k)) and got[k]["text"].endswith(text(50, 100 + k)[-200:])


def test_repeated_rows_and_text_without_spaces_lose_shared_passages(spark):
    passage = text(60, 555)
    rows = [(0, passage), (1, f"{text(40, 1)} {passage}"), (1, f"{text(40, 1)} {passage}"), (2, text(50, 2)), (2, text(50, 2))]
    # Made-up Thai letters without a space.
    thai = lambda n, seed: "".join(chr(0xE01 + k) for k in np.random.default_rng(seed).integers(0, 40, n))
    rows += [(10 + k, thai(200, k) + thai(300, 99) + thai(150, 50 + k)) for k in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = chunk_dedup.drop_repeated_passages(docs).collect()
    assert len(got) == len(rows)
    removed = {r["id"]: r["removed_bytes"] for r in got}
    assert removed[0] == removed[2] == removed[10] == 0 and removed[1] > len(passage) / 2
    assert all(450 < removed[10 + k] <= 900 for k in range(1, 5))  # of the 900 bytes that all five share


def test_blocks_of_the_benchmark_do_not_change_the_result(spark):
    items = spark.createDataFrame([(f"i{k}", text(30, 900 + k)) for k in range(4)], "item_id string, text string")
    leak = f"{text(20, 1)} {text(30, 900)} {text(30, 903)}"
    docs = spark.createDataFrame([(1, leak), (1, leak), (1, text(40, 2)), (2, None)], "doc_id long, text string")
    whole, parts = [sorted(map(tuple, decontamination.find_benchmark_text(docs, items, block_words=n).collect())) for n in (10**6, 1)]
    assert whole == parts and [r[3] for r in whole].count(["i0", "i3"]) == 2 and len(whole) == 4


def test_packing_with_several_lengths_costs_less_than_with_one():
    sizes = np.random.default_rng(6).lognormal(6.3, 1.1, 4000).astype(int).clip(1, 8192).tolist()
    place, lengths = packing.pack(sizes)
    used = np.bincount(place, sizes)
    assert (used <= lengths).all() and used.sum() == sum(sizes) and len(set(lengths)) == 4
    total = sum(map(packing.cost, lengths))
    one = packing.pack(sizes, [8192])[1]  # the only length that holds every piece
    shortest = [min(c for c in packing.LENGTHS if c >= n) for n in sizes]
    apart = [packing.pack([n for n, s in zip(sizes, shortest) if s == c], [c])[1] for c in packing.LENGTHS]
    assert total < 0.9 * sum(map(packing.cost, one)) and total < 0.9 * sum(packing.cost(c) for found in apart for c in found)


@pytest.mark.parametrize("t", [t for t in ODD if t])
def test_chunks_cover_the_text_between_characters(t):
    data = t.encode()
    starts = chunk_dedup.chunk_starts(data).tolist()
    parts = [data[a:b] for a, b in zip(starts, [*starts[1:], len(data)])]
    assert b"".join(parts) == data and all(p.decode() for p in parts)


def test_benchmark_hits_match_a_plain_search(spark):
    items = [(1, text(25, 1)), (2, "Short Item"), (3, None), (4, "..."), (None, text(12, 5)), (10, text(25, 1).upper())]
    texts = [f"{text(20, 8)}, {text(25, 1)[:90]} {text(20, 9)}", "a short item", text(50, 10), None, "", text(12, 5), "É short, ITEM"]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block in (5_000_000, 10):
        got = {r["id"]: r for r in decontamination.find_benchmark_text(frame(spark, texts), benchmark, block_words=block).collect()}
        for k, t in enumerate(texts):
            own, hit, found = split(t), set(), set()
            for item, x in items:
                target = split(x)
                size = min(10, len(target))
                for i, j in itertools.product(range(len(own) - size + 1), range(len(target) - size + 1)):
                    if item is not None and size and own[i:i + size] == target[j:j + size]:
                        hit |= set(range(i, i + size))
                        found.add(str(item))
            assert (got[k]["n_words"], got[k]["hits"], got[k]["items"]) == (len(own), sorted(hit), sorted(found)), (k, block)


def test_benchmark_text_is_removed(spark):
    passage = text(12, 3)
    docs = frame(spark, [f"{text(100, 4)} {passage}. {text(5, 6)}", passage, text(30, 5), None]).withColumn("hits", F.lit(1))
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    assert {r["doc_id"] for r in decontamination.remove_benchmark_text(docs, benchmark).collect()} == {2, 3}
    cut = decontamination.remove_benchmark_text(docs, benchmark, max_share=0.5)
    assert cut.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in cut.collect()} == {0: f"{text(100, 4)} . {text(5, 6)}", 2: text(30, 5), 3: None}


@pytest.mark.parametrize("block", [1, 3, 1000])
def test_token_counts_across_blocks(spark, scratch_dir, block):
    files = {"a": [7, 7, 9, 9, 1, 2, 3, 4, 5, 9], "b": [9, 1, 2], "c": [], "d": [5] * 11}
    for name, tokens in files.items():
        np.array(tokens, "<u2").tofile(f"{scratch_dir}/{name}")
    got = token_files.token_counts(spark, scratch_dir, 9, block_tokens=block).collect()
    found = sorted((r["file"][-1], r["doc"], r["start"], r["n_tokens"], r["complete"]) for r in got)
    assert found == [("a", 0, 0, 2, True), ("a", 1, 3, 0, True), ("a", 2, 4, 5, True), ("b", 0, 0, 0, True),
                     ("b", 1, 1, 2, False), ("d", 0, 0, 11, False)]


def test_packing_places_every_token_once(spark):
    texts = [text(n, n) for n in range(1, 1500, 7)] + [None, "", text(4000, 1)]
    rows = packing.pack_documents(frame(spark, texts), packing.byte_tokens("text"), group_docs=100).collect()
    placed = {}
    for r in rows:
        assert r["used"] == sum(p["size"] for p in r["pieces"]) <= r["length"]
        assert r["length"] == min(c for c in packing.LENGTHS if c >= r["used"])
        for p in r["pieces"]:
            placed.setdefault(p["id"], []).append((p["start"], p["start"] + p["size"]))
    for k, t in enumerate(texts):
        spans = sorted(placed.get(k, []))
        assert [a for a, _ in spans] == [0, *(b for _, b in spans)][:len(spans)]
        assert (spans[-1][1] if spans else 0) == (len(t) + 1 if t else 0)
    assert sum(r["used"] for r in rows) > 0.9 * sum(r["length"] for r in rows)


def test_urls_match_a_plain_search(spark):
    urls = [None, "", "no scheme", "http://EXAMPLE.com/en/1?a#b", "http://www.example.com/en/", "x://a.www.example.com/en/z",
            "http://notexample.com/en/1", "http://net/es/", "http://a.net/es", "http://com", "http://com/", "http://com:80/",
            "http://a.net#/es/", "http://b.net/fr/?x://c.com/", "ftp://É.net/fr/é"]
    got = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()
    for r in got:
        host, path = url_filter.split_url(urls[r["id"]])
        fits = [x for x in url_filter.RULES if (host == x[0] or host.endswith("." + x[0])) and path.startswith(x[1])]
        best = max(fits, key=lambda x: len(x[0] + x[1]), default=(None, None, "allow"))
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == (host, path, best[0] and best[0] + best[1], best[2])
    assert url_filter.split_url("http://A.b/c?d") == ("a.b", "/c")


def test_equal_digests_are_told_apart(monkeypatch, scratch_dir):
    monkeypatch.setattr(url_filter.xxhash, "xxh64_intdigest", lambda text: 5)
    paths = url_filter.RuleFiles.write([("a.org", "/", "block"), ("b.org", "/", "allow")], scratch_dir, "rules")
    rules = url_filter.RuleFiles([np.load(p) for p in paths])
    assert rules.longest([("b.org", "/x"), ("c.org", "/"), ("z.a.org", "/")]) == [("b.org/", "allow"), (None, None), ("a.org/", "block")]


def test_archives_come_back(spark, scratch_dir):
    html = ["<p>same</p>", None, "<p>é WARC/1.1\r\n\r\n\r\n</p>", "<p>same</p>", "", "<p>same</p>"]
    pages = spark.createDataFrame([(9 - k, f"http://x/{k}\r\nWARC-Type: y", t) for k, t in enumerate(html)], "page_id long, url string, html string")
    warc.write_warc(pages, f"{scratch_dir}/w", min_bytes=1)
    got = {r["record_id"]: r for r in warc.read_warc(spark, f"{scratch_dir}/w").collect()}
    for k, t in enumerate(html):
        r = got[f"<urn:page:{9 - k}>"]
        assert r["payload_bytes"] == len((t or "").encode())
        assert (r["type"], r["refers_to"]) == (("revisit", "<urn:page:4>") if k in (0, 3) else ("response", None))
        assert k in (0, 3) or bytes(r["payload"]) == (t or "").encode()


def test_salvage_loses_only_the_damaged_record():
    def record(k: int) -> bytes:
        body = f"HTTP/1.1 200 OK\r\n\r\npage {k}".encode()
        digest = warc.base64.b32encode(hashlib.sha1(f"page {k}".encode()).digest()).decode()
        return (f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <{k}>\r\nWARC-Payload-Digest: sha1:{digest}\r\n"
                f"Content-Type: application/http\r\nContent-Length: {len(body)}\r\n\r\n").encode() + body + b"\r\n\r\n"

    for wrap in (bytes, gzip.compress):
        parts = [wrap(record(k)) for k in range(6)]
        damaged = bytearray(parts[2])
        damaged[len(damaged) * 2 // 3] ^= 0xFF  # corrupted on purpose
        data = b"".join([parts[0], b"junk", parts[1], bytes(damaged), parts[3], parts[4][:-9], parts[5]])
        found = list(warc.salvage(data))
        assert [r["record_id"] for r in found if r["type"] != "gap"] == ["<0>", "<1>", "<3>", "<5>"]
        gaps = [(r["start"], r["end"]) for r in found if r["type"] == "gap"]
        start = len(parts[0]) + 4 + len(parts[1])
        assert gaps[0] == (len(parts[0]), len(parts[0]) + 4) and gaps[1] == (start, start + len(damaged)) and len(gaps) == 3


def test_languages_of_unseen_texts(spark):
    letters = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "mnopqrst"}
    texts, langs = zip(*((text(40, 3 * s + k, letters=x), lang) for s in range(40) for k, (lang, x) in enumerate(letters.items())))
    model = language.learn(frame(spark, list(texts), lang=list(langs)))
    fresh = [text(30, 900 + k, letters=x) for k, x in enumerate(letters.values())]
    mixed = f"{text(60, 950, letters=letters['cc'])} {text(30, 951, letters=letters['aa'])}"
    docs = frame(spark, [*fresh, mixed, None, "", "12 — 34"]).withColumn("score", F.lit("x"))
    got = [tuple(r[1:]) for r in language.identify(docs, *model).orderBy("id").collect()]
    assert [g[0] for g in got] == ["aa", "bb", "cc", "cc", "und", "und", "und"]
    assert got[2][1] > 0.95 and abs(got[3][1] - 2 / 3) < 0.1 and got[4][1] == 0
    untaught = language.learn(frame(spark, [None]))
    assert {r["lang_pred"] for r in language.identify(docs, *untaught).collect()} == {"und"}


def test_texts_of_unlearned_languages_are_dropped(spark):
    letters = {"aa": "abcdefgh", "bb": "efghijkl"}
    taught = [(text(3000, k, letters=x), lang) for lang, x in letters.items() for k in range(20)]
    clean = [text(n, 70 + n, letters=x) for x in letters.values() for n in (1, 5, 40, 400)]
    clean.append(f"{text(40, 80, letters=letters['aa'])} {text(40, 81, letters=letters['bb'])}")
    clean.append(f"{text(24, 82, letters=letters['aa'])} {text(16, 83, letters='qrstuvwx')}")  # mostly learned
    foreign = [text(n, 90 + n, letters=x) for x in ("αβγδεζηθ", "qrstuvwx") for n in (40, 400)]
    texts = [t for t, _ in taught] + clean + foreign
    docs = frame(spark, texts, lang=[lang for _, lang in taught] + [None] * (len(clean) + len(foreign)))
    kept = corpus_pipeline.keep_language_text(spark, docs, "")
    assert {r["doc_id"] for r in kept.select("doc_id").collect()} == set(range(len(taught) + len(clean)))


@pytest.mark.parametrize("block", [near_duplicates.BLOCK, 4])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rng, texts = random.Random(5), [None, "", "w", "W", "a b", "b a", text(40, 77), text(40, 77).upper()]
    for family in range(6):
        now = words(150, family)
        for _ in range(12):  # each copy differs from the last, so distant members are linked through others only
            now = [*now]
            for _ in range(rng.randint(1, 4)):
                now[rng.randrange(len(now))] = "".join(rng.choices("xyz", k=9))
            texts.append(" ".join(now))
    order = rng.sample(range(len(texts)), len(texts))
    texts = [texts[k] for k in order]
    split = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "").split() for t in texts]
    sets = [{tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set() for w in split]
    label = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0 and label[a] != label[b]:
            low, high = sorted((label[a], label[b]))
            label = [low if x == high else x for x in label]
    got = near_duplicates.near_duplicates(frame(spark, texts).withColumn("component", F.lit(0))).orderBy("id").collect()
    assert [(r["n_shingles"], r["component"], r["kept"]) for r in got] == [
        (len(s), x, x == k) for k, (s, x) in enumerate(zip(sets, label))]


def test_rows_loaded_twice_are_kept_once(spark):
    docs = frame(spark, [text(100, 1), text(100, 2), text(100, 1), None, ""])
    twice = docs.union(docs.filter("doc_id <> 1")).union(docs.filter("doc_id = 0"))
    kept = corpus_pipeline.drop_near_duplicates(spark, twice, "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 1, 3, 4]


def test_components_of_a_long_chain(spark):
    links = [(k, k + 1) for k in range(1, 40)] + [(50, 51), (51, 50), (60, 60), (None, 1)]
    got = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in got} == {**{k: 1 for k in range(1, 41)}, 50: 50, 51: 50}


def test_pipeline_keeps_clean_documents(spark, scratch_dir):
    passage = text(30, 500)
    texts = [text(100, k) for k in range(20)] + [text(100, 3), f"{text(100, 3)} more", f"{text(50, 60)} {passage}", None, "12 34"]
    frame(spark, texts).withColumn("kept", F.lit(1)).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, scratch_dir)
    assert {r["id"] for r in packed.select(F.explode("pieces.id").alias("id")).collect()} == set(range(20))


def test_empty_tables(spark, scratch_dir):
    docs = frame(spark, [])
    benchmark = spark.createDataFrame([], "item_id long, text string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_warc(pages, f"{scratch_dir}/w")
    for result in (quality.judge(docs, [0.0]), line_dedup.drop_boilerplate(docs), chunk_dedup.drop_repeated_passages(docs),
                   decontamination.find_benchmark_text(docs, benchmark), decontamination.remove_benchmark_text(docs, benchmark),
                   packing.pack_documents(docs, packing.byte_tokens("text")), url_filter.judge_urls(pages),
                   warc.read_warc(spark, f"{scratch_dir}/w"), language.identify(docs, *language.learn(docs)),
                   near_duplicates.near_duplicates(docs)):
        assert result.count() == 0
