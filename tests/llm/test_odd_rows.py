"""Odd rows: repeated ones, very long texts, and columns whose names clash with those that operators use.

All texts are made up for the tests, from random words.
"""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from playerlens.llm import (chunk_dedup, decontamination, language, line_dedup, near_duplicates, ordered_packing, packing, quality,
                            spelling, url_filter, warc)
from tests.llm.test_operators import frame, text

CLASHING = ["id", "row", "words", "word", "n", "key", "keys", "digest", "site", "lines", "frame", "left", "score", "first", "block",
            "component", "kept", "url_id", "tokens", "start", "size", "repeats", "hits", "items", "_slot", "_windows", "value"]
LONG = text(300_000, 50)  # about 1.8 MB
TEXTS = [LONG, text(70, 51), text(70, 51), None, "", "  \n ", text(3, 52) + "\n" + text(90, 53)]


def benchmark(spark):
    return spark.createDataFrame([("a", " ".join(LONG.split()[-12:])), ("b", None)], "item_id string, text string")


OPERATORS = {
    "quality": lambda spark, docs: quality.judge(docs, [0.5, -0.5]),
    "line_dedup": lambda spark, docs: line_dedup.drop_boilerplate(docs).select(F.col("row.doc_id").alias("id"), "text", "n_lines", "n_dropped"),
    "chunk_dedup": lambda spark, docs: chunk_dedup.drop_repeated_passages(docs),
    "decontamination": lambda spark, docs: decontamination.find_benchmark_text(docs, benchmark(spark)),
    "language": lambda spark, docs: language.identify(docs, *language.learn(docs)).select("id", "lang_pred", F.round("score", 9)),
    "near_duplicates": lambda spark, docs: near_duplicates.near_duplicates(docs),
}


def answers(result) -> Counter:
    return Counter(map(repr, result.collect()))


@pytest.mark.parametrize("name", OPERATORS)
def test_every_row_is_judged_whatever_else_the_table_holds(spark, name):
    docs = frame(spark, TEXTS, lang=["xx", "xx", "yy", None, "yy", "xx", "yy"])
    plain = answers(OPERATORS[name](spark, docs))
    assert sum(plain.values()) == len(TEXTS)
    clashing = docs.select("*", *[F.lit(None).cast("string").alias(c) for c in CLASHING])
    assert answers(OPERATORS[name](spark, clashing)) == plain
    # Rows that come twice are answered twice, and alike.
    twice = OPERATORS[name](spark, docs.union(docs)).collect()
    assert len(twice) == 2 * len(TEXTS) and all(n % 2 == 0 for n in Counter(map(repr, twice)).values())


def test_the_end_of_a_long_text_counts(spark):
    docs = frame(spark, TEXTS)
    found = {r["id"]: r for r in decontamination.find_benchmark_text(docs, benchmark(spark)).collect()}
    assert found[0]["hits"] == list(range(299_988, 300_000)) and not found[1]["hits"]
    assert {r["id"]: r["n_words"] for r in quality.judge(docs, [0.0]).collect()}[0] == 300_000


def test_repeated_documents_are_packed_as_often_as_they_come(spark):
    docs = frame(spark, TEXTS).withColumn("size", F.lit("x")).withColumn("id", F.lit("y"))
    docs = docs.union(docs)
    sizes = Counter({k: 2 * (len(t) + 1) for k, t in enumerate(TEXTS) if t})
    packed = packing.pack_documents(docs, packing.byte_tokens("text")).select(F.explode("pieces").alias("p")).select("p.*")
    assert {r["id"]: r["total"] for r in packed.groupBy("id").agg(F.sum("size").alias("total")).collect()} == sizes
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = ordered_packing.pack_in_order(docs, vocabulary)
    sums = pieces.groupBy("id").agg(F.sum("length").alias("placed"), F.max("doc_tokens").alias("whole")).collect()
    assert len(sums) == len(TEXTS) and all(r["placed"] == 2 * r["whole"] for r in sums)


def test_spelling_counts_repeated_documents(spark):
    docs = frame(spark, ["spelling", None, "x" * 100_000]).withColumn("word", F.lit(1)).withColumn("id", F.lit(2))
    found = spelling.spelling_variants(spelling.words_in(docs.union(docs))).collect()
    assert {(len(r["word"]), r["n"]) for r in found} == {(8, 2), (100_000, 2)}


def test_repeated_pages_and_clashing_columns(spark, scratch_dir):
    pages = spark.createDataFrame([(1, "http://a.net/es/x", LONG), (2, None, None), (3, "http://b.com/", LONG), (3, "http://b.com/", LONG)],
                                  "page_id long, url string, html string")
    pages = pages.select("*", *[F.lit(7).alias(c) for c in ("id", "host", "path", "rule", "digest", "first", "block", "value")])
    verdicts = url_filter.judge_urls(pages).collect()
    assert Counter((r["id"], r["verdict"]) for r in verdicts) == {(1, "block"): 1, (2, "allow"): 1, (3, "allow"): 2}
    warc.write_warc(pages, f"{scratch_dir}/warc")
    records = warc.read_warc(spark, f"{scratch_dir}/warc").collect()
    assert Counter((r["type"], r["payload_bytes"]) for r in records) == {("response", len(LONG)): 1, ("response", 0): 1, ("revisit", len(LONG)): 2}
