"""The corpus operators with production settings, each over the tables of a folder.

Every job takes ``(spark, folder)``, reads whole tables and returns one row per
document, page or training sequence.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playerlens.llm import (chunk_dedup, decontamination, language, line_dedup, near_duplicates, ordered_packing,
                            packing, quality, url_filter, warc)
from playerlens.llm.storage import new_folder
from playerlens.sources.tables import read_table

HELD_OUT = 5  # one in so many documents is kept from the training of language models


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word statistics and the quality verdict of every document, against documents labelled as good.

    One in ten of those sets the threshold, the others give the likelihood ratios.
    """
    docs = read_table(spark, folder, "documents")
    texts = docs.select(F.col("doc_id").alias("id"), "text")
    trusted = read_table(spark, folder, "labels").filter("quality = 1").select(F.col("doc_id").alias("id"))
    held_out = F.pmod(F.crc32(F.col("id").cast("string")), F.lit(10)) == 0
    ratios = quality.log_ratios(texts, trusted.filter(~held_out))
    return quality.judge(docs, ratios, min_score=quality.score_threshold(texts, trusted.filter(held_out), ratios)).withColumnRenamed("id", "doc_id")


def boilerplate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that its source repeats on most pages."""
    cleaned = line_dedup.drop_boilerplate(read_table(spark, folder, "documents"))
    return cleaned.select("row.doc_id", "text", "n_lines", "n_boilerplate", "n_dropped")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that a document with a smaller id holds."""
    return chunk_dedup.drop_repeated_passages(read_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how much of it is benchmark text and from how many items."""
    found = decontamination.find_benchmark_text(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    n_hit = F.size("hits").cast("long")
    return found.select(F.col("id").alias("doc_id"), "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences for a byte-level model."""
    return packing.pack_documents(read_table(spark, folder, "documents"), packing.byte_tokens("text"))


def ordered_training_windows(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents in their order, cut into training windows of 2,048 tokens with little padding.

    ``tokenizers`` is the folder of the vocabulary, by default the one that TOKENIZER_DIR names.
    """
    vocabulary = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = ordered_packing.pack_in_order(read_table(spark, folder, "documents"), vocabulary)
    return pieces.select(F.col("id").alias("doc_id"), "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens",
                         F.col("sequence").alias("sequence_id"), "offset")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The rule that decides on each page's URL, and its verdict."""
    return url_filter.judge_urls(read_table(spark, folder, "pages")).withColumnRenamed("id", "page_id")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC archives and return what their records say when read back."""
    path = new_folder(spark, "warc")
    warc.write_warc(read_table(spark, folder, "pages"), path)
    page = lambda name: F.regexp_extract(name, "<urn:page:(-?[0-9]+)>", 1).try_cast("long")
    return warc.read_warc(spark, path).filter("type <> 'gap'").select(
        page("record_id").alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"),
        F.col("type").alias("record_type"), page("refers_to").alias("refers_to"))


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training, by the checksum of its id as text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % HELD_OUT == 0


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by models of the labelled documents that are not held out."""
    docs = read_table(spark, folder, "documents")
    found = language.identify(docs, *language.learn(docs.filter(~is_held_out())))
    return found.select(F.col("id").alias("doc_id"), is_held_out("id").alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), "kept")
