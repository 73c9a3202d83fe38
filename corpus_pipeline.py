"""From raw documents to training sequences, in five stages.

Each stage takes ``(spark, docs, folder)``: the documents that the previous
stage kept, and the folder of the other tables. All but the last return
documents with the columns they came with. ``run`` writes the result of every
stage as Parquet and reads it back for the next, so a lost executor or a later
failure never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerlens.llm import decontamination, language, line_dedup, near_duplicates, packing
from playerlens.llm.jobs import is_held_out
from playerlens.llm.selection import with_ids, without_ids
from playerlens.llm.storage import written
from playerlens.sources.tables import read_table


def keep_language_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that are in none of the labelled languages, null texts and texts without a letter."""
    found = language.identify(docs, *language.learn(docs.filter(~is_held_out())))
    rejected = found.filter(~F.col("familiar")).select(F.col("id").alias("doc_id"))
    return without_ids(docs, written(rejected, "no-language"))


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take the lines that a source repeats across its pages out of the texts; ``n_chars`` follows."""
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return line_dedup.drop_boilerplate(docs).select(
        *[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, and one row where an id comes again with the same text."""
    found = written(near_duplicates.near_duplicates(docs).select(F.col("id").alias("doc_id"), "kept"), "near-duplicates")
    left = without_ids(docs, written(found.filter(~F.col("kept")).select("doc_id"), "duplicates"))
    repeated = written(found.filter("kept and doc_id is not null").groupBy("doc_id").count()
                       .filter("count > 1").select("doc_id"), "repeated")
    if repeated.isEmpty():
        return left
    return without_ids(left, repeated).union(with_ids(left, repeated).dropDuplicates(["doc_id", "text"]))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark."""
    return decontamination.remove_benchmark_text(docs, read_table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the remaining documents into training sequences of a byte-level model."""
    return packing.pack_documents(docs, packing.byte_tokens("text"))


STAGES = [
    ("language", keep_language_text),
    ("line_dedup", drop_boilerplate_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder`` and return the training sequences."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name)
    return docs
