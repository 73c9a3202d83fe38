"""Document lengths in flat token files that have no index.

Such a file is nothing but token ids, with a separator id after each document.
Tasks search blocks of a file for the separator, vectorised; each block reports
its length and where its separators stand. A prefix scan over the blocks of a
file turns these into positions in the file and carries the start of a document
that began in an earlier block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_TOKENS = 1 << 20


def _separators(batches: Iterator[pa.RecordBatch], separator: int, dtype: str, block: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file, content in zip(batch.column(0), batch.column(1)):
            data = content.as_buffer()
            tokens = np.frombuffer(data, dtype, count=data.size // np.dtype(dtype).itemsize)
            for k in range(0, max(1, len(tokens)), block):
                part = tokens[k:k + block]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([file.as_py()]), pa.array([k // block], pa.int64()), pa.array([len(part)], pa.int64()),
                     pa.array([np.flatnonzero(part == separator)], pa.list_(pa.int64()))], ["file", "block", "n", "ends"])


def token_counts(spark: SparkSession, path: str, separator: int, dtype: str = "<u2",
                 block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """``file, doc, start, n_tokens, complete`` for every document of the files below ``path``.

    ``doc`` numbers the documents of a file from 0, ``start`` is the position of
    the first token and ``n_tokens`` leaves the separator out; two separators in
    a row enclose an empty document. Tokens after a file's last separator are a
    document with ``complete`` false. Bytes that do not make up a whole token at
    the end of a file are ignored, and an empty file has no documents. A task
    reads a file whole, so files must stay below 2 GB.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    blocks = files.mapInArrow(lambda batches: _separators(batches, separator, dtype, block_tokens),
                              "file string, block long, n long, ends array<long>")
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("offset", F.coalesce(F.sum("n").over(before), F.lit(0)))
    blocks = blocks.withColumn("last", F.col("offset") + F.try_element_at("ends", F.lit(-1)))
    blocks = (blocks.withColumn("open", F.coalesce(F.max("last").over(before) + 1, F.lit(0)))
              .withColumn("docs", F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0))))
    closed = blocks.select("file", "docs", "offset", "open", "ends", F.posexplode("ends").alias("k", "end"))
    closed = closed.withColumn("start", F.when(F.col("k") == 0, F.col("open")).otherwise(
        F.col("offset") + F.get("ends", F.col("k") - 1) + 1))
    rest = blocks.groupBy("file").agg(F.sum(F.size("ends")).alias("doc"), F.coalesce(F.max("last") + 1, F.lit(0)).alias("start"),
                                      F.sum("n").alias("total")).filter("total > start")
    return closed.select("file", (F.col("docs") + F.col("k")).alias("doc"), "start",
                         (F.col("offset") + F.col("end") - F.col("start")).alias("n_tokens"), F.lit(True).alias("complete")
                         ).union(rest.select("file", "doc", "start", F.col("total") - F.col("start"), F.lit(False)))
