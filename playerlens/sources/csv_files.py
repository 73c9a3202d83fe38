"""Delimited text files read straight from storage.

``detect_file_delimiters`` reads the files as text and applies the landing
detection rule to each file's first block: within the block that starts at
byte 0, lines keep their order, so their position gives the line number the
rule needs, and no file is ever read whole into one row.
``read_csv_files`` then reads each group of files that share a delimiter
with Spark's CSV reader under a declared schema (header skipped, fields bound
by position, double quotes escaping delimiters and quotes) and keeps only
the files whose every row parsed. Unlike the landing-line parser, Spark's
reader treats a quoted empty field as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from playerlens.session import checkpoint_root
from playerlens.sources.landing import ENTITY_COLUMNS, SPARK_TYPES, detect_delimiter

_CORRUPT = "_corrupt_record"


def file_head_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """(file_name, line_no, line) for the lines of each file's first block."""
    text = (spark.read.text(paths)
            .select(F.col("_metadata.file_path").alias("file_name"),
                    F.col("_metadata.file_block_start").alias("block"), "value",
                    F.monotonically_increasing_id().alias("_pos"))
            .filter(F.col("block") == 0))
    w = Window.partitionBy("file_name").orderBy("_pos")
    return text.select("file_name", F.row_number().over(w).cast("long").alias("line_no"),
                       F.col("value").alias("line"))


def detect_file_delimiters(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """(file_name, delimiter) for every file under ``paths``."""
    return detect_delimiter(file_head_lines(spark, paths))


def entity_schema(entity: str) -> StructType:
    return StructType([StructField(name, _spark_type(kind)) for name, kind in ENTITY_COLUMNS[entity]])


def _spark_type(kind: str):
    from pyspark.sql.types import _parse_datatype_string
    return _parse_datatype_string(SPARK_TYPES[kind])


def read_csv_files(spark: SparkSession, paths: str | list[str], entity: str, sep: str | None = None) -> DataFrame:
    """Typed rows of the ``entity`` files under ``paths``, from files in which every row parsed.

    With ``sep`` all files use that delimiter; otherwise each file's own is
    detected. Adds ``file_name``.
    """
    schema = entity_schema(entity)
    if sep is not None:
        groups = {sep: paths}
    else:
        found = detect_file_delimiters(spark, paths).collect()
        groups: dict[str, list[str]] = {}
        for row in found:
            groups.setdefault(row["delimiter"], []).append(row["file_name"])
    out = None
    for delim, files in groups.items():
        read = (spark.read.schema(StructType(schema.fields + [StructField(_CORRUPT, _spark_type("string"))]))
                .option("header", True).option("sep", delim).option("quote", '"').option("escape", '"')
                .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", _CORRUPT)
                .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").option("dateFormat", "yyyy-MM-dd")
                .option("enforceSchema", True)
                .csv(files)
                .withColumn("file_name", F.col("_metadata.file_path")))
        part = read.select("file_name", *schema.fieldNames(), _CORRUPT)
        out = part if out is None else out.unionByName(part)
    if out is None:
        return spark.createDataFrame([], StructType([StructField("file_name", _spark_type("string"))] + schema.fields))
    # Spark only lets a query inspect the corrupt-record column of parsed rows,
    # not of the raw files, so the rows are written once to the shared
    # checkpoint folder (which also cuts the lineage) and checked there.
    checkpoint_root(spark)
    parsed = out.checkpoint(eager=True)
    bad = parsed.filter(F.col(_CORRUPT).isNotNull()).select("file_name").distinct()
    return parsed.join(bad, "file_name", "left_anti").drop(_CORRUPT)
