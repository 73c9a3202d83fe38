"""Intermediate tables in the folder all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from playerlens.session import intermediate_path


def new_folder(df_or_spark, name: str) -> str:
    """An unused path for ``name`` below the cluster's checkpoint folder."""
    return intermediate_path(getattr(df_or_spark, "sparkSession", df_or_spark), f"llm/{name}")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet and read back.

    This cuts the lineage, so a lost executor costs only its running tasks, and
    it tells Spark the table's true size: joins with it are broadcast only
    below ``spark.sql.autoBroadcastJoinThreshold`` and shuffled above it.
    """
    path = new_folder(df, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
