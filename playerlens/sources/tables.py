"""The stored entity tables: one Parquet dataset per table in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PLAYERS = "players"
PLAY_SESSIONS = "play_sessions"
WALLET_EVENTS = "wallet_events"
AB_ASSIGNMENTS = "ab_assignments"
LANDING_LINES = "landing_lines"
LANDING_CORRECTIONS = "landing_corrections"

# The four entity tables, parent first.
ENTITY_TABLES = (PLAYERS, PLAY_SESSIONS, WALLET_EVENTS, AB_ASSIGNMENTS)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def feed_path(folder: str, name: str) -> str:
    """Path pattern for reading table ``name`` as a stream.

    A file stream source needs a folder or a pattern rather than one file, so
    this is a pattern that matches exactly ``<name>.parquet`` - the table's
    file, or its folder of part files.
    """
    return f"{folder.rstrip('/')}/{name}.parq[u]et"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``.

    The schema comes from the Parquet footer; nothing is inferred from values.
    """
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, f).play_sessions``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)

    def entity_tables(self) -> dict[str, DataFrame]:
        return {name: read_table(self.spark, self.folder, name) for name in ENTITY_TABLES}
