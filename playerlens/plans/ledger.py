"""An insert-only ledger of wallet events, applied batch by batch.

Arrivals come in batches with sortable keys (a received_at date, or a
streaming micro-batch number). For every batch the ledger keeps, per
event_id, the earliest-received delivery, and only for event_ids it has not
stored in an earlier batch. Because batches arrive in received_at order, the
first stored delivery of an event is its earliest, so the ledger always
equals "earliest delivery per event_id" over everything applied so far.

Nothing stored is ever replaced by pending work: rows are appended, and rows
that are already stored are left out, so a run stopped at any point can be
repeated. A batch may arrive in parts. The commit list keeps a fingerprint of
every set of arrivals that was processed, and only those same arrivals are
skipped when they come again. Micro-batches of a stream,
which Spark replays unchanged, overwrite their own partition instead. Rows are
stored exactly as delivered; cleaning is applied when reading (``clean_rows``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from playerlens.operators.cleaning import earliest_deliveries

EVENT_COLUMNS = ["event_id", "user_id", "event_time", "event_type", "amount", "received_at"]
EVENT_SCHEMA = ("event_id bigint, user_id bigint, event_time timestamp_ntz, event_type string, "
                "amount decimal(12,2), received_at timestamp_ntz")
COMMIT_SCHEMA = "batch string, arrivals string"


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, or no rows where nothing was written yet."""
    table = read_or_none(spark, path, schema)
    return spark.createDataFrame([], schema) if table is None else table


def read_or_none(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    try:
        reader = spark.read.schema(schema) if schema else spark.read
        return reader.parquet(path)
    except AnalysisException:
        return None


class EventLedger:
    """The ledger stored under ``root`` (``rows/`` partitions and ``applied/`` fingerprints)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.rows_path = f"{self.root}/rows"
        self.commits_path = f"{self.root}/applied"

    def committed(self) -> set[tuple[str, str]]:
        """Every batch with the fingerprints of the arrivals that were processed for it."""
        return set(map(tuple, read_or_empty(self.spark, self.commits_path, COMMIT_SCHEMA).distinct().collect()))

    @staticmethod
    def _unseen(best: DataFrame, prior: DataFrame | None, arrivals: DataFrame) -> DataFrame:
        """``best`` without events of which ``prior`` holds the same or an earlier delivery.

        Only stored ids inside the id range of the ``arrivals`` behind
        ``best`` can match (one scan with a partial aggregate); stored
        partitions are sorted by event_id, so the range predicate lets the
        Parquet reader skip row groups instead of reading every stored id.
        """
        if prior is None:
            return best
        lo, hi = arrivals.agg(F.min("event_id"), F.max("event_id")).first()
        if lo is None:
            return best
        seen = prior.filter(F.col("event_id").between(lo, hi)).select(
            F.col("event_id").alias("seen_id"), F.col("received_at").alias("seen_at"))
        return best.join(seen, (F.col("event_id") == F.col("seen_id")) & (F.col("seen_at") <= F.col("received_at")),
                         "left_anti")

    def _commit(self, arrivals: set[tuple[str, str]]) -> None:
        """Record which arrivals of each batch were processed (a repeated record is harmless)."""
        self.spark.createDataFrame(sorted(arrivals), COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(self.commits_path)

    def rows(self, before: str | None = None) -> DataFrame | None:
        """Stored rows of committed batches (optionally only those with key below ``before``)."""
        df = read_or_none(self.spark, self.rows_path, EVENT_SCHEMA + ", batch string")
        if df is None:
            return None
        if before is not None:
            df = df.filter(F.col("batch") < before)
        return df

    def apply_pending(self, arrivals: DataFrame, key_col: str,
                      refresh: Callable[[DataFrame], None] | None = None) -> None:
        """Apply every batch of ``arrivals`` (batch key in ``key_col``) that has rows not yet processed.

        The earliest pending delivery of each event is appended unless the same
        or an earlier one is stored. Then ``refresh`` brings whatever derives
        from the ledger up to date, given all pending arrivals, and only after
        that the batches are committed: a stop before then repeats both steps.
        The batch keys come to the driver; their number is set by the calendar.
        """
        rows_hash = F.sum(F.xxhash64(*EVENT_COLUMNS).cast("decimal(38,0)")).cast("string")
        found = set(map(tuple, arrivals.groupBy(F.col(key_col).cast("string")).agg(
            F.concat_ws(":", F.count("*").cast("string"), rows_hash)).collect()))
        open_batches = found - self.committed()
        if not open_batches:
            return
        pending = arrivals.filter(F.col(key_col).cast("string").isin(*[key for key, _ in open_batches]))
        best = earliest_deliveries(pending.select(*EVENT_COLUMNS, F.col(key_col).cast("string").alias("batch")))
        # Ranges of (batch, event_id) spread a busy day over several tasks and files.
        (self._unseen(best, self.rows(), pending).repartitionByRange("batch", "event_id")
         .sortWithinPartitions("batch", "event_id").write.mode("append").partitionBy("batch").parquet(self.rows_path))
        if refresh:
            refresh(pending)
        self._commit(open_batches)

    def apply(self, batch: DataFrame, key: str) -> DataFrame:
        """Store the first-seen events of ``batch`` under ``key``; return them as stored."""
        best = earliest_deliveries(batch.select(*EVENT_COLUMNS))
        best = self._unseen(best, self.rows(before=key), batch)
        (best.select(*EVENT_COLUMNS).sortWithinPartitions("event_id")
         .write.mode("overwrite").parquet(f"{self.rows_path}/batch={key}"))
        self._commit({(key, "stream")})
        return self.spark.read.schema(EVENT_SCHEMA).parquet(f"{self.rows_path}/batch={key}")
