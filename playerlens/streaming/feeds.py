"""Structured Streaming jobs over the session and wallet-event feeds.

Each job reads a feed with ``readStream`` (a folder or file pattern of
Parquet files with the stored schema), keeps its state in a checkpoint
folder, and writes through ``foreachBatch`` into partitions keyed by the
micro-batch id. A micro-batch replayed after a failure rewrites the same
partition, so restarting from the checkpoint never double counts. The
result tables are read back with ordinary batch reads.

* ``streaming_dau`` - distinct (day, user) pairs kept in streaming state,
  daily counts emitted in update mode; no watermark, so sessions count
  however late they arrive.
* ``streaming_event_dedup``, ``streaming_daily_money`` and
  ``streaming_spend_alerts`` - the wallet feed is applied micro-batch by
  micro-batch to an ``EventLedger`` (earliest delivery per event_id wins, a
  re-delivery is ignored whenever it arrives), and each job derives its
  output from the first-seen events of the batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from playerlens.operators.cleaning import event_rows
from playerlens.operators.sqltext import EVENTS_CTE, with_ctes
from playerlens.plans.ledger import EVENT_SCHEMA, EventLedger, read_or_empty
from playerlens.plans.tables import refresh_daily_money

SESSION_SCHEMA = ("session_id bigint, user_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, "
                  "game_played string, revenue decimal(12,2)")
WALLET_SCHEMA = EVENT_SCHEMA
MONEY = DecimalType(22, 2)
WEEK_US = 7 * 24 * 3600 * 1_000_000


def _wall_clock(value) -> F.Column:
    """A ``timestamp_ntz`` literal from a naive datetime, without passing through any time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def _key(batch_id: int) -> str:
    return f"b{batch_id:012d}"


def _run(stream_writer, available_now: bool):
    query = stream_writer.trigger(availableNow=True).start() if available_now else stream_writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_feed(spark: SparkSession, path: str, schema: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def streaming_dau(spark: SparkSession, source: str, root: str, available_now: bool = True) -> DataFrame:
    """Daily active users kept up to date from the session feed at ``source``; state under ``root``.

    Sessions count however late they arrive, so the (day, user) state is kept
    for every day. ``build_session`` chooses Spark's RocksDB state store, which
    holds it on disk rather than in executor memory.
    """
    feed = read_feed(spark, source, SESSION_SCHEMA).filter(F.col("user_id").isNotNull())
    counts = (feed.select(F.to_date("session_start").alias("converted_date"), "user_id")
              .dropDuplicates(["converted_date", "user_id"])
              .groupBy("converted_date").agg(F.count("*").alias("dau")))
    out = f"{root}/dau"

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={_key(batch_id)}")

    _run(counts.writeStream.outputMode("update").option("checkpointLocation", f"{root}/checkpoint")
         .foreachBatch(sink), available_now)
    table = read_or_empty(spark, out, "converted_date date, dau bigint, batch string")
    # Update mode emits the day's full count each time it changes; counts only grow.
    return table.groupBy("converted_date").agg(F.max("dau").alias("dau"))


def _ledger_stream(spark: SparkSession, source: str, root: str, on_new, available_now: bool):
    feed = read_feed(spark, source, WALLET_SCHEMA)
    ledger = EventLedger(spark, f"{root}/ledger")

    def sink(batch: DataFrame, batch_id: int) -> None:
        new = ledger.apply(batch, _key(batch_id))
        if on_new is not None:
            on_new(new, _key(batch_id), ledger)

    _run(feed.writeStream.option("checkpointLocation", f"{root}/checkpoint").foreachBatch(sink), available_now)
    return ledger


def streaming_event_dedup(spark: SparkSession, source: str, root: str, available_now: bool = True) -> DataFrame:
    """Wallet events passed on once per event_id, earliest delivery first, exactly as stored."""
    ledger = _ledger_stream(spark, source, root, None, available_now)
    rows = ledger.rows()
    return spark.createDataFrame([], EVENT_SCHEMA) if rows is None else rows.drop("batch")


def streaming_daily_money(spark: SparkSession, source: str, root: str, available_now: bool = True) -> DataFrame:
    """Daily deposit and purchase totals from the wallet feed, re-deliveries ignored."""
    out = f"{root}/daily_money"

    def on_new(new: DataFrame, key: str, ledger: EventLedger) -> None:
        refresh_daily_money(ledger, new, out)

    _ledger_stream(spark, source, root, on_new, available_now)
    table = read_or_empty(spark, out, "purchases_sum decimal(22,2), deposits_sum decimal(22,2), "
                                      "purchase_users bigint, depositors bigint, event_date date")
    return table.select("event_date", "purchases_sum", "deposits_sum", "purchase_users", "depositors")


def trailing_week_spend(purchase_rows: DataFrame) -> DataFrame:
    """``user_id, event_time, window_amount``: purchases in (t - 7 days, t] at the time t of each purchase.

    A purchase adds its amount when it is made and takes it back seven days
    later, so a window total is a running total of these changes, however many purchases a
    window holds. A player's history is split into blocks of a week, each of
    which opens with the purchases of the week before, so a very busy account is
    spread over many tasks.
    """
    # Wall-clock microseconds since 1970-01-01, independent of the session time zone.
    us = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("event_time"))
    spent = purchase_rows.select("user_id", "event_time", F.coalesce("amount", F.lit(0)).cast(MONEY).alias("amount"), us.alias("us"))
    week = F.floor(F.col("us") / WEEK_US)
    change = lambda block, at, amount, event_time: F.struct(
        block.alias("block"), at.alias("at"), amount.alias("change"), event_time.alias("event_time"))
    none = F.lit(None).cast("timestamp_ntz")
    changes = spent.select("user_id", F.inline(F.array(
        change(week, F.col("us"), F.col("amount"), F.col("event_time")),
        change(week + 1, (week + 1) * WEEK_US, F.col("amount"), none),
        change(week + 1, F.col("us") + WEEK_US, -F.col("amount"), none))))
    instants = (changes.repartition("user_id", "block").groupBy("user_id", "block", "at")
                .agg(F.sum("change").alias("change"), F.max("event_time").alias("event_time")))
    w = Window.partitionBy("user_id", "block").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    return (instants.withColumn("window_amount", F.sum("change").over(w)).filter("event_time is not null")
            .select("user_id", "event_time", "window_amount"))


def first_alerts(spend: DataFrame, threshold: float) -> DataFrame:
    """Per user, the earliest row of ``trailing_week_spend`` that reaches ``threshold``."""
    hits = spend.filter(F.col("window_amount") >= F.lit(threshold).cast(MONEY))
    return hits.groupBy("user_id").agg(
        F.min_by(F.struct("event_time", "window_amount"), "event_time").alias("first")).select(
        "user_id", F.col("first.event_time").alias("alert_time"),
        F.col("first.window_amount").cast(MONEY).alias("window_amount"))


def first_spend_alerts(purchase_rows: DataFrame, threshold: float = 100.0) -> DataFrame:
    """Per user, the earliest purchase time at which purchases in the trailing 7 days reach ``threshold``."""
    return first_alerts(trailing_week_spend(purchase_rows), threshold)


def streaming_spend_alerts(spark: SparkSession, source: str, root: str, threshold: float = 100.0,
                           available_now: bool = True) -> DataFrame:
    """One alert per player: the first time trailing 7-day purchases reach ``threshold``.

    A new purchase at time x can only change window totals at instants in
    [x, x + 7 days), so each micro-batch reads, for the players it touched,
    just the purchases in [earliest new - 7 days, latest new + 7 days) from the
    ledger. Instants before a player's earliest new purchase are unchanged, and
    their windows reach beyond what was read, so they are not judged again.
    Every batch keeps its candidate alerts; the
    alert is the earliest candidate time, with the amount of the latest batch
    that evaluated that time (late purchases can raise it).
    """
    out = f"{root}/alerts"

    def on_new(new: DataFrame, key: str, ledger: EventLedger) -> None:
        fresh = event_rows(new, dedupe=False).filter(F.col("event_type") == "purchase")  # stored once per event
        bounds = fresh.agg(F.min("event_time").alias("lo"), F.max("event_time").alias("hi")).first()
        if bounds["lo"] is None:
            return
        week = F.expr("INTERVAL 7 DAYS")
        touched = fresh.groupBy("user_id").agg(F.min("event_time").alias("since"))
        history = (event_rows(ledger.rows().drop("batch"))
                   .filter((F.col("event_type") == "purchase")
                           & (F.col("event_time") >= _wall_clock(bounds["lo"]) - week)
                           & (F.col("event_time") < _wall_clock(bounds["hi"]) + week))
                   .join(touched, "user_id", "left_semi"))
        changed = trailing_week_spend(history).join(touched, "user_id").filter("event_time >= since")
        first_alerts(changed, threshold).write.mode("overwrite").parquet(f"{out}/batch={key}")

    _ledger_stream(spark, source, root, on_new, available_now)
    table = read_or_empty(spark, out, "user_id bigint, alert_time timestamp_ntz, window_amount decimal(22,2), batch string")
    since_epoch = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                                   F.col("alert_time"))
    pick = F.struct((-since_epoch).alias("t"), F.col("batch").alias("b"))
    return table.groupBy("user_id").agg(
        F.max_by(F.struct("alert_time", "window_amount"), pick).alias("a")).select(
        "user_id", F.col("a.alert_time").alias("alert_time"), F.col("a.window_amount").alias("window_amount"))


# --- DuckDB check statements ---------------------------------------------------

EARLIEST_DELIVERY_SQL = """
SELECT event_id, user_id, event_time, event_type, amount, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn FROM wallet_events)
WHERE rn = 1"""

SPEND_ALERTS_SQL = with_ctes(EVENTS_CTE) + """,
p AS (SELECT user_id, event_time, amount, epoch_us(event_time) AS us FROM e_base WHERE event_type = 'purchase'),
w AS (SELECT user_id, event_time,
             sum(amount) OVER (PARTITION BY user_id ORDER BY us
                               RANGE BETWEEN 604799999999 PRECEDING AND CURRENT ROW) AS tot FROM p)
SELECT user_id, min(event_time) AS alert_time, CAST(arg_min(tot, event_time) AS DECIMAL(22,2)) AS window_amount
FROM w WHERE tot >= 100 GROUP BY user_id"""
