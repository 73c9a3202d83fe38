"""Jobs that write tables: clean entity tables with quarantine, KPI and profile tables,
and incremental processing of wallet events by arrival day.

Locations are arguments. Every writer replaces only what it computes:
whole tables are overwritten, partitioned tables use dynamic partition
overwrite, and incremental jobs commit one batch at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from playerlens.operators import cleaning, segmentation
from playerlens.operators.activity import session_minutes
from playerlens.operators.cleaning import canonical_players, event_rows, session_rows
from playerlens.operators.monetization import daily_kpis, daily_money
from playerlens.operators.sqltext import EVENTS_CTE, PLAYERS_CTE, SESSIONS_CTE, with_ctes
from playerlens.plans.ledger import EVENT_COLUMNS, EventLedger, read_or_empty

MONEY = DecimalType(22, 2)


def _write_outcomes(classified: DataFrame, out: str) -> None:
    (classified.withColumn("outcome", F.when(F.col("reason").isNull(), "clean").otherwise("quarantine"))
     .write.mode("overwrite").partitionBy("outcome").parquet(out))


def write_clean_play_sessions(spark: SparkSession, sessions: DataFrame, players: DataFrame, out: str) -> DataFrame:
    """Write clean sessions (``outcome=clean``) and quarantined ones with their reason; return the clean table."""
    _write_outcomes(cleaning.classify_play_sessions(sessions, players), out)
    return spark.read.parquet(f"{out}/outcome=clean").drop("reason")


def write_dedupe_wallet_events(spark: SparkSession, events: DataFrame, out: str) -> DataFrame:
    """Write clean events and quarantined ones (null user, unknown type); return the clean table."""
    _write_outcomes(cleaning.classify_wallet_events(events), out)
    return spark.read.parquet(f"{out}/outcome=clean").drop("reason")


def write_clean_players(spark: SparkSession, players: DataFrame, out: str) -> DataFrame:
    """Write the clean player table and the report of conflicting user_ids; return the clean table."""
    cleaning.player_conflicts(players).write.mode("overwrite").parquet(f"{out}/conflicts")
    canonical_players(players).write.mode("overwrite").parquet(f"{out}/players")
    return spark.read.parquet(f"{out}/players")


def write_clean_ab_assignments(spark: SparkSession, ab: DataFrame, out: str) -> DataFrame:
    """Write the clean assignments and the players left out for being in both arms."""
    cleaning.ab_conflicts(ab).write.mode("overwrite").parquet(f"{out}/conflicts")
    cleaning.clean_ab_assignments(ab).write.mode("overwrite").parquet(f"{out}/assignments")
    return spark.read.parquet(f"{out}/assignments")


DAILY_KPI_SCHEMA = ("dau bigint, purchases_sum decimal(22,2), deposits_sum decimal(22,2), "
                    "revenue_sum decimal(22,2), arpdau double, date date")


def write_daily_kpi_table(spark: SparkSession, sessions: DataFrame, events: DataFrame, out: str) -> DataFrame:
    """Write the daily KPI table partitioned by date; a rerun replaces exactly the days it computes.

    The table holds one row per day, so each day's partition is written by
    one task (``repartition("date")``) to avoid many tiny files.
    """
    kpis = daily_kpis(sessions, events)
    (kpis.repartition("date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("date").parquet(out))
    return (spark.read.schema(DAILY_KPI_SCHEMA).parquet(out)
            .select("date", "dau", "purchases_sum", "deposits_sum", "revenue_sum", "arpdau"))


def player_profiles(players: DataFrame, sessions: DataFrame, events: DataFrame, days: int = 30,
                    churn_days: int = 14) -> DataFrame:
    """One row per player: attributes, session span and count, money totals, churn flag, 30-day value."""
    attrs = canonical_players(players)
    per_session = session_rows(sessions).groupBy("user_id").agg(
        F.min("day").alias("first_session_date"), F.max("day").alias("last_session_date"),
        F.count("*").alias("sessions"))
    data_end = per_session.agg(F.max("last_session_date").alias("data_end"))
    money = event_rows(events).filter(F.col("event_type").isin("purchase", "deposit")) \
        .groupBy("user_id", "day").agg(
            F.sum(F.when(F.col("event_type") == "purchase", F.col("amount"))).alias("pur"),
            F.sum(F.when(F.col("event_type") == "deposit", F.col("amount"))).alias("dep"))
    reg = attrs.select("user_id", "registration_date")
    per_money = (money.join(reg, "user_id", "left").groupBy("user_id").agg(
        F.sum("pur").alias("purchase_amount"), F.sum("dep").alias("deposit_amount"),
        F.sum(F.when((F.col("day") >= F.col("registration_date"))
                     & (F.col("day") < F.date_add("registration_date", days)), F.col("pur"))).alias("ltv")))
    zero = F.lit(0).cast(MONEY)
    joined = (attrs.join(per_session, "user_id", "left").join(per_money, "user_id", "left")
              .crossJoin(F.broadcast(data_end)))
    churned = F.when(F.col("last_session_date").isNotNull(),
                     F.date_add("last_session_date", churn_days) < F.col("data_end"))
    return joined.select(
        "user_id", "registration_date", "country", "source", "device", "first_session_date",
        "last_session_date", F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"),
        F.coalesce("purchase_amount", zero).cast(MONEY).alias("purchase_amount"),
        F.coalesce("deposit_amount", zero).cast(MONEY).alias("deposit_amount"),
        churned.alias("churned"),
        F.when(F.col("registration_date").isNotNull(), F.coalesce("ltv", zero)).cast(MONEY).alias("ltv_30"))


def write_player_profile_table(spark: SparkSession, players: DataFrame, sessions: DataFrame,
                               events: DataFrame, out: str) -> DataFrame:
    """Write the player profile table, replacing any previous version; return it as read back."""
    player_profiles(players, sessions, events).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def write_segment_cube(players: DataFrame, sessions: DataFrame, out: str) -> DataFrame:
    """Write the cube of player segments, replacing any previous version; return it as read back."""
    segmentation.segment_cube(players, sessions).write.mode("overwrite").parquet(out)
    return players.sparkSession.read.parquet(out)


def player_days(sessions: DataFrame, events: DataFrame) -> DataFrame:
    """One row per player and active day, from sessions and events without copies.

    Both sides are summed up per player and day before they meet, so the join
    needs no further shuffle and a busy account is one row a day.
    """
    played = session_rows(sessions, dedupe=False).groupBy("user_id", "day").agg(
        F.count("*").alias("sessions"), F.sum(session_minutes()).alias("minutes"), F.sum("revenue").alias("revenue"))
    kinds = {"deposit": "deposits", "purchase": "purchases", "bonus": "bonuses", "redeem": "redeems"}
    of = lambda kind: F.col("event_type") == kind
    money = event_rows(events, dedupe=False).groupBy("user_id", "day").agg(
        F.count_if(of("deposit")).alias("deposit_count"), F.count_if(of("purchase")).alias("purchase_count"),
        *[F.sum(F.when(of(kind), F.col("amount"))).alias(name) for kind, name in kinds.items()])
    filled = lambda name, kind: F.coalesce(F.col(name), F.lit(0)).cast(kind).alias(name)
    return played.join(money, ["user_id", "day"], "full").select(
        "user_id", "day", filled("sessions", "bigint"), filled("minutes", "double"), filled("revenue", MONEY),
        filled("deposit_count", "bigint"), filled("deposits", MONEY), filled("purchase_count", "bigint"),
        *[filled(name, MONEY) for name in ("purchases", "bonuses", "redeems")])


def write_player_day_table(spark: SparkSession, sessions: DataFrame, events: DataFrame, out: str) -> DataFrame:
    """Write the tables that metrics read, each replacing its last version, and return the last of them.

    ``out/sessions`` and ``out/events`` hold every session and every event once,
    otherwise as stored; metrics read them with ``unique=True``. ``out/player_days``
    has one row per player and active day.
    """
    sessions.dropDuplicates(["session_id"]).write.mode("overwrite").parquet(f"{out}/sessions")
    cleaning.earliest_deliveries(events).write.mode("overwrite").parquet(f"{out}/events")
    days = player_days(spark.read.parquet(f"{out}/sessions"), spark.read.parquet(f"{out}/events"))
    days.write.mode("overwrite").parquet(f"{out}/player_days")
    return spark.read.parquet(f"{out}/player_days")


def _arrivals(events: DataFrame) -> DataFrame:
    """Wallet events with their batch key: the received_at date as ``YYYY-MM-DD``."""
    return events.select(*EVENT_COLUMNS).withColumn(
        "arrival", F.date_format(F.to_date("received_at"), "yyyy-MM-dd"))


def _merge(spark: SparkSession, arrivals: DataFrame, root: str) -> EventLedger:
    """Apply pending arrival days to the ledger of ``root`` and renew the quarantine of those days."""
    ledger = EventLedger(spark, f"{root}/ledger")

    def quarantine(pending: DataFrame) -> None:
        days = [r[0] for r in pending.select("arrival").distinct().collect()]
        rows = ledger.rows()
        unusable = cleaning.with_event_reason(rows.filter(F.col("batch").isin(*days))).filter("reason is not null")
        # Only an event's earliest delivery counts. Stored partitions are sorted by event_id, so this range keeps
        # the search for earlier ones off most of the history.
        low, high = unusable.agg(F.min("event_id"), F.max("event_id")).first()
        earlier = rows.filter(F.col("event_id").between(low, high)).select(
            F.col("event_id").alias("same_id"), F.col("received_at").alias("seen_at"))
        (unusable.join(earlier, (F.col("event_id") == F.col("same_id")) & (F.col("seen_at") < F.col("received_at")), "left_anti")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(f"{root}/quarantine"))

    ledger.apply_pending(arrivals, "arrival", quarantine)
    return ledger


def merge_wallet_events(spark: SparkSession, events: DataFrame, root: str) -> DataFrame:
    """Upsert arrival days into the clean events table keyed by event_id.

    Days without new arrivals are skipped; a day that got more is opened again
    and its new rows are merged. Rows with a null user or an unknown type are
    kept out of the clean table and written to ``root/quarantine`` with their
    reason. Returns the clean table.
    """
    return cleaning.dedupe_wallet_events(_merge(spark, _arrivals(events), root).rows().drop("batch"))


def merge_arrival_day(spark: SparkSession, events: DataFrame, root: str, day: str) -> None:
    """Apply a single arrival day (``YYYY-MM-DD``) to the ledger of ``root``."""
    _merge(spark, _arrivals(events).filter(F.col("arrival") == day), root)


def incremental_daily_money(spark: SparkSession, events: DataFrame, root: str) -> DataFrame:
    """Keep the daily deposit and purchase table up to date as arrival days come in.

    The event dates that pending arrivals touch - however far back - are
    recomputed from the ledger, and just those partitions of the daily table are
    replaced, before the arrival days are committed. Returns the daily table.
    """
    ledger = EventLedger(spark, f"{root}/ledger")
    daily_path = f"{root}/daily_money"
    ledger.apply_pending(_arrivals(events), "arrival", lambda pending: refresh_daily_money(ledger, pending, daily_path))
    schema = "event_date date, purchases_sum decimal(22,2), deposits_sum decimal(22,2), purchase_users bigint, depositors bigint"
    return read_or_empty(spark, daily_path, schema).select("event_date", "purchases_sum", "deposits_sum", "purchase_users", "depositors")


def refresh_daily_money(ledger: EventLedger, new: DataFrame, daily_path: str) -> None:
    """Recompute the daily money rows of the event dates that ``new`` events touch."""
    touched = (event_rows(new).filter(F.col("event_type").isin("deposit", "purchase"))
               .select(F.col("day").alias("event_date")).distinct())
    bounds = touched.agg(F.min("event_date").alias("lo"), F.max("event_date").alias("hi")).first()
    if bounds["lo"] is None:
        return
    # Ledger partitions are sorted by event_id, which follows event time, so this
    # range predicate lets the Parquet reader skip row groups outside the touched days.
    history = ledger.rows().drop("batch").filter(
        (F.col("event_time") >= F.lit(bounds["lo"]).cast("timestamp_ntz"))
        & (F.col("event_time") < F.date_add(F.lit(bounds["hi"]), 1).cast("timestamp_ntz")))
    recomputed = daily_money(history).join(F.broadcast(touched), "event_date", "left_semi")
    (recomputed.repartition("event_date").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(daily_path))


# --- DuckDB check statements ---------------------------------------------------

PLAYER_PROFILE_TABLE_SQL = with_ctes(PLAYERS_CTE, SESSIONS_CTE, EVENTS_CTE) + """,
ss AS (SELECT user_id, min(day) AS f, max(day) AS l, count(*) AS n FROM s_base GROUP BY 1),
m AS (SELECT user_id, sum(amount) FILTER (WHERE event_type = 'purchase') AS pur,
             sum(amount) FILTER (WHERE event_type = 'deposit') AS dep FROM e_base GROUP BY 1),
l AS (SELECT p.user_id, sum(e.amount) AS ltv FROM p_clean p JOIN e_base e USING (user_id)
      WHERE e.event_type = 'purchase' AND e.day >= p.registration_date AND e.day < p.registration_date + 30
      GROUP BY 1)
SELECT p.user_id, p.registration_date, p.country, p.source, p.device, ss.f AS first_session_date,
       ss.l AS last_session_date, CAST(coalesce(ss.n, 0) AS BIGINT) AS sessions,
       CAST(coalesce(m.pur, 0) AS DECIMAL(22,2)) AS purchase_amount,
       CAST(coalesce(m.dep, 0) AS DECIMAL(22,2)) AS deposit_amount,
       CASE WHEN ss.l IS NOT NULL THEN ss.l + 14 < (SELECT max(day) FROM s_base) END AS churned,
       CASE WHEN p.registration_date IS NOT NULL THEN CAST(coalesce(l.ltv, 0) AS DECIMAL(22,2)) END AS ltv_30
FROM p_clean p LEFT JOIN ss USING (user_id) LEFT JOIN m USING (user_id) LEFT JOIN l USING (user_id)"""


PLAYER_DAY_TABLE_SQL = with_ctes(SESSIONS_CTE, EVENTS_CTE) + """,
s AS (SELECT user_id, day, count(*) AS sessions, sum(revenue) AS revenue,
             sum((epoch_us(session_end) - epoch_us(session_start)) / 6e7) FILTER (WHERE session_end >= session_start) AS minutes
      FROM s_base GROUP BY 1, 2),
e AS (SELECT user_id, day, count(*) FILTER (WHERE event_type = 'deposit') AS dc, count(*) FILTER (WHERE event_type = 'purchase') AS pc,
             sum(amount) FILTER (WHERE event_type = 'deposit') AS d, sum(amount) FILTER (WHERE event_type = 'purchase') AS p,
             sum(amount) FILTER (WHERE event_type = 'bonus') AS b, sum(amount) FILTER (WHERE event_type = 'redeem') AS r
      FROM e_base GROUP BY 1, 2)
SELECT user_id, day, coalesce(sessions, 0) AS sessions, coalesce(minutes, 0) AS minutes, coalesce(revenue, 0) AS revenue,
       coalesce(dc, 0) AS deposit_count, coalesce(d, 0) AS deposits, coalesce(pc, 0) AS purchase_count,
       coalesce(p, 0) AS purchases, coalesce(b, 0) AS bonuses, coalesce(r, 0) AS redeems
FROM s FULL JOIN e USING (user_id, day)"""
