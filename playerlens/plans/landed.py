"""Entity tables kept from landing drops, where later drops correct earlier ones.

A drop may send a record again under the same id. Every version of a record is
stored with the drop and line it came from, under its day, and the last one by
drop and line is ``current``. A merge finds the days on which the incoming records
already have versions and rewrites those days and the new ones, nothing else.
Versions are flagged and never deleted, so a day that loses its last record is
rewritten like any other.

Lines come in feeds, numbered in the order in which they count: of two files of
equal path, the one of the later feed is the later file. What corrections changed
can be told at any time, since the versions of the earlier feeds are still there.

The order of work makes every step repeatable: tables first, then the daily KPIs
of the touched days, then the list of applied drops. After a stop anywhere, the
same drops are merged again, with the same result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playerlens.functions.text import lower_text, upper_nfc_text
from playerlens.operators import ranking
from playerlens.operators.monetization import daily_kpis
from playerlens.operators.sqltext import clean
from playerlens.plans.ledger import read_or_empty
from playerlens.sources.landing import ENTITY_COLUMNS, ENTITY_KEYS, ENTITY_TABLES, SPARK_TYPES, _parsed_sql, parsed_lines

DAY_COLUMN = {"users": "registration_date", "sessions": "session_start", "events": "event_time", "ab_tests": "test_start_date"}
KPI_COLUMNS = ["date", "dau", "purchases_sum", "deposits_sum", "revenue_sum", "arpdau"]
KPI_SCHEMA = ("dau bigint, purchases_sum decimal(22,2), deposits_sum decimal(22,2), revenue_sum decimal(22,2), arpdau double, "
              "date date")
BAD_LINE_SCHEMA = "file_name string, line_no bigint, reason string, line string"


class LandedTables:
    """The entity tables, set-aside lines and daily KPIs stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _versions(self, entity: str) -> DataFrame:
        columns = ", ".join(f"{name} {SPARK_TYPES[kind]}" for name, kind in ENTITY_COLUMNS[entity])
        return read_or_empty(self.spark, f"{self.root}/{ENTITY_TABLES[entity]}",
                             f"{columns}, record string, version struct<drop string, feed int, line_no bigint>, current boolean, day date")

    def table(self, entity: str) -> DataFrame:
        """The records of ``entity`` (users, sessions, events or ab_tests) as last sent."""
        return self._versions(entity).filter("current").select(*[name for name, _ in ENTITY_COLUMNS[entity]])

    def bad_lines(self) -> DataFrame:
        """Every line that was set aside, with its reason."""
        return read_or_empty(self.spark, f"{self.root}/bad_lines", BAD_LINE_SCHEMA).dropDuplicates()

    def kpis(self) -> DataFrame:
        """The daily KPI table."""
        return read_or_empty(self.spark, f"{self.root}/daily_kpis", KPI_SCHEMA).filter("dau is not null").select(*KPI_COLUMNS)

    def unknown_users(self) -> DataFrame:
        """``table_name, user_id, records``: current records whose user no drop has brought."""
        known = self.table("users").select("user_id")
        counts = [self.table(entity).groupBy("user_id").agg(F.count("*").alias("records")).select(
            F.lit(ENTITY_TABLES[entity]).alias("table_name"), "user_id", "records") for entity in ("sessions", "events", "ab_tests")]
        return counts[0].union(counts[1]).union(counts[2]).join(known, "user_id", "left_anti").select("table_name", "user_id", "records")

    def _replace_days(self, df: DataFrame, name: str, day: str) -> None:
        (df.repartition(day).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(day).parquet(f"{self.root}/{name}"))

    def _merge(self, entity: str, lines: DataFrame, feed: int) -> list:
        """Merge the good lines of one entity and return the days that changed; the calendar bounds their number."""
        key = F.col(ENTITY_KEYS[entity]).cast("string") if entity in ENTITY_KEYS else F.concat_ws(":", "file_name", F.lit(feed), "line_no")
        stored = self._versions(entity)
        incoming = lines.filter(F.col("entity") == entity).select(
            *[name for name, _ in ENTITY_COLUMNS[entity]], key.alias("record"), F.struct("drop", F.lit(feed).alias("feed"), "line_no").alias("version"),
            F.lit(False).alias("current"), F.to_date(DAY_COLUMN[entity]).alias("day"))
        records = incoming.select("record").distinct()
        days = [r[0] for r in incoming.select("day").union(stored.join(records, "record", "left_semi").select("day")).distinct().collect()]
        if not days:
            return []
        # All versions of an incoming record lie on these days; other records keep their flag.
        pool = stored.filter(F.col("day").isin(days)).unionByName(incoming)
        pool = pool.join(records.withColumn("sent", F.lit(True)), "record", "left")
        latest = F.max("version").over(Window.partitionBy("record"))
        merged = pool.withColumn("current", F.when(F.col("sent"), F.col("version") == latest).otherwise(F.col("current")))
        self._replace_days(ranking.stored(merged.drop("sent").dropDuplicates(["record", "version"])), ENTITY_TABLES[entity], "day")
        return days

    def _refresh_kpis(self, days: list) -> None:
        """Recompute the KPIs of ``days``; one without records left gets an empty row, which ``kpis`` leaves out."""
        of_days = lambda entity: self._versions(entity).filter(F.col("day").isin(days)).filter("current").drop("day")
        found = daily_kpis(of_days("sessions"), of_days("events"), unique=True)
        touched = self.spark.createDataFrame([(day,) for day in days], "date date")
        self._replace_days(touched.join(found, "date", "left"), "daily_kpis", "date")

    def refresh(self, lines: DataFrame, feed: int = 0) -> None:
        """Take in every drop of ``lines`` (file_name, line_no, line) that was not applied yet, as part of ``feed``.

        A drop counts as applied while the very same lines come again; more
        lines of a known drop are merged as well.
        """
        drop = F.regexp_extract("file_name", r"^(.*)/[^/]*$", 1)
        content = F.sum(F.xxhash64("file_name", "line_no", "line").cast("decimal(38,0)")).cast("string").alias("content")
        applied = read_or_empty(self.spark, f"{self.root}/applied", "drop string, content string, feed int").filter(F.col("feed") == feed)
        pending = ranking.stored(lines.groupBy(drop.alias("drop")).agg(content).withColumn("feed", F.lit(feed)).join(applied, ["drop", "content"], "left_anti"))
        if pending.isEmpty():
            return
        parsed = parsed_lines(lines.join(pending.select(F.col("drop").alias("_drop")), drop == F.col("_drop"), "left_semi"))
        reason = F.coalesce("reason", F.when(F.col("has_null"), "null_field"))
        parsed = ranking.stored(parsed.drop("fields", "delimiter").withColumn("reason", reason))
        parsed.filter("reason is not null").select("file_name", "line_no", "reason", "line").write.mode("append").parquet(f"{self.root}/bad_lines")
        good = parsed.filter("reason is null")
        changed = {entity: self._merge(entity, good, feed) for entity in ENTITY_COLUMNS}
        days = sorted({*changed["sessions"], *changed["events"]})
        if days:
            self._refresh_kpis(days)
        pending.write.mode("append").parquet(f"{self.root}/applied")

    def player_history(self) -> DataFrame:
        """From when until when each player had which attributes, by the dates in the paths of the drops.

        Of a player's lines of one date the last holds. Neighbouring dates with equal attributes form one row.
        """
        day = F.regexp_extract(F.concat("version.drop", F.lit("/")), "landing/([0-9]{4}-[0-9]{2}-[0-9]{2})", 1).try_cast("date")
        order = F.struct(F.concat("version.drop", F.lit("/")), "version.feed", "version.line_no")
        attributes = F.struct("registration_date", upper_nfc_text("country").alias("country"), lower_text("source").alias("source"),
                              lower_text("device").alias("device"))
        dated = (self._versions("users").select("user_id", day.alias("valid_from"), attributes.alias("own"), order.alias("place"))
                 .filter("valid_from is not null").groupBy("user_id", "valid_from").agg(F.max_by("own", "place").alias("own")))
        by_date = Window.partitionBy("user_id").orderBy("valid_from")
        changes = dated.withColumn("before", F.lag("own").over(by_date)).filter(~F.col("own").eqNullSafe(F.col("before")))
        return changes.select("user_id", "valid_from", F.lead("valid_from").over(by_date).alias("valid_to"), "own.*")

    def _sent_again(self, entity: str, feed: int) -> DataFrame:
        """Every record that came in ``feed`` or later: as it was ``before`` (null if new), and as it is ``after``."""
        stored = self._versions(entity)
        values = [F.col(name) for name, _ in ENTITY_COLUMNS[entity] if name != "event_type"]
        if entity == "events":
            values.append(lower_text("event_type").alias("event_type"))
        earlier = F.col("version.feed") < feed
        row = F.struct(*values, "day")
        return ranking.stored(stored.join(stored.filter(~earlier).select("record").distinct(), "record", "left_semi").groupBy("record").agg(
            F.max_by(F.when(earlier, row), F.when(earlier, F.col("version"))).alias("before"), F.max_by(row, "version").alias("after")))

    def restated_days(self, feed: int) -> DataFrame:
        """Every day whose figures changed through ``feed`` and later ones: both values, and the records behind the change.

        Only records that were sent again can differ, so only their days are computed anew.
        """
        again = {entity: self._sent_again(entity, feed) for entity in ("sessions", "events")}
        counted = lambda state: F.when(F.col(f"{state}.event_type").isin("deposit", "purchase"), F.col(state)).alias(state)
        days = F.explode(F.array_distinct(F.array_compact(F.array("before.day", "after.day")))).alias("date")
        moved = [records.filter(~F.col("before").eqNullSafe(F.col("after"))).select(days)
                 for records in (again["sessions"], again["events"].select(counted("before"), counted("after")))]
        changed = ranking.stored(moved[0].union(moved[1]).groupBy("date").agg(F.count("*").alias("changed_records")))
        touched = [r["date"] for r in changed.select("date").collect()]  # the calendar bounds their number

        def earlier(entity: str) -> DataFrame:
            kept = self._versions(entity).filter(F.col("day").isin(touched) & F.col("current")).join(again[entity], "record", "left_anti")
            return kept.drop("record", "version", "current").unionByName(
                again[entity].filter("before is not null").select("before.*").filter(F.col("day").isin(touched))).drop("day")

        figures = {"dau": "dau", "purchases": "purchases_sum", "deposits": "deposits_sum", "revenue": "revenue_sum"}
        states = {"before": daily_kpis(earlier("sessions"), earlier("events"), unique=True), "after": self.kpis()}
        report = changed
        for state, kpis in states.items():
            report = report.join(kpis.select("date", *[F.col(name).alias(f"{short}_{state}") for short, name in figures.items()]), "date", "left")
        pairs = [f"{short}_{state}" for short in figures for state in states]
        report = report.fillna(0, subset=pairs)
        differs = reduce(Column.__or__, [F.col(f"{short}_before") != F.col(f"{short}_after") for short in figures])
        return report.filter(differs).select("date", *pairs, "changed_records")


def refresh_from_landing(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Merge the landed drops into the tables of ``root``, report records of unknown users, and return the daily KPIs."""
    tables = LandedTables(spark, root)
    tables.refresh(lines)
    tables.unknown_users().write.mode("overwrite").parquet(f"{tables.root}/unknown_users")
    return tables.kpis()


def player_history(spark: SparkSession, lines: DataFrame, corrections: DataFrame, root: str) -> DataFrame:
    """Take in the player files of both feeds and write the versioned player table, one row per player and change.

    The table is derived from all stored versions, so drops may come in any order, late or again.
    """
    tables = LandedTables(spark, root)
    for feed, sent in enumerate((lines, corrections)):
        tables.refresh(sent.filter(F.col("file_name").rlike("(^|/)users\\.csv$")), feed)
    path = f"{tables.root}/player_history"
    tables.player_history().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def restated_days(spark: SparkSession, lines: DataFrame, corrections: DataFrame, root: str) -> DataFrame:
    """Merge correction drops into the tables loaded from ``lines`` and write the report of days whose figures changed."""
    tables = LandedTables(spark, root)
    for feed, sent in enumerate((lines, corrections)):
        tables.refresh(sent, feed)
    path = f"{tables.root}/restated_days"
    tables.restated_days(feed=1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# --- DuckDB check statements ---------------------------------------------------

REFRESH_FROM_LANDING_SQL = _parsed_sql() + """,
g AS (SELECT *, regexp_extract(file_name, '^(.*)/[^/]*$', 1) AS drop FROM r
      WHERE reason IS NULL AND len(list_filter(f, lambda x: x IS NULL)) = 0
      QUALIFY row_number() OVER (PARTITION BY entity, CAST(f[1] AS BIGINT) ORDER BY drop DESC, line_no DESC) = 1),
s AS (SELECT CAST(CAST(f[3] AS TIMESTAMP) AS DATE) AS date, count(DISTINCT CAST(f[2] AS BIGINT)) AS dau,
             sum(CAST(f[6] AS DECIMAL(12,2))) AS revenue FROM g WHERE entity = 'sessions' GROUP BY 1),
e AS (SELECT CAST(CAST(f[3] AS TIMESTAMP) AS DATE) AS date,
             sum(CAST(f[5] AS DECIMAL(12,2))) FILTER (WHERE lower(trim(f[4])) = 'purchase') AS purchases,
             sum(CAST(f[5] AS DECIMAL(12,2))) FILTER (WHERE lower(trim(f[4])) = 'deposit') AS deposits
      FROM g WHERE entity = 'events' AND lower(trim(f[4])) IN ('purchase', 'deposit') GROUP BY 1)
SELECT date, coalesce(dau, 0) AS dau, coalesce(purchases, 0) AS purchases_sum, coalesce(deposits, 0) AS deposits_sum,
       coalesce(revenue, 0) AS revenue_sum, coalesce(purchases, 0) / nullif(dau, 0) AS arpdau
FROM s FULL JOIN e USING (date)"""

_BOTH_FEEDS_SQL = f"""
WITH v AS (
  SELECT *, regexp_extract(file_name, '^(.*)/[^/]*$', 1) AS drop
  FROM (SELECT *, 0 AS feed FROM ({_parsed_sql()} SELECT * FROM r)
        UNION ALL SELECT *, 1 AS feed FROM ({_parsed_sql().replace('landing_lines', 'landing_corrections')} SELECT * FROM r))
  WHERE reason IS NULL AND len(list_filter(f, lambda x: x IS NULL)) = 0)"""

PLAYER_HISTORY_SQL = _BOTH_FEEDS_SQL + f""",
d AS (SELECT CAST(f[1] AS BIGINT) AS user_id, TRY_CAST(regexp_extract(file_name, 'landing/(\\d{{4}}-\\d\\d-\\d\\d)', 1) AS DATE) AS valid_from,
             CAST(f[2] AS DATE) AS registration_date, nfc_normalize(upper({clean('f[3]')})) AS country,
             lower({clean('f[4]')}) AS source, lower({clean('f[5]')}) AS device, file_name, feed, line_no
      FROM v WHERE entity = 'users'),
o AS (SELECT *, row(registration_date, country, source, device) AS own FROM d WHERE valid_from IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY user_id, valid_from ORDER BY file_name DESC, feed DESC, line_no DESC) = 1),
c AS (SELECT *, row_number() OVER w AS n, lag(own) OVER w AS before FROM o WINDOW w AS (PARTITION BY user_id ORDER BY valid_from))
SELECT user_id, valid_from, lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from) AS valid_to,
       registration_date, country, source, device
FROM c WHERE n = 1 OR own IS DISTINCT FROM before"""


def _state_sql(name: str, feeds: str) -> str:
    """Records and daily figures as of ``feeds``."""
    return f"""
{name} AS (SELECT entity, CAST(f[1] AS BIGINT) AS id, CAST(CAST(f[3] AS TIMESTAMP) AS DATE) AS date, CAST(f[2] AS BIGINT) AS user_id,
       CASE WHEN entity = 'events' THEN lower({clean('f[4]')}) END AS kind, CAST(f[3] AS TIMESTAMP) AS at,
       CASE WHEN entity = 'sessions' THEN f[4] || '|' || f[5] END AS rest,
       CAST(CASE WHEN entity = 'sessions' THEN f[6] ELSE f[5] END AS DECIMAL(12,2)) AS amount
  FROM (SELECT * FROM v WHERE feed IN ({feeds}) AND entity IN ('sessions', 'events')
        QUALIFY row_number() OVER (PARTITION BY entity, CAST(f[1] AS BIGINT) ORDER BY drop DESC, feed DESC, line_no DESC) = 1)
  WHERE entity = 'sessions' OR lower({clean('f[4]')}) IN ('deposit', 'purchase')),
{name}_days AS (SELECT date, count(DISTINCT user_id) FILTER (entity = 'sessions') AS dau, coalesce(sum(amount) FILTER (kind = 'purchase'), 0) AS purchases,
       coalesce(sum(amount) FILTER (kind = 'deposit'), 0) AS deposits, coalesce(sum(amount) FILTER (entity = 'sessions'), 0) AS revenue
  FROM {name} GROUP BY 1)"""


RESTATED_DAYS_SQL = _BOTH_FEEDS_SQL + "," + _state_sql("b", "0") + "," + _state_sql("a", "0, 1") + """,
m AS (SELECT date, count(DISTINCT (entity, id)) AS changed_records
      FROM ((FROM a EXCEPT FROM b) UNION ALL (FROM b EXCEPT FROM a)) GROUP BY 1)
SELECT date, coalesce(b.dau, 0) AS dau_before, coalesce(a.dau, 0) AS dau_after, coalesce(b.purchases, 0) AS purchases_before,
       coalesce(a.purchases, 0) AS purchases_after, coalesce(b.deposits, 0) AS deposits_before, coalesce(a.deposits, 0) AS deposits_after,
       coalesce(b.revenue, 0) AS revenue_before, coalesce(a.revenue, 0) AS revenue_after, changed_records
FROM a_days a FULL JOIN b_days b USING (date) JOIN m USING (date)
WHERE dau_before <> dau_after OR purchases_before <> purchases_after OR deposits_before <> deposits_after OR revenue_before <> revenue_after"""
