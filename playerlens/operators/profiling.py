"""Exploratory profiling: column types, missing values, numeric summaries, histograms.

Summaries are exact (sample deviation, linearly interpolated quartiles) and
computed with the distributed rank of ``ranking``; ``DataFrame.summary()``
is not used because its quartiles are approximate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from playerlens.operators.activity import dau
from playerlens.operators.cleaning import earliest_deliveries, event_rows
from playerlens.operators.ranking import exact_quantiles
from playerlens.operators.sqltext import EVENTS_CTE, with_ctes

STAT_COLUMNS = ("count", "mean", "std", "min", "p25", "p50", "p75", "max")


def column_types(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Type of every column of ``tables`` as stored, in Spark SQL's lower-case type names."""
    rows = [(name, field.name, i + 1, field.dataType.simpleString())
            for name, df in tables.items() for i, field in enumerate(df.schema.fields)]
    schema = StructType([StructField("table_name", StringType()), StructField("column_name", StringType()),
                         StructField("position", IntegerType()), StructField("data_type", StringType())])
    return spark.createDataFrame(rows, schema)


def missing_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Null count per column of each table as stored, only columns with nulls, largest first.

    Each table is scanned once: one aggregate of ``count_if(isnull)`` per
    column, unpivoted into rows.
    """
    out = None
    for name, df in tables.items():
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
        long = counts.unpivot([], df.columns, "column_name", "missing").select(
            F.lit(name).alias("table_name"), "column_name", F.col("missing").cast("bigint"))
        out = long if out is None else out.unionByName(long)
    return out.filter(F.col("missing") > 0).orderBy(F.col("missing").desc(), "table_name", "column_name")


def describe_values(df: DataFrame, value: str, groups: list[str] = (), tiebreak: str | None = None,
                    approximate: bool = False, accuracy: int = 10000) -> DataFrame:
    """count, mean, sample std, min, p25, p50, p75 and max of non-null ``value`` per group.

    Quartiles are exact by default; ``approximate`` uses ``percentile_approx``
    (rank error about n / accuracy, one pass, no range shuffle) for very large inputs.
    """
    groups = list(groups)
    v = F.col(value).cast("double")
    if approximate:
        q = F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy)
        out = df.groupBy(*groups).agg(F.count(value).alias("count"), F.avg(v).alias("mean"),
                                      F.stddev_samp(v).alias("std"), F.min(v).alias("min"),
                                      F.max(v).alias("max"), q.alias("q"))
        return out.select(*groups, "count", "mean", "std", "min", F.col("q")[0].alias("p25"),
                          F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"), "max")
    base = df.groupBy(*groups).agg(F.count(value).alias("count"), F.avg(v).alias("mean"),
                                   F.stddev_samp(v).alias("std"), F.min(v).alias("min"),
                                   F.max(v).alias("max"))
    qs = exact_quantiles(df, value, [0.25, 0.5, 0.75], groups, tiebreak=tiebreak).select(
        *groups, F.col("q_0").alias("p25"), F.col("q_1").alias("p50"), F.col("q_2").alias("p75"))
    if groups:
        joined = base.join(qs, [base[g].eqNullSafe(qs[g]) for g in groups], "left").select(
            *[base[g] for g in groups], *[F.col(c) for c in STAT_COLUMNS])
    else:
        joined = base.crossJoin(F.broadcast(qs)).select(*STAT_COLUMNS)
    return joined


def describe_numeric(sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Summaries of session revenue and of event amount (sessions once, events by earliest delivery)."""
    s = describe_values(sessions.dropDuplicates(["session_id"]), "revenue", tiebreak="session_id")
    e = describe_values(earliest_deliveries(events), "amount", tiebreak="event_id")
    return (s.select(F.lit("play_sessions").alias("table_name"), F.lit("revenue").alias("column_name"), "*")
            .unionByName(e.select(F.lit("wallet_events").alias("table_name"),
                                  F.lit("amount").alias("column_name"), "*")))


def describe_by(events: DataFrame, by: str = "event_type") -> DataFrame:
    """Summary of event amounts per event type (unknown types are their own group)."""
    ev = event_rows(events).filter(F.col(by).isNotNull())
    return describe_values(ev, "amount", [by], tiebreak="event_id")


def amount_histogram(events: DataFrame, bins: int = 20) -> DataFrame:
    """Per event type, counts in ``bins`` equal-width bins between its min and max amount.

    Bins are assigned with integer arithmetic on cents, so a value on a bin
    edge always lands in the upper bin; the maximum goes to the last bin.
    """
    ev = event_rows(events).filter(F.col("event_type").isNotNull() & F.col("amount").isNotNull())
    # Types are few and busy, so their events are counted per amount before they meet the ranges.
    ev = ev.groupBy("event_type", "amount").agg(F.count("*").alias("events"))
    cents = (F.col("amount") * 100).cast("long")
    ranges = ev.groupBy("event_type").agg(F.min("amount").alias("lo0"), F.max("amount").alias("hi0"))
    lo_c, hi_c = (F.col("lo0") * 100).cast("long"), (F.col("hi0") * 100).cast("long")
    b = F.when(hi_c == lo_c, 1).otherwise(
        F.least(F.expr(f"(amount_cents - lo_c) * {bins} div (hi_c - lo_c)") + 1, F.lit(bins)))
    counted = (ev.withColumn("amount_cents", cents).join(ranges, "event_type")
               .withColumn("lo_c", lo_c).withColumn("hi_c", hi_c)
               .groupBy("event_type", b.cast("int").alias("bin")).agg(F.sum("events").alias("n")))
    grid = ranges.select("event_type", "lo0", "hi0", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    width = (F.col("hi0") - F.col("lo0")) / F.lit(bins)
    return (grid.join(counted, ["event_type", "bin"], "left")
            .select("event_type", "bin",
                    (F.col("lo0") + (F.col("bin") - 1) * width).cast("double").alias("lo"),
                    (F.col("lo0") + F.col("bin") * width).cast("double").alias("hi"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def approx_amount_quantiles(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of event amounts per type (rank error about n / accuracy)."""
    ev = event_rows(events).filter(F.col("event_type").isNotNull() & F.col("amount").isNotNull())
    q = F.percentile_approx(F.col("amount").cast("double"), [0.25, 0.5, 0.75], accuracy)
    return (ev.groupBy("event_type").agg(q.alias("q"))
            .select("event_type", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75")))


def profile_tables(spark: SparkSession, tables: dict[str, DataFrame], landing: DataFrame | None = None) -> DataFrame:
    """The exploratory profile in one long table: (section, subject, metric, value, detail).

    Sections: ``coerce_temporal`` (with ``landing``: landed session lines, and
    how many start and end values do not parse as times), ``column_type``
    (detail = type), ``missing`` (value = nulls), ``describe`` and
    ``describe_by`` (one row per statistic) and ``daily_users`` (value =
    distinct players per day). The stored tables are already typed.
    """
    s, e = tables["play_sessions"], tables["wallet_events"]
    types = column_types(spark, tables).select(
        F.lit("column_type").alias("section"), F.concat_ws(".", "table_name", "column_name").alias("subject"),
        F.lit("position").alias("metric"), F.col("position").cast("double").alias("value"),
        F.col("data_type").alias("detail"))
    missing = missing_report(tables).select(
        F.lit("missing").alias("section"), F.concat_ws(".", "table_name", "column_name").alias("subject"),
        F.lit("missing").alias("metric"), F.col("missing").cast("double").alias("value"),
        F.lit(None).cast("string").alias("detail"))
    desc = describe_numeric(s, e)
    desc_long = desc.unpivot(["table_name", "column_name"], [F.col(c).cast("double").alias(c) for c in STAT_COLUMNS],
                             "metric", "value").select(
        F.lit("describe").alias("section"), F.concat_ws(".", "table_name", "column_name").alias("subject"),
        "metric", "value", F.lit(None).cast("string").alias("detail"))
    by = describe_by(e)
    by_long = by.unpivot(["event_type"], [F.col(c).cast("double").alias(c) for c in STAT_COLUMNS],
                         "metric", "value").select(
        F.lit("describe_by").alias("section"), F.col("event_type").alias("subject"), "metric", "value",
        F.lit(None).cast("string").alias("detail"))
    users = dau(s).select(F.lit("daily_users").alias("section"),
                          F.col("converted_date").cast("string").alias("subject"),
                          F.lit("unique_users").alias("metric"), F.col("dau").cast("double").alias("value"),
                          F.lit(None).cast("string").alias("detail"))
    out = types.unionByName(missing).unionByName(desc_long).unionByName(by_long).unionByName(users)
    if landing is not None:
        from playerlens.sources.landing import coerce_temporal
        coerced = coerce_temporal(landing).agg(
            F.count("*").alias("lines"),
            F.count_if(F.col("session_start").isNull()).alias("start_unparsed"),
            F.count_if(F.col("session_end").isNull()).alias("end_unparsed"))
        long = coerced.unpivot([], ["lines", "start_unparsed", "end_unparsed"], "metric", "value").select(
            F.lit("coerce_temporal").alias("section"), F.lit("sessions.csv").alias("subject"), "metric",
            F.col("value").cast("double").alias("value"), F.lit(None).cast("string").alias("detail"))
        out = long.unionByName(out)
    return out


# --- DuckDB check statements ---------------------------------------------------

def _stats(value: str) -> str:
    return (f"count({value}) AS count, avg(CAST({value} AS DOUBLE)) AS mean, "
            f"stddev_samp(CAST({value} AS DOUBLE)) AS std, CAST(min({value}) AS DOUBLE) AS min, "
            f"quantile_cont(CAST({value} AS DOUBLE), 0.25) AS p25, quantile_cont(CAST({value} AS DOUBLE), 0.5) AS p50, "
            f"quantile_cont(CAST({value} AS DOUBLE), 0.75) AS p75, CAST(max({value}) AS DOUBLE) AS max")


DESCRIBE_NUMERIC_SQL = f"""
SELECT 'play_sessions' AS table_name, 'revenue' AS column_name, {_stats('revenue')}
FROM (SELECT DISTINCT * FROM play_sessions)
UNION ALL
SELECT 'wallet_events', 'amount', {_stats('amount')}
FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn FROM wallet_events) WHERE rn = 1
"""

DESCRIBE_BY_SQL = with_ctes(EVENTS_CTE) + f"""
SELECT event_type, {_stats('amount')} FROM e_base WHERE event_type IS NOT NULL GROUP BY event_type"""

AMOUNT_HISTOGRAM_SQL = with_ctes(EVENTS_CTE) + """,
v AS (SELECT event_type, CAST(round(amount * 100) AS BIGINT) AS c, amount FROM e_base
      WHERE event_type IS NOT NULL AND amount IS NOT NULL),
r AS (SELECT event_type, min(amount) AS lo0, max(amount) AS hi0,
             CAST(round(min(amount) * 100) AS BIGINT) AS lc, CAST(round(max(amount) * 100) AS BIGINT) AS hc
      FROM v GROUP BY 1),
b AS (SELECT v.event_type, CASE WHEN r.hc = r.lc THEN 1 ELSE least((v.c - r.lc) * 20 // (r.hc - r.lc) + 1, 20) END AS bin,
             count(*) AS n FROM v JOIN r USING (event_type) GROUP BY 1, 2),
g AS (SELECT r.*, CAST(unnest(range(1, 21)) AS INTEGER) AS bin FROM r)
SELECT g.event_type, g.bin, CAST(g.lo0 AS DOUBLE) + (g.bin - 1) * (CAST(g.hi0 AS DOUBLE) - CAST(g.lo0 AS DOUBLE)) / 20 AS lo,
       CAST(g.lo0 AS DOUBLE) + g.bin * (CAST(g.hi0 AS DOUBLE) - CAST(g.lo0 AS DOUBLE)) / 20 AS hi,
       CAST(coalesce(b.n, 0) AS BIGINT) AS n
FROM g LEFT JOIN b USING (event_type, bin)"""


def _missing_sql() -> str:
    cols = {
        "players": ["user_id", "registration_date", "country", "source", "device"],
        "play_sessions": ["session_id", "user_id", "session_start", "session_end", "game_played", "revenue"],
        "wallet_events": ["event_id", "user_id", "event_time", "event_type", "amount", "received_at"],
        "ab_assignments": ["user_id", "test_name", "test_group", "test_start_date"],
    }
    parts = [f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS missing FROM {t}"
             for t, cs in cols.items() for c in cs]
    return "SELECT * FROM (" + " UNION ALL ".join(parts) + ") WHERE missing > 0"


MISSING_REPORT_SQL = _missing_sql()

COLUMN_TYPES_SQL = """
SELECT table_name, column_name, CAST(ordinal_position AS INTEGER) AS position,
       CASE WHEN data_type = 'VARCHAR' THEN 'string' WHEN data_type = 'TIMESTAMP' THEN 'timestamp_ntz'
            WHEN data_type = 'INTEGER' THEN 'int' ELSE lower(replace(data_type, ' ', '')) END AS data_type
FROM information_schema.columns
WHERE table_name IN ('players', 'play_sessions', 'wallet_events', 'ab_assignments')"""
