"""Session activity: active users, stickiness, play time, game revenue, concurrency.

A session belongs to the calendar day of its ``session_start``. Day- and
month-level results are small (bounded by the calendar, not by the data), so
windows over them may run in one partition; everything that touches session
rows is a partial-then-final aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from playerlens.functions.numeric import minutes_between, ratio, rounded_ratio
from playerlens.functions.text import lower_text
from playerlens.operators.cleaning import session_rows
from playerlens.operators.sqltext import SESSIONS_CTE, clean, round_div, with_ctes

MONEY = DecimalType(22, 2)


def _user_days(sessions: DataFrame) -> DataFrame:
    """Distinct (user_id, day) pairs; copies of a session cannot add a pair."""
    return session_rows(sessions, dedupe=False).select("user_id", "day").distinct()


def dau(sessions: DataFrame) -> DataFrame:
    """Distinct players with a session starting on each day that has sessions."""
    return (session_rows(sessions, dedupe=False).groupBy(F.col("day").alias("converted_date"))
            .agg(F.count_distinct("user_id").alias("dau")))


def mau(sessions: DataFrame) -> DataFrame:
    """Distinct players with a session starting in each calendar month."""
    return (session_rows(sessions, dedupe=False)
            .groupBy(F.trunc("day", "month").alias("session_month"))
            .agg(F.count_distinct("user_id").alias("mau")))


def stickiness(sessions: DataFrame) -> DataFrame:
    """Mean DAU of the month over its active days (2 places), divided by MAU (5 places)."""
    ud = _user_days(sessions).withColumn("session_month", F.trunc("day", "month"))
    daily = ud.groupBy("session_month", "day").agg(F.count("*").alias("dau"))
    avg = (daily.groupBy("session_month")
           .agg(F.sum("dau").alias("dau_total"), F.count("*").alias("days"))
           .select("session_month",
                   F.round(F.col("dau_total").cast(DecimalType(20, 0)) / F.col("days").cast(DecimalType(20, 0)), 2)
                   .alias("avg_dec")))
    monthly = ud.groupBy("session_month").agg(F.count_distinct("user_id").alias("mau"))
    return (avg.join(monthly, "session_month")
            .select("session_month",
                    F.col("avg_dec").cast("double").alias("avg_dau_per_month"),
                    "mau",
                    rounded_ratio(F.col("avg_dec"), F.col("mau"), 5, num_scale=2).alias("dau_mau_stickiness")))


def _games(sessions: DataFrame) -> DataFrame:
    return (session_rows(sessions).withColumn("game_played", lower_text("game_played"))
            .filter(F.col("game_played").isNotNull()))


def session_minutes() -> F.Column:
    """Minutes from start to end; null without an end or with one before the start."""
    valid = F.col("session_end").isNotNull() & (F.col("session_end") >= F.col("session_start"))
    return F.when(valid, minutes_between("session_start", "session_end"))


def avg_session_minutes(sessions: DataFrame) -> DataFrame:
    """Mean session length in minutes per game, longest first."""
    return (_games(sessions).groupBy("game_played")
            .agg(F.avg(session_minutes()).alias("session_durability"))
            .filter(F.col("session_durability").isNotNull())
            .orderBy(F.col("session_durability").desc(), "game_played"))


def top_games(sessions: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` games with the highest net revenue; ties by name."""
    return (_games(sessions).groupBy("game_played")
            .agg(F.sum("revenue").alias("sum_revenue"))
            .orderBy(F.col("sum_revenue").desc_nulls_last(), F.col("game_played").asc())
            .limit(n))


def game_kpis(sessions: DataFrame) -> DataFrame:
    """Per game: sessions, players, play minutes, mean length, revenue, revenue per player."""
    minutes = session_minutes()
    agg = (_games(sessions).groupBy("game_played")
           .agg(F.count("*").alias("sessions"),
                F.count_distinct("user_id").alias("players"),
                F.sum(minutes).alias("total_minutes"),
                F.avg(minutes).alias("avg_minutes"),
                F.coalesce(F.sum("revenue"), F.lit(0).cast(MONEY)).alias("revenue")))
    return agg.withColumn("revenue_per_player", ratio(F.col("revenue"), F.col("players")))


def _daily_revenue(sessions: DataFrame) -> DataFrame:
    return session_rows(sessions).groupBy("day").agg(
        F.sum("revenue").alias("revenue"), F.count_distinct("user_id").alias("dau"))


def _day_spine(daily: DataFrame) -> DataFrame:
    """Every calendar day from the first to the last day of ``daily``."""
    bounds = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    return bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("day"))


def _trailing(col: str, days: int) -> F.Column:
    w = Window.orderBy("day").rowsBetween(-(days - 1), 0)
    return F.sum(F.coalesce(F.col(col), F.lit(0))).over(w).cast(MONEY)


def rolling_revenue(sessions: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day net revenue on a gap-free calendar of the session range."""
    daily = _daily_revenue(sessions)
    joined = _day_spine(daily).join(daily, "day", "left")
    return joined.select(F.col("day").alias("revenue_day"),
                         _trailing("revenue", days).alias("rolling_revenue"))


def kpi_trend(sessions: DataFrame, days: int = 7) -> DataFrame:
    """Gap-free daily DAU, net revenue and trailing revenue: the trend-chart series."""
    daily = _daily_revenue(sessions)
    joined = _day_spine(daily).join(daily, "day", "left")
    return joined.select(
        F.col("day").alias("date"),
        F.coalesce(F.col("dau"), F.lit(0)).cast("bigint").alias("dau"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast(MONEY).alias("revenue"),
        _trailing("revenue", days).alias("rolling_revenue"))


def _anomalies(daily: DataFrame, keys: list[str], z: float, side: str = "both") -> DataFrame:
    w = Window.partitionBy(*keys) if keys else Window.partitionBy()
    x = F.col("daily_revenue").cast("double")
    scored = (daily.filter(F.col("daily_revenue").isNotNull())
              .withColumn("avg_revenue", F.avg(x).over(w))
              .withColumn("sigma", F.stddev_pop(x).over(w)))
    scored = scored.withColumn("z_score", (x - F.col("avg_revenue")) / F.col("sigma"))
    far = {"both": F.abs(F.col("z_score")) >= z, "high": F.col("z_score") >= z, "low": F.col("z_score") <= -z}
    if side not in far:
        raise ValueError("side must be 'both', 'high' or 'low'")
    return scored.filter((F.col("sigma") != 0) & far[side])


def revenue_anomalies(sessions: DataFrame, z: float = 3.0, side: str = "both") -> DataFrame:
    """Days whose net revenue is at least ``z`` population deviations from the daily mean.

    ``side`` is ``both`` (either direction), ``high`` (spikes only) or ``low`` (drops only).
    """
    daily = session_rows(sessions).groupBy(F.col("day").alias("date")).agg(
        F.sum("revenue").alias("daily_revenue"))
    return _anomalies(daily, [], z, side).select("date", "daily_revenue", "avg_revenue", "sigma", "z_score")


def revenue_anomalies_by_game(sessions: DataFrame, z: float = 3.0, side: str = "both") -> DataFrame:
    """Per game, days at least ``z`` population deviations from the game's mean daily revenue."""
    daily = _games(sessions).groupBy("game_played", F.col("day").alias("date")).agg(
        F.sum("revenue").alias("daily_revenue"))
    return _anomalies(daily, ["game_played"], z, side).select(
        "game_played", "date", "daily_revenue", "avg_revenue", "sigma", "z_score")


def peak_concurrency(sessions: DataFrame) -> DataFrame:
    """Per calendar day, the most sessions in progress at one instant.

    A session is in progress on ``[start, end)``. The sweep runs in parallel
    per minute: the changes of each instant are summed, ordered and added up
    locally, and the number already in progress when a
    minute or day begins comes from prefix sums over the small per-minute and
    per-day tables. No step orders all sessions in one partition.
    """
    valid = session_rows(sessions).filter(
        F.col("session_end").isNotNull() & (F.col("session_end") >= F.col("session_start")))
    edges = valid.select(F.explode(F.array(
        F.struct(F.col("session_start").alias("t"), F.lit(1).alias("delta")),
        F.struct(F.col("session_end").alias("t"), F.lit(-1).alias("delta")))).alias("e")).select("e.*")
    edges = edges.groupBy("t").agg(F.sum("delta").alias("delta"))  # all changes of an instant count at once
    edges = edges.withColumn("minute", F.date_trunc("minute", "t")).withColumn("day", F.to_date("t"))
    w_in = (Window.partitionBy("minute").orderBy("t")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    minutes = (edges.withColumn("run", F.sum("delta").over(w_in))
               .groupBy("minute", "day")
               .agg(F.max("run").alias("max_run"), F.sum("delta").alias("net"),
                    F.sum(F.when(F.col("t") == F.col("day").cast("timestamp_ntz"), F.col("delta"))
                          .otherwise(0)).alias("at_midnight")))
    w_day = Window.partitionBy("day").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = minutes.withColumn("before_in_day", F.coalesce(F.sum("net").over(w_day), F.lit(0)))
    per_day = minutes.groupBy("day").agg(
        F.sum("net").alias("net"), F.sum("at_midnight").alias("at_midnight"),
        F.max(F.col("before_in_day") + F.col("max_run")).alias("peak_in_day"))
    spine = _day_spine(per_day).join(per_day, "day", "left")
    w_cal = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    spine = spine.withColumn("open", F.coalesce(F.sum("net").over(w_cal), F.lit(0)))
    at_start = F.col("open") + F.coalesce(F.col("at_midnight"), F.lit(0))
    peak = F.greatest(at_start, F.coalesce(F.col("open") + F.col("peak_in_day"), at_start))
    return (spine.select("day", peak.cast("bigint").alias("peak_sessions"))
            .filter(F.col("peak_sessions") > 0))


def approx_dau(sessions: DataFrame, lg_k: int = 14) -> DataFrame:
    """Daily active users from HyperLogLog sketches (about 0.8% standard error at lg_k 14)."""
    return (session_rows(sessions, dedupe=False).groupBy(F.col("day").alias("converted_date"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("double").alias("dau_estimate")))


def daily_user_sketches(sessions: DataFrame, lg_k: int = 14) -> DataFrame:
    """One mergeable distinct-user sketch per day, for rolling up to any period."""
    return (session_rows(sessions, dedupe=False).groupBy("day")
            .agg(F.hll_sketch_agg("user_id", lg_k).alias("users_sketch")))


def approx_mau(sessions: DataFrame, lg_k: int = 14) -> DataFrame:
    """Monthly active users by merging the daily distinct-user sketches of each month."""
    daily = daily_user_sketches(sessions, lg_k)
    return (daily.groupBy(F.trunc("day", "month").alias("session_month"))
            .agg(F.hll_sketch_estimate(F.hll_union_agg("users_sketch")).cast("double").alias("mau_estimate")))


def approx_session_quantiles(sessions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90, p99 of session minutes per game (rank error about n / accuracy)."""
    q = F.percentile_approx(session_minutes(), [0.5, 0.9, 0.99], accuracy)
    return (_games(sessions).filter(session_minutes().isNotNull())
            .groupBy("game_played").agg(q.alias("q"))
            .select("game_played", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def session_length_histogram(sessions: DataFrame, bins: int = 20) -> DataFrame:
    """Per game, counts of session lengths in ``bins`` equal-width bins between its shortest and longest.

    Lengths are binned in whole microseconds with integer arithmetic, so a
    length on a bin edge always lands in the upper bin and the longest in the
    last; a game whose sessions all last equally long has everything in bin 1.
    Only sessions with an end not before their start count.
    """
    valid = F.col("session_end").isNotNull() & (F.col("session_end") >= F.col("session_start"))
    g = (_games(sessions).filter(valid)
         .withColumn("us", F.timestamp_diff("MICROSECOND", F.col("session_start"), F.col("session_end")))
         .groupBy("game_played", "us").agg(F.count("*").alias("sessions")))  # games are few, so counted before the join
    ranges = g.groupBy("game_played").agg(F.min("us").alias("lo_us"), F.max("us").alias("hi_us"))
    b = F.when(F.col("hi_us") == F.col("lo_us"), 1).otherwise(
        F.least(F.expr(f"(us - lo_us) * {bins} div (hi_us - lo_us)") + 1, F.lit(bins)))
    counted = (g.join(ranges, "game_played").groupBy("game_played", b.cast("int").alias("bin"))
               .agg(F.sum("sessions").alias("n")))
    grid = ranges.select("game_played", "lo_us", "hi_us", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    width = (F.col("hi_us") - F.col("lo_us")) / F.lit(float(bins))
    return (grid.join(counted, ["game_played", "bin"], "left")
            .select("game_played", "bin",
                    ((F.col("lo_us") + (F.col("bin") - 1) * width) / F.lit(60_000_000.0)).alias("lo_minutes"),
                    ((F.col("lo_us") + F.col("bin") * width) / F.lit(60_000_000.0)).alias("hi_minutes"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


# --- DuckDB check statements ---------------------------------------------------

_S = with_ctes(SESSIONS_CTE)

DAU_SQL = _S + """
SELECT day AS converted_date, count(DISTINCT user_id) AS dau FROM s_base GROUP BY day"""

MAU_SQL = _S + """
SELECT CAST(date_trunc('month', day) AS DATE) AS session_month, count(DISTINCT user_id) AS mau
FROM s_base GROUP BY 1"""

STICKINESS_SQL = _S + """,
d AS (SELECT CAST(date_trunc('month', day) AS DATE) AS m, day, count(DISTINCT user_id) AS dau
      FROM s_base GROUP BY 1, 2),
a AS (SELECT m, sum(dau) AS total, count(*) AS days FROM d GROUP BY m),
mm AS (SELECT CAST(date_trunc('month', day) AS DATE) AS m, count(DISTINCT user_id) AS mau
       FROM s_base GROUP BY 1),
r AS (SELECT a.m, """ + round_div("a.total", "a.days", 2) + """ AS avg_dau, mm.mau
      FROM a JOIN mm USING (m))
SELECT m AS session_month, avg_dau AS avg_dau_per_month, mau,
       """ + round_div("avg_dau", "mau", 5, num_scale=2) + """ AS dau_mau_stickiness
FROM r"""

_GAMES = _S + f""",
g AS (SELECT *, lower({clean('game_played')}) AS game,
             CASE WHEN session_end IS NOT NULL AND session_end >= session_start
                  THEN epoch_us(session_end) - epoch_us(session_start) END / 60000000.0 AS minutes
      FROM s_base)"""

AVG_SESSION_MINUTES_SQL = _GAMES + """
SELECT game AS game_played, avg(minutes) AS session_durability
FROM g WHERE game IS NOT NULL AND minutes IS NOT NULL GROUP BY game"""

TOP_GAMES_SQL = _GAMES + """
SELECT game AS game_played, sum(revenue) AS sum_revenue FROM g WHERE game IS NOT NULL
GROUP BY game ORDER BY sum_revenue DESC NULLS LAST, game_played LIMIT 5"""

GAME_KPIS_SQL = _GAMES + """
SELECT game AS game_played, count(*) AS sessions, count(DISTINCT user_id) AS players,
       sum(minutes) AS total_minutes, avg(minutes) AS avg_minutes,
       CAST(coalesce(sum(revenue), 0) AS DECIMAL(22,2)) AS revenue,
       coalesce(sum(revenue), 0) / count(DISTINCT user_id) AS revenue_per_player
FROM g WHERE game IS NOT NULL GROUP BY game"""

_SPINE = _S + """,
daily AS (SELECT day, sum(revenue) AS revenue, count(DISTINCT user_id) AS dau FROM s_base GROUP BY day),
spine AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM daily)"""

ROLLING_REVENUE_SQL = _SPINE + """
SELECT s.day AS revenue_day,
       CAST((SELECT coalesce(sum(d.revenue), 0) FROM daily d WHERE d.day BETWEEN s.day - 6 AND s.day)
            AS DECIMAL(22,2)) AS rolling_revenue
FROM spine s"""

KPI_TREND_SQL = _SPINE + """
SELECT s.day AS date, CAST(coalesce(d.dau, 0) AS BIGINT) AS dau,
       CAST(coalesce(d.revenue, 0) AS DECIMAL(22,2)) AS revenue,
       CAST((SELECT coalesce(sum(x.revenue), 0) FROM daily x WHERE x.day BETWEEN s.day - 6 AND s.day)
            AS DECIMAL(22,2)) AS rolling_revenue
FROM spine s LEFT JOIN daily d ON d.day = s.day"""

REVENUE_ANOMALIES_SQL = _S + """,
daily AS (SELECT day, sum(revenue) AS r FROM s_base GROUP BY day HAVING sum(revenue) IS NOT NULL),
st AS (SELECT avg(CAST(r AS DOUBLE)) AS mu, stddev_pop(CAST(r AS DOUBLE)) AS sd FROM daily)
SELECT day AS date, r AS daily_revenue, mu AS avg_revenue, sd AS sigma, (CAST(r AS DOUBLE) - mu) / sd AS z_score
FROM daily, st WHERE sd <> 0 AND abs((CAST(r AS DOUBLE) - mu) / sd) >= 3"""

REVENUE_ANOMALIES_BY_GAME_SQL = _GAMES + """,
daily AS (SELECT game, day, sum(revenue) AS r FROM g WHERE game IS NOT NULL GROUP BY game, day
          HAVING sum(revenue) IS NOT NULL),
st AS (SELECT game, avg(CAST(r AS DOUBLE)) AS mu, stddev_pop(CAST(r AS DOUBLE)) AS sd FROM daily GROUP BY game)
SELECT d.game AS game_played, d.day AS date, d.r AS daily_revenue, st.mu AS avg_revenue, st.sd AS sigma,
       (CAST(d.r AS DOUBLE) - st.mu) / st.sd AS z_score
FROM daily d JOIN st USING (game)
WHERE st.sd <> 0 AND abs((CAST(d.r AS DOUBLE) - st.mu) / st.sd) >= 3"""

PEAK_CONCURRENCY_SQL = _S + """,
v AS (SELECT session_start, session_end FROM s_base
      WHERE session_end IS NOT NULL AND session_end >= session_start),
ev AS (SELECT t, sum(delta) AS delta
       FROM (SELECT session_start AS t, 1 AS delta FROM v UNION ALL SELECT session_end, -1 FROM v) GROUP BY t),
run AS (SELECT t, sum(delta) OVER (ORDER BY t ROWS UNBOUNDED PRECEDING) AS n FROM ev),
days AS (SELECT CAST(unnest(generate_series(CAST(min(t) AS DATE), CAST(max(t) AS DATE), INTERVAL 1 DAY)) AS DATE) AS day
         FROM ev),
at_midnight AS (SELECT d.day, (SELECT coalesce(sum(delta), 0) FROM ev WHERE ev.t <= CAST(d.day AS TIMESTAMP)) AS n
                FROM days d),
inside AS (SELECT CAST(t AS DATE) AS day, max(n) AS n FROM run GROUP BY 1),
peak AS (SELECT m.day, greatest(m.n, coalesce(i.n, m.n)) AS n FROM at_midnight m LEFT JOIN inside i USING (day))
SELECT day, CAST(n AS BIGINT) AS peak_sessions FROM peak WHERE n > 0"""

SESSION_LENGTH_HISTOGRAM_SQL = _GAMES + """,
v AS (SELECT game, epoch_us(session_end) - epoch_us(session_start) AS us FROM g
      WHERE game IS NOT NULL AND session_end IS NOT NULL AND session_end >= session_start),
r AS (SELECT game, min(us) AS lo, max(us) AS hi FROM v GROUP BY game),
b AS (SELECT v.game, CASE WHEN r.hi = r.lo THEN 1 ELSE least((v.us - r.lo) * 20 // (r.hi - r.lo) + 1, 20) END AS bin,
             count(*) AS n FROM v JOIN r USING (game) GROUP BY 1, 2),
grid AS (SELECT r.*, CAST(unnest(range(1, 21)) AS INTEGER) AS bin FROM r)
SELECT grid.game AS game_played, grid.bin, (grid.lo + (grid.bin - 1) * ((grid.hi - grid.lo) / 20.0)) / 60000000.0 AS lo_minutes,
       (grid.lo + grid.bin * ((grid.hi - grid.lo) / 20.0)) / 60000000.0 AS hi_minutes, CAST(coalesce(b.n, 0) AS BIGINT) AS n
FROM grid LEFT JOIN b USING (game, bin)"""
