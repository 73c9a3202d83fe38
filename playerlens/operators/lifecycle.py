"""Player lifecycle: acquisition, first deposit, retention, funnels, churn.

Per-player facts (first session, first deposit, last session) are aggregated
from the fact tables before they meet the player table, so a very active
account is a single row in every join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerlens.functions.numeric import minutes_between, ratio, rounded_percent, rounded_ratio
from playerlens.operators.cleaning import canonical_players, event_rows, session_rows
from playerlens.operators.ranking import exact_quantiles, stored
from playerlens.operators.sqltext import EVENTS_CTE, PLAYERS_CTE, SESSIONS_CTE, round_div, with_ctes

RETENTION_DAYS = (1, 7, 30)


def daily_registrations(players: DataFrame) -> DataFrame:
    """New players per registration day, newest first."""
    return (canonical_players(players).filter(F.col("registration_date").isNotNull())
            .groupBy("registration_date").agg(F.count("*").alias("new_users"))
            .orderBy(F.col("registration_date").desc()))


def top_countries(players: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` countries with the most players; ties by country code point order."""
    return (canonical_players(players).filter(F.col("country").isNotNull())
            .groupBy("country").agg(F.count("*").alias("count_user"))
            .orderBy(F.col("count_user").desc(), F.col("country").asc())
            .limit(n))


def _first_event_day(events: DataFrame, event_type: str, name: str) -> DataFrame:
    return (event_rows(events).filter(F.col("event_type") == event_type)
            .groupBy("user_id").agg(F.min("day").alias(name)))


def time_to_first_deposit(players: DataFrame, events: DataFrame) -> DataFrame:
    """Every player's first deposit date and the days from registration to it."""
    first = _first_event_day(events, "deposit", "first_deposit_date")
    return (canonical_players(players).select("user_id", "registration_date")
            .join(first, "user_id", "left")
            .select("user_id", "registration_date", "first_deposit_date",
                    F.datediff("first_deposit_date", "registration_date")
                    .alias("days_from_registration_to_dep")))


def deposit_conversion(players: DataFrame, events: DataFrame, days: int = 7,
                       by: str = "source") -> DataFrame:
    """Per ``by`` value, the share of players whose first deposit came under ``days`` after registering.

    Deposits before registration count as converted; a group without any
    conversion reports null, not 0.
    """
    first = _first_event_day(events, "deposit", "first_deposit_date")
    per_user = (canonical_players(players).join(first, "user_id", "left")
                .withColumn("gap", F.datediff("first_deposit_date", "registration_date")))
    agg = per_user.groupBy(by).agg(
        F.count("*").alias("user_count"),
        F.sum(F.when(F.col("gap") < days, 1)).cast("bigint").alias("days_dep"))
    return agg.withColumn("conversion_7_days", rounded_ratio(F.col("days_dep"), F.col("user_count"), 5))


def _retention_hits(players: DataFrame, sessions: DataFrame, days=RETENTION_DAYS) -> DataFrame:
    """Players with a registration date, with one 0/1 flag per day offset in ``days``."""
    ud = session_rows(sessions, dedupe=False).select("user_id", "day").distinct()
    cohort = canonical_players(players).filter(F.col("registration_date").isNotNull())
    offsets = (ud.join(cohort.select("user_id", "registration_date"), "user_id")
               .withColumn("d", F.datediff("day", "registration_date"))
               .filter(F.col("d").isin(*days))
               .groupBy("user_id")
               .agg(*[F.max(F.when(F.col("d") == n, 1).otherwise(0)).alias(f"hit_{n}") for n in days]))
    return (cohort.join(offsets, "user_id", "left")
            .fillna(0, subset=[f"hit_{n}" for n in days]))


def cohort_retention(players: DataFrame, sessions: DataFrame, days=RETENTION_DAYS) -> DataFrame:
    """Per registration day, the share of the cohort with a session exactly N days later (2 places)."""
    hits = _retention_hits(players, sessions, days)
    agg = hits.groupBy("registration_date").agg(
        F.count("*").alias("size"), *[F.sum(f"hit_{n}").alias(f"n_{n}") for n in days])
    return agg.select("registration_date", *[
        rounded_ratio(F.col(f"n_{n}"), F.col("size"), 2).alias(f"coh_ret_d{n}") for n in days])


def retention_by_segment(players: DataFrame, sessions: DataFrame, days=RETENTION_DAYS) -> DataFrame:
    """Day-N retention per (source, device), unrounded."""
    hits = _retention_hits(players, sessions, days)
    agg = hits.groupBy("source", "device").agg(
        F.count("*").alias("cohort_size"), *[F.sum(f"hit_{n}").alias(f"n_{n}") for n in days])
    return agg.select("source", "device", "cohort_size", *[
        ratio(F.col(f"n_{n}"), F.col("cohort_size")).alias(f"ret_d{n}") for n in days])


def weekly_retention(players: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per weekly cohort (Monday) and week of life, the share of the cohort with a session."""
    cohort = (canonical_players(players).filter(F.col("registration_date").isNotNull())
              .select("user_id", "registration_date",
                      F.trunc("registration_date", "week").alias("cohort_week")))
    sizes = cohort.groupBy("cohort_week").agg(F.count("*").alias("cohort_size"))
    ud = session_rows(sessions, dedupe=False).select("user_id", "day").distinct()
    weeks = (ud.join(cohort, "user_id")
             .withColumn("d", F.datediff("day", "registration_date"))
             .filter(F.col("d") >= 0)
             .groupBy("cohort_week", F.floor(F.col("d") / 7).cast("int").alias("life_week"))
             .agg(F.count_distinct("user_id").alias("active_users")))
    return (weeks.join(sizes, "cohort_week")
            .select("cohort_week", "life_week", "cohort_size", "active_users",
                    ratio(F.col("active_users"), F.col("cohort_size")).alias("retention")))


def user_milestones(players: DataFrame, sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Every player's first session day, first purchase day and days to first purchase."""
    first_session = (session_rows(sessions, dedupe=False).groupBy("user_id")
                     .agg(F.min("day").alias("first_session_date")))
    first_purchase = _first_event_day(events, "purchase", "first_purchase_date")
    return (canonical_players(players).select("user_id", "registration_date")
            .join(first_session, "user_id", "left")
            .join(first_purchase, "user_id", "left")
            .select("user_id", "first_session_date", "first_purchase_date",
                    F.datediff("first_purchase_date", "registration_date").alias("days_to_first_purchase")))


def _first_times(players: DataFrame, sessions: DataFrame, events: DataFrame) -> DataFrame:
    first_session = (session_rows(sessions, dedupe=False).groupBy("user_id")
                     .agg(F.min("session_start").alias("first_session")))
    purchase_times = (event_rows(events).filter(F.col("event_type") == "purchase")
                      .groupBy("user_id").agg(F.min("event_time").alias("first_purchase"),
                                              F.max("event_time").alias("last_purchase")))
    return (canonical_players(players)
            .join(first_session, "user_id", "left")
            .join(purchase_times, "user_id", "left"))


def funnel_summary(players: DataFrame, sessions: DataFrame, events: DataFrame) -> DataFrame:
    """One row: registration -> first session -> first purchase, step rates and median gaps.

    Steps are not ordered: a purchase before the first session gives a negative
    gap, and purchasers without a session still count at the second step.
    Medians are exact, from a distributed rank rather than one task holding
    every player's gap.
    """
    per_user = stored(_first_times(players, sessions, events).select(
        "user_id", "registration_date", "first_session", "first_purchase",
        minutes_between(F.col("registration_date").cast("timestamp_ntz"), F.col("first_session")).alias("gap1"),
        minutes_between(F.col("first_session"), F.col("first_purchase")).alias("gap2")))
    counts = per_user.agg(
        F.count("registration_date").alias("registered"),
        F.count("first_session").alias("with_session"),
        F.count("first_purchase").alias("with_purchase"))
    med1 = exact_quantiles(per_user, "gap1", [0.5], tiebreak="user_id").select(F.col("q_0").alias("m1"))
    med2 = exact_quantiles(per_user, "gap2", [0.5], tiebreak="user_id").select(F.col("q_0").alias("m2"))
    one = counts.crossJoin(F.broadcast(med1)).crossJoin(F.broadcast(med2))
    return one.select(
        F.round(F.col("m1").cast("decimal(38,10)"), 2).cast("double").alias("median_registration__first_session_minutes"),
        rounded_percent(F.col("with_session"), F.col("registered"), scale=0).alias(
            "percent_from_registration_to_first_session"),
        F.round(F.col("m2").cast("decimal(38,10)"), 2).cast("double").alias("median_first_session__first_purchase_minutes"),
        rounded_percent(F.col("with_purchase"), F.col("with_session"), scale=0).alias(
            "percent_from_first_session_to_first_purchase"))


def funnel_by_source(players: DataFrame, sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Ordered funnel per source: registered, played, purchased at or after the first session."""
    per_user = _first_times(players, sessions, events)
    bought_after = F.col("first_session").isNotNull() & (F.col("last_purchase") >= F.col("first_session"))
    agg = per_user.groupBy("source").agg(
        F.count("*").alias("registered"),
        F.count("first_session").alias("with_session"),
        F.count_if(bought_after).alias("with_purchase"))
    return agg.select("source", "registered", "with_session", "with_purchase",
                      ratio(F.col("with_session"), F.col("registered")).alias("session_rate"),
                      ratio(F.col("with_purchase"), F.col("with_session")).alias("purchase_rate"))


def churned_users(sessions: DataFrame, days: int = 14) -> DataFrame:
    """Players whose last session day is more than ``days`` before the last day of data."""
    last = session_rows(sessions, dedupe=False).groupBy("user_id").agg(F.max("day").alias("last_session"))
    end = last.agg(F.max("last_session").alias("data_end"))
    return (last.crossJoin(F.broadcast(end))
            .filter(F.date_add("last_session", days) < F.col("data_end"))
            .select("user_id", "last_session"))


def growth_accounting(sessions: DataFrame) -> DataFrame:
    """Active players of every month as new, retained or returned, and how many of the month before were lost.

    A player's months are gathered in one short array, which the calendar bounds
    however many sessions there are.
    """
    players = session_rows(sessions, dedupe=False).groupBy("user_id").agg(
        F.array_sort(F.collect_set(F.trunc("day", "month"))).alias("months"))
    near = lambda i: F.get(F.col("months"), i)
    next_month = lambda m: F.add_months(m, 1)

    def changes(m: F.Column, i: F.Column) -> F.Column:
        came_back = F.when(i == 0, "new_players").when(next_month(near(i - 1)) == m, "retained").otherwise("returned")
        left = F.when(F.coalesce(near(i + 1) == next_month(m), F.lit(False)), None).otherwise("churned")
        return F.array(F.struct(m.alias("month"), came_back.alias("change")), F.struct(next_month(m).alias("month"), left.alias("change")))

    moves = players.select(F.inline(F.flatten(F.transform("months", changes)))).filter("change is not null")
    kinds = ("new_players", "retained", "returned", "churned")
    counts = moves.groupBy("month").agg(*[F.count_if(F.col("change") == k).alias(k) for k in kinds])
    bounds = counts.filter("new_players + retained + returned > 0").agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    months = bounds.filter("lo is not null").select(F.explode(F.expr("sequence(lo, hi, interval 1 month)")).alias("month"))
    filled = months.join(counts, "month", "left").fillna(0)
    return filled.select("month", (F.col("new_players") + F.col("retained") + F.col("returned")).alias("active"), *kinds)


# --- DuckDB check statements ---------------------------------------------------

_P = with_ctes(PLAYERS_CTE)
_PE = with_ctes(PLAYERS_CTE, EVENTS_CTE)
_PS = with_ctes(PLAYERS_CTE, SESSIONS_CTE)
_PSE = with_ctes(PLAYERS_CTE, SESSIONS_CTE, EVENTS_CTE)

DAILY_REGISTRATIONS_SQL = _P + """
SELECT registration_date, count(*) AS new_users FROM p_clean WHERE registration_date IS NOT NULL
GROUP BY registration_date"""

TOP_COUNTRIES_SQL = _P + """
SELECT country, count(*) AS count_user FROM p_clean WHERE country IS NOT NULL
GROUP BY country ORDER BY count_user DESC, country LIMIT 10"""

TIME_TO_FIRST_DEPOSIT_SQL = _PE + """,
f AS (SELECT user_id, min(day) AS first_deposit_date FROM e_base WHERE event_type = 'deposit' GROUP BY user_id)
SELECT p.user_id, p.registration_date, f.first_deposit_date,
       CAST(f.first_deposit_date - p.registration_date AS INTEGER) AS days_from_registration_to_dep
FROM p_clean p LEFT JOIN f USING (user_id)"""

DEPOSIT_CONVERSION_SQL = _PE + """,
f AS (SELECT user_id, min(day) AS fd FROM e_base WHERE event_type = 'deposit' GROUP BY user_id),
u AS (SELECT p.source, f.fd - p.registration_date AS gap FROM p_clean p LEFT JOIN f USING (user_id)),
a AS (SELECT source, count(*) AS user_count,
             CAST(sum(CASE WHEN gap < 7 THEN 1 END) AS BIGINT) AS days_dep FROM u GROUP BY source)
SELECT source, user_count, days_dep, """ + round_div("days_dep", "user_count", 5) + """ AS conversion_7_days FROM a"""

_HITS = _PS + """,
ud AS (SELECT DISTINCT user_id, day FROM s_base),
c AS (SELECT * FROM p_clean WHERE registration_date IS NOT NULL),
h AS (SELECT c.user_id, c.registration_date, c.source, c.device,
             max(CASE WHEN ud.day = c.registration_date + 1 THEN 1 ELSE 0 END) AS h1,
             max(CASE WHEN ud.day = c.registration_date + 7 THEN 1 ELSE 0 END) AS h7,
             max(CASE WHEN ud.day = c.registration_date + 30 THEN 1 ELSE 0 END) AS h30
      FROM c LEFT JOIN ud ON ud.user_id = c.user_id
      GROUP BY c.user_id, c.registration_date, c.source, c.device)"""

COHORT_RETENTION_SQL = _HITS + """,
a AS (SELECT registration_date, count(*) AS n, sum(h1) AS a1, sum(h7) AS a7, sum(h30) AS a30
      FROM h GROUP BY registration_date)
SELECT registration_date, """ + round_div("a1", "n", 2) + " AS coh_ret_d1, " + round_div("a7", "n", 2) + \
    " AS coh_ret_d7, " + round_div("a30", "n", 2) + " AS coh_ret_d30 FROM a"

RETENTION_BY_SEGMENT_SQL = _HITS + """
SELECT source, device, count(*) AS cohort_size, sum(h1) / count(*) AS ret_d1, sum(h7) / count(*) AS ret_d7,
       sum(h30) / count(*) AS ret_d30
FROM h GROUP BY source, device"""

WEEKLY_RETENTION_SQL = _PS + """,
c AS (SELECT user_id, registration_date, CAST(date_trunc('week', registration_date) AS DATE) AS cw
      FROM p_clean WHERE registration_date IS NOT NULL),
sz AS (SELECT cw, count(*) AS cohort_size FROM c GROUP BY cw),
w AS (SELECT c.cw, CAST(floor((s.day - c.registration_date) / 7) AS INTEGER) AS life_week,
             count(DISTINCT c.user_id) AS active_users
      FROM c JOIN (SELECT DISTINCT user_id, day FROM s_base) s USING (user_id)
      WHERE s.day >= c.registration_date GROUP BY 1, 2)
SELECT w.cw AS cohort_week, life_week, cohort_size, active_users, active_users / cohort_size AS retention
FROM w JOIN sz USING (cw)"""

USER_MILESTONES_SQL = _PSE + """,
fs AS (SELECT user_id, min(day) AS d FROM s_base GROUP BY user_id),
fp AS (SELECT user_id, min(day) AS d FROM e_base WHERE event_type = 'purchase' GROUP BY user_id)
SELECT p.user_id, fs.d AS first_session_date, fp.d AS first_purchase_date,
       CAST(fp.d - p.registration_date AS INTEGER) AS days_to_first_purchase
FROM p_clean p LEFT JOIN fs USING (user_id) LEFT JOIN fp USING (user_id)"""

_FIRST = _PSE + """,
fs AS (SELECT user_id, min(session_start) AS first_session FROM s_base GROUP BY user_id),
fp AS (SELECT user_id, min(event_time) AS first_purchase, max(event_time) AS last_purchase
       FROM e_base WHERE event_type = 'purchase' GROUP BY user_id),
u AS (SELECT p.*, fs.first_session, fp.first_purchase, fp.last_purchase
      FROM p_clean p LEFT JOIN fs USING (user_id) LEFT JOIN fp USING (user_id))"""

FUNNEL_SUMMARY_SQL = _FIRST + """,
g AS (SELECT (epoch_us(first_session) - epoch_us(CAST(registration_date AS TIMESTAMP))) / 60000000.0 AS gap1,
             (epoch_us(first_purchase) - epoch_us(first_session)) / 60000000.0 AS gap2,
             registration_date, first_session, first_purchase FROM u),
a AS (SELECT quantile_cont(gap1, 0.5) AS m1, quantile_cont(gap2, 0.5) AS m2,
             count(registration_date) AS reg, count(first_session) AS ses, count(first_purchase) AS pur FROM g)
SELECT round(m1, 2) AS median_registration__first_session_minutes,
       """ + round_div("ses", "reg", 2, times=100) + """ AS percent_from_registration_to_first_session,
       round(m2, 2) AS median_first_session__first_purchase_minutes,
       """ + round_div("pur", "ses", 2, times=100) + """ AS percent_from_first_session_to_first_purchase
FROM a"""

FUNNEL_BY_SOURCE_SQL = _FIRST + """
SELECT source, count(*) AS registered, count(first_session) AS with_session,
       count(*) FILTER (WHERE last_purchase >= first_session) AS with_purchase,
       count(first_session) / count(*) AS session_rate,
       CASE WHEN count(first_session) > 0 THEN
            (count(*) FILTER (WHERE last_purchase >= first_session)) / count(first_session) END AS purchase_rate
FROM u GROUP BY source"""

CHURNED_USERS_SQL = with_ctes(SESSIONS_CTE) + """,
l AS (SELECT user_id, max(day) AS last_session FROM s_base GROUP BY user_id)
SELECT user_id, last_session FROM l WHERE last_session + 14 < (SELECT max(day) FROM s_base)"""

GROWTH_ACCOUNTING_SQL = with_ctes(SESSIONS_CTE) + """,
m AS (SELECT DISTINCT user_id, date_trunc('month', day) AS month FROM s_base),
f AS (SELECT user_id, min(month) AS first FROM m GROUP BY 1),
g AS (SELECT CAST(unnest(generate_series((SELECT min(month) FROM m), (SELECT max(month) FROM m), INTERVAL 1 MONTH)) AS DATE) AS month)
SELECT g.month,
       (SELECT count(*) FROM m WHERE m.month = g.month) AS active,
       (SELECT count(*) FROM f WHERE f.first = g.month) AS new_players,
       (SELECT count(*) FROM m JOIN m p USING (user_id) WHERE m.month = g.month AND p.month = g.month - INTERVAL 1 MONTH) AS retained,
       (SELECT count(*) FROM m JOIN f USING (user_id) WHERE m.month = g.month AND f.first < g.month AND NOT EXISTS (
          SELECT 1 FROM m p WHERE p.user_id = m.user_id AND p.month = g.month - INTERVAL 1 MONTH)) AS returned,
       (SELECT count(*) FROM m p WHERE p.month = g.month - INTERVAL 1 MONTH AND NOT EXISTS (
          SELECT 1 FROM m WHERE m.user_id = p.user_id AND m.month = g.month)) AS churned
FROM g"""
