"""Money: payers, ARPPU, ARPDAU, revenue mix, lifetime value, KPI tables.

Two money measures exist: ``play_sessions.revenue`` is net platform revenue
(it may be negative) and ``wallet_events.amount`` is the wallet movement of a
deposit, purchase, bonus or redeem. Fact rows are reduced to per-(user, day)
or per-day aggregates before any join, which keeps joins small and makes a
hot account one row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from playerlens.functions.numeric import ratio, rounded_percent, rounded_ratio
from playerlens.operators.cleaning import canonical_players, earliest_deliveries, event_rows, purchases, session_rows
from playerlens.operators.sqltext import EVENTS_CTE, PLAYERS_CTE, SESSIONS_CTE, round_div, with_ctes

MONEY = DecimalType(22, 2)


def _zero() -> F.Column:
    return F.lit(0).cast(MONEY)


def daily_event_counts(events: DataFrame) -> DataFrame:
    """Events per type and calendar day; unknown types count under their own name."""
    return (event_rows(events).filter(F.col("event_type").isNotNull())
            .groupBy("event_type", F.col("day").alias("event_date"))
            .agg(F.count("*").alias("count_event_type"))
            .orderBy("event_date", "event_type"))


def paying_users(events: DataFrame, types=("purchase", "deposit")) -> DataFrame:
    """One row: distinct players with any event of ``types`` over all time."""
    return (event_rows(events).filter(F.col("event_type").isin(*types))
            .agg(F.count_distinct("user_id").alias("count")))


def recent_big_spenders(events: DataFrame, days: int = 7, min_amount: float = 100) -> DataFrame:
    """Players whose purchases since midnight ``days`` days before the last event date reach ``min_amount``.

    The anchor is the latest event date of any type; there is no upper bound,
    so the window spans ``days + 1`` calendar dates.
    """
    ev = event_rows(events)
    anchor = ev.agg(F.max("day").alias("anchor"))
    window = (ev.filter(F.col("event_type") == "purchase")
              .crossJoin(F.broadcast(anchor))
              .filter(F.col("day") >= F.date_sub("anchor", days)))
    return (window.groupBy("user_id").agg(F.sum("amount").alias("sum_amount"))
            .filter(F.col("sum_amount") >= F.lit(min_amount).cast(MONEY)))


def _daily_active(sessions: DataFrame) -> DataFrame:
    return (session_rows(sessions, dedupe=False).groupBy(F.col("day").alias("converted_date"))
            .agg(F.count_distinct("user_id").alias("count_dau")))


def payer_conversion(sessions: DataFrame, events: DataFrame, active_only: bool = False) -> DataFrame:
    """Per active day: distinct purchasers that day / DAU, 5 places.

    By default every purchaser of the day counts, so the ratio can exceed 1;
    with ``active_only`` only purchasers who also had a session that day count.
    """
    buying = purchases(events).select("user_id", "day").distinct()
    if active_only:
        active = session_rows(sessions, dedupe=False).select("user_id", "day").distinct()
        buying = buying.join(active, ["user_id", "day"], "left_semi")
    buyers = (buying.groupBy(F.col("day").alias("converted_date"))
              .agg(F.count("*").alias("purchase_users")))
    return (_daily_active(sessions).join(buyers, "converted_date", "left")
            .select("converted_date", "count_dau", "purchase_users",
                    rounded_ratio(F.coalesce(F.col("purchase_users"), F.lit(0)), F.col("count_dau"), 5)
                    .alias("payer_conversion")))


def arppu(events: DataFrame) -> DataFrame:
    """Monthly purchase total / distinct purchasers, 5 places."""
    agg = (purchases(events).groupBy(F.trunc("day", "month").alias("event_month"))
           .agg(F.count_distinct("user_id").alias("purchase_users"),
                F.sum("amount").alias("purchase_amount")))
    return agg.withColumn("arppu", rounded_ratio(F.col("purchase_amount"), F.col("purchase_users"), 5,
                                                 num_scale=2))


def arpdau(sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Per active day: purchase total / DAU, 2 places; null on days without purchases."""
    spend = (purchases(events).groupBy(F.col("day").alias("converted_date"))
             .agg(F.sum("amount").alias("purchase_amount")))
    return (_daily_active(sessions).join(spend, "converted_date", "left")
            .select("converted_date", "purchase_amount", "count_dau",
                    rounded_ratio(F.col("purchase_amount"), F.col("count_dau"), 2, num_scale=2).alias("arpdau"))
            .orderBy("converted_date"))


def revenue_mix(players: DataFrame, sessions: DataFrame, by=("source", "device")) -> DataFrame:
    """Revenue per segment and month, its share of the month and the segment's share of all revenue."""
    by = list(by)
    per_user = (session_rows(sessions).groupBy("user_id", F.trunc("day", "month").alias("session_month"))
                .agg(F.sum("revenue").alias("revenue")))
    attrs = canonical_players(players).select("user_id", *by)
    seg = (per_user.join(attrs, "user_id", "left")
           .groupBy(*by, "session_month").agg(F.sum("revenue").cast(MONEY).alias("revenue")))
    month_total = F.sum("revenue").over(Window.partitionBy("session_month"))
    seg_total = F.sum("revenue").over(Window.partitionBy(*by))
    all_total = F.sum("revenue").over(Window.partitionBy())
    return seg.select(*by, "session_month", "revenue",
                      rounded_percent(F.col("revenue"), month_total).alias("percent_revenue_by_month"),
                      rounded_percent(seg_total, all_total).alias("percent_all_revenue"))


def _purchase_user_days(events: DataFrame) -> DataFrame:
    """Purchases per (user, day): amount sum (null if all null) and count."""
    return purchases(events).groupBy("user_id", "day").agg(
        F.sum("amount").alias("amount"), F.count("*").alias("purchases"))


def cohort_ltv(players: DataFrame, events: DataFrame, days: int = 30, denominator: str = "payers") -> DataFrame:
    """Per registration cohort: purchases dated before registration + ``days``, per paying player.

    ``denominator="cohort"`` divides by the whole cohort instead (``count_users``
    is then the cohort size); cohorts without qualifying purchases still drop out.
    """
    cohort = canonical_players(players).filter(F.col("registration_date").isNotNull()) \
        .select("user_id", "registration_date")
    hits = (_purchase_user_days(events).join(cohort, "user_id")
            .filter(F.col("day") < F.date_add("registration_date", days)))
    agg = hits.groupBy("registration_date").agg(
        F.sum("amount").cast(MONEY).alias("daily_amount"),
        F.count_distinct("user_id").alias("count_users"))
    if denominator == "cohort":
        sizes = cohort.groupBy("registration_date").agg(F.count("*").alias("cohort_size"))
        agg = agg.join(sizes, "registration_date").select(
            "registration_date", "daily_amount", F.col("cohort_size").alias("count_users"))
    elif denominator != "payers":
        raise ValueError("denominator must be 'payers' or 'cohort'")
    return agg.withColumn("ltv_30", rounded_ratio(F.col("daily_amount"), F.col("count_users"), 2, num_scale=2))


def cohort_ltv_curve(players: DataFrame, events: DataFrame, days: int = 30) -> DataFrame:
    """Cumulative purchase value per cohort player for each day 0..days-1 after registration."""
    cohort = canonical_players(players).filter(F.col("registration_date").isNotNull()) \
        .select("user_id", "registration_date")
    sizes = cohort.groupBy("registration_date").agg(F.count("*").alias("cohort_size"))
    daily = (_purchase_user_days(events).join(cohort, "user_id")
             .withColumn("day_n", F.datediff("day", "registration_date"))
             .filter(F.col("day_n").between(0, days - 1))
             .groupBy("registration_date", "day_n").agg(F.sum("amount").alias("amount")))
    grid = sizes.select("registration_date", "cohort_size",
                        F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("day_n"))
    w = Window.partitionBy("registration_date").orderBy("day_n").rowsBetween(Window.unboundedPreceding, 0)
    cum = F.sum(F.coalesce(F.col("amount"), _zero())).over(w).cast(MONEY)
    return (grid.join(daily, ["registration_date", "day_n"], "left")
            .select("registration_date", "day_n", "cohort_size", cum.alias("cum_amount"))
            .withColumn("ltv", ratio(F.col("cum_amount"), F.col("cohort_size"))))


def player_net_deposits(events: DataFrame) -> DataFrame:
    """Per player: deposits and redeems with counts, sums and the net amount kept."""
    ev = event_rows(events).filter(F.col("event_type").isin("deposit", "redeem"))
    dep = F.col("event_type") == "deposit"
    red = F.col("event_type") == "redeem"
    agg = ev.groupBy("user_id").agg(
        F.count_if(dep).alias("deposit_count"),
        F.coalesce(F.sum(F.when(dep, F.col("amount"))), _zero()).cast(MONEY).alias("deposit_sum"),
        F.count_if(red).alias("redeem_count"),
        F.coalesce(F.sum(F.when(red, F.col("amount"))), _zero()).cast(MONEY).alias("redeem_sum"))
    return agg.withColumn("net_deposits", (F.col("deposit_sum") - F.col("redeem_sum")).cast(MONEY))


def rolling_user_purchases(events: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day purchase total per player on every day of the player's purchase span.

    Purchase days and the gap-free calendar rows of each player share one
    range window per player, so no join between them is needed.
    """
    daily = _purchase_user_days(events).select("user_id", "day", "amount")
    bounds = daily.groupBy("user_id").agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    spine = bounds.select("user_id", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("day"))
    rows = (spine.select("user_id", "day", F.lit(None).cast(MONEY).alias("amount"), F.lit(True).alias("_cal"))
            .unionByName(daily.withColumn("_cal", F.lit(False))))
    w = (Window.partitionBy("user_id").orderBy(F.unix_date("day"))
         .rangeBetween(-(days - 1), 0))
    return (rows.withColumn("rolling_amount", F.coalesce(F.sum("amount").over(w), _zero()).cast(MONEY))
            .filter(F.col("_cal"))
            .select("user_id", F.col("day").alias("purchase_day"), "rolling_amount"))


def _money_by(ev: DataFrame, key: F.Column) -> DataFrame:
    pur = F.col("event_type") == "purchase"
    dep = F.col("event_type") == "deposit"
    return (ev.filter(pur | dep).groupBy(key)
            .agg(F.sum(F.when(pur, F.col("amount"))).alias("purchases_sum"),
                 F.sum(F.when(dep, F.col("amount"))).alias("deposits_sum"),
                 F.count_distinct(F.when(pur, F.col("user_id"))).alias("purchase_users"),
                 F.count_distinct(F.when(dep, F.col("user_id"))).alias("depositors")))


def daily_money(events: DataFrame) -> DataFrame:
    """Per event date: purchase and deposit totals and distinct purchasers and depositors."""
    agg = _money_by(event_rows(events), F.col("day").alias("event_date"))
    return agg.select("event_date",
                      F.coalesce("purchases_sum", _zero()).cast(MONEY).alias("purchases_sum"),
                      F.coalesce("deposits_sum", _zero()).cast(MONEY).alias("deposits_sum"),
                      "purchase_users", "depositors")


def daily_kpis(sessions: DataFrame, events: DataFrame, unique: bool = False) -> DataFrame:
    """Per day with a session, deposit or purchase: DAU, money totals, net revenue, ARPDAU.

    ``unique`` inputs, such as the stored base tables, hold no copies and are not de-duplicated again.
    """
    sess = session_rows(sessions, dedupe=not unique).groupBy(F.col("day").alias("date")).agg(
        F.count_distinct("user_id").alias("dau"), F.sum("revenue").alias("revenue_sum"))
    money = _money_by(event_rows(events, dedupe=not unique), F.col("day").alias("date")).drop("purchase_users", "depositors")
    joined = sess.join(money, "date", "full")
    purchases_sum = F.coalesce("purchases_sum", _zero()).cast(MONEY)
    dau_col = F.coalesce("dau", F.lit(0)).cast("bigint")
    return joined.select(
        "date", dau_col.alias("dau"), purchases_sum.alias("purchases_sum"),
        F.coalesce("deposits_sum", _zero()).cast(MONEY).alias("deposits_sum"),
        F.coalesce("revenue_sum", _zero()).cast(MONEY).alias("revenue_sum"),
        ratio(purchases_sum, F.when(dau_col > 0, dau_col)).alias("arpdau"))


def monthly_kpis(sessions: DataFrame, events: DataFrame, unique: bool = False) -> DataFrame:
    """Per month with a session or purchase: MAU, mean DAU, stickiness, revenue, payers, ARPPU.

    ``unique`` inputs, such as the stored base tables, hold no copies and are not de-duplicated again.
    """
    sess = session_rows(sessions, dedupe=not unique).withColumn("month", F.trunc("day", "month"))
    daily = sess.groupBy("month", "day").agg(F.count_distinct("user_id").alias("dau"))
    act = daily.groupBy("month").agg(F.avg("dau").alias("avg_dau"))
    monthly = sess.groupBy("month").agg(F.count_distinct("user_id").alias("mau"),
                                        F.sum("revenue").alias("revenue"))
    pay = (purchases(events, dedupe=not unique).groupBy(F.trunc("day", "month").alias("month"))
           .agg(F.count_distinct("user_id").alias("purchase_users"), F.sum("amount").alias("purchase_amount")))
    joined = monthly.join(act, "month").join(pay, "month", "full")
    mau_col = F.coalesce("mau", F.lit(0)).cast("bigint")
    users = F.coalesce("purchase_users", F.lit(0)).cast("bigint")
    amount = F.coalesce("purchase_amount", _zero()).cast(MONEY)
    return joined.select(
        "month", mau_col.alias("mau"), "avg_dau",
        ratio(F.col("avg_dau"), F.when(mau_col > 0, mau_col)).alias("stickiness"),
        F.coalesce("revenue", _zero()).cast(MONEY).alias("revenue"),
        users.alias("purchase_users"), amount.alias("purchase_amount"),
        ratio(amount, F.when(users > 0, users)).alias("arppu"))


def weekly_kpis(sessions: DataFrame, events: DataFrame, unique: bool = False) -> DataFrame:
    """Per week (Monday) with a session or purchase: WAU, mean DAU, sessions, revenue, payers, ARPPU.

    The weekly counterpart of ``monthly_kpis``: counts and sums are 0 when
    absent, ratios unrounded and null on a zero divisor.

    ``unique`` inputs, such as the stored base tables, hold no copies and are not de-duplicated again.
    """
    sess = session_rows(sessions, dedupe=not unique).withColumn("week", F.trunc("day", "week"))
    daily = sess.groupBy("week", "day").agg(F.count_distinct("user_id").alias("dau"))
    act = daily.groupBy("week").agg(F.avg("dau").alias("avg_dau"))
    weekly = sess.groupBy("week").agg(F.count_distinct("user_id").alias("wau"), F.count("*").alias("sessions"),
                                      F.sum("revenue").alias("revenue"))
    pay = (purchases(events, dedupe=not unique).groupBy(F.trunc("day", "week").alias("week"))
           .agg(F.count_distinct("user_id").alias("purchase_users"), F.sum("amount").alias("purchase_amount")))
    joined = weekly.join(act, "week").join(pay, "week", "full")
    users = F.coalesce("purchase_users", F.lit(0)).cast("bigint")
    amount = F.coalesce("purchase_amount", _zero()).cast(MONEY)
    return joined.select(
        "week", F.coalesce("wau", F.lit(0)).cast("bigint").alias("wau"), "avg_dau",
        F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"),
        F.coalesce("revenue", _zero()).cast(MONEY).alias("revenue"),
        users.alias("purchase_users"), amount.alias("purchase_amount"),
        ratio(amount, F.when(users > 0, users)).alias("arppu"))


def country_kpis(players: DataFrame, sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Per country: active player-days per platform day, spend per active player-day, payer share."""
    ud = session_rows(sessions, dedupe=False).select("user_id", "day").distinct()
    platform_days = ud.agg(F.count_distinct("day").alias("platform_days"))
    attrs = canonical_players(players).select("user_id", "country")
    spend = _purchase_user_days(events)
    active = (ud.join(attrs, "user_id").join(spend, ["user_id", "day"], "left")
              .groupBy("country").agg(F.count("*").alias("days"),
                                      F.coalesce(F.sum("amount"), _zero()).alias("amount"),
                                      F.count("purchases").alias("payer_days")))
    return (active.crossJoin(F.broadcast(platform_days))
            .select("country",
                    ratio(F.col("days"), F.col("platform_days")).alias("avg_dau"),
                    ratio(F.col("amount"), F.col("days")).alias("arpdau"),
                    ratio(F.col("payer_days"), F.col("days")).alias("payer_conversion")))


def late_arrivals(events: DataFrame, late_after_hours: float = 1.0) -> DataFrame:
    """Per event date: events, events received more than an hour late, and the worst delay in hours."""
    ev = earliest_deliveries(events).withColumn(
        "delay_us", F.timestamp_diff("MICROSECOND", F.col("event_time"), F.col("received_at")))
    return (ev.groupBy(F.to_date("event_time").alias("event_date"))
            .agg(F.count("*").alias("events"),
                 F.count_if(F.col("delay_us") > F.lit(int(late_after_hours * 3_600_000_000))).alias("late_events"),
                 (F.max("delay_us") / F.lit(3_600_000_000.0)).alias("max_delay_hours")))


def approx_top_spenders(events: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` players with the largest purchase totals.

    Totals come from a partial-then-final aggregate per player and the top
    ``n`` from a per-partition top-k merge, so the estimate is exact and no
    stage holds more than ``n`` rows per partition beyond the aggregate.
    """
    totals = purchases(events).groupBy("user_id").agg(F.coalesce(F.sum("amount"), _zero()).alias("total"))
    return (totals.orderBy(F.col("total").desc(), F.col("user_id").asc()).limit(n)
            .select("user_id", F.col("total").cast("double").alias("total_estimate")))


# --- DuckDB check statements ---------------------------------------------------

_E = with_ctes(EVENTS_CTE)
_SE = with_ctes(SESSIONS_CTE, EVENTS_CTE)
_PE = with_ctes(PLAYERS_CTE, EVENTS_CTE)

DAILY_EVENT_COUNTS_SQL = _E + """
SELECT event_type, day AS event_date, count(*) AS count_event_type FROM e_base
WHERE event_type IS NOT NULL GROUP BY 1, 2"""

PAYING_USERS_SQL = _E + """
SELECT count(DISTINCT user_id) AS count FROM e_base WHERE event_type IN ('deposit', 'purchase')"""

RECENT_BIG_SPENDERS_SQL = _E + """
SELECT user_id, sum(amount) AS sum_amount FROM e_base
WHERE event_type = 'purchase' AND day >= (SELECT max(day) FROM e_base) - 7
GROUP BY user_id HAVING sum(amount) >= 100"""

_DAU_E = _SE + """,
d AS (SELECT day, count(DISTINCT user_id) AS count_dau FROM s_base GROUP BY day),
p AS (SELECT day, count(DISTINCT user_id) AS pu, sum(amount) AS amt FROM e_base WHERE event_type = 'purchase'
      GROUP BY day)"""

PAYER_CONVERSION_SQL = _DAU_E + """
SELECT d.day AS converted_date, d.count_dau, p.pu AS purchase_users,
       """ + round_div("coalesce(p.pu, 0)", "d.count_dau", 5) + """ AS payer_conversion
FROM d LEFT JOIN p USING (day)"""

ARPDAU_SQL = _DAU_E + """
SELECT d.day AS converted_date, p.amt AS purchase_amount, d.count_dau,
       """ + round_div("p.amt", "d.count_dau", 2, num_scale=2) + """ AS arpdau
FROM d LEFT JOIN p USING (day)"""

ARPPU_SQL = _E + """,
m AS (SELECT CAST(date_trunc('month', day) AS DATE) AS event_month, count(DISTINCT user_id) AS purchase_users,
             sum(amount) AS purchase_amount FROM e_base WHERE event_type = 'purchase' GROUP BY 1)
SELECT event_month, purchase_users, purchase_amount,
       """ + round_div("purchase_amount", "purchase_users", 5, num_scale=2) + """ AS arppu FROM m"""

REVENUE_MIX_SQL = with_ctes(PLAYERS_CTE, SESSIONS_CTE) + """,
seg AS (SELECT p.source, p.device, CAST(date_trunc('month', s.day) AS DATE) AS session_month,
               CAST(sum(s.revenue) AS DECIMAL(22,2)) AS revenue
        FROM s_base s LEFT JOIN p_clean p USING (user_id) GROUP BY 1, 2, 3),
t AS (SELECT *, sum(revenue) OVER (PARTITION BY session_month) AS mt,
             sum(revenue) OVER (PARTITION BY source, device) AS st,
             sum(revenue) OVER () AS tot FROM seg)
SELECT source, device, session_month, revenue,
       """ + round_div("revenue", "mt", 2, 2, 2, times=100) + """ AS percent_revenue_by_month,
       """ + round_div("st", "tot", 2, 2, 2, times=100) + """ AS percent_all_revenue
FROM t"""

COHORT_LTV_SQL = _PE + """,
q AS (SELECT p.registration_date, e.user_id, e.amount FROM e_base e JOIN p_clean p USING (user_id)
      WHERE e.event_type = 'purchase' AND p.registration_date IS NOT NULL AND e.day < p.registration_date + 30),
a AS (SELECT registration_date, CAST(sum(amount) AS DECIMAL(22,2)) AS daily_amount,
             count(DISTINCT user_id) AS count_users FROM q GROUP BY 1)
SELECT registration_date, daily_amount, count_users,
       """ + round_div("daily_amount", "count_users", 2, num_scale=2) + """ AS ltv_30 FROM a"""

COHORT_LTV_CURVE_SQL = _PE + """,
c AS (SELECT registration_date, count(*) AS cohort_size FROM p_clean WHERE registration_date IS NOT NULL GROUP BY 1),
q AS (SELECT p.registration_date, e.day - p.registration_date AS dn, e.amount FROM e_base e JOIN p_clean p USING (user_id)
      WHERE e.event_type = 'purchase' AND p.registration_date IS NOT NULL),
g AS (SELECT c.registration_date, CAST(n.dn AS INTEGER) AS day_n, c.cohort_size
      FROM c, (SELECT unnest(range(0, 30)) AS dn) n)
SELECT g.registration_date, g.day_n, g.cohort_size,
       CAST(coalesce((SELECT sum(q.amount) FROM q WHERE q.registration_date = g.registration_date
                      AND q.dn BETWEEN 0 AND g.day_n), 0) AS DECIMAL(22,2)) AS cum_amount,
       CAST(coalesce((SELECT sum(q.amount) FROM q WHERE q.registration_date = g.registration_date
                      AND q.dn BETWEEN 0 AND g.day_n), 0) AS DOUBLE) / g.cohort_size AS ltv
FROM g"""

PLAYER_NET_DEPOSITS_SQL = _E + """
SELECT user_id, count(*) FILTER (WHERE event_type = 'deposit') AS deposit_count,
       CAST(coalesce(sum(amount) FILTER (WHERE event_type = 'deposit'), 0) AS DECIMAL(22,2)) AS deposit_sum,
       count(*) FILTER (WHERE event_type = 'redeem') AS redeem_count,
       CAST(coalesce(sum(amount) FILTER (WHERE event_type = 'redeem'), 0) AS DECIMAL(22,2)) AS redeem_sum,
       CAST(coalesce(sum(amount) FILTER (WHERE event_type = 'deposit'), 0)
            - coalesce(sum(amount) FILTER (WHERE event_type = 'redeem'), 0) AS DECIMAL(22,2)) AS net_deposits
FROM e_base WHERE event_type IN ('deposit', 'redeem') GROUP BY user_id"""

ROLLING_USER_PURCHASES_SQL = _E + """,
d AS (SELECT user_id, day, sum(amount) AS amt FROM e_base WHERE event_type = 'purchase' GROUP BY 1, 2),
b AS (SELECT user_id, min(day) AS lo, max(day) AS hi FROM d GROUP BY 1),
s AS (SELECT user_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM b)
SELECT s.user_id, s.day AS purchase_day,
       CAST(coalesce(sum(d.amt), 0) AS DECIMAL(22,2)) AS rolling_amount
FROM s LEFT JOIN d ON d.user_id = s.user_id AND d.day BETWEEN s.day - 6 AND s.day
GROUP BY 1, 2"""

DAILY_MONEY_SQL = _E + """
SELECT day AS event_date,
       CAST(coalesce(sum(amount) FILTER (WHERE event_type = 'purchase'), 0) AS DECIMAL(22,2)) AS purchases_sum,
       CAST(coalesce(sum(amount) FILTER (WHERE event_type = 'deposit'), 0) AS DECIMAL(22,2)) AS deposits_sum,
       count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase') AS purchase_users,
       count(DISTINCT user_id) FILTER (WHERE event_type = 'deposit') AS depositors
FROM e_base WHERE event_type IN ('purchase', 'deposit') GROUP BY day"""

DAILY_KPIS_SQL = _SE + """,
s AS (SELECT day, count(DISTINCT user_id) AS dau, sum(revenue) AS rev FROM s_base GROUP BY day),
m AS (SELECT day, sum(amount) FILTER (WHERE event_type = 'purchase') AS pur,
             sum(amount) FILTER (WHERE event_type = 'deposit') AS dep
      FROM e_base WHERE event_type IN ('purchase', 'deposit') GROUP BY day)
SELECT coalesce(s.day, m.day) AS date, CAST(coalesce(s.dau, 0) AS BIGINT) AS dau,
       CAST(coalesce(m.pur, 0) AS DECIMAL(22,2)) AS purchases_sum,
       CAST(coalesce(m.dep, 0) AS DECIMAL(22,2)) AS deposits_sum,
       CAST(coalesce(s.rev, 0) AS DECIMAL(22,2)) AS revenue_sum,
       CASE WHEN coalesce(s.dau, 0) > 0 THEN CAST(coalesce(m.pur, 0) AS DOUBLE) / s.dau END AS arpdau
FROM s FULL JOIN m ON s.day = m.day"""

MONTHLY_KPIS_SQL = _SE + """,
d AS (SELECT date_trunc('month', day) AS m, day, count(DISTINCT user_id) AS dau FROM s_base GROUP BY 1, 2),
a AS (SELECT m, avg(dau) AS avg_dau FROM d GROUP BY m),
s AS (SELECT date_trunc('month', day) AS m, count(DISTINCT user_id) AS mau, sum(revenue) AS rev FROM s_base GROUP BY 1),
p AS (SELECT date_trunc('month', day) AS m, count(DISTINCT user_id) AS pu, sum(amount) AS amt
      FROM e_base WHERE event_type = 'purchase' GROUP BY 1),
j AS (SELECT coalesce(s.m, p.m) AS m, s.mau, a.avg_dau, s.rev, p.pu, p.amt
      FROM s JOIN a USING (m) FULL JOIN p ON s.m = p.m)
SELECT CAST(m AS DATE) AS month, CAST(coalesce(mau, 0) AS BIGINT) AS mau, avg_dau,
       CASE WHEN coalesce(mau, 0) > 0 THEN avg_dau / mau END AS stickiness,
       CAST(coalesce(rev, 0) AS DECIMAL(22,2)) AS revenue, CAST(coalesce(pu, 0) AS BIGINT) AS purchase_users,
       CAST(coalesce(amt, 0) AS DECIMAL(22,2)) AS purchase_amount,
       CASE WHEN coalesce(pu, 0) > 0 THEN CAST(coalesce(amt, 0) AS DOUBLE) / pu END AS arppu
FROM j"""

COUNTRY_KPIS_SQL = with_ctes(PLAYERS_CTE, SESSIONS_CTE, EVENTS_CTE) + """,
ud AS (SELECT DISTINCT user_id, day FROM s_base),
pd AS (SELECT user_id, day, sum(amount) AS amt, count(*) AS n FROM e_base WHERE event_type = 'purchase' GROUP BY 1, 2),
x AS (SELECT p.country, pd.amt, pd.n FROM ud JOIN p_clean p USING (user_id)
      LEFT JOIN pd ON pd.user_id = ud.user_id AND pd.day = ud.day)
SELECT country, count(*) / (SELECT count(DISTINCT day) FROM s_base) AS avg_dau,
       CAST(coalesce(sum(amt), 0) AS DOUBLE) / count(*) AS arpdau,
       count(n) / count(*) AS payer_conversion
FROM x GROUP BY country"""

LATE_ARRIVALS_SQL = """
WITH e AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn
                          FROM wallet_events) WHERE rn = 1)
SELECT CAST(event_time AS DATE) AS event_date, count(*) AS events,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(event_time) > 3600000000) AS late_events,
       max(epoch_us(received_at) - epoch_us(event_time)) / 3600000000.0 AS max_delay_hours
FROM e GROUP BY 1"""

WEEKLY_KPIS_SQL = _SE + """,
d AS (SELECT date_trunc('week', day) AS w, day, count(DISTINCT user_id) AS dau FROM s_base GROUP BY 1, 2),
a AS (SELECT w, avg(dau) AS avg_dau FROM d GROUP BY w),
s AS (SELECT date_trunc('week', day) AS w, count(DISTINCT user_id) AS wau, count(*) AS n, sum(revenue) AS rev
      FROM s_base GROUP BY 1),
p AS (SELECT date_trunc('week', day) AS w, count(DISTINCT user_id) AS pu, sum(amount) AS amt
      FROM e_base WHERE event_type = 'purchase' GROUP BY 1),
j AS (SELECT coalesce(s.w, p.w) AS w, s.wau, a.avg_dau, s.n, s.rev, p.pu, p.amt
      FROM s JOIN a USING (w) FULL JOIN p ON s.w = p.w)
SELECT CAST(w AS DATE) AS week, CAST(coalesce(wau, 0) AS BIGINT) AS wau, avg_dau,
       CAST(coalesce(n, 0) AS BIGINT) AS sessions, CAST(coalesce(rev, 0) AS DECIMAL(22,2)) AS revenue,
       CAST(coalesce(pu, 0) AS BIGINT) AS purchase_users, CAST(coalesce(amt, 0) AS DECIMAL(22,2)) AS purchase_amount,
       CASE WHEN coalesce(pu, 0) > 0 THEN CAST(coalesce(amt, 0) AS DOUBLE) / pu END AS arppu
FROM j"""

APPROX_TOP_SPENDERS_SQL = _E + """
SELECT user_id, CAST(coalesce(sum(amount), 0) AS DOUBLE) AS total_estimate FROM e_base WHERE event_type = 'purchase'
GROUP BY user_id ORDER BY coalesce(sum(amount), 0) DESC, user_id LIMIT 100"""
