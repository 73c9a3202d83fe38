"""What a player did before: metrics that follow each account through time.

Each of them needs the order of a player's rows, and one account may hold a tenth
of all rows. So no window spans an account's whole history. It is cut into time
blocks; every block is ordered by itself, and one small row per block carries what
the later ones need to know. ``hours`` sets the length of a block: shorter ones
spread the busiest account over more tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from playerlens.functions.text import lower_text
from playerlens.operators.cleaning import event_rows, session_rows
from playerlens.operators.ranking import exact_quantiles, stored
from playerlens.operators.sqltext import EVENTS_CTE, SESSIONS_CTE, clean, with_ctes

MONEY = DecimalType(22, 2)
BLOCK_HOURS = 24
HOUR_US = 3_600_000_000
DAY_US = 24 * HOUR_US


def microseconds(at: Column | str) -> Column:
    """Wall-clock microseconds from 1970-01-01 to a timestamp without zone."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(at) if isinstance(at, str) else at)


def so_far(rows: DataFrame, at: str, value: Column, combine: Callable[[Column], Column], together: Callable[[Column, Column], Column],
           name: str, then: Sequence[str] = (), hours: int = BLOCK_HOURS) -> DataFrame:
    """Add ``name``: ``value`` combined over the player's rows up to and including this one.

    Rows are ordered by ``at`` and ``then``; equal ones see each other.
    ``combine`` is an aggregate such as ``F.max`` or ``F.sum``, and ``together``
    joins two of its results.
    """
    rows = rows.withColumn("_value", value).withColumn("_block", F.floor(microseconds(at) / (hours * HOUR_US)))
    earlier = Window.partitionBy("user_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = (rows.groupBy("user_id", "_block").agg(combine(F.col("_value")).alias("_own"))
               .select("user_id", "_block", combine(F.col("_own")).over(earlier).alias("_carried")))
    in_block = combine(F.col("_value")).over(Window.partitionBy("user_id", "_block").orderBy(at, *then))
    return (rows.join(carried, ["user_id", "_block"]).withColumn(name, together(F.col("_carried"), in_block))
            .drop("_value", "_block", "_carried"))


def latest_before(rows: DataFrame, at: str, candidate: Column, name: str, hours: int = BLOCK_HOURS) -> DataFrame:
    """Add ``name``: the greatest non-null ``candidate`` of the player's rows at or before this one's time.

    ``candidate`` is a struct that starts with the time, so the greatest is the latest.
    """
    return so_far(rows, at, candidate, F.max, F.greatest, name, hours=hours)


def following(rows: DataFrame, at: str, step: str, name: str, hours: int = BLOCK_HOURS) -> DataFrame:
    """Add ``name``: the player's next ``step`` after this row's own, null for the last one.

    ``step`` is a struct that starts with the time ``at`` and has no equal among the player's rows.
    """
    rows = rows.withColumn("_block", F.floor(microseconds(at) / (hours * HOUR_US)))
    openings = (rows.groupBy("user_id", "_block").agg(F.min(step).alias("_first"))
                .select("user_id", "_block", F.lead("_first").over(Window.partitionBy("user_id").orderBy("_block")).alias("_later")))
    in_block = F.lead(step).over(Window.partitionBy("user_id", "_block").orderBy(step))
    return rows.join(openings, ["user_id", "_block"]).withColumn(name, F.coalesce(in_block, "_later")).drop("_block", "_later")


def purchase_games(events: DataFrame, sessions: DataFrame, hours: int = BLOCK_HOURS) -> DataFrame:
    """Every purchase with the session that its player had started last, and whether it was still running.

    Among sessions of equal start the one with the largest id counts. Purchases
    before the player's first session have no session.
    """
    started = session_rows(sessions).select(
        "user_id", F.col("session_start").alias("at"), F.struct(
            "session_start", "session_id", lower_text("game_played").alias("game_played"), "session_end").alias("session"))
    bought = event_rows(events).filter(F.col("event_type") == "purchase").select(
        "user_id", F.col("event_time").alias("at"), F.struct("event_id", "amount").alias("purchase"))
    both = started.unionByName(bought, allowMissingColumns=True)
    found = latest_before(both, "at", F.col("session"), "last", hours).filter(F.col("purchase").isNotNull())
    running = F.when(F.col("last").isNotNull(), F.coalesce(F.col("at") < F.col("last.session_end"), F.lit(False)))
    return found.select("purchase.event_id", "user_id", F.col("at").alias("event_time"), "purchase.amount", "last.session_id",
                        "last.session_start", "last.game_played", running.alias("in_session"))


def bonus_response(events: DataFrame, days: int = 7, hours: int = BLOCK_HOURS) -> DataFrame:
    """What the player of every bonus purchased in the ``days`` after it.

    A purchase is credited to the latest bonus at or before it, the one with the
    largest id among bonuses of the same instant, and to none once that is
    ``days`` old.
    """
    rows = event_rows(events).filter(F.col("event_type").isin("bonus", "purchase"))
    bonus = F.when(F.col("event_type") == "bonus", F.struct("event_time", "event_id"))
    credited = latest_before(rows, "event_time", bonus, "bonus", hours).filter(
        (F.col("event_type") == "purchase")
        & (microseconds("event_time") - microseconds(F.col("bonus.event_time")) < days * DAY_US))
    responses = credited.groupBy(F.col("bonus.event_id").alias("event_id")).agg(
        F.count("*").alias("n"), F.sum("amount").alias("total"), F.min("event_time").alias("first_purchase_time"))
    return rows.filter(F.col("event_type") == "bonus").join(responses, "event_id", "left").select(
        "event_id", "user_id", "event_time", "amount", F.coalesce("n", F.lit(0)).cast("bigint").alias("purchase_count"),
        F.coalesce("total", F.lit(0)).cast(MONEY).alias("purchase_amount"), "first_purchase_time")


def withdrawal_review(events: DataFrame, hours: int = BLOCK_HOURS) -> DataFrame:
    """For every withdrawal, what its player deposited and spent in play since the previous one.

    Events are ordered by time and id. A running count of withdrawals numbers the
    stretches between them, and each stretch is summed up with the withdrawal that ends it.
    """
    rows = event_rows(events).filter(F.col("event_type").isin("redeem", "deposit", "purchase"))
    redeem = F.col("event_type") == "redeem"
    counted = so_far(rows, "event_time", redeem.cast("long"), F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + b, "n", ["event_id"], hours)
    stretch = (F.col("n") - redeem.cast("long")).alias("stretch")
    total = lambda kind: F.coalesce(F.sum(F.when(F.col("event_type") == kind, F.col("amount"))), F.lit(0)).cast(MONEY)
    ended = F.max(F.when(redeem, F.struct("event_id", "event_time", "amount"))).alias("redeem")
    return (counted.groupBy("user_id", stretch).agg(ended, total("deposit").alias("deposited"), total("purchase").alias("played"))
            .filter(F.col("redeem").isNotNull())
            .select("redeem.event_id", "user_id", "redeem.event_time", "redeem.amount", "deposited", "played",
                    (F.col("played") < F.col("deposited")).alias("flagged")))


def player_play_time(sessions: DataFrame, hours: int = 6) -> DataFrame:
    """Minutes per player and day during which at least one session ran, and at least two.

    Sessions are cut at midnight and at the other block borders, ``hours`` apart
    (a divisor of 24). In each block a sweep over starts and ends counts the
    sessions that are running.
    """
    size = hours * HOUR_US
    runs = session_rows(sessions).select(
        "user_id", microseconds("session_start").alias("low"), microseconds("session_end").alias("high")).filter("high > low")
    parts = runs.withColumn("block", F.explode(F.sequence(F.floor(F.col("low") / size), F.floor((F.col("high") - 1) / size))))
    edges = F.array(F.struct(F.greatest(F.col("low"), F.col("block") * size).alias("at"), F.lit(1).alias("step")),
                    F.struct(F.least(F.col("high"), (F.col("block") + 1) * size).alias("at"), F.lit(-1).alias("step")))
    w = Window.partitionBy("user_id", "block").orderBy("at")
    swept = parts.select("user_id", "block", F.inline(edges)).select(
        "user_id", "block", (F.lead("at").over(w) - F.col("at")).alias("us"),
        F.sum("step").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("running"))
    minutes = lambda least: F.coalesce(F.sum(F.when(F.col("running") >= least, F.col("us"))), F.lit(0)) / 60_000_000.0
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("block") * hours / 24).cast("int"))
    return swept.groupBy("user_id", day.alias("day")).agg(minutes(1).alias("play_minutes"), minutes(2).alias("overlap_minutes"))


def player_journeys(sessions: DataFrame, events: DataFrame, hours: int = BLOCK_HOURS) -> DataFrame:
    """Which game or wallet event players turn to after each other one, how often and how soon, and where they stop.

    At one instant sessions come before wallet events, and smaller ids first. A
    player's last step has no ``next_step``.
    """
    named = lambda column: F.coalesce(lower_text(column), F.lit("unknown")).alias("name")
    played = session_rows(sessions).select("user_id", F.col("session_start").alias("at"), F.lit(0).alias("kind"),
                                           F.col("session_id").alias("id"), named("game_played"))
    money = event_rows(events).select("user_id", F.col("event_time").alias("at"), F.lit(1).alias("kind"),
                                      F.col("event_id").alias("id"), named("event_type"))
    steps = played.union(money).select("user_id", "at", F.struct("at", "kind", "id", "name").alias("step"))
    moves = stored(following(steps, "at", "step", "next", hours).select(
        "user_id", F.col("step.name").alias("step"), F.col("next.name").alias("next_step"),
        (microseconds(F.col("next.at")) - microseconds("at")).alias("wait"), F.xxhash64("step.kind", "step.id").alias("row")))
    counts = (moves.groupBy("step", "next_step", "user_id").agg(F.count("*").alias("n"))
              .groupBy("step", "next_step").agg(F.sum("n").alias("transitions"), F.count("*").alias("users")))
    waits = exact_quantiles(moves.filter("next_step is not null"), "wait", [0.5], ["step", "next_step"], tiebreak="row")
    return counts.join(waits, ["step", "next_step"], "left").select(
        "step", "next_step", "transitions", "users", (F.col("q_0") / 60_000_000).alias("median_minutes"))


# --- DuckDB check statements ---------------------------------------------------

PURCHASE_GAMES_SQL = with_ctes(SESSIONS_CTE, EVENTS_CTE) + f""",
s AS (SELECT * FROM s_base QUALIFY row_number() OVER (PARTITION BY user_id, session_start ORDER BY session_id DESC) = 1),
p AS (SELECT * FROM e_base WHERE event_type = 'purchase')
SELECT p.event_id, p.user_id, p.event_time, p.amount, s.session_id, s.session_start,
       lower({clean('s.game_played')}) AS game_played,
       CASE WHEN s.session_id IS NOT NULL THEN coalesce(p.event_time < s.session_end, FALSE) END AS in_session
FROM p ASOF LEFT JOIN s ON p.user_id = s.user_id AND p.event_time >= s.session_start"""

BONUS_RESPONSE_SQL = with_ctes(EVENTS_CTE) + """,
b AS (SELECT * FROM e_base WHERE event_type = 'bonus'),
last AS (SELECT * FROM b QUALIFY row_number() OVER (PARTITION BY user_id, event_time ORDER BY event_id DESC) = 1),
c AS (SELECT l.event_id, p.event_time, p.amount
      FROM (SELECT * FROM e_base WHERE event_type = 'purchase') p
      ASOF JOIN last l ON p.user_id = l.user_id AND p.event_time >= l.event_time
      WHERE p.event_time < l.event_time + INTERVAL 168 HOUR),
r AS (SELECT event_id, count(*) AS n, sum(amount) AS total, min(event_time) AS first FROM c GROUP BY 1)
SELECT b.event_id, b.user_id, b.event_time, b.amount, coalesce(r.n, 0) AS purchase_count,
       CAST(coalesce(r.total, 0) AS DECIMAL(22,2)) AS purchase_amount, r.first AS first_purchase_time
FROM b LEFT JOIN r USING (event_id)"""

WITHDRAWAL_REVIEW_SQL = with_ctes(EVENTS_CTE) + """,
r AS (SELECT *, count(*) FILTER (WHERE event_type = 'redeem') OVER (
             PARTITION BY user_id ORDER BY event_time, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS k FROM e_base),
t AS (SELECT user_id, k, coalesce(sum(amount) FILTER (WHERE event_type = 'deposit'), 0) AS deposited,
             coalesce(sum(amount) FILTER (WHERE event_type = 'purchase'), 0) AS played FROM r GROUP BY 1, 2)
SELECT event_id, user_id, event_time, amount, CAST(deposited AS DECIMAL(22,2)) AS deposited,
       CAST(played AS DECIMAL(22,2)) AS played, played < deposited AS flagged
FROM r JOIN t USING (user_id, k) WHERE event_type = 'redeem'"""

PLAYER_PLAY_TIME_SQL = with_ctes(SESSIONS_CTE) + """,
d AS (SELECT user_id, CAST(day AS DATE) AS day, greatest(session_start, day) AS low, least(session_end, day + INTERVAL 1 DAY) AS high
      FROM (SELECT *, unnest(generate_series(date_trunc('day', session_start), session_end, INTERVAL 1 DAY)) AS day
            FROM (SELECT * EXCLUDE (day) FROM s_base WHERE session_end > session_start))
      WHERE session_end > day),
e AS (SELECT user_id, day, low AS edge, 1 AS step FROM d UNION ALL SELECT user_id, day, high, -1 FROM d),
w AS (SELECT user_id, day, sum(step) OVER (PARTITION BY user_id, day ORDER BY edge, step ROWS UNBOUNDED PRECEDING) AS running,
             epoch_us(lead(edge) OVER (PARTITION BY user_id, day ORDER BY edge, step)) - epoch_us(edge) AS us FROM e)
SELECT user_id, day, coalesce(sum(us) FILTER (WHERE running >= 1), 0) / 6e7 AS play_minutes,
       coalesce(sum(us) FILTER (WHERE running >= 2), 0) / 6e7 AS overlap_minutes
FROM w GROUP BY 1, 2"""

PLAYER_JOURNEYS_SQL = with_ctes(SESSIONS_CTE, EVENTS_CTE) + f""",
a AS (SELECT user_id, session_start AS t, 0 AS kind, session_id AS id, coalesce(lower({clean('game_played')}), 'unknown') AS step FROM s_base
      UNION ALL SELECT user_id, event_time, 1, event_id, coalesce(nullif(event_type, ''), 'unknown') FROM e_base),
n AS (SELECT *, lead(step) OVER w AS next_step, epoch_us(lead(t) OVER w) - epoch_us(t) AS us
      FROM a WINDOW w AS (PARTITION BY user_id ORDER BY t, kind, id))
SELECT step, next_step, count(*) AS transitions, count(DISTINCT user_id) AS users, quantile_cont(us, 0.5) / 6e7 AS median_minutes
FROM n GROUP BY 1, 2"""
