"""Who to grant a bonus: what past bonuses changed, carried over to the players active now.

Bonuses tend to fall into a player's busy spells, so buyers would look good after one
even if it did nothing. Each player is therefore compared with themself: the
outcome is the change in purchases from the week before a day to the week after it, and the
effect of a bonus is how much that change differs between days with a bonus and days
without. The day itself counts on neither side, since what was bought on it may
have come first.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from playerlens.operators.cleaning import canonical_players, event_rows, session_rows
from playerlens.operators.ranking import dealt_out, stored

WEEK = 7
TRAITS = ["always", "purchases", "deposits", "sessions", "tenure", "android", "ios"]
GROUPS = 10  # parts of the players, each left out once to see how much an estimate varies


def _days(sessions: DataFrame, events: DataFrame, span: DataFrame, active_days: int) -> DataFrame:
    """One row per player and day number with sessions, money and bonuses.

    Players active at the end of the data also have the day after it, marked ``now``.
    """
    amount = lambda kind: F.when(F.col("event_type") == kind, F.col("amount").cast("double"))
    played = session_rows(dealt_out(sessions, sessions.count(), "session_id")).select("user_id", F.unix_date("day").alias("at"), F.lit(1).alias("sessions"))
    money = event_rows(dealt_out(events, events.count(), "event_id")).select(
        "user_id", F.unix_date("day").alias("at"), amount("purchase").alias("purchases"), amount("deposit").alias("deposits"),
        (F.col("event_type") == "bonus").cast("int").alias("bonuses"))
    now = (session_rows(sessions, dedupe=False).crossJoin(F.broadcast(span)).filter(F.unix_date("day") > F.col("last") - active_days)
           .select("user_id", (F.col("last") + 1).alias("at"), F.lit(1).alias("now")))
    names = ["sessions", "purchases", "deposits", "bonuses"]
    rows = played.unionByName(money, allowMissingColumns=True).unionByName(now, allowMissingColumns=True)
    return (dealt_out(rows, sessions.count() + events.count(), "user_id", "at").groupBy("user_id", "at")
            .agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in names], F.max("now").isNotNull().alias("now")))


def _moments(players: DataFrame, sessions: DataFrame, events: DataFrame, history: int, active_days: int) -> DataFrame:
    """Days to learn from and, for players active now, the day after the data, each with the player's traits.

    ``bonus`` says whether one was granted on the day, null for the day after the
    data. Days without a bonus come once a week for players seen in the last
    ``history`` days, on a weekday that differs from player to player, and not
    within a week of a bonus.
    """
    span = session_rows(sessions, dedupe=False).agg(F.unix_date(F.min("day")).alias("first"), F.unix_date(F.max("day")).alias("last"))
    days = dealt_out(_days(sessions, events, span, active_days), sessions.count() + events.count(), "user_id").crossJoin(F.broadcast(span))
    in_order = Window.partitionBy("user_id").orderBy("at")
    weekday = F.pmod(F.xxhash64("user_id"), F.lit(WEEK)).cast("int")
    # The weekly days up to ``history`` days after a row. Those from the player's next row on are left to that row, so each comes once.
    next_one = lambda at: at + 1 + F.pmod(weekday - at, F.lit(WEEK))
    until = lambda at: next_one(at) + (history - WEEK)
    days = days.withColumn("earlier", F.lag("at").over(in_order)).withColumn("later", F.lead("at").over(in_order))
    weekly = (F.col("at") == next_one(F.col("at") - 1)) & (F.col("at") <= until(F.col("earlier")))
    between = F.filter(F.sequence(next_one(F.col("at")), until(F.col("at")), F.lit(WEEK)),
                       lambda day: (day < F.coalesce("later", day + 1)) & (day + WEEK <= F.col("last")))
    names = ["sessions", "purchases", "deposits", "bonuses"]
    row = F.struct("at", *names, F.coalesce(weekly, F.lit(False)).alias("weekly"), "now")
    quiet = F.transform(between, lambda day: F.struct(
        day.alias("at"), *[F.lit(0).cast(days.schema[name].dataType).alias(name) for name in names], F.lit(True).alias("weekly"), F.lit(False).alias("now")))
    rows = days.select("user_id", F.inline(F.concat(F.array(row), quiet)))

    by_day = Window.partitionBy("user_id").orderBy("at")
    within = lambda name, low, high: F.coalesce(F.sum(name).over(by_day.rangeBetween(low, high)), F.lit(0))
    before = lambda name: F.log1p(F.greatest(within(name, -WEEK - history, -WEEK - 1), F.lit(0)).cast("double")).alias(name)
    seen = within("sessions", -history, -1) + within("purchases", -history, -1) + within("deposits", -history, -1)
    rows = rows.select(
        "user_id", "at", "now", "weekly", (F.col("bonuses") > 0).alias("granted"), before("purchases"), before("deposits"), before("sessions"),
        (within("bonuses", -WEEK, WEEK) > 0).alias("bonus_near"), (seen > 0).alias("seen"),
        (within("purchases", 1, WEEK) - within("purchases", -WEEK, -1)).alias("change"))
    whole = (F.col("at") - WEEK >= F.col("first")) & (F.col("at") + WEEK <= F.col("last"))
    compared = F.col("granted") | (F.col("weekly") & ~F.col("bonus_near"))
    rows = rows.crossJoin(F.broadcast(span)).filter(F.col("now") | (F.col("seen") & whole & compared))
    traits = canonical_players(players).select("user_id", "registration_date", "device")
    tenure = F.greatest(F.col("at") - F.unix_date("registration_date"), F.lit(0)).cast("double")
    is_on = lambda device: F.coalesce((F.col("device") == device).cast("double"), F.lit(0.0)).alias(device)
    return rows.join(traits, "user_id").select(
        "user_id", F.when(~F.col("now"), F.col("granted")).alias("bonus"), "change", F.lit(1.0).alias("always"),
        "purchases", "deposits", "sessions", F.coalesce(F.log1p(tenure), F.lit(0.0)).alias("tenure"), is_on("android"), is_on("ios"))


def _effects(sums: list[Row]) -> np.ndarray | None:
    """Weights of the traits in the effect of a bonus: from all players, then with each group of them left out."""
    size = len(TRAITS)
    squares, products = np.zeros((2, GROUPS, size, size)), np.zeros((2, GROUPS, size))
    for row in sums:
        squares[int(row["bonus"]), row["part"]] = np.reshape(row["squares"], (size, size))
        products[int(row["bonus"]), row["part"]] = row["products"]
    kept = np.vstack([np.ones(GROUPS), 1 - np.eye(GROUPS)])
    squares, products = np.einsum("kg,bgij->bkij", kept, squares), np.einsum("kg,bgi->bki", kept, products)
    if not squares[:, :, 0, 0].all():
        return None
    without, granted = np.einsum("bkij,bkj->bki", np.linalg.pinv(squares, hermitian=True), products)
    return granted - without


def bonus_targeting(players: DataFrame, sessions: DataFrame, events: DataFrame, history: int = 28, active_days: int = 14,
                    outliers: float = 0.01) -> DataFrame:
    """How much more each active player would purchase in the week after a bonus granted now, and how sure that is.

    Active players have a session in the last ``active_days`` days of data. The
    effect is linear in the player's purchases, deposits and sessions of
    ``history`` days (up to a week before), time since registration and device; it
    is the difference of two least-squares fits, over days with and without a
    bonus. Only their sums reach the driver. The largest ``outliers`` of all changes count
    as the largest of the rest, as a few huge purchases would outweigh all others.
    ``standard_error`` comes from leaving out a tenth of the players at a time.
    Both are null where past bonuses are too few to tell.
    """
    moments = stored(_moments(players, sessions, events, history, active_days))
    past = moments.filter("bonus is not null")
    limit = past.filter("change != 0").agg(F.percentile_approx(F.abs("change"), 1 - outliers).alias("limit"))
    change = F.coalesce(F.greatest(F.least("change", "limit"), -F.col("limit")), F.lit(0.0))
    past = past.crossJoin(F.broadcast(limit)).withColumn("change", change)
    sums = past.groupBy("bonus", F.pmod(F.xxhash64("user_id"), F.lit(GROUPS)).cast("int").alias("part")).agg(
        F.array(*[F.sum(F.col(a) * F.col(b)) for a in TRAITS for b in TRAITS]).alias("squares"),
        F.array(*[F.sum(F.col(a) * F.col("change")) for a in TRAITS]).alias("products"))
    effects = _effects(sums.collect())
    active = moments.filter("bonus is null")
    if effects is None:
        unknown = F.lit(None).cast("double")
        return active.select("user_id", unknown.alias("extra_purchases"), unknown.alias("standard_error"))
    spread = effects[1:] - effects[1:].mean(axis=0)
    variance = (GROUPS - 1) / GROUPS * spread.T @ spread
    weighted = lambda weights: sum((F.col(name) * float(weight) for name, weight in zip(TRAITS, weights)), F.lit(0.0))
    squared = sum((F.col(name) * weighted(row) for name, row in zip(TRAITS, variance)), F.lit(0.0))
    return active.select("user_id", weighted(effects[0]).alias("extra_purchases"),
                         F.sqrt(F.greatest(squared, F.lit(0.0))).alias("standard_error"))
