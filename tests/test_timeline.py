"""Metrics that follow players through time: worked examples, ties, and brute force over small made-up histories."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from playerlens.operators import lifecycle, timeline

NOON = dt.datetime(2026, 3, 10, 12)
SESSIONS = "session_id long, user_id long, session_start timestamp_ntz, session_end timestamp_ntz, game_played string, revenue decimal(12,2)"
EVENTS = "event_id long, user_id long, event_time timestamp_ntz, event_type string, amount decimal(12,2), received_at timestamp_ntz"


def at(minutes: float) -> dt.datetime:
    return NOON + dt.timedelta(minutes=minutes)


def sessions(spark, *rows):
    """(session_id, user_id, start, end, game), times in minutes after noon."""
    return spark.createDataFrame([(i, u, at(a), None if b is None else at(b), g, None) for i, u, a, b, g in rows], SESSIONS)


def events(spark, *rows):
    """(event_id, user_id, time, type, amount), times in minutes after noon."""
    return spark.createDataFrame([(i, u, at(t), k, None if x is None else Decimal(x), NOON) for i, u, t, k, x in rows], EVENTS)


def test_purchases_go_to_the_session_started_last(spark):
    played = sessions(spark, (1, 7, -120, -100, " Chess "), (2, 7, 0, 10, "dice"), (3, 7, 0, None, " "), (4, 7, 30, 60, "dice"), (5, None, 0, 9, "x"))
    bought = events(spark, (1, 7, -60, "purchase", 5), (2, 7, 0, " Purchase", None), (3, 7, 30, "purchase", 1), (4, 7, 60, "purchase", 1),
                    (5, 7, -121, "purchase", 1), (6, 8, 5, "purchase", 1), (7, None, 5, "purchase", 1), (8, 7, 4000, "purchase", 1),
                    (9, 7, 5, "deposit", 1))
    for hours in (1, 24):
        found = {r["event_id"]: r for r in timeline.purchase_games(bought, played, hours).collect()}
        assert {k: (r["session_id"], r["game_played"], r["in_session"]) for k, r in found.items()} == {
            1: (1, "chess", False), 2: (3, None, False), 3: (4, "dice", True), 4: (4, "dice", False),
            5: (None, None, None), 6: (None, None, None), 8: (4, "dice", False)}


def test_purchases_are_credited_to_one_bonus(spark):
    day = 24 * 60
    rows = events(spark, (1, 7, 0, "bonus", 10), (2, 7, 5 * day, "bonus", None), (3, 7, day, "purchase", 4), (4, 7, 6 * day, "purchase", None),
                  (5, 7, 12 * day, "purchase", 4), (6, 8, 0, "bonus", 1), (7, 8, 0, "bonus", 1), (8, 8, 0, "purchase", 3), (9, 8, 1, "purchase", 2),
                  (10, 9, 0, "purchase", 9), (11, 7, 13 * day, "bonus", 1))
    for hours in (1, 24):
        got = {r["event_id"]: (r["purchase_count"], r["purchase_amount"], r["first_purchase_time"])
               for r in timeline.bonus_response(rows, hours=hours).collect()}
        assert got == {1: (1, 4, at(day)), 2: (1, 0, at(6 * day)), 6: (0, 0, None), 7: (2, 5, at(0)), 11: (0, 0, None)}


def test_sums_restart_at_each_withdrawal(spark):
    rng = random.Random(2)
    kinds = ["deposit", "purchase", "redeem", "bonus"]
    rows = [(k, rng.choice([7, 7, 7, 8]), rng.randrange(0, 9000, 100), rng.choice(kinds), rng.choice([None, 5, 20, -1])) for k in range(300)]
    rows += [(1000, 9, 0, "deposit", 50), (1001, 9, 1, "purchase", 20), (1002, 9, 1, "redeem", None), (1003, 9, 2, "purchase", 40),
             (1004, 9, 3, "redeem", 1), (1005, 9, 4, "deposit", 1)]
    want, sums = {}, {}
    for e, u, t, kind, amount in sorted(rows, key=lambda r: (r[2], r[0])):
        own = sums.setdefault(u, {"deposit": 0, "purchase": 0})
        if kind == "redeem":
            want[e] = (own["deposit"], own["purchase"], own["purchase"] < own["deposit"])
            sums[u] = {"deposit": 0, "purchase": 0}
        elif kind != "bonus":
            own[kind] += amount or 0
    assert want[1002] == (50, 20, True) and want[1004] == (0, 40, False)
    for hours in (1, 24):
        got = timeline.withdrawal_review(events(spark, *rows), hours).collect()
        assert len(got) == len(want) and {r["event_id"]: (r["deposited"], r["played"], r["flagged"]) for r in got} == want


@pytest.mark.parametrize("hours", [1, 6, 24])
def test_play_time_equals_a_count_by_minute(spark, hours):
    rng = random.Random(4)
    rows = [(k, rng.choice([7, 7, 8]), a := rng.randrange(5000), a + rng.choice([-5, 0, 1, 30, 700, 3000]), "g") for k in range(40)]
    rows += [(100, 9, 11 * 60, 12.5 * 60, "g"), (101, 9, 11.5 * 60, 11.75 * 60, "g"), (102, 9, 0, None, "g"), (103, None, 0, 5, "g")]
    running = {}
    for _, u, a, b, _ in rows:
        for minute in range(int(a), int(b or a)):
            if u:
                running[u, minute] = running.get((u, minute), 0) + 1
    want = {}
    for (u, minute), n in running.items():
        total = want.setdefault((u, at(minute).date()), [0, 0])
        total[0] += 1
        total[1] += n > 1
    got = timeline.player_play_time(sessions(spark, *rows), hours).collect()
    assert {(r["user_id"], r["day"]): [r["play_minutes"], r["overlap_minutes"]] for r in got} == want and len(got) == len(want)
    assert want[9, dt.date(2026, 3, 10)] == [60, 15] and want[9, dt.date(2026, 3, 11)] == [30, 0]


def test_journeys_follow_players_across_blocks(spark):
    played = sessions(spark, (1, 7, 10, 20, "Dice "), (2, 7, 3000, None, "dice"), (3, 8, 0, 5, None), (4, None, 0, 5, "dice"))
    money = events(spark, (1, 7, 0, "Deposit", 5), (9, 8, 0, " ", 1), (3, 8, 0, "bonus", 1), (4, 8, 6, "bonus", 1), (5, 9, 0, "deposit", 1),
                   (6, 9, 20, "dice", 1))
    for hours in (1, 24):
        got = {(r["step"], r["next_step"]): tuple(r)[2:] for r in timeline.player_journeys(played, money, hours).collect()}
        # The session comes before the events of its instant, and bonus 3 before event 9.
        assert got == {("deposit", "dice"): (2, 2, 15), ("dice", "dice"): (1, 1, 2990), ("dice", None): (2, 2, None), ("unknown", "bonus"): (2, 1, 3),
                       ("bonus", "unknown"): (1, 1, 0), ("bonus", None): (1, 1, None)}
    assert timeline.player_journeys(sessions(spark), events(spark)).count() == 0


def test_growth_accounting_balances(spark):
    def months(user, *active):
        return [(100 * user + m, user, dt.datetime(2026, m, 28), None, "g", None) for m in active]
    rows = months(1, 3, 4, 6) + months(2, 3) + months(3, 6, 8) + [(1, None, dt.datetime(2026, 1, 1), None, "g", None)]
    got = [tuple(r)[1:] for r in lifecycle.growth_accounting(spark.createDataFrame(rows, SESSIONS)).orderBy("month").collect()]
    # active, new_players, retained, returned, churned; July has nobody
    assert got == [(2, 2, 0, 0, 0), (1, 0, 1, 0, 1), (0, 0, 0, 0, 1), (2, 1, 0, 1, 0), (0, 0, 0, 0, 2), (1, 0, 0, 1, 0)]
    for before, now in zip(got, got[1:]):
        assert before[0] == now[2] + now[4] and now[0] == now[1] + now[2] + now[3]
    assert lifecycle.growth_accounting(spark.createDataFrame([], SESSIONS)).count() == 0
