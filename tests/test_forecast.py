"""The forecast of daily active players: worked examples, no look ahead, and its error on held-out days."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from playerlens.operators.prediction import active_player_forecast
from playerlens.plans import jobs
from tests.conftest import data_dir
from tests.test_timeline import SESSIONS

FIRST = dt.datetime(2026, 1, 5, 9)
PLAYERS = "user_id long, registration_date date, country string, source string, device string"


def forecast(spark, players, days):
    """Expected and actual players by country and day number, for sessions given as (user_id, day number)."""
    rows = [(k, user, FIRST + dt.timedelta(days=day), None, "dice", None) for k, (user, day) in enumerate(days)]
    people = spark.createDataFrame([(user, None, country, None, None) for user, country in players.items()], PLAYERS)
    found = active_player_forecast(people, spark.createDataFrame(rows, SESSIONS)).collect()
    got = {(r["country"], (r["day"] - FIRST.date()).days): (r["expected_players"], r["actual_players"]) for r in found}
    assert len(got) == len(found)
    return got


def test_steady_countries_stay_as_they_are(spark):
    # Players 1 and 2 play every day, 3 has no country and plays on weekdays; user 4 is unknown and played once, long ago.
    days = [(user, day) for day in range(140) for user in (1, 1, 2)] + [(3, day) for day in range(140) if day % 7 < 5] + [(4, 0), (None, 5)]
    got = forecast(spark, {1: "de", 2: "DE ", 3: None}, days)
    assert set(got) == {(country, day) for country in ("DE", None) for day in range(112, 168)}
    for day in range(112, 168):
        whole = got["DE", day][0] + got[None, day][0]
        assert whole == pytest.approx(3 if day % 7 < 5 else 2, abs=0.1)
        assert got["DE", day][1] == (2 if day < 140 else None) and got[None, day][1] == (int(day % 7 < 5) if day < 140 else None)


def test_the_backtest_does_not_look_ahead(spark):
    days = [(user, day) for day in range(100) for user in range(1 + day // 20)]
    players = {user: "DE" for user in range(9)}
    plain = forecast(spark, players, days)
    busy = forecast(spark, players, days + [(8, day) for day in range(72, 100)])
    assert all(plain["DE", day][0] == busy["DE", day][0] for day in range(72, 100))
    assert all(plain["DE", day][0] < busy["DE", day][0] for day in range(100, 128))


def test_short_and_empty_histories(spark):
    assert forecast(spark, {1: "DE"}, []) == {}
    got = forecast(spark, {1: "DE"}, [(1, 0)])
    assert {day: actual for (_, day), (_, actual) in got.items() if day <= 0} == {day: int(day == 0) for day in range(-27, 1)}
    assert all(expected == (1 if day > 0 else 0) for (_, day), (expected, _) in got.items())


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01"])
def test_beats_the_days_four_weeks_earlier(spark, name):
    rows = jobs.active_player_forecast(spark, data_dir(name)).collect()
    daily = defaultdict(set)
    country = {r["user_id"]: r["country"] for r in jobs.clean_players(spark, data_dir(name)).collect()}
    for r in jobs.player_day_table(spark, data_dir(name)).filter("sessions > 0").select("user_id", "day").collect():
        daily[country.get(r["user_id"]), r["day"]].add(r["user_id"])
    past = [r for r in rows if r["actual_players"] is not None]
    assert len(past) * 2 == len(rows) and all(r["actual_players"] == len(daily[r["country"], r["day"]]) for r in past)
    error = sum((r["expected_players"] - r["actual_players"]) ** 2 for r in past)
    repeated = sum((len(daily[r["country"], r["day"] - dt.timedelta(days=28)]) - r["actual_players"]) ** 2 for r in past)
    assert error < 0.75 * repeated
