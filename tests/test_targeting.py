"""Estimates of what a bonus changes, on invented players whose response is known."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from playerlens.operators.targeting import bonus_targeting
from playerlens.plans import jobs
from playerlens.sources.tables import Tables
from tests.conftest import data_dir
from tests.test_forecast import PLAYERS
from tests.test_timeline import EVENTS, SESSIONS

START = dt.datetime(2026, 1, 1, 12)
DAYS = 150


def invented(spark, effect, players=900, grants=True):
    """Players with busy spells of nine days, half with a bonus in the middle; Android players then buy for ``effect`` more."""
    rng = np.random.default_rng(3)
    people, sessions, events = [], [], []

    def event(user, day, kind, amount):
        when = START + dt.timedelta(days=int(day))
        events.append((len(events), user, when, kind, Decimal(f"{amount:.2f}"), when))

    for user in range(players):
        people.append((user, dt.date(2025, 12, 1), "DE", "organic", ["android", "web"][user % 2]))
        sessions += [(user, day) for day in range(user % 5, DAYS, 5)]
        for middle in range(int(rng.integers(10, 40)), DAYS - 5, 45):
            for day in range(middle - 4, middle + 5):
                event(user, day, "purchase", rng.uniform(5, 15))
            if grants and rng.random() < 0.5:
                event(user, middle, " Bonus", 10)
                if user % 2 == 0:
                    event(user, middle + int(rng.integers(1, 7)), "purchase", effect)
    played = [(k, user, START + dt.timedelta(days=day), None, "dice", None) for k, (user, day) in enumerate(sessions)]
    return (spark.createDataFrame(people, PLAYERS), spark.createDataFrame(played, SESSIONS), spark.createDataFrame(events, EVENTS))


@pytest.mark.parametrize("effect", [20.0, 0.0])
def test_finds_who_responds_despite_busy_spells(spark, effect):
    found = bonus_targeting(*invented(spark, effect)).toPandas()
    assert len(found) == 900 and found.user_id.is_unique
    android, web = found[found.user_id % 2 == 0], found[found.user_id % 2 == 1]
    # Purchases in the week after a bonus exceed those of other weeks by about 40 even where it does nothing.
    assert android.extra_purchases.mean() == pytest.approx(effect, abs=4) and web.extra_purchases.mean() == pytest.approx(0, abs=4)
    assert 0 < found.standard_error.median() < 5


def test_without_past_bonuses_nothing_is_claimed(spark):
    players, sessions, events = invented(spark, 0.0, players=20, grants=False)
    found = bonus_targeting(players, sessions, events).toPandas()
    assert len(found) == 20 and found[["extra_purchases", "standard_error"]].isna().all(axis=None)
    assert bonus_targeting(players, sessions.limit(0), events).isEmpty()
    assert bonus_targeting(players.limit(0), sessions, events).isEmpty()


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_every_active_player_once(spark, name):
    found = jobs.bonus_targeting(spark, data_dir(name)).toPandas()
    sessions = Tables(spark, data_dir(name)).play_sessions.toPandas()
    day = pd.to_datetime(sessions.session_start).dt.normalize()
    active = set(sessions.user_id[day > day.max() - pd.Timedelta(days=14)].dropna())
    known = set(jobs.clean_players(spark, data_dir(name)).toPandas().user_id)
    assert found.user_id.is_unique and set(found.user_id) == active & known
    estimates = found.extra_purchases.dropna()
    assert np.isfinite(estimates).all() and len(estimates) in (0, len(found))
