"""Properties over generated session tables: bounds hold, and results ignore partitioning and time zone.

The generated players and sessions are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from playerlens.operators import activity, lifecycle, monetization
from playerlens.streaming import feeds

P_SCHEMA = "user_id long, registration_date date, country string, source string, device string"
S_SCHEMA = ("session_id long, user_id long, session_start timestamp_ntz, session_end timestamp_ntz, "
            "game_played string, revenue decimal(12,2)")
E_SCHEMA = feeds.WALLET_SCHEMA
BASE = dt.datetime(2026, 3, 1)

session_rows = st.lists(
    st.tuples(st.integers(1, 12), st.integers(0, 60 * 24 * 40), st.integers(0, 600), st.integers(-500, 500)),
    min_size=1, max_size=40)
slow = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def _frames(spark, rows):
    players = spark.createDataFrame([(u, (BASE - dt.timedelta(days=u % 5)).date(), "DE", "organic", "web")
                                     for u in range(1, 13)], P_SCHEMA)
    sessions = spark.createDataFrame(
        [(i, u, BASE + dt.timedelta(minutes=m), BASE + dt.timedelta(minutes=m + d), "slots", Decimal(r) / 100)
         for i, (u, m, d, r) in enumerate(rows)], S_SCHEMA)
    return players, sessions


def _set(df):
    return sorted(tuple(r) for r in df.collect())


@slow
@given(rows=session_rows)
def test_bounds(spark, rows):
    players, sessions = _frames(spark, rows)
    dau = {r[0]: r[1] for r in activity.dau(sessions).collect()}
    mau = {r[0]: r[1] for r in activity.mau(sessions).collect()}
    assert all(v <= mau[d.replace(day=1)] for d, v in dau.items())
    for r in lifecycle.cohort_retention(players, sessions).collect():
        assert all(0.0 <= r[c] <= 1.0 for c in ("coh_ret_d1", "coh_ret_d7", "coh_ret_d30"))
    assert all(r["peak_sessions"] >= 1 for r in activity.peak_concurrency(sessions).collect())


@slow
@given(rows=session_rows)
def test_partitioning_does_not_change_results(spark, rows):
    players, sessions = _frames(spark, rows)
    jobs = [lambda s: activity.stickiness(s), lambda s: activity.peak_concurrency(s),
            lambda s: activity.rolling_revenue(s), lambda s: lifecycle.cohort_retention(players, s)]
    for job in jobs:
        assert _set(job(sessions)) == _set(job(sessions.repartition(7))) == _set(job(sessions.coalesce(1)))


@slow
@given(rows=session_rows)
def test_session_time_zone_does_not_change_results(spark, rows):
    players, sessions = _frames(spark, rows)
    events = spark.createDataFrame(
        [(i, u, BASE + dt.timedelta(minutes=m), "purchase", Decimal(abs(r)) / 10, BASE + dt.timedelta(minutes=m))
         for i, (u, m, d, r) in enumerate(rows)], E_SCHEMA)
    jobs = [lambda: activity.dau(sessions), lambda: activity.peak_concurrency(sessions),
            lambda: monetization.daily_kpis(sessions, events), lambda: feeds.first_spend_alerts(
                events.filter("event_type = 'purchase'"), 100.0)]
    utc = [_set(j()) for j in jobs]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert [_set(j()) for j in jobs] == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
