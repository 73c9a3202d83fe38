"""Hand-computed edge cases for the metric definitions. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from playerlens.operators import activity, lifecycle, monetization, profiling, segmentation

P_SCHEMA = "user_id long, registration_date date, country string, source string, device string"
S_SCHEMA = ("session_id long, user_id long, session_start timestamp_ntz, session_end timestamp_ntz, "
            "game_played string, revenue decimal(12,2)")
E_SCHEMA = ("event_id long, user_id long, event_time timestamp_ntz, event_type string, amount decimal(12,2), "
            "received_at timestamp_ntz")
DAY0 = dt.date(2026, 1, 1)


def ts(day: int, h: int = 12, m: int = 0) -> dt.datetime:
    return dt.datetime.combine(DAY0 + dt.timedelta(days=day - 1), dt.time(h, m))


def players(spark, rows):
    return spark.createDataFrame(rows, P_SCHEMA)


def sessions(spark, rows):
    out = []
    for i, r in enumerate(rows):
        user, start = r[0], r[1]
        end = r[2] if len(r) > 2 else start + dt.timedelta(minutes=30)
        rev = r[3] if len(r) > 3 else D("1.00")
        out.append((i, user, start, end, "slots", rev))
    return spark.createDataFrame(out, S_SCHEMA)


def events(spark, rows):
    return spark.createDataFrame([(i, u, t, ty, a, t) for i, (u, t, ty, a) in enumerate(rows)], E_SCHEMA)


def test_stickiness_rounds_twice(spark):
    s = sessions(spark, [(1, ts(1)), (1, ts(2)), (1, ts(3)), (2, ts(3))])
    r = activity.stickiness(s).first()
    assert (r["avg_dau_per_month"], r["mau"], r["dau_mau_stickiness"]) == (1.33, 2, 0.665)


def test_cohort_retention_counts_a_player_once(spark):
    p = players(spark, [(i, DAY0, "DE", "organic", "web") for i in range(8)])
    s = sessions(spark, [(0, ts(2, 9)), (0, ts(2, 10)), (0, ts(2, 11))])
    r = lifecycle.cohort_retention(p, s).first()
    assert (r["coh_ret_d1"], r["coh_ret_d7"], r["coh_ret_d30"]) == (0.13, 0.0, 0.0)


def test_dau_uses_start_day_and_recency_end_day(spark):
    s = sessions(spark, [(1, ts(1, 23, 50), ts(2, 0, 10))])
    assert [tuple(r) for r in activity.dau(s).collect()] == [(DAY0, 1)]
    p = players(spark, [(1, DAY0, "DE", "organic", "web")])
    vals = segmentation.rfm_values(p, s, events(spark, []), as_of=DAY0 + dt.timedelta(days=1)).first()
    assert vals["recency"] == 0


def test_rolling_user_purchases_fills_gaps(spark):
    e = events(spark, [(1, ts(1), "purchase", D("10.00")), (1, ts(9), "purchase", D("5.00"))])
    got = [float(r["rolling_amount"]) for r in monetization.rolling_user_purchases(e).orderBy("purchase_day").collect()]
    assert got == [10.0] * 7 + [0.0, 5.0]


def test_revenue_anomalies(spark):
    flat = sessions(spark, [(1, ts(d), None, D("100.00")) for d in range(1, 18)])
    assert activity.revenue_anomalies(flat).count() == 0
    s = sessions(spark, [(1, ts(d), None, D("100.00")) for d in range(1, 17)] + [(1, ts(17), None, D("0.00"))])
    rows = activity.revenue_anomalies(s).collect()
    assert len(rows) == 1 and abs(rows[0]["z_score"] + 4.0) < 1e-9


def test_churn_boundary(spark):
    s = sessions(spark, [(1, ts(16)), (2, ts(15)), (3, ts(30))])
    assert sorted(r["user_id"] for r in lifecycle.churned_users(s).collect()) == [2]


def test_recent_big_spenders_window_starts_at_midnight(spark):
    e = events(spark, [(1, ts(3, 0, 0), "purchase", D("100.00")), (2, ts(2, 23, 59), "purchase", D("100.00")),
                       (3, ts(10, 8), "bonus", D("1.00"))])
    assert [r["user_id"] for r in monetization.recent_big_spenders(e).collect()] == [1]


def test_deposit_conversion(spark):
    p = players(spark, [(1, ts(10).date(), "DE", "a", "web"), (2, ts(10).date(), "DE", "a", "web"),
                        (3, ts(10).date(), "DE", "a", "web"), (4, ts(10).date(), "DE", "b", "web")])
    e = events(spark, [(1, ts(9), "deposit", D("5")), (2, ts(16), "deposit", D("5")), (3, ts(17), "deposit", D("5"))])
    got = {r["source"]: (r["user_count"], r["days_dep"], r["conversion_7_days"])
           for r in lifecycle.deposit_conversion(p, e).collect()}
    assert got == {"a": (3, 2, 0.66667), "b": (1, None, None)}


def test_payer_conversion_and_arpdau(spark):
    s = sessions(spark, [(1, ts(1)), (1, ts(2))])
    e = events(spark, [(1, ts(1), "purchase", D("3.00")), (2, ts(1), "purchase", D("4.00"))])
    pc = {r["converted_date"].day: r for r in monetization.payer_conversion(s, e).collect()}
    assert pc[1]["payer_conversion"] == 2.0 and pc[2]["payer_conversion"] == 0.0 and pc[2]["purchase_users"] is None
    ar = {r["converted_date"].day: r["arpdau"] for r in monetization.arpdau(s, e).collect()}
    assert ar == {1: 7.0, 2: None}


def test_rfm_inactive_player_scores_155(spark):
    p = players(spark, [(i, DAY0, "DE", "organic", "web") for i in range(1, 6)])
    s = sessions(spark, [(i, ts(20 + i)) for i in range(1, 5)])
    e = events(spark, [(i, ts(20 + i), "purchase", D(str(i))) for i in range(1, 5)])
    got = {r["user_id"]: r["rfm_score"] for r in segmentation.rfm_scores(p, s, e).collect()}
    assert got[5] == "155"


def test_funnel_gap_can_be_negative(spark):
    p = players(spark, [(1, DAY0, "DE", "organic", "web")])
    s = sessions(spark, [(1, ts(1, 10, 10))])
    e = events(spark, [(1, ts(1, 10, 0), "purchase", D("1"))])
    r = lifecycle.funnel_summary(p, s, e).first()
    assert r["median_first_session__first_purchase_minutes"] == -10.0
    assert r["median_registration__first_session_minutes"] == 610.0
    assert r["percent_from_first_session_to_first_purchase"] == 100.0


def test_revenue_mix_zero_month_share_is_null(spark):
    p = players(spark, [(1, DAY0, "DE", "organic", "web"), (2, DAY0, "DE", "ads", "ios")])
    s = sessions(spark, [(1, ts(1), None, D("5.00")), (2, ts(2), None, D("-5.00"))])
    rows = monetization.revenue_mix(p, s).collect()
    assert all(r["percent_revenue_by_month"] is None for r in rows)


def test_cohort_ltv_bounds(spark):
    p = players(spark, [(1, DAY0, "DE", "organic", "web"), (2, DAY0, "DE", "organic", "web")])
    e = events(spark, [(1, ts(30), "purchase", D("7.00")), (1, ts(31), "purchase", D("9.00"))])
    r = monetization.cohort_ltv(p, e).first()
    assert (float(r["daily_amount"]), r["count_users"], r["ltv_30"]) == (7.0, 1, 7.0)


def test_peak_concurrency_midnight_and_touching_sessions(spark):
    s = sessions(spark, [(1, ts(1, 23, 0), ts(2, 1, 0)), (2, ts(2, 1, 0), ts(2, 2, 0)), (3, ts(2, 0, 30), ts(2, 0, 45))])
    got = {r["day"].day: r["peak_sessions"] for r in activity.peak_concurrency(s).collect()}
    assert got == {1: 1, 2: 2}


def test_histogram_edges(spark):
    e = events(spark, [(1, ts(1), "purchase", D(str(v))) for v in (0, 5, 10, 20)] +
               [(1, ts(1), "bonus", D("3.00")), (1, ts(2), "bonus", D("3.00"))])
    rows = {(r["event_type"], r["bin"]): r for r in profiling.amount_histogram(e).collect()}
    assert rows[("purchase", 1)]["n"] == 1 and rows[("purchase", 11)]["n"] == 1 and rows[("purchase", 20)]["n"] == 1
    assert rows[("purchase", 6)]["n"] == 1 and sum(r["n"] for k, r in rows.items() if k[0] == "purchase") == 4
    assert rows[("bonus", 1)]["n"] == 2 and rows[("bonus", 20)]["lo"] == rows[("bonus", 20)]["hi"] == 3.0


def test_options(spark):
    s = sessions(spark, [(1, ts(1))] + [(1, ts(d), None, D("100.00")) for d in range(2, 18)] +
                 [(1, ts(18), None, D("400.00"))])
    both = {r["date"].day for r in activity.revenue_anomalies(s).collect()}
    high = {r["date"].day for r in activity.revenue_anomalies(s, side="high").collect()}
    low = {r["date"].day for r in activity.revenue_anomalies(s, side="low").collect()}
    assert high <= both and low <= both and high.isdisjoint(low) and 18 in high
    act = sessions(spark, [(1, ts(1))])
    e = events(spark, [(1, ts(1), "purchase", D("3.00")), (2, ts(1), "purchase", D("4.00"))])
    assert monetization.payer_conversion(act, e, active_only=True).first()["payer_conversion"] == 1.0
    p = players(spark, [(1, DAY0, "DE", "organic", "web"), (2, DAY0, "DE", "organic", "web")])
    e2 = events(spark, [(1, ts(3), "purchase", D("8.00"))])
    r = monetization.cohort_ltv(p, e2, denominator="cohort").first()
    assert (r["count_users"], r["ltv_30"]) == (2, 4.0)
    p5 = players(spark, [(i, DAY0, "DE", "organic", "web") for i in range(1, 6)])
    s5 = sessions(spark, [(i, ts(20 + i)) for i in range(1, 5)])
    e5 = events(spark, [(i, ts(20 + i), "purchase", D(str(i))) for i in range(1, 5)])
    zero = {r["user_id"]: r["rfm_score"] for r in segmentation.rfm_scores(p5, s5, e5, nulls_as_zero=True).collect()}
    assert zero[5] == "111"


def test_approximate_describe_is_close(spark):
    e = events(spark, [(1, ts(1), "purchase", D(str(v))) for v in range(1, 101)])
    exact = profiling.describe_by(e).first()
    approx = profiling.describe_values(
        cleaning_rows(e), "amount", ["event_type"], approximate=True).first()
    assert exact["count"] == approx["count"] and abs(exact["p50"] - approx["p50"]) <= 1.0


def cleaning_rows(e):
    from playerlens.operators.cleaning import event_rows
    return event_rows(e)


def test_profile_sections(spark):
    from playerlens.plans import jobs
    from tests.conftest import data_dir

    rows = jobs.profile_tables(spark, data_dir("sf0.001")).collect()
    sections = {r["section"] for r in rows}
    assert sections == {"coerce_temporal", "column_type", "missing", "describe", "describe_by", "daily_users"}
    lines = [r["value"] for r in rows if r["section"] == "coerce_temporal" and r["metric"] == "lines"][0]
    assert lines > 0
