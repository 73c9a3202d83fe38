"""Physical plans: pruned scans, no Python over fact rows, single-partition steps only over aggregates."""

from __future__ import annotations

import re

import pytest

from playerlens.operators import cleaning, ranking, segmentation, targeting
from playerlens.plans import jobs
from playerlens.sources.tables import Tables
from tests.conftest import data_dir

METRICS = [
    "dau", "mau", "stickiness", "avg_session_minutes", "top_games", "game_kpis", "rolling_revenue", "kpi_trend",
    "revenue_anomalies", "revenue_anomalies_by_game", "peak_concurrency", "daily_registrations", "top_countries",
    "time_to_first_deposit", "deposit_conversion", "cohort_retention", "retention_by_segment", "weekly_retention",
    "user_milestones", "funnel_summary", "funnel_by_source", "churned_users", "daily_event_counts", "paying_users",
    "recent_big_spenders", "payer_conversion", "arppu", "arpdau", "revenue_mix", "cohort_ltv", "cohort_ltv_curve",
    "player_net_deposits", "rolling_user_purchases", "daily_kpis", "weekly_kpis", "monthly_kpis", "country_kpis",
    "late_arrivals", "check_constraints", "missing_report", "describe_numeric", "describe_by", "amount_histogram",
    "rfm_scores", "ab_srm", "ab_uplift", "ab_ttest", "ab_bootstrap_ci", "ab_guardrails", "ab_segment_effects",
    "ab_sequential_monitor", "weekly_kpis",
    "approx_dau", "approx_mau", "approx_session_quantiles", "approx_amount_quantiles", "approx_top_spenders",
    "detect_delimiter", "read_csv_table", "coerce_temporal", "session_length_histogram",
]
# Tail probabilities are evaluated by pandas UDFs on one row per test, bootstrap counts drawn per arm and distinct spend.
PYTHON_ON_AGGREGATES = {"ab_srm", "ab_ttest", "ab_guardrails", "ab_bootstrap_ci"}


def _plan(spark, name: str) -> list[str]:
    df = getattr(jobs, name)(spark, data_dir("sf0.001"))
    return df._jdf.queryExecution().executedPlan().toString().split("\n")


def _op(line: str) -> str:
    return re.sub(r"\(.*", "", re.sub(r"^[\s:+\-]*", "", line)).split(" ")[0]


@pytest.mark.parametrize("name", METRICS)
def test_plan_shape(spark, name):
    lines = _plan(spark, name)
    python = [l for l in lines if re.search(r"ArrowEvalPython|BatchEvalPython|InPandas", l)]
    if name in PYTHON_ON_AGGREGATES:
        for i, l in enumerate(lines):
            if l in python:
                below = [_op(x) for x in lines[i + 1:i + 8]]
                assert any(op.endswith("Aggregate") or op == "SortMergeJoin" or op.startswith("Broadcast")
                           for op in below), below
    else:
        assert not python
    for i, l in enumerate(lines):
        if "Exchange SinglePartition" in l:
            j = i + 1
            while _op(lines[j]) in ("Project", "Filter"):
                j += 1
            assert _op(lines[j]).endswith("Aggregate"), (name, lines[j])


def test_scan_is_pruned_and_filtered(spark):
    scan = [l for l in _plan(spark, "dau") if "FileScan parquet" in l][0]
    assert "ReadSchema: struct<user_id:bigint,session_start:timestamp_ntz>" in scan
    assert "PushedFilters: [IsNotNull(user_id)]" in scan


@pytest.mark.parametrize("key,job", [
    ("session_id", lambda t: cleaning.classify_play_sessions(t.play_sessions, t.players)),
    ("user_id", lambda t: segmentation.segment_cube(t.players, t.play_sessions)),
    ("user_id", lambda t: targeting._moments(t.players, t.play_sessions, t.wallet_events, 28, 14)),
], ids=["clean_play_sessions", "segment_cube", "bonus_targeting"])
def test_larger_tables_are_dealt_out_to_more_tasks(spark, monkeypatch, key, job):
    monkeypatch.setattr(ranking, "ROWS_PER_PARTITION", 40)
    tables = Tables(spark, data_dir("sf0.001"))
    plan = job(tables)._jdf.queryExecution().executedPlan().toString()
    parts = [int(n) for n in re.findall(rf"hashpartitioning\({key}#\d+L, (\d+)\), REPARTITION_BY_NUM", plan)]
    assert parts and min(parts) >= tables.play_sessions.count() / 40


def test_sessions_of_a_busy_player_are_not_sorted_together(spark):
    tables = Tables(spark, data_dir("sf0.001"))
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = cleaning.classify_play_sessions(tables.play_sessions, tables.players)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_constraints_read_each_table_twice_at_most(spark):
    scans = [l for l in _plan(spark, "check_constraints") if "FileScan parquet" in l]
    assert len(scans) <= 10  # counts of four tables, references of three, and the players these are held against
