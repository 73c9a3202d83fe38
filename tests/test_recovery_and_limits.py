"""Late arrivals, interrupted runs and limiting cases, with expected rows written by hand."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from playerlens.operators import activity
from playerlens.operators.ranking import rank_rows
from playerlens.plans import tables
from playerlens.plans.ledger import EVENT_SCHEMA, EventLedger
from playerlens.sources import landing

DAY = dt.datetime(2026, 3, 10)


def events(spark, *rows):
    """Purchases (event_id, user_id, amount, hour received) of one day."""
    return spark.createDataFrame(
        [(e, u, DAY, "purchase", decimal.Decimal(a), DAY + dt.timedelta(hours=h)) for e, u, a, h in rows], EVENT_SCHEMA)


def test_rows_that_arrive_later_the_same_day_are_merged(spark, scratch_dir):
    morning, evening = (1, 7, 10, 8), (2, 7, 5, 20)
    tables.merge_wallet_events(spark, events(spark, morning), scratch_dir)
    got = tables.merge_wallet_events(spark, events(spark, morning, evening, (3, None, 5, 21)), scratch_dir)
    assert sorted(r["event_id"] for r in got.collect()) == [1, 2]
    assert [(r["event_id"], r["reason"]) for r in spark.read.parquet(f"{scratch_dir}/quarantine").collect()] == [(3, "null_user")]


@pytest.mark.parametrize("step", ["refresh_daily_money", "commit"])
def test_a_stopped_run_loses_nothing(spark, scratch_dir, monkeypatch, step):
    def stop(*_):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patched:
        patched.setattr(*((tables, step) if step != "commit" else (EventLedger, "_commit")), stop)
        with pytest.raises(RuntimeError):
            tables.incremental_daily_money(spark, events(spark, (1, 7, 10, 8)), scratch_dir)
    got = tables.incremental_daily_money(spark, events(spark, (1, 7, 10, 8), (2, 8, 5, 9)), scratch_dir).collect()
    assert [(r["event_date"], r["purchases_sum"], r["purchase_users"]) for r in got] == [(DAY.date(), 15, 2)]


def test_sessions_that_end_at_midnight_leave_the_next_day_out(spark):
    rows = [(k, k, DAY + dt.timedelta(hours=22 + k), DAY + dt.timedelta(days=1), "g", decimal.Decimal(0)) for k in (0, 1)]
    sessions = spark.createDataFrame(rows, "session_id long, user_id long, session_start timestamp_ntz, "
                                           "session_end timestamp_ntz, game_played string, revenue decimal(12,2)")
    assert [tuple(r) for r in activity.peak_concurrency(sessions).collect()] == [(DAY.date(), 2)]


def test_a_very_long_quoted_field_is_one_field(spark):
    field = 'a,""b' * 200_000
    row = spark.createDataFrame([(f'1,"{field}",2',)], "line string")
    fields, well_formed = landing.split_fields(F.col("line"), F.lit(","))
    got = row.select(F.size(fields).alias("n"), well_formed.alias("ok")).first()
    assert tuple(got) == (3, True)


def test_ranks_do_not_depend_on_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        rows = spark.range(500_000).select(F.xxhash64("id").alias("v"), "id", F.lit("x").alias("more"))
        got = rank_rows(rows, ["v", "id"]).agg(F.min("_rank"), F.max("_rank"), F.count_distinct("_rank")).first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert tuple(got) == (0, 499_999, 500_000)
