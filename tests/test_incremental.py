"""Reruns, resumes and restarts of the table-writing and streaming jobs never double count."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import random
import time

from pyspark.sql import functions as F

from playerlens.operators import cleaning, monetization
from playerlens.plans import tables
from playerlens.plans.ledger import EventLedger
from playerlens.sources.tables import read_table
from playerlens.streaming import feeds
from tests.conftest import data_dir


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_merge_rerun_and_resume_equal_one_pass(spark, scratch_dir):
    events = read_table(spark, data_dir("odd"), "wallet_events")
    want = _sorted(cleaning.dedupe_wallet_events(events))
    root = f"{scratch_dir}/merge"
    days = sorted(r[0] for r in events.select(F.date_format(F.to_date("received_at"), "yyyy-MM-dd"))
                  .distinct().collect())
    for day in days[:5]:
        tables.merge_arrival_day(spark, events, root, day)
    tables.merge_arrival_day(spark, events, root, days[2])
    assert _sorted(tables.merge_wallet_events(spark, events, root)) == want
    assert _sorted(tables.merge_wallet_events(spark, events, root)) == want


def test_incremental_daily_money_equals_one_pass(spark, scratch_dir):
    events = read_table(spark, data_dir("odd"), "wallet_events")
    root = f"{scratch_dir}/money"
    got = _sorted(tables.incremental_daily_money(spark, events, root))
    assert got == _sorted(monetization.daily_money(events))
    assert _sorted(tables.incremental_daily_money(spark, events, root)) == got


def _deliveries(spark, *events):
    """Made-up purchases: (event_id, user_id, event type, hour of receipt on one day)."""
    day = dt.datetime(2026, 3, 1)
    rows = [(e, u, day, kind, decimal.Decimal(e), day + dt.timedelta(hours=h)) for e, u, kind, h in events]
    return spark.createDataFrame(rows, feeds.WALLET_SCHEMA)


def test_a_day_may_arrive_in_parts(spark, scratch_dir):
    first, second, third = (1, 7, "purchase", 1), (2, 7, "purchase", 2), (3, None, "purchase", 3)
    fourth = (4, 7, "gift", 4)
    root = f"{scratch_dir}/parts"
    parts = [[first], [second], [third], [first], [second, fourth], [first, second, third, fourth]]
    for part in parts:  # parts of equal size, growing ones, and some again
        merged = tables.merge_wallet_events(spark, _deliveries(spark, *part), f"{root}/merge")
        money = tables.incremental_daily_money(spark, _deliveries(spark, *part), f"{root}/money")
    whole = _deliveries(spark, first, second, third, fourth)
    assert _sorted(merged) == _sorted(cleaning.dedupe_wallet_events(whole)) and merged.count() == 2
    assert _sorted(money) == _sorted(monetization.daily_money(whole))
    aside = spark.read.parquet(f"{root}/merge/quarantine").select("event_id", "reason")
    assert _sorted(aside) == [(3, "null_user"), (4, "unknown_type")]


def test_feed_without_money_events(spark, scratch_dir):
    feed = f"{scratch_dir}/bonuses"
    _deliveries(spark, (1, 7, "bonus", 1)).coalesce(1).write.parquet(f"{feed}/a")
    assert feeds.streaming_daily_money(spark, f"{feed}/*", f"{scratch_dir}/money").collect() == []
    assert feeds.streaming_spend_alerts(spark, f"{feed}/*", f"{scratch_dir}/alerts").collect() == []


def test_daily_kpi_table_rerun_keeps_rows(spark, scratch_dir):
    t = data_dir("sf0.001")
    s, e = read_table(spark, t, "play_sessions"), read_table(spark, t, "wallet_events")
    out = f"{scratch_dir}/kpi"
    first = _sorted(tables.write_daily_kpi_table(spark, s, e, out))
    assert _sorted(tables.write_daily_kpi_table(spark, s, e, out)) == first
    assert first == _sorted(monetization.daily_kpis(s, e))


def _feed_files(spark, df, folder, parts):
    """Split ``df`` into ``parts`` files landing one after another, in received order."""
    ordered = df.withColumn("_k", F.ntile(parts).over(__import__("pyspark.sql").sql.Window.orderBy("received_at", "event_id")))
    paths = []
    for k in range(1, parts + 1):
        path = os.path.join(folder, f"part{k}")
        ordered.filter(F.col("_k") == k).drop("_k").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_stream_restart_does_not_double_count(spark, scratch_dir):
    events = read_table(spark, data_dir("odd"), "wallet_events")
    staging = f"{scratch_dir}/staging"
    parts = _feed_files(spark, events, staging, 3)
    feed = f"{scratch_dir}/feed"
    os.makedirs(feed)
    root = f"{scratch_dir}/state"
    for i, p in enumerate(parts):
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(feed, f"{i}-{f}"))
        money = feeds.streaming_daily_money(spark, feed, root)
        dedup = feeds.streaming_event_dedup(spark, feed, f"{root}-dedup")
    assert _sorted(money) == _sorted(monetization.daily_money(events))
    assert _sorted(dedup) == _sorted(cleaning.earliest_deliveries(events))
    assert _sorted(feeds.streaming_daily_money(spark, feed, root)) == _sorted(money)


def test_late_purchase_moves_alert_earlier(spark, scratch_dir):
    base = dt.datetime(2026, 3, 10, 12)
    schema = feeds.WALLET_SCHEMA

    def row(eid, t, amount, received):
        return (eid, 1, t, "purchase", decimal.Decimal(amount), received)

    feed = f"{scratch_dir}/alerts_feed"
    spark.createDataFrame([row(1, base, "60.00", base), row(2, base + dt.timedelta(days=2), "50.00", base)],
                          schema).coalesce(1).write.parquet(f"{feed}/a")
    root = f"{scratch_dir}/alerts_state"
    first = feeds.streaming_spend_alerts(spark, f"{feed}/*", root).collect()
    assert first[0]["alert_time"] == base + dt.timedelta(days=2)
    late = base - dt.timedelta(days=1)
    spark.createDataFrame([row(3, late, "45.00", base + dt.timedelta(days=3))], schema).coalesce(1) \
        .write.parquet(f"{feed}/b")
    again = feeds.streaming_spend_alerts(spark, f"{feed}/*", root).collect()
    assert len(again) == 1 and again[0]["alert_time"] == base
    assert again[0]["window_amount"] == decimal.Decimal("105.00")


def test_ledger_apply_twice_is_idempotent(spark, scratch_dir):
    events = read_table(spark, data_dir("sf0.001"), "wallet_events")
    ledger = EventLedger(spark, f"{scratch_dir}/ledger")
    once = _sorted(ledger.apply(events, "b1"))
    twice = _sorted(ledger.apply(events, "b1"))
    assert once == twice and ledger.rows().count() == len(once)
    assert ledger.apply(events, "b2").count() == 0


def test_late_purchase_raises_amount_at_same_alert_time(spark, scratch_dir):
    base = dt.datetime(2026, 4, 10, 12)
    schema = feeds.WALLET_SCHEMA
    feed = f"{scratch_dir}/alerts_feed2"
    spark.createDataFrame([(1, 7, base, "purchase", decimal.Decimal("120.00"), base)], schema) \
        .coalesce(1).write.parquet(f"{feed}/a")
    root = f"{scratch_dir}/alerts_state2"
    assert feeds.streaming_spend_alerts(spark, f"{feed}/*", root).first()["window_amount"] == decimal.Decimal("120.00")
    late = base - dt.timedelta(days=2)
    spark.createDataFrame([(2, 7, late, "purchase", decimal.Decimal("30.00"), base + dt.timedelta(days=1))], schema) \
        .coalesce(1).write.parquet(f"{feed}/b")
    r = feeds.streaming_spend_alerts(spark, f"{feed}/*", root).collect()
    assert len(r) == 1 and r[0]["alert_time"] == base and r[0]["window_amount"] == decimal.Decimal("150.00")


def test_later_purchase_leaves_an_earlier_alert_alone(spark, scratch_dir):
    base = dt.datetime(2026, 4, 10, 12)
    feed, root = f"{scratch_dir}/alerts_feed3", f"{scratch_dir}/alerts_state3"

    def deliver(name, *purchases):  # made-up purchases of one player: day and amount
        rows = [(day, 7, base + dt.timedelta(days=day), "purchase", decimal.Decimal(amount), base + dt.timedelta(days=day))
                for day, amount in purchases]
        spark.createDataFrame(rows, feeds.WALLET_SCHEMA).coalesce(1).write.parquet(f"{feed}/{name}")
        return [tuple(r) for r in feeds.streaming_spend_alerts(spark, f"{feed}/*", root).collect()]

    alert = [(7, base + dt.timedelta(days=4), decimal.Decimal("170.00"))]
    assert deliver("a", (0, "60.00"), (4, "110.00")) == alert
    assert deliver("b", (9, "5.00")) == alert


def test_trailing_week_spend_matches_brute_force(spark):
    # made-up purchases: a busy player over ten weeks, with equal times and steps of exactly seven days
    rng = random.Random(5)
    start, week = dt.datetime(2026, 1, 1), dt.timedelta(days=7)
    rows = [(1, start + dt.timedelta(hours=12 * rng.randrange(140)), decimal.Decimal(rng.randrange(1, 900))) for _ in range(300)]
    rows += [(2, start + k * week, decimal.Decimal(10)) for k in range(5)] + [(2, start, None)]
    got = feeds.trailing_week_spend(spark.createDataFrame(rows, "user_id long, event_time timestamp_ntz, amount decimal(12,2)"))
    expected = {(u, t): sum(a for v, s, a in rows if v == u and a is not None and t - week < s <= t) for u, t, _ in rows}
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(expected) and {(u, t): a for u, t, a in found} == expected


def test_trailing_week_spend_of_a_very_busy_player_takes_no_longer_per_purchase(spark):
    # made-up purchases: one a minute for three weeks, 10,080 in every window
    rows = spark.range(3 * 10_080).select(
        F.lit(1).cast("long").alias("user_id"), (F.lit(dt.datetime(2026, 1, 1)).cast("timestamp_ntz") + F.make_dt_interval(mins="id")).alias("event_time"),
        F.lit(2).cast("decimal(12,2)").alias("amount"))
    begun = time.monotonic()
    totals = [int(r["window_amount"]) for r in feeds.trailing_week_spend(rows).orderBy("event_time").collect()]
    assert totals == [2 * min(k + 1, 10_080) for k in range(3 * 10_080)]
    assert time.monotonic() - begun < 60  # adding up every window by itself takes minutes


def test_streaming_dau_restart_matches_batch(spark, scratch_dir):
    from playerlens.operators import activity

    sessions = read_table(spark, data_dir("odd"), "play_sessions")
    feed = f"{scratch_dir}/sessions_feed"
    halves = sessions.randomSplit([0.5, 0.5], seed=3)
    root = f"{scratch_dir}/dau_state"
    halves[0].coalesce(1).write.parquet(f"{feed}/part1")
    feeds.streaming_dau(spark, f"{feed}/*", root)
    halves[1].coalesce(1).write.parquet(f"{feed}/part2")
    got = feeds.streaming_dau(spark, f"{feed}/*", root)
    assert _sorted(got) == _sorted(activity.dau(sessions))
    assert _sorted(feeds.streaming_dau(spark, f"{feed}/*", root)) == _sorted(got)
