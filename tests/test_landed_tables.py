"""Landed drops merged into entity tables: corrections, reruns, stops, and the base tables that metrics read."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from playerlens.operators import monetization
from playerlens.plans import jobs, landed, tables
from playerlens.sources.tables import read_table
from tests.conftest import data_dir
from tests.oracle import assert_same


def _sorted(df):
    return sorted(map(str, df.collect()))


def _drop(spark, name, **files):
    """Lines of one made-up drop, each file given as text."""
    return spark.createDataFrame([(f"landing/{name}/{entity}.csv", k, line) for entity, text in files.items()
                                  for k, line in enumerate(["header", *text.split("\n")], start=1)],
                                 "file_name string, line_no long, line string")


def _drops(spark):
    session = "1,7,2026-03-0{} 10:00:00,2026-03-02 11:00:00,dice,{}"
    return [
        _drop(spark, "2026-03-01/a", users="7,2026-03-01,DE,organic,web", sessions=session.format(1, 5) + "\n2,8,2026-03-01 09:00:00,x,dice,1",
              events="1,7,2026-03-01 10:00:00, Purchase,4\n2,7,2026-03-03 10:00:00,deposit,9\n3,7,,deposit,1"),
        # The session moves to another day, and the only event of 3 March turns into a bonus.
        _drop(spark, "2026-03-04/b", sessions=session.format(2, -6), events="2,7,2026-03-03 10:00:00,bonus,9"),
        # A line is repaired, and one record is sent twice in a file.
        _drop(spark, "2026-03-05/c", sessions="2,8,2026-03-01 09:00:00,2026-03-01 09:30:00,dice,1\n" + session.format(2, 1) + "\n" + session.format(2, 2)),
    ]


def test_later_drops_correct_earlier_ones(spark, scratch_dir):
    drops = _drops(spark)
    whole = drops[0].union(drops[1]).union(drops[2])
    want = [("2026-03-01", 1, "4.00", "0.00", "1.00", 4.0), ("2026-03-02", 1, "0.00", "0.00", "2.00", 0.0)]
    for name, order in {"singly and again": [*drops, whole, drops[0]], "together": [whole], "backwards": drops[::-1]}.items():
        for lines in order:
            kpis = landed.refresh_from_landing(spark, lines, f"{scratch_dir}/{name}")
        got = kpis.orderBy("date").collect()
        assert [(str(r[0]), r[1], str(r[2]), str(r[3]), str(r[4]), r[5]) for r in got] == want, name
        store = landed.LandedTables(spark, f"{scratch_dir}/{name}")
        assert [tuple(r) for r in store.unknown_users().collect()] == [("play_sessions", 8, 1)]
        assert sorted((r["line_no"], r["reason"]) for r in store.bad_lines().collect()) == [(3, "bad_value"), (4, "null_field")]


@pytest.mark.parametrize("step", ["_refresh_kpis", "_merge"])
def test_a_stopped_refresh_can_be_repeated(spark, scratch_dir, monkeypatch, step):
    first, second, third = _drops(spark)
    want = _sorted(landed.refresh_from_landing(spark, first.union(second).union(third), f"{scratch_dir}/whole"))
    root, done = f"{scratch_dir}/stopped", []
    landed.refresh_from_landing(spark, first, root)
    work = getattr(landed.LandedTables, step)

    def stopping(self, *args):
        if done:
            raise KeyboardInterrupt
        done.append(work(self, *args))
        if step == "_refresh_kpis":
            raise KeyboardInterrupt
        return done[0]

    with monkeypatch.context() as patch:
        patch.setattr(landed.LandedTables, step, stopping)
        with pytest.raises(KeyboardInterrupt):
            landed.refresh_from_landing(spark, second.union(third), root)
    assert _sorted(landed.refresh_from_landing(spark, second.union(third), root)) == want


def test_drops_and_corrections_of_the_tables(spark, scratch_dir):
    folder = data_dir("sf0.001")
    lines = read_table(spark, folder, "landing_lines")
    assert_same(landed.refresh_from_landing(spark, lines, f"{scratch_dir}/lines"), folder, landed.REFRESH_FROM_LANDING_SQL)
    corrections = read_table(spark, folder, "landing_corrections")
    after = landed.refresh_from_landing(spark, corrections, f"{scratch_dir}/lines")
    os.makedirs(f"{scratch_dir}/both")
    lines.union(corrections).toPandas().to_parquet(f"{scratch_dir}/both/landing_lines.parquet")
    assert_same(after, f"{scratch_dir}/both", landed.REFRESH_FROM_LANDING_SQL)


def test_player_history_takes_late_drops_by_date(spark, scratch_dir):
    row = "7,2026-03-01,{},organic,{}"
    drops = {"2026-03-05/a": row.format("DE", "android"), "2026-03-01/a": "8,2026-03-01,DE,x,web\n" + row.format("at", "web") + "\n" + row.format("de ", "ios"),
             "2026-03-09/b": row.format("DE", "Android ") + "\n" + "7,,DE,x,web", "2026-02-30/a": row.format("FR", "web"),
             "2026-03-12/a": row.format("DE", '" "')}
    lines = [_drop(spark, name, users=text, sessions="1,7,x") for name, text in drops.items()]
    late = _drop(spark, "2026-03-12/a", users=row.format("DE", "web"))  # a path of the first feed again
    empty = lines[0].limit(0)
    want = [(7, "2026-03-01", "2026-03-05", "DE", "ios"), (7, "2026-03-05", "2026-03-12", "DE", "android"), (7, "2026-03-12", "None", "DE", "web"),
            (8, "2026-03-01", "None", "DE", "web")]

    def rows(history):
        return [(r["user_id"], str(r["valid_from"]), str(r["valid_to"]), r["country"], r["device"]) for r in history.orderBy("user_id", "valid_from").collect()]

    root = f"{scratch_dir}/singly"
    landed.player_history(spark, empty, late, root)
    for drop in (*lines, lines[1]):
        found = rows(landed.player_history(spark, drop, empty, root))
    assert found == want
    assert [r["reason"] for r in landed.LandedTables(spark, root).bad_lines().collect()] == ["null_field"]
    whole = lines[0].union(lines[1]).union(lines[2]).union(lines[3]).union(lines[4])
    assert rows(landed.player_history(spark, whole, late, f"{scratch_dir}/together")) == want
    without = rows(landed.player_history(spark, whole, empty, f"{scratch_dir}/first feed"))
    assert without == [*want[:2], (7, "2026-03-12", "None", "DE", None), want[3]]


def test_restated_days_name_what_corrections_changed(spark, scratch_dir):
    session = "{},7,2026-03-0{} 10:00:00,2026-03-09 11:00:00,dice,{}"
    lines = _drop(spark, "2026-03-01/a", events="1,7,2026-03-02 10:00:00,purchase,5\n2,7,2026-03-04 10:00:00,deposit,1\n3,7,2026-03-04 10:00:00,bonus,1",
                  sessions="\n".join(session.format(k, k, 3) for k in (5, 6)))
    corrections = _drop(
        spark, "2026-03-01/a", sessions=session.format(5, 5, 3) + "\n" + session.format(6, 6, 4).replace("dice", "chess") + "\n" + session.format(7, 6, -1),
        events="1,7,2026-03-03 10:00:00,Purchase,5\n2,7,2026-03-04 10:00:00, Deposit,1\n3,7,2026-03-04 10:00:00,bonus,8\nx,7,2026-03-04 10:00:00,bonus,8")
    for _ in range(2):
        report = landed.restated_days(spark, lines, corrections, scratch_dir).orderBy("date").collect()
        # The purchase moves by a day. On the 6th one session changes and another is new, which leaves the figures as they were.
        assert [(str(r["date"]), r["purchases_before"], r["purchases_after"], r["dau_before"], r["changed_records"]) for r in report] == [
            ("2026-03-02", 5, 0, 0, 1), ("2026-03-03", 0, 5, 0, 1)]
    more = _drop(spark, "2026-03-02/a", sessions=session.format(5, 5, 4))
    report = landed.restated_days(spark, lines, corrections.union(more), scratch_dir).filter("date = '2026-03-05'").collect()
    assert [(r["revenue_before"], r["revenue_after"], r["dau_after"], r["changed_records"]) for r in report] == [(3, 4, 1, 1)]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_stored_base_tables_serve_the_metrics(spark, scratch_dir, name):
    folder = data_dir(name)
    days = jobs.player_day_table(spark, folder, scratch_dir)
    assert_same(days, folder, tables.PLAYER_DAY_TABLE_SQL, rel=1e-7, abs_tol=1e-7)
    days = jobs.player_day_table(spark, folder, scratch_dir)  # a rerun replaces the tables
    assert_same(days, folder, tables.PLAYER_DAY_TABLE_SQL, rel=1e-7, abs_tol=1e-7)
    raw = [read_table(spark, folder, t) for t in ("play_sessions", "wallet_events")]
    stored = [spark.read.parquet(f"{scratch_dir}/{t}") for t in ("sessions", "events")]
    for metric in (monetization.daily_kpis, monetization.monthly_kpis, monetization.weekly_kpis):
        assert _sorted(metric(*stored, unique=True)) == _sorted(metric(*raw))
    shuffles = lambda df: df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
    assert shuffles(monetization.daily_kpis(*stored, unique=True)) < shuffles(monetization.daily_kpis(*raw))
    active = days.filter("sessions > 0").groupBy("day").agg(F.count("*").alias("dau"))
    assert _sorted(active) == _sorted(jobs.dau(spark, folder).select(F.col("converted_date").alias("day"), "dau"))
