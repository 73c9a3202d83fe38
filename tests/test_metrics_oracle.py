"""Every metric with a DuckDB statement agrees with it on clean and on dirty tables."""

from __future__ import annotations

import pytest

from playerlens.operators import activity, cleaning, monetization, segmentation
from playerlens.plans import jobs, landed, tables
from playerlens.streaming import feeds
from tests.conftest import data_dir
from tests.oracle import assert_same


WRITTEN = [
    ("clean_players", jobs.clean_players, cleaning.CLEAN_PLAYERS_SQL),
    ("clean_play_sessions", jobs.clean_play_sessions, cleaning.CLEAN_PLAY_SESSIONS_SQL),
    ("dedupe_wallet_events", jobs.dedupe_wallet_events, cleaning.DEDUPE_WALLET_EVENTS_SQL),
    ("merge_wallet_events", jobs.merge_wallet_events, cleaning.DEDUPE_WALLET_EVENTS_SQL),
    ("incremental_daily_money", jobs.incremental_daily_money, monetization.DAILY_MONEY_SQL),
    ("daily_kpi_table", jobs.daily_kpi_table, monetization.DAILY_KPIS_SQL),
    ("segment_cube", jobs.segment_cube, segmentation.SEGMENT_CUBE_SQL),
    ("player_history", jobs.player_history, landed.PLAYER_HISTORY_SQL),
    ("restated_days", jobs.restated_days, landed.RESTATED_DAYS_SQL),
    ("player_profile_table", jobs.player_profile_table, tables.PLAYER_PROFILE_TABLE_SQL),
    ("streaming_dau", jobs.streaming_dau, activity.DAU_SQL),
    ("streaming_daily_money", jobs.streaming_daily_money, monetization.DAILY_MONEY_SQL),
    ("streaming_event_dedup", jobs.streaming_event_dedup, feeds.EARLIEST_DELIVERY_SQL),
    ("streaming_spend_alerts", jobs.streaming_spend_alerts, feeds.SPEND_ALERTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", WRITTEN, ids=[c[0] for c in WRITTEN])
def test_written_tables_match_duckdb(spark, scratch_dir, folder, name, job, sql):
    path = data_dir(folder)
    assert_same(job(spark, path, f"{scratch_dir}/{name}"), path, sql, rel=1e-7, abs_tol=1e-7)
