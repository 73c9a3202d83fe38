"""One job per metric: read the tables of ``folder`` and return the metric's DataFrame.

Each job only wires stored tables to an operator; the work is in
``playerlens.operators``. Most jobs run once the caller acts on the returned
DataFrame; those that rank rows, learn from them or write tables run parts of
their work before.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerlens.operators import activity, cleaning, experiments, lifecycle, monetization, profiling, segmentation
from playerlens.operators import prediction, targeting, timeline
from playerlens.plans import landed
from playerlens.plans import tables as writers
from playerlens.session import output_path
from playerlens.sources import database, landing
from playerlens.sources.tables import Tables, feed_path
from playerlens.streaming import feeds


def _t(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


# activity ----------------------------------------------------------------------

def dau(spark: SparkSession, folder: str) -> DataFrame:
    return activity.dau(_t(spark, folder).play_sessions)


def mau(spark: SparkSession, folder: str) -> DataFrame:
    return activity.mau(_t(spark, folder).play_sessions)


def stickiness(spark: SparkSession, folder: str) -> DataFrame:
    return activity.stickiness(_t(spark, folder).play_sessions)


def avg_session_minutes(spark: SparkSession, folder: str) -> DataFrame:
    return activity.avg_session_minutes(_t(spark, folder).play_sessions)


def top_games(spark: SparkSession, folder: str) -> DataFrame:
    return activity.top_games(_t(spark, folder).play_sessions)


def game_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return activity.game_kpis(_t(spark, folder).play_sessions)


def session_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return activity.session_length_histogram(_t(spark, folder).play_sessions)


def rolling_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return activity.rolling_revenue(_t(spark, folder).play_sessions)


def kpi_trend(spark: SparkSession, folder: str) -> DataFrame:
    return activity.kpi_trend(_t(spark, folder).play_sessions)


def revenue_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return activity.revenue_anomalies(_t(spark, folder).play_sessions)


def revenue_anomalies_by_game(spark: SparkSession, folder: str) -> DataFrame:
    return activity.revenue_anomalies_by_game(_t(spark, folder).play_sessions)


def peak_concurrency(spark: SparkSession, folder: str) -> DataFrame:
    return activity.peak_concurrency(_t(spark, folder).play_sessions)


def approx_dau(spark: SparkSession, folder: str) -> DataFrame:
    return activity.approx_dau(_t(spark, folder).play_sessions)


def approx_mau(spark: SparkSession, folder: str) -> DataFrame:
    return activity.approx_mau(_t(spark, folder).play_sessions)


def approx_session_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return activity.approx_session_quantiles(_t(spark, folder).play_sessions)


# lifecycle ---------------------------------------------------------------------

def daily_registrations(spark: SparkSession, folder: str) -> DataFrame:
    return lifecycle.daily_registrations(_t(spark, folder).players)


def top_countries(spark: SparkSession, folder: str) -> DataFrame:
    return lifecycle.top_countries(_t(spark, folder).players)


def time_to_first_deposit(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return lifecycle.time_to_first_deposit(t.players, t.wallet_events)


def deposit_conversion(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return lifecycle.deposit_conversion(t.players, t.wallet_events)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return lifecycle.cohort_retention(t.players, t.play_sessions)


def retention_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return lifecycle.retention_by_segment(t.players, t.play_sessions)


def weekly_retention(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return lifecycle.weekly_retention(t.players, t.play_sessions)


def user_milestones(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return lifecycle.user_milestones(t.players, t.play_sessions, t.wallet_events)


def funnel_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return lifecycle.funnel_summary(t.players, t.play_sessions, t.wallet_events)


def funnel_by_source(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return lifecycle.funnel_by_source(t.players, t.play_sessions, t.wallet_events)


def churned_users(spark: SparkSession, folder: str) -> DataFrame:
    return lifecycle.churned_users(_t(spark, folder).play_sessions)


# monetisation ------------------------------------------------------------------

def daily_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    return monetization.daily_event_counts(_t(spark, folder).wallet_events)


def paying_users(spark: SparkSession, folder: str) -> DataFrame:
    return monetization.paying_users(_t(spark, folder).wallet_events)


def recent_big_spenders(spark: SparkSession, folder: str) -> DataFrame:
    return monetization.recent_big_spenders(_t(spark, folder).wallet_events)


def payer_conversion(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return monetization.payer_conversion(t.play_sessions, t.wallet_events)


def arppu(spark: SparkSession, folder: str) -> DataFrame:
    return monetization.arppu(_t(spark, folder).wallet_events)


def arpdau(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return monetization.arpdau(t.play_sessions, t.wallet_events)


def revenue_mix(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return monetization.revenue_mix(t.players, t.play_sessions)


def cohort_ltv(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return monetization.cohort_ltv(t.players, t.wallet_events)


def cohort_ltv_curve(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return monetization.cohort_ltv_curve(t.players, t.wallet_events)


def player_net_deposits(spark: SparkSession, folder: str) -> DataFrame:
    return monetization.player_net_deposits(_t(spark, folder).wallet_events)


def rolling_user_purchases(spark: SparkSession, folder: str) -> DataFrame:
    return monetization.rolling_user_purchases(_t(spark, folder).wallet_events)


def daily_kpis(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return monetization.daily_kpis(t.play_sessions, t.wallet_events)


def monthly_kpis(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return monetization.monthly_kpis(t.play_sessions, t.wallet_events)


def weekly_kpis(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return monetization.weekly_kpis(t.play_sessions, t.wallet_events)


def country_kpis(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return monetization.country_kpis(t.players, t.play_sessions, t.wallet_events)


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return monetization.late_arrivals(_t(spark, folder).wallet_events)


def approx_top_spenders(spark: SparkSession, folder: str) -> DataFrame:
    return monetization.approx_top_spenders(_t(spark, folder).wallet_events)


# cleaning ----------------------------------------------------------------------

def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.check_constraints(_t(spark, folder).entity_tables())


# profiling ---------------------------------------------------------------------

def column_types(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.column_types(spark, _t(spark, folder).entity_tables())


def missing_report(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.missing_report(_t(spark, folder).entity_tables())


def describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return profiling.describe_numeric(t.play_sessions, t.wallet_events)


def describe_by(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.describe_by(_t(spark, folder).wallet_events)


def amount_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.amount_histogram(_t(spark, folder).wallet_events)


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.approx_amount_quantiles(_t(spark, folder).wallet_events)


def profile_tables(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return profiling.profile_tables(spark, t.entity_tables(), landing=t.landing_lines)


# segmentation ------------------------------------------------------------------

def rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return segmentation.rfm_scores(t.players, t.play_sessions, t.wallet_events)


def rfm_kmeans_segments(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return segmentation.rfm_kmeans_segments(t.players, t.play_sessions, t.wallet_events)


# experiments -------------------------------------------------------------------

def ab_srm(spark: SparkSession, folder: str) -> DataFrame:
    return experiments.ab_srm(_t(spark, folder).ab_assignments)


def ab_uplift(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return experiments.ab_uplift(t.ab_assignments, t.wallet_events)


def ab_ttest(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return experiments.ab_ttest(t.ab_assignments, t.wallet_events)


def ab_bootstrap_ci(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return experiments.ab_bootstrap_ci(t.ab_assignments, t.wallet_events)


def ab_guardrails(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return experiments.ab_guardrails(t.ab_assignments, t.play_sessions)


def ab_sequential_monitor(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return experiments.ab_sequential_monitor(t.ab_assignments, t.wallet_events)


def ab_segment_effects(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return experiments.ab_segment_effects(t.ab_assignments, t.players, t.wallet_events)


# players through time -----------------------------------------------------------

def purchase_games(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return timeline.purchase_games(t.wallet_events, t.play_sessions)


def bonus_response(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.bonus_response(_t(spark, folder).wallet_events)


def withdrawal_review(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.withdrawal_review(_t(spark, folder).wallet_events)


def player_play_time(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.player_play_time(_t(spark, folder).play_sessions)


def player_journeys(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return timeline.player_journeys(t.play_sessions, t.wallet_events)


def growth_accounting(spark: SparkSession, folder: str) -> DataFrame:
    return lifecycle.growth_accounting(_t(spark, folder).play_sessions)


# prediction --------------------------------------------------------------------

def active_player_forecast(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return prediction.active_player_forecast(t.players, t.play_sessions)


def churn_propensity(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return prediction.churn_propensity(t.players, t.play_sessions, t.wallet_events)


def ltv30_prediction(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return prediction.ltv30_prediction(t.players, t.play_sessions, t.wallet_events)


def bonus_targeting(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return targeting.bonus_targeting(t.players, t.play_sessions, t.wallet_events)


# landed files ------------------------------------------------------------------

def detect_delimiter(spark: SparkSession, folder: str) -> DataFrame:
    return landing.detect_delimiter(_t(spark, folder).landing_lines)


def read_csv_table(spark: SparkSession, folder: str, entity: str = "sessions") -> DataFrame:
    return landing.read_csv_table(_t(spark, folder).landing_lines, entity)


def coerce_temporal(spark: SparkSession, folder: str) -> DataFrame:
    return landing.coerce_temporal(_t(spark, folder).landing_lines)


def quarantine_bad_lines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write every unparseable landed line with its reason and return the written table."""
    out = out or output_path(spark, "quarantine_bad_lines", folder)
    landing.quarantine_bad_lines(_t(spark, folder).landing_lines).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def load_dataset(spark: SparkSession, folder: str, out: str | None = None, overwrite: bool | None = None) -> DataFrame:
    """Load the landed drops into typed tables under ``out`` and report.

    Tables already in a given ``out`` are replaced only if ``overwrite`` is set;
    the default location holds nothing but earlier loads and is replaced.
    """
    overwrite = out is None if overwrite is None else overwrite
    out = out or output_path(spark, "load_dataset", folder)
    return landing.load_dataset(spark, _t(spark, folder).landing_lines, out, overwrite=overwrite)


# written tables ----------------------------------------------------------------

def clean_players(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return writers.write_clean_players(spark, _t(spark, folder).players,
                                       out or output_path(spark, "clean_players", folder))


def clean_play_sessions(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    t = _t(spark, folder)
    return writers.write_clean_play_sessions(spark, t.play_sessions, t.players,
                                             out or output_path(spark, "clean_play_sessions", folder))


def dedupe_wallet_events(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return writers.write_dedupe_wallet_events(spark, _t(spark, folder).wallet_events,
                                              out or output_path(spark, "dedupe_wallet_events", folder))


def clean_ab_assignments(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return writers.write_clean_ab_assignments(spark, _t(spark, folder).ab_assignments,
                                              out or output_path(spark, "clean_ab_assignments", folder))


def daily_kpi_table(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    t = _t(spark, folder)
    return writers.write_daily_kpi_table(spark, t.play_sessions, t.wallet_events,
                                         out or output_path(spark, "daily_kpi_table", folder))


def player_profile_table(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    t = _t(spark, folder)
    return writers.write_player_profile_table(spark, t.players, t.play_sessions, t.wallet_events,
                                              out or output_path(spark, "player_profile_table", folder))


def merge_wallet_events(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    return writers.merge_wallet_events(spark, _t(spark, folder).wallet_events,
                                       root or output_path(spark, "merge_wallet_events", folder))


def incremental_daily_money(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    return writers.incremental_daily_money(spark, _t(spark, folder).wallet_events,
                                           root or output_path(spark, "incremental_daily_money", folder))


def player_day_table(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    t = _t(spark, folder)
    return writers.write_player_day_table(spark, t.play_sessions, t.wallet_events,
                                          out or output_path(spark, "player_day_table", folder))


def segment_cube(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    t = _t(spark, folder)
    return writers.write_segment_cube(t.players, t.play_sessions, out or output_path(spark, "segment_cube", folder))


def refresh_from_landing(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    return landed.refresh_from_landing(spark, _t(spark, folder).landing_lines,
                                       root or output_path(spark, "refresh_from_landing", folder))


def player_history(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    t = _t(spark, folder)
    return landed.player_history(spark, t.landing_lines, t.landing_corrections, root or output_path(spark, "player_history", folder))


def restated_days(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    t = _t(spark, folder)
    return landed.restated_days(spark, t.landing_lines, t.landing_corrections, root or output_path(spark, "restated_days", folder))


# streams -----------------------------------------------------------------------

def streaming_dau(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    return feeds.streaming_dau(spark, feed_path(folder, "play_sessions"),
                               root or output_path(spark, "streaming_dau", folder))


def streaming_daily_money(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    return feeds.streaming_daily_money(spark, feed_path(folder, "wallet_events"),
                                       root or output_path(spark, "streaming_daily_money", folder))


def streaming_event_dedup(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    return feeds.streaming_event_dedup(spark, feed_path(folder, "wallet_events"),
                                       root or output_path(spark, "streaming_event_dedup", folder))


def streaming_spend_alerts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    return feeds.streaming_spend_alerts(spark, feed_path(folder, "wallet_events"),
                                        root or output_path(spark, "streaming_spend_alerts", folder))


# relational database -----------------------------------------------------------

DERBY_DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"


DATABASE_KEYS = {"players": "user_id", "play_sessions": "session_id", "wallet_events": "event_id", "ab_assignments": "user_id"}


def _database_copies(spark: SparkSession, folder: str, url: str | None,
                     properties: dict[str, str] | None) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Append the four entity tables to a database and read them back in parallel ranges: source and copy of each.

    Without ``url`` the target is an in-memory Derby database inside this Spark
    JVM, which only a local-mode session can reach; pass a server URL on a cluster.
    """
    if url is None:
        url = f"jdbc:derby:memory:playerlens_{uuid.uuid4().hex[:12]};create=true"
        properties = {"driver": DERBY_DRIVER, **(properties or {})}
    props = {"preferTimestampNTZ": "true", **(properties or {})}
    copies = {}
    for name, df in _t(spark, folder).entity_tables().items():
        database.write_database_table(df, url, name, properties=props)
        copies[name] = df, database.read_database_table(spark, url, name, partition_column=DATABASE_KEYS[name], properties=props)
    return copies


def database_table_io(spark: SparkSession, folder: str, url: str | None = None,
                      properties: dict[str, str] | None = None) -> DataFrame:
    """Copy the entity tables through a database and return per table the rows written and read back."""
    rows = [df.agg(F.count("*").alias("rows_written")).crossJoin(back.agg(F.count("*").alias("rows_read")))
            .select(F.lit(name).alias("table_name"), "*") for name, (df, back) in _database_copies(spark, folder, url, properties).items()]
    return reduce(DataFrame.union, rows)


def verify_database_copy(spark: SparkSession, folder: str, url: str | None = None,
                         properties: dict[str, str] | None = None) -> DataFrame:
    """Copy the entity tables through a database and show per column that every value survived."""
    checks = [database.verify_copy(df, back).select(F.lit(name).alias("table_name"), "*")
              for name, (df, back) in _database_copies(spark, folder, url, properties).items()]
    return reduce(DataFrame.union, checks)
