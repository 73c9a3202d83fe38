"""Approximate metrics stay inside their error bounds; models clear their quality bar; JDBC round-trips."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from playerlens.functions.text import lower_text
from playerlens.operators import activity, cleaning, monetization, prediction, profiling, segmentation
from playerlens.plans import jobs
from playerlens.sources.tables import Tables
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def tables(spark):
    return Tables(spark, data_dir("sf0.01"))


def test_approx_dau_and_mau_within_five_percent(tables):
    s = tables.play_sessions
    exact = {r[0]: r[1] for r in activity.dau(s).collect()}
    approx = {r[0]: r[1] for r in activity.approx_dau(s).collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
    exact_m = {r[0]: r[1] for r in activity.mau(s).collect()}
    approx_m = {r[0]: r[1] for r in activity.approx_mau(s).collect()}
    assert all(abs(approx_m[m] - exact_m[m]) <= 0.05 * exact_m[m] for m in exact_m)


def _rank_ok(values: list[float], q: float, got: float) -> bool:
    n = len(values)
    ranks = [i for i, v in enumerate(sorted(values)) if v == got]
    return bool(ranks) and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_approx_quantiles_rank_error(tables):
    ev = cleaning.event_rows(tables.wallet_events).filter(F.col("event_type").isNotNull() & F.col("amount").isNotNull())
    pdf = ev.select("event_type", F.col("amount").cast("double").alias("a")).toPandas()
    for r in profiling.approx_amount_quantiles(tables.wallet_events).collect():
        vals = pdf[pdf.event_type == r["event_type"]]["a"].tolist()
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            assert _rank_ok(vals, q, r[col])


def test_top_spenders_bounds(tables):
    totals = (cleaning.purchases(tables.wallet_events).groupBy("user_id")
              .agg(F.sum("amount").cast("double").alias("t")).toPandas())
    got = monetization.approx_top_spenders(tables.wallet_events).toPandas()
    t100 = totals["t"].dropna().sort_values(ascending=False).iloc[min(99, len(totals) - 1)]
    exact = dict(zip(totals.user_id, totals.t))
    assert len(got) == min(100, len(totals)) and got.user_id.is_unique
    assert all(exact[u] >= 0.95 * t100 for u in got.user_id)
    assert set(totals[totals.t > 1.05 * t100].user_id) <= set(got.user_id)


def test_churn_propensity_auc(spark, tables):
    scores = prediction.churn_propensity(tables.players, tables.play_sessions, tables.wallet_events)
    sess = cleaning.session_rows(tables.play_sessions, dedupe=False)
    last = sess.agg(F.max("day").alias("L"))
    after = (sess.crossJoin(last).filter(F.col("day") > F.date_sub("L", 14)).select("user_id").distinct()
             .withColumn("active", F.lit(1)))
    labelled = (scores.join(after, "user_id", "left")
                .withColumn("label", F.when(F.col("active").isNull(), 1.0).otherwise(0.0)))
    assert 0.0 <= labelled.agg(F.min("churn_probability")).first()[0]
    assert labelled.agg(F.max("churn_probability")).first()[0] <= 1.0
    auc = BinaryClassificationEvaluator(rawPredictionCol="churn_probability", labelCol="label").evaluate(labelled)
    assert auc >= 0.70


def test_session_quantiles_rank_error(tables):
    lengths = (cleaning.session_rows(tables.play_sessions).select(
        lower_text("game_played").alias("game"), activity.session_minutes().alias("m")).dropna().toPandas())
    got = activity.approx_session_quantiles(tables.play_sessions).toPandas().set_index("game_played")
    assert set(got.index) == set(lengths.game)
    for game, found in lengths.groupby("game"):
        for q, value in zip((0.5, 0.9, 0.99), got.loc[game].filter(regex="^p|median").tolist()):
            assert _rank_ok(found.m.tolist(), q, value)


def test_ltv_prediction_follows_the_first_month(tables):
    found = prediction.ltv30_prediction(tables.players, tables.play_sessions, tables.wallet_events).toPandas()
    first_day = cleaning.session_rows(tables.play_sessions).agg(F.min("day")).first()[0]
    assert found.registration_date.min() >= first_day and found.user_id.is_unique and (found.predicted_ltv_30 >= 0).all()
    bought = cleaning.purchases(tables.wallet_events).select("user_id", "day", "amount").toPandas().merge(found, on="user_id")
    age = (pd.to_datetime(bought.day) - pd.to_datetime(bought.registration_date)).dt.days
    spent = bought[(age >= 0) & (age < 30)].groupby("user_id").amount.sum().astype(float)
    grown = found.dropna(subset=["actual_ltv_30"]).set_index("user_id")
    assert (grown.actual_ltv_30 - spent.reindex(grown.index).fillna(0)).abs().max() < 1e-6
    assert 0 < len(grown) < len(found) and grown.predicted_ltv_30.corr(grown.actual_ltv_30) > 0.4


def test_predictions_on_a_few_days_of_data(tables):
    few = tables.play_sessions.filter("session_start < '2026-02-20'")
    scores = prediction.churn_propensity(tables.players, few, tables.wallet_events)
    assert {r[0] for r in scores.select("churn_probability").distinct().collect()} == {prediction.UNKNOWN}
    ltv = prediction.ltv30_prediction(tables.players, few, tables.wallet_events)
    assert ltv.count() > 0 and ltv.dropna(subset=["predicted_ltv_30"]).isEmpty()
    none = tables.play_sessions.limit(0)
    assert prediction.churn_propensity(tables.players, none, tables.wallet_events).isEmpty()
    assert prediction.ltv30_prediction(tables.players, none, tables.wallet_events).isEmpty()


def test_purchasers_without_amounts_count_as_zero(tables):
    events = tables.wallet_events.filter("lower(event_type) = 'purchase' and user_id is not null").limit(3)
    assert {r[0] for r in monetization.approx_top_spenders(events.withColumn(
        "amount", F.lit(None).cast("decimal(12,2)"))).select("total_estimate").collect()} == {0.0}


def test_segments_are_nearest_to_their_centre(spark):
    t = Tables(spark, data_dir("sf0.001"))
    found = segmentation.rfm_kmeans_segments(t.players, t.play_sessions, t.wallet_events, k=4).toPandas()
    assert len(found) == cleaning.canonical_players(t.players).count() and set(found.segment) == {0, 1, 2, 3}
    values = found[["recency", "frequency", "monetary"]].astype(float)
    values["recency"] = values["recency"].fillna(values["recency"].max() + 1)
    points = np.log1p(values.fillna(0).clip(lower=0))
    points = ((points - points.mean()) / points.std()).to_numpy()
    centres = np.stack([points[found.segment == k].mean(axis=0) for k in range(4)])
    nearest = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == found.segment).mean() > 0.98


def test_database_round_trip(spark):
    out = {r["table_name"]: (r["rows_written"], r["rows_read"])
           for r in jobs.database_table_io(spark, data_dir("sf0.001")).collect()}
    assert set(out) == {"players", "play_sessions", "wallet_events", "ab_assignments"}
    assert all(w == r and w > 0 for w, r in out.values())
