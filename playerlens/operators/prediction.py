"""Predictive scores trained with Spark ML on behaviour features, and a forecast of active players.

Features are per-player aggregates computed with the same cleaning rules as
the metrics; training and scoring are distributed Spark ML jobs, and only
model coefficients reach the driver. Training inputs are persisted for the
optimiser's passes (memory, spilling to disk; lost blocks are recomputed
from lineage).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerlens.functions.numeric import minutes_between
from playerlens.operators.activity import session_minutes
from playerlens.operators.cleaning import canonical_players, event_rows, session_rows
from playerlens.operators.ranking import stored

CHURN_FEATURES = ["recency", "sessions_7", "sessions_14", "sessions_30", "active_days_30", "sessions_all",
                  "minutes_30", "purchases_30", "deposits_30", "tenure"]
UNKNOWN = 0.5  # churn probability that nothing was learned about


def _behaviour_at(players: DataFrame, sessions: DataFrame, events: DataFrame, cut: F.Column) -> DataFrame:
    """Per player with a session on or before ``cut`` (a date column): features using data up to ``cut``."""
    sess = session_rows(sessions).crossJoin(F.broadcast(cut)).filter(F.col("day") <= F.col("cut"))
    valid = F.col("session_end").isNotNull() & (F.col("session_end") >= F.col("session_start"))
    age = F.datediff("cut", "day")
    per_user = sess.groupBy("user_id").agg(
        F.min(age).alias("recency"),
        F.count_if(age < 7).alias("sessions_7"), F.count_if(age < 14).alias("sessions_14"),
        F.count_if(age < 30).alias("sessions_30"),
        F.count_distinct(F.when(age < 30, F.col("day"))).alias("active_days_30"),
        F.count("*").alias("sessions_all"),
        F.sum(F.when(valid & (age < 30), minutes_between("session_start", "session_end"))).alias("minutes_30"),
        F.first("cut").alias("cut"))
    ev = event_rows(events).crossJoin(F.broadcast(cut)).filter(
        (F.col("day") <= F.col("cut")) & (F.datediff("cut", "day") < 30))
    money = ev.groupBy("user_id").agg(
        F.sum(F.when(F.col("event_type") == "purchase", F.col("amount"))).cast("double").alias("purchases_30"),
        F.sum(F.when(F.col("event_type") == "deposit", F.col("amount"))).cast("double").alias("deposits_30"))
    attrs = canonical_players(players).select("user_id", "registration_date")
    feats = (per_user.join(attrs, "user_id").join(money, "user_id", "left")
             .withColumn("tenure", F.datediff("cut", "registration_date")))
    return feats.fillna(0, subset=CHURN_FEATURES)


def _log_features(df: DataFrame, names: list[str]) -> DataFrame:
    for n in names:
        df = df.withColumn(n, F.log1p(F.greatest(F.col(n).cast("double"), F.lit(0.0))))
    return df


def churn_propensity(players: DataFrame, sessions: DataFrame, events: DataFrame, horizon: int = 14,
                     seed: int = 11) -> DataFrame:
    """Probability that each recently active player churns within ``horizon`` days after the cut.

    With L the latest session day and cut = L - horizon, a logistic regression
    is trained on behaviour up to cut - horizon, labelled by whether the
    player played in the following ``horizon`` days, and applied to behaviour
    up to cut. The label of the scored period is never used.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    last = session_rows(sessions, dedupe=False).agg(F.max("day").alias("last_day"))
    score_cut = last.select(F.date_sub("last_day", horizon).alias("cut"))
    train_cut = last.select(F.date_sub("last_day", 2 * horizon).alias("cut"))
    train = _behaviour_at(players, sessions, events, train_cut)
    later = (session_rows(sessions, dedupe=False).crossJoin(F.broadcast(train_cut))
             .filter((F.col("day") > F.col("cut")) & (F.col("day") <= F.date_add("cut", horizon)))
             .select("user_id").distinct().withColumn("returned", F.lit(1)))
    train = train.join(later, "user_id", "left").withColumn(
        "label", F.when(F.col("returned").isNull(), 1.0).otherwise(0.0))
    spec = Pipeline(stages=[
        VectorAssembler(inputCols=CHURN_FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    train = _log_features(train, CHURN_FEATURES).persist(StorageLevel.MEMORY_AND_DISK)
    behaviour = _log_features(_behaviour_at(players, sessions, events, score_cut), CHURN_FEATURES)
    if train.isEmpty():
        train.unpersist()
        return behaviour.select("user_id", F.lit(UNKNOWN).alias("churn_probability"))
    model = spec.fit(train)
    train.unpersist()
    scored = model.transform(behaviour)
    return scored.select("user_id", vector_to_array("probability")[1].alias("churn_probability"))


LTV_FEATURES = ["sessions_7", "active_days_7", "minutes_7", "purchases_7", "purchase_count_7", "deposits_7",
                "deposit_count_7", "is_android", "is_ios", "is_web"]


def ltv30_prediction(players: DataFrame, sessions: DataFrame, events: DataFrame, early_days: int = 7,
                     horizon: int = 30, seed: int = 5) -> DataFrame:
    """Predicted 30-day purchase value of every player from their first ``early_days`` days.

    A gradient-boosted regression is trained on players whose first
    ``horizon`` days lie within the data, target = purchases dated in
    [registration, registration + horizon). Every player whose first
    ``early_days`` days lie within the data is scored; ``actual_ltv_30`` is
    filled where the 30 days are complete. Players who registered before the
    first day of data are left out, as their first days were not recorded.
    Without anyone to train on, predictions are null.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GBTRegressor

    attrs = canonical_players(players).filter(F.col("registration_date").isNotNull())
    span = session_rows(sessions, dedupe=False).agg(F.min("day").alias("data_start"), F.max("day").alias("data_end"))
    registered = attrs.select("user_id", "registration_date")
    age = F.datediff("day", "registration_date")
    early = lambda name: F.sum(F.when(age < early_days, F.col(name)))
    # Both sides are one row per player and day before they meet the registration date.
    played = session_rows(sessions).groupBy("user_id", "day").agg(F.count("*").alias("sessions"), F.sum(session_minutes()).alias("minutes"))
    early_s = played.join(registered, "user_id").filter((age >= 0) & (age < early_days)).groupBy("user_id").agg(
        F.sum("sessions").alias("sessions_7"), F.count("*").alias("active_days_7"), F.sum("minutes").alias("minutes_7"))
    pur, dep = F.col("event_type") == "purchase", F.col("event_type") == "deposit"
    daily = event_rows(events).filter(pur | dep).groupBy("user_id", "day").agg(
        F.sum(F.when(pur, F.col("amount"))).cast("double").alias("purchases"), F.count_if(pur).alias("purchase_count"),
        F.sum(F.when(dep, F.col("amount"))).cast("double").alias("deposits"), F.count_if(dep).alias("deposit_count"))
    money = daily.join(registered, "user_id").filter((age >= 0) & (age < horizon)).groupBy("user_id").agg(
        *[early(name).alias(f"{name}_7") for name in ("purchases", "purchase_count", "deposits", "deposit_count")],
        F.sum("purchases").alias("ltv"))
    base = (attrs.join(early_s, "user_id", "left").join(money, "user_id", "left")
            .crossJoin(F.broadcast(span)).filter("registration_date >= data_start")
            .withColumn("is_android", (F.col("device") == "android").cast("double"))
            .withColumn("is_ios", (F.col("device") == "ios").cast("double"))
            .withColumn("is_web", (F.col("device") == "web").cast("double"))
            .fillna(0, subset=LTV_FEATURES + ["ltv"]))
    mature = F.date_add("registration_date", horizon - 1) <= F.col("data_end")
    early_done = F.date_add("registration_date", early_days - 1) <= F.col("data_end")
    base = base.persist(StorageLevel.MEMORY_AND_DISK)
    train = base.filter(mature).withColumn("label", F.col("ltv"))
    spec = Pipeline(stages=[
        VectorAssembler(inputCols=LTV_FEATURES, outputCol="features"),
        GBTRegressor(featuresCol="features", labelCol="label", maxIter=20, maxDepth=4, seed=seed),
    ])
    scored = base.filter(early_done)
    if train.isEmpty():
        scored = scored.withColumn("prediction", F.lit(None).cast("double"))
    else:
        scored = spec.fit(train).transform(scored)
    return scored.select("user_id", "registration_date",
                         F.when(F.col("prediction").isNotNull(), F.greatest(F.col("prediction"), F.lit(0.0))).alias("predicted_ltv_30"),
                         F.when(mature, F.col("ltv")).alias("actual_ltv_30"))


def active_player_forecast(players: DataFrame, sessions: DataFrame, horizon: int = 28, history: int = 84) -> DataFrame:
    """Daily active players per country for the ``horizon`` days after the data, and a backtest on its last ``horizon`` days.

    A country is expected to keep its daily average of the last ``history`` days,
    moved by the growth and the weekday pattern of all countries together, since
    small countries alone are too noisy to show either. The backtest uses nothing
    of the days it is compared with. ``actual_players`` is null for days to come,
    and without earlier days nobody is expected.
    """
    country = canonical_players(players).select("user_id", "country")
    counts = stored(session_rows(sessions, dedupe=False).select("user_id", "day").distinct()
                    .join(country, "user_id", "left").groupBy("country", "day").agg(F.count("*").alias("n")))
    span = counts.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    known_until = F.explode(F.array(F.date_sub("last", horizon), "last")).alias("cut")
    origins = span.filter("last is not null").select("first", "last", known_until)

    # What all countries share: growth a day, relative to the average, and the weight of each weekday.
    days = F.explode(F.sequence(F.greatest("first", F.date_sub("cut", history - 1)), "cut")).alias("day")
    total = origins.filter("cut >= first").select("cut", days).join(
        counts.groupBy("day").agg(F.sum("n").alias("n")), "day", "left").fillna(0, subset=["n"]).withColumn("age", F.datediff("day", "cut"))
    trend = total.groupBy("cut").agg(F.count("*").alias("days"), F.avg("age").alias("middle"), F.avg("n").alias("average"),
                                     F.coalesce(F.regr_slope("n", "age"), F.lit(0.0)).alias("slope"))
    weekdays = total.groupBy("cut", F.weekday("day").alias("weekday")).agg(F.avg("n").alias("on_weekday"))
    ahead = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("ahead")
    calendar = origins.select("last", "cut", ahead).withColumn("day", F.date_add("cut", F.col("ahead"))).withColumn("weekday", F.weekday("day"))
    growth = 1 + F.try_divide("slope", "average") * (F.col("ahead") - F.col("middle"))
    share = F.coalesce(F.try_divide("on_weekday", "average"), F.lit(1.0))
    calendar = calendar.join(trend, "cut", "left").join(weekdays, ["cut", "weekday"], "left").select(
        "last", "cut", "day", F.greatest(F.coalesce(growth * share / F.col("days"), F.lit(0.0)), F.lit(0.0)).alias("factor"))

    # One row per country, with its latest days as a map; the calendar (two horizons) gives the days of the result.
    age = F.datediff("last", "day")
    played = lambda until: F.sum(F.when((age >= until) & (age < until + history), F.col("n")).otherwise(0))
    latest = F.map_from_entries(F.collect_list(F.when(age < horizon, F.struct("day", "n"))))
    by_country = counts.crossJoin(F.broadcast(span)).groupBy("country").agg(
        played(horizon).alias("before"), played(0).alias("now"), latest.alias("actual"))
    past = F.col("day") <= F.col("last")
    return by_country.crossJoin(F.broadcast(calendar)).select(
        "country", "day", (F.when(past, F.col("before")).otherwise(F.col("now")) * F.col("factor")).alias("expected_players"),
        F.when(past, F.coalesce(F.try_element_at("actual", "day"), F.lit(0))).cast("bigint").alias("actual_players"))
