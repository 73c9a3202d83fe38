"""Behaviour segmentation: RFM quintile scores and k-means segments.

Recency is days from ``as_of`` back to the player's last session end;
frequency and monetary look back 30 days from midnight of ``as_of`` with no
upper bound. Quintiles are exact over all players and follow PostgreSQL's
null placement (nulls are largest), with ties broken by ``user_id``; they are
computed with the distributed rank of ``ranking`` rather than an
unpartitioned window, so no task holds every player.

``segment_cube`` counts players, sessions and money for every combination of
segment attributes, subtotals included.
"""

from __future__ import annotations

from itertools import combinations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerlens.functions.text import lower_text
from playerlens.operators.activity import session_minutes
from playerlens.operators.cleaning import canonical_players, event_rows, session_rows
from playerlens.operators.ranking import dealt_out, ntile, rank_rows, stored
from playerlens.operators.sqltext import EVENTS_CTE, PLAYERS_CTE, SESSIONS_CTE, clean, with_ctes

PLAYER_DIMENSIONS = ("country", "source", "device")
CUBE_DIMENSIONS = ("month", *PLAYER_DIMENSIONS, "game_played")


def rfm_values(players: DataFrame, sessions: DataFrame, events: DataFrame, as_of=None,
               days: int = 30) -> DataFrame:
    """Per player: recency (days), frequency (sessions) and monetary (purchases) as of ``as_of``.

    ``as_of`` defaults to the latest session day. Values are null when the
    player has no matching activity.
    """
    sess = session_rows(sessions)
    if as_of is None:
        anchor = sess.agg(F.max("day").alias("as_of"))
    else:
        anchor = sess.sparkSession.range(1).select(F.lit(as_of).cast("date").alias("as_of"))
    anchor = anchor.withColumn("cut", F.date_sub("as_of", days).cast("timestamp_ntz"))
    per_session = (sess.crossJoin(F.broadcast(anchor))
                   .groupBy("user_id")
                   .agg(F.max(F.to_date("session_end")).alias("last_end"),
                        F.count_if(F.col("session_start") >= F.col("cut")).alias("recent"),
                        F.first("as_of").alias("as_of")))
    spend = (event_rows(events).filter(F.col("event_type") == "purchase")
             .crossJoin(F.broadcast(anchor))
             .filter(F.col("event_time") >= F.col("cut"))
             .groupBy("user_id").agg(F.sum("amount").alias("monetary")))
    base = (canonical_players(players).select("user_id")
            .join(per_session, "user_id", "left")
            .join(spend, "user_id", "left"))
    return base.select(
        "user_id",
        F.datediff(F.col("as_of"), F.col("last_end")).alias("recency"),
        F.when(F.col("recent") > 0, F.col("recent")).alias("frequency"),
        "monetary")


def rfm_scores(players: DataFrame, sessions: DataFrame, events: DataFrame, as_of=None,
               days: int = 30, tiles: int = 5, nulls_as_zero: bool = False) -> DataFrame:
    """R, F and M quintiles of every player and their concatenation ``rfm_score``.

    R orders recency descending with nulls first (long-inactive players score
    1); F and M order ascending with nulls last. Each tile split gives the
    first ``n mod tiles`` tiles one extra player. With ``nulls_as_zero`` a
    player without recent sessions or purchases counts as 0 frequency and
    monetary (lowest scores) instead of sorting as the largest value.
    """
    values = rfm_values(players, sessions, events, as_of, days)
    if nulls_as_zero:
        values = values.fillna(0, subset=["frequency"]).withColumn(
            "monetary", F.coalesce(F.col("monetary"), F.lit(0).cast("decimal(22,2)")))
    values = stored(values)  # ranked three times
    orders = {
        "r_score": [F.col("recency").desc_nulls_first(), F.col("user_id").asc()],
        "f_score": [F.col("frequency").asc_nulls_last(), F.col("user_id").asc()],
        "m_score": [F.col("monetary").asc_nulls_last(), F.col("user_id").asc()],
    }
    scored = None
    for name, order in orders.items():
        col = {"r_score": "recency", "f_score": "frequency", "m_score": "monetary"}[name]
        part = ntile(rank_rows(values.select("user_id", col), order), tiles, name).select("user_id", name)
        scored = part if scored is None else scored.join(part, "user_id")
    return scored.select("user_id", "r_score", "f_score", "m_score",
                         F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"),
                                  F.col("m_score").cast("string")).alias("rfm_score"))


def rfm_kmeans_segments(players: DataFrame, sessions: DataFrame, events: DataFrame, k: int = 4,
                        as_of=None, days: int = 30, seed: int = 7, max_iter: int = 30) -> DataFrame:
    """Cluster players on standardised log recency, frequency and monetary with Spark ML k-means.

    Missing recency (never active) is set to one more than the largest
    recency; missing frequency and monetary to 0. Each iteration of k-means is
    a distributed pass over the players; only the k centres live on the
    driver. Output: the player's values, ``segment`` (0..k-1, ordered by the
    centre's monetary value, lowest first) and the distance to its centre.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    values = rfm_values(players, sessions, events, as_of, days)
    worst = values.agg(F.max("recency").alias("worst"))
    feats = (values.crossJoin(F.broadcast(worst))
             .select("user_id", "recency", "frequency", "monetary",
                     F.log1p(F.greatest(F.coalesce(F.col("recency"), F.col("worst") + 1, F.lit(0)), F.lit(0)))
                     .alias("r"),
                     F.log1p(F.coalesce(F.col("frequency"), F.lit(0))).alias("f"),
                     F.log1p(F.greatest(F.coalesce(F.col("monetary").cast("double"), F.lit(0.0)), F.lit(0.0)))
                     .alias("m")))
    spec = Pipeline(stages=[
        VectorAssembler(inputCols=["r", "f", "m"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster"),
    ])
    feats = feats.persist(StorageLevel.MEMORY_AND_DISK)
    model = spec.fit(feats)
    centres = model.stages[-1].clusterCenters()
    order = sorted(range(len(centres)), key=lambda i: (float(centres[i][2]), i))
    relabel = F.create_map(*[x for new, old in enumerate(order) for x in (F.lit(old), F.lit(new))])
    out = model.transform(feats)
    centre_arr = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centres])
    from pyspark.ml.functions import vector_to_array
    vec = vector_to_array("features")
    centre = centre_arr[F.col("cluster")]
    dist = F.sqrt(F.aggregate(F.sequence(F.lit(0), F.lit(2)), F.lit(0.0),
                              lambda acc, i: acc + F.pow(vec[i] - centre[i], 2)))
    return out.select("user_id", "recency", "frequency", "monetary",
                      relabel[F.col("cluster")].alias("segment"), dist.alias("distance"))


def _subsets(names) -> list[list[str]]:
    return [list(chosen) for n in range(len(names) + 1) for chosen in combinations(names, n)]


def segment_cube(players: DataFrame, sessions: DataFrame) -> DataFrame:
    """Players, sessions, minutes and net revenue for every subset of month, country, source, device and game.

    Players cannot be added up over months or games, but they can over their own
    attributes, which each of them has once. So sessions are first summed up per
    player for every choice of month and game. Each such row stands for one player,
    and the rest of the cube only adds rows up: no step counts distinct players.
    """
    totals = ("sessions", "minutes", "revenue")
    rows = sessions.count()
    cell = ["user_id", "month", "game_played"]
    unique = session_rows(dealt_out(sessions, rows, "session_id")).select(
        "user_id", F.trunc("day", "month").alias("month"), lower_text("game_played").alias("game_played"), session_minutes().alias("minutes"), "revenue")
    spent = dealt_out(unique, rows, *cell).groupBy(*cell).agg(
        F.count("*").alias("sessions"), F.sum("minutes").alias("minutes"), F.sum("revenue").alias("revenue"))
    player = ["user_id", *PLAYER_DIMENSIONS]
    # All rows of a player meet in one task, where every choice of month and game is summed up without moving them again.
    of_player = dealt_out(spent, rows, "user_id").join(canonical_players(players).select(*player), "user_id", "left")
    value = lambda name, chosen: (F.col(name) if name in chosen else F.lit(None)).alias(name)
    choices = F.array(*[F.struct(*[value(name, chosen) for name in ("month", "game_played")], *[
        F.lit(name in chosen).alias(f"by_{name}") for name in ("month", "game_played")]) for chosen in _subsets(["month", "game_played"])])
    by_player = (of_player.select(*player, *totals, F.explode(choices).alias("_chosen")).select(*player, *totals, "_chosen.*")
                 .groupBy(*player, "month", "game_played", "by_month", "by_game_played").agg(*[F.sum(name).alias(name) for name in totals]))
    activity = ["month", "game_played", "by_month", "by_game_played"]
    cells = by_player.groupingSets([[*activity, *chosen] for chosen in _subsets(PLAYER_DIMENSIONS)], *activity, *PLAYER_DIMENSIONS).agg(
        *[(F.grouping(name) == 0).alias(f"by_{name}") for name in PLAYER_DIMENSIONS],
        F.count("*").alias("players"), *[F.sum(name).alias(name) for name in totals])
    chosen = F.concat_ws(",", *[F.when(F.col(f"by_{name}"), name) for name in CUBE_DIMENSIONS])
    return cells.select(chosen.alias("dimensions"), *CUBE_DIMENSIONS, "players", "sessions", F.coalesce("minutes", F.lit(0.0)).alias("minutes"),
                        F.coalesce("revenue", F.lit(0)).cast("decimal(22,2)").alias("revenue"))


# --- DuckDB check statements ---------------------------------------------------

RFM_SCORES_SQL = with_ctes(PLAYERS_CTE, SESSIONS_CTE, EVENTS_CTE) + """,
a AS (SELECT max(day) AS as_of FROM s_base),
c AS (SELECT as_of, CAST(as_of - 30 AS TIMESTAMP) AS cut FROM a),
ss AS (SELECT user_id, max(CAST(session_end AS DATE)) AS last_end,
              count(*) FILTER (WHERE session_start >= (SELECT cut FROM c)) AS recent FROM s_base GROUP BY user_id),
mm AS (SELECT user_id, sum(amount) AS monetary FROM e_base
       WHERE event_type = 'purchase' AND event_time >= (SELECT cut FROM c) GROUP BY user_id),
v AS (SELECT p.user_id, (SELECT as_of FROM c) - ss.last_end AS recency,
             CASE WHEN ss.recent > 0 THEN ss.recent END AS frequency, mm.monetary
      FROM p_clean p LEFT JOIN ss USING (user_id) LEFT JOIN mm USING (user_id)),
t AS (SELECT user_id,
             CAST(ntile(5) OVER (ORDER BY recency DESC NULLS FIRST, user_id) AS INTEGER) AS r_score,
             CAST(ntile(5) OVER (ORDER BY frequency ASC NULLS LAST, user_id) AS INTEGER) AS f_score,
             CAST(ntile(5) OVER (ORDER BY monetary ASC NULLS LAST, user_id) AS INTEGER) AS m_score FROM v)
SELECT user_id, r_score, f_score, m_score,
       CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_score FROM t"""

SEGMENT_CUBE_SQL = with_ctes(PLAYERS_CTE, SESSIONS_CTE) + f""",
s AS (SELECT CAST(date_trunc('month', day) AS DATE) AS month, country, source, device, lower({clean('game_played')}) AS game_played,
             user_id, revenue, CASE WHEN session_end >= session_start THEN (epoch_us(session_end) - epoch_us(session_start)) / 6e7 END AS minutes
      FROM s_base LEFT JOIN p_clean USING (user_id))
SELECT concat_ws(',', {", ".join(f"CASE WHEN grouping({name}) = 0 THEN '{name}' END" for name in CUBE_DIMENSIONS)}) AS dimensions,
       {", ".join(CUBE_DIMENSIONS)}, count(DISTINCT user_id) AS players, count(*) AS sessions,
       coalesce(sum(minutes), 0) AS minutes, CAST(coalesce(sum(revenue), 0) AS DECIMAL(22,2)) AS revenue
FROM s GROUP BY CUBE ({", ".join(CUBE_DIMENSIONS)})"""
