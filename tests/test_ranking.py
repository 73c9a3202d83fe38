"""The distributed rank agrees with Spark's single-partition window functions and numpy."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from playerlens.operators.ranking import exact_quantiles, ntile, rank_rows


def _values(spark, n=2000, seed=3):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        v = rng.choice([None, 0.0, 0.0, 1.5, rng.uniform(-50, 50), float(rng.randint(0, 5))])
        rows.append((i, rng.choice(["a", "b", None]), v))
    return spark.createDataFrame(rows, "id long, g string, v double")


def test_rank_matches_row_number(spark):
    df = _values(spark)
    order = [F.col("v").desc_nulls_first(), F.col("id").asc()]
    ours = rank_rows(df, order).select("id", "_rank", "_n")
    ref = df.withColumn("rn", F.row_number().over(Window.orderBy(*order)) - 1)
    joined = ours.join(ref, "id")
    assert joined.filter(F.col("_rank") != F.col("rn")).count() == 0
    assert joined.filter(F.col("_n") != df.count()).count() == 0


def test_grouped_rank_and_ntile_match_spark(spark):
    df = _values(spark, n=1500, seed=9)
    order = [F.col("v").asc_nulls_last(), F.col("id").asc()]
    ours = ntile(rank_rows(df, order, groups=["g"]), 5, "tile").select("id", "tile")
    ref = df.withColumn("ref", F.ntile(5).over(Window.partitionBy("g").orderBy(*order)))
    bad = ours.join(ref, "id").filter(F.col("tile") != F.col("ref"))
    assert bad.count() == 0


def test_ntile_sizes_differ_by_at_most_one(spark):
    for n in (1, 4, 5, 7, 23):
        df = spark.range(n).withColumnRenamed("id", "user_id")
        tiles = ntile(rank_rows(df, [F.col("user_id")]), 5, "t").groupBy("t").count().collect()
        sizes = sorted((r["t"], r["count"]) for r in tiles)
        counts = [c for _, c in sizes]
        assert max(counts) - min(counts) <= 1 and sum(counts) == n
        assert counts == sorted(counts, reverse=True)


def test_exact_quantiles_match_numpy(spark):
    df = _values(spark, n=999, seed=5)
    got = {r["g"]: r for r in exact_quantiles(df, "v", [0.25, 0.5, 0.75], ["g"], tiebreak="id").collect()}
    pdf = df.toPandas()
    for g, part in pdf.groupby(pdf["g"].fillna("<null>")):
        vals = part["v"].dropna().to_numpy()
        key = None if g == "<null>" else g
        want = np.percentile(vals, [25, 50, 75])
        row = got[key]
        assert np.allclose([row["q_0"], row["q_1"], row["q_2"]], want, rtol=1e-12, atol=1e-12)


def test_quartiles_of_one_to_four(spark):
    df = spark.createDataFrame([(i, float(i)) for i in (1, 2, 3, 4)], "id long, v double")
    r = exact_quantiles(df, "v", [0.25, 0.5, 0.75], tiebreak="id").first()
    assert (r["q_0"], r["q_1"], r["q_2"]) == (1.75, 2.5, 3.25)
