"""Exact ranks, quantiles and tiles without a single-partition sort.

``Window.orderBy(...)`` with no partition key, and exact ``percentile`` over a
whole table, both funnel every row through one task. Instead rows are range
partitioned on the ordering key (Spark samples the key to balance the
ranges), sorted inside each partition, and numbered locally. A small table of
counts per partition (and per group within a partition) is prefix-summed and
joined back to turn local numbers into global 0-based ranks. Without groups
that table has one row per partition, a size set by the partition count, and
is broadcast; with groups it also grows with the number of groups, so
adaptive execution picks the join from its actual size. The ordering key must
end in a unique tie-breaker so that heavy ties (nulls, zeros) still spread
over many partitions and the numbering is reproducible when a task is retried.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playerlens.session import intermediate_path

ROWS_PER_PARTITION = 250_000
_PARTITION_SHIFT = 1 << 33  # monotonically_increasing_id keeps the partition index above bit 33


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once below the checkpoint folder and read back, for steps that need the same rows several times."""
    path = intermediate_path(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def dealt_out(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df`` partitioned by ``keys`` so that about ``ROWS_PER_PARTITION`` of its ``rows`` meet in a task, however many there are.

    For steps that hold a partition in memory to sort or sum it up. The keys
    should tell rows apart well enough that no single value has many of them.
    """
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS_PER_PARTITION)), *keys)


def rank_rows(df: DataFrame, order: Sequence[Column | str], groups: Sequence[str] = (),
              partitions: int | None = None) -> DataFrame:
    """Add ``_rank`` (0-based position in ``order`` within ``groups``) and ``_n`` (group size).

    ``order`` must be a total order; end it with a unique column.
    """
    spark = df.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g).asc_nulls_first() for g in groups] + [_as_col(c) for c in order]
    local = (df.repartitionByRange(partitions, *keys)
             .sortWithinPartitions(*keys)
             .withColumn("_pid", F.spark_partition_id())
             .withColumn("_pos", F.monotonically_increasing_id()
                         - F.col("_pid").cast("long") * F.lit(_PARTITION_SHIFT)))
    # Range boundaries are sampled anew for every shuffle, so the numbered rows are written once and read by both sides.
    local = stored(local)
    counts = local.groupBy("_pid", *groups).agg(F.count("*").alias("_cnt"), F.min("_pos").alias("_first"))
    by_group = Window.partitionBy(*groups) if groups else Window.partitionBy()
    before = by_group.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    join_keys = ["_pid", *groups]
    offsets = (counts.withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
               .withColumn("_n", F.sum("_cnt").over(by_group))
               .select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(join_keys)],
                       "_first", "_offset", "_n"))
    cond = [local[k].eqNullSafe(offsets[f"_k{i}"]) for i, k in enumerate(join_keys)]
    # Without groups the offsets table has one row per partition, a size set by
    # ``partitions``, so it is always broadcast. With groups it also grows with
    # the number of groups, so adaptive execution decides from its actual size
    # and falls back to a sort-merge join.
    side = offsets if groups else F.broadcast(offsets)
    return (local.join(side, cond)
            .withColumn("_rank", F.col("_offset") + F.col("_pos") - F.col("_first"))
            .drop(*[f"_k{i}" for i in range(len(join_keys))], "_first", "_offset", "_pid", "_pos"))


def exact_quantiles(df: DataFrame, value: str, qs: Sequence[float], groups: Sequence[str] = (),
                    tiebreak: str | None = None) -> DataFrame:
    """Linearly interpolated quantiles of non-null ``value`` per group, as doubles ``q_0``, ``q_1``...

    The q-quantile of n sorted values lies at position q(n - 1) from 0, as in
    PostgreSQL's ``percentile_cont`` and pandas' default. Only the rows at the
    two ranks around each position survive the rank step.
    """
    base = df.filter(F.col(value).isNotNull()).select(*groups, value, *([tiebreak] if tiebreak else []))
    if tiebreak is None:
        base = base.withColumn("_tb", F.xxhash64(*groups, value))
        tiebreak = "_tb"
    ranked = rank_rows(base, [F.col(value).asc(), F.col(tiebreak).asc()], groups)
    pos = [F.lit(q) * (F.col("_n") - 1) for q in qs]
    wanted = None
    for p in pos:
        hit = (F.col("_rank") == F.floor(p)) | (F.col("_rank") == F.ceil(p))
        wanted = hit if wanted is None else (wanted | hit)
    picked = ranked.filter(wanted)
    v = F.col(value).cast("double")
    aggs = []
    for i, p in enumerate(pos):
        lo = F.max(F.when(F.col("_rank") == F.floor(p), v))
        hi = F.max(F.when(F.col("_rank") == F.ceil(p), v))
        frac = F.first(p - F.floor(p))
        aggs.append((lo + (hi - lo) * frac).alias(f"q_{i}"))
    if groups:
        return picked.groupBy(*groups).agg(*aggs)
    return picked.agg(*aggs)


def ntile(ranked: DataFrame, k: int, name: str) -> DataFrame:
    """Tile 1..k from ``_rank``/``_n``: the first n mod k tiles hold one extra row."""
    n, r = F.col("_n"), F.col("_rank")
    q = F.floor(n / k).cast("long")
    rem = (n - q * k).cast("long")
    big = rem * (q + 1)
    tile = F.when(r < big, F.floor(r / (q + 1))).otherwise(rem + F.floor((r - big) / q)) + 1
    return ranked.withColumn(name, tile.cast("int")).drop("_rank", "_n")
