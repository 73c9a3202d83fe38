"""Connected components of a link table, by alternating star contractions.

Each round replaces every link by one to the smallest neighbour, so trees of
links flatten to stars around the smallest id in a logarithmic number of
rounds. A round is an aggregate (combined before the shuffle) and a join that
adaptive execution splits where one node has very many links; links never
leave the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerlens.llm.storage import written


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Link the larger (``large``) or the smaller neighbours of each node to the smallest one."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else links
    least = both.groupBy("a").agg(F.min("b").alias("low")).select(
        F.col("a").alias("node"), F.least("a", "low").alias("low"))
    near = both.join(least, F.col("a") == F.col("node"))
    if large:
        moved = near.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = near.select("b", "low").union(near.select("a", "low")).toDF("a", "b")
    return moved.filter("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a``, ``b``).

    ``component`` is the smallest id reachable. Links with a null end and links
    of a node to itself say nothing and are ignored; an empty table gives an
    empty result.
    """
    now = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .filter("a > b").distinct(), "links")
    state = None
    while True:
        row = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(row) == state:
            break
        state = tuple(row)
        now = written(_star(_star(now, large=True), large=False), "links")
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        now.select("b", "b").distinct())
