"""Removal of boilerplate lines, judged against the pages of the same site.

A line that stands on more than ``max_ratio`` of a site's pages is part of the
site's frame (navigation, notices), not of any page's content. Pages with the
same text count as one, so a page that was copied often does not pass for a
frame. Line counts are combined before the shuffle, so neither a busy site nor a
frequent line ends up in one task; texts are never shuffled as long as the list
of boilerplate lines is small enough to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playerlens.llm.storage import written

# Each page template has its own frame: with a dozen templates in use, a frame is on a twelfth of the pages or fewer.
MAX_RATIO = 0.05
MIN_PAGES = 5  # different pages that must share a line before it can be boilerplate


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def boilerplate_lines(docs: DataFrame, max_ratio: float, min_pages: int) -> DataFrame:
    """``site, lines``: hashes of each site's boilerplate lines, from ``docs`` (``site``, ``text``).

    Only different texts count as pages. A site has at most (mean lines per
    page) / ``max_ratio`` such lines.
    """
    lines = F.array_distinct(F.transform(F.filter(F.split("text", "\n"), lambda x: F.trim(x) != ""), _line_hash))
    pages = written(docs.filter("site is not null and text is not null")
                    .select("site", F.xxhash64("text").alias("digest"), lines.alias("lines"))
                    .dropDuplicates(["site", "digest"]).select("site", "lines"), "distinct-pages")
    per_site = pages.groupBy("site").agg(F.count("*").alias("pages"))
    counts = (pages.select("site", F.explode("lines").alias("line"))
              .groupBy("site", "line").agg(F.count("*").alias("n")).filter(F.col("n") >= min_pages))
    return (counts.join(per_site, "site").filter(F.col("n") > max_ratio * F.col("pages"))
            .groupBy("site").agg(F.collect_list("line").alias("lines")))


def drop_boilerplate(docs: DataFrame, site: str = "source", text: str = "text", max_ratio: float = MAX_RATIO,
                     min_pages: int = MIN_PAGES) -> DataFrame:
    """``row, text, n_lines, n_boilerplate, n_dropped`` for every row of ``docs``.

    ``row`` holds the input row unchanged, so any column names are safe;
    ``text`` is the text without its boilerplate lines, however much of the page
    they make up, and the counts are of lines that are not blank. All
    boilerplate lines are dropped, so the last two counts agree. Pages without a
    site and null texts pass unchanged.
    """
    pages = docs.select(F.struct("*").alias("row"), F.col(site).alias("site"), F.col(text).alias("text"))
    frame = written(boilerplate_lines(pages.select("site", "text"), max_ratio, min_pages), "boilerplate")
    lines = pages.join(frame.withColumnRenamed("lines", "frame"), "site", "left").select(
        "row", "text", F.split("text", "\n").alias("lines"), "frame")
    lines = lines.withColumn("found", F.array_intersect(F.transform("lines", _line_hash), "frame"))
    plain = lambda x: ~F.coalesce(F.array_contains(F.col("found"), _line_hash(x)), F.lit(False)) | (F.trim(x) == "")
    left = lines.withColumn("left", F.filter("lines", plain))
    filled = lambda name: F.coalesce(F.size(F.filter(name, lambda x: F.trim(x) != "")), F.lit(0))
    counted = left.select("row", F.array_join("left", "\n").alias("text"), filled("lines").alias("n_lines"),
                          filled("left").alias("n_left"))
    dropped = F.col("n_lines") - F.col("n_left")
    return counted.select("row", "text", "n_lines", dropped.alias("n_boilerplate"), dropped.alias("n_dropped"))
