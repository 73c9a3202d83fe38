"""Quality rules for documents: word statistics and a likelihood ratio to trusted text.

Everything is expressed in Spark SQL functions, so it runs inside the JVM. The
likelihood ratio compares two multinomials over hashed word n-grams: one of
trusted documents, one of the whole corpus. The n-grams are every word by
itself and with the word after it, or with the end of the text. A document's
score is the mean log ratio of its n-grams, so long and short texts are judged
alike. It is compared with a threshold that follows from the scores of the trusted
documents.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playerlens.llm.selection import with_ids
from playerlens.operators.ranking import exact_quantiles, stored

BUCKETS = 10_000  # hashed n-grams kept apart
MIN_WORDS = 50
MAX_REPEATED = 50  # percent of words in repeated three-word windows

_SPACES = " \t\n\x0b\f\r"


def words_of(text: Column) -> Column:
    """The words of ``text``, parted by ASCII white space; none for a null."""
    text = F.trim(text, F.lit(_SPACES))
    return F.when(text != "", F.split(text, r"[\x20\x09-\x0D]+")).otherwise(F.array().cast("array<string>"))


def _bucket(*words: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(*words), F.lit(buckets)).cast("int")


def repeated_words(docs: DataFrame, words: str, name: str) -> DataFrame:
    """Replace the array ``words`` by ``name``: how many of them lie in three-word windows found twice or more."""
    at = F.col(words)
    window = lambda i: F.struct(F.xxhash64(F.get(at, i), F.get(at, i + 1), F.get(at, i + 2)).alias("h"), i.alias("i"))
    windows = F.when(F.size(at) > 3, F.transform(F.sequence(F.lit(0), F.size(at) - 3), window))
    docs = docs.withColumn("_windows", windows)
    docs = docs.withColumn("_windows", F.when(
        F.size(F.array_distinct("_windows.h")) < F.size("_windows"), F.sort_array("_windows")))
    near = lambda k: F.get(F.col("_windows"), k)["h"]
    again = F.filter("_windows", lambda x, k: F.coalesce(near(k - 1) == x["h"], F.lit(False))
                     | F.coalesce(near(k + 1) == x["h"], F.lit(False)))
    docs = docs.withColumn("_places", F.sort_array(F.transform(again, lambda x: x["i"])))
    # A window adds its three words, less those that the next repeated window counts as well.
    new = F.transform("_places", lambda i, k: F.least(F.lit(3), F.coalesce(F.get(F.col("_places"), k + 1) - i, F.lit(3))))
    total = F.aggregate(new, F.lit(0), lambda a, b: a + b)
    return docs.withColumn(name, F.coalesce(total, F.lit(0)).cast("long")).drop("_windows", "_places", words)


def _score(words: str, ratios: list[float]) -> Column:
    """Mean log ratio of the n-grams of the array ``words``; 0 without words."""
    table = F.split(F.lit(json.dumps(ratios)[1:-1]), ", ").cast("array<double>")  # folded to one constant
    ratio = lambda *ngram: F.get(table, _bucket(*ngram, buckets=len(ratios)))
    each = F.transform(words, lambda w, i: ratio(w) + ratio(w, F.get(F.col(words), i + 1)))
    return F.when(F.size(words) > 0, F.aggregate(each, F.lit(0.0), lambda a, b: a + b) / (2 * F.size(words))).otherwise(F.lit(0.0))


def score_threshold(docs: DataFrame, trusted_ids: DataFrame, ratios: list[float], min_words: int = MIN_WORDS) -> float:
    """The score that about one in 100,000 trusted documents of ``min_words`` or more falls below.

    ``trusted_ids`` should be documents that ``log_ratios`` did not count as
    trusted, since those score higher than others of their kind. There are rarely
    enough to see one in 100,000, so it is estimated twice and the lower value
    holds: from the mean and deviation, as if scores were normal, and from the
    lowest percent and thousandth, whose distance is taken twice more. All of
    ``trusted_ids`` count. Without any trusted document it is 0.
    """
    words = with_ids(docs, trusted_ids.select("id"), "id").select("id", words_of(F.col("text")).alias("words"))
    scores = stored(words.filter(F.size("words") >= min_words).select("id", _score("words", ratios).alias("score")))
    normal = scores.agg((F.avg("score") - 4.265 * F.stddev_pop("score")).alias("least")).first()["least"]
    if normal is None:
        return 0.0
    percent, thousandth = exact_quantiles(scores, "score", [0.01, 0.001], tiebreak="id").first()
    return min(normal, thousandth - 2 * (percent - thousandth))


def log_ratios(docs: DataFrame, trusted_ids: DataFrame, buckets: int = BUCKETS) -> list[float]:
    """Per bucket, the log of its share in trusted documents over its share in all of ``docs`` (``id``, ``text``).

    Every document counts for the corpus, and every one of ``trusted_ids``
    (``id``) for the target. Counts are smoothed by one, and without any trusted
    text all ratios are 0.
    """
    def counted(texts: DataFrame, name: str) -> DataFrame:
        words = texts.select(words_of(F.col("text")).alias("word"))
        after = words.withColumn("next", F.slice("word", F.lit(2), F.size("word")))
        ngrams = F.array(_bucket(F.col("word"), buckets=buckets), _bucket(F.col("word"), F.col("next"), buckets=buckets))
        return (after.select(F.inline(F.arrays_zip("word", "next"))).select(F.explode(ngrams).alias("bucket"))
                .groupBy("bucket").agg(F.count("*").alias(name)))

    target = counted(with_ids(docs, trusted_ids.select("id"), "id"), "target")
    counts = counted(docs, "raw").join(target, "bucket", "left").fillna(0, ["target"])
    total = counts.agg(F.sum("raw").alias("all_raw"), F.sum("target").alias("all_target"))
    ratio = F.log((F.col("target") + 1) / (F.col("all_target") + buckets)) - F.log(
        (F.col("raw") + 1) / (F.col("all_raw") + buckets))
    table = [0.0] * buckets
    for row in counts.crossJoin(F.broadcast(total)).filter("all_target > 0").select("bucket", ratio.alias("r")).collect():
        table[row["bucket"]] = row["r"]
    return table


def judge(docs: DataFrame, ratios: list[float], id: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS,
          max_repeated: int = MAX_REPEATED, min_score: float = 0.0) -> DataFrame:
    """Word statistics, score and verdict of every document.

    Columns: ``id``, ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols`` (characters of ``#*$%&|<>``), ``n_dup_lines`` (lines with a
    word that equal an earlier line), ``n_repeat_words`` (words in three-word
    windows that occur twice or more), ``base_failed`` (fewer than ``min_words``
    words, or more than ``max_repeated`` percent of them repeated), ``score``
    and ``kept`` (``min_score``, see ``score_threshold``, is reached as well). Null and wordless texts have no words and the score 0.
    """
    docs = docs.select(F.col(id).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    docs = docs.withColumn("words", words_of(F.col("text")))
    docs = docs.withColumn("lines", F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
    docs = docs.select(
        "id", "words", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"))
    docs = repeated_words(docs.withColumn("score", _score("words", ratios)), "words", "n_repeat_words")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    # A generated row keeps later filters above it; pushed below, they would repeat every step for each mention.
    return docs.select(F.inline(F.array(F.struct(
        "id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (F.col("score") >= min_score)).alias("kept"), "score"))))
