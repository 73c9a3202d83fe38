"""Language identification by mixtures of per-language n-gram models.

For each language, a table of hashed letter-trigram probabilities is counted
over all labelled training texts. A document is then seen as a mixture: each
word was drawn from one of the languages. Expectation-maximisation estimates
the share of each language, and languages are added to the document's set, in
order of share, while the gain in log-likelihood exceeds a penalty that grows
with the number of words.

Text of a language that was not learned also has a best guess, so each document
is compared with what the models expect of their own text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 16  # trigram hashes kept apart in a model
SMOOTHING = 0.5
PENALTY = 3.0  # log-likelihood units per added language and unit of log(words)
ROUNDS = 8  # expectation-maximisation steps
FOREIGN = 2.0  # log-likelihood units a trigram that unfamiliar text lies below text of a learned language, at least
DEVIATIONS = 6.0  # allowance for chance in short texts; wide, since the trigrams of a word overlap
BATCH_CHARS = 1 << 18  # characters scored together
UNDETERMINED = "und"


@cache
def _is_letter() -> np.ndarray:
    """For every Unicode code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def trigrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigrams centred on each letter of lower-cased ``text``, and where words start among them.

    Everything that is not a letter counts as one kind of word boundary.
    """
    code = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    letter = _is_letter()[code]
    code = np.where(letter, code, 0).astype(np.uint32)
    hashes = code[:-2] * np.uint32(0x85EBCA6B) + code[1:-1] * np.uint32(0xC2B2AE35) + code[2:] * np.uint32(0x27D4EB2F)
    hashes = ((hashes ^ (hashes >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(16)
    inner = letter[1:-1]
    return hashes[inner], np.flatnonzero(~letter[:-2][inner])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        hashes: dict[str, list[np.ndarray]] = {}
        for text, lang in zip(batch.column(0), batch.column(1)):
            hashes.setdefault(lang.as_py(), []).append(trigrams(text.as_py())[0].astype(np.uint16))
        for lang, found in hashes.items():
            counts[lang] = counts.get(lang, 0) + np.bincount(np.concatenate(found), minlength=BUCKETS)
    for lang, found in counts.items():
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(found[used], pa.int64())],
            ["lang", "bucket", "n"])


def learn(texts: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages of ``texts`` (``text``, ``lang``) and their log-probabilities, a row per language.

    Rows with a null text or language teach nothing. The size of the model is
    set by the number of languages, not by the amount of text.
    """
    counts = (texts.filter("text is not null and lang is not null").select("text", "lang")
              .mapInArrow(_count, "lang string, bucket int, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    langs = sorted(counts["lang"].unique())
    table = np.full((len(langs), BUCKETS), SMOOTHING)
    table[np.searchsorted(langs, counts["lang"].to_numpy(str)), counts["bucket"]] += counts["n"]
    return langs, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32)


def mixture(likelihood: np.ndarray, starts: np.ndarray, shares: np.ndarray,
            rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation for many documents at once.

    ``likelihood`` has a row per language and a column per word (scaled so that
    a word's best language has 1), ``starts`` the first word of each document
    and ``shares`` the first guess, a column per document; a language of share 0
    stays out. Returns the shares and, per document, the log-likelihood relative
    to the scaling.
    """
    words = np.diff(np.append(starts, likelihood.shape[1]))
    for _ in range(rounds):
        drawn = likelihood * np.repeat(shares, words, axis=1)
        drawn /= np.maximum(sum(drawn), 1e-30)
        shares = np.add.reduceat(drawn, starts, axis=1) / words
    total = np.log(np.maximum(sum(likelihood * np.repeat(shares, words, axis=1)), 1e-30))
    return shares.astype(np.float32), np.add.reduceat(total.astype(np.float64), starts)


def language_sets(likelihood: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Shares of the languages selected for each document by penalised likelihood, a column per document."""
    words = np.diff(np.append(starts, likelihood.shape[1]))
    n_langs, n_docs = len(likelihood), len(starts)
    shares, _ = mixture(likelihood, starts, np.full((n_langs, n_docs), 1 / n_langs, np.float32))
    order = np.argsort(-shares, axis=0, kind="stable")
    best, best_value = np.zeros_like(shares), np.full(n_docs, -np.inf)
    growing = np.arange(n_docs)
    for size in range(1, n_langs + 1):
        guess = np.zeros((n_langs, len(growing)), np.float32)
        np.put_along_axis(guess, order[:size, growing], 1 / size, axis=0)
        own = np.repeat(np.isin(np.arange(n_docs), growing), words)
        first = np.append(0, np.cumsum(words[growing])[:-1])
        found, value = mixture(likelihood[:, own], first, guess, ROUNDS if size > 1 else 0)
        value -= PENALTY * (size - 1) * np.log(words[growing] + 1)
        better = value > best_value[growing]
        growing, found, value = growing[better], found[:, better], value[better]
        best[:, growing], best_value[growing] = found, value
        if not len(growing):
            break
    return best


def expectations(model: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation, per language, of a trigram's log-probability in text that follows the model.

    Models of little text expect little, so they rule out hardly anything.
    """
    chance = np.exp(model.astype(np.float64))
    mean = (chance * model).sum(axis=1)
    return mean, np.sqrt(np.maximum((chance * model * model).sum(axis=1) - mean * mean, 0))


def _predict(batches: Iterator[pa.RecordBatch], langs: list[str], model: np.ndarray) -> Iterator[pa.RecordBatch]:
    mean, deviation = expectations(model)

    def scored(ids: list, likelihoods: list[np.ndarray], familiar: list[bool]) -> pa.RecordBatch:
        known = [i for i, x in enumerate(likelihoods) if x.size]
        lang, share = [UNDETERMINED] * len(ids), [0.0] * len(ids)
        if known:
            words = np.concatenate([likelihoods[i] for i in known], axis=1)
            starts = np.append(0, np.cumsum([likelihoods[i].shape[1] for i in known])[:-1])
            for i, row in zip(known, language_sets(words, starts).T):
                lang[i], share[i] = langs[int(row.argmax())], min(1.0, float(row.max()))
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(lang, pa.string()), pa.array(share, pa.float64()),
             pa.array(familiar, pa.bool_())], ["id", "lang_pred", "score", "familiar"])

    for batch in batches:
        ids, likelihoods, familiar, chars = [], [], [], 0
        for id_, text in zip(batch.column(0), batch.column(1)):
            hashes, starts = trigrams(text.as_py() or "")
            words = np.empty((len(langs), len(starts)), np.float32)
            known = False
            if words.size:
                for k in range(len(langs)):
                    words[k] = np.add.reduceat(model[k][hashes], starts)
                best = words.max(axis=0)
                least = mean - FOREIGN - DEVIATIONS * deviation / np.sqrt(len(hashes))
                letters = np.diff(np.append(starts, len(hashes)))
                # Keys and addresses in a short text are as unlikely as a foreign language, but not most of its letters.
                usual = letters[best / letters >= (mean - FOREIGN).min()].sum()
                known = bool(best.sum(dtype=np.float64) / len(hashes) >= least.min() or 2 * usual >= len(hashes))
                words = np.exp(words - best)
            ids.append(id_.as_py())
            likelihoods.append(words)
            familiar.append(known)
            chars += len(hashes)
            if chars >= BATCH_CHARS:
                yield scored(ids, likelihoods, familiar)
                ids, likelihoods, familiar, chars = [], [], [], 0
        if ids:
            yield scored(ids, likelihoods, familiar)


def identify(docs: DataFrame, langs: list[str], model: np.ndarray, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, lang_pred, score, familiar`` for every document.

    ``lang_pred`` is the language with the largest share of the words among the
    selected ones and ``score`` that share. Texts that are null or hold no
    letter, and every text if no language was learned, give ``und`` and 0.
    ``familiar`` is false for these, and for texts far less likely, even with
    the best language for each word, than text of any learned language.
    """
    sent = docs.sparkSession.sparkContext.broadcast((langs, model))
    return docs.select(F.col(id).cast("long"), text).mapInArrow(
        lambda batches: _predict(batches, *sent.value), "id long, lang_pred string, score double, familiar boolean")
