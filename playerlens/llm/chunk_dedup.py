"""Removal of passages that repeat across documents, by content-defined chunks.

A gear hash rolls over each text, and a chunk ends at the word end whose hash
is the smallest in its neighbourhood. The cuts depend on the nearby text alone,
so a passage is cut alike wherever it stands and whatever was inserted before
it; where one word repeats over and over, all ends are equal and each is a cut. In
long stretches without white space, such as Thai text, the hash picks characters
to take the place of word ends. Chunks are counted by digest; the document with the smallest id keeps each,
and the others lose every run of repeated chunks that is long enough to be a
passage rather than a phrase.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 32  # bytes that the rolling hash sees
REACH = 3  # a cut has the smallest hash of this many word ends on either side
LONG_STRETCH = 48  # bytes without a word end from which characters may take its place
MIN_BYTES = 100  # shortest run of repeated chunks that is removed

_GEAR = np.random.default_rng(7).integers(0, 2**32, 256, dtype=np.uint32)
_BLANK = np.isin(np.arange(256), list(b" \t\n\r\v\f"))
#: First bytes of characters from U+3000 on: scripts that do not part words by spaces.
_IDEOGRAPH = (np.arange(256) >= 0xE3) & (np.arange(256) <= 0xF4)


def rolling_hash(data: np.ndarray) -> np.ndarray:
    """The gear hash after each byte: every earlier byte counts one bit further left."""
    h = _GEAR[data]
    step = 1
    while step < WINDOW:
        h[step:] += h[:-step] << np.uint32(step)
        step *= 2
    return h


def chunk_starts(text: bytes) -> np.ndarray:
    """Byte offsets at which the chunks of UTF-8 ``text`` start, 0 first; always between characters."""
    data = np.frombuffer(text, np.uint8)
    rolling = rolling_hash(data)
    is_end = _BLANK[data[:-1]] & ~_BLANK[data[1:]] | _IDEOGRAPH[data[1:]]
    stretches = np.diff(np.flatnonzero(np.concatenate([[True], is_end, [True]])))
    in_long = np.repeat(stretches > LONG_STRETCH, stretches)[:len(is_end)]
    is_end |= in_long & (data[1:] & 0xC0 != 0x80) & (rolling[:-1] >> np.uint32(29) == 0)
    ends = np.flatnonzero(is_end)
    if not len(ends):
        return np.zeros(min(1, len(text)), np.int64)
    h = rolling[ends]
    padded = np.pad(h.astype(np.uint64), REACH, constant_values=2**32)
    least = np.ones(len(h), bool)
    for k in range(1, REACH + 1):
        least &= h <= padded[REACH - k:len(h) + REACH - k]
        least &= h <= padded[REACH + k:len(h) + REACH + k]
    return np.append(0, ends[least] + 1)


def chunk_digests(text: bytes, starts: np.ndarray) -> np.ndarray:
    """128-bit digests of the chunks, as rows of two 64-bit integers."""
    ends = np.append(starts[1:], len(text)).tolist()
    digests = b"".join(xxhash.xxh3_128_digest(text[a:b]) for a, b in zip(starts.tolist(), ends))
    return np.frombuffer(digests, np.int64).reshape(-1, 2)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found, sizes = [np.empty((0, 2), np.int64)], []
        for text in batch.column(1):
            text = text.as_py() or b""
            digests = np.unique(chunk_digests(text, chunk_starts(text)), axis=0)
            found.append(digests)
            sizes.append(len(digests))
        digests = np.concatenate(found)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(batch.column(0).to_numpy(zero_copy_only=False), sizes), pa.int64()),
             pa.array(np.ascontiguousarray(digests[:, 0])), pa.array(np.ascontiguousarray(digests[:, 1]))],
            ["id", "d1", "d2"])


def repeated_runs(digests: np.ndarray, bounds: np.ndarray, kept_elsewhere: np.ndarray,
                  min_bytes: int) -> list[tuple[int, int]]:
    """Runs ``(first, end)`` of repeated chunks that span at least ``min_bytes``.

    A chunk is repeated if its digest is one of ``kept_elsewhere`` or stands
    earlier in the text; chunk k spans ``bounds[k]`` to ``bounds[k + 1]``.
    """
    repeated = np.ones(len(digests), bool)
    repeated[np.unique(digests, return_index=True)[1]] = False
    repeated |= np.isin(digests, kept_elsewhere)
    runs = np.flatnonzero(np.diff(np.concatenate([[False], repeated, [False]]).astype(np.int8))).reshape(-1, 2)
    return [(a, b) for a, b in runs.tolist() if bounds[b] - bounds[a] >= min_bytes]


def _cut(batches: Iterator[pa.RecordBatch], min_bytes: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = {"text": [], "n_chunks": [], "removed_bytes": [], "kept_in": []}
        for text, repeats in zip(batch.column(1), batch.column(2)):
            whole, keeper = text.as_py() or b"", {r["d1"]: r["first"] for r in repeats.as_py() or []}
            starts = chunk_starts(whole)
            bounds, digests = np.append(starts, len(whole)), chunk_digests(whole, starts)[:, 0]
            runs = repeated_runs(digests, bounds, np.fromiter(keeper, np.int64, len(keeper)), min_bytes)
            edges = [0, *(int(bounds[k]) for run in runs for k in run), len(whole)]
            left = b"".join(whole[a:b] for a, b in zip(edges[::2], edges[1::2]))
            out["text"].append(left.decode("utf-8", "replace") if text.is_valid else None)
            out["n_chunks"].append(len(starts))
            out["removed_bytes"].append(len(whole) - len(left))
            out["kept_in"].append(sorted({keeper[d] for a, b in runs for d in digests[a:b].tolist() if d in keeper}))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(out["text"], pa.string()), pa.array(out["n_chunks"], pa.int64()),
             pa.array(out["removed_bytes"], pa.int64()), pa.array(out["kept_in"], pa.list_(pa.int64()))],
            ["id", *out])


def drop_repeated_passages(docs: DataFrame, id: str = "doc_id", text: str = "text",
                           min_bytes: int = MIN_BYTES) -> DataFrame:
    """``id, text, n_chunks, removed_bytes, kept_in`` for every document.

    ``text`` has lost the runs of at least ``min_bytes`` bytes of chunks that a
    document with a smaller id holds (listed in ``kept_in``) or that stand
    earlier in the same text. A full copy thus loses all its text. Null texts
    stay null and empty ones empty. Rows that repeat an id are treated alike.
    """
    docs = docs.select(F.col(id).cast("long").alias("id"), F.col(text).cast("binary").alias("text"))
    chunks = docs.mapInArrow(_chunks, "id long, d1 long, d2 long")
    shared = (chunks.groupBy("d1", "d2").agg(F.min("id").alias("first"), F.count("*").alias("n"))
              .filter("n > 1").select("d1", "d2", "first"))
    repeats = (chunks.join(shared, ["d1", "d2"]).filter("id > first")
               .groupBy("id").agg(F.collect_set(F.struct("d1", "first")).alias("repeats")))
    return docs.join(repeats, "id", "left").select("id", "text", "repeats").mapInArrow(
        lambda batches: _cut(batches, min_bytes),
        "id long, text string, n_chunks long, removed_bytes long, kept_in array<long>")
