"""Near-duplicate documents by MinHash bands, odd sketches and exact confirmation.

Two documents are linked when their sets of word shingles overlap by at least
``similarity`` (intersection over union). The work is done in steps that each
stay linear in the number of documents:

1. Every document is reduced to the number of its shingles, a digest of the
   set, MinHash band keys and an odd sketch: a bitmap in which each MinHash
   sample flips one bit. The share of bits that differ between two sketches
   estimates how many samples differ, most exactly at high similarities.
2. Documents with equal sets are represented by the smallest id.
3. In every band bucket the smallest id is compared with all others; sketches
   discard the hopeless pairs and the full shingle sets decide the rest.
4. In buckets that still hold more than one group after that, the groups are
   compared with each other, in blocks of bounded size, again by sketch and then
   by full set, until they are joined or known to be apart.
5. Links are contracted to connected components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playerlens.llm.components import connected_components
from playerlens.llm.selection import with_ids
from playerlens.llm.storage import written

SHINGLE_WORDS = 5
SIMILARITY = 75  # percent
BANDS, ROWS = 32, 4  # a pair at similarity 0.75 shares no bucket with probability 5e-6
SAMPLES = 256  # MinHash samples folded into a sketch; the bands use the first BANDS * ROWS
SKETCH_BITS = 1024
SLACK = 0.13  # over four standard errors of a sketch's estimate at the threshold
BATCH = 1024  # documents that a worker describes at once
SALTS = 16  # tasks that a large group of equal documents is dealt to, at most
BLOCK = 2048  # documents of one bucket compared in one group

_RNG = np.random.default_rng(20)
_XOR = _RNG.integers(0, 2**32, SAMPLES, dtype=np.uint32)
_MULTIPLY = _RNG.integers(0, 2**32, SAMPLES, dtype=np.uint32) | np.uint32(1)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (xor-shift and multiply)."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def shingle_set(text: bytes | None, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct ``width``-word shingles of UTF-8 ``text``.

    A-Z are lower-cased and words end at ASCII white space; a shorter text with
    words is one shingle, one without words (or null) has none.
    """
    words = text.lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    n = len(words) - width + 1
    shingles = hashes[:n].copy()
    for k in range(1, width):
        shingles *= np.uint64(0xD6E8FEB86659FD93)
        shingles += hashes[k:k + n]
    return np.unique(_mix(shingles))


def minhash(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each of ``SAMPLES`` hash functions over a set."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    best = np.full(SAMPLES, 2**32 - 1, np.uint32)
    for k in range(0, len(low), 1024):
        values = (low[None, k:k + 1024] ^ _XOR[:, None]) * _MULTIPLY[:, None]
        np.minimum(best, values.min(axis=1), out=best)
    return best


def band_keys(samples: np.ndarray) -> np.ndarray:
    """Bucket keys, one row per document and one column per band."""
    parts = samples[:, :BANDS * ROWS].astype(np.uint64).reshape(len(samples), BANDS, ROWS)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (len(samples), BANDS)).copy()
    for k in range(ROWS):
        keys = _mix(keys * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, k])
    return keys.view(np.int64)


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Parity bitmaps of MinHash samples, as 64-bit words."""
    n = len(samples)
    order = np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32)
    bit = (_mix(samples.astype(np.uint64) | order) % np.uint64(SKETCH_BITS)).astype(np.int64)
    flips = np.bincount((bit + np.arange(n)[:, None] * SKETCH_BITS).ravel(), minlength=n * SKETCH_BITS)
    return np.packbits((flips & 1).astype(np.uint8)).view(np.int64).reshape(n, SKETCH_BITS // 64)


def most_differing_bits(similarity: float) -> int:
    """Bits in which sketches of sets at least this similar differ, as expected."""
    differing = 2 * SAMPLES * (1 - similarity)
    return int(SKETCH_BITS / 2 * (1 - np.exp(-2 * differing / SKETCH_BITS)))


def _lists(values: np.ndarray) -> pa.Array:
    flat = pa.array(values.ravel())
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]), flat)


def _small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(0, len(batch), BATCH):
            yield batch.slice(k, BATCH)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _small(batches):
        sizes, digests, samples = [], [], []
        for text in batch.column(1):
            shingles = shingle_set(text.as_py())
            sizes.append(len(shingles))
            digests.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
            samples.append(minhash(shingles))
        if samples:
            samples = np.stack(samples)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 _lists(band_keys(samples)), _lists(odd_sketches(samples))],
                ["id", "n_shingles", "digest", "keys", "sketch"])


def describe(docs: DataFrame) -> DataFrame:
    """``id, n_shingles, digest, keys, sketch`` of every row of ``docs`` (``id``, ``text``)."""
    return docs.select(F.col("id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        _describe, "id long, n_shingles long, digest binary, keys array<long>, sketch array<long>")


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _small(batches):
        sets = [shingle_set(text.as_py()).view(np.int64) for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], ["id", "shingles"])


def _differing_bits(a: Column, b: Column) -> Column:
    bits = F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return F.aggregate(bits, F.lit(0), lambda total, x: total + x)


def shingle_sets(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``id, shingles`` of the documents that ``ids`` names."""
    return written(with_ids(docs, ids, "id").select("id", F.col("text").cast("binary")).mapInArrow(
        _sets, "id long, shingles array<long>"), "shingle-sets")


def confirmed(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose full shingle sets reach the similarity."""
    pairs = written(pairs, "pairs")
    sets = shingle_sets(docs, written(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct(), "ids"))
    first = sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a"))
    second = sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b"))
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return (pairs.join(first, "a").join(second, "b")
            .select("a", "b", (F.size("set_a") + F.size("set_b")).alias("both"), shared.alias("shared"))
            .filter(100 * F.col("shared") >= SIMILARITY * (F.col("both") - F.col("shared")))
            .select("a", "b"))


def _join_groups(rows: pd.DataFrame) -> pd.DataFrame:
    """Links between different groups that meet in one block of a bucket.

    Groups found to be linked count as one from then on, so at most one link
    fewer than there are groups is given out. A pair that meets in several
    bands is compared in the first of them only.
    """
    ids, halves, sets = rows["id"].to_numpy(), rows["block"].to_numpy(), rows["shingles"].to_numpy()
    group = np.unique(rows["component"].to_numpy(), return_inverse=True)[1]
    sketches = np.stack(rows["sketch"].to_numpy()).view(np.uint64)
    keys = np.stack(rows["keys"].to_numpy())
    band = int(np.argmax(keys[0] == rows["key"].iloc[0]))
    most = most_differing_bits(SIMILARITY / 100 - SLACK)
    two = rows["low"].iloc[0] != rows["high"].iloc[0]
    found = []
    for i in range(len(ids) - 1):
        others = np.flatnonzero((group[i + 1:] != group[i]) & (not two or halves[i + 1:] != halves[i])) + i + 1
        differing = np.bitwise_count(sketches[others] ^ sketches[i]).sum(axis=1)
        near = others[np.argsort(differing, kind="stable")][:np.count_nonzero(differing <= most)]
        for j in near[~(keys[near, :band] == keys[i, :band]).any(axis=1)].tolist():
            if group[j] != group[i]:
                shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * shared >= SIMILARITY * (len(sets[i]) + len(sets[j]) - shared):
                    found.append((max(ids[i], ids[j]), min(ids[i], ids[j])))
                    group[group == group[j]] = group[i]
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, n_shingles, component, kept`` for every document.

    ``component`` is the smallest id reachable over links, the document's own
    included; ``kept`` marks the one document of each component that has it.
    Null, empty and wordless texts have no shingles and are linked with
    nothing. Rows that repeat an id with the same text count as copies. Other
    columns of ``docs`` are ignored, whatever their names.
    """
    docs = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    described = written(describe(docs), "described")
    distinct = described.filter("digest is not null").groupBy("digest").agg(F.min("id").alias("id"), F.count("*").alias("n"))
    originals = written(described.join(distinct, ["digest", "id"], "left_semi")
                        .dropDuplicates(["id"]).select("id", "keys", "sketch"), "originals")
    members = originals.select("id", F.explode("keys").alias("key"))
    buckets = written(members.groupBy("key").agg(F.min("id").alias("first"), F.count("*").alias("n"))
                      .filter("n > 1"), "buckets")
    stars = (members.join(buckets, "key").filter("id > first")
             .select(F.col("id").alias("a"), F.col("first").alias("b")).distinct())
    sketch = lambda name: originals.select(F.col("id").alias(name), F.col("sketch").alias(f"sketch_{name}"))
    most = most_differing_bits(SIMILARITY / 100 - SLACK)
    promising = (stars.join(sketch("a"), "a").join(sketch("b"), "b")
                 .filter(_differing_bits(F.col("sketch_a"), F.col("sketch_b")) <= most).select("a", "b"))
    links = written(confirmed(promising, docs), "confirmed")

    # Two documents of a bucket were compared above; larger buckets may hold links that miss the first document.
    grouped = connected_components(links).withColumnRenamed("node", "id")
    open_members = (members.join(buckets.filter("n > 2"), "key").join(grouped, "id", "left")
                    .select("id", "key", "n", F.coalesce("component", "id").alias("component")))
    mixed = open_members.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    blocks = F.ceil(F.col("n") / BLOCK)
    block = F.pmod(F.xxhash64("id"), blocks)
    mixed_members = written(open_members.join(mixed.select("key"), "key", "left_semi"), "mixed-buckets")
    sets = shingle_sets(docs, written(mixed_members.select("id").distinct(), "ids"))
    across = (mixed_members.withColumn("block", block)
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
              .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
              .join(originals.join(sets, "id"), "id")
              .groupBy("key", "low", "high").applyInPandas(_join_groups, "a long, b long"))
    links = links.union(across)
    components = written(connected_components(links), "components")

    # A digest that many documents share is dealt out by a salt; one without copies has its document's own.
    salt = F.pmod(F.xxhash64("id"), F.lit(SALTS))
    salts = F.when(F.col("n") > 1, F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))).otherwise(F.array(salt))
    groups = distinct.join(components, F.col("id") == F.col("node"), "left").select(
        "digest", F.explode(salts).alias("salt"), F.coalesce("component", "id").alias("component"))
    with_shingles = described.filter("digest is not null").select("id", "n_shingles", "digest", salt.alias("salt")).join(
        groups, ["digest", "salt"]).select("id", "n_shingles", "component")
    return (with_shingles.union(described.filter("digest is null").select("id", "n_shingles", F.col("id").alias("component")))
            .withColumn("kept", F.col("id").eqNullSafe(F.col("component"))))
