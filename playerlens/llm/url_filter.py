"""Allow and block rules for URLs, kept in a memory-mapped array of digests.

A rule is a host and the start of a path. The rules' 64-bit digests are sorted
into one array, with their full text beside it; both are files that Spark
distributes once per executor and that all its tasks map into memory, so a long
list takes neither heap nor a copy per task. A URL is looked up by every parent
domain and path start that a rule could name, in one vectorised binary search
per batch, and a digest that fits counts only if the stored text is equal.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VERDICTS = ("allow", "block")

#: (host, path start, verdict). The longest rule that fits a URL decides.
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)

_UPPER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
_URL = re.compile(r"(?s).*?://([^/?#]*)([^?#]*)")


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path; both empty for a null or a text without ``://``."""
    found = _URL.match(url or "")
    return (found[1].translate(_UPPER), found[2]) if found else ("", "")


class RuleFiles:
    """Writes rules as sorted digest files; opened again by ``RuleFiles.load``."""

    PARTS = ("digests", "verdicts", "ends", "texts", "path_lengths")

    @classmethod
    def write(cls, rules: Iterable[tuple[str, str, str]], folder: str, name: str) -> list[str]:
        """Write the files and return their paths. Of rules with equal host and path the last counts."""
        verdicts = {(host, path): verdict for host, path, verdict in rules}
        rows = sorted((xxhash.xxh64_intdigest(host + path), (host + path).encode(), VERDICTS.index(verdict))
                      for (host, path), verdict in verdicts.items())
        columns = {
            "digests": np.array([r[0] for r in rows], np.uint64), "verdicts": np.array([r[2] for r in rows], np.uint8),
            "ends": np.cumsum([len(r[1]) for r in rows], dtype=np.int64),
            "texts": np.frombuffer(b"".join(r[1] for r in rows), np.uint8),
            "path_lengths": np.unique([len(path) for _, path in verdicts]).astype(np.int64)}
        paths = [os.path.join(folder, f"{name}-{part}.npy") for part in cls.PARTS]
        for part, path in zip(cls.PARTS, paths):
            np.save(path, columns[part])
        return paths

    def __init__(self, columns: list[np.ndarray]):
        self.digests, self.verdicts, self.ends, self.texts, self.path_lengths = columns

    @staticmethod
    @cache
    def load(name: str) -> RuleFiles:
        """The rules that Spark distributed under ``name``, memory-mapped."""
        return RuleFiles([np.load(SparkFiles.get(f"{name}-{part}.npy"), mmap_mode="r") for part in RuleFiles.PARTS])

    def text(self, k: int) -> str:
        return self.texts[self.ends[k - 1] if k else 0:self.ends[k]].tobytes().decode()

    def candidates(self, host: str, path: str) -> list[str]:
        """Every rule text that would fit, longest host first."""
        labels = host.split(".") if host else []
        starts = [path[:n] for n in self.path_lengths if n <= len(path)]
        return [".".join(labels[k:]) + start for k in range(len(labels)) for start in starts]

    def longest(self, urls: list[tuple[str, str]]) -> list[tuple[str | None, str | None]]:
        """The longest fitting rule and its verdict for each (host, path); nulls where none fits."""
        texts, owner = [], []
        for k, (host, path) in enumerate(urls):
            own = self.candidates(host, path)
            texts += own
            owner += [k] * len(own)
        keys = np.fromiter(map(xxhash.xxh64_intdigest, texts), np.uint64, len(texts))
        first, end = np.searchsorted(self.digests, keys, "left"), np.searchsorted(self.digests, keys, "right")
        best: list[tuple[str | None, str | None]] = [(None, None)] * len(urls)
        for c in np.flatnonzero(first < end).tolist():
            for k in range(first[c], end[c]):
                if self.text(k) == texts[c] and len(texts[c]) > len(best[owner[c]][0] or ""):
                    best[owner[c]] = (texts[c], VERDICTS[self.verdicts[k]])
        return best


def _judge(batches: Iterator[pa.RecordBatch], name: str, default: str) -> Iterator[pa.RecordBatch]:
    rules = RuleFiles.load(name)
    for batch in batches:
        urls = [split_url(url) for url in batch.column(1).to_pylist()]
        found = rules.longest(urls)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(list(x), pa.string()) for x in (
                [u[0] for u in urls], [u[1] for u in urls], [f[0] for f in found], [f[1] or default for f in found]))],
            ["id", "host", "path", "rule", "verdict"])


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str, str]] = RULES, id: str = "page_id",
               url: str | Column = "url", default: str = "allow") -> DataFrame:
    """``id, host, path, rule, verdict`` for every page.

    A rule fits its host and all subdomains where the path starts with the
    rule's; the longest decides, and ``default`` holds where none fits (as for
    null URLs). The rules are sorted in the memory of the program that calls.
    """
    name, context = f"url-rules-{uuid.uuid4().hex}", pages.sparkSession.sparkContext
    for path in RuleFiles.write(rules, os.path.realpath(tempfile.mkdtemp(prefix="url-rules-")), name):
        context.addFile(path)
    return pages.select(F.col(id).cast("long"), url).mapInArrow(
        lambda batches: _judge(batches, name, default), "id long, host string, path string, rule string, verdict string")
