"""Spark session construction and the shared storage root for written tables."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: wall-clock timestamps are interpreted in UTC,
# adaptive execution re-plans joins and coalesces shuffle partitions at run
# time, and skewed join partitions (one account holds a large share of rows)
# are split. Streaming state, which grows with the number of players, lives on
# disk.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "playerlens", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the package defaults applied.

    ``master`` and ``shuffle_partitions`` are left to the cluster when not
    given; ``conf`` overrides any default.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Written tables, streaming checkpoints and lineage cuts all live below it, so
    they survive the loss of any executor. When the setting is absent a
    local-mode session (one machine, as in tests) gets a fresh folder of its
    own; on a cluster a machine-local folder would not be visible to other
    executors, so there the absence is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for written tables")
        root = tempfile.mkdtemp(prefix="playerlens-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


_intermediate: list[str] = []  # folders that this process has handed out for tables that only a job itself needs


def intermediate_path(spark: SparkSession, name: str) -> str:
    """An unused folder below the checkpoint folder for a table that a job writes only to read it again."""
    path = f"{checkpoint_root(spark)}/playerlens/{name}-{uuid.uuid4().hex}"
    _intermediate.append(path)
    return path


@contextmanager
def intermediate_tables_removed(spark: SparkSession) -> Iterator[None]:
    """Delete, once the block ends, the intermediate tables that jobs wrote in it.

    Results may still read from those tables, so write or collect them inside the block.
    """
    before = len(_intermediate)
    try:
        yield
    finally:
        for name in _intermediate[before:]:
            path = spark._jvm.org.apache.hadoop.fs.Path(name)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
        del _intermediate[before:]


def output_path(spark: SparkSession, name: str, source: str) -> str:
    """Default location of table ``name`` derived from the input folder ``source``.

    Different inputs get different locations, so a rerun on the same input
    replaces its own table and never mixes rows of another input.
    """
    tag = hashlib.sha1(os.path.abspath(source).encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/playerlens/{name}/{tag}"
