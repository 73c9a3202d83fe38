"""Intermediate tables are removed when asked for, and nothing else is."""

from __future__ import annotations

import os

from playerlens.operators.ranking import stored
from playerlens.session import intermediate_tables_removed


def test_only_tables_of_the_block_are_removed(spark, scratch_dir):
    before = stored(spark.range(5))
    with intermediate_tables_removed(spark):
        inside = stored(before.filter("id > 2"))
        inside.write.parquet(f"{scratch_dir}/result")
        folders = {os.path.dirname(path.removeprefix("file://")) for path in inside.inputFiles()}
        assert folders and all(map(os.path.isdir, folders))
    assert not any(map(os.path.exists, folders))
    assert before.count() == 5 and spark.read.parquet(f"{scratch_dir}/result").count() == 2
