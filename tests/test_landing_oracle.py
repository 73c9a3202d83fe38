"""The landed-file parsers agree with independent DuckDB statements on the stored landing lines."""

from __future__ import annotations

import pytest

from playerlens.plans import jobs
from playerlens.sources import landing
from tests.conftest import data_dir
from tests.oracle import assert_same

CASES = [
    ("detect_delimiter", jobs.detect_delimiter, landing.DETECT_DELIMITER_SQL),
    ("read_csv_table", jobs.read_csv_table, landing.READ_CSV_TABLE_SQL),
    ("coerce_temporal", jobs.coerce_temporal, landing.COERCE_TEMPORAL_SQL),
    ("quarantine_bad_lines", lambda spark, folder: landing.quarantine_bad_lines(
        jobs._t(spark, folder).landing_lines), landing.QUARANTINE_BAD_LINES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.1", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_landing_matches_duckdb(spark, folder, name, job, sql):
    path = data_dir(folder)
    assert_same(job(spark, path), path, sql)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_load_report_matches_duckdb(spark, scratch_dir, folder):
    path = data_dir(folder)
    assert_same(jobs.load_dataset(spark, path, f"{scratch_dir}/load"), path, landing.LOAD_DATASET_SQL)
