"""Tables copied through a database come back value by value, and every difference is counted."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import duckdb

from playerlens.plans import jobs
from tests.conftest import data_dir


def test_every_value_survives_the_database(spark):
    folder = data_dir("odd")
    found = {(r["table_name"], r["column_name"]): r for r in jobs.verify_database_copy(spark, folder).collect()}
    assert len(found) == 5 + 6 + 6 + 4 and {r["differing_rows"] for r in found.values()} == {0}
    for (table, column), r in found.items():
        counts = duckdb.sql(f"SELECT count(*), count(*) - count({column}), count(DISTINCT {column}) FROM '{folder}/{table}.parquet'").fetchall()[0]
        assert (r["row_count"], r["null_count"], r["distinct_count"]) == counts
