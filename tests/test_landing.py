"""Landed-file parsing: delimiter detection, quoting, typed values, quarantine and loading.

All file contents below are made up for the tests.
"""

from __future__ import annotations

import csv
import datetime as dt
import decimal
import io

import pytest
from pyspark.sql.utils import AnalysisException

from playerlens.sources import landing

HEADERS = {
    "users": "user_id{d}registration_date{d}country{d}source{d}device",
    "sessions": "session_id{d}user_id{d}session_start{d}session_end{d}game_played{d}revenue",
    "events": "event_id{d}user_id{d}event_time{d}event_type{d}amount",
    "ab_tests": "user_id{d}test_name{d}test_group{d}test_start_date",
}


def _lines(spark, files: dict[str, list[str]]):
    rows = [(name, i + 1, text) for name, lines in files.items() for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def _users(d, rows):
    return [HEADERS["users"].format(d=d)] + rows


def test_detects_each_delimiter_and_ignores_quoted_ones(spark):
    files = {
        "landing/2026-03-01/drop_1/users.csv": _users(",", ['1,2026-03-01,DE,"a;b|c",web']),
        "landing/2026-03-01/drop_2/users.csv": ["﻿" + HEADERS["users"].format(d=";") + "\r",
                                                '2;2026-03-01;"x,y,z";organic;ios\r'],
        "landing/2026-03-01/drop_3/users.csv": _users("\t", ["3\t2026-03-01\tDE\torganic\tweb"]),
        "landing/2026-03-01/drop_4/users.csv": _users("|", ["4|2026-03-01|DE|organic|web", ""]),
        "landing/2026-03-01/drop_5/one.csv": ["justonecolumn", "value"],
    }
    got = {r["file_name"].split("/")[2]: r["delimiter"] for r in landing.detect_delimiter(_lines(spark, files)).collect()}
    assert got == {"drop_1": ",", "drop_2": ";", "drop_3": "\t", "drop_4": "|", "drop_5": ","}


def test_parsing_matches_python_csv(spark):
    body = ['7,2026-03-01 10:00:00,2026-03-01 11:30:00,"slots, deluxe",-12.50',
            '8,2026-03-02 23:50:00,2026-03-03 00:10:00,"say ""hi""",0.5',
            '9,2026-03-02 01:00:00,,"",3']
    text = [HEADERS["sessions"].format(d=",")] + [f"{i}00,{b}" for i, b in enumerate(body)]
    rows = landing.read_csv_table(_lines(spark, {"landing/d/drop_1/sessions.csv": text}), "sessions").collect()
    want = list(csv.reader(io.StringIO("\n".join(text[1:]))))
    assert len(rows) == len(want)
    for r, w in zip(sorted(rows, key=lambda r: r["line_no"]), want):
        assert r["session_id"] == int(w[0]) and r["user_id"] == int(w[1])
        assert r["session_start"] == dt.datetime.fromisoformat(w[2])
        assert r["session_end"] == (dt.datetime.fromisoformat(w[3]) if w[3] else None)
        assert r["game_played"] == w[4]
        assert r["revenue"] == decimal.Decimal(w[5])
    quoted_empty = [r for r in rows if r["session_id"] == 200][0]
    assert quoted_empty["game_played"] == "" and quoted_empty["session_end"] is None


def test_quarantine_reasons_and_whole_file_rejection(spark):
    files = {
        "landing/d/drop_1/events.csv": [HEADERS["events"].format(d=";"),
                                        "1;5;2026-03-01 10:00:00;purchase;4,50",
                                        "2;5;2026-03-01 10:00:00;purchase",
                                        "3;5;2026-03-01 10:00:00;deposit;N/A",
                                        "4;5;2026-02-30 10:00:00;deposit;1.00",
                                        "5;5;2026-03-01 10:00:00;deposit;1.00",
                                        "   "],
        "landing/d/drop_1/notes.csv": ["a,b", "1,2"],
    }
    lines = _lines(spark, files)
    got = {(r["file_name"].split("/")[-1], r["line_no"]): r["reason"]
           for r in landing.quarantine_bad_lines(lines).collect()}
    assert got == {("events.csv", 2): "bad_value", ("events.csv", 3): "field_count",
                   ("events.csv", 4): "bad_value", ("events.csv", 5): "bad_value",
                   ("notes.csv", 2): "unknown_file"}
    assert landing.read_csv_table(lines, "events").count() == 0


def test_replacement_characters_are_dropped(spark):
    text = _users(",", ["1,2026-03-01,TR�,referral,android"])
    rows = landing.read_csv_table(_lines(spark, {"landing/d/drop_1/users.csv": text}), "users").collect()
    assert rows[0]["country"] == "TR"


def test_coerce_temporal_nulls_bad_times(spark):
    text = [HEADERS["sessions"].format(d=",")] + [
        "1,5, 2026-03-01 10:00:00 ,2026-13-01 10:00:00,slots,oops",
        "2,5,,2026-03-01 25:00:00,slots,1.00",
        "3,5,2026-03-01"]
    rows = {r["line_no"]: r for r in landing.coerce_temporal(
        _lines(spark, {"landing/d/drop_1/sessions.csv": text})).collect()}
    assert set(rows) == {2, 3}
    assert rows[2]["session_start"] == dt.datetime(2026, 3, 1, 10) and rows[2]["session_end"] is None
    assert rows[3]["session_start"] is None and rows[3]["session_end"] is None


def test_load_dataset_outcomes(spark, scratch_dir):
    files = {
        "landing/d/drop_1/users.csv": _users(",", ["1,2026-03-01,DE,organic,web", "2,2026-03-01,BR,organic,ios"]),
        "landing/d/drop_1/sessions.csv": [HEADERS["sessions"].format(d=","),
                                          "10,1,2026-03-01 10:00:00,2026-03-01 11:00:00,slots,1.00"],
        "landing/d/drop_1/events.csv": [HEADERS["events"].format(d=","),
                                        "20,3,2026-03-01 10:00:00,purchase,1.00"],
        "landing/d/drop_2/users.csv": _users(",", ["1,2026-03-01,DE,organic,web", "1,2026-03-02,DE,organic,web"]),
        "landing/d/drop_2/ab_tests.csv": [HEADERS["ab_tests"].format(d=","), "1,t,A,2026-03-01"],
    }
    lines = _lines(spark, files)
    out = f"{scratch_dir}/load"
    report = {(r["drop"].split("/")[-1], r["entity"]): (r["status"], r["rows"])
              for r in landing.load_dataset(spark, lines, out).collect()}
    assert report[("drop_1", "users")] == ("loaded", 2)
    assert report[("drop_1", "sessions")] == ("loaded", 1)
    assert report[("drop_1", "events")] == ("failed", 0)
    assert report[("drop_1", "ab_tests")] == ("skipped", 0)
    assert report[("drop_2", "users")] == ("failed", 0)
    assert report[("drop_2", "ab_tests")] == ("failed", 0)
    assert spark.read.parquet(f"{out}/players").count() == 2
    assert spark.read.parquet(f"{out}/play_sessions").count() == 1
    with pytest.raises(AnalysisException):
        landing.load_dataset(spark, lines, out)
    assert landing.load_dataset(spark, lines, out, overwrite=True).count() == 8


def test_reading_files_from_storage(spark, scratch_dir):
    import os
    from playerlens.sources import csv_files

    folder = os.path.join(scratch_dir, "drop")
    os.makedirs(folder)
    files = {
        "a.csv": HEADERS["users"].format(d=";") + "\n1;2026-03-01;DE;\"x;y\";web\n2;2026-03-02;BR;organic;ios\n",
        "b.csv": HEADERS["users"].format(d="|") + "\n3|2026-03-03|TR|organic|web\n",
        "c.csv": HEADERS["users"].format(d=",") + "\n4,2026-03-04,DE,organic,web\n5,not-a-date,DE,organic,web\n",
    }
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(text)
    found = {os.path.basename(r["file_name"]): r["delimiter"]
             for r in csv_files.detect_file_delimiters(spark, folder).collect()}
    assert found == {"a.csv": ";", "b.csv": "|", "c.csv": ","}
    rows = csv_files.read_csv_files(spark, folder, "users").collect()
    assert sorted(r["user_id"] for r in rows) == [1, 2, 3]
    assert [r["source"] for r in rows if r["user_id"] == 1] == ["x;y"]
    assert all(isinstance(r["registration_date"], dt.date) for r in rows)
