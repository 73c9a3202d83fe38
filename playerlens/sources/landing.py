"""Landed delimited text files: delimiter detection, typed parsing, quarantine, loading.

Files arrive as rows of ``landing_lines`` (file_name, line_no, line): one row
per line of a file ``landing/DATE/DROP/NAME.csv``, where NAME (users,
sessions, events, ab_tests) names the entity and DROP groups the files landed
together. Delimiters vary by file (comma, semicolon, tab, pipe), fields
holding the delimiter are double-quoted, and lines may carry a byte-order
mark, carriage returns or U+FFFD replacement characters.

Everything here is column expressions over the line rows: splitting uses a
regular expression per candidate delimiter, values are validated with
patterns and ``try_cast``, and per-file outcomes are aggregates keyed by
file. Lines are never collected, and a file's lines are never gathered into
one task except for its first 4,096 characters during delimiter detection.
"""

from __future__ import annotations

import re

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playerlens.sources.tables import AB_ASSIGNMENTS, PLAYERS, PLAY_SESSIONS, WALLET_EVENTS

# Candidate delimiters in order of preference for ties.
DELIMITERS = [",", ";", "\t", "|"]
SNIFF_CHARS = 4096

# Columns of each landed entity, by position, with their value kinds.
ENTITY_COLUMNS = {
    "users": [("user_id", "integer"), ("registration_date", "date"), ("country", "string"),
              ("source", "string"), ("device", "string")],
    "sessions": [("session_id", "integer"), ("user_id", "integer"), ("session_start", "timestamp"),
                 ("session_end", "timestamp"), ("game_played", "string"), ("revenue", "money")],
    "events": [("event_id", "integer"), ("user_id", "integer"), ("event_time", "timestamp"),
               ("event_type", "string"), ("amount", "money")],
    "ab_tests": [("user_id", "integer"), ("test_name", "string"), ("test_group", "string"),
                 ("test_start_date", "date")],
}
ENTITY_TABLES = {"users": PLAYERS, "sessions": PLAY_SESSIONS, "events": WALLET_EVENTS, "ab_tests": AB_ASSIGNMENTS}
ENTITY_KEYS = {"users": "user_id", "sessions": "session_id", "events": "event_id"}
LOAD_ORDER = ("users", "sessions", "events", "ab_tests")

# Value patterns: integers are digits, money is digits with an optional sign and
# at most two decimals, dates and timestamps are fixed-width ISO text.
PATTERNS = {
    "integer": r"^[0-9]+$",
    "money": r"^-?[0-9]+(\.[0-9]{0,2})?$",
    "date": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$",
    "timestamp": r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$",
}
SPARK_TYPES = {"integer": "bigint", "money": "decimal(12,2)", "date": "date", "timestamp": "timestamp_ntz",
               "string": "string"}


def with_file_parts(lines: DataFrame) -> DataFrame:
    """Add ``entity`` (file stem), ``drop`` (folder) and ``text`` (line without BOM and trailing CRs)."""
    text = F.regexp_replace(F.col("line"), "\r+$", "")
    text = F.when(F.col("line_no") == 1, F.regexp_replace(text, "^﻿", "")).otherwise(text)
    return (lines
            .withColumn("entity", F.regexp_extract("file_name", r"([^/]+)\.csv$", 1))
            .withColumn("drop", F.regexp_extract("file_name", r"^(.*)/[^/]*$", 1))
            .withColumn("text", text))


def _is_blank(text: Column) -> Column:
    return F.trim(text, F.lit(" \t")) == ""


def detect_delimiter(lines: DataFrame) -> DataFrame:
    """The delimiter of every file: the candidate whose most common non-zero per-line count is most frequent.

    Only lines starting within the first 4,096 characters are read; since
    every line takes at least one character, no line past number 4,096 can
    qualify, so that filter is applied before the per-file window.
    """
    parts = with_file_parts(lines.filter(F.col("line_no") <= SNIFF_CHARS))
    w = Window.partitionBy("file_name").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("offset", F.coalesce(F.sum(F.length("text") + 1).over(w), F.lit(0)))
    kept = parts.filter((F.col("offset") < SNIFF_CHARS) & ~_is_blank(F.col("text")))
    unquoted = F.regexp_replace("text", r'"[^"]*("|$)', "")
    counts = F.array(*[F.length(unquoted) - F.length(F.replace(unquoted, F.lit(d), F.lit(""))) for d in DELIMITERS])
    per_line = kept.select("file_name", F.posexplode(counts).alias("cand", "cnt")).filter(F.col("cnt") > 0)
    scores = (per_line.groupBy("file_name", "cand", "cnt").agg(F.count("*").alias("lines"))
              .groupBy("file_name", "cand").agg(F.max("lines").alias("score")))
    best = scores.groupBy("file_name").agg(
        F.max(F.struct(F.col("score"), (-F.col("cand")).alias("neg"))).alias("best"))
    files = lines.select("file_name").distinct()
    delim = F.when(F.col("best").isNull(), F.lit(DELIMITERS[0]))
    for i, d in enumerate(DELIMITERS):
        delim = delim.when(F.col("best.neg") == -i, F.lit(d))
    return files.join(best, "file_name", "left").select("file_name", delim.alias("delimiter"))


def _field_pattern(d: str) -> str:
    e = re.escape(d) if d != "\t" else "\t"
    return f'("(?:[^"]|"")*+"|[^"{e}]*){e}'


def split_fields(text: Column, delimiter: Column) -> tuple[Column, Column]:
    """(fields, well_formed) for ``text`` split on ``delimiter``.

    A field is either double-quoted (holding delimiters and doubled quotes) or
    free of quotes and delimiters. Each field is matched together with the
    delimiter that ends it, on the text with one delimiter appended, so empty
    fields are matched like any other. The line is well formed when the
    matches cover it completely. Quoted fields are unquoted; a quoted empty
    field is an empty string, an unquoted empty field is null.
    """
    fields = None
    covered = None
    for d in DELIMITERS:
        padded = F.concat(text, F.lit(d))
        pat = _field_pattern(d)
        raw = F.regexp_extract_all(padded, F.lit(pat), 1)
        ok = F.array_join(F.regexp_extract_all(padded, F.lit(pat), 0), "") == padded
        fields = F.when(delimiter == d, raw) if fields is None else fields.when(delimiter == d, raw)
        covered = F.when(delimiter == d, ok) if covered is None else covered.when(delimiter == d, ok)
    unquote = F.transform(fields, lambda x: F.when(
        x.startswith('"'), F.replace(F.substring(x, F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"')))
        .when(x == "", F.lit(None).cast("string")).otherwise(x))
    return unquote, covered


def parse_value(raw: Column, kind: str) -> tuple[Column, Column]:
    """(typed value, ok) for one field; null fields are valid nulls."""
    if kind == "string":
        return raw, F.lit(True)
    typed = F.when(raw.rlike(PATTERNS[kind]), raw.try_cast(SPARK_TYPES[kind]))
    return typed, raw.isNull() | typed.isNotNull()


def parsed_lines(lines: DataFrame, delimiters: DataFrame | None = None) -> DataFrame:
    """Every non-blank data line (line_no > 1) of the four entities, split and checked.

    Columns: file_name, line_no, line, entity, drop, delimiter, fields (array
    of strings), reason (null, 'field_count' or 'bad_value'), has_null and the
    typed value of every entity column (null for other entities).
    """
    if delimiters is None:
        delimiters = detect_delimiter(lines)
    parts = with_file_parts(lines).join(delimiters, "file_name")
    clean = F.replace(F.col("text"), F.lit("�"), F.lit(""))
    data = parts.filter((F.col("line_no") > 1) & ~_is_blank(clean)).withColumn("clean", clean)
    fields, ok = split_fields(F.col("clean"), F.col("delimiter"))
    data = data.withColumn("fields", fields).withColumn("well_formed", ok)
    typed_cols, bad_value, has_null, count_ok = [], None, None, None
    all_names = sorted({c for cols in ENTITY_COLUMNS.values() for c, _ in cols})
    per_name = {n: None for n in all_names}
    for entity, cols in ENTITY_COLUMNS.items():
        is_entity = F.col("entity") == entity
        n_ok = is_entity & (F.size("fields") == len(cols))
        count_ok = n_ok if count_ok is None else (count_ok | n_ok)
        bad_any, null_any = F.lit(False), F.lit(False)
        for i, (name, kind) in enumerate(cols):
            value, valid = parse_value(F.get(F.col("fields"), i), kind)
            bad_any = bad_any | ~valid
            null_any = null_any | F.get(F.col("fields"), i).isNull()
            per_name[name] = (F.when(is_entity, value) if per_name[name] is None
                              else per_name[name].when(is_entity, value))
        bad_value = (F.when(is_entity, bad_any) if bad_value is None else bad_value.when(is_entity, bad_any))
        has_null = (F.when(is_entity, null_any) if has_null is None else has_null.when(is_entity, null_any))
    reason = (F.when(~F.col("entity").isin(*ENTITY_COLUMNS), "unknown_file")
              .when(~F.col("well_formed") | ~count_ok, "field_count")
              .when(bad_value, "bad_value"))
    kinds = {c: k for cols in ENTITY_COLUMNS.values() for c, k in cols}
    for name in all_names:
        typed_cols.append(per_name[name].cast(SPARK_TYPES[kinds[name]]).alias(name))
    return data.select("file_name", "line_no", "line", "entity", "drop", "delimiter", "fields",
                       reason.alias("reason"), has_null.alias("has_null"), *typed_cols)


def quarantine_bad_lines(lines: DataFrame) -> DataFrame:
    """Data lines that cannot be parsed, with reason unknown_file, field_count or bad_value."""
    return (parsed_lines(lines).filter(F.col("reason").isNotNull())
            .select("file_name", "line_no", "reason", "line"))


def read_csv_table(lines: DataFrame, entity: str) -> DataFrame:
    """Typed rows of every file of ``entity`` in which all data lines parse."""
    cols = [c for c, _ in ENTITY_COLUMNS[entity]]
    parsed = parsed_lines(lines.filter(F.col("file_name").endswith(f"/{entity}.csv")))
    bad_files = parsed.filter(F.col("reason").isNotNull()).select("file_name").distinct()
    return (parsed.join(bad_files, "file_name", "left_anti")
            .select("file_name", "line_no", *cols))


def coerce_temporal(lines: DataFrame, entity: str = "sessions", columns=(2, 3)) -> DataFrame:
    """Session start and end of every landed session line with at least 4 fields, as timestamps.

    Values are trimmed; empty, malformed or impossible times become null
    instead of failing the line. Other fields are not read.
    """
    names = [ENTITY_COLUMNS[entity][i][0] for i in columns]
    sub = lines.filter(F.col("file_name").endswith(f"/{entity}.csv"))
    parts = with_file_parts(sub).join(detect_delimiter(sub), "file_name")
    clean = F.replace(F.col("text"), F.lit("�"), F.lit(""))
    data = parts.filter((F.col("line_no") > 1) & ~_is_blank(clean)).withColumn("clean", clean)
    fields, ok = split_fields(F.col("clean"), F.col("delimiter"))
    data = data.withColumn("fields", fields).filter(ok & (F.size("fields") > max(columns)))
    out = []
    for i, name in zip(columns, names):
        raw = F.trim(F.get(F.col("fields"), i), F.lit(" \t"))
        value, _ = parse_value(raw, "timestamp")
        out.append(value.alias(name))
    return data.select("file_name", "line_no", *out)


def load_outcomes(lines: DataFrame, parsed: DataFrame | None = None,
                  delimiters: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(report, loadable lines) for every drop and entity.

    A file loads whole or not at all. It fails when any data line fails to
    parse, holds a null field or repeats the entity key, or - for sessions,
    events and ab_tests - names a user_id missing from the users loaded from
    the same drop. An absent file is skipped.
    """
    if delimiters is None:
        delimiters = detect_delimiter(lines)
    if parsed is None:
        parsed = parsed_lines(lines, delimiters)
    parsed = parsed.filter(F.col("entity").isin(*ENTITY_COLUMNS))
    key = F.coalesce(*[F.when(F.col("entity") == e, F.col(k)) for e, k in ENTITY_KEYS.items()])
    dup_keys = (parsed.filter(F.col("entity").isin(*ENTITY_KEYS)).withColumn("_key", key)
                .groupBy("file_name", "_key").agg(F.count("*").alias("n")).filter(F.col("n") > 1)
                .groupBy("file_name").agg(F.count("*").alias("dups")))
    per_file = (parsed.groupBy("file_name", "drop", "entity")
                .agg(F.count("*").alias("lines"),
                     F.count_if(F.col("reason").isNotNull()).alias("bad"),
                     F.count_if(F.col("has_null")).alias("nulls"))
                .join(dup_keys, "file_name", "left"))
    intact = F.col("bad") + F.col("nulls") + F.coalesce(F.col("dups"), F.lit(0)) == 0
    per_file = per_file.withColumn("intact", intact)
    users_ok = per_file.filter((F.col("entity") == "users") & F.col("intact")).select("file_name")
    loaded_users = (parsed.join(users_ok, "file_name").select("drop", "user_id").distinct()
                    .withColumn("_known", F.lit(True)))
    orphans = (parsed.filter(F.col("entity") != "users").join(loaded_users, ["drop", "user_id"], "left")
               .filter(F.col("_known").isNull()).groupBy("file_name").agg(F.count("*").alias("orphans")))
    per_file = per_file.join(orphans, "file_name", "left").withColumn(
        "loaded", F.col("intact") & (F.coalesce(F.col("orphans"), F.lit(0)) == 0))
    files = (with_file_parts(lines.select("file_name").distinct().withColumn("line_no", F.lit(0))
                             .withColumn("line", F.lit("")))
             .filter(F.col("entity").isin(*ENTITY_COLUMNS)).select("file_name", "drop", "entity")
             .join(delimiters, "file_name"))
    grid = (lines.select(F.regexp_extract("file_name", r"^(.*)/[^/]*$", 1).alias("drop")).distinct()
            .crossJoin(F.broadcast(lines.sparkSession.createDataFrame([(e,) for e in LOAD_ORDER], "entity string"))))
    report = (grid.join(files, ["drop", "entity"], "left")
              .join(per_file.select("file_name", "lines", "loaded"), "file_name", "left")
              .select("drop", "entity",
                      F.col("delimiter"),
                      F.when(F.col("file_name").isNull(), "skipped")
                      .when(F.coalesce(F.col("loaded"), F.lit(True)), "loaded").otherwise("failed").alias("status"),
                      F.when(F.coalesce(F.col("loaded"), F.lit(False)), F.col("lines"))
                      .otherwise(F.lit(0)).cast("bigint").alias("rows")))
    good_files = per_file.filter(F.col("loaded")).select("file_name")
    loadable = parsed.join(good_files, "file_name")
    return report, loadable


def load_dataset(spark: SparkSession, lines: DataFrame, out: str, overwrite: bool = False) -> DataFrame:
    """Load every drop into the four typed entity tables under ``out`` and return the per-file report.

    Tables are written parent first (players, then sessions, events and
    assignments), each as its own job, so a later failure leaves earlier
    tables committed. An existing table is refused unless ``overwrite``.
    The report is written last, to ``out/_load_report``, and read back.
    """
    # Five writes and the report all read the same split lines; keep them for the load.
    delimiters = detect_delimiter(lines).persist(StorageLevel.MEMORY_AND_DISK)
    parsed = parsed_lines(lines, delimiters).persist(StorageLevel.MEMORY_AND_DISK)
    report, loadable = load_outcomes(lines, parsed, delimiters)
    mode = "overwrite" if overwrite else "errorifexists"
    for entity in LOAD_ORDER:
        cols = [c for c, _ in ENTITY_COLUMNS[entity]]
        rows = loadable.filter(F.col("entity") == entity).select(*cols)
        rows.write.mode(mode).parquet(f"{out}/{ENTITY_TABLES[entity]}")
    report.write.mode(mode).parquet(f"{out}/_load_report")
    parsed.unpersist()
    delimiters.unpersist()
    return spark.read.parquet(f"{out}/_load_report")


# --- DuckDB check statements ---------------------------------------------------

_SQL_DELIMS = [(0, "','"), (1, "';'"), (2, "chr(9)"), (3, "'|'")]
_SQL_FIELD_PATTERNS = {",": '("(?:[^"]|"")*"|[^",]*),', ";": '("(?:[^"]|"")*"|[^";]*);',
                       "\t": '("(?:[^"]|"")*"|[^"\t]*)\t', "|": '("(?:[^"]|"")*"|[^"|]*)\\|'}
_SQL_TYPES = {"integer": "BIGINT", "money": "DECIMAL(12,2)", "date": "DATE", "timestamp": "TIMESTAMP"}


def _sql_text(col: str = "line") -> str:
    return (f"CASE WHEN line_no = 1 AND starts_with(regexp_replace({col}, '\\r+$', ''), chr(65279)) "
            f"THEN substr(regexp_replace({col}, '\\r+$', ''), 2) ELSE regexp_replace({col}, '\\r+$', '') END")


DETECT_DELIMITER_SQL = f"""
WITH l AS (SELECT file_name, line_no, {_sql_text()} AS text FROM landing_lines WHERE line_no <= 4096),
o AS (SELECT *, coalesce(sum(length(text) + 1) OVER (PARTITION BY file_name ORDER BY line_no
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off FROM l),
k AS (SELECT file_name, regexp_replace(text, '"[^"]*("|$)', '', 'g') AS u FROM o
      WHERE off < 4096 AND trim(text, ' ' || chr(9)) <> ''),
c AS (SELECT file_name, d.i, d.ch, length(u) - length(replace(u, d.ch, '')) AS cnt
      FROM k, (SELECT * FROM (VALUES {", ".join(f"({i}, {c})" for i, c in _SQL_DELIMS)}) v(i, ch)) d),
f AS (SELECT file_name, i, ch, cnt, count(*) AS n FROM c WHERE cnt > 0 GROUP BY ALL),
s AS (SELECT file_name, i, ch, max(n) AS score FROM f GROUP BY ALL),
b AS (SELECT file_name, arg_max(ch, score * 10 - i) AS ch FROM s GROUP BY file_name)
SELECT a.file_name, coalesce(b.ch, ',') AS delimiter
FROM (SELECT DISTINCT file_name FROM landing_lines) a LEFT JOIN b USING (file_name)"""


def _parsed_sql() -> str:
    """DuckDB statement for every non-blank data line split into fields, with its failure reason."""
    def by_delim(expr_for):
        parts = " ".join(f"WHEN delimiter = {('chr(9)' if d == chr(9) else repr(d))} THEN {expr_for(d, p)}"
                         for d, p in _SQL_FIELD_PATTERNS.items())
        return f"CASE {parts} END"

    fields = by_delim(lambda d, p: f"regexp_extract_all(clean || delimiter, '{p}', 1)")
    whole = by_delim(lambda d, p: f"array_to_string(regexp_extract_all(clean || delimiter, '{p}', 0), '') "
                                  f"= clean || delimiter")
    checks = []
    for entity, cols in ENTITY_COLUMNS.items():
        conds = []
        for i, (name, kind) in enumerate(cols, start=1):
            if kind == "string":
                continue
            v = f"f[{i}]"
            conds.append(f"({v} IS NULL OR (regexp_matches({v}, '{PATTERNS[kind]}') AND "
                         f"TRY_CAST({v} AS {_SQL_TYPES[kind]}) IS NOT NULL))")
        checks.append((entity, len(cols), " AND ".join(conds) or "TRUE"))
    count_ok = " OR ".join(f"(entity = '{e}' AND len(f) = {n})" for e, n, _ in checks)
    values_ok = "CASE " + " ".join(f"WHEN entity = '{e}' THEN {c}" for e, _, c in checks) + " END"
    return f"""
WITH d AS ({DETECT_DELIMITER_SQL}),
l AS (SELECT x.file_name, x.line_no, x.line, regexp_extract(x.file_name, '([^/]+)\\.csv$', 1) AS entity,
             d.delimiter, replace({_sql_text('x.line')}, chr(65533), '') AS clean
      FROM landing_lines x JOIN d USING (file_name)),
m AS (SELECT *, list_transform({fields}, lambda x: CASE WHEN starts_with(x, '"')
                     THEN replace(substr(x, 2, length(x) - 2), '""', '"') WHEN x = '' THEN NULL ELSE x END) AS f,
             {whole} AS whole
      FROM l WHERE line_no > 1 AND trim(clean, ' ' || chr(9)) <> ''),
r AS (SELECT *, CASE WHEN entity NOT IN ('users', 'sessions', 'events', 'ab_tests') THEN 'unknown_file'
                     WHEN NOT whole OR NOT ({count_ok}) THEN 'field_count'
                     WHEN NOT ({values_ok}) THEN 'bad_value' END AS reason FROM m)"""


QUARANTINE_BAD_LINES_SQL = _parsed_sql() + """
SELECT file_name, line_no, reason, line FROM r WHERE reason IS NOT NULL"""

READ_CSV_TABLE_SQL = _parsed_sql() + """
SELECT file_name, line_no, CAST(f[1] AS BIGINT) AS session_id, CAST(f[2] AS BIGINT) AS user_id,
       CAST(f[3] AS TIMESTAMP) AS session_start, CAST(f[4] AS TIMESTAMP) AS session_end, f[5] AS game_played,
       CAST(f[6] AS DECIMAL(12,2)) AS revenue
FROM r WHERE entity = 'sessions'
  AND file_name NOT IN (SELECT file_name FROM r WHERE entity = 'sessions' AND reason IS NOT NULL)"""

COERCE_TEMPORAL_SQL = _parsed_sql() + f"""
SELECT file_name, line_no,
       CASE WHEN regexp_matches(trim(f[3], ' ' || chr(9)), '{PATTERNS["timestamp"]}')
            THEN TRY_CAST(trim(f[3], ' ' || chr(9)) AS TIMESTAMP) END AS session_start,
       CASE WHEN regexp_matches(trim(f[4], ' ' || chr(9)), '{PATTERNS["timestamp"]}')
            THEN TRY_CAST(trim(f[4], ' ' || chr(9)) AS TIMESTAMP) END AS session_end
FROM r WHERE entity = 'sessions' AND whole AND len(f) >= 4"""

LOAD_DATASET_SQL = _parsed_sql() + """,
pl AS (SELECT *, regexp_extract(file_name, '^(.*)/[^/]*$', 1) AS drop,
              CASE WHEN entity = 'ab_tests' THEN TRY_CAST(f[1] AS BIGINT) ELSE TRY_CAST(f[2] AS BIGINT) END AS uid,
              TRY_CAST(f[1] AS BIGINT) AS k,
              len(list_filter(f, lambda x: x IS NULL)) > 0
                OR len(f) < CASE entity WHEN 'users' THEN 5 WHEN 'sessions' THEN 6 WHEN 'events' THEN 5 ELSE 4 END
                AS has_null
       FROM r WHERE entity IN ('users', 'sessions', 'events', 'ab_tests')),
dups AS (SELECT file_name, count(*) AS dups FROM (
           SELECT file_name, k FROM pl WHERE entity <> 'ab_tests' GROUP BY file_name, k HAVING count(*) > 1)
         GROUP BY file_name),
pf AS (SELECT file_name, drop, entity, count(*) AS lines,
              count(*) FILTER (WHERE reason IS NOT NULL) + count(*) FILTER (WHERE has_null) AS broken
       FROM pl GROUP BY ALL),
intact AS (SELECT pf.*, pf.broken + coalesce(d.dups, 0) = 0 AS ok FROM pf LEFT JOIN dups d USING (file_name)),
known AS (SELECT DISTINCT pl.drop, CAST(f[1] AS BIGINT) AS uid FROM pl JOIN intact i USING (file_name)
          WHERE pl.entity = 'users' AND i.ok),
orphans AS (SELECT file_name, count(*) AS n FROM pl
            WHERE entity <> 'users' AND NOT EXISTS (SELECT 1 FROM known k WHERE k.drop = pl.drop AND k.uid = pl.uid)
            GROUP BY file_name),
fin AS (SELECT i.file_name, i.lines, i.ok AND coalesce(o.n, 0) = 0 AS loaded
        FROM intact i LEFT JOIN orphans o USING (file_name)),
files AS (SELECT DISTINCT file_name, regexp_extract(file_name, '^(.*)/[^/]*$', 1) AS drop,
                 regexp_extract(file_name, '([^/]+)\\.csv$', 1) AS entity FROM landing_lines),
grid AS (SELECT d.drop, e.entity FROM (SELECT DISTINCT regexp_extract(file_name, '^(.*)/[^/]*$', 1) AS drop
                                       FROM landing_lines) d,
                (VALUES ('users'), ('sessions'), ('events'), ('ab_tests')) e(entity))
SELECT g.drop, g.entity, dl.delimiter,
       CASE WHEN fl.file_name IS NULL THEN 'skipped' WHEN coalesce(fin.loaded, TRUE) THEN 'loaded' ELSE 'failed' END
         AS status,
       CAST(CASE WHEN coalesce(fin.loaded, FALSE) THEN fin.lines ELSE 0 END AS BIGINT) AS rows
FROM grid g LEFT JOIN files fl ON fl.drop = g.drop AND fl.entity = g.entity
LEFT JOIN d dl ON dl.file_name = fl.file_name
LEFT JOIN fin ON fin.file_name = fl.file_name"""
