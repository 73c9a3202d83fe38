"""Shared cleaning rules and the clean entity tables.

Raw rows are never deduplicated or checked at capture, so every metric starts
from one of three canonical views:

* ``canonical_players`` - one row per ``user_id`` with normalised text; when a
  player's rows disagree, the least row by (registration_date, country, source,
  device) with nulls last wins.
* ``session_rows`` - one row per ``session_id`` (repeats are exact copies), rows
  without a user dropped, plus the session's start ``day``.
* ``event_rows`` - for each ``event_id`` the earliest-received delivery, rows
  without a user dropped, ``event_type`` trimmed and lower-cased, plus ``day``.

All three shuffle once on their key. Metrics that only count distinct users or
take minima and maxima over sessions may skip the session copy removal
(``dedupe=False``), since exact copies cannot change such results; that saves
a full shuffle of the session table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playerlens.functions.text import WHITESPACE, lower_text, upper_nfc_text
from playerlens.operators.ranking import dealt_out
from playerlens.operators.sqltext import PLAYERS_CTE, SESSIONS_CTE, WS, clean, with_ctes

KNOWN_EVENT_TYPES = ("deposit", "purchase", "bonus", "redeem")
AB_GROUPS = ("A", "B")

PLAYER_ORDER = ("registration_date", "country", "source", "device")


def normalised_players(players: DataFrame) -> DataFrame:
    """Players with text trimmed, blanks as null, source/device lower-case, country NFC upper-case."""
    return players.select(
        "user_id", "registration_date",
        upper_nfc_text("country").alias("country"),
        lower_text("source").alias("source"),
        lower_text("device").alias("device"),
    )


def canonical_players(players: DataFrame) -> DataFrame:
    """One row per player: the least normalised row by registration date, country, source, device."""
    norm = normalised_players(players)
    order = [F.col(c).asc_nulls_last() for c in PLAYER_ORDER]
    w = Window.partitionBy("user_id").orderBy(*order)
    return (norm.withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") == 1).drop("_rn"))


def player_conflicts(players: DataFrame) -> DataFrame:
    """user_ids whose normalised rows disagree, with the number of distinct versions."""
    norm = normalised_players(players).dropDuplicates()
    return (norm.groupBy("user_id").agg(F.count("*").alias("versions"))
            .filter(F.col("versions") > 1))


def session_rows(sessions: DataFrame, dedupe: bool = True) -> DataFrame:
    """Sessions once per session_id, rows without a user dropped, with ``day``."""
    base = sessions.filter(F.col("user_id").isNotNull())
    if dedupe:
        base = base.dropDuplicates(["session_id"])
    return base.withColumn("day", F.to_date("session_start"))


def earliest_deliveries(events: DataFrame) -> DataFrame:
    """For each event_id the delivery with the earliest received_at, columns as stored.

    ``row_number() = 1`` lets Spark cut each event's deliveries to one before
    the shuffle (a partial window group limit), so re-deliveries cost little.
    """
    w = Window.partitionBy("event_id").orderBy(F.col("received_at").asc())
    return (events.withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") == 1).drop("_rn"))


def event_rows(events: DataFrame, dedupe: bool = True) -> DataFrame:
    """Events once per event_id (earliest delivery), known user, type normalised, with ``day``."""
    return ((earliest_deliveries(events) if dedupe else events)
            .filter(F.col("user_id").isNotNull())
            .withColumn("event_type", F.lower(F.trim("event_type", F.lit(WHITESPACE))))
            .withColumn("day", F.to_date("event_time")))


def purchases(events: DataFrame, dedupe: bool = True) -> DataFrame:
    return event_rows(events, dedupe).filter(F.col("event_type") == "purchase")


# --- clean entity tables ------------------------------------------------------

def classify_play_sessions(sessions: DataFrame, players: DataFrame) -> DataFrame:
    """Sessions once per session_id with a ``reason`` column: null for usable sessions.

    Reasons, first match wins: null_user, unknown_user, bad_end (missing or
    before the start), null_game, null_revenue.

    One account may hold a tenth of all sessions. Players are therefore looked up
    in a hash table that the sessions stream past, and sessions are only
    sorted once they are dealt out by session_id.
    """
    known = players.filter(F.col("user_id").isNotNull()).select("user_id").distinct() \
        .withColumn("_known", F.lit(True))
    looked_up = sessions.join(known.hint("shuffle_hash"), "user_id", "left")
    base = (dealt_out(looked_up, sessions.count(), "session_id").dropDuplicates(["session_id"])
            .withColumn("game_played", lower_text("game_played")))
    reason = (F.when(F.col("user_id").isNull(), "null_user")
              .when(F.col("_known").isNull(), "unknown_user")
              .when(F.col("session_end").isNull() | (F.col("session_end") < F.col("session_start")), "bad_end")
              .when(F.col("game_played").isNull(), "null_game")
              .when(F.col("revenue").isNull(), "null_revenue"))
    return base.select("session_id", "user_id", "session_start", "session_end", "game_played",
                       "revenue", reason.alias("reason"))


def clean_play_sessions(sessions: DataFrame, players: DataFrame) -> DataFrame:
    """Usable sessions, one row per session_id, game names normalised."""
    return classify_play_sessions(sessions, players).filter(F.col("reason").isNull()).drop("reason")


def with_event_reason(deliveries: DataFrame) -> DataFrame:
    """Every delivery, its type normalised, with a ``reason``: null_user, unknown_type, or null if usable."""
    event_type = F.lower(F.trim("event_type", F.lit(WHITESPACE)))
    reason = (F.when(F.col("user_id").isNull(), "null_user")
              .when(event_type.isNull() | ~event_type.isin(*KNOWN_EVENT_TYPES), "unknown_type"))
    return deliveries.withColumn("reason", reason).withColumn("event_type", event_type)


def classify_wallet_events(events: DataFrame) -> DataFrame:
    """Earliest delivery per event_id with a ``reason``: null_user, unknown_type, or null if usable."""
    return with_event_reason(earliest_deliveries(events)).select(
        "event_id", "user_id", "event_time", "event_type", "amount", "received_at", "reason")


def dedupe_wallet_events(events: DataFrame) -> DataFrame:
    """Clean wallet events: one row per usable event_id with its earliest-received values."""
    return classify_wallet_events(events).filter(F.col("reason").isNull()).drop("reason")


def _assignment_rows(ab: DataFrame) -> DataFrame:
    return (ab.select("user_id",
                      F.lower(F.trim("test_name", F.lit(WHITESPACE))).alias("test_name"),
                      F.upper(F.trim("test_group", F.lit(WHITESPACE))).alias("test_group"),
                      "test_start_date")
            .filter(F.col("user_id").isNotNull() & F.col("test_start_date").isNotNull()
                    & F.col("test_group").isin(*AB_GROUPS)))


def assignment_summary(ab: DataFrame) -> DataFrame:
    """Per (user_id, test_name): number of groups seen, the group, the earliest start."""
    return (_assignment_rows(ab).groupBy("user_id", "test_name")
            .agg(F.count_distinct("test_group").alias("groups"),
                 F.min("test_group").alias("test_group"),
                 F.min("test_start_date").alias("test_start_date")))


def clean_ab_assignments(ab: DataFrame) -> DataFrame:
    """One group and earliest start per player and test; players seen in both arms are left out."""
    return (assignment_summary(ab).filter(F.col("groups") == 1)
            .select("user_id", "test_name", "test_group", "test_start_date"))


def ab_conflicts(ab: DataFrame) -> DataFrame:
    """Players left out of a test because their rows show both groups."""
    return assignment_summary(ab).filter(F.col("groups") > 1).select("user_id", "test_name")


# --- constraint report --------------------------------------------------------

_PRIMARY_KEYS = {"players": "user_id", "play_sessions": "session_id", "wallet_events": "event_id"}
_EXEMPT_NOT_NULL = {("wallet_events", "received_at")}


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations of the rules a strict load enforces, one row per constraint.

    Primary keys count rows minus distinct non-null keys, required columns
    count nulls, user references count rows whose user_id is not a player.
    Each table is scanned once for its counts and once for its references, which are checked on
    per-user row counts, so a very active account is one row in the join.
    """
    reports = []
    players_ids = tables["players"].filter(F.col("user_id").isNotNull()).select("user_id").distinct()
    for name in ("players", "play_sessions", "wallet_events", "ab_assignments"):
        df = tables[name]
        pk = _PRIMARY_KEYS.get(name)
        found = {f"pk:{pk}": F.count("*") - F.count_distinct(pk)} if pk else {}
        found |= {f"not_null:{c}": F.count_if(F.col(c).isNull()) for c in df.columns if (name, c) not in _EXEMPT_NOT_NULL}
        # One row with all counts, turned on its side: the table is read once for all of them.
        counts = df.agg(F.array(*[F.struct(F.lit(rule).alias("constraint_name"), n.cast("bigint").alias("violations"))
                                  for rule, n in found.items()]).alias("found")).select(F.inline("found"))
        reports.append(counts.select(F.lit(name).alias("table_name"), "*"))
        if name != "players":
            per_user = df.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count("*").alias("n"))
            orphans = per_user.join(players_ids, "user_id", "left_anti").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("violations"))
            reports.append(orphans.select(F.lit(name).alias("table_name"), F.lit("fk:user_id").alias("constraint_name"), "violations"))
    return reduce(DataFrame.union, reports)


# --- DuckDB check statements ---------------------------------------------------

CLEAN_PLAYERS_SQL = with_ctes(PLAYERS_CTE) + " SELECT * FROM p_clean"

CLEAN_PLAY_SESSIONS_SQL = with_ctes(SESSIONS_CTE) + """
SELECT s.session_id, s.user_id, s.session_start, s.session_end,
       lower(""" + clean("s.game_played") + """) AS game_played, s.revenue
FROM (SELECT DISTINCT * FROM play_sessions) s
WHERE s.user_id IS NOT NULL
  AND s.user_id IN (SELECT user_id FROM players WHERE user_id IS NOT NULL)
  AND s.session_end IS NOT NULL AND s.session_end >= s.session_start
  AND """ + clean("s.game_played") + """ IS NOT NULL AND s.revenue IS NOT NULL
"""

DEDUPE_WALLET_EVENTS_SQL = f"""
SELECT event_id, user_id, event_time, event_type, amount, received_at FROM (
  SELECT event_id, user_id, event_time, lower(trim(event_type, {WS})) AS event_type, amount, received_at,
         row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn
  FROM wallet_events)
WHERE rn = 1 AND user_id IS NOT NULL AND event_type IN ('deposit', 'purchase', 'bonus', 'redeem')
"""

CLEAN_AB_ASSIGNMENTS_SQL = f"""
WITH a AS (
  SELECT user_id, lower(trim(test_name, {WS})) AS test_name, upper(trim(test_group, {WS})) AS test_group,
         test_start_date
  FROM ab_assignments
  WHERE user_id IS NOT NULL AND test_start_date IS NOT NULL
)
SELECT user_id, test_name, min(test_group) AS test_group, min(test_start_date) AS test_start_date
FROM a WHERE test_group IN ('A', 'B')
GROUP BY user_id, test_name
HAVING count(DISTINCT test_group) = 1
"""


def _constraint_sql() -> str:
    parts = []
    cols = {
        "players": ["user_id", "registration_date", "country", "source", "device"],
        "play_sessions": ["session_id", "user_id", "session_start", "session_end", "game_played", "revenue"],
        "wallet_events": ["event_id", "user_id", "event_time", "event_type", "amount"],
        "ab_assignments": ["user_id", "test_name", "test_group", "test_start_date"],
    }
    for table, pk in _PRIMARY_KEYS.items():
        parts.append(f"SELECT '{table}' AS table_name, 'pk:{pk}' AS constraint_name, "
                     f"CAST(count(*) - count(DISTINCT {pk}) AS BIGINT) AS violations FROM {table}")
    for table, cs in cols.items():
        for c in cs:
            parts.append(f"SELECT '{table}', 'not_null:{c}', CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) "
                         f"FROM {table}")
    for table in ("play_sessions", "wallet_events", "ab_assignments"):
        parts.append(f"SELECT '{table}', 'fk:user_id', CAST(count(*) AS BIGINT) FROM {table} t "
                     f"WHERE t.user_id IS NOT NULL AND NOT EXISTS "
                     f"(SELECT 1 FROM players p WHERE p.user_id = t.user_id)")
    return "\nUNION ALL\n".join(parts)


CHECK_CONSTRAINTS_SQL = _constraint_sql()
