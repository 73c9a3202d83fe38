"""Building blocks of the DuckDB statements that check the metrics.

Each metric module keeps, next to its Spark code, a DuckDB query that states
the same result independently. The tables are visible to DuckDB as views under
their own names. These helpers hold the shared cleaning steps as common table
expressions and the exact rounding rule as integer arithmetic.
"""

from __future__ import annotations

# The white-space characters trimmed from captured text, as a DuckDB expression.
WS = "(' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"


def clean(col: str) -> str:
    return f"nullif(trim({col}, {WS}), '')"


PLAYERS_CTE = f"""
p_norm AS (
  SELECT user_id, registration_date,
         nfc_normalize(upper({clean('country')})) AS country,
         lower({clean('source')}) AS source,
         lower({clean('device')}) AS device
  FROM players
),
p_clean AS (
  SELECT user_id, registration_date, country, source, device FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY registration_date ASC NULLS LAST,
           country ASC NULLS LAST, source ASC NULLS LAST, device ASC NULLS LAST) AS rn
    FROM p_norm) WHERE rn = 1
)"""

SESSIONS_CTE = """
s_base AS (
  SELECT DISTINCT session_id, user_id, session_start, session_end, game_played, revenue,
         CAST(session_start AS DATE) AS day
  FROM play_sessions WHERE user_id IS NOT NULL
)"""

EVENTS_CTE = f"""
e_base AS (
  SELECT event_id, user_id, event_time, lower(trim(event_type, {WS})) AS event_type, amount,
         received_at, CAST(event_time AS DATE) AS day
  FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn
        FROM wallet_events)
  WHERE rn = 1 AND user_id IS NOT NULL
)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


def round_div(num: str, den: str, digits: int, num_scale: int = 0, den_scale: int = 0,
              times: int = 1) -> str:
    """``times * num / den`` rounded half away from zero, exactly, as a DOUBLE.

    ``num`` and ``den`` carry ``num_scale`` and ``den_scale`` decimal places;
    they are scaled to integers so the division and the rounding are exact.
    """
    exp = digits + den_scale - num_scale
    n = f"CAST(round(({num}) * {10 ** num_scale}) AS HUGEINT) * {times}"
    d = f"CAST(round(({den}) * {10 ** den_scale}) AS HUGEINT)"
    return (f"(CASE WHEN ({num}) IS NULL OR ({den}) IS NULL OR ({den}) = 0 THEN NULL ELSE "
            f"CAST(sign({n}) * sign({d}) * ((2 * abs({n}) * CAST({10 ** exp} AS HUGEINT) + abs({d})) "
            f"// (2 * abs({d}))) AS DOUBLE) / {10 ** digits} END)")
