"""Reference SQL (DuckDB) of the extraction queries."""

from __future__ import annotations

from puzzle_league.functions.sql_text import HEADER_RE, LIVE_SENDER_RE, RESULT_RE, as_puzzle, run_digits, strip

# CTE `senders`: every chat line with the sender of the nearest header at or above it.
SENDERS_CTES = f"""
marks AS (
  SELECT league_id, source, line_no, line, regexp_matches(line, '{HEADER_RE}') AS is_header
  FROM chat_lines
),
nearest AS (
  SELECT *, max(CASE WHEN is_header THEN line_no END) OVER (
    PARTITION BY source ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS header_no
  FROM marks
),
senders AS (
  SELECT n.league_id, n.source, n.line_no, n.line,
    CASE WHEN h.line IS NULL OR strpos(h.line, '-') = 0 THEN NULL
         ELSE {strip("split_part(split_part(h.line, '-', 2), ':', 1)")} END AS sender
  FROM nearest n LEFT JOIN marks h ON h.source = n.source AND h.line_no = n.header_no
)"""

ATTRIBUTE_SENDERS_SQL = f"WITH {SENDERS_CTES}\nSELECT league_id, source, line_no, sender FROM senders"

# CTE `export_results` (readable puzzle numbers) and `export_matches` (every matching line).
EXPORT_RESULTS_CTES = f"""{SENDERS_CTES},
export_matches AS (
  SELECT league_id, source, line_no, line, sender, {run_digits("line")} AS run,
         regexp_extract(line, '{RESULT_RE}', 2) AS score_raw
  FROM senders WHERE regexp_matches(line, '{RESULT_RE}')
),
export_results AS (
  SELECT league_id, source, line_no, sender AS player, {as_puzzle("run")} AS puzzle, score_raw
  FROM export_matches WHERE {as_puzzle("run")} IS NOT NULL
)"""

EXTRACT_EXPORT_RESULTS_SQL = f"WITH {EXPORT_RESULTS_CTES}\nSELECT * FROM export_results"

EXTRACTION_REJECTS_SQL = f"""WITH {EXPORT_RESULTS_CTES}
SELECT league_id, source, line_no, line FROM export_matches WHERE {as_puzzle("run")} IS NULL"""

# CTE `filtered`: keyword messages with stripped text.
FILTERED_CTES = f"""
filtered AS (
  SELECT seq, league_id, received_at, header, {strip("text")} AS text
  FROM messages WHERE contains(lower(text), 'wordle')
)"""

FILTER_MESSAGES_SQL = f"WITH {FILTERED_CTES}\nSELECT * FROM filtered"

LIVE_PLAYER = (
    "CASE WHEN header IS NULL OR header = '' THEN 'Unknown' "
    f"WHEN regexp_matches(header, '{LIVE_SENDER_RE}') THEN regexp_extract(header, '{LIVE_SENDER_RE}', 1) "
    "ELSE 'Unknown' END"
)


def message_matches_cte(rows: str, name: str) -> str:
    """CTE `name`: rows of `rows` whose text holds a result, with run, player, score_raw."""
    return f"""
{name} AS (
  SELECT seq, league_id, received_at, header, text, {run_digits("text")} AS run,
         regexp_extract(text, '{RESULT_RE}', 2) AS score_raw, {LIVE_PLAYER} AS player
  FROM {rows} WHERE regexp_matches(text, '{RESULT_RE}')
)"""


EXTRACT_MESSAGE_RESULTS_SQL = f"""WITH {FILTERED_CTES},{message_matches_cte("filtered", "message_matches")}
SELECT seq, league_id, received_at, player, {as_puzzle("run")} AS puzzle, score_raw
FROM message_matches WHERE {as_puzzle("run")} IS NOT NULL"""

MESSAGE_REJECTS_SQL = f"""WITH {FILTERED_CTES},{message_matches_cte("filtered", "message_matches")}
SELECT seq, league_id, received_at, header, text FROM message_matches WHERE {as_puzzle("run")} IS NULL"""
