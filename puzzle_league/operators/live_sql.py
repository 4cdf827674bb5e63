"""Reference SQL (DuckDB) of the live message queries."""

from __future__ import annotations

from puzzle_league.functions.sql_text import as_puzzle
from puzzle_league.operators.extract_sql import FILTERED_CTES, message_matches_cte
from puzzle_league.operators.reports_sql import medal_report_sql

# CTEs `firsts` (first delivery per league, header and text) and `live_results`.
LIVE_RESULT_CTES = f"""{FILTERED_CTES},
firsts AS (
  SELECT first(seq ORDER BY received_at, seq) AS seq, league_id, min(received_at) AS received_at, header, text
  FROM filtered GROUP BY league_id, header, text
),{message_matches_cte("firsts", "first_matches")},
live_results AS (
  SELECT seq, league_id, received_at, player, {as_puzzle("run")} AS puzzle, score_raw
  FROM first_matches WHERE {as_puzzle("run")} IS NOT NULL
)"""

# CTE `live_table`: live_scores with the last result per key applied.
LIVE_TABLE_CTES = f"""{LIVE_RESULT_CTES},
last_results AS (
  SELECT league_id, player, puzzle, score_raw AS score, CAST(received_at AS DATE) AS saved_on
  FROM live_results
  QUALIFY row_number() OVER (PARTITION BY league_id, player, puzzle ORDER BY received_at DESC, seq DESC) = 1
),
live_table AS (
  SELECT * FROM last_results
  UNION ALL
  SELECT s.league_id, s.player, s.puzzle, s.score, s.saved_on FROM live_scores s
  WHERE NOT EXISTS (SELECT 1 FROM last_results r
                    WHERE r.league_id = s.league_id AND r.player = s.player AND r.puzzle = s.puzzle)
)"""

FIRST_DELIVERIES_SQL = f"WITH {LIVE_RESULT_CTES}\nSELECT seq, league_id, received_at, header, text FROM firsts"
LIVE_RESULTS_SQL = f"WITH {LIVE_RESULT_CTES}\nSELECT * FROM live_results"
UPSERT_SCORES_SQL = f"WITH {LIVE_TABLE_CTES}\nSELECT * FROM live_table"
LIVE_MEDAL_REPORT_SQL = medal_report_sql("live_table", LIVE_TABLE_CTES + ",")
