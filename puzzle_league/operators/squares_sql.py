"""Reference SQL (DuckDB) of the check of coloured squares."""

from __future__ import annotations

from puzzle_league.functions.sql_text import RESULT_RE, WS
from puzzle_league.operators.extract_sql import EXPORT_RESULTS_CTES

_BARE = rf"regexp_replace(line, '[{WS}\x{{FE0F}}]', '', 'g')"

CHECK_RESULT_SQUARES_SQL = f"""WITH {EXPORT_RESULTS_CTES},
kinds AS (
  SELECT source, line_no, line, regexp_matches(line, '^[{WS}]*$') AS blank,
    CASE WHEN regexp_matches({_BARE}, '^[🟩🟧🟨🟦⬛⬜]{{5}}$') THEN translate({_BARE}, '🟩🟧🟨🟦⬛⬜', 'GGYY--') END AS guess
  FROM chat_lines
),
placed AS (
  SELECT *, max(CASE WHEN NOT blank AND guess IS NULL THEN line_no END) OVER (
    PARTITION BY source ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS result_no
  FROM kinds
),
numbered AS (
  SELECT *, line_no - row_number() OVER (PARTITION BY source, result_no ORDER BY line_no) AS island,
    min(line_no) OVER (PARTITION BY source, result_no) - 1 AS first_island
  FROM placed WHERE guess IS NOT NULL AND result_no IS NOT NULL
),
shown AS (
  SELECT source, result_no, list(guess ORDER BY line_no) AS guesses FROM numbered WHERE island = first_island GROUP BY ALL
),
checked AS (
  SELECT r.*, coalesce(s.guesses, []) AS guesses,
    regexp_matches(regexp_extract(k.line, '{RESULT_RE}\\*?'), '\\*$') AS hard
  FROM export_results r JOIN kinds k ON k.source = r.source AND k.line_no = r.line_no
  LEFT JOIN shown s ON s.source = r.source AND s.result_no = r.line_no
)
SELECT league_id, source, line_no, player, puzzle, score_raw, guesses,
  CASE WHEN len(guesses) = 0 THEN NULL
       WHEN upper(score_raw) = 'X' THEN len(guesses) = 6 AND NOT list_contains(guesses, 'GGGGG')
       ELSE len(guesses) = CAST(score_raw AS INT) AND list_position(guesses, 'GGGGG') = len(guesses) END AS score_ok,
  CASE WHEN len(guesses) > 0 AND hard THEN NOT EXISTS (
    SELECT 1 FROM unnest(range(1, len(guesses))) a(i), unnest(range(1, 6)) b(p)
    WHERE guesses[i][p] = 'G' AND guesses[i + 1][p] <> 'G') END AS hard_ok
FROM checked"""
