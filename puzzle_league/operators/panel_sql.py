"""Reference SQL (DuckDB) of the score panel queries."""

from __future__ import annotations

from puzzle_league.functions.sql_text import score_of, week_start
from puzzle_league.operators.extract_sql import EXPORT_RESULTS_CTES

NORMALIZE_SCORES_SQL = f"SELECT league_id, player, puzzle, {score_of('score')} AS score FROM live_scores"

ASSIGN_WEEKS_SQL = f"""SELECT league_id, player, puzzle, score, {week_start('puzzle')} AS week_start,
  {week_start('puzzle')} + 6 AS week_end FROM scores"""

# CTEs `posted`, `bounds`, `dense` and `penalized` over the export results.
DENSE_CTES = f"""{EXPORT_RESULTS_CTES},
posted AS (
  SELECT league_id, coalesce(player, 'None') AS player, puzzle, {score_of('score_raw')} AS score, source, line_no
  FROM export_results
),
bounds AS (SELECT league_id, min(puzzle) AS lo, max(puzzle) AS hi FROM posted GROUP BY league_id),
grid AS (
  SELECT p.league_id, p.player, unnest(generate_series(b.lo, b.hi)) AS puzzle
  FROM (SELECT DISTINCT league_id, player FROM posted) p JOIN bounds b ON b.league_id = p.league_id
),
dense AS (
  SELECT g.league_id, g.player, g.puzzle, p.score, p.source, p.line_no
  FROM grid g LEFT JOIN posted p ON p.league_id = g.league_id AND p.player = g.player AND p.puzzle = g.puzzle
),
penalized AS (
  SELECT d.league_id, d.player, d.puzzle,
    CASE WHEN d.score IS NULL AND d.puzzle < b.hi THEN CAST(7 AS BIGINT) ELSE d.score END AS score,
    d.source, d.line_no
  FROM dense d JOIN bounds b ON b.league_id = d.league_id
)"""

DENSIFY_SCORES_SQL = f"WITH {DENSE_CTES}\nSELECT * FROM dense"

PENALIZE_MISSED_SQL = f"WITH {DENSE_CTES}\nSELECT * FROM penalized"

GRID_SPANS_SQL = f"""WITH {DENSE_CTES}
SELECT league_id, min(puzzle) AS min_puzzle, max(puzzle) AS max_puzzle, max(puzzle) - min(puzzle) + 1 AS span,
  CAST(count(DISTINCT player) AS BIGINT) AS players,
  CAST((max(puzzle) - min(puzzle) + 1) * count(DISTINCT player) AS BIGINT) AS cells
FROM posted GROUP BY league_id"""

MISSED_DAYS_SQL = f"""WITH {DENSE_CTES}
SELECT league_id, player,
  CAST(count(*) FILTER (WHERE source IS NULL AND score IS NOT NULL) AS BIGINT) AS penalties,
  CAST(count(*) FILTER (WHERE source IS NULL AND score IS NULL) AS BIGINT) AS open_days
FROM penalized GROUP BY league_id, player"""
