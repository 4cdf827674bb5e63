"""Reference SQL (DuckDB) of the composed batch runs."""

from __future__ import annotations

from puzzle_league.functions.sql_text import score_of
from puzzle_league.operators.extract_sql import EXPORT_RESULTS_CTES
from puzzle_league.operators.live_sql import LIVE_TABLE_CTES
from puzzle_league.operators.merge_sql import MERGE_CTES, merged_cte, upserted_standings_sql
from puzzle_league.operators.reports_sql import OVERALL_LINE, WEEKLY_LINE
from puzzle_league.operators.standings_sql import standings_ctes

INGEST_EXPORT_SCORES_SQL = f"WITH {MERGE_CTES}\nSELECT * FROM merged"

EXPORT_TO_STANDINGS_SQL = f"WITH {MERGE_CTES},{standings_ctes('merged')}\n" + upserted_standings_sql("standings_new")

# Standings of the merged scores and of the same scores after the last posts replaced theirs.
RESTATE_STANDINGS_SQL = f"""WITH {MERGE_CTES},
last_posts AS (SELECT league_id, player, puzzle, last(score ORDER BY source, line_no) AS score FROM posted GROUP BY ALL),
corrected AS (
  SELECT m.league_id, m.player, m.puzzle, coalesce(p.score, m.score) AS score
  FROM merged m LEFT JOIN last_posts p ON p.league_id = m.league_id AND p.player = m.player AND p.puzzle = m.puzzle
),
before AS (WITH {standings_ctes('merged')} SELECT * FROM standings_new),
restated AS (WITH {standings_ctes('corrected')} SELECT * FROM standings_new)
SELECT n.*, o.score AS old_score, o.rank AS old_rank, o.overall_rank AS old_overall_rank, o.overall_score AS old_overall_score
FROM restated n JOIN before o ON o.league_id = n.league_id AND o.player = n.player AND o.week_start = n.week_start
WHERE (n.score, n.rank, n.overall_rank, n.overall_score) IS DISTINCT FROM (o.score, o.rank, o.overall_rank, o.overall_score)"""

LIVE_STANDINGS_SQL = f"""WITH {LIVE_TABLE_CTES},
live AS (SELECT league_id, player, puzzle, {score_of('score')} AS score FROM live_table),
spans AS (SELECT league_id, min(puzzle) AS lo, max(puzzle) AS hi FROM live GROUP BY league_id),
pairs AS (
  SELECT p.league_id, p.player, unnest(generate_series(s.lo, s.hi)) AS puzzle, s.hi
  FROM (SELECT DISTINCT league_id, player FROM live) p JOIN spans s ON s.league_id = p.league_id
),
panel AS (
  SELECT p.league_id, p.player, p.puzzle, coalesce(l.score, CASE WHEN p.puzzle < p.hi THEN 7 END) AS score
  FROM pairs p LEFT JOIN live l ON l.league_id = p.league_id AND l.player = p.player AND l.puzzle = p.puzzle
),{standings_ctes('panel')}
SELECT * FROM standings_new"""

LATEST_WEEK_REPORTS_SQL = f"""WITH {MERGE_CTES},{standings_ctes('merged')}
SELECT league_id, week_start,
  'Player     Week     Score   Rank' || chr(10) || string_agg({WEEKLY_LINE}, chr(10) ORDER BY position) AS weekly_report,
  'Player  AT Score  AT Rank' || chr(10) || string_agg({OVERALL_LINE}, chr(10) ORDER BY position) AS overall_report
FROM current_rows GROUP BY league_id, week_start"""

# Each export file cleaned on its own span and players; the merge order is file, then line.
SEQUENTIAL_EXPORT_MERGE_SQL = f"""WITH {EXPORT_RESULTS_CTES},
file_posted AS (
  SELECT league_id, source, coalesce(player, 'None') AS player, puzzle, {score_of('score_raw')} AS score, line_no
  FROM export_results
),
file_bounds AS (SELECT league_id, source, min(puzzle) AS lo, max(puzzle) AS hi FROM file_posted GROUP BY ALL),
file_grid AS (
  SELECT p.league_id, p.source, p.player, unnest(generate_series(b.lo, b.hi)) AS puzzle, b.hi
  FROM (SELECT DISTINCT league_id, source, player FROM file_posted) p
  JOIN file_bounds b ON b.league_id = p.league_id AND b.source = p.source
),
file_incoming AS (
  SELECT league_id, player, puzzle, score, source, line_no FROM file_posted
  UNION ALL
  SELECT g.league_id, g.player, g.puzzle, CASE WHEN g.puzzle < g.hi THEN CAST(7 AS BIGINT) END, g.source, NULL
  FROM file_grid g WHERE NOT EXISTS (
    SELECT 1 FROM file_posted p WHERE p.league_id = g.league_id AND p.source = g.source
      AND p.player = g.player AND p.puzzle = g.puzzle)
),{merged_cte('file_incoming', 'file_merged')}
SELECT * FROM file_merged"""
