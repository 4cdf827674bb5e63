"""Reference SQL (DuckDB) of the data-quality views."""

from __future__ import annotations

from puzzle_league.functions.sql_text import week_start
from puzzle_league.operators.panel_sql import DENSE_CTES

SCORE_CONFLICTS_SQL = f"""WITH {DENSE_CTES}
SELECT league_id, player, puzzle, CAST(count(*) AS BIGINT) AS posts, CAST(count(DISTINCT score) AS BIGINT) AS scores,
  first(score ORDER BY source, line_no) AS first_score, last(score ORDER BY source, line_no) AS last_score
FROM posted GROUP BY league_id, player, puzzle HAVING count(DISTINCT score) > 1"""

WEEKLY_ACTIVITY_SQL = f"""WITH {DENSE_CTES}
SELECT league_id, {week_start('puzzle')} AS week_start, {week_start('puzzle')} + 6 AS week_end,
  CAST(count(DISTINCT player) AS BIGINT) AS players, CAST(sum(posts) AS BIGINT) AS posts,
  CAST(count(DISTINCT (player, puzzle)) AS BIGINT) AS keys,
  CAST(count(*) FILTER (WHERE score = 7) AS BIGINT) AS failures
FROM (
  SELECT league_id, player, puzzle, score, max(n) AS posts
  FROM (SELECT league_id, player, puzzle, score, source, count(*) AS n FROM posted GROUP BY ALL) GROUP BY ALL
) GROUP BY ALL"""

PLAYER_STREAKS_SQL = """WITH solved AS (
  SELECT league_id, player, puzzle,
    puzzle - row_number() OVER (PARTITION BY league_id, player ORDER BY puzzle) AS island
  FROM scores WHERE score BETWEEN 1 AND 6
),
runs AS (
  SELECT league_id, player, count(*) AS len, max(puzzle) AS run_end FROM solved GROUP BY league_id, player, island
),
best AS (
  SELECT league_id, player, len, run_end FROM runs
  QUALIFY row_number() OVER (PARTITION BY league_id, player ORDER BY len DESC, run_end DESC) = 1
)
SELECT p.league_id, p.player, CAST(coalesce(b.len, 0) AS BIGINT) AS longest_streak, b.run_end AS streak_end
FROM (SELECT DISTINCT league_id, player FROM scores) p
LEFT JOIN best b ON b.league_id = p.league_id AND b.player = p.player"""
