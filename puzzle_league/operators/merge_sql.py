"""Reference SQL (DuckDB) of the merges into stored tables."""

from __future__ import annotations

from puzzle_league.operators.panel_sql import DENSE_CTES
from puzzle_league.operators.standings_sql import STANDINGS_CTES


def merged_cte(incoming: str, name: str = "merged") -> str:
    """CTE `name`: scores filled with the first non-NULL incoming score per key."""
    return f"""
{name}_first AS (
  SELECT league_id, player, puzzle, first(score ORDER BY source NULLS FIRST, line_no NULLS FIRST) AS score
  FROM {incoming} WHERE score IS NOT NULL GROUP BY league_id, player, puzzle
),
{name}_keys AS (
  SELECT league_id, player, puzzle FROM scores UNION SELECT league_id, player, puzzle FROM {incoming}
),
{name} AS (
  SELECT k.league_id, k.player, k.puzzle, coalesce(s.score, f.score) AS score
  FROM {name}_keys k
  LEFT JOIN scores s ON s.league_id = k.league_id AND s.player = k.player AND s.puzzle = k.puzzle
  LEFT JOIN {name}_first f ON f.league_id = k.league_id AND f.player = k.player AND f.puzzle = k.puzzle
)"""


MERGE_CTES = f"{DENSE_CTES},{merged_cte('penalized')}"

MERGE_MISSING_SCORES_SQL = f"WITH {MERGE_CTES}\nSELECT * FROM merged"

CORRECT_SCORES_SQL = f"""WITH {DENSE_CTES},
writes AS (SELECT league_id, player, puzzle, last(score ORDER BY source, line_no) AS score FROM posted GROUP BY ALL)
SELECT * FROM writes UNION ALL
SELECT league_id, player, puzzle, score FROM scores s
WHERE NOT EXISTS (SELECT 1 FROM writes w WHERE w.league_id = s.league_id AND w.player = s.player AND w.puzzle = s.puzzle)"""

MERGE_AUDIT_SQL = f"""WITH {DENSE_CTES},
seen AS (
  SELECT p.league_id, p.player, p.puzzle, s.puzzle IS NOT NULL AS stored, s.score AS stored_score,
    count(*) OVER w AS prior_rows, count(p.score) OVER w AS prior_scores
  FROM penalized p LEFT JOIN scores s ON s.league_id = p.league_id AND s.player = p.player AND s.puzzle = p.puzzle
  WINDOW w AS (PARTITION BY p.league_id, p.player, p.puzzle ORDER BY p.source NULLS FIRST, p.line_no NULLS FIRST
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
kinds AS (
  SELECT league_id,
    CASE WHEN NOT stored AND prior_rows = 0 THEN 'inserted'
         WHEN stored AND stored_score IS NOT NULL THEN 'existing'
         WHEN prior_scores = 0 THEN 'updated'
         ELSE 'existing' END AS kind
  FROM seen
)
SELECT league_id,
  CAST(count(*) FILTER (WHERE kind = 'inserted') AS BIGINT) AS inserted,
  CAST(count(*) FILTER (WHERE kind = 'updated') AS BIGINT) AS updated,
  CAST(count(*) FILTER (WHERE kind = 'existing') AS BIGINT) AS existing
FROM kinds GROUP BY league_id"""

STANDINGS_COLUMNS_SQL = "league_id, player, week_start, week_end, score, rank, overall_rank, overall_score"


def upserted_standings_sql(new: str) -> str:
    return f"""SELECT {STANDINGS_COLUMNS_SQL} FROM {new}
UNION ALL
SELECT {STANDINGS_COLUMNS_SQL} FROM standings s WHERE NOT EXISTS (
  SELECT 1 FROM {new} n WHERE n.league_id = s.league_id AND n.player = s.player
    AND n.week_start = s.week_start AND n.week_end = s.week_end)"""


UPSERT_STANDINGS_SQL = f"WITH {STANDINGS_CTES}\n" + upserted_standings_sql("standings_new")

WRITE_WEEKLY_PARTITIONS_SQL = f"""WITH {STANDINGS_CTES}
SELECT {STANDINGS_COLUMNS_SQL} FROM standings_new
UNION ALL
SELECT {STANDINGS_COLUMNS_SQL} FROM standings s WHERE NOT EXISTS (
  SELECT 1 FROM standings_new n WHERE n.league_id = s.league_id AND n.week_start = s.week_start)"""
