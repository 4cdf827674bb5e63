"""Reference SQL (DuckDB) of the weekly totals and standings queries."""

from __future__ import annotations

from puzzle_league.functions.sql_text import week_start


def standings_ctes(scores: str) -> str:
    """CTEs `weekly`, `ranked` and `standings` over the score table `scores`."""
    return f"""
weekly AS (
  SELECT league_id, player, {week_start('puzzle')} AS week_start, {week_start('puzzle')} + 6 AS week_end,
    CAST(coalesce(sum(score), 0) AS BIGINT) AS score
  FROM {scores} GROUP BY ALL
),
ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY league_id, week_start ORDER BY score)
    + (count(*) OVER (PARTITION BY league_id, week_start, score) - 1) / 2.0 AS DOUBLE) AS rank
  FROM weekly
),
standings_new AS (
  SELECT league_id, player, week_start, week_end, score, rank,
    CAST(sum(rank) OVER w AS DOUBLE) AS overall_rank, CAST(sum(score) OVER w AS DOUBLE) AS overall_score
  FROM ranked
  WINDOW w AS (PARTITION BY league_id, player ORDER BY week_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
latest AS (
  SELECT * FROM standings_new QUALIFY row_number() OVER (PARTITION BY league_id, player ORDER BY week_start DESC) = 1
),
current_rows AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY league_id ORDER BY overall_score, player) AS BIGINT) AS position
  FROM standings_new s
  WHERE week_start = (SELECT max(week_start) FROM standings_new t WHERE t.league_id = s.league_id)
)"""


STANDINGS_CTES = standings_ctes("scores")

OBSERVED_WEEKS_SQL = f"SELECT DISTINCT league_id, {week_start('puzzle')} AS week_start, {week_start('puzzle')} + 6 AS week_end FROM scores"

WEEKLY_SCORES_SQL = f"WITH {STANDINGS_CTES}\nSELECT * FROM weekly"

TOTAL_SCORES_SQL = "SELECT league_id, player, CAST(coalesce(sum(score), 0) AS BIGINT) AS total_score FROM scores GROUP BY ALL"

RANK_WEEKS_SQL = f"WITH {STANDINGS_CTES}\nSELECT * FROM ranked"

RUNNING_STANDINGS_SQL = f"WITH {STANDINGS_CTES}\nSELECT * FROM standings_new"

LATEST_PER_PLAYER_SQL = f"""WITH {STANDINGS_CTES}
SELECT league_id, player, week_start, week_end, score, rank, overall_score AS AT_score, overall_rank AS AT_rank FROM latest"""

CURRENT_STANDINGS_SQL = f"WITH {STANDINGS_CTES}\nSELECT * FROM current_rows"

PROGRESS_SERIES_SQL = f"""WITH {STANDINGS_CTES}
SELECT league_id, player, week_start, overall_score, overall_rank FROM standings_new"""

LEAGUE_CURRENT_LEADERS_SQL = f"""WITH {STANDINGS_CTES}
SELECT league_id, week_start, player, overall_score, overall_rank FROM current_rows c
WHERE overall_score = (SELECT min(overall_score) FROM current_rows d WHERE d.league_id = c.league_id)"""

WEEKLY_WINNERS_SQL = f"""WITH {STANDINGS_CTES}
SELECT league_id, week_start, week_end, player, score, rank FROM ranked r
WHERE score = (SELECT min(score) FROM ranked q WHERE q.league_id = r.league_id AND q.week_start = r.week_start)"""

STANDINGS_HISTORY_SQL = f"""WITH {STANDINGS_CTES}
SELECT league_id, player, week_start, week_end, score, rank, overall_rank, overall_score FROM standings
UNION ALL SELECT * FROM standings_new"""

SCAN_SCORES_SQL = """SELECT league_id, player, puzzle, score,
  CAST(row_number() OVER (PARTITION BY league_id ORDER BY puzzle, player) AS BIGINT) AS pos
FROM scores WHERE puzzle BETWEEN 1635 AND 1645"""

SCAN_STANDINGS_SQL = """SELECT league_id, player, week_start, week_end, score, rank, overall_rank, overall_score
FROM standings WHERE week_start >= 1576 AND week_end <= 1610"""
