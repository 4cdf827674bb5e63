"""Reference SQL (DuckDB) of the report queries."""

from __future__ import annotations

from puzzle_league.functions.sql_text import double_text, pad_left, pad_right, score_of
from puzzle_league.operators.standings_sql import STANDINGS_CTES

WEEKLY_LINE = (
    f"{pad_right('player', 6)} || ' ' || {pad_left('CAST(week_start AS VARCHAR)', 4)} || ' - ' || "
    f"{pad_left('CAST(week_end AS VARCHAR)', 4)} || ' ' || {pad_left('CAST(score AS VARCHAR)', 5)} || '  ' || "
    f"{pad_left(double_text('rank'), 4)}"
)
OVERALL_LINE = (
    f"{pad_right('player', 6)} || ' ' || {pad_left(double_text('overall_score'), 10)} || ' ' || "
    f"{pad_left(double_text('overall_rank'), 8)}"
)
WEEKLY_HEAD = "'Player     Week     Score   Rank'"
OVERALL_HEAD = "'Player  AT Score  AT Rank'"


def week_report_sql(rows: str, line: str, head: str, order: str) -> str:
    return f"""SELECT league_id, week_start, {head} || chr(10) || string_agg({line}, chr(10) ORDER BY {order}) AS report
FROM {rows} GROUP BY league_id, week_start"""


WEEKLY_REPORT_SQL = f"WITH {STANDINGS_CTES}\n" + week_report_sql("current_rows", WEEKLY_LINE, WEEKLY_HEAD, "position")
OVERALL_REPORT_SQL = f"WITH {STANDINGS_CTES}\n" + week_report_sql("current_rows", OVERALL_LINE, OVERALL_HEAD, "position")
WEEKLY_REPORT_HISTORY_SQL = f"WITH {STANDINGS_CTES}\n" + week_report_sql(
    "standings_new", WEEKLY_LINE, WEEKLY_HEAD, "overall_score, player"
)
OVERALL_REPORT_HISTORY_SQL = f"WITH {STANDINGS_CTES}\n" + week_report_sql(
    "standings_new", OVERALL_LINE, OVERALL_HEAD, "overall_score, player"
)

PROGRESS_SUMMARY_SQL = f"""WITH {STANDINGS_CTES},
titled AS (
  SELECT league_id, 'Wordle week ' || CAST(max(week_start) AS VARCHAR) || ' - ' || CAST(max(week_end) AS VARCHAR) AS title,
    string_agg(player || ' - Score: ' || CAST(score AS VARCHAR) || ', AT_score: ' || {double_text('overall_score')},
      chr(10) ORDER BY overall_score, player) AS score_lines,
    string_agg(player || ' - Rank: ' || {double_text('rank')} || ', AT_rank: ' || {double_text('overall_rank')},
      chr(10) ORDER BY overall_rank, player) AS rank_lines
  FROM latest GROUP BY league_id
)
SELECT league_id, title || chr(10) || score_lines AS summary_score, title || chr(10) || rank_lines AS summary_rank FROM titled"""


def board_ctes(live_table: str) -> str:
    """CTEs `board` (average per league player and position) over a live score table."""
    return f"""
averages AS (
  SELECT league_id, player, avg({score_of('score')}) AS average FROM {live_table} GROUP BY league_id, player
),
board AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY league_id ORDER BY average, player) AS BIGINT) AS position FROM averages
)"""


def medal_report_sql(live_table: str, prefix_ctes: str = "") -> str:
    medal = (
        "CASE position WHEN 1 THEN chr(129351) WHEN 2 THEN chr(129352) WHEN 3 THEN chr(129353) "
        "ELSE CAST(position AS VARCHAR) || '.' END"
    )
    return f"""WITH {prefix_ctes}{board_ctes(live_table)},
texts AS (
  SELECT league_id, chr(127942) || ' Wordle Leaderboard' || chr(10) || chr(10) ||
    string_agg({medal} || ' ' || player || ': ' || printf('%.2f', average) || chr(10), '' ORDER BY position) AS report
  FROM board GROUP BY league_id
)
SELECT l.league_id, coalesce(t.report, 'No scores yet.') AS report FROM leagues l LEFT JOIN texts t ON t.league_id = l.league_id"""


AVERAGE_LEADERBOARD_SQL = f"WITH {board_ctes('live_scores')}\nSELECT * FROM board"
MEDAL_REPORT_SQL = medal_report_sql("live_scores")
