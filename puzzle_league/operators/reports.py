"""Text reports, built as grouped aggregations: one report string per league or league-week.

Each report gathers the lines of one group (the players of one league week), sorts them
by their position and joins them, so the work is spread over groups and never leaves the
executors before the caller asks for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from puzzle_league.functions.text import double_text, joined_lines, pad_left, pad_right, two_decimals

WEEKLY_HEADER = "Player     Week     Score   Rank"
OVERALL_HEADER = "Player  AT Score  AT Rank"
NO_SCORES = "No scores yet."
# Title of the medal board, then the medals of positions 1, 2 and 3.
BOARD_TITLE = "🏆 Wordle Leaderboard"
MEDALS = ["🥇", "🥈", "🥉"]
TITLE_WORD = "Wordle week"


def weekly_line() -> Column:
    """'Ben    1863 - 1869     0   1.0': player (at least 6 wide), week, total, rank."""
    return F.concat(
        pad_right(F.col("player"), 6),
        F.lit(" "),
        pad_left(F.col("week_start").cast("string"), 4),
        F.lit(" - "),
        pad_left(F.col("week_end").cast("string"), 4),
        F.lit(" "),
        pad_left(F.col("score").cast("string"), 5),
        F.lit("  "),
        pad_left(double_text(F.col("rank")), 4),
    )


def overall_line() -> Column:
    """'Ben           7.0      2.5': player (at least 6 wide), all-time score and rank."""
    return F.concat(
        pad_right(F.col("player"), 6),
        F.lit(" "),
        pad_left(double_text(F.col("overall_score")), 10),
        F.lit(" "),
        pad_left(double_text(F.col("overall_rank")), 8),
    )


def _with_header(header: str, body: Column) -> Column:
    return F.concat(F.lit(header + "\n"), body)


def _week_reports(standings: DataFrame, ordering: list[Column]) -> DataFrame:
    return standings.groupBy("league_id", "week_start").agg(
        _with_header(WEEKLY_HEADER, joined_lines(ordering, weekly_line())).alias("weekly_report"),
        _with_header(OVERALL_HEADER, joined_lines(ordering, overall_line())).alias("overall_report"),
    )


def week_reports(standings: DataFrame) -> DataFrame:
    """Both report texts of every league week, rows ordered by overall_score, then player.
    Columns: league_id, week_start, weekly_report, overall_report."""
    return _week_reports(standings, [F.col("overall_score"), F.col("player")])


def current_reports(current: DataFrame) -> DataFrame:
    """Both report texts of each league's current standings, in position order."""
    return _week_reports(current, [F.col("position")])


def weekly_report(current: DataFrame) -> DataFrame:
    """The weekly score-and-rank text of each league's latest week.
    Columns: league_id, week_start, report."""
    return current_reports(current).select("league_id", "week_start", F.col("weekly_report").alias("report"))


def overall_report(current: DataFrame) -> DataFrame:
    """The all-time score-and-rank text of each league's latest week."""
    return current_reports(current).select("league_id", "week_start", F.col("overall_report").alias("report"))


def weekly_report_history(standings: DataFrame) -> DataFrame:
    """The weekly report text of every league week."""
    return week_reports(standings).select("league_id", "week_start", F.col("weekly_report").alias("report"))


def overall_report_history(standings: DataFrame) -> DataFrame:
    """The all-time report text of every league week, as it stood at the end of that week."""
    return week_reports(standings).select("league_id", "week_start", F.col("overall_report").alias("report"))


def medal_report(leagues: DataFrame, board: DataFrame) -> DataFrame:
    """One text per league: the title, a blank line, then '<medal or k.> <player>: <avg>'
    per average_leaderboard row with two decimals, each line ending in a newline; a league
    without scores reads 'No scores yet.'. Columns: league_id, report."""
    prefix = (
        F.when(F.col("position") == 1, F.lit(MEDALS[0]))
        .when(F.col("position") == 2, F.lit(MEDALS[1]))
        .when(F.col("position") == 3, F.lit(MEDALS[2]))
        .otherwise(F.concat(F.col("position").cast("string"), F.lit(".")))
    )
    line = F.concat(prefix, F.lit(" "), F.col("player"), F.lit(": "), two_decimals(F.col("average")), F.lit("\n"))
    texts = board.groupBy("league_id").agg(
        F.concat(F.lit(BOARD_TITLE + "\n\n"), joined_lines([F.col("position")], line, "")).alias("_text")
    )
    return leagues.select("league_id").join(texts, "league_id", "left").select(
        "league_id", F.coalesce(F.col("_text"), F.lit(NO_SCORES)).alias("report")
    )


def progress_summary(latest: DataFrame) -> DataFrame:
    """Per league a title 'Wordle week A - B' (greatest week_start and week_end of the
    players' latest rows) followed by one line per player: by AT_score in summary_score,
    by AT_rank in summary_rank, ties broken by player."""
    score_line = F.concat(
        F.col("player"), F.lit(" - Score: "), F.col("score").cast("string"), F.lit(", AT_score: "), double_text(F.col("AT_score"))
    )
    rank_line = F.concat(
        F.col("player"), F.lit(" - Rank: "), double_text(F.col("rank")), F.lit(", AT_rank: "), double_text(F.col("AT_rank"))
    )
    title = F.concat(
        F.lit(TITLE_WORD + " "), F.max("week_start").cast("string"), F.lit(" - "), F.max("week_end").cast("string"), F.lit("\n")
    )
    return latest.groupBy("league_id").agg(
        F.concat(title, joined_lines([F.col("AT_score"), F.col("player")], score_line)).alias("summary_score"),
        F.concat(title, joined_lines([F.col("AT_rank"), F.col("player")], rank_line)).alias("summary_rank"),
    )
