"""Weekly totals, tie-averaged weekly ranks and running standings.

Ranks come from a histogram of weekly totals per league-week (totals are small integers,
so a week has few distinct values): the histogram is ranked and joined back, so the
players of a large league-week are never gathered into a single window task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from puzzle_league.operators.panel import assign_weeks
from puzzle_league.operators.positions import number_in_league
from puzzle_league.rules import DEFAULT_RULES, Rules
from puzzle_league.schemas import STANDINGS_COLUMNS

WEEK = ["league_id", "week_start"]


def observed_weeks(scores: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each league's distinct weeks holding at least one score row (NULL scores count)."""
    return assign_weeks(scores, rules).select("league_id", "week_start", "week_end").distinct()


def weekly_scores(scores: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Sum of each player's non-NULL scores per league week; a week of only open days is 0.
    Columns: league_id, player, week_start, week_end, score."""
    return (
        assign_weeks(scores, rules)
        .groupBy("league_id", "player", "week_start", "week_end")
        .agg(F.coalesce(F.sum("score"), F.lit(0)).cast("bigint").alias("score"))
    )


def total_scores(scores: DataFrame) -> DataFrame:
    """All-time total of each player's non-NULL scores per league (0 when all are NULL)."""
    return scores.groupBy("league_id", "player").agg(
        F.coalesce(F.sum("score"), F.lit(0)).cast("bigint").alias("total_score")
    )


def _score_ranks(weekly: DataFrame) -> DataFrame:
    """Per league-week and distinct total: the tie-averaged rank and the count below it."""
    hist = weekly.groupBy("league_id", "week_start", "score").agg(F.count(F.lit(1)).alias("_n"))
    lower = Window.partitionBy(*WEEK).orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("_n").over(lower), F.lit(0))
    return hist.select(
        "league_id",
        "week_start",
        "score",
        (F.lit(1.0) + below + (F.col("_n") - 1) / F.lit(2.0)).alias("rank"),
    )


def rank_weeks(weekly: DataFrame) -> DataFrame:
    """Weekly rows with rank = 1 + players below + (players tied - 1) / 2, lowest total
    first: totals 7, 7, 14 rank 1.5, 1.5, 3.0."""
    return weekly.join(_score_ranks(weekly), ["league_id", "week_start", "score"]).select(
        "league_id", "player", "week_start", "week_end", "score", "rank"
    )


def running_standings(ranked: DataFrame) -> DataFrame:
    """Ranked weeks with each player's running sums up to that week: overall_score of
    weekly totals and overall_rank of weekly ranks (a sum of ranks, not a position). A
    missed week has no row and the sums carry on after it."""
    upto = (
        Window.partitionBy("league_id", "player")
        .orderBy("week_start")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return ranked.select(
        "league_id",
        "player",
        "week_start",
        "week_end",
        "score",
        "rank",
        F.sum("rank").over(upto).cast("double").alias("overall_rank"),
        F.sum("score").over(upto).cast("double").alias("overall_score"),
    )


def standings_from_scores(scores: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Weekly totals, ranks and running standings of a score table."""
    return running_standings(rank_weeks(weekly_scores(scores, rules)))


def latest_per_player(standings: DataFrame) -> DataFrame:
    """Each player's own latest week of standings, totals named AT_score and AT_rank."""
    row = F.struct("week_start", "week_end", "score", "rank", "overall_score", "overall_rank")
    latest = standings.groupBy("league_id", "player").agg(F.max_by(row, "week_start").alias("_r"))
    return latest.select(
        "league_id",
        "player",
        "_r.week_start",
        "_r.week_end",
        "_r.score",
        "_r.rank",
        F.col("_r.overall_score").alias("AT_score"),
        F.col("_r.overall_rank").alias("AT_rank"),
    )


def latest_week_rows(standings: DataFrame) -> DataFrame:
    """Standings rows of each league's latest week (players absent that week left out)."""
    latest = standings.groupBy("league_id").agg(F.max("week_start").alias("week_start"))
    return standings.join(latest, WEEK, "left_semi")


def current_standings(standings: DataFrame, measure: str = "overall_score") -> DataFrame:
    """Each league's latest week with position = order by `measure` (overall_score or
    overall_rank), then player."""
    if measure not in ("overall_score", "overall_rank"):
        raise ValueError(f"measure must be overall_score or overall_rank, not {measure!r}")
    return number_in_league(latest_week_rows(standings).select(*STANDINGS_COLUMNS), measure)


def progress_series(standings: DataFrame) -> DataFrame:
    """Per player and week the overall score and overall rank: the progress chart's data."""
    return standings.select("league_id", "player", "week_start", "overall_score", "overall_rank")


def league_current_leaders(current: DataFrame) -> DataFrame:
    """Players with the least overall_score in their league's latest week; ties all listed."""
    best = current.groupBy("league_id").agg(F.min("overall_score").alias("overall_score"))
    return current.join(best, ["league_id", "overall_score"], "left_semi").select(
        "league_id", "week_start", "player", "overall_score", "overall_rank"
    )


def weekly_winners(ranked: DataFrame) -> DataFrame:
    """Players with the least total of each league week; tied winners share the rank."""
    best = ranked.groupBy(*WEEK).agg(F.min("score").alias("score"))
    return ranked.join(best, ["league_id", "week_start", "score"], "left_semi").select(
        "league_id", "week_start", "week_end", "player", "score", "rank"
    )


def standings_history(stored: DataFrame, computed: DataFrame) -> DataFrame:
    """All stored standings rows followed by all newly computed ones, duplicates kept."""
    return stored.select(*STANDINGS_COLUMNS).unionByName(computed.select(*STANDINGS_COLUMNS))
