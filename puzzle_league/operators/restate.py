"""Standings before and after corrections, computed side by side.

Old and new scores travel in one row from the score table to the standings, so a restatement
costs one weekly total, one histogram and one running window, and never joins two versions
of the standings with each other.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from puzzle_league.operators.panel import assign_weeks
from puzzle_league.rules import DEFAULT_RULES, Rules
from puzzle_league.schemas import SCORE_KEY

MEASURES = ["score", "rank", "overall_rank", "overall_score"]


def corrected_beside_old(scores: DataFrame, posted: DataFrame) -> DataFrame:
    """The rows of `scores` with the last posted result per key, by (source, line_no), as `score`,
    whatever the key held before; keys nobody posted keep theirs. `old_score` is the score
    before. `scores` should hold every posted key, as it does once the posts are merged in; a key
    it lacks is added with a NULL old score."""
    post = F.struct("source", "line_no", "score")
    posts = posted.select(*SCORE_KEY, F.lit(None).cast("bigint").alias("old_score"), post.alias("_post"))
    old = scores.select(*SCORE_KEY, F.col("score").alias("old_score"), F.lit(None).cast(posts.schema["_post"].dataType).alias("_post"))
    return (
        old.unionByName(posts)
        .groupBy(*SCORE_KEY)
        .agg(F.max("old_score").alias("old_score"), F.max("_post").alias("_post"))
        .select(*SCORE_KEY, F.coalesce("_post.score", "old_score").alias("score"), "old_score")
    )


def _rank(total: str) -> Column:
    """Tie-averaged rank of a total, from the counts `_n` of a league-week's histogram."""
    week = Window.partitionBy("league_id", "week_start")
    below = F.sum("_n").over(week.orderBy(total).rangeBetween(Window.unboundedPreceding, -1))
    tied = F.sum("_n").over(Window.partitionBy("league_id", "week_start", total))
    return F.lit(1.0) + F.coalesce(below, F.lit(0)) + (tied - 1) / F.lit(2.0)


def standings_beside_old(scores: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Running standings of `score` with those of `old_score` beside them, as old_score,
    old_rank, old_overall_rank and old_overall_score. Both are ranked from one histogram of
    (new total, old total) per league-week, which holds few rows whatever the league's size."""
    weekly = (
        assign_weeks(scores, rules)
        .groupBy("league_id", "player", "week_start", "week_end")
        .agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("score", "old_score")])
    )
    totals = ["league_id", "week_start", "score", "old_score"]
    ranks = weekly.groupBy(*totals).agg(F.count(F.lit(1)).alias("_n")).select(
        *totals, _rank("score").alias("rank"), _rank("old_score").alias("old_rank")
    )
    upto = (
        Window.partitionBy("league_id", "player")
        .orderBy("week_start")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running = lambda c: F.sum(c).over(upto).cast("double")
    return weekly.join(ranks, totals).select(
        "league_id", "player", "week_start", "week_end",
        "score", "rank", running("rank").alias("overall_rank"), running("score").alias("overall_score"),
        "old_score", "old_rank", running("old_rank").alias("old_overall_rank"), running("old_score").alias("old_overall_score"),
    )


def changed_standings(restated: DataFrame) -> DataFrame:
    """The rows of `standings_beside_old` in which a total, a rank or a running sum changed."""
    return restated.where(reduce(or_, [~F.col(m).eqNullSafe(F.col(f"old_{m}")) for m in MEASURES]))
