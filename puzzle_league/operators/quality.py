"""Data-quality views of the exports: corrected reposts and posting activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from puzzle_league.functions.weeks import week_end, week_start
from puzzle_league.operators.panel import posted_results
from puzzle_league.rules import DEFAULT_RULES, Rules


def score_conflicts(results: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Keys posted with more than one distinct score (a corrected or contradicting repost):
    per (league_id, player, puzzle) the number of posts and of distinct scores, the first
    posted score (the one the export merge keeps) and the last, in (source, line_no) order."""
    posted = posted_results(results, rules)
    at = F.struct("source", "line_no")
    return (
        posted.groupBy("league_id", "player", "puzzle")
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.countDistinct("score").alias("scores"),
            F.min_by("score", at).alias("first_score"),
            F.max_by("score", at).alias("last_score"),
        )
        .where(F.col("scores") > 1)
    )


def weekly_activity(results: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per league week of the exports: players who posted, posted results (reposts
    included), distinct player-puzzle keys, and keys with a failure among them.

    Exports of one league overlap, so a message may stand in several files. Of equal results,
    as many count as posts as the file with the most of them holds."""
    posted = posted_results(results, rules).withColumn("week_start", week_start(F.col("puzzle"), rules))
    result = ["league_id", "week_start", "player", "puzzle", "score"]
    posts = posted.groupBy(*result, "source").count().groupBy(*result).agg(F.max("count").alias("posts"))
    return posts.groupBy("league_id", "week_start", week_end(F.col("week_start"), rules).alias("week_end")).agg(
        F.countDistinct("player").alias("players"),
        F.sum("posts").alias("posts"),
        F.countDistinct("player", "puzzle").alias("keys"),
        F.count_if(F.col("score") == rules.penalty).alias("failures"),
    )


def player_streaks(scores: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per league player of the stored scores, the longest run of consecutive puzzles
    solved (1..max_guesses guesses; a failure, a penalty or an open day ends a run) and
    the puzzle it ended on, the latest such run on ties. A player who never solved one
    has a streak of 0 and no end. Runs come from gaps and islands: among solved puzzles
    in order, puzzle minus position is constant along a run."""
    solved = scores.where(F.col("score").between(1, rules.max_guesses))
    order = Window.partitionBy("league_id", "player").orderBy("puzzle")
    runs = (
        solved.withColumn("_island", F.col("puzzle") - F.row_number().over(order))
        .groupBy("league_id", "player", "_island")
        .agg(F.count(F.lit(1)).alias("_length"), F.max("puzzle").alias("_end"))
    )
    best = runs.groupBy("league_id", "player").agg(F.max(F.struct("_length", "_end")).alias("_best"))
    return (
        scores.select("league_id", "player")
        .distinct()
        .join(best, ["league_id", "player"], "left")
        .select(
            "league_id",
            "player",
            F.coalesce(F.col("_best._length"), F.lit(0)).cast("bigint").alias("longest_streak"),
            F.col("_best._end").alias("streak_end"),
        )
    )
