"""Scores put in relation: one score per key out of all sources, and players against the field."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from puzzle_league.functions.text import UNKNOWN_PLAYER
from puzzle_league.operators.panel import normalize_scores
from puzzle_league.rules import DEFAULT_RULES, Rules
from puzzle_league.schemas import SCORE_KEY


def _last_post() -> Column:
    return F.max(F.struct("posted_at", "source", "line_no", "score"))["score"]


def difficulty_adjusted_scores(posted: DataFrame) -> DataFrame:
    """Each league player's mean score beside the mean of what everybody, in all leagues, scored on
    the same puzzles. The last post of a player and puzzle counts; missed days cost nothing."""
    scores = posted.groupBy(*SCORE_KEY).agg(_last_post().alias("score"))
    field = scores.groupBy("puzzle").agg(F.avg("score").alias("difficulty"))
    return scores.join(field, "puzzle").groupBy("league_id", "player").agg(
        F.count(F.lit(1)).alias("played"), F.avg("score").alias("mean_score"), F.avg("difficulty").alias("field_score")
    )


def usable_live_scores(live_scores: DataFrame, rules: Rules = DEFAULT_RULES) -> tuple[DataFrame, DataFrame]:
    """The live scores that belong to a known player and a possible puzzle, and those left out:
    posts without a sender, and puzzles more than one day ahead of the day they were saved on."""
    ahead = F.col("puzzle") - F.date_diff("saved_on", F.lit(rules.day_zero))
    usable = (F.col("player") != UNKNOWN_PLAYER) & (ahead <= 1)
    return normalize_scores(live_scores.where(usable), rules), live_scores.where(~usable)


def combined_scores(posted: DataFrame, live: DataFrame, names: DataFrame, stored: DataFrame) -> DataFrame:
    """One score per (league_id, player, puzzle) out of all sources: the last exported one, else the
    lowest live one, else the stored one. A live player without exported results takes the only
    export name matched with theirs (`names`), if there is just one."""
    exporters = posted.select("league_id", F.col("player").alias("live_name")).distinct().withColumn("_exports", F.lit(True))
    only = names.groupBy("league_id", "live_name").agg(F.min("export_name").alias("_name"), F.count(F.lit(1)).alias("_n")).where("_n = 1")
    renamed = (
        live.withColumnRenamed("player", "live_name")
        .join(exporters, ["league_id", "live_name"], "left")
        .join(only, ["league_id", "live_name"], "left")
        .withColumn("player", F.when(F.col("_exports").isNull(), F.coalesce("_name", "live_name")).otherwise(F.col("live_name")))
    )
    post = F.struct("posted_at", "source", "line_no", "score")
    posts = posted.select(*SCORE_KEY, post.alias("_post"))
    side = lambda df, name: df.select(*SCORE_KEY, F.col("score").alias(name))
    rows = posts.unionByName(side(renamed, "_live"), allowMissingColumns=True).unionByName(side(stored, "_stored"), allowMissingColumns=True)
    return rows.groupBy(*SCORE_KEY).agg(F.max("_post").alias("_post"), F.min("_live").alias("_live"), F.max("_stored").alias("_stored")).select(
        *SCORE_KEY, F.coalesce("_post.score", "_live", "_stored").alias("score")
    )
