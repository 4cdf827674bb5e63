"""Checks of the exports and the live bot: late posts, names cut short, files that lose results,
and results the bot missed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from puzzle_league.functions.text import header_date, header_name, header_sender
from puzzle_league.operators.extract import marked_lines, matches_with_headers, write_marked
from puzzle_league.operators.panel import normalize_scores, posted_results
from puzzle_league.rules import DEFAULT_RULES, Rules
from puzzle_league.schemas import SCORE_KEY


def _readable(chat_lines: DataFrame, rules: Rules, *details: Column) -> DataFrame:
    """The export results with the sender of their header, and `details` of the header line."""
    header = lambda line: F.struct(header_sender(line).alias("sender"), *details)
    matches = matches_with_headers(write_marked(marked_lines(chat_lines, rules, header)), rules)
    return matches.where(F.col("puzzle").isNotNull())


def late_results(chat_lines: DataFrame, export_files: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Export results posted one or more days after their puzzle's day, by the date of the
    nearest header at or above them. `export_files` says per source whether its dates are
    written month first or day first; results whose date does not exist in that order, or
    whose source it lacks, are left out, as are those before any header.
    Columns: league_id, source, line_no, player, puzzle, score_raw, posted_on, days_late."""
    results = _readable(chat_lines, rules, F.substring_index("line", ",", 1).alias("date"))
    dated = results.join(export_files.select("source", "date_order").distinct(), "source").select(
        "league_id", "source", "line_no", F.col("header.sender").alias("player"), "puzzle", "score_raw",
        header_date(F.col("header.date"), F.col("date_order")).alias("posted_on"),
    )
    days_late = F.date_diff("posted_on", F.lit(rules.day_zero)) - F.col("puzzle")
    return dated.withColumn("days_late", days_late).where("days_late >= 1")


def player_name_collisions(chat_lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Export players who stand for several people, because names are cut at their first hyphen:
    per league, player and full name the distinct puzzles posted, and how many of them
    (`colliding`) somebody else of the same short name posted too. Only players with at least
    two full names are listed. Reposts and overlapping exports change nothing."""
    results = _readable(chat_lines, rules, header_name(F.col("line")).alias("full_name"))
    named = results.select(
        "league_id", F.col("header.sender").alias("player"), "header.full_name", "puzzle"
    ).where("player is not null").distinct()
    names_of = lambda *key: F.count(F.lit(1)).over(Window.partitionBy("league_id", "player", *key))
    per_name = (
        named.withColumn("_names", names_of("puzzle"))
        .groupBy("league_id", "player", "full_name")
        .agg(F.count(F.lit(1)).alias("puzzles"), F.count_if(F.col("_names") > 1).alias("colliding"))
    )
    return per_name.withColumn("_names", names_of()).where("_names > 1").drop("_names")


def export_file_audit(chat_lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per export file: its lines, headers and results, the results without a player, the lines
    with an unreadable puzzle number (`rejects`), and the smallest and largest puzzle. Files
    without headers or results keep a row of zeros. The chat text is scanned once; the marks it
    leaves, one narrow row a line, are counted and matched from there."""
    marked = write_marked(marked_lines(chat_lines, rules, every_line={}))
    files = marked.groupBy("league_id", "source").agg(
        F.count(F.lit(1)).alias("lines"), F.count("_hdr").alias("headers")
    )
    found = matches_with_headers(marked.where("_hdr is not null or _text is not null"), rules)
    readable = F.col("puzzle").isNotNull()
    matches = found.groupBy("league_id", "source").agg(
        F.count("puzzle").alias("results"),
        F.count_if(readable & F.col("header.sender").isNull()).alias("unattributed"),
        F.count_if(~readable).alias("rejects"),
        F.min("puzzle").alias("first_puzzle"),
        F.max("puzzle").alias("last_puzzle"),
    )
    return files.join(matches, ["league_id", "source"], "left").fillna(0, ["results", "unattributed", "rejects"])


def live_export_agreement(
    live_scores: DataFrame, merged: DataFrame, results: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """The live score table beside the scores merged from the exports, per (league_id, player,
    puzzle) found in either. `agree` says whether both hold the same score, NULL where one has
    none. `missed_by_bot` marks keys that somebody posted in the exports (`results`) and the
    live table lacks; a merged penalty for a missed day is no post."""
    none = F.lit(None).cast("bigint")
    rows = (
        normalize_scores(live_scores, rules)
        .select(*SCORE_KEY, F.col("score").alias("live"), none.alias("merged"), F.lit("live").alias("side"))
        .unionByName(merged.select(*SCORE_KEY, none.alias("live"), F.col("score").alias("merged"), F.lit("merged").alias("side")))
        .unionByName(posted_results(results, rules).select(
            *SCORE_KEY, none.alias("live"), none.alias("merged"), F.lit("posted").alias("side")))
    )
    found = rows.groupBy(*SCORE_KEY).agg(
        F.max("live").alias("live_score"),
        F.max("merged").alias("merged_score"),
        F.bool_or(F.col("side") == "live").alias("_live"),
        F.bool_or(F.col("side") == "posted").alias("_posted"),
    )
    return found.select(
        *SCORE_KEY,
        "live_score",
        "merged_score",
        (F.col("live_score") == F.col("merged_score")).alias("agree"),
        (F.col("_posted") & ~F.col("_live")).alias("missed_by_bot"),
    )
