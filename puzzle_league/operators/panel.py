"""The score panel: typed scores, puzzle weeks, the dense player-by-puzzle grid and
missed-day penalties.

The grid is built without joining posted rows to it: posted rows pass through as they
are, and only the cells nobody posted (grid minus distinct posted keys) are added. A key
that was reposted many times therefore never meets a join, and the grid cells are
generated after a fixed-width repartition by (league, player) so one big league does not
produce all of its cells in one task. The posted rows feed four branches (bounds, players,
posted keys and the rows themselves); callers that compute them expensively should
materialize them first (see `sources.storage.materialize`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from puzzle_league.functions.text import score_value
from puzzle_league.functions.weeks import week_end, week_start
from puzzle_league.operators.extract import MISSING_PLAYER
from puzzle_league.rules import DEFAULT_RULES, Rules

DENSE_COLUMNS = ["league_id", "player", "puzzle", "score", "source", "line_no"]
LEAGUE = ("league_id",)


def normalize_scores(live_scores: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Raw live scores as numbers: '1'..'6' stay, 'X' or 'x' is 7, other text NULL.
    Columns: league_id, player, puzzle, score."""
    return live_scores.select("league_id", "player", "puzzle", score_value(F.col("score"), rules).alias("score"))


def assign_weeks(scores: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each score row with the Sunday-to-Saturday week holding its puzzle. The puzzle
    column must be an integer column; a text puzzle number raises TypeError."""
    if not isinstance(scores.schema["puzzle"].dataType, IntegralType):
        raise TypeError(f"puzzle must be an integer column, not {scores.schema['puzzle'].dataType.simpleString()}")
    start = week_start(F.col("puzzle"), rules)
    return scores.withColumn("week_start", start).withColumn("week_end", week_end(F.col("week_start"), rules))


def posted_results(results: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Export results as panel rows: a missing sender becomes the player 'None' and the raw
    guesses become a score (X or x = 7)."""
    return results.select(
        "league_id",
        F.coalesce(F.col("player"), F.lit(MISSING_PLAYER)).alias("player"),
        "puzzle",
        score_value(F.col("score_raw"), rules).alias("score"),
        "source",
        "line_no",
    )


# Puzzles of a player's span are generated in blocks of so many, so no row holds a whole span.
SPAN_BLOCK = 4096


def league_bounds(posted: DataFrame, by: tuple[str, ...] = LEAGUE) -> DataFrame:
    """Smallest and largest puzzle per league (or per `by` group)."""
    return posted.groupBy(*by).agg(F.min("puzzle").alias("_lo"), F.max("puzzle").alias("_hi"))


def _unposted_cells(posted: DataFrame, bounds: DataFrame, by: tuple[str, ...]) -> DataFrame:
    spark = posted.sparkSession
    width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    players = posted.select(*by, "player").distinct()
    cells = (
        players.join(bounds, list(by))
        .repartition(width, *by, "player")
        .select(*by, "player", "_lo", "_hi", F.explode(F.sequence(F.floor(F.col("_lo") / SPAN_BLOCK), F.floor(F.col("_hi") / SPAN_BLOCK))).alias("_block"))
        .select(*by, "player", F.explode(F.sequence(
            F.greatest("_lo", F.col("_block") * SPAN_BLOCK), F.least("_hi", (F.col("_block") + 1) * SPAN_BLOCK - 1))).alias("puzzle"), "_hi")
    )
    keys = posted.select(*by, "player", "puzzle").distinct()
    return cells.join(keys, [*by, "player", "puzzle"], "left_anti")


def _with_unposted(posted: DataFrame, bounds: DataFrame, fill, by: tuple[str, ...] = LEAGUE) -> DataFrame:
    unposted = _unposted_cells(posted, bounds, by).select(
        "league_id",
        "player",
        "puzzle",
        fill.cast("bigint").alias("score"),
        F.lit(None).cast("string").alias("source"),
        F.lit(None).cast("bigint").alias("line_no"),
    )
    return posted.select(*DENSE_COLUMNS).unionByName(unposted)


def densify_scores(results: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each league's full grid of its distinct players by every puzzle from its smallest to
    its largest result: one row per posted result (reposts included, with their source and
    line_no), or one row with NULL score, source and line_no for a cell nobody posted."""
    posted = posted_results(results, rules)
    return _with_unposted(posted, league_bounds(posted), F.lit(None))


def penalize_missed(dense: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Unplayed cells score the penalty, except on the league's largest puzzle, which
    stays open (NULL). Posted scores and all other columns are kept."""
    top = dense.groupBy("league_id").agg(F.max("puzzle").alias("_hi"))
    fill = F.when(F.col("score").isNull() & (F.col("puzzle") < F.col("_hi")), F.lit(rules.penalty))
    return dense.join(top, "league_id").select(
        "league_id", "player", "puzzle", F.coalesce(F.col("score"), fill).cast("bigint").alias("score"), "source", "line_no"
    )


def clean_export_results(results: DataFrame, rules: Rules = DEFAULT_RULES, by: tuple[str, ...] = LEAGUE) -> DataFrame:
    """`penalize_missed(densify_scores(results))` in one pass: the penalty is applied while
    the unposted cells are generated. With by=("league_id", "source") every export file is
    cleaned on its own players and puzzle span."""
    posted = posted_results(results, rules)
    fill = F.when(F.col("puzzle") < F.col("_hi"), F.lit(rules.penalty))
    return _with_unposted(posted, league_bounds(posted, by), fill, by)


def penalized_panel(scores: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """A score table (league_id, player, puzzle, score; one row a key) completed: every player
    of a league has a row for each puzzle from the league's smallest to its largest, and pairs
    without a score get the penalty, or NULL on the league's largest puzzle, which stays open."""
    bounds = league_bounds(scores)
    fill = F.when(F.col("puzzle") < F.col("_hi"), F.lit(rules.penalty).cast("bigint"))
    known = scores.where("score is not null and league_id is not null").select("league_id", "player", "puzzle", "score")
    unscored = scores.where("score is null").join(bounds, "league_id").select("league_id", "player", "puzzle", fill.alias("score"))
    return known.unionByName(unscored).unionByName(
        _unposted_cells(scores, bounds, LEAGUE).select("league_id", "player", "puzzle", fill.alias("score"))
    )


def grid_spans(results: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per league with results: min_puzzle, max_puzzle, span, distinct players and cells
    (players x span), to size the grid before it is built."""
    posted = posted_results(results, rules)
    return (
        posted.groupBy("league_id")
        .agg(
            F.min("puzzle").alias("min_puzzle"),
            F.max("puzzle").alias("max_puzzle"),
            F.countDistinct("player").alias("players"),
        )
        .select(
            "league_id",
            "min_puzzle",
            "max_puzzle",
            (F.col("max_puzzle") - F.col("min_puzzle") + 1).alias("span"),
            "players",
            ((F.col("max_puzzle") - F.col("min_puzzle") + 1) * F.col("players")).alias("cells"),
        )
    )


def missed_days(penalized: DataFrame) -> DataFrame:
    """Per league and player of a penalised grid: cells set to the penalty because nobody
    posted, and cells still open on the league's largest puzzle."""
    unposted = F.col("source").isNull()
    return penalized.groupBy("league_id", "player").agg(
        F.count_if(unposted & F.col("score").isNotNull()).alias("penalties"),
        F.count_if(unposted & F.col("score").isNull()).alias("open_days"),
    )
