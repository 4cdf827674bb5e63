"""Live messages: first deliveries, the live score table and its average leaderboard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from puzzle_league.operators.extract import filter_messages, parse_message_results
from puzzle_league.operators.merge import upsert_last_write
from puzzle_league.operators.panel import normalize_scores
from puzzle_league.operators.positions import number_in_league
from puzzle_league.rules import DEFAULT_RULES, Rules

MESSAGE_KEY = ["league_id", "header", "text"]


def utc_date(df: DataFrame, column: str) -> Column:
    """Calendar date in UTC of a timestamp column, whatever the session time zone."""
    if isinstance(df.schema[column].dataType, TimestampNTZType):
        return F.to_date(F.col(column))
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(column)) / F.lit(86_400_000_000)).cast("int"))


def first_deliveries(filtered: DataFrame) -> DataFrame:
    """One row per distinct (league_id, header, text), a NULL header counting as one value:
    its first delivery, by least received_at, then least seq."""
    first = F.min(F.struct("received_at", "seq"))
    return filtered.groupBy(*MESSAGE_KEY).agg(first.alias("_f")).select(
        F.col("_f.seq").alias("seq"), "league_id", F.col("_f.received_at").alias("received_at"), "header", "text"
    )


def dedup_messages(messages: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The keyword messages with repeats removed: a message whose header and text were
    delivered before is dropped, as the live bot skips keys it has processed."""
    return first_deliveries(filter_messages(messages, rules))


def live_results(messages: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Results of first deliveries: seq, league_id, received_at, player, puzzle, score_raw."""
    return parse_message_results(dedup_messages(messages, rules), rules)


def upsert_scores(stored: DataFrame, results: DataFrame) -> DataFrame:
    """Apply live results to the live score table: per (league_id, player, puzzle) the last
    result by received_at, then seq, replaces the stored row, with score as posted and
    saved_on the UTC date of its arrival. Keys without results keep their stored row."""
    incoming = results.select(
        "league_id",
        "player",
        "puzzle",
        F.col("score_raw").alias("score"),
        utc_date(results, "received_at").alias("saved_on"),
        F.struct("received_at", "seq").alias("_at"),
    )
    return upsert_last_write(stored, incoming, ["score", "saved_on"], F.col("_at"))


def average_leaderboard(live_scores: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Mean posted score per league player (X or x counts 7, missed days add nothing) and
    its position in the league, lowest first, ties broken by player."""
    averages = normalize_scores(live_scores, rules).groupBy("league_id", "player").agg(
        F.avg("score").alias("average")
    )
    return number_in_league(averages, "average")
