"""puzzle_league: chat logs of daily word-puzzle results turned into league standings,
for many leagues at once, with Spark DataFrames and Structured Streaming."""

from puzzle_league.rules import DEFAULT_RULES, Rules

__all__ = ["DEFAULT_RULES", "Rules"]
