"""Puzzle weeks: Sunday-to-Saturday ranges of puzzle numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from puzzle_league.rules import DEFAULT_RULES, Rules


def week_start(puzzle: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """First puzzle of the week holding `puzzle`. pmod keeps the weekday in 0..6 also for
    puzzles before the anchor, where Spark's % would go negative. 1865 gives 1863."""
    return puzzle - F.pmod(puzzle - F.lit(rules.week_base), F.lit(rules.week_length))


def week_end(start: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Last puzzle of the week that starts at `start`."""
    return start + F.lit(rules.week_length - 1)
