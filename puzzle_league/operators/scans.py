"""Range reads of the stored tables; the bounds become filters pushed to the parquet scan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from puzzle_league.operators.positions import number_in_league


def puzzle_filter(lo: int | None = None, hi: int | None = None, n: int | None = None):
    """Both bounds, else the lower, else the upper, else the single puzzle, else nothing."""
    p = F.col("puzzle")
    if lo is not None and hi is not None:
        return (p >= lo) & (p <= hi)
    if lo is not None:
        return p >= lo
    if hi is not None:
        return p <= hi
    if n is not None:
        return p == n
    return None


def scan_scores(scores: DataFrame, lo: int | None = None, hi: int | None = None, n: int | None = None) -> DataFrame:
    """Stored scores in the puzzle range with pos = position within the league by puzzle,
    then player."""
    cond = puzzle_filter(lo, hi, n)
    rows = scores if cond is None else scores.where(cond)
    return number_in_league(rows.select("league_id", "player", "puzzle", "score"), "puzzle", "pos")


def scan_standings(
    standings: DataFrame, week_start: int | None = None, week_end: int | None = None, n: int | None = None
) -> DataFrame:
    """Stored standings whose weeks lie wholly inside both bounds, else after the start
    bound, else before the end bound, else the one week holding puzzle n, else all rows."""
    ws, we = F.col("week_start"), F.col("week_end")
    if week_start is not None and week_end is not None:
        return standings.where((ws >= week_start) & (we <= week_end))
    if week_start is not None:
        return standings.where(ws >= week_start)
    if week_end is not None:
        return standings.where(we <= week_end)
    if n is not None:
        return standings.where((ws <= n) & (we >= n))
    return standings
