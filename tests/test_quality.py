"""Data-quality views: corrected reposts, posting activity and solving streaks."""

# The players, posts and scores here are made up for the tests.

from __future__ import annotations

from puzzle_league.operators import quality
from puzzle_league.schemas import SCORES

from .conftest import rows_of

RESULTS = "league_id bigint, source string, line_no bigint, player string, puzzle bigint, score_raw string"


def test_streaks(spark):
    rows = [(1, "Ann", n, s) for n, s in zip(range(1, 8), [3, 4, 7, 2, 5, 6, None])]
    rows += [(1, "Ben", 1, 7), (1, "Ben", 2, None), (2, "Ann", 5, 1)]
    got = rows_of(quality.player_streaks(spark.createDataFrame(rows, SCORES)), ["league_id", "player"])
    assert got == [(1, "Ann", 3, 6), (1, "Ben", 0, None), (2, "Ann", 1, 5)]


def test_conflicts_and_activity(spark):
    posts = [
        (1, "exports/1/a.txt", 1, "Ann", 1863, "5"),
        (1, "exports/1/a.txt", 9, "Ann", 1863, "3"),
        (1, "exports/1/b.txt", 2, "Ann", 1863, "5"),
        (1, "exports/1/a.txt", 4, "Ben", 1863, "X"),
        (1, "exports/1/a.txt", 5, "Ben", 1863, "X"),
        (1, "exports/1/a.txt", 6, None, 1870, "2"),
    ]
    res = spark.createDataFrame(posts, RESULTS)
    assert rows_of(quality.score_conflicts(res)) == [(1, "Ann", 1863, 3, 2, 5, 5)]
    assert rows_of(quality.weekly_activity(res), ["week_start"]) == [(1, 1863, 1869, 2, 4, 2, 1), (1, 1870, 1876, 1, 1, 1, 0)]
