"""Range reads, progress and batch runs against rows worked out by hand."""

# The players, chat lines and scores here are made up for the tests.

from __future__ import annotations

import pytest

from puzzle_league.operators import extract, live, scans, standings
from puzzle_league.plans import batch
from puzzle_league.schemas import CHAT_LINES, LIVE_SCORES, SCORES, STANDINGS

from .conftest import rows_of

STORED = [(1, "Ann", 10, 3), (1, "Ben", 10, None), (1, "Ann", 11, 7), (1, "Ben", 12, 1), (2, "Cy", 11, 2)]


@pytest.mark.parametrize(
    ("bounds", "expected"),
    [
        ({"lo": 11, "hi": 12}, [(1, "Ann", 11, 7, 1), (1, "Ben", 12, 1, 2), (2, "Cy", 11, 2, 1)]),
        ({"lo": 12}, [(1, "Ben", 12, 1, 1)]),
        ({"hi": 10}, [(1, "Ann", 10, 3, 1), (1, "Ben", 10, None, 2)]),
        ({"n": 11}, [(1, "Ann", 11, 7, 1), (2, "Cy", 11, 2, 1)]),
        ({}, [(1, "Ann", 10, 3, 1), (1, "Ben", 10, None, 2), (1, "Ann", 11, 7, 3), (1, "Ben", 12, 1, 4), (2, "Cy", 11, 2, 1)]),
    ],
)
def test_scores_in_a_range(spark, bounds, expected):
    got = scans.scan_scores(spark.createDataFrame(STORED, SCORES), **bounds)
    assert rows_of(got, ["league_id", "pos"]) == expected


def test_progress_over_two_weeks(spark):
    scores = [(1, "Ann", 1627, 3), (1, "Ben", 1627, 5), (1, "Ann", 1633, 6), (1, "Ben", 1633, 2)]
    got = standings.progress_series(standings.standings_from_scores(spark.createDataFrame(scores, SCORES)))
    assert rows_of(got, ["player", "week_start"]) == [
        (1, "Ann", 1625, 3.0, 1.0), (1, "Ann", 1632, 9.0, 3.0), (1, "Ben", 1625, 5.0, 2.0), (1, "Ben", 1632, 7.0, 3.0),
    ]


def test_positions_with_ties_and_unknown_averages(spark):
    import datetime as dt

    day = dt.date(2026, 1, 1)
    posts = [(1, "Di", 5, "2"), (1, "Bo", 5, "2"), (1, "Al", 5, "?"), (1, "Cy", 5, "1"), (2, "Al", 5, "X")]
    board = live.average_leaderboard(spark.createDataFrame([(*post, day) for post in posts], LIVE_SCORES))
    assert rows_of(board, ["league_id", "position"]) == [
        (1, "Cy", 1.0, 1), (1, "Bo", 2.0, 2), (1, "Di", 2.0, 3), (1, "Al", None, 4), (2, "Al", 7.0, 1),
    ]


def _chat(spark):
    lines = ["1/2/26, 9:00 AM - Ann: Wordle 1627 3/6", "1/2/26, 9:05 AM - Ben: Wordle 1627 5/6", "1/3/26, 9:00 AM - Ann: Wordle 1628 4/6"]
    return spark.createDataFrame([(1, "exports/1/chat_001.txt", i + 1, line) for i, line in enumerate(lines)], CHAT_LINES)


def test_exports_to_standings(spark, tmp_path):
    # Ben's stored 2 stays, and his latest puzzle is still open.
    scores = spark.createDataFrame([(1, "Ben", 1627, 2)], SCORES)
    earlier = (1, "Eve", 1576, 1582, 20, 1.0, 1.0, 20.0)
    got = batch.export_to_standings(_chat(spark), scores, spark.createDataFrame([earlier], STANDINGS), str(tmp_path / "run"))
    assert rows_of(got, ["player"]) == [
        (1, "Ann", 1625, 1631, 7, 2.0, 2.0, 7.0), (1, "Ben", 1625, 1631, 2, 1.0, 1.0, 2.0), earlier,
    ]


def test_chat_text_is_scanned_once(spark, tmp_path):
    _chat(spark).write.parquet(str(tmp_path / "chat_lines"))
    chat_lines = spark.read.parquet(str(tmp_path / "chat_lines"))
    for job in (extract.attribute_senders, extract.extract_export_results):
        assert not [path for path in job(chat_lines).inputFiles() if "chat_lines" in path]
