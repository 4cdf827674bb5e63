"""Typed scores, weeks, the dense grid and missed-day penalties."""

# The posted results here are made up for the tests.

from __future__ import annotations

import pytest
from puzzle_league.operators import panel
from puzzle_league.schemas import LIVE_SCORES, SCORES

from .conftest import rows_of

RESULTS = "league_id bigint, source string, line_no bigint, player string, puzzle bigint, score_raw string"


def _results(spark, rows, league=1):
    return spark.createDataFrame(
        [(league, "exports/1/chat_001.txt", i + 1, p, n, s) for i, (p, n, s) in enumerate(rows)], RESULTS
    )


def _clean(spark, rows):
    df = panel.penalize_missed(panel.densify_scores(_results(spark, rows)))
    return rows_of(df.select("player", "puzzle", "score"), ["puzzle", "player"])


def test_failures_gaps_and_the_open_day(spark):
    # Ina skips two days, Omar fails one and has not played the latest.
    posts = [("Ina", 40, "4"), ("Omar", 40, "x"), ("Omar", 41, "1"), ("Ina", 43, "6"), ("Omar", 42, "X")]
    assert _clean(spark, posts) == [
        ("Ina", 40, 4), ("Omar", 40, 7),
        ("Ina", 41, 7), ("Omar", 41, 1),
        ("Ina", 42, 7), ("Omar", 42, 7),
        ("Ina", 43, 6), ("Omar", 43, None),
    ]


def test_fused_clean_equals_densify_then_penalize(spark):
    res = _results(spark, [("Ann", 5, "3"), ("Ann", 5, "4"), (None, 7, "x"), ("Ben", 9, "1")])
    a = rows_of(panel.penalize_missed(panel.densify_scores(res)), ["puzzle", "player", "line_no"])
    b = rows_of(panel.clean_export_results(res), ["puzzle", "player", "line_no"])
    assert a == b
    # reposts survive the grid, and a result before any header belongs to 'None'
    assert [r for r in a if r[2] == 5 and r[1] == "Ann"] == [
        (1, "Ann", 5, 3, "exports/1/chat_001.txt", 1),
        (1, "Ann", 5, 4, "exports/1/chat_001.txt", 2),
    ]
    assert (1, "None", 7, 7, "exports/1/chat_001.txt", 3) in a


def test_leagues_never_mix(spark):
    res = _results(spark, [("Ann", 1, "3"), ("Ann", 2, "3")], league=1).unionByName(
        _results(spark, [("Bo", 10, "2")], league=2)
    )
    got = rows_of(panel.clean_export_results(res).select("league_id", "player", "puzzle", "score"), ["league_id", "puzzle"])
    assert got == [(1, "Ann", 1, 3), (1, "Ann", 2, 3), (2, "Bo", 10, 2)]


def test_grid_spans_and_missed_days(spark):
    res = _results(spark, [("Ann", 1, "3"), ("Ben", 3, "X"), ("Ann", 3, "2"), ("Ann", 3, "2")])
    spans = rows_of(panel.grid_spans(res))
    assert spans == [(1, 1, 3, 3, 2, 6)]
    cells = panel.densify_scores(res).select("player", "puzzle").distinct().count()
    assert cells == spans[0][5]
    missed = rows_of(panel.missed_days(panel.clean_export_results(res)), ["player"])
    assert missed == [(1, "Ann", 1, 0), (1, "Ben", 2, 0)]


def test_a_span_of_several_blocks_is_built_whole(spark):
    last = 3 * panel.SPAN_BLOCK + 5
    grid = panel.densify_scores(_results(spark, [("Ann", 7, "3"), ("Ann", last, "2")]))
    assert grid.selectExpr("count(*)", "count(distinct puzzle)", "min(puzzle)", "max(puzzle)").first()[:] == (last - 6, last - 6, 7, last)


def test_weeks(spark):
    scores = spark.createDataFrame([(1, "a", 1865, 3), (1, "a", 1627, None), (1, "a", 1855, 1)], SCORES)
    got = rows_of(panel.assign_weeks(scores).select("puzzle", "week_start", "week_end"), ["puzzle"])
    assert got == [(1627, 1625, 1631), (1855, 1849, 1855), (1865, 1863, 1869)]


def test_week_of_text_puzzle_raises_type_error(spark):
    bad = spark.createDataFrame([(1, "a", "1865", 3)], "league_id bigint, player string, puzzle string, score bigint")
    with pytest.raises(TypeError):
        panel.assign_weeks(bad)


def test_normalize(spark):
    import datetime as dt

    day = dt.date(2026, 1, 1)
    live = spark.createDataFrame(
        [(1, "a", 1, "3", day), (1, "a", 2, "X", day), (1, "a", 3, "x", day), (1, "a", 4, "7", day), (1, "a", 5, "", day)],
        LIVE_SCORES,
    )
    assert [r[3] for r in rows_of(panel.normalize_scores(live), ["puzzle"])] == [3, 7, 7, None, None]


def test_only_rows_without_a_score_look_up_their_leagues_latest_puzzle(spark):
    scores = spark.createDataFrame([(1, "Ann", 5, None), (1, "Ann", 6, 3), (1, "Bo", 6, None)], "league_id long, player string, puzzle long, score long")
    completed = panel.penalized_panel(scores)
    assert rows_of(completed, ["player", "puzzle"]) == [(1, "Ann", 5, 7), (1, "Ann", 6, 3), (1, "Bo", 5, 7), (1, "Bo", 6, None)]
    assert "isnull(score" in completed._jdf.queryExecution().optimizedPlan().toString()
