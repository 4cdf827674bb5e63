"""Merges of export rows and live results into the stored tables."""

# The players, scores and live messages here are made up for the tests.

from __future__ import annotations

import datetime as dt

from puzzle_league.operators import live, merge
from puzzle_league.schemas import LIVE_SCORES, SCORES, STANDINGS

from .conftest import rows_of

INCOMING = "league_id bigint, player string, puzzle bigint, score bigint, source string, line_no bigint"


def _case(spark):
    stored = spark.createDataFrame(
        [(1, "Ann", 9, 3), (1, "Ben", 9, None), (1, "Cy", 9, 7), (1, "Di", 9, None)], SCORES
    )
    incoming = spark.createDataFrame(
        [
            (1, "Ann", 9, 5, "a", 1),
            (1, "Ben", 9, 4, "a", 2),
            (1, "Cy", 9, 2, "a", 3),
            (1, "Di", 9, None, "a", 4),
            (1, "Ed", 9, None, "a", 5),
            (1, "Ed", 9, 6, "a", 6),
            (1, "Ed", 9, 2, "a", 7),
        ],
        INCOMING,
    )
    return stored, incoming


def test_fill_merge(spark):
    stored, incoming = _case(spark)
    merged = merge.merge_missing_scores(stored, incoming)
    assert rows_of(merged.select("player", "score"), ["player"]) == [
        ("Ann", 3), ("Ben", 4), ("Cy", 7), ("Di", None), ("Ed", 6)
    ]
    again = merge.merge_missing_scores(merged, incoming)
    assert rows_of(again, ["player"]) == rows_of(merged, ["player"])


def test_audit(spark):
    stored, incoming = _case(spark)
    assert rows_of(merge.merge_audit(stored, incoming)) == [(1, 1, 3, 3)]


def test_audit_laws_with_leading_nulls(spark):
    stored = spark.createDataFrame([(1, "Ann", 1, None)], SCORES)
    incoming = spark.createDataFrame(
        [(1, "Ann", 1, None, "a", 1), (1, "Ann", 1, None, "a", 2), (1, "Ann", 1, 4, "a", 3), (1, "Ann", 1, 5, "a", 4),
         (2, "Bo", 1, None, "b", 1), (2, "Bo", 1, None, "b", 2)],
        INCOMING,
    )
    assert rows_of(merge.merge_audit(stored, incoming), ["league_id"]) == [(1, 0, 3, 1), (2, 1, 1, 0)]


def test_audit_with_nulls_on_both_sides_of_the_first_score(spark):
    stored = spark.createDataFrame([], SCORES)
    incoming = spark.createDataFrame(
        [(1, "Ann", 1, None, "a", 1), (1, "Ann", 1, 4, "a", 2), (1, "Ann", 1, None, "a", 3), (1, "Ann", 1, None, "b", 1)],
        INCOMING,
    )
    assert rows_of(merge.merge_audit(stored, incoming)) == [(1, 1, 1, 2)]


def test_live_upsert_last_write_wins(spark):
    day = dt.date(2026, 1, 1)
    stored = spark.createDataFrame([(1, "Ann", 9, "3", day), (1, "Bo", 9, "4", day)], LIVE_SCORES)
    results = spark.createDataFrame(
        [
            (11, 1, dt.datetime(2026, 1, 3, 23, 59), "Ann", 9, "x"),
            (10, 1, dt.datetime(2026, 1, 3, 23, 59), "Ann", 9, "5"),
            (12, 1, dt.datetime(2026, 1, 2, 8, 0), "Ann", 9, "1"),
            (13, 1, dt.datetime(2026, 1, 4, 0, 1), "Unknown", 9, "2"),
        ],
        "seq bigint, league_id bigint, received_at timestamp_ntz, player string, puzzle bigint, score_raw string",
    )
    got = rows_of(live.upsert_scores(stored, results), ["player"])
    assert got == [(1, "Ann", 9, "x", dt.date(2026, 1, 3)), (1, "Bo", 9, "4", day), (1, "Unknown", 9, "2", dt.date(2026, 1, 4))]


def test_upsert_standings(spark):
    old = spark.createDataFrame(
        [(1, "Ann", 1856, 1862, 7, 1.0, 1.0, 7.0), (1, "Bo", 1856, 1862, 9, 2.0, 2.0, 9.0)], STANDINGS
    )
    new = spark.createDataFrame([(1, "Ann", 1856, 1862, 8, 1.5, 1.5, 8.0)], STANDINGS)
    once = merge.upsert_standings(old, new)
    assert rows_of(once, ["player"]) == [(1, "Ann", 1856, 1862, 8, 1.5, 1.5, 8.0), (1, "Bo", 1856, 1862, 9, 2.0, 2.0, 9.0)]
    assert rows_of(merge.upsert_standings(once, new), ["player"]) == rows_of(once, ["player"])


def test_first_deliveries(spark):
    t = dt.datetime(2026, 1, 1, 9)
    msgs = spark.createDataFrame(
        [
            (2, 1, t, None, "Wordle 5 3/6"),
            (1, 1, t, None, "Wordle 5 3/6"),
            (1, 1, t + dt.timedelta(hours=1), None, "Wordle 5 3/6"),
            (3, 1, t, "[9:00, 1/1/2026] Al: ", "Wordle 5 3/6"),
        ],
        "seq bigint, league_id bigint, received_at timestamp_ntz, header string, text string",
    )
    got = rows_of(live.dedup_messages(msgs).select("seq", "header"), ["seq"])
    assert got == [(1, None), (3, "[9:00, 1/1/2026] Al: ")]


def test_the_last_post_corrects_the_stored_score(spark):
    stored = spark.createDataFrame([(1, "Ann", 5, 7), (1, "Ann", 6, None), (1, "Ben", 5, 2), (1, "Ben", 6, None)], SCORES)
    posts = [(1, "Ann", 5, 4, "a", 1), (1, "Ann", 5, 3, "b", 1), (1, "Ann", 6, 6, "a", 2), (1, "Cy", 5, 1, "a", 3)]
    posted = spark.createDataFrame(posts, "league_id bigint, player string, puzzle bigint, score bigint, source string, line_no bigint")
    once = merge.correct_scores(stored, posted)
    assert rows_of(once, ["player", "puzzle"]) == [
        (1, "Ann", 5, 3), (1, "Ann", 6, 6), (1, "Ben", 5, 2), (1, "Ben", 6, None), (1, "Cy", 5, 1)]
    assert rows_of(merge.correct_scores(once, posted), ["player", "puzzle"]) == rows_of(once, ["player", "puzzle"])
