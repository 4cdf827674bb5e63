"""Restated standings and the checks of exports and live bot, worked out by hand."""

# The names, chat lines and scores in these tests are made up for the tests.

from __future__ import annotations

import datetime as dt

from puzzle_league.operators import audits
from puzzle_league.plans import batch
from puzzle_league.schemas import CHAT_LINES, EXPORT_FILES, LIVE_SCORES, SCORES, STANDINGS

from .conftest import rows_of

DAY = dt.date(2026, 1, 1)


def _chat(spark, files):
    rows = [(1, source, i, line) for source, lines in files.items() for i, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, CHAT_LINES)


def test_one_correction_moves_another_players_rank(spark, tmp_path):
    # Ann first posts 5, then corrects it to 2 and passes Ben, who keeps his 3. Puzzle 1638 is in the
    # next week and the same for both, so only their running sums change there.
    chat = _chat(spark, {"a.txt": [
        "12/2/25, 9:00 AM - Ann: Wordle 1627 5/6", "12/2/25, 9:01 AM - Ben: Wordle 1627 3/6",
        "12/2/25, 9:02 AM - Ann: typo, Wordle 1627 2/6",
        "12/13/25, 9:00 AM - Ann: Wordle 1632 4/6", "12/13/25, 9:01 AM - Ben: Wordle 1632 4/6"]})
    stored = spark.createDataFrame([(1, p, n, 1) for p in ("Ann", "Ben") for n in range(1628, 1632)], SCORES)
    changed = batch.restate_standings(chat, stored, str(tmp_path / "run"))
    assert rows_of(changed, ["player", "week_start"]) == [
        (1, "Ann", 1625, 1631, 6, 1.0, 1.0, 6.0, 9, 2.0, 2.0, 9.0),
        (1, "Ann", 1632, 1638, 4, 1.5, 2.5, 10.0, 4, 1.5, 3.5, 13.0),
        (1, "Ben", 1625, 1631, 7, 2.0, 2.0, 7.0, 7, 1.0, 1.0, 7.0),
        (1, "Ben", 1632, 1638, 4, 1.5, 3.5, 11.0, 4, 1.5, 2.5, 11.0),
    ]
    corrected = spark.read.schema(SCORES).parquet(str(tmp_path / "run" / "corrected_scores"))
    assert (1, "Ann", 1627, 2) in rows_of(corrected) and corrected.count() == 12
    assert spark.read.schema(STANDINGS).parquet(str(tmp_path / "run" / "standings")).count() == 4


def test_header_dates_follow_each_files_order(spark):
    # Puzzle 1700 was played on 2026-02-13.
    lines = ["Wordle 1700 1/6", "13/2/26, 09:00 - Ann: Wordle 1699 3/6", "Wordle 1700 4/6", "2/14/26, 9:00 - Ben: Wordle 1,700 X/6"]
    chat = _chat(spark, {"dmy.txt": lines, "mdy.txt": lines, "unlisted.txt": lines})
    orders = spark.createDataFrame([(1, "dmy.txt", "DMY"), (1, "mdy.txt", "MDY")], EXPORT_FILES)
    assert rows_of(audits.late_results(chat, orders), ["source"]) == [
        (1, "dmy.txt", 2, "Ann", 1699, "3", dt.date(2026, 2, 13), 1),
        (1, "mdy.txt", 4, "Ben", 1700, "X", dt.date(2026, 2, 14), 1),
    ]


def test_people_who_share_a_short_name(spark):
    chat = _chat(spark, {
        "a.txt": ["1/2/26, 9:00 AM - Ana-Lu: Wordle 10 3/6", "1/2/26, 9:01 AM - Ana-Mia: Wordle 10 4/6",
                  "1/3/26, 9:00 AM - Ana-Lu: Wordle 11 3/6", "1/3/26, 9:01 AM - Bo-Jo: Wordle 11 4/6", "1/3/26, 9:02 AM none: Wordle 11 5/6"],
        "b.txt": ["1/2/26, 9:00 AM - Ana-Lu: Wordle 10 3/6"]})
    assert rows_of(audits.player_name_collisions(chat), ["full_name"]) == [(1, "Ana", "Ana-Lu", 2, 1), (1, "Ana", "Ana-Mia", 1, 1)]


def test_files_that_lose_results(spark):
    chat = _chat(spark, {
        "good.txt": ["1/2/26, 9:00 AM - Ann: Wordle 12 3/6", "", "Wordle 10 2/6", "Wordle 1 681 2/6"],
        "years.txt": ["1/2/2026, 9:00 AM - Ann: Wordle 12 3/6"],
        "chatter.txt": ["hello"]})
    assert rows_of(audits.export_file_audit(chat), ["source"]) == [
        (1, "chatter.txt", 1, 0, 0, 0, 0, None, None),
        (1, "good.txt", 4, 1, 2, 0, 1, 10, 12),
        (1, "years.txt", 1, 0, 1, 1, 0, 12, 12),
    ]


def test_penalties_are_not_results_the_bot_missed(spark):
    live = spark.createDataFrame([(1, "Ann", 10, "3", DAY), (1, "Ann", 11, "X", DAY), (1, "Zed", 10, "1", DAY)], LIVE_SCORES)
    merged = spark.createDataFrame([(1, "Ann", 10, 3), (1, "Ann", 11, 6), (1, "Ben", 10, 5), (1, "Ben", 11, 7), (1, "Ann", 12, None)], SCORES)
    results = spark.createDataFrame(
        [(1, "a.txt", 1, "Ann", 10, "3"), (1, "a.txt", 2, "Ben", 10, "5"), (1, "b.txt", 2, "Ben", 10, "5")],
        "league_id long, source string, line_no long, player string, puzzle long, score_raw string")
    assert rows_of(audits.live_export_agreement(live, merged, results), ["player", "puzzle"]) == [
        (1, "Ann", 10, 3, 3, True, False), (1, "Ann", 11, 7, 6, False, False), (1, "Ann", 12, None, None, None, False),
        (1, "Ben", 10, None, 5, None, True), (1, "Ben", 11, None, 7, None, False), (1, "Zed", 10, 1, None, None, False),
    ]


def test_live_standings_have_every_player_in_every_week(spark):
    live = spark.createDataFrame([(1, "Ann", 1631, "3", DAY), (1, "Ben", 1633, "2", DAY), (2, "Ann", 5, "1", DAY)], LIVE_SCORES)
    assert rows_of(batch.live_standings(live).drop("week_end"), ["league_id", "player", "week_start"]) == [
        (1, "Ann", 1625, 3, 1.0, 1.0, 3.0), (1, "Ann", 1632, 7, 1.0, 2.0, 10.0),
        (1, "Ben", 1625, 7, 2.0, 2.0, 7.0), (1, "Ben", 1632, 9, 2.0, 4.0, 16.0),
        (2, "Ann", 1, 1, 1.0, 1.0, 1.0),
    ]
