"""The merged chat history and what is read from it, worked out by hand."""

# The names, chat lines and messages in these tests are made up for the tests.

from __future__ import annotations

import datetime as dt

import pyarrow as pa

from puzzle_league.operators import extract, fairness, history, squares
from puzzle_league.plans import batch
from puzzle_league.schemas import CHAT_LINES, EXPORT_FILES, LIVE_SCORES, MESSAGES, SCORES

from .conftest import rows_of


def _exports(spark, files):
    rows = [(1, source, i, line) for source, (_, lines) in files.items() for i, line in enumerate(lines, 1)]
    orders = [(1, source, order) for source, (order, _) in files.items()]
    return spark.createDataFrame(rows, CHAT_LINES), spark.createDataFrame(orders, EXPORT_FILES)


def _history(spark, files):
    return history.merge_chat_exports(history.exported_messages(*_exports(spark, files)))


def at(*when):
    return dt.datetime(2026, *when)


def test_overlapping_exports_keep_each_message_once(spark):
    merged = _history(spark, {
        "a.txt": ("MDY", ["lost", "﻿1/2/26, 9:00 PM - Ann-Lu: hi: you", "", "there", "1/2/26, 9:00 PM - Ann-Lu: ok", "1/3/26, 12:05 AM - Bo joined"]),
        "b.txt": ("DMY", [*["2/1/2026, 21:00 - Ann-Lu: ok"] * 3, "31/2/2026, 21:00 - Eve: no such day", "13:5"]),
    }).withColumn("text", history.message_text()).drop("lines")
    assert rows_of(merged, ["source", "line_no"]) == [
        (1, "a.txt", 2, at(1, 2, 21), "Ann-Lu", "hi: you\n\nthere"),
        (1, "a.txt", 6, at(1, 3, 0, 5), None, "Bo joined"),
        (1, "b.txt", 1, at(1, 2, 21), "Ann-Lu", "ok"),
        (1, "b.txt", 2, at(1, 2, 21), "Ann-Lu", "ok"),
        (1, "b.txt", 3, at(1, 2, 21), "Ann-Lu", "ok\n31/2/2026, 21:00 - Eve: no such day\n13:5"),
    ]


def test_messages_are_whole_in_whatever_order_their_lines_are_stored(spark):
    lines = [line for i in range(60) for line in (f"1/2/26, 9:{i:02} AM - Ann: {i}", "", f"below {i}")]
    chat, files = _exports(spark, {"a.txt": ("MDY", lines)})
    expected = [(3 * i + 1, f"{i}\n\nbelow {i}") for i in range(60)]
    for stored in (chat.coalesce(1), chat.repartition(5, "line")):
        messages = history.exported_messages(stored, files)
        assert rows_of(messages.select("line_no", history.message_text()), ["line_no"]) == expected


def test_messages_read_in_one_piece_are_not_shuffled_to_join_their_lines():
    batch, = pa.Table.from_pylist([
        {"league_id": 1, "source": "a", "line_no": i, "line": "x", "posted_at": at(1, 1) if i % 3 == 1 else None, "sender": None} for i in range(1, 8)
    ]).to_batches()
    pieces = pa.Table.from_batches(history._joining_lines()([batch])).select(["line_no", "whole"]).to_pylist()
    assert pieces == [{"line_no": 1, "whole": True}, {"line_no": 4, "whole": True}, {"line_no": 7, "whole": False}]


def test_results_are_read_from_the_same_messages_without_their_other_lines(spark):
    files = {
        "a.txt": ("DMY", ["2/1/26, 21:00 - Ann: Wordle 1.658 3/6", "", "squares", "2/1/26, 21:01 - Bo: hello", "you", "3/1/26, 9:00 - Bo: ", "Wordle", "1,659 4/6"]),
        "b.txt": ("DMY", ["2/1/26, 21:00 - Ann: Wordle 1.658 3/6", "", "squares", *["3/1/26, 9:00 - Bo: Wordle 1,659 5/6 "] * 2, "3/1/26, 9:01 - Bo: ok"])}
    for parts in (1, 4):
        chat, orders = _exports(spark, files)
        stored = chat.coalesce(1) if parts == 1 else chat.repartition(parts, "line")
        kept = history.merge_chat_exports(history.result_messages(stored, orders))
        assert rows_of(kept.select("source", "line_no", "sender", "lines.line"), ["source", "line_no"]) == [
            ("a.txt", 1, "Ann", ["Wordle 1.658 3/6"]), ("a.txt", 6, "Bo", []),
            ("b.txt", 4, "Bo", ["Wordle 1,659 5/6 "]), ("b.txt", 5, "Bo", ["Wordle 1,659 5/6 "])]


def test_results_the_extraction_loses(spark, tmp_path):
    # Puzzle 1658 was played on 2026-01-02.
    files = {"a.txt": ("DMY", [
        "2/1/2026, 21:00 - Ann-Lu: Wordle 1.658 3/6", "Wordle 1 657 x/6", "3/1/26, 9:00 - Bo: Wordle 1,659 4/6",
        "3/1/26, 9:01 - Bo: Wordle 16,590 4/6", "3/1/26, 9:02 - Bo: Wordle . 4/6"])}
    chat, _ = _exports(spark, files)
    found = batch.recover_results(chat, _history(spark, files), str(tmp_path / "run"))
    assert rows_of(found, ["line_no"]) == [
        (1, "a.txt", 1, at(1, 2, 21), "Ann-Lu", 1658, 3, True), (1, "a.txt", 2, at(1, 2, 21), "Ann-Lu", 1657, 7, True),
        (1, "a.txt", 3, at(1, 3, 9), "Bo", 1659, 4, False)]
    apart = spark.read.parquet(str(tmp_path / "run" / "posted_results" / "possible=false"))
    assert [r.puzzle for r in apart.collect()] == [16590]


def test_names_of_one_person(spark):
    chat = _history(spark, {"a.txt": ("MDY", [
        "1/2/26, 9:00 AM - Annie: Wordle 1,658 3/6", "1/2/26, 9:00 AM - Bo: Wordle 1,658 4/6", "1/3/26, 9:00 AM - Annie: Wordle 1,659 3/6"])})
    live = [(1, "[9:00, 02/01/2026] Ann: ", " Wordle 1,658 3/6\n"), (2, "[9:00, 03/01/2026] Ann: ", "Wordle 1,659 3/6"),
            (2, "[9:00, 03/01/2026] Ann: ", "Wordle 1,659 3/6"), (3, "[9:00, 02/01/2026] Ann: ", "Wordle 1,658 4/6"),
            (4, "[25:00, 02/01/2026] Cy: ", "Wordle 1,658 4/6"), (5, None, "Wordle 1,658 4/6")]
    messages = spark.createDataFrame([(seq, 1, at(1, 5), header, text) for seq, header, text in live], MESSAGES)
    assert rows_of(history.match_player_names(messages, chat)) == [(1, "Ann", "Annie", 2)]


def test_scores_beside_the_field(spark):
    posted = spark.createDataFrame(
        [(1, "a", 1, at(1, 1), "Ann", 5, 6), (1, "a", 2, at(1, 2), "Ann", 5, 2), (1, "a", 3, at(1, 2), "Ann", 6, 4), (2, "b", 1, at(1, 1), "Ann", 5, 4)],
        "league_id long, source string, line_no long, posted_at timestamp_ntz, player string, puzzle long, score long")
    assert rows_of(fairness.difficulty_adjusted_scores(posted), ["league_id"]) == [(1, "Ann", 2, 3.0, 3.5), (2, "Ann", 1, 4.0, 3.0)]


def test_one_score_out_of_all_sources(spark, tmp_path):
    posted = spark.createDataFrame([(1, "a", 1, at(1, 1), "Annie", 1658, 6), (1, "a", 2, at(1, 2), "Annie", 1658, 2)],
                                   "league_id long, source string, line_no long, posted_at timestamp_ntz, player string, puzzle long, score long")
    day = dt.date(2026, 1, 2)
    live = spark.createDataFrame([(1, "Ann", 1658, "1", day), (1, "Ann", 1659, "X", day), (1, "Cy", 1659, "3", day),
                                  (1, "Unknown", 1659, "1", day), (1, "Cy", 1660, "1", day)], LIVE_SCORES)
    names = spark.createDataFrame([(1, "Ann", "Annie", 5), (1, "Cy", "Bo", 2), (1, "Cy", "Di", 2)], "league_id long, live_name string, export_name string, shared long")
    stored = spark.createDataFrame([(1, "Annie", 1657, 5), (1, "Annie", 1658, 7), (1, "Eve", 1657, None)], SCORES)
    batch.combined_standings(posted, live, names, stored, str(tmp_path / "run")).count()
    assert rows_of(spark.read.parquet(str(tmp_path / "run" / "combined_scores")), ["player", "puzzle"]) == [
        (1, "Annie", 1657, 5), (1, "Annie", 1658, 2), (1, "Annie", 1659, 7), (1, "Cy", 1657, 7), (1, "Cy", 1658, 7), (1, "Cy", 1659, 3),
        (1, "Eve", 1657, 7), (1, "Eve", 1658, 7), (1, "Eve", 1659, None)]
    assert spark.read.parquet(str(tmp_path / "run" / "live_left_out")).count() == 2


def test_squares_below_results(spark):
    grid = ["⬛\U0001f7e8⬛⬛\U0001f7e9", " \U0001f7e9⬜️⬜⬜\U0001f7e9 ", "\U0001f7e9" * 5]
    lines = ["1/2/26, 9:00 AM - Ann: Wordle 10 3/6*", "", *grid, "", grid[0],  # three guesses, then a gap
             "Wordle 11 2/6*", grid[1], "", grid[2],  # one guess only: the run is broken
             "Wordle 12 X/6", *grid[:2] * 3, "Wordle 13 3/6*", "nice", grid[0],
             "Wordle 14 2/6*", grid[1], "\U0001f7e7" * 4 + "\U0001f7e6"]
    chat, _ = _exports(spark, {"a.txt": ("MDY", lines)})
    got = squares.check_result_squares(chat).select("puzzle", "guesses", "score_ok", "hard_ok")
    first, second, solved = "-Y--G", "G---G", "GGGGG"
    assert rows_of(got, ["puzzle"]) == [
        (10, [first, second, solved], True, True), (11, [second], False, True), (12, [first, second] * 3, True, None),
        (13, [], None, None), (14, [second, "GGGGY"], False, False)]
    assert extract.extract_export_results(chat).count() == 5
