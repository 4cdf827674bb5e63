"""Result and sender extraction from export lines and live messages."""

# The chat lines, names and live messages in these tests are made up for the tests.

from __future__ import annotations

from pyspark.sql import functions as F

from puzzle_league.operators import extract
from puzzle_league.rules import Rules
from puzzle_league.schemas import CHAT_LINES, MESSAGES

from .conftest import rows_of


def _lines(spark, lines, league=1, source="exports/1/chat_001.txt"):
    return spark.createDataFrame([(league, source, i + 1, line) for i, line in enumerate(lines)], CHAT_LINES)


def _results(spark, lines):
    df = extract.extract_export_results(_lines(spark, lines))
    return rows_of(df.select("player", "puzzle", "score_raw", "line_no"), ["line_no"])


def test_one_line_messages(spark):
    lines = [
        "11/3/25, 7:05 PM - Noor: WORDLE 1,598 6/6 phew",
        "3/11/25, 19:05 - Tomas V: finally! wordle 1599 1/6*",
        "11/4/25, 8:00 AM - Noor: who has done the Wordle today?",
        "11/4/25, 8:10 AM - ~Lin: Wordle 1,599 X/6",
    ]
    assert _results(spark, lines) == [("Noor", 1598, "6", 1), ("Tomas V", 1599, "1", 2), ("~Lin", 1599, "X", 4)]


def test_export_edges(spark):
    lines = [
        "Wordle 10 3/6",
        "1/2/26, 9:00 AM - Ann: morning",
        "Wordle 11 4/6",
        "1/2/2026, 9:01 AM - Ben: Wordle 11 2/6",
        "1/2/26, 9:02 AM - Mary-Jane: Wordle 11 5/6",
        "1/2/26, 9:03 AM - Cy: Wordle 11 x/6 Wordle 12 1/6",
        "1/2/26, 9:04 AM - Di: Wordle 1 681 3/6",
        "1/2/26, 9:05 AM - Di: Wordle 1.681 3/6",
    ]
    assert _results(spark, lines) == [
        (None, 10, "3", 1),
        ("Ann", 11, "4", 3),
        ("Ann", 11, "2", 4),
        ("Mary", 11, "5", 5),
        ("Cy", 11, "x", 6),
    ]
    rejects = extract.extraction_rejects(_lines(spark, lines))
    assert rows_of(rejects.select("line_no")) == [(7,)]


def test_unicode_spaces_and_narrow_no_break_space(spark):
    lines = [
        "12/15/25, 9:14\u202fPM - Zo\u00eb \U0001f31e: Wordle\u00a01\u00a0681 3/6",
        "12/15/25, 9:15\u202fPM - Zo\u00eb \U0001f31e: WORDLE 1,681\u00a04/6",
    ]
    got = _results(spark, lines)
    assert got == [("Zo\u00eb \U0001f31e", 1681, "4", 2)]
    assert rows_of(extract.extraction_rejects(_lines(spark, lines)).select("line_no")) == [(1,)]


def test_senders_of_every_line(spark):
    lines = [
        "\ufeff1/2/26, 9:00 AM - Ann: bom line is no header",
        "1/2/26, 9:00 AM - Ana-Lu B: hi",
        "continued",
        "1/2/26, 9:01 AM - Kai joined the group",
        "15/12/2025, 21:14 - Bo: four-digit year",
    ]
    got = rows_of(extract.attribute_senders(_lines(spark, lines)).select("line_no", "sender"), ["line_no"])
    assert got == [(1, None), (2, "Ana"), (3, "Ana"), (4, "Kai joined the group"), (5, "Kai joined the group")]


def test_senders_cross_chunks_and_files(spark):
    from puzzle_league.rules import Rules

    rules = Rules(sender_chunk=2)
    lines = ["1/2/26, 9:00 AM - Ann: hi"] + ["more"] * 6 + ["1/2/26, 9:00 AM - Ben: Wordle 5 2/6", "Wordle 6 3/6"]
    df = _lines(spark, lines).unionByName(_lines(spark, ["Wordle 7 1/6"], source="exports/1/chat_002.txt"))
    got = rows_of(extract.attribute_senders(df, rules).select("source", "line_no", "sender"), ["source", "line_no"])
    assert [r[2] for r in got] == ["Ann"] * 7 + ["Ben", "Ben", None]
    res = rows_of(extract.extract_export_results(df, rules).select("player", "puzzle"), ["puzzle"])
    assert res == [("Ben", 5), ("Ben", 6), (None, 7)]


def _messages(spark, rows):
    return spark.createDataFrame(rows, MESSAGES)


def test_live_headers_and_trim(spark):
    import datetime as dt

    t = dt.datetime(2026, 1, 5, 9, 0)
    msgs = _messages(
        spark,
        [
            (1, 1, t, "[12:30, 13/07/2026] Alice: ", "  Wordle 1,681 5/6*\n\n🟩🟩🟩🟩🟩  "),
            (2, 1, t, None, "Wordle 1681 X/6"),
            (3, 1, t, "", "wordle 1681 x/6"),
            (4, 1, t, "Alice:", "Wordle 1681 2/6"),
            (5, 1, t, "[1:00, 1/1/2026] Bo: ", "wordle was evil"),
            (6, 1, t, "[1:00, 1/1/2026] Bo: ", "Wordle 1 681 3/6"),
        ],
    )
    filtered = rows_of(extract.filter_messages(msgs).select("seq", "text"), ["seq"])
    assert filtered[0] == (1, "Wordle 1,681 5/6*\n\n🟩🟩🟩🟩🟩")
    assert len(filtered) == 6
    got = rows_of(extract.extract_message_results(msgs).select("seq", "player", "puzzle", "score_raw"), ["seq"])
    assert got == [
        (1, "Alice", 1681, "5"),
        (2, "Unknown", 1681, "X"),
        (3, "Unknown", 1681, "x"),
        (4, "Unknown", 1681, "2"),
    ]
    assert rows_of(extract.message_rejects(msgs).select("seq")) == [(6,)]


def test_result_pattern_spans_lines_in_messages(spark):
    import datetime as dt

    msgs = _messages(spark, [(1, 1, dt.datetime(2026, 1, 5), "[9:00, 5/1/2026] Al: ", "Wordle\n1,690\n4/6")])
    assert rows_of(extract.extract_message_results(msgs).select("puzzle", "score_raw")) == [(1690, "4")]


def test_senders_are_filled_by_more_tasks_when_there_are_more_lines(spark, monkeypatch):
    monkeypatch.setattr(extract, "TASK_ROWS", 20)
    lines = ["1/2/26, 9:00 AM - Ann: hi", *[""] * 98, "1/2/26, 9:01 AM - Bo: hi"]
    filled = extract.attribute_senders(_lines(spark, lines), Rules(sender_chunk=4))
    assert filled.groupBy("sender").count().orderBy("sender").collect() == [("Ann", 99), ("Bo", 1)]
    assert filled.select(F.spark_partition_id()).distinct().count() > 2


def test_lines_are_not_joined_to_the_headers_of_earlier_chunks(spark):
    """A header goes into the next chunk as a row, so the lines are shuffled once."""
    lines = _lines(spark, ["1/2/26, 9:00 AM - Ann: hi", "a", "b", "c", "d"])
    filled = extract.attribute_senders(lines, Rules(sender_chunk=2))
    assert rows_of(filled.select("line_no", "sender"), ["line_no"]) == [(i, "Ann") for i in range(1, 6)]
    assert "LeftOuter" not in filled._jdf.queryExecution().optimizedPlan().toString()
