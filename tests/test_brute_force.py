"""Extraction against a brute-force line-by-line scan in plain Python.

The scan applies Python's own regular expressions to every line and message, so it checks
the Spark patterns independently of the reference SQL. Senders are checked on listed header
shapes.
"""

from __future__ import annotations

import collections
import re

import pytest

from puzzle_league.operators import extract
from puzzle_league.schemas import CHAT_LINES
from puzzle_league.sources.tables import read_table

RESULT = re.compile(r"Wordle\s+([\d,\s]+)\s+([1-6X])/6", re.I)
LIVE_SENDER = re.compile(r"\]\s*(.*?):")


# Made-up header lines and the sender each one names, or None.
HEADERS = {
    "1/26/26, 7:28 AM - Noor: hi": "Noor",
    "26/1/26, 07:28 - Noor Haddad: hi: there": "Noor Haddad",
    "1/26/26, 7:28\u202fAM - ~\u00c9va \U0001f31e: hi": "~\u00c9va \U0001f31e",
    "1/26/26, 7:28 AM - Ana-Lu B: hi": "Ana",
    "1/26/26, 7:28 AM - +44 20-7946 0000: hi": "+44 20",
    "1/26/26, 7:28 AM - Kai joined the group": "Kai joined the group",
    "1/26/26, 7:28 AM -\u00a0: hi": "",
    "1/26/26, 7:28 AM Noor: hi": None,
}


def _puzzle(run: str):
    digits = run.replace(",", "").strip()
    return int(digits) if digits.isascii() and digits.isdigit() else None


def brute_export_results(rows):
    found = []
    for league, source, line_no, line in rows:
        m = RESULT.search(line)
        if m and _puzzle(m.group(1)) is not None:
            found.append((league, source, line_no, _puzzle(m.group(1)), m.group(2)))
    return collections.Counter(found)


def brute_message_results(rows):
    found = []
    for seq, league, received_at, header, text in rows:
        if "wordle" not in text.lower():
            continue
        text = text.strip()
        m = RESULT.search(text)
        if not m or _puzzle(m.group(1)) is None:
            continue
        s = LIVE_SENDER.search(header) if header else None
        found.append((seq, league, received_at, s.group(1) if s else "Unknown", _puzzle(m.group(1)), m.group(2)))
    return collections.Counter(found)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_export_results_equal_a_line_by_line_scan(spark, data_root, name):
    chat_lines = read_table(spark, f"{data_root}/{name}", "chat_lines")
    got = collections.Counter(tuple(r) for r in extract.extract_export_results(chat_lines).drop("player").collect())
    assert got == brute_export_results(chat_lines.collect())


def test_senders_of_header_shapes(spark):
    lines = [(1, f"{n}.txt", 1, line) for n, line in enumerate(HEADERS)]
    got = extract.attribute_senders(spark.createDataFrame(lines, CHAT_LINES)).collect()
    assert {lines[int(r.source[:-4])][3]: r.sender for r in got} == HEADERS


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_message_results_equal_a_scan(spark, data_root, name):
    messages = read_table(spark, f"{data_root}/{name}", "messages")
    got = collections.Counter(tuple(r) for r in extract.extract_message_results(messages).collect())
    assert got == brute_message_results(messages.collect())
