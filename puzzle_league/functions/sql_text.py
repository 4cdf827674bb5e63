"""DuckDB spellings of the text rules, for the reference SQL of the queries.

The reference SQL states what a query returns independently of the Spark code: it runs
in DuckDB over the same tables, registered as views under their table names.
"""

from __future__ import annotations

from puzzle_league.functions.text import UNICODE_WHITESPACE

# Unicode White_Space as an RE2 character-class body.
WS = r"\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
# The same characters as a DuckDB string expression, for trim().
WS_CHARS = "(" + "||".join(f"chr({ord(c)})" for c in UNICODE_WHITESPACE) + ")"

RESULT_RE = rf"(?i)Wordle[{WS}]+([\p{{Nd}},{WS}]+)[{WS}]+([1-6X])/6"
HEADER_RE = r"^\p{Nd}{1,2}/\p{Nd}{1,2}/\p{Nd}{2}, "
LIVE_SENDER_RE = rf"\][{WS}]*(.*?):"


def strip(expr: str) -> str:
    return f"trim({expr}, {WS_CHARS})"


def run_digits(text: str) -> str:
    """The matched number run without commas and outer white space."""
    return strip(f"replace(regexp_extract({text}, '{RESULT_RE}', 1), ',', '')")


def as_puzzle(run: str) -> str:
    return f"CASE WHEN regexp_matches({run}, '^[0-9]+$') THEN TRY_CAST({run} AS BIGINT) END"


def score_of(raw: str) -> str:
    return (
        f"CASE WHEN upper({raw}) = 'X' THEN CAST(7 AS BIGINT) "
        f"WHEN {raw} IN ('1', '2', '3', '4', '5', '6') THEN CAST({raw} AS BIGINT) END"
    )


def week_start(puzzle: str) -> str:
    return f"({puzzle} - ((({puzzle} - 1856) % 7) + 7) % 7)"


def double_text(x: str) -> str:
    return f"CAST({x} AS VARCHAR)"


def pad_right(s: str, n: int) -> str:
    return f"({s} || repeat(' ', greatest({n} - length({s}), 0)))"


def pad_left(s: str, n: int) -> str:
    return f"(repeat(' ', greatest({n} - length({s}), 0)) || {s})"
