"""Text expressions: result patterns, sender headers, trimming and fixed-width rendering.

Everything here is a built-in Spark expression, so it runs inside whole-stage codegen.
Java regular expressions are used with the (?U) flag so that \\s and \\d follow Unicode,
as the chat text holds no-break spaces and narrow no-break spaces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from puzzle_league.rules import DEFAULT_RULES, Rules

# The characters of the Unicode White_Space property: tab to carriage return, space,
# next line, no-break space, ogham space mark, en quad to hair space, line separator,
# paragraph separator, narrow no-break space, medium mathematical space, ideographic space.
UNICODE_WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# An export message header: day/month (either order), a two-digit year, comma, space.
EXPORT_HEADER = r"(?U)^\d{1,2}/\d{1,2}/\d{2}, "

# A live header such as "[12:30, 13/07/2026] Alice: ": the sender follows the first ']'
# that has a ':' later on its line. (?d) makes '\n' the only line terminator.
LIVE_SENDER = r"(?dU)\]\s*(.*?):"

UNKNOWN_PLAYER = "Unknown"


def result_pattern(rules: Rules = DEFAULT_RULES) -> str:
    """Posted result: keyword, white space, a run of digits/commas/white space, white space,
    the guesses 1..6 or X, then '/6'. Any letter case; the leftmost match counts."""
    keyword = rules.keyword.replace("\\E", "\\E\\\\E\\Q")
    return rf"(?iU)\Q{keyword}\E\s+([\d,\s]+)\s+([1-{rules.max_guesses}X])/{rules.max_guesses}"


def ustrip(col: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.btrim(col, F.lit(UNICODE_WHITESPACE))


def mentions_keyword(col: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Cheap case-insensitive substring test; a superset of the lines the pattern matches."""
    return F.lower(col).contains(rules.keyword.lower())


def anchored_result_pattern(rules: Rules = DEFAULT_RULES) -> str:
    """The result pattern anchored at both ends, to read the groups back out of a matched
    text: on the leftmost match itself it takes the same path, so the groups agree."""
    return result_pattern(rules).replace("(?iU)", "(?iU)^", 1) + "$"


def puzzle_number(run: Column) -> Column:
    """The matched digit run without commas and outer white space, as a bigint; NULL when
    it is not a base-10 integer (for example '1 681')."""
    cleaned = ustrip(F.regexp_replace(run, ",", ""))
    return F.when(cleaned.rlike("^[0-9]+$"), cleaned.try_cast("bigint"))


def score_value(raw: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Raw guesses as a number: '1'..'6' stay, 'X' or 'x' is the penalty, anything else NULL."""
    guesses = [str(i) for i in range(1, rules.max_guesses + 1)]
    return (
        F.when(F.upper(raw) == "X", F.lit(rules.penalty).cast("bigint"))
        .when(raw.isin(guesses), raw.cast("bigint"))
        .otherwise(F.lit(None).cast("bigint"))
    )


def header_sender(line: Column) -> Column:
    """Sender written in an export header: the text between the first and second '-',
    cut at its first ':', stripped. 'Mary-Jane' therefore reads 'Mary'."""
    between = F.when(
        line.contains("-"), F.substring_index(F.substring_index(line, "-", 2), "-", -1)
    )
    return ustrip(F.substring_index(between, ":", 1))


def header_name(line: Column) -> Column:
    """The whole name in an export header: everything after the first '-', cut at its first
    ':', stripped. 'Mary-Jane' stays 'Mary-Jane'."""
    after = F.when(line.contains("-"), F.substr(line, F.instr(line, "-") + 1))
    return ustrip(F.substring_index(after, ":", 1))


def header_date(line: Column, date_order: Column) -> Column:
    """The date an export header starts with, a two-digit year in this century. `date_order` says how to read it: 'MDY' or 'DMY'. NULL for a date that does not
    exist in that order, or for another order."""
    part = lambda n: F.split_part(F.substring_index(line, ",", 1), F.lit("/"), F.lit(n))
    month = F.when(date_order == "MDY", part(1)).when(date_order == "DMY", part(2))
    day = F.when(date_order == "MDY", part(2)).when(date_order == "DMY", part(1))
    year = F.when(F.length(part(3)) == 2, F.concat(F.lit("20"), part(3))).otherwise(part(3))
    return F.concat(year, F.lit("-"), month, F.lit("-"), day).try_cast("date")


def clock_time(day: Column, hour: Column, minute: Column, half: Column) -> Column:
    """The minute that a clock shows on `day`, without a time zone. `half` is 'AM', 'PM' or '' for
    a 24-hour clock. NULL for a time that does not exist."""
    read = hour.try_cast("int")
    read = F.when(half == "", read).when(read.between(1, 12), read % 12 + F.when(half == "PM", 12).otherwise(0))
    return F.concat(day.cast("string"), F.lit(" "), read.cast("string"), F.lit(":"), minute).try_cast("timestamp_ntz")


def live_sender(header: Column) -> Column:
    """Sender of a live message header, or 'Unknown' for a NULL, empty or unmatched header."""
    return (
        F.when(header.isNull() | (header == ""), F.lit(UNKNOWN_PLAYER))
        .when(header.rlike(LIVE_SENDER), F.regexp_extract(header, LIVE_SENDER, 1))
        .otherwise(F.lit(UNKNOWN_PLAYER))
    )


def pad_right(text: Column, width: int) -> Column:
    """Left-align to at least `width` code points; never cuts a longer value."""
    return F.concat(text, F.repeat(F.lit(" "), F.greatest(F.lit(width) - F.char_length(text), F.lit(0))))


def pad_left(text: Column, width: int) -> Column:
    """Right-align to at least `width` code points; never cuts a longer value."""
    return F.concat(F.repeat(F.lit(" "), F.greatest(F.lit(width) - F.char_length(text), F.lit(0))), text)


def double_text(x: Column) -> Column:
    """A double as the shortest decimal that reads back as it, with at least one digit
    after the point: 7.0, 2.5, 19.0, 10000000.0 (never the 1.0E7 form for these values).

    Whole numbers and halves, which is what scores and tie-averaged ranks are, are
    rendered exactly through integer and one-place decimal text."""
    whole = F.concat(F.floor(x).cast("bigint").cast("string"), F.lit(".0"))
    half = x.cast("decimal(38,1)").cast("string")
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when((x == F.floor(x)) & (F.abs(x) < 1e15), whole)
        .when((x * 2 == F.floor(x * 2)) & (F.abs(x) < 1e15), half)
        .otherwise(x.cast("string"))
    )


def two_decimals(x: Column) -> Column:
    """Exactly two decimals, rounding the binary value half to even (4.125 -> 4.12, 3.5 -> 3.50)."""
    return F.call_function("format_number", x, F.lit("0.00"))


def joined_lines(ordering: list[Column], line: Column, sep: str = "\n") -> Column:
    """Aggregate: the group's lines sorted by `ordering`, joined with `sep`."""
    entry = F.struct(*[o.alias(f"_k{i}") for i, o in enumerate(ordering)], line.alias("_line"))
    return F.array_join(F.transform(F.array_sort(F.collect_list(entry)), lambda e: e["_line"]), sep)
