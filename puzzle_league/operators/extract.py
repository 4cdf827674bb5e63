"""Extraction of posted results and senders from chat exports and live messages.

Export lines are attributed to the sender of the nearest header at or above them in the
same file. A file is cut into chunks of consecutive lines: a running window fills the
sender inside each chunk, and a one-row-per-chunk table carries the last header of the
earlier chunks into the next. A single huge export therefore spreads over many tasks
instead of being sorted in one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from puzzle_league.functions.text import (
    EXPORT_HEADER,
    anchored_result_pattern,
    header_sender,
    live_sender,
    mentions_keyword,
    puzzle_number,
    result_pattern,
    ustrip,
)
from puzzle_league.rules import DEFAULT_RULES, Rules
from puzzle_league.sources.storage import new_scratch_dir, write_table

MISSING_PLAYER = "None"

# Rows that one task sorts at most, on average. Chat rows shrink so much when they are shuffled
# that their size there says little about the memory they take.
TASK_ROWS = 250_000


def _is_header(line: Column) -> Column:
    return line.rlike(EXPORT_HEADER)


def _sender_struct(line: Column) -> Column:
    """What is carried down from a header line: its sender, as a struct, so that a header
    without '-' still counts."""
    return F.struct(header_sender(line).alias("sender"))


def _file_key(lines: DataFrame, rules: Rules) -> DataFrame:
    """Add the sort keys of the sender fill: a 64-bit hash of the file name first, so
    sorts compare numbers rather than long path strings, then the chunk of the line."""
    return lines.withColumn("_fid", F.xxhash64("source")).withColumn(
        "_chunk", F.expr(f"line_no div {int(rules.sender_chunk)}")
    )


def write_marked(rows: DataFrame) -> DataFrame:
    """`rows` written to the shared folder: the steps after it read them more than once, and
    the chat text is scanned only once."""
    return write_table(rows, new_scratch_dir(rows.sparkSession, "marked-lines"), compression="zstd")


def tasks_for(rows: DataFrame) -> int:
    """The number of tasks to deal out written `rows` to, so that each sorts about `TASK_ROWS`."""
    return rows.count() // TASK_ROWS + 1


def fill_headers(marked: DataFrame, rules: Rules) -> DataFrame:
    """Replace `_hdr` of written rows, which hold every header row of their files, by `header`:
    the struct of the last header at or above each row within its source, NULL before the
    first header.

    The in-chunk window sorts at most `rules.sender_chunk` lines per group, and the number of
    tasks grows with the rows, so the memory of one task does not. The last header line of each
    chunk is found map-side (one row per chunk and task); only that small table moves again, to
    look up the header that a chunk takes over from the earlier ones of its file. That header goes
    into the chunk as a row above its first line, so that every row is shuffled once."""
    keyed = _file_key(marked, rules)
    headers = F.max(F.when(F.col("_hdr").isNotNull(), F.col("line_no")))
    chunks = write_marked(keyed.groupBy("_fid", "source", "_chunk").agg(headers.alias("_last")))
    earlier = Window.partitionBy("_fid", "source").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    above = chunks.withColumn("_above", F.max("_last").over(earlier)).where("_above is not null")
    header = marked.where("_hdr is not null").select("source", F.col("line_no").alias("_above"), "_hdr")
    carry = above.join(header, ["source", "_above"]).groupBy("_fid", "source", "_chunk").agg(F.max("_hdr").alias("_hdr"))
    rows = keyed.withColumn("_own", F.lit(True)).unionByName(carry, allowMissingColumns=True)
    in_chunk = Window.partitionBy("_fid", "source", "_chunk").orderBy(F.col("line_no").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    dealt = rows.repartition(tasks_for(marked), "_fid", "source", "_chunk")
    filled = dealt.withColumn("header", F.last("_hdr", ignorenulls=True).over(in_chunk))
    return filled.where("_own").drop("_fid", "_chunk", "_own", "_hdr")


def attribute_senders(chat_lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every export line with the sender of the nearest header at or above it in its file.

    A header starts with 'd/m/yy, ' (a four-digit year or a leading byte-order mark is no
    header). Its sender is the text between the first and second '-', cut at ':' and
    stripped, so 'Ana-Lu B' reads 'Ana' and a system line keeps its whole text. Lines
    before the first header get NULL. Columns: league_id, source, line_no, sender.
    """
    header = F.when(_is_header(F.col("line")), _sender_struct(F.col("line")))
    marked = write_marked(chat_lines.select("league_id", "source", "line_no", header.alias("_hdr")))
    return fill_headers(marked, rules).select("league_id", "source", "line_no", "header.sender")


def marked_lines(
    chat_lines: DataFrame,
    rules: Rules,
    header: Callable[[Column], Column] = _sender_struct,
    every_line: dict[str, Column] | None = None,
) -> DataFrame:
    """Header lines and keyword lines, with the struct `header` makes of a header line in `_hdr`
    and the text of keyword lines in `_text`. With `every_line`, further columns by name, all
    lines are kept. Only cheap tests run here, at the scan; the result pattern runs after the
    sender shuffle, where the work is spread over all partitions."""
    candidate = mentions_keyword(F.col("line"), rules)
    marked = chat_lines.select(
        "league_id",
        "source",
        "line_no",
        "line",
        _is_header(F.col("line")).alias("_is_hdr"),
        candidate.alias("_cand"),
        *[column.alias(name) for name, column in (every_line or {}).items()],
    ).where(F.col("_is_hdr") | F.col("_cand") | F.lit(every_line is not None))
    return marked.select(
        "league_id",
        "source",
        "line_no",
        F.when(F.col("_is_hdr"), header(F.col("line"))).alias("_hdr"),
        F.when(F.col("_cand"), F.col("line")).alias("_text"),
        *(every_line or {}),
    )


def _with_groups(df: DataFrame, rules: Rules) -> DataFrame:
    """Read the digit run, puzzle number and guesses back out of the matched text."""
    anchored = anchored_result_pattern(rules)
    return df.withColumn("_run", F.regexp_extract("_match", anchored, 1)).select(
        "*",
        puzzle_number(F.col("_run")).alias("puzzle"),
        F.regexp_extract("_match", anchored, 2).alias("score_raw"),
    )


def first_match(text: Column, rules: Rules) -> Column:
    """Generator of the leftmost result match of `text`: one row, or none without a match.
    As a generator the pattern runs once per text and no filter is pushed below it that
    would run the pattern again."""
    return F.explode(F.slice(F.regexp_extract_all(text, F.lit(result_pattern(rules)), 0), 1, 1))


def matches_with_headers(marked: DataFrame, rules: Rules) -> DataFrame:
    """Every result match in written `marked_lines`, readable or not (puzzle NULL), with the
    struct of the nearest header at or above it in `header`."""
    matched = fill_headers(marked, rules).select("*", first_match(F.col("_text"), rules).alias("_match"))
    return _with_groups(matched, rules)


def _results_with_runs(chat_lines: DataFrame, rules: Rules) -> DataFrame:
    return matches_with_headers(write_marked(marked_lines(chat_lines, rules)), rules)


def export_matches(chat_lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every export line with a result match, readable or not, in one pass: league_id,
    source, line_no, line, player, puzzle (NULL when not an integer) and score_raw.
    `results_of_matches` and `rejects_of_matches` split it into the two outputs."""
    return _results_with_runs(chat_lines, rules).select(
        "league_id",
        "source",
        "line_no",
        F.col("_text").alias("line"),
        F.col("header.sender").alias("player"),
        "puzzle",
        "score_raw",
    )


def results_of_matches(matches: DataFrame) -> DataFrame:
    """The readable results of `export_matches`, as `extract_export_results` gives them."""
    return matches.where(F.col("puzzle").isNotNull()).select(
        "league_id", "source", "line_no", "player", "puzzle", "score_raw"
    )


def rejects_of_matches(matches: DataFrame) -> DataFrame:
    """The unreadable matches of `export_matches`, as `extraction_rejects` gives them."""
    return matches.where(F.col("puzzle").isNull()).select("league_id", "source", "line_no", "line")


def extract_export_results(chat_lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every posted result in the export lines: the leftmost match of the result pattern
    on a line, with the line's sender (NULL before any header), the puzzle number without
    commas and the guesses as written. Reposts and overlapping exports all stay.
    Lines whose number is not an integer go to `extraction_rejects`.
    Columns: league_id, source, line_no, player, puzzle, score_raw.
    """
    return _results_with_runs(chat_lines, rules).where(F.col("puzzle").isNotNull()).select(
        "league_id",
        "source",
        "line_no",
        F.col("header.sender").alias("player"),
        "puzzle",
        "score_raw",
    )


def extraction_rejects(chat_lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Export lines whose first result match holds a puzzle number that is not an integer
    (such as 'Wordle 1 681 3/6'), kept for inspection. Columns: league_id, source, line_no, line."""
    candidate = chat_lines.where(mentions_keyword(F.col("line"), rules)).select(
        "league_id", "source", "line_no", "line", first_match(F.col("line"), rules).alias("_match")
    )
    matched = _with_groups(candidate, rules)
    return matched.where(F.col("puzzle").isNull()).select("league_id", "source", "line_no", "line")


def filter_messages(messages: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Live deliveries whose text mentions the keyword in any letter case, text stripped of
    outer white space. Redeliveries and repeated rows stay."""
    return messages.where(mentions_keyword(F.col("text"), rules)).select(
        "seq", "league_id", "received_at", "header", ustrip(F.col("text")).alias("text")
    )


def _parsed_messages(filtered: DataFrame, rules: Rules) -> DataFrame:
    matched = filtered.select("*", first_match(F.col("text"), rules).alias("_match"))
    return _with_groups(matched, rules)


def message_matches(filtered: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every filtered message, in one pass of the result pattern: its own columns, matched (whether
    it holds a result, readable or not), puzzle (NULL when not an integer) and score_raw.
    `results_of_messages` and `rejects_of_messages` split it into the two outputs."""
    first = F.get(F.regexp_extract_all("text", F.lit(result_pattern(rules)), 0), F.lit(0))
    # Exploded, so that the pattern runs once for all the columns taken from its match.
    matched = filtered.select("*", F.explode(F.array(first)).alias("_match"))
    return _with_groups(matched, rules).select(
        *filtered.columns, F.col("_match").isNotNull().alias("matched"), "puzzle", "score_raw"
    )


def results_of_messages(matches: DataFrame) -> DataFrame:
    """The readable results of `message_matches`, as `parse_message_results` gives them."""
    return matches.where(F.col("puzzle").isNotNull()).select(
        "seq",
        "league_id",
        "received_at",
        live_sender(F.col("header")).alias("player"),
        "puzzle",
        "score_raw",
    )


def rejects_of_messages(matches: DataFrame) -> DataFrame:
    """The unreadable matches of `message_matches`, as `parse_message_rejects` gives them."""
    return matches.where(F.col("matched") & F.col("puzzle").isNull()).select(
        "seq", "league_id", "received_at", "header", "text"
    )


def parse_message_results(filtered: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Results of already filtered (trimmed) messages: leftmost match in the text, which may
    span lines, and the sender from the header or 'Unknown'."""
    return results_of_messages(_parsed_messages(filtered, rules))


def parse_message_rejects(filtered: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Filtered messages whose result match holds a puzzle number that is not an integer."""
    return rejects_of_messages(_parsed_messages(filtered, rules).withColumn("matched", F.lit(True)))


def extract_message_results(messages: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Puzzle result and sender of each live delivery that posts one.
    Columns: seq, league_id, received_at, player, puzzle, score_raw."""
    return parse_message_results(filter_messages(messages, rules), rules)


def message_rejects(messages: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Live deliveries whose result match holds an unreadable puzzle number."""
    return parse_message_rejects(filter_messages(messages, rules), rules)
