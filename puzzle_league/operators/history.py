"""One chat history per league out of overlapping exports, and what can be read from it: results
that the line-by-line extraction loses, and which live and export names are the same person."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from puzzle_league.functions.text import UNKNOWN_PLAYER, clock_time, header_date, live_sender, mentions_keyword, result_pattern, score_value, ustrip
from puzzle_league.operators.extract import fill_headers, tasks_for, write_marked
from puzzle_league.rules import DEFAULT_RULES, Rules

# A message header of any export: a byte-order mark at most, day and month in either order, a year
# of two or four digits, and a 12-hour or 24-hour time.
MESSAGE_HEADER = r"(?U)^\x{FEFF}?[0-9]{1,2}/[0-9]{1,2}/(?:[0-9]{4}|[0-9]{2}), [0-9]{1,2}:[0-9]{2}(?:\s[AP]M)? - "

# A live header's time and date, such as "[7:28, 26/01/2026]".
LIVE_TIME = r"^\[([0-9]{1,2}):([0-9]{2}), ([0-9]{2}/[0-9]{2}/[0-9]{4})\]"


def _posted_at(head: Column, numbers: Column, date_order: Column) -> Column:
    """The minute that the text of a message header states, out of the `numbers` in it. NULL
    without a header, and for a date or time that does not exist."""
    number = lambda i: numbers[i].try_cast("int")
    month = F.when(date_order == "MDY", number(0)).when(date_order == "DMY", number(1))
    day = F.when(date_order == "MDY", number(1)).when(date_order == "DMY", number(0))
    year = number(2) + F.when(F.length(numbers[2]) == 2, 2000).otherwise(0)
    noon = F.when(head.contains("PM"), 12).otherwise(0)
    hour = F.when(~head.rlike("[AP]M"), number(3)).when(number(3).between(1, 12), number(3) % 12 + noon)
    return F.try_make_timestamp_ntz(year, month, day, hour, number(4), F.lit(0))


PIECES = """league_id long, source string, line_no long, posted_at timestamp_ntz, sender string,
    lines array<struct<line_no: long, line: string>>, whole boolean"""


def _joining_lines(marked: str | None = None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The function that joins lines lying one after the other into pieces of messages. A piece is
    `whole` if it starts with its header and the line below it is the next header: no other line
    belongs to it. Given the name of a boolean column, whole messages in which no line is `marked`
    are left out. Being made here, it reaches executors that lack this package."""

    def pieces(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            above, below = batch.slice(0, batch.num_rows - 1), batch.slice(1)
            next_line = pc.equal(pc.add(above["line_no"], 1), below["line_no"])
            same_file = pc.and_(pc.equal(above["source"], below["source"]), pc.equal(above["league_id"], below["league_id"]))
            follows = np.append(False, pc.fill_null(pc.and_(next_line, same_file), False).to_numpy(zero_copy_only=False))
            header = batch["posted_at"].is_valid().to_numpy(zero_copy_only=False)
            starts = np.flatnonzero(header | ~follows)
            ended = np.append((header & follows)[starts[1:]], False)
            lines = pa.StructArray.from_arrays([batch["line_no"], batch["line"]], ["line_no", "line"])
            first = batch.select(["league_id", "source", "line_no", "posted_at", "sender"]).take(pa.array(starts))
            whole = header[starts] & ended
            joined = pa.RecordBatch.from_arrays(
                [*first.columns, pa.ListArray.from_arrays(pa.array(np.append(starts, batch.num_rows), pa.int32()), lines), pa.array(whole)],
                [*first.schema.names, "lines", "whole"],
            )
            if marked:
                joined = joined.filter(pa.array(~whole | np.logical_or.reduceat(batch[marked].to_numpy(zero_copy_only=False), starts)))
            yield joined

    return pieces


def exported_messages(
    chat_lines: DataFrame, export_files: DataFrame, rules: Rules = DEFAULT_RULES, about_game: bool = False
) -> DataFrame:
    """Every message of every export: league_id, source, line_no (of its header), posted_at,
    sender and `lines`, the text of the header line and the lines below it as (line_no, line).
    Lines above a file's first header and files that `export_files` lacks are left out. With
    `about_game`, so are messages that do not mention the game keyword.

    Most lines of a message are read together and joined where they are read. Only messages
    that are cut there, in whatever order the lines are stored, are put together by a shuffle."""
    files = export_files.select("source", "date_order").distinct()
    headed = chat_lines.join(files, "source").withColumn("_head", F.regexp_extract("line", MESSAGE_HEADER, 0))
    read = headed.withColumn("_numbers", F.when(F.col("_head") != "", F.split(F.btrim("_head", F.lit("\ufeff")), "[^0-9]+")))
    dated = read.withColumn("posted_at", _posted_at(F.col("_head"), F.col("_numbers"), F.col("date_order")))
    rest = F.substr("line", F.length("_head") + 1)
    colon = F.instr(rest, ":")
    sender = F.when(colon > 0, ustrip(F.substring_index(rest, ":", 1)))
    space = F.when(F.substr(rest, colon + 1, F.lit(1)) == " ", 1).otherwise(0)
    text = F.when(colon > 0, F.substr(rest, colon + 1 + space)).otherwise(rest)
    header = F.col("posted_at").isNotNull()
    body = dated.select(
        "league_id", "source", "line_no", F.when(header, text).otherwise(F.col("line")).alias("line"),
        "posted_at", F.when(header, sender).alias("sender"),
    )
    if about_game:
        body = body.withColumn("_game", F.coalesce(mentions_keyword(F.col("line"), rules), F.lit(False)))
    pieces = write_marked(body.mapInArrow(_joining_lines("_game" if about_game else None), PIECES))
    start = F.when(F.col("posted_at").isNotNull(), F.struct("line_no", "posted_at", "sender"))
    cut = fill_headers(pieces.where("not whole").select("league_id", "source", "line_no", "lines", start.alias("_hdr")), rules)
    joined = cut.where("header is not null").groupBy("league_id", "source", "header").agg(
        F.array_sort(F.flatten(F.collect_list("lines"))).alias("lines")
    ).select("league_id", "source", "header.line_no", "header.posted_at", "header.sender", "lines")
    if about_game:
        joined = joined.where(F.exists("lines", lambda x: mentions_keyword(x["line"], rules)))
    return pieces.where("whole").drop("whole").unionByName(joined)


def message_text() -> Column:
    """A message's whole text, from its `lines`."""
    return F.array_join(F.col("lines.line"), "\n")


def _digest(text: Column) -> Column:
    """A key of 16 bytes that stands for `text` where only equality counts."""
    return F.substring(F.unhex(F.sha2(text, 256)), 1, 16)


def _with_text_keys(messages: DataFrame) -> DataFrame:
    """`messages` with two keys that stand for their texts: `text_key` for the text without outer
    white space, and `outer_key` for the whole text where it has some. Both are kept if present."""
    if "text_key" in messages.columns:
        return messages
    text = message_text()
    outer = F.when(F.length(text) > F.length(ustrip(text)), _digest(text))
    return messages.withColumns({"text_key": _digest(ustrip(text)), "outer_key": outer})


def _posted_pattern(rules: Rules) -> str:
    """The result pattern, with full stops among the puzzle number's digits as well."""
    return result_pattern(rules).replace(r"[\d,\s]", r"[\d,.\s]")


def result_messages(chat_lines: DataFrame, export_files: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The `exported_messages` about the game, for steps that only read results: `lines` holds
    just the lines with a result, and keys stand for the whole text. Copies of a message are all
    about the game or none is, so `merge_chat_exports` keeps the same ones as among all messages."""
    messages = _with_text_keys(exported_messages(chat_lines, export_files, rules, about_game=True))
    return messages.withColumn("lines", F.filter("lines", lambda x: x["line"].rlike(_posted_pattern(rules))))


def merge_chat_exports(messages: DataFrame) -> DataFrame:
    """The `exported_messages` of each league once. Exports overlap, and a message may be sent twice
    in a minute: of the messages equal in league, posted_at, sender and text, those in the file
    that holds most of them stay, in the smallest source on ties."""
    same = ["text_key", "outer_key", "league_id", "posted_at", "sender"]
    dealt = _with_text_keys(messages).repartition(tasks_for(messages), *same)
    held = dealt.withColumn("_held", F.count(F.lit(1)).over(Window.partitionBy(*same, "source")))
    best = F.min(F.struct(-F.col("_held"), "source")).over(Window.partitionBy(*same))
    return held.withColumn("_best", best["source"]).where("source = _best").select(*messages.columns)


def posted_scores(history: DataFrame, results: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every result in a merged history, with its whole sender name, posting time and puzzle
    number, whatever stands between the number's digits. `recovered` marks results that the
    line-by-line extraction (`results`) lacks or has no player for. `possible` is false where the
    puzzle's day lies more than one day after the posting, which only a mistyped number does."""
    pattern = _posted_pattern(rules)
    lines = history.where("sender is not null").select("league_id", "source", "posted_at", F.col("sender").alias("player"), F.inline("lines"))
    found = lines.where(F.col("line").rlike(pattern)).select(
        "league_id", "source", "line_no", "posted_at", "player",
        F.regexp_replace(F.regexp_extract("line", pattern, 1), "[^0-9]", "").try_cast("bigint").alias("puzzle"),
        score_value(F.regexp_extract("line", pattern, 2), rules).alias("score"),
    ).where("puzzle is not null")
    known = results.where("player is not null").select("source", "line_no", F.lit(True).alias("_known"))
    days_ahead = F.col("puzzle") - F.date_diff("posted_at", F.lit(rules.day_zero))
    return found.join(known, ["source", "line_no"], "left").select(
        *found.columns, F.col("_known").isNull().alias("recovered"), (days_ahead <= 1).alias("possible")
    )


def match_player_names(messages: DataFrame, history: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Which live name and which export name are the same person, by the results that both sources
    hold: per league, live_name and export_name the number of distinct messages with the same
    minute and text. Only the export names that share most with a live name are listed."""
    pattern = result_pattern(rules)
    part = lambda n: F.regexp_extract("header", LIVE_TIME, n)
    minute = F.when(F.col("header").rlike(LIVE_TIME), clock_time(header_date(part(3), F.lit("DMY")), part(1), part(2), F.lit("")))
    text = ustrip(F.col("text"))
    live = messages.where(text.rlike(pattern)).select(
        "league_id", minute.alias("posted_at"), _digest(text).alias("text_key"), live_sender(F.col("header")).alias("live_name")
    ).where((F.col("live_name") != UNKNOWN_PLAYER) & F.col("posted_at").isNotNull())
    exported = _with_text_keys(history.where("sender is not null")).select(
        "league_id", "posted_at", "text_key", F.col("sender").alias("export_name")
    )
    message = ["league_id", "posted_at", "text_key"]
    tasks = tasks_for(history)
    dealt = lambda side: side.repartition(tasks, *message).distinct()
    shared = dealt(live).join(dealt(exported), message)
    pairs = shared.groupBy("league_id", "live_name", "export_name").agg(F.count(F.lit(1)).alias("shared"))
    most = F.max("shared").over(Window.partitionBy("league_id", "live_name"))
    return pairs.withColumn("_most", most).where("shared = _most").drop("_most")
