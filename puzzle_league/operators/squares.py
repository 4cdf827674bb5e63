"""The coloured squares below a posted result, checked against its score."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from puzzle_league.operators.extract import fill_headers, marked_lines, matches_with_headers, write_marked
from puzzle_league.rules import DEFAULT_RULES, Rules

# Five squares a guess: right place (green or orange), wrong place (yellow or blue), absent
# (black or white).
SQUARES = {"G": "\U0001f7e9\U0001f7e7", "Y": "\U0001f7e8\U0001f7e6", "-": "⬛⬜"}
SOLVED = "GGGGG"


def _letters(line: Column) -> Column:
    """A square line as letters such as 'G-Y--', NULL for other lines."""
    for letter, squares in SQUARES.items():
        line = F.regexp_replace(line, f"[{squares}]", letter)
    return line


def _guess(line: Column) -> Column:
    bare = F.regexp_replace(line, r"(?U)[\s\x{FE0F}]", "")
    return F.when(bare.rlike(f"^[{''.join(SQUARES.values())}]{{5}}$"), _letters(bare))


def _keeps_greens(guesses: Column) -> Column:
    """Whether every place that is right in a guess stays right in the next one."""
    places = lambda before, after: F.forall(
        F.array(*[F.lit(i) for i in range(1, 6)]),
        lambda i: (F.substr(before, i, F.lit(1)) != "G") | (F.substr(after, i, F.lit(1)) == "G"),
    )
    pairs = F.zip_with(F.slice(guesses, 1, F.size(guesses) - 1), F.slice(guesses, 2, F.size(guesses)), places)
    return F.forall(pairs, lambda kept: kept)


def check_result_squares(chat_lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every export result with the guesses shown below it, and whether they bear out its score
    (`score_ok`) and, where a '*' claims it, hard mode (`hard_ok`).

    The guesses are the unbroken run of square lines that starts on the first line below the
    result that is not blank. A square line finds its result as a line finds its header: it is
    the nearest line above that is neither blank nor squares. The chat text is scanned once."""
    squares = {"guess": _guess(F.col("line")), "blank": F.col("line").rlike(r"(?U)^\s*$")}
    marked = write_marked(marked_lines(chat_lines, rules, every_line=squares))
    results = matches_with_headers(marked.where("_hdr is not null or _text is not null").drop("guess", "blank"), rules)
    after = F.substr("_text", F.instr(F.col("_text"), F.col("_match")) + F.length("_match"), F.lit(1))
    results = results.where("puzzle is not null").withColumn("_hard", after == "*")

    anchored = marked.where("not blank").select(
        "league_id", "source", "line_no", "guess", F.when(F.col("guess").isNull(), F.struct("line_no")).alias("_hdr")
    )
    below = fill_headers(anchored, rules).where("guess is not null and header is not null")
    runs = below.groupBy("source", F.col("header.line_no").alias("line_no")).agg(
        F.array_sort(F.collect_list(F.struct(F.col("line_no").alias("at"), "guess"))).alias("_shown")
    )
    unbroken = F.filter("_shown", lambda x, i: x["at"] == F.get("_shown", F.lit(0))["at"] + i)
    guesses = F.coalesce(F.transform(unbroken, lambda x: x["guess"]), F.array().cast("array<string>"))
    checked = results.join(runs, ["source", "line_no"], "left").withColumn("guesses", guesses)
    n, solved = F.size("guesses"), F.array_position("guesses", SOLVED)
    failed = F.upper("score_raw") == "X"
    score_ok = F.when(failed, (n == rules.max_guesses) & (solved == 0)).otherwise(
        (n == F.col("score_raw").try_cast("int")) & (solved == n))
    return checked.select(
        "league_id", "source", "line_no", F.col("header.sender").alias("player"), "puzzle", "score_raw", "guesses",
        F.when(n > 0, score_ok).alias("score_ok"),
        F.when((n > 0) & F.col("_hard"), _keeps_greens(F.col("guesses"))).alias("hard_ok"),
    )
