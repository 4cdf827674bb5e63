"""Every job of the library as a function of (spark, tables_dir).

`tables_dir` is a folder holding the stored tables as `<name>.parquet`: leagues,
chat_lines, export_files, messages, scores, live_scores and standings. Jobs that write take an optional
`out_dir`; by default they write into a fresh folder under the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from puzzle_league.operators import audits, extract, fairness, history, live, merge, panel, quality, reports, scans, squares, standings
from puzzle_league.plans import batch
from puzzle_league.rules import DEFAULT_RULES, Rules
from puzzle_league.schemas import STANDINGS, STANDINGS_COLUMNS
from puzzle_league.sources.storage import materialize, new_run_dir, write_partitions, write_table
from puzzle_league.sources.tables import read_table

# Example bounds of the range reads: the puzzles of the stored export window, and the
# stored standings weeks that lie wholly inside 1576..1610.
SCORE_RANGE = (1635, 1645)
STANDINGS_RANGE = (1576, 1610)


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _export_results(spark: SparkSession, tables_dir: str, rules: Rules) -> DataFrame:
    return extract.extract_export_results(_t(spark, tables_dir, "chat_lines"), rules)


def _grid_input(spark: SparkSession, tables_dir: str, rules: Rules) -> DataFrame:
    """The export results, materialized once: the grid reads them in four branches."""
    return materialize(_export_results(spark, tables_dir, rules))


def _ranked(spark: SparkSession, tables_dir: str, rules: Rules) -> DataFrame:
    """Weekly totals ranked. The rank histogram and the rank join both aggregate the
    scores; the second pass is a partially aggregated scan, cheaper than storing them."""
    return standings.rank_weeks(standings.weekly_scores(_t(spark, tables_dir, "scores"), rules))


def _standings(spark: SparkSession, tables_dir: str, rules: Rules) -> DataFrame:
    return standings.running_standings(_ranked(spark, tables_dir, rules))


def _standings_table(spark: SparkSession, tables_dir: str, rules: Rules) -> DataFrame:
    """The standings, materialized for jobs that read them in several branches (the
    latest week and its rows, the leaders and their minimum)."""
    return materialize(_standings(spark, tables_dir, rules))


# Extraction


def attribute_senders(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every export line with the sender of the nearest header at or above it in its file."""
    return extract.attribute_senders(_t(spark, tables_dir, "chat_lines"), rules)


def extract_export_results(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every result posted in the exports, with sender, puzzle number and raw guesses."""
    return extract.extract_export_results(_t(spark, tables_dir, "chat_lines"), rules)


def extraction_rejects(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Export lines whose first result holds a puzzle number that is not an integer."""
    return extract.extraction_rejects(_t(spark, tables_dir, "chat_lines"), rules)


def filter_messages(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Live deliveries that mention the keyword, text stripped."""
    return extract.filter_messages(_t(spark, tables_dir, "messages"), rules)


def extract_message_results(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Result and sender of every live delivery that posts one."""
    return extract.extract_message_results(_t(spark, tables_dir, "messages"), rules)


def message_rejects(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Live deliveries whose result holds an unreadable puzzle number."""
    return extract.message_rejects(_t(spark, tables_dir, "messages"), rules)


# Score panel


def normalize_scores(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The live scores as numbers: 1..6 as posted, X or x as 7."""
    return panel.normalize_scores(_t(spark, tables_dir, "live_scores"), rules)


def assign_weeks(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every stored score with the Sunday-to-Saturday week of its puzzle."""
    return panel.assign_weeks(_t(spark, tables_dir, "scores"), rules)


def densify_scores(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each league's full player-by-puzzle grid over its export results."""
    return panel.densify_scores(_grid_input(spark, tables_dir, rules), rules)


def penalize_missed(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The grid with missed days set to 7, the league's latest puzzle left open."""
    return panel.clean_export_results(_grid_input(spark, tables_dir, rules), rules)


def grid_spans(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Size of each league's export grid: puzzle span, players and cells."""
    return panel.grid_spans(_export_results(spark, tables_dir, rules), rules)


def missed_days(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per league player, the days penalised for not posting and the days still open."""
    return panel.missed_days(panel.clean_export_results(_grid_input(spark, tables_dir, rules), rules))


# Weekly totals and standings


def observed_weeks(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each league's weeks that hold stored score rows."""
    return standings.observed_weeks(_t(spark, tables_dir, "scores"), rules)


def weekly_scores(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each player's total per league week of the stored scores."""
    return standings.weekly_scores(_t(spark, tables_dir, "scores"), rules)


def total_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's all-time total per league."""
    return standings.total_scores(_t(spark, tables_dir, "scores"))


def rank_weeks(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Weekly totals ranked within their league week, ties sharing the mean position."""
    return _ranked(spark, tables_dir, rules)


def running_standings(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Weekly ranks with each player's running score and rank sums: the standings."""
    return _standings(spark, tables_dir, rules)


def latest_per_player(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each player's own latest standings row, totals named AT_score and AT_rank."""
    return standings.latest_per_player(_standings(spark, tables_dir, rules))


def current_standings(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each league's latest week of standings, in order of overall score."""
    return standings.current_standings(_standings_table(spark, tables_dir, rules))


def progress_series(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each player's week-by-week overall score and overall rank."""
    return standings.progress_series(_standings(spark, tables_dir, rules))


def league_current_leaders(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The players with the lowest overall score in each league's latest week."""
    return standings.league_current_leaders(standings.current_standings(_standings_table(spark, tables_dir, rules)))


def weekly_winners(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The players with the lowest total of each league week."""
    return standings.weekly_winners(materialize(_ranked(spark, tables_dir, rules)))


def standings_history(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The stored standings and the newly computed ones, one after the other."""
    return standings.standings_history(_t(spark, tables_dir, "standings"), _standings(spark, tables_dir, rules))


def average_leaderboard(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Mean posted live score per league player, with positions."""
    return live.average_leaderboard(_t(spark, tables_dir, "live_scores"), rules)


# Reports


def weekly_report(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The weekly score-and-rank text of each league's latest week."""
    return reports.weekly_report(standings.current_standings(_standings_table(spark, tables_dir, rules)))


def overall_report(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The all-time score-and-rank text of each league's latest week."""
    return reports.overall_report(standings.current_standings(_standings_table(spark, tables_dir, rules)))


def weekly_report_history(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The weekly score-and-rank text of every league week."""
    return reports.weekly_report_history(_standings(spark, tables_dir, rules))


def overall_report_history(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The all-time score-and-rank text of every league week."""
    return reports.overall_report_history(_standings(spark, tables_dir, rules))


def medal_report(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each league's live medal board text."""
    board = live.average_leaderboard(_t(spark, tables_dir, "live_scores"), rules)
    return reports.medal_report(_t(spark, tables_dir, "leagues"), board)


def progress_summary(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each league's progress summary texts, by score and by rank."""
    return reports.progress_summary(standings.latest_per_player(_standings(spark, tables_dir, rules)))


# Range reads


def scan_scores(
    spark: SparkSession,
    tables_dir: str,
    lo: int | None = SCORE_RANGE[0],
    hi: int | None = SCORE_RANGE[1],
    n: int | None = None,
) -> DataFrame:
    """Stored scores in a puzzle range, with positions by puzzle and player."""
    return scans.scan_scores(_t(spark, tables_dir, "scores"), lo, hi, n)


def scan_standings(
    spark: SparkSession,
    tables_dir: str,
    week_start: int | None = STANDINGS_RANGE[0],
    week_end: int | None = STANDINGS_RANGE[1],
    n: int | None = None,
) -> DataFrame:
    """Stored standings whose weeks lie inside given bounds, or hold a puzzle."""
    return scans.scan_standings(_t(spark, tables_dir, "standings"), week_start, week_end, n)


# Merges and stores


def _live_incoming(spark: SparkSession, tables_dir: str, rules: Rules) -> DataFrame:
    return live.live_results(_t(spark, tables_dir, "messages"), rules)


def upsert_scores(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The live score table with the live results applied, the last write winning."""
    return live.upsert_scores(_t(spark, tables_dir, "live_scores"), _live_incoming(spark, tables_dir, rules))


def merge_missing_scores(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The stored scores filled with the export results, the first known score winning."""
    incoming = panel.clean_export_results(_grid_input(spark, tables_dir, rules), rules)
    return merge.merge_missing_scores(_t(spark, tables_dir, "scores"), incoming)


def correct_scores(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """The stored scores corrected from the exports, the last posted result winning, written
    as a new table."""
    posted = panel.posted_results(_export_results(spark, tables_dir, rules), rules)
    corrected = merge.correct_scores(_t(spark, tables_dir, "scores"), posted)
    return write_table(corrected, f"{out_dir or new_run_dir(spark, 'correct_scores')}/scores")


def merge_audit(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per league, the export rows the merge inserts, updates or finds filled."""
    incoming = materialize(panel.clean_export_results(_grid_input(spark, tables_dir, rules), rules))
    return merge.merge_audit(_t(spark, tables_dir, "scores"), incoming)


def upsert_standings(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Upsert the standings computed from the stored scores into the stored standings,
    written as a new table version."""
    out = out_dir or new_run_dir(spark, "standings")
    table = merge.upsert_standings(_t(spark, tables_dir, "standings"), _standings_table(spark, tables_dir, rules))
    return write_table(table, f"{out}/standings")


def write_weekly_partitions(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Keep standings in a store partitioned by league and week: load the stored standings
    into it, then write the standings computed from the scores, each written league-week
    replacing its partition. Returns every row in the store afterwards."""
    folder = f"{out_dir or new_run_dir(spark, 'weekly')}/standings_by_week"
    parts = ["league_id", "week_start"]
    write_partitions(_t(spark, tables_dir, "standings"), folder, parts, mode="errorifexists")
    write_partitions(_standings_table(spark, tables_dir, rules), folder, parts)
    return spark.read.schema(STANDINGS).parquet(folder).select(*STANDINGS_COLUMNS)


def ingest_export_scores(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """The batch ingest of all exports into the stored scores (audit and rejects written)."""
    out = out_dir or new_run_dir(spark, "ingest")
    return batch.ingest_export_scores(_t(spark, tables_dir, "chat_lines"), _t(spark, tables_dir, "scores"), out, rules).scores


def export_to_standings(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """The full batch run from exports to the new standings table."""
    out = out_dir or new_run_dir(spark, "export-standings")
    return batch.export_to_standings(
        _t(spark, tables_dir, "chat_lines"), _t(spark, tables_dir, "scores"), _t(spark, tables_dir, "standings"), out, rules
    )


def sequential_export_merge(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """The stored scores after merging the export files one at a time, oldest first."""
    out = out_dir or new_run_dir(spark, "sequential")
    return batch.sequential_export_merge(_t(spark, tables_dir, "chat_lines"), _t(spark, tables_dir, "scores"), out, rules)


def latest_week_reports(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Each league's latest-week report texts after the batch ingest."""
    out = out_dir or new_run_dir(spark, "reports")
    return batch.latest_week_reports(_t(spark, tables_dir, "chat_lines"), _t(spark, tables_dir, "scores"), out, rules)


def restate_standings(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Past standings rows that late and corrected posts change, with their old values."""
    out = out_dir or new_run_dir(spark, "restate")
    return batch.restate_standings(_t(spark, tables_dir, "chat_lines"), _t(spark, tables_dir, "scores"), out, rules)


def live_standings(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Weekly standings from the live bot alone, missed days penalised."""
    return batch.live_standings(upsert_scores(spark, tables_dir, rules), rules)


# Chat history and what it holds


def _history(spark: SparkSession, tables_dir: str, rules: Rules) -> DataFrame:
    """Each league's messages about the game once, with their results."""
    messages = history.result_messages(_t(spark, tables_dir, "chat_lines"), _t(spark, tables_dir, "export_files"), rules)
    return history.merge_chat_exports(messages)


def merge_chat_exports(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """One chat history per league from its overlapping exports, written as a new table."""
    messages = history.exported_messages(_t(spark, tables_dir, "chat_lines"), _t(spark, tables_dir, "export_files"), rules)
    merged = history.merge_chat_exports(messages).withColumn("text", history.message_text()).drop("lines")
    return write_table(merged, f"{out_dir or new_run_dir(spark, 'history')}/messages")


def recover_results(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Every exported result with its whole sender name, posting time and repaired puzzle number."""
    out = out_dir or new_run_dir(spark, "recovered")
    return batch.recover_results(_t(spark, tables_dir, "chat_lines"), _history(spark, tables_dir, rules), out, rules)


def match_player_names(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Live and export names of the same person, by the results that both sources hold."""
    return history.match_player_names(_t(spark, tables_dir, "messages"), extract.write_marked(_history(spark, tables_dir, rules)), rules)


def difficulty_adjusted_scores(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each player's mean score beside what everyone scored on the same puzzles."""
    return fairness.difficulty_adjusted_scores(recover_results(spark, tables_dir, rules=rules))


def combined_standings(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Weekly standings from stored scores, chat exports and the live bot together."""
    out = out_dir or new_run_dir(spark, "combined")
    chat = extract.write_marked(_history(spark, tables_dir, rules))
    posted = batch.recover_results(_t(spark, tables_dir, "chat_lines"), chat, out, rules)
    names = history.match_player_names(_t(spark, tables_dir, "messages"), chat, rules)
    live_table = materialize(upsert_scores(spark, tables_dir, rules))
    return batch.combined_standings(posted, live_table, names, _t(spark, tables_dir, "scores"), out, rules)


def check_result_squares(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every export result with the guesses below it, checked against its score and hard mode."""
    return squares.check_result_squares(_t(spark, tables_dir, "chat_lines"), rules)


# Data quality


def late_results(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Export results posted one or more days after their puzzle's day."""
    return audits.late_results(_t(spark, tables_dir, "chat_lines"), _t(spark, tables_dir, "export_files"), rules)


def player_name_collisions(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Export players who are several people with the same name before the first hyphen."""
    return audits.player_name_collisions(_t(spark, tables_dir, "chat_lines"), rules)


def export_file_audit(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per export file, what the batch run finds in it and what it loses."""
    return audits.export_file_audit(_t(spark, tables_dir, "chat_lines"), rules)


def live_export_agreement(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Live and merged score of every key found in either table, and the results the bot missed."""
    results = _grid_input(spark, tables_dir, rules)
    merged = merge.merge_missing_scores(_t(spark, tables_dir, "scores"), panel.clean_export_results(results, rules))
    return audits.live_export_agreement(upsert_scores(spark, tables_dir, rules), merged, results, rules)



def score_conflicts(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Keys posted with more than one distinct score in the exports."""
    return quality.score_conflicts(_export_results(spark, tables_dir, rules), rules)


def weekly_activity(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per league week of the exports: posting players, posts, keys and failures."""
    return quality.weekly_activity(_export_results(spark, tables_dir, rules), rules)


def player_streaks(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per league player, the longest run of consecutive solved puzzles in the stored scores."""
    return quality.player_streaks(_t(spark, tables_dir, "scores"), rules)
