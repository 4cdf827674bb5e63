"""Batch runs over all leagues at once: chat exports to merged scores and standings.

Every run writes its outputs into its own folder (`out_dir`), never over its inputs.
Written tables are read back, which also cuts the lineage of the steps that follow.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from puzzle_league.operators.extract import export_matches, extract_export_results, rejects_of_matches, results_of_matches
from puzzle_league.operators.fairness import combined_scores, usable_live_scores
from puzzle_league.operators.history import posted_scores
from puzzle_league.operators.merge import merge_audit, merge_missing_scores, upsert_standings
from puzzle_league.operators.panel import clean_export_results, normalize_scores, penalized_panel, posted_results
from puzzle_league.operators.reports import current_reports
from puzzle_league.operators.restate import changed_standings, corrected_beside_old, standings_beside_old
from puzzle_league.operators.standings import current_standings, rank_weeks, running_standings, standings_from_scores, weekly_scores
from puzzle_league.rules import DEFAULT_RULES, Rules
from puzzle_league.sources.storage import materialize, write_table


def standings_of(scores: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Running standings of a score table, materialized: the upsert and the reports read
    them in two branches each."""
    return materialize(running_standings(rank_weeks(weekly_scores(scores, rules))))


@dataclass(frozen=True)
class IngestOutput:
    """Tables written by an export ingest, each read back from its folder."""

    scores: DataFrame
    audit: DataFrame
    rejects: DataFrame
    results: DataFrame


def ingest_export_scores(
    chat_lines: DataFrame, scores: DataFrame, out_dir: str, rules: Rules = DEFAULT_RULES
) -> IngestOutput:
    """Extract results from all exports, clean each league's grid over all its files,
    and merge the grid into the stored scores (first known score wins).

    Writes `matches` (every line with a result match, extracted in one pass and read
    again by the rejects and by four branches of the grid), `rejects` (lines with an
    unreadable puzzle number), `incoming` (the penalised grid, read by
    both the merge and its audit), `scores` (the merged table) and `audit` (per league
    inserted, updated and existing counts) under `out_dir`."""
    matches = write_table(export_matches(chat_lines, rules), f"{out_dir}/matches")
    rejects = write_table(rejects_of_matches(matches), f"{out_dir}/rejects")
    results = results_of_matches(matches)
    incoming = write_table(clean_export_results(results, rules), f"{out_dir}/incoming")
    merged = write_table(merge_missing_scores(scores, incoming), f"{out_dir}/scores")
    audit = write_table(merge_audit(scores, incoming), f"{out_dir}/audit")
    return IngestOutput(scores=merged, audit=audit, rejects=rejects, results=results)


def export_to_standings(
    chat_lines: DataFrame,
    scores: DataFrame,
    standings: DataFrame,
    out_dir: str,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """The full batch run: ingest the exports into the scores, rank all stored history
    week by week, accumulate standings and upsert them over the stored standings.
    Returns the new standings table written to `<out_dir>/standings`."""
    ingest = ingest_export_scores(chat_lines, scores, out_dir, rules)
    fresh = standings_of(ingest.scores, rules)
    return write_table(upsert_standings(standings, fresh), f"{out_dir}/standings")


def restate_standings(
    chat_lines: DataFrame, scores: DataFrame, out_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """What late and corrected posts change in the past: ingest the exports, replace every score
    somebody posted by the last post, and rank all weeks by the old and the new scores at once.

    Besides the tables of the ingest, writes `corrected_scores` (the merged scores after the
    corrections, each beside its `old_score`) and `standings` (all new standings, beside their
    old values) under `out_dir`. Returns the standings rows that changed, also those of players
    whose own scores did not."""
    ingest = ingest_export_scores(chat_lines, scores, out_dir, rules)
    posted = posted_results(ingest.results, rules)
    corrected = write_table(corrected_beside_old(ingest.scores, posted), f"{out_dir}/corrected_scores")
    return changed_standings(write_table(standings_beside_old(corrected, rules), f"{out_dir}/standings"))


def live_standings(live_scores: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Standings of the live score table alone, its missed days penalised. The table and its
    completed panel are read in several branches each, so both are materialized."""
    panel = penalized_panel(materialize(normalize_scores(live_scores, rules)), rules)
    return standings_from_scores(materialize(panel), rules)


def recover_results(
    chat_lines: DataFrame, history: DataFrame, out_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Every result of a merged chat history, also those the line-by-line extraction loses or
    credits to nobody. Results with an impossible puzzle number are written apart, in
    `<out_dir>/posted_results/possible=false`."""
    found = posted_scores(history, extract_export_results(chat_lines, rules), rules)
    written = write_table(found, f"{out_dir}/posted_results", partition_by=("possible",))
    return written.where("possible").drop("possible")


def combined_standings(
    posted: DataFrame, live_scores: DataFrame, names: DataFrame, scores: DataFrame, out_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Standings of everything known about a league: results recovered from the exports, the live
    table and the stored scores, with missed days penalised up to the latest puzzle of all three.
    Writes `combined_scores` and `live_left_out`, the live rows nobody can be credited with or
    whose puzzle is still to come, under `out_dir`."""
    live, left_out = usable_live_scores(live_scores, rules)
    write_table(left_out, f"{out_dir}/live_left_out")
    known = materialize(combined_scores(posted, live, names, scores))
    return standings_from_scores(write_table(penalized_panel(known, rules), f"{out_dir}/combined_scores"), rules)


def latest_week_reports(
    chat_lines: DataFrame, scores: DataFrame, out_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """End of the batch run: each league's latest-week weekly and all-time report texts
    from the standings of the refreshed score table. Writes `results` and `scores` under
    `out_dir`, without the audit and rejects of a full ingest.
    Columns: league_id, week_start, weekly_report, overall_report."""
    results = write_table(extract_export_results(chat_lines, rules), f"{out_dir}/results")
    merged = write_table(merge_missing_scores(scores, clean_export_results(results, rules)), f"{out_dir}/scores")
    return current_reports(current_standings(standings_of(merged, rules)))


def sequential_export_merge(
    chat_lines: DataFrame, scores: DataFrame, out_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Replay export files one at a time, oldest (lowest source) first per league: each
    file's results are cleaned over that file alone (its own players, span and open last
    puzzle) and merged into the running table. Round r merges the r-th file of every
    league together, so the number of merges is the most files any league has. Each round's
    table is written in two parts: leagues that are done, and leagues with a further file,
    which alone go into the next round. Senders never cross files, so the results of all
    files are extracted once and split by round."""
    order = Window.partitionBy("league_id").orderBy("source")
    files = chat_lines.select("league_id", "source").distinct().select(
        "*", F.row_number().over(order).alias("round"), F.lead("source").over(order).isNull().alias("done")
    )
    files = write_table(files, f"{out_dir}/files")
    results = write_table(
        extract_export_results(chat_lines, rules).join(files.drop("done"), ["league_id", "source"]),
        f"{out_dir}/results",
        partition_by=("round",),
    )
    rounds = files.agg(F.max("round")).first()[0] or 0
    current = scores
    for r in range(1, rounds + 1):
        of_round = F.col("round") == r
        incoming = clean_export_results(results.where(of_round).drop("round"), rules, by=("league_id", "source"))
        merged = merge_missing_scores(current, incoming).join(files.where(of_round).select("league_id", "done"), "league_id", "left")
        table = write_table(
            merged.withColumn("done", F.coalesce("done", F.lit(True))), f"{out_dir}/merged/round={r}", partition_by=("done",)
        )
        current = table.where("not done").drop("done")
    if not rounds:
        return scores
    every_round = scores.sparkSession.read.schema(table.schema.add("round", "integer")).parquet(f"{out_dir}/merged")
    return every_round.where("done").drop("done", "round")
