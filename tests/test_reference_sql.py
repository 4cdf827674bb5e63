"""Every batch job against its reference SQL, run in DuckDB over the same tables."""

from __future__ import annotations

import duckdb
import pytest

from puzzle_league.operators import audits_sql, extract_sql, history_sql, live_sql, merge_sql, panel_sql, quality_sql, reports_sql, squares_sql, standings_sql
from puzzle_league.plans import batch_sql
from puzzle_league.plans import table_jobs as jobs
from puzzle_league.schemas import TABLES

from .conftest import bag

CASES = {
    "check_result_squares": (jobs.check_result_squares, squares_sql.CHECK_RESULT_SQUARES_SQL),
    "merge_chat_exports": (jobs.merge_chat_exports, history_sql.MERGE_CHAT_EXPORTS_SQL),
    "recover_results": (jobs.recover_results, history_sql.RECOVER_RESULTS_SQL),
    "match_player_names": (jobs.match_player_names, history_sql.MATCH_PLAYER_NAMES_SQL),
    "difficulty_adjusted_scores": (jobs.difficulty_adjusted_scores, history_sql.DIFFICULTY_ADJUSTED_SCORES_SQL),
    "combined_standings": (jobs.combined_standings, history_sql.COMBINED_STANDINGS_SQL),
    "restate_standings": (jobs.restate_standings, batch_sql.RESTATE_STANDINGS_SQL),
    "live_standings": (jobs.live_standings, batch_sql.LIVE_STANDINGS_SQL),
    "late_results": (jobs.late_results, audits_sql.LATE_RESULTS_SQL),
    "player_name_collisions": (jobs.player_name_collisions, audits_sql.PLAYER_NAME_COLLISIONS_SQL),
    "export_file_audit": (jobs.export_file_audit, audits_sql.EXPORT_FILE_AUDIT_SQL),
    "live_export_agreement": (jobs.live_export_agreement, audits_sql.LIVE_EXPORT_AGREEMENT_SQL),
    "correct_scores": (jobs.correct_scores, merge_sql.CORRECT_SCORES_SQL),
    "attribute_senders": (jobs.attribute_senders, extract_sql.ATTRIBUTE_SENDERS_SQL),
    "extract_export_results": (jobs.extract_export_results, extract_sql.EXTRACT_EXPORT_RESULTS_SQL),
    "extraction_rejects": (jobs.extraction_rejects, extract_sql.EXTRACTION_REJECTS_SQL),
    "filter_messages": (jobs.filter_messages, extract_sql.FILTER_MESSAGES_SQL),
    "extract_message_results": (jobs.extract_message_results, extract_sql.EXTRACT_MESSAGE_RESULTS_SQL),
    "message_rejects": (jobs.message_rejects, extract_sql.MESSAGE_REJECTS_SQL),
    "normalize_scores": (jobs.normalize_scores, panel_sql.NORMALIZE_SCORES_SQL),
    "assign_weeks": (jobs.assign_weeks, panel_sql.ASSIGN_WEEKS_SQL),
    "densify_scores": (jobs.densify_scores, panel_sql.DENSIFY_SCORES_SQL),
    "penalize_missed": (jobs.penalize_missed, panel_sql.PENALIZE_MISSED_SQL),
    "grid_spans": (jobs.grid_spans, panel_sql.GRID_SPANS_SQL),
    "missed_days": (jobs.missed_days, panel_sql.MISSED_DAYS_SQL),
    "observed_weeks": (jobs.observed_weeks, standings_sql.OBSERVED_WEEKS_SQL),
    "weekly_scores": (jobs.weekly_scores, standings_sql.WEEKLY_SCORES_SQL),
    "total_scores": (jobs.total_scores, standings_sql.TOTAL_SCORES_SQL),
    "rank_weeks": (jobs.rank_weeks, standings_sql.RANK_WEEKS_SQL),
    "running_standings": (jobs.running_standings, standings_sql.RUNNING_STANDINGS_SQL),
    "latest_per_player": (jobs.latest_per_player, standings_sql.LATEST_PER_PLAYER_SQL),
    "current_standings": (jobs.current_standings, standings_sql.CURRENT_STANDINGS_SQL),
    "progress_series": (jobs.progress_series, standings_sql.PROGRESS_SERIES_SQL),
    "league_current_leaders": (jobs.league_current_leaders, standings_sql.LEAGUE_CURRENT_LEADERS_SQL),
    "weekly_winners": (jobs.weekly_winners, standings_sql.WEEKLY_WINNERS_SQL),
    "standings_history": (jobs.standings_history, standings_sql.STANDINGS_HISTORY_SQL),
    "scan_scores": (jobs.scan_scores, standings_sql.SCAN_SCORES_SQL),
    "scan_standings": (jobs.scan_standings, standings_sql.SCAN_STANDINGS_SQL),
    "average_leaderboard": (jobs.average_leaderboard, reports_sql.AVERAGE_LEADERBOARD_SQL),
    "weekly_report": (jobs.weekly_report, reports_sql.WEEKLY_REPORT_SQL),
    "overall_report": (jobs.overall_report, reports_sql.OVERALL_REPORT_SQL),
    "weekly_report_history": (jobs.weekly_report_history, reports_sql.WEEKLY_REPORT_HISTORY_SQL),
    "overall_report_history": (jobs.overall_report_history, reports_sql.OVERALL_REPORT_HISTORY_SQL),
    "medal_report": (jobs.medal_report, reports_sql.MEDAL_REPORT_SQL),
    "progress_summary": (jobs.progress_summary, reports_sql.PROGRESS_SUMMARY_SQL),
    "upsert_scores": (jobs.upsert_scores, live_sql.UPSERT_SCORES_SQL),
    "merge_missing_scores": (jobs.merge_missing_scores, merge_sql.MERGE_MISSING_SCORES_SQL),
    "merge_audit": (jobs.merge_audit, merge_sql.MERGE_AUDIT_SQL),
    "upsert_standings": (jobs.upsert_standings, merge_sql.UPSERT_STANDINGS_SQL),
    "write_weekly_partitions": (jobs.write_weekly_partitions, merge_sql.WRITE_WEEKLY_PARTITIONS_SQL),
    "ingest_export_scores": (jobs.ingest_export_scores, batch_sql.INGEST_EXPORT_SCORES_SQL),
    "export_to_standings": (jobs.export_to_standings, batch_sql.EXPORT_TO_STANDINGS_SQL),
    "sequential_export_merge": (jobs.sequential_export_merge, batch_sql.SEQUENTIAL_EXPORT_MERGE_SQL),
    "latest_week_reports": (jobs.latest_week_reports, batch_sql.LATEST_WEEK_REPORTS_SQL),
    "score_conflicts": (jobs.score_conflicts, quality_sql.SCORE_CONFLICTS_SQL),
    "weekly_activity": (jobs.weekly_activity, quality_sql.WEEKLY_ACTIVITY_SQL),
    "player_streaks": (jobs.player_streaks, quality_sql.PLAYER_STREAKS_SQL),
}


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{tables_dir}/{name}.parquet'")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    path = f"{data_root.rstrip('/')}/{request.param}"
    return path, duck(path)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, tables, name):
    path, con = tables
    job, sql = CASES[name]
    got = job(spark, path)
    result = con.execute(sql)
    assert got.columns == [c[0] for c in result.description]
    assert bag(got.collect()) == bag(result.fetchall())


def test_results_do_not_depend_on_partitioning(spark, data_root):
    path = f"{data_root}/sf0.001"
    first = bag(jobs.export_to_standings(spark, path).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        again = bag(jobs.export_to_standings(spark, path).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert first == again
