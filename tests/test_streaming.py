"""The live stream equals the batch result, across micro-batches and a restart."""

from __future__ import annotations

import datetime as dt
import re
import tempfile

from puzzle_league.operators import extract, live, reports
from puzzle_league.schemas import LEAGUES, LIVE_SCORES, MESSAGES
from puzzle_league.streaming.live import (
    LiveJob,
    latest_live_table,
    live_state,
    read_final_reports,
    read_first_deliveries,
    read_results,
    start_live_job,
)

from .conftest import bag, rows_of

T0 = dt.datetime(2026, 1, 10, 8, 0)


def _deliveries():
    """Polls of a made-up chat: redeliveries, an exact repeat, chatter, a reject, late posts."""
    h = "[{}, 10/01/2026] {}: "
    rows = [
        (1, 1, T0, h.format("8:00", "Ann"), "Wordle 1,690 3/6\n\n🟩🟩🟩🟩🟩"),
        (2, 1, T0, h.format("8:01", "Ben"), "wordle was evil"),
        (1, 1, T0 + dt.timedelta(minutes=5), h.format("8:00", "Ann"), "Wordle 1,690 3/6\n\n🟩🟩🟩🟩🟩"),
        (3, 1, T0 + dt.timedelta(minutes=5), None, "Wordle 1690 X/6"),
        (3, 1, T0 + dt.timedelta(minutes=5), None, "Wordle 1690 X/6"),
        (4, 2, T0 + dt.timedelta(minutes=6), h.format("8:06", "Cy"), "Wordle 1 690 2/6"),
        (5, 1, T0 + dt.timedelta(hours=30), h.format("9:00", "Ann"), "  Wordle 1,691 4/6 "),
        (6, 1, T0 + dt.timedelta(hours=31), h.format("9:30", "Ann"), "Wordle 1,690 5/6"),
        (7, 2, T0 + dt.timedelta(hours=31), h.format("8:06", "Cy"), "Wordle 1,690 2/6"),
    ]
    return rows


def test_live_stream_equals_batch(spark):
    folder = tempfile.mkdtemp(prefix="live-")
    day = dt.date(2026, 1, 9)
    spark.createDataFrame([(1, "Ann", 1690, "6", day), (1, "Di", 1689, "2", day)], LIVE_SCORES).write.parquet(f"{folder}/live_scores")
    spark.createDataFrame(
        [(1, "g", dt.datetime(2025, 1, 1)), (2, None, dt.datetime(2025, 1, 1)), (3, "x", dt.datetime(2025, 1, 1))], LEAGUES
    ).write.parquet(f"{folder}/leagues")
    job = LiveJob(
        source=f"{folder}/in",
        out_dir=f"{folder}/out",
        checkpoint=f"{folder}/ckpt",
        live_table=f"{folder}/live_scores",
        leagues=f"{folder}/leagues",
        max_files_per_trigger=1,
        compact_every=2,
    )
    rows = _deliveries()
    chunks = [rows[0:3], rows[3:5], rows[5:7], rows[7:]]
    for phase in (chunks[:2], chunks[2:]):
        for chunk in phase:
            spark.createDataFrame(chunk, MESSAGES).coalesce(1).write.mode("append").parquet(job.source)
        query = start_live_job(spark, job, trigger={"availableNow": True})
        query.awaitTermination()
    all_rows = spark.createDataFrame(rows, MESSAGES)
    assert bag(rows_of(read_first_deliveries(spark, job))) == bag(rows_of(live.dedup_messages(all_rows)))
    assert bag(rows_of(read_results(spark, job))) == bag(rows_of(live.live_results(all_rows)))
    stored = spark.read.schema(LIVE_SCORES).parquet(f"{folder}/live_scores")
    expected_table = live.upsert_scores(stored, live.live_results(all_rows))
    assert bag(rows_of(latest_live_table(spark, job))) == bag(rows_of(expected_table))
    leagues = spark.read.parquet(f"{folder}/leagues")
    expected_reports = reports.medal_report(leagues, live.average_leaderboard(expected_table))
    assert bag(rows_of(read_final_reports(spark, job))) == bag(rows_of(expected_reports))
    emitted = spark.read.parquet(f"{job.out_dir}/reports")
    assert emitted.select("league_id").distinct().count() == 2
    for batch in (0, 2):
        assert spark.read.parquet(f"{job.out_dir}/live/snapshot={batch}").count() > 0
    one = spark.createDataFrame([(1,)], "league_id long")
    state = live_state(spark, job, leagues=one)
    assert re.search(r"PartitionFilters: \[[^\]]*bucket", state._jdf.queryExecution().toString())
    assert bag(rows_of(state.drop("received_at", "seq"))) == bag(rows_of(expected_table.where("league_id = 1")))


def test_table_does_not_depend_on_snapshots(spark):
    """Made-up results that arrive with equal and with late received_at, chatter in between."""
    say = "[9:00, 10/01/2026] Ann: "
    polls = [
        [(9, 1, T0, say, "Wordle 1,690 5/6")],
        [(10, 1, T0, say, "nothing new")],
        [(4, 1, T0, say + " ", "Wordle 1,690 2/6")],
        [(11, 1, T0 - dt.timedelta(hours=1), say, "Wordle 1,690 6/6"), (12, 1, T0, say, "Wordle 1,691 3/6")],
    ]
    for every in (1, 2, 100):
        folder = tempfile.mkdtemp(prefix="live-")
        spark.createDataFrame([(1, "Ann", 1690, "1", dt.date(2026, 1, 9))], LIVE_SCORES).write.parquet(f"{folder}/live_scores")
        job = LiveJob(f"{folder}/in", f"{folder}/out", f"{folder}/ckpt", f"{folder}/live_scores", compact_every=every)
        for poll in polls:
            spark.createDataFrame(poll, MESSAGES).coalesce(1).write.mode("append").parquet(job.source)
            start_live_job(spark, job, trigger={"availableNow": True}).awaitTermination()
        got = rows_of(latest_live_table(spark, job).select("player", "puzzle", "score"), ["puzzle"])
        assert got == [("Ann", 1690, "5"), ("Ann", 1691, "3")]


def test_one_pass_over_messages_gives_results_and_rejects(spark):
    """The deliveries are made up, with chatter and an unreadable puzzle number among them."""
    filtered = extract.filter_messages(spark.createDataFrame(_deliveries(), MESSAGES))
    matches = extract.message_matches(filtered)
    assert bag(rows_of(matches.select(*filtered.columns))) == bag(rows_of(filtered))
    results, rejects = extract.results_of_messages(matches), extract.rejects_of_messages(matches)
    assert bag(rows_of(results)) == bag(rows_of(extract.parse_message_results(filtered)))
    assert bag(rows_of(rejects)) == bag(rows_of(extract.parse_message_rejects(filtered)))
    assert [r.seq for r in rejects.collect()] == [4]
