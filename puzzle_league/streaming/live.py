"""The live bot as one checkpointed Structured Streaming query.

Messages arrive as files of deliveries (a folder a poller appends to). The query keeps the
keyword messages and groups them by (league_id, header, text) in a streaming aggregation
whose state lives in the checkpoint, so repeats are recognised across micro-batches and
restarts. The aggregate keeps the first delivery (least received_at, then seq) and the
micro-batch in which each key was first seen; a key is new in a micro-batch exactly when
that batch is its first one. Update mode hands those rows to a foreachBatch sink, which:

  * writes the new first deliveries to `first/batch_id=<n>`;
  * parses them, writing results to `results/batch_id=<n>` and unreadable puzzle numbers
    to `rejects/batch_id=<n>`;
  * optionally writes the live score table's change of this micro-batch: the last
    result per (league_id, player, puzzle), as posted and stamped with its UTC day, to
    `live/delta/batch_id=<n>`; with the first such change, and after every `compact_every`
    further ones, the whole table is also written as `live/snapshot=<n>`, its leagues dealt
    over `buckets` folders;
  * optionally writes the medal reports of the leagues that changed to
    `reports/batch_id=<n>`.

The live table is the latest complete snapshot (or the initial table) with the later
deltas applied, the last write by (received_at, seq) winning, so a micro-batch writes
in proportion to its own results. Snapshots keep (received_at, seq) of every row, so the
table is the same whenever they are written. The reports aggregate only the changed leagues
and read only the snapshot folders that hold them.
Every write of micro-batch n goes to a folder named by n and is overwritten on retry, so
a retried or resumed batch gives the same files. The deduplication state grows with the
distinct messages, as the bot's set of processed messages does.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from puzzle_league.operators.extract import filter_messages, message_matches, rejects_of_messages, results_of_messages
from puzzle_league.operators.live import MESSAGE_KEY, average_leaderboard, utc_date
from puzzle_league.operators.reports import medal_report
from puzzle_league.rules import DEFAULT_RULES, Rules
from puzzle_league.schemas import LIVE_SCORES, MESSAGES
from puzzle_league.sources.storage import committed_versions, path_exists

POLL_INTERVAL = "5 seconds"

FIRST_COLUMNS = ["seq", "league_id", "received_at", "header", "text"]
RESULT_COLUMNS = ["seq", "league_id", "received_at", "player", "puzzle", "score_raw"]


@dataclass(frozen=True)
class LiveJob:
    """Where a live job reads and writes.

    source      folder the message files arrive in
    out_dir     folder of the sink outputs
    checkpoint  checkpoint folder of the query (offsets, commits, deduplication state)
    live_table  initial live score table (parquet), or None to keep no table
    leagues     league list (parquet) for the medal reports, or None for no reports
    compact_every  changes between full snapshots of the live table
    buckets     folders of a snapshot; raise it with the number of leagues, but keep it for a job
    """

    source: str
    out_dir: str
    checkpoint: str
    live_table: str | None = None
    leagues: str | None = None
    max_files_per_trigger: int | None = None
    compact_every: int = 100
    buckets: int = 64


def message_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Message deliveries as a stream with the fixed messages schema."""
    reader = spark.readStream.schema(MESSAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def first_seen(stream: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Streaming aggregate per message key: its first delivery and the batch time of the
    first and the latest micro-batch that delivered it."""
    stamped = filter_messages(stream, rules).withColumn("_batch", F.current_timestamp())
    return stamped.groupBy(*MESSAGE_KEY).agg(
        F.min(F.struct("received_at", "seq")).alias("_first"),
        F.min("_batch").alias("_since"),
        F.max("_batch").alias("_now"),
    )


def new_first_deliveries(aggregated_batch: DataFrame) -> DataFrame:
    """Rows of one update-mode micro-batch whose key was first seen in that micro-batch."""
    return aggregated_batch.where(F.col("_since") == F.col("_now")).select(
        F.col("_first.seq").alias("seq"),
        "league_id",
        F.col("_first.received_at").alias("received_at"),
        "header",
        "text",
    )


DELTA_SCHEMA = "league_id bigint, player string, puzzle bigint, score string, saved_on date, received_at timestamp_ntz, seq bigint"


def _snapshot(spark: SparkSession, job: LiveJob, below: int | None) -> int:
    """The latest complete snapshot (below `below` when given), or -1."""
    found = committed_versions(spark, f"{job.out_dir}/live", "snapshot=")
    return max((v for v in found if below is None or v < below), default=-1)


def _changes(spark: SparkSession, job: LiveJob, after: int, upto: int | None) -> list[int]:
    found = committed_versions(spark, f"{job.out_dir}/live/delta", "batch_id=", after)
    return [v for v in found if upto is None or v <= upto]


def _bucket(job: LiveJob) -> Column:
    return F.pmod(F.xxhash64("league_id"), F.lit(job.buckets)).cast("int")


def _write_snapshot(state: DataFrame, job: LiveJob, batch_id: int) -> None:
    """Write the whole table by bucket. Rebalancing gives small buckets to one task and splits
    a large one, such as that of a very large league, over several."""
    rows = state.withColumn("bucket", _bucket(job)).hint("rebalance", "bucket")
    rows.write.mode("overwrite").partitionBy("bucket").parquet(f"{job.out_dir}/live/snapshot={batch_id}")


def live_state(spark: SparkSession, job: LiveJob, upto: int | None = None, leagues: DataFrame | None = None) -> DataFrame:
    """The live score table after micro-batch `upto` (after all of them when None), with the
    received_at and seq of each row's last write (NULL for rows of the initial table): the
    latest snapshot before `upto`, or the initial table, with the later changes applied.
    With `leagues`, only their rows, read from their buckets; at most `job.buckets` numbers
    are collected to name those."""
    base = _snapshot(spark, job, upto)
    changes = [f"{job.out_dir}/live/delta/batch_id={v}" for v in _changes(spark, job, base, upto)]
    if base >= 0:
        rows = spark.read.schema(f"{DELTA_SCHEMA}, bucket int").parquet(f"{job.out_dir}/live/snapshot={base}")
        if leagues is not None:
            rows = rows.where(F.col("bucket").isin([r[0] for r in leagues.select(_bucket(job)).distinct().collect()]))
        rows = rows.drop("bucket")
    else:
        rows = spark.read.schema(LIVE_SCORES).parquet(job.live_table).selectExpr(
            "*", "cast(null as timestamp_ntz) as received_at", "cast(null as bigint) as seq")
    if changes:
        rows = rows.unionByName(spark.read.schema(DELTA_SCHEMA).parquet(*changes))
    if leagues is not None:
        rows = rows.join(leagues, "league_id", "left_semi")
    last = F.max_by(F.struct("score", "saved_on", "received_at", "seq"), F.struct("received_at", "seq"))
    return rows.groupBy("league_id", "player", "puzzle").agg(last.alias("_last")).select("league_id", "player", "puzzle", "_last.*")


def live_table(spark: SparkSession, job: LiveJob, upto: int | None = None, leagues: DataFrame | None = None) -> DataFrame:
    """`live_state` with the columns of the stored live score table."""
    return live_state(spark, job, upto, leagues).drop("received_at", "seq")


def latest_live_table(spark: SparkSession, job: LiveJob) -> DataFrame:
    """The live score table after every micro-batch so far."""
    return live_table(spark, job)


def _batch_writer(job: LiveJob, rules: Rules):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = message_matches(new_first_deliveries(batch), rules).persist()
        try:
            fresh.select(*FIRST_COLUMNS).write.mode("overwrite").parquet(f"{job.out_dir}/first/batch_id={batch_id}")
            results_of_messages(fresh).write.mode("overwrite").parquet(f"{job.out_dir}/results/batch_id={batch_id}")
            rejects_of_messages(fresh).write.mode("overwrite").parquet(f"{job.out_dir}/rejects/batch_id={batch_id}")
            if job.live_table is None:
                return
            saved = spark.read.parquet(f"{job.out_dir}/results/batch_id={batch_id}")
            if saved.isEmpty():
                return
            last = F.max_by(
                F.struct(F.col("score_raw").alias("score"), "saved_on", "received_at", "seq"), F.struct("received_at", "seq")
            )
            delta = (
                saved.withColumn("saved_on", utc_date(saved, "received_at"))
                .groupBy("league_id", "player", "puzzle")
                .agg(last.alias("_last"))
                .select("league_id", "player", "puzzle", "_last.*")
            )
            delta.write.mode("overwrite").parquet(f"{job.out_dir}/live/delta/batch_id={batch_id}")
            # Built from older snapshots only: a retried batch never reads the snapshot it is rewriting.
            older = _snapshot(spark, job, batch_id)
            if older < 0 or len(_changes(spark, job, older, batch_id)) >= job.compact_every:
                _write_snapshot(live_state(spark, job, batch_id), job, batch_id)
            if job.leagues is None:
                return
            changed = saved.select("league_id").distinct()
            live = live_table(spark, job, batch_id, changed)
            leagues = spark.read.parquet(job.leagues).join(changed, "league_id", "left_semi")
            reports = medal_report(leagues, average_leaderboard(live, rules))
            reports.write.mode("overwrite").parquet(f"{job.out_dir}/reports/batch_id={batch_id}")
        finally:
            fresh.unpersist()

    return write_batch


def start_live_job(
    spark: SparkSession,
    job: LiveJob,
    rules: Rules = DEFAULT_RULES,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start (or resume from its checkpoint) the live query; micro-batches every 5 seconds
    unless another trigger is given."""
    stream = message_stream(spark, job.source, job.max_files_per_trigger)
    return (
        first_seen(stream, rules)
        .writeStream.outputMode("update")
        .option("checkpointLocation", job.checkpoint)
        .foreachBatch(_batch_writer(job, rules))
        .trigger(**(trigger or {"processingTime": POLL_INTERVAL}))
        .start()
    )


def _read_batches(spark: SparkSession, path: str, columns: list[str], schema) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.option("basePath", path).parquet(path).select(*columns)


def read_first_deliveries(spark: SparkSession, job: LiveJob) -> DataFrame:
    """All first deliveries the query has emitted."""
    return _read_batches(spark, f"{job.out_dir}/first", FIRST_COLUMNS, MESSAGES)


def read_results(spark: SparkSession, job: LiveJob) -> DataFrame:
    """All live results the query has emitted."""
    schema = "seq bigint, league_id bigint, received_at timestamp_ntz, player string, puzzle bigint, score_raw string"
    return _read_batches(spark, f"{job.out_dir}/results", RESULT_COLUMNS, schema)


def read_final_reports(spark: SparkSession, job: LiveJob, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The medal report of every league on the current live table."""
    leagues = spark.read.parquet(job.leagues)
    return medal_report(leagues, average_leaderboard(latest_live_table(spark, job), rules))
