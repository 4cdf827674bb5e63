"""Chat export files read back as lines, and the week-partitioned standings store."""

# The chat export files and standings rows here are made up for the tests.

from __future__ import annotations

import os
import tempfile

from puzzle_league.operators import standings as st
from puzzle_league.schemas import SCORES, STANDINGS
from puzzle_league.sources.chat_files import read_chat_lines
from puzzle_league.sources.storage import write_partitions

from .conftest import bag, rows_of


def _write(root, rel, data: bytes):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as handle:
        handle.write(data)


def test_read_chat_lines_keeps_order_bom_and_empty_lines(spark):
    root = tempfile.mkdtemp(prefix="exports-")
    many = "".join(f"1/2/26, 9:{i % 60:02d} AM - P{i}: line {i}\n" for i in range(3000))
    _write(root, "exports/12/chat_001.txt", ("\ufeff1/2/26, 9:00 AM - Ann: hi\r\n\nsecond\nlast").encode())
    _write(root, "exports/12/chat_002.txt", many.encode())
    _write(root, "exports/345/chat_001.txt", b"")
    _write(root, "exports/345/notes.md", b"not an export\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_chat_lines(spark, root)
        rows = rows_of(got, ["source", "line_no"])
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    first = [r for r in rows if r[1].endswith("12/chat_001.txt")]
    assert first == [
        (12, "exports/12/chat_001.txt", 1, "\ufeff1/2/26, 9:00 AM - Ann: hi\r"),
        (12, "exports/12/chat_001.txt", 2, ""),
        (12, "exports/12/chat_001.txt", 3, "second"),
        (12, "exports/12/chat_001.txt", 4, "last"),
    ]
    second = [r for r in rows if r[1].endswith("12/chat_002.txt")]
    assert [r[3] for r in second] == many.split("\n")[:-1]
    assert [r[2] for r in second] == list(range(1, 3001))
    assert not [r for r in rows if "345" in r[1]]


def test_weekly_partitions_replace_only_written_weeks(spark):
    folder = tempfile.mkdtemp(prefix="weeks-") + "/store"
    old = spark.createDataFrame(
        [
            (1, "Ann", 1856, 1862, 7, 1.0, 1.0, 7.0),
            (1, "Old", 1856, 1862, 9, 2.0, 2.0, 9.0),
            (1, "Ann", 1849, 1855, 3, 1.0, 1.0, 3.0),
            (2, "Bo", 1856, 1862, 4, 1.0, 1.0, 4.0),
        ],
        STANDINGS,
    )
    write_partitions(old, folder, ["league_id", "week_start"])
    new = st.standings_from_scores(spark.createDataFrame([(1, "Ann", 1861, 5)], SCORES))
    write_partitions(new, folder, ["league_id", "week_start"])
    after = spark.read.schema(STANDINGS).parquet(folder).select(*STANDINGS.fieldNames())
    expected = [
        (1, "Ann", 1856, 1862, 5, 1.0, 1.0, 5.0),
        (1, "Ann", 1849, 1855, 3, 1.0, 1.0, 3.0),
        (2, "Bo", 1856, 1862, 4, 1.0, 1.0, 4.0),
    ]
    assert bag(rows_of(after)) == bag(expected)
    write_partitions(new, folder, ["league_id", "week_start"])
    assert bag(rows_of(spark.read.schema(STANDINGS).parquet(folder).select(*STANDINGS.fieldNames()))) == bag(expected)


def test_week_scan_prunes_partitions_of_the_store(spark):
    from puzzle_league.operators.scans import scan_standings

    folder = tempfile.mkdtemp(prefix="weeks-") + "/store"
    rows = [(1, "Ann", w, w + 6, 3, 1.0, 1.0, 3.0) for w in (1842, 1849, 1856, 1863)]
    write_partitions(spark.createDataFrame(rows, STANDINGS), folder, ["league_id", "week_start"])
    store = spark.read.schema(STANDINGS).parquet(folder)
    picked = scan_standings(store, n=1858)
    plan = picked._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(week_start" in plan
    assert [r.week_start for r in picked.collect()] == [1856]


def test_runs_write_under_the_shared_folder(spark):
    from puzzle_league.sources.storage import new_run_dir, shared_dir

    shared = shared_dir(spark)
    assert shared == spark.sparkContext.getCheckpointDir().rstrip("/")
    first, second = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert first.startswith(shared + "/") and second.startswith(shared + "/") and first != second
