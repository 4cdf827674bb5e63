"""The batch runs write every side output, and each equals its standalone query."""

from __future__ import annotations

import tempfile

from puzzle_league.operators import extract
from puzzle_league.operators.extract_sql import EXTRACTION_REJECTS_SQL
from puzzle_league.operators.merge_sql import MERGE_AUDIT_SQL, MERGE_MISSING_SCORES_SQL
from puzzle_league.plans import batch
from puzzle_league.sources.tables import read_table

from .conftest import bag
from .test_reference_sql import duck


def test_ingest_writes_scores_audit_and_rejects(spark, data_root):
    tables = f"{data_root}/odd"
    con = duck(tables)
    chat_lines, scores = read_table(spark, tables, "chat_lines"), read_table(spark, tables, "scores")
    out = batch.ingest_export_scores(chat_lines, scores, tempfile.mkdtemp(prefix="ingest-"))
    assert bag(out.scores.collect()) == bag(con.execute(MERGE_MISSING_SCORES_SQL).fetchall())
    assert bag(out.audit.collect()) == bag(con.execute(MERGE_AUDIT_SQL).fetchall())
    assert bag(out.rejects.collect()) == bag(con.execute(EXTRACTION_REJECTS_SQL).fetchall())
    again = batch.ingest_export_scores(chat_lines, out.scores, tempfile.mkdtemp(prefix="ingest-"))
    assert bag(again.scores.collect()) == bag(out.scores.collect())


def test_one_pass_matches_split_like_the_separate_jobs(spark, data_root):
    chat_lines = read_table(spark, f"{data_root}/sf0.001", "chat_lines")
    matches = extract.export_matches(chat_lines)
    assert bag(extract.results_of_matches(matches).collect()) == bag(extract.extract_export_results(chat_lines).collect())
    assert bag(extract.rejects_of_matches(matches).collect()) == bag(extract.extraction_rejects(chat_lines).collect())


def test_sequential_merge_cleans_each_file_on_its_own(spark):
    # Two made-up exports of one league: Cy posts only in the first, and the second
    # fills Ben's open puzzle and offers a penalty for a puzzle Ann already has.
    from puzzle_league.schemas import CHAT_LINES, SCORES

    first = ["1/1/26, 9:00 AM - Ann: Wordle 1 3/6", "1/1/26, 9:01 AM - Ben: Wordle 1 4/6",
             "1/1/26, 9:02 AM - Cy: Wordle 1 2/6", "1/2/26, 9:00 AM - Ann: Wordle 2 5/6"]
    second = ["1/2/26, 9:30 AM - Ben: Wordle 2 6/6", "1/3/26, 9:00 AM - Ann: Wordle 3 2/6"]
    rows = [(1, "exports/1/chat_001.txt", i + 1, line) for i, line in enumerate(first)]
    rows += [(1, "exports/1/chat_002.txt", i + 1, line) for i, line in enumerate(second)]
    chat_lines = spark.createDataFrame(rows, CHAT_LINES)
    empty = spark.createDataFrame([], SCORES)
    seq = batch.sequential_export_merge(chat_lines, empty, tempfile.mkdtemp(prefix="seq-"))
    got = sorted((r.player, r.puzzle, r.score) for r in seq.collect())
    assert got == [
        ("Ann", 1, 3), ("Ann", 2, 5), ("Ann", 3, 2),
        ("Ben", 1, 4), ("Ben", 2, 6), ("Ben", 3, None),
        ("Cy", 1, 2), ("Cy", 2, None),
    ]
    together = batch.ingest_export_scores(chat_lines, empty, tempfile.mkdtemp(prefix="all-")).scores
    assert sorted((r.player, r.puzzle, r.score) for r in together.where("player = 'Cy'").collect()) == [
        ("Cy", 1, 2), ("Cy", 2, 7), ("Cy", 3, None)
    ]
