"""Chat export text files read as numbered lines.

A text scan carries no line numbers, and a large export is split across many tasks.
A task reads a split's lines in a row, so a line's place in its split is the distance from
the split's first scan position. The line count of the splits before it in the same file
is added. Only one row per split is sorted, never the lines.

The line reader drops a UTF-8 byte-order mark at the start of a file. Comparing a file's
size with the bytes of its lines (each plus its '\\n') tells which files had one, and the
mark is put back at the start of their first line, as a plain UTF-8 read keeps it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from puzzle_league.sources.storage import new_scratch_dir, write_table

BOM = "\ufeff"
BOM_BYTES = 3


def read_chat_lines(spark: SparkSession, root: str, pattern: str = "*.txt") -> DataFrame:
    """Every export file under `root` as rows (league_id, source, line_no, line).

    source is the file path relative to `root`; league_id is the number in the folder
    name `exports/<league_id>/`; line_no counts from 1 within the file; empty lines are
    kept. Lines are split on '\\n' only, so a carriage return stays inside its line.
    """
    root_path = root.rstrip("/")
    if "://" not in root_path and not root_path.startswith("file:"):
        root_path = os.path.abspath(root_path)
    raw = (
        spark.read.options(recursiveFileLookup="true", pathGlobFilter=pattern, lineSep="\n")
        .text(root_path)
        .select(
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_size").alias("_size"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_scan_pos"),
            F.col("value").alias("line"),
        )
    )
    # Written once, so that both steps below see the same splits and scan positions.
    raw = write_table(raw, new_scratch_dir(spark, "scanned-lines"))
    # First position, lines and bytes per split, then the lines in the earlier splits of the file.
    blocks = raw.groupBy("_file", "_block").agg(
        F.min("_scan_pos").alias("_first"),
        F.max("_size").alias("_size"),
        F.count(F.lit(1)).alias("_lines"),
        F.sum(F.octet_length("line") + 1).alias("_bytes"),
    )
    per_file = Window.partitionBy("_file").orderBy("_block")
    whole_file = Window.partitionBy("_file")
    blocks = blocks.select(
        "_file",
        "_block",
        "_first",
        F.coalesce(
            F.sum("_lines").over(per_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
        # size - bytes is 3 or 2 (no final newline) when a byte-order mark was dropped.
        ((F.max("_size").over(whole_file) - F.sum("_bytes").over(whole_file)) >= BOM_BYTES - 1).alias("_bom"),
    )
    numbered = raw.join(blocks, ["_file", "_block"])
    line_no = (F.col("_offset") + F.col("_scan_pos") - F.col("_first") + 1).cast("bigint")
    decoded = F.url_decode(F.replace(F.col("_file"), F.lit("+"), F.lit("%2B")))  # a plus sign stands for itself in a path
    marker = root_path.split(":", 1)[-1] if root_path.startswith("file:") else root_path
    source = F.substring(decoded, F.instr(decoded, marker + "/") + len(marker) + 1, 1 << 30)
    return numbered.select(
        F.regexp_extract(source, r"(?:^|/)exports/(\d+)/", 1).try_cast("bigint").alias("league_id"),
        source.alias("source"),
        line_no.alias("line_no"),
        F.when((line_no == 1) & F.col("_bom"), F.concat(F.lit(BOM), F.col("line"))).otherwise(F.col("line")).alias("line"),
    )
