"""Readers of the stored parquet tables, always with their declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from puzzle_league.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table (`leagues`, `chat_lines`, `export_files`, `messages`, `scores`,
    `live_scores`, `standings`) from `<tables_dir>/<name>.parquet`."""
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))
