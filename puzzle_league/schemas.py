"""Fixed schemas of the stored tables and streams.

Reading with a declared schema keeps a job from depending on inference and lets the
same code run over parquet files, text exports and message streams.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


LEAGUES = _schema(("league_id", LongType()), ("group_name", StringType()), ("created_at", TimestampNTZType()))

CHAT_LINES = _schema(
    ("league_id", LongType()), ("source", StringType()), ("line_no", LongType()), ("line", StringType())
)

EXPORT_FILES = _schema(("league_id", LongType()), ("source", StringType()), ("date_order", StringType()))

MESSAGES = _schema(
    ("seq", LongType()),
    ("league_id", LongType()),
    ("received_at", TimestampNTZType()),
    ("header", StringType()),
    ("text", StringType()),
)

SCORES = _schema(("league_id", LongType()), ("player", StringType()), ("puzzle", LongType()), ("score", LongType()))

LIVE_SCORES = _schema(
    ("league_id", LongType()),
    ("player", StringType()),
    ("puzzle", LongType()),
    ("score", StringType()),
    ("saved_on", DateType()),
)

STANDINGS = _schema(
    ("league_id", LongType()),
    ("player", StringType()),
    ("week_start", LongType()),
    ("week_end", LongType()),
    ("score", LongType()),
    ("rank", DoubleType()),
    ("overall_rank", DoubleType()),
    ("overall_score", DoubleType()),
)

TABLES = {
    "leagues": LEAGUES,
    "chat_lines": CHAT_LINES,
    "export_files": EXPORT_FILES,
    "messages": MESSAGES,
    "scores": SCORES,
    "live_scores": LIVE_SCORES,
    "standings": STANDINGS,
}

SCORE_KEY = ["league_id", "player", "puzzle"]
STANDINGS_KEY = ["league_id", "player", "week_start", "week_end"]
STANDINGS_COLUMNS = [f.name for f in STANDINGS.fields]
