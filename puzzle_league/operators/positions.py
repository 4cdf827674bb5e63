"""Row positions within a league, without sorting a league in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_in_league(rows: DataFrame, measure: str, name: str = "position") -> DataFrame:
    """Add `name`: each row's position in its league by `measure` (NULL last), then player.

    The rows of lower measure are counted from one row per distinct value; only rows of
    equal measure are ordered together."""
    counts = rows.groupBy("league_id", measure).agg(F.count(F.lit(1)).alias("_n"))
    lower = Window.partitionBy("league_id").orderBy(F.asc_nulls_last(measure)).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        F.col("league_id").alias("_league"),
        F.col(measure).alias("_measure"),
        F.coalesce(F.sum("_n").over(lower), F.lit(0)).alias("_offset"),
    )
    tied = Window.partitionBy("league_id", measure).orderBy("player")
    same = F.col("league_id").eqNullSafe(F.col("_league")) & F.col(measure).eqNullSafe(F.col("_measure"))
    return rows.withColumn("_rn", F.row_number().over(tied)).join(offsets, same).select(
        *rows.columns, (F.col("_offset") + F.col("_rn")).cast("bigint").alias(name)
    )
