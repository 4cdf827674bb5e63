"""Merges of new rows into stored keyed tables, as set-based aggregations.

Stored and incoming rows are unioned and grouped once by key; an ordering struct
(stored first, then the incoming order) decides the winner with min_by / max_by. These
aggregates combine map-side, so a key repeated many times costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from puzzle_league.schemas import SCORE_KEY, STANDINGS_COLUMNS, STANDINGS_KEY

INCOMING_ORDER = ["source", "line_no"]


def _union(stored: DataFrame, incoming: DataFrame, order: list[str]) -> DataFrame:
    """Stored rows (side 0) and incoming rows (side 1) with the incoming order as `_o`."""
    inc = incoming.select(
        *SCORE_KEY,
        F.col("score").cast("bigint").alias("score"),
        F.lit(1).alias("_side"),
        F.struct(*[F.col(c) for c in order]).alias("_o"),
    )
    kept = stored.select(
        *SCORE_KEY,
        F.col("score").cast("bigint").alias("score"),
        F.lit(0).alias("_side"),
        F.lit(None).cast(inc.schema["_o"].dataType).alias("_o"),
    )
    return kept.unionByName(inc)


def merge_missing_scores(stored: DataFrame, incoming: DataFrame, order: list[str] = INCOMING_ORDER) -> DataFrame:
    """Fill the stored score table with incoming rows: a stored non-NULL score stays (a
    stored 7 is never replaced); otherwise the first non-NULL incoming score in `order`
    wins, else NULL. Keys only stored are kept; keys only incoming are added even when
    their score is NULL. Merging the same rows again changes nothing."""
    rows = _union(stored, incoming, order)
    rank = F.when(F.col("score").isNotNull(), F.struct("_side", "_o"))
    return rows.groupBy(*SCORE_KEY).agg(F.min_by("score", rank).alias("score"))


def merge_audit(stored: DataFrame, incoming: DataFrame, order: list[str] = INCOMING_ORDER) -> DataFrame:
    """Per league, how the merge treats each incoming row, the rows of a key taken in
    `order` and each seeing the table as the rows before it left it: inserted when the key
    is neither stored nor seen before; updated when the key's current score is NULL (also
    for a NULL incoming score); existing otherwise.

    Per key only the count of incoming rows up to and including the first non-NULL one
    matters. One grouped aggregation finds it whenever a key's NULL rows all come before
    or all after its first non-NULL row; only keys whose NULL rows straddle it need a
    second join, restricted to those keys and their NULL rows."""
    rows = _union(stored, incoming, order)
    is_in = F.col("_side") == 1
    per_key = rows.groupBy(*SCORE_KEY).agg(
        F.max(F.when(~is_in, F.lit(1)).otherwise(F.lit(0))).alias("_stored"),
        F.max(F.when(~is_in & F.col("score").isNotNull(), F.lit(1)).otherwise(F.lit(0))).alias("_filled"),
        F.count_if(is_in).alias("_n"),
        F.count_if(is_in & F.col("score").isNull()).alias("_nulls"),
        F.min(F.when(is_in & F.col("score").isNotNull(), F.col("_o"))).alias("_first"),
        F.min(F.when(is_in & F.col("score").isNull(), F.col("_o"))).alias("_null_lo"),
        F.max(F.when(is_in & F.col("score").isNull(), F.col("_o"))).alias("_null_hi"),
    ).where(F.col("_n") > 0)
    straddles = (F.col("_null_lo") < F.col("_first")) & (F.col("_null_hi") > F.col("_first"))
    mixed = per_key.where(straddles).select(*SCORE_KEY, "_first")
    null_rows = rows.where(is_in & F.col("score").isNull()).select(*SCORE_KEY, "_o")
    before = (
        null_rows.join(mixed, SCORE_KEY)
        .groupBy(*SCORE_KEY)
        .agg(F.count_if(F.col("_o") < F.col("_first")).alias("_before"))
    )
    keyed = per_key.join(before, SCORE_KEY, "left")
    nulls_before = (
        F.when(F.col("_nulls") == 0, F.lit(0))
        .when(F.col("_null_hi") < F.col("_first"), F.col("_nulls"))
        .when(F.col("_null_lo") > F.col("_first"), F.lit(0))
        .otherwise(F.col("_before"))
    )
    lead = F.when(F.col("_first").isNull(), F.col("_n")).otherwise(nulls_before + 1)
    inserted = F.when(F.col("_stored") == 0, F.lit(1)).otherwise(F.lit(0))
    updated = (
        F.when(F.col("_filled") == 1, F.lit(0))
        .when(F.col("_stored") == 0, lead - 1)
        .otherwise(lead)
    )
    counted = keyed.select(
        "league_id",
        inserted.alias("inserted"),
        updated.alias("updated"),
        (F.col("_n") - inserted - updated).alias("existing"),
    )
    return counted.groupBy("league_id").agg(
        F.sum("inserted").cast("bigint").alias("inserted"),
        F.sum("updated").cast("bigint").alias("updated"),
        F.sum("existing").cast("bigint").alias("existing"),
    )


def correct_scores(stored: DataFrame, posted: DataFrame) -> DataFrame:
    """The stored scores with every posted result applied in (source, line_no) order: the last
    one replaces what is stored, be it a penalty, another score or NULL. Keys nobody posted
    keep their stored row."""
    return upsert_last_write(stored, posted, ["score"], F.struct("source", "line_no"))


def upsert_standings(stored: DataFrame, new: DataFrame) -> DataFrame:
    """New standings rows replace stored rows with the same (league_id, player, week_start,
    week_end); every other stored row stays. Applying the same rows twice changes nothing."""
    fresh = new.select(*STANDINGS_COLUMNS)
    return stored.select(*STANDINGS_COLUMNS).join(fresh, STANDINGS_KEY, "left_anti").unionByName(fresh)


def upsert_last_write(stored: DataFrame, incoming: DataFrame, value: list[str], order: Column) -> DataFrame:
    """Last write wins per score key: the incoming row greatest in `order` replaces the
    stored row; keys without incoming rows keep their stored row."""
    inc = incoming.select(*SCORE_KEY, *value, F.struct(F.lit(1).alias("_side"), order.alias("_at")).alias("_o"))
    kept = stored.select(
        *SCORE_KEY, *value, F.struct(F.lit(0).alias("_side"), F.lit(None).cast(inc.schema["_o"].dataType["_at"].dataType).alias("_at")).alias("_o")
    )
    best = kept.unionByName(inc).groupBy(*SCORE_KEY).agg(F.max_by(F.struct(*value), "_o").alias("_v"))
    return best.select(*SCORE_KEY, *[F.col(f"_v.{c}").alias(c) for c in value])
