"""Shards of bounded size, by extendible hashing.

A document's shard is named by the first bits of its hash. All documents start in one
bucket, and only a bucket over the byte limit splits, on one more bit, so shards of
crowded hash ranges have longer names. Sizes are summed for hash cells a few bits finer than
the average shard needs, and a cell's shard is its shortest prefix that fits. Documents of the
rare cell that is too large itself go on with more bits. Only hashes and sizes are needed for
that; the documents themselves move once, when their shards are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from puzzle_league.sources.storage import materialize, new_run_dir, new_scratch_dir, write_table

SHARD_BYTES = 128 << 20
FILE_BYTES = 16 << 20
WRITER_BYTES = 64 << 20
SPARE_BITS = 4
HASH_BITS = 60


def _prefix(bits: int) -> F.Column:
    return F.shiftrightunsigned("hash", HASH_BITS - bits)


def _assigned(docs: DataFrame, limit: int) -> tuple[DataFrame, int]:
    """The rows of `assign_shards`, and the bytes of all texts."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes")
    row_hash = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - HASH_BITS).alias("hash")
    sized = materialize(docs.select(size, row_hash))
    total = sized.agg(F.sum("n_bytes")).first()[0] or 0
    folder = new_scratch_dir(docs.sparkSession, "shard_directory")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), size, row_hash, F.lit(None).alias("shard"))
    waiting, depth, bits = sized, 0, min(HASH_BITS, (total // limit).bit_length() + SPARE_BITS)
    while True:
        cells = waiting.groupBy(_prefix(bits).alias("cell")).agg(F.sum("n_bytes").alias("cell_bytes"))
        nodes = (cells.select("cell", "cell_bytes", F.explode(F.sequence(F.lit(depth), F.lit(bits))).alias("depth"))
                 .groupBy("depth", F.expr(f"shiftrightunsigned(cell, {bits} - depth)").alias("prefix"))
                 .agg(F.sum("cell_bytes").alias("shard_bytes")))
        fitting = nodes.where((F.col("shard_bytes") <= limit) | (F.col("depth") == HASH_BITS))
        # Written as a table, whose size is known: a small one is joined without moving the documents.
        directory = write_table(
            cells.select("cell", F.explode(F.sequence(F.lit(depth), F.lit(bits))).alias("depth"))
            .withColumn("prefix", F.expr(f"shiftrightunsigned(cell, {bits} - depth)"))
            .join(fitting, ["depth", "prefix"])
            .groupBy("cell").agg(F.min(F.struct("depth", "prefix", "shard_bytes")).alias("own")),
            f"{folder}/{bits}")
        rows = rows.withColumn("cell", _prefix(bits)).join(directory, "cell", "left").select(
            "row", "n_bytes", "hash", F.coalesce("shard", "own").alias("shard"))
        if bits == HASH_BITS or not nodes.where(F.col("depth") == bits).where(F.col("shard_bytes") > limit).take(1):
            break
        waiting = materialize(waiting.withColumn("cell", _prefix(bits)).join(directory, "cell", "left_anti").select("n_bytes", "hash"))
        depth, bits = bits + 1, min(HASH_BITS, bits + 8)
    name = F.when(F.col("shard.depth") == 0, "-").otherwise(F.expr("lpad(bin(shard.prefix), shard.depth, '0')"))
    return rows.select("row", "n_bytes", name.alias("shard"), "shard.shard_bytes"), total


def assign_shards(docs: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """`docs` (doc_id, text and any others) as the struct `row`, with n_bytes, its shard (the
    bits of the hash prefix, `-` for the empty prefix) and shard_bytes, the shard's total.

    A shard holds at most `limit` bytes of text, unless a single text, or rows that repeat
    both doc_id and text, are larger. A null text has no bytes.
    """
    return _assigned(docs, limit)[0]


def write_shards(docs: DataFrame, folder: str, limit: int = SHARD_BYTES) -> DataFrame:
    """Store every shard of `docs` in its own folder `shard=<name>` of the new `folder`, and
    return the stored rows, as `assign_shards` describes them. A shard has a file for about
    every `FILE_BYTES` of text, and its files are written by different tasks, whose number grows
    with the corpus."""
    placed, total = _assigned(docs, limit)
    width = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // WRITER_BYTES)
    file = F.pmod(F.xxhash64("row.doc_id"), F.greatest(F.ceil(F.col("shard_bytes") / FILE_BYTES), F.lit(1)))
    return write_table(placed.repartition(width, "shard", file), folder, partition_by=("shard",))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document, none over 128 MB of text, after writing all shards with
    their documents into the shared folder."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return write_shards(docs, new_run_dir(spark, "shards")).select("row.doc_id", "n_bytes", "shard", "shard_bytes")
