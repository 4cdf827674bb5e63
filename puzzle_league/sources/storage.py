"""Where jobs write: a shared folder, versioned tables and partitioned stores.

Results are never written over the files a job reads. Each job writes into a fresh
folder under the cluster's shared folder, named by `spark.checkpoint.dir`; a written
table also cuts the lineage of the plans that follow it. A session without that
setting gets a private folder only when it runs in local mode.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PACKAGE_FOLDER = "puzzle_league"
FILE_ROWS = 1_000_000

_scratch: list[str] = []


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder: the session's checkpoint directory."""
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return (sc.getCheckpointDir() or configured).rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    local = tempfile.mkdtemp(prefix="puzzle-league-")
    sc.setCheckpointDir(local)
    return (sc.getCheckpointDir() or local).rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of `job`; nothing else writes there."""
    return f"{shared_dir(spark)}/{PACKAGE_FOLDER}/{job}-{uuid.uuid4().hex[:12]}"


def new_scratch_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for rows that only later steps of `job` read; see `remove_scratch`."""
    folder = new_run_dir(spark, job)
    _scratch.append(folder)
    return folder


def remove_scratch(spark: SparkSession) -> int:
    """Delete the scratch folders this process has made so far, and return their number.
    Call it once results are written: DataFrames that still read the folders fail afterwards."""
    removed = 0
    while _scratch:
        fs, jpath = _fs(spark, _scratch[-1])
        removed += bool(fs.delete(jpath, True))
        _scratch.pop()
    return removed


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once into the shared checkpoint folder and return it read from there.
    Later plans that use it in several branches then scan it instead of recomputing it,
    and a lost executor does not send them back to the original inputs."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: tuple[str, ...] = (), compression: str | None = None) -> DataFrame:
    """Write `df` as parquet at `path` and return the table read back from it."""
    df.write.mode(mode).parquet(path, partitionBy=list(partition_by) or None, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def committed_versions(spark: SparkSession, base: str, prefix: str, after: int = -1) -> list[int]:
    """Numbers above `after` of the complete versions `<base>/<prefix><n>` (those with a _SUCCESS marker)."""
    fs, jpath = _fs(spark, base)
    if not fs.exists(jpath):
        return []
    found = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix) and int(name[len(prefix):]) > after:
            success = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(success):
                found.append(int(name[len(prefix):]))
    return sorted(found)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def write_partitions(df: DataFrame, folder: str, partition_by: list[str], mode: str = "overwrite") -> None:
    """Write `df` into `folder` partitioned by `partition_by`. In the default mode only the
    partitions it holds rows for are replaced and all others stay untouched;
    "errorifexists" creates a new store. Rows are hashed on the partition columns over the
    session's shuffle width, a fixed number adaptive execution does not coalesce, so many
    small partitions are written in parallel rather than by the one task a coalesced
    shuffle would leave. A partition is one file for every `FILE_ROWS` rows it holds, and
    its files are written by different tasks."""
    width = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sizes = df.groupBy(*partition_by).agg(F.count(F.lit(1)).alias("_rows"))
    files = F.coalesce(F.ceil(F.col("_rows") / FILE_ROWS), F.lit(1))
    row_hash = F.xxhash64(*[c for c in df.columns if c not in partition_by])
    (
        df.join(sizes, partition_by, "left")
        .repartition(width, *partition_by, F.pmod(row_hash, files))
        .select(*df.columns)
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(folder)
    )


def local_path(path: str) -> str:
    """A local file path for `file:` URIs and plain paths."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)
