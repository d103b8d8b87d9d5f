"""Stored tables: whole versions that replace each other, snapshots, and partitions that are written once."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime, timezone
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from payrisk.session import run_folder, storage_root

Job = Callable[..., DataFrame]


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Make ``df`` the contents of the table at ``path`` and return them as stored.

    Every write is a new version beside the older ones, and counts only once it
    is whole.  A write that fails or is cut short leaves the former contents,
    readers are never disturbed, and ``df`` may read the table itself.
    """
    version = f"{path}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%f}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(version)
    return df.sparkSession.read.schema(df.schema).parquet(version)


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The newest whole version of the table at ``path``."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    versions = sorted(s.getPath().getName() for s in files.listStatus(folder)) if files.exists(folder) else []
    for version in reversed(versions):
        if path_exists(spark, f"{path}/{version}/_SUCCESS"):
            return spark.read.parquet(f"{path}/{version}")
    raise FileNotFoundError(f"no table has been written to {path}")


def publishes(job: Job) -> Job:
    """Let a job replace its stored table, named after the job, and return what that table holds now."""
    @wraps(job)
    def run(spark: SparkSession, *args, **kwargs) -> DataFrame:
        return replace_table(job(spark, *args, **kwargs), f"{storage_root(spark)}/tables/{job.__name__}")
    return run


def snapshot(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once under the storage root and read it back, so that later steps restart from files."""
    path = run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(conf).exists(p))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create ``path`` on its file system unless it exists."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(p)


def partition_values(spark: SparkSession, path: str, column: str) -> list[int]:
    """Integer values of the committed ``column=<value>`` partition folders directly under ``path``."""
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    prefix = f"{column}="
    values = []
    for status in p.getFileSystem(conf).listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix) and name[len(prefix):].lstrip("-").isdigit():
            values.append(int(name[len(prefix):]))
    return sorted(values)


def overwrite_partitions(df: DataFrame, path: str, partition_column: str, cluster: bool = False) -> None:
    """Write ``df`` replacing only the partitions it contains.

    A micro-batch retried after a failure rewrites exactly its own partition,
    which makes a ``foreachBatch`` sink idempotent.  ``cluster`` first gathers
    each partition value's rows into one task (one file per value); use it for
    small aggregated outputs with many partition values.
    """
    if cluster:
        df = df.repartition(partition_column)
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_column).parquet(path))


def write_batch_once(df: DataFrame, path: str, batch_id: int, column: str = "batch_id") -> bool:
    """Write one micro-batch's rows as partition ``column=batch_id`` unless that partition is already committed.

    A replayed micro-batch sees the same input, so its committed output is
    already right; keeping it (rather than rewriting it under new file names)
    stops downstream file streams from reading the same rows twice.  Dynamic
    partition overwrite moves a partition folder into place only when the job
    commits, so an existing folder is a complete one.  Returns whether it wrote.
    """
    from pyspark.sql import functions as F

    if path_exists(df.sparkSession, f"{path}/{column}={batch_id}"):
        return False
    overwrite_partitions(df.withColumn(column, F.lit(batch_id)), path, column)
    return True


def run_concurrently(*actions) -> list:
    """Run independent Spark actions from driver threads so their stages share the executors.

    Each action is a no-argument callable; results come back in order and the
    first failure is raised.
    """
    from concurrent.futures import ThreadPoolExecutor

    if len(actions) <= 1:
        return [a() for a in actions]
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [pool.submit(a) for a in actions]
        return [f.result() for f in futures]
