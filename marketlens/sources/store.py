"""Writing derived tables: idempotent appends, keyed snapshots, dated partitions.

Every job writes under a work folder on shared storage. The folder comes from
the session's ``spark.checkpoint.dir`` (the cluster's shared checkpoint
location); a local session without one gets a fresh folder under the system
temporary directory, which is only done for local masters. Writing a result and
reading it back also cuts the lineage of long job chains.

There are no transactions: keys are deterministic and appends anti-join the
target, so rerunning a job after a partial failure repairs it instead of
duplicating rows. A snapshot never overwrites the path it reads from.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

SUBDIR = "marketlens"


def work_dir(spark: SparkSession) -> str:
    """The shared folder jobs write into."""
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder before running jobs"
            )
        base = tempfile.mkdtemp(prefix="marketlens-")
        sc.setCheckpointDir(base)
    return f"{base.rstrip('/')}/{SUBDIR}"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never reused folder for one run of a job."""
    return f"{work_dir(spark)}/{job}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether Spark would find ``path``: a path without a scheme belongs to the default file system."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def append_if_absent(
    spark: SparkSession, rows: DataFrame, target: str, keys: list[str], partition_by: list[str] | None = None
) -> DataFrame:
    """Append the rows whose key is not yet in ``target``; returns the new rows.

    ``rows`` must already hold one row per key. Rerunning with the same input
    appends nothing, and so does a repeated delivery of already-written keys.
    Against an existing target the new rows are materialised once, then
    appended, so the anti join is not re-evaluated after the target has grown;
    a target that does not exist yet is written directly.
    """
    if not path_exists(spark, target):
        # A new target has no keys to exclude: write the rows straight into it.
        writer = rows.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        return spark.read.parquet(target)
    existing = read_or_empty(spark, target, rows.schema)
    fresh = rows.join(existing.select(*keys), keys, "left_anti")
    staging = f"{target}__staging/{uuid.uuid4().hex}"
    fresh.write.mode("overwrite").parquet(staging)
    staged = spark.read.parquet(staging)
    writer = staged.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return staged


def append_with_dependents(
    spark: SparkSession,
    rows: DataFrame,
    target: str,
    keys: list[str],
    dependents: list[tuple[Callable[[DataFrame], DataFrame], str, list[str]]],
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Append rows whose key is new, after all the rows that follow from them; returns the new rows.

    Each dependent is a function of the new rows, a target and its keys. The
    rows themselves are written last, so a run that stops between two writes
    finds them still missing when it is repeated, and completes the others.
    """
    if path_exists(spark, target):
        rows = rows.join(spark.read.parquet(target).select(*keys), keys, "left_anti")
    fresh = stage(spark, rows, f"{target}__staging")
    for derive, path, own_keys in dependents:
        append_if_absent(spark, derive(fresh), path, own_keys)
    writer = fresh.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return fresh


def stage(spark: SparkSession, df: DataFrame, folder: str, options: dict | None = None) -> DataFrame:
    """Materialise ``df`` once in a fresh sub-folder of ``folder`` and return it read back.

    Used where several outputs derive from one expensive intermediate result:
    later steps read the written table instead of recomputing its lineage.
    ``options`` go to the Parquet writer.
    """
    path = f"{folder}/{uuid.uuid4().hex}"
    df.write.mode("overwrite").options(**options or {}).parquet(path)
    return spark.read.parquet(path)


def write_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new snapshot folder and return it read back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_once(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` unless an earlier attempt of the same run has done so, and return what lies there.

    The rows are written beside it and moved in one step, so a table under
    ``path`` is always whole and a stopped run can be repeated.
    """
    spark = df.sparkSession
    if not path_exists(spark, path):
        staging = f"{path}__staging/{uuid.uuid4().hex}"
        df.write.parquet(staging)
        jvm = spark.sparkContext._jvm
        source, target = jvm.org.apache.hadoop.fs.Path(staging), jvm.org.apache.hadoop.fs.Path(path)
        if not target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).rename(source, target):
            raise RuntimeError(f"cannot move the written table to {path}")
    return spark.read.parquet(path)
