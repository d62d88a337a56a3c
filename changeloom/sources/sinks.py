"""Table writers.

Writes go to a new folder per table version and fail if it exists, so nothing
written earlier is ever removed. The returned DataFrame reads the written version
back, which also cuts the lineage of long plans.

A stream may write a micro-batch again after a failure. Each try gets a folder of
its own, and readers take the newest complete one of every batch.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from changeloom.session import new_work_dir


def write_clustered(df: DataFrame, path: str, cols: Sequence[str], max_records_per_file: int | None = None) -> None:
    """Write ``df`` range-partitioned and sorted by ``cols``, so each file
    covers a narrow, mostly disjoint range of them and Parquet min/max
    statistics let filtered scans skip files."""
    writer = df.repartitionByRange(*cols).sortWithinPartitions(*cols).write
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.parquet(path)


def write_version(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write one complete table version."""
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def materialize(spark: SparkSession, df: DataFrame, name: str, cluster_by: Sequence[str] = (),
                output: str | None = None) -> DataFrame:
    """Write ``df`` (clustered when ``cluster_by`` is given) to ``output`` or a
    fresh folder under the session's shared work folder, and read it back."""
    path = output or new_work_dir(spark, name)
    if cluster_by:
        write_clustered(df, path, cluster_by)
    else:
        write_version(df, path)
    return spark.read.parquet(path)


def write_batch(df: DataFrame, root: str, batch_id: int, level: str = "_batch") -> None:
    """Write one micro-batch's rows below ``root``."""
    df.write.parquet(f"{root.rstrip('/')}/{level}={batch_id}/_written={time.time_ns()}")


def batch_folders(spark: SparkSession, root: str, level: str = "_batch") -> dict[int, str]:
    """The newest complete output of every micro-batch written below ``root``."""
    context = spark.sparkContext
    marks = context._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{level}=*/_written=*/_SUCCESS")
    found = marks.getFileSystem(context._jsc.hadoopConfiguration()).globStatus(marks) or []
    tries = [mark.getPath().getParent() for mark in found]
    return {int(t.getParent().getName().removeprefix(f"{level}=")): t.toString()
            for t in sorted(tries, key=lambda t: int(t.getName().removeprefix("_written=")))}


def read_batches(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """The rows of all micro-batches below ``root``, with their number as ``_batch``."""
    reader = spark.read.option("basePath", root)
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(*batch_folders(spark, root).values()).drop("_written")


def read_last_batch(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """The rows of the newest micro-batch below ``root``, or of the newest one with a
    number less than ``before``; None if there is none."""
    folders = {n: path for n, path in batch_folders(spark, root).items() if before is None or n < before}
    return spark.read.parquet(folders[max(folders)]) if folders else None
