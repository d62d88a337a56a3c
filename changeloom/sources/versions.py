"""Tables with versions that share files.

A version is a list of Parquet files. A change writes new files for the rows of those
that it touches and lists them beside the untouched ones, so its cost follows the files
that hold changed rows, and every earlier version stays readable. The list comes last: a
change that stops early leaves no version, and can run again.
"""

from __future__ import annotations

import time
from collections.abc import Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.sources.sinks import batch_folders, write_batch, write_clustered


def version_files(spark: SparkSession, root: str, version: int) -> list[str]:
    """The files of one version of the table below ``root``."""
    listed = spark.read.parquet(batch_folders(spark, f"{root}/versions", "version")[version])
    return [row.file for row in listed.collect()]


def read_files(spark: SparkSession, files: Iterable[str]) -> DataFrame:
    """The rows of some files of a table, each with its file's name as ``_file``."""
    return spark.read.parquet(*files).withColumn("_file", F.col("_metadata.file_name"))


def files_of(rows: DataFrame, files: Iterable[str]) -> list[str]:
    """Those of ``files`` that the ``_file`` column of ``rows`` names. Spark gives every
    file that it writes a name of its own."""
    names = {row[0] for row in rows.select("_file").distinct().collect()}
    return [file for file in files if file.rsplit("/", 1)[-1] in names]


def read_version(spark: SparkSession, root: str, version: int) -> DataFrame:
    """All rows of one version of the table below ``root``."""
    return spark.read.parquet(*version_files(spark, root, version))


def write_files(spark: SparkSession, rows: DataFrame, root: str, version: int, cluster_by: Sequence[str],
                kept: Iterable[str] = ()) -> None:
    """Make a version from ``rows``, written clustered to new files, and the ``kept`` files
    of an earlier version."""
    folder = f"{root}/rows/{version}-{time.time_ns()}"
    write_clustered(rows, folder, cluster_by)
    files = [unquote(name) for name in spark.read.parquet(folder).inputFiles()]
    _list_files(spark, [*kept, *files], root, version)


def _list_files(spark: SparkSession, files: Iterable[str], root: str, version: int) -> None:
    listed = spark.createDataFrame([(name,) for name in files], "file string")
    write_batch(listed.coalesce(1), f"{root}/versions", version, "version")


def replace_rows(spark: SparkSession, changed: DataFrame, root: str, version: int, key: str,
                 cluster_by: Sequence[str]) -> None:
    """Make ``version`` from the one before it and ``changed``: whole new rows, with the
    ``_file`` that holds the row of the same key so far, or NULL for a new key.

    ``changed`` is read several times and should be a written table. Only files that it
    names are written again; without changes the new version lists the same files."""
    files = version_files(spark, root, version - 1)
    if changed.isEmpty():
        _list_files(spark, files, root, version)
        return
    touched = files_of(changed, files)
    rows = changed.drop("_file")
    if touched:
        held = spark.read.parquet(*touched).join(changed.select(key), key, "left_anti")
        rows = rows.unionByName(held)
    write_files(spark, rows, root, version, cluster_by, [f for f in files if f not in set(touched)])
