"""Batch readers for the input tables.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet``. Reading through
``spark.read.parquet`` keeps filter pushdown and column pruning: a job that
filters on ``topic`` and reads four columns scans only those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeloom.session import ensure_utc

# Kafka-source column layout of a change message.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("timestamp", T.TimestampType()),
])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table; the session is pinned to UTC first."""
    ensure_utc(spark)
    return spark.read.parquet(table_path(data_dir, name))


def read_change_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change log as a batch: every message read from the change topics."""
    return read_table(spark, data_dir, "change_messages")


def read_latest_extract(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Rows of an extract table at its latest ``extract_date`` (the date is a
    scalar subquery, evaluated once)."""
    df = read_table(spark, data_dir, name)
    return df.filter(F.col("extract_date") == df.select(F.max("extract_date")).scalar())


def read_earliest_extract(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Rows of an extract table at its earliest ``extract_date``."""
    df = read_table(spark, data_dir, name)
    return df.filter(F.col("extract_date") == df.select(F.min("extract_date")).scalar())
