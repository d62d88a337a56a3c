"""Ingest jobs: decode the change topics into staging rows, quarantine bad
records and account for every message.

Batch form of the consumer. The streaming form (``changeloom.streaming.ingest``)
runs the same functions on each micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.operators.decode import change_events, classify_messages, distinct_messages, event_order, include_tables
from changeloom.operators.latest import latest_per_key
from changeloom.operators.staging import batch_counts, reject_rows
from changeloom.session import new_work_dir
from changeloom.sources.tables import read_change_messages
from changeloom.streaming.ingest import read_staging, write_outcomes


def ingest_changes_to_staging(spark: SparkSession, data_dir: str, consumed_at=None, output: str | None = None
                              ) -> DataFrame:
    """Ingest the whole change log as one batch and return its staging rows.

    Good messages go to one staging table per source table, with the payload
    re-serialised as ``data``; bad ones to ``rejects``, counts per table and outcome
    to ``counts``. The greatest offset per topic and partition is written to
    ``progress`` last, so a run that stopped early has none and is run again."""
    root = output or new_work_dir(spark, "ingest")
    messages = distinct_messages(include_tables(read_change_messages(spark, data_dir)))
    write_outcomes(classify_messages(messages), f"{root}/staging", f"{root}/rejects", f"{root}/counts", 0, consumed_at)
    (messages.groupBy("topic", "partition").agg(F.max("offset").alias("offset"))
     .write.parquet(f"{root}/progress"))
    return read_staging(spark, f"{root}/staging")


def reject_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every malformed message of the captured topics with its reason."""
    return reject_rows(read_change_messages(spark, data_dir))


def batch_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message counts per staging table and outcome, the whole table taken as
    one batch."""
    return batch_counts(read_change_messages(spark, data_dir))


def latest_change_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest change per (staging table, key) across the captured tables."""
    events = change_events(read_change_messages(spark, data_dir))
    return latest_per_key(events, ["staging_table", "id"], event_order(),
                          ["cdc_op", "captured_at", F.col("partition").alias("_partition"),
                           F.col("offset").alias("_offset")])
