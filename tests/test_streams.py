"""Streamed jobs end with the same rows as the batch answer (stated in
reference SQL), across micro-batch boundaries, redeliveries and restarts."""

import os
from datetime import datetime
from pathlib import Path

import pytest
from changeloom.session import stream_state
from changeloom.sources.tables import MESSAGE_SCHEMA, read_table
from tests.compare import  rows_of_spark

FOLDER = "odd"


def _staging_keys(df):
    return rows_of_spark(df.select("staging_table", "_partition", "_offset", "id", "cdc_op", "captured_at"))


KEYS = {"claims": "claim_id", "members": "member_id", "providers": "provider_npi"}


def write_small_log(spark, folder):
    rows = [(f"cdc.public.{table}", 0, n, b"", f'{{"{key}": "{n}", "__op": "c", "__source_ts_ms": {n}}}'.encode(),
             datetime(2024, 1, 1)) for table, key in KEYS.items() for n in range(3)]  # made up for the test
    rows.append(("cdc.public.claims", 0, 3, b"", b"{", datetime(2024, 1, 1)))
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(f"{folder}/change_messages.parquet")


def test_state_has_no_more_partitions_than_cores(spark):
    """Else every micro-batch waits for a second round of tasks."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 40)
    try:
        with stream_state(spark):
            assert int(spark.conf.get("spark.sql.shuffle.partitions")) == spark.sparkContext.defaultParallelism
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
