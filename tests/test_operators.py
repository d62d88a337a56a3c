"""Operator-level cases on small rows built here, including odd ones."""

import datetime as dt
import decimal
import json

import pytest
from pyspark.sql import functions as F

from changeloom.functions.cdc import normalize_op, staging_table_name
from changeloom.functions.wire import base64_decimal, epoch_days_to_date, epoch_micros_to_timestamp
from changeloom.operators.capture import apply_changes, diff_snapshots
from changeloom.operators.decode import arrival_order, change_events, classify_messages
from changeloom.plans.monitoring import key_partition_conflicts
from changeloom.sources.tables import MESSAGE_SCHEMA
from tests.compare import rows_of_spark


def test_base64_decimals(spark):
    cases = {"ATiA": "800.00", "AdTA": "1200.00", "AA==": "0.00", "/2o=": "-1.50",
             "DeC2s6dj//8=": "9999999999999999.99", "8h9JTFicAAE=": "-9999999999999999.99", None: None}
    df = spark.createDataFrame([(k,) for k in cases], "b string")
    got = {r.b: r.d for r in df.select("b", base64_decimal(F.col("b")).alias("d")).collect()}
    for k, v in cases.items():
        assert got[k] == (decimal.Decimal(v) if v else None), k


def test_epoch_day_and_micros(spark):
    row = spark.createDataFrame([(19732, 1704844800123456)], "d int, us long").select(
        epoch_days_to_date(F.col("d")).alias("d"), epoch_micros_to_timestamp(F.col("us")).alias("t")).first()
    assert row.d == dt.date(2024, 1, 10)
    assert row.t == dt.datetime(2024, 1, 10, 0, 0, 0, 123456)


def test_op_normalization(spark):
    ops = [("c", None, "INSERT"), ("u", None, "UPDATE"), ("d", None, "DELETE"), ("r", None, "SNAPSHOT"),
           ("DELETE", None, "DELETE"), ("SNAPSHOT", None, "SNAPSHOT"), ("D", None, "INSERT"),
           ("x", "true", "INSERT"), ("delete", None, "INSERT"), (None, None, "INSERT"), (None, "true", "DELETE"),
           (None, "false", "INSERT")]
    df = spark.createDataFrame(ops, "op string, del string, want string")
    bad = df.filter(normalize_op(F.col("op"), F.col("del")) != F.col("want")).collect()
    assert bad == []


def test_staging_table_name(spark):
    df = spark.createDataFrame([("cdc.public.claims",), ("cdc.public.members",)], "topic string")
    assert [r[0] for r in df.select(staging_table_name(F.col("topic"))).collect()] == [
        "CDC_STAGING.CLAIMS", "CDC_STAGING.MEMBERS"]


def _messages(spark, values, topic="cdc.public.claims"):
    ts = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(topic, 0, i, None, v, ts) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_classification_of_odd_values(spark):
    # Made-up message values covering every outcome and reject reason.
    values = [None, b"", b"null", b" null ", b"\xff\xfe{}", b"{x", b'{"a":1,"a":2}', b"[1]", b"42", b"{}",
              b'{"claim_id": null}', b'{"claim_id": 7}', b'{"claim_id": "C1"}', b' \n{"claim_id": "C2"}']
    want = [("tombstone", None), ("tombstone", None), ("tombstone", None), ("tombstone", None),
            ("rejected", "invalid_utf8"), ("rejected", "invalid_json"), ("rejected", "invalid_json"),
            ("rejected", "not_object"), ("rejected", "not_object"), ("rejected", "missing_key"),
            ("rejected", "missing_key"), ("rejected", "missing_key"), ("staged", None), ("staged", None)]
    got = classify_messages(_messages(spark, values)).orderBy("offset").select("outcome", "reason").collect()
    assert [tuple(r) for r in got] == want


def _fold(events):
    """Message-by-message application, the way a simple consumer does it."""
    table = {}
    for key, op, ts, data in events:
        if op == "DELETE":
            table.pop(key, None)
        elif key in table:
            table[key] = (op, table[key][1], data)
        else:
            table[key] = (op, ts, data)
    return {k: v for k, v in table.items()}


def test_diff_then_apply_gives_new(spark):
    old = spark.createDataFrame([("a", 1, "x"), ("b", 2, None), ("c", 3, "z"), ("e", None, None)],
                                "k string, n int, s string")
    new = spark.createDataFrame([("a", 1, "x"), ("b", 2, "y"), ("d", 4, "w"), ("e", None, None)],
                                "k string, n int, s string")
    diff = diff_snapshots(old, new, "k", ["k", "n", "s"])
    assert sorted((r.k, r.op) for r in diff.collect()) == [("b", "u"), ("c", "d"), ("d", "c")]
    applied = apply_changes(old, diff, "k", ["k", "n", "s"])
    assert sorted(map(tuple, applied.collect()), key=str) == sorted(map(tuple, new.collect()), key=str)


def test_change_events_rank_untimed_below_timed(spark):
    # Made-up claim events: the untimed one arrives last but must not win.
    values = [b'{"claim_id":"C1","__op":"c","__source_ts_ms":1000,"claim_status":"A"}',
              b'{"claim_id":"C1","__op":"u","claim_status":"B"}']
    from changeloom.operators.conform import current_state
    from changeloom.operators.specs import CLAIMS
    state = current_state(change_events(_messages(spark, values), [CLAIMS]), CLAIMS).first()
    assert state.claim_status == "A" and state.cdc_op == "INSERT"


def test_arrival_order_columns():
    assert len(arrival_order()) == 3


def test_keys_in_several_partitions_are_reported(spark, scratch_dir):
    """A made-up log in which one key moves to another partition."""
    sent = [(0, 1, "moved"), (0, 1, "moved"), (2, 1, "moved"), (1, 1, "settled"), (1, 2, "settled"), (3, 1, None)]
    rows = [("cdc.public.claims", partition, offset, key and key.encode(), b"{}", None) for partition, offset, key in sent]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(f"{scratch_dir}/change_messages.parquet")
    assert rows_of_spark(key_partition_conflicts(spark, scratch_dir)) == [("cdc.public.claims", "moved", 2, 2)]
