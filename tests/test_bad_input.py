"""Malformed and extreme change messages, decimals and merges, on rows made up for
these tests."""

import base64
import datetime as dt

import pytest
from pyspark.sql import functions as F

from changeloom.functions.wire import base64_decimal
from changeloom.operators.decode import change_events, classify_messages
from changeloom.plans import current_state, history, ingest, monitoring
from changeloom.sources.sinks import materialize
from tests.conftest import data_dir

MESSAGES = "topic string, partition int, offset long, key binary, value binary, timestamp timestamp"
NOW = dt.datetime(2025, 1, 1)


def log(spark, values, topic="cdc.public.claims"):
    return spark.createDataFrame([(topic, 0, i, None, v.encode() if v is not None else None, NOW)
                                  for i, v in enumerate(values)], MESSAGES)


@pytest.mark.parametrize("value, outcome, reason", [
    ('{"claim_id":"a"}', "staged", None),
    (' {"claim_id":"a","x":null}\n', "staged", None),
    ('{"claim_id":"a"} trailing', "rejected", "invalid_json"),
    ('{"claim_id":"a"}{"claim_id":"b"}', "rejected", "invalid_json"),
    ('{"claim_id":"a"},"b":{"c":1}', "rejected", "invalid_json"),
    ("null x", "rejected", "invalid_json"),
    ("null", "tombstone", None), ("", "tombstone", None), (None, "tombstone", None),
    ("[1]", "rejected", "not_object"), ("{}", "rejected", "missing_key"),
])
def test_message_outcomes(spark, value, outcome, reason):
    row = classify_messages(log(spark, [value])).first()
    assert (row.outcome, row.reason) == (outcome, reason)


def test_source_time_out_of_range_is_absent(spark):
    rows = change_events(log(spark, [f'{{"claim_id":"a","__source_ts_ms":{t}}}' for t in
                                     (2 ** 63 - 1, -2 ** 63, 253402300799999, 0)])).orderBy("offset").collect()
    assert [r.captured_at for r in rows[:2]] == [None, None] == [r.ts_ms for r in rows[:2]]
    assert rows[2].captured_at.year == 9999 and rows[3].captured_at == dt.datetime(1970, 1, 1)


def test_decimals_of_any_length(spark):
    values = [(5, 1), (-5, 1), (200, 2), (-12345, 9), (12345, 20), (10 ** 17, 8), (-10 ** 17, 30), (2 ** 70, 10)]
    rows = spark.createDataFrame([(i, base64.b64encode(v.to_bytes(n, "big", signed=True)).decode())
                                  for i, (v, n) in enumerate(values)] + [(99, "")], "i int, t string")
    got = [r.v for r in rows.select("i", base64_decimal(F.col("t")).alias("v")).orderBy("i").collect()]
    assert [None if v is None else int(v * 100) for v in got] == [v for v, _ in values[:-1]] + [None, None]


TARGET = "claim_id string, plan string, cdc_op string, source_ts timestamp_ntz, ingested_at timestamp_ntz, _deleted boolean"


def merged(spark, merge, image, target, change):
    """The row left for one claim: plan, op, day of source time, stamped now, deleted."""
    rows = spark.createDataFrame([("a", *target)] if target else [], TARGET)
    last_op, day, plan = change
    changes = spark.createDataFrame([("a", last_op, dt.datetime(2024, 1, day), (plan,) if plan else None)],
                                    f"claim_id string, last_op string, last_time timestamp_ntz, {image} struct<plan:string>")
    out = merge(rows, changes, "claim_id", ["plan"], F.lit("2025-01-01").cast("timestamp_ntz")).collect()
    return [(r.plan, r.cdc_op, r.source_ts.day, r.ingested_at.year == 2025, r._deleted) for r in out]


OLD = dt.datetime(2024, 1, 5)
LIVE, GONE = ("P1", "INSERT", OLD, OLD, False), ("P1", "DELETE", OLD, OLD, True)


def test_common_pair_spreads_over_files(spark):
    rows = spark.range(20000).select(F.lit("2024-01-01").alias("day"), F.lit("dental").alias("type"), "id")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # else so few rows share one task
    written = materialize(spark, rows, "one-pair", ["day", "type", "id"])
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    sizes = [r["count"] for r in written.groupBy(F.input_file_name()).count().collect()]
    assert max(sizes) < 15000


def test_ingest_writes_tables_rejects_counts_and_progress(spark, scratch_dir):
    folder, root = data_dir("odd"), f"{scratch_dir}/out"
    rows = ingest.ingest_changes_to_staging(spark, folder, output=root)
    counts = {(r.staging_table, r.outcome): r.records for r in spark.read.parquet(f"{root}/counts").collect()}
    assert counts == {(r.staging_table, r.outcome): r.records for r in ingest.batch_outcome_counts(spark, folder).collect()}
    for table in ("claims", "members", "providers"):
        staged = spark.read.parquet(f"{root}/staging/{table}")
        assert {r[0] for r in staged.select("staging_table").distinct().collect()} == {f"CDC_STAGING.{table.upper()}"}
        assert staged.count() == counts[f"CDC_STAGING.{table.upper()}", "staged"]
    assert rows.count() == sum(n for (_, outcome), n in counts.items() if outcome == "staged")
    assert spark.read.parquet(f"{root}/rejects").count() == ingest.reject_bad_messages(spark, folder).count()
    assert spark.read.parquet(f"{root}/progress").count() > 3


def test_distinct_estimates_stay_within_five_percent(spark):
    folder = data_dir("sf0.1")
    live = current_state.live_claims(spark, folder).filter("provider_npi is not null and member_id is not null")
    exact = dict(live.groupBy("provider_npi").agg(F.count_distinct("member_id")).collect())
    for r in current_state.approx_distinct_members_per_provider(spark, folder).collect():
        assert abs(r.approx_members - exact[r.provider_npi]) <= 0.05 * exact[r.provider_npi]
    events = change_events(spark.read.parquet(f"{folder}/change_messages.parquet").filter("topic like '%claims'"))
    days = dict(events.filter("ts_ms is not null").groupBy(F.to_date("captured_at")).agg(F.count_distinct("id")).collect())
    for r in monitoring.distinct_claims_daily_approx(spark, folder).collect():
        assert abs(r.approx_claims - days[r.day]) <= 0.05 * days[r.day]


def write_log(spark, folder, name, values, topic):
    log(spark, values, topic).write.parquet(f"{folder}/{name}.parquet")


def test_lifecycle_durations(spark, scratch_dir):
    day = 86_400_000

    def event(claim, days, status, op="u"):
        return f'{{"claim_id":"{claim}","claim_type":"dental","claim_status":"{status}","__op":"{op}","__source_ts_ms":{days * day}}}'

    write_log(spark, scratch_dir, "change_messages", [
        event("a", 4, "DENIED"), event("a", 1, "PENDING", "c"), event("a", 3, "APPROVED"), event("b", 0, "PENDING"),
        event("b", 1, "APPROVED", "d"), event("c", 2, "APPROVED")], "cdc.public.claims")
    rows = history.claim_lifecycle_durations(spark, scratch_dir).collect()
    assert [tuple(r) for r in rows] == [("dental", dt.date(1970, 1, 1), 3, 2, 1.0, 1.0)]


def test_plan_changes(spark, scratch_dir):
    def event(member, days, plan, op="u"):
        return f'{{"member_id":"{member}","plan_id":{plan},"__op":"{op}","__source_ts_ms":{days * 86_400_000}}}'

    write_log(spark, scratch_dir, "member_change_log", [
        event("a", 0, '"P1"'), event("a", 40, '"P2"'), event("a", 20, "null"), event("a", 45, '"P1"'),
        event("b", 1, '"P1"'), event("b", 2, '"P9"', "d"), event("b", 3, '"P1"')], "cdc.public.members")
    rows = history.member_plan_changes_monthly(spark, scratch_dir).collect()
    assert [tuple(r) for r in rows] == [(dt.date(1970, 2, 1), 1, 2)]
