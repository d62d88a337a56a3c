"""Capture jobs against a plain-Python reading of the same tables."""

import base64
import datetime as dt
import decimal
import json

import pyarrow.parquet as pq

from changeloom.plans import capture_jobs
from changeloom.plans.current_state import current_claim_state
from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import data_dir

FOLDER = "odd"
AMOUNTS = ("billed_amount", "allowed_amount", "paid_amount")
DATES = ("service_date", "discharge_date")
TIMES = ("created_at", "updated_at")
COLUMNS = ("claim_id", "member_id", "provider_npi", "service_date", "discharge_date", "diagnosis_code",
           "procedure_code", "billed_amount", "allowed_amount", "paid_amount", "claim_status", "claim_type",
           "plan_id", "created_at", "updated_at")


def _decode(name, value):
    if value is None:
        return None
    if name in AMOUNTS:
        return round(float(decimal.Decimal(int.from_bytes(base64.b64decode(value), "big", signed=True)) / 100), 6)
    if name in DATES:
        return dt.date(1970, 1, 1) + dt.timedelta(days=value)
    if name in TIMES:
        return dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=value)
    return value


def _envelopes():
    return pq.read_table(f"{data_dir(FOLDER)}/claim_envelopes.parquet").to_pylist()


def test_wire_type_decode(spark):
    want = [tuple(_decode(c, e["after"][c]) for c in COLUMNS) + (e["op"], e["source"]["ts_ms"])
            for e in _envelopes() if e["after"] is not None]
    got = rows_of_spark(capture_jobs.wire_type_decode(spark, data_dir(FOLDER)))
    assert_same_rows(got, want, "wire_type_decode")


def test_envelope_current_state(spark):
    ops = {"c": "INSERT", "u": "UPDATE", "d": "DELETE", "r": "SNAPSHOT"}
    best = {}
    for e in _envelopes():
        if e["source"]["schema"] != "public" or e["source"]["table"] != "claims":
            continue
        image = e["before"] if e["op"] == "d" else e["after"]
        if image is None or image["claim_id"] is None:
            continue
        rank = (e["source"]["ts_ms"], e["source"]["lsn"])
        if image["claim_id"] not in best or rank > best[image["claim_id"]][0]:
            best[image["claim_id"]] = (rank, e, image)
    want = []
    for cid, (_, e, image) in best.items():
        want.append((cid, image["member_id"], image["provider_npi"], _decode("service_date", image["service_date"]),
                     _decode("billed_amount", image["billed_amount"]), _decode("paid_amount", image["paid_amount"]),
                     image["claim_status"], image["claim_type"], ops.get(e["op"], "INSERT"),
                     dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=e["source"]["ts_ms"]), e["op"] == "d"))
    got = rows_of_spark(capture_jobs.envelope_current_state(spark, data_dir(FOLDER)))
    assert_same_rows(got, want, "envelope_current_state")


def test_capture_claim_changes(spark):
    want = []
    for e in _envelopes():
        if e["source"]["schema"] != "public" or e["source"]["table"] != "claims":
            continue
        image = (e["before"] if e["op"] == "d" else e["after"]) or {c: None for c in COLUMNS}
        payload = {c: image[c] for c in COLUMNS}
        payload.update(pipeline="cdc-capture", __op=e["op"], __source_ts_ms=e["source"]["ts_ms"],
                       __deleted="true" if e["op"] == "d" else "false")
        want.append(("cdc.public.claims", image["claim_id"], json.dumps({"claim_id": image["claim_id"]},
                     sort_keys=True), json.dumps(payload, sort_keys=True)))
    df = capture_jobs.capture_claim_changes(spark, data_dir(FOLDER))
    rows = df.collect()
    got = [(r.topic, r.claim_id, json.dumps(json.loads(r.key_json), sort_keys=True),
            json.dumps(json.loads(r.payload), sort_keys=True)) for r in rows]
    assert_same_rows(got, want, "capture_claim_changes")
    partitions = {}
    for r in rows:
        assert 0 <= r.partition <= 3
        assert partitions.setdefault(r.claim_id, r.partition) == r.partition


def test_snapshot_diff_round_trip(spark):
    diff = capture_jobs.snapshot_diff_capture(spark, data_dir(FOLDER)).collect()
    table = pq.read_table(f"{data_dir(FOLDER)}/claim_extracts.parquet").to_pylist()
    dates = sorted({r["extract_date"] for r in table})
    def as_json(r):
        out = {}
        for c in COLUMNS:
            v = r[c]
            out[c] = (v.isoformat() if isinstance(v, (dt.date, dt.datetime)) else
                      float(v) if isinstance(v, decimal.Decimal) else v)
        return out
    old = {r["claim_id"]: as_json(r) for r in table if r["extract_date"] == dates[0]}
    new = {r["claim_id"]: as_json(r) for r in table if r["extract_date"] == dates[-1]}
    state = dict(old)
    for r in diff:
        if r.op == "d":
            del state[r.claim_id]
        else:
            after = json.loads(r.after_json)
            state[r.claim_id] = {c: after[c] for c in COLUMNS}
    def norm(d):
        return {k: {c: (dt.datetime.fromisoformat(v).isoformat() if c in TIMES and v else v) for c, v in row.items()}
                for k, row in d.items()}
    assert norm(state) == norm(new)
    assert {r.source_ts_ms for r in diff} == {
        int(dt.datetime.combine(dates[-1], dt.time(), dt.timezone.utc).timestamp() * 1000)}


def test_current_claims_are_written(spark, scratch_dir):
    path = f"{scratch_dir}/current"
    returned = current_claim_state(spark, data_dir(FOLDER), output=path)
    written = spark.read.parquet(path)
    assert written.columns == returned.columns
    assert written.count() == written.select("claim_id").distinct().count() > 0
