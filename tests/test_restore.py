"""Source tables rebuilt from the log; the small messages are made up for the test."""

import json

import pytest
from pyspark.sql import functions as F

from changeloom.plans import current_state
from changeloom.plans.restore import require_unique, source_tables_restore
from tests.conftest import data_dir
from tests.test_bad_input import write_log


def test_defaults_nulls_and_violations(spark, scratch_dir):
    def message(claim, **values):
        return json.dumps({"claim_id": claim, "__op": "c", "__source_ts_ms": 1, "created_at": "2024-01-01T10:00:00", **values})

    write_log(spark, scratch_dir, "change_messages", [
        message("a", member_id="m", paid_amount=1.5, updated_at=None, other=1),
        message("b", member_id="m", claim_status=None, service_date="soon", diagnosis_code="x" * 21),
        message("c", claim_status="PAID"), message("d", member_id="m", __op="d")], "cdc.public.claims")
    got = {r.id: r for r in source_tables_restore(spark, scratch_dir, output=f"{scratch_dir}/out").collect()}
    assert {i: (r.table_name, r.defaulted, r.violations) for i, r in got.items()} == {
        "a": ("claims", "claim_status", None), "b": ("claims", "updated_at", "service_date,diagnosis_code"),
        "c": ("claims", "updated_at", "member_id")}
    assert got["b"].data is None
    row = {name: value for name, value in json.loads(got["a"].data).items() if value is not None}
    assert row == {"claim_id": "a", "member_id": "m", "paid_amount": 1.5, "claim_status": "PENDING",
                   "created_at": "2024-01-01T10:00:00"}
    assert [r.claim_id for r in spark.read.parquet(f"{scratch_dir}/out/claims").collect()] == ["a"]
    assert spark.read.parquet(f"{scratch_dir}/out/violations/claims").count() == 2


def test_every_live_row_is_restored(spark, scratch_dir):
    path = data_dir("odd")
    rows = source_tables_restore(spark, path, output=f"{scratch_dir}/out")
    for table, state, key in (("claims", current_state.current_claim_state(spark, path), "claim_id"),
                              ("members", current_state.member_current_state(spark, path), "member_id"),
                              ("providers", current_state.provider_current_state(spark, path), "provider_npi")):
        live = sorted(r[0] for r in state.filter("not _deleted").select(key).collect())
        assert sorted(r.id for r in rows.filter(F.col("table_name") == table).collect()) == live


def test_repeated_keys_are_an_error(spark):
    with pytest.raises(ValueError, match="occurs 2 times"):
        require_unique(spark.createDataFrame([("a",), ("a",), ("b",)], "id string"), "id")
