"""The full refresh writes the same tables as the jobs that make them one by one."""

import pytest

from changeloom.plans import history
from changeloom.plans.change_feed import conformed_change_feed
from changeloom.plans.restatements import daily_summary_restatements
from changeloom.plans.warehouse import warehouse_full_refresh
from changeloom.sources.tables import read_table
from tests.conftest import data_dir

STAMP = "2025-01-01T00:00:00.000000+00:00"


def test_no_messages(spark, scratch_dir):
    for name in ("change_messages", "conformed_claims"):
        read_table(spark, data_dir("odd"), name).limit(0).write.parquet(f"{scratch_dir}/{name}.parquet")
    report = warehouse_full_refresh(spark, scratch_dir).collect()
    assert [(r.row_count, r.deleted_rows or 0, r.live_paid) for r in report] == [(0, 0, None)] * 6
    assert conformed_change_feed(spark, scratch_dir).count() == 0
    assert daily_summary_restatements(spark, scratch_dir).count() == 0
    assert history.claim_lifecycle_durations(spark, scratch_dir).count() == 0
