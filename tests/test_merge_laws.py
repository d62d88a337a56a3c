"""Laws of the merge and sketch jobs on the dirty copy of the tables."""

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from changeloom.plans import current_state, monitoring
from tests.conftest import data_dir

FOLDER = "odd"


def test_approx_distinct_within_five_percent(spark):
    path = data_dir(FOLDER)
    approx = {r.provider_npi: r.approx_members
              for r in current_state.approx_distinct_members_per_provider(spark, path).collect()}
    live = current_state.live_claims(spark, path).filter("provider_npi IS NOT NULL AND member_id IS NOT NULL")
    exact = {r.provider_npi: r.n for r in live.groupBy("provider_npi")
             .agg(F.count_distinct("member_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n


def test_lag_quantiles_are_actual_values_within_rank_bounds(spark):
    path = data_dir(FOLDER)
    got = {r.topic: r for r in monitoring.capture_lag_quantiles_approx(spark, path).collect()}
    lags = monitoring._lag_events(spark, path).groupBy("topic").agg(F.sort_array(F.collect_list("lag_ms")).alias("v"))
    for r in lags.collect():
        values, n = r.v, len(r.v)
        for q, name in ((0.5, "p50_ms"), (0.95, "p95_ms"), (0.99, "p99_ms")):
            x = getattr(got[r.topic], name)
            assert x in values
            lo = sum(1 for v in values if v < x)
            hi = sum(1 for v in values if v <= x)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n
