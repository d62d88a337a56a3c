"""Physical plans have the shape the jobs rely on at scale."""

from changeloom.plans import ingest, monitoring
from tests.conftest import data_dir


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_ingest(spark):
    plan = _plan(ingest.ingest_changes_to_staging(spark, data_dir("sf0.001")))
    assert "EvalPython" not in plan and "MapInPandas" not in plan


def test_top_keys_use_group_limit(spark):
    df = monitoring.hot_keys_top(spark, data_dir("sf0.001"))
    plan = _plan(df)
    assert "WindowGroupLimit" in plan
