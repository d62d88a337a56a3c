"""The as-of join equals looking up each row's last earlier event by hand."""

import random

import pytest
from pyspark.sql import functions as F

from changeloom.operators.asof import join_last_before


@pytest.mark.parametrize("partitions", [2, 7])
def test_last_earlier_event_per_row(spark, partitions):
    """One key holds most rows and events; times repeat on both sides."""
    rng = random.Random(1)
    rows = [(i, rng.choice(["hot", "hot", "a", "b", None]), rng.choice([None, *range(40)])) for i in range(600)]
    events = [(rng.choice(["hot", "hot", "a", "c", None]), rng.choice([None, *range(40)]), i, rng.choice([None, "x", "y"]))
              for i in range(500)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    found = join_last_before(
        spark.createDataFrame(rows, "id long, key string, at long"),
        spark.createDataFrame(events, "key string, time long, place long, value string"),
        "key", F.col("at"), ["time", "place"], ["place", "value"])
    got = {r.id: (r.key, r.at, r.event and tuple(r.event)) for r in found.collect()}
    spark.conf.set("spark.sql.shuffle.partitions", before)
    for i, key, at in rows:
        earlier = [e[1:] for e in events if None not in (key, at, e[1]) and e[0] == key and e[1] < at]
        assert got[i] == (key, at, max(earlier, key=lambda e: e[:2])[1:] if earlier else None)
    assert len(got) == len(rows)


def test_rows_without_events(spark):
    rows = spark.createDataFrame([(1, "a", 5)], "id long, key string, at long")
    events = spark.createDataFrame([], "key string, time long, value string")
    assert join_last_before(rows, events, "key", F.col("at"), ["time"], ["value"]).collect()[0].event is None
    assert join_last_before(rows.limit(0), events, "key", F.col("at"), ["time"], ["value"]).count() == 0
