"""Writers never replace what is there; readers take a batch's newest complete output."""

import os

import pytest

from changeloom.sources.sinks import materialize, read_batches, read_last_batch, write_batch


def test_existing_output_is_kept(spark, scratch_dir):
    path = f"{scratch_dir}/table"
    materialize(spark, spark.range(3), "unused", output=path)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        materialize(spark, spark.range(5), "unused", output=path)
    assert spark.read.parquet(path).count() == 3


def test_replayed_batch_counts_once(spark, scratch_dir):
    for batch_id, rows in ((0, 2), (1, 3), (1, 4), (10, 5)):
        write_batch(spark.range(rows), scratch_dir, batch_id)
    os.makedirs(f"{scratch_dir}/_batch=10/_written=9999999999999999999")  # a try that never finished
    counts = read_batches(spark, scratch_dir).groupBy("_batch").count().collect()
    assert {r["_batch"]: r["count"] for r in counts} == {0: 2, 1: 4, 10: 5}
    assert read_last_batch(spark, scratch_dir).count() == 5
