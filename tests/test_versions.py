"""Versions of the conformed table and the feed of their changes."""

from pyspark.sql import functions as F

from changeloom.plans.change_feed import conformed_change_feed
from changeloom.sources.tables import read_table
from changeloom.sources.versions import read_files, read_version, replace_rows, version_files, write_files


def test_a_change_writes_only_the_file_that_holds_it(spark, scratch_dir):
    root = f"{scratch_dir}/a table"
    rows = spark.range(1000).select("id", F.lit("old").alias("state"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_files(spark, rows, root, 0, ["id"])
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    first = version_files(spark, root, 0)
    assert len(first) > 2
    held = read_files(spark, first).filter("id = 500").withColumn("state", F.lit("new"))
    replace_rows(spark, held, root, 1, "id", ["id"])
    replace_rows(spark, held.limit(0), root, 2, "id", ["id"])
    second = version_files(spark, root, 1)
    assert len(set(first) - set(second)) == 1
    assert sorted(version_files(spark, root, 2)) == sorted(second)
    for version, changed in ((0, 0), (1, 1), (2, 1)):
        table = read_version(spark, root, version)
        assert table.count() == 1000 and table.filter("state = 'new'").count() == changed
    added = spark.createDataFrame([(1000, "new", None)], "id long, state string, _file string")
    replace_rows(spark, added, root, 3, "id", ["id"])
    assert set(second) < set(version_files(spark, root, 3))
    assert read_version(spark, root, 3).count() == 1001
