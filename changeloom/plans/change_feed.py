"""The conformed claims table as a series of versions, with a feed of what each merge
changed for the tables that are built from it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.operators.conform import typed_field
from changeloom.operators.decode import change_events
from changeloom.operators.merge import DELETE, merge_soft_delete
from changeloom.operators.specs import CLAIMS, CONFORMED_ATTRIBUTES
from changeloom.plans.merges import _KINDS, CLUSTER_BY, CONFORMED_COLUMNS, now_column
from changeloom.session import new_work_dir
from changeloom.sources.sinks import materialize
from changeloom.sources.tables import read_change_messages, read_table
from changeloom.sources.versions import files_of, read_files, replace_rows, version_files, write_files

MONTHLY = ("2024-08-01", "2024-09-01", "2024-10-01", "2024-11-01", "2024-12-01", "2025-01-01", "2025-02-01")


def changes_by_merge(messages: DataFrame, merges: Sequence[str]) -> DataFrame:
    """Per claim and merge, the newest event and the newest one that is no delete among
    the messages that arrived before the merge and not before the one preceding it.

    Both carry their order in front, so the greatest over several merges is the newest
    over all their messages. Events without a source time are left out."""
    number = F.coalesce(*[F.when(F.col("timestamp") < F.lit(now).cast("timestamp"), F.lit(i))
                          for i, now in enumerate(merges, 1)])
    events = change_events(messages, [CLAIMS]).withColumn("merge", number).filter("merge is not null and ts_ms is not null")
    order = ["ts_ms", "offset", "partition"]
    values = [typed_field(F.col("payload"), a, _KINDS[a]).alias(a) for a in CONFORMED_ATTRIBUTES]
    return events.groupBy(F.col("id").alias("claim_id"), "merge").agg(
        F.max(F.struct(*order, "cdc_op", "captured_at")).alias("last"),
        F.max(F.when(F.col("cdc_op") != DELETE, F.struct(*order, *values))).alias("v"))


def changed_rows(old: DataFrame, merged: DataFrame, now: F.Column) -> DataFrame:
    """The merged rows that differ from the old ones or are new, with the old row's
    ``_file``, the kind of ``change`` and the names of the ``changed`` columns."""
    before = old.select("claim_id", "_file", F.struct(*CONFORMED_COLUMNS).alias("_old"))
    names = F.concat_ws(",", *[F.when(~F.col(c).eqNullSafe(F.col(f"_old.{c}")), F.lit(c))
                               for c in CONFORMED_COLUMNS if c != "ingested_at"])
    new = F.col("_old").isNull()
    flipped = ~F.col("_deleted").eqNullSafe(F.col("_old._deleted"))
    kind = (F.when(new, "insert").when(flipped & F.col("_deleted"), "delete").when(flipped, "restore").otherwise("update"))
    return (merged.join(before, "claim_id", "left")
            .withColumns({"change": kind, "changed": F.when(~new, names), "merged_at": now})
            .filter(new | (F.col("changed") != "")).drop("_old"))


def conformed_change_feed(spark: SparkSession, data_dir: str, merges: Sequence[str] = MONTHLY,
                          output: str | None = None) -> DataFrame:
    """Merge the claims log into the conformed table month by month, and list what each
    merge inserted, updated, deleted or restored.

    Each merge, named by its time (UTC), takes the messages that arrived before it. The
    log is parsed once; a merge reads only claims with new messages, and of the table
    the files that hold them. All versions stay readable below ``<output>/table``
    (:func:`changeloom.sources.versions.read_version`); version 0 is the table as given."""
    root = output or new_work_dir(spark, "conformed-versions")
    table = f"{root}/table"
    write_files(spark, read_table(spark, data_dir, "conformed_claims").select(*CONFORMED_COLUMNS), table, 0, CLUSTER_BY)
    log = materialize(spark, changes_by_merge(read_change_messages(spark, data_dir), merges), "claim-changes")
    for version, time in enumerate(merges, 1):
        arrived = log.filter(F.col("merge") == version).select("claim_id")
        changes = (log.filter(F.col("merge") <= version).join(arrived, "claim_id", "left_semi")
                   .groupBy("claim_id").agg(F.max("last").alias("last"), F.max("v").alias("v"))
                   .select("claim_id", F.col("last.cdc_op").alias("last_op"), F.col("last.captured_at").alias("last_time"), "v"))
        files = version_files(spark, table, version - 1)
        holding = read_files(spark, files).select("claim_id", "_file").join(arrived, "claim_id", "left_semi")
        # Without any such file, one stands for the table's columns.
        old = read_files(spark, files_of(holding, files) or files[:1]).join(arrived, "claim_id", "left_semi")
        now = now_column(time)
        merged = merge_soft_delete(old.select(*CONFORMED_COLUMNS), changes, "claim_id", CONFORMED_ATTRIBUTES, now)
        changed = materialize(spark, changed_rows(old, merged, now), "", output=f"{root}/changes/version={version}")
        replace_rows(spark, changed.select(*CONFORMED_COLUMNS, "_file"), table, version, "claim_id", CLUSTER_BY)
    return (spark.read.parquet(f"{root}/changes")
            .select(F.col("version").cast("int").alias("version"), "claim_id", "change", "changed", "merged_at"))
