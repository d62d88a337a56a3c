"""Every table of the warehouse from one reading of the change log."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.operators.analytics import daily_claim_summary, newest_first
from changeloom.operators.conform import active, current_state
from changeloom.operators.decode import classify_messages, distinct_messages, include_tables, with_event_columns
from changeloom.operators.merge import merge_soft_delete
from changeloom.operators.specs import CAPTURED, CLAIMS, CONFORMED_ATTRIBUTES
from changeloom.operators.staging import REJECT_COLUMNS, STAGING_COLUMNS, rejects_from_classified, staged_from_classified
from changeloom.plans.current_state import CLAIM_STATE_COLUMNS
from changeloom.plans.merges import CLUSTER_BY, CONFORMED_COLUMNS, DEFAULT_NOW, claim_changes, now_column
from changeloom.session import new_work_dir
from changeloom.sources.sinks import materialize
from changeloom.sources.tables import read_change_messages, read_table


def warehouse_full_refresh(spark: SparkSession, data_dir: str, now=DEFAULT_NOW, consumed_at=None,
                           output: str | None = None) -> DataFrame:
    """Build and write the staging, conformed and summary tables in one run, and report
    the rows, deleted rows and live paid total of each.

    Payloads are parsed once: the decoded messages are stored by topic and outcome, and
    every table is made from the part that it needs. Tables lie below ``output`` in
    folders of their names, rejected messages in ``REJECTS``."""
    root = output or new_work_dir(spark, "warehouse")
    messages = distinct_messages(include_tables(read_change_messages(spark, data_dir)))
    classified = classify_messages(messages)
    classified.write.partitionBy("topic", "outcome").parquet(f"{root}/parsed")
    parsed = spark.read.schema(classified.schema).parquet(f"{root}/parsed")

    def write(name: str, rows: DataFrame, cluster_by: tuple[str, ...] = ()) -> DataFrame:
        return materialize(spark, rows, "", cluster_by, f"{root}/{name}")

    write("REJECTS", rejects_from_classified(parsed).select(*REJECT_COLUMNS))
    tables = {}
    for spec in CAPTURED:
        name = f"CDC_STAGING.{spec.name.upper()}"
        staged = staged_from_classified(parsed.filter(F.col("topic") == spec.topic), consumed_at)
        tables[name] = write(name, staged.select(*STAGING_COLUMNS))
    events = with_event_columns(parsed.filter((F.col("topic") == CLAIMS.topic) & (F.col("outcome") == "staged")))
    target = read_table(spark, data_dir, "conformed_claims").select(*CONFORMED_COLUMNS)
    merged = merge_soft_delete(target, claim_changes(events), "claim_id", CONFORMED_ATTRIBUTES, now_column(now))
    tables["CONFORMED.CLAIMS"] = write("CONFORMED.CLAIMS", merged.select(*CONFORMED_COLUMNS), CLUSTER_BY)
    current = write("CONFORMED.CLAIMS_DYNAMIC", current_state(events, CLAIMS).select(*CLAIM_STATE_COLUMNS))
    tables["CONFORMED.CLAIMS_DYNAMIC"] = current
    tables["ANALYTICS.DAILY_CLAIM_SUMMARY"] = write(
        "ANALYTICS.DAILY_CLAIM_SUMMARY", newest_first(daily_claim_summary(active(current))))
    return reduce(DataFrame.union, [table_report(name, table) for name, table in tables.items()])


def table_report(name: str, table: DataFrame) -> DataFrame:
    """One row on a table: its rows, those deleted, and what its live rows paid. Figures
    that a table has no columns for are NULL."""
    deleted, paid = F.lit(None).cast("boolean"), F.lit(None).cast("decimal(18,2)")
    if "_deleted" in table.columns:
        deleted = F.col("_deleted")
        paid = F.when(~deleted, F.col("paid_amount"))
    elif "total_paid" in table.columns:
        paid = F.col("total_paid")
    else:
        deleted = F.col("cdc_op") == "DELETE"
    known = "_deleted" in table.columns or "cdc_op" in table.columns
    return table.agg(F.count(F.lit(1)).alias("row_count"),
                     (F.count_if(deleted) if known else F.lit(None).cast("long")).alias("deleted_rows"),
                     F.sum(paid).cast("decimal(38,2)").alias("live_paid")).select(F.lit(name).alias("table_name"), "*")
