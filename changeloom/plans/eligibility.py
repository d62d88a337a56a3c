"""Eligibility: what a member was enrolled in on the day of service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.functions.payload import payload_text
from changeloom.operators.asof import join_last_before
from changeloom.operators.conform import active, current_state
from changeloom.operators.decode import change_events
from changeloom.operators.merge import DELETE
from changeloom.operators.specs import CLAIMS, MEMBERS
from changeloom.sources.tables import read_change_messages, read_table

DAY_MS = 86_400_000


def claims_plan_at_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """The plan that each live claim was filed under, beside the plan that its member
    held at the end of the day of service. Later changes of the member do not matter."""
    claims = active(current_state(
        change_events(read_change_messages(spark, data_dir), [CLAIMS]), CLAIMS,
        (("member_id", "text"), ("service_date", "date"), ("plan_id", "text"))))
    members = change_events(read_table(spark, data_dir, "member_change_log"), [MEMBERS]).select(
        F.col("id").alias("member_id"), "ts_ms", "offset", "partition", "cdc_op",
        payload_text(F.col("payload"), "plan_id").alias("plan_id"))
    day_end = (F.unix_date("service_date") + 1).cast("long") * DAY_MS
    held = join_last_before(claims.select("claim_id", "member_id", "service_date", "plan_id"), members, "member_id",
                            day_end, ["ts_ms", "offset", "partition"], ["cdc_op", "plan_id"], "held")
    enrolled = F.coalesce(F.col("held.cdc_op") != DELETE, F.lit(False))
    return held.select("claim_id", "member_id", "service_date", "plan_id", enrolled.alias("enrolled"),
                       F.when(enrolled, F.col("held.plan_id")).alias("member_plan_id"))
