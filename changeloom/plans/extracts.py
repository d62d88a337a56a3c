"""Jobs over the source-table extracts and the conformed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.operators.merge import insert_missing, update_where
from changeloom.operators.reconcile import classify_pair
from changeloom.operators.specs import CONFORMED_ATTRIBUTES
from changeloom.plans.merges import CLUSTER_BY, DEFAULT_NOW, now_column
from changeloom.sources.sinks import materialize
from changeloom.sources.tables import read_earliest_extract, read_latest_extract, read_table


def claims_extract_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest claims extract with member and provider attributes from
    their latest extracts (exact id matches, text as stored)."""
    claims = read_latest_extract(spark, data_dir, "claim_extracts")
    members = read_latest_extract(spark, data_dir, "member_extracts").select(
        "member_id", F.col("state").alias("member_state"), F.col("gender").alias("member_gender"))
    providers = read_latest_extract(spark, data_dir, "provider_extracts").select(
        "provider_npi", F.col("specialty").alias("provider_specialty"), "network_flag")
    out = claims.join(members, "member_id", "left").join(providers, "provider_npi", "left")
    return out.select("claim_id", "service_date", "claim_type", "claim_status", "paid_amount", "member_id",
                      "member_state", "member_gender", "provider_npi", "provider_specialty", "network_flag")


def claim_update_touch(spark: SparkSession, data_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """Approve pending claims served before 2024-07-01 in the latest extract,
    stamping ``updated_at`` as the source table's update trigger does."""
    claims = read_latest_extract(spark, data_dir, "claim_extracts")
    cond = (F.col("claim_status") == "PENDING") & (F.col("service_date") < F.lit("2024-07-01").cast("date"))
    return update_where(claims, cond, {"claim_status": "APPROVED"}, now_column(now)).select(*claims.columns)


def seed_insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest extract into a table seeded with the earliest one,
    inserting only claims not yet present."""
    target = read_earliest_extract(spark, data_dir, "claim_extracts")
    incoming = read_latest_extract(spark, data_dir, "claim_extracts")
    order = [F.col("updated_at").isNull(), F.col("updated_at"), F.col("created_at").isNull(), F.col("created_at")]
    return insert_missing(target, incoming, "claim_id", order)


def conformed_extract_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each claim of the conformed table against the extract of the
    same date (the earliest extract)."""
    target = read_table(spark, data_dir, "conformed_claims")
    source = read_earliest_extract(spark, data_dir, "claim_extracts")
    return classify_pair(target, source, "claim_id", CONFORMED_ATTRIBUTES, "target", "source")


def conformed_clustered_layout(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Rewrite the conformed claims table range-partitioned and sorted by
    service date and claim type; rows are unchanged."""
    return materialize(spark, read_table(spark, data_dir, "conformed_claims"), "conformed_claims_clustered",
                       CLUSTER_BY, output)
