"""Keep the published daily summary right by moving changed claims between its groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.operators.analytics import SUMMARY_GROUP, summary_measures, summary_of_measures
from changeloom.operators.conform import typed_field
from changeloom.operators.decode import LONG_MIN, change_events
from changeloom.operators.specs import CLAIMS
from changeloom.session import new_work_dir
from changeloom.sources.sinks import materialize
from changeloom.sources.tables import read_change_messages

SUMMARY_COLUMNS = ("service_date", "claim_type", "claim_status", "billed_amount", "paid_amount")


def newest_claims(messages: DataFrame) -> DataFrame:
    """Per claim, its newest event as one struct that sorts by source order."""
    kinds = dict(CLAIMS.typed)
    order = [F.coalesce("ts_ms", F.lit(LONG_MIN)).alias("ts_ms"), "offset", "partition"]
    values = [typed_field(F.col("payload"), c, kinds[c]).alias(c) for c in SUMMARY_COLUMNS]
    event = F.struct(*order, (F.col("cdc_op") != "DELETE").alias("live"), *values)
    return change_events(messages, [CLAIMS]).groupBy("id").agg(F.max(event).alias("newest"))


def moved_measures(held: DataFrame, arrived: DataFrame) -> DataFrame:
    """What changed claims add to the summary's measures per group: their old values
    leave the group they were in, and the new ones enter theirs."""
    both = (arrived.withColumnRenamed("newest", "new").join(held.withColumnRenamed("newest", "old"), "id", "left")
            .filter(F.col("old").isNull() | (F.col("new") > F.col("old"))))
    sides = F.explode(F.array(F.struct(F.lit(-1).alias("sign"), F.col("old").alias("row")),
                              F.struct(F.lit(1).alias("sign"), F.col("new").alias("row"))))
    return summary_measures(both.select(sides.alias("side")).select("side.sign", "side.row.*").filter("live"), "sign")


def daily_summary_restatements(spark: SparkSession, data_dir: str, cut: str = "2024-07-01", output: str | None = None
                               ) -> DataFrame:
    """Publish the daily summary from the messages that arrived before ``cut`` (UTC),
    bring it up to date from those that arrived since, and list the days of service
    before ``cut`` whose figures changed.

    The update reads the written summary and only claims with new messages. Below
    ``output``, ``published`` and ``updated`` hold the two summaries."""
    root = output or new_work_dir(spark, "daily-summary")
    messages = read_change_messages(spark, data_dir)
    early = F.col("timestamp") < F.lit(cut).cast("timestamp")
    held = materialize(spark, newest_claims(messages.filter(early)), "", output=f"{root}/claims")
    live = held.select("newest.*").filter("live").withColumn("sign", F.lit(1))
    measures = materialize(spark, summary_measures(live, "sign"), "", output=f"{root}/measures")
    materialize(spark, summary_of_measures(measures), "", output=f"{root}/published")

    moved = moved_measures(held, newest_claims(messages.filter(~early)))
    names = [c for c in measures.columns if c not in SUMMARY_GROUP]
    # Grouping, unlike a join, also brings groups with NULL in their key together.
    groups = (measures.withColumn("published", F.lit(True)).unionByName(moved.withColumn("published", F.lit(False)))
              .groupBy(*SUMMARY_GROUP).agg(
                  *[F.sum(c).cast(measures.schema[c].dataType).alias(c) for c in names],
                  F.max(F.when(F.col("published"), F.struct(*names))).alias("before")))
    groups = materialize(spark, groups, "", output=f"{root}/groups")
    materialize(spark, summary_of_measures(groups), "", output=f"{root}/updated")

    def figures(name: str, prefix: str = "") -> list[F.Column]:
        amounts = [F.when(F.col(f"{prefix}{a}_amounts") > 0, F.col(f"{prefix}total_{a}")).alias(f"{a}_{name}")
                   for a in ("billed", "paid")]
        return [F.coalesce(f"{prefix}total_claims", F.lit(0)).alias(f"claims_{name}"), *amounts]
    pairs = groups.filter(F.col("service_date") < F.lit(cut).cast("date")).select(
        *SUMMARY_GROUP, *figures("before", "before."), *figures("after"))
    same = [F.col(f"{c}_before").eqNullSafe(F.col(f"{c}_after")) for c in ("claims", "billed", "paid")]
    return pairs.filter(~(same[0] & same[1] & same[2])).select(
        *SUMMARY_GROUP, *[f"{c}_{t}" for c in ("claims", "billed", "paid") for t in ("before", "after")])
