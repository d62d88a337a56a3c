"""Per-key history jobs: version histories with validity intervals, status
transitions and late arrivals. All run on :func:`keyed_sequence`, which keeps
a hot key spread over several tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.functions.cdc import source_time
from changeloom.functions.payload import payload_date, payload_decimal, payload_string_strict, payload_text
from changeloom.operators.decode import LONG_MIN, change_events, distinct_messages
from changeloom.operators.median import median_per_group
from changeloom.operators.sequence import keyed_sequence
from changeloom.operators.specs import CLAIMS, MEMBERS
from changeloom.sources.sinks import materialize
from changeloom.sources.tables import read_change_messages, read_table


def _events(spark, data_dir, spec):
    return change_events(read_change_messages(spark, data_dir), [spec])


def _source_order():
    """Ascending source-time order: untimed first, then offset, partition."""
    return [F.coalesce(F.col("ts_ms"), F.lit(LONG_MIN)), F.col("offset"), F.col("partition")]


def claim_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per claim event: version number in source-time order, validity
    interval (until the next version's source time) and whether it is the
    current version."""
    p = F.col("payload")
    ev = _events(spark, data_dir, CLAIMS).select(
        "topic", "partition", "offset", "id", "cdc_op", "ts_ms", "captured_at",
        payload_text(p, "claim_status").alias("claim_status"),
        payload_decimal(p, "paid_amount").alias("paid_amount"))
    seq = keyed_sequence(distinct_messages(ev), "id", _source_order(), neighbours=["captured_at"])
    return seq.select(F.col("id").alias("claim_id"), F.col("_pos").cast("int").alias("version"), "cdc_op", "claim_status",
                      "paid_amount", F.col("captured_at").alias("valid_from"),
                      F.col("_next.captured_at").alias("valid_to"), F.col("_is_last").alias("is_current"),
                      F.col("partition").alias("_partition"), F.col("offset").alias("_offset"))


def member_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member versions with validity intervals, tracking plan and state."""
    p = F.col("payload")
    ev = _events(spark, data_dir, MEMBERS).select(
        "topic", "partition", "offset", "id", "cdc_op", "ts_ms", "captured_at",
        payload_text(p, "plan_id").alias("plan_id"), payload_text(p, "state").alias("state"))
    seq = keyed_sequence(distinct_messages(ev), "id", _source_order(), neighbours=["captured_at"])
    return seq.select(F.col("id").alias("member_id"), F.col("_pos").cast("int").alias("version"), "cdc_op", "plan_id", "state",
                      F.col("captured_at").alias("valid_from"), F.col("_next.captured_at").alias("valid_to"),
                      F.col("_is_last").alias("is_current"))


def status_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How claims move between statuses: consecutive non-delete events of a
    claim (source-time order) whose statuses differ, counted per pair. NULL
    is a status of its own."""
    ev = _events(spark, data_dir, CLAIMS).filter(F.col("cdc_op") != "DELETE").select(
        "topic", "partition", "offset", "id", "ts_ms",
        payload_text(F.col("payload"), "claim_status").alias("claim_status"))
    seq = keyed_sequence(distinct_messages(ev), "id", _source_order(), neighbours=["claim_status"])
    moved = seq.filter(F.col("_prev").isNotNull()
                       & ~F.col("_prev.claim_status").eqNullSafe(F.col("claim_status")))
    return (moved.groupBy(F.col("_prev.claim_status").alias("from_status"),
                          F.col("claim_status").alias("to_status"))
            .agg(F.count(F.lit(1)).alias("transitions")))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim events that arrived after an event of the same claim with a
    greater source time, with how far behind they were."""
    ev = _events(spark, data_dir, CLAIMS).filter(F.col("ts_ms").isNotNull()).select(
        "topic", "partition", "offset", "timestamp", "id", "ts_ms")
    seq = keyed_sequence(distinct_messages(ev), "id",
                         [F.col("timestamp"), F.col("partition"), F.col("offset")], running_max="ts_ms")
    late = seq.filter(F.col("_max_before") > F.col("ts_ms"))
    return late.select(F.col("id").alias("claim_id"), "partition", "offset",
                       source_time(F.col("ts_ms")).alias("source_ts"),
                       source_time(F.col("_max_before")).alias("newest_before"),
                       (F.col("_max_before") - F.col("ts_ms")).alias("behind_ms"))


def claim_lifecycle_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from a claim's first event to its first approval or denial, per claim
    type and month of the first event. Deletes and untimed events do not count."""
    p = F.col("payload")
    ev = _events(spark, data_dir, CLAIMS).filter((F.col("cdc_op") != "DELETE") & F.col("ts_ms").isNotNull())
    order = F.struct("ts_ms", "offset", "partition")
    decided = payload_text(p, "claim_status").isin("APPROVED", "DENIED")
    claims = ev.groupBy("id").agg(
        F.min_by(F.struct(payload_text(p, "claim_type").alias("claim_type"), "captured_at", "ts_ms"), order).alias("f"),
        F.min(F.when(decided, F.col("ts_ms"))).alias("decided_ms"))
    days = (F.col("decided_ms") - F.col("f.ts_ms")) / F.lit(86_400_000.0)
    claims = materialize(spark, claims.select("id", "f.claim_type", F.trunc("f.captured_at", "month").alias("month"),
                                              days.alias("days")), "claim-durations")
    group = ["claim_type", "month"]
    figures = claims.groupBy(*group).agg(F.count(F.lit(1)).alias("claims"), F.count("days").alias("decided_claims"),
                                         F.avg("days").alias("avg_days"))
    medians = median_per_group(claims, group, "days", "id", "median_days")
    same = [figures[c].eqNullSafe(medians[c]) for c in group]
    return figures.join(medians, same[0] & same[1], "left").select(
        *[figures[c] for c in figures.columns], "median_days")


def paid_development_triangle(spark: SparkSession, data_dir: str, first: str = "2024-01-01", last: str = "2024-12-01"
                              ) -> DataFrame:
    """How claims and paid totals per month of service stood at the end of each month
    from ``first`` to ``last``.

    Every version of a claim is in force from its source time until the next one's, and
    counts at the month ends in between. The log is read once for all months, and only
    versions that see a month end are spread out."""
    p = F.col("payload")
    ev = distinct_messages(_events(spark, data_dir, CLAIMS).filter(F.col("ts_ms").isNotNull()).select(
        "topic", "partition", "offset", "id", "cdc_op", "ts_ms", F.trunc("captured_at", "month").alias("month"),
        F.trunc(payload_date(p, "service_date"), "month").alias("service_month"),
        payload_decimal(p, "paid_amount").alias("paid_amount")))
    versions = keyed_sequence(ev, "id", _source_order(), neighbours=["month"]).filter(F.col("cdc_op") != "DELETE")
    start = F.greatest(F.col("month"), F.lit(first).cast("date"))
    end = F.least(F.add_months(F.col("_next.month"), -1), F.lit(last).cast("date"))
    months = F.explode(F.when(start <= end, F.sequence(start, end, F.expr("interval 1 month"))))
    return (versions.select("service_month", "paid_amount", months.alias("valuation_month"))
            .groupBy("service_month", "valuation_month")
            .agg(F.count(F.lit(1)).alias("claims"), F.sum("paid_amount").alias("paid_to_date"))
            .select("service_month", "valuation_month",
                    F.months_between("valuation_month", "service_month").cast("int").alias("development_month"),
                    "claims", "paid_to_date"))


def member_plan_changes_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members who switched plan, and their switches, per month. Events without a
    plan and deletes are passed over."""
    messages = read_table(spark, data_dir, "member_change_log")
    ev = change_events(messages, [MEMBERS]).filter((F.col("cdc_op") != "DELETE") & F.col("ts_ms").isNotNull())
    ev = distinct_messages(ev.select("topic", "partition", "offset", "id", "ts_ms", "captured_at",
                                     payload_string_strict(F.col("payload"), "plan_id").alias("plan_id")))
    seq = keyed_sequence(ev.filter("plan_id is not null"), "id", _source_order(), neighbours=["plan_id"])
    return (seq.filter(F.col("plan_id") != F.col("_prev.plan_id"))
            .groupBy(F.trunc("captured_at", "month").alias("month"))
            .agg(F.count_distinct("id").alias("members"), F.count(F.lit(1)).alias("switches")))
