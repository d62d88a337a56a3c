"""Operational reports over the change log: volume, capture lag, hot keys,
redelivery, partitioning conflicts, schema drift and constraint breaks.

Counting reports first reduce the log to one row per (topic, partition,
offset) over only the columns they need, so the de-duplication shuffle moves
a few narrow columns; then they aggregate with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeloom.functions.cdc import epoch_ms_of, source_time
from changeloom.operators.analytics import approx_distinct
from changeloom.operators.decode import (
    change_events,
    classify_messages,
    distinct_messages,
    include_tables,
    with_event_columns,
)
from changeloom.operators.specs import CAPTURED, CLAIMS
from changeloom.sources.tables import read_change_messages

# Rank accuracy for approximate percentiles (relative rank error about 1/accuracy).
PERCENTILE_ACCURACY = 10000


def _events(spark: SparkSession, data_dir: str, specs=CAPTURED) -> DataFrame:
    return change_events(read_change_messages(spark, data_dir), specs)


def change_volume_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and distinct keys per (topic, source day, operation)."""
    ev = distinct_messages(_events(spark, data_dir).select(
        "topic", "partition", "offset", "id", "cdc_op",
        F.to_date(F.col("captured_at")).alias("day")))
    return (ev.groupBy("topic", "day", "cdc_op")
              .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("id").alias("keys")))


def _lag_events(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = _events(spark, data_dir).filter(F.col("ts_ms").isNotNull())
    return distinct_messages(ev.select(
        "topic", "partition", "offset",
        F.to_date("timestamp").alias("day"),
        (epoch_ms_of(F.col("timestamp")) - F.col("ts_ms")).alias("lag_ms")))


def capture_lag_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture lag (broker append minus source change, ms) per topic and day."""
    return (_lag_events(spark, data_dir)
            .groupBy("topic", "day")
            .agg(F.count(F.lit(1)).alias("events"), F.avg("lag_ms").cast("double").alias("avg_lag_ms"),
                 F.max("lag_ms").alias("max_lag_ms")))


def capture_lag_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, p95 and p99 capture lag per topic (a mergeable
    quantile sketch per topic, so no group is ever gathered whole)."""
    q = F.percentile_approx("lag_ms", [0.5, 0.95, 0.99], PERCENTILE_ACCURACY)
    out = (_lag_events(spark, data_dir).groupBy("topic")
           .agg(F.count(F.lit(1)).alias("events"), q.alias("q")))
    return out.select("topic", "events", F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p95_ms"),
                      F.col("q")[2].alias("p99_ms"))


def distinct_claims_daily_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct claims changed per source day (HyperLogLog sketch)."""
    ev = _events(spark, data_dir, [CLAIMS]).filter(F.col("ts_ms").isNotNull())
    return (ev.groupBy(F.to_date("captured_at").alias("day"))
              .agg(approx_distinct("id").alias("approx_claims")))


def hot_keys_top(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` keys with most events per topic. The rank filter is planned as
    a window group limit, applied map-side before the per-topic shuffle."""
    counts = (distinct_messages(_events(spark, data_dir).select("topic", "partition", "offset", "id"))
              .groupBy("topic", "id").agg(F.count(F.lit(1)).alias("events")))
    w = Window.partitionBy("topic").orderBy(F.col("events").desc(), F.col("id").asc())
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
                  .filter(F.col("rank") <= k)
                  .select("topic", "rank", "id", "events"))


def redelivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """(topic, partition, offset) delivered more than once, with copy counts."""
    return (read_change_messages(spark, data_dir)
            .groupBy("topic", "partition", "offset").agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


def key_partition_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record keys seen in more than one partition of a topic, which breaks
    per-key ordering by offset."""
    msgs = include_tables(read_change_messages(spark, data_dir)).filter(F.col("key").isNotNull())
    keyed = msgs.select("topic", "partition", "offset",
                        F.make_valid_utf8(F.col("key").cast("string")).alias("key_text"))
    per_partition = (keyed.groupBy("topic", "key_text", "partition")
                     .agg(F.count_distinct("offset").alias("n")))
    return (per_partition.groupBy("topic", "key_text")
            .agg(F.count(F.lit(1)).alias("partitions"), F.sum("n").alias("messages"))
            .filter(F.col("partitions") >= 2))


def payload_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level payload fields per topic: how many messages carry each, how
    many as JSON null, and the first and last source time seen with it."""
    c = classify_messages(read_change_messages(spark, data_dir))
    objects = c.filter((F.col("outcome") == "staged") | (F.col("reason") == "missing_key"))
    objects = with_event_columns(objects).select("topic", "partition", "offset", "payload", "ts_ms")
    objects = distinct_messages(objects.select(
        "topic", "partition", "offset", "ts_ms",
        F.col("payload").cast("map<string,variant>").alias("fields")))
    fields = objects.select("topic", "ts_ms", F.explode("fields").alias("field", "value"))
    return (fields.groupBy("topic", "field")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_if(F.is_variant_null("value")).alias("null_values"),
                 source_time(F.min("ts_ms")).alias("first_seen"),
                 source_time(F.max("ts_ms")).alias("last_seen")))


def violation_checks(spec) -> list[Column]:
    """One column per constraint of a source table: what a payload breaks, or NULL."""
    p = F.col("payload")
    from changeloom.functions.payload import field, payload_string_strict
    checks = []
    for name in spec.not_null:
        bad = field(p, name).isNull() | F.is_variant_null(field(p, name))
        checks.append(F.when(bad, F.struct(F.lit(name).alias("column"), F.lit("not_null").alias("rule"),
                                           F.lit(None).cast("int").alias("length"))))
    for name, limit in spec.max_lengths:
        n = F.char_length(payload_string_strict(p, name))
        checks.append(F.when(n > limit, F.struct(F.lit(name).alias("column"), F.lit("max_length").alias("rule"),
                                                  n.cast("int").alias("length"))))
    return checks


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-delete staged events breaking a source constraint: one row per
    (message, column, rule) for missing required columns and text longer than
    its column limit."""
    ev = _events(spark, data_dir).filter(F.col("cdc_op") != "DELETE")
    per_topic = None
    for spec in CAPTURED:
        arr = F.filter(F.array(*violation_checks(spec)), lambda x: x.isNotNull())
        cond = F.col("topic") == F.lit(spec.topic)
        per_topic = F.when(cond, arr) if per_topic is None else per_topic.when(cond, arr)
    found = ev.select("topic", "partition", "offset", F.explode(per_topic).alias("v"))
    return distinct_messages(found.select("topic", "partition", "offset", "v.column", "v.rule", "v.length"),
                             ["topic", "partition", "offset", "column", "rule"])


def orphan_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys whose only events are deletes."""
    ev = distinct_messages(_events(spark, data_dir).select("topic", "partition", "offset", "id", "cdc_op",
                                                           "ts_ms"))
    is_delete = F.col("cdc_op") == "DELETE"
    per_key = (ev.groupBy("topic", "id")
               .agg(F.count_if(is_delete).alias("delete_events"),
                    F.count_if(~is_delete).alias("others"),
                    F.min(F.when(is_delete, F.col("ts_ms"))).alias("first_ms")))
    return (per_key.filter((F.col("others") == 0) & (F.col("delete_events") > 0))
            .select("topic", "id", "delete_events", source_time(F.col("first_ms")).alias("first_delete_at")))
