"""Decode raw change messages: classify, parse and key them.

A message is a Kafka-shaped row ``(topic, partition, offset, key, value,
timestamp)``. Its value is UTF-8 JSON bytes. Classification happens on the raw
bytes first, so tombstones and malformed records are told apart before
parsing turns both into NULL:

* ``tombstone``: value null, empty, or the JSON literal ``null``;
* ``rejected`` with the first reason that applies: ``invalid_utf8``,
  ``invalid_json`` (unparseable, or an object repeating a member name),
  ``not_object``, ``missing_key`` (the topic's key field absent, null or not a
  string);
* ``staged``: everything else.

All of this is row-local: no shuffle, and the JSON is parsed once into a
VARIANT that later projections read field by field.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeloom.functions.cdc import normalize_op, source_time, staging_table_name, valid_epoch_ms
from changeloom.functions.payload import payload_long, payload_string_strict, payload_text
from changeloom.operators.specs import CAPTURED, TableSpec

MESSAGE_ID = ("topic", "partition", "offset")
LONG_MIN = -(2 ** 63)
_END = uuid.uuid4().hex


def include_tables(messages: DataFrame, specs: Sequence[TableSpec] = CAPTURED) -> DataFrame:
    """Keep only the captured tables' topics (heartbeats and other tables fall
    outside the subscription). The predicate reaches the Parquet scan."""
    return messages.filter(F.col("topic").isin([s.topic for s in specs]))


def parse_once(parsed: Column) -> Column:
    """Pin a parse to the projection that computes it.

    Without this, the optimizer inlines the parse into every filter above it
    and pushes those filters towards the scan, so each payload would be parsed
    several times, before any repartitioning. Guarding the expression with
    the task's partition id (always true) makes it non-deterministic, which
    stops filters from being pushed through the projection; the value is the
    same on every attempt of a task.
    """
    return F.when(F.spark_partition_id() >= 0, parsed)


def parse_strict(text: Column) -> Column:
    """JSON text as a VARIANT; NULL unless the text is exactly one JSON value.

    The parser stops at the end of the first value, so the text is parsed as a
    member of an object: anything after its value then breaks the object, or adds
    a member to it. The second member's name differs per session and cannot be
    repeated by a payload on purpose."""
    wrapped = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit(f',"{_END}":0}}')))
    members = F.size(wrapped.cast("map<string,variant>"))
    return F.when(members == 2, F.variant_get(wrapped, "$.v", "variant"))


def _key_of(payload: Column, specs: Sequence[TableSpec]) -> Column:
    expr = None
    for spec in specs:
        cond = F.col("topic") == F.lit(spec.topic)
        value = payload_string_strict(payload, spec.key)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def classify_messages(messages: DataFrame, specs: Sequence[TableSpec] = CAPTURED) -> DataFrame:
    """Add ``staging_table``, ``payload`` (VARIANT), ``id``, ``outcome`` and
    ``reason`` to every message of the captured topics."""
    text = F.col("value").cast("string")
    utf8 = F.is_valid_utf8(text)
    df = include_tables(messages, specs).select(
        "*",
        staging_table_name(F.col("topic")).alias("staging_table"),
        parse_once(F.when(utf8, parse_strict(text))).alias("payload"),
    )
    df = df.withColumn("id", _key_of(F.col("payload"), specs))
    empty = F.col("value").isNull() | (F.octet_length("value") == 0)
    reason = (
        F.when(empty, F.lit(None))
        .when(~F.is_valid_utf8(text), F.lit("invalid_utf8"))
        .when(F.col("payload").isNull(), F.lit("invalid_json"))
        .when(F.is_variant_null("payload"), F.lit(None))
        .when(~F.ltrim(text, F.lit(" \t\n\r")).startswith("{"), F.lit("not_object"))
        .when(F.col("id").isNull(), F.lit("missing_key"))
    )
    outcome = (
        F.when(empty | F.is_variant_null("payload"), F.lit("tombstone"))
        .when(reason.isNotNull(), F.lit("rejected"))
        .otherwise(F.lit("staged"))
    )
    return df.withColumn("reason", reason).withColumn("outcome", outcome)


def with_event_columns(staged: DataFrame) -> DataFrame:
    """Lift change metadata out of a staged payload: ``cdc_op`` (normalized),
    ``ts_ms`` (integer ``__source_ts_ms`` within the timestamp range, or NULL), ``captured_at``."""
    p = F.col("payload")
    return (
        staged.withColumn("cdc_op", normalize_op(payload_text(p, "__op"), payload_text(p, "__deleted")))
        .withColumn("ts_ms", valid_epoch_ms(payload_long(p, "__source_ts_ms")))
        .withColumn("captured_at", source_time(F.col("ts_ms")))
    )


def change_events(messages: DataFrame, specs: Sequence[TableSpec] = CAPTURED) -> DataFrame:
    """Good change events of the captured topics, one row per message copy.

    Columns: topic, staging_table, partition, offset, timestamp, id, payload,
    cdc_op, ts_ms, captured_at. Redelivered copies are identical rows; callers
    that count messages remove them with :func:`distinct_messages`, while
    latest-per-key reductions need not (copies tie and agree).
    """
    staged = classify_messages(messages, specs).filter(F.col("outcome") == "staged")
    return with_event_columns(staged).drop("outcome", "reason", "key", "value")


def distinct_messages(df: DataFrame, id_columns: Sequence[str] = MESSAGE_ID) -> DataFrame:
    """One row per (topic, partition, offset): redelivered copies are equal
    rows, so any one may stand for all. Apply after projecting to the columns
    needed, so the shuffle moves only those."""
    return df.dropDuplicates(list(id_columns))


def event_order(ts: str = "ts_ms", offset: str = "offset", partition: str = "partition") -> list[Column]:
    """Source-time order of change events: greatest source time wins, an
    absent time ranks below any timed event, ties go to the greater offset and
    then the greater partition."""
    return [F.coalesce(F.col(ts), F.lit(LONG_MIN)), F.col(offset), F.col(partition)]


def arrival_order() -> list[Column]:
    """Broker arrival order: append time, then partition, then offset."""
    return [F.col("timestamp"), F.col("partition"), F.col("offset")]
