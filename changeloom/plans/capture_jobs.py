"""Capture jobs: connector envelopes and source extracts to change messages
and typed rows.

Jobs that capture changes write them as keyed messages in log order, by topic and
partition and with a tombstone after every delete, to ``output`` or a fresh folder of the shared work folder, and return what they wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.operators.capture import (
    DEFAULT_PIPELINE,
    decode_wire_types,
    diff_snapshots,
    encode_changes,
    envelope_op,
    envelope_time,
    epoch_ms_at_midnight,
    include_captured,
    insert_field,
    key_value,
    message_log,
    rewrite_deletes,
    row_json,
    snapshot_events,
    json_ready,
    unwrap,
)
from changeloom.operators.latest import latest_per_key
from changeloom.operators.specs import BY_NAME, CLAIM_COLUMNS, CLAIMS
from changeloom.session import new_work_dir
from changeloom.sources.sinks import materialize
from changeloom.sources.topics import publish_messages, read_published
from changeloom.sources.tables import read_earliest_extract, read_latest_extract, read_table

CLAIM_FIELDS = tuple(c for c, _ in CLAIM_COLUMNS)


def _published(spark: SparkSession, encoded: DataFrame, name: str, output: str | None) -> DataFrame:
    """Publish encoded changes and read the messages back as text, without tombstones."""
    path = output or new_work_dir(spark, name)
    publish_messages(message_log(encoded, F.current_timestamp()), path)
    return read_published(spark, path).filter("value is not null").select("topic", "partition", F.col("key").cast("string").alias("key_json"),
                                              F.col("value").cast("string").alias("payload"))


def capture_claim_changes(spark: SparkSession, data_dir: str, pipeline: str = DEFAULT_PIPELINE,
                          output: str | None = None) -> DataFrame:
    """Connector envelopes for claims -> flat keyed JSON messages for the
    claims topic: captured schema and table only, deletes rewritten as the
    old image flagged deleted, flattened, tagged with the pipeline name."""
    env = include_captured(read_table(spark, data_dir, "claim_envelopes"))
    flat = insert_field(unwrap(rewrite_deletes(env), F.col("source.lsn").alias("lsn")), "pipeline", pipeline)
    flat = flat.select(*CLAIM_FIELDS, "pipeline", "__op", "__source_ts_ms", "__deleted", "lsn")
    written = _published(spark, encode_changes(flat, "claim_id", CLAIMS.topic, position="lsn"), "claim-changes", output)
    return written.select("topic", "partition", key_value(F.col("key_json")).alias("claim_id"), "key_json", "payload")


def wire_type_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed claim rows decoded from the envelopes' new images: epoch-day
    dates, epoch-microsecond timestamps and base64 decimals."""
    env = read_table(spark, data_dir, "claim_envelopes").filter(F.col("after").isNotNull())
    return env.select(*decode_wire_types(F.col("after"), CLAIM_FIELDS), "op",
                      F.col("source.ts_ms").alias("source_ts_ms"))


def envelope_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed current claims straight from envelopes: the newest envelope per
    claim by source time then log position, decoded from wire types.
    Envelopes whose image carries no claim id cannot be keyed and are left
    out."""
    env = include_captured(read_table(spark, data_dir, "claim_envelopes"))
    image = F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after"))
    env = (env.withColumn("image", image).withColumn("claim_id", F.col("image.claim_id"))
           .filter(F.col("claim_id").isNotNull()))
    typed = decode_wire_types(F.col("image"), ("member_id", "provider_npi", "service_date", "billed_amount",
                                               "paid_amount", "claim_status", "claim_type"))
    latest = latest_per_key(env, ["claim_id"], [F.col("source.ts_ms"), F.col("source.lsn")],
                            typed + [envelope_op(F.col("op")).alias("cdc_op"),
                                     envelope_time(F.col("source.ts_ms")).alias("captured_at"),
                                     (F.col("op") == "d").alias("_deleted")])
    return latest.select("claim_id", "member_id", "provider_npi", "service_date", "billed_amount", "paid_amount",
                         "claim_status", "claim_type", "cdc_op", "captured_at", "_deleted")


def snapshot_capture(spark: SparkSession, data_dir: str, pipeline: str = DEFAULT_PIPELINE,
                     output: str | None = None) -> DataFrame:
    """The initial snapshot: every row of each table's latest extract as an
    ``r`` message on that table's topic."""
    parts = []
    for table, name in (("claim_extracts", "claims"), ("member_extracts", "members"),
                        ("provider_extracts", "providers")):
        spec = BY_NAME[name]
        rows = read_latest_extract(spark, data_dir, table)
        parts.append(snapshot_events(rows, spec.key, spec.topic, epoch_ms_at_midnight(F.col("extract_date")),
                                     pipeline))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return _published(spark, out, "snapshot", output).select(
        "topic", "partition", key_value(F.col("key_json")).alias("id"), "payload")


def _extract_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    old = read_earliest_extract(spark, data_dir, "claim_extracts")
    new = read_latest_extract(spark, data_dir, "claim_extracts")
    return diff_snapshots(old, new, "claim_id", list(CLAIM_FIELDS))


def snapshot_diff_capture(spark: SparkSession, data_dir: str, pipeline: str = DEFAULT_PIPELINE,
                          output: str | None = None) -> DataFrame:
    """Insert, update and delete events, hard deletes included, derived by
    comparing the earliest and the latest claims extracts. Row images are
    JSON objects of the 15 source columns; the source time is the latest
    extract date at midnight UTC (a scalar subquery). The comparison is stored once;
    the messages hold the new row, or for deletes the old one."""
    extracts = read_table(spark, data_dir, "claim_extracts")
    ts = extracts.select(epoch_ms_at_midnight(F.max("extract_date"))).scalar()
    diff = materialize(spark, _extract_diff(spark, data_dir).withColumn("source", F.struct(ts.alias("ts_ms"))),
                       "extract-diff")
    flat = insert_field(unwrap(rewrite_deletes(diff)), "pipeline", pipeline)
    flat = flat.select(*json_ready(flat, flat.columns))
    publish_messages(message_log(encode_changes(flat, "claim_id", CLAIMS.topic), F.current_timestamp()),
                     output or new_work_dir(spark, "extract-changes"))
    before = F.when(F.col("before").isNotNull(), row_json(json_ready(diff, CLAIM_FIELDS, "before")))
    after = F.when(F.col("after").isNotNull(), row_json(json_ready(diff, CLAIM_FIELDS, "after")))
    return diff.select("claim_id", "op", before.alias("before_json"), after.alias("after_json"),
                       F.col("source.ts_ms").alias("source_ts_ms"))


def extract_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims inserted, updated and deleted between the two claims extracts,
    per claim type (the new row's type, or the old row's for deletes)."""
    diff = _extract_diff(spark, data_dir)
    claim_type = F.when(F.col("op") == "d", F.col("before.claim_type")).otherwise(F.col("after.claim_type"))
    return (diff.groupBy(claim_type.alias("claim_type"), "op")
            .agg(F.count(F.lit(1)).alias("claims")))
