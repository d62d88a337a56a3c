"""Capture side: turn table versions and connector envelopes into flat,
keyed JSON change messages.

* :func:`snapshot_events` emits every row of a table version as an ``r`` event;
* :func:`diff_snapshots` derives ``c``/``u``/``d`` events (hard deletes
  included) by a full outer join of two versions;
* :func:`include_captured`, :func:`rewrite_deletes`, :func:`unwrap` and
  :func:`insert_field` are the connector's transform chain over envelopes;
* :func:`encode_changes` gives every change its topic, partition, key and JSON
  payload, hash-partitioned by key so one key stays in one partition;
* :func:`message_log` puts them in log order, numbers them and follows every delete
  with a tombstone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeloom.functions.cdc import normalize_op, source_time
from changeloom.functions.wire import base64_decimal, epoch_days_to_date, epoch_micros_to_timestamp
from changeloom.operators.sequence import keyed_sequence

# Static tag the capture step adds to every message value.
DEFAULT_PIPELINE = "cdc-capture"
TOPIC_PARTITIONS = 4


def iso_text(ts: Column) -> Column:
    """A timestamp as ISO-8601 local text, with microseconds only when they
    are non-zero (``2024-01-01T00:00:31`` or ``2024-01-01T00:00:31.389000``)."""
    whole = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    micros = F.date_format(ts, "SSSSSS")
    return F.when(micros == "000000", whole).otherwise(F.concat(whole, F.lit("."), micros))


def _json_form(col: Column, data_type) -> Column:
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return iso_text(col)
    if isinstance(data_type, T.DateType):
        return F.date_format(col, "yyyy-MM-dd")
    return col


def json_ready(df: DataFrame, columns: Sequence[str], struct_col: str | None = None) -> list[Column]:
    """Columns (of ``df``, or fields of its struct column ``struct_col``) in
    their JSON text forms: dates ``yyyy-MM-dd``, timestamps ISO text, decimals
    as numbers, the rest unchanged."""
    fields = df.schema[struct_col].dataType.fields if struct_col else df.schema.fields
    types = {f.name: f.dataType for f in fields}
    prefix = f"{struct_col}." if struct_col else ""
    return [_json_form(F.col(f"{prefix}{c}"), types[c]).alias(c) for c in columns]


def row_json(columns: Sequence[Column]) -> Column:
    """A JSON object of the given columns, nulls written as ``null``."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def key_partition(topic: Column, key: Column, partitions: int = TOPIC_PARTITIONS) -> Column:
    """Partition of a keyed message: a hash of (topic, key) modulo the topic's
    partition count, so every message of one key lands in one partition."""
    return F.pmod(F.xxhash64(topic, key), F.lit(partitions)).cast("int")


def epoch_ms_at_midnight(day: Column) -> Column:
    """Epoch milliseconds of a date at 00:00 UTC."""
    return F.unix_date(day).cast("long") * F.lit(86_400_000)


def snapshot_events(rows: DataFrame, key: str, topic: str, source_ts_ms: Column,
                    pipeline: str = DEFAULT_PIPELINE, exclude: Sequence[str] = ("extract_date",),
                    partitions: int = TOPIC_PARTITIONS) -> DataFrame:
    """Every row of a table version as a snapshot (``r``) message:
    ``(topic, partition, key_json, payload, source_ms, position, deleted)``, the last
    three for :func:`message_log`, where the payload holds every column
    (minus ``exclude``) plus ``pipeline``, ``__op``, ``__source_ts_ms`` and
    ``__deleted = 'false'``."""
    cols = [c for c in rows.columns if c not in exclude]
    payload = row_json(json_ready(rows, cols) + [
        F.lit(pipeline).alias("pipeline"), F.lit("r").alias("__op"),
        source_ts_ms.cast("long").alias("__source_ts_ms"), F.lit("false").alias("__deleted")])
    return rows.select(F.lit(topic).alias("topic"),
                       key_partition(F.lit(topic), F.col(key), partitions).alias("partition"),
                       row_json([F.col(key)]).alias("key_json"), payload.alias("payload"),
                       source_ts_ms.cast("long").alias("source_ms"), F.lit(0).cast("long").alias("position"),
                       F.lit(False).alias("deleted"))


def diff_snapshots(old: DataFrame, new: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Change events turning ``old`` into ``new``: one row per key whose row
    differs, ``op`` ``c`` (only in new), ``d`` (only in old) or ``u`` (any
    column differs, NULL equal to NULL), with ``before``/``after`` row structs.

    A full outer join on the key; both sides hold one row per key, so the
    join has no hot keys. Net changes only: intermediate versions between the
    two snapshots are not visible.
    """
    o = old.select(key, F.struct(*columns).alias("before"), F.lit(True).alias("_in_old"))
    n = new.select(key, F.struct(*columns).alias("after"), F.lit(True).alias("_in_new"))
    joined = o.join(n, key, "full")
    changed = F.lit(False)
    for c in columns:
        changed = changed | ~F.col(f"before.{c}").eqNullSafe(F.col(f"after.{c}"))
    op = (F.when(F.col("_in_old").isNull(), F.lit("c"))
          .when(F.col("_in_new").isNull(), F.lit("d"))
          .when(changed, F.lit("u")))
    return (joined.withColumn("op", op).filter(F.col("op").isNotNull())
            .select(key, "op", F.when(F.col("op") != "c", F.col("before")).alias("before"),
                    F.when(F.col("op") != "d", F.col("after")).alias("after")))


def apply_changes(old: DataFrame, changes: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Apply ``c``/``u``/``d`` events with full row images to a keyed table:
    deletes and updates remove the old row, creates and updates add the after
    image. The inverse of :func:`diff_snapshots`."""
    removed = old.join(changes.filter(F.col("op").isin("u", "d")).select(key), key, "left_anti")
    added = changes.filter(F.col("op").isin("c", "u")).select(key, *[F.col(f"after.{c}").alias(c)
                                                                  for c in columns if c != key])
    return removed.select(key, *[c for c in columns if c != key]).unionByName(added)


def include_captured(envelopes: DataFrame, schema: str = "public", tables: Sequence[str] = ("claims",)) -> DataFrame:
    """Keep envelopes from the captured schema and tables only."""
    return envelopes.filter((F.col("source.schema") == schema) & F.col("source.table").isin(list(tables)))


def rewrite_deletes(envelopes: DataFrame) -> DataFrame:
    """Keep a delete as a row: ``image`` is the old image for ``d`` events and
    the new image otherwise; ``__deleted`` is ``'true'`` for deletes. Must run
    before :func:`unwrap`, which drops ``before``."""
    is_delete = F.col("op") == "d"
    return envelopes.withColumns({
        "image": F.when(is_delete, F.col("before")).otherwise(F.col("after")),
        "__deleted": F.when(is_delete, F.lit("true")).otherwise(F.lit("false")),
    })


def unwrap(envelopes: DataFrame, *carried: Column) -> DataFrame:
    """Flatten an envelope to its row image, adding ``__op`` and
    ``__source_ts_ms`` from the envelope and any ``carried`` columns. Expects
    :func:`rewrite_deletes`."""
    return envelopes.select("image.*", F.col("op").alias("__op"), F.col("source.ts_ms").alias("__source_ts_ms"),
                            "__deleted", *carried)


def insert_field(df: DataFrame, name: str, value) -> DataFrame:
    """Add a constant field to every row."""
    return df.withColumn(name, F.lit(value))


def encode_changes(flat: DataFrame, key: str, topic: str, partitions: int = TOPIC_PARTITIONS,
                   position: str | None = None) -> DataFrame:
    """Flat change rows -> ``(topic, partition, <key>, key_json, payload, source_ms,
    position, deleted)``: the key as a one-field JSON object, the whole row as a JSON
    object with nulls kept, and what :func:`message_log` needs. ``position`` names the
    column with the source's log position, which is not part of the payload."""
    payload = row_json([F.col(c) for c in flat.columns if c != position])
    return flat.select(F.lit(topic).alias("topic"),
                       key_partition(F.lit(topic), F.col(key), partitions).alias("partition"),
                       F.col(key), row_json([F.col(key)]).alias("key_json"), payload.alias("payload"),
                       F.col("__source_ts_ms").cast("long").alias("source_ms"),
                       (F.col(position) if position else F.lit(0)).cast("long").alias("position"),
                       (F.col("__deleted") == "true").alias("deleted"))


def message_log(encoded: DataFrame, appended_at: Column, earlier: DataFrame | None = None) -> DataFrame:
    """Encoded changes as a topic log with Kafka's columns.

    Changes are ordered by source time, log position and key. Every delete is followed
    by a tombstone, a message with its key and no value, after which a broker may drop
    the key. Offsets count up without gaps per topic and partition, on from those of the
    ``earlier`` log. A partition is numbered in slices, not in one task."""
    step = F.explode(F.when(F.col("deleted"), F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0))))
    steps = encoded.select("topic", "partition", "source_ms", "position", "key_json", "payload", step.alias("step"),
                           F.concat_ws(":", "topic", "partition").alias("log"))
    order = [F.coalesce("source_ms", F.lit(-(1 << 63))), F.coalesce("position", F.lit(-1)), F.col("key_json"),
             F.xxhash64("payload"), F.col("step")]
    numbered = keyed_sequence(steps, "log", order)
    offset = F.col("_pos") - 1
    if earlier is not None:
        written = earlier.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("written"))
        numbered = numbered.join(F.broadcast(written), ["topic", "partition"], "left")  # a row per partition
        offset = offset + F.coalesce("written", F.lit(0))
    return numbered.select("topic", "partition", offset.alias("offset"), F.encode("key_json", "UTF-8").alias("key"),
                           F.when(F.col("step") == 0, F.encode("payload", "UTF-8")).alias("value"),
                           appended_at.alias("timestamp"))


def key_value(key_json: Column) -> Column:
    """The value of a message key, a JSON object with a single name."""
    return F.element_at(F.map_values(F.from_json(key_json, "map<string,string>")), 1)


# Wire forms of the claims row image, decoded to the source types.
CLAIM_WIRE_DECODERS = {
    "service_date": epoch_days_to_date,
    "discharge_date": epoch_days_to_date,
    "billed_amount": base64_decimal,
    "allowed_amount": base64_decimal,
    "paid_amount": base64_decimal,
    "created_at": epoch_micros_to_timestamp,
    "updated_at": epoch_micros_to_timestamp,
}


def decode_wire_types(image: Column, columns: Sequence[str], decoders: dict = CLAIM_WIRE_DECODERS) -> list[Column]:
    """Columns of a row-image struct, decoded from their wire forms."""
    out = []
    for c in columns:
        raw = image.getField(c)
        out.append((decoders[c](raw) if c in decoders else raw).alias(c))
    return out


def envelope_op(op: Column) -> Column:
    """Connector op code to its staging name (unknown codes become INSERT)."""
    return normalize_op(op)


def envelope_time(ts_ms: Column) -> Column:
    return source_time(ts_ms)

