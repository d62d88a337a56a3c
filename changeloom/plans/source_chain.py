"""The whole chain for claims: source table, published messages, staging, conformed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.operators.capture import (
    DEFAULT_PIPELINE,
    diff_snapshots,
    encode_changes,
    epoch_ms_at_midnight,
    insert_field,
    json_ready,
    message_log,
    rewrite_deletes,
    snapshot_events,
    unwrap,
)
from changeloom.operators.decode import change_events
from changeloom.operators.merge import merge_soft_delete
from changeloom.operators.specs import CLAIM_COLUMNS, CLAIMS, CONFORMED_ATTRIBUTES
from changeloom.plans.merges import CLUSTER_BY, CONFORMED_COLUMNS, claim_changes
from changeloom.session import new_work_dir
from changeloom.sources.sinks import materialize
from changeloom.sources.tables import read_table
from changeloom.sources.topics import publish_messages, read_published

CLAIM_FIELDS = [c for c, _ in CLAIM_COLUMNS]
_SQL_TYPES = {"text": "string", "date": "date", "money": "decimal(18,2)", "timestamp": "timestamp_ntz"}
CONFORMED_SCHEMA = ", ".join(
    [f"{c} {_SQL_TYPES[kind]}" for c, kind in CLAIM_COLUMNS if c == "claim_id" or c in CONFORMED_ATTRIBUTES]
    + ["cdc_op string", "source_ts timestamp_ntz", "ingested_at timestamp_ntz", "_deleted boolean"])


def table_changes(old: DataFrame, new: DataFrame, day, pipeline: str = DEFAULT_PIPELINE) -> DataFrame:
    """Encoded messages for what changed between two extracts of the claims table."""
    changes = diff_snapshots(old, new, "claim_id", CLAIM_FIELDS).withColumn(
        "source", F.struct(epoch_ms_at_midnight(F.lit(day)).alias("ts_ms")))
    flat = insert_field(unwrap(rewrite_deletes(changes)), "pipeline", pipeline)
    return encode_changes(flat.select(*json_ready(flat, flat.columns)), "claim_id", CLAIMS.topic)


def source_to_conformed_claims(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Capture the earliest claims extract as a snapshot and then what changed up to the
    latest one; publish both as keyed messages, stage what was published, and merge it
    into a conformed table that starts empty. Returns that table.

    Below ``output``, or a fresh folder, each capture leaves its messages, its staged
    events and its version of the table. The live rows equal the latest extract."""
    root = output or new_work_dir(spark, "claims-chain")
    extracts = read_table(spark, data_dir, "claim_extracts")
    first, last = extracts.agg(F.min("extract_date"), F.max("extract_date")).first()
    old, new = (extracts.filter(F.col("extract_date") == F.lit(day)).dropDuplicates(["claim_id"]) for day in (first, last))
    snapshot = snapshot_events(old, "claim_id", CLAIMS.topic, epoch_ms_at_midnight(F.col("extract_date")))
    table, earlier = spark.createDataFrame([], CONFORMED_SCHEMA), None
    for name, day, changes in (("snapshot", first, snapshot), ("changes", last, table_changes(old, new, last))):
        now = F.lit(day).cast("timestamp_ntz")
        publish_messages(message_log(changes, now.cast("timestamp"), earlier), f"{root}/{name}/messages")
        earlier = read_published(spark, f"{root}/{name}/messages")
        staged = materialize(spark, change_events(earlier, [CLAIMS]), "", output=f"{root}/{name}/staged")
        merged = merge_soft_delete(table, claim_changes(staged), "claim_id", CONFORMED_ATTRIBUTES, now)
        table = materialize(spark, merged.select(*CONFORMED_COLUMNS), "", CLUSTER_BY, f"{root}/{name}/conformed")
    return table
