"""Typed projections and current-state tables.

The current-state table holds the newest change of every key (deletes
included, so a late older event can never revive a deleted key), its typed
columns and a ``_deleted`` flag. Deleted rows are removed only after ranking,
by :func:`active`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeloom.functions.payload import (
    payload_date,
    payload_decimal,
    payload_text,
    payload_timestamp,
)
from changeloom.operators.decode import event_order
from changeloom.operators.latest import latest_per_key
from changeloom.operators.specs import TableSpec


def typed_field(payload: Column, name: str, kind: str) -> Column:
    """Read one payload field as its column kind: ``text`` (as stored),
    ``date`` (``yyyy-MM-dd``), ``money`` (``decimal(18,2)``) or ``timestamp``
    (ISO local time). Absent, JSON null or unconvertible gives NULL."""
    if kind == "text":
        return payload_text(payload, name)
    if kind == "date":
        return payload_date(payload, name)
    if kind == "money":
        return payload_decimal(payload, name, 18, 2)
    if kind == "timestamp":
        return payload_timestamp(payload, name)
    raise ValueError(f"unknown column kind {kind!r}")


def project_typed(df: DataFrame, columns: Sequence[tuple[str, str]], payload: str = "payload") -> DataFrame:
    """Add one typed column per ``(name, kind)`` read from ``payload``."""
    return df.withColumns({name: typed_field(F.col(payload), name, kind) for name, kind in columns})


def with_deleted_flag(df: DataFrame, op: str = "cdc_op") -> DataFrame:
    """``_deleted = (cdc_op = 'DELETE')``; NULL when the op is NULL."""
    return df.withColumn("_deleted", F.col(op) == F.lit("DELETE"))


def active(df: DataFrame) -> DataFrame:
    """Live rows only: drops deleted rows and rows whose flag is NULL. Must run
    after the latest-per-key ranking, never before it."""
    return df.filter(~F.col("_deleted"))


def deleted(df: DataFrame) -> DataFrame:
    """Rows whose newest change is a delete."""
    return df.filter(F.col("_deleted"))


def current_state(events: DataFrame, spec: TableSpec, columns: Sequence[tuple[str, str]] | None = None,
                  extra: Sequence[Column] = ()) -> DataFrame:
    """Newest event per key of one table, typed, with the delete flag.

    ``events`` are decoded change events (``change_events``); the newest is
    chosen by source time, then offset, then partition, so the result never
    depends on arrival order. Columns: the key, the typed columns, any
    ``extra`` expressions over the event, ``cdc_op``, ``captured_at``,
    ``_deleted``.
    """
    cols = spec.typed if columns is None else columns
    typed = [typed_field(F.col("payload"), name, kind).alias(name) for name, kind in cols]
    ev = events.filter(F.col("topic") == F.lit(spec.topic))
    latest = latest_per_key(ev, ["id"], event_order(), typed + list(extra) + ["cdc_op", "captured_at"])
    return with_deleted_flag(latest.withColumnRenamed("id", spec.key))
