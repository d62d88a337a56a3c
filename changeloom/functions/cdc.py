"""Expressions over change-event metadata: operation names, routing and
source time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Connector operation codes and the staging names they map to.
OP_NAMES = {"c": "INSERT", "u": "UPDATE", "d": "DELETE", "r": "SNAPSHOT"}

# Staging tables are named after the source table under this schema.
STAGING_PREFIX = "CDC_STAGING."


def normalize_op(op: Column, deleted: Column | None = None) -> Column:
    """Map a raw operation code to its staging name.

    ``c/u/d/r`` become ``INSERT/UPDATE/DELETE/SNAPSHOT`` and the four full names
    pass through, case-sensitively. A missing or null code on a row flagged
    ``__deleted = 'true'`` (a delete rewritten as its old image) is a
    ``DELETE``; anything else falls back to ``INSERT``.
    """
    expr = F.when(op.isNull() & (deleted == F.lit("true")) if deleted is not None else F.lit(False),
                  F.lit("DELETE"))
    for code, name in OP_NAMES.items():
        expr = expr.when(op == F.lit(code), F.lit(name)).when(op == F.lit(name), F.lit(name))
    return expr.otherwise(F.lit("INSERT"))


def staging_table_name(topic: Column, prefix: str = STAGING_PREFIX) -> Column:
    """``cdc.public.claims`` -> ``CDC_STAGING.CLAIMS``: the prefix plus the
    upper-cased last dot-separated segment of the topic."""
    return F.concat(F.lit(prefix), F.upper(F.substring_index(topic, ".", -1)))


# First and last epoch millisecond of the years 1 to 9999, the timestamp range.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def valid_epoch_ms(epoch_ms: Column) -> Column:
    """Epoch milliseconds, NULL outside the years that timestamps can hold."""
    return F.when(epoch_ms.between(FIRST_MS, LAST_MS), epoch_ms)


def source_time(epoch_ms: Column) -> Column:
    """Epoch milliseconds (UTC) as a ``timestamp_ntz``; NULL outside its range."""
    epoch_ms = valid_epoch_ms(epoch_ms)
    return F.timestamp_add("MILLISECOND", epoch_ms, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def epoch_ms_of(ts: Column) -> Column:
    """A timestamp as whole epoch milliseconds (fractions truncated)."""
    return F.unix_millis(ts.cast("timestamp"))
