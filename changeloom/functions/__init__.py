"""Column expressions shared by the operators. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from changeloom.functions.cdc import (
    OP_NAMES,
    STAGING_PREFIX,
    normalize_op,
    source_time,
    staging_table_name,
)
from changeloom.functions.payload import (
    field_type,
    has_field,
    payload_date,
    payload_decimal,
    payload_long,
    payload_text,
)
from changeloom.functions.wire import (
    base64_decimal,
    epoch_days_to_date,
    epoch_micros_to_timestamp,
)

__all__ = [
    "OP_NAMES", "STAGING_PREFIX", "normalize_op", "source_time", "staging_table_name",
    "field_type", "has_field", "payload_date", "payload_decimal", "payload_long", "payload_text",
    "base64_decimal", "epoch_days_to_date", "epoch_micros_to_timestamp",
]
