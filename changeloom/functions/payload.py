"""Typed reads of top-level fields of a semi-structured (VARIANT) payload.

A field that is absent gives SQL NULL; a field holding JSON ``null`` gives a
variant null, which every typed read below also turns into NULL. Field names
are case-sensitive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _path(name: str) -> str:
    if not name.replace("_", "").isalnum():
        raise ValueError(f"unsupported payload field name: {name!r}")
    return f"$.{name}"


def field(v: Column, name: str) -> Column:
    """The raw variant value of a field (SQL NULL when absent)."""
    return F.variant_get(v, _path(name), "variant")


def has_field(v: Column, name: str) -> Column:
    """True when the payload carries the field, even as JSON null."""
    return field(v, name).isNotNull()


def field_type(v: Column, name: str) -> Column:
    """Type name of a field's value (``STRING``, ``BIGINT``, ``VOID`` for
    JSON null ...), or NULL when the field is absent."""
    return F.schema_of_variant(field(v, name))


def payload_text(v: Column, name: str) -> Column:
    """Text of a field as stored; NULL when absent or JSON null."""
    return F.try_variant_get(v, _path(name), "string")


def payload_string_strict(v: Column, name: str) -> Column:
    """The field only when it is a JSON string; NULL otherwise."""
    return F.when(field_type(v, name) == F.lit("STRING"), payload_text(v, name))


def payload_long(v: Column, name: str) -> Column:
    """The field only when it is a JSON integer; NULL otherwise."""
    return F.when(field_type(v, name) == F.lit("BIGINT"), F.try_variant_get(v, _path(name), "bigint"))


def payload_date(v: Column, name: str, fmt: str = "yyyy-MM-dd") -> Column:
    """A ``yyyy-MM-dd`` text field as a date; NULL when absent, null or not in
    that form."""
    return F.try_to_date(payload_text(v, name), fmt)


def payload_decimal(v: Column, name: str, precision: int = 18, scale: int = 2) -> Column:
    """A numeric field as ``decimal(p,s)``, rounded half up; NULL when absent,
    null or not convertible."""
    return F.try_variant_get(v, _path(name), f"decimal({precision},{scale})")


def payload_timestamp(v: Column, name: str) -> Column:
    """An ISO local date-time text field as ``timestamp_ntz``."""
    return F.try_to_timestamp(payload_text(v, name)).cast("timestamp_ntz")
