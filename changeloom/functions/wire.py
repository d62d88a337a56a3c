"""Decoders for the connector's default JSON wire forms.

Without explicit time and decimal modes the connector writes dates as days
since 1970-01-01, timestamps as epoch microseconds and decimals as the base64
text of the big-endian two's-complement unscaled integer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_days_to_date(days: Column) -> Column:
    """Days since 1970-01-01 as a date."""
    return F.date_from_unix_date(days.cast("int"))


def epoch_micros_to_timestamp(micros: Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 as ``timestamp_ntz``."""
    return F.timestamp_add("MICROSECOND", micros, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def base64_decimal(text: Column, precision: int = 18, scale: int = 2) -> Column:
    """Base64 big-endian two's-complement unscaled integer -> ``decimal(p,s)``.

    Encodings of any length are read: the last eight bytes hold the value, and
    all bytes before them must only extend its sign. Values beyond 64 bits do not
    fit ``decimal(18,s)`` and give NULL, as does an empty encoding.
    """
    digits = F.hex(F.unbase64(text))
    sign = F.when(F.substring(digits, 1, 1) >= "8", F.lit("F")).otherwise(F.lit("0"))
    padded = F.concat(F.repeat(sign, F.lit(16)), digits)
    low = F.right(padded, F.lit(16))
    extends = (F.ltrim(F.substring(padded, F.lit(1), F.length(padded) - 16), sign) == "") & (
        (F.substring(low, 1, 1) >= "8") == (sign == "F"))
    unscaled = F.conv(low, 16, -10).cast("decimal(38,0)")
    return F.when((F.length(digits) > 0) & extends,
                  (unscaled / F.lit(10 ** scale)).try_cast(f"decimal({precision},{scale})"))
