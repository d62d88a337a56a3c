"""Newest row per key.

Written as an aggregate, ``max_by(values, ordering)``, rather than a
``row_number`` window: the aggregate combines map-side before the shuffle, so a
hot key that holds a large share of all events is reduced to one row per map
task instead of landing whole in one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _as_columns(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                   columns: Sequence[str | Column]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` (compared
    left to right), projected to ``columns``. Rows tying on the whole order
    must be identical in ``columns`` (redelivered copies)."""
    ordering = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order)])
    values = F.struct(*_as_columns(columns))
    return (df.groupBy(*keys)
              .agg(F.max_by(values, ordering).alias("_latest"))
              .select(*keys, "_latest.*"))
