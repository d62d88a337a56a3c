"""Exact medians per group, found by rank.

``F.median`` gathers all values of a group in one task's memory. Here values lie in a
balanced sequence per group, and only the one or two in the middle are taken, so a group
that holds most of the rows fills several tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeloom.operators.sequence import keyed_sequence


def median_per_group(df: DataFrame, keys: Sequence[str], value: str, unique: str, name: str = "median") -> DataFrame:
    """The median of the non-null values per ``keys``, as a double. NULL keys form groups;
    groups without values are left out. ``unique`` tells rows with equal values apart."""
    known = df.filter(F.col(value).isNotNull()).select(F.struct(*keys).alias("_group"), value, unique)
    sizes = known.groupBy("_group").agg(F.count(F.lit(1)).alias("_size"))
    ranked = keyed_sequence(known, "_group", [F.col(value), F.col(unique)])
    middle = F.col("_pos").isin(F.expr("(_size + 1) div 2"), F.expr("_size div 2 + 1"))
    return (ranked.join(sizes, "_group").filter(middle)
            .groupBy("_group").agg(F.avg(value).cast("double").alias(name)).select("_group.*", name))
