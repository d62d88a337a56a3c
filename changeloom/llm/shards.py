"""Shards of equal row counts along a Hilbert curve over metadata columns.

Each column is quantised into levels that hold about equally many rows, the
levels are the coordinates of a cell, and rows are ordered by their cell's place
on a Hilbert curve. Neighbours on the curve are neighbours in every column, so a
run cut from the order spans a small range of each column, and a reader that
filters on any of them can skip most files by their statistics.
"""

from __future__ import annotations

from collections.abc import Sequence
from os.path import commonprefix

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeloom.sources.sinks import materialize


def hilbert_index(levels: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of ``levels`` (rows x dimensions,
    values below ``2**bits``). Gray-code walk from the top bit down, with the
    reflections and axis swaps of each sub-cube undone on the lower bits."""
    x = levels.astype(np.int64).T.copy()
    n = len(x)
    bit = 1 << (bits - 1)
    while bit > 1:
        low = bit - 1
        for i in range(n):
            high = (x[i] & bit) > 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            x[i] ^= swap
        bit >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    bit = 1 << (bits - 1)
    while bit > 1:
        flip ^= np.where(x[-1] & bit, bit - 1, 0)
        bit >>= 1
    x ^= flip
    place = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(n):
            place = (place << 1) | ((x[i] >> b) & 1)
    return place


def _ordered_numbers(rows: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Each column as a number in the column's own order; null sorts first.
    A string counts by its first six bytes after the prefix that all values share."""
    strings = [c for c in columns if isinstance(rows.schema[c].dataType, T.StringType)]
    ends = rows.agg(F.lit(0), *[f(c) for c in strings for f in (F.min, F.max)]).first()
    numbers = []
    for c in columns:
        number = F.col(c).cast("double")
        if c in strings:
            i = 1 + 2 * strings.index(c)
            skip = len(commonprefix([ends[i] or "", ends[i + 1] or ""]).encode())
            part = F.substring(F.col(c).cast("binary"), skip + 1, 6)
            number = F.conv(F.rpad(F.hex(part), 12, "0"), 16, 10).cast("double")
        numbers.append(F.coalesce(F.nanvl(number, F.lit(None)), F.lit(-1.0)))
    return numbers


def hilbert_order(rows: DataFrame, columns: Sequence[str], bits: int = 5) -> DataFrame:
    """``rows`` plus ``curve``, their cell's place on the curve over ``columns``.
    Level bounds are quantiles over all rows."""
    numbers = _ordered_numbers(rows, columns)
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    found = rows.select(*[n.alias(f"n{i}") for i, n in enumerate(numbers)]).agg(
        *[F.percentile_approx(f"n{i}", shares, 10000) for i in range(len(columns))]).first()
    bounds = [np.array(q or [0.0]) for q in found]

    @F.pandas_udf("long")
    def place(values: pd.DataFrame) -> pd.Series:
        levels = [np.searchsorted(b, values.iloc[:, i]) for i, b in enumerate(bounds)]
        return pd.Series(hilbert_index(np.stack(levels, axis=1), bits))

    return rows.withColumn("curve", place(F.struct(*[n.alias(f"n{i}") for i, n in enumerate(numbers)])))


def equal_shards(rows: DataFrame, columns: Sequence[str], n_shards: int, ties: Sequence[str]) -> DataFrame:
    """``rows`` plus ``curve``, ``shard`` and ``slot``.

    Rows are sorted by curve place, then by ``ties``, and the order is cut into
    ``n_shards`` runs whose row counts differ by at most one; ``slot`` counts from
    0 within the run. Pass slim rows: ids and metadata, not texts. The order is a
    range-partitioned sort, so one crowded cell spreads over many tasks. Only one
    count per sort partition reaches the driver.
    """
    spark = rows.sparkSession
    keys = ["curve", *ties]
    ordered = hilbert_order(rows, columns).repartitionByRange(*keys).sortWithinPartitions(*keys)
    at = F.monotonically_increasing_id()
    ordered = materialize(spark, ordered.select(
        "*", F.shiftright(at, 33).alias("_part"), at.bitwiseAND((1 << 33) - 1).alias("_at")), "curve-order")
    before, total = [], 0
    for part, count in sorted(map(tuple, ordered.groupBy("_part").count().collect())):
        before.append((part, total))
        total += count
    offsets = spark.createDataFrame(before, "_part long, _before long")
    rank = F.col("_before") + F.col("_at")
    shard = F.expr(f"(_before + _at) * {n_shards} div {max(total, 1)}")
    start = F.expr(f"(_shard * {total} + {n_shards - 1}) div {n_shards}")
    return (ordered.join(F.broadcast(offsets), "_part").withColumn("_shard", shard)
            .select(*rows.columns, "curve", F.col("_shard").cast("int").alias("shard"),
                    (rank - start).cast("long").alias("slot")))


def write_shards(rows: DataFrame, assigned: DataFrame, key: str, path: str) -> None:
    """Write full ``rows`` to ``path``, one folder per shard, in curve order.
    ``assigned`` is the output of :func:`equal_shards` for the same keys."""
    placed = rows.join(assigned.select(key, "curve", "shard", "slot"), key)
    (placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
