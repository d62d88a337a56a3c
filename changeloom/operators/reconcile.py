"""Row-by-row comparison of two keyed tables.

One full outer join on the key; both sides hold one row per key, so the join
has no hot keys. Values compare null-safely (NULL equals NULL), text exactly
and decimals by value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def differing_columns(left: str, right: str, columns: Sequence[str]):
    """Comma-joined names of the columns whose values differ, in the given
    order; empty when none do."""
    parts = [F.when(~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")), F.lit(c)) for c in columns]
    return F.concat_ws(",", *parts)


def classify_pair(target: DataFrame, source: DataFrame, key: str, compared: Sequence[str],
                  target_label: str = "target", source_label: str = "source",
                  deleted: str = "_deleted") -> DataFrame:
    """Classify every key of ``target`` (which carries a ``deleted`` flag) and
    ``source``: ``missing_in_<target>``, ``deleted_in_<target>``,
    ``missing_in_<source>``, ``deleted_both``, ``mismatch`` or ``match``.
    ``differing`` lists the compared columns that differ on a mismatch."""
    t = target.select(key, deleted, *compared).withColumn("_in", F.lit(True)).alias("t")
    s = source.select(key, *compared).withColumn("_in", F.lit(True)).alias("s")
    joined = t.join(s, F.col(f"t.{key}") == F.col(f"s.{key}"), "full")
    in_t, in_s = F.col("t._in").isNotNull(), F.col("s._in").isNotNull()
    gone = F.coalesce(F.col(f"t.{deleted}"), F.lit(False))
    diff = differing_columns("t", "s", compared)
    status = (F.when(~in_t, F.lit(f"missing_in_{target_label}"))
              .when(in_s & gone, F.lit(f"deleted_in_{target_label}"))
              .when(~in_s & gone, F.lit("deleted_both"))
              .when(~in_s, F.lit(f"missing_in_{source_label}"))
              .when(diff != "", F.lit("mismatch"))
              .otherwise(F.lit("match")))
    return joined.select(F.coalesce(F.col(f"t.{key}"), F.col(f"s.{key}")).alias(key), status.alias("status"),
                         F.when(status == "mismatch", diff).alias("differing"))
