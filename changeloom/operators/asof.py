"""As-of join: for each row, the last earlier event of another table.

Both tables are put in one sequence per key, ordered by time, and every row takes the
greatest event before it. The sequence is cut into balanced slices, so a key that holds
a large share of the events or rows fills several tasks, and no pair of a row and an
event is ever formed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeloom.operators.sequence import keyed_sequence


def join_last_before(rows: DataFrame, events: DataFrame, key: str, before: Column, order: Sequence[str],
                     values: Sequence[str], name: str = "event") -> DataFrame:
    """Add the struct column ``name``: the ``values`` of the last event of the row's
    ``key`` whose time is less than ``before``.

    ``order`` names the event columns that decide which is last: the time, of the same
    type as ``before``, then tie-breakers. Rows without a key, time or earlier event get
    NULL; events without a key or time never match. ``values`` need types that sort.
    """
    known = F.col(key).isNotNull() & before.isNotNull()
    lookups = rows.filter(known).select(
        F.col(key).alias("_key"), before.alias("_time"), F.lit(0).alias("_kind"), F.struct(*rows.columns).alias("_row"))
    times = events.filter(F.col(key).isNotNull() & F.col(order[0]).isNotNull()).select(
        F.col(key).alias("_key"), F.col(order[0]).alias("_time"), F.lit(1).alias("_kind"),
        F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], F.struct(*values).alias("_values")).alias("_event"))
    together = lookups.unionByName(times, allowMissingColumns=True)
    # At equal times a row comes before the events. The hash splits many rows of one time.
    sequence = keyed_sequence(together, "_key", [F.col("_time"), F.col("_kind"), F.xxhash64("_row", "_event")], running_max="_event")
    found = sequence.filter("_kind = 0").select("_row.*", F.col("_max_before._values").alias(name))
    rest = rows.filter(~F.coalesce(known, F.lit(False)))
    return found.unionByName(rest.withColumn(name, F.lit(None).cast(found.schema[name].dataType)))
