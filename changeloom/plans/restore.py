"""Rebuild the source tables from the change log."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.functions.payload import field, has_field
from changeloom.operators.capture import json_ready, row_json
from changeloom.operators.conform import typed_field
from changeloom.operators.decode import change_events, event_order
from changeloom.operators.latest import latest_per_key
from changeloom.operators.specs import CAPTURED, TableSpec, source_columns
from changeloom.plans.merges import DEFAULT_NOW, now_column
from changeloom.plans.monitoring import violation_checks
from changeloom.session import new_work_dir
from changeloom.sources.sinks import materialize
from changeloom.sources.tables import read_change_messages


def _names(columns: list[F.Column]) -> F.Column:
    return F.nullif(F.concat_ws(",", *columns), F.lit(""))


def restored_rows(live: DataFrame, spec: TableSpec, now: F.Column) -> DataFrame:
    """Typed source rows from the newest payload of every key, as the source would take
    them: a column that the payload lacks gets its default, a null stays.

    ``defaulted`` names the columns that got a value so, ``violations`` those that break a
    constraint or hold a value that does not convert; both are NULL if there are none."""
    p = F.col("payload")
    defaults = {**{c: F.lit(v) for c, v in spec.defaults}, "created_at": now, "updated_at": now}
    broken = F.transform(F.array_compact(F.array(*violation_checks(spec))), lambda v: v["column"])
    typed, defaulted, violations = [], [], []
    for name, kind in source_columns(spec):
        value, present = typed_field(p, name, kind), has_field(p, name)
        unconverted = present & ~F.is_variant_null(field(p, name)) & value.isNull()
        violations.append(F.when(F.array_contains(broken, name) | unconverted, F.lit(name)))
        if name in defaults:
            defaulted.append(F.when(~present, F.lit(name)))
            value = F.when(present, value).otherwise(defaults[name])
        typed.append(value.alias(name))
    return live.select(*typed, _names(defaulted).alias("defaulted"), _names(violations).alias("violations"))


def require_unique(table: DataFrame, key: str) -> None:
    """Raise an error if a primary key occurs twice."""
    twice = table.groupBy(key).count().filter("count > 1").first()
    if twice is not None:
        raise ValueError(f"{key} {twice[0]!r} occurs {twice[1]} times")


def source_tables_restore(spark: SparkSession, data_dir: str, now=DEFAULT_NOW, output: str | None = None) -> DataFrame:
    """Write claims, members and providers as their source held them, from the newest
    change of every row, under the source's defaults and constraints.

    Sound rows go to ``<output>/<table>``, checked for repeated primary keys, and rows with
    violations to ``<output>/violations/<table>``. Returns a row on each, with the restored
    row as JSON."""
    root = output or new_work_dir(spark, "restored")
    newest = latest_per_key(change_events(read_change_messages(spark, data_dir)), ["topic", "id"], event_order(),
                            ["cdc_op", "payload"])
    live = materialize(spark, newest.filter("cdc_op <> 'DELETE'"), "newest-payloads")
    parts = []
    for spec in CAPTURED:
        names = [name for name, _ in source_columns(spec)]
        rows = materialize(spark, restored_rows(live.filter(F.col("topic") == spec.topic), spec, now_column(now)), spec.name)
        sound = materialize(spark, rows.filter("violations is null").select(*names), "", output=f"{root}/{spec.name}")
        require_unique(sound, spec.key)
        materialize(spark, rows.filter("violations is not null"), "", output=f"{root}/violations/{spec.name}")
        parts.append(rows.select(F.lit(spec.name).alias("table_name"), F.col(spec.key).alias("id"), "defaulted", "violations",
                                 F.when(F.col("violations").isNull(), row_json(json_ready(rows, names))).alias("data")))
    return reduce(DataFrame.union, parts)
