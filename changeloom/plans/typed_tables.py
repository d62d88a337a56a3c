"""Current tables whose columns follow from the payloads themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.operators.decode import change_events, event_order
from changeloom.operators.field_types import field_types, typed_columns
from changeloom.operators.latest import latest_per_key
from changeloom.session import new_work_dir
from changeloom.sources.sinks import materialize
from changeloom.sources.tables import read_change_messages


def typed_tables_from_payloads(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write one typed current table per source table, with every field that any payload
    holds as a column, and list the columns: type, since when it is needed, rows filled.

    Fields about the capture itself (``pipeline`` and names that start with ``__``) are
    left out. Only the list of columns passes through the driver."""
    root = output or new_work_dir(spark, "typed-tables")
    events = materialize(spark, change_events(read_change_messages(spark, data_dir)).select(
        "staging_table", "id", "cdc_op", "ts_ms", "offset", "partition", "payload"), "payloads")
    fields = F.explode(F.col("payload").cast("map<string,variant>")).alias("field", "value")
    own = (F.col("field") != "pipeline") & ~F.col("field").startswith("__")
    keys = ["staging_table", "field"]
    types = materialize(spark, field_types(events.select("staging_table", "ts_ms", fields).filter(own), keys), "field-types")

    newest = latest_per_key(events, ["staging_table", "id"], event_order(), ["cdc_op", "payload"])
    live = materialize(spark, newest.filter("cdc_op <> 'DELETE'"), "live-payloads")
    columns: dict[str, dict[str, str]] = {}
    for row in types.orderBy(*keys).collect():
        columns.setdefault(row.staging_table, {})[row.field] = row.column_type
    for table, held in columns.items():
        rows = live.filter(F.col("staging_table") == table).select(F.col("payload").cast("map<string,variant>").alias("fields"))
        rows.select(*typed_columns(F.col("fields"), held)).write.parquet(f"{root}/{table}")
    filled = (live.select("staging_table", fields).filter(own & ~F.is_variant_null("value"))
              .groupBy(*keys).agg(F.count(F.lit(1)).alias("filled_rows")))
    return types.join(filled, keys, "left").select(
        *keys, "column_type", "type_since", F.coalesce("filled_rows", F.lit(0)).alias("filled_rows"))
