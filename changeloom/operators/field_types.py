"""Column types for payload fields, found from the values they hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeloom.functions.cdc import source_time

#: Column types from narrow to wide, and the SQL type that holds each.
SQL_TYPES = {"boolean": "boolean", "bigint": "bigint", "decimal": "decimal(38,10)", "date": "date",
             "timestamp": "timestamp_ntz", "string": "string"}


def value_type(value: Column) -> Column:
    """The narrowest column type that one VARIANT value fits; NULL for a JSON null."""
    kind, text = F.schema_of_variant(value), F.try_variant_get(value, "$", "string")
    whole = F.try_variant_get(value, "$", "bigint")
    is_double, is_decimal = kind.isin("DOUBLE", "FLOAT"), kind.startswith("DECIMAL")
    is_whole = (F.when(is_double, F.try_variant_get(value, "$", "double") == whole.cast("double"))
                .otherwise(F.regexp_replace(text, r"\.0*$", "") == whole.cast("string")))
    date = text.rlike(r"^\d{4}-\d\d-\d\d$") & F.try_to_date(text, "yyyy-MM-dd").isNotNull()
    moment = text.rlike(r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?$") & F.try_to_timestamp(text).isNotNull()
    return (F.when(kind == "VOID", None).when(kind == "BOOLEAN", "boolean").when(kind == "BIGINT", "bigint")
            .when(is_double | is_decimal, F.when(is_whole, "bigint").otherwise("decimal"))
            .when((kind == "STRING") & date, "date").when((kind == "STRING") & moment, "timestamp").otherwise("string"))


def field_types(values: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys``, the first column type that all ``value``s fit (``column_type``) and
    since when they need it (``type_since``), by their ``ts_ms``.

    Whole numbers fit decimals; any other mixture needs text. Only the first time of each
    type is kept per group, so groups of any size are combined before the shuffle."""
    typed = values.withColumn("_type", value_type(F.col("value")))
    seen = typed.groupBy(*keys).agg(*[column for name in SQL_TYPES for column in (
        F.coalesce(F.bool_or(F.col("_type") == name), F.lit(False)).alias(f"has_{name}"),
        F.min(F.when(F.col("_type") == name, F.col("ts_ms"))).alias(f"first_{name}"))])
    number = F.col("has_bigint") | F.col("has_decimal")
    families = [F.col("has_boolean"), number, F.col("has_date"), F.col("has_timestamp")]
    mixed = sum((f.cast("int") for f in families), F.lit(0)) != 1
    column_type = (F.when(F.col("has_string") | mixed, "string").when(F.col("has_boolean"), "boolean")
                   .when(F.col("has_decimal"), "decimal").when(number, "bigint")
                   .when(F.col("has_date"), "date").otherwise("timestamp"))
    # Text is needed from the first value that only fits text, or the first of a second family.
    starts = F.array_sort(F.array_compact(F.array(
        "first_boolean", F.least("first_bigint", "first_decimal"), "first_date", "first_timestamp")))
    since = F.when(F.col("column_type") == "string", F.least("first_string", F.get(starts, F.lit(1))))
    for name in list(SQL_TYPES)[:-1]:
        since = since.when(F.col("column_type") == name, F.col(f"first_{name}"))
    return seen.withColumn("column_type", column_type).select(*keys, "column_type", source_time(since).alias("type_since"))


def typed_columns(fields: Column, types: dict[str, str]) -> list[Column]:
    """One typed column per field of a ``map<string, variant>``. A name that differs from
    an earlier one only in case gets a number at its end, since table columns would clash."""
    taken, columns = set(), []
    for field, column_type in types.items():
        name, n = field, 2
        while name.lower() in taken:
            name, n = f"{field}_{n}", n + 1
        taken.add(name.lower())
        value = fields[F.lit(field)]
        text = F.try_variant_get(value, "$", "string")
        typed = {"date": F.try_to_date(text, "yyyy-MM-dd"), "timestamp": F.try_to_timestamp(text).cast("timestamp_ntz")}
        columns.append(typed.get(column_type, F.try_variant_get(value, "$", SQL_TYPES[column_type])).alias(name))
    return columns
