"""Column types found from payload values; all messages are made up for the test."""

import datetime as dt
import json

from changeloom.plans.typed_tables import typed_tables_from_payloads
from tests.conftest import data_dir
from tests.test_bad_input import write_log

DAY = 86_400_000


def test_types_follow_the_values(spark, scratch_dir):
    values = {  # field: its values on days 0, 1, 2; type; day since when it is needed
        "flag": ([True, None, False], "boolean", 0),
        "count": ([None, 5, 7.0], "bigint", 1),
        "huge": ([2 ** 63, 1, 1], "decimal", 0),
        "amount": ([1, 2, 2.5], "decimal", 2),
        "day": (["2024-02-29", "2024-01-01", None], "date", 0),
        "at": (["2024-02-29T10:00:00", "2024-01-01T00:00:00.25", None], "timestamp", 0),
        "no_day": (["2024-01-01", "2024-02-30", None], "string", 1),
        "mixed": ([1, "2024-01-01", True], "string", 1),
        "both": (["2024-01-01", None, "2024-01-01T00:00:00"], "string", 2),
        "nested": ([{"a": 1}, [1], None], "string", 0),
        "empty": ([None, None, None], "string", None),
        "Flag": (["x", None, None], "string", 0),
    }
    rows = [json.dumps({"claim_id": f"c{day}", "__source_ts_ms": day * DAY, "__op": "c", "pipeline": "p",
                        **{name: held[day] for name, (held, _, _) in values.items()}}) for day in range(3)]
    rows.append(json.dumps({"claim_id": "c0", "__op": "d", "__source_ts_ms": 9 * DAY, "late": 1}))
    write_log(spark, scratch_dir, "change_messages", rows, "cdc.public.claims")
    got = {r.field: (r.column_type, r.type_since, r.filled_rows)
           for r in typed_tables_from_payloads(spark, scratch_dir, f"{scratch_dir}/out").collect()}
    start = dt.datetime(1970, 1, 1)
    expected = {name: (kind, None if since is None else start + dt.timedelta(since), sum(v is not None for v in held[1:]))
                for name, (held, kind, since) in values.items()}
    expected["claim_id"] = ("string", start, 2)
    expected["late"] = ("bigint", start + dt.timedelta(9), 0)
    assert got == expected
    table = spark.read.parquet(f"{scratch_dir}/out/CDC_STAGING.CLAIMS")
    assert len(table.columns) == len(expected)
    row = table.filter("claim_id = 'c1'").first()
    assert (row["count"], row.day, row.at, row.no_day) == (
        5, dt.date(2024, 1, 1), dt.datetime(2024, 1, 1, 0, 0, 0, 250_000), "2024-02-30")


def test_dirty_tables(spark, scratch_dir):
    fields = {(r.staging_table, r.field): r.column_type
              for r in typed_tables_from_payloads(spark, data_dir("odd"), f"{scratch_dir}/out").collect()}
    assert fields["CDC_STAGING.CLAIMS", "service_date"] == "date"
    assert fields["CDC_STAGING.CLAIMS", "paid_amount"] == "decimal"
    assert {table for table, _ in fields} == {"CDC_STAGING.CLAIMS", "CDC_STAGING.MEMBERS", "CDC_STAGING.PROVIDERS"}
