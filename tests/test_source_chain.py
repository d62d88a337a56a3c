"""From the source table to the conformed table, over published messages."""

import json

import pytest
from pyspark.sql import functions as F

from changeloom.operators.capture import message_log
from changeloom.plans.source_chain import CLAIM_FIELDS, source_to_conformed_claims
from changeloom.sources.tables import  read_table

ATTRIBUTES = [c for c in CLAIM_FIELDS if c not in ("created_at", "updated_at")]


def test_message_log_follows_source_time_and_position(spark):
    rows = [("t", 0, f"k{i % 3}", f"p{i}", t, i, i == 4) for i, t in enumerate([5, 3, 3, 9, 3])]
    encoded = spark.createDataFrame(rows, "topic string, partition int, key_json string, payload string, source_ms long, "
                                          "position long, deleted boolean")
    log = message_log(encoded, F.current_timestamp())
    assert [(r.offset, r.value and r.value.decode()) for r in log.orderBy("offset").collect()] == [
        (0, "p1"), (1, "p2"), (2, "p4"), (3, None), (4, "p0"), (5, "p3")]
    assert [r.offset for r in message_log(encoded, F.current_timestamp(), log).orderBy("offset").collect()] == list(range(6, 12))
