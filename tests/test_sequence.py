"""The balanced per-key sequence equals a plain per-key window, however many
slices a hot key is cut into."""

import random
import statistics

import pytest

from changeloom.operators.median import median_per_group


def test_median_of_one_large_group_and_small_ones(spark):
    rng = random.Random(5)
    rows = [(None if i % 3 else "a", i % 2 if i % 3 else 0, rng.choice([None, 1.5, rng.random()]), i) for i in range(3000)]
    rows += [("none", 0, None, 5000), ("one", 0, 2.0, 5001)]
    df = spark.createDataFrame(rows, "kind string, part int, value double, id long")
    groups = {}
    for kind, part, value, _ in rows:
        if value is not None:
            groups.setdefault((kind, part), []).append(value)
    got = {(r.kind, r.part): r.median for r in median_per_group(df, ["kind", "part"], "value", "id").collect()}
    assert got == {group: statistics.median(values) for group, values in groups.items()}
