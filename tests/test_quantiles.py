"""Quantiles selected by counting equal those of the sorted values."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sentrylake.operators.quantiles import exact_quantiles

QUANTILES = [0.0, 0.1, 0.5, 0.95, 1.0]
DRAW = random.Random(7)
VALUES = {
    "spread": [DRAW.uniform(-1, 1) for _ in range(3000)],
    "skewed": [DRAW.lognormvariate(0, 12) for _ in range(2000)] + [1e300, -1e300],
    "few": [DRAW.choice([-0.5, -0.25, 0.1]) for _ in range(999)],
    "close": [1.0 + i * 2.0**-52 for i in range(700)],
    "one": [3.5],
    "equal": [-2.0] * 50,
}


@pytest.mark.parametrize("pieces", [4096, 7])
def test_groups_with_all_kinds_of_values(spark, pieces):
    rows = [(name, value) for name, values in VALUES.items() for value in values] + [("nulls", None), (None, 4.0), (None, 8.0)]
    DRAW.shuffle(rows)
    df = spark.createDataFrame(rows, "name string, x double")
    found = {(r["name"], r["quantile"]): r["value"] for r in exact_quantiles(df, "x", QUANTILES, ["name"], pieces).collect()}
    want = {(name, q): np.quantile(values, q) for name, values in [*VALUES.items(), (None, [4.0, 8.0])] for q in QUANTILES}
    assert found.keys() == want.keys()
    assert all(found[key] == pytest.approx(want[key], rel=1e-14, abs=0) for key in want)


def test_whole_tables_without_groups(spark):
    df = spark.range(10_001).select((F.col("id") * 3.0).alias("x"))
    assert {r["quantile"]: r["value"] for r in exact_quantiles(df, "x", [0.1, 0.5]).collect()} == {0.1: 3000.0, 0.5: 15000.0}
    assert exact_quantiles(df.limit(0), "x", [0.5]).count() == 0
