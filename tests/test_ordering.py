"""Group-wise numbering and quantiles that spread a dominant group over tasks."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from feedforge.operators.ordering import exact_quantiles, number_within


def _skewed(spark, seed=3):
    rnd = random.Random(seed)
    rows = [("hot", float(rnd.randint(-50, 400)) / 4) for _ in range(6000)]
    rows += [("g%d" % rnd.randint(0, 40), rnd.choice([1.0, 2.5, 2.5, 7.25, rnd.random()]))
             for _ in range(1500)]
    rows += [("single", 3.0)]
    return rows, spark.createDataFrame(rows, "g string, v double")


def test_exact_quantiles_match_numpy_under_skew(spark):
    rows, df = _skewed(spark)
    got = {r.g: (r.q1, r.q3, r.mid) for r in
           exact_quantiles(df, "g", "v", {"q1": 0.25, "q3": 0.75, "mid": 0.5}, partitions=16).collect()}
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, values in groups.items():
        expected = np.percentile(values, [25, 75, 50])
        assert np.allclose(got[g], expected, rtol=0, atol=1e-9), g


def test_number_within_counts_each_group_from_one(spark):
    rows, df = _skewed(spark)
    numbered = number_within(df, ["g"], [F.col("v"), F.col("g")], partitions=16).collect()
    by_group = {}
    for r in numbered:
        by_group.setdefault(r.g, []).append((r.v, r.rn))
    for g, items in by_group.items():
        assert sorted(rn for _, rn in items) == list(range(1, len(items) + 1))
        ordered = [v for v, _ in sorted(items, key=lambda x: x[1])]
        assert ordered == sorted(ordered)
    assert len(numbered) == len(rows)


