"""Statistics, filters and models on small tables with closed-form answers."""

import math

import pytest

from marketlens.functions.quantiles import exact_quantiles
from marketlens.operators import study


def test_interpolated_quartiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    q = {r["quantile"]: r["value"] for r in exact_quantiles(df, ["x"], [0.25, 0.5, 0.75], buckets=2).collect()}
    assert q == {0.25: 1.75, 0.5: 2.5, 0.75: 4.75}


def test_quartiles_many_buckets_match_numpy(spark):
    import numpy as np
    vals = [float((i * 7919) % 1013) for i in range(2000)] + [5.0] * 700
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    probs = [0.1, 0.25, 0.5, 0.9, 0.99]
    got = {r["quantile"]: r["value"] for r in exact_quantiles(df, ["x"], probs, buckets=16).collect()}
    for p in probs:
        assert got[p] == pytest.approx(float(np.quantile(vals, p)))


def test_outlier_threshold_drops_only_the_extreme(spark):
    cols = study.OUTLIER_COLUMNS
    rows = [tuple([f"u{i}"] + [0] * len(cols)) for i in range(20)]
    rows.append(tuple(["big"] + [100] + [i % 2 for i in range(len(cols) - 1)]))
    rows += [tuple([f"v{i}"] + [0] + [(i + 1) % 2 for _ in range(len(cols) - 1)]) for i in range(2)]
    df = spark.createDataFrame(rows, ["userId"] + cols)
    thr = study.outlier_thresholds(df.where("userId != 'v0' and userId != 'v1'"), cols[:1])
    assert thr[cols[0]] == pytest.approx(70.227272, 1e-6)


def test_constant_column_keeps_no_row(spark):
    df = spark.createDataFrame([(1,), (1,), (1,)], "numBetsLast7Days long")
    kept = study.churn_study_filtered(df, df, columns=["numBetsLast7Days"])
    assert kept.count() == 0


def test_bin_count_rule():
    assert study.auto_bin_count(1, 5.0, 5.0, 0.0) == (1, 0.0)
    k, w = study.auto_bin_count(100, 0.0, 99.0, 49.5)
    assert k == math.ceil(99.0 / w)
