"""Profiles of the study tables against plain pandas / NumPy computations of the same definitions."""

import math

import numpy as np
import pytest

from marketlens.operators import study
from marketlens.plans import jobs


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return jobs.study_tables(spark, f"{data_root}/sf0.01")


def test_describe_matches_pandas(tables):
    got = {(r["stage"], r["column"]): r for r in
           study.feature_describe(tables.features_with_tenure, tables.filtered).collect()}
    filt = tables.filtered.toPandas()
    for col in ["numBetsLast30Days", "medianMarketAgeLast7Days", "stdBetsPerMarket30Days", "inactive"]:
        x = filt[col].dropna().astype(float).to_numpy()
        r = got[("filtered", col)]
        assert r["count"] == len(x)
        assert r["mean"] == pytest.approx(x.mean())
        assert r["min"] == x.min() and r["max"] == x.max()
        for q, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            assert r[name] == pytest.approx(float(np.quantile(x, q)))
        if len(x) > 1:
            assert r["std"] == pytest.approx(x.std(ddof=1))
    assert got[("filtered", "firstBetTime")]["std"] is None


def test_histogram_matches_definition(tables):
    x = tables.filtered.toPandas()["numBetsLast30Days"].astype(float).to_numpy()
    rows = sorted((r["bin"], r["lo"], r["hi"], r["count"]) for r in
                  study.histogram(tables.filtered, "numBetsLast30Days", "s").collect())
    n, lo, hi = len(x), x.min(), x.max()
    iqr = np.quantile(x, 0.75) - np.quantile(x, 0.25)
    w = min(max(2 * iqr * n ** (-1 / 3), (hi - lo) / (2 * math.sqrt(n))), (hi - lo) / (math.log2(n) + 1))
    k = math.ceil((hi - lo) / w)
    assert len(rows) == k and sum(r[3] for r in rows) == n
    edges = [lo + i * (hi - lo) / k for i in range(k)] + [hi]
    for b, l, h, c in rows:
        assert l == pytest.approx(edges[b]) and h == pytest.approx(edges[b + 1])
        inside = ((x >= l) & (x < h)) | ((b == k - 1) & (x == h))
        assert c == int(inside.sum())


def test_weekday_chi_square_matches_hand_computation(spark, data_root, tables):
    import datetime as dt

    from marketlens.functions.distributions import chi2_sf
    from marketlens.operators import features
    from marketlens.sources.tables import read_tables
    bets, contracts = read_tables(spark, f"{data_root}/sf0.01", "bets", "contracts")
    anchors = features.anchored_bets(bets, contracts).anchors
    got = study.last_bet_weekday_chi_square(tables.filtered, anchors).collect()[0]
    a = {r["userId"]: r["anchor"] for r in anchors.collect()}
    cells = {}
    for r in tables.filtered.select("userId", "inactive").collect():
        wd = dt.datetime.fromtimestamp(a[r["userId"]] / 1000, dt.timezone.utc).isoweekday()
        cells[(wd, r["inactive"])] = cells.get((wd, r["inactive"]), 0) + 1
    n = sum(cells.values())
    days = sorted({d for d, _ in cells})
    classes = sorted({c for _, c in cells})
    chi2 = sum((cells.get((d, c), 0) - sum(cells.get((d, k), 0) for k in classes)
                * sum(cells.get((e, c), 0) for e in days) / n) ** 2
               / (sum(cells.get((d, k), 0) for k in classes) * sum(cells.get((e, c), 0) for e in days) / n)
               for d in days for c in classes)
    dof = (len(days) - 1) * (len(classes) - 1)
    assert (got["n"], got["weekdays"], got["dof"]) == (n, len(days), dof)
    assert got["chi2"] == pytest.approx(chi2)
    assert got["pValue"] == pytest.approx(chi2_sf(chi2, dof))
