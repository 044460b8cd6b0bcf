"""Physical plans of the heavy jobs: no Python UDF, no cartesian product, no global window."""

import pytest

from marketlens.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["churn_features", "position_profits", "ordered_user_bets",
                                  "betting_sessions", "user_tag_diversity", "tag_profits"])
def test_plan_is_distributed(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    for line in plan.splitlines():
        if "Window [" in line:
            assert "windowspecdefinition(" in line
            spec = line.split("windowspecdefinition(", 1)[1]
            assert not spec.startswith(("ASC", "DESC", "specifiedwindowframe")), line


def test_scans_read_only_needed_columns(spark, data_root):
    df = jobs.user_activity_span(spark, f"{data_root}/sf0.001")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "amount" not in text and "shares" not in text


def test_features_read_the_bets_once_for_all_summaries(spark, data_root, monkeypatch):
    """The grouping sets of the bets are expanded in one stored result, not once per family of features."""
    from marketlens.plans import materialize
    stored, store = [], materialize.materialize
    monkeypatch.setattr(materialize, "materialize", lambda df: stored.append(_plan(df)) or store(df))
    plan = _plan(jobs.churn_features(spark, f"{data_root}/sf0.001"))
    assert sum(p.count("Expand [") for p in [*stored, plan]) == 1


def test_quantiles_scan_their_table_once(spark, data_root):
    from marketlens.functions.quantiles import exact_quantiles
    bets = spark.read.parquet(f"{data_root}/sf0.001/bets.parquet")
    optimized = exact_quantiles(bets, ["amount", "shares", "createdTime"], [0.5])
    scans = _plan(optimized.where("column = 'x'")).count("Union")
    assert scans <= 1  # the two middle ranks of each quantile, not the columns
