"""Overlap of months, differences of tables, and profits from dumps. All rows are made up for the tests."""

import datetime as dt
import json
import random

import pytest

from builders import bets_df
from marketlens.operators import differences, overlap
from marketlens.plans import jobs
from marketlens.sources.tables import DUMP_PIECES_SCHEMA


def at(year, month, day=1):
    return int(dt.datetime(year, month, day, tzinfo=dt.timezone.utc).timestamp() * 1000)


def test_small_months_are_exact(spark):
    bets = bets_df(spark, [("a", "m", at(2023, 1)), ("a", None, at(2023, 1, 31)), ("b", "m", at(2023, 2) - 1), ("b", "m", at(2023, 4)),
                           ("c", "m", at(2023, 4, 30)), ("c", "m", at(2024, 1)), ("d", "m", None)])
    months = overlap.monthly_bettors(bets)
    jan, apr, later = dt.date(2023, 1, 1), dt.date(2023, 4, 1), dt.date(2024, 1, 1)
    want = {(jan, apr, 1, 1, 1), (jan, later, 0, 2, 1), (apr, later, 1, 1, 0)}
    assert {tuple(r) for r in overlap.bettor_overlap(months).collect()} == want
    # Summaries of parts of a month merge.
    halves = overlap.monthly_bettors(bets.where("userId = 'a'")).union(overlap.monthly_bettors(bets.where("userId <> 'a'")))
    assert {tuple(r) for r in overlap.bettor_overlap(halves).collect()} == want
    assert overlap.bettor_overlap(months.limit(0)).count() == 0


def test_large_months_are_close(spark):
    from pyspark.sql import functions as F
    users = spark.range(150_000).select(F.concat(F.lit("u"), "id").alias("userId"), "id")
    bets = users.where("id < 100000").withColumn("createdTime", F.lit(at(2023, 1))).union(
        users.where("id >= 70000").withColumn("createdTime", F.lit(at(2023, 2))))
    row = overlap.bettor_overlap(overlap.monthly_bettors(bets)).first()
    for name, exact in (("stayed", 30_000), ("departed", 70_000), ("joined", 50_000)):
        assert abs(row[name] - exact) < 0.03 * 150_000


def test_table_differences(spark):
    schema = "id string, n long, tags array<string>, at long"
    old = spark.createDataFrame([("same", None, ["a"], 1), ("gone", 1, [], 1), ("moved", 1, ["a", "b"], 1), ("null", None, None, 1),
                                 ("twice", 1, [], 1), ("twice", 2, [], 2), (None, 1, [], 1)], schema)
    new = spark.createDataFrame([("same", None, ["a"], 1), ("Gone", 1, [], 1), ("moved", 1, ["b", "a"], 1), ("null", 0, [], 1),
                                 ("twice", 2, [], 1)], schema)
    old, new = (differences.last_of_each(t, "id", ["at"], ["id", "n", "tags"]) for t in (old, new))
    changed = {("moved", "changed", ("tags",)), ("null", "changed", ("n", "tags"))}
    found = [{(r["id"], r["change"], tuple(r["changedColumns"])) for r in differences.table_differences(a, b, "id").collect()}
             for a, b in ((old, new), (new, old))]
    assert found[0] == changed | {("gone", "missing", ()), ("Gone", "added", ())}
    assert found[1] == changed | {("gone", "added", ()), ("Gone", "missing", ())}


def _dumps(spark, folder, files):
    """Write ``files`` (name to elements) as dumps cut at random places."""
    dice, rows = random.Random(6), []
    for name, elements in files.items():
        text, start = json.dumps(elements), 0
        while start < len(text):
            size = dice.randint(1, 60)
            rows.append((len(rows), name, sum(r[1] == name for r in rows), text[start:start + size]))
            start += size
    spark.createDataFrame(rows, DUMP_PIECES_SCHEMA).write.parquet(f"{folder}/dump_pieces.parquet")
    return str(folder)


def test_profits_from_dumps(spark, tmp_path):
    contract = {"id": "m", "creatorId": "c", "totalLiquidity": 5, "outcomeType": "BINARY", "isResolved": True, "resolution": "YES",
                "createdTime": 1, "resolutionTime": 9, "groupSlugs": ["t"]}
    bet = {"userId": "u", "contractId": "m", "amount": 10.9, "outcome": "YES", "shares": 15.5, "createdTime": 3}
    files = {"bets-1.json": [bet, bet, {"userId": "u"}], "bets-2.json": [bet | {"contractId": "gone"}, bet | {"outcome": "NO", "createdTime": 4}],
             "contracts-1.json": [contract], "contracts-2.json": [contract | {"volume": -1}]}
    rows = jobs.dump_to_profits(spark, _dumps(spark, tmp_path / "good", files)).collect()
    assert [tuple(r) for r in rows] == [("u", "m", 31.0 - 30, ["t"], 4, 9)]
    files["contracts-2.json"] = [contract | {"resolution": "NO"}]
    with pytest.raises(ValueError, match="under one id: m"):
        jobs.dump_to_profits(spark, _dumps(spark, tmp_path / "clash", files))
