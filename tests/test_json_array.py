"""Splitting JSON-array dumps cut into pieces at arbitrary places."""

import json
import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import PandasUDFType, pandas_udf
from pyspark.sql.utils import AnalysisException

from marketlens.sources import json_array
from marketlens.sources.json_array import json_array_elements, json_array_to_ndjson

# Made-up elements with strings that look like JSON structure.
ELEMENTS = [
    {"id": "a", "t": "x]y", "n": None, "v": [1, [2, {"z": "},{"}]]},
    {"id": "b", "t": 'quote " and \\ backslash \\\\', "u": "é ü 中文 \n line"},
    [], {}, "plain", 12.5, None, True,
    {"id": "c", "deep": {"a": {"b": {"c": [{"d": "]]]"}]}}}},
]


def _spans(text: str) -> list[str]:
    dec = json.JSONDecoder()
    i = text.index("[") + 1
    out = []
    while True:
        while text[i] in " \t\n\r,":
            i += 1
        if text[i] == "]":
            return out
        _, end = dec.raw_decode(text, i)
        out.append(text[i:end])
        i = end


def _pieces(text: str, cuts: list[int]):
    bounds = [0] + sorted(set(c for c in cuts if 0 < c < len(text))) + [len(text)]
    return [text[a:b] for a, b in zip(bounds, bounds[1:])]


def _frame(spark, files: dict[str, list[str]]):
    rows, pid = [], 0
    for dump, pieces in files.items():
        for no, t in enumerate(pieces):
            rows.append((pid, dump, no, t))
            pid += 1
    return spark.createDataFrame(rows, "piece_id long, dump string, piece_no long, text string")


@pytest.mark.parametrize("seed", range(4))
def test_elements_do_not_depend_on_cuts(spark, seed):
    rng = random.Random(seed)
    texts = {
        "bets-compact.json": json.dumps(ELEMENTS, ensure_ascii=False, separators=(",", ":")),
        "bets-indented.json": json.dumps(ELEMENTS * 3, indent=2),
        "comments-spaced.json": "  [ " + " ,\n ".join(json.dumps(e) for e in ELEMENTS) + " ]\n",
        "comments-empty.json": "[ ]",
    }
    files = {}
    for name, text in texts.items():
        k = rng.choice([0, 1, 5, len(text) // 2])
        files[name] = _pieces(text, [rng.randrange(1, len(text)) for _ in range(k)])
    got = {}
    for r in json_array_elements(_frame(spark, files)).collect():
        got.setdefault(r["dump"], {})[r["ordinal"]] = r["element"]
    for name, text in texts.items():
        want = _spans(text)
        have = got.get(name, {})
        assert [have[i] for i in range(len(have))] == want, name


def test_backslash_runs_across_cuts(spark):
    text = json.dumps(["a\\\\\\\"b", "\\\\", {"k": "\\\"]"}])
    cuts = list(range(1, len(text)))
    got = [r["element"] for r in json_array_elements(
        _frame(spark, {"x-1.json": _pieces(text, cuts)})).orderBy("ordinal").collect()]
    assert got == _spans(text)


def test_ndjson_lines_parse_to_the_elements(spark):
    text = json.dumps(ELEMENTS, indent=1)
    rows = json_array_to_ndjson(_frame(spark, {"x-1.json": _pieces(text, [7, 50, 51])})) \
        .orderBy("ordinal").collect()
    assert [json.loads(r["line"]) for r in rows] == ELEMENTS
    assert not any("\n" in r["line"] for r in rows)


def test_element_text_is_never_shuffled_by_file_alone(spark):
    frame = json_array_elements(_frame(spark, {"x-1.json": ["[1, 2]"]}))
    plan = frame._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    by_file = [i for i, line in enumerate(lines) if re.search(r"Exchange hashpartitioning\(dump#\d+, \d+\)", line)]
    assert by_file and not any(re.search("text|frags|element", lines[i + 1]) for i in by_file)


@pytest.mark.parametrize("bad", ['', ' ', 'x', '[', '[1, 2', '[1,,2]', '{"a": 1}', '[1] [2]', '[1, 2] x', '[1, 2,]'])
def test_invalid_files_fail(spark, bad):
    with pytest.raises(Exception) as e:
        json_array_elements(_frame(spark, {"x-1.json": [bad]})).collect()
    assert not isinstance(e.value, AnalysisException)


def test_scans_get_few_pieces_at_a_time(spark):
    at_once = pandas_udf(lambda text: text.str.len() * 0 + len(text), "long", PandasUDFType.SCALAR)

    limit = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    pieces = spark.range(0, 1000, 1, 1).select(F.repeat(F.lit("x"), 100_000).alias("text"))
    assert json_array._scanned(pieces.select(at_once("text").alias("n"))).agg(F.max("n")).first()[0] <= 100
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == limit


def test_dump_text_is_scanned_without_python(spark, monkeypatch):
    plans = []

    def stored(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    monkeypatch.setattr(json_array, "materialize", stored)
    json_array_elements(_frame(spark, {"x-1.json": ["[1, 2]"]}))
    assert plans and not any("Python" in plan for plan in plans)
