"""Drift of features between snapshots, and the plain text of comments. All rows are made up for the tests."""

import json
import random

import pytest
from marketlens.sources.comment_text import comment_texts


def test_comment_texts(spark):
    def text(*parts):
        return {"type": "paragraph", "content": [{"type": "text", "text": p} for p in parts]}

    contents = [({"content": {"content": [text("a", "b"), text(), text("c")]}}, "ab\n\nc"), ({"text": " own "}, " own "),
                ({"content": None, "text": "no"}, ""), ({"content": "plain"}, ""), ({"content": {"text": "no"}}, ""), ({}, ""), ({"text": 5}, ""),
                ({"content": {"content": [{"text": "x", "content": [text("é\n"), "y", {"text": None}]}, 7]}}, "xé\n\n")]
    lines = [(i, json.dumps({"id": "c", "userId": "u", "createdTime": 5} | c) + " ") for i, (c, _) in enumerate(contents)]
    lines += [(90, '{"id": "c"'), (91, json.dumps({"id": "c"})), (92, '{"id":"c","userId":"u","createdTime":5,"text":"\\ud83d\\ude00\\ud83d"}')]
    got = {r["line_no"]: r["content"] for r in comment_texts(spark.createDataFrame(lines, "line_no long, line string")).collect()}
    assert got == {i: want for i, (_, want) in enumerate(contents)} | {92: "😀�"}
