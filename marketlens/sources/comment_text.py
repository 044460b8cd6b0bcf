"""The plain text of raw comments, whose content is a tree of rich-text nodes."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.sources.ingest import classify


def _node_text(node: object) -> str:
    """The text of a node and of all nodes in it, in order."""
    found, left = [], [node]
    while left:
        one = left.pop()
        if isinstance(one, dict):
            if isinstance(one.get("text"), str):
                found.append(one["text"])
            if isinstance(one.get("content"), list):
                left.extend(reversed(one["content"]))
    return "".join(found)


def plain_text(line: str) -> str:
    """A comment's paragraphs, one per line; its own ``text`` if it has no ``content`` at all."""
    comment = json.loads(line, strict=False)
    if "content" not in comment:
        text = comment.get("text")
        text = text if isinstance(text, str) else ""
    else:
        content = comment["content"]
        nodes = content.get("content") if isinstance(content, dict) else None
        text = "\n".join(map(_node_text, nodes)) if isinstance(nodes, list) else ""
    # Halves of a surrogate pair can be escaped in JSON, but are no text by themselves.
    return text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def comment_texts(lines: DataFrame) -> DataFrame:
    """``line_no``, ``id``, ``userId``, ``createdTime`` and plain-text ``content`` of every comment that the ingest accepts."""
    @F.pandas_udf("string")
    def text(line: pd.Series) -> pd.Series:
        return line.map(plain_text)

    accepted = classify(lines, "comments").where("status = 'accepted'")
    return accepted.select("line_no", "id", "userId", "createdTime", text("line").alias("content"))
