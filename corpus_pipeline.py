"""Turn raw documents into packed training sequences, in five stages.

Poor documents go first, then repeated lines, near copies and credentials; what
is left is packed. Every stage is stored before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import credentials, lines, near_copies, packing, quality
from marketlens.llm.storage import stored
from marketlens.sources.tables import read_table


def _with_length(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` as long as the changed text."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that read like written language."""
    return quality.keep_good_documents(docs)


def new_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines that repeat earlier ones."""
    return _with_length(lines.drop_repeated_lines(docs))


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group of near copies; those without an id stay.

    Documents are near copies from four fifths of common five-word runs on, so the
    sketches have more and shorter bands than for closer copies.
    """
    groups = near_copies.near_copies(docs, near_copies.Settings(percent=80, bands=50, rows=6))
    others = groups.where("not kept").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with credentials masked."""
    return _with_length(credentials.mask_secrets(docs))


def sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' pieces: their token ids and places in training sequences."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack(docs, path, keep_ids=True)


STAGES = [
    ("quality", good_documents),
    ("lines", new_lines),
    ("near copies", one_of_each),
    ("secrets", without_secrets),
    ("packing", sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"stage-{name.replace(' ', '-')}")
    return docs
