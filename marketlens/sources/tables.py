"""Typed table schemas and readers for the market exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BETS_SCHEMA = T.StructType([
    T.StructField("userId", T.StringType()),
    T.StructField("contractId", T.StringType()),
    T.StructField("amount", T.LongType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("shares", T.DoubleType()),
    T.StructField("createdTime", T.LongType()),
    T.StructField("isRedemption", T.BooleanType()),
])

CONTRACTS_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("creatorId", T.StringType()),
    T.StructField("totalLiquidity", T.LongType()),
    T.StructField("volume", T.LongType()),
    T.StructField("outcomeType", T.StringType()),
    T.StructField("groupSlugs", T.ArrayType(T.StringType())),
    T.StructField("isResolved", T.BooleanType()),
    T.StructField("resolution", T.StringType()),
    T.StructField("createdTime", T.LongType()),
    T.StructField("resolutionTime", T.LongType()),
    T.StructField("closeTime", T.LongType()),
])

COMMENTS_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("userId", T.StringType()),
    T.StructField("contractId", T.StringType()),
    T.StructField("likes", T.LongType()),
    T.StructField("createdTime", T.LongType()),
])

PROFITS_SCHEMA = T.StructType([
    T.StructField("userId", T.StringType()),
    T.StructField("contractId", T.StringType()),
    T.StructField("profit", T.DoubleType()),
    T.StructField("groupSlugs", T.ArrayType(T.StringType())),
    T.StructField("lastBetTime", T.LongType()),
    T.StructField("resolveTime", T.LongType()),
])

LINES_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

DUMP_PIECES_SCHEMA = T.StructType([
    T.StructField("piece_id", T.LongType()),
    T.StructField("dump", T.StringType()),
    T.StructField("piece_no", T.LongType()),
    T.StructField("text", T.StringType()),
])

SCHEMAS = {
    "bets": BETS_SCHEMA,
    "contracts": CONTRACTS_SCHEMA,
    "comments": COMMENTS_SCHEMA,
    "bet_lines": LINES_SCHEMA,
    "contract_lines": LINES_SCHEMA,
    "comment_lines": LINES_SCHEMA,
    "dump_pieces": DUMP_PIECES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``data_dir``.

    Known tables are read with their declared schema, so a missing optional
    column (``isRedemption`` in older bet exports) reads as NULL instead of
    failing, and column pruning reaches the scan.
    """
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> tuple[DataFrame, ...]:
    return tuple(read_table(spark, data_dir, n) for n in names)
