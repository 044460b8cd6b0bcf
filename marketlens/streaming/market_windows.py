"""Follow each market's betting in overlapping one-hour windows as bets arrive.

A bet is late when its market had already seen one more than a day younger. Windows that only
late bets can still reach are closed: their counts are final and their bettors forgotten. Every
batch writes its results and the state it leaves under its own number, so a batch that
is repeated after a stop replaces what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.config import DAY_MS
from marketlens.functions.time import floor_div, lit_ms
from marketlens.sources.sinks import path_exists
from marketlens.sources.tables import BETS_SCHEMA
from marketlens.streaming.bet_stream import read_export_stream, run_to_completion

WINDOW_MS, STEP_MS = 3_600_000, 1_800_000
#: Rows of one file that are ordered together; a busy market's bets spread over many such runs.
RUN_ROWS = 50_000
OPEN_SCHEMA = "contractId string, windowStart bigint, userId string, bets bigint"
LATEST_SCHEMA = "contractId string, latest bigint"


def _state(spark: SparkSession, state_dir: str, part: str, batch_id: int, schema: str) -> DataFrame:
    path = f"{state_dir}/{part}/batch={batch_id}"
    return spark.read.schema(schema).parquet(path) if batch_id >= 0 else spark.createDataFrame([], schema)


def _with_lateness(bets: DataFrame, latest: DataFrame) -> DataFrame:
    """``bets`` with ``late``, from the youngest bet stored before each on its market.

    The youngest one is found within short runs of rows; runs then hand theirs on.
    """
    run = ["contractId", "file", "run"]
    rows = bets.withColumn("run", F.floor(F.col("row") / RUN_ROWS))
    inside = F.max("time").over(Window.partitionBy(*run).orderBy("row").rowsBetween(Window.unboundedPreceding, -1))
    earlier = F.max("youngest").over(Window.partitionBy("contractId").orderBy("file", "run").rowsBetween(
        Window.unboundedPreceding, -1))
    runs = rows.groupBy(*run).agg(F.max("time").alias("youngest")).select(*run, earlier.alias("earlier"))
    seen = F.greatest("inside", "earlier", "latest")
    return rows.withColumn("inside", inside).join(runs, run).join(latest, "contractId", "left").withColumn(
        "late", F.coalesce(seen - F.col("time") > DAY_MS, F.lit(False)))


def maintain_market_windows(spark: SparkSession, folder: str, state_dir: str, file_glob: str = "bets.parquet") -> None:
    """Fold newly arrived bets into the windows under ``state_dir``; bets without a market or time don't count.

    Bets are taken in stored order, files by name.
    """
    stream = read_export_stream(spark, folder, file_glob, BETS_SCHEMA).select(
        "contractId", "userId", F.col("createdTime").alias("time"), F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.row_index").alias("row")).where("contractId is not null and time is not null")

    def handle(batch: DataFrame, batch_id: int) -> None:
        def write(rows: DataFrame, part: str) -> None:
            rows.write.mode("overwrite").parquet(f"{state_dir}/{part}/batch={batch_id}")

        latest = _state(spark, state_dir, "latest", batch_id - 1, LATEST_SCHEMA)
        start = floor_div(F.col("time"), STEP_MS) * STEP_MS
        bets = _with_lateness(batch, latest).withColumn("windowStart", F.explode(F.array(start, start - STEP_MS)))
        write(bets.groupBy("contractId", "windowStart", "userId", "late").agg(F.count(F.lit(1)).alias("bets")), "arrived")
        arrived = spark.read.parquet(f"{state_dir}/arrived/batch={batch_id}")
        write(arrived.where("late").groupBy("contractId", "windowStart").agg(F.sum("bets").alias("lateBets")), "late")
        write(latest.union(batch.select("contractId", "time")).groupBy("contractId").agg(F.max("latest").alias("latest")), "latest")

        on_time = arrived.where("not late").select("contractId", "windowStart", "userId", "bets").union(
            _state(spark, state_dir, "open", batch_id - 1, OPEN_SCHEMA)).groupBy("contractId", "windowStart", "userId").agg(
            F.sum("bets").alias("bets"))
        now = on_time.join(_state(spark, state_dir, "latest", batch_id, LATEST_SCHEMA), "contractId")
        closed = F.col("latest") - (F.col("windowStart") + lit_ms(WINDOW_MS - 1)) > DAY_MS
        write(now.where(~closed).drop("latest"), "open")
        write(now.where(closed).groupBy("contractId", "windowStart").agg(
            F.sum("bets").alias("bets"), F.count(F.lit(1)).alias("bettors")), "closed")

    run_to_completion(stream, state_dir, handle)


def hourly_market_activity(spark: SparkSession, state_dir: str) -> DataFrame:
    """Per market and window: ``bets`` and distinct ``bettors`` that came in time, and ``lateBets``."""
    schema = "contractId string, windowStart bigint, bets bigint, bettors bigint, lateBets bigint"
    if not path_exists(spark, f"{state_dir}/latest"):
        return spark.createDataFrame([], schema)
    last = spark.read.parquet(f"{state_dir}/latest").agg(F.max("batch")).first()[0]
    if last is None:  # no bet so far
        return spark.createDataFrame([], schema)
    still_open = _state(spark, state_dir, "open", last, OPEN_SCHEMA).groupBy("contractId", "windowStart").agg(
        F.sum("bets").alias("bets"), F.count(F.lit(1)).alias("bettors"))
    parts = [spark.read.parquet(f"{state_dir}/{part}").drop("batch") for part in ("closed", "late")]
    rows = still_open
    for part in parts:
        rows = rows.unionByName(part, allowMissingColumns=True)
    return rows.groupBy("contractId", "windowStart").agg(
        *(F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("bets", "bettors", "lateBets")))
