"""Structured Streaming jobs over the bet exports.

New export files land in a folder; each job reads them with
``readStream`` and, per micro-batch, writes small partial results keyed by
the batch id (``.../<part>/batch=<id>``). A batch that is replayed after a
crash or restart overwrites its own folder, and the streaming checkpoint
records which batches committed, so no input row is lost or counted twice.
Final answers are batch queries over the accumulated partial results, which
merge late rows naturally: nothing is dropped for lateness and no watermark
is needed.

Everything kept is already aggregated to one row per (user, day),
(day, user), (day, market) or (user, day, market), never a whole group.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.config import ACTIVE_DAYS, AS_OF_MS, DAY_MS
from marketlens.operators.features import streak_from_days
from marketlens.operators.history import session_days
from marketlens.session import shared_dir
from marketlens.sources import ingest
from marketlens.sources.sinks import is_folder, path_exists
from marketlens.sources.tables import BETS_SCHEMA, LINES_SCHEMA
from marketlens.functions.time import lit_ms, utc_date, utc_day


def read_export_stream(spark: SparkSession, folder: str, file_glob: str, schema) -> DataFrame:
    """Stream the Parquet files of ``folder`` whose names match ``file_glob``.

    Without a wildcard, ``file_glob`` names a table: one file, or a folder of
    part files as Spark writes them. A table that does not exist is an error.
    """
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", 64)
    if not any(c in file_glob for c in "*?[{"):
        table = f"{folder.rstrip('/')}/{file_glob}"
        if not path_exists(spark, table):
            raise FileNotFoundError(f"no table to stream at {table}")
        if is_folder(spark, table):
            return reader.parquet(table)
    return reader.option("pathGlobFilter", file_glob).parquet(folder)


def run_to_completion(stream: DataFrame, state_dir: str,
                      handle: Callable[[DataFrame, int], None]) -> None:
    """Process everything available now, batch by batch, then stop.

    ``state_dir`` holds the streaming checkpoint; running again with the same
    folder resumes after the last committed batch.
    """
    q = (stream.writeStream.foreachBatch(handle)
         .option("checkpointLocation", f"{state_dir}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()


def _write_part(df: DataFrame, state_dir: str, part: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{state_dir}/{part}/batch={batch_id}")


def _read_part(spark: SparkSession, state_dir: str, part: str, schema: str) -> DataFrame:
    path = f"{state_dir}/{part}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path)


# ------------------------------------------------------------------ ingest

def stream_ingest_bets(spark: SparkSession, folder: str, state_dir: str,
                       file_glob: str = "bet_lines.parquet") -> DataFrame:
    """Ingest raw bet lines as they arrive; returns all accepted rows so far.

    Accepted rows go to ``<state_dir>/accepted``, rejects (line_no, reason)
    to ``<state_dir>/rejects``.
    """
    stream = read_export_stream(spark, folder, file_glob, LINES_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        c = ingest.classify(batch, "bets").persist()
        _write_part(c.where(F.col("status") == "accepted")
                    .select("line_no", *ingest.typed_columns("bets")), state_dir, "accepted", batch_id)
        _write_part(c.where(F.col("status") == "rejected").select("line_no", "reason"),
                    state_dir, "rejects", batch_id)
        c.unpersist()

    run_to_completion(stream, state_dir, handle)
    schema = ("line_no bigint, userId string, contractId string, amount bigint, outcome string, "
              "shares double, createdTime bigint")
    return _read_part(spark, state_dir, "accepted", schema).select(
        "line_no", *ingest.typed_columns("bets"))


# ------------------------------------------------------------------ bet aggregates

def _bet_stream(spark: SparkSession, folder: str, file_glob: str) -> DataFrame:
    return read_export_stream(spark, folder, file_glob, BETS_SCHEMA)


DAY_SCHEMA = "userId string, day bigint, first bigint, last bigint, bets bigint"
PAIR_SCHEMA = "userId string, day bigint, contractId string"


def maintain_bet_state(spark: SparkSession, folder: str, state_dir: str,
                       file_glob: str = "bets.parquet") -> None:
    """Fold newly arrived bets into the per-day partial tables under ``state_dir``.

    ``user_days``: per (user, UTC day) first and last time and bet count;
    ``user_day_markets``: distinct (user, day, market);
    ``day_totals``: per day bet count and amount invested.
    """
    stream = _bet_stream(spark, folder, file_glob)

    def handle(batch: DataFrame, batch_id: int) -> None:
        t = F.col("createdTime")
        b = batch.where(t.isNotNull()).withColumn("day", utc_day(t)).persist()
        _write_part(b.groupBy("userId", "day").agg(
            F.min(t).alias("first"), F.max(t).alias("last"), F.count(F.lit(1)).alias("bets")),
            state_dir, "user_days", batch_id)
        _write_part(b.where(F.col("contractId").isNotNull())
                    .select("userId", "day", "contractId").distinct(),
                    state_dir, "user_day_markets", batch_id)
        _write_part(b.groupBy("day").agg(
            F.count(F.lit(1)).alias("bets"),
            F.sum(F.when(F.col("amount") > 0, F.col("amount"))).alias("invested")),
            state_dir, "day_totals", batch_id)
        b.unpersist()

    run_to_completion(stream, state_dir, handle)


def _user_days(spark: SparkSession, state_dir: str) -> DataFrame:
    parts = _read_part(spark, state_dir, "user_days", DAY_SCHEMA)
    return parts.groupBy("userId", "day").agg(F.min("first").alias("first"),
                                              F.max("last").alias("last"),
                                              F.sum("bets").alias("bets"))


def daily_active_bettors(spark: SparkSession, state_dir: str) -> DataFrame:
    """Per UTC date: bets, distinct bettors, distinct markets, amount invested."""
    totals = (_read_part(spark, state_dir, "day_totals", "day bigint, bets bigint, invested bigint")
              .groupBy("day").agg(F.sum("bets").alias("bets"), F.sum("invested").alias("invested")))
    bettors = (_read_part(spark, state_dir, "user_days", DAY_SCHEMA)
               .select("day", "userId").distinct().groupBy("day")
               .agg(F.count(F.lit(1)).alias("bettors")))
    markets = (_read_part(spark, state_dir, "user_day_markets", PAIR_SCHEMA)
               .select("day", "contractId").distinct().groupBy("day")
               .agg(F.count(F.lit(1)).alias("markets")))
    out = totals.join(bettors, "day", "left").join(markets, "day", "left")
    return out.select(utc_date(F.col("day") * F.lit(86_400_000).cast("long")).alias("day"),
                      F.col("bets").cast("long"),
                      F.coalesce("bettors", F.lit(0)).cast("long").alias("bettors"),
                      F.coalesce("markets", F.lit(0)).cast("long").alias("markets"),
                      F.coalesce("invested", F.lit(0)).cast("long").alias("invested"))


def live_user_streaks(spark: SparkSession, state_dir: str) -> DataFrame:
    """Per user: latest bet time and current daily streak."""
    days = _user_days(spark, state_dir)
    last = days.groupBy("userId").agg(F.max("last").alias("lastBetTime"))
    return last.join(streak_from_days(days), "userId").select("userId", "lastBetTime", "dailyStreak")


def betting_sessions(spark: SparkSession, state_dir: str) -> DataFrame:
    """Sessions (break after more than 24 h without a bet) from the streamed state."""
    days = session_days(_user_days(spark, state_dir))
    sessions = days.groupBy("userId", "sessionStart").agg(
        F.max("last").alias("sessionEnd"), F.sum("bets").cast("long").alias("bets"))
    markets = (_read_part(spark, state_dir, "user_day_markets", PAIR_SCHEMA).distinct()
               .join(days.select("userId", "day", "sessionStart"), ["userId", "day"])
               .groupBy("userId", "sessionStart").agg(F.count_distinct("contractId").alias("markets")))
    return (sessions.join(markets, ["userId", "sessionStart"], "left")
            .select("userId", "sessionStart", "sessionEnd", "bets",
                    F.coalesce("markets", F.lit(0)).cast("long").alias("markets")))


def lapse_alerts(spark: SparkSession, state_dir: str, as_of: int = AS_OF_MS) -> DataFrame:
    """One alert for every time a user had not bet for more than 30 whole days, by ``as_of``.

    ``alertTime`` is when the last bet came to be that old, whether or not another ever followed;
    ``returnTime`` is the next bet. Alerts follow from the days with bets seen so far: a bet that arrives
    late withdraws the alert that it disproves, and a restart neither loses nor repeats one. A pause of
    that length lies between two days, so a user's window holds one row per day.
    """
    following = F.lead("first").over(Window.partitionBy("userId").orderBy("day"))
    alert = F.col("last") + lit_ms((ACTIVE_DAYS + 1) * DAY_MS)
    return _user_days(spark, state_dir).withColumn("returnTime", following).withColumn("alertTime", alert).where(
        (F.col("alertTime") <= as_of) & (F.col("returnTime").isNull() | (F.col("returnTime") >= F.col("alertTime")))).select(
        "userId", F.col("last").alias("lastBetTime"), "alertTime", "returnTime")


def fresh_state_dir(spark: SparkSession, name: str) -> str:
    """A new state folder under the shared checkpoint directory."""
    return shared_dir(spark, name)
