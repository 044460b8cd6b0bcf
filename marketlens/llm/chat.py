"""Render dialogues as training examples, one from the view of each speaker.

For every speaker of a conversation the same turns are rendered with that
speaker as the assistant and all others as named users; a mask marks what the
assistant says, which is what a model is trained to produce.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.storage import stored
from marketlens.llm.text import let
from marketlens.sources.tables import read_table

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
#: Speakers that frame a dialogue but take no part in it.
FRAME = "system"


def _rendered(turns: Column, speaker: Column) -> Column:
    """Text and mask of ``turns`` as ``speaker`` sees them."""
    def header(t: Column) -> Column:
        name = F.regexp_replace(t["speaker"], r"[\s<>|]+", "_")
        return F.when(t["speaker"] == FRAME, F.lit(f"{OPEN}system\n")).when(
            t["speaker"] == speaker, F.lit(f"{OPEN}assistant\n")).otherwise(
            F.concat(F.lit(f"{OPEN}user name="), name, F.lit("\n")))

    def part(t: Column) -> Column:
        return F.struct(header(t).alias("header"), F.concat(t["text"], F.lit(CLOSE)).alias("body"),
                        (t["speaker"] == speaker).alias("own"))

    def masked(parts: Column) -> Column:
        # After each turn: where the text then ends, and the spans so far.
        start = F.struct(F.lit(0).cast("long").alias("at"),
                         F.array().cast("array<struct<start:bigint,end:bigint>>").alias("spans"))

        def add(state: Column, p: Column) -> Column:
            begin = state["at"] + F.length(p["header"])
            end = begin + F.length(p["body"])
            span = F.struct(begin.alias("start"), end.alias("end"))
            return F.struct((end + 1).alias("at"), F.when(
                p["own"], F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

        text = F.array_join(F.transform(parts, lambda p: F.concat(p["header"], p["body"], F.lit("\n"))), "")
        return F.struct(text.alias("text"), F.aggregate(parts, start, add)["spans"].alias("mask"))

    return let(F.transform(turns, part), masked)


def numbered_messages(rows: DataFrame) -> DataFrame:
    """``rows`` with ``number``, their place (0, 1, 2, ...) in their conversation.

    Rows are first sorted into ranges that split long conversations, then counted within
    each range, so no task orders a whole conversation.
    """
    order = ["turn", "speaker", "text"]
    ranges = stored(rows.repartitionByRange("conv_id", *order).withColumn(
        "part", F.spark_partition_id()), "chat-turns")
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("part", "conv_id").agg(F.count("*").alias("n")).select(
        F.col("part").alias("of_part"), F.col("conv_id").alias("of_conv"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    inside = F.row_number().over(Window.partitionBy("part", "conv_id").orderBy(*order)) - 1
    return ranges.withColumn("inside", inside).join(
        starts, (F.col("part") == F.col("of_part")) & F.col("conv_id").eqNullSafe(F.col("of_conv"))).select(
        "conv_id", (F.col("start") + F.col("inside")).alias("number"), "speaker", "text")


def perspectives(chats: DataFrame, block: int = 256) -> DataFrame:
    """One example per conversation, speaker and ``block`` of messages.

    ``chats`` has ``conv_id``, ``turn``, ``role`` (who speaks) and ``text``; other
    columns are ignored. Returned are ``conv_id``, ``block`` (0, 1, 2, ... along a
    conversation), ``speaker``, ``text`` and ``mask``, the character spans (end
    exclusive) that the speaker says, each with its end marker. Conversations of
    up to ``block`` messages give one example per speaker, whatever their turn numbers;
    longer ones go on in further examples, so no task holds an endless dialogue. Every
    speaker has a view of every block, with an empty mask where they are silent.

    System messages frame every view and are nobody's: each block begins with those of
    the blocks before it. Repeated rows count once; different rows with the same turn
    number follow each other in the order of speaker and text. A null speaker is named
    "unknown", a null text is empty, and rows without a turn number come first. Markers
    inside a text are broken up, so that no message can pose as another speaker.
    """
    safe = F.replace(F.coalesce(F.col("text"), F.lit("")), F.lit("<|"), F.lit("< |"))
    rows = numbered_messages(chats.select("conv_id", F.col("turn").cast("long").alias("turn"),
                                  F.coalesce(F.col("role"), F.lit("unknown")).alias("speaker"),
                                  safe.alias("text")).distinct())
    said, framing = F.struct("number", "speaker", "text"), F.col("speaker") == FRAME
    number = F.floor(F.col("number") / block)
    # What all blocks of a conversation share goes to each of them as one more row.
    shared = rows.groupBy("conv_id").agg(
        F.collect_set(F.when(~framing, F.col("speaker"))).alias("speakers"),
        F.array_sort(F.collect_list(F.when(framing, said))).alias("frame"),
        F.max(number).alias("last")).select(
        "conv_id", F.explode(F.sequence(F.lit(0).cast("long"), "last")).alias("block"), "speakers", "frame").withColumn(
        "frame", F.filter("frame", lambda t: t["number"] < F.col("block") * block))
    dialogues = rows.select("conv_id", number.alias("block"), said.alias("said")).unionByName(
        shared, allowMissingColumns=True).groupBy("conv_id", "block").agg(
        F.array_sort(F.collect_list("said")).alias("turns"),
        F.first("speakers", ignorenulls=True).alias("speakers"), F.first("frame", ignorenulls=True).alias("frame"))
    views = dialogues.select("conv_id", "block", F.concat("frame", "turns").alias("turns"),
                             F.explode("speakers").alias("speaker"))
    return views.select("conv_id", "block", "speaker",
                        _rendered(F.col("turns"), F.col("speaker")).alias("view")).select(
        "conv_id", "block", "speaker", "view.text", "view.mask")


def conversation_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation rendered from the view of each of its speakers."""
    return perspectives(read_table(spark, data_dir, "conversations"))
