"""Chat text for training one model to play any speaker of a conversation.

Every participant gets a rendering of the dialogue in which they are the
assistant and everybody else is a named user. The mask tells which characters
the model should learn to write: the assistant's own turns and their closing
mark. A conversation is rendered whole. Only one of thousands of turns is split into parts. Every
participant gets all parts, and each part begins with the instructions given before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.ordering import stored

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
TURNS_PER_PART = 4096  # far more than people take; a runaway conversation still fits into its tasks


def _safe(text: Column) -> Column:
    """Text without the marks that open and close a turn."""
    return F.replace(text, F.lit("<|im_"), F.lit("< |im_"))


def _numbered(said: DataFrame) -> DataFrame:
    """``said`` with each turn's ``place`` in its conversation, from 0. A long conversation is sorted in several tasks."""
    order = ["turn", "role", "text"]
    dealt = stored(said.withColumn("copy", F.monotonically_increasing_id()).repartitionByRange("conv_id", *order, "copy")
                   .select("conv_id", *order, F.spark_partition_id().alias("stretch")), "turns")
    earlier = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = (dealt.groupBy("conv_id", "stretch").agg(F.count(F.lit(1)).alias("n"))
              .select(F.col("conv_id").alias("conv"), F.col("stretch").alias("at"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    within = F.row_number().over(Window.partitionBy("conv_id", "stretch").orderBy(*order)) - 1
    return (dealt.withColumn("within", within).join(before, F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("stretch") == F.col("at")))
            .select("conv_id", (F.col("before") + F.col("within")).alias("place"), "role", "text"))


def rotate(turns: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """One row per conversation, part and participant of the conversation, silent in that part or not.

    ``turns`` has ``conv_id``, ``turn``, ``role`` (the speaker's name) and
    ``text``. Returns ``conv_id, part, speaker, n_turns, text, mask``; ``mask`` holds the
    ``start`` (from 0) and ``size`` in characters of each stretch to learn.

    The role ``system`` is an instruction, not a participant, and appears in
    every rendering: later parts begin with the different instructions of earlier ones, which
    ``n_turns`` does not count. A null or blank role is the speaker ``unknown``, a null text is
    empty. Turns with a null number come first; equal numbers are ordered by role
    and text, and repeated rows stay repeated. A conversation in which only ``system``
    speaks has no row, nor has an empty table. Other columns are left out.
    """
    role = F.trim(F.regexp_replace(_safe(F.coalesce(turns["role"], F.lit(""))), r"\s+", " "))
    said = turns.select(turns["conv_id"].alias("conv_id"), turns["turn"].alias("turn"),
                        F.when(role == "", "unknown").otherwise(role).alias("role"), _safe(F.coalesce(turns["text"], F.lit(""))).alias("text"))
    numbered = _numbered(said)
    system = F.col("role") == "system"
    cast = (numbered.groupBy("conv_id", "role", F.when(system, F.col("text")).alias("text")).agg(F.min("place").alias("place"))
            .groupBy(F.col("conv_id").alias("conv"))
            .agg(F.collect_set(F.when(~system, F.col("role"))).alias("speakers"),
                 F.array_sort(F.collect_list(F.when(system, F.struct("place", "role", "text")))).alias("instructions")))
    earlier = F.filter("instructions", lambda turn: turn["place"] < F.col("part") * turns_per_part)
    parts = (numbered.groupBy("conv_id", F.floor(F.col("place") / turns_per_part).cast("int").alias("part"))
             .agg(F.array_sort(F.collect_list(F.struct("place", "role", "text"))).alias("turns"))
             .join(cast, F.col("conv_id").eqNullSafe(F.col("conv")))
             .select("conv_id", "part", F.size("turns").alias("n_turns"), F.concat(earlier, "turns").alias("turns"), F.explode("speakers").alias("speaker")))

    def pieces(turn: Column) -> Column:
        own = turn["role"] == F.col("speaker")
        head = (F.when(own, F.lit("assistant\n")).when(turn["role"] == "system", F.lit("system\n"))
                .otherwise(F.concat(F.lit("user name="), turn["role"], F.lit("\n"))))
        return F.struct(F.concat(F.lit(OPEN), head).alias("head"), F.concat(turn["text"], F.lit(CLOSE)).alias("body"), own.alias("own"))

    def place(done: Column, piece: Column) -> Column:
        start = done["size"] + F.length(piece["head"])
        size = F.length(piece["body"])
        span = F.struct(start.alias("start"), size.alias("size"))
        return F.struct((start + size + 1).alias("size"),
                        F.when(piece["own"], F.concat(done["mask"], F.array(span))).otherwise(done["mask"]).alias("mask"))

    nothing = F.struct(F.lit(0).alias("size"), F.array().cast("array<struct<start:int,size:int>>").alias("mask"))
    return (parts.withColumn("pieces", F.transform("turns", pieces))
            .select("conv_id", "part", "speaker", "n_turns",
                    F.concat(F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"])), "\n"), F.lit("\n")).alias("text"),
                    F.aggregate("pieces", nothing, place)["mask"].alias("mask")))
