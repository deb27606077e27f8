"""Dialogues rendered from the perspective of each of their speakers.

For every participant, the dialogue is written with that speaker as the assistant and all others
as named users, and marks the stretches that a model should learn from: the assistant's own.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assocflow.sources.tables import read_table
from assocflow.workdir import cut_lineage

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
#: Roles that frame a dialogue but do not take part in it.
NARRATOR = "system"
#: Turn numbers that go into one rendered part; longer dialogues continue in further parts.
PART_TURNS = 256


def render_perspectives(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """conv_id, part, speaker, n_turns, text and trained for each speaker of each dialogue part.

    ``turns`` has conv_id, turn, role and text.  ``trained`` lists the character stretches
    (start, end) of ``text`` that hold the speaker's own words and their closing mark.  A part
    covers ``part_turns`` turn numbers, so no task ever holds more of a long dialogue, apart from
    what its system said: each part opens with the system's turns of the parts before it.  Every
    speaker of the dialogue has a row for every part, silent there or not.  ``n_turns`` counts a
    part's own turns, so they add up to the dialogue's.

    Turns of equal number follow in the order of role and text; exactly repeated rows count
    once.  A null turn number counts as 0, a null text as an empty one.  A null role is shown as
    the user "unknown" and has no perspective of its own, nor has the system.  Rows without
    conv_id belong to no dialogue and are left out.
    """
    said = F.struct(
        F.coalesce("turn", F.lit(0)).alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("said")
    )
    part = F.floor(F.coalesce("turn", F.lit(0)) / part_turns)
    turns = turns.where(F.col("conv_id").isNotNull()).withColumn("part", part)
    parts = turns.groupBy("conv_id", "part").agg(F.sort_array(F.collect_set(said)).alias("turns"))
    whole = _long_dialogues(turns, said)
    earlier = F.filter("framing", lambda turn: F.floor(turn.turn / part_turns) < F.col("part"))
    here = F.filter(F.array_distinct("turns.role"), _takes_part)
    views = parts.join(whole, "conv_id", "left").select(
        "conv_id",
        "part",
        F.size("turns").alias("n_turns"),
        F.when(F.col("framing").isNull(), F.col("turns")).otherwise(F.concat(earlier, "turns")).alias("turns"),
        F.explode(F.coalesce("speakers", here)).alias("speaker"),
    )

    def opening(turn):
        user = F.concat(F.lit("user name="), F.when(turn.role == "", "unknown").otherwise(turn.role))
        role = F.when(turn.role == F.col("speaker"), "assistant").when(turn.role == NARRATOR, NARRATOR).otherwise(user)
        return F.concat(F.lit(TURN_START), role, F.lit("\n"))

    pieces = F.transform(
        "turns",
        lambda t: F.struct(opening(t).alias("opening"), F.concat(t.said, F.lit(TURN_END)).alias("body"), (t.role == F.col("speaker")).alias("own")),
    )

    def add(state, piece):
        start = state.length + F.length(piece.opening)
        end = start + F.length(piece.body)
        here = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("length"), F.when(piece.own, F.concat(state.spans, here)).otherwise(state.spans).alias("spans"))

    nothing = F.struct(F.lit(0).alias("length"), F.expr("CAST(array() AS array<struct<start: int, end: int>>)").alias("spans"))
    return views.withColumn("pieces", pieces).select(
        "conv_id",
        "part",
        "speaker",
        "n_turns",
        F.array_join(F.transform("pieces", lambda p: F.concat(p.opening, p.body)), "").alias("text"),
        F.aggregate("pieces", nothing, add, lambda state: state.spans).alias("trained"),
    )


def _takes_part(role):
    return ~role.isin(NARRATOR, "")


def _long_dialogues(turns: DataFrame, said) -> DataFrame:
    """conv_id, speakers and framing (the system's turns in order) of dialogues of several parts.

    Both tables are stored, so Spark knows their size when it chooses the joins.
    """
    several = turns.groupBy("conv_id").agg(F.min("part").alias("first"), F.max("part").alias("last")).where("first < last")
    of_them = turns.join(cut_lineage(several.select("conv_id"), "long-dialogues"), "conv_id", "left_semi")
    speakers = F.collect_set(F.when(_takes_part(F.col("role")), F.col("role"))).alias("speakers")
    framing = F.sort_array(F.collect_set(F.when(F.col("role") == NARRATOR, said))).alias("framing")
    return cut_lineage(of_them.groupBy("conv_id").agg(speakers, framing), "dialogue-frames")


def chat_perspectives_job(spark: SparkSession, folder: str) -> DataFrame:
    """Training dialogues in which every speaker takes the assistant's part in turn."""
    return render_perspectives(read_table(spark, folder, "conversations"))
