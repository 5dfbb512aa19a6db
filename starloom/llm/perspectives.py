"""Dialogues of several speakers as training texts, once from the perspective of each speaker.

For every participant the dialogue is rendered with that speaker as the assistant and all others
as named users; the spans to train on are the assistant's turns. System turns stay system turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_SPANS = "array<struct<start:int,end:int>>"


def _tag(speaker: Column, participant: Column) -> Column:
    name = F.coalesce(speaker, F.lit("unknown"))
    return (
        F.when(speaker == "system", F.lit("<|system|>"))
        .when(speaker == participant, F.lit("<|assistant|>"))
        .otherwise(F.concat(F.lit("<|user:"), name, F.lit("|>")))
    )


def rotate_perspectives(
    turns: DataFrame,
    conversation_column: str = "conv_id",
    turn_column: str = "turn",
    speaker_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """One row per conversation and participant: ``text``, ``trained`` and ``n_turns``.

    A turn is rendered as its tag, a line break, the text, ``<|end|>`` and a line break. ``trained``
    holds the character spans of the participant's own texts with their end marks. In names and
    texts ``<|`` becomes ``< |``, so no content can pass for a tag. Every text holds the whole
    conversation, however long it is. Exact repeats of a turn count once; turns with the same number
    follow the order of speaker and text; a null turn number comes first and a null text is empty.
    Nameless speakers are users called unknown and have no perspective of their own. Turns without
    a conversation id are a conversation each. A conversation in which nobody but the system or
    nameless speakers talk has one row with a null participant and nothing to train on.
    """
    clean = {c: F.replace(F.col(f"`{c}`"), F.lit("<|"), F.lit("< |")) for c in (speaker_column, text_column)}
    turn = F.col(f"`{turn_column}`")
    rows = turns.select(
        F.col(f"`{conversation_column}`").alias("conv_id"),
        turn.alias("turn"),
        clean[speaker_column].alias("speaker"),
        F.coalesce(clean[text_column], F.lit("")).alias("said"),
    ).distinct()
    alone = F.when(F.col("conv_id").isNull(), F.xxhash64("turn", "speaker", "said")).alias("alone")
    dialogues = rows.groupBy("conv_id", alone).agg(F.sort_array(F.collect_list(F.struct("turn", "speaker", "said"))).alias("turns"))
    speakers = F.array_distinct(F.transform("turns", lambda t: t["speaker"]))
    named = F.array_sort(F.filter(speakers, lambda s: s.isNotNull() & (s != "system")))
    rotated = dialogues.select("*", F.explode_outer(named).alias("participant"))

    me = F.col("participant")
    heads = F.transform("turns", lambda t: F.concat(_tag(t["speaker"], me), F.lit("\n")))
    bodies = F.transform("turns", lambda t: F.concat(t["said"], F.lit("<|end|>")))
    own = F.transform("turns", lambda t: F.coalesce(t["speaker"] == me, F.lit(False)))
    pieces = rotated.withColumn("pieces", F.arrays_zip(heads.alias("head"), bodies.alias("body"), own.alias("own")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def step(state: Column, piece: Column) -> Column:
        low = state["at"] + F.length(piece["head"])
        high = low + F.length(piece["body"])
        span = F.array(F.struct(low.alias("start"), high.alias("end")))
        return F.struct((high + 1).alias("at"), F.when(piece["own"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    text = F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"], F.lit("\n"))), "")
    return pieces.select(
        "conv_id",
        "participant",
        text.alias("text"),
        F.aggregate("pieces", start, step, lambda s: s["spans"]).alias("trained"),
        F.size("turns").alias("n_turns"),
    )


def conversation_perspectives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every conversation as a training text for each of its speakers."""
    return rotate_perspectives(spark.read.parquet(f"{sf_dir}/conversations.parquet"))
