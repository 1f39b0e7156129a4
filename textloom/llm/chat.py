"""Multi-party dialogues as training text, once from each speaker's side.

For every participant the whole dialogue is rendered with that speaker as the
assistant and all others as named users.  The mask tells which characters the
model is trained on: those that the chosen speaker wrote.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_END = "<|end|>\n"


def _header(role: Column, view: Column, context_roles: Sequence[str]) -> Column:
    return F.when(role == view, F.lit("<|assistant|>\n")).when(
        role.isin(*context_roles), F.concat(F.lit("<|"), role, F.lit("|>\n"))).otherwise(
        F.concat(F.lit("<|user name="), role, F.lit("|>\n")))


def speaker_views(df: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                  text_col: str = "text", context_roles: Sequence[str] = ("system",), part_turns: int = 128) -> DataFrame:
    """One row per conversation, speaker and part: ``conv_col``, ``speaker``,
    ``part``, ``n_turns``, ``text`` and ``mask``, the (start, end) of the
    speaker's own words in characters, ends exclusive and with the end mark.

    A part holds the turns numbered from ``part * part_turns``, so a long
    dialogue is several rows that follow each other.  Each of them begins with
    the first turn of ``context_roles``, which ``n_turns`` counts only in the part that
    it belongs to.  Turns go by number, then
    speaker and text; equal rows are one turn, and turns without a number
    come in a last part without a number.  Speakers in ``context_roles`` are
    shown to all and never trained on.  A null speaker is called "unknown" and
    a null text is empty.  ``<|`` within names and texts becomes ``< |``, so
    that nobody can write a mark.
    """
    clean = lambda c, default: F.replace(F.coalesce(F.col(c), F.lit(default)), F.lit("<|"), F.lit("< |"))
    turns = df.select(
        F.col(conv_col).alias("_conv"), F.floor(F.col(turn_col) / part_turns).alias("part"), F.col(turn_col).alias("turn"),
        clean(role_col, "unknown").alias("role"), clean(text_col, "").alias("text")).distinct()
    speakers = turns.where(~F.col("role").isin(*context_roles)).select(
        F.col("_conv").alias("_of"), F.col("role").alias("speaker")).distinct()
    parts = turns.groupBy("_conv", "part").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    opening = turns.where(F.col("role").isin(*context_roles)).groupBy(F.col("_conv").alias("_in")).agg(
        F.min(F.struct(F.col("turn").isNull(), "turn", "role", "text")).alias("_first")).select(
        "_in", F.struct("_first.turn", "_first.role", "_first.text").alias("_opening"))
    parts = parts.join(opening, F.col("_conv").eqNullSafe(F.col("_in")), "left").withColumns({
        "n_turns": F.size("turns"),
        "turns": F.when(F.col("_opening").isNull() | F.exists("turns", lambda t: t.eqNullSafe(F.col("_opening"))), F.col("turns"))
        .otherwise(F.concat(F.array("_opening"), "turns"))})
    views = parts.join(speakers, F.col("_conv").eqNullSafe(F.col("_of")))
    speaker = F.col("speaker")
    shown = views.withColumn("_shown", F.transform("turns", lambda t: F.struct(
        (t["role"] == speaker).alias("own"), _header(t["role"], speaker, context_roles).alias("head"),
        F.concat(t["text"], F.lit(_END)).alias("body"))))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("mask"))

    def add(seen: Column, t: Column) -> Column:
        begin = seen["at"] + F.length(t["head"])
        end = begin + F.length(t["body"])
        own = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(t["own"], F.concat(seen["mask"], own)).otherwise(seen["mask"]).alias("mask"))

    return shown.select(
        F.col("_conv").alias(conv_col), "speaker", "part", "n_turns",
        F.array_join(F.transform("_shown", lambda t: F.concat(t["head"], t["body"])), "").alias("text"),
        F.aggregate("_shown", start, add, lambda seen: seen["mask"]).alias("mask"))
