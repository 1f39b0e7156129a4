"""Mixing sources to target weights on a low-discrepancy schedule.

The words of each source form a line of shuffled documents, repeated as often
as its target asks.  Slots are numbered, and the golden-ratio point of a slot,
looked up in the cumulative weights, names the source it takes from.  The
slots of a source are ranked, and its line is cut into as many equal blocks;
slot and block meet by rank.  So each source gets its target exactly, and any
run of slots holds the sources close to their weights.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textloom.llm.words import count_words, split_words
from textloom.session import settle

_GOLDEN = 0.6180339887498949
_CELLS = 1024


def _before(df: DataFrame, group: str, order: Column, value: Column, out: str, buckets: int) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the group before each row.

    ``order`` is a number from 0 to 1, unlike for all rows of a group.  Rows
    are summed within buckets of it, and the totals of buckets among each
    other, so that a group holding most rows is not one task's work.
    """
    df = df.withColumns({"_order": order, "_value": value}).withColumn("_bucket", F.floor(F.col("_order") * buckets))
    earlier = Window.partitionBy("_g").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    totals = df.groupBy(F.col(group).alias("_g"), F.col("_bucket").alias("_b")).agg(F.sum("_value").alias("_sum")).select(
        "_g", "_b", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_base"))
    within = Window.partitionBy(group, "_bucket").orderBy("_order").rowsBetween(Window.unboundedPreceding, -1)
    own = df.withColumn("_own", F.coalesce(F.sum("_value").over(within), F.lit(0)))
    return own.join(totals, (F.col(group) == F.col("_g")) & (F.col("_bucket") == F.col("_b"))).withColumn(
        out, F.col("_base") + F.col("_own")).drop("_order", "_value", "_bucket", "_own", "_g", "_b", "_base")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: float = 3) -> DataFrame:
    """(source, source_no, source_size, target) from the sources and sizes of documents.

    Sources by code point, null last, take ``weights`` in turn and share the
    sum of all sizes.  No target exceeds ``max_repeats`` times its source; what
    is cut off goes to the others by weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    sources = sources.withColumn("source_no", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("source_no") % len(weights) + 1)
    sources = sources.withColumns({"_w": turn, "_cap": F.col("source_size") * float(max_repeats)})
    # Sources reach their caps in the order of cap by weight.  If the level
    # that the remaining weights share stays below a source's cap, so it does
    # for all after it, and the first such level is the highest.
    order = Window.orderBy(F.col("_cap") / F.col("_w"), "source_no")
    full = F.coalesce(F.sum("_cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("_w").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.partitionBy()
    sources = sources.withColumn("_level", (F.sum("source_size").over(everything) - full) / rest)
    is_open = F.col("_level") * F.col("_w") < F.col("_cap")
    level = F.max(F.when(is_open, F.col("_level"))).over(everything)
    return sources.select("source", "source_no", "source_size", "n",
                          F.when(is_open, level * F.col("_w")).otherwise(F.col("_cap")).alias("target"))


def _slots(sources: DataFrame, n_slots: int) -> DataFrame:
    """(source_no, slot, rank, n_slots): the schedule, slots ranked within their source."""
    upto = F.sum("target").over(Window.orderBy("source_no"))
    total = F.sum("target").over(Window.partitionBy())
    spans = sources.where("target > 0").select("source_no", ((upto - F.col("target")) / total).alias("lo"),
                                               (upto / total).alias("hi"))
    # Points meet intervals by the cell of the unit line that both touch.
    cells = spans.withColumn("cell", F.explode(F.sequence(F.floor(F.col("lo") * _CELLS), F.floor(F.col("hi") * _CELLS))))
    points = sources.sparkSession.range(n_slots).select(
        F.col("id").cast("double").alias("slot"), F.pmod((F.col("id") + 1) * _GOLDEN, F.lit(1.0)).alias("point"))
    dealt = points.withColumn("cell", F.floor(F.col("point") * _CELLS)).join(cells, "cell").where(
        "point >= lo AND point < hi").select("source_no", "slot")
    # A source too small for any point gets one slot, in the middle of its share.
    small = spans.join(dealt, "source_no", "left_anti").select(
        "source_no", (F.floor((F.col("lo") + F.col("hi")) / 2 * n_slots) + 0.5).alias("slot"))
    dealt = settle(dealt.unionByName(small))
    ranked = _before(dealt, "source_no", F.col("slot") / (n_slots + 1), F.lit(1), "rank", _buckets(n_slots))
    return ranked.join(dealt.groupBy("source_no").agg(F.count("*").alias("n_slots")), "source_no")


def _buckets(n: int) -> int:
    """As many buckets as rows in each: both grow with the root of the rows."""
    return max(1, math.isqrt(n))


@dataclass
class Mix:
    """``documents``: id, copy (1 unless ids repeat), size, source_size, target.
    ``slices``: which words of which document each slot takes."""

    documents: DataFrame
    slices: DataFrame


def _with_copy(df: DataFrame, id_col: str, content: Column) -> DataFrame:
    """Add ``_key``, a hash of the id, and ``copy``, which tells rows of one key
    apart; rows of equal ``content`` may change places."""
    df = df.withColumns({"_key": F.xxhash64(id_col), "_content": content})
    return df.withColumn("copy", F.row_number().over(Window.partitionBy("_key").orderBy("_content"))).drop("_content")


def mix_sources(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: Sequence[float] = (5, 2, 1), max_repeats: float = 3, slot_words: int = 4096,
                seed: int = 7) -> Mix:
    """Deal the words of ``df`` to slots of about ``slot_words`` words, sources
    by their targets (see ``source_targets``).

    A slice has ``slot``, ``source_no``, the document's id and ``copy``, the
    ``repeat`` it belongs to (from 0), and its words ``start`` to ``end``, the
    end exclusive.  Null and empty texts have no words and no slice; a null
    source is one of its own.  The same rows give the same mix again.
    """
    sized = df.select(F.col(id_col), F.col(source_col).alias("source"), count_words(F.col(text_col)).alias("size"),
                      F.xxhash64(text_col, source_col).alias("_text"))
    sized = settle(_with_copy(sized, id_col, F.col("_text")).drop("_text", "_key"))
    sources = settle(source_targets(sized, weights, max_repeats))
    rows, words = sources.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("source_size"), F.lit(0))).first()
    documents = sized.join(sources.drop("n"), sized["source"].eqNullSafe(sources["source"])).drop("source")
    n_slots = -(-int(words) // slot_words)
    slots = _slots(sources, n_slots)
    # 53 random bits; the id's own hash decides where two of them are equal.
    order = F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_col, "copy"), 11) / float(1 << 53)
    lines = _before(documents, "source_no", order, F.col("size"), "line_start", _buckets(rows))
    per_source = slots.groupBy("source_no").agg(F.first("n_slots").alias("n_slots"))
    goal = F.round("target").cast("bigint")
    lines = lines.where("size > 0").join(per_source, "source_no").withColumn("repeat", F.explode(
        F.sequence(F.lit(0), F.ceil(F.col("target") / F.col("source_size")).cast("int"))))
    lines = lines.withColumn("from", F.col("repeat") * F.col("source_size") + F.col("line_start")).withColumn(
        "to", F.least(F.col("from") + F.col("size"), goal)).where("to > from").withColumn("block", goal / F.col("n_slots"))
    # Blocks of a source are equal: block k ends where block k + 1 starts.
    pieces = lines.withColumn("rank", F.explode(F.sequence(
        F.greatest(F.floor(F.col("from") / F.col("block")) - 1, F.lit(0)),
        F.least(F.floor(F.col("to") / F.col("block")) + 1, F.col("n_slots") - 1))))
    edge = lambda k: F.when(k >= F.col("n_slots"), goal).otherwise(F.floor(k * F.col("block")))
    pieces = pieces.select(
        "source_no", "rank", id_col, "copy", "repeat",
        (F.greatest("from", edge(F.col("rank"))) - F.col("from")).alias("start"),
        (F.least("to", edge(F.col("rank") + 1)) - F.col("from")).alias("end")).where("end > start")
    slices = slots.select("source_no", "rank", "slot").join(pieces, ["source_no", "rank"]).drop("rank")
    return Mix(documents.drop("source_no"), slices)


def words_taken(mix: Mix, id_col: str = "doc_id") -> DataFrame:
    """``mix.documents`` with ``taken``, the words taken of each, repeats counted,
    and ``slots``, the slots that take them, in order."""
    taken = mix.slices.groupBy(F.col(id_col).alias("_id"), F.col("copy").alias("_copy")).agg(
        F.sum(F.col("end") - F.col("start")).alias("taken"), F.array_sort(F.collect_list("slot")).alias("slots"))
    same = mix.documents[id_col].eqNullSafe(taken["_id"]) & (mix.documents["copy"] == taken["_copy"])
    return mix.documents.join(taken, same, "left").drop("_id", "_copy").withColumns({
        "taken": F.coalesce("taken", F.lit(0).cast("bigint")), "slots": F.coalesce("slots", F.array().cast("array<double>"))})


def mixed_documents(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                    **settings) -> DataFrame:
    """The rows of ``df`` that the mix takes, one for each repeat, in the order
    of the slots they begin in: any stretch of them holds the sources close to
    their weights.

    Where a source's target ends within a document, the row has the words up
    to there, one space apart.  ``settings`` are those of ``mix_sources``.
    """
    slices = mix_sources(df, id_col, text_col, source_col, **settings).slices
    takes = slices.groupBy(id_col, "copy", "repeat").agg(
        F.max("end").alias("upto"), F.min("slot").alias("slot")).groupBy(
        F.xxhash64(id_col).alias("_key")).agg(F.collect_list(F.struct("copy", "upto", "slot")).alias("_takes"))
    # Numbering and join use the same key, so the texts are shuffled once.
    rows = _with_copy(df.select(F.struct("*").alias("_row"), F.col(id_col).alias("_id")), "_id",
                      F.xxhash64(f"_row.{text_col}", f"_row.{source_col}")).join(takes, "_key")
    rows = rows.select("_row", F.explode(F.filter("_takes", lambda t: t["copy"] == F.col("copy"))).alias("_take")).select(
        "_row", "_take.upto", "_take.slot").orderBy("slot")
    text = F.col("_row")[text_col]
    cut = F.when(F.col("upto") < count_words(text), F.array_join(
        F.slice(split_words(text), F.lit(1), F.col("upto").cast("int")), " ")).otherwise(text)
    return rows.select(F.col("_row").withField(text_col, cut).alias("_row")).select("_row.*")
