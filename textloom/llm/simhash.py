"""Near copies by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits, each the majority of that bit in the hashes of the
text's word shingles.  To find fingerprints a few bits apart, each is cut into
segments.  Two that differ in ``max_bits`` bits differ in at most
``max_bits // segments`` of some segment, so each fingerprint looks up every
value in that small ball around its own segment, and the whole distance of
what it meets is then checked.

Where very many fingerprints share a segment, their pairs would grow with the
square of their number.  Those are linked over midpoints instead: two
fingerprints are at most four bits apart exactly if some value is at most two
bits from both, so each hangs on the least fingerprint around such a value.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textloom.llm.components import components
from textloom.session import settle


def simhash(text: str | None, shingle: int = 4) -> int:
    """The fingerprint of one text, as a signed 64-bit number.

    A text with fewer words than a shingle is one shingle; without words the
    fingerprint is zero.
    """
    words = (text or "").encode().lower().split()  # on bytes both know ASCII only
    if not words:
        return 0
    parts = [b" ".join(words[i: i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    digest = xxhash.xxh64_digest
    counts = np.zeros(64, np.int64)
    for i in range(0, len(parts), 1 << 16):
        hashes = np.frombuffer(b"".join([digest(p, 42) for p in parts[i: i + (1 << 16)]]), np.uint8)
        counts += np.unpackbits(hashes.reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(parts)).view(">i8")[0])


def fingerprint_column(text: Column, shingle: int = 4) -> Column:
    @F.arrow_udf("bigint")
    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([simhash(t.as_py(), shingle) for t in texts], pa.int64())

    return fingerprints(text)


def _ball(width: int, radius: int) -> list[int]:
    """All values of ``width`` bits with at most ``radius`` bits set, as signed 64-bit numbers."""
    values = [sum(1 << i for i in bits) for r in range(radius + 1) for bits in combinations(range(width), r)]
    return [v - (1 << 64) if v >> 63 else v for v in values]


def _around(value: Column, ball: list[int]) -> Column:
    """One row for each value that differs from ``value`` as one in ``ball`` does from zero."""
    # Written as text, the ball is one constant of the plan instead of thousands.
    return F.explode(F.transform(F.from_json(F.lit(json.dumps(ball)), "array<bigint>"), lambda x: x.bitwiseXOR(value)))


def links(prints: DataFrame, max_bits: int = 4, segments: int = 3, crowded: int = 4096) -> DataFrame:
    """Pairs (a, b), a < b, of different values of ``fingerprint`` that differ
    in at most ``max_bits`` bits; each value must occur once.

    The pairs connect all fingerprints that such steps can connect.  They are
    all pairs there are, but for fingerprints that meet in a segment value
    shared by more than ``crowded``: of those, enough pairs to connect them.
    """
    edges = [64 * i // segments for i in range(segments + 1)]
    cut = [F.shiftrightunsigned("fingerprint", lo).bitwiseAND((1 << hi - lo) - 1) for lo, hi in zip(edges, edges[1:])]
    table = prints.select(F.col("fingerprint").alias("b"), F.posexplode(F.array(*cut)).alias("segment", "value"))
    crowds = settle(table.groupBy("segment", "value").count().where(F.col("count") > crowded).drop("count"))

    def nearby(df: DataFrame) -> DataFrame:
        """The rows of ``df``, once for each segment value in the ball around theirs."""
        parts = [df.where(F.col("segment") == i).withColumn("value", _around(F.col("value"), _ball(hi - lo, max_bits // segments)))
                 for i, (lo, hi) in enumerate(zip(edges, edges[1:]))]
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

    some_crowded = not crowds.isEmpty()
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    others = table.join(crowds, ["segment", "value"], "left_anti") if some_crowded else table
    found = nearby(table.withColumnRenamed("b", "a")).join(others, ["segment", "value"]).where(near).select("a", "b")
    if some_crowded:
        members = table.join(nearby(crowds).distinct(), ["segment", "value"], "left_semi").select("b").distinct()
        found = found.unionByName(_midpoint_links(settle(members), max_bits))
    return found.distinct()


def _midpoint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs (a, b), a < b, that connect all values of ``b`` at most
    ``max_bits`` apart; their number grows only with that of the values."""
    half = max_bits // 2
    least = prints.select("b", _around(F.col("b"), _ball(64, half)).alias("middle")).groupBy("middle").agg(F.min("b").alias("b"))
    around = prints.select(F.col("b").alias("a"), _around(F.col("b"), _ball(64, max_bits - half)).alias("middle"))
    return around.join(least, "middle").where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


def _groups(df: DataFrame, id_col: str, text_col: str, shingle: int, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """The id and fingerprint of every row, and for each fingerprint the
    ``first`` row of its component: by id, nulls last, then by text hash."""
    rows = settle(df.select(F.col(id_col).cast("bigint").alias("id"), F.xxhash64(text_col).alias("text"),
                            fingerprint_column(F.col(text_col), shingle).alias("fingerprint")))
    prints = settle(rows.groupBy("fingerprint").agg(
        F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "text")).alias("first")))
    joined = components(links(prints, max_bits))
    named = prints.join(joined, prints.fingerprint == joined.node, "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    firsts = named.groupBy("component").agg(F.min("first").alias("first"))
    return rows, named.drop("first").join(firsts, "component").select("fingerprint", "first")


def near_copies(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4,
                max_bits: int = 4) -> DataFrame:
    """``id_col``, ``fingerprint`` (64-bit number) and ``component_id`` of every
    row: the smallest id linked to it over fingerprints at most ``max_bits``
    apart, its own included.

    Texts without words share the fingerprint zero and are linked like others.
    Ids are whole numbers; rows with a null id keep their fingerprint and take
    the smallest id of their component, null if it has none.  Repeated rows
    are kept.  Equal fingerprints are one node, however many rows have them.
    """
    rows, groups = _groups(df, id_col, text_col, shingle, max_bits)
    return rows.join(groups, "fingerprint").select(
        F.col("id").alias(id_col), "fingerprint", F.col("first.id").alias("component_id"))


def keep_one_of_each(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4,
                     max_bits: int = 4) -> DataFrame:
    """One row of ``df`` for each group of near copies: that with the smallest
    id.  Of rows with the same id and text one stays; a group without any id
    keeps one row too."""
    _, groups = _groups(df, id_col, text_col, shingle, max_bits)
    kept = groups.select(F.xxhash64("first.id").alias("_id"), F.col("first.text").alias("_text")).distinct()
    rows = df.select(F.struct("*").alias("_row"), F.xxhash64(F.col(id_col).cast("bigint")).alias("_id"),
                     F.xxhash64(text_col).alias("_text"))
    return rows.join(kept, ["_id", "_text"], "left_semi").dropDuplicates(["_id", "_text"]).select("_row.*")
