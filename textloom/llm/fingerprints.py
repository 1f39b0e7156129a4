"""Document fingerprints by one-permutation MinHash, with column expressions alone.

The five-word shingles of a text are hashed once.  The top bits of a hash name
its bin, and each bin keeps its least hash.  An empty bin borrows from a full
one: it goes through the other bins in an order of its own, the same for every
text, and takes the first that is full.  The low byte of each bin is stored.
"""

from __future__ import annotations

import json
import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textloom.llm.quality_rules import join_hashes
from textloom.llm.words import split_words

SHINGLE = 5
_BIN_BITS = 7
BINS = 1 << _BIN_BITS
BITS = 8


def _borrowing_orders(seed: int = 11) -> list[list[int]]:
    """For each bin, itself and then all others in random order."""
    draw = random.Random(seed)
    return [[b, *draw.sample([x for x in range(BINS) if x != b], BINS - 1)] for b in range(BINS)]


def _bin(h: Column) -> Column:
    return F.shiftrightunsigned(h, 64 - _BIN_BITS).cast("int")


def with_fingerprint(df: DataFrame, text_col: str = "text", out: str = "fingerprint") -> DataFrame:
    """Add ``out``: two hexadecimal digits for each of the bins.

    A text of fewer than five words is one shingle.  Texts without words have
    an empty fingerprint.  Equal word sequences have equal fingerprints.
    """
    df = df.withColumn("_h", F.transform(split_words(F.col(text_col)), lambda w: F.xxhash64(w)))
    df = df.withColumn("_two", join_hashes("_h", "_h", 1)).withColumn("_four", join_hashes("_two", "_two", 2))
    df = df.withColumn("_h", F.when(F.size("_h") == 0, F.array().cast("array<bigint>")).when(
        F.size("_h") < SHINGLE, F.array(F.xxhash64("_h"))).otherwise(F.slice(
            join_hashes("_four", "_h", 4), F.lit(1), F.greatest(F.size("_h") - (SHINGLE - 1), F.lit(0)))))
    df = df.withColumn("_h", F.sort_array("_h"))
    # Hashes of a bin stand together, so the least is the one after a change of bin.
    after = F.zip_with("_h", F.slice("_h", F.lit(2), F.size("_h")), lambda a, b: F.when(_bin(a) != _bin(b), b))
    df = df.withColumn("_least", F.concat(F.slice("_h", 1, 1), F.array_compact(after)))
    df = df.withColumn("_full", F.transform("_least", _bin))
    df = df.withColumn("_empty", F.when(F.size("_full") > 0, F.array_except(F.lit(list(range(BINS))), "_full")))
    # Written as text, the table is one constant of the plan instead of thousands.
    orders = F.from_json(F.lit(json.dumps(_borrowing_orders())), "array<array<int>>")
    lender = lambda b: F.get(F.array_intersect(F.get(orders, b), F.col("_full")), F.lit(0))
    lent = lambda b: F.get("_least", (F.array_position("_full", lender(b)) - 1).cast("int"))
    # Bin and stored bits in one number, so that sorting puts the bins in order.
    packed = lambda b, h: F.shiftleft(b.cast("bigint"), BITS) + h.bitwiseAND((1 << BITS) - 1)
    df = df.withColumn("_bins", F.sort_array(F.concat(
        F.transform("_least", lambda h: packed(_bin(h), h)), F.transform("_empty", lambda b: packed(b, lent(b))))))
    digits = F.transform("_bins", lambda x: F.substr(F.hex(x.bitwiseOR(1 << 30)), F.lit(-(BITS // 4))))
    return df.withColumn(out, F.coalesce(F.lower(F.array_join(digits, "")), F.lit(""))).drop(
        "_h", "_two", "_four", "_least", "_full", "_empty", "_bins")


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of shingles that two texts have in common, from 0 to 1.

    Unlike bins still agree in their stored bits once in 2**BITS, which the
    estimate takes off.  Two empty fingerprints are alike, one is like no other.
    """
    width = BITS // 4
    same = F.size(F.filter(F.sequence(F.lit(1), F.lit(BINS * width), F.lit(width)), lambda i: F.substr(
        a, i, F.lit(width)) == F.substr(b, i, F.lit(width)))) / BINS
    chance = 2.0 ** -BITS
    return F.when(a == b, 1.0).when((a == "") | (b == ""), 0.0).otherwise(
        F.greatest((same - chance) / (1 - chance), F.lit(0.0)))
