"""Global row numbers without sending every row to one task.

Rows are spread over the tasks by ranges of the ordering key, sorted within
each task, and written once to the shared checkpoint folder with their number
inside the task.  Counting rows per task gives each task's offset, one row per
task, and a row's position is its offset plus its number.  The source is read
once to write the rows (and once by Spark's own range sampling).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textloom.session import settle

# monotonically_increasing_id() holds the partition above this bit and the
# row's number within the partition below it.
_ROW_BITS = 33


def global_positions(df: DataFrame, order: Sequence[Column | str], out: str = "position") -> DataFrame:
    """Add ``out``: the 0-based position of each row in ``order``.

    Rows with equal keys get neighbouring positions, in no set order; give a
    unique last key where that matters.
    """
    keys = [f"_k{i}" for i in range(len(order))]
    keyed = df.select("*", *[(F.col(c) if isinstance(c, str) else c).alias(k) for c, k in zip(order, keys)])
    placed = settle(
        keyed.repartitionByRange(*keys).sortWithinPartitions(*keys).drop(*keys)
        .withColumn("_row", F.monotonically_increasing_id())
    )
    part = F.shiftright("_row", _ROW_BITS).alias("_part")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy(part).agg(F.count("*").alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_row").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (
        placed.withColumn("_part", part).join(F.broadcast(offsets), "_part")
        .withColumn(out, (F.col("_offset") + local).cast("bigint"))
        .drop("_part", "_row", "_offset")
    )


def running_sums(df: DataFrame, order: Column, values: Sequence[str]) -> DataFrame:
    """Replace each of ``values`` by its sum over the rows up to this one in
    ``order``, a key without ties.

    Rows are sorted in parts by ranges of the key; each part starts from the
    totals of the parts before it.
    """
    placed = settle(df.repartitionByRange(order).sortWithinPartitions(order).withColumn("_part", F.spark_partition_id()))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per part.
    offsets = placed.groupBy("_part").agg(*[F.sum(v).alias(f"_{v}") for v in values]).select(
        "_part", *[F.coalesce(F.sum(f"_{v}").over(before), F.lit(0)).alias(f"_{v}") for v in values])
    within = Window.partitionBy("_part").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    sums = placed.withColumns({v: F.sum(v).over(within) for v in values}).join(F.broadcast(offsets), "_part")
    return sums.withColumns({v: F.col(v) + F.col(f"_{v}") for v in values}).select(df.columns)


def seeded_key(seed: int, key: Column | str, salt: str = "") -> Column:
    """A uniform pseudo-random sort key of a row, fixed by seed and row key.

    md5 of ``'<seed>:<salt>:<key>'``; it does not depend on partitioning, so
    retries and different cluster sizes draw the same rows.
    """
    key = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(salt), key.cast("string")))


def shuffle_positions(df: DataFrame, key: str, seed: int = 42, out: str = "position") -> DataFrame:
    """A seeded random permutation of the rows, numbered 0..n-1."""
    return global_positions(df, [seeded_key(seed, key, "shuffle"), F.col(key)], out)


def assign_batches(
    df: DataFrame,
    order_col: str = "row_pos",
    batch_size: int = 16,
    batch_col: str = "batch_id",
    slot_col: str = "slot",
) -> DataFrame:
    """Consecutive batches of ``batch_size`` rows in ``order_col`` order; the
    last batch may be short."""
    ranked = global_positions(df, [order_col], "_rank")
    return (
        ranked.withColumn(batch_col, F.floor(F.col("_rank") / batch_size).cast("bigint"))
        .withColumn(slot_col, F.pmod(F.col("_rank"), F.lit(batch_size)).cast("int"))
        .drop("_rank")
    )
