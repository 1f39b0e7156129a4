"""Scoring batches: dynamic padding to the longest row of a batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textloom.functions.tokens import MAX_LENGTH, attention_mask, pad_ids


def pad_to_longest(df: DataFrame, seq_col: str, batch_col: str = "batch_id") -> DataFrame:
    """Pad each sequence to the longest sequence of its batch, with the mask.

    A window over the batch key: batches are small and keys spread evenly.
    """
    width = F.max(F.size(seq_col)).over(Window.partitionBy(batch_col))
    return (
        df.withColumn("_width", width)
        .withColumn("attention_mask", attention_mask(seq_col, F.col("_width")))
        .withColumn(seq_col, pad_ids(seq_col, F.col("_width")))
        .drop("_width")
    )


def padding_cost(df: DataFrame, length_col: str, batch_col: str = "batch_id", fixed: int = MAX_LENGTH) -> DataFrame:
    """Token cells per batch: real, padded to the longest row, and fixed-width."""
    return df.groupBy(batch_col).agg(
        F.count("*").cast("int").alias("n_rows"),
        F.max(length_col).cast("int").alias("width"),
        F.sum(length_col).cast("bigint").alias("real_cells"),
    ).select(
        batch_col,
        "n_rows",
        "width",
        "real_cells",
        (F.col("n_rows") * F.col("width")).cast("bigint").alias("padded_cells"),
        (F.col("n_rows") * F.lit(fixed)).cast("bigint").alias("fixed_cells"),
    )
