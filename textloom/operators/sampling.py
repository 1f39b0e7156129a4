"""Per-class capped sampling, reproducible by seed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textloom.functions.text import MISSING_TOKENS, is_missing
from textloom.operators.ordering import seeded_key


def sample_per_class(
    df: DataFrame,
    label_col: str = "label",
    key_col: str = "row_pos",
    n: int = 20,
    seed: int = 42,
) -> DataFrame:
    """Exactly min(class size, n) rows of every label, uniformly without
    replacement; rows with a missing label are dropped.

    Each row draws a seeded md5 key; a class keeps its n smallest keys.  The
    ``row_number() <= n`` filter becomes a per-partition limit before the
    shuffle, so a class holding most of the rows sends at most n rows per
    map task.
    """
    kept = df.where(~is_missing(label_col, MISSING_TOKENS))
    w = Window.partitionBy(label_col).orderBy(seeded_key(seed, key_col, "sample"), F.col(key_col))
    return kept.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")
