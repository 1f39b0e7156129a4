"""Class names, the first-seen label vocabulary, and label encoding.

A vocabulary is a table with one row per class.  Encoding joins it as a table,
so it may have any size; a model head needs it on the driver, as a
``Vocabulary`` with a limit on its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textloom.functions.text import MISSING_TOKENS, as_text, is_missing

# Largest vocabulary joined as a broadcast.
BROADCAST_CLASSES = 100_000


def with_class_name(df: DataFrame, label_col: str = "label", out: str = "label") -> DataFrame:
    """Replace the label by its class name: missing labels become 'nan'."""
    return df.withColumn(out, as_text(label_col))


def label_vocabulary(df: DataFrame, label_col: str = "label", order_col: str = "row_pos") -> DataFrame:
    """Distinct class names numbered from 0 in first-seen order.

    Missing labels form the class 'nan'.  The first appearance of a name is
    its smallest ``order_col``; ids are 0..K-1 without gaps.  One partial
    aggregate over the rows, then a rank over the K classes only.
    """
    names = df.select(as_text(label_col).alias("label"), F.col(order_col).alias("_first"))
    firsts = names.groupBy("label").agg(F.min("_first").alias("_first"))
    rank = F.row_number().over(Window.orderBy("_first", "label"))
    return firsts.select("label", (rank - 1).cast("int").alias("label_id"))


class Vocabulary:
    """A label map held on the driver: ids 0..K-1 and their class names."""

    def __init__(self, labels: Sequence[str]):
        self.labels = list(labels)
        if len(set(self.labels)) != len(self.labels):
            raise ValueError("class names of a vocabulary must be distinct")

    def __len__(self) -> int:
        return len(self.labels)

    @classmethod
    def collect(cls, vocab_df: DataFrame, limit: int = BROADCAST_CLASSES) -> Vocabulary:
        """Bring a (label, label_id) table to the driver, refusing more than ``limit`` rows."""
        rows = vocab_df.select("label", "label_id").limit(limit + 1).collect()
        if len(rows) > limit:
            raise ValueError(f"more than {limit} classes; the label map does not fit a head")
        rows.sort(key=lambda r: r["label_id"])
        if [r["label_id"] for r in rows] != list(range(len(rows))):
            raise ValueError("label ids must be 0..K-1 without gaps")
        return cls([r["label"] for r in rows])

    @classmethod
    def first_seen(cls, df: DataFrame, label_col: str = "label", order_col: str = "row_pos",
                   limit: int = BROADCAST_CLASSES) -> Vocabulary:
        """The first-seen vocabulary of ``df``, numbered on the driver: one
        partial aggregate, then at most ``limit`` + 1 rows are collected."""
        names = df.select(as_text(label_col).alias("label"), F.col(order_col).alias("_first"))
        firsts = names.groupBy("label").agg(F.min("_first").alias("_first")).limit(limit + 1).collect()
        if len(firsts) > limit:
            raise ValueError(f"more than {limit} classes; the label map does not fit a head")
        return cls([r["label"] for r in sorted(firsts, key=lambda r: (r["_first"], r["label"]))])

    def to_df(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(name, i) for i, name in enumerate(self.labels)], "label string, label_id int"
        )


def _join_side(vocab: DataFrame | Vocabulary, spark: SparkSession) -> DataFrame:
    if isinstance(vocab, Vocabulary):
        return F.broadcast(vocab.to_df(spark))
    return vocab


def encode_labels(
    df: DataFrame,
    vocab: DataFrame | Vocabulary,
    label_col: str = "label",
    on_unseen: str = "null",
) -> DataFrame:
    """Add ``label_id`` from the vocabulary, matching class names exactly.

    ``on_unseen``: 'null' keeps rows whose name the vocabulary lacks with a
    null id, 'drop' removes them, 'error' fails naming them.
    """
    if on_unseen not in ("null", "drop", "error"):
        raise ValueError("on_unseen must be 'null', 'drop' or 'error'")
    named = df.withColumn("_class", as_text(label_col))
    side = _join_side(vocab, df.sparkSession).select(
        F.col("label").alias("_class"), F.col("label_id").alias("_label_id")
    )
    how = "inner" if on_unseen == "drop" else "left"
    out = named.join(side, "_class", how)
    if on_unseen == "error":
        missing = unseen_labels(df, vocab, label_col).collect()
        if missing:
            names = ", ".join(repr(r["label"]) for r in missing)
            raise ValueError(f"labels not in the vocabulary: {names}")
    return out.drop("label_id").withColumnRenamed("_label_id", "label_id").drop("_class")


def unseen_labels(df: DataFrame, vocab: DataFrame | Vocabulary, label_col: str = "label") -> DataFrame:
    """Class names of ``df`` that the vocabulary lacks, with their row counts."""
    counts = df.groupBy(as_text(label_col).alias("label")).agg(F.count("*").alias("n_rows"))
    side = _join_side(vocab, df.sparkSession).select("label")
    return counts.join(side, "label", "left_anti")


def decode_labels(
    df: DataFrame,
    vocab: DataFrame | Vocabulary | None,
    id_col: str,
    out: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Name each class id; an id without a name becomes its decimal string.

    ``keys`` are extra join columns, for label maps stored per run
    (``run_id, label_id, label``).
    """
    fallback = F.col(id_col).cast("string")
    if vocab is None:
        return df.withColumn(out, fallback)
    side = _join_side(vocab, df.sparkSession).select(
        *[F.col(k).alias(f"_key_{k}") for k in keys], F.col("label_id").alias("_id"), F.col("label").alias("_name")
    )
    cond = [F.col(k) == F.col(f"_key_{k}") for k in keys] + [F.col(id_col) == F.col("_id")]
    joined = df.join(side, cond, "left").drop(*[f"_key_{k}" for k in keys])
    return joined.withColumn(out, F.coalesce(F.col("_name"), fallback)).drop("_id", "_name")


def label_distribution(df: DataFrame, label_col: str = "label") -> DataFrame:
    """Rows per label string, missing labels left out, ranked 1..K by count
    (most first) then by label in code-point order."""
    kept = df.where(~is_missing(label_col, MISSING_TOKENS))
    counts = kept.groupBy(F.col(label_col).alias("label")).agg(F.count("*").alias("n_rows"))
    return counts.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("n_rows"), "label")).cast("int"))


def class_shares(df: DataFrame, split_col: str = "split", label_col: str = "label") -> DataFrame:
    """Rows and share of each class name within each split."""
    counts = df.groupBy(split_col, as_text(label_col).alias("label")).agg(F.count("*").alias("n_rows"))
    # One row per split: small enough to broadcast whatever the data size.
    totals = counts.groupBy(split_col).agg(F.sum("n_rows").alias("_total"))
    return counts.join(F.broadcast(totals), split_col).withColumn(
        "share", F.col("n_rows") / F.col("_total")
    ).drop("_total")


def first_rows(df: DataFrame, n: int, order_col: str = "row_pos", position: str = "position") -> DataFrame:
    """The ``n`` rows with the smallest ``order_col``, numbered from 0."""
    head = df.orderBy(order_col).limit(n)
    w = Window.orderBy(order_col)
    return head.withColumn(position, (F.row_number().over(w) - 1).cast("int"))


def class_name_col(label_col: str = "label") -> Column:
    return as_text(label_col)


def split_summary(df: DataFrame, split_col: str = "split", label_col: str = "label",
                  text_col: str = "text") -> DataFrame:
    """Per split: rows, distinct class names ('nan' included) and missing texts."""
    return df.groupBy(split_col).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct(as_text(label_col)).alias("n_classes"),
        F.sum(is_missing(text_col, MISSING_TOKENS).cast("bigint")).alias("n_missing_text"),
    )
