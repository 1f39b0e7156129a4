"""The input tables of the text-classification jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.sources.tables import read_table


def train_texts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "train_texts")


def dev_texts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "dev_texts")


def test_texts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "test_texts")


def csv_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "csv_files")


def eval_logits(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "eval_logits")


def runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "runs")


def run_labels(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "run_labels")


def labelled_splits(spark: SparkSession, root: str) -> DataFrame:
    """Train and dev rows tagged with their split: split, row_pos, text, label."""
    cols = ["row_pos", "text", "label"]
    return train_texts(spark, root).select(F.lit("train").alias("split"), *cols).unionByName(
        dev_texts(spark, root).select(F.lit("dev").alias("split"), *cols)
    )


def all_splits(spark: SparkSession, root: str) -> DataFrame:
    """Train, dev and test rows: split, row_pos, text, label (null for test)."""
    test = test_texts(spark, root).select(
        F.lit("test").alias("split"), "row_pos", "text", F.lit(None).cast("string").alias("label")
    )
    return labelled_splits(spark, root).unionByName(test)
