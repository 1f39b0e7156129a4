"""The debug-subset job and its parts: capped sampling, shuffling, dev head."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.operators import labels as L
from textloom.operators.ordering import shuffle_positions
from textloom.operators.sampling import sample_per_class as cap_per_class
from textloom.plans import inputs
from textloom.session import run_dir
from textloom.sources.csv_content import write_text_csv

log = logging.getLogger(__name__)

PER_CLASS = 20
DEV_ROWS = 20
SEED = 42


def sample_per_class(spark: SparkSession, root: str) -> DataFrame:
    """At most 20 train rows per label, drawn without replacement by seed 42."""
    train = inputs.train_texts(spark, root)
    return cap_per_class(train, "label", "row_pos", PER_CLASS, SEED).select("row_pos", "label")


def shuffle_rows(spark: SparkSession, root: str) -> DataFrame:
    """All train rows in a seeded random order, numbered from 0."""
    train = inputs.train_texts(spark, root).select("row_pos")
    return shuffle_positions(train, "row_pos", SEED)


def dev_head(spark: SparkSession, root: str) -> DataFrame:
    """The first 20 dev rows in file order, labels as written."""
    dev = inputs.dev_texts(spark, root).select("row_pos", "text", "label")
    return L.first_rows(dev, DEV_ROWS).select("position", "row_pos", "text", "label")


def subset_label_counts(spark: SparkSession, root: str) -> DataFrame:
    """Class counts of the capped train subset, most first."""
    sample = cap_per_class(inputs.train_texts(spark, root), "label", "row_pos", PER_CLASS, SEED)
    return L.label_distribution(sample).select("label", "n_rows", "rank")


def build_debug_subsets(
    train: DataFrame,
    dev: DataFrame,
    per_class: int = PER_CLASS,
    dev_rows: int = DEV_ROWS,
    seed: int = SEED,
) -> DataFrame:
    """Capped shuffled train rows and the first dev rows, tagged by split.

    Train: labels that are missing are dropped, every other label string
    keeps min(count, per_class) rows, and the kept rows get a seeded random
    position.  Dev: the first ``dev_rows`` rows by row_pos, whatever the
    label.
    """
    sample = cap_per_class(train.select("row_pos", "text", "label"), "label", "row_pos", per_class, seed)
    train_part = shuffle_positions(sample, "row_pos", seed).select(
        F.lit("train").alias("split"), F.col("position").cast("int"), "row_pos", "text", "label"
    )
    dev_part = L.first_rows(dev.select("row_pos", "text", "label"), dev_rows).select(
        F.lit("dev").alias("split"), "position", "row_pos", "text", "label"
    )
    return train_part.unionByName(dev_part)


def make_debug_subsets(spark: SparkSession, root: str) -> DataFrame:
    """Build, write and report the small debug inputs.

    Writes the train subset and the dev subset as headed CSV (one ordered
    file each, both bounded in size), logs rows per label of the train
    subset, and raises on any error.
    """
    subsets = build_debug_subsets(inputs.train_texts(spark, root), inputs.dev_texts(spark, root))
    out = run_dir(spark, "make_debug_subsets", root)
    table = f"{out}/subsets"
    subsets.write.mode("overwrite").parquet(table)
    written = spark.read.parquet(table)
    for split in ("train", "dev"):
        part = written.where(F.col("split") == split)
        write_text_csv(part, f"{out}/{split}_debug_csv", ["position"], single_file=True, columns=["text", "label"])
    # The full report is a table; the log shows its head.
    L.label_distribution(written.where("split = 'train'")).write.mode("overwrite").parquet(f"{out}/train_label_counts")
    head = spark.read.parquet(f"{out}/train_label_counts").where("rank <= 50").orderBy("rank").collect()
    log.info("train subset rows per label: %s", ", ".join(f"{r['label']}={r['n_rows']}" for r in head))
    return written


# Equivalent SQL (DuckDB) stating what the deterministic jobs above return.
_NA = ", ".join("'" + t + "'" for t in L.MISSING_TOKENS)

DEV_HEAD_SQL = """
SELECT CAST(row_number() OVER (ORDER BY row_pos) - 1 AS INTEGER) AS position, row_pos, text, label
FROM (SELECT row_pos, text, label FROM dev_texts ORDER BY row_pos LIMIT 20)"""

SUBSET_LABEL_COUNTS_SQL = f"""
SELECT label, n_rows, CAST(row_number() OVER (ORDER BY n_rows DESC, label) AS INTEGER) AS rank
FROM (SELECT label, least(count(*), 20) AS n_rows FROM train_texts
      WHERE label IS NOT NULL AND label NOT IN ({_NA}) GROUP BY label)"""
