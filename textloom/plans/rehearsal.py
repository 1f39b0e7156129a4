"""The whole workflow on small named files, to try settings before a full run."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.model.classifier import TextClassifier, TextClassifierModel
from textloom.operators.labels import label_distribution
from textloom.plans import inputs
from textloom.plans.subsets import build_debug_subsets
from textloom.session import run_dir
from textloom.sources.csv_content import read_csv_file, write_csv_file

log = logging.getLogger(__name__)


def rehearse(train: DataFrame, dev: DataFrame, test: DataFrame, folder: str) -> DataFrame:
    """Write small subsets as ``train_debug.csv`` and ``dev_debug.csv`` in
    ``folder``, train one epoch from these files, save the model in
    ``model``, load it, and write the predictions for all ``test`` rows as
    ``submission_debug.csv``.

    Returns the records of the three files as read back: file_name, record_no,
    id, text and label, null where missing or where the file has no such column.
    """
    spark = train.sparkSession
    build_debug_subsets(train, dev).write.mode("overwrite").parquet(f"{folder}/subsets")
    subsets = spark.read.parquet(f"{folder}/subsets")
    for split in ("train", "dev"):
        write_csv_file(subsets.where(F.col("split") == split), f"{folder}/{split}_debug.csv", ["position"], ["text", "label"])
    read = {split: read_csv_file(spark, f"{folder}/{split}_debug.csv", ["text", "label"]) for split in ("train", "dev")}
    counts = label_distribution(read["train"]).where("rank <= 50").orderBy("rank").collect()
    log.info("rows per label: %s", ", ".join(f"{r['label']}={r['n_rows']}" for r in counts))

    TextClassifier(epochs=1).fit(read["train"], read["dev"], key_col="record_no").model.save(spark, f"{folder}/model")
    model = TextClassifierModel.load(spark, f"{folder}/model")
    model.transform(test.select("row_pos", "id", "text")).select("row_pos", "id", "label").write.mode("overwrite").parquet(
        f"{folder}/predictions")
    write_csv_file(spark.read.parquet(f"{folder}/predictions"), f"{folder}/submission_debug.csv", ["row_pos"], ["id", "label"])
    submission = read_csv_file(spark, f"{folder}/submission_debug.csv", ["id", "label"])
    log.info("first submission rows: %s", [(r["id"], r["label"]) for r in submission.take(5)])

    record = lambda name, df: df.select(
        F.lit(name).alias("file_name"), "record_no",
        *[(F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c) for c, t in (("id", "bigint"), ("text", "string"), ("label", "string"))])
    return record("train_debug.csv", read["train"]).unionByName(record("dev_debug.csv", read["dev"])).unionByName(
        record("submission_debug.csv", submission))


def rehearse_to_files(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Rehearse subsets, training and submission through files in ``folder``."""
    return rehearse(inputs.train_texts(spark, root), inputs.dev_texts(spark, root), inputs.test_texts(spark, root),
                    folder or run_dir(spark, "rehearse_to_files", root))
