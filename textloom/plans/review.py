"""Predictions split into those sure enough to use and those for people to check."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.functions.scores import top_probability
from textloom.functions.text import as_text
from textloom.model.classifier import TextClassifierModel
from textloom.operators.ordering import running_sums
from textloom.plans import inputs
from textloom.plans.modeling import trained_model_dir
from textloom.session import run_dir
from textloom.sources.csv_content import write_text_csv

log = logging.getLogger(__name__)


def confidence_threshold(scored: DataFrame, percent: int = 95) -> tuple[float, int, int] | None:
    """The lowest ``confidence`` from which on at least ``percent`` of the rows
    are ``right``, with how many rows that takes in and how many are right;
    nothing if no confidence is enough."""
    per_value = scored.groupBy("confidence").agg(F.count("*").alias("n"), F.count_if("right").alias("n_right"))
    above = running_sums(per_value, F.desc("confidence"), ["n", "n_right"])
    return above.where(F.col("n_right") * 100 >= F.col("n") * percent).agg(
        F.min(F.struct("confidence", "n", "n_right"))).first()[0]


def split_by_confidence(model: TextClassifierModel, dev: DataFrame, test: DataFrame, out: str, percent: int = 95) -> DataFrame:
    """``test`` rows with ``label``, ``confidence`` (the largest class
    probability) and ``accepted``.

    Rows are accepted from the lowest confidence on at which ``percent`` of
    the dev rows are right; a dev row whose label is no class of the model is
    wrong.  The folder ``out`` gets the accepted rows as an id,label CSV, the
    others as the table ``review``, least sure first, and the table
    ``threshold``.
    """
    spark = test.sparkSession
    known = model.transform(dev.select("text", as_text("label").alias("gold")))
    threshold = confidence_threshold(known.select(top_probability("logits").alias("confidence"),
                                                  (F.col("label") == F.col("gold")).alias("right")), percent)
    at = F.lit(threshold["confidence"] if threshold else None).cast("double")
    scored = model.transform(test.select("row_pos", "id", "text"))
    scored.select("row_pos", "id", "text", "label", top_probability("logits").alias("confidence")).withColumn(
        "accepted", F.coalesce(F.col("confidence") >= at, F.lit(False))).write.parquet(f"{out}/scored")
    rows = spark.read.parquet(f"{out}/scored")

    write_text_csv(rows.where("accepted"), f"{out}/submission", ["row_pos"], columns=["id", "label"])
    rows.where("NOT accepted").drop("accepted").orderBy("confidence", "row_pos").write.parquet(f"{out}/review")
    share = rows.agg(F.avg(F.col("accepted").cast("double")).alias("accepted_share"))
    share.select(at.alias("confidence"), F.lit(threshold["n_right"] / threshold["n"] if threshold else None).cast("double").alias(
        "dev_accuracy"), "accepted_share").write.parquet(f"{out}/threshold")
    log.info("accepted from confidence %s on", threshold)
    return rows.drop("text")


def predict_or_review(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Label the test rows the model is sure about and leave the others to people."""
    model = TextClassifierModel.load(spark, model_path or trained_model_dir(spark, root))
    return split_by_confidence(model, inputs.dev_texts(spark, root), inputs.test_texts(spark, root),
                               run_dir(spark, "predict_or_review", root))
