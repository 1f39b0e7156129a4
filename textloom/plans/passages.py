"""Long texts labelled passage by passage, so that no part of them goes unread."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.functions.scores import log_sum_exp, top_probability
from textloom.functions.text import as_text
from textloom.functions.tokens import token_count
from textloom.model.classifier import TextClassifierModel
from textloom.operators.labels import decode_labels
from textloom.plans import inputs
from textloom.plans.modeling import trained_model_dir
from textloom.session import run_dir

log = logging.getLogger(__name__)


def passages(text: Column, tokens: int) -> Column:
    """``text`` in runs of ``tokens`` tokens, each as written from its first token
    to its last; one empty passage if there is no token."""
    token = r"(?:[\p{L}\p{N}]++|[^\p{L}\p{N} \t\r\n])"
    found = F.regexp_extract_all(text, F.lit(rf"{token}(?:[ \t\r\n]*+{token}){{0,{tokens - 1}}}+"), 0)
    return F.when(F.size(found) > 0, found).otherwise(F.array(F.lit("")))


def label_by_passage(model: TextClassifierModel, df: DataFrame, out: str, key: str = "row_pos") -> DataFrame:
    """Each passage of each text with its own class and that of the whole text:
    ``key``, passage_no, n_tokens, passage, label, confidence, text_label.

    A passage is as long as what the model reads of a text.  The class of a
    text has the highest mean probability over its passages, weighted by their
    tokens.  ``key`` must be unique.  The folder ``out`` gets all scored
    passages, the table ``review`` of those unlike their text, and the table
    ``changed``: how many texts there are, and how many get another class than
    from their first passage.
    """
    spark = df.sparkSession
    cut = df.select(key, F.posexplode(passages(as_text("text"), model.max_length - 2)).alias("_no", "passage"))
    # A space at the end keeps a passage such as 'NA' from being taken for a missing text.
    scored = model.transform(cut.withColumn("_text", F.concat("passage", F.lit(" "))), "_text")
    scored.select(key, (F.col("_no") + 1).alias("passage_no"), token_count("passage").alias("n_tokens"), "passage", "label",
                  "label_id", top_probability("logits").alias("confidence"), "logits").write.parquet(f"{out}/scored")
    rows = spark.read.parquet(f"{out}/scored")

    # Only texts of several passages have anything to average.
    several = rows.where("passage_no > 1").select(key).distinct()
    shares = rows.join(several, key, "left_semi").withColumn("_norm", log_sum_exp("logits")).select(
        key, "n_tokens", "_norm", F.posexplode("logits").alias("_id", "_score"))
    sums = shares.groupBy(key, "_id").agg(F.sum(F.exp(F.col("_score") - F.col("_norm")) * F.col("n_tokens")).alias("_sum"))
    best = sums.groupBy(key).agg(F.max(F.struct("_sum", -F.col("_id")))["col2"].alias("_best")).select(key, (-F.col("_best")).alias("_best"))
    named = decode_labels(best, model.vocabulary, "_best", "_text_label").select(key, "_text_label")
    rows.drop("logits", "label_id").join(named, key, "left").withColumn(
        "text_label", F.coalesce("_text_label", "label")).drop("_text_label").write.parquet(f"{out}/passages")
    done = spark.read.parquet(f"{out}/passages")

    unlike = F.col("label") != F.col("text_label")
    done.where(unlike).write.parquet(f"{out}/review")
    done.where("passage_no = 1").agg(F.count("*").alias("n_texts"), F.count_if(unlike).alias("n_changed")).write.parquet(f"{out}/changed")
    log.info("%s", spark.read.parquet(f"{out}/changed").first())
    return done


def label_passages(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Where the class of a test text changes, and the class of its whole length."""
    model = TextClassifierModel.load(spark, model_path or trained_model_dir(spark, root))
    return label_by_passage(model, inputs.test_texts(spark, root), run_dir(spark, "label_passages", root))
