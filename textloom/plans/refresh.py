"""Stored predictions kept current as files are delivered, replaced or withdrawn.

A folder holds the scores, one part for each refresh that scored anything, and
a manifest for each refresh: which files there were and which part has their
rows.  The manifest is written last.  A refresh that stops before has no
effect, and its rows are never read.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.model import store
from textloom.model.classifier import TextClassifierModel
from textloom.plans.modeling import trained_model_dir
from textloom.session import table_version

log = logging.getLogger(__name__)
_MANIFEST = "file_name string, content string, model string, state string, scored_in int, part string"
_SCORES = "row_pos bigint, id bigint, file_name string, label string, part string"


def _last_manifest(spark: SparkSession, folder: str) -> tuple[int, DataFrame]:
    """Number and files of the last finished refresh; 0 and none before the first."""
    path = f"{folder}/refreshes"
    done = [n for n in store.list_children(spark, path) if store.is_complete(spark, f"{path}/{n}")]
    if not done:
        return 0, spark.createDataFrame([], _MANIFEST)
    last = max(done)
    return int(last.split("-")[0]), spark.read.schema(_MANIFEST).parquet(f"{path}/{last}").where("state != 'withdrawn'")


def stored_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The predictions as of the last finished refresh: row_pos, id, file_name, label, scored_in."""
    _, files = _last_manifest(spark, folder)
    scores = spark.read.schema(_SCORES).parquet(f"{folder}/scores")
    return scores.join(files.select("file_name", "part", "scored_in"), ["file_name", "part"]).select(
        "row_pos", "id", "file_name", "label", "scored_in")


def refresh(model_path: str, texts: DataFrame, folder: str) -> DataFrame:
    """Bring the predictions in ``folder`` up to ``texts`` (row_pos, id, text,
    file_name) and return them.

    Only files that are new or whose rows differ are scored, or all once the
    model was replaced.  Files no longer in ``texts`` lose their predictions.
    The manifest names the state of each file: new, replaced, unchanged,
    withdrawn, or 'new model'.
    """
    spark = texts.sparkSession
    number, before = _last_manifest(spark, folder)
    number += 1
    name = f"{number:06d}-{uuid.uuid4().hex}"
    model = table_version(spark, model_path)

    # The sum over row hashes does not depend on the order of rows.
    row = F.xxhash64("row_pos", F.struct("id"), F.struct("text")).cast("decimal(38,0)")
    now = texts.groupBy("file_name").agg(F.concat_ws("/", F.count("*"), F.sum(row)).alias("content"))
    old = before.select("file_name", *[F.col(c).alias(f"_{c}") for c in ("content", "model", "scored_in", "part")])
    state = (F.when(F.col("content").isNull(), "withdrawn").when(F.col("_content").isNull(), "new")
             .when(F.col("content") != F.col("_content"), "replaced").when(F.col("_model") != model, "new model")
             .otherwise("unchanged"))
    same = F.col("state") == "unchanged"
    plan = now.join(old, "file_name", "full").withColumn("state", state).select(
        "file_name", "content", F.lit(model).alias("model"), "state",
        F.when(same, F.col("_scored_in")).otherwise(number).alias("scored_in"),
        F.when(same, F.col("_part")).otherwise(F.lit(name)).alias("part"))
    plan.write.parquet(f"{folder}/plans/{name}")
    plan = spark.read.parquet(f"{folder}/plans/{name}")

    changed = plan.where("state NOT IN ('unchanged', 'withdrawn')").select("file_name")
    if number == 1 or not changed.isEmpty():
        rows = texts.select("row_pos", "id", "text", "file_name").join(changed, "file_name", "left_semi")
        TextClassifierModel.load(spark, model_path).transform(rows).select("row_pos", "id", "file_name", "label").write.parquet(
            f"{folder}/scores/part={name}")
    plan.write.parquet(f"{folder}/refreshes/{name}")
    log.info("refresh %d: %s", number, {r["state"]: r["count"] for r in plan.groupBy("state").count().collect()})
    return stored_predictions(spark, folder)


def refresh_predictions(spark: SparkSession, root: str, texts: DataFrame, folder: str) -> DataFrame:
    """:func:`refresh` with the model trained on the tables in ``root``, which is
    trained anew only if their files were replaced."""
    return refresh(trained_model_dir(spark, root), texts, folder)
