"""Text tidying, model and class names saved as one unit that labels raw texts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession

from textloom.functions.scores import top_probability
from textloom.functions.text import MISSING_TEXT, MISSING_TOKENS
from textloom.model.pipeline import TextClassifierEstimator, TextTidier
from textloom.plans import inputs
from textloom.session import run_dir


def _fill_missing() -> SQLTransformer:
    tokens = ", ".join(f"'{t}'" for t in MISSING_TOKENS)
    return SQLTransformer(statement=f"SELECT *, CASE WHEN text IS NULL OR text IN ({tokens}) THEN '{MISSING_TEXT}' ELSE text END "
                                    "AS filled_text FROM __THIS__")


def save_portable(train: DataFrame, dev: DataFrame, path: str, steps: Sequence[Transformer] = (), epochs: int = 3) -> None:
    """Train on tidied texts and save all that labelling raw texts takes to ``path``.

    ``steps`` of the caller's own come between tidying and the classifier, read
    and write the column ``tidy_text``, and are saved with the rest; they must
    be savable stages.  ``PipelineModel.load(path)`` gives the unit: it needs no
    training table, and adds ``tidy_text``, ``logits`` and ``predicted`` to any
    table with a ``text``.  An existing ``path`` is not replaced.
    """
    prepare = Pipeline(stages=[_fill_missing(), TextTidier(inputCol="filled_text"), *steps]).fit(train)
    columns = ["row_pos", "tidy_text", "label"]
    classifier = TextClassifierEstimator(textCol="tidy_text", predictionCol="predicted", epochs=epochs,
                                         devData=prepare.transform(dev).select(*columns))
    fitted = classifier.fit(prepare.transform(train).select(*columns))
    PipelineModel([*prepare.stages, fitted]).write().save(path)


def portable_classifier(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Dev texts as a classifier tidies and labels them that was saved and loaded as one unit."""
    path = path or run_dir(spark, "portable_classifier", root)
    dev = inputs.dev_texts(spark, root)
    save_portable(inputs.train_texts(spark, root), dev, path)
    labelled = PipelineModel.load(path).transform(dev.select("row_pos", "text"))
    return labelled.select("row_pos", "tidy_text", labelled["predicted"].alias("label"), top_probability("logits").alias("confidence"))
