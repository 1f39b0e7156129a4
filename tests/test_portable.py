"""A saved unit labels raw texts by itself."""

import tempfile

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import functions as F

from tests.conftest import data_root
from tests.test_model import _toy_tables
from textloom.plans import inputs, portable


def test_own_steps_are_saved_with_the_classifier(spark):
    train, dev = _toy_tables(spark)
    path = tempfile.mkdtemp() + "/unit"
    step = SQLTransformer(statement="SELECT * EXCEPT (tidy_text), replace(tidy_text, '-', ' ') AS tidy_text FROM __THIS__")
    portable.save_portable(train, dev, path, [step], epochs=1)
    # Made up for the test: raw forms of one text, and missing ones.
    raw = spark.createDataFrame([(" A-B  c",), ("a b\nC ",), (None,), ("NA",)], "text string")
    rows = PipelineModel.load(path).transform(raw).collect()
    assert [r["tidy_text"] for r in rows] == ["a b c", "a b c", "nan", "nan"]
    assert rows[0]["logits"] == rows[1]["logits"] and rows[2]["predicted"] == rows[3]["predicted"]
    with pytest.raises(Exception):
        PipelineModel.load(path + "/absent")


def test_dev_rows_are_labelled_well(spark):
    root = data_root("sf0.01")
    got = portable.portable_classifier(spark, root).cache()
    dev = inputs.dev_texts(spark, root).select("row_pos", F.col("label").alias("gold"))
    assert got.columns == ["row_pos", "tidy_text", "label", "confidence"] and got.count() == dev.count()
    assert got.join(dev, "row_pos").where("label = gold").count() >= 0.6 * dev.count()
    same = got.groupBy("tidy_text").agg(F.count_distinct("label", "confidence").alias("n"))
    assert same.where("n > 1").count() == 0
