"""The classifier as a pyspark.ml Pipeline stage."""

import os
import tempfile

import pytest
from pyspark.ml import Pipeline, PipelineModel

from tests.test_model import _toy_tables
from textloom.model.pipeline import TextClassifierEstimator, TextTidier


def test_pipeline_fit_and_transform(spark):
    train, dev = _toy_tables(spark)
    stage = TextClassifierEstimator(epochs=2, devData=dev, predictionCol="predicted")
    model = Pipeline(stages=[stage]).fit(train)
    out = model.transform(dev)
    assert {"row_pos", "text", "label", "logits", "label_id", "predicted"} <= set(out.columns)
    rows = out.where("label in ('alpha', 'beta')").collect()
    assert sum(r["label"] == r["predicted"] for r in rows) == len(rows)


def test_saved_pipeline_predicts_the_same(spark):
    train, dev = _toy_tables(spark)
    stages = [TextTidier(), TextClassifierEstimator(epochs=1, textCol="tidy_text", predictionCol="predicted")]
    fitted = Pipeline(stages=stages).fit(train)
    path = tempfile.mkdtemp() + "/pipeline"
    fitted.write().save(path)
    fitted.write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    rows = lambda model: sorted(map(str, model.transform(dev).collect()))
    assert rows(loaded) == rows(fitted) and loaded.stages[1].uid == fitted.stages[1].uid

    (stage,) = [f for f in os.listdir(f"{path}/stages") if "TextClassifier" in f]
    (version,) = os.listdir(f"{path}/stages/{stage}/model")
    os.remove(f"{path}/stages/{stage}/model/{version}/metadata/_SUCCESS")
    with pytest.raises(FileNotFoundError):
        PipelineModel.load(path)


def test_tidy_texts(spark):
    # Decomposed letters, odd white space and capitals, made up for the test.
    texts = [" \u0418\u0306\u00a0 A\t\u2003b\r\n", None, "", "ÀÉ", "a\u3000"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [r["tidy_text"] for r in TextTidier().transform(df).collect()] == ["\u0439 a b", None, "", "àé", "a"]
