"""``pyspark.ml`` stages around the classifier, for use inside a ``Pipeline``.

``TextClassifierEstimator.fit(train)`` trains with the settings held as
Params (a dev table, if given, picks the epoch); the fitted
``TextClassifierTransformer`` adds ``logits``, ``label_id`` and the predicted
class name (``predictionCol``).  A fitted pipeline with it is saved and loaded
as any other: ``pipeline_model.write().save(path)``, ``PipelineModel.load(path)``.
``TextTidier`` may stand before it, to make texts that look alike the same.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import (DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter, MLReadable,
                             MLReader, MLWritable, MLWriter)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textloom.model.classifier import TextClassifier, TextClassifierModel


class _TextClassifierParams(Params):
    textCol = Param(Params._dummy(), "textCol", "column holding the text", TypeConverters.toString)
    labelCol = Param(Params._dummy(), "labelCol", "column holding the class name", TypeConverters.toString)
    keyCol = Param(Params._dummy(), "keyCol", "unique row key in file order", TypeConverters.toString)
    predictionCol = Param(Params._dummy(), "predictionCol", "output class name column", TypeConverters.toString)
    kind = Param(Params._dummy(), "kind", "'head' or 'adapter'", TypeConverters.toString)
    epochs = Param(Params._dummy(), "epochs", "training epochs", TypeConverters.toInt)
    learningRate = Param(Params._dummy(), "learningRate", "AdamW learning rate (0 = default)", TypeConverters.toFloat)
    seed = Param(Params._dummy(), "seed", "random seed", TypeConverters.toInt)
    checkpointDir = Param(Params._dummy(), "checkpointDir", "folder for per-epoch checkpoints", TypeConverters.toString)

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(textCol="text", labelCol="label", keyCol="row_pos", predictionCol="prediction",
                         kind="head", epochs=3, learningRate=0.0, seed=42, checkpointDir="")


class TextClassifierEstimator(Estimator, _TextClassifierParams):
    """Trains a :class:`TextClassifierTransformer`."""

    @keyword_only
    def __init__(self, *, textCol: str = "text", labelCol: str = "label", keyCol: str = "row_pos",
                 predictionCol: str = "prediction", kind: str = "head", epochs: int = 3,
                 learningRate: float = 0.0, seed: int = 42, checkpointDir: str = "",
                 devData: DataFrame | None = None) -> None:
        super().__init__()
        kwargs = {k: v for k, v in self._input_kwargs.items() if k != "devData"}
        self._set(**kwargs)
        self.devData = devData

    def _fit(self, dataset: DataFrame) -> TextClassifierTransformer:
        lr = self.getOrDefault(self.learningRate) or None
        est = TextClassifier(kind=self.getOrDefault(self.kind), epochs=self.getOrDefault(self.epochs),
                             learning_rate=lr, seed=self.getOrDefault(self.seed))
        result = est.fit(dataset, self.devData, checkpoint_dir=self.getOrDefault(self.checkpointDir) or None,
                         text_col=self.getOrDefault(self.textCol), label_col=self.getOrDefault(self.labelCol),
                         key_col=self.getOrDefault(self.keyCol))
        model = TextClassifierTransformer(result.model)
        return self._copyValues(model)


class TextClassifierTransformer(Model, _TextClassifierParams, MLWritable, MLReadable):
    """Scores text with a trained :class:`TextClassifierModel`."""

    def __init__(self, model: TextClassifierModel | None = None) -> None:
        super().__init__()
        self.model = model

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.model.transform(dataset, self.getOrDefault(self.textCol), self.getOrDefault(self.predictionCol))

    def write(self) -> MLWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> MLReader:
        return _Reader()


class _Writer(MLWriter):
    def __init__(self, stage: TextClassifierTransformer) -> None:
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        self.stage.model.save(self.sparkSession, f"{path}/model")
        # The parameters last: without them the stage cannot be loaded.
        DefaultParamsWriter.saveMetadata(self.stage, path, self.sparkSession)


class _Reader(MLReader):
    def load(self, path: str) -> TextClassifierTransformer:
        """Fails if the model or its parameters are missing or incomplete."""
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        stage = TextClassifierTransformer(TextClassifierModel.load(self.sparkSession, f"{path}/model"))
        stage._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(stage, metadata)
        return stage


class TextTidier(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Texts in Unicode's composed form and lower case, with one space for each
    run of white space and none at either end; a null text stays null."""

    @keyword_only
    def __init__(self, *, inputCol: str = "text", outputCol: str = "tidy_text") -> None:
        super().__init__()
        self._setDefault(inputCol="text", outputCol="tidy_text")
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        @F.pandas_udf("string")
        def composed(texts: pd.Series) -> pd.Series:
            return texts.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")

        spaces = F.regexp_replace(F.lower(composed(self.getInputCol())), r"(?U)\s+", " ")
        return dataset.withColumn(self.getOutputCol(), F.trim(spaces))
