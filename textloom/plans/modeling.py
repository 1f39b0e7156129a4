"""Training, scoring and model jobs over the labelled and unlabelled text rows.

Jobs that need a trained model share one training run per data folder: its
checkpoints and saved model live under the session's work folder, so a
second job (or a restarted one) resumes or reuses it instead of training
again.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textloom.functions.scores import argmax
from textloom.functions.text import as_text
from textloom.model.classifier import TextClassifier, TextClassifierModel, TrainingStopped
from textloom.model.distributed import ship_package
from textloom.model.features import featurize
from textloom.model.networks import LowRankAdapter
from textloom.operators.labels import decode_labels, encode_labels, first_rows
from textloom.operators.metrics import class_report, confusion_cells
from textloom.operators.sampling import sample_per_class
from textloom.plans import inputs
from textloom.session import job_dir, run_dir, spread, table_version
from textloom.sources.checks import require_columns
from textloom.sources.csv_content import read_text_csv, write_text_csv
from textloom.sources.tables import table_path

log = logging.getLogger(__name__)

EPOCHS = 3
HISTORY_SCHEMA = "epoch int, eval_loss double, accuracy double, f1_weighted double, is_best boolean"


def classifier(kind: str = "head", epochs: int = EPOCHS) -> TextClassifier:
    return TextClassifier(kind=kind, epochs=epochs)


def _rows_version(spark: SparkSession, root: str) -> str:
    return table_version(spark, table_path(root, "train_texts"), table_path(root, "dev_texts"))


def _run_folder(spark: SparkSession, root: str, kind: str = "head") -> str:
    """Where the shared run lives: replaced tables or other settings make a new one."""
    return job_dir(spark, f"train_{kind}", _rows_version(spark, root), sorted(classifier(kind).settings().items()))


def train_run(spark: SparkSession, root: str, kind: str = "head"):
    """Train (or resume) the shared run of a data folder; save its best model
    and history.  Returns (model folder, history DataFrame, result)."""
    est = classifier(kind)
    base = _run_folder(spark, root, kind)
    model_dir, history_dir = f"{base}/model", run_dir(spark, "train_history", root)
    train, dev = inputs.train_texts(spark, root), inputs.dev_texts(spark, root)
    result = est.fit(train, dev, checkpoint_dir=f"{base}/checkpoints", version=_rows_version(spark, root))
    if result.n_dev_unseen:
        log.warning("%d dev rows were left out: their class is not a train class", result.n_dev_unseen)
    result.model.save(spark, model_dir)
    result.history_df(spark).coalesce(1).write.mode("overwrite").parquet(history_dir)
    return model_dir, spark.read.parquet(history_dir), result


def trained_model_dir(spark: SparkSession, root: str) -> str:
    """Folder of the saved model of the shared run, training it if needed."""
    model_dir = _run_folder(spark, root) + "/model"
    if not TextClassifierModel.exists(spark, model_dir):
        train_run(spark, root)
    return model_dir


def train_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Train on train rows for 3 epochs, evaluate on dev after each, keep and
    save the lowest-loss epoch; one history row per epoch."""
    return train_run(spark, root)[1]


def fit_head(spark: SparkSession, root: str) -> DataFrame:
    """A softmax head over frozen text features, and its quality on dev."""
    _, _, result = train_run(spark, root)
    best = next(h for h in result.history if h["epoch"] == result.best_epoch)
    row = (result.n_train, result.n_dev, result.model.n_classes, best["accuracy"], best["f1_weighted"],
           best["eval_loss"])
    return spark.createDataFrame(
        [row], "n_train bigint, n_dev bigint, n_classes int, accuracy double, f1_weighted double, eval_loss double"
    )


def score_texts(spark: SparkSession, root: str) -> DataFrame:
    """Class scores, predicted class id and class name of every test row."""
    model = TextClassifierModel.load(spark, trained_model_dir(spark, root))
    test = require_columns(inputs.test_texts(spark, root), "row_pos", "id", "text")
    return model.transform(test.select("row_pos", "id", "text")).select("row_pos", "id", "logits", "label_id", "label")


def write_submission(spark: SparkSession, scored: DataFrame, path: str, order_col: str = "row_pos") -> DataFrame:
    """Write ``id,label`` as a headed CSV folder (overwriting), log the first
    five rows in file order, and return the rows as written.

    The rows are scored once: the file and the preview come from a stored table.
    """
    table = run_dir(scored.sparkSession, "scored", path)
    scored.select(order_col, "id", "label").write.parquet(table)
    scored = spark.read.parquet(table)
    write_text_csv(scored, path, [order_col], columns=["id", "label"])
    preview = first_rows(scored.select(order_col, "id", "label"), 5, order_col).orderBy(order_col).collect()
    log.info("first submission rows: %s", [(r["id"], r["label"]) for r in preview])
    return read_text_csv(spark, path, ["id", "label"]).select(F.col("id").cast("bigint"), "label")


def submit(spark: SparkSession, model_path: str, test: DataFrame, out_path: str,
           order_col: str = "row_pos") -> DataFrame:
    """A saved model and an unlabelled table to an ``id,label`` CSV folder.

    Fails if the model folder or its label map is missing, or if the table
    lacks ``id`` or ``text``; missing texts are scored as 'nan'; every row is
    kept, null and repeated ids included.
    """
    model = TextClassifierModel.load(spark, model_path)
    require_columns(test, "id", "text")
    cols = ["id", "text"] + ([order_col] if order_col in test.columns else [])
    rows = test.select(*cols)
    if order_col not in rows.columns:
        rows = rows.withColumn(order_col, F.monotonically_increasing_id())
    return write_submission(spark, model.transform(rows), out_path, order_col)


def predict_submission(spark: SparkSession, root: str) -> DataFrame:
    """Score the test rows with the saved model and write the id,label CSV."""
    out = run_dir(spark, "predict_submission", root) + "/submission"
    return submit(spark, trained_model_dir(spark, root), inputs.test_texts(spark, root), out)


def train_and_submit(spark: SparkSession, root: str) -> DataFrame:
    """Train, choose the epoch on dev, then write the test submission."""
    model_dir, _, _ = train_run(spark, root)
    model = TextClassifierModel.load(spark, model_dir)
    test = require_columns(inputs.test_texts(spark, root), "id", "text")
    scored = model.transform(test.select("row_pos", "id", "text"))
    return write_submission(spark, scored, run_dir(spark, "train_and_submit", root) + "/submission")


def model_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Save the trained model, load it back and score the test rows with both."""
    before = TextClassifierModel.load(spark, trained_model_dir(spark, root))
    copy_dir = run_dir(spark, "model_roundtrip", root) + "/model"
    before.save(spark, copy_dir)
    after = TextClassifierModel.load(spark, copy_dir)
    if after.vocabulary.labels != before.vocabulary.labels:
        raise AssertionError("the loaded model names its classes differently")
    test = inputs.test_texts(spark, root).select("row_pos", "text")
    a = before.transform(test).select("row_pos", F.col("label").alias("label_before"), F.col("logits").alias("_a"))
    b = after.transform(test).select("row_pos", F.col("label").alias("label_after"), F.col("logits").alias("_b"))
    both = a.join(b, "row_pos")
    diff = F.array_max(F.zip_with("_a", "_b", lambda x, y: F.abs(x - y)))
    return both.select("row_pos", "label_before", "label_after", F.coalesce(diff, F.lit(0.0)).alias("max_abs_diff"))


def resume_training(spark: SparkSession, root: str) -> DataFrame:
    """Train with a stop after epoch 1, restart from the last checkpoint and
    return the full history, which must equal an uninterrupted run's."""
    # A fresh run folder per call, so that every call stops and resumes.
    base = run_dir(spark, "resume_training", root)
    ckpt = f"{base}/checkpoints"
    train, dev, version = inputs.train_texts(spark, root), inputs.dev_texts(spark, root), _rows_version(spark, root)
    try:
        classifier().fit(train, dev, checkpoint_dir=ckpt, stop_after_epoch=1, version=version)
    except TrainingStopped as stop:
        log.info("%s; restarting from the checkpoint", stop)
    result = classifier().fit(train, dev, checkpoint_dir=ckpt, version=version)
    result.model.save(spark, f"{base}/model")
    return result.history_df(spark)


def debug_training_run(spark: SparkSession, root: str) -> DataFrame:
    """The smoke run: one epoch on the capped train subset (20 rows per label,
    seed 42), evaluated on the first 20 dev rows; saves the model."""
    base = run_dir(spark, "debug_training_run", root)
    train = sample_per_class(inputs.train_texts(spark, root), "label", "row_pos", 20, 42)
    dev = first_rows(inputs.dev_texts(spark, root), 20)
    result = TextClassifier(epochs=1).fit(train, dev, checkpoint_dir=f"{base}/checkpoints")
    result.model.save(spark, f"{base}/model")
    h = result.history[-1]
    return spark.createDataFrame(
        [(result.n_train, result.n_dev, h["eval_loss"], h["accuracy"], h["f1_weighted"])],
        "n_train bigint, n_dev bigint, eval_loss double, accuracy double, f1_weighted double",
    )


def fit_adapter(spark: SparkSession, root: str) -> DataFrame:
    """Train a rank-16 update of a frozen layer with the head; report the
    parameter counts and the kept epoch's dev quality."""
    _, _, result = train_run(spark, root, kind="adapter")
    best = next(h for h in result.history if h["epoch"] == result.best_epoch)
    net = result.model.network
    row = (result.n_train, result.n_dev, net.k, net.r, result.extras["trainable_params"],
           result.extras["total_params"], result.best_epoch, best["accuracy"], best["f1_weighted"], best["eval_loss"])
    return spark.createDataFrame(
        [row],
        "n_train bigint, n_dev bigint, n_classes int, rank int, trainable_params bigint, total_params bigint, "
        "best_epoch int, accuracy double, f1_weighted double, eval_loss double",
    )


def adapter_gradient_step(spark: SparkSession, root: str) -> DataFrame:
    """One full-batch gradient of the adapter and head at their seeded start
    (dropout on, as in training) over all encoded train rows: per tensor its
    shape, norm and largest entry, with the mean loss."""
    from textloom.model.distributed import broadcast_params, gradient_sums
    from textloom.operators.labels import Vocabulary

    ship_package(spark)
    train = inputs.train_texts(spark, root)
    est = classifier("adapter")
    vocab = Vocabulary.first_seen(train)
    net = est.network(len(vocab))
    rows = est.encode(train, vocab, "text", "label", "row_pos", "null")
    params = net.init_params(est.seed)
    bc = broadcast_params(spark, params)
    grads, loss, count = gradient_sums(rows, net.config(), bc, salt=est.seed)
    out = []
    for name, value in params.items():
        g = np.zeros_like(value)
        if name in grads:
            g[grads[name][0]] = grads[name][1]
        g /= max(count, 1)
        out.append((name, count, loss / max(count, 1), int(value.shape[0]), int(value.shape[1]),
                    float(np.sqrt(np.sum(g * g))), float(np.max(np.abs(g))) if g.size else 0.0))
    return spark.createDataFrame(
        out, "tensor string, n_rows bigint, mean_loss double, n_tensor_rows int, n_tensor_cols int, "
             "grad_norm double, grad_max_abs double")


def parameter_counts(spark: SparkSession, root: str) -> DataFrame:
    """Trainable and total parameters of each logged run's configuration,
    for this library's adapter (a frozen layer of the default width with a
    rank-``lora_r`` update and a ``num_labels``-class head)."""
    ref = LowRankAdapter(1, dim=TextClassifier().feature_dim)
    d, m = ref.dim, ref.m
    r, k = F.col("lora_r").cast("bigint"), F.col("num_labels").cast("bigint")
    trainable = F.lit(d) * r + F.lit(m) * r + k * F.lit(m) + k
    total = trainable + F.lit(d * m)
    runs = inputs.runs(spark, root)
    return runs.select(
        "run_id", "run_name", "num_labels", "lora_r", "lora_alpha",
        trainable.alias("trainable_params"), total.alias("total_params"),
        (F.lit(100.0) * trainable / total).alias("trainable_pct"),
    )


def featurize_texts(spark: SparkSession, root: str) -> DataFrame:
    """The frozen encoder's fixed-width vector of every train, dev and test text."""
    rows = spread(inputs.all_splits(spark, root).select("split", "row_pos", "text"))
    return featurize(rows, "text", TextClassifier().feature_dim, max_length=None).select(
        "split", "row_pos", "feature_indices", "feature_values"
    )


def dev_class_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per-class quality of the trained model on dev rows of known classes:
    support, predicted rows, correct rows, precision, recall and F1."""
    model = TextClassifierModel.load(spark, trained_model_dir(spark, root))
    dev = inputs.dev_texts(spark, root).select("row_pos", "text", as_text("label").alias("gold"))
    known = encode_labels(dev, model.vocabulary, "gold", on_unseen="drop").withColumnRenamed("label_id", "gold_id")
    scored = model.transform(known).withColumn("_g", F.lit(0))
    report = class_report(confusion_cells(scored, ["_g"], "gold_id", "label_id"), ["_g"])
    names = model.vocabulary.to_df(spark).withColumnRenamed("label_id", "class_id")
    return report.join(F.broadcast(names), "class_id", "left").select(
        "class_id", "label", F.col("n_true").alias("support"), "n_pred", "n_correct",
        # A class never predicted (or never true) has no precision (recall).
        F.try_divide("n_correct", "n_pred").cast("double").alias("precision"),
        F.try_divide("n_correct", "n_true").cast("double").alias("recall"), "f1",
    )


def score_drift(spark: SparkSession, root: str) -> DataFrame:
    """Class make-up of the test predictions against the train labels: for
    every class name, its share of train rows and of test predictions and
    the difference, to spot deliveries whose mix has shifted."""
    model = TextClassifierModel.load(spark, trained_model_dir(spark, root))
    # Count predictions per class id, then name the handful of aggregate rows.
    scored = model.scores(inputs.test_texts(spark, root).select("row_pos", "text"))
    per_id = scored.groupBy(argmax("logits").alias("label_id")).agg(F.count("*").alias("n_test"))
    test = decode_labels(per_id, model.vocabulary, "label_id", "label").drop("label_id")
    train = inputs.train_texts(spark, root).groupBy(as_text("label").alias("label")).agg(
        F.count("*").alias("n_train"))
    both = train.join(test, "label", "full_outer").fillna(0, ["n_train", "n_test"])
    # One row per class name, so the totals window sees only a handful of rows.
    everything = Window.partitionBy()
    out = both.select(
        "label", "n_train", "n_test",
        # An empty side (no test rows yet) has no shares rather than an error.
        F.try_divide(F.col("n_train"), F.sum("n_train").over(everything)).cast("double").alias("train_share"),
        F.try_divide(F.col("n_test"), F.sum("n_test").over(everything)).cast("double").alias("test_share"),
    )
    return out.withColumn("share_change", F.col("test_share") - F.col("train_share"))


def epoch_time_report(spark: SparkSession, root: str) -> DataFrame:
    """Per epoch of the shared training run: train rows seen, gradient steps,
    wall seconds (steps and dev scoring) and rows per second, to size a
    cluster for the full data.  Epochs restored from a checkpoint keep the
    figures recorded when they ran."""
    _, _, result = train_run(spark, root)
    rows = [(h["epoch"], h.get("train_rows"), h.get("steps"), h.get("seconds")) for h in result.history]
    df = spark.createDataFrame(rows, "epoch int, train_rows bigint, steps int, seconds double")
    return df.withColumn("rows_per_second", F.col("train_rows") / F.col("seconds"))
