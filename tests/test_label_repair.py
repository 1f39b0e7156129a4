"""Settled labels, calibrated confidence and labelled passages, on rows made up for the tests."""

import math
import random
import re
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from textloom.model.classifier import TextClassifierModel
from textloom.plans import calibration, cleaning, modeling, passages
from textloom.session import run_dir


def test_votes_settle_labels(spark):
    rows = [
        (1, "same", "Cat"), (2, "same", " cat "), (3, "same", "dog"), (4, "same", None), (5, "tie", "dog"), (6, "tie", "cat"),
        (7, None, "dog"), (8, None, "cat"), (9, "  ", "N/A "), (10, "alone", "NA"), (11, "x", "cat"), (12, "NA", "Dog"),
    ]
    out = run_dir(spark, "settle_test")
    got = cleaning.settle_rows(spark.createDataFrame(rows, "row_pos int, text string, label string").repartition(3), out)
    assert got.columns == ["row_pos", "text", "label", "settled", "votes", "top_votes"]
    assert {r["row_pos"]: tuple(r)[2:] for r in got.collect()} == {
        1: ("Cat", "cat", 3, 2), 2: (" cat ", "cat", 3, 2), 3: ("dog", "cat", 3, 2), 4: (None, "cat", 3, 2),
        5: ("dog", None, 2, 1), 6: ("cat", None, 2, 1), 7: ("dog", "dog", 1, 1), 8: ("cat", "cat", 1, 1), 9: ("N/A ", None, 0, 0),
        10: ("NA", None, 0, 0), 11: ("cat", "cat", 1, 1), 12: ("Dog", "dog", 1, 1)}
    train = spark.read.parquet(f"{out}/rows/trainable=true")
    assert {r["row_pos"]: r["label"] for r in train.collect()} == {r["row_pos"]: r["settled"] for r in got.collect() if r["settled"]}
    assert sorted(map(tuple, spark.read.parquet(f"{out}/ties").collect())) == [("tie", "cat", 1), ("tie", "dog", 1)]
    assert {(r["label"], r["class"]) for r in spark.read.parquet(f"{out}/spellings").collect()} == {
        ("Cat", "cat"), (" cat ", "cat"), ("cat", "cat"), ("dog", "dog"), ("Dog", "dog")}
    assert cleaning.settle_rows(got.select("row_pos", "text", "label").limit(0), run_dir(spark, "settle_test")).count() == 0


def least_squares_rising(counts):
    """The rising fit by its min-max formula."""
    share = lambda a, b: Fraction(sum(r for _, r in counts[a:b + 1]), sum(n for n, _ in counts[a:b + 1]))
    return [max(min(share(a, b) for b in range(i, len(counts))) for a in range(i + 1)) for i in range(len(counts))]


@pytest.mark.parametrize("seed", range(12))
def test_steps_are_the_least_squares_fit(seed):
    rng = random.Random(seed)
    counts = [(n := rng.randint(1, 4), rng.randint(0, n)) for _ in range(rng.randint(0, 25))]
    steps = calibration.rising_steps(counts)
    values = [Fraction(right, n) for first, last, n, right in steps for _ in range(first, last + 1)]
    assert values == least_squares_rising(counts)
    assert len(steps) == len(set(values))


def test_calibration_applies_to_later_predictions(spark):
    rows = [("a", 0.2, False), ("a", 0.4, True), ("a", 0.4, False), ("a", 0.9, True), ("b", 0.5, True), ("b", 0.6, False)]
    steps = calibration.calibrate(spark.createDataFrame(rows, "run string, confidence double, right boolean"), ["run"])
    assert sorted(map(tuple, steps.collect())) == [
        ("a", 1, 0.2, 0.2, 1, 0, 0.0), ("a", 2, 0.4, 0.4, 2, 1, 0.5), ("a", 3, 0.9, 0.9, 1, 1, 1.0), ("b", 1, 0.5, 0.6, 2, 1, 0.5)]
    later = spark.createDataFrame([("a", 0.1), ("a", 0.4), ("a", 0.4), ("a", 0.8), ("a", 1.0), ("b", 0.9), ("c", 0.5)],
                                  "run string, confidence double")
    assert sorted(map(tuple, calibration.calibrated(later, steps, ["run"]).collect())) == [
        ("a", 0.1, 0.0), ("a", 0.4, 0.5), ("a", 0.4, 0.5), ("a", 0.8, 0.5), ("a", 1.0, 1.0), ("b", 0.9, 0.5), ("c", 0.5, None)]


def test_every_evaluation_row_is_in_one_step(spark):
    root = data_root("sf0.01")
    steps = calibration.calibrate_confidence(spark, root).orderBy("run_id", "step_no").collect()
    for a, b in zip(steps, steps[1:]):
        if a["run_id"] == b["run_id"]:
            assert b["step_no"] == a["step_no"] + 1 and b["accuracy"] > a["accuracy"] and b["min_confidence"] > a["max_confidence"]


def test_passages_are_cut_between_tokens(spark):
    token = re.compile(r"[^\W_]+|[^\w \t\r\n]|_")
    texts = ["", " \n", "one", " a  b\tc. d\n", "a,b;c", "x" * 5000 + " y", "word, " * 9000, "_a_ b"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for r in df.select("t", passages.passages(F.col("t"), 3).alias("p")).collect():
        spans = [m.span() for m in token.finditer(r["t"])]
        assert r["p"] == ([r["t"][spans[i][0]: spans[min(i + 3, len(spans)) - 1][1]] for i in range(0, len(spans), 3)] or [""])


def test_first_passage_is_labelled_as_the_whole_text(spark):
    root = data_root("sf0.01")
    got = passages.label_passages(spark, root).cache()
    whole = modeling.score_texts(spark, root).select("row_pos", F.col("label").alias("whole"))
    first = got.where("passage_no = 1").join(whole, "row_pos")
    assert first.count() == whole.count() and first.where("label != whole").count() == 0
    last = got.groupBy("row_pos").agg(F.max("passage_no").alias("n"), F.first("label").alias("l"), F.first("text_label").alias("t"))
    assert last.where("n = 1 AND l != t").count() == 0 and last.where("n > 1").count() > 0


def test_class_of_a_text_is_the_weighted_mean(spark):
    root = data_root("sf0.01")
    model = TextClassifierModel.load(spark, modeling.trained_model_dir(spark, root))
    parts = spark.read.parquet(f"{root}/test_texts.parquet").where(F.length("text") > 200).orderBy("row_pos").limit(6)
    rows = parts.agg(F.repeat(F.array_join(F.collect_list("text"), " "), F.lit(5)).alias("text"))
    out = run_dir(spark, "passages_test")
    got = passages.label_by_passage(model, rows.select(F.lit(1).alias("row_pos"), "text"), out).first()
    total = [0.0] * model.n_classes
    for r in spark.read.parquet(f"{out}/scored").collect():
        top = max(r["logits"])
        norm = sum(math.exp(z - top) for z in r["logits"])
        total = [t + r["n_tokens"] * math.exp(z - top) / norm for t, z in zip(total, r["logits"])]
    assert got["text_label"] == model.vocabulary.labels[total.index(max(total))]
