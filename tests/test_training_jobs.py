"""The training and submission jobs on the sf0.01 tables (2,100 train rows)."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from textloom.functions.text import as_text
from textloom.model.classifier import TextClassifierModel
from textloom.operators.labels import encode_labels
from textloom.plans import inputs, modeling
from textloom.session import run_dir


@pytest.fixture(scope="module")
def root():
    return data_root("sf0.01")


def test_history_meets_the_bar_and_the_saved_model_reproduces_it(spark, root):
    history = {r["epoch"]: r for r in modeling.train_classifier(spark, root).collect()}
    assert sorted(history) == [1, 2, 3]
    best = [r for r in history.values() if r["is_best"]]
    assert len(best) == 1
    best = best[0]
    assert best["eval_loss"] == min(r["eval_loss"] for r in history.values())
    assert best["accuracy"] >= 0.60 and best["f1_weighted"] >= 0.55

    model = TextClassifierModel.load(spark, modeling.trained_model_dir(spark, root))
    dev = inputs.dev_texts(spark, root).select("row_pos", "text", F.col("label").alias("gold"))
    scored = model.transform(dev)
    known = encode_labels(scored.withColumn("gold", as_text("gold")), model.vocabulary, "gold", on_unseen="drop")
    acc = known.select(F.avg((F.col("label") == F.col("gold")).cast("double"))).first()[0]
    assert acc == pytest.approx(best["accuracy"], abs=1e-12)


def test_submission_keeps_every_row_and_names_train_classes(spark, root):
    sub = modeling.predict_submission(spark, root)
    test = inputs.test_texts(spark, root)
    assert sub.count() == test.count()
    assert sorted((r[0] is None, r[0]) for r in sub.select("id").collect()) == sorted(
        (r[0] is None, r[0]) for r in test.select("id").collect())
    classes = set(TextClassifierModel.load(spark, modeling.trained_model_dir(spark, root)).vocabulary.labels)
    assert {r[0] for r in sub.select("label").distinct().collect()} <= classes


def test_a_submission_is_scored_once(spark):
    scored = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def label(i):
        scored.add(1)
        return f"class {i % 3}"

    rows = spark.range(50).repartition(4).select(F.col("id").alias("row_pos"), "id", label("id").alias("label"))
    written = modeling.write_submission(spark, rows, run_dir(spark, "submission_test") + "/submission")
    assert written.count() == 50 and scored.value == 50


def test_identical_texts_get_identical_scores(spark, root):
    scored = modeling.score_texts(spark, root).join(
        inputs.test_texts(spark, root).select("row_pos", as_text("text").alias("t")), "row_pos")
    per_text = scored.groupBy("t").agg(F.count_distinct("label").alias("n"), F.count_distinct(F.col("logits").cast("string")).alias("z"))
    assert per_text.where("n > 1 or z > 1").count() == 0


def test_resumed_run_equals_uninterrupted(spark, root):
    resumed = {r["epoch"]: r for r in modeling.resume_training(spark, root).collect()}
    full = {r["epoch"]: r for r in modeling.train_classifier(spark, root).collect()}
    assert sorted(resumed) == [1, 2, 3]
    for e in (1, 2, 3):
        for key in ("eval_loss", "accuracy", "f1_weighted"):
            assert resumed[e][key] == pytest.approx(full[e][key], rel=1e-6)
        assert resumed[e]["is_best"] == full[e]["is_best"]


def test_model_roundtrip_is_exact(spark, root):
    out = modeling.model_roundtrip(spark, root)
    assert out.where("label_before <> label_after or max_abs_diff <> 0").count() == 0
    assert out.count() == inputs.test_texts(spark, root).count()


def test_score_drift_shares_sum_to_one(spark, root):
    rows = modeling.score_drift(spark, root).collect()
    assert sum(r["train_share"] for r in rows) == pytest.approx(1.0)
    assert sum(r["test_share"] for r in rows) == pytest.approx(1.0)
    assert sum(r["n_test"] for r in rows) == inputs.test_texts(spark, root).count()
    assert all(r["share_change"] == pytest.approx(r["test_share"] - r["train_share"]) for r in rows)


def test_epoch_time_report_counts_every_train_row_once_per_epoch(spark, root):
    rows = modeling.epoch_time_report(spark, root).orderBy("epoch").collect()
    n_train = inputs.train_texts(spark, root).count()
    assert [r["epoch"] for r in rows] == list(range(1, modeling.EPOCHS + 1))
    assert all(r["train_rows"] == n_train for r in rows)
    assert all(r["steps"] == modeling.classifier().steps_per_epoch for r in rows)
    assert all(r["seconds"] > 0 and r["rows_per_second"] > 0 for r in rows)


def test_dev_class_quality_matches_counts_of_the_predictions(spark, root):
    model = TextClassifierModel.load(spark, modeling.trained_model_dir(spark, root))
    known = set(model.vocabulary.labels)
    # Missing labels count as the missing-value class, as everywhere else.
    dev = inputs.dev_texts(spark, root).select("row_pos", "text", as_text("label").alias("gold"))
    pairs = [(r["gold"], r["label"]) for r in model.transform(dev).collect() if r["gold"] in known]
    report = {r["label"]: r for r in modeling.dev_class_quality(spark, root).collect()}
    for name in {g for g, _ in pairs} | {p for _, p in pairs}:
        support = sum(g == name for g, _ in pairs)
        n_pred = sum(p == name for _, p in pairs)
        n_correct = sum(g == p == name for g, p in pairs)
        row = report[name]
        assert (row["support"], row["n_pred"], row["n_correct"]) == (support, n_pred, n_correct)
        if n_pred:
            assert row["precision"] == pytest.approx(n_correct / n_pred)
        if support:
            assert row["recall"] == pytest.approx(n_correct / support)


def test_head_reports_the_kept_epoch(spark, root):
    (row,) = modeling.fit_head(spark, root).collect()
    (best,) = modeling.train_classifier(spark, root).where("is_best").collect()
    train = inputs.train_texts(spark, root)
    assert row["n_train"] == train.count() and row["n_classes"] == train.select(as_text("label")).distinct().count()
    assert all(row[k] == pytest.approx(best[k], rel=1e-9) for k in ("accuracy", "f1_weighted", "eval_loss"))


def test_adapter_learns_and_counts_its_parameters(spark, root):
    (row,) = modeling.fit_adapter(spark, root).collect()
    assert row["rank"] == 16 and row["trainable_params"] < row["total_params"]
    assert row["accuracy"] >= 0.6 and row["n_train"] == inputs.train_texts(spark, root).count()


def test_gradient_step_covers_all_rows(spark, root):
    rows = {r["tensor"]: r for r in modeling.adapter_gradient_step(spark, root).collect()}
    assert set(rows) == {"AT", "B", "H", "b"}
    # The low-rank path starts at zero, so only its outer half and the head have a slope.
    assert rows["AT"]["grad_norm"] == 0 and all(rows[t]["grad_norm"] > 0 for t in ("B", "H", "b"))
    assert {r["n_rows"] for r in rows.values()} == {inputs.train_texts(spark, root).count()}


def test_resuming_does_not_read_all_rows_to_name_them(spark, sf0001, monkeypatch):
    from textloom.model import classifier

    def reads_rows(*tables):
        raise AssertionError("the tables' files name the rows")

    monkeypatch.setattr(classifier, "content_id", reads_rows)
    assert modeling.resume_training(spark, sf0001).count() == 3
