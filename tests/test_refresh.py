"""Stored predictions follow the files, on rows made up for the test."""

import pytest

from tests.conftest import data_root
from textloom.model.classifier import TextClassifierModel
from textloom.plans import refresh
from textloom.plans.modeling import trained_model_dir
from textloom.session import run_dir


def test_only_changed_files_are_scored(spark, monkeypatch):
    model_path = trained_model_dir(spark, data_root("sf0.001"))
    folder = run_dir(spark, "refresh_test")
    scored = []
    plain = TextClassifierModel.transform
    monkeypatch.setattr(TextClassifierModel, "transform", lambda self, df, *a: scored.append(
        sorted(r["row_pos"] for r in df.select("row_pos").collect())) or plain(self, df, *a))

    def go(rows, path=model_path):
        df = spark.createDataFrame(rows, "row_pos bigint, id bigint, text string, file_name string")
        return {r["row_pos"]: (r["file_name"], r["scored_in"]) for r in refresh.refresh(path, df, folder).collect()}

    a, b = [(1, 10, "one", "a"), (2, None, None, "a")], [(3, 10, "three", "b")]
    assert go(a + b) == {1: ("a", 1), 2: ("a", 1), 3: ("b", 1)}
    assert go(b + a[::-1]) == {1: ("a", 1), 2: ("a", 1), 3: ("b", 1)}
    assert go(a + [(3, 10, "other", "b"), (4, 4, "four", "c")]) == {1: ("a", 1), 2: ("a", 1), 3: ("b", 3), 4: ("c", 3)}
    assert go(a) == {1: ("a", 1), 2: ("a", 1)}
    assert scored == [[1, 2, 3], [3, 4]]

    # A refresh that breaks off before its manifest is written leaves all as it was.
    with monkeypatch.context() as m:
        m.setattr(refresh.log, "info", lambda *_: None)
        m.setattr(TextClassifierModel, "load", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            go(a + b)
    assert {r["row_pos"] for r in refresh.stored_predictions(spark, folder).collect()} == {1, 2}
    assert go(a + b) == {1: ("a", 1), 2: ("a", 1), 3: ("b", 5)}

    other = run_dir(spark, "refresh_test") + "/model"
    TextClassifierModel.load(spark, model_path).save(spark, other)
    assert go(a, other) == {1: ("a", 6), 2: ("a", 6)}
    assert go([], other) == {}
