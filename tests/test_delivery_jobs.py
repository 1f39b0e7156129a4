"""Jobs without a SQL statement, checked against brute force or their laws."""

import csv
import io
import math

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from textloom.functions.text import MISSING_TOKENS
from textloom.model.classifier import TextClassifier
from textloom.model.networks import LowRankAdapter
from textloom.plans import deliveries, inputs, modeling, subsets

SIZES = ["sf0.1", "odd"]


def _files(spark, root, kinds):
    rows = inputs.csv_files(spark, root).where(F.col("kind").isin(list(kinds))).orderBy("file_name").collect()
    return [(r["file_name"], r["kind"], r["content"]) for r in rows]


def _parse(content, required):
    if content.startswith("﻿"):
        content = content[1:]
    recs = [r for r in csv.reader(io.StringIO(content, newline="")) if r]
    header = recs[0]
    missing = [c for c in required if c not in header]
    good, bad = [], 0
    for i, rec in enumerate(recs[1:], 1):
        if len(rec) != len(header):
            bad += 1
            continue
        d = dict(zip(header, rec))
        good.append((i, {k: (None if v in MISSING_TOKENS else v) for k, v in d.items()}))
    return header, missing, good, bad


@pytest.mark.parametrize("sf", SIZES)
def test_ingest_labelled_matches_python_csv(spark, sf):
    root = data_root(sf)
    want = []
    for name, kind, content in _files(spark, root, ("train", "dev")):
        _, missing, good, _ = _parse(content, ("text", "label"))
        if not missing:
            want += [(name, kind, i, d.get("text"), d.get("label"), d.get("source")) for i, d in good]
    got = [tuple(r) for r in deliveries.ingest_labelled_csv(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("sf", SIZES)
def test_ingest_test_matches_python_csv(spark, sf):
    root = data_root(sf)
    want = []
    for name, _, content in _files(spark, root, ("test",)):
        _, missing, good, _ = _parse(content, ("id", "text"))
        if not missing:
            for i, d in good:
                raw = d.get("id")
                try:
                    ident = int(raw) if raw is not None else None
                except ValueError:
                    ident = None
                want.append((name, i, ident, d.get("text")))
    got = [tuple(r) for r in deliveries.ingest_test_csv(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("sf", SIZES)
def test_headers_and_csv_vocabulary(spark, sf):
    root = data_root(sf)
    files = _files(spark, root, ("train", "dev", "test"))
    checks = {r["file_name"]: r for r in deliveries.validate_csv_headers(spark, root).collect()}
    names = []
    for name, kind, content in files:
        first = content.lstrip("﻿").split("\n", 1)[0].rstrip("\r").split(",")
        required = ("id", "text") if kind == "test" else ("text", "label")
        assert checks[name]["columns"] == first
        assert checks[name]["missing"] == [c for c in required if c not in first]
        if kind == "train":
            _, missing, good, _ = _parse(content, ("text", "label"))
            if not missing:
                for _, d in good:
                    label = "nan" if d.get("label") is None else d["label"]
                    if label not in names:
                        names.append(label)
    vocab = {r["label"]: r["label_id"] for r in deliveries.csv_label_vocabulary(spark, root).collect()}
    assert vocab == {name: i for i, name in enumerate(names)}


def test_csv_roundtrip_law(spark):
    root = data_root("sf0.1")
    back = {r["row_pos"]: (r["id"], r["text"]) for r in deliveries.csv_roundtrip(spark, root).collect()}
    rows = inputs.test_texts(spark, root).select("row_pos", "id", "text").collect()
    assert len(back) == len(rows)
    for r in rows:
        ident, text = back[r["row_pos"]]
        assert ident == r["id"]
        assert text == r["text"] or (r["text"] == "" and text is None)


@pytest.mark.parametrize("sf", SIZES)
def test_debug_subsets_laws(spark, sf):
    root = data_root(sf)
    out = subsets.make_debug_subsets(spark, root)
    train = inputs.train_texts(spark, root)
    kept = train.where(F.col("label").isNotNull() & ~F.col("label").isin(list(MISSING_TOKENS)))
    want = {r["label"]: min(r["count"], 20) for r in kept.groupBy("label").count().collect()}
    part = out.where("split = 'train'")
    assert {r["label"]: r["count"] for r in part.groupBy("label").count().collect()} == want
    assert sorted(r[0] for r in part.select("position").collect()) == list(range(sum(want.values())))
    dev = out.where("split = 'dev'").orderBy("position").collect()
    first = inputs.dev_texts(spark, root).orderBy("row_pos").limit(20).collect()
    assert [(r["row_pos"], r["text"], r["label"]) for r in dev] == [(r["row_pos"], r["text"], r["label"]) for r in first]
    again = subsets.make_debug_subsets(spark, root)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, out.collect()))


def test_shuffle_rows_is_a_permutation(spark):
    root = data_root("sf0.1")
    rows = subsets.shuffle_rows(spark, root)
    n = inputs.train_texts(spark, root).count()
    assert sorted(r[0] for r in rows.select("position").collect()) == list(range(n))
    assert rows.select("row_pos").distinct().count() == n


def test_features_have_unit_norm(spark):
    out = modeling.featurize_texts(spark, data_root("sf0.001"))
    norms = [sum(v * v for v in r["feature_values"]) for r in out.collect()]
    assert all(math.isclose(x, 1.0, rel_tol=1e-9) or x == 0 for x in norms)


def test_parameter_counts_follow_the_adapter(spark):
    dim = TextClassifier().feature_dim
    for r in modeling.parameter_counts(spark, data_root("sf0.001")).collect():
        trainable, total = LowRankAdapter(r["num_labels"], dim=dim, rank=r["lora_r"]).param_counts()
        assert (r["trainable_params"], r["total_params"]) == (trainable, total)
