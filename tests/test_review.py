"""Confidence thresholds, class terms and named files against plain versions, on rows made up for the tests."""

import os
import random
import re
import tempfile
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from textloom.functions.text import MISSING_TOKENS
from textloom.model.classifier import TextClassifierModel
from textloom.plans import inputs, rehearsal, review, terms
from textloom.session import run_dir
from textloom.sources.csv_content import read_csv_file, write_csv_file


@pytest.mark.parametrize("seed, rows", [(1, 400), (2, 400), (3, 1), (4, 0)])
def test_threshold_equals_brute_force(spark, seed, rows):
    rng = random.Random(seed)
    drawn = [(c := rng.randint(1, 40) / 40, rng.random() < 0.7 + 0.3 * c) for _ in range(rows)]
    best = None
    for t in sorted({c for c, _ in drawn}):
        above = [ok for c, ok in drawn if c >= t]
        if sum(above) * 100 >= len(above) * 95:
            best = (t, len(above), sum(above))
            break
    got = review.confidence_threshold(spark.createDataFrame(drawn, "confidence double, right boolean").repartition(5))
    assert (tuple(got) if got else None) == best


def test_sure_rows_are_split_from_the_others(spark):
    root = data_root("sf0.01")
    model = TextClassifierModel.load(spark, review.trained_model_dir(spark, root))
    out = run_dir(spark, "review_test")
    got = review.split_by_confidence(model, inputs.dev_texts(spark, root), inputs.test_texts(spark, root), out)
    assert got.columns == ["row_pos", "id", "label", "confidence", "accepted"]
    assert got.count() == inputs.test_texts(spark, root).count()
    sure, unsure = got.where("accepted"), got.where("NOT accepted")
    assert sure.agg(F.min("confidence")).first()[0] > unsure.agg(F.max("confidence")).first()[0]
    left = [r["confidence"] for r in spark.read.parquet(f"{out}/review").collect()]
    assert left == sorted(left) and len(left) == unsure.count()
    threshold = spark.read.parquet(f"{out}/threshold").first()
    assert threshold["dev_accuracy"] >= 0.95 and threshold["accepted_share"] == pytest.approx(sure.count() / got.count())


def plain_terms(rows, top, least):
    kept = [(t, l) for t, l in rows if t is not None and l is not None and t not in MISSING_TOKENS and l not in MISSING_TOKENS]
    held, sizes = {}, Counter(l for _, l in kept)
    for text, label in kept:
        for term in set(re.findall(r"[^\W_]+", text)):
            held.setdefault(term, Counter())[label] += 1
    out = []
    for label, n in sizes.items():
        ranked = []
        for term, by in held.items():
            others = sum(by.values()) - by[label]
            score = Fraction(by[label] + 1, n + 2) / Fraction(others + 1, len(kept) - n + 2)
            if by[label] >= least and score > 1:
                ranked.append((-score, term, by[label], others))
        for rank, (score, term, c, o) in enumerate(sorted(ranked)[:top], 1):
            out.append((label, rank, term, c, o, pytest.approx(float(-score))))
    return sorted(out, key=lambda r: r[:2])


def test_class_terms_equal_plain_counts(spark):
    rng = random.Random(5)
    words = ["Ёж", "ёж", "дом", "дома", "x1", "語", "𝒳y", "und", "A", "b", "c", "d"]
    rows = [(rng.choice([" ", ",", "-", "_"]).join(rng.choices(words[i % 3:], k=rng.randint(1, 6))), " AbC"[i % 4]) for i in range(400)]
    rows += [(None, "A"), ("NA", "A"), ("A", None), ("A", ""), ("", "b"), ("...", "b")]
    df = spark.createDataFrame(rows, "text string, label string").repartition(4)
    for top, least in ((20, 5), (3, 1)):
        got = sorted(map(tuple, terms.distinctive_terms(df, top, least).collect()), key=lambda r: r[:2])
        assert got == plain_terms(rows, top, least)


def test_fractions_sort_exactly(spark):
    big = 10 ** 12
    pairs = [(big - 1, big), (big - 2, big - 1), (1, 3), (2, 6), (333333333333, 999999999999), (7, 2), (big, 1)]
    df = spark.createDataFrame(pairs, "a bigint, b bigint").withColumn("r", terms.exact_ratio("a", "b"))
    rows = df.collect()
    for x in rows:
        for y in rows:
            assert (x["r"] < y["r"]) == (Fraction(x["a"], x["b"]) < Fraction(y["a"], y["b"]))


def test_named_file_keeps_order_and_text(spark):
    values = ['plain', ' outer ', 'a "quote"', "line\nbreak", "cr\r\nlf", "comma, here", None, "", "NA", '"', "\\", "ü語"]
    df = spark.createDataFrame([(i, values[i % len(values)], i * 7) for i in range(300)], "p int, text string, id int").repartition(6)
    path = tempfile.mkdtemp() + "/named.csv"
    for _ in range(2):  # the second time it overwrites
        write_csv_file(df, path, ["p"], ["id", "text"])
    got = read_csv_file(spark, path, ["id", "text"]).orderBy("record_no").collect()
    want = [None if values[i % len(values)] in (None, *MISSING_TOKENS) else values[i % len(values)] for i in range(300)]
    assert [(r["record_no"], r["id"], r["text"]) for r in got] == [(i + 1, str(i * 7), t) for i, t in enumerate(want)]
    assert [f for f in os.listdir(os.path.dirname(path)) if not f.endswith(".crc")] == ["named.csv"]


def test_rehearsal_files_read_back(spark):
    root, folder = data_root("sf0.001"), tempfile.mkdtemp()
    got = rehearsal.rehearse_to_files(spark, root, folder)
    assert {"train_debug.csv", "dev_debug.csv", "submission_debug.csv", "model"} <= set(os.listdir(folder))
    by_file = {name: got.where(F.col("file_name") == name).orderBy("record_no").collect() for name in (
        "train_debug.csv", "dev_debug.csv", "submission_debug.csv")}
    test = inputs.test_texts(spark, root).orderBy("row_pos").collect()
    assert [r["id"] for r in by_file["submission_debug.csv"]] == [r["id"] for r in test]
    assert {r["label"] for r in by_file["submission_debug.csv"]} <= {r["label"] for r in by_file["train_debug.csv"]}
    dev = inputs.dev_texts(spark, root).orderBy("row_pos").limit(20).collect()
    plain = lambda v: None if v is None or v in MISSING_TOKENS else v
    assert [(r["text"], r["label"]) for r in by_file["dev_debug.csv"]] == [(plain(r["text"]), plain(r["label"])) for r in dev]
