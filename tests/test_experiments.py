"""Comparing classifiers: exact steps, safe publishing and held-out predictions, on rows made up for the tests."""

import threading
from datetime import datetime, timezone

import numpy as np
import pytest
from textloom.model.classifier import TextClassifier
from textloom.session import run_dir

WORDS = {"sky": "sun moon star", "earth": "rock sand clay", "sea": "wave salt fish"}
DAY = datetime(2026, 6, 1, tzinfo=timezone.utc)


def rows(spark, n=150, classes=("sky", "earth", "sea"), first=0):
    out = []
    for i in range(first, first + n):
        label = classes[i % len(classes)]
        word = WORDS[label].split()[i % 3]
        out.append((i, f"{word} {word} {i % 11}", label, datetime(2026, 3 + i % 4, 2, tzinfo=timezone.utc)))
    return spark.createDataFrame(out, "row_pos bigint, text string, label string, annotated_at timestamp")


def test_steps_take_every_row_once_and_are_full(spark):
    prepared = TextClassifier(parts=7).prepare(rows(spark), None, run_dir(spark, "steps_test") + "/rows")
    orders = []
    for epoch in (1, 2):
        steps = [[r["key"] for r in step.select("key").collect()] for step in prepared.steps(42, epoch, 40)]
        assert [len(s) for s in steps] == [40, 40, 40, 30]
        assert sorted(k for s in steps for k in s) == list(range(150))
        orders.append([sorted(s) for s in steps])
    assert orders[0] != orders[1]
