"""Column functions on hand-made rows."""

import math

import pytest
from textloom.functions import (
    argmax,
    as_text,
    attention_mask,
    hashed_ids,
    log_sum_exp,
    pad_ids,
    row_cross_entropy,
    truncate_ids,
    word_tokens,
)
from textloom.functions.text import MISSING_TOKENS


def test_as_text_keeps_values_and_fills_missing(spark):
    rows = [("1",), (None,), ("NA",), (" NA",), ("na",), ("Abc",), (" abc",)] + [(t,) for t in MISSING_TOKENS]
    df = spark.createDataFrame(rows, "v string")
    got = [r[0] for r in df.select(as_text("v")).collect()]
    assert got[:7] == ["1", "nan", "nan", " NA", "na", "Abc", " abc"]
    assert got[7:] == ["nan"] * len(MISSING_TOKENS)


def test_word_tokens_split_on_letters_digits_and_single_marks(spark):
    text = "Привет, мир!\tab1 «x» 12.5 \u0438\u0306"  # a decomposed letter
    df = spark.createDataFrame([(text,), ("   ",)], "t string")
    got = [r[0] for r in df.select(word_tokens("t")).collect()]
    assert got[0] == ["Привет", ",", "мир", "!", "ab1", "«", "x", "»", "12", ".", "5", "и", "̆"]
    assert got[1] == []


def test_hashed_ids_follow_md5_rule(spark):
    import hashlib

    toks = ["Привет", "a", "«"]
    df = spark.createDataFrame([(toks,)], "t array<string>")
    got = df.select(hashed_ids("t")).first()[0]
    want = [4 + int(hashlib.md5(t.encode()).hexdigest()[:8], 16) % 65532 for t in toks]
    assert got == want


@pytest.mark.parametrize(
    "ids,seq,mask",
    [
        ([8, 5], [0, 8, 5, 2, 1, 1], [1, 1, 1, 1, 0, 0]),
        ([], [0, 2, 1, 1, 1, 1], [1, 1, 0, 0, 0, 0]),
        ([5] * 7, [0, 5, 5, 5, 5, 2], [1] * 6),
    ],
)
def test_truncate_and_pad(spark, ids, seq, mask):
    df = spark.createDataFrame([(ids,)], "ids array<int>")
    wrapped = df.select(truncate_ids("ids", 6).alias("s"))
    got = wrapped.select(pad_ids("s", 6), attention_mask("s", 6)).first()
    assert list(got[0]) == seq
    assert list(got[1]) == mask


def test_argmax_nan_ties_and_empty(spark):
    nan, inf = float("nan"), float("inf")
    rows = [([1.0, 3.0, 3.0],), ([0.0, 0.0],), ([1.0, nan, nan],), ([inf, 1.0, inf],), ([],), (None,)]
    df = spark.createDataFrame(rows, "z array<double>")
    assert [r[0] for r in df.select(argmax("z")).collect()] == [1, 0, 1, 0, None, None]


def test_cross_entropy_is_exact_for_large_logits_and_nan_when_not_finite(spark):
    df = spark.createDataFrame(
        [([1000.0, 1000.0], 0), ([1.0, 2.0, 3.0], 2), ([1.0, float("inf")], 0)], "z array<double>, y int"
    )
    got = [r[0] for r in df.select(row_cross_entropy("z", "y")).collect()]
    assert got[0] == pytest.approx(math.log(2), abs=1e-12)
    assert got[1] == pytest.approx(math.log(math.exp(1) + math.exp(2) + math.exp(3)) - 3, abs=1e-12)
    assert math.isnan(got[2])
    lse = df.select(log_sum_exp("z")).first()[0]
    assert lse == pytest.approx(1000 + math.log(2))


def test_functions_stay_in_the_jvm(spark):
    df = spark.createDataFrame([("a b",)], "t string")
    plan = df.select(pad_ids(truncate_ids(hashed_ids(word_tokens(as_text("t"))))))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
