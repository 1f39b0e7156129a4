"""How often predictions of a given confidence are right, learned from evaluation rows."""

from __future__ import annotations

import logging
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textloom.functions.scores import argmax, has_nonfinite, top_probability
from textloom.model.distributed import ship_package
from textloom.plans import evaluation, inputs
from textloom.session import run_dir

log = logging.getLogger(__name__)
DIGITS = 6


def rising_steps(counts: list[tuple[int, int]]) -> list[tuple[int, int, int, int]]:
    """The least-squares rising fit to ``counts`` of (rows, right rows), as
    (first, last, rows, right rows) of each stretch with one value.

    A stretch that is not above the one before it joins it; shares are compared
    as products of whole numbers.
    """
    steps: list[tuple[int, int, int, int]] = []
    for k, (n, right) in enumerate(counts):
        first = k
        while steps and right * steps[-1][2] <= steps[-1][3] * n:
            first, _, m, r = steps.pop()
            n, right = n + m, right + r
        steps.append((first, k, n, right))
    return steps


def calibrate(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each group of ``scored`` (``keys``, ``confidence``, ``right``), the
    share of right rows as a function of confidence that never falls: keys,
    step_no, min_confidence, max_confidence, n_rows, n_correct, accuracy.

    Confidences are rounded to six decimals, so however many rows a group has,
    the fit sees at most a million and one of their counts.
    """
    ship_package(scored.sparkSession)
    counts = scored.groupBy(*keys, F.round("confidence", DIGITS).alias("confidence")).agg(
        F.count("*").alias("n"), F.count_if("right").alias("right"))
    out = T.StructType([*counts.select(*keys).schema, *T._parse_datatype_string(
        "step_no int, min_confidence double, max_confidence double, n_rows bigint, n_correct bigint, accuracy double")])

    def fit(key, table):
        table = table.sort_by("confidence")
        values = table.column("confidence").to_pylist()
        steps = rising_steps(list(zip(table.column("n").to_pylist(), table.column("right").to_pylist())))
        size = len(steps)
        return pa.table([
            *[pa.array([k.as_py()] * size, k.type) for k in key],
            pa.array(range(1, size + 1), pa.int32()),
            pa.array([values[a] for a, *_ in steps]), pa.array([values[b] for _, b, *_ in steps]),
            pa.array([s[2] for s in steps]), pa.array([s[3] for s in steps]), pa.array([s[3] / s[2] for s in steps])],
            names=out.names)

    return counts.groupBy(*keys).applyInArrow(fit, out)


def calibrated(scored: DataFrame, steps: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``scored`` with ``accuracy``: that of the step its ``confidence`` lies in.

    Confidences between two steps take the lower one, those under all steps the
    first, and groups without steps null.
    """
    at = F.round("confidence", DIGITS)
    # Each distinct confidence is looked up once; there are at most a million in a group.
    asked = scored.select(*keys, at.alias("_at")).distinct().withColumn("accuracy", F.lit(None).cast("double"))
    marks = asked.unionByName(steps.select(*keys, F.col("min_confidence").alias("_at"), "accuracy"))
    by_value = Window.partitionBy(*keys).orderBy("_at")
    below = F.last("accuracy", ignorenulls=True).over(by_value.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    above = F.first("accuracy", ignorenulls=True).over(by_value.rangeBetween(Window.currentRow, Window.unboundedFollowing))
    found = marks.select(*keys, "_at", F.coalesce(below, above).alias("accuracy")).distinct()
    return scored.withColumn("_at", at).join(found, [*keys, "_at"], "left").select(*scored.columns, "accuracy")


def calibrate_confidence(spark: SparkSession, root: str) -> DataFrame:
    """The calibration of each run's kept epoch, written as a table for ``calibrated``."""
    best = evaluation.best_epoch(spark, root).select("run_id", F.col("best_epoch").alias("epoch"))
    rows = inputs.eval_logits(spark, root).where(~has_nonfinite("logits")).join(best, ["run_id", "epoch"], "left_semi")
    # Repeats are equal in every column, so any of them will do.
    scored = rows.select("run_id", "epoch", "example_id", top_probability("logits").alias("confidence"),
                         (argmax("logits") == F.col("label_id")).alias("right")).dropDuplicates(["run_id", "epoch", "example_id"])
    path = run_dir(spark, "calibration", root)
    calibrate(scored, ["run_id", "epoch"]).write.parquet(path)
    log.info("calibration is in %s", path)
    return spark.read.parquet(path).select("run_id", "epoch", "step_no", "min_confidence", "max_confidence", "n_rows",
                                           "n_correct", "accuracy")
