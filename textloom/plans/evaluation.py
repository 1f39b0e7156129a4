"""Jobs over logged evaluation rows: predictions, metrics, history, best epoch.

Logged rows can repeat after restarts (identical copies) and arrive late.
Each row is first reduced to a few scalars (true class, predicted class,
cross-entropy, quality flags) and only then de-duplicated on
``run_id, epoch, example_id``, so the de-duplicating shuffle never carries
the score arrays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.functions.scores import argmax, has_nonfinite, row_cross_entropy, top_is_tied
from textloom.operators import metrics as M
from textloom.operators.labels import decode_labels
from textloom.plans import inputs
from textloom.session import run_dir

KEYS = ["run_id", "epoch", "example_id"]
GROUP = ["run_id", "epoch"]


def scored_rows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct evaluation rows with pred_id and per-row cross-entropy."""
    logged = inputs.eval_logits(spark, root)
    per_row = logged.select(
        *KEYS,
        "label_id",
        "step",
        argmax("logits").alias("pred_id"),
        row_cross_entropy("logits", "label_id").alias("loss"),
    )
    return M.distinct_eval_rows(per_row, KEYS)


def _row_cells(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct row as a cell of one row: metrics aggregate these
    straight into per-class and per-group sums, without first building the
    confusion table (one shuffle less)."""
    rows = scored_rows(spark, root)
    return rows.select(
        *GROUP, "label_id", "pred_id", F.lit(1).cast("bigint").alias("n_rows"),
        F.col("loss").alias("loss_sum"), F.col("step").alias("max_step"),
    )


def _cells(spark: SparkSession, root: str) -> DataFrame:
    """Confusion cells: distinct rows per (run, epoch, true, predicted)."""
    rows = scored_rows(spark, root)
    return rows.groupBy(*GROUP, "label_id", "pred_id").agg(F.count("*").alias("n_rows"))


def argmax_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Predicted class id of every distinct logged row."""
    return scored_rows(spark, root).select(*KEYS, "label_id", "pred_id")


def eval_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy per run and epoch."""
    return M.cell_summary(_row_cells(spark, root).drop("loss_sum", "max_step"), GROUP).select(
        *GROUP, "n_rows", "n_correct", "accuracy"
    )


def eval_cross_entropy(spark: SparkSession, root: str) -> DataFrame:
    """Mean softmax cross-entropy per run and epoch (NaN with non-finite scores)."""
    return M.cell_summary(_row_cells(spark, root), GROUP).select(*GROUP, "n_rows", "eval_loss")


def class_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-class counts and F1 per run and epoch."""
    return M.class_report(_row_cells(spark, root), GROUP).select(
        *GROUP, "class_id", "n_true", "n_pred", "n_correct", "f1"
    )


def confusion_counts(spark: SparkSession, root: str) -> DataFrame:
    """Confusion matrix cells per run and epoch; empty cells get no row."""
    return _cells(spark, root).select(*GROUP, "label_id", "pred_id", "n_rows")


def eval_weighted_f1(spark: SparkSession, root: str) -> DataFrame:
    """Support-weighted F1 per run and epoch."""
    return M.weighted_f1(M.class_report(_row_cells(spark, root), GROUP), GROUP)


def eval_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy and weighted F1 per run and epoch."""
    return M.evaluation(_row_cells(spark, root).drop("max_step"), GROUP).select(*GROUP, "accuracy", "f1_weighted")


def history(spark: SparkSession, root: str) -> DataFrame:
    """Per run and epoch: n_rows, accuracy, f1_weighted, eval_loss, last step, is_best."""
    metrics = M.evaluation(_row_cells(spark, root), GROUP)
    return M.mark_best(metrics, ["run_id"]).select(
        *GROUP, "n_rows", "accuracy", "f1_weighted", "eval_loss", "step", "is_best"
    )


def training_history(spark: SparkSession, root: str) -> DataFrame:
    """Each run's per-epoch history, written as a table and read back."""
    path = run_dir(spark, "training_history", root)
    history(spark, root).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def best_epoch(spark: SparkSession, root: str) -> DataFrame:
    """The epoch each run keeps (lowest loss, earliest on ties) and its metrics."""
    return history(spark, root).where("is_best").select(
        "run_id", F.col("epoch").alias("best_epoch"), "eval_loss", "accuracy", "f1_weighted"
    )


def decode_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Predicted and true class names from each run's saved label map."""
    rows = scored_rows(spark, root).select(*KEYS, "label_id", "pred_id")
    label_map = inputs.run_labels(spark, root).select("run_id", "label_id", "label")
    named = decode_labels(rows, label_map, "pred_id", "pred_label", keys=("run_id",))
    named = decode_labels(named, label_map, "label_id", "true_label", keys=("run_id",))
    return named.select(*KEYS, "label_id", "pred_id", "pred_label", "true_label")


def best_epoch_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Named predictions of each run's kept epoch on its evaluation rows."""
    best = best_epoch(spark, root).select("run_id", F.col("best_epoch").alias("epoch"))
    rows = scored_rows(spark, root).join(best, GROUP, "left_semi").select(*KEYS, "label_id", "pred_id")
    label_map = inputs.run_labels(spark, root).select("run_id", "label_id", "label")
    named = decode_labels(rows, label_map, "pred_id", "pred_label", keys=("run_id",))
    named = decode_labels(named, label_map, "label_id", "true_label", keys=("run_id",))
    return named.select(*KEYS, "pred_label", "true_label")


def eval_rows_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per run: logged and distinct rows, epochs, and rows with a wrong score
    width, non-finite scores or a tied top score."""
    logged = inputs.eval_logits(spark, root)
    widths = inputs.runs(spark, root).select("run_id", "num_labels")
    flags = logged.join(widths, "run_id", "left").select(
        *KEYS,
        (F.size("logits") != F.col("num_labels")).alias("bad_width"),
        has_nonfinite("logits").alias("nonfinite"),
        top_is_tied("logits").alias("tied"),
    )
    per_example = flags.groupBy(*KEYS).agg(
        F.count("*").alias("copies"),
        F.max(F.coalesce(F.col("bad_width"), F.lit(True)).cast("int")).alias("bad_width"),
        F.max(F.col("nonfinite").cast("int")).alias("nonfinite"),
        F.max(F.col("tied").cast("int")).alias("tied"),
    )
    return per_example.groupBy("run_id").agg(
        F.sum("copies").alias("n_logged"),
        F.count("*").alias("n_distinct"),
        F.count_distinct("epoch").alias("n_epochs"),
        F.sum("bad_width").cast("bigint").alias("n_bad_width"),
        F.sum("nonfinite").cast("bigint").alias("n_nonfinite"),
        F.sum(F.when(F.col("nonfinite") == 0, F.col("tied")).otherwise(0)).cast("bigint").alias("n_tied"),
    )


def run_label_map_check(spark: SparkSession, root: str) -> DataFrame:
    """Does each run's saved label map name every class id exactly once?"""
    runs = inputs.runs(spark, root).select("run_id", "num_labels")
    mapped = inputs.run_labels(spark, root).groupBy("run_id").agg(
        F.count("*").alias("n_mapped"), F.collect_set("label_id").alias("_ids")
    )
    joined = runs.join(mapped, "run_id", "left")
    ids = F.coalesce(F.col("_ids"), F.array().cast("array<int>"))
    expected = F.when(
        F.col("num_labels") > 0, F.sequence(F.lit(0), F.col("num_labels") - 1)
    ).otherwise(F.array().cast("array<int>"))
    out = joined.select(
        "run_id",
        "num_labels",
        F.coalesce(F.col("n_mapped"), F.lit(0)).cast("bigint").alias("n_mapped"),
        F.array_sort(F.array_except(expected, ids)).alias("missing_ids"),
        F.array_sort(F.filter(ids, lambda x: (x < 0) | (x >= F.col("num_labels")))).alias("extra_ids"),
    )
    return out.withColumn("ok", (F.size("missing_ids") == 0) & (F.size("extra_ids") == 0))


# Equivalent SQL (DuckDB) stating what the jobs above return.
_SCORED_CTE = """
d AS (SELECT DISTINCT ON (run_id, epoch, example_id) * FROM eval_logits),
p AS (
  SELECT run_id, epoch, example_id, label_id, step,
         CAST(list_position(logits, list_max(logits)) - 1 AS INTEGER) AS pred_id,
         CASE WHEN list_bool_or(list_transform(logits, lambda x: isnan(x) OR isinf(x))) THEN 'NaN'::DOUBLE
              ELSE list_max(logits) + ln(list_sum(list_transform(logits, lambda x: exp(x - list_max(logits)))))
                   - logits[label_id + 1] END AS loss
  FROM d
),
cells AS (
  SELECT run_id, epoch, label_id, pred_id, count(*) AS n_rows FROM p GROUP BY ALL
),
per_class AS (
  SELECT run_id, epoch, class_id, sum(n_true) AS n_true, sum(n_pred) AS n_pred, sum(n_correct) AS n_correct,
         2.0 * sum(n_correct) / (sum(n_true) + sum(n_pred)) AS f1
  FROM (SELECT run_id, epoch, label_id AS class_id, n_rows AS n_true, 0 AS n_pred,
               CASE WHEN label_id = pred_id THEN n_rows ELSE 0 END AS n_correct FROM cells
        UNION ALL
        SELECT run_id, epoch, pred_id, 0, n_rows, 0 FROM cells WHERE pred_id IS NOT NULL)
  GROUP BY ALL
),
f1 AS (SELECT run_id, epoch, sum(n_true * f1) / sum(n_true) AS f1_weighted FROM per_class GROUP BY ALL),
summary AS (
  SELECT run_id, epoch, count(*) AS n_rows, sum(CASE WHEN pred_id = label_id THEN 1 ELSE 0 END) AS n_correct,
         avg(CASE WHEN pred_id = label_id THEN 1.0 ELSE 0.0 END) AS accuracy,
         sum(loss) / count(*) AS eval_loss, max(step) AS step
  FROM p GROUP BY ALL
),
hist AS (
  SELECT s.*, f.f1_weighted,
         row_number() OVER (PARTITION BY s.run_id ORDER BY s.eval_loss ASC NULLS LAST, s.epoch) = 1 AS is_best
  FROM summary s JOIN f1 f USING (run_id, epoch)
)"""

ARGMAX_PREDICTIONS_SQL = f"WITH {_SCORED_CTE} SELECT run_id, epoch, example_id, label_id, pred_id FROM p"
EVAL_ACCURACY_SQL = f"WITH {_SCORED_CTE} SELECT run_id, epoch, n_rows, n_correct, accuracy FROM summary"
EVAL_CROSS_ENTROPY_SQL = f"WITH {_SCORED_CTE} SELECT run_id, epoch, n_rows, eval_loss FROM summary"
CLASS_REPORT_SQL = (
    f"WITH {_SCORED_CTE} SELECT run_id, epoch, class_id, n_true, n_pred, n_correct, f1 FROM per_class"
)
CONFUSION_COUNTS_SQL = f"WITH {_SCORED_CTE} SELECT run_id, epoch, label_id, pred_id, n_rows FROM cells"
EVAL_WEIGHTED_F1_SQL = f"WITH {_SCORED_CTE} SELECT run_id, epoch, f1_weighted FROM f1"
EVAL_METRICS_SQL = f"WITH {_SCORED_CTE} SELECT run_id, epoch, accuracy, f1_weighted FROM hist"
TRAINING_HISTORY_SQL = (
    f"WITH {_SCORED_CTE} SELECT run_id, epoch, n_rows, accuracy, f1_weighted, eval_loss, step, is_best FROM hist"
)
BEST_EPOCH_SQL = f"""WITH {_SCORED_CTE}
SELECT run_id, epoch AS best_epoch, eval_loss, accuracy, f1_weighted FROM hist WHERE is_best"""
DECODE_PREDICTIONS_SQL = f"""WITH {_SCORED_CTE}
SELECT p.run_id, p.epoch, p.example_id, p.label_id, p.pred_id,
       coalesce(a.label, CAST(p.pred_id AS VARCHAR)) AS pred_label,
       coalesce(b.label, CAST(p.label_id AS VARCHAR)) AS true_label
FROM p LEFT JOIN run_labels a ON a.run_id = p.run_id AND a.label_id = p.pred_id
       LEFT JOIN run_labels b ON b.run_id = p.run_id AND b.label_id = p.label_id"""
BEST_EPOCH_PREDICTIONS_SQL = f"""WITH {_SCORED_CTE}
SELECT p.run_id, p.epoch, p.example_id,
       coalesce(a.label, CAST(p.pred_id AS VARCHAR)) AS pred_label,
       coalesce(b.label, CAST(p.label_id AS VARCHAR)) AS true_label
FROM p JOIN hist h ON h.run_id = p.run_id AND h.epoch = p.epoch AND h.is_best
       LEFT JOIN run_labels a ON a.run_id = p.run_id AND a.label_id = p.pred_id
       LEFT JOIN run_labels b ON b.run_id = p.run_id AND b.label_id = p.label_id"""
EVAL_ROWS_QUALITY_SQL = """
WITH e AS (SELECT l.*, r.num_labels FROM eval_logits l LEFT JOIN runs r USING (run_id)),
d AS (
  SELECT run_id, epoch, example_id, count(*) AS copies,
         max(CASE WHEN num_labels IS NULL OR len(logits) <> num_labels THEN 1 ELSE 0 END) AS bad_width,
         max(CASE WHEN list_bool_or(list_transform(logits, lambda x: isnan(x) OR isinf(x))) THEN 1 ELSE 0 END) AS nonfinite,
         max(CASE WHEN len(list_filter(logits, lambda x: x = list_max(logits))) > 1 THEN 1 ELSE 0 END) AS tied
  FROM e GROUP BY ALL
)
SELECT run_id, sum(copies) AS n_logged, count(*) AS n_distinct, count(DISTINCT epoch) AS n_epochs,
       sum(bad_width) AS n_bad_width, sum(nonfinite) AS n_nonfinite,
       sum(CASE WHEN nonfinite = 0 THEN tied ELSE 0 END) AS n_tied
FROM d GROUP BY run_id"""
RUN_LABEL_MAP_CHECK_SQL = """
WITH m AS (SELECT run_id, count(*) AS n_mapped, list(label_id) AS ids FROM run_labels GROUP BY run_id)
SELECT r.run_id, r.num_labels, coalesce(m.n_mapped, 0) AS n_mapped,
       list_sort(list_filter(range(r.num_labels), lambda i: NOT list_contains(coalesce(m.ids, []), i))) AS missing_ids,
       list_sort(list_filter(coalesce(m.ids, []), lambda i: i < 0 OR i >= r.num_labels)) AS extra_ids,
       len(list_filter(range(r.num_labels), lambda i: NOT list_contains(coalesce(m.ids, []), i))) = 0
         AND len(list_filter(coalesce(m.ids, []), lambda i: i < 0 OR i >= r.num_labels)) = 0 AS ok
FROM runs r LEFT JOIN m USING (run_id)"""
STREAMING_EVAL_METRICS_SQL = (
    f"WITH {_SCORED_CTE} SELECT run_id, epoch, n_rows, accuracy, f1_weighted FROM hist"
)
