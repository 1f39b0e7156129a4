"""Evaluation metrics over scored rows: accuracy, weighted F1, cross-entropy.

Every metric is built from one aggregate over the rows: confusion cells
``(keys, label_id, pred_id) -> n_rows, loss_sum``.  Cells are at most K² per
group, so everything after that first partial aggregate works on a table
that does not grow with the data, and a hot group is pre-aggregated on the
map side before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textloom.functions.scores import argmax, row_cross_entropy

EVAL_KEYS = ("run_id", "epoch", "example_id")


def distinct_eval_rows(df: DataFrame, keys: Sequence[str] = EVAL_KEYS) -> DataFrame:
    """One row per evaluated example: repeats logged after restarts count once."""
    return df.dropDuplicates(list(keys))


def with_predictions(df: DataFrame, logits: str = "logits", out: str = "pred_id") -> DataFrame:
    return df.withColumn(out, argmax(logits))


def confusion_cells(
    scored: DataFrame,
    keys: Sequence[str],
    label: str = "label_id",
    pred: str = "pred_id",
    logits: str | None = None,
) -> DataFrame:
    """Rows per (keys, true class, predicted class); with ``logits``, also the
    summed cross-entropy of those rows (NaN if any has a non-finite score)."""
    aggs = [F.count("*").alias("n_rows")]
    if logits is not None:
        aggs.append(F.sum(row_cross_entropy(logits, label)).alias("loss_sum"))
    return scored.groupBy(*keys, F.col(label).alias("label_id"), F.col(pred).alias("pred_id")).agg(*aggs)


def class_report(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per class: n_true, n_pred, n_correct and F1 = 2·n_correct/(n_true+n_pred).

    Only classes that occur as a true label or a prediction get a row.
    """
    sides = cells.select(
        *keys,
        F.explode(
            F.array(
                F.struct(
                    F.col("label_id").alias("class_id"),
                    F.col("n_rows").alias("n_true"),
                    F.lit(0).cast("bigint").alias("n_pred"),
                    F.when(F.col("label_id") == F.col("pred_id"), F.col("n_rows"))
                    .otherwise(F.lit(0).cast("bigint")).alias("n_correct"),
                ),
                F.struct(
                    F.col("pred_id").alias("class_id"),
                    F.lit(0).cast("bigint").alias("n_true"),
                    F.col("n_rows").alias("n_pred"),
                    F.lit(0).cast("bigint").alias("n_correct"),
                ),
            )
        ).alias("s"),
    ).select(*keys, "s.*")
    per_class = sides.where(F.col("class_id").isNotNull()).groupBy(*keys, "class_id").agg(
        F.sum("n_true").alias("n_true"),
        F.sum("n_pred").alias("n_pred"),
        F.sum("n_correct").alias("n_correct"),
    )
    return per_class.withColumn(
        "f1", (2.0 * F.col("n_correct")) / (F.col("n_true") + F.col("n_pred"))
    )


def weighted_f1(report: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Σ n_k·F1_k / Σ n_k over true classes; a class only predicted weighs 0."""
    return report.groupBy(*keys).agg(
        (F.sum(F.col("n_true") * F.col("f1")) / F.sum("n_true")).alias("f1_weighted")
    )


def cell_summary(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """n_rows, n_correct, accuracy and (when cells carry it) eval_loss per group."""
    aggs = [
        F.sum("n_rows").alias("n_rows"),
        F.sum(F.when(F.col("label_id") == F.col("pred_id"), F.col("n_rows")).otherwise(0)).alias("n_correct"),
    ]
    if "loss_sum" in cells.columns:
        aggs.append(F.sum("loss_sum").alias("_loss_sum"))
    out = cells.groupBy(*keys).agg(*aggs).withColumn(
        "accuracy", F.col("n_correct") / F.col("n_rows")
    )
    if "loss_sum" in cells.columns:
        out = out.withColumn("eval_loss", F.col("_loss_sum") / F.col("n_rows")).drop("_loss_sum")
    return out


def evaluation(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """n_rows, n_correct, accuracy, f1_weighted and (when cells carry them)
    eval_loss and step per group, in one chain of aggregates over the cells.

    Each cell is split into its true-class side (which also carries the
    row count, loss and step) and its predicted-class side; per class the
    sides give n_true, n_pred and n_correct, and per group everything else.
    """
    has_loss = "loss_sum" in cells.columns
    has_step = "max_step" in cells.columns
    zero = F.lit(0).cast("bigint")
    true_side = [
        F.col("label_id").alias("class_id"), F.col("n_rows").alias("n_true"), zero.alias("n_pred"),
        F.when(F.col("label_id") == F.col("pred_id"), F.col("n_rows")).otherwise(zero).alias("n_correct"),
        (F.col("loss_sum") if has_loss else F.lit(0.0)).alias("loss_sum"),
        (F.col("max_step") if has_step else zero).alias("max_step"),
    ]
    pred_side = [
        F.col("pred_id").alias("class_id"), zero.alias("n_true"), F.col("n_rows").alias("n_pred"),
        zero.alias("n_correct"), F.lit(0.0).alias("loss_sum"), F.lit(None).cast("bigint").alias("max_step"),
    ]
    sides = cells.select(
        *keys, F.explode(F.array(F.struct(*true_side), F.struct(*pred_side))).alias("s")
    ).select(*keys, "s.*")
    # A missing prediction (empty scores) has no predicted-class side.
    sides = sides.where(~((F.col("n_pred") > 0) & F.col("class_id").isNull()))
    per_class = sides.groupBy(*keys, "class_id").agg(
        F.sum("n_true").alias("n_true"), F.sum("n_pred").alias("n_pred"), F.sum("n_correct").alias("n_correct"),
        F.sum("loss_sum").alias("loss_sum"), F.max("max_step").alias("max_step"),
    ).withColumn("f1", (2.0 * F.col("n_correct")) / (F.col("n_true") + F.col("n_pred")))
    out = per_class.groupBy(*keys).agg(
        F.sum("n_true").alias("n_rows"),
        F.sum("n_correct").alias("n_correct"),
        (F.sum(F.col("n_true") * F.col("f1")) / F.sum("n_true")).alias("f1_weighted"),
        F.sum("loss_sum").alias("_loss_sum"),
        F.max("max_step").alias("step"),
    ).withColumn("accuracy", F.col("n_correct") / F.col("n_rows"))
    if has_loss:
        out = out.withColumn("eval_loss", F.col("_loss_sum") / F.col("n_rows"))
    out = out.drop("_loss_sum")
    return out if has_step else out.drop("step")


def evaluate_scores(
    scored: DataFrame,
    keys: Sequence[str],
    label: str = "label_id",
    logits: str = "logits",
) -> DataFrame:
    """All metrics of rows carrying true labels and class scores."""
    cells = confusion_cells(with_predictions(scored, logits), keys, label, "pred_id", logits)
    return evaluation(cells, keys)


def mark_best(
    history: DataFrame,
    by: Sequence[str],
    loss: str = "eval_loss",
    order: str = "epoch",
    out: str = "is_best",
) -> DataFrame:
    """Flag the row with the lowest loss per group (NaN last, earliest on ties)."""
    w = Window.partitionBy(*by).orderBy(F.asc(loss), F.asc(order)) if by else Window.orderBy(
        F.asc(loss), F.asc(order)
    )
    return history.withColumn(out, F.row_number().over(w) == 1)


def _grouped(df: DataFrame, by: Sequence[str]) -> tuple[DataFrame, list[str]]:
    if by:
        return df, list(by)
    return df.withColumn("_all", F.lit(0)), ["_all"]


def accuracy(df: DataFrame, label_col: str = "label_id", pred_col: str = "pred_id", by: Sequence[str] = ()) -> DataFrame:
    """Share of rows whose prediction equals the label, per ``by`` group."""
    frame, keys = _grouped(df, by)
    out = cell_summary(confusion_cells(frame, keys, label_col, pred_col), keys)
    return out.select(*by, "n_rows", "accuracy")


def weighted_f1_score(df: DataFrame, label_col: str = "label_id", pred_col: str = "pred_id",
                      by: Sequence[str] = ()) -> DataFrame:
    """Per-class F1 averaged with true-class counts as weights, per ``by`` group."""
    frame, keys = _grouped(df, by)
    out = evaluation(confusion_cells(frame, keys, label_col, pred_col), keys)
    return out.select(*by, "f1_weighted")


def cross_entropy(df: DataFrame, logits_col: str = "logits", label_col: str = "label_id",
                  by: Sequence[str] = ()) -> DataFrame:
    """Mean softmax cross-entropy per ``by`` group (NaN with non-finite scores)."""
    frame, keys = _grouped(df, by)
    out = frame.groupBy(*keys).agg(F.avg(row_cross_entropy(logits_col, label_col)).alias("eval_loss"))
    return out.select(*by, "eval_loss")


def best_epoch(history: DataFrame, metric: str = "eval_loss", greater_is_better: bool = False,
               by: Sequence[str] = (), order: str = "epoch") -> DataFrame:
    """The history row to keep per ``by`` group: the best ``metric`` (NaN
    last), earliest ``order`` on ties."""
    score = F.col(metric)
    key = F.when(F.isnan(score), F.lit(1)).otherwise(F.lit(0))
    ordering = [key, score.desc() if greater_is_better else score.asc(), F.col(order).asc()]
    w = Window.partitionBy(*by).orderBy(*ordering) if by else Window.orderBy(*ordering)
    return history.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
