"""Row-level functions of a class-score (logits) array.

NaN sorts above every number, +infinity included, which is also Spark's
ordering for doubles; ties go to the lowest position.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def argmax(logits: Column | str) -> Column:
    """0-based position of the largest score; NaN counts as largest, first on
    ties; null for an empty or null array."""
    z = _col(logits)
    return (F.array_position(z, F.array_max(z)) - 1).cast("int")


def has_nonfinite(logits: Column | str) -> Column:
    """True when any score is NaN or infinite."""
    z = _col(logits)
    return F.exists(z, lambda x: F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))


def top_is_tied(logits: Column | str) -> Column:
    """True when the largest score occurs more than once."""
    z = _col(logits)
    top = F.array_max(z)
    return F.size(F.filter(z, lambda x: x == top)) > 1


def log_sum_exp(logits: Column | str) -> Column:
    """ln Σ exp(z_j), shifted by the largest score so that large logits such as
    [1000, 1000] give 1000 + ln 2 without overflow."""
    z = _col(logits)
    top = F.array_max(z)
    return top + F.log(F.aggregate(z, F.lit(0.0), lambda acc, x: acc + F.exp(x - top)))


def row_cross_entropy(logits: Column | str, label_id: Column | str) -> Column:
    """Softmax cross-entropy of one row, NaN when any score is not finite."""
    z = _col(logits)
    y = _col(label_id)
    return F.when(has_nonfinite(z), F.lit(float("nan"))).otherwise(
        log_sum_exp(z) - F.get(z, y).cast("double")
    )


def top_probability(logits: Column | str) -> Column:
    """The softmax probability of the largest score."""
    z = _col(logits)
    return F.exp(F.array_max(z) - log_sum_exp(z))
