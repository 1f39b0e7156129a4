"""Text quality by a factorisation machine.

Features of a text are its hashed words, bins of structure statistics and, if
asked for, bins of numeric metadata columns.  Every pair of features interacts
through the product of two short vectors.  The sum over all pairs is half the
difference between the square of the sum and the sum of the squares, so a text
is scored in time linear in its features.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textloom.llm.words import text_chunks

WORD_BITS = 14
_BINS = 16
_CLASSES = [b"#*$%&|<>", bytes(range(65, 91)), b"0123456789", b"\n", b"!?.,;:"]
_N_STATS = len(_CLASSES) + 3


@dataclass
class Features:
    """Sparse features of consecutive texts: row, column and value of each."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


def _bin(x: np.ndarray) -> np.ndarray:
    """Two bins for each doubling."""
    return np.minimum(_BINS - 1, 2 * np.log2(1 + np.nan_to_num(np.maximum(x, 0)))).astype(np.int64)


def featurize(texts: pa.Array, metadata: Sequence[pa.Array] = ()) -> Features:
    """Null and empty texts have structure features only; null metadata counts as 0."""
    rows, columns, values = [], [], []
    for chunk in text_chunks(texts):
        n = len(chunk.offsets) - 1
        word_rows, hashes = chunk.words()
        keys, counts = np.unique((word_rows.astype(np.int64) << WORD_BITS) | (hashes >> np.uint64(64 - WORD_BITS)).astype(
            np.int64), return_counts=True)
        own, weight = keys >> WORD_BITS, np.log1p(counts)
        norm = np.sqrt(np.bincount(own, weight ** 2, n))
        rows.append(own + chunk.first)
        columns.append(keys & ((1 << WORD_BITS) - 1))
        values.append(weight / norm[own])
        n_words = np.bincount(word_rows, minlength=n)
        size = np.diff(chunk.offsets)
        stats = [_bin(n_words / 4), _bin(size / np.maximum(n_words, 1)), _bin(64 * np.bincount(own, minlength=n) / np.maximum(n_words, 1))]
        for members in _CLASSES:
            is_member = np.zeros(256, bool)
            is_member[list(members)] = True
            sums = np.concatenate([[0], np.cumsum(is_member[chunk.data])])
            stats.append(_bin(256 * np.diff(sums[chunk.offsets]) / np.maximum(size, 1)))
        for k, own_bin in enumerate(stats):
            rows.append(np.arange(n) + chunk.first)
            columns.append((1 << WORD_BITS) + k * _BINS + own_bin)
            values.append(np.full(n, 0.5))
    for k, column in enumerate(metadata):
        rows.append(np.arange(len(column)))
        own_bin = _bin(column.cast(pa.float64()).fill_null(0).to_numpy(zero_copy_only=False))
        columns.append((1 << WORD_BITS) + (_N_STATS + k) * _BINS + own_bin)
        values.append(np.full(len(column), 0.5))
    if not rows:
        return Features(*[np.zeros(0, np.int64)] * 2, np.zeros(0))
    return Features(*map(np.concatenate, (rows, columns, values)))


@dataclass
class FactorisationMachine:
    """``bias``, one weight per feature, and one vector per feature (features by column)."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def margins(self, x: Features, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The score of each text before squashing, and its sum of vectors."""
        out = self.bias + np.bincount(x.rows, self.weights[x.columns] * x.values, n)
        sums = np.empty((len(self.vectors), n))
        for k, v in enumerate(self.vectors):
            part = v[x.columns] * x.values
            sums[k] = np.bincount(x.rows, part, n)
            out += 0.5 * (sums[k] ** 2 - np.bincount(x.rows, part ** 2, n))
        return out, sums

    def probabilities(self, x: Features, n: int) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(x, n)[0], -30, 30)))


def fit(x: Features, labels: np.ndarray, n_columns: int, factors: int = 8, epochs: int = 8, batch: int = 256,
        rate: float = 0.1, decay: float = 1e-4, seed: int = 3) -> FactorisationMachine:
    """Minimise the log loss with AdaGrad steps over shuffled batches."""
    rng = np.random.default_rng(seed)
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = FactorisationMachine(float(np.log(share / (1 - share))), np.zeros(n_columns), rng.normal(0, 0.02, (factors, n_columns)))
    order = np.argsort(x.rows, kind="stable")
    x = Features(x.rows[order], x.columns[order], x.values[order])
    ends = np.searchsorted(x.rows, np.arange(len(labels) + 1))
    seen = np.full((factors + 1, n_columns), 1e-6)
    for _ in range(epochs):
        shuffled = rng.permutation(len(labels))
        for low in range(0, len(labels), batch):
            chosen = shuffled[low: low + batch]
            sizes = ends[chosen + 1] - ends[chosen]
            at = np.repeat(ends[chosen] - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum())
            part = Features(np.repeat(np.arange(len(chosen)), sizes), x.columns[at], x.values[at])
            margin, sums = model.margins(part, len(chosen))
            error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[chosen]) / len(chosen)
            model.bias -= rate * error.sum()
            scaled = error[part.rows] * part.values
            for k in range(factors + 1):
                if k == factors:
                    target, pull = model.weights, scaled
                else:
                    target = model.vectors[k]
                    pull = scaled * (sums[k][part.rows] - target[part.columns] * part.values)
                slope = np.bincount(part.columns, pull, n_columns)
                slope += decay * target * (slope != 0)
                seen[k] += slope ** 2
                target -= rate * slope / np.sqrt(seen[k])
    return model


def train(df: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id", text_col: str = "text",
          metadata: Sequence[str] = (), max_rows: int = 12_000, seed: int = 3) -> FactorisationMachine:
    """Learn from the texts of at most ``max_rows`` labelled ids, drawn by hash.

    ``labels`` has ``id_col`` and ``label_col`` (0 or 1, null for none).  The
    ids are drawn first, and so few go to the texts instead of texts to them.
    Without any labelled text every score is 0.5.
    """
    drawn = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("_id"), F.col(label_col).alias("_y")).orderBy(
        F.xxhash64(F.lit(seed), "_id"), "_id", "_y").limit(max_rows)
    drawn = df.join(F.broadcast(drawn), F.col(id_col) == F.col("_id")).select(F.col(text_col), *metadata, "_y")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = featurize(batch.column(0), batch.columns[1:-1])
            y = np.array(batch.column(batch.num_columns - 1).to_pylist(), np.float64)
            blobs = [x.rows.astype(np.int32), x.columns.astype(np.int32), x.values.astype(np.float32), y]
            yield pa.RecordBatch.from_arrays([pa.array([b.tobytes()], pa.binary()) for b in blobs], names=list("rcvy"))

    parts = drawn.mapInArrow(encode, "r binary, c binary, v binary, y binary").collect()
    labels = [np.frombuffer(p["y"]) for p in parts]
    n_columns = (1 << WORD_BITS) + (_N_STATS + len(metadata)) * _BINS
    if not sum(map(len, labels)):
        return FactorisationMachine(0.0, np.zeros(n_columns), np.zeros((1, n_columns)))
    first = np.cumsum([0, *map(len, labels)])
    x = Features(np.concatenate([np.frombuffer(p["r"], np.int32) + at for p, at in zip(parts, first)]).astype(np.int64),
                 np.concatenate([np.frombuffer(p["c"], np.int32) for p in parts]),
                 np.concatenate([np.frombuffer(p["v"], np.float32) for p in parts]).astype(np.float64))
    return fit(x, np.concatenate(labels), n_columns, seed=seed)


def predict(df: DataFrame, model: FactorisationMachine, text_col: str = "text", metadata: Sequence[str] = ()) -> Column:
    """The probability of label 1 for each text of ``df``."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for texts, *columns in batches:
            x = featurize(texts, columns[:len(metadata)])
            yield pa.array(shared.value.probabilities(x, len(texts)))

    # A second column makes every batch a tuple, also without metadata.
    return score(F.col(text_col), *([F.col(c) for c in metadata] or [F.lit(None).cast("double")]))
