"""The frozen encoder: a fixed-width vector per text from its token ids.

A text counts by its first 510 built-in tokens (the positions an encoder with
a 512-token limit sees between its markers).  Inside Arrow
batches, the tokens get their ids and numpy turns each row's ids into an L2-normalised bag of
ids over ``dim`` buckets.  Padding never enters: rows are not padded here,
so a row's vector depends on its own tokens only.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textloom.functions.text import as_text
from textloom.functions.tokens import ID_SPACE, MAX_LENGTH, N_SPECIAL, hashed_ids, word_tokens

FEATURE_DIM = ID_SPACE


def model_ids(text: Column | str, max_length: int | None = MAX_LENGTH) -> Column:
    """Ids the encoder sees: the first ``max_length - 2`` tokens of the text,
    or all of them if it is None; missing texts are read as 'nan'."""
    return hashed_ids(word_tokens(as_text(text)), limit=None if max_length is None else max_length - 2)


def model_words(text: Column | str) -> Column:
    """The text as :func:`ids_of_words` takes it apart; missing texts are read as 'nan'."""
    return as_text(text)


@functools.cache
def letters(spark: SparkSession) -> str:
    """Letters and digits as Spark's patterns know them, as ranges of a Python
    character class: the Unicode versions of Java and Python may differ."""
    every = "".join(map(chr, [*range(1, 0xD800), *range(0xE000, 0x110000)]))
    rows = spark.createDataFrame(pa.table({"text": [every]}))
    found = rows.select(F.regexp_replace("text", r"[^\p{L}\p{N}]+", "")).collect()[0][0]
    codes = np.array(list(map(ord, found)))
    ends = np.flatnonzero(np.diff(codes) != 1)
    return "".join(f"{chr(a)}-{chr(b)}" for a, b in zip(codes[np.r_[0, ends + 1]], codes[np.r_[ends, -1]]))


def ids_of_words(texts: pa.Array, known: str, max_length: int | None = MAX_LENGTH) -> pa.Array:
    """Ids of the tokens of each text, as :func:`model_ids` gives them; the
    words between separators are taken apart once, however often they occur.
    ``known`` are the :func:`letters`."""
    for separator in "\t\r\n":
        texts = pc.replace_substring(texts, separator, " ")
    words = pc.split_pattern(texts, " ")
    found = words.flatten().dictionary_encode()
    tokens = list(map(re.compile(f"[{known}]+|.", re.DOTALL).findall, found.dictionary.to_pylist()))
    flat = pa.array(itertools.chain.from_iterable(tokens), pa.string()).dictionary_encode()
    heads = [hashlib.md5(token).digest()[:4] for token in flat.dictionary.cast(pa.binary()).to_pylist()]
    ids = (np.frombuffer(b"".join(heads), ">u4") % (ID_SPACE - N_SPECIAL) + N_SPECIAL).astype(np.int32)[flat.indices.to_numpy()]
    # Each word's ids stand together in ``ids``; here they are laid out as the words follow one another.
    at, sizes = found.indices.to_numpy(), np.array(list(map(len, tokens)), np.int64)
    stops = np.cumsum(np.r_[0, sizes[at]])
    ids = ids[np.repeat((np.cumsum(sizes) - sizes)[at] - stops[:-1], sizes[at]) + np.arange(stops[-1])]
    offsets = stops[words.offsets.to_numpy() - words.offsets[0].as_py()]
    if max_length is not None:
        lengths = np.diff(offsets)
        ids = ids[np.arange(len(ids)) - np.repeat(offsets[:-1], lengths) < max_length - 2]
        offsets = np.cumsum(np.r_[0, np.minimum(lengths, max_length - 2)])
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids))


def words_to_ids(df: DataFrame, column: str, max_length: int | None = MAX_LENGTH) -> DataFrame:
    """Replace the texts of a column by the ids of their tokens; a narrow Arrow map, no shuffle."""
    schema = T.StructType([T.StructField(f.name, T.ArrayType(T.IntegerType())) if f.name == column else f for f in df.schema])
    known = letters(df.sparkSession)

    def task(batches):
        for rb in batches:
            ids = ids_of_words(rb.column(column), known, max_length)
            yield rb.set_column(rb.schema.get_field_index(column), column, ids)

    return df.mapInArrow(task, schema)


class SparseRows:
    """A batch of feature vectors in coordinate form, sorted by row then column."""

    __slots__ = ("rows", "cols", "vals", "n")

    def __init__(self, rows: np.ndarray, cols: np.ndarray, vals: np.ndarray, n: int):
        self.rows, self.cols, self.vals, self.n = rows, cols, vals, n

    def take_rows(self, lo: int, hi: int) -> SparseRows:
        a, b = np.searchsorted(self.rows, [lo, hi])
        return SparseRows(self.rows[a:b] - lo, self.cols[a:b], self.vals[a:b], hi - lo)


def _run_bounds(groups: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts, and the end of the last."""
    return np.flatnonzero(np.r_[True, groups[1:] != groups[:-1], True]) if len(groups) else np.zeros(1, np.int64)


def bag_of_ids(ids: pa.Array, dim: int = FEATURE_DIM) -> SparseRows:
    """L2-normalised id counts of each row of a list<int> Arrow column."""
    if isinstance(ids, pa.ChunkedArray):
        ids = ids.combine_chunks()
    n = len(ids)
    lengths = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = ids.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    keys = np.repeat(np.arange(n, dtype=np.int64) * dim, lengths) + np.mod(flat, dim)
    keys.sort()
    bounds = _run_bounds(keys)
    r, c = np.divmod(keys[bounds[:-1]], dim)
    v = np.diff(bounds).astype(np.float64)
    norms = np.sqrt(np.bincount(r, weights=v * v, minlength=n))
    if len(v):
        v = v / norms[r]
    return SparseRows(r, c, v, n)


def add_weighted_rows(target: np.ndarray, groups: np.ndarray, source: np.ndarray, index: np.ndarray,
                      vals: np.ndarray) -> None:
    """``target[g]`` += Σ vals · source[index] over each run of equal ``groups`` g.

    The rows of a run are copied side by side into a buffer that the
    processor's cache holds, and multiplied there.  A run's sum depends on
    that run alone, to the last bit.
    """
    most = max(1, (1 << 17) // source.shape[1])
    buffer = np.empty((most, source.shape[1]))
    bounds = _run_bounds(groups)
    for g, lo, end in zip(groups[bounds[:-1]].tolist(), bounds[:-1].tolist(), bounds[1:].tolist()):
        total = target[g]
        while lo < end:
            hi = min(lo + most, end)
            part = buffer[:hi - lo]
            # All of ``index`` is in range; "clip" lets numpy write to the buffer directly.
            source.take(index[lo:hi], axis=0, out=part, mode="clip")
            total += vals[lo:hi] @ part
            lo = hi


def row_products(batch: SparseRows, weights: np.ndarray) -> np.ndarray:
    """X · weights; the result of a row depends on that row alone, to the last bit."""
    out = np.zeros((batch.n, weights.shape[1]))
    add_weighted_rows(out, batch.rows, weights, batch.cols, batch.vals)
    return out


# Models learn from the very scores that they give later.
training_products = row_products


def add_outer(target: np.ndarray, batch: SparseRows, errors: np.ndarray) -> np.ndarray:
    """``target`` += Xᵀ · errors; returns the buckets touched."""
    # Short integers are sorted in linear time.
    order = np.argsort(batch.cols.astype(np.uint16) if len(target) <= 1 << 16 else batch.cols, kind="stable")
    cols = batch.cols[order]
    add_weighted_rows(target, cols, errors, batch.rows[order], batch.vals[order])
    return cols[_run_bounds(cols)[:-1]]


def featurize(df, text_col: str = "text", dim: int = FEATURE_DIM, max_length: int | None = 512):
    """Add the frozen encoder's vector of each text as ``feature_indices`` and
    ``feature_values`` (sparse, width ``dim``, unit L2 norm; empty for a text
    without tokens).  A narrow Arrow map, no shuffle."""
    with_ids = df.withColumn("_ids", model_ids(text_col, max_length))
    keep = [f for f in with_ids.schema.fields if f.name != "_ids"]
    schema = T.StructType(keep + [
        T.StructField("feature_indices", T.ArrayType(T.IntegerType()), True),
        T.StructField("feature_values", T.ArrayType(T.DoubleType()), True),
    ])
    names = [f.name for f in keep]

    def task(batches):
        for rb in batches:
            feats = bag_of_ids(rb.column("_ids"), dim)
            counts = np.bincount(feats.rows, minlength=feats.n).astype(np.int32)
            offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
            idx = pa.ListArray.from_arrays(offsets, pa.array(feats.cols.astype(np.int32)))
            val = pa.ListArray.from_arrays(offsets, pa.array(feats.vals, type=pa.float64()))
            yield pa.RecordBatch.from_arrays([rb.column(n) for n in names] + [idx, val],
                                             names=names + ["feature_indices", "feature_values"])

    return with_ids.mapInArrow(task, schema)


def featurize_with_encoder(df, make_predict_fn, width: int, length: int = 512, ids_col: str = "input_ids",
                           mask_col: str = "attention_mask", out: str = "features", batch_size: int = 64):
    """Fixed-width vectors from a user's batch encoder.

    ``make_predict_fn()`` runs once per Python worker and returns a function
    from (ids, mask) int arrays of shape (batch, length) to a (batch, width)
    array, as ``pyspark.ml.functions.predict_batch_udf`` expects; every row
    must be padded to ``length`` (see ``pad_ids`` / ``attention_mask``).
    """
    from pyspark.ml.functions import predict_batch_udf

    encode = predict_batch_udf(make_predict_fn, return_type=T.ArrayType(T.FloatType()), batch_size=batch_size,
                               input_tensor_shapes=[[length], [length]])
    return df.withColumn(out, encode(F.col(ids_col), F.col(mask_col)))
