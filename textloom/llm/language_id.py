"""Language identification by naive Bayes over hashed character n-grams.

A text is the counts of its n-grams of one to four characters, hashed to a
fixed number of buckets.  Training adds up these counts for each language over
all labelled texts; scoring looks the n-grams up in the matrix of log
probabilities, which has one fixed-width row for each language.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textloom.llm.words import TextChunk, text_chunks
from textloom.session import input_splits

BUCKETS = 1 << 16
ORDERS = (1, 2, 3, 4)
_LETTER = regex.compile(r"\p{L}")
UNKNOWN = "und"


def characters(chunk: TextChunk) -> tuple[np.ndarray, np.ndarray]:
    """The row and a number of each character of a chunk: its UTF-8 bytes, the
    letters A to Z folded."""
    data = chunk.lower()
    first = (data & 0xC0) != 0x80
    first[chunk.offsets[:-1][np.diff(chunk.offsets) > 0]] = True  # no character goes on from one text to the next
    upto = np.concatenate([[0], np.cumsum(first)])[chunk.offsets]
    rows = np.repeat(np.arange(len(chunk.offsets) - 1), np.diff(upto))
    starts = np.flatnonzero(first)
    codes = data[starts].astype(np.uint32)
    sizes = np.diff(starts, append=len(data))
    for k in range(1, 4):
        longer = np.flatnonzero(sizes > k)
        codes[longer] |= data[starts[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    return rows, codes


def ngram_buckets(chunk: TextChunk) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length: the row and the bucket of every n-gram that
    lies within one text."""
    rows, codes = characters(chunk)
    packed = codes
    for n in ORDERS:
        if n > len(codes):
            return
        if n > 1:
            packed = packed[:-1] * np.uint32(0x01000193) + codes[n - 1:]
        inside = rows[: len(packed)] == rows[n - 1:]
        hashed = (packed ^ (packed >> np.uint32(15)) ^ np.uint32(n * 0x9E3779B1 & 0xFFFFFFFF)) * np.uint32(0x85EBCA6B)
        yield rows[: len(packed)][inside], (hashed >> np.uint32(16))[inside]


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row of bucket counts for each language that a task has seen."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.array(batch.column(1).to_pylist(), object)
        for lang in sorted(set(langs)):
            own = sums.setdefault(lang, np.zeros(BUCKETS, np.int64))
            for chunk in text_chunks(batch.column(0).filter(pa.array(langs == lang))):
                for _, buckets in ngram_buckets(chunk):
                    own += np.bincount(buckets, minlength=BUCKETS)
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(sums), pa.string()), pa.array([x.tobytes() for x in sums.values()], pa.binary())],
        names=["lang", "counts"])


def _add(key, table):
    total = np.zeros(BUCKETS, np.int64)
    for blob in table.column("counts"):
        total += np.frombuffer(blob.as_py(), np.int64)
    return pa.table({"lang": pa.array([key[0].as_py()]), "counts": pa.array([total.tobytes()], pa.binary())})


@dataclass
class LanguageModel:
    """Languages in order, and the log probability of each bucket by language."""

    languages: list[str]
    log_probs: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[list[str], list[float]]:
        """Language and posterior probability of each text; ``und`` and 0 where
        there is no letter."""
        if not self.languages:
            return [UNKNOWN] * len(texts), [0.0] * len(texts)
        total = np.zeros((len(texts), len(self.languages)))
        for chunk in text_chunks(texts):
            for rows, buckets in ngram_buckets(chunk):
                n = len(chunk.offsets) - 1
                for k in range(len(self.languages)):
                    total[chunk.first: chunk.first + n, k] += np.bincount(rows, self.log_probs[k][buckets], n)
        best = total.argmax(1)
        share = 1 / np.exp(total - total.max(1, keepdims=True)).sum(1)
        known = [t is not None and _LETTER.search(t) is not None for t in texts.to_pylist()]
        return ([self.languages[b] if k else UNKNOWN for b, k in zip(best, known)],
                [float(s) if k else 0.0 for s, k in zip(share, known)])


def train(df: DataFrame, text_col: str = "text", lang_col: str = "lang", max_languages: int = 500,
          smoothing: float = 0.5) -> LanguageModel:
    """Learn from every row with a text and a language.

    Only one row of counts per language reaches this process, and no more than
    ``max_languages`` are accepted, which bounds the matrix.  A model of no
    rows knows no language.
    """
    rows = df.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(text_col, lang_col)
    # Sums of sums, so that no task meets the counts of all others: both steps add up about the root of their number.
    parts = max(16, math.isqrt(input_splits(df)))
    sums = rows.mapInArrow(_counts, "lang string, counts binary").withColumn(
        "part", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(parts)))
    sums = sums.groupBy("lang", "part").applyInArrow(_add, "lang string, counts binary")
    found = sums.groupBy("lang").applyInArrow(_add, "lang string, counts binary").limit(max_languages + 1).collect()
    if len(found) > max_languages:
        raise ValueError(f"more than {max_languages} languages")
    found.sort(key=lambda r: r["lang"])
    counts = np.array([np.frombuffer(r["counts"], np.int64) for r in found]).reshape(-1, BUCKETS) + smoothing
    return LanguageModel([r["lang"] for r in found], np.log(counts / counts.sum(1, keepdims=True)))


def predict(df: DataFrame, model: LanguageModel, text_col: str = "text") -> Column:
    """A struct (lang, score) for each text of ``df``."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang:string,score:double>")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            langs, scores = shared.value.predict(texts)
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                             names=["lang", "score"])

    return score(F.col(text_col))
