"""Words of texts, as column expressions and as numpy arrays over Arrow batches.

A word is a run of characters other than the space and the controls tab to
carriage return.  A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"


def without(text: Column, chars: str) -> Column:
    """``text`` less every character in ``chars``."""
    for c in chars:
        text = F.replace(text, F.lit(c))
    return text


def split_words(text: Column) -> Column:
    """The words of a text in order; an empty array for null or blank texts."""
    text = F.coalesce(text, F.lit(""))
    for c in SPACES[1:]:
        text = F.replace(text, F.lit(c), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def count_words(text: Column) -> Column:
    return F.size(split_words(text)).cast("bigint")


_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[ord(c) for c in SPACES]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd base modulo 2**64, and their inverses."""
    global _powers, _inverses
    if len(_powers) < n:
        steps = np.full(max(n, 1 << 20), _BASE, np.uint64)
        steps[0] = 1
        _powers = np.multiply.accumulate(steps)
        steps[1:] = pow(_BASE, -1, 1 << 64)
        _inverses = np.multiply.accumulate(steps)
    return _powers, _inverses


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


@dataclass
class TextChunk:
    """UTF-8 bytes of consecutive rows: row ``first + i`` is
    ``data[offsets[i]:offsets[i + 1]]``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def lower(self) -> np.ndarray:
        """The bytes with the letters A to Z folded."""
        return _LOWER[self.data]

    def words(self, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """Row (within the chunk) and 64-bit hash of every word in order;
        ``lower`` folds the letters A to Z."""
        data = self.lower() if lower else self.data
        inside = ~_IS_SPACE[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[self.offsets] = True
        before = np.concatenate([[False], inside])
        starts = np.flatnonzero(inside & (~before[:-1] | edge[:-1]))
        after = np.concatenate([inside, [False]])
        ends = np.flatnonzero(inside & (~after[1:] | edge[1:])) + 1
        powers, inverses = _power_tables(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODES[data] * powers[: len(data)], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * inverses[starts])
        return np.searchsorted(self.offsets, starts, "right") - 1, hashes


def text_chunks(texts: pa.Array, size: int = 1 << 20) -> Iterator[TextChunk]:
    """Whole texts in chunks of about ``size`` bytes; a longer text is a chunk
    of its own.  Null texts are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int64)[texts.offset: texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, int)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        part = offsets[first: last + 1]
        yield TextChunk(first, data[part[0]: part[-1]], part - part[0])
        first = last
