"""Scoring texts with an n-gram model kept in a log-frequency Bloom filter.

Counts of words and word pairs are rounded to levels that grow by half.  The
filter holds a pair once for each level up to its own, so its count is read
back by asking for one level after another until the answer is no.  A pair's
probability is mixed with that of the word alone; how much the pair counts
depends on whether the pair before it was known, which tells copied passages
from chance meetings.

The filter is as large as the corpus asks and never in one place: it is cut
into parts by hash.  Texts are dealt into blocks, each block sends its distinct
words and pairs to their parts, and the parts send the counts back.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textloom.llm.words import mix, text_chunks
from textloom.session import settle

_STEP = 1.5
_LEVELS = 100
_PROBES = 4
_BITS_PER_ENTRY = 10
_END = np.uint64(0x5EED0FE4D)  # the token after each text's last word
_PAIR = np.uint64(0x9E3779B97F4A7C15)
_SHARES = np.array([0.001, 0.01, 0.03, 0.1, 0.2, 0.35, 0.5, 0.65, 0.8, 0.9, 0.97, 0.995])
_BLOCK_BYTES = 16 << 20
_CHUNK_TOKENS = 1 << 20
_KEY_BYTES = 6
_COUNT_BYTES = 5


def levels_of(counts: np.ndarray) -> np.ndarray:
    """0 for none, 1 for a count of one, and one more for each growth by half; counts to four stay apart."""
    levels = 1 + np.floor(np.log(np.maximum(counts, 1)) / np.log(_STEP) + 1e-9)
    return np.where(counts > 0, np.minimum(_LEVELS - 1, levels), 0).astype(np.uint8)


def tokens(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Chunks of (first row, row in the chunk, word hash), each text closed by an end token."""
    for chunk in text_chunks(texts):
        rows, hashes = chunk.words()
        n = len(chunk.offsets) - 1
        order = np.argsort(np.concatenate([rows, np.arange(n)]), kind="stable")
        yield chunk.first, np.concatenate([rows, np.arange(n)])[order], np.concatenate([hashes, np.full(n, _END)])[order]


def pairs(rows: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The token before each one (the end token at the start of a text), and the hash of both."""
    before = np.concatenate([[_END], words[:-1]])
    before[np.flatnonzero(np.diff(rows, prepend=-1))] = _END
    return before, mix(before * _PAIR + words)


def _grams(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The row and hash of every token, and the hash of the pair that it ends."""
    rows, words, both = zip(*((first + rows, words, pairs(rows, words)[1]) for first, rows, words in tokens(texts)))
    return np.concatenate(rows), np.concatenate(words), np.concatenate(both)


def _pack(numbers: np.ndarray, width: int) -> bytes:
    """The low ``width`` bytes of each number, those of equal rank together:
    small numbers then take little room once compressed."""
    return numbers.astype(np.uint64).view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _unpack(data: bytes, width: int) -> np.ndarray:
    ranks = np.frombuffer(data, np.uint8).reshape(width, -1)
    numbers = np.zeros((ranks.shape[1], 8), np.uint8)
    numbers[:, :width] = ranks.T
    return numbers.view(np.uint64).ravel()


def _ask(n_parts: int):
    """The distinct words (gram 1) and pairs (gram 2) of a block, and how often
    its training texts hold them; one row per part and gram.

    Parts are ranges of hashes, at least 512.  A key is sent as its distance from
    the one before it in its part, and keeps 57 bits of its hash.
    """

    def ask(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        rows, *grams = _grams(table.column("text"))
        learn = table.column("learn").to_numpy()[rows]
        sent = []
        for gram, own in enumerate(grams, 1):
            keys, place = np.unique(own, return_inverse=True)
            counts = np.bincount(place, learn, len(keys))
            part = ((keys >> np.uint64(32)) * np.uint64(n_parts)) >> np.uint64(32)
            edges = np.searchsorted(part, np.arange(n_parts + 1, dtype=np.uint64))
            full = np.flatnonzero(np.diff(edges))
            lowest = ((part << np.uint64(32)) + np.uint64(n_parts - 1)) // np.uint64(n_parts) << np.uint64(32)
            within = (keys - lowest) >> np.uint64(7)
            steps = np.diff(within, prepend=np.uint64(0))
            steps[edges[full]] = within[edges[full]]
            sent.append(pa.table({
                "block": pa.array(np.full(len(full), key[0].as_py(), np.int64)), "part": pa.array(full.astype(np.int64)),
                "gram": pa.array(np.full(len(full), gram, np.int32)),
                "keys": pa.array([_pack(steps[edges[p]: edges[p + 1]], _KEY_BYTES) for p in full], pa.binary()),
                "counts": pa.array([_pack(counts[edges[p]: edges[p + 1]], _COUNT_BYTES) for p in full], pa.binary())}))
        return pa.concat_tables(sent)

    return ask


@dataclass
class LevelFilter:
    """One part of the filter: each key is in it once for every level up to its own."""

    bits: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, levels: np.ndarray) -> LevelFilter:
        made = cls(np.zeros(max(64, int(levels.sum(dtype=np.int64)) * _BITS_PER_ENTRY), bool))
        for level in range(1, int(levels.max(initial=0)) + 1):
            for at in made._positions(keys[levels >= level], level):
                made.bits[at] = True
        return made

    def _positions(self, keys: np.ndarray, level: int) -> Iterator[np.ndarray]:
        h = mix(keys + np.uint64(level * 0xD1342543DE82EF95 & (1 << 64) - 1))
        step = (h >> np.uint64(33)) | np.uint64(1)
        for k in range(_PROBES):
            yield (h + np.uint64(k) * step) % np.uint64(len(self.bits))

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """The level of each key, 0 where the first one is missing."""
        level, asked = np.zeros(len(keys), np.uint8), np.arange(len(keys))
        for k in range(1, _LEVELS):
            found = np.ones(len(asked), bool)
            for at in self._positions(keys[asked], k):
                found &= self.bits[at]
            asked = asked[found]
            if not len(asked):
                break
            level[asked] = k
        return level


_SUMS = pa.list_(pa.struct([("gram", pa.int32()), ("level", pa.int32()), ("number", pa.int64()), ("total", pa.int64())]))
_SUMS_SQL = "array<struct<gram:int,level:int,number:bigint,total:bigint>>"


def _answer(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """Add up the counts of one part and send each block those it asked for:
    exact ones of words, levels read from the filter of pairs.  One more row,
    of a block without texts, has the number and total count of keys by level."""
    part, gram = (k.as_py() for k in key)
    sent = [np.cumsum(_unpack(x, _KEY_BYTES)) for x in table.column("keys").to_pylist()]
    keys, place = np.unique(np.concatenate(sent), return_inverse=True)
    counts = np.concatenate([_unpack(x, _COUNT_BYTES) for x in table.column("counts").to_pylist()])
    counts = np.bincount(place, counts, len(keys)).astype(np.int64)
    levels = levels_of(counts)
    answers = (counts if gram == 1 else LevelFilter.of(keys, levels).levels(keys))[place]
    width = _COUNT_BYTES if gram == 1 else 1
    ends = np.cumsum([0, *(len(k) for k in sent)])
    number, total = np.bincount(levels), np.bincount(levels, counts)
    sums = [{"gram": gram, "level": k, "number": int(number[k]), "total": int(total[k])} for k in range(1, len(number)) if number[k]]
    n = len(sent) + 1
    return pa.table({
        "block": pa.array([*table.column("block").to_pylist(), -1 - part], pa.int64()),
        "part": pa.array(np.full(n, part, np.int64)), "gram": pa.array(np.full(n, gram, np.int32)),
        "answers": pa.array([*(_pack(answers[a:b], width) for a, b in zip(ends, ends[1:])), b""], pa.binary()),
        "sums": pa.array([*[None] * (n - 1), sums], _SUMS)})


def _read_back(texts: pa.Table, answers: pa.Table) -> pa.Table:
    """The texts of one block with the level of every token and pair in them."""
    n, m = texts.num_rows, 0 if texts.num_rows else answers.num_rows
    columns = {"id": texts.column("id"), "learn": texts.column("learn")}
    if n:
        rows, *grams = _grams(texts.column("text"))
        answers = answers.sort_by("part")
        got = []
        for gram, (own, width) in enumerate(zip(grams, (_COUNT_BYTES, 1)), 1):
            sent = answers.filter(pc.equal(answers.column("gram"), gram)).column("answers").to_pylist()
            got.append(np.concatenate([_unpack(x, width) for x in sent])[np.unique(own, return_inverse=True)[1]])
        sizes = np.bincount(rows, minlength=n)
        ends = pa.py_buffer(np.concatenate([[0], sizes.cumsum()]).astype(np.int64))
        levels = [pa.Array.from_buffers(pa.large_binary(), n, [None, ends, pa.py_buffer(x)]).cast(pa.binary())
                  for x in (levels_of(got[0]), got[1].astype(np.uint8))]
        columns |= {"n_tokens": pa.array(sizes.astype(np.int64)),
                    "n_known": pa.array(np.bincount(rows, got[0] > 0, n).astype(np.int64)),
                    "base": pa.array(np.bincount(rows, np.log10(got[0] + 0.1), n)),
                    "words": levels[0], "pairs": levels[1], "sums": pa.nulls(n, _SUMS)}
        return pa.table(columns)
    return pa.table({"id": pa.nulls(m, texts.schema.field("id").type), "learn": pa.nulls(m, pa.bool_()),
                     "n_tokens": pa.nulls(m, pa.int64()), "n_known": pa.nulls(m, pa.int64()), "base": pa.nulls(m, pa.float64()),
                     "words": pa.nulls(m, pa.binary()), "pairs": pa.nulls(m, pa.binary()), "sums": answers.column("sums")})


def _level_chunks(sizes: pa.Array, words: pa.Array, both: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The number of tokens of each text, and the levels of words and pairs, for about
    ``_CHUNK_TOKENS`` tokens at a time."""
    sizes = sizes.to_numpy()
    ends, first = np.cumsum([0, *sizes]), 0
    while first < len(sizes):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + _CHUNK_TOKENS, "right")) - 1)
        yield sizes[first:last], *(np.frombuffer(b"".join(x[first:last].to_pylist()), np.uint8) for x in (words, both))
        first = last


@dataclass
class NgramModel:
    """``means`` has the mean count of each level, for words and for pairs, so
    that the counts read back add up to those put in."""

    means: np.ndarray
    total: int
    distinct: int
    shares: np.ndarray

    def _parts(self, sizes: np.ndarray, words: np.ndarray, both: np.ndarray, own: int = 0):
        """For each token: its probability alone, its share among what follows
        the token before, and the state that sets how the two are mixed.
        ``own`` is taken off the counts, to score a text the model has seen."""
        count, pair = np.maximum(self.means[0][words] - own, 0), np.maximum(self.means[1][both] - own, 0)
        alone = (count + 0.1) / (self.total - own + 0.1 * (self.distinct + 1))
        ends = np.cumsum(sizes)
        context = np.concatenate([[0.0], count[:-1]])
        context[ends - sizes] = count[ends - 1]  # a text starts after an end token
        following = np.minimum(pair / np.maximum(context, 1), 1)
        known = np.concatenate([[0.0], (pair / np.maximum(context, 1e-9))[:-1]])  # how sure the last pair was
        known[ends - sizes] = 0
        state = np.digitize(known, [1e-9, 0.01, 0.2]) * 4 + np.digitize(context, [2, 8, 100])
        return alone, following, state

    def tune(self, sizes: np.ndarray, words: np.ndarray, both: np.ndarray) -> np.ndarray:
        """Log likelihood by state and share of the pair, each text left out of its own counts."""
        alone, following, state = self._parts(sizes, words, both, own=1)
        return np.stack([np.bincount(state, np.log(s * following + (1 - s) * alone), 16) for s in _SHARES], 1)

    def log10(self, sizes: np.ndarray, words: np.ndarray, both: np.ndarray) -> np.ndarray:
        alone, following, state = self._parts(sizes, words, both)
        share = self.shares[state]
        return np.add.reduceat(np.log10(share * following + (1 - share) * alone), np.cumsum(sizes) - sizes)


def score_texts(df: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text",
                max_frequent: int | None = None) -> DataFrame:
    """Score every text with a model of those where ``learn_from`` holds.

    Returns ``id_col``, ``learned_from``, ``n_tokens``, ``n_known`` (tokens seen
    in training), ``train_tokens``, ``base_score`` (from exact word counts) and
    ``score`` (from the model), both log10 probabilities of the whole text and
    its end token.  Null texts are empty.

    The model holds every word and pair of the training texts, at any size of
    the corpus, and all training texts set how pairs and words are mixed.
    ``max_frequent`` has no effect and is accepted for older calls.
    """
    texts = df.select(F.col(text_col).alias("text"), F.col(id_col).alias("id"), F.coalesce(learn_from, F.lit(False)).alias("learn"))
    n = max(512, (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // _BLOCK_BYTES)
    # Blocks follow from the rows alone: a text meets its answers however often it is read.
    dealt = texts.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(n)))
    answers = dealt.groupBy("block").applyInArrow(
        _ask(n), "block bigint, part bigint, gram int, keys binary, counts binary").groupBy("part", "gram").applyInArrow(
        _answer, f"block bigint, part bigint, gram int, answers binary, sums {_SUMS_SQL}")
    levelled = settle(dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _read_back, f"id {dict(texts.dtypes)['id']}, learn boolean, n_tokens bigint, n_known bigint, base double, "
        f"words binary, pairs binary, sums {_SUMS_SQL}"))
    means, distinct, total = np.zeros((2, _LEVELS)), 0, 0
    for r in levelled.select(F.inline("sums")).groupBy("gram", "level").agg(F.sum("number").alias("n"), F.sum("total").alias("sum")).collect():
        means[r["gram"] - 1, r["level"]] = r["sum"] / r["n"]
        if r["gram"] == 1:
            distinct, total = distinct + r["n"], total + r["sum"]
    model = NgramModel(means, total, distinct, np.zeros(16))
    scored = levelled.where("sums IS NULL").drop("sums")

    def tune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain = np.zeros((16, len(_SHARES)))
        for batch in batches:
            for levels in _level_chunks(*batch.columns):
                gain += model.tune(*levels)
        state, share = np.indices(gain.shape)
        yield pa.RecordBatch.from_arrays([pa.array(state.ravel()), pa.array(share.ravel()), pa.array(gain.ravel())],
                                         names=["state", "share", "gain"])

    learned = scored.where("learn").select("n_tokens", "words", "pairs")
    gains = np.zeros((16, len(_SHARES)))
    for r in learned.mapInArrow(tune, "state bigint, share bigint, gain double").groupBy("state", "share").sum("gain").collect():
        gains[r[0], r[1]] = r[2]
    tuned = NgramModel(means, total, distinct, _SHARES[gains.argmax(1)])
    unit = float(np.log10(total + 0.1 * (distinct + 1)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [tuned.log10(*levels) for levels in _level_chunks(*(batch.column(c) for c in ("n_tokens", "words", "pairs")))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(np.concatenate([*scores, np.zeros(0)]))],
                                             names=["id", "learn", "n_tokens", "n_known", "base", "score"])

    return scored.mapInArrow(
        score, f"id {dict(texts.dtypes)['id']}, learn boolean, n_tokens bigint, n_known bigint, base double, score double"
    ).select(F.col("id").alias(id_col), F.col("learn").alias("learned_from"), "n_tokens", "n_known",
             F.lit(total).cast("bigint").alias("train_tokens"), (F.col("base") - F.col("n_tokens") * F.lit(unit)).alias("base_score"), "score")
