"""Collocations: phrases whose words stand together more often than chance has it.

Phrases are counted as in a suffix tree that ends after a few words and never
exists as a whole.  Two passes over the texts count words, then pairs of
frequent words by a short hash.  The pairs are the prefixes by which the tree
is cut: they are dealt to groups that hold a bounded number of suffixes.  A
third pass sends each suffix that starts with a frequent pair to its prefix's
group, where the sorted suffixes are the leaves of a subtree, and the count of
a phrase is the total of the leaves below it.

What the passes know of frequent words and pairs is a table of bits of fixed
size: a bit that is not set proves that a word or pair is rare, and a rare one
that shares its hash or bit with others costs room but changes no count.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textloom.session import input_splits, settle

#: Folds A to Z, turns tabs to spaces and every character that ends a piece to a full stop.
_FOLD = bytes.maketrans(bytes(range(65, 91)) + b",;:!?\n\x0b\x0c\r\t", bytes(range(97, 123)) + b"......... ")
_SPREAD = 1_000_003
_BITS = 26
_SLOTS = 1 << (_BITS - 15)
_PAIR_BITS = 40
_PAIR_MASK = (1 << _PAIR_BITS) - 1


def _word_lists(text: bytes, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of a text in order, with a full stop where a piece ends; a
    long text comes in several lists."""
    text = text.translate(_FOLD)
    start = 0
    while start < len(text):
        end = text.find(b" ", start + size)
        end = len(text) if end < 0 else end
        yield text[start:end].replace(b".", b" . ").split()
        start = end


class _Numbers(dict):
    """Numbers of a language's words, given as they come up; 0 for full stops and words known to be rare."""

    def __init__(self, lang: str, table: _Words):
        super().__init__({b".": 0})
        self.lang, self.table, self.start = lang, table, zlib.crc32(lang.encode() + b" ")

    def __missing__(self, word: bytes) -> int:
        table, code = self.table, zlib.crc32(word, self.start)
        number = 0
        if table.frequent is None or _has(table.frequent, code):
            number = len(table.words)
            table.words.append(word)
            table.langs.append(self.lang)
            table.codes.append(code)
        self[word] = number
        table.known += 1
        return number


class _Words:
    """Numbered words of all languages; number 0 stands for none."""

    def __init__(self, frequent: np.ndarray | None):
        self.frequent, self.known = frequent, 0
        self.words, self.langs, self.codes = [b""], [""], [0]
        self.by_lang: dict[str, _Numbers] = {}

    def of(self, lang: str) -> _Numbers:
        if lang not in self.by_lang:
            self.by_lang[lang] = _Numbers(lang, self)
        return self.by_lang[lang]

    def columns(self, *numbers: np.ndarray) -> list[pa.Array]:
        """The language of the first numbers, then the words of each; 0 gives null."""
        words = pa.array(self.words, pa.binary())
        return [pa.array(self.langs, pa.string()).take(pa.array(numbers[0])),
                *[words.take(pa.array(n, mask=n == 0)) for n in numbers]]


def _has(bits: np.ndarray, codes):
    at = codes & ((1 << _BITS) - 1)
    return (bits[at >> 3] >> (at & 7)) & 1 != 0


def _blocks(batches: Iterator[pa.RecordBatch], frequent: np.ndarray | None, longest: int, block: int = 1 << 21,
            remember: int = 1 << 19) -> Iterator[tuple[_Words, np.ndarray]]:
    """The words of all texts as numbers, 0 between pieces, in blocks that
    overlap by ``longest`` - 1 numbers: phrases start before the overlap."""
    table, over = _Words(frequent), longest - 1
    parts, size = [], 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            for words in _word_lists(text.as_py()):
                parts.append(np.fromiter(map(table.of(lang).__getitem__, words), np.int64, len(words)))
                size += len(words)
                if size > block:
                    numbers = np.concatenate(parts)
                    yield table, numbers
                    rest = numbers[len(numbers) - over:]
                    if table.known > remember:
                        old, table = table, _Words(frequent)
                        rest = np.array([table.of(old.langs[i])[old.words[i]] if i else 0 for i in rest], np.int64)
                    parts, size = [rest], over
            parts.append(np.zeros(1, np.int64))
    if parts:
        yield table, np.concatenate([*parts, np.zeros(over, np.int64)])


def _count(texts: DataFrame, schema: str, rows_of: Callable, frequent: np.ndarray | None, longest: int) -> DataFrame:
    """``rows_of`` applied to each block of words."""
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, numbers in _blocks(batches, shared.value, longest):
            arrays = rows_of(table, numbers)
            for low in range(0, len(arrays[0]), 1 << 16):
                yield pa.RecordBatch.from_arrays([a.slice(low, 1 << 16) for a in arrays], names=names)

    names = [column.split()[0] for column in schema.split(", ")]
    return texts.mapInArrow(count, schema)


def _word_rows(table: _Words, numbers: np.ndarray) -> list[pa.Array]:
    """Counts of words, and of all words of a language under a null word."""
    counts = np.bincount(numbers, minlength=len(table.words))
    counts[0] = 0
    seen = np.flatnonzero(counts)
    lang, word = table.columns(seen)
    totals = pa.table([lang, pa.array(counts[seen])], ["lang", "n"]).group_by("lang").aggregate([("n", "sum")])
    return [pa.concat_arrays([lang, totals["lang"].combine_chunks()]),
            pa.concat_arrays([word, pa.nulls(len(totals), pa.binary())]),
            pa.concat_arrays([pa.array(counts[seen]), totals["n_sum"].combine_chunks()])]


def _pair_rows(n_parts: int) -> Callable:
    """Counts of pairs by their codes, packed for the tasks that add them up."""

    def rows(table: _Words, numbers: np.ndarray) -> list[pa.Array]:
        codes = np.array(table.codes)[numbers]
        both = (numbers[:-1] > 0) & (numbers[1:] > 0)
        pairs, counts = np.unique((codes[:-1] * _SPREAD + codes[1:])[both] & _PAIR_MASK, return_counts=True)
        edges = np.searchsorted(pairs * n_parts >> _PAIR_BITS, np.arange(n_parts + 1))
        used = np.flatnonzero(np.diff(edges))
        return [pa.array(used.astype(np.int32)),
                pa.array([_packed(pairs[edges[p]: edges[p + 1]], counts[edges[p]: edges[p + 1]]) for p in used], pa.binary())]

    return rows


def _packed(codes: np.ndarray, counts: np.ndarray) -> bytes:
    """Steps between ascending codes, then counts: first the lowest byte of
    all numbers, then the next, so that the shuffle compresses the zeros."""
    return np.concatenate([np.diff(codes, prepend=0), counts]).astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    steps, counts = np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<i8").reshape(2, -1)
    return np.cumsum(steps), counts


def _add_pairs(least: int) -> Callable:
    """Codes of a part of all pairs that occur ``least`` times or more."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [_unpacked(data.as_py()) for batch in batches for data in batch.column(1)]
        if parts:
            codes, which = np.unique(np.concatenate([c for c, _ in parts]), return_inverse=True)
            counts = np.bincount(which, np.concatenate([n for _, n in parts])).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(codes[counts >= least]), pa.array(counts[counts >= least])], names=["code", "n"])

    return add


def _suffix_rows(longest: int, pairs: np.ndarray, first_group: np.ndarray, n_groups: np.ndarray) -> Callable:
    """Counts of the suffixes of two words or more, each cut where a pair is known to be rare."""

    def rows(table: _Words, numbers: np.ndarray) -> list[pa.Array]:
        codes = np.array(table.codes)[numbers]
        pair = codes[:-1] * _SPREAD + codes[1:]
        goes_on = (numbers[:-1] > 0) & (numbers[1:] > 0) & _has(pairs, pair)
        starts = np.flatnonzero(goes_on[: len(numbers) - longest + 1])
        going, path, words = np.ones(len(starts), bool), numbers[starts], [numbers[starts]]
        for k in range(1, longest):
            going = going & goes_on[starts + k - 1]
            words.append(np.where(going, numbers[starts + k], 0))
            # The number of each distinct path so far stands for all its words.
            path = np.unique(path << 32 | words[-1], return_inverse=True)[1]
        _, one, counts = np.unique(path, return_index=True, return_counts=True)
        slot = (pair[starts[one]] & ((1 << _BITS) - 1)) >> 15
        group = first_group[slot] + codes[starts[one] + 2] % n_groups[slot]
        return [pa.array(group.astype(np.int32)), *table.columns(*[w[one] for w in words]), pa.array(counts)]

    return rows


def _bits(rows: DataFrame, code: Column) -> np.ndarray:
    """A table of 2**26 bits, those of the codes of ``rows`` set."""
    at = code.bitwiseAND(F.lit((1 << _BITS) - 1))
    parts = rows.groupBy(F.shiftright(at, 15).alias("part")).agg(
        F.bitmap_construct_agg(at.bitwiseAND(F.lit((1 << 15) - 1))).alias("bits"))
    out = np.zeros((_SLOTS, 1 << 12), np.uint8)
    for part, bits in parts.collect():  # at most 2048 rows of 4 KB
        out[part] = np.frombuffer(bits, np.uint8)
    return out.reshape(-1)


def _code(word: str) -> Column:
    return F.crc32(F.concat(F.col("lang").cast("binary"), F.lit(b" "), word))


def _deal(loads: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, int]:
    """First group and number of groups of each slot of prefixes, and all groups.

    Neighbouring slots share a group up to ``most`` suffixes.  A slot with more
    has groups of its own, among which the third word chooses.
    """
    first, groups = np.zeros(len(loads), np.int64), np.maximum(1, -(-loads // most))
    group = filled = 0
    for slot, load in enumerate(loads.tolist()):
        if filled and filled + load > most:
            group, filled = group + 1, 0
        first[slot] = group
        filled += load
        if load > most:
            group, filled = group + int(groups[slot]), 0
    return first, groups, group + 1


def _subtrees(longest: int, least: int) -> Callable:
    """Phrases of two words or more from sorted suffixes, as they stream by.

    A pair may have suffixes in several groups, so all its totals are given.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path: list = [None] * (longest + 1)  # language, then words
        totals = [0] * (longest + 1)
        found: list[tuple] = []

        def close(depth: int) -> None:
            """End the nodes below ``depth``: their leaves also count for the nodes above."""
            for at in range(longest, depth, -1):
                if at > 1 and path[at] is not None and (totals[at] >= least or at == 2 and totals[at]):
                    found.append((path[0], b" ".join(path[1: at + 1]), at, totals[at]))
                totals[at - 1] += totals[at]
                totals[at] = 0

        def rows() -> pa.RecordBatch:
            columns = list(zip(*found)) or [()] * 4
            found.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=names)

        kinds, names = [pa.string(), pa.binary(), pa.int32(), pa.int64()], ["lang", "phrase", "size", "f"]
        for batch in batches:
            for *leaf, n in zip(*[c.to_pylist() for c in batch.columns]):
                same = 0
                while same <= longest and leaf[same] == path[same]:
                    same += 1
                if same <= longest:
                    close(max(same - 1, 0))
                    path = leaf
                totals[longest] += n
            yield rows()
        close(0)
        yield rows()

    return build


def count_phrases(df: DataFrame, least: int = 100, longest: int = 5, text_col: str = "text", lang_col: str = "lang",
                  group_suffixes: int = 1 << 22) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words that occur ``least`` times or
    more in a language (``lang``, ``phrase``, ``size``, ``f``), and the number
    of words of each language (``lang``, ``n``).

    Words are runs of characters other than space and tab, with A to Z folded;
    a phrase never spans one of ``.,;:!?`` or a line break.  Occurrences may
    overlap.  A null text has no words, a null language is ``und``; repeated
    rows count again.
    """
    if longest < 3:
        raise ValueError("longest must be 3 or more")
    spark = df.sparkSession
    texts = df.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                      F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text"))

    counted = _count(texts, "lang string, word binary, n bigint", _word_rows, None, 1)
    words = settle(counted.groupBy("lang", "word").agg(F.sum("n").alias("n")).where(
        F.col("word").isNull() | (F.col("n") >= least)))
    frequent = _bits(words.where("word IS NOT NULL"), _code("word"))

    width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_parts = max(width, input_splits(df))
    counted = _count(texts, "part int, pairs binary", _pair_rows(n_parts), frequent, 2)
    pairs = settle(counted.repartitionById(n_parts, "part").mapInArrow(_add_pairs(least), "code bigint, n bigint"))
    slot = F.shiftright(F.col("code").bitwiseAND(F.lit((1 << _BITS) - 1)), 15)
    loads = np.zeros(_SLOTS, np.int64)
    for at, load in pairs.groupBy(slot).agg(F.sum("n")).collect():  # at most 2048 rows
        loads[at] = load
    first_group, n_groups, all_groups = _deal(loads, max(1, min(group_suffixes, int(loads.sum()) // width)))

    leaf = ["lang", *[f"w{k + 1}" for k in range(longest)]]
    schema = "group int, lang string, " + ", ".join(f"{w} binary" for w in leaf[1:]) + ", n bigint"
    suffixes = _count(texts, schema, _suffix_rows(longest, _bits(pairs, F.col("code")), first_group, n_groups), frequent, longest)
    longer = suffixes.repartitionById(all_groups, "group").drop("group").sortWithinPartitions(*leaf).mapInArrow(
        _subtrees(longest, least), "lang string, phrase binary, size int, f bigint")

    text = lambda c: c.cast("string").alias("phrase")
    phrases = words.where("word IS NOT NULL").select("lang", text(F.col("word")), F.lit(1).alias("size"), F.col("n").alias("f"))
    longer = longer.groupBy("lang", "phrase", "size").agg(F.sum("f").alias("f")).where(F.col("f") >= least)
    phrases = phrases.unionByName(longer.select("lang", text(F.col("phrase")), "size", "f"))
    return settle(phrases), words.where("word IS NULL").select("lang", "n")


def collocations(df: DataFrame, least: int = 100, longest: int = 5, top: int = 2000, text_col: str = "text",
                 lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur
    than their two parts would by chance.

    A phrase of ``a`` occurrences, cut into parts that occur ``l`` and ``r``
    times among ``n`` words, scores floor(1000 a n / (l r)); its weakest cut
    counts, the first on ties.  A phrase that only ever occurs inside a longer
    one is left out.  Phrases rank by score, then count, then text.
    """
    phrases, sizes = count_phrases(df, least, longest, text_col, lang_col)
    long = phrases.where("size > 1").join(sizes, "lang").withColumnRenamed("f", "a").withColumn("words", F.split("phrase", " "))
    joined = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    # A phrase is as frequent as a longer one around it only if one more word before or after it is, too.
    around = long.where("size > 2").select("lang", "a", F.explode(F.array(
        joined(F.lit(1), F.col("size") - 1), joined(F.lit(2), F.col("size") - 1))).alias("phrase"))
    around = around.groupBy("lang", "phrase").agg(F.max("a").alias("most"))
    kept = long.join(around, ["lang", "phrase"], "left").where("most IS NULL OR most < a").drop("most")

    cuts = kept.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "n", "k", joined(F.lit(1), F.col("k")).alias("first"),
                       joined(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"))
    part = lambda name, f: phrases.select("lang", F.col("phrase").alias(name), F.col("f").alias(f))
    cuts = cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
    score = F.expr("(1000 * CAST(a AS DECIMAL(16,0)) * CAST(n AS DECIMAL(16,0)))"
                   " DIV (CAST(l AS DECIMAL(18,0)) * CAST(r AS DECIMAL(18,0)))")
    weakest = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return weakest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
