"""Token ids of a corpus as compact files, and back.

Frequent ids get short codes: one Huffman code, made from the counts of all
ids and limited in length, serves the whole corpus.  A folder holds the table
``codes`` (how many bits each id takes; the canonical code follows from that)
and the table ``segments``, whose files hold consecutive documents in
ascending order of their ids.  Every 256 token ids of a segment are a block
whose first bit is noted, so blocks are decoded side by side.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textloom.llm.subwords import token_ids, tokenizer_of
from textloom.session import input_splits, settle

BLOCK = 256


def code_lengths(counts: np.ndarray, most_bits: int = 16) -> np.ndarray:
    """Bits of each symbol's code so that all symbols take the fewest bits in
    total, with none over ``most_bits`` (or what that many symbols need).

    Package-merge: at each level pairs of the cheapest items become one item
    of the next, and a symbol takes a bit for each level where it is chosen.
    """
    n = len(counts)
    if n < 2:
        return np.ones(n, np.int64)
    order = np.argsort(counts, kind="stable")
    leaves = np.asarray(counts, np.int64)[order]
    levels, packages = [], np.zeros(0, np.int64)
    for _ in range(max(most_bits, (n - 1).bit_length())):
        items = np.concatenate([leaves, packages])
        rank = np.argsort(items, kind="stable")
        levels.append(rank < n)
        items = items[rank]
        packages = items[0: len(items) // 2 * 2: 2] + items[1::2]
    lengths, chosen = np.zeros(n, np.int64), 2 * n - 2
    for is_leaf in reversed(levels):
        taken = int(is_leaf[:chosen].sum())
        lengths[:taken] += 1
        chosen = 2 * (chosen - taken)
    out = np.zeros(n, np.int64)
    out[order] = lengths
    return out


class Code:
    """The canonical code of symbols with given numbers of bits: shorter codes
    first, then smaller symbols."""

    def __init__(self, symbols: np.ndarray, bits: np.ndarray):
        order = np.lexsort([symbols, bits])
        symbols, bits = np.asarray(symbols, np.int64)[order], np.asarray(bits, np.int64)[order]
        self.width = int(bits.max(initial=1))
        spans = np.int64(1) << (self.width - bits)  # how many numbers of full width start with each code
        codes = (np.cumsum(spans) - spans) >> (self.width - bits)
        size = int(symbols.max(initial=0)) + 1
        self.code, self.bits = np.zeros(size, np.uint64), np.zeros(size, np.int64)
        self.code[symbols], self.bits[symbols] = codes, bits
        self.symbol_at, self.bits_at = np.zeros(1 << self.width, np.uint32), np.ones(1 << self.width, np.int64)
        self.symbol_at[: spans.sum()], self.bits_at[: spans.sum()] = np.repeat(symbols, spans), np.repeat(bits, spans)

    def encode(self, ids: np.ndarray) -> tuple[bytes, bytes]:
        """The bits of all ids, and the first bit of each block (64-bit numbers)."""
        bits = self.bits[ids]
        at = np.cumsum(bits) - bits
        # Each code within the 64 bits from the start of its 32-bit word; every word has a code that starts in it.
        placed = self.code[ids] << (64 - (at & 31) - bits).astype(np.uint64)
        firsts = np.flatnonzero(np.diff(at >> 5, prepend=-1))
        words = np.zeros(len(firsts) + 1, np.uint64)
        words[:-1] = np.bitwise_or.reduceat(placed, firsts) >> np.uint64(32)
        words[1:] |= placed[np.append(firsts[1:], len(ids)) - 1] & np.uint64(0xFFFFFFFF)
        return words.astype(">u4").tobytes(), at[::BLOCK].astype("<i8").tobytes()

    def decode(self, bits: bytes, offsets: bytes, n: int) -> np.ndarray:
        """The ``n`` ids that ``encode`` was given: the k-th ids of all blocks at once, for each k."""
        at = np.frombuffer(offsets, "<i8").copy()
        words = np.concatenate([np.frombuffer(bits, ">u4"), np.zeros(BLOCK * self.width // 32 + 2)]).astype(np.uint64)
        pairs = words[:-1] << np.uint64(32) | words[1:]
        out = np.zeros((BLOCK, len(at)), np.uint32)
        mask = np.uint64((1 << self.width) - 1)
        for k in range(BLOCK):
            seen = (pairs[at >> 5] >> (64 - self.width - (at & 31)).astype(np.uint64)) & mask
            out[k] = self.symbol_at[seen]
            at += self.bits_at[seen]
        return out.T.reshape(-1)[:n]


def write_token_files(df: DataFrame, path: str, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                      end_id: int = 2) -> None:
    """Encode all texts, each followed by ``end_id``, into a new folder ``path``.

    Null texts count as empty.  Documents are in ascending order of ``id_col``,
    null first; repeated ids stay side by side.
    """
    spark = df.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        vocabulary = spark.sparkContext.broadcast(f.read())  # executors need not have the file
    job = uuid.uuid4().hex
    kind = dict(df.dtypes)[id_col]

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, before = tokenizer_of(vocabulary.value, job), 0
        for batch in batches:
            for first, ids, sizes in token_ids(tokenizer, batch.column(1)):
                ids = np.insert(ids, np.cumsum(sizes), end_id)
                small = ids.astype("<u2") if ids.max() < 1 << 16 else ids.astype("<u4")
                yield _rows([before, batch.column(0).slice(first, len(sizes)), sizes + 1, small.tobytes(), len(ids)],
                            ["before", "docs", "sizes", "ids", "n_ids"])
                before += len(ids)

    parts = max(input_splits(df), int(spark.conf.get("spark.sql.shuffle.partitions")))
    texts = df.select(id_col, text_col).repartitionByRange(parts, id_col).sortWithinPartitions(id_col)
    segments = settle(texts.mapInArrow(
        tokenize, f"before bigint, docs array<{kind}>, sizes array<bigint>, ids binary, n_ids bigint"
    ).withColumn("part", F.spark_partition_id()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids, n in zip(batch.column(0), batch.column(1).to_pylist()):
                own = np.bincount(_numbers(ids, n), minlength=len(total))
                own[: len(total)] += total
                total = own
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["id", "n"])

    # One row per id of the vocabulary.
    counts = segments.select("ids", "n_ids").mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(
        F.sum("n").alias("n")).toPandas().sort_values("id")
    symbols, bits = counts["id"].to_numpy(), code_lengths(counts["n"].to_numpy())
    codes = list(zip(symbols.tolist(), bits.tolist()))
    spark.createDataFrame(codes, "id bigint, bits bigint").coalesce(1).write.parquet(f"{path}/codes")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(symbols, bits)
        for batch in batches:
            for row in range(len(batch)):
                ids, n = batch.column(3)[row], batch.column(4)[row].as_py()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(c).slice(row, 1) for c in (0, 1, 2)]
                    + [pa.array([part], pa.binary()) for part in code.encode(_numbers(ids, n))],
                    names=["start", "docs", "sizes", "bits", "offsets"])

    # Segments know how many ids precede them in their part; one row per part says how many precede the part.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = segments.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    placed = segments.join(F.broadcast(starts), "part").withColumn("start", F.col("start") + F.col("before"))
    placed.select("start", "docs", "sizes", "ids", "n_ids").mapInArrow(
        encode, f"start bigint, docs array<{kind}>, sizes array<bigint>, bits binary, offsets binary"
    ).write.parquet(f"{path}/segments")


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """Per document of a folder: ``id_col``, ``start`` (token ids of all documents
    before it), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit)."""
    codes = spark.read.parquet(f"{path}/codes").toPandas()
    symbols, bits = codes["id"].to_numpy(), codes["bits"].to_numpy()
    segments = spark.read.parquet(f"{path}/segments")
    kind = dict(segments.dtypes)["docs"].removeprefix("array<").removesuffix(">")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(symbols, bits)
        for batch in batches:
            for row in range(len(batch)):
                start, docs, sizes, data, offsets = (batch.column(c)[row] for c in range(5))
                sizes = sizes.values.to_numpy()
                stops = np.cumsum(sizes)
                ids = code.decode(data.as_py(), offsets.as_py(), int(stops[-1])).astype("<u4")
                edges = pa.py_buffer(np.concatenate([[0], 4 * stops]).astype(np.int64))
                texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sizes), [None, edges, pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [docs.values, pa.array(start.as_py() + stops - sizes), pa.array(sizes), texts.cast(pa.binary())],
                    names=[id_col, "start", "n_tokens", "ids"])

    return segments.mapInArrow(decode, f"{id_col} {kind}, start bigint, n_tokens bigint, ids binary")


def _rows(values: list, names: list[str]) -> pa.RecordBatch:
    """One row; arrays become lists."""
    as_list = lambda v: pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v)
    columns = [as_list(v if isinstance(v, pa.Array) else pa.array(v)) if isinstance(v, (pa.Array, np.ndarray)) else pa.array([v])
               for v in values]
    return pa.RecordBatch.from_arrays(columns, names=names)


def _numbers(ids: pa.Scalar, n: int) -> np.ndarray:
    """The stored ids, of two or four bytes each."""
    data = ids.as_buffer()
    return np.frombuffer(data, "<u2" if len(data) == 2 * n else "<u4").astype(np.int64)
