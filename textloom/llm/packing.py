"""Packing tokenized documents into sequences of bounded length.

Documents longer than a sequence are cut, all others stay whole.  Each group
of pieces is packed best-fit decreasing, and a lower bound from dual-feasible
functions tells whether fewer sequences were possible.  Groups that meet
their bound are done; the others hand the pieces of their emptier sequences
on, which are dealt to new groups and packed again.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textloom.llm.subwords import token_ids, tokenizer_of
from textloom.session import settle


def token_pieces(df: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                 capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Per piece: ``id_col``, ``piece`` (from 0), ``start``, ``length`` and
    ``ids`` (little-endian unsigned 32-bit).

    Each text's ids end with ``end_id``, so null and empty texts are a piece
    of one token.  A document over ``capacity`` is cut so that the first piece
    is the short one and all others are full.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        vocabulary = df.sparkSession.sparkContext.broadcast(f.read())  # executors need not have the file
    job = uuid.uuid4().hex
    kind = dict(df.dtypes)[id_col]
    schema = f"{id_col} {kind}, piece int, start bigint, length bigint, ids binary"

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_of(vocabulary.value, job)
        for batch in batches:
            for first, all_ids, sizes in token_ids(tokenizer, batch.column(1), block=1 << 21):
                stops = np.cumsum(sizes + 1)
                data = np.insert(all_ids, np.cumsum(sizes), end_id).astype("<u4").tobytes()
                rows, pieces, starts, ids = [], [], [], []
                for row, (low, high) in enumerate(zip([0, *stops.tolist()], stops.tolist()), first):
                    edges = [0, *range((high - low - 1) % capacity + 1, high - low + 1, capacity)]
                    for k, (a, b) in enumerate(zip(edges, edges[1:])):
                        rows.append(row)
                        pieces.append(k)
                        starts.append(a)
                        ids.append(data[4 * (low + a): 4 * (low + b)])
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()),
                    pa.array(starts, pa.int64()), pa.array([len(x) // 4 for x in ids], pa.int64()),
                    pa.array(ids, pa.binary())], names=[id_col, "piece", "start", "length", "ids"])

    return df.select(id_col, text_col).mapInArrow(tokenize, schema)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin and offset of each length, and how full each bin is, by best-fit
    decreasing.  Bins with the same room are kept together, and the rooms in
    use as the bits of one number, so each length finds its bin at once."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    rooms: list[list[int]] = [[] for _ in range(capacity + 1)]
    used: list[int] = []
    mask = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fits = mask >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            at = rooms[room].pop()
            if not rooms[room]:
                mask &= ~(1 << room)
        else:
            room, at = capacity, len(used)
            used.append(0)
        bins[i], offsets[i] = at, used[at]
        used[at] += size
        if room > size:
            rooms[room - size].append(at)
            mask |= 1 << (room - size)
    return bins, offsets, np.array(used, np.int64)


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """A number of bins that no packing goes below.

    For each threshold t up to half the capacity, the dual-feasible function
    counts lengths over capacity - t as whole bins, leaves out those under t
    and takes the others as they are.
    """
    counts = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    number, total = np.cumsum(counts), np.cumsum(counts * np.arange(capacity + 1))
    t = np.arange(0, capacity // 2 + 1)
    whole = number[-1] - number[capacity - t]
    between = total[capacity - t] - np.where(t > 0, total[np.maximum(t - 1, 0)], 0)
    return int((whole + -(-between // capacity)).max()) if len(lengths) else 0


def _packer(length_col: str, capacity: int, turn: int, last: bool):
    """Packs one group; rows to be packed again have a null ``sequence_id``."""

    def place(key, table):
        table = table.drop_columns(["_group"])
        lengths = table.column(length_col).to_numpy().astype(np.int64)
        bins, offsets, used = best_fit(lengths, capacity)
        keep = np.ones(len(used), bool)
        if not last:
            keep[np.argmin(used)] = False  # the remainder of every group meets those of others
            if len(used) > fewest_bins(lengths, capacity):
                keep &= used >= 0.995 * capacity
        ids = (np.int64(turn) << 58) + (np.int64(key[0].as_py()) << 24) + bins
        return table.append_column("sequence_id", pa.array(ids, mask=~keep[bins])).append_column(
            "offset", pa.array(offsets))

    return place


def pack(pieces: DataFrame, length_col: str = "length", capacity: int = 1024, group_rows: int = 8192,
         rounds: int = 4) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: sequences of at most
    ``capacity`` tokens, filled without gaps from 0.

    Lengths must be from 1 to ``capacity``.  Every column of ``pieces`` travels
    with its row, so keep token ids out and join them by key.  Columns named
    ``sequence_id`` or ``offset`` are replaced.
    """
    pieces = settle(pieces.drop("sequence_id", "offset"))
    out = T.StructType([*pieces.schema, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    full = F.col(length_col) == capacity
    # Full pieces are sequences by themselves; negative numbers tell them apart.
    done = [pieces.where(full).withColumns({"sequence_id": -1 - F.monotonically_increasing_id(),
                                            "offset": F.lit(0).cast("bigint")})]
    left = pieces.where(~full)
    for turn in range(rounds):
        rows = left.count()
        if not rows:
            break
        n_groups = rows // group_rows + 1
        last = turn == rounds - 1 or n_groups == 1

        group = F.pmod(F.xxhash64(F.lit(turn), F.monotonically_increasing_id()), F.lit(n_groups))
        placed = settle(left.withColumn("_group", group).groupBy("_group").applyInArrow(
            _packer(length_col, capacity, turn, last), out))
        done.append(placed.where("sequence_id IS NOT NULL"))
        left = placed.where("sequence_id IS NULL").select(pieces.columns)
        if last:
            break
    result = done[0]
    for part in done[1:]:
        result = result.unionByName(part)
    return result


def packed_sequences(df: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                     capacity: int = 1024) -> DataFrame:
    """The texts of ``df`` as sequences of at most ``capacity`` tokens: the
    ``ids`` of each piece with its ``sequence_id`` and ``offset``.

    ``copy`` tells the rows of ``df`` apart, for ids that repeat.  The pieces of
    a sequence, put together by offset, are its tokens; those of a copy by
    ``start`` are its text's.
    """
    rows = df.select(F.struct(F.col(id_col), F.monotonically_increasing_id().alias("copy")).alias("row"), text_col)
    pieces = settle(token_pieces(rows, tokenizer_file, "row", text_col, capacity).select(
        "row.*", "piece", "start", "length", "ids", F.monotonically_increasing_id().alias("piece_id")))
    # Only lengths take part in packing; the ids are shuffled once.
    return pack(pieces.drop("ids"), capacity=capacity).join(pieces.select("piece_id", "ids"), "piece_id").drop("piece_id")
