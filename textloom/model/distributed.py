"""Model arithmetic as Spark jobs: Arrow tasks with broadcast weights.

Scoring is a narrow ``mapInArrow`` with no shuffle, so it serves batch and
streaming inputs alike.  A gradient step is one job: every task sums the
gradients of its rows (only the input buckets its rows touch), and a grouped
vector sum over ``(tensor, row)`` adds the partial sums of all tasks before
the result (one model's worth of numbers) reaches the driver: partial sums
are hash-partitioned on ``(tensor, block)`` and added up by a second Arrow
task; with many map tasks a salted first level adds up groups of about
sqrt(tasks) partial sums per block before that, as a tree aggregate does.
"""

from __future__ import annotations

import math
import os
import tempfile
import zipfile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textloom.functions.tokens import MAX_LENGTH
from textloom.model.features import bag_of_ids, ids_of_words, letters
from textloom.model.networks import network_from_config
from textloom.session import input_splits

# Partial gradient sums travel as binary blocks: the touched row indexes of
# one block of a tensor (int32) and their values (float64, row-major; the whole
# sums of a single model float32, which halves what the driver gets).  Raw bytes move through
# the shuffle without per-element conversion.
GRADIENT_SCHEMA = "tensor string, block int, n_cols int, rows binary, data binary"
LOSS_TENSOR = "__loss__"
BLOCK_ROWS = 1024
# Above this many map tasks, partial sums are added up in two levels.
TREE_FANIN = 64
# Up to this many rows, one task sums faster than several start.
SMALL_STEP = 4096

# Largest set of weights sent to executors as a broadcast.
MAX_BROADCAST_BYTES = 2 << 30

_SHIPPED: set[int] = set()


def broadcast_params(spark: SparkSession, params: dict[str, np.ndarray] | list[dict[str, np.ndarray]]):
    """Broadcast the weights of a model, or of several, after checking their size."""
    models = params if isinstance(params, list) else [params]
    size = sum(int(np.asarray(v).nbytes) for model in models for v in model.values())
    if size > MAX_BROADCAST_BYTES:
        raise ValueError(
            f"model weights take {size / 2**30:.1f} GiB, above the {MAX_BROADCAST_BYTES / 2**30:.0f} GiB "
            "broadcast limit; use fewer feature buckets or classes"
        )
    return spark.sparkContext.broadcast(params)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per context)."""
    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    import textloom

    pkg = os.path.dirname(os.path.abspath(textloom.__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="textloom-pkg-"), "textloom.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(pkg):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    sc.addPyFile(target)
    _SHIPPED.add(key)


def _list_array(flat: np.ndarray, width: int, n: int) -> pa.ListArray:
    offsets = pa.array(np.arange(0, n * width + 1, width, dtype=np.int32))
    return pa.ListArray.from_arrays(offsets, pa.array(flat.reshape(-1), type=pa.float64()))


def _block_batch(tensor: str, rows: np.ndarray, values: np.ndarray, kind: str = "<f8") -> pa.RecordBatch | None:
    """One record per block of ``BLOCK_ROWS`` tensor rows that ``rows`` touch."""
    if not len(rows):
        return None
    blocks = rows // BLOCK_ROWS
    cuts = np.flatnonzero(np.r_[True, blocks[1:] != blocks[:-1], True])
    names, ids, widths, row_blobs, data_blobs = [], [], [], [], []
    for a, b in zip(cuts[:-1], cuts[1:]):
        names.append(tensor)
        ids.append(int(blocks[a]))
        widths.append(int(values.shape[1]))
        row_blobs.append(rows[a:b].astype("<i4").tobytes())
        data_blobs.append(np.ascontiguousarray(values[a:b], dtype=kind).tobytes())
    return pa.RecordBatch.from_arrays(
        [pa.array(names, pa.string()), pa.array(ids, pa.int32()), pa.array(widths, pa.int32()),
         pa.array(row_blobs, pa.binary()), pa.array(data_blobs, pa.binary())],
        names=["tensor", "block", "n_cols", "rows", "data"],
    )


def _decode(table_or_batch) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Concatenate the rows and values of every tensor in gradient records."""
    cols = {name: table_or_batch.column(name).to_pylist() for name in ("tensor", "n_cols", "rows", "data")}
    parts: dict[str, list] = {}
    for name, width, rows, data in zip(cols["tensor"], cols["n_cols"], cols["rows"], cols["data"]):
        idx = np.frombuffer(rows, dtype="<i4").astype(np.int64)
        kind = f"<f{len(data) // (len(idx) * width)}"
        parts.setdefault(name, []).append((idx, np.frombuffer(data, dtype=kind).reshape(len(idx), width)))
    return {name: (np.concatenate([p[0] for p in ps]), np.concatenate([p[1] for p in ps]))
            for name, ps in parts.items()}


def gradient_sums(
    rows: DataFrame,
    network_config: dict,
    params_bc,
    salt: int,
    ids_col: str = "ids",
    label_col: str = "label_id",
    key_col: str = "key",
    n_map: int | None = None,
    n_rows: int | None = None,
) -> tuple[dict[str, np.ndarray], float, int]:
    """Summed gradients, summed loss and row count over ``rows`` (one job).

    ``n_map`` is about how many tasks read the rows, and ``n_rows`` their
    number, if the caller knows.
    """
    one_task = n_rows is not None and n_rows <= SMALL_STEP
    rows = rows.select(ids_col, label_col, key_col)
    sums = _gradient_sums(rows.coalesce(1) if one_task else rows, network_config, params_bc, salt, n_map, one_task,
                          _whole_sums_task)
    return sums.get(0, ({}, 0.0, 0))


def fold_gradient_sums(rows: DataFrame, network_config: dict, params_bc, salt: int, n_map: int | None = None
                       ) -> dict[int, tuple[dict[str, np.ndarray], float, int]]:
    """As :func:`gradient_sums` for several models in one job: model ``k`` of
    the broadcast list learns from the rows whose ``fold`` is not ``k``."""
    return _gradient_sums(rows.select("ids", "label_id", "key", "fold"), network_config, params_bc, salt, n_map)


def _gradient_sums(rows: DataFrame, network_config: dict, params_bc, salt: int, n_map: int | None,
                   one_task: bool = False, last=None) -> dict[int, tuple]:
    """Sums of each model by its number; the columns are ids, class id, key and perhaps fold.

    ``last`` is the task that adds up the last sums, in float64 unless given.
    """

    def task(batches):
        net = network_from_config(network_config)
        models = params_bc.value if isinstance(params_bc.value, list) else [params_bc.value]
        total: list = [None] * len(models)
        touched: list[dict[str, list]] = [{} for _ in models]
        loss, count = np.zeros(len(models)), np.zeros(len(models))
        for whole in batches:
            for fold, rb in _by_fold(whole):
                y = rb.column(1).to_numpy(zero_copy_only=False).astype(np.int64)
                keys = rb.column(2).to_numpy(zero_copy_only=False).astype(np.int64)
                feats = bag_of_ids(rb.column(0), net.dim)
                for k, params in enumerate(models):
                    if k == fold:
                        continue
                    total[k], rows_used, part = net.gradients(params, feats, y, keys, salt, grads=total[k])
                    loss[k] += part
                    count[k] += rb.num_rows
                    for name, idx in rows_used.items():
                        touched[k].setdefault(name, []).append(idx)
        for k in np.flatnonzero(count):
            for name, value in total[k].items():
                idx = np.unique(np.concatenate(touched[k][name])) if name in touched[k] else np.arange(value.shape[0])
                batch = _block_batch(f"{k}/{name}", idx, value[idx])
                if batch is not None:
                    yield batch
            yield _block_batch(f"{k}/{LOSS_TENSOR}", np.zeros(1, np.int64), np.array([[loss[k], count[k]]]))

    partial = rows.mapInArrow(task, GRADIENT_SCHEMA)
    # More tasks than blocks would have nothing to add up.
    models = params_bc.value if isinstance(params_bc.value, list) else [params_bc.value]
    blocks = sum(1 + sum(-(-len(value) // BLOCK_ROWS) for value in params.values()) for params in models)
    n_reduce = min(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), blocks)
    n_map = input_splits(rows) if n_map is None else n_map
    if n_map > TREE_FANIN:
        # Two-level tree: first add up the partial sums of about sqrt(n_map)
        # map tasks per block, then the few results per block.
        fanout = max(2, int(math.sqrt(n_map)))
        salted = partial.withColumn("_salt", F.pmod(F.spark_partition_id(), F.lit(fanout)))
        partial = salted.repartition(n_reduce, "tensor", "block", "_salt").drop("_salt").mapInArrow(
            _sum_blocks_task, GRADIENT_SCHEMA)
    summed = partial if one_task else partial.repartition(n_reduce, "tensor", "block").mapInArrow(
        last or _sum_blocks_task, GRADIENT_SCHEMA)
    sums: dict[int, tuple] = {}
    found = _decode(summed.toArrow())
    for name in [n for n in found if n.endswith(f"/{LOSS_TENSOR}")]:
        k = name.split("/", 1)[0]
        loss, count = found.pop(name)[1].sum(axis=0)
        grads = {n.split("/", 1)[1]: found[n] for n in found if n.startswith(f"{k}/") and not n.endswith(LOSS_TENSOR)}
        sums[int(k)] = grads, float(loss), int(round(count))
    return sums


def _by_fold(rb: pa.RecordBatch):
    """The rows of each fold; without that column all rows, of no fold."""
    if rb.num_rows and rb.num_columns == 3:
        yield None, rb
    elif rb.num_rows:
        folds = rb.column(3).to_numpy()
        for fold in np.unique(folds):
            yield int(fold), rb.filter(pa.array(folds == fold))


def _whole_sums_task(batches):
    """The last sums of each block, on their way to the driver; row counts and losses stay exact."""
    return _sum_blocks_task(batches, "<f4")


def _sum_blocks_task(batches, kind: str = "<f8"):
    """Reduce side: add each partial sum to its block as it arrives, read in
    place, so that memory holds one sum and no copies of the parts."""
    sums: dict[tuple[str, int], tuple[np.ndarray, np.ndarray]] = {}
    for rb in batches:
        for name, block, width, rows, data in zip(*rb.columns):
            key = name.as_py(), block.as_py()
            if key not in sums:
                sums[key] = np.zeros((BLOCK_ROWS, width.as_py())), np.zeros(BLOCK_ROWS, bool)
            total, touched = sums[key]
            at = np.frombuffer(rows.as_buffer(), "<i4") - key[1] * BLOCK_ROWS
            total[at] += np.frombuffer(data.as_buffer(), "<f8").reshape(len(at), -1)
            touched[at] = True
    for (name, block), (total, touched) in sums.items():
        at = np.flatnonzero(touched)
        yield _block_batch(name, at + block * BLOCK_ROWS, total[at], "<f8" if name.endswith(LOSS_TENSOR) else kind)


def class_counts(rows: DataFrame, network_config: dict, params_bc) -> dict[int, tuple[int, int, int, float]]:
    """How a model does on encoded rows, by class: rows of the class, rows
    predicted as it, rows right, and the summed cross-entropy of its rows (not
    a number if a score is not finite)."""

    def task(batches):
        net = network_from_config(network_config)
        sums = np.zeros((4, net.k))
        for rb in batches:
            if rb.num_rows:
                y = rb.column(1).to_numpy().astype(np.int64)
                z = net.logits(params_bc.value, bag_of_ids(rb.column(0), net.dim))
                top, own = z.argmax(axis=1), z[np.arange(len(y)), y]
                with np.errstate(invalid="ignore"):
                    shift = z.max(axis=1)
                    loss = shift + np.log(np.exp(z - shift[:, None]).sum(axis=1)) - own
                loss[~np.isfinite(z).all(axis=1)] = np.nan
                sums += [np.bincount(c, w, net.k) for c, w in ((y, None), (top, None), (y[top == y], None), (y, loss))]
        seen = np.flatnonzero(sums[:2].any(axis=0))
        whole = [pa.array(column[seen].astype(np.int64)) for column in sums[:3]]
        yield pa.RecordBatch.from_arrays([pa.array(seen), *whole, pa.array(sums[3, seen])], names=["c", "t", "p", "ok", "loss"])

    found = rows.select("ids", "label_id").mapInArrow(task, "c bigint, t bigint, p bigint, ok bigint, loss double")
    return {c: tuple(sums) for c, *sums in found.groupBy("c").agg(*[F.sum(x) for x in ("t", "p", "ok", "loss")]).collect()}


def score_rows(
    df: DataFrame,
    network_config: dict,
    params_bc,
    words_col: str = "_words",
    out: str = "logits",
    max_length: int | None = MAX_LENGTH,
) -> DataFrame:
    """Add class scores to every row (no dropout); the texts ``words_col`` are replaced.

    A narrow map: rows keep their partition, nothing is shuffled, and the
    scores of a row depend only on that row.
    """
    keep = [f for f in df.schema.fields if f.name != words_col]
    schema = T.StructType(keep + [T.StructField(out, T.ArrayType(T.DoubleType()), True)])
    keep_names = [f.name for f in keep]
    known = letters(df.sparkSession)

    def task(batches):
        net = network_from_config(network_config)
        params = params_bc.value
        for rb in batches:
            feats = bag_of_ids(ids_of_words(rb.column(words_col), known, max_length), net.dim)
            z = net.logits(params, feats) if rb.num_rows else np.zeros((0, net.k))
            cols = [rb.column(name) for name in keep_names]
            cols.append(_list_array(z, net.k, rb.num_rows))
            yield pa.RecordBatch.from_arrays(cols, names=keep_names + [out])

    return df.mapInArrow(task, schema)
