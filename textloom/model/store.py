"""Model and checkpoint storage as Parquet and JSON folders.

Written through Spark, so the same code works on local disks, HDFS and
object stores.  A folder is complete once its ``_SUCCESS`` marker exists.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from textloom.session import path_exists


# Rows of a tensor stored per Parquet row, as little-endian float64 bytes.
BLOCK_ROWS = 1024


def write_tensors(spark: SparkSession, tensors: dict[str, np.ndarray], path: str) -> None:
    """Store 2-D float64 arrays as rows ``tensor, first_row, n_rows, n_cols,
    data`` (raw little-endian bytes of up to ``BLOCK_ROWS`` rows): lossless
    and cheap to encode."""
    names, firsts, heights, widths, blobs = [], [], [], [], []
    for name, value in tensors.items():
        value = np.ascontiguousarray(np.asarray(value, dtype="<f8"))
        if value.ndim == 1:
            value = value[None, :]
        n, width = value.shape
        for lo in range(0, max(n, 1), BLOCK_ROWS):
            block = value[lo:lo + BLOCK_ROWS]
            names.append(name)
            firsts.append(lo)
            heights.append(block.shape[0])
            widths.append(width)
            blobs.append(block.tobytes())
    table = pa.table({
        "tensor": pa.array(names, type=pa.string()),
        "first_row": pa.array(firsts, type=pa.int32()),
        "n_rows": pa.array(heights, type=pa.int32()),
        "n_cols": pa.array(widths, type=pa.int32()),
        "data": pa.array(blobs, type=pa.binary()),
    })
    spark.createDataFrame(table).write.mode("overwrite").parquet(path)


def read_tensors(spark: SparkSession, path: str, names: Iterable[str] | None = None) -> dict[str, np.ndarray]:
    """The stored arrays, or only those of ``names``."""
    stored = spark.read.parquet(path)
    table = (stored if names is None else stored.where(stored["tensor"].isin(list(names)))).toArrow()
    parts: dict[str, list] = {}
    for name, first, n, width, data in zip(
        table.column("tensor").to_pylist(), table.column("first_row").to_pylist(),
        table.column("n_rows").to_pylist(), table.column("n_cols").to_pylist(), table.column("data").to_pylist(),
    ):
        parts.setdefault(name, []).append((first, np.frombuffer(data, dtype="<f8").reshape(n, width)))
    return {name: np.concatenate([b for _, b in sorted(blocks, key=lambda x: x[0])]).astype(np.float64)
            for name, blocks in parts.items()}


def write_json(spark: SparkSession, obj: dict, path: str) -> None:
    spark.createDataFrame([(json.dumps(obj, sort_keys=True),)], "value string").coalesce(1).write.mode(
        "overwrite"
    ).text(path)


def read_json(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.text(path).first()[0])


def is_complete(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is absent)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(jpath)]
