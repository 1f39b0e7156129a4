"""Clusters of vectors around centroids, in exact integer arithmetic.

Each round sends a tree over the centroids to the tasks.  A vector looks at
centroids in the order of the least distance they could have, and stops when
none left could be as near as the best one seen.  Distances that decide are
whole numbers, so the result does not depend on how the rows are spread.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textloom.session import settle, spread

#: Components beyond this could take a squared distance out of 64 bits.
_LARGEST = 1 << 27


class VantageTree:
    """Nearest centroids by squared distance, the smaller number on ties.

    A node holds one centroid, its vantage point; the others under it are
    split at their median distance from it into a nearer and a farther half.
    """

    def __init__(self, centroids: np.ndarray):
        self.points = np.asarray(centroids, np.int64)
        self.nodes: list[tuple[int, int, int]] = []  # centroid, nearer and farther child, -1 for none
        self.spans: list[tuple[float, float]] = []  # least and greatest distance of a node's centroids from its parent's
        self._build(np.arange(len(self.points)), (0.0, np.inf))

    def _build(self, members: np.ndarray, span: tuple[float, float]) -> int:
        if not len(members):
            return -1
        at = len(self.nodes)
        self.nodes.append((int(members[0]), -1, -1))
        self.spans.append(span)
        others = members[1:]
        away = np.sqrt(_squared(self.points[others], self.points[members[0]]).astype(float))
        order = np.argsort(away, kind="stable")
        children = [self._build(others[half], (away[half[0]], away[half[-1]]) if len(half) else span)
                    for half in np.array_split(order, 2)]
        self.nodes[at] = (int(members[0]), *children)
        return at

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each vector's nearest centroid.

        All vectors search at once, each in its own order: in every step each
        visits the node with its lowest bound.
        """
        n, nodes = len(vectors), np.array(self.nodes)
        best, number = np.full(n, np.iinfo(np.int64).max), np.full(n, len(self.points))
        bounds = np.full((n, len(nodes)), np.inf)
        bounds[:, 0] = 0.0
        active = np.arange(n)
        while len(active):
            node = np.argmin(bounds[active], axis=1)
            low = bounds[active, node]
            # Inclusive, with room for rounding: an equally near centroid of a smaller number must still be seen.
            going = (low < np.inf) & (low <= np.sqrt(best[active].astype(float)) * (1 + 1e-9) + 1e-6)
            active, node, low = active[going], node[going], low[going]
            bounds[active, node] = np.inf
            centroid = nodes[node, 0]
            distance = _squared(vectors[active], self.points[centroid])
            better = (distance < best[active]) | (distance == best[active]) & (centroid < number[active])
            best[active[better]], number[active[better]] = distance[better], centroid[better]
            away = np.sqrt(distance.astype(float))
            for side in (1, 2):
                child = nodes[node, side]
                has = child >= 0
                near, far = np.array(self.spans)[child[has]].T
                bounds[active[has], child[has]] = np.maximum(low[has], np.maximum(near - away[has], away[has] - far))
        return number, best


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    d = a - b
    return np.einsum("ij,ij->i", d, d)


def whole_vectors(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", size: int = 64,
                  scale: int = 1024) -> DataFrame:
    """``id_col`` and ``v``: each component times ``scale``, rounded down.

    Vectors that are null, of another length, or hold a null or non-finite
    component are left out.
    """
    x = F.col(vector_col).cast("array<double>")
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return df.where((F.size(x) == size) & finite).select(
        id_col, F.transform(x, lambda c: F.floor(c * float(scale))).alias("v"))


def _vectors(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def cluster(vectors: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3, id_col: str = "vec_id") -> DataFrame:
    """``vectors`` (``id_col`` and whole numbers ``v``, all of one length) with
    ``cluster``, the squared ``distance`` to its centroid, ``cluster_inertia``
    and ``inertia`` (distances summed over the cluster and over all), and
    ``centroid_sha256`` of the centroid's components joined by commas.

    The first centroids are the ``k`` vectors, or all if there are fewer, with
    the smallest sha256 of ``seed:id``; equal ids are ordered by their vectors.
    Then each round moves every centroid to the mean of its vectors, rounded
    down; one without vectors stays.  Ties go to the smaller number.  Repeated
    rows count again, and a null id is hashed as an empty one.
    """
    spark = vectors.sparkSession
    kind = dict(vectors.dtypes)[id_col]
    rows = settle(spread(vectors.select(id_col, "v")))
    if not rows.where(F.exists("v", lambda c: F.abs(c) > _LARGEST)).isEmpty():
        raise ValueError(f"components must lie within {_LARGEST} of zero for exact distances")
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    first = rows.orderBy(F.sha2(name, 256), "v").limit(k).select("v").collect()
    centroids = np.array([r["v"] for r in first], np.int64)

    def move(tree) -> np.ndarray:
        """The centroids after one round: each task adds up its vectors, Spark adds up the tasks."""
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            points = tree.value.points
            count, total = np.zeros(len(points), np.int64), np.zeros_like(points)
            for batch in batches:
                v = _vectors(batch.column(0))
                number, _ = tree.value.nearest(v)
                count += np.bincount(number, minlength=len(points))
                for c in np.unique(number):
                    total[c] += v[number == c].sum(axis=0)
            seen = np.flatnonzero(count)
            c, i = np.meshgrid(seen, np.arange(points.shape[1]), indexing="ij")
            yield pa.RecordBatch.from_arrays([pa.array(a.ravel()) for a in (c, i, np.broadcast_to(count[c], c.shape), total[c, i])],
                                             names=["cluster", "i", "n", "total"])

        sums = rows.select("v").mapInArrow(add, "cluster bigint, i bigint, n bigint, total bigint").groupBy("cluster", "i").agg(
            F.sum("n").alias("n"), F.sum("total").alias("total"))
        moved = tree.value.points.copy()
        for c, i, n, total in sums.collect():  # one row per centroid and component
            moved[c, i] = total // n
        return moved

    for _ in range(rounds if len(centroids) else 0):
        centroids = move(spark.sparkContext.broadcast(VantageTree(centroids)))
    tree = spark.sparkContext.broadcast(VantageTree(centroids))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                number, distance = tree.value.nearest(_vectors(batch.column(1)))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(number.astype(np.int32)), pa.array(distance)],
                                                 names=[id_col, "v", "cluster", "distance"])

    assigned = settle(rows.mapInArrow(assign, f"{id_col} {kind}, v array<bigint>, cluster int, distance bigint"))
    inertia = {r["cluster"]: r["s"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("s")).collect()}
    about = [(c, total, sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest())
             for c, total in inertia.items()]
    # One row per centroid.
    return assigned.join(F.broadcast(spark.createDataFrame(
        about, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")), "cluster").select(
        id_col, "v", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
