"""Clusters against plain k-means in Python integers, on vectors made up for the tests."""

import hashlib
import math
import random

import numpy as np
import pytest

from textloom.llm import clusters
from textloom.model.distributed import ship_package

SCHEMA = "vec_id bigint, embedding array<float>, v string, cluster string"


def plain(rows, size, k, rounds):
    kept = []
    for i, x in rows:
        if x is not None and len(x) == size and all(c is not None and math.isfinite(c) for c in x):
            kept.append((i, [math.floor(1024 * float(np.float32(c))) for c in x]))
    name = lambda r: (hashlib.sha256(f"3:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1])
    points = [v for _, v in sorted(kept, key=name)[:k]]
    far = lambda v, p: sum((a - b) ** 2 for a, b in zip(v, p))
    for turn in range(rounds + 1):
        near = [min((far(v, p), c) for c, p in enumerate(points)) for _, v in kept]
        if turn < rounds:
            for c in range(len(points)):
                own = [v for (_, v), (_, d) in zip(kept, near) if d == c]
                if own:
                    points[c] = [sum(x) // len(own) for x in zip(*own)]
    out = []
    for (i, _), (d, c) in zip(kept, near):
        text = ",".join(map(str, points[c])).encode()
        out.append((i, c, d, sum(e for e, b in near if b == c), sum(e for e, _ in near), hashlib.sha256(text).hexdigest()))
    return out


@pytest.mark.parametrize("n, size, grid", [(300, 4, 3), (300, 2, 1000), (5, 3, 10), (0, 3, 1)])
def test_equals_plain_kmeans(spark, n, size, grid):
    ship_package(spark)
    rng = random.Random(n + size)
    rows = [(i, [rng.randint(-grid, grid) / grid for _ in range(size)]) for i in range(n)]
    if n > 10:
        rows += [(7, rows[7][1]), (7, rows[8][1]), (None, rows[9][1]), (1000, None), (1001, []), (1002, [1.0] * (size - 1) + [None]),
                 (1003, [float("nan")] * size), (1004, [float("-inf")] * size), (1005, [0.0] * (size + 1))]
    df = spark.createDataFrame([(*r, "v", "c") for r in rows], SCHEMA).repartition(3)
    got = clusters.cluster(clusters.whole_vectors(df, size=size)).drop("v").collect()
    key = lambda r: tuple((x is not None, x or 0) if not isinstance(x, str) else x for x in r)
    assert sorted(map(tuple, got), key=key) == sorted(plain(rows, size, 8, 10), key=key)


def test_tree_finds_the_first_of_equally_near_points():
    rng = np.random.default_rng(0)
    for k in (1, 2, 3, 17, 200):
        points, vectors = rng.integers(-4, 5, (k, 3)), rng.integers(-5, 6, (500, 3))
        far = ((vectors[:, None] - points[None]) ** 2).sum(axis=2)
        number, distance = clusters.VantageTree(points).nearest(vectors)
        assert (number == far.argmin(axis=1)).all() and (distance == far.min(axis=1)).all()


def test_tree_skips_far_points(monkeypatch):
    rng = np.random.default_rng(0)
    tree = clusters.VantageTree(rng.integers(-1000, 1001, (500, 2)))
    seen = []
    plain_squared = clusters._squared
    monkeypatch.setattr(clusters, "_squared", lambda a, b: seen.append(len(a)) or plain_squared(a, b))
    tree.nearest(rng.integers(-1000, 1001, (100, 2)))
    assert sum(seen) < 100 * 500 / 5


def test_refuses_components_that_could_overflow(spark):
    df = spark.createDataFrame([(1, [1e9])], "vec_id bigint, embedding array<double>")
    with pytest.raises(ValueError):
        clusters.cluster(clusters.whole_vectors(df, size=1))
