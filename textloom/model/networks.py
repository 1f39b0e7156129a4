"""The trainable parts over frozen features, with hand-written gradients.

``SoftmaxHead``: z = W·x + b.

``LowRankAdapter`` (after Hu et al., 2021, "LoRA"): a frozen layer W0 (m×d,
drawn from a fixed seed and never stored) gets a trainable rank-r update,
and a softmax head reads its output::

    u = A · dropout(x)                   A: r×d, seeded random start
    h = tanh(W0·x + (alpha/r) · B·u)     B: m×r, starts at zero
    z = H·h + b                          H: K×m, b: K

Parameters live in numpy arrays; matrices that multiply the sparse input are
stored transposed (one row per input bucket) so that a batch touches only
the rows of the buckets it contains.  Gradients are sums over rows; the
trainer divides by the row count once all partitions are added up.
"""

from __future__ import annotations

import numpy as np

from textloom.model.features import FEATURE_DIM, SparseRows, add_outer, row_products, training_products


def softmax_error(z: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float]:
    """softmax(z) - onehot(y) and the summed cross-entropy."""
    shifted = z - z.max(axis=1, keepdims=True)
    expz = np.exp(shifted)
    total = expz.sum(axis=1, keepdims=True)
    p = expz / total
    idx = np.arange(len(y))
    loss = float(np.sum(np.log(total[:, 0]) - shifted[idx, y]))
    p[idx, y] -= 1.0
    return p, loss


def _splitmix(x: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        x = x + np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def dropout_keep(keys: np.ndarray, cols: np.ndarray, salt: int, rate: float) -> np.ndarray:
    """Keep mask of input dropout, fixed by (salt, row key, bucket) so that a
    retried or repartitioned task drops the same inputs."""
    with np.errstate(over="ignore"):
        h = _splitmix(keys.astype(np.uint64) * np.uint64(0x100000001B3) ^ cols.astype(np.uint64)
                      ^ np.uint64(salt & 0xFFFFFFFFFFFFFFFF))
    u = (h >> np.uint64(11)).astype(np.float64) / float(1 << 53)
    return u >= rate


class SoftmaxHead:
    """A K-class softmax layer with bias over the frozen features."""

    kind = "head"
    sparse_tensors = ("WT",)
    decayed = ("WT",)

    def __init__(self, n_classes: int, dim: int = FEATURE_DIM, **_: object):
        self.k = int(n_classes)
        self.dim = int(dim)

    def config(self) -> dict:
        return {"kind": self.kind, "n_classes": self.k, "dim": self.dim}

    def init_params(self, seed: int) -> dict[str, np.ndarray]:
        return {"WT": np.zeros((self.dim, self.k)), "b": np.zeros((1, self.k))}

    def param_counts(self) -> tuple[int, int]:
        n = self.dim * self.k + self.k
        return n, n

    def logits(self, params: dict, batch: SparseRows) -> np.ndarray:
        return row_products(batch, params["WT"]) + params["b"][0]

    def gradients(self, params: dict, batch: SparseRows, y: np.ndarray, keys: np.ndarray, salt: int,
                  train: bool = True, grads: dict | None = None):
        """Gradient sums, added to ``grads`` if given, the buckets touched and the summed loss."""
        grads = grads or {name: np.zeros_like(value) for name, value in params.items()}
        err, loss = softmax_error(training_products(batch, params["WT"]) + params["b"][0], y)
        grads["b"][0] += err.sum(axis=0)
        return grads, {"WT": add_outer(grads["WT"], batch, err)}, loss


_FROZEN: dict[tuple, np.ndarray] = {}


def frozen_layer(seed: int, dim: int, hidden: int) -> np.ndarray:
    """W0ᵀ (d×m), N(0, 1) entries from a fixed seed; cached per Python worker."""
    key = (seed, dim, hidden)
    if key not in _FROZEN:
        _FROZEN.clear()
        rng = np.random.default_rng(seed)
        _FROZEN[key] = rng.standard_normal((dim, hidden), dtype=np.float32).astype(np.float64)
    return _FROZEN[key]


class LowRankAdapter:
    """A frozen random layer with a trainable rank-r update and a softmax head."""

    kind = "adapter"
    sparse_tensors = ("AT",)
    decayed = ("AT", "B", "H")

    def __init__(self, n_classes: int, dim: int = FEATURE_DIM, hidden: int = 128, rank: int = 16,
                 alpha: float = 32.0, dropout: float = 0.1, frozen_seed: int = 1234, **_: object):
        self.k = int(n_classes)
        self.dim = int(dim)
        self.m = int(hidden)
        self.r = int(rank)
        self.alpha = float(alpha)
        self.dropout = float(dropout)
        self.frozen_seed = int(frozen_seed)
        self.scale = self.alpha / self.r

    def config(self) -> dict:
        return {"kind": self.kind, "n_classes": self.k, "dim": self.dim, "hidden": self.m, "rank": self.r,
                "alpha": self.alpha, "dropout": self.dropout, "frozen_seed": self.frozen_seed}

    def init_params(self, seed: int) -> dict[str, np.ndarray]:
        rng = np.random.default_rng(seed)
        h0 = np.sqrt(1.0 / self.m)
        return {
            "AT": rng.standard_normal((self.dim, self.r)) / np.sqrt(self.r),
            "B": np.zeros((self.m, self.r)),
            "H": rng.standard_normal((self.k, self.m)) * h0,
            "b": np.zeros((1, self.k)),
        }

    def param_counts(self) -> tuple[int, int]:
        trainable = self.dim * self.r + self.m * self.r + self.k * self.m + self.k
        return trainable, trainable + self.dim * self.m

    def logits(self, params: dict, batch: SparseRows) -> np.ndarray:
        base = row_products(batch, frozen_layer(self.frozen_seed, self.dim, self.m))
        h = np.tanh(base + self.scale * (row_products(batch, params["AT"]) @ params["B"].T))
        return h @ params["H"].T + params["b"][0]

    def gradients(self, params: dict, batch: SparseRows, y: np.ndarray, keys: np.ndarray, salt: int,
                  train: bool = True, grads: dict | None = None):
        """Gradient sums, added to ``grads`` if given, the buckets touched and the summed loss."""
        grads = grads or {name: np.zeros_like(value) for name, value in params.items()}
        dropped = batch
        if train and self.dropout > 0:
            keep = dropout_keep(keys[batch.rows], batch.cols, salt, self.dropout)
            dropped = SparseRows(batch.rows, batch.cols, np.where(keep, batch.vals / (1.0 - self.dropout), 0.0), batch.n)
        u = training_products(dropped, params["AT"])
        base = training_products(batch, frozen_layer(self.frozen_seed, self.dim, self.m))
        h = np.tanh(base + self.scale * (u @ params["B"].T))
        err, loss = softmax_error(h @ params["H"].T + params["b"][0], y)
        grads["H"] += err.T @ h
        grads["b"][0] += err.sum(axis=0)
        q = (err @ params["H"]) * (1.0 - h * h)
        grads["B"] += self.scale * (q.T @ u)
        return grads, {"AT": add_outer(grads["AT"], dropped, self.scale * (q @ params["B"]))}, loss


NETWORKS = {"head": SoftmaxHead, "adapter": LowRankAdapter}


def network_from_config(config: dict):
    cfg = dict(config)
    kind = cfg.pop("kind")
    return NETWORKS[kind](**cfg)
