"""``TextClassifier`` (training) and ``TextClassifierModel`` (scoring, saving).

Training follows the usual fine-tuning recipe on Spark:

* class ids come from the first-seen train vocabulary (at least two classes);
* train rows are encoded once (class id + token ids) and persisted for every
  epoch; dev rows whose class the vocabulary lacks are left out and reported;
* train rows are written once in a seeded random order, in parts by a hash
  of their key; each epoch puts the parts in a new order and takes
  ``rows_per_step`` rows at a time, so a step reads only its parts and an
  epoch reads every row once.  Several runs may share these rows;
* every step is one Spark job (gradient sums on executors) followed by an
  AdamW update on the driver (β 0.9/0.999, ε 1e-8, linear decay to zero,
  global gradient norm clipped, no decay on biases);
* after every epoch the dev rows are scored, the metrics logged, and a
  checkpoint (weights, optimizer state, history) written in the background
  while the next epoch runs, its state file last; a restarted job resumes
  after the last complete checkpoint;
* the returned model is the epoch with the lowest dev loss (NaN last,
  earliest on ties), or the last epoch if there are no dev rows.
"""

from __future__ import annotations

import logging
import math
import threading
import time
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.functions.scores import argmax
from textloom.functions.tokens import MAX_LENGTH
from textloom.model import store
from textloom.model.distributed import broadcast_params, class_counts, gradient_sums, score_rows, ship_package
from textloom.model.features import model_words, words_to_ids
from textloom.model.networks import NETWORKS, network_from_config
from textloom.operators.labels import Vocabulary, decode_labels, encode_labels
from textloom.session import content_id, input_splits, run_dir, spread, stable_name
from textloom.sources.checks import require_columns

log = logging.getLogger(__name__)

FORMAT_VERSION = 2
TOKENIZER = "words-md5"

# Models loaded in this process, by folder and the id stamped at save time:
# a folder saved again gets a new id, so a stale entry is never returned.
_LOADED: dict[tuple[str, str | None], "TextClassifierModel"] = {}


class TrainingStopped(RuntimeError):
    """Raised when a run is asked to stop after an epoch (to be resumed later)."""


@dataclass
class TrainResult:
    model: TextClassifierModel
    history: list[dict]
    best_epoch: int
    n_train: int
    n_dev: int
    n_dev_unseen: int
    checkpoint_dir: str = ""
    extras: dict = field(default_factory=dict)

    def history_df(self, spark: SparkSession) -> DataFrame:
        rows = [
            (h["epoch"], float(h["eval_loss"]), float(h["accuracy"]), float(h["f1_weighted"]),
             h["epoch"] == self.best_epoch)
            for h in self.history
        ]
        return spark.createDataFrame(
            rows, "epoch int, eval_loss double, accuracy double, f1_weighted double, is_best boolean"
        )


@dataclass
class TrainingRows:
    """Encoded train and dev rows that any number of runs may learn from."""

    vocabulary: Vocabulary
    train: DataFrame  # key, label_id, ids, part, row (from 0 within its part)
    part_rows: list[int]
    splits: int  # about how many tasks read all train rows
    dev: DataFrame | None = None
    n_dev: int = 0
    n_dev_unseen: int = 0

    @property
    def n_train(self) -> int:
        return sum(self.part_rows)

    def steps(self, seed: int, epoch: int, rows_per_step: int) -> Iterator[DataFrame]:
        """All train rows, ``rows_per_step`` at a time; the last step takes the rest."""
        order = np.random.default_rng([seed, epoch]).permutation(len(self.part_rows)).tolist()
        stops = np.cumsum([self.part_rows[p] for p in order])
        for low in range(0, self.n_train, rows_per_step):
            high = min(low + rows_per_step, self.n_train)
            first, last = np.searchsorted(stops, [low, high - 1], "right")
            parts, whole, cut = order[first: last + 1], [], F.lit(False)
            for part, stop in zip(parts, stops[first: last + 1].tolist()):
                start = stop - self.part_rows[part]
                if low <= start and stop <= high:
                    whole.append(part)
                else:
                    cut |= (F.col("part") == part) & F.col("row").between(low - start, high - start - 1)
            yield self.train.where(F.col("part").isin(parts) & (F.col("part").isin(whole) | cut))

    def release(self) -> None:
        if self.dev is not None:
            self.dev.unpersist()


class TextClassifierModel:
    """A trained network, its label map and its tokenizer settings."""

    def __init__(self, network_config: dict, params: dict[str, np.ndarray], vocabulary: Vocabulary,
                 max_length: int = MAX_LENGTH, extra: dict | None = None):
        self.network_config = dict(network_config)
        self.params = params
        self.vocabulary = vocabulary
        self.max_length = max_length
        self.extra = dict(extra or {})

    @property
    def network(self):
        return network_from_config(self.network_config)

    @property
    def n_classes(self) -> int:
        return int(self.network_config["n_classes"])

    def param_counts(self) -> tuple[int, int]:
        return self.network.param_counts()

    def scores(self, df: DataFrame, text_col: str = "text", out: str = "logits") -> DataFrame:
        """Add class scores; missing texts are scored as 'nan', only the first
        ``max_length - 2`` tokens count."""
        spark = df.sparkSession
        ship_package(spark)
        bc = broadcast_params(spark, self.params)
        with_words = spread(df).withColumn("_words", model_words(text_col))
        return score_rows(with_words, self.network_config, bc, "_words", out, self.max_length)

    def transform(self, df: DataFrame, text_col: str = "text", out: str = "label") -> DataFrame:
        """Add ``logits``, ``label_id`` (largest score, lowest id on ties) and
        ``out`` (class name, or the id as a string without one); an existing
        ``out`` column is replaced."""
        scored = self.scores(df, text_col).withColumn("label_id", argmax("logits"))
        return decode_labels(scored.drop(out), self.vocabulary, "label_id", out)

    @staticmethod
    def _latest(spark: SparkSession, path: str) -> str | None:
        """The newest complete version in a model folder."""
        done = [v for v in store.list_children(spark, path) if v.startswith("version=")
                and store.is_complete(spark, f"{path}/{v}/metadata")]
        return f"{path}/{max(done)}" if done else None

    @classmethod
    def exists(cls, spark: SparkSession, path: str) -> bool:
        return cls._latest(spark, path) is not None

    def save(self, spark: SparkSession, path: str, use: bool = True) -> str:
        """Write this model into the model folder, its metadata last, and
        return its name there.

        With ``use`` it is the one that ``load`` gives from then on: once its
        metadata is complete, so a save that breaks off leaves the model
        before it in use.  Without, it waits for :meth:`put_to_use`.
        """
        name = f"{'version' if use else 'candidate'}={time.time_ns():020d}"
        path = f"{path}/{name}"
        trainable, total = self.param_counts()
        store.write_tensors(spark, self.params, f"{path}/weights")
        self.vocabulary.to_df(spark).coalesce(1).write.mode("overwrite").parquet(f"{path}/labels")
        meta = {
            "model_id": uuid.uuid4().hex,
            "format_version": FORMAT_VERSION,
            "network": self.network_config,
            "n_classes": self.n_classes,
            "max_length": self.max_length,
            "tokenizer": TOKENIZER,
            "trainable_params": trainable,
            "total_params": total,
            **self.extra,
        }
        store.write_json(spark, meta, f"{path}/metadata")
        return name

    @classmethod
    def put_to_use(cls, spark: SparkSession, path: str, name: str, why: dict | None = None) -> None:
        """Make the complete model ``name`` of the folder the one in use, in
        one step; ``why`` is kept with the change."""
        if not store.is_complete(spark, f"{path}/{name}/metadata"):
            raise ValueError(f"{path} holds no complete model {name}")
        store.write_json(spark, {"uses": name, "why": why}, f"{path}/version={time.time_ns():020d}/metadata")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TextClassifierModel:
        """Read a model folder; a missing folder or label map is an error."""
        folder, path = path, cls._latest(spark, path)
        if path is None:
            raise FileNotFoundError(f"no saved model at {folder}")
        meta = store.read_json(spark, f"{path}/metadata")
        if "uses" in meta:
            path = f"{folder}/{meta['uses']}"
            meta = store.read_json(spark, f"{path}/metadata")
        if not store.is_complete(spark, f"{path}/labels"):
            raise ValueError(f"the model at {path} has no saved label map")
        cached = _LOADED.get((path, meta.get("model_id")))
        if cached is not None:
            return cached
        if meta.get("format_version") != FORMAT_VERSION:
            raise ValueError(f"the model at {path} has format {meta.get('format_version')}, expected {FORMAT_VERSION}")
        vocab = Vocabulary.collect(spark.read.parquet(f"{path}/labels"))
        if len(vocab) != meta["n_classes"]:
            raise ValueError(f"label map of {path} names {len(vocab)} classes, the head has {meta['n_classes']}")
        params = store.read_tensors(spark, f"{path}/weights")
        extra = {k: v for k, v in meta.items() if k not in (
            "model_id", "format_version", "network", "n_classes", "max_length", "tokenizer", "trainable_params",
            "total_params")}
        model = cls(meta["network"], params, vocab, meta["max_length"], extra)
        if len(_LOADED) >= 4:
            _LOADED.pop(next(iter(_LOADED)))
        _LOADED[(path, meta.get("model_id"))] = model
        return model


class _BackgroundWriter:
    """Runs checkpoint writes in a background thread, one at a time, so that
    the next epoch's steps overlap with the write of the last epoch."""

    def __init__(self) -> None:
        self._thread: threading.Thread | None = None
        self._error: BaseException | None = None

    def submit(self, fn, *args) -> None:
        self.wait()

        def run() -> None:
            try:
                fn(*args)
            except BaseException as exc:  # re-raised by wait() in the caller's thread
                self._error = exc

        self._thread = threading.Thread(target=run, name="checkpoint-writer", daemon=True)
        self._thread.start()

    def wait(self) -> None:
        if self._thread is not None:
            self._thread.join()
            self._thread = None
        if self._error is not None:
            error, self._error = self._error, None
            raise error


@dataclass
class _Adam:
    m: dict
    v: dict
    t: int = 0


def zero_moments(params: dict) -> _Adam:
    """The optimizer's state before the first step."""
    return _Adam({k: np.zeros_like(v) for k, v in params.items()}, {k: np.zeros_like(v) for k, v in params.items()})


def _best(history: list[dict], with_dev: bool = True) -> dict:
    """The epoch with the lowest dev loss, the earliest on ties; losses that
    are no number come last.  Without dev rows, the last epoch."""
    if not with_dev:
        return history[-1]
    return min(history, key=lambda h: (math.isnan(h["eval_loss"]), 0.0 if math.isnan(h["eval_loss"]) else h["eval_loss"],
                                       h["epoch"]))


class TextClassifier:
    """Estimator of a :class:`TextClassifierModel` from labelled text rows."""

    def __init__(self, kind: str = "head", epochs: int = 3, steps_per_epoch: int | None = None,
                 learning_rate: float | None = None, weight_decay: float = 0.01, seed: int = 42,
                 feature_dim: int = 1 << 15, hidden: int = 128, rank: int = 16, alpha: float = 32.0,
                 dropout: float = 0.1, max_grad_norm: float = 1.0, max_length: int = MAX_LENGTH,
                 parts: int = 32, rows_per_step: int | None = None):
        if kind not in NETWORKS:
            raise ValueError(f"kind must be one of {sorted(NETWORKS)}")
        self.kind = kind
        self.epochs = epochs
        # ``rows_per_step`` sets the steps of an epoch by their size instead.
        self.rows_per_step = rows_per_step
        # Defaults per network: the head converges in few large steps, the
        # adapter's low-rank path needs more, smaller ones.
        self.steps_per_epoch = steps_per_epoch or (4 if kind == "head" else 8)
        self.learning_rate = learning_rate if learning_rate is not None else (0.3 if kind == "head" else 0.1)
        self.weight_decay = weight_decay
        self.seed = seed
        self.feature_dim = feature_dim
        self.hidden = hidden
        self.rank = rank
        self.alpha = alpha
        self.dropout = dropout
        self.max_grad_norm = max_grad_norm
        self.max_length = max_length
        # Least number of parts of the train rows, which each epoch puts in a new order.
        self.parts = parts

    def settings(self) -> dict:
        """Every setting that changes the trained model."""
        keys = ("kind", "epochs", "steps_per_epoch", "learning_rate", "weight_decay", "seed", "feature_dim",
                "hidden", "rank", "alpha", "dropout", "max_grad_norm", "max_length", "parts", "rows_per_step")
        return {k: getattr(self, k) for k in keys}

    def network(self, n_classes: int):
        return NETWORKS[self.kind](n_classes, dim=self.feature_dim, hidden=self.hidden, rank=self.rank,
                                   alpha=self.alpha, dropout=self.dropout)

    def encode(self, df: DataFrame, vocab: Vocabulary, text_col: str, label_col: str, key_col: str,
               on_unseen: str, **more: Column) -> DataFrame:
        """Rows as (key, label_id, ids) and ``more`` columns for training and evaluation."""
        rows = spread(df.select(key_col, label_col, text_col)).select(
            F.col(key_col).alias("key"), F.col(label_col).alias("_label"),
            model_words(text_col).alias("ids"), *[c.alias(name) for name, c in more.items()])
        enc = encode_labels(words_to_ids(rows, "ids", self.max_length), vocab, "_label", on_unseen=on_unseen)
        return enc.select("key", "label_id", "ids", *more)

    def prepare(self, train: DataFrame, dev: DataFrame | None, path: str, text_col: str = "text",
                label_col: str = "label", key_col: str = "row_pos", **more: Column) -> TrainingRows:
        """Encode the rows once; the train rows are written to ``path``, or
        read from there if they are complete, and outlive lost executors.

        ``more`` columns are written with the train rows.
        """
        spark = train.sparkSession
        ship_package(spark)
        for df in (train, dev):
            if df is not None:
                require_columns(df, text_col, label_col, key_col)
        vocab = Vocabulary.first_seen(train, label_col, key_col)
        if len(vocab) < 2:
            raise ValueError(f"training needs at least two classes, the train rows have {len(vocab)}")
        if not store.is_complete(spark, path):
            # Every train label is in the vocabulary built from the same rows.
            rows = self.encode(train, vocab, text_col, label_col, key_col, "null", **more)
            cores = spark.sparkContext.defaultParallelism
            parts = max(input_splits(train), cores, self.parts)
            # A part's rows lie in several files, so that those of a step keep every core busy.
            files = -(-2 * cores * self.steps_per_epoch // parts)
            place = F.xxhash64(F.lit(self.seed), F.col("key"))
            file = F.floor((place / F.lit(2.0 ** 64) + 0.5) * files).cast("int")
            rows = rows.withColumns({"part": F.pmod(place, F.lit(parts)).cast("int"), "file": file, "_place": place})
            rows = rows.repartitionById(parts, "part").sortWithinPartitions("part", "file", "_place", "key").drop("_place")
            row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
            rows.withColumn("row", row).write.mode("overwrite").partitionBy("part", "file").parquet(path)
        rows = spark.read.parquet(path)
        counts = dict(rows.groupBy("part").count().collect())
        part_rows = [counts.get(part, 0) for part in range(max(counts) + 1)]
        out = TrainingRows(vocab, rows, part_rows, input_splits(rows))
        log.info("train rows encoded: %d", out.n_train)
        if dev is not None:
            enc_dev = self.encode(dev, vocab, text_col, label_col, key_col, "null").persist(
                StorageLevel.MEMORY_AND_DISK)
            counts = {r[0]: r[1] for r in enc_dev.groupBy(F.col("label_id").isNull()).count().collect()}
            out.n_dev, out.n_dev_unseen = counts.get(False, 0), counts.get(True, 0)
            log.info("dev rows encoded: %d scored, %d of unseen classes", out.n_dev, out.n_dev_unseen)
            out.dev = enc_dev
            if out.n_dev_unseen:
                log.warning("%d dev rows have a class the train rows lack; they are not scored", out.n_dev_unseen)
        return out

    def step_size(self, rows: TrainingRows) -> tuple[int, int]:
        """Rows of each step but the last, and steps of an epoch."""
        size = self.rows_per_step or max(1, -(-rows.n_train // self.steps_per_epoch))
        return size, -(-rows.n_train // size)

    def salt(self, epoch: int, step: int) -> int:
        """What dropout draws from in a step."""
        return (self.seed * 1_000_003 + epoch * 10_007 + step) & 0x7FFFFFFFFFFFFFFF

    # -- optimizer -------------------------------------------------------
    def update(self, net, params: dict, adam: _Adam, grads: dict, count: int, total_steps: int) -> None:
        adam.t += 1
        if count == 0:
            return
        dense = {}
        for name, value in params.items():
            dense[name] = g = np.zeros_like(value)
            if name in grads:
                rows, block = grads[name]
                g[rows] = block / count
        norm = math.sqrt(sum(float(np.vdot(g, g)) for g in dense.values()))
        scale = self.max_grad_norm / (norm + 1e-6) if self.max_grad_norm and norm > self.max_grad_norm else 1.0
        lr = self.learning_rate * max(0.0, 1.0 - (adam.t - 1) / total_steps)
        b1, b2, eps = 0.9, 0.999, 1e-8
        for name, whole in params.items():
            # A few rows at a time, which the processor's cache holds.
            step = max(1, (1 << 15) // whole.shape[1])
            for lo in range(0, len(whole), step):
                value, g, m, v = (x[lo: lo + step] for x in (whole, dense[name], adam.m[name], adam.v[name]))
                g *= scale
                m *= b1
                m += (1 - b1) * g
                v *= b2
                v += (1 - b2) * g * g
                if name in net.decayed:
                    value -= lr * self.weight_decay * value
                value -= lr * (m / (1 - b1 ** adam.t)) / (np.sqrt(v / (1 - b2 ** adam.t)) + eps)

    # -- evaluation --------------------------------------------------------
    def _evaluate(self, spark: SparkSession, net, params: dict, dev: DataFrame | None) -> dict:
        """Dev loss, accuracy and weighted F1: per-class sums in Spark (at most
        K rows reach the driver), the final arithmetic on the driver."""
        empty = {"eval_loss": float("nan"), "accuracy": float("nan"), "f1_weighted": float("nan"), "n_rows": 0}
        if dev is None:
            return empty
        bc = broadcast_params(spark, params)
        per_class = class_counts(dev, net.config(), bc).values()
        bc.unpersist()
        n = sum(t for t, *_ in per_class)
        if n == 0:
            return empty
        correct = sum(ok for _, _, ok, _ in per_class)
        f1 = sum(t * (2.0 * ok / (t + p)) for t, p, ok, _ in per_class if t) / n
        loss = sum(loss for *_, loss in per_class) / n
        return {"eval_loss": float(loss), "accuracy": correct / n, "f1_weighted": float(f1), "n_rows": int(n)}

    # -- checkpoints -------------------------------------------------------
    @staticmethod
    def _epoch_dir(checkpoint_dir: str, epoch: int) -> str:
        return f"{checkpoint_dir}/epoch={epoch:05d}"

    def _save_checkpoint(self, spark, checkpoint_dir, epoch, params, adam, history, vocab, net) -> None:
        base = self._epoch_dir(checkpoint_dir, epoch)
        tensors = dict(params) | {f"m.{k}": v for k, v in adam.m.items()} | {f"v.{k}": v for k, v in adam.v.items()}
        store.write_tensors(spark, tensors, f"{base}/weights")
        store.write_json(spark, {"epoch": epoch, "t": adam.t, "history": history, "network": net.config(),
                                 "labels": vocab.labels}, f"{base}/state")

    def _last_checkpoint(self, spark, checkpoint_dir) -> int:
        done = []
        for name in store.list_children(spark, checkpoint_dir):
            if name.startswith("epoch=") and store.is_complete(spark, f"{checkpoint_dir}/{name}/state"):
                done.append(int(name.split("=", 1)[1]))
        return max(done) if done else 0

    # -- fit -----------------------------------------------------------------
    def fit(self, train: DataFrame, dev: DataFrame | None = None, checkpoint_dir: str | None = None,
            stop_after_epoch: int | None = None, text_col: str = "text", label_col: str = "label",
            key_col: str = "row_pos", version: str | None = None) -> TrainResult:
        """Train on ``train`` and keep the best epoch on ``dev``.

        With ``checkpoint_dir`` a stopped run goes on when called again with
        the same rows and settings; others start afresh beside it.  ``version``
        names the rows, if the caller knows; otherwise they are read to tell.
        """
        spark = train.sparkSession
        if checkpoint_dir:
            require_columns(train, text_col, label_col, key_col)
            version = version or content_id(
                *[df.select(key_col, text_col, label_col) for df in (train, dev) if df is not None])
            checkpoint_dir = f"{checkpoint_dir}/{stable_name(version, sorted(self.settings().items()))}"
        rows = self.prepare(train, dev, f"{checkpoint_dir or run_dir(spark, 'training')}/encoded_train", text_col,
                            label_col, key_col)
        try:
            return self.fit_rows(rows, checkpoint_dir, stop_after_epoch)
        finally:
            rows.release()

    def fit_rows(self, rows: TrainingRows, checkpoint_dir: str | None = None,
                 stop_after_epoch: int | None = None) -> TrainResult:
        """Train on rows that :meth:`prepare` wrote; ``checkpoint_dir`` is for
        these rows and settings alone."""
        spark, vocab = rows.train.sparkSession, rows.vocabulary
        net = self.network(len(vocab))
        enc_dev = rows.dev.where("label_id IS NOT NULL") if rows.dev is not None else None
        rows_per_step, n_steps = self.step_size(rows)
        step_splits = -(-rows.splits // n_steps)

        total_steps = self.epochs * n_steps
        params = net.init_params(self.seed)
        adam = zero_moments(params)
        history: list[dict] = []
        start = 1
        if checkpoint_dir:
            last = self._last_checkpoint(spark, checkpoint_dir)
            if last:
                base = self._epoch_dir(checkpoint_dir, last)
                state = store.read_json(spark, f"{base}/state")
                if state["labels"] != vocab.labels:
                    raise ValueError(f"checkpoint {base} was trained on other classes")
                saved = store.read_tensors(spark, f"{base}/weights")
                params = {k: saved[k] for k in params}
                adam = _Adam({k: saved[f"m.{k}"] for k in params}, {k: saved[f"v.{k}"] for k in params}, state["t"])
                history = state["history"]
                start = last + 1
                log.info("resuming after epoch %d from %s", last, base)

        writer = _BackgroundWriter()
        for epoch in range(start, self.epochs + 1):
            began, epoch_rows = time.monotonic(), 0
            for s, step_rows in enumerate(rows.steps(self.seed, epoch, rows_per_step)):
                bc = broadcast_params(spark, params)
                grads, loss, count = gradient_sums(step_rows, net.config(), bc, self.salt(epoch, s), n_map=step_splits,
                                                   n_rows=rows_per_step)
                bc.unpersist()
                self.update(net, params, adam, grads, count, total_steps)
                epoch_rows += count
                log.info("epoch %d step %d: train loss %.5f over %d rows", epoch, s,
                         loss / count if count else float("nan"), count)
            metrics = self._evaluate(spark, net, params, enc_dev)
            # Train rows seen, steps and wall time (steps plus dev scoring) of the epoch.
            history.append({"epoch": epoch, **metrics, "train_rows": int(epoch_rows),
                            "steps": n_steps, "seconds": time.monotonic() - began})
            log.info("epoch %d: %s", epoch, metrics)
            if not checkpoint_dir and _best(history, enc_dev is not None)["epoch"] == epoch:
                best_params = {k: v.copy() for k, v in params.items()}
            if checkpoint_dir:
                # Snapshots, since the next steps update the arrays in place.
                snap = _Adam({k: v.copy() for k, v in adam.m.items()}, {k: v.copy() for k, v in adam.v.items()}, adam.t)
                writer.submit(self._save_checkpoint, spark, checkpoint_dir, epoch,
                              {k: v.copy() for k, v in params.items()}, snap, [dict(h) for h in history], vocab, net)
            if stop_after_epoch is not None and epoch == stop_after_epoch and epoch < self.epochs:
                writer.wait()
                raise TrainingStopped(f"stopped after epoch {epoch}")

        writer.wait()
        best_epoch = _best(history, enc_dev is not None)["epoch"]
        if checkpoint_dir and best_epoch != history[-1]["epoch"]:
            params = store.read_tensors(spark, f"{self._epoch_dir(checkpoint_dir, best_epoch)}/weights", params)
        elif not checkpoint_dir:
            params = best_params
        trainable, total = net.param_counts()
        model = TextClassifierModel(net.config(), params, vocab, self.max_length,
                                    {"best_epoch": best_epoch, "seed": self.seed})
        return TrainResult(model, history, best_epoch, rows.n_train, rows.n_dev, rows.n_dev_unseen, checkpoint_dir or "",
                           {"trainable_params": trainable, "total_params": total})
