"""Model arithmetic, persistence and resumable training on small made-up rows."""

import math
import tempfile

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from textloom.model.classifier import TextClassifier, TextClassifierModel, TrainingStopped
from textloom.model.features import add_outer, bag_of_ids, row_products, training_products
from textloom.model.networks import LowRankAdapter, SoftmaxHead


def _batch(rng, n=6, dim=64):
    ids = [list(rng.integers(0, dim, size=rng.integers(0, 12))) for _ in range(n)]
    return bag_of_ids(pa.array(ids, type=pa.list_(pa.int32())), dim), rng.integers(0, 3, size=n)


@pytest.mark.parametrize("net", [SoftmaxHead(3, dim=64), LowRankAdapter(3, dim=64, hidden=8, rank=2, dropout=0.0)])
def test_gradients_match_finite_differences(net):
    rng = np.random.default_rng(0)
    feats, y = _batch(rng)
    params = net.init_params(1)
    for value in params.values():
        value += rng.normal(scale=0.3, size=value.shape)
    keys = np.arange(feats.n)
    grads, _, _ = net.gradients(params, feats, y, keys, salt=0, train=False)

    def loss(p):
        return net.gradients(p, feats, y, keys, salt=0, train=False)[2]

    eps = 1e-6
    for name, value in params.items():
        flat = value.reshape(-1)
        for i in rng.choice(flat.size, size=min(6, flat.size), replace=False):
            old = flat[i]
            flat[i] = old + eps
            up = loss(params)
            flat[i] = old - eps
            down = loss(params)
            flat[i] = old
            assert grads[name].reshape(-1)[i] == pytest.approx((up - down) / (2 * eps), rel=1e-5, abs=1e-7)


def test_products_in_both_directions():
    rng = np.random.default_rng(5)
    ids = [list(rng.zipf(1.3, size=rng.integers(0, 40)) % 64) for _ in range(300)]
    feats = bag_of_ids(pa.array(ids, type=pa.list_(pa.int32())), 64)
    dense = np.zeros((300, 64))
    dense[feats.rows, feats.cols] = feats.vals
    weights, errors = rng.normal(size=(64, 700)), rng.normal(size=(300, 700))
    assert np.allclose(training_products(feats, weights), dense @ weights)
    whole = row_products(feats, weights)
    assert np.allclose(whole, dense @ weights)
    assert (row_products(feats.take_rows(100, 120), weights) == whole[100:120]).all()
    target = np.ones((64, 700))
    assert (add_outer(target, feats, errors) == np.unique(feats.cols)).all()
    assert np.allclose(target, 1 + dense.T @ errors)


def test_adding_up_partial_sums_keeps_no_copies():
    """Memory holds the sums and not every part of them."""
    import tracemalloc

    from textloom.model.distributed import _block_batch, _decode, _sum_blocks_task

    rows = np.arange(0, 2048, 2)
    part = pa.Table.from_batches([_block_batch("0/WT", rows, np.ones((len(rows), 100)))] * 200).combine_chunks().to_batches()
    tracemalloc.start()
    (got,) = _decode(pa.Table.from_batches(_sum_blocks_task(part))).values()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (got[0] == rows).all() and (got[1] == 200).all()
    assert peak < part[0].nbytes / 10


def test_without_dev_rows_the_last_epoch_is_kept(spark):
    train, _ = _toy_tables(spark)
    assert TextClassifier(epochs=2, steps_per_epoch=1, feature_dim=64).fit(train).best_epoch == 2


def test_empty_text_has_zero_features():
    feats = bag_of_ids(pa.array([[], [5, 5, 9]], type=pa.list_(pa.int32())), 16)
    assert list(feats.rows) == [1, 1]
    assert math.isclose(float(np.sum(feats.vals ** 2)), 1.0)


def _toy_tables(spark):
    # Made-up labelled rows: two classes told apart by their words.
    rows, dev = [], []
    for i in range(120):
        cls = "alpha" if i % 2 else "beta"
        word = "sun moon" if cls == "alpha" else "rock sand"
        rows.append((i, f"{word} {i % 7}", cls))
    for i in range(30):
        cls = "alpha" if i % 2 else "beta"
        word = "moon" if cls == "alpha" else "sand"
        dev.append((1000 + i, word, cls))
    dev.append((2000, "unseen", "gamma"))
    schema = "row_pos long, text string, label string"
    return spark.createDataFrame(rows, schema), spark.createDataFrame(dev, schema)


def test_training_learns_saves_loads_and_resumes(spark):
    train, dev = _toy_tables(spark)
    est = TextClassifier(epochs=3, steps_per_epoch=2, feature_dim=256)
    full_dir = tempfile.mkdtemp(prefix="ckpt-full-")
    full = est.fit(train, dev, checkpoint_dir=full_dir)
    assert full.n_dev == 30 and full.n_dev_unseen == 1
    assert full.history[-1]["accuracy"] == 1.0
    best = min(full.history, key=lambda h: (h["eval_loss"], h["epoch"]))
    assert full.best_epoch == best["epoch"]

    part_dir = tempfile.mkdtemp(prefix="ckpt-part-")
    with pytest.raises(TrainingStopped):
        est.fit(train, dev, checkpoint_dir=part_dir, stop_after_epoch=1)
    resumed = est.fit(train, dev, checkpoint_dir=part_dir)
    assert [h["epoch"] for h in resumed.history] == [1, 2, 3]
    for a, b in zip(full.history, resumed.history):
        for key in ("eval_loss", "accuracy", "f1_weighted"):
            assert a[key] == pytest.approx(b[key], rel=1e-6)

    path = tempfile.mkdtemp(prefix="model-") + "/m"
    full.model.save(spark, path)
    loaded = TextClassifierModel.load(spark, path)
    assert loaded.vocabulary.labels == full.model.vocabulary.labels
    a = {r["row_pos"]: (r["label"], r["logits"]) for r in full.model.transform(dev).collect()}
    b = {r["row_pos"]: (r["label"], r["logits"]) for r in loaded.transform(dev.repartition(3)).collect()}
    assert a == b


def test_one_class_is_an_error(spark):
    df = spark.createDataFrame([(1, "x", "only"), (2, "y", "only")], "row_pos long, text string, label string")
    with pytest.raises(ValueError, match="two classes"):
        TextClassifier().fit(df)


def test_loading_needs_folder_and_label_map(spark):
    with pytest.raises(FileNotFoundError):
        TextClassifierModel.load(spark, tempfile.mkdtemp() + "/absent")
    train, _ = _toy_tables(spark)
    model = TextClassifier(epochs=1, steps_per_epoch=1, feature_dim=64).fit(train).model
    path = tempfile.mkdtemp(prefix="model-") + "/m"
    model.save(spark, path)
    import os
    (version,) = os.listdir(path)
    os.remove(os.path.join(path, version, "labels", "_SUCCESS"))
    with pytest.raises(ValueError, match="label map"):
        TextClassifierModel.load(spark, path)


def test_user_encoder_ignores_padding(spark):
    from textloom.functions.tokens import attention_mask, pad_ids
    from textloom.model.features import featurize_with_encoder

    def make_encoder():
        # A made-up encoder: mean of fixed random embeddings over unmasked positions.
        table = np.random.default_rng(0).normal(size=(16, 4)).astype(np.float32)

        def predict(ids, mask):
            mask = mask.astype(np.float32)
            vec = (table[ids % 16] * mask[..., None]).sum(axis=1) / np.maximum(mask.sum(axis=1, keepdims=True), 1)
            return vec

        return predict

    df = spark.createDataFrame([(1, [0, 5, 7, 2]), (2, [0, 5, 7, 2])], "k int, seq array<int>")
    short = df.where("k = 1").select("k", pad_ids("seq", 4).alias("input_ids"), attention_mask("seq", 4).alias("attention_mask"))
    long = df.where("k = 2").select("k", pad_ids("seq", 9).alias("input_ids"), attention_mask("seq", 9).alias("attention_mask"))
    a = featurize_with_encoder(short, make_encoder, 4, length=4).first()["features"]
    b = featurize_with_encoder(long, make_encoder, 4, length=9).first()["features"]
    assert np.allclose(a, b)


def test_gradient_sums_are_the_same_through_a_two_level_tree(spark, monkeypatch):
    from textloom.model import distributed
    from textloom.model.features import model_ids

    train, _ = _toy_tables(spark)
    net = SoftmaxHead(2, dim=64)
    params = net.init_params(0)
    params["WT"] += np.random.default_rng(1).normal(size=params["WT"].shape)
    rows = train.select(train.row_pos.alias("key"), (train.row_pos % 2).cast("int").alias("label_id"),
                        model_ids("text").alias("ids")).repartition(12)
    distributed.ship_package(spark)
    bc = spark.sparkContext.broadcast(params)
    one = distributed.gradient_sums(rows, net.config(), bc, 0)
    monkeypatch.setattr(distributed, "TREE_FANIN", 4)
    two = distributed.gradient_sums(rows, net.config(), bc, 0)
    assert one[2] == two[2] and one[1] == pytest.approx(two[1])
    for name in one[0]:
        a = dict(zip(one[0][name][0], one[0][name][1].tolist()))
        b = dict(zip(two[0][name][0], two[0][name][1].tolist()))
        assert a.keys() == b.keys()
        for k in a:
            assert np.allclose(a[k], b[k], rtol=1e-12, atol=1e-15)


def test_changed_rows_are_trained_anew(spark):
    train, dev = _toy_tables(spark)
    est = TextClassifier(epochs=2, steps_per_epoch=2, feature_dim=256)
    folder = tempfile.mkdtemp(prefix="ckpt-")
    losses = [[h["eval_loss"] for h in est.fit(rows, dev, checkpoint_dir=folder).history]
              for rows in (train, train.withColumn("text", F.lit("same")), train.repartition(2))]
    assert losses[0] != losses[1] and losses[0] == losses[2]


def test_best_epoch_is_kept_without_a_checkpoint_folder(spark, monkeypatch):
    train, dev = _toy_tables(spark)
    est = TextClassifier(epochs=3, steps_per_epoch=1, feature_dim=64)
    seen = []

    def rising(spark, net, params, rows):
        seen.append({k: v.copy() for k, v in params.items()})
        return {"eval_loss": float(len(seen)), "accuracy": 0.0, "f1_weighted": 0.0, "n_rows": 1}

    monkeypatch.setattr(est, "_evaluate", rising)
    result = est.fit(train, dev)
    assert result.best_epoch == 1
    assert all((result.model.params[k] == v).all() for k, v in seen[0].items())


def test_a_save_that_breaks_off_leaves_the_old_model(spark, monkeypatch):
    from textloom.model import store

    train, _ = _toy_tables(spark)
    model = TextClassifier(epochs=1, steps_per_epoch=1, feature_dim=64).fit(train).model
    path = tempfile.mkdtemp(prefix="model-") + "/m"
    model.save(spark, path)
    before = TextClassifierModel.load(spark, path)

    def broken(*args):
        raise OSError("disk full")

    monkeypatch.setattr(store, "write_json", broken)
    with pytest.raises(OSError):
        model.save(spark, path)
    assert TextClassifierModel.load(spark, path) is before


def test_weighted_rows_are_added_run_by_run():
    """A run longer than the buffer is added in pieces."""
    from textloom.model.features import add_weighted_rows

    rng = np.random.default_rng(9)
    groups, index, vals = np.repeat([1, 4, 5], [3, 2000, 1]), rng.integers(0, 50, 2004), rng.normal(size=2004)
    source, got, want = rng.normal(size=(50, 300)), np.ones((6, 300)), np.ones((6, 300))
    np.add.at(want, groups, vals[:, None] * source[index])
    add_weighted_rows(got, groups, source, index, vals)
    assert np.allclose(got, want)


def test_whole_sums_reach_the_driver_in_half_the_bytes():
    from textloom.model.distributed import LOSS_TENSOR, _block_batch, _decode, _whole_sums_task

    rows, rounded = np.arange(1000), 2**24 + 1  # float32 would lose the last one
    parts = [_block_batch("0/WT", rows, np.full((1000, 50), 0.25)),
             _block_batch(f"0/{LOSS_TENSOR}", np.zeros(1, np.int64), np.array([[0.5, rounded]]))]
    sent = list(_whole_sums_task(parts * 2))
    assert len(sent[0].column("data")[0].as_py()) == 1000 * 50 * 4
    got = _decode(pa.Table.from_batches(sent))
    assert (got["0/WT"][1] == 0.5).all() and got[f"0/{LOSS_TENSOR}"][1].tolist() == [[1.0, 2 * rounded]]


def test_only_the_wanted_tensors_are_read(spark):
    from textloom.model import store

    path = tempfile.mkdtemp(prefix="tensors-") + "/t"
    store.write_tensors(spark, {"b": np.ones((1, 3)), "m.b": np.zeros((1, 3))}, path)
    assert list(store.read_tensors(spark, path, ["b"])) == ["b"]


def test_words_hashed_once_get_the_same_ids(spark):
    from textloom.model.features import model_ids, model_words, words_to_ids

    texts = ["a b a, ж a", "", None, "NA", " \n", "x " * 600, "é \U0001f600 7"]
    df = spark.createDataFrame(list(enumerate(texts)), "k int, text string").repartition(2)
    got = words_to_ids(df.select("k", model_words("text").alias("ids")), "ids").collect()
    assert sorted(got) == sorted(df.select("k", model_ids("text").alias("ids")).collect())
    assert sorted(len(r["ids"]) for r in got)[-1] == 510


def test_whole_texts_get_the_ids_of_their_tokens(spark):
    """Letters are those that Spark's patterns know, also where Python's Unicode version is newer."""
    from textloom.model.features import ids_of_words, letters, model_ids

    texts = ["", " \t\r\n ", "a\tb\x0bc\x0cd  e_f", "(a,b) a,b\n\na", "x\u0870y \u2c2fa \U0001df25b", "\u00b2\u2167 e\u0301", "w, " * 400]
    df = spark.createDataFrame(list(enumerate(texts)), "k int, text string").orderBy("k")
    for most in (5, 512, None):
        want = [r[0] for r in df.select(model_ids("text", most)).collect()]
        # Texts may be a part of a longer column.
        missing = pa.array(["before", *["nan" if not t else t for t in texts], "after"]).slice(1, len(texts))
        assert ids_of_words(missing, letters(spark), most).to_pylist() == want


def test_the_files_of_a_step_keep_every_core_busy(spark):
    est = TextClassifier(steps_per_epoch=8, parts=8)
    train = spark.range(4000).selectExpr("id AS row_pos", "concat('w', id % 50) AS text", "concat('c', id % 2) AS label")
    prepared = est.prepare(train, None, tempfile.mkdtemp(prefix="rows-") + "/rows")
    for step in prepared.steps(est.seed, 1, 500):
        assert step.select(F.input_file_name()).distinct().count() >= spark.sparkContext.defaultParallelism
    # Rows keep their order within a part, whatever file they lie in.
    last = {}
    for part, file, row in prepared.train.select("part", "file", "row").orderBy("part", "row").collect():
        assert last.get(part, 0) <= file
        last[part] = file
