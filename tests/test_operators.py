"""Operators on hand-made rows, including laws that must hold whatever the partitioning."""

import pytest
from pyspark.sql import functions as F

from textloom.operators import labels as L
from textloom.operators import metrics as M
from textloom.operators.batching import pad_to_longest
from textloom.operators.ordering import assign_batches, global_positions, shuffle_positions
from textloom.operators.sampling import sample_per_class


def test_first_seen_vocabulary(spark):
    df = spark.createDataFrame([(1, "b"), (2, "a"), (3, "b"), (4, "c"), (5, None)], "row_pos long, label string")
    got = {r["label"]: r["label_id"] for r in L.label_vocabulary(df).collect()}
    assert got == {"b": 0, "a": 1, "c": 2, "nan": 3}


def test_encode_modes(spark):
    vocab = L.Vocabulary(["b", "a"])
    dev = spark.createDataFrame([(1, "a"), (2, "z")], "row_pos long, label string")
    assert sorted(tuple(r) for r in L.encode_labels(dev, vocab, on_unseen="null").select("row_pos", "label_id").collect()) == [(1, 1), (2, None)]
    assert [tuple(r) for r in L.encode_labels(dev, vocab, on_unseen="drop").select("row_pos", "label_id").collect()] == [(1, 1)]
    with pytest.raises(ValueError, match="'z'"):
        L.encode_labels(dev, vocab, on_unseen="error")


def test_decode_falls_back_to_decimal_id(spark):
    vocab = L.Vocabulary(["b", "a"])
    df = spark.createDataFrame([(0,), (7,)], "i int")
    got = sorted(r["name"] for r in L.decode_labels(df, vocab, "i", "name").collect())
    assert got == ["7", "b"]


def test_accuracy_and_weighted_f1_by_hand(spark):
    pairs = [(0, 0)] * 3 + [(0, 1), (1, 1), (1, 3), (2, 1)]
    df = spark.createDataFrame([(1, t, p) for t, p in pairs], "g int, label_id int, pred_id int")
    cells = M.confusion_cells(df, ["g"])
    report = {r["class_id"]: r["f1"] for r in M.class_report(cells, ["g"]).collect()}
    assert report[0] == pytest.approx(6 / 7) and report[1] == pytest.approx(2 / 5)
    assert report[2] == 0 and report[3] == 0
    out = M.evaluation(cells, ["g"]).first()
    assert out["accuracy"] == pytest.approx(4 / 7)
    assert out["f1_weighted"] == pytest.approx(148 / 245)


def test_best_epoch_lowest_loss_earliest_tie_nan_last(spark):
    hist = spark.createDataFrame(
        [(1, 1, 0.9), (1, 2, 0.4), (1, 3, 0.4), (2, 1, float("nan")), (2, 2, 5.0)],
        "run long, epoch int, eval_loss double",
    )
    best = {r["run"]: r["epoch"] for r in M.mark_best(hist, ["run"]).where("is_best").collect()}
    assert best == {1: 2, 2: 2}


def test_sample_per_class_caps_exactly_and_ignores_partitioning(spark):
    rows = [(i, "big") for i in range(50)] + [(100 + i, "mid") for i in range(20)]
    rows += [(200 + i, "small") for i in range(3)] + [(300, None), (301, "NA")]
    df = spark.createDataFrame(rows, "row_pos long, label string")
    a = sample_per_class(df, n=20, seed=42)
    counts = {r["label"]: r["count"] for r in a.groupBy("label").count().collect()}
    assert counts == {"big": 20, "mid": 20, "small": 3}
    b = sample_per_class(df.repartition(7), n=20, seed=42)
    assert sorted(r[0] for r in a.select("row_pos").collect()) == sorted(r[0] for r in b.select("row_pos").collect())
    c = sample_per_class(df, n=20, seed=7)
    assert sorted(r[0] for r in a.select("row_pos").collect()) != sorted(r[0] for r in c.select("row_pos").collect())


def test_global_positions_are_a_dense_order(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("k")).repartition(5)
    got = sorted((r["k"], r["position"]) for r in global_positions(df, ["k"]).collect())
    assert got == [(i, i) for i in range(1000)]


def test_shuffle_is_a_permutation_independent_of_partitioning(spark):
    df = spark.range(0, 500).withColumnRenamed("id", "row_pos")
    a = {r["row_pos"]: r["position"] for r in shuffle_positions(df, "row_pos", 42).collect()}
    b = {r["row_pos"]: r["position"] for r in shuffle_positions(df.repartition(3), "row_pos", 42).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(500))
    assert a != {r["row_pos"]: r["position"] for r in shuffle_positions(df, "row_pos", 1).collect()}


def test_batches_of_sixteen(spark):
    df = spark.range(0, 35).withColumnRenamed("id", "row_pos")
    sizes = sorted(r["count"] for r in assign_batches(df).groupBy("batch_id").count().collect())
    assert sizes == [3, 16, 16]


def test_pad_to_longest_of_batch(spark):
    df = spark.createDataFrame([(0, [1, 2, 3]), (0, [4, 5, 6, 7, 8]), (1, [9, 9])], "batch_id long, ids array<int>")
    got = sorted((r["batch_id"], len(r["ids"]), sum(r["attention_mask"])) for r in pad_to_longest(df, "ids").collect())
    assert got == [(0, 5, 3), (0, 5, 5), (1, 2, 2)]


def test_first_rows_fewer_than_n(spark):
    df = spark.createDataFrame([(3,), (1,), (2,)], "row_pos long")
    got = sorted((r["row_pos"], r["position"]) for r in L.first_rows(df, 5).collect())
    assert got == [(1, 0), (2, 1), (3, 2)]


def test_label_distribution_ranks_ties_by_code_point(spark):
    df = spark.createDataFrame([("b",), ("a",), ("B",), ("b",), (None,), ("",)], "label string")
    got = [(r["label"], r["n_rows"], r["rank"]) for r in L.label_distribution(df).orderBy("rank").collect()]
    assert got == [("b", 2, 1), ("B", 1, 2), ("a", 1, 3)]


def test_metric_functions_by_group(spark):
    df = spark.createDataFrame(
        [("a", 0, 0, [2.0, 1.0]), ("a", 1, 0, [2.0, 1.0]), ("b", 1, 1, [1000.0, 1000.0])],
        "g string, label_id int, pred_id int, logits array<double>",
    )
    acc = {r["g"]: r["accuracy"] for r in M.accuracy(df, by=["g"]).collect()}
    assert acc == {"a": 0.5, "b": 1.0}
    assert M.accuracy(df).first()["accuracy"] == pytest.approx(2 / 3)
    f1 = {r["g"]: r["f1_weighted"] for r in M.weighted_f1_score(df, by=["g"]).collect()}
    assert f1["b"] == 1.0 and f1["a"] == pytest.approx(1 / 3)
    ce = {r["g"]: r["eval_loss"] for r in M.cross_entropy(df, by=["g"]).collect()}
    assert ce["b"] == pytest.approx(0.6931471805599453)


def test_best_epoch_either_direction(spark):
    hist = spark.createDataFrame([(1, 0.9, 0.5), (2, 0.4, 0.6), (3, 0.4, 0.9)], "epoch int, eval_loss double, f1 double")
    assert M.best_epoch(hist).first()["epoch"] == 2
    assert M.best_epoch(hist, "f1", greater_is_better=True).first()["epoch"] == 3


def test_load_csv_binds_by_name_and_numbers_records(spark, tmp_path):
    from textloom.sources.csv_content import load_csv

    # Files made up for the test.
    (tmp_path / "a.csv").write_text('label,text\nx,"one, two"\nNA,three\n', encoding="utf-8")
    (tmp_path / "b.csv").write_text("text,label\nfour,y\n", encoding="utf-8")
    rows = sorted((r["row_pos"], r["text"], r["label"]) for r in load_csv(spark, str(tmp_path)).collect())
    assert rows == [(0, "one, two", "x"), (1, "three", None), (2, "four", "y")]
    kept = load_csv(spark, str(tmp_path), na_values=())
    assert sorted(r["label"] for r in kept.collect() if r["text"] == "three") == ["NA"]
    with pytest.raises(FileNotFoundError):
        load_csv(spark, str(tmp_path / "absent"))


def test_driver_vocabulary_equals_distributed(spark):
    df = spark.createDataFrame([(5, "b"), (2, "a"), (9, "b"), (7, "c"), (1, None)], "row_pos long, label string")
    dist = {r["label"]: r["label_id"] for r in L.label_vocabulary(df).collect()}
    local = L.Vocabulary.first_seen(df)
    assert {name: i for i, name in enumerate(local.labels)} == dist
    with pytest.raises(ValueError, match="more than 2"):
        L.Vocabulary.first_seen(df, limit=2)


def test_positions_with_a_hot_first_key(spark):
    # Made-up records: one file holds most of them, names share a long prefix.
    rows = [("file-000001.csv", i) for i in range(3000)] + [(f"file-{j:06d}.csv", 1) for j in range(2, 300)]
    df = spark.createDataFrame(rows, "f string, r int").repartition(4)
    got = sorted((r["f"], r["r"], r["position"]) for r in global_positions(df, ["f", "r"]).collect())
    assert [p for _, _, p in got] == list(range(len(rows)))


@pytest.mark.parametrize("copies", [1, 3000])
def test_repeated_keys_get_neighbouring_positions(spark, copies):
    df = spark.createDataFrame([(1,), (None,), (2,)], "k int").withColumn(
        "n", F.explode(F.sequence(F.lit(1), F.lit(copies))))
    got = sorted((r["position"], r["k"] or 0) for r in global_positions(df, ["k"]).collect())
    assert got == list(enumerate([0] * copies + [1] * copies + [2] * copies))


def test_positions_of_an_empty_table(spark):
    assert global_positions(spark.range(0), ["id"]).collect() == []
