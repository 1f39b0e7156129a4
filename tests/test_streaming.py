"""Streaming jobs end with the same rows as their batch counterparts."""

import os
import tempfile

from pyspark.sql import functions as F

from tests.conftest import data_root
from textloom.plans import deliveries, evaluation, modeling, streams
from textloom.sources.csv_content import parse_labelled_files
from textloom.streaming.jobs import landing_folder_stream, start_csv_ingest


def _rounded(rows):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows)


def test_streaming_eval_metrics_equal_batch(spark):
    root = data_root("sf0.001")
    a = streams.streaming_eval_metrics(spark, root).select("run_id", "epoch", "accuracy", "f1_weighted")
    b = evaluation.eval_metrics(spark, root)
    assert _rounded(a.collect()) == _rounded(b.collect())


def test_streaming_csv_ingest_equals_batch(spark):
    root = data_root("odd")
    a = streams.streaming_csv_ingest(spark, root)
    b = deliveries.ingest_labelled_csv(spark, root)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_streaming_score_equals_batch(spark):
    root = data_root("sf0.001")
    a = {r["row_pos"]: (r["label"], r["logits"]) for r in streams.streaming_score(spark, root).collect()}
    b = {r["row_pos"]: (r["label"], r["logits"]) for r in modeling.score_texts(spark, root).collect()}
    assert a == b


def test_landing_folder_restart_neither_loses_nor_repeats(spark):
    # Files made up for the test, landing in two deliveries with a restart between.
    files = [
        ("train-1.csv", "text,label\na,x\nb,y\n"),
        ("dev-1.csv", "label,text\nx,c\n"),
        ("train-2.csv", 'text,label\n"d\nd",x\nbad\n'),
    ]
    landing = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="ingest-out-")
    ckpt = tempfile.mkdtemp(prefix="ingest-ckpt-")

    def land(name, content):
        with open(os.path.join(landing, name), "w", encoding="utf-8", newline="") as fh:
            fh.write(content)

    for name, content in files[:2]:
        land(name, content)
    start_csv_ingest(landing_folder_stream(spark, landing), out, ckpt).awaitTermination()
    land(*files[2])
    start_csv_ingest(landing_folder_stream(spark, landing), out, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(f"{out}/records").select("file_name", "record_no", "text", "label").collect())
    batch = parse_labelled_files(spark.createDataFrame(
        [(n, n.split("-")[0], c) for n, c in files], "file_name string, kind string, content string"))
    want = sorted(tuple(r) for r in batch.rows.select("file_name", "record_no", "text", "label").collect())
    assert got == want
    assert spark.read.parquet(f"{out}/quarantine").where(F.col("file_name") == "train-2.csv").count() == 1


def test_small_files_share_a_micro_batch(spark):
    # Evaluation rows made up for the test: two runs whose larger score is right two times in three.
    logged = spark.range(60).select(
        (F.col("id") % 2).alias("run_id"), F.lit(1).alias("epoch"), F.col("id").alias("example_id"),
        (F.col("id") % 3 > 0).cast("int").alias("label_id"), F.array(F.lit(0.5), F.lit(2.0)).alias("logits"),
        F.lit(10).cast("bigint").alias("step"), F.lit("2026-03-02").cast("timestamp").alias("logged_at"))
    root = tempfile.mkdtemp(prefix="many-files-")
    logged.repartition(6).write.parquet(f"{root}/eval_logits.parquet")
    got = streams.streaming_eval_metrics(spark, root).select("run_id", "epoch", "accuracy", "f1_weighted")
    assert _rounded(got.collect()) == _rounded(evaluation.eval_metrics(spark, root).collect())
    base = streams._job(spark, root, "streaming_eval_metrics", "eval_logits")
    assert spark.read.text(f"{base}/checkpoint/commits", wholetext=True).count() == 1
