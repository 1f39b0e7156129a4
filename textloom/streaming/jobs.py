"""Streaming jobs: CSV ingest, live evaluation metrics, and scoring.

Every job keeps its progress in a checkpoint folder, so a restarted query
resumes after the last committed micro-batch.  Sinks are written per batch
id with overwrite, which makes a replayed batch replace its own output
instead of adding a second copy: exactly-once results on a plain file
system.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.functions.scores import argmax
from textloom.model.classifier import TextClassifierModel
from textloom.operators import metrics as M
from textloom.sources.csv_content import parse_labelled_files

EVAL_KEYS = ["run_id", "epoch", "example_id"]


def landing_folder_stream(spark: SparkSession, path: str, kind_pattern: str = r"^([a-z]+)") -> DataFrame:
    """Files landing in ``path`` as a stream of ``file_name, kind, content``
    rows (one row per file); ``kind`` is the leading word of the file name."""
    raw = spark.readStream.text(path, wholetext=True)
    return raw.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.regexp_extract(F.col("_metadata.file_name"), kind_pattern, 1).alias("kind"),
        F.col("value").alias("content"),
    )


def _run(writer, checkpoint: str, available_now: bool = True):
    query = writer.option("checkpointLocation", checkpoint)
    query = query.trigger(availableNow=True) if available_now else query
    return query.start()


def start_csv_ingest(files: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True):
    """Parse labelled CSV files as they arrive.

    Good records go to ``out_dir/records``, ragged ones to
    ``out_dir/quarantine`` and files lacking text or label to
    ``out_dir/rejected``, each partitioned by micro-batch id.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_labelled_files(batch.where(F.col("kind").isin("train", "dev")), carry=("kind",))
        for name, frame in (("records", parsed.rows), ("quarantine", parsed.quarantine),
                            ("rejected", parsed.rejected)):
            frame.write.mode("overwrite").parquet(f"{out_dir}/{name}/batch={batch_id}")

    return _run(files.writeStream.foreachBatch(per_batch), checkpoint, available_now)


def start_eval_metrics(logged: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True):
    """Keep per-run, per-epoch accuracy and weighted F1 current over a stream
    of logged evaluation rows.

    Each row is reduced to (keys, true class, predicted class); a repeat of
    an example already seen is dropped by the de-duplication state, with no
    watermark, so rows arriving however late still count once.  The
    confusion cells (at most K² per run and epoch) are the only aggregate
    state; every micro-batch rewrites the metrics table from them.
    """
    rows = logged.select(*EVAL_KEYS, "label_id", argmax("logits").alias("pred_id"))
    cells = rows.dropDuplicates(EVAL_KEYS).groupBy("run_id", "epoch", "label_id", "pred_id").agg(
        F.count("*").alias("n_rows")
    )

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        metrics = M.evaluation(batch, ["run_id", "epoch"]).select(
            "run_id", "epoch", "n_rows", "accuracy", "f1_weighted"
        )
        metrics.write.mode("overwrite").parquet(f"{out_dir}/metrics")

    return _run(cells.writeStream.outputMode("complete").foreachBatch(per_batch), checkpoint, available_now)


def start_scoring(rows: DataFrame, model: TextClassifierModel, out_dir: str, checkpoint: str,
                  text_col: str = "text", available_now: bool = True):
    """Score rows as they arrive and append them to ``out_dir`` (Parquet).

    Scoring is a stateless narrow map, so arrival order and micro-batch
    sizes do not change any row's result.
    """
    scored = model.transform(rows, text_col).drop(text_col)
    writer = scored.writeStream.format("parquet").option("path", out_dir).outputMode("append")
    return _run(writer, checkpoint, available_now)
