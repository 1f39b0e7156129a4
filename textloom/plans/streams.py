"""Streaming jobs over the tables read as streams; each runs to the end of
the available input and returns what its sink holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textloom.model.classifier import TextClassifierModel
from textloom.plans.modeling import trained_model_dir
from textloom.session import is_file, job_dir, table_version
from textloom.sources.tables import table_path
from textloom.streaming import jobs


# Bytes of files that a micro-batch takes.  Each batch costs jobs over all state
# partitions, so their number must not follow the number of files.
BATCH_BYTES = 1 << 30


def _stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table as a file stream: a table folder is streamed as it is; a
    single-file table is picked out of its data folder by name."""
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", BATCH_BYTES)
    if is_file(spark, path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(path)


def _job(spark: SparkSession, root: str, job: str, table: str, *inputs: object) -> str:
    """The job's folder; a replaced table is streamed anew into another one."""
    return job_dir(spark, job, root, table_version(spark, table_path(root, table)), *inputs)


def streaming_csv_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Labelled CSV files parsed as they arrive; good records appended."""
    base = _job(spark, root, "streaming_csv_ingest", "csv_files")
    files = _stream(spark, root, "csv_files").select("file_name", "kind", "content")
    jobs.start_csv_ingest(files, f"{base}/out", f"{base}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{base}/out/records").select(
        "file_name", "kind", "record_no", "text", "label", "source"
    )


def streaming_eval_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per-run, per-epoch metrics kept current over the evaluation-row stream."""
    base = _job(spark, root, "streaming_eval_metrics", "eval_logits")
    logged = _stream(spark, root, "eval_logits")
    jobs.start_eval_metrics(logged, f"{base}/out", f"{base}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{base}/out/metrics")


def streaming_score(spark: SparkSession, root: str) -> DataFrame:
    """Test rows scored as they arrive, appended to a Parquet table."""
    model_dir = trained_model_dir(spark, root)
    base = _job(spark, root, "streaming_score", "test_texts", model_dir)
    model = TextClassifierModel.load(spark, model_dir)
    rows = _stream(spark, root, "test_texts").select("row_pos", "id", "text")
    jobs.start_scoring(rows, model, f"{base}/out", f"{base}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{base}/out").select("row_pos", "id", "logits", "label_id", "label")
