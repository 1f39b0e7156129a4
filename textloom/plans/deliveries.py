"""Jobs over raw CSV deliveries: header checks, parsing with quarantine,
CSV round trips, and the subset, training and prediction jobs as delivered.

Parsed records carry ``file_name`` and ``record_no``; their order (file name
in code-point order, then record number) stands in for file order.  Where a
job needs one numeric row key, it is the record's global position in that
order, computed without moving the rows to one task.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.functions.text import as_text
from textloom.model.classifier import TextClassifier, TextClassifierModel
from textloom.operators import labels as L
from textloom.operators.ordering import global_positions, shuffle_positions
from textloom.operators.sampling import sample_per_class
from textloom.plans import inputs
from textloom.plans.modeling import EPOCHS, trained_model_dir, write_submission
from textloom.session import job_dir, run_dir, stable_name
from textloom.sources.csv_content import (
    LABELLED_COLUMNS,
    TEST_COLUMNS,
    ParsedCsv,
    header_line,
    parse_labelled_files,
    parse_test_files,
    read_text_csv,
    write_text_csv,
)

log = logging.getLogger(__name__)

REQUIRED = {"train": LABELLED_COLUMNS, "dev": LABELLED_COLUMNS, "test": TEST_COLUMNS}


def _files(spark: SparkSession, root: str, kinds: tuple[str, ...]) -> DataFrame:
    return inputs.csv_files(spark, root).where(F.col("kind").isin(list(kinds)))


def keep_side_tables(spark: SparkSession, parsed: ParsedCsv, base: str) -> None:
    """Write quarantined records and rejected files next to the job's output,
    and log each rejected file with the columns it lacks."""
    parsed.quarantine.write.mode("overwrite").parquet(f"{base}/quarantine")
    parsed.rejected.write.mode("overwrite").parquet(f"{base}/rejected")
    for r in spark.read.parquet(f"{base}/rejected").select("file_name", "error").toLocalIterator():
        log.error("rejected %s: %s", r["file_name"], r["error"])
    n = spark.read.parquet(f"{base}/quarantine").count()
    if n:
        log.warning("%d ragged records quarantined under %s/quarantine", n, base)


def parsed_labelled(spark: SparkSession, root: str, kinds=("train", "dev")) -> ParsedCsv:
    return parse_labelled_files(_files(spark, root, kinds), carry=("kind",))


def validate_csv_headers(spark: SparkSession, root: str) -> DataFrame:
    """Each file's header against the columns its kind requires."""
    files = inputs.csv_files(spark, root)
    header = header_line("content")
    required = F.when(F.col("kind") == "test", F.array(*[F.lit(c) for c in TEST_COLUMNS])).otherwise(
        F.array(*[F.lit(c) for c in LABELLED_COLUMNS])
    )
    out = files.select(
        "file_name", "kind", header.alias("columns"),
        F.filter(required, lambda c: ~F.array_contains(header, c)).alias("missing"),
    )
    return out.withColumn("ok", F.size("missing") == 0)


def ingest_labelled_csv(spark: SparkSession, root: str) -> DataFrame:
    """Train and dev files parsed into text and label rows; ragged records
    and files lacking text or label are set aside."""
    parsed = parsed_labelled(spark, root)
    base = job_dir(spark, "ingest_labelled_csv", root)
    keep_side_tables(spark, parsed, base)
    return parsed.rows.select("file_name", "kind", "record_no", "text", "label", "source")


def ingest_test_csv(spark: SparkSession, root: str) -> DataFrame:
    """Test files parsed into id and text rows; ragged records and files
    lacking id or text are set aside, each rejection naming the column."""
    parsed = parse_test_files(_files(spark, root, ("test",)))
    base = job_dir(spark, "ingest_test_csv", root)
    keep_side_tables(spark, parsed, base)
    return parsed.rows.select("file_name", "record_no", "id", "text")


def _ordered_records(rows: DataFrame) -> DataFrame:
    """Add ``row_pos``: position in (file_name, record_no) order."""
    return global_positions(rows, ["file_name", "record_no"], "row_pos")


def csv_label_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Class names of the train files numbered in first-seen order, files by name."""
    rows = parsed_labelled(spark, root, ("train",)).rows
    ordered = rows.select("label", F.struct("file_name", "record_no").alias("_order"))
    return L.label_vocabulary(ordered, "label", "_order")


def csv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Test rows written as a headed CSV and read back with the same options."""
    path = run_dir(spark, "csv_roundtrip", root) + "/test_csv"
    rows = inputs.test_texts(spark, root).select("row_pos", "id", "text")
    write_text_csv(rows, path)
    back = read_text_csv(spark, path, ["row_pos", "id", "text"])
    return back.select(F.col("row_pos").cast("bigint"), F.col("id").cast("bigint"), "text")


def debug_subsets_from_csv(spark: SparkSession, root: str) -> DataFrame:
    """The subset job on raw files: a capped shuffled train file (20 records
    per label, seed 42) and the first 20 dev records."""
    parsed = parsed_labelled(spark, root)
    base = run_dir(spark, "debug_subsets_from_csv", root)
    keep_side_tables(spark, parsed, base)
    rows = parsed.rows.withColumn("_key", F.concat_ws(":", "file_name", F.col("record_no").cast("string")))
    train = rows.where(F.col("kind") == "train").where(F.col("label").isNotNull())
    sample = sample_per_class(train, "label", "_key", 20, 42)
    train_part = shuffle_positions(sample, "_key", 42).select(
        F.lit("train").alias("split"), F.col("position").cast("int"), "file_name", "record_no", "text", "label"
    )
    dev = rows.where(F.col("kind") == "dev").orderBy("file_name", "record_no").limit(20)
    dev_part = L.first_rows(dev.withColumn("_o", F.struct("file_name", "record_no")), 20, "_o").select(
        F.lit("dev").alias("split"), "position", "file_name", "record_no", "text", "label"
    )
    subsets = train_part.unionByName(dev_part)
    subsets.write.mode("overwrite").parquet(f"{base}/subsets")
    written = spark.read.parquet(f"{base}/subsets")
    for split in ("train", "dev"):
        write_text_csv(written.where(F.col("split") == split), f"{base}/{split}_debug_csv", ["position"],
                       single_file=True, columns=["text", "label"])
    # The full report is a table; the log shows its head.
    L.label_distribution(written.where("split = 'train'")).write.mode("overwrite").parquet(f"{base}/train_label_counts")
    head = spark.read.parquet(f"{base}/train_label_counts").where("rank <= 50").orderBy("rank").collect()
    log.info("train subset rows per label: %s", ", ".join(f"{r['label']}={r['n_rows']}" for r in head))
    return written


def train_from_csv(spark: SparkSession, root: str) -> DataFrame:
    """The training job on raw files: parse, train 3 epochs, keep and save
    the lowest-loss epoch; one history row per epoch."""
    parsed = parsed_labelled(spark, root)
    base = job_dir(spark, "train_from_csv", root)
    keep_side_tables(spark, parsed, base)
    rows = _ordered_records(parsed.rows)
    train = rows.where(F.col("kind") == "train").select("row_pos", as_text("text").alias("text"), "label")
    dev = rows.where(F.col("kind") == "dev").select("row_pos", as_text("text").alias("text"), "label")
    est = TextClassifier(epochs=EPOCHS)
    ckpt = f"{base}/checkpoints/{stable_name(sorted(est.settings().items()))}"
    result = est.fit(train, dev, checkpoint_dir=ckpt)
    result.model.save(spark, f"{base}/model")
    history = result.history_df(spark)
    out = run_dir(spark, "train_from_csv_history", root)
    history.coalesce(1).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def predict_from_csv(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """The prediction job on raw files: parse the test files, score them with
    the model saved in ``model_dir`` (by default that of the folder's shared
    run), write id,label and log the first five rows."""
    parsed = parse_test_files(_files(spark, root, ("test",)))
    base = run_dir(spark, "predict_from_csv", root)
    keep_side_tables(spark, parsed, base)
    model = TextClassifierModel.load(spark, model_dir or trained_model_dir(spark, root))
    records = _ordered_records(parsed.rows)
    scored = model.transform(records.select("row_pos", "file_name", "record_no", "id", "text"))
    # Score once: the table of scored records feeds both the CSV and the result.
    scored.select("row_pos", "file_name", "record_no", "id", "label").write.mode("overwrite").parquet(f"{base}/scored")
    kept = spark.read.parquet(f"{base}/scored")
    write_submission(spark, kept, f"{base}/submission")
    return kept.select("file_name", "record_no", "id", "label")
