"""Jobs on class names: missing values, vocabulary, encoding, class make-up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.functions.text import MISSING_TOKENS, as_text, is_missing
from textloom.operators import labels as L
from textloom.plans import inputs


def as_text_labels(spark: SparkSession, root: str) -> DataFrame:
    """Each train row's label as the class-name string ('nan' when missing)."""
    train = inputs.train_texts(spark, root)
    return train.select("row_pos", as_text("label").alias("label_text"))


def missing_text_fill(spark: SparkSession, root: str) -> DataFrame:
    """The text each test row is scored with: missing texts become 'nan'."""
    test = inputs.test_texts(spark, root)
    return test.select("row_pos", "id", as_text("text").alias("text_used"))


def label_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Train class names numbered from 0 in first-seen (row_pos) order."""
    return L.label_vocabulary(inputs.train_texts(spark, root))


def _train_vocab(spark: SparkSession, root: str) -> DataFrame:
    return L.label_vocabulary(inputs.train_texts(spark, root))


def encode_train_labels(spark: SparkSession, root: str) -> DataFrame:
    """Each train row's class name and its first-seen vocabulary id."""
    vocab = _train_vocab(spark, root)
    train = inputs.train_texts(spark, root).select("row_pos", as_text("label").alias("label"))
    # The vocabulary comes from these rows, so every name has an id.
    return L.encode_labels(train, vocab, "label", on_unseen="null").select("row_pos", "label", "label_id")


def encode_dev_labels(spark: SparkSession, root: str) -> DataFrame:
    """Dev class names encoded with the train vocabulary; unseen names get null."""
    vocab = _train_vocab(spark, root)
    dev = inputs.dev_texts(spark, root).select("row_pos", as_text("label").alias("label"))
    return L.encode_labels(dev, vocab, "label", on_unseen="null").select("row_pos", "label", "label_id")


def encode_dev_labels_drop(spark: SparkSession, root: str) -> DataFrame:
    """Dev rows encoded with the train vocabulary, rows with unseen names dropped."""
    vocab = _train_vocab(spark, root)
    dev = inputs.dev_texts(spark, root).select("row_pos", as_text("label").alias("label"))
    return L.encode_labels(dev, vocab, "label", on_unseen="drop").select("row_pos", "label", "label_id")


def unseen_dev_labels(spark: SparkSession, root: str) -> DataFrame:
    """Dev class names the train vocabulary lacks, with their dev row counts.

    These are the names that make strict encoding (``on_unseen='error'``) fail.
    """
    vocab = _train_vocab(spark, root)
    return L.unseen_labels(inputs.dev_texts(spark, root), vocab).select("label", "n_rows")


def label_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Train rows per label string, most frequent first, missing labels left out."""
    return L.label_distribution(inputs.train_texts(spark, root)).select("label", "n_rows", "rank")


def split_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows, classes and missing texts per split, as the jobs log them."""
    rows = inputs.all_splits(spark, root)
    return rows.groupBy("split").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct(F.when(F.col("split") != "test", as_text("label"))).alias("_n_classes"),
        F.sum(is_missing("text", MISSING_TOKENS).cast("bigint")).alias("n_missing_text"),
    ).select(
        "split",
        "n_rows",
        F.when(F.col("split") != "test", F.col("_n_classes")).alias("n_classes"),
        "n_missing_text",
    )


def split_label_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows and share of each class name in train and in dev."""
    return L.class_shares(inputs.labelled_splits(spark, root)).select("split", "label", "n_rows", "share")


def missing_value_report(spark: SparkSession, root: str) -> DataFrame:
    """Missing values of text and label columns by the exact form they take.

    ``token`` is the missing string as written, or null for a real null.
    """
    cols = [
        ("train_texts", "text"), ("train_texts", "label"),
        ("dev_texts", "text"), ("dev_texts", "label"),
        ("test_texts", "text"),
    ]
    tables = {
        "train_texts": inputs.train_texts(spark, root),
        "dev_texts": inputs.dev_texts(spark, root),
        "test_texts": inputs.test_texts(spark, root),
    }
    per_table = []
    for table, frame in tables.items():
        names = [c for t, c in cols if t == table]
        # Only missing values (short tokens) are carried into the exploded rows;
        # ordinary texts become null before the explode.
        flagged = F.array(*[
            F.when(is_missing(c, MISSING_TOKENS), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("token")))
            for c in names
        ])
        per_table.append(
            frame.select(F.lit(table).alias("table_name"), F.explode(F.filter(flagged, lambda s: s.isNotNull())).alias("p"))
            .select("table_name", "p.column_name", "p.token")
        )
    missing = per_table[0]
    for part in per_table[1:]:
        missing = missing.unionByName(part)
    return missing.groupBy("table_name", "column_name", "token").agg(F.count("*").alias("n_rows"))


# Equivalent SQL (DuckDB, tables registered as views under their names) that
# states what the jobs above return; the tests compare each job with it.
_NA = ", ".join("'" + t + "'" for t in MISSING_TOKENS)


def _name_sql(col: str) -> str:
    return f"CASE WHEN {col} IS NULL OR {col} IN ({_NA}) THEN 'nan' ELSE {col} END"


AS_TEXT_LABELS_SQL = f"SELECT row_pos, {_name_sql('label')} AS label_text FROM train_texts"

MISSING_TEXT_FILL_SQL = f"SELECT row_pos, id, {_name_sql('text')} AS text_used FROM test_texts"

_VOCAB_CTE = f"""
vocab AS (
  SELECT label, CAST(row_number() OVER (ORDER BY first_pos, label) - 1 AS INTEGER) AS label_id
  FROM (SELECT {_name_sql('label')} AS label, min(row_pos) AS first_pos FROM train_texts GROUP BY 1)
)"""

LABEL_VOCABULARY_SQL = f"WITH {_VOCAB_CTE} SELECT label, label_id FROM vocab"

ENCODE_TRAIN_LABELS_SQL = f"""
WITH {_VOCAB_CTE}
SELECT t.row_pos, v.label, v.label_id
FROM (SELECT row_pos, {_name_sql('label')} AS label FROM train_texts) t JOIN vocab v USING (label)"""

ENCODE_DEV_LABELS_SQL = f"""
WITH {_VOCAB_CTE}
SELECT d.row_pos, d.label, v.label_id
FROM (SELECT row_pos, {_name_sql('label')} AS label FROM dev_texts) d LEFT JOIN vocab v USING (label)"""

ENCODE_DEV_LABELS_DROP_SQL = f"""
WITH {_VOCAB_CTE}
SELECT d.row_pos, d.label, v.label_id
FROM (SELECT row_pos, {_name_sql('label')} AS label FROM dev_texts) d JOIN vocab v USING (label)"""

UNSEEN_DEV_LABELS_SQL = f"""
SELECT {_name_sql('label')} AS label, count(*) AS n_rows FROM dev_texts
WHERE {_name_sql('label')} NOT IN (SELECT {_name_sql('label')} FROM train_texts)
GROUP BY 1"""

LABEL_DISTRIBUTION_SQL = f"""
SELECT label, n_rows, CAST(row_number() OVER (ORDER BY n_rows DESC, label) AS INTEGER) AS rank
FROM (SELECT label, count(*) AS n_rows FROM train_texts
      WHERE label IS NOT NULL AND label NOT IN ({_NA}) GROUP BY label)"""

SPLIT_SUMMARY_SQL = f"""
SELECT split, count(*) AS n_rows,
       CASE WHEN split = 'test' THEN NULL ELSE count(DISTINCT {_name_sql('label')}) END AS n_classes,
       sum(CASE WHEN text IS NULL OR text IN ({_NA}) THEN 1 ELSE 0 END) AS n_missing_text
FROM (SELECT 'train' AS split, text, label FROM train_texts
      UNION ALL SELECT 'dev', text, label FROM dev_texts
      UNION ALL SELECT 'test', text, NULL FROM test_texts)
GROUP BY split"""

SPLIT_LABEL_COUNTS_SQL = f"""
SELECT split, label, n_rows, n_rows / sum(n_rows) OVER (PARTITION BY split) AS share
FROM (SELECT split, {_name_sql('label')} AS label, count(*) AS n_rows
      FROM (SELECT 'train' AS split, label FROM train_texts UNION ALL SELECT 'dev', label FROM dev_texts)
      GROUP BY 1, 2)"""

MISSING_VALUE_REPORT_SQL = f"""
SELECT table_name, column_name, token, count(*) AS n_rows FROM (
  SELECT 'train_texts' AS table_name, 'text' AS column_name, text AS token FROM train_texts
  UNION ALL SELECT 'train_texts', 'label', label FROM train_texts
  UNION ALL SELECT 'dev_texts', 'text', text FROM dev_texts
  UNION ALL SELECT 'dev_texts', 'label', label FROM dev_texts
  UNION ALL SELECT 'test_texts', 'text', text FROM test_texts)
WHERE token IS NULL OR token IN ({_NA})
GROUP BY 1, 2, 3"""


def dev_train_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Dev rows whose exact text also occurs in train (these flatter dev
    scores), with the train rows holding it and whether every such train row
    carries the dev row's class name.

    Train rows are reduced to one row per distinct text (keyed by a hash of
    the text, then compared exactly) before the join, so a text repeated
    many times costs one row on the joined side.
    """
    train = inputs.train_texts(spark, root).select(
        F.sha2(F.col("text"), 256).alias("_h"), "text", as_text("label").alias("_name")
    ).where(F.col("text").isNotNull())
    per_text = train.groupBy("_h", "text").agg(
        F.count("*").alias("n_train_rows"),
        F.min("_name").alias("_lo"),
        F.max("_name").alias("_hi"),
    )
    dev = inputs.dev_texts(spark, root).select(
        "row_pos", F.sha2(F.col("text"), 256).alias("_h"), "text", as_text("label").alias("label")
    ).where(F.col("text").isNotNull())
    joined = dev.join(per_text, ["_h", "text"], "inner")
    return joined.select(
        "row_pos", "label", "n_train_rows",
        ((F.col("_lo") == F.col("label")) & (F.col("_hi") == F.col("label"))).alias("same_label"),
    )


DEV_TRAIN_OVERLAP_SQL = f"""
WITH t AS (SELECT text, count(*) AS n_train_rows, min({_name_sql('label')}) AS lo, max({_name_sql('label')}) AS hi
           FROM train_texts WHERE text IS NOT NULL GROUP BY text)
SELECT d.row_pos, {_name_sql('d.label')} AS label, t.n_train_rows,
       (t.lo = {_name_sql('d.label')} AND t.hi = {_name_sql('d.label')}) AS same_label
FROM dev_texts d JOIN t ON d.text = t.text"""
