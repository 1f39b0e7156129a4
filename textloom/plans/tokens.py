"""Jobs that tokenize, hash, truncate and pad text with the built-in tokenizer.

All of them are narrow projections except the batch jobs, which need
global row numbers (one range shuffle) and a per-batch window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.functions.subword import subword_ids
from textloom.functions.text import MISSING_TOKENS, as_text
from textloom.functions.tokens import (
    MAX_LENGTH,
    attention_mask,
    hashed_ids,
    pad_ids,
    token_count,
    truncate_ids as wrap_ids,
    word_tokens,
)
from textloom.operators import labels as L
from textloom.operators.batching import pad_to_longest as pad_batch
from textloom.operators.batching import padding_cost
from textloom.operators.ordering import assign_batches as number_batches
from textloom.plans import inputs
from textloom.session import spread

KEEP = MAX_LENGTH - 2  # tokens left after the start and end markers


def _sequence(text_col: str = "text"):
    """[start] + ids of the first 510 tokens + [end]; only those tokens are hashed."""
    return wrap_ids(hashed_ids(word_tokens(as_text(text_col)), limit=KEEP), MAX_LENGTH)


def tokenize_words(spark: SparkSession, root: str) -> DataFrame:
    """Every train text split into built-in word tokens, label kept."""
    train = spread(inputs.train_texts(spark, root))
    return train.select("row_pos", "label", word_tokens(as_text("text")).alias("tokens"))


def token_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Tokens per train text and how many survive the 512-token limit."""
    train = spread(inputs.train_texts(spark, root))
    n = token_count(as_text("text")).cast("int")
    return train.select("row_pos", n.alias("n_tokens")).select(
        "row_pos",
        "n_tokens",
        F.least(F.col("n_tokens"), F.lit(KEEP)).alias("kept"),
        (F.col("n_tokens") > KEEP).alias("truncated"),
    )


def token_ids_hashed(spark: SparkSession, root: str) -> DataFrame:
    """Stand-in integer ids of every train token, in order, no markers."""
    train = spread(inputs.train_texts(spark, root))
    return train.select("row_pos", hashed_ids(word_tokens(as_text("text"))).alias("ids"))


def truncate_ids(spark: SparkSession, root: str) -> DataFrame:
    """Train token ids cut to the limit and wrapped in start and end markers."""
    train = spread(inputs.train_texts(spark, root))
    return train.select("row_pos", _sequence().alias("input_ids"))


def pad_fixed(spark: SparkSession, root: str) -> DataFrame:
    """Every train text as exactly 512 ids with markers and padding, plus mask."""
    train = spread(inputs.train_texts(spark, root))
    seq = train.select("row_pos", _sequence().alias("_seq"))
    return seq.select(
        "row_pos",
        pad_ids("_seq", MAX_LENGTH).alias("input_ids"),
        attention_mask("_seq", MAX_LENGTH).alias("attention_mask"),
    )


def truncation_report(spark: SparkSession, root: str) -> DataFrame:
    """Per split: texts over the limit, tokens truncation drops, longest text."""
    rows = spread(inputs.all_splits(spark, root)).select("split", token_count(as_text("text")).alias("n"))
    return rows.groupBy("split").agg(
        F.count("*").alias("n_rows"),
        F.sum((F.col("n") > KEEP).cast("bigint")).alias("n_truncated"),
        F.sum(F.greatest(F.col("n") - KEEP, F.lit(0))).cast("bigint").alias("tokens_dropped"),
        F.max("n").cast("bigint").alias("max_tokens"),
    )


def assign_batches(spark: SparkSession, root: str) -> DataFrame:
    """Test rows in file order cut into consecutive scoring batches of 16."""
    test = inputs.test_texts(spark, root).select("row_pos")
    return number_batches(test, "row_pos", 16).select("row_pos", "batch_id", "slot")


def pad_to_longest(spark: SparkSession, root: str) -> DataFrame:
    """Test token ids padded to the longest row of their batch of 16, with mask."""
    test = spread(inputs.test_texts(spark, root)).select("row_pos", _sequence().alias("input_ids"))
    batched = number_batches(test, "row_pos", 16)
    return pad_batch(batched, "input_ids", "batch_id").select(
        "row_pos", "batch_id", "input_ids", "attention_mask"
    )


def batch_padding_cost(spark: SparkSession, root: str) -> DataFrame:
    """Per batch of 16: token cells used by dynamic against fixed padding."""
    test = spread(inputs.test_texts(spark, root)).select(
        "row_pos", (F.least(token_count(as_text("text")), F.lit(KEEP)) + 2).alias("length")
    )
    batched = number_batches(test, "row_pos", 16)
    return padding_cost(batched, "length", "batch_id", MAX_LENGTH)


def encode_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Train and dev ready for training: class ids from the train vocabulary,
    512 token ids and masks."""
    vocab = L.label_vocabulary(inputs.train_texts(spark, root))
    rows = spread(inputs.labelled_splits(spark, root))
    encoded = L.encode_labels(rows, vocab, "label", on_unseen="null").select(
        "split", "row_pos", "label_id", _sequence().alias("_seq")
    )
    return encoded.select(
        "split",
        "row_pos",
        "label_id",
        pad_ids("_seq", MAX_LENGTH).alias("input_ids"),
        attention_mask("_seq", MAX_LENGTH).alias("attention_mask"),
    )


# Equivalent SQL (DuckDB) stating what the jobs above return.
_NA = ", ".join("'" + t + "'" for t in MISSING_TOKENS)
_TEXT = f"CASE WHEN text IS NULL OR text IN ({_NA}) THEN 'nan' ELSE text END"
_TOKENS = f"regexp_extract_all({_TEXT}, '[\\p{{L}}\\p{{N}}]+|[^\\p{{L}}\\p{{N}} \\t\\r\\n]')"
_IDS = f"list_transform({_TOKENS}, lambda t: CAST(('0x' || substr(md5(t), 1, 8))::UBIGINT % 65532 + 4 AS INTEGER))"
_SEQ = f"[0] || list_slice({_IDS}, 1, 510) || [2]"

TOKENIZE_WORDS_SQL = f"SELECT row_pos, label, {_TOKENS} AS tokens FROM train_texts"
TOKEN_LENGTHS_SQL = f"""
SELECT row_pos, n AS n_tokens, least(n, 510) AS kept, n > 510 AS truncated
FROM (SELECT row_pos, CAST(len({_TOKENS}) AS INTEGER) AS n FROM train_texts)"""
TOKEN_IDS_HASHED_SQL = f"SELECT row_pos, {_IDS} AS ids FROM train_texts"
TRUNCATE_IDS_SQL = f"SELECT row_pos, {_SEQ} AS input_ids FROM train_texts"
PAD_FIXED_SQL = f"""
SELECT row_pos, list_resize(seq, 512, 1) AS input_ids,
       list_resize(list_transform(seq, lambda x: 1), 512, 0) AS attention_mask
FROM (SELECT row_pos, {_SEQ} AS seq FROM train_texts)"""
TRUNCATION_REPORT_SQL = f"""
SELECT split, count(*) AS n_rows, sum(CASE WHEN n > 510 THEN 1 ELSE 0 END) AS n_truncated,
       sum(greatest(n - 510, 0)) AS tokens_dropped, max(n) AS max_tokens
FROM (SELECT 'train' AS split, len({_TOKENS}) AS n FROM train_texts
      UNION ALL SELECT 'dev', len({_TOKENS}) FROM dev_texts
      UNION ALL SELECT 'test', len({_TOKENS}) FROM test_texts)
GROUP BY split"""
ASSIGN_BATCHES_SQL = """
SELECT row_pos, (r // 16) AS batch_id, CAST(r % 16 AS INTEGER) AS slot
FROM (SELECT row_pos, row_number() OVER (ORDER BY row_pos) - 1 AS r FROM test_texts)"""
PAD_TO_LONGEST_SQL = f"""
WITH s AS (SELECT row_pos, (row_number() OVER (ORDER BY row_pos) - 1) // 16 AS batch_id, {_SEQ} AS seq
           FROM test_texts),
w AS (SELECT *, max(len(seq)) OVER (PARTITION BY batch_id) AS width FROM s)
SELECT row_pos, batch_id, list_resize(seq, width, 1) AS input_ids,
       list_resize(list_transform(seq, lambda x: 1), width, 0) AS attention_mask FROM w"""
BATCH_PADDING_COST_SQL = f"""
WITH s AS (SELECT (row_number() OVER (ORDER BY row_pos) - 1) // 16 AS batch_id,
                  least(len({_TOKENS}), 510) + 2 AS len FROM test_texts)
SELECT batch_id, CAST(count(*) AS INTEGER) AS n_rows, CAST(max(len) AS INTEGER) AS width,
       sum(len) AS real_cells, count(*) * max(len) AS padded_cells, count(*) * 512 AS fixed_cells
FROM s GROUP BY batch_id"""
ENCODE_CORPUS_SQL = f"""
WITH vocab AS (
  SELECT label, CAST(row_number() OVER (ORDER BY first_pos, label) - 1 AS INTEGER) AS label_id
  FROM (SELECT CASE WHEN label IS NULL OR label IN ({_NA}) THEN 'nan' ELSE label END AS label,
               min(row_pos) AS first_pos FROM train_texts GROUP BY 1)
),
rows AS (
  SELECT 'train' AS split, row_pos, text, label FROM train_texts
  UNION ALL SELECT 'dev', row_pos, text, label FROM dev_texts
),
s AS (
  SELECT split, row_pos, CASE WHEN label IS NULL OR label IN ({_NA}) THEN 'nan' ELSE label END AS label,
         {_SEQ} AS seq FROM rows
)
SELECT s.split, s.row_pos, v.label_id, list_resize(seq, 512, 1) AS input_ids,
       list_resize(list_transform(seq, lambda x: 1), 512, 0) AS attention_mask
FROM s LEFT JOIN vocab v USING (label)"""


def tokenize_subword(spark: SparkSession, root: str) -> DataFrame:
    """Bare subword ids of every text of all splits, by the pretrained
    tokenizer stored in the table ``tokenizers`` (the latest one saved)."""
    saved = spark.read.parquet(f"{root}/tokenizers.parquet")
    latest = saved.orderBy(F.desc("saved_at"), F.desc("tokenizer_id")).select("tokenizer_json").first()
    if latest is None:
        raise ValueError("the table tokenizers holds no tokenizer")
    rows = spread(inputs.all_splits(spark, root).select("split", "row_pos", "text"))
    return subword_ids(rows, latest["tokenizer_json"]).select("split", "row_pos", "ids")
