"""Labels repaired before training: one spelling for each class, one class for each text."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.functions.text import MISSING_TOKENS, is_missing
from textloom.plans import inputs
from textloom.session import run_dir

log = logging.getLogger(__name__)


def class_spellings(df: DataFrame, label_col: str = "label") -> DataFrame:
    """Each label that names a class, as written: ``label``, ``class``, ``n_rows``.

    Labels that differ only in case and outer white space are one class, called
    by its most frequent trimmed spelling, the smallest on ties.
    """
    trimmed = F.regexp_replace("label", r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$", "")
    written = df.groupBy(F.col(label_col).alias("label")).agg(F.count("*").alias("n_rows")).withColumn("_name", trimmed)
    written = written.where(~is_missing("_name")).withColumn("_key", F.lower("_name"))
    names = written.groupBy("_key", "_name").agg(F.sum("n_rows").alias("_n")).groupBy("_key").agg(
        F.min(F.struct(-F.col("_n"), "_name"))["_name"].alias("class"))
    return written.join(names, "_key").select("label", "class", "n_rows")


def _voter(text: Column) -> Column:
    """What rows voting together share; null for rows that vote alone."""
    return F.when(~is_missing(text) & text.rlike(r"\P{IsWhite_Space}"), F.sha2(text, 256))


def settle_rows(df: DataFrame, out: str, text_col: str = "text", label_col: str = "label") -> DataFrame:
    """``df`` with ``settled``, ``votes`` and ``top_votes``, and written to ``out``.

    Rows with equal text get the class that most of them name, null on a tie or
    if none names one; rows without text keep their own class.  ``out`` gets

    * ``rows/trainable=true``: a train table, its labels the settled ones
      (``given_label`` has the label as it was); rows without a class lie in
      ``rows/trainable=false``;
    * ``ties``: the classes and votes of each text that people must decide;
    * ``spellings``: the labels merged into each class.
    """
    spark = df.sparkSession
    class_spellings(df, label_col).write.parquet(f"{out}/spellings")
    spellings = spark.read.parquet(f"{out}/spellings")

    own = spellings.select(F.col("label").alias("_label"), F.col("class").alias("_class"))
    rows = df.withColumn("_voter", _voter(F.col(text_col)))
    # Only rows are counted here; copies of a text shrink to one row per class before they are shuffled.
    ballots = rows.where("_voter IS NOT NULL").groupBy("_voter", F.col(label_col).alias("_label")).agg(F.count("*").alias("_n"))
    ballots = ballots.join(own, "_label").groupBy("_voter", "_class").agg(F.sum("_n").alias("_n"))
    # The smallest and the largest name among those with most votes differ on a tie.
    first, last = F.min(F.struct(-F.col("_n"), "_class"))["_class"], F.max(F.struct("_n", "_class"))["_class"]
    results = ballots.groupBy("_voter").agg(F.when(first == last, first).alias("_winner"), F.sum("_n").alias("_votes"),
                                            F.max("_n").alias("_top"))

    alone = F.col("_voter").isNull()
    single = F.col("_class").isNotNull().cast("bigint")
    counted = lambda c: F.when(alone, single).otherwise(F.coalesce(c, F.lit(0).cast("bigint")))
    settled = F.when(alone, F.col("_class")).otherwise(F.col("_winner"))
    marked = rows.join(own, F.col(label_col) == F.col("_label"), "left").join(results, "_voter", "left").select(
        *[settled.alias(c) if c == label_col else F.col(c) for c in df.columns],
        F.col(label_col).alias("given_label"), F.col("_class").alias("given_class"),
        counted(F.col("_votes")).alias("votes"), counted(F.col("_top")).alias("top_votes"), settled.isNotNull().alias("trainable"))
    marked.write.partitionBy("trainable").parquet(f"{out}/rows")
    done = spark.read.schema(marked.schema).parquet(f"{out}/rows")

    tied = done.where("NOT trainable AND votes > 0 AND given_class IS NOT NULL")
    tied.groupBy(F.col(text_col).alias("text"), F.col("given_class").alias("class")).agg(F.count("*").alias("votes")).write.parquet(
        f"{out}/ties")
    log.info("settled labels, ties and spellings are in %s", out)
    return done.withColumns({"settled": F.col(label_col), label_col: F.col("given_label")}).select(
        *df.columns, "settled", "votes", "top_votes")


def settle_labels(spark: SparkSession, root: str) -> DataFrame:
    """The class each train row should be trained with, by the votes of all rows with its text."""
    return settle_rows(inputs.train_texts(spark, root), run_dir(spark, "settle_labels", root)).select(
        "row_pos", "label", "settled", "votes", "top_votes")


# Equivalent SQL (DuckDB).
_TOKENS = ", ".join(f"'{t}'" for t in MISSING_TOKENS)
SETTLE_LABELS_SQL = rf"""
WITH named AS (
  SELECT row_pos, text, label, regexp_replace(label, '^[\t-\r\x{{85}}\p{{Z}}]+|[\t-\r\x{{85}}\p{{Z}}]+$', '', 'g') AS name,
         CASE WHEN text IN ({_TOKENS}) OR NOT regexp_matches(text, '[^\t-\r\x{{85}}\p{{Z}}]') THEN NULL ELSE text END AS voter
  FROM train_texts),
spelled AS (SELECT lower(name) AS key, name, count(*) AS n FROM named WHERE name NOT IN ({_TOKENS}) GROUP BY ALL),
classes AS (SELECT DISTINCT ON (key) key, name AS class FROM spelled ORDER BY key, n DESC, name),
rows AS (
  SELECT n.row_pos, n.label, n.voter, c.class
  FROM named n LEFT JOIN classes c ON c.key = lower(n.name) AND n.name NOT IN ({_TOKENS})),
ballots AS (SELECT voter, class, count(*) AS n FROM rows WHERE voter IS NOT NULL AND class IS NOT NULL GROUP BY ALL),
tops AS (SELECT voter, sum(n) AS votes, max(n) AS top FROM ballots GROUP BY voter),
winners AS (
  SELECT t.voter, votes, top, CASE WHEN count(*) = 1 THEN min(b.class) END AS winner
  FROM tops t JOIN ballots b ON b.voter = t.voter AND b.n = t.top GROUP BY ALL)
SELECT r.row_pos, r.label, CASE WHEN r.voter IS NULL THEN r.class ELSE w.winner END AS settled,
       CASE WHEN r.voter IS NULL THEN (r.class IS NOT NULL)::BIGINT ELSE coalesce(w.votes, 0) END AS votes,
       CASE WHEN r.voter IS NULL THEN (r.class IS NOT NULL)::BIGINT ELSE coalesce(w.top, 0) END AS top_votes
FROM rows r LEFT JOIN winners w ON w.voter = r.voter"""
