"""The words that set each class of labelled texts apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textloom.functions.text import is_missing
from textloom.plans import inputs


def exact_ratio(a: str, b: str, digits: int = 30) -> Column:
    """``a / b`` of whole numbers as an array that sorts as the fraction does:
    the whole part, then six decimal digits at a time.

    Different fractions with denominators up to 10**12 give different arrays.
    """
    return F.expr(f"""aggregate(
        sequence(1, {digits // 6}), named_struct('left', {a} % {b}, 'parts', array({a} DIV {b})),
        (done, _) -> named_struct('left', done.left * 1000000 % {b}, 'parts', array_append(done.parts, done.left * 1000000 DIV {b})),
        done -> done.parts)""")


def distinctive_terms(df: DataFrame, top: int = 20, least: int = 5, text_col: str = "text", label_col: str = "label") -> DataFrame:
    """Up to ``top`` terms of each label that are more common in its rows than
    in all others: label, rank, term, class_rows, other_rows, score.

    Terms are runs of letters and digits as written, and count once a row.
    The score compares the shares of rows that hold the term, each with one
    row more that does and one that doesn't.  Rows without text or label are
    left out, as are terms in fewer than ``least`` rows of the class.
    """
    rows = df.where(~is_missing(text_col) & ~is_missing(label_col)).select(F.col(label_col).alias("label"), F.col(text_col).alias("text"))
    terms = F.array_distinct(F.regexp_extract_all("text", F.lit(r"([\p{L}\p{N}]+)")))
    counts = rows.select("label", F.explode(terms).alias("term")).groupBy("label", "term").agg(F.count("*").alias("class_rows"))
    everywhere = counts.groupBy("term").agg(F.sum("class_rows").alias("_all_rows"))
    # One row per class.
    sizes = rows.groupBy("label").agg(F.count("*").alias("_n")).withColumn("_total", F.sum("_n").over(Window.partitionBy()))

    found = counts.where(F.col("class_rows") >= least).join(everywhere, "term").join(sizes, "label")
    found = found.select(
        "label", "term", "class_rows", (F.col("_all_rows") - F.col("class_rows")).alias("other_rows"),
        (F.col("class_rows") + 1).alias("_a"), (F.col("_all_rows") - F.col("class_rows") + 1).alias("_b"),
        (F.col("_n") + 2).alias("_in"), (F.col("_total") - F.col("_n") + 2).alias("_out"))
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    found = found.where(exact("_a") * exact("_out") > exact("_in") * exact("_b"))
    # Within a class the sizes are the same, so the counts alone decide.
    order = Window.partitionBy("label").orderBy(F.desc("_ratio"), "term")
    return found.withColumn("_ratio", exact_ratio("_a", "_b")).withColumn("rank", F.row_number().over(order)).where(
        F.col("rank") <= top).select("label", "rank", "term", "class_rows", "other_rows",
                                     ((F.col("_a") / F.col("_in")) / (F.col("_b") / F.col("_out"))).alias("score"))


def class_terms(spark: SparkSession, root: str) -> DataFrame:
    """The 20 most distinctive terms of each train class."""
    return distinctive_terms(inputs.train_texts(spark, root))
