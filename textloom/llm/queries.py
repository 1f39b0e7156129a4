"""Jobs over a folder of corpus tables, each applying one operator to whole tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.llm import (chat, clusters, language_id, mixing, ngram_model, packing, phrases, quality_classifier, quality_rules,
                          secret_scan, simhash, token_files)
from textloom.model.distributed import ship_package
from textloom.session import run_dir, settle


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{root}/{name}.parquet")


def _remainder(n: int) -> Column:
    """Which of ``n`` parts a document belongs to, by its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % n


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Words that a 5:2:1 mix of the sources takes from each document, and in which slots of the mix."""
    taken = mixing.words_taken(mixing.mix_sources(_table(spark, root, "documents")))
    return taken.select("doc_id", "size", "source_size", "target", "taken", "slots")


def packed_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each document's tokens lie in training sequences of 1024."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = packing.token_pieces(_table(spark, root, "documents"), os.path.join(folder, "byte_bpe_50k.json"))
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in each document: counts by kind, and all spans."""
    found = _table(spark, root, "documents").select("doc_id", secret_scan.secret_spans(F.col("text")).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    base = F.filter("found", lambda s: s["kind"] != "novel")
    return found.select("doc_id", *map(count, secret_scan.KINDS[:3]),
                        F.sha2(secret_scan.spans_text(base), 256).alias("base_sha256"),
                        secret_scan.spans_text(F.col("found")).alias("spans"), count("novel"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Word statistics of each document, and whether fixed limits and learned rules keep it."""
    stats = settle(quality_rules.with_statistics(_table(spark, root, "documents")).select(
        "doc_id", *quality_rules.COUNTS, *[f for f in quality_rules.FEATURES if f != "n_words"]))
    rules = quality_rules.learn_rules(stats.join(_table(spark, root, "labels").select("doc_id", "quality"), "doc_id"))
    return stats.select("doc_id", *quality_rules.COUNTS, quality_rules.fails_limits().alias("base_failed"),
                        (~quality_rules.fails_limits() & quality_rules.keeps(rules)).alias("kept"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """The SimHash of each document and the group of near copies it belongs to."""
    return simhash.near_copies(_table(spark, root, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, learned from three quarters of them."""
    docs = _table(spark, root, "documents").withColumn("held_out", _remainder(4) == 2)
    model = language_id.train(docs.where("NOT held_out"))
    return docs.select("doc_id", "held_out", language_id.predict(docs, model).alias("p")).select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is of good quality, learned from two thirds of the labels."""
    docs = _table(spark, root, "documents").select("doc_id", "text", "n_chars", (_remainder(3) == 1).alias("held_out"))
    labels = _table(spark, root, "labels").where(_remainder(3) != 1)
    model = quality_classifier.train(docs, labels, "quality", metadata=["n_chars"])
    scored = docs.select("doc_id", "held_out", quality_classifier.predict(docs, model, metadata=["n_chars"]).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def corpus_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of each document under a model of nine tenths of them."""
    scored = ngram_model.score_texts(_table(spark, root, "documents"), _remainder(10) != 0)
    return scored.select("doc_id", (~F.col("learned_from")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def speaker_views(spark: SparkSession, root: str) -> DataFrame:
    """Each conversation rendered from the side of each speaker."""
    return chat.speaker_views(_table(spark, root, "conversations"))


def collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 phrases of each language that hold together most."""
    return phrases.collocations(_table(spark, root, "documents")).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")


def stored_tokens(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each document's token ids lie in files written anew, and a checksum of those read back."""
    folder = run_dir(spark, "token_files", root)
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(_table(spark, root, "documents"), folder, vocabulary)
    return token_files.read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of each embedding, its distance from the centroid, and how tight the clusters are."""
    return clusters.cluster(clusters.whole_vectors(_table(spark, root, "embeddings"))).drop("v")
