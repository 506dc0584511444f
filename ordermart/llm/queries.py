"""Ready-made jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm import fingerprints, line_dedup, ngram_join, packing, quality_rules, sentencepiece, substring_dedup, suffix_dedup, vector_graph, warc
from ordermart.session import work_dir


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def substring_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one holds, and how many bytes were removed."""
    return substring_dedup.drop_repeated_substrings(documents(spark, folder)).select("doc_id", "removed_bytes", "text")


def quality_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """The counts and the verdict of the quality rules for every document."""
    return quality_rules.judge(documents(spark, folder)).select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_lines", "n_stop_words")


def packing_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens of the byte-level vocabulary in TOKENIZER_DIR."""
    return packing.pack(documents(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def fingerprints_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's digest beside that of an edited copy, and how like it is to the copy and to the next document."""
    return fingerprints.compare_with_edits(documents(spark, folder))


def web_archive_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to web archives and read back: its payload's size and digest, and which page a revisit refers to."""
    path = work_dir(spark, "archives")
    warc.write_archives(spark.read.parquet(f"{folder}/pages.parquet"), path)
    return warc.read_archives(spark, path, payloads=False).select(
        warc.page_of(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"),
        warc.page_of(F.col("refers_to")).alias("refers_to"), "problem")


def ngram_jaccard_job(spark: SparkSession, folder: str) -> DataFrame:
    """The component of near-duplicates that each document belongs to."""
    return ngram_join.link_documents(documents(spark, folder))


def suffix_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the strings of 200 bytes that the corpus holds more than once."""
    done = suffix_dedup.drop_repeated_strings(documents(spark, folder))
    n_bytes = F.coalesce(F.octet_length("doc.text"), F.lit(0)).cast("long")
    return done.select("doc.doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.octet_length("kept")).alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def line_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that came before, and how many lines were removed."""
    return line_dedup.drop_repeated_lines(documents(spark, folder)).select("doc_id", "removed_lines", "text")


def sentencepiece_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ids of every document in the SentencePiece vocabulary in TOKENIZER_DIR, and the text decoded from them."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = documents(spark, folder).select("doc_id", sentencepiece.encode(F.col("text"), path).alias("ids"))
    return encoded.select("doc_id", "ids", sentencepiece.decode(F.col("ids"), path).alias("decoded"))


def nearest_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest of all embeddings for one in fifty of them, found by a graph index."""
    vectors = vector_graph.usable(spark.read.parquet(f"{folder}/embeddings.parquet"), "vec_id", "embedding")
    return vector_graph.search(vector_graph.build_index(vectors), vectors.where("id % 50 = 0"))
