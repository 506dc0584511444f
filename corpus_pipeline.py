"""From raw documents to packed training sequences, in stages that are each a table of their own."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.line_dedup import drop_repeated_lines
from ordermart.llm.ngram_join import link_documents
from ordermart.llm.packing import pack
from ordermart.llm.quality_rules import keep_good
from ordermart.llm.substring_dedup import drop_repeated_substrings
from ordermart.session import cut, work_dir, work_tables


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good(docs)


def _shortened(docs: DataFrame, columns: list[str], removed: str) -> DataFrame:
    """Shortened documents with their new length; those of which no word is left go."""
    # The one-element generator keeps the filter from being pushed below the shortening, which would then run twice.
    left = docs.select(F.inline(F.array(F.struct("*")))).where((F.col(removed) == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return left.withColumn("n_chars", F.char_length("text").cast("long")).select(columns)


def lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that came before."""
    return _shortened(drop_repeated_lines(docs), docs.columns, "removed_lines")


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates: that with the smallest id.

    Rows are told apart by id and text, so texts that share an id are judged each on
    its own. Of rows repeated exactly one stays. Texts without words all stay.
    """
    keyed = docs.withColumn("row_key", F.xxhash64("doc_id", "text"))
    groups = link_documents(keyed, "row_key").where("n_shingles > 0").groupBy(F.col("doc_id").alias("row_key")).agg(
        F.first("component_id").alias("component"), F.count(F.lit(1)).alias("copies"))
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    ids = keyed.select("row_key", "doc_id").distinct()
    sized = cut(groups.join(ids, "row_key").select("row_key", "component", "copies", rank.alias("rank")), "groups")
    first = sized.groupBy("component").agg(F.min("rank").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    judged = cut(sized.join(first, "component", "left").select(
        "row_key", (F.coalesce(F.col("first.row_key"), "row_key") == F.col("row_key")).alias("stays"), "copies").where("not stays or copies > 1"), "repeats")
    once = keyed.join(judged.where("stays"), "row_key", "left_semi").dropDuplicates(["row_key"])
    return keyed.join(judged, "row_key", "left_anti").union(once).select(docs.columns)


def passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that an earlier one holds."""
    return _shortened(drop_repeated_substrings(docs), docs.columns, "removed_bytes")


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents, placed in training sequences."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality),
    ("line dedup", lines),
    ("n-gram Jaccard join", near_duplicates),
    ("substring dedup", passages),
    ("best-fit packing", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table; each reads what the one before has written."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    path = work_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        with work_tables(spark):
            stage(spark, docs, folder).write.parquet(f"{path}/{k}")
        docs = spark.read.parquet(f"{path}/{k}")
    return docs
