"""EDI message sources: a table of received files, or a landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions import valid_utf8_text
from ordermart.operators.joins import maybe_broadcast


def edi_scan(messages: DataFrame, *keep: str) -> DataFrame:
    """``(file, text)`` per received file: content decoded as UTF-8, invalid bytes dropped.

    ``messages`` holds ``file`` and ``content`` (binary); ``keep`` names other
    columns to carry along, such as ``received_at``.
    """
    return messages.select("file", *keep, valid_utf8_text(F.col("content")).alias("text"))


def distinct_deliveries(messages: DataFrame) -> DataFrame:
    """``messages`` with rows equal in file and content taken once.

    Digests find the names delivered again, and only the bodies of those are
    shuffled and compared.
    """
    digest = [F.col("file"), F.sha2("content", 256).alias("_digest"), F.octet_length("content").alias("_length")]
    again = messages.groupBy(*digest).count().where("count > 1").select("file").distinct()
    again = maybe_broadcast(again)
    repeated = messages.join(again, "file", "left_semi").dropDuplicates(["file", "content"])
    return messages.join(again, "file", "left_anti").unionByName(repeated)


def read_edi_dir(spark: SparkSession, directory: str) -> DataFrame:
    """Every ``*.edi`` file directly in ``directory`` as ``(file, content, received_at)``.

    An empty directory gives no rows; files in folders below it are not read.  Spark skips names starting with '_' or '.'.
    """
    raw = spark.read.format("binaryFile").option("pathGlobFilter", "*.edi").load(directory)
    return raw.select(
        F.col("path").alias("file"),
        "content",
        F.col("modificationTime").alias("received_at"),
    )
