"""Reading the input tables of a batch from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet`` as a DataFrame."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Spread a table that arrives in fewer partitions than the cluster has cores.

    Message tables are often written as a few large row groups, which Spark
    cannot split.  Per-row parsing is CPU-bound, so such input is dealt out
    round-robin once; input that is already split finely is left alone.
    Meant for a freshly read table, whose partition count is known from the
    file listing without running anything.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_messages(spark: SparkSession, folder: str, name: str = "edi_messages") -> DataFrame:
    """The received EDI files of a batch, spread for per-row parsing."""
    return spread(read_table(spark, folder, name))
