"""Staging CSV files: UTF-8, a header row, fixed column order, values as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
}


def staging_csv_write(df: DataFrame, path: str, columns: list[str]) -> int:
    """Overwrite ``path`` with ``df`` as CSV in ``columns`` order; returns the rows written.

    A header row comes first; dates are ISO; NULL is an empty field; values are
    not trimmed and quotes are doubled.  The output is a folder of part files,
    which ``staging_csv_read`` reads as one file.
    """
    text = df.select(
        *[F.col(c).cast("string").alias(c) if not isinstance(df.schema[c].dataType, T.DateType)
          else F.date_format(c, "yyyy-MM-dd").alias(c) for c in columns]
    )
    obs = Observation(f"rows_{abs(hash(path))}")
    (
        text.observe(obs, F.count(F.lit(1)).alias("rows"))
        .write.mode("overwrite")
        .options(**CSV_OPTIONS)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("nullValue", "")
        .option("emptyValue", "")
        .csv(path)
    )
    return int(obs.get["rows"])


def staging_csv_read(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a staging CSV as text, binding columns by header name.

    A missing path, an empty file or a file with only a header gives zero rows
    with the same columns.  Empty fields read as empty strings; nothing is
    trimmed; embedded quotes, commas and newlines are kept.  Header columns
    the spec lacks are ignored; spec columns the header lacks read as NULL.
    """
    empty = spark.createDataFrame([], T.StructType([T.StructField(c, T.StringType()) for c in columns]))
    try:
        raw = (
            spark.read.options(**CSV_OPTIONS)
            .option("multiLine", "true")
            .option("inferSchema", "false")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .option("mode", "FAILFAST")
            .csv(path)
        )
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return empty
        raise
    present = set(raw.columns)
    return raw.select(
        *[F.coalesce(F.col(c), F.lit("")).alias(c) if c in present else F.lit(None).cast("string").alias(c)
          for c in columns]
    )
