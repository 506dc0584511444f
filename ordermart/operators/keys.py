"""Surrogate keys: new rows get ``start + rank of their business key``.

A global ``row_number`` over an unpartitioned window would send every row to
one task, so it is used only for new-key sets counted small.  Larger sets are
range-partitioned and sorted by key; each row's position inside its partition
is pinned by writing the rows to the shared checkpoint folder, and a
per-partition count (one row per partition, so its size is bounded by the
partition count) turns positions into global ranks.  The result equals a
global rank in binary key order and does not depend on input order or
partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.session import Materialized, checkpoint_root, materialize


DEFAULT_SMALL_ROWS = 50_000


def small_limit(df: DataFrame) -> int:
    conf = df.sparkSession.conf.get("ordermart.keys.smallRows", None)
    return int(conf) if conf else DEFAULT_SMALL_ROWS


def assign_keys(
    new: DataFrame | Materialized, keys: list[str], id_col: str, start: int | Column, rows_at_most: int | None = None
) -> DataFrame:
    """``new`` with ``id_col`` = ``start`` + rank (1, 2, ...) of ``keys`` in binary order.

    ``rows_at_most`` bounds the rows when the caller knows it. Without it, or
    for many rows, they are written to the shared checkpoint folder first (and
    counted during that write), so ranking them never recomputes the plan
    that produced them; rows already written (``Materialized``) are read from there.
    Keys are expected to be unique
    (callers check this first).  A set of new
    rows counted at or below ``ordermart.keys.smallRows`` (default 50,000) is
    ranked by one window in a single task, which its measured size makes
    cheap; larger sets take the distributed path below.  With unique keys both
    give the same ids, recomputable at any time.
    """
    written = new if isinstance(new, Materialized) else None
    if written:
        new, rows_at_most = written.df, written.rows
    spark = new.sparkSession
    checkpoint_root(spark)
    start = start if isinstance(start, Column) else F.lit(start)
    if written is None and (rows_at_most is None or rows_at_most > small_limit(new)):
        written = materialize(new, "new-keys")
        new, rows_at_most = written.df, written.rows
    if rows_at_most <= small_limit(new):
        rank = F.row_number().over(Window.orderBy(*keys))
        return new.withColumn(id_col, (start.cast("bigint") + rank).cast("bigint"))
    ordered = new.orderBy(*keys)
    tagged = ordered.withColumn("_part", F.spark_partition_id()).withColumn(
        "_mono", F.monotonically_increasing_id()
    )
    tagged = materialize(tagged, "ranked-keys").df
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    ranked = tagged.join(F.broadcast(offsets.select("_part", "_first", "_offset")), "_part")
    ident = start.cast("bigint") + F.col("_offset") + (F.col("_mono") - F.col("_first")) + F.lit(1)
    return ranked.withColumn(id_col, ident.cast("bigint")).drop("_part", "_mono", "_first", "_offset")
