"""Join helpers that broadcast a side only behind a measured size bound."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.session import materialize

DEFAULT_MAX_ROWS = 1_000_000
MOST_PUSHED = 200
PUSHED_TOGETHER = 10  # Spark's own limit for testing each value of a list, rather than only their range


def broadcast_limit(df: DataFrame) -> int:
    conf = df.sparkSession.conf.get("ordermart.broadcast.maxRows", None)
    return int(conf) if conf else DEFAULT_MAX_ROWS


def maybe_broadcast(df: DataFrame, max_rows: int | None = None, rows_at_most: int | None = None) -> DataFrame:
    """``broadcast(df)`` if it has at most ``max_rows`` rows, else ``df`` unchanged.

    ``rows_at_most`` is a known upper bound on the rows of ``df`` (for
    instance the counted rows of the written table it derives from); without
    one, the rows are counted, an action over ``df``, so callers pass narrow
    frames.  Beyond the bound the join falls back to Spark's shuffle join.
    """
    limit = broadcast_limit(df) if max_rows is None else max_rows
    n = rows_at_most if rows_at_most is not None else df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df


def key_filter(column: str, values: list) -> Column:
    """``column`` is one of ``values``, in pieces small enough for Parquet to test each against a row group's statistics and Bloom filter."""
    pieces = [F.col(column).isin(values[i : i + PUSHED_TOGETHER]) for i in range(0, len(values), PUSHED_TOGETHER)]
    return reduce(lambda a, b: a | b, pieces, F.lit(False))


def rows_matching(big: DataFrame, keys: DataFrame, on: list[str], keys_at_most: int | None = None) -> DataFrame:
    """Rows of ``big`` whose ``on`` values occur in ``keys``.

    ``keys_at_most`` bounds the rows of ``keys``. A few keys (``MOST_PUSHED``) are
    pushed into the scan of ``big``, which then reads only row groups that can hold
    one. More of them are broadcast when small, so the big table is scanned,
    column-pruned and filtered in place instead of being shuffled to meet the batch.
    """
    distinct = keys.select(*on).where(F.lit(True)).dropDuplicates(on)
    if len(on) == 1 and keys_at_most is not None and keys_at_most <= MOST_PUSHED:
        return big.where(key_filter(on[0], [r[0] for r in distinct.collect() if r[0] is not None]))
    return big.join(maybe_broadcast(distinct, rows_at_most=keys_at_most), on, "left_semi")


def lookup(rows: DataFrame, table: DataFrame, on: str, rows_at_most: int | None = None) -> DataFrame:
    """``rows`` joined with the row of ``table`` that has their ``on`` value; a key on many rows burdens no single task.

    A small table, or the part of it that few rows need, is broadcast. Otherwise the rows
    are counted by key. Few keys are broadcast too. Of many, those that hold more than a
    task's share of the rows are fewer than there are tasks, so theirs are broadcast, and
    only the other rows are shuffled by key. ``rows_at_most`` bounds the number of ``rows``.
    """
    limit = broadcast_limit(rows)
    if rows_at_most is not None and rows_at_most <= limit:
        return rows.join(F.broadcast(rows_matching(table, rows, [on], rows_at_most)), on)
    if table.limit(limit + 1).count() <= limit:
        return rows.join(F.broadcast(table), on)
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sums = {"total": F.coalesce(F.sum("n"), F.lit(0)), "most": F.coalesce(F.max("n"), F.lit(0))}
    counts = materialize(rows.groupBy(on).agg(F.count(F.lit(1)).alias("n")), "key-counts", **sums)
    if counts.rows <= limit:
        return rows.join(F.broadcast(table.join(F.broadcast(counts.df.select(on)), on, "left_semi")), on)
    if counts.metrics["most"] <= counts.metrics["total"] / parts:
        return rows.join(table, on)
    often = F.broadcast(counts.df.where(F.col("n") > counts.metrics["total"] / parts).select(on))
    shared = rows.join(often, on, "left_semi").join(F.broadcast(table.join(often, on, "left_semi")), on)
    return rows.join(often, on, "left_anti").join(table, on).unionByName(shared)
