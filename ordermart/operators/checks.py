"""Integrity checks.  Each returns the violating rows; an empty result passes.

Parquet tables enforce neither NOT NULL nor unique keys, so loads run these
checks before any write and refuse the batch if a check returns rows.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ordermart.functions import empty_to_null, int_or_null
from ordermart.schemas import TableSpec


def _labels(conds: list[tuple[str, Column]]) -> Column:
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in conds]))


def _any(conds: Iterable[Column]) -> Column:
    """Whether a condition holds: a cheap filter, so that only violating rows are taken apart."""
    return reduce(or_, conds, F.lit(False))


def check_not_null(df: DataFrame, columns: list[str], ids: list[str]) -> DataFrame:
    """One row per input row and missing required column: ``ids`` and ``column``."""
    labels = _labels([(c, F.col(c).isNull()) for c in columns])
    return df.where(_any(F.col(c).isNull() for c in columns)).select(*ids, F.explode(labels).alias("column"))


def check_length(df: DataFrame, limits: dict[str, int], ids: list[str]) -> DataFrame:
    """One row per input row and over-wide column: ``ids``, ``column`` and ``length``.

    Width counts characters; NULL never violates.
    """
    items = F.array_compact(
        F.array(
            *[
                F.when(F.length(c) > n, F.struct(F.lit(c).alias("column"), F.length(c).alias("length")))
                for c, n in limits.items()
            ]
        )
    )
    return df.where(_any(F.length(c) > n for c, n in limits.items())).select(*ids, F.inline(items))


def check_unique(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values occurring in more than one row, with ``rows`` their count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


def check_foreign_key(
    child: DataFrame, parent: DataFrame, child_col: str, parent_col: str, child_id: str, constraint: str
) -> DataFrame:
    """Child rows whose non-NULL reference has no parent: (constraint, child_id, missing)."""
    refs = child.select(F.col(child_id).alias("child_id"), F.col(child_col).alias("missing")).where(
        F.col("missing").isNotNull()
    )
    keys = parent.select(F.col(parent_col).alias("missing"))
    return refs.join(keys, "missing", "left_anti").select(
        F.lit(constraint).alias("constraint"), "child_id", "missing"
    )


def smallest_row(df: DataFrame) -> Row | None:
    """The smallest row of ``df``, or None without any; searches all partitions at once, where a limit takes a few at a time."""
    return df.agg(F.min(F.struct(*df.columns))).first()[0]


def raise_if_any(df: DataFrame, what: str) -> None:
    """Raise ``ValueError`` describing the smallest violating row, if there is one."""
    first = smallest_row(df)
    if first:
        raise ValueError(f"{what}: {first.asDict()}")


# Staging rules shared by the validation report and the quarantining loads.

NOT_NULL = {
    "OrderHeader": ["ExternalOrderNo", "OrderDate", "BuyerCode"],
    "OrderLine": ["ExternalOrderNo", "LineNo", "SKU", "Quantity"],
    "Customer": ["CustomerCode", "CustomerName"],
    "Product": ["SKU", "ProductName"],
}

CONVERTED = {
    "OrderHeader": ["OrderDate"],
    "OrderLine": ["LineNo", "Quantity", "UnitPrice"],
    "Customer": [],
    "Product": ["ListPrice"],
}

DUPLICATE_KEYS = {
    "OrderHeader": ["ExternalOrderNo"],
    "OrderLine": ["ExternalOrderNo", "LineNo"],
    "Customer": ["CustomerCode"],
    "Product": ["SKU"],
}


def widths(spec: TableSpec) -> dict[str, int]:
    return {c.name: c.width for c in spec.columns if c.width is not None}


def row_problems(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Per-row rule breaks of a text staging table: (key, column, rule, value).

    ``raw`` holds the table's columns as text.  Rules: ``conversion`` (a
    non-empty value that does not convert), ``missing`` (an empty required
    value), ``width`` (longer than the column allows, in characters).
    """
    from ordermart.operators.conform import convert

    table = spec.name
    first = spec.columns[0].name
    items = []
    for c in spec.columns:
        text = F.col(c.name)
        value = empty_to_null(text)
        if c.name in CONVERTED[table]:
            bad = value.isNotNull() & convert(value, c.dtype).isNull()
            items.append(F.when(bad, F.struct(F.lit(c.name).alias("column"), F.lit("conversion").alias("rule"), text.alias("value"))))
        if c.name in NOT_NULL[table]:
            items.append(F.when(value.isNull(), F.struct(F.lit(c.name).alias("column"), F.lit("missing").alias("rule"), text.alias("value"))))
        if c.width is not None:
            items.append(F.when(F.length(text) > c.width, F.struct(F.lit(c.name).alias("column"), F.lit("width").alias("rule"), text.alias("value"))))
    problems = F.array_compact(F.array(*items))
    return raw.select(F.col(first).alias("key"), F.inline(problems))


def duplicate_keys(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Keys found in more than one distinct row: (key, column, rule, value, rows).

    Rows equal in every column are one row here; ``rows`` still counts every
    input row with the key.  Line numbers are compared as numbers, so ``1`` and
    ``01`` are one key, shown as ``1``.  Empty key parts, and line numbers that are
    none, match nothing.
    """
    keys = DUPLICATE_KEYS[spec.name]
    typed = [int_or_null(F.col(k)).cast("string") if k == "LineNo" else empty_to_null(F.col(k)) for k in keys]
    distinct_rows = raw.groupBy(*spec.names).agg(F.count(F.lit(1)).alias("n"))
    per_key = (
        distinct_rows.select("n", *[c.alias(f"_{k}") for c, k in zip(typed, keys)])
        .dropna()
        .groupBy(*[f"_{k}" for k in keys])
        .agg(F.count(F.lit(1)).alias("variants"), F.sum("n").alias("rows"))
        .where(F.col("variants") > 1)
    )
    return per_key.select(
        F.col(f"_{keys[0]}").alias("key"),
        F.lit(keys[0]).alias("column"),
        F.lit("duplicate").alias("rule"),
        F.col(f"_{keys[-1]}").alias("value"),
        F.col("rows").cast("bigint").alias("rows"),
    )


def staging_problems(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Every problem of one text staging table: (table, key, column, rule, value, rows)."""
    per_row = (
        row_problems(raw, spec)
        .groupBy("key", "column", "rule", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    both = per_row.unionByName(duplicate_keys(raw, spec))
    return both.select(F.lit(spec.name).alias("table"), "key", "column", "rule", "value", "rows")


# Reference SQL for DuckDB over the warehouse tables registered under their names.
CHECK_FOREIGN_KEYS_SQL = """
SELECT 'buyer' AS "constraint", o.OrderID AS child_id, o.BuyerID AS missing FROM dw_order o
WHERE o.BuyerID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dw_customer c WHERE c.CustomerID = o.BuyerID)
UNION ALL
SELECT 'supplier', o.OrderID, o.SupplierID FROM dw_order o
WHERE o.SupplierID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dw_customer c WHERE c.CustomerID = o.SupplierID)
UNION ALL
SELECT 'order', l.OrderLineID, l.OrderID FROM dw_order_line l
WHERE l.OrderID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dw_order o WHERE o.OrderID = l.OrderID)
UNION ALL
SELECT 'product', l.OrderLineID, l.ProductID FROM dw_order_line l
WHERE l.ProductID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dw_product p WHERE p.ProductID = l.ProductID)
"""
