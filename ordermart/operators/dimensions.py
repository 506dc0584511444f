"""Type-1 dimension maintenance: name merges, logged upserts and plain appends.

Parquet tables support no MERGE or UPDATE, so each operation is a function
from (current dimension, changes) to the new dimension.  A matched row keeps
its id and CreatedAt; new rows get ids after the current maximum, ranked by
business key; nothing is deleted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions import utf16_prefix
from ordermart.operators.checks import check_unique, raise_if_any
from ordermart.operators.keys import assign_keys
from ordermart.schemas import CUSTOMER, DEFAULT_UOM, MONEY, PRODUCT, TableSpec
from ordermart.session import materialize

def _ts(as_of: dt.datetime):
    return F.lit(as_of).cast("timestamp")


def _max_id(target: DataFrame, id_col: str) -> Column:
    """The highest id so far, found while the plan that uses it runs."""
    return F.coalesce(target.agg(F.max(id_col)).scalar(), F.lit(0))


def _ordered(df: DataFrame, spec: TableSpec) -> DataFrame:
    return df.select(*[F.col(c.name).cast(c.dtype).alias(c.name) for c in spec.columns])


def merge_names(
    target: DataFrame,
    staged: DataFrame,
    spec: TableSpec,
    as_of: dt.datetime,
    insert_values: dict,
    highest: int | None = None,
) -> DataFrame:
    """Merge staged names into a dimension by business key; other staged attributes are ignored.

    A matched row takes the staged name and UpdatedAt ``as_of`` (even if the
    name is unchanged); a new key is inserted with ``insert_values`` for the
    other attributes, CreatedAt ``as_of`` and NULL UpdatedAt.  A key staged
    twice fails.  ``highest`` is the highest id so far if ``target`` is only the
    part of the dimension that the staged keys belong to.
    """
    id_col, key, name = spec.names[0], spec.names[1], spec.names[2]
    once = staged.groupBy(key).agg(F.first(name).alias("_staged_name"), F.count(F.lit(1)).alias("_times"))
    written = materialize(once, "members", twice=F.max(F.when(F.col("_times") > 1, F.struct(F.col(key)))))
    if written.metrics["twice"]:
        raise ValueError(f"Staged {key} given twice: {written.metrics['twice'].asDict()}")
    names = written.df.drop("_times")
    updated = target.join(names, key, "left").select(
        *[
            F.coalesce("_staged_name", name).alias(name)
            if c == name
            else F.when(F.col("_staged_name").isNotNull(), _ts(as_of)).otherwise(F.col("UpdatedAt")).alias(c)
            if c == "UpdatedAt"
            else F.col(c)
            for c in spec.names
        ]
    )
    new = names.join(target.select(key), key, "left_anti")
    new = assign_keys(new, [key], id_col, _max_id(target, id_col) if highest is None else highest, written.rows)
    inserted = new.select(
        id_col,
        key,
        F.col("_staged_name").alias(name),
        *[F.lit(v).cast(spec.column(c).dtype).alias(c) for c, v in insert_values.items()],
        _ts(as_of).alias("CreatedAt"),
        F.lit(None).cast("timestamp").alias("UpdatedAt"),
    )
    return _ordered(updated, spec).unionByName(_ordered(inserted, spec))


def merge_customer_names(target: DataFrame, staged: DataFrame, as_of: dt.datetime, highest: int | None = None) -> DataFrame:
    """Staged customer names into the customer dimension; staged City and Country are ignored."""
    return merge_names(target, staged, CUSTOMER, as_of, {"City": None, "Country": None}, highest)


def merge_product_names(target: DataFrame, staged: DataFrame, as_of: dt.datetime, highest: int | None = None) -> DataFrame:
    """Staged product names into the product dimension; new products get UoM EA and NULL price."""
    return merge_names(target, staged, PRODUCT, as_of, {"UoM": DEFAULT_UOM, "ListPrice": None}, highest)


def _apply_calls(target: DataFrame, winners: DataFrame, spec: TableSpec, as_of: dt.datetime, values: dict) -> DataFrame:
    """Apply one winning change per key: matched rows overwrite, new keys insert."""
    id_col, key = spec.names[0], spec.names[1]
    w = winners.select(key, "_calls", *[F.col(c).alias(f"_new_{c}") for c in values])
    joined = target.join(w, key, "left")
    present = F.col("_calls").isNotNull()
    updated = joined.select(
        *[
            F.when(present, values[c](F.col(f"_new_{c}"), F.col(c))).otherwise(F.col(c)).alias(c)
            if c in values
            else F.when(present, _ts(as_of)).otherwise(F.col("UpdatedAt")).alias(c)
            if c == "UpdatedAt"
            else F.col(c)
            for c in spec.names
        ]
    )
    new = w.join(target.select(key), key, "left_anti")
    new = assign_keys(new, [key], id_col, _max_id(target, id_col))
    inserted = new.select(
        id_col,
        key,
        *[values[c](F.col(f"_new_{c}"), F.lit(None).cast(spec.column(c).dtype)).alias(c) for c in values],
        _ts(as_of).alias("CreatedAt"),
        F.when(F.col("_calls") >= 2, _ts(as_of)).alias("UpdatedAt"),
    )
    return _ordered(updated, spec).unionByName(_ordered(inserted, spec))


def _take(new, old):
    """The call's value replaces the current one, NULL included."""
    return new


def _keep_when_null(new, old):
    """The call's value, else the current one, else the default unit."""
    return F.coalesce(new, old, F.lit(DEFAULT_UOM))


def upsert_customers(target: DataFrame, calls: DataFrame, as_of: dt.datetime, order_by: str = "CallID") -> DataFrame:
    """Apply logged customer upsert calls as if each ran in ``order_by`` order.

    The last call per code wins: its name, City and Country overwrite, a NULL
    erasing.  Arguments are cut to the procedure's widths (200, 100 and 2
    UTF-16 code units) first.
    """
    winners = calls.groupBy("CustomerCode").agg(
        F.max_by(
            F.struct(
                utf16_prefix(F.col("CustomerName"), 200).alias("CustomerName"),
                utf16_prefix(F.col("City"), 100).alias("City"),
                utf16_prefix(F.col("Country"), 2).alias("Country"),
            ),
            F.col(order_by),
        ).alias("_w"),
        F.count(F.lit(1)).alias("_calls"),
    ).select("CustomerCode", "_calls", "_w.*")
    return _apply_calls(target, winners, CUSTOMER, as_of, {"CustomerName": _take, "City": _take, "Country": _take})


def upsert_products(target: DataFrame, calls: DataFrame, as_of: dt.datetime, order_by: str = "CallID") -> DataFrame:
    """Apply logged product upsert calls as if each ran in ``order_by`` order.

    Name and ListPrice come from the last call (a NULL price erases).  Each
    call also resets UoM: omitted sets EA, a given value sets it, a given NULL
    keeps the current one (EA for a new product).  So the final UoM is that of
    the last call that did not pass NULL, else the current value.
    """
    setting = F.when(~F.col("UoMGiven"), F.lit(DEFAULT_UOM)).otherwise(utf16_prefix(F.col("UoM"), 16))
    sets_uom = ~(F.col("UoMGiven") & F.col("UoM").isNull())
    winners = calls.groupBy("SKU").agg(
        F.max_by(
            F.struct(
                utf16_prefix(F.col("ProductName"), 200).alias("ProductName"),
                F.col("ListPrice").cast(MONEY).alias("ListPrice"),
            ),
            F.col(order_by),
        ).alias("_w"),
        F.max_by(setting, F.when(sets_uom, F.col(order_by))).alias("UoM"),
        F.count(F.lit(1)).alias("_calls"),
    ).select("SKU", "_calls", "_w.*", "UoM")
    values = {
        "ProductName": _take,
        "UoM": _keep_when_null,
        "ListPrice": _take,
    }
    return _apply_calls(target, winners, PRODUCT, as_of, values)


def append_members(target: DataFrame, staged: DataFrame, spec: TableSpec, as_of: dt.datetime) -> DataFrame:
    """Append staged members with all their attributes; fails on a repeated key or missing value.

    New ids are the previous maximum plus the rank of the key.  The returned
    frame is the whole dimension afterwards.
    """
    id_col, key = spec.names[0], spec.names[1]
    required = [c.name for c in spec.columns if c.required and c.name not in (id_col, "CreatedAt")]
    any_null = F.lit(False)
    for c in required:
        any_null = any_null | F.col(c).isNull()
    missing = staged.where(any_null)
    raise_if_any(missing.select(*required), f"Required value missing in staged {spec.name}")
    both = target.select(key).unionByName(staged.select(key))
    raise_if_any(check_unique(both, [key]), f"{key} would occur twice in {spec.name}")
    new = assign_keys(staged, [key], id_col, _max_id(target, id_col))
    inserted = new.withColumn("CreatedAt", _ts(as_of)).withColumn("UpdatedAt", F.lit(None).cast("timestamp"))
    return _ordered(target, spec).unionByName(_ordered(inserted, spec))
