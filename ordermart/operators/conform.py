"""Typing staged text: empty strings to NULL, conversion, and flagged failures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.functions import decimal_or_null, empty_to_null, int_or_null, iso_date_or_null
from ordermart.schemas import (
    DEFAULT_CURRENCY,
    DEFAULT_ORDER_STATUS,
    DEFAULT_RUN_STATUS,
    DEFAULT_UOM,
    TableSpec,
)


def convert(text: Column, dtype: T.DataType) -> Column:
    """Text (already empty-to-NULL) to ``dtype``; NULL where it does not convert."""
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, T.DateType):
        return iso_date_or_null(text)
    if isinstance(dtype, T.IntegerType):
        return int_or_null(text)
    if isinstance(dtype, T.DecimalType):
        return decimal_or_null(text, max_scale=4)
    return text.try_cast(dtype)


def conform_types(df: DataFrame, spec: TableSpec, flag: bool = True) -> DataFrame:
    """Type the spec's text columns of ``df``, bound by name.

    Exactly empty strings become NULL; nothing is trimmed.  A non-empty value
    that does not convert becomes NULL and, with ``flag``, its column name goes
    into ``violations`` (in column order; empty if none).
    """
    typed, flags = [], []
    for c in spec.columns:
        raw = empty_to_null(F.col(c.name).cast("string"))
        value = convert(raw, c.dtype)
        typed.append(value.cast(c.dtype).alias(c.name))
        if not isinstance(c.dtype, T.StringType):
            flags.append(F.when(raw.isNotNull() & value.isNull(), F.lit(c.name)))
    cols = typed
    if flag:
        violations = F.array_compact(F.array(*flags)) if flags else F.array().cast("array<string>")
        cols = typed + [violations.alias("violations")]
    return df.select(*cols)


def require_conformed(conformed: DataFrame, table: str) -> DataFrame:
    """Fail the plan on the first row with a conversion violation."""
    msg = F.concat(F.lit(f"Conversion failed in staging table {table}: "), F.array_join("violations", ", "))
    return conformed.where(F.when(F.size("violations") > 0, F.raise_error(msg)).otherwise(F.lit(True))).drop(
        "violations"
    )


# Warehouse defaults by column, applied only when the column is absent.
_DEFAULTS = {
    "UoM": lambda as_of: F.lit(DEFAULT_UOM),
    "Currency": lambda as_of: F.lit(DEFAULT_CURRENCY),
    "Status": lambda as_of: F.lit(DEFAULT_ORDER_STATUS),
    "RunStatus": lambda as_of: F.lit(DEFAULT_RUN_STATUS),
    "CreatedAt": lambda as_of: F.lit(as_of).cast("timestamp"),
    "StartedAt": lambda as_of: F.lit(as_of).cast("timestamp"),
}


def apply_defaults(df: DataFrame, columns: list[str], as_of) -> DataFrame:
    """Add each of ``columns`` that ``df`` lacks with its warehouse default.

    A column that is present keeps its values, NULLs included; this is not a
    ``fillna``.
    """
    present = set(df.columns)
    added = {c: _DEFAULTS[c](as_of) for c in columns if c not in present}
    return df.withColumns(added) if added else df


# Reference SQL for DuckDB over the party master feed registered as party_master.
CONFORM_PARTY_MASTER_SQL = """
SELECT NULLIF(CustomerCode, '') AS CustomerCode, NULLIF(CustomerName, '') AS CustomerName,
       NULLIF(City, '') AS City, NULLIF(Country, '') AS Country
FROM party_master
"""
