"""Inferring missing dimension members: placeholder staged customers and products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.schemas import MONEY



def _null_text():
    return F.lit(None).cast("string")


def _customers(codes: DataFrame, prefix: str) -> DataFrame:
    return codes.select(
        "CustomerCode",
        F.concat(F.lit(prefix), F.col("CustomerCode")).alias("CustomerName"),
        _null_text().alias("City"),
        _null_text().alias("Country"),
    )


def infer_buyers(headers: DataFrame, staged_customers: DataFrame) -> DataFrame:
    """Distinct buyer codes absent from the staged customers, named ``Buyer <code>``.

    A NULL buyer code matches no staged row and gives one row with NULL code
    and name.  Only the added rows are returned.
    """
    codes = headers.select(F.col("BuyerCode").alias("CustomerCode")).distinct()
    missing = codes.join(staged_customers.select("CustomerCode"), "CustomerCode", "left_anti")
    return _customers(missing, "Buyer ")


def infer_suppliers(headers: DataFrame, staged_customers: DataFrame, added_buyers: DataFrame) -> DataFrame:
    """Distinct non-NULL supplier codes absent from staging after buyers were added.

    A code used both as buyer and supplier is therefore a ``Buyer``.
    """
    codes = (
        headers.where(F.col("SupplierCode").isNotNull())
        .select(F.col("SupplierCode").alias("CustomerCode"))
        .distinct()
    )
    known = staged_customers.select("CustomerCode").unionByName(added_buyers.select("CustomerCode"))
    missing = codes.join(known, "CustomerCode", "left_anti")
    return _customers(missing, "Supplier ")


def infer_products(lines: DataFrame, staged_products: DataFrame) -> DataFrame:
    """Distinct SKUs absent from the staged products, named ``Product <sku>``."""
    skus = lines.select("SKU").distinct()
    missing = skus.join(staged_products.select("SKU"), "SKU", "left_anti")
    return missing.select(
        "SKU",
        F.concat(F.lit("Product "), F.col("SKU")).alias("ProductName"),
        _null_text().alias("UoM"),
        F.lit(None).cast(MONEY).alias("ListPrice"),
    )


def stage_members(
    headers: DataFrame, lines: DataFrame, customers: DataFrame, products: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Staged customers and products completed with placeholders, as the load stages them."""
    buyers = infer_buyers(headers, customers)
    suppliers = infer_suppliers(headers, customers, buyers)
    all_customers = customers.unionByName(buyers).unionByName(suppliers)
    all_products = products.unionByName(infer_products(lines, products))
    return all_customers, all_products
