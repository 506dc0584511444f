"""Order and order-line facts: key lookups, incremental filters and the sales fact view."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions import net_amount
from ordermart.operators.joins import lookup, maybe_broadcast, rows_matching
from ordermart.schemas import DEFAULT_CURRENCY, DEFAULT_ORDER_STATUS, FACT_SALES_COLUMNS

ORDER_COLUMNS = ["ExternalOrderNo", "OrderDate", "BuyerID", "SupplierID", "Currency", "Status"]
LINE_COLUMNS = ["OrderID", "LineNo", "ProductID", "Quantity", "UnitPrice"]


def _codes(customers: DataFrame, role: str) -> DataFrame:
    return customers.select(
        F.col("CustomerCode").alias(f"{role}Code"), F.col("CustomerID").alias(f"{role}ID")
    )


def resolve_parties(headers: DataFrame, customers: DataFrame, customers_at_most: int | None = None) -> DataFrame:
    """Headers as warehouse orders: unknown or NULL buyer drops the order.

    The supplier is looked up the same way and is NULL when unknown; NULL
    currency becomes EUR and Status is RECEIVED.  The customer lookup is
    broadcast when its size allows (``customers_at_most`` bounds it).
    """
    codes = maybe_broadcast(customers.select("CustomerCode", "CustomerID"), rows_at_most=customers_at_most)
    out = headers.join(_codes(codes, "Buyer"), "BuyerCode", "inner").join(
        _codes(codes, "Supplier"), "SupplierCode", "left"
    )
    return out.select(
        "ExternalOrderNo",
        "OrderDate",
        "BuyerID",
        "SupplierID",
        F.coalesce(F.col("Currency"), F.lit(DEFAULT_CURRENCY)).alias("Currency"),
        F.lit(DEFAULT_ORDER_STATUS).alias("Status"),
    )


def resolve_parties_outer(headers: DataFrame, customers: DataFrame) -> DataFrame:
    """Every header as an order, with NULL ids for unknown codes and currency as staged."""
    codes = maybe_broadcast(customers.select("CustomerCode", "CustomerID"))
    out = headers.join(_codes(codes, "Buyer"), "BuyerCode", "left").join(
        _codes(codes, "Supplier"), "SupplierCode", "left"
    )
    return out.select(
        "ExternalOrderNo",
        "OrderDate",
        "BuyerID",
        "SupplierID",
        "Currency",
        F.lit(DEFAULT_ORDER_STATUS).alias("Status"),
    )


def new_orders(resolved: DataFrame, orders: DataFrame, batch_at_most: int | None = None) -> DataFrame:
    """Resolved orders whose number is not loaded yet; repeats within the batch stay.

    Only the warehouse orders sharing a number with the batch are looked at,
    found with a semi join against the batch's (broadcast when small) keys, so
    the order table is not shuffled.
    """
    loaded = rows_matching(orders.select("ExternalOrderNo"), resolved, ["ExternalOrderNo"], batch_at_most)
    return resolved.join(loaded, "ExternalOrderNo", "left_anti")


def resolve_line_keys(
    lines: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    lines_at_most: int | None = None,
    batch_orders: DataFrame | None = None,
) -> DataFrame:
    """Lines with order and product ids; a line missing either is dropped.

    ``batch_orders`` are further orders, those that came with the lines: all of them are needed,
    so only ``orders`` is searched for the lines' numbers. A product on a large share of all
    lines is spread over several tasks.
    """
    ids = ["ExternalOrderNo", "OrderID"]
    order_ids = rows_matching(orders.select(*ids), lines, ["ExternalOrderNo"], lines_at_most)
    if batch_orders is not None:
        order_ids = order_ids.unionByName(batch_orders.select(*ids))
    with_product = lookup(lines, products.select("SKU", "ProductID"), "SKU", lines_at_most)
    return with_product.join(order_ids, "ExternalOrderNo").select(*LINE_COLUMNS)


def new_order_lines(resolved: DataFrame, order_lines: DataFrame, lines_at_most: int | None = None) -> DataFrame:
    """Resolved lines whose (OrderID, LineNo) is not loaded; a loaded line never changes."""
    loaded = rows_matching(order_lines.select("OrderID", "LineNo"), resolved, ["OrderID"], lines_at_most)
    return resolved.join(loaded, ["OrderID", "LineNo"], "left_anti")


def with_net_amount(order_lines: DataFrame) -> DataFrame:
    return order_lines.withColumn("NetAmount", net_amount(F.col("Quantity"), F.col("UnitPrice")))


def order_line_net_amount(order_lines: DataFrame) -> DataFrame:
    """``(OrderLineID, NetAmount)`` for every order line."""
    return with_net_amount(order_lines).select("OrderLineID", "NetAmount")


def fact_sales(orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """The line-grain sales fact: each line with its order's date and parties and its net amount.

    Lines whose order is missing, and orders without lines, do not appear.
    """
    o = orders.select("OrderID", "OrderDate", "BuyerID", "SupplierID")
    joined = with_net_amount(order_lines).join(o, "OrderID", "inner")
    return joined.select(*FACT_SALES_COLUMNS)


def stamp_orders(new: DataFrame, as_of: dt.datetime) -> DataFrame:
    return new.withColumn("CreatedAt", F.lit(as_of).cast("timestamp"))


def orders_without_lines(orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Loaded orders with no order line, which the fact view therefore leaves out."""
    return orders.join(order_lines.select("OrderID"), "OrderID", "left_anti").select(
        "OrderID", "ExternalOrderNo", "OrderDate", "BuyerID"
    )


def dim_customer(customers: DataFrame) -> DataFrame:
    return customers.select("CustomerID", "CustomerCode", "CustomerName", "City", "Country")


def dim_product(products: DataFrame) -> DataFrame:
    return products.select("ProductID", "SKU", "ProductName", "UoM", "ListPrice")


def register_views(customers: DataFrame, products: DataFrame, orders: DataFrame, order_lines: DataFrame) -> None:
    """Register the reporting views ``vDimCustomer``, ``vDimProduct`` and ``vFactSales``."""
    dim_customer(customers).createOrReplaceTempView("vDimCustomer")
    dim_product(products).createOrReplaceTempView("vDimProduct")
    fact_sales(orders, order_lines).createOrReplaceTempView("vFactSales")


# Reference SQL for DuckDB over the warehouse tables registered under their names.
ORDER_LINE_NET_AMOUNT_SQL = """
SELECT OrderLineID,
       CAST(ROUND(CAST(Quantity AS DECIMAL(19,4)) * CAST(COALESCE(UnitPrice, 0) AS DECIMAL(19,4)), 2)
            AS DECIMAL(32,2)) AS NetAmount
FROM dw_order_line
"""

ORDERS_WITHOUT_LINES_SQL = """
SELECT o.OrderID, o.ExternalOrderNo, o.OrderDate, o.BuyerID
FROM dw_order o
WHERE NOT EXISTS (SELECT 1 FROM dw_order_line l WHERE l.OrderID = o.OrderID)
"""

DIM_CUSTOMER_SQL = "SELECT CustomerID, CustomerCode, CustomerName, City, Country FROM dw_customer"

DIM_PRODUCT_SQL = "SELECT ProductID, SKU, ProductName, UoM, ListPrice FROM dw_product"
