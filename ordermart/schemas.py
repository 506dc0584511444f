"""Column specs of the staging, warehouse and audit tables.

A spec lists, per column, its Spark type, whether a value is required and the
widest text it may hold (in characters).  Conformance, checks and writers all
read these specs, so a table's rules live in one place.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)
NET = T.DecimalType(32, 2)


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    required: bool = False
    width: int | None = None


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    keys: tuple[tuple[str, ...], ...] = field(default_factory=tuple)

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    def text_schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, T.StringType(), True) for c in self.columns])

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)


S = T.StringType()
D = T.DateType()
I = T.IntegerType()
L = T.LongType()
TS = T.TimestampType()

STG_ORDER_HEADER = TableSpec(
    "OrderHeader",
    (
        Column("ExternalOrderNo", S, True, 64),
        Column("OrderDate", D, True),
        Column("BuyerCode", S, True, 50),
        Column("SupplierCode", S, False, 50),
        Column("Currency", S, False, 3),
    ),
    keys=(("ExternalOrderNo",),),
)

STG_ORDER_LINE = TableSpec(
    "OrderLine",
    (
        Column("ExternalOrderNo", S, True, 64),
        Column("LineNo", I, True),
        Column("SKU", S, True, 64),
        Column("Quantity", MONEY, True),
        Column("UnitPrice", MONEY, False),
    ),
    keys=(("ExternalOrderNo", "LineNo"),),
)

STG_CUSTOMER = TableSpec(
    "Customer",
    (
        Column("CustomerCode", S, True, 50),
        Column("CustomerName", S, True, 200),
        Column("City", S, False, 100),
        Column("Country", S, False, 2),
    ),
    keys=(("CustomerCode",),),
)

STG_PRODUCT = TableSpec(
    "Product",
    (
        Column("SKU", S, True, 64),
        Column("ProductName", S, True, 200),
        Column("UoM", S, False, 16),
        Column("ListPrice", MONEY, False),
    ),
    keys=(("SKU",),),
)

# Staged rows appended by the extraction stream keep their file and line ordinal.
STG_ORDER_HEADER_STREAM = TableSpec(
    "OrderHeaderStream",
    (Column("file", S),) + STG_ORDER_HEADER.columns,
)

STG_ORDER_LINE_STREAM = TableSpec(
    "OrderLineStream",
    (Column("file", S), Column("ordinal", I)) + STG_ORDER_LINE.columns,
)

STAGING = {
    "OrderHeader": STG_ORDER_HEADER,
    "OrderLine": STG_ORDER_LINE,
    "Customer": STG_CUSTOMER,
    "Product": STG_PRODUCT,
    "OrderHeaderStream": STG_ORDER_HEADER_STREAM,
    "OrderLineStream": STG_ORDER_LINE_STREAM,
}

CUSTOMER = TableSpec(
    "Customer",
    (
        Column("CustomerID", L, True),
        Column("CustomerCode", S, True, 50),
        Column("CustomerName", S, True, 200),
        Column("City", S, False, 100),
        Column("Country", S, False, 2),
        Column("CreatedAt", TS, True),
        Column("UpdatedAt", TS, False),
    ),
    keys=(("CustomerID",), ("CustomerCode",)),
)

PRODUCT = TableSpec(
    "Product",
    (
        Column("ProductID", L, True),
        Column("SKU", S, True, 64),
        Column("ProductName", S, True, 200),
        Column("UoM", S, True, 16),
        Column("ListPrice", MONEY, False),
        Column("CreatedAt", TS, True),
        Column("UpdatedAt", TS, False),
    ),
    keys=(("ProductID",), ("SKU",)),
)

ORDER = TableSpec(
    "Order",
    (
        Column("OrderID", L, True),
        Column("ExternalOrderNo", S, True, 64),
        Column("OrderDate", D, True),
        Column("BuyerID", L, True),
        Column("SupplierID", L, False),
        Column("Currency", S, False, 3),
        Column("Status", S, True, 32),
        Column("CreatedAt", TS, True),
    ),
    keys=(("OrderID",), ("ExternalOrderNo",)),
)

ORDER_LINE = TableSpec(
    "OrderLine",
    (
        Column("OrderLineID", L, True),
        Column("OrderID", L, True),
        Column("LineNo", I, True),
        Column("ProductID", L, True),
        Column("Quantity", MONEY, True),
        Column("UnitPrice", MONEY, False),
    ),
    keys=(("OrderLineID",), ("OrderID", "LineNo")),
)

RUN_EVENT = TableSpec(
    "RunEvent",
    (
        Column("RunID", L, True),
        Column("EventTime", TS, True),
        Column("Status", S, True, 20),
        Column("Message", S, False),
    ),
)

ETL_RUN = TableSpec(
    "ETLRun",
    (
        Column("RunID", L, True),
        Column("StartedAt", TS, False),
        Column("FinishedAt", TS, False),
        Column("Status", S, True, 20),
        Column("Message", S, False),
    ),
    keys=(("RunID",),),
)

# What the run-log stream appends: a run's whole row each time it changes.
ETL_RUN_CHANGE = TableSpec("ETLRunChange", ETL_RUN.columns + (Column("Batch", L, True),))

# Flat-file order lines, as text, whose header has not arrived yet.
WAITING_LINE = TableSpec("WaitingLine", tuple(Column(c.name, S) for c in STG_ORDER_LINE.columns))

MONTHLY_SALES = TableSpec(
    "MonthlySales",
    (
        Column("month", D, True),
        Column("Currency", S),
        Column("orders", L, True),
        Column("lines", L, True),
        Column("net_amount", T.DecimalType(38, 2), True),
        Column("buyers", T.BinaryType(), True),
    ),
)

WAREHOUSE = {
    "Customer": CUSTOMER,
    "Product": PRODUCT,
    "Order": ORDER,
    "OrderLine": ORDER_LINE,
    "RunEvent": RUN_EVENT,
}

FACT_SALES_COLUMNS = [
    "OrderID",
    "OrderDate",
    "BuyerID",
    "SupplierID",
    "OrderLineID",
    "LineNo",
    "ProductID",
    "Quantity",
    "UnitPrice",
    "NetAmount",
]

# Warehouse defaults for columns a source omits.
DEFAULT_UOM = "EA"
DEFAULT_CURRENCY = "EUR"
DEFAULT_ORDER_STATUS = "RECEIVED"
DEFAULT_RUN_STATUS = "STARTED"

# Fixed audit messages of a successful run, by job.
MESSAGE_LOAD = "Load complete"
MESSAGE_CUSTOMER = "Customer upserted"
MESSAGE_PRODUCT = "Product upserted"
