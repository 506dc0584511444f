"""The three reporting views, defined so that they follow every later load by themselves.

A view reads the warehouse's commit log each time it is queried and takes the folders
that are current then. Its definition is stored with the warehouse, so any session
that knows the folder can open it, whether or not it ever ran a load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.schemas import MONEY, NET
from ordermart.sources.warehouse import Warehouse, table_spec

VIEWS = ("vDimCustomer", "vDimProduct", "vFactSales")


def current_rows(wh: Warehouse, table: str) -> str:
    """SQL for the rows of ``table`` that are committed when the query runs.

    The log's subquery prunes the ``load`` partitions, so folders that were replaced
    are listed but not read. A folder outside the warehouse that the table is based on
    counts for as long as the log names it.
    """
    log = f"parquet.`{wh.commit_path}`"
    newest = f"SELECT max(seq) FROM {log} WHERE `table` = '{table}' AND mode = 'replace'"
    removed = f"SELECT path FROM {log} WHERE `table` = '{table}' AND mode = 'remove'"
    current = f"SELECT path FROM {log} WHERE `table` = '{table}' AND seq >= coalesce(({newest}), 0) AND path NOT IN ({removed})"
    columns = ", ".join(f"CAST({c.name} AS {c.dtype.simpleString()}) AS {c.name}" for c in table_spec(table).columns)
    own = f"SELECT {columns} FROM parquet.`{wh.root}/{table}` WHERE load IN (SELECT substring_index(path, 'load=', -1) FROM ({current}))"
    outside = [path for path in wh.paths(table) if not path.startswith(f"{wh.root}/")]
    based = [f"SELECT {columns} FROM parquet.`{path}` WHERE (SELECT count(*) FROM ({current}) WHERE path = '{path}') > 0" for path in outside]
    return " UNION ALL ".join([own, *based])


def definitions(wh: Warehouse) -> dict[str, str]:
    """The SQL of each view."""
    money, net = MONEY.simpleString(), NET.simpleString()
    amount = f"CAST(round(CAST(l.Quantity AS {money}) * coalesce(CAST(l.UnitPrice AS {money}), CAST(0 AS {money})), 2) AS {net})"
    return {
        "vDimCustomer": f"SELECT CustomerID, CustomerCode, CustomerName, City, Country FROM ({current_rows(wh, 'Customer')})",
        "vDimProduct": f"SELECT ProductID, SKU, ProductName, UoM, ListPrice FROM ({current_rows(wh, 'Product')})",
        "vFactSales": f"SELECT l.OrderID, o.OrderDate, o.BuyerID, o.SupplierID, l.OrderLineID, l.LineNo, l.ProductID, l.Quantity, l.UnitPrice, {amount} AS NetAmount "
                      f"FROM ({current_rows(wh, 'OrderLine')}) l JOIN ({current_rows(wh, 'Order')}) o ON l.OrderID = o.OrderID",
    }


def publish_views(wh: Warehouse, database: str | None = None) -> None:
    """Store the views' definitions with the warehouse; done once, not after each load.

    With ``database`` they also become permanent views of the session's catalogue, for
    tools that look there. Publish again only after basing a table on another outside folder.
    """
    wh.init()
    for table in ("Customer", "Product", "Order", "OrderLine"):
        # An uncommitted folder without rows, so that there is a schema to read before the first load.
        wh.stage(table, wh.read(table).limit(0))
    made = definitions(wh)
    published = wh.spark.createDataFrame(list(made.items()), "name string, definition string").withColumn("published_at", F.current_timestamp())
    published.coalesce(1).write.mode("append").parquet(f"{wh.root}/_views")
    if database:
        for name, definition in made.items():
            wh.spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {definition}")


def published(wh: Warehouse) -> bool:
    return wh.has_files("_views")


def open_views(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The published views of the warehouse at ``root``, also registered in this session by their names."""
    stored = spark.read.parquet(f"{root.rstrip('/')}/_views").groupBy("name").agg(F.max_by("definition", "published_at").alias("definition"))
    for row in stored.collect():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {row.name} AS {row.definition}")
    return {name: spark.table(name) for name in VIEWS}
