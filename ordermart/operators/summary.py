"""Monthly sales and active buyers as partial summaries that add up, so that no load reads earlier facts again.

Each load stores one row per month and currency of the lines it added. Counts and
amounts of such rows are summed; distinct buyers are merged from sketches, since the
same buyer orders in many loads and months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.facts import with_net_amount

SKETCH_SIZE = 15  # 2**15 registers: a standard error of 0.6 %


def summarize(lines: DataFrame, orders: DataFrame, counted: DataFrame | None = None) -> DataFrame:
    """(month, Currency, orders, lines, net_amount, buyers) of order lines, by their orders' date.

    ``counted`` holds the OrderIDs that an earlier summary has counted already.
    """
    per_order = with_net_amount(lines).groupBy("OrderID").agg(F.count(F.lit(1)).alias("lines"), F.sum("NetAmount").alias("net_amount"))
    known = per_order.join(orders.select("OrderID", "OrderDate", "BuyerID", "Currency"), "OrderID")
    known = known.withColumn("new", F.lit(1)) if counted is None else known.join(counted.withColumn("old", F.lit(1)), "OrderID", "left").withColumn("new", 1 - F.coalesce("old", F.lit(0)))
    return known.groupBy(F.trunc("OrderDate", "month").alias("month"), "Currency").agg(
        F.sum("new").alias("orders"), F.sum("lines").alias("lines"), F.sum("net_amount").cast("decimal(38,2)").alias("net_amount"),
        F.hll_sketch_agg("BuyerID", SKETCH_SIZE).alias("buyers"))


def merged(partial: DataFrame) -> DataFrame:
    """The summary that partial ones add up to.

    ``buyers`` estimates the distinct buyers of the month, and ``buyers_12m`` those of
    the same currency in this month and the eleven before it.
    """
    months = partial.groupBy("month", "Currency").agg(
        F.sum("orders").alias("orders"), F.sum("lines").alias("lines"), F.sum("net_amount").cast("decimal(38,2)").alias("net_amount"),
        F.hll_union_agg("buyers").alias("buyers"))
    later = F.explode(F.sequence("month", F.add_months("month", 11), F.expr("INTERVAL 1 MONTH")))
    year = partial.select(later.alias("of"), F.col("Currency").alias("in"), "buyers").groupBy("of", "in").agg(F.hll_union_agg("buyers").alias("year"))
    estimate = lambda sketch: F.hll_sketch_estimate(sketch).cast("double")
    return months.join(year, (F.col("month") == F.col("of")) & F.col("Currency").eqNullSafe(F.col("in"))).select(
        "month", "Currency", "orders", "lines", "net_amount", estimate("buyers").alias("buyers"), estimate("year").alias("buyers_12m"))
