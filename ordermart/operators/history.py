"""Customer attributes over time, which the dimension itself overwrites."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions import utf16_prefix
from ordermart.operators.facts import with_net_amount

ATTRIBUTES = ["CustomerName", "City", "Country"]
CALLS_TOGETHER = 100_000


def with_previous(df: DataFrame, key: str, chunk: str, order: Column, value: str, name: str) -> DataFrame:
    """``df`` with ``name``: ``value`` in the row before within ``key``, NULL for the first.

    ``chunk`` cuts the rows of a key into pieces that follow its order. Each piece is a
    group of its own and is handed the last value of the one before, so a key with a
    large share of all rows burdens no single task.
    """
    inside = Window.partitionBy(key, chunk).orderBy(order)
    ends = df.groupBy(key, chunk).agg(F.max_by(value, order).alias("_last"))
    handed = ends.select(key, chunk, F.lag("_last").over(Window.partitionBy(key).orderBy(chunk)).alias("_handed"))
    placed = df.withColumns({"_inside": F.lag(value).over(inside), "_first": F.row_number().over(inside) == 1})
    return placed.join(handed, [key, chunk]).withColumn(name, F.when(F.col("_first"), F.col("_handed")).otherwise(F.col("_inside"))).drop("_inside", "_first", "_handed")


def customer_history(customers: DataFrame, calls: DataFrame) -> DataFrame:
    """``(CustomerCode, valid_from, valid_to, CustomerName, City, Country)``: each period in which they stayed the same.

    A customer's row in the dimension counts as its first call, made when it was created;
    the logged calls follow in ``CallID`` order. A call takes effect when it is made, but
    never before an earlier one. Values replaced at the moment they took effect leave no
    trace. ``valid_to`` is NULL for the current values.
    """
    cut = {"CustomerName": 200, "City": 100, "Country": 2}
    values = F.struct(*ATTRIBUTES).alias("values")
    loaded = customers.select("CustomerCode", F.lit(None).cast("long").alias("call"), F.col("CreatedAt").alias("at"), values)
    logged = calls.withColumns({c: utf16_prefix(F.col(c), n) for c, n in cut.items()}).select("CustomerCode", F.col("CallID").alias("call"), F.col("CalledAt").alias("at"), values)
    all_calls = loaded.unionByName(logged).withColumns({"place": F.struct(F.col("call").isNotNull(), "call"), "piece": F.coalesce(F.floor(F.col("call") / CALLS_TOGETHER), F.lit(-(2**62)))})
    latest = all_calls.groupBy("CustomerCode", "piece").agg(F.max("at").alias("latest"))
    before = latest.select("CustomerCode", "piece", F.max("latest").over(Window.partitionBy("CustomerCode").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)).alias("before"))
    so_far = F.max("at").over(Window.partitionBy("CustomerCode", "piece").orderBy("place"))
    effective = all_calls.withColumn("so_far", so_far).join(before, ["CustomerCode", "piece"]).withColumn("valid_from", F.greatest("so_far", "before"))
    states = effective.groupBy("CustomerCode", "valid_from").agg(F.max_by("values", "place").alias("values")).withColumn("day", F.unix_date(F.to_date("valid_from")))
    changed = with_previous(states, "CustomerCode", "day", F.col("valid_from"), "values", "old").where(~F.col("old").eqNullSafe(F.col("values")))
    backwards = changed.withColumn("day", -F.col("day"))
    return with_previous(backwards, "CustomerCode", "day", -F.unix_micros("valid_from"), "valid_from", "valid_to").select("CustomerCode", "valid_from", "valid_to", "values.*")


def orders_with_buyer_as_ordered(orders: DataFrame, lines: DataFrame, customers: DataFrame, history: DataFrame) -> DataFrame:
    """Every order with its buyer's name, city and country at the start of its order date (UTC), and its net amount.

    An order older than its buyer's first period takes that one. The history is brought
    down to one state for each midnight and looked up once for each buyer and date.
    """
    amounts = with_net_amount(lines).groupBy("OrderID").agg(F.sum("NetAmount").alias("net_amount"))
    codes = customers.select(F.col("CustomerID").alias("BuyerID"), "CustomerCode")
    asked = orders.select("BuyerID", "OrderDate").distinct().join(codes, "BuyerID")
    midnight = F.to_date("valid_from")
    midnight = F.when(F.col("valid_from") == midnight.cast("timestamp"), midnight).otherwise(F.date_add(midnight, 1))
    periods = history.withColumns({"day": midnight, "values": F.struct(*ATTRIBUTES)})
    states = periods.groupBy("CustomerCode", "day").agg(F.max_by("values", "valid_from").alias("state"), F.min_by("values", "valid_from").alias("first"), F.min("valid_from").alias("since"))
    first = states.groupBy("CustomerCode").agg(F.min_by("first", "since").alias("first"))
    both = states.select("CustomerCode", "day", "state", F.lit(None).cast("long").alias("BuyerID")).unionByName(
        asked.select("CustomerCode", F.col("OrderDate").alias("day"), F.lit(None).alias("state"), "BuyerID"), allowMissingColumns=True)
    latest = F.last("state", ignorenulls=True).over(Window.partitionBy("CustomerCode").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    found = both.withColumn("latest", latest).where("BuyerID is not null").join(first, "CustomerCode").select(
        "BuyerID", F.col("day").alias("OrderDate"), "CustomerCode", F.coalesce("latest", "first").alias("buyer"))
    return orders.join(found, ["BuyerID", "OrderDate"], "left").join(amounts, "OrderID", "left").select(
        "OrderID", "OrderDate", "CustomerCode", *[F.col(f"buyer.{c}").alias(c) for c in ATTRIBUTES], "Currency",
        F.coalesce("net_amount", F.lit(0)).cast("decimal(38,2)").alias("net_amount"))
