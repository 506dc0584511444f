"""Reports for purchasing and stock: which products matter most, and how much of them will be needed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.operators.keys import assign_keys
from ordermart.session import cut

RANKS_TOGETHER = 10_000
SEASON = 12


def product_abc_classes(products: DataFrame, facts: DataFrame) -> DataFrame:
    """Every product ranked by net sales, with its class: A up to 80 % of the total, B up to 95 %, C beyond.

    A product is in the class that the products above it leave open. Products without
    positive sales are C and add nothing to the total, and a total of 0 has no shares.
    """
    sold = facts.groupBy("ProductID").agg(F.sum("NetAmount").alias("net_amount"))
    amount = F.coalesce("net_amount", F.lit(0)).cast("decimal(38,2)")
    all_products = products.select("ProductID", "SKU").join(sold, "ProductID", "left").withColumn("net_amount", amount).withColumn("below", -F.col("net_amount"))
    ranked = cut(assign_keys(all_products, ["below", "ProductID"], "rank", 0).withColumns({
        "gain": F.greatest("net_amount", F.lit(0).cast("decimal(38,2)")), "piece": F.floor((F.col("rank") - 1) / RANKS_TOGETHER)}), "ranked")
    # Running sums go through pieces of the ranking, of which only the totals meet in one window.
    pieces = ranked.groupBy("piece").agg(F.sum("gain").alias("gain"))
    up_to = Window.orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select("piece", F.coalesce(F.sum("gain").over(up_to), F.lit(0)).alias("before"), F.sum("gain").over(Window.partitionBy()).alias("total"))
    inside = F.sum("gain").over(Window.partitionBy("piece").orderBy("rank"))
    summed = ranked.withColumn("inside", inside).join(F.broadcast(pieces), "piece").withColumn("held", (F.col("before") + F.col("inside")).cast("decimal(38,2)"))
    above = (F.col("held") - F.col("gain")) * 100
    share = F.when(F.col("total") > 0, F.col("held").cast("double") / F.col("total").cast("double"))
    kind = F.when(F.col("net_amount") <= 0, "C").when(above < F.col("total") * 80, "A").when(above < F.col("total") * 95, "B").otherwise("C")
    return summed.select("ProductID", "SKU", "net_amount", "rank", share.alias("cumulative_share"), kind.alias("class"))


def product_demand_forecast(facts: DataFrame, ahead: int = 3, tested: int = 3) -> DataFrame:
    """``(ProductID, month, quantity, forecast)`` for the last ``tested`` months and the ``ahead`` next ones.

    The forecast is the mean monthly demand of the year before, months without orders
    counting 0 (of the whole past, if that is shorter). Tested months are predicted from what lay before all
    of them, so their error shows what the forecast is worth.
    """
    monthly = cut(facts.groupBy("ProductID", F.trunc("OrderDate", "month").alias("month")).agg(F.sum("Quantity").cast("decimal(38,4)").alias("quantity")), "demand")
    first, last = monthly.agg(F.min("month"), F.max("month")).first()
    if last is None:
        return monthly.withColumn("forecast", F.lit(None).cast("double"))
    age = F.months_between(F.lit(last), "month").cast("int")
    history = F.months_between(F.lit(last), F.lit(first)).cast("int") + 1

    def mean_before(newest: int):
        months = F.greatest(F.least(F.lit(SEASON), history - newest), F.lit(1))
        return F.coalesce(F.sum(F.when(age.between(newest, newest + SEASON - 1), F.col("quantity"))).cast("double") / months, F.lit(0.0))

    means = monthly.groupBy("ProductID").agg(mean_before(tested).alias("then"), mean_before(0).alias("now"))
    months = F.explode(F.sequence(F.lit(1 - tested), F.lit(ahead))).alias("after")
    wanted = means.select("ProductID", "then", "now", months).withColumn("month", F.add_months(F.lit(last), F.col("after")))
    known = wanted.join(monthly, ["ProductID", "month"], "left")
    past = F.col("after") <= 0
    return known.select("ProductID", "month", F.when(past, F.coalesce("quantity", F.lit(0).cast("decimal(38,4)"))).alias("quantity"),
                        F.when(past, F.col("then")).otherwise(F.col("now")).alias("forecast"))
