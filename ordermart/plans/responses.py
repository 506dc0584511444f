"""Answers to received orders: an EDI response message for each file, after its order was loaded or set aside."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.operators.facts import LINE_COLUMNS, ORDER_COLUMNS, resolve_line_keys, resolve_parties
from ordermart.operators.joins import maybe_broadcast, rows_matching
from ordermart.plans.edi_flow import batch_bounds, edi_to_warehouse_quarantine, parse_batch, staging_from_parsed
from ordermart.session import utc, work_tables
from ordermart.sources.edi import distinct_deliveries
from ordermart.sources.warehouse import Warehouse

ACCEPTED, CHANGED, REJECTED = 29, 4, 27  # response codes of the BGM segment


def escaped(value: Column) -> Column:
    """``value`` with the release character before each character that separates parts of a message."""
    return F.regexp_replace(value, "([?+:'])", "?$1")


def response_message(number: Column, code: Column, buyer: Column, day: dt.date) -> Column:
    """The response to one order as EDI text; without a buyer code there is no party segment."""
    named = F.coalesce(buyer != "", F.lit(False))
    return F.concat(
        F.lit("UNH+1+ORDRSP:D:96A:UN'BGM+231+"), escaped(number), F.lit("+"), code.cast("string"),
        F.lit(f"'DTM+137:{day:%Y%m%d}:102'RFF+ON:"), escaped(number), F.lit("'"),
        F.when(named, F.concat(F.lit("NAD+BY+"), escaped(buyer), F.lit("::9'UNT+6+1'"))).otherwise(F.lit("UNT+5+1'")),
    )


def _differs(columns: list[str]) -> Column:
    """Any of the columns differs between the aliases ``sent`` and ``loaded``; NULL equals only NULL."""
    return reduce(lambda a, b: a | b, [~F.col(f"sent.{c}").eqNullSafe(F.col(f"loaded.{c}")) for c in columns])


def differing_orders(wh: Warehouse, parsed: DataFrame, rows: dict[str, int]) -> DataFrame:
    """Numbers of the orders that the warehouse holds with another date or party than sent, or without a line as sent.

    ``parsed`` has one file for each order, all of them loaded by now, and ``rows`` bounds
    its headers and lines. Parties and products are compared by id, and only the loaded
    orders and lines of this batch are looked at.
    """
    sent = staging_from_parsed(parsed)
    n_orders, n_lines = rows["OrderHeader"], rows["OrderLine"]
    loaded = rows_matching(wh.read("Order"), sent.headers, ["ExternalOrderNo"], n_orders)
    heads = resolve_parties(sent.headers, wh.read("Customer")).select(ORDER_COLUMNS)
    changed = heads.alias("sent").join(loaded.alias("loaded"), "ExternalOrderNo").where(_differs(["OrderDate", "BuyerID", "SupplierID"]))

    lines = resolve_line_keys(sent.lines, loaded, wh.read("Product"), n_lines)
    held = rows_matching(wh.read("OrderLine").select(LINE_COLUMNS), loaded, ["OrderID"], n_orders)
    pairs = lines.alias("sent").join(held.alias("loaded"), ["OrderID", "LineNo"], "left")
    other = pairs.where(_differs(["ProductID", "Quantity", "UnitPrice"])).select("OrderID").distinct()
    return changed.select("ExternalOrderNo").union(loaded.join(other, "OrderID", "left_semi").select("ExternalOrderNo")).distinct()


def answer_orders(wh: Warehouse, messages: DataFrame, as_of: dt.datetime, out: str) -> DataFrame:
    """Load a batch, setting failing orders aside, and write the response to each file to the folder ``out``.

    Returns ``(file, ExternalOrderNo, code, message)`` for every distinct file with an
    order number. An order set aside is rejected. One that the warehouse now holds exactly
    as sent is accepted; one that was loaded before with other values, which a load never
    changes, is answered as changed.
    """
    as_of = utc(as_of)
    with work_tables(wh.spark):
        batch = parse_batch(distinct_deliveries(messages), strict=False)
        result = edi_to_warehouse_quarantine(wh, batch, as_of)
        aside = maybe_broadcast(result.set_aside.select("ExternalOrderNo").distinct())
        files = batch.df.where("kept")
        passed = files.join(aside, "ExternalOrderNo", "left_anti")
        codes = aside.withColumn("found", F.lit(REJECTED)).unionByName(
            differing_orders(wh, passed, batch_bounds(batch)).withColumn("found", F.lit(CHANGED)))
        code = F.coalesce("found", F.lit(ACCEPTED))
        answers = files.select("file", "ExternalOrderNo", "BuyerCode").join(codes, "ExternalOrderNo", "left").select(
            "file", "ExternalOrderNo", code.alias("code"), response_message(F.col("ExternalOrderNo"), code, F.col("BuyerCode"), as_of.date()).alias("message"))
        answers.write.parquet(out)
    return wh.spark.read.schema(answers.schema).parquet(out)
