"""From received EDI files to the warehouse views.

``edi_to_warehouse`` is the strict run: any unreadable value or failed check
fails the whole batch and nothing is written.  ``edi_to_warehouse_quarantine``
sets failing orders aside with their reasons and loads the rest.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart import schemas
from ordermart.functions import empty_to_null
from ordermart.operators import edi
from ordermart.operators.conform import conform_types, require_conformed
from ordermart.operators.facts import register_views
from ordermart.operators.joins import maybe_broadcast
from ordermart.plans.load import LoadResult, Staging, load_append_only, load_incremental
from ordermart.session import Materialized, checkpoint_root, cut, materialize, utc
from ordermart.sources.edi import distinct_deliveries, edi_scan
from ordermart.sources.warehouse import Warehouse

PLACEHOLDER = "placeholder"
PARSED = "parsed"


def _text_to_staged(df: DataFrame, spec: schemas.TableSpec) -> DataFrame:
    """Values as the staging CSV round trip leaves them: empty text becomes NULL."""
    cols = []
    for c in spec.columns:
        v = F.col(c.name)
        if c.dtype == schemas.S:
            v = empty_to_null(v)
        cols.append(v.cast(c.dtype).alias(c.name))
    return df.select(*cols)


def empty_customers(spark) -> DataFrame:
    return spark.createDataFrame([], schemas.STG_CUSTOMER.schema).limit(0)


def empty_products(spark) -> DataFrame:
    return spark.createDataFrame([], schemas.STG_PRODUCT.schema).limit(0)


def staging_from_parsed(parsed: DataFrame, masters=PLACEHOLDER, given: tuple | None = None) -> Staging:
    """The four staging tables of a parsed batch.

    ``masters`` is ``"placeholder"`` (no staged members: every one gets a
    placeholder name), ``"parsed"`` (the members found in the messages) or
    ``"given"`` with ``given`` = (party master, product master) as text.
    """
    spark = parsed.sparkSession
    headers = _text_to_staged(edi.headers_of(parsed), schemas.STG_ORDER_HEADER)
    lines = _text_to_staged(edi.lines_of(parsed), schemas.STG_ORDER_LINE)
    if masters == PLACEHOLDER:
        customers, products = empty_customers(spark), empty_products(spark)
    elif masters == PARSED:
        customers = _text_to_staged(edi.party_master_of(parsed), schemas.STG_CUSTOMER)
        products = _text_to_staged(edi.product_master_of(parsed), schemas.STG_PRODUCT)
    else:
        party, product = given
        customers = require_conformed(conform_types(party, schemas.STG_CUSTOMER), "Customer")
        products = require_conformed(conform_types(product, schemas.STG_PRODUCT), "Product")
    return Staging(headers, lines, customers, products)


def parse_batch(messages: DataFrame, strict: bool, *keep: str) -> Materialized:
    """Parse a batch once and cut its lineage with a table written to the shared folder.

    Loads run many actions over the parsed batch; each then reads the
    written table instead of re-planning and re-running the parse.  ``strict``
    fails on the first unreadable date or number.  Besides the parsed frame
    (``.df``), the result holds the files (``.rows``) and the LIN segments
    (``.metrics["lines"]``) counted during the write: upper bounds of the
    staged header and line rows.  ``keep`` names columns to carry along.
    """
    checkpoint_root(messages.sparkSession)
    parsed = edi.parse_messages(edi_scan(messages, *keep), list(keep))
    if strict:
        parsed = edi.fail_on_unreadable(parsed)
    return materialize(parsed, "parsed", lines=F.coalesce(F.sum(F.size("lines")), F.lit(0)))


def batch_bounds(written: Materialized) -> dict[str, int]:
    """Upper bounds of the staged header and line rows of a parsed batch."""
    return {"OrderHeader": written.rows, "OrderLine": int(written.metrics["lines"])}


def expose_views(wh: Warehouse) -> None:
    register_views(wh.read("Customer"), wh.read("Product"), wh.read("Order"), wh.read("OrderLine"))


def edi_to_warehouse(
    wh: Warehouse,
    messages: DataFrame,
    as_of: dt.datetime,
    masters=PLACEHOLDER,
    given: tuple | None = None,
    interrupt_after: str | None = None,
) -> LoadResult:
    """Extract ``messages`` (file, content) and load them incrementally, strictly.

    A bad date or number anywhere, or any failed check, fails the run; the
    failure is logged and raised and nothing else is written.
    """
    wh.init()
    as_of = utc(as_of)

    def prepare() -> Staging:
        written = parse_batch(messages, strict=True)
        staged = staging_from_parsed(written.df, masters, given)
        staged.rows = batch_bounds(written)
        return staged

    result = load_incremental(wh, prepare, as_of, interrupt_after=interrupt_after, write_batch=masters == "given")
    expose_views(wh)
    return result


def edi_to_warehouse_append_only(wh: Warehouse, messages: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Extract ``messages`` and append their members, orders and lines as they are.

    For the first load of a warehouse: members are those found in the messages, and
    any key that is already there fails the load, which then changes nothing.
    Returns the fact view afterwards.
    """
    parsed = parse_batch(messages, strict=True).df
    facts = load_append_only(wh, staging_from_parsed(parsed, PARSED), utc(as_of))
    expose_views(wh)
    return facts


@dataclass
class QuarantineResult:
    run_id: int
    set_aside: DataFrame
    facts: DataFrame


def _empty(c):
    return c.isNull() | (c == "")


def file_rules() -> dict[str, Column]:
    """What can be wrong with one parsed file taken alone."""
    line_nos = F.col("lines.LineNo")
    return {
        "unreadable": F.col("bad_date").isNotNull() | F.col("bad_measure").isNotNull(),
        "missing": (F.col("OrderDate").isNull() & F.col("bad_date").isNull())
        | _empty(F.col("BuyerCode"))
        | F.exists("lines", lambda x: (x["SKU"] == "") | x["LineNo"].isNull()),
        "width": (F.length("ExternalOrderNo") > 64)
        | (F.length("BuyerCode") > 50)
        | F.coalesce(F.length("SupplierCode") > 50, F.lit(False))
        | F.exists("lines", lambda x: F.length(x["SKU"]) > 64),
        "repeated_line": F.size(F.array_distinct(line_nos)) < F.size(line_nos),
    }


def order_problems(parsed: DataFrame) -> DataFrame:
    """``(ExternalOrderNo, reason, files)`` for every order number that must be set aside.

    Each row of ``parsed`` is one file: a name delivered with two contents is two.

    Reasons: ``unreadable`` (a date, quantity or price cannot be read),
    ``missing`` (NULL date or buyer, or a line without SKU or number),
    ``width`` (order number, SKU or party code too wide) and ``duplicate``
    (the number heads more than one file, or two of its lines share a LineNo).
    """
    return problems_by_order(checked_files(parsed))


def checked_files(parsed: DataFrame, *keep: str) -> DataFrame:
    """``(ExternalOrderNo, keep..., rules...)``: which of the ``file_rules`` each kept file breaks."""
    return parsed.where("kept").select("ExternalOrderNo", *keep, *[c.alias(name) for name, c in file_rules().items()])


def problems_by_order(checked: DataFrame) -> DataFrame:
    """``order_problems`` from files already checked."""
    per_order = checked.groupBy("ExternalOrderNo").agg(
        F.count(F.lit(1)).alias("rows"),
        F.bool_or("unreadable").alias("unreadable"),
        F.bool_or("missing").alias("missing"),
        F.bool_or("width").alias("width"),
        F.bool_or("repeated_line").alias("repeated_line"),
    )
    reasons = F.array_compact(
        F.array(
            F.when(F.col("unreadable"), F.lit("unreadable")),
            F.when(F.col("missing"), F.lit("missing")),
            F.when(F.col("width"), F.lit("width")),
            F.when((F.col("rows") > 1) | F.col("repeated_line"), F.lit("duplicate")),
        )
    )
    return per_order.select("ExternalOrderNo", F.explode(reasons).alias("reason"), F.col("rows").cast("bigint").alias("files"))


def edi_to_warehouse_quarantine(
    wh: Warehouse, messages: DataFrame | Materialized, as_of: dt.datetime, interrupt_after: str | None = None
) -> QuarantineResult:
    """Set failing orders aside with their reasons and load the rest with placeholder masters.

    Rows equal in file and content count once.  Files without an order number
    are skipped.  The set-aside orders enter the quarantine table in the commit
    that marks the run's success.  ``messages`` may also be the result of
    ``parse_batch`` over the distinct files, for callers that read it again.
    """
    wh.init()
    as_of = utc(as_of)
    problems = None

    def prepare() -> Staging:
        nonlocal problems
        written = messages if isinstance(messages, Materialized) else parse_batch(distinct_deliveries(messages), strict=False)
        parsed = written.df
        problems = cut(order_problems(parsed), "set-aside")
        aside = problems.select("ExternalOrderNo").distinct()
        staged = staging_from_parsed(parsed.join(maybe_broadcast(aside), "ExternalOrderNo", "left_anti"))
        staged.rows = batch_bounds(written)
        return staged

    def set_aside(run_id: int) -> list:
        rows = problems.select(
            F.lit(run_id).cast("bigint").alias("RunID"),
            F.lit("order").alias("source"),
            F.col("ExternalOrderNo").alias("key"),
            "reason",
            "files",
        )
        return [("Quarantine", "append", wh.stage("Quarantine", rows))]

    result = load_incremental(wh, prepare, as_of, interrupt_after=interrupt_after, write_batch=False, also=set_aside)
    expose_views(wh)
    aside = wh.read("Quarantine").where(F.col("RunID") == result.run_id)
    return QuarantineResult(result.run_id, aside.select(F.col("key").alias("ExternalOrderNo"), "reason", "files"), result.facts)


def passing_messages(messages: DataFrame) -> DataFrame:
    """The distinct ``(file, content)`` rows whose order the quarantining load would not set aside.

    Each file is parsed once and written with what is wrong with it, then kept or dropped by its order.
    """
    unique = distinct_deliveries(messages.select("file", "content"))
    checked = cut(checked_files(edi.parse_messages(edi_scan(unique, "content"), keep=["content"]), "file", "content"), "checked")
    aside = cut(problems_by_order(checked).select("ExternalOrderNo").distinct(), "set-aside")
    return checked.join(maybe_broadcast(aside), "ExternalOrderNo", "left_anti").select("file", "content")


def line_reconciliation(wh_before: dict[str, DataFrame], messages: DataFrame) -> DataFrame:
    """``(status, lines, orders)``: how the quarantining load treats each extracted line.

    ``set_aside`` if its order is set aside; ``existing`` if the order is
    loaded and already has that LineNo; else ``added``.  LIN segments of files
    without an order number are ``skipped`` (orders 0).
    """
    parsed = parse_batch(distinct_deliveries(messages), strict=False).df
    problems = order_problems(parsed).select("ExternalOrderNo").distinct().withColumn("_aside", F.lit(True))
    lines = edi.lines_of(parsed).select("ExternalOrderNo", "LineNo")
    loaded = (
        wh_before["Order"]
        .select("ExternalOrderNo", "OrderID")
        .join(wh_before["OrderLine"].select("OrderID", "LineNo"), "OrderID")
        .select("ExternalOrderNo", "LineNo")
        .distinct()
        .withColumn("_loaded", F.lit(True))
    )
    marked = lines.join(problems, "ExternalOrderNo", "left").join(loaded, ["ExternalOrderNo", "LineNo"], "left")
    status = (
        F.when(F.col("_aside"), F.lit("set_aside")).when(F.col("_loaded"), F.lit("existing")).otherwise(F.lit("added"))
    )
    counted = marked.groupBy(status.alias("status")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("ExternalOrderNo").alias("orders")
    )
    skipped = parsed.where(~F.col("kept")).agg(
        F.sum(F.size("lines")).cast("bigint").alias("lines")
    ).where(F.col("lines") > 0).select(F.lit("skipped").alias("status"), "lines", F.lit(0).cast("bigint").alias("orders"))
    return counted.unionByName(skipped)
