"""Intake monitoring and pre-load analysis of EDI and flat-file batches.

Per-file facts are computed inside each file's row; only the final counts
shuffle, pre-aggregated on the map side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions import empty_to_null, net_amount
from ordermart.operators.checks import check_length, check_not_null, check_unique
from ordermart.operators.edi import READ_PREFIXES, headers_of, lines_of, segment_array, segment_tag
from ordermart.operators.joins import maybe_broadcast, rows_matching

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def _reads(segment: Column) -> Column:
    cond = F.lit(False)
    for prefix in READ_PREFIXES:
        cond = cond | segment.startswith(prefix)
    return cond


def segment_profile(texts: DataFrame) -> DataFrame:
    """Per segment tag: segments, files (input rows with one) and whether the extraction reads it.

    Each file contributes one entry per segment and one per distinct tag,
    built inside its row; a single pre-aggregated shuffle on the tag sums them.
    """
    segs = segment_array(F.col("text"))
    tagged = texts.select(
        F.transform(segs, lambda x: F.struct(segment_tag(x).alias("tag"), _reads(x).alias("read"))).alias("t")
    )
    entries = tagged.select(
        F.concat(
            F.transform("t", lambda e: F.struct(e["tag"].alias("tag"), e["read"].alias("read"), F.lit(1).alias("seg"), F.lit(0).alias("file"))),
            F.transform(
                F.array_distinct(F.col("t.tag")),
                lambda tag: F.struct(tag.alias("tag"), F.lit(False).alias("read"), F.lit(0).alias("seg"), F.lit(1).alias("file")),
            ),
        ).alias("x")
    ).select(F.inline("x"))
    return entries.groupBy("tag").agg(
        F.sum("seg").cast("bigint").alias("segments"),
        F.sum("file").cast("bigint").alias("files"),
        F.bool_or("read").alias("read"),
    )


def duplicate_deliveries(messages: DataFrame) -> DataFrame:
    """Contents delivered more than once, compared as bytes.

    Contents are first grouped by SHA-256 and length, which moves only small
    rows; the exact byte comparison then runs on the few candidate rows.
    """
    digest = messages.select(
        "file", "received_at", F.sha2("content", 256).alias("_h"), F.length("content").alias("_n")
    )
    repeated = digest.groupBy("_h", "_n").agg(F.count(F.lit(1)).alias("c")).where("c > 1").select("_h", "_n")
    candidates = messages.withColumn("_h", F.sha2("content", 256)).withColumn("_n", F.length("content")).join(
        maybe_broadcast(repeated), ["_h", "_n"], "left_semi"
    )
    groups = candidates.groupBy("content").agg(
        F.min("file").alias("first_file"),
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("file").alias("paths"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    return groups.where("copies > 1").select("first_file", "copies", "paths", "first_received", "last_received")


def late_arrivals(parsed: DataFrame, days: int = 30) -> DataFrame:
    """Kept files received more than ``days`` days after their order date (NULL dates left out)."""
    h = headers_of(parsed, "received_at")
    late = F.datediff(utc_date(F.col("received_at")), F.col("OrderDate"))
    return h.select("file", "ExternalOrderNo", "OrderDate", "received_at", late.cast("int").alias("days_late")).where(
        F.col("days_late") > days
    )


def extract_counts_by_arrival_day(parsed: DataFrame) -> DataFrame:
    """Per UTC arrival day: files, kept files, lines of kept files and distinct order numbers."""
    kept = F.col("kept")
    return parsed.groupBy(utc_date(F.col("received_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(kept).alias("kept"),
        F.coalesce(F.sum(F.when(kept, F.size("lines"))), F.lit(0)).cast("bigint").alias("lines"),
        F.count_distinct(F.when(kept & (F.col("ExternalOrderNo") != ""), F.col("ExternalOrderNo"))).alias("orders"),
    )


def party_role_overlap(parsed: DataFrame) -> DataFrame:
    """Codes used as buyer and as supplier in kept files, with the files of each role."""
    pairs = parsed.where("kept").select(
        F.explode(F.array_distinct(F.transform("parties", lambda p: F.struct(p["role"], p["code"])))).alias("p")
    )
    per_code = pairs.groupBy(F.col("p.code").alias("code")).agg(
        F.count_if(F.col("p.role") == "BY").alias("buyer_files"),
        F.count_if(F.col("p.role") == "SU").alias("supplier_files"),
    )
    return per_code.where((F.col("buyer_files") > 0) & (F.col("supplier_files") > 0))


def staged_order_values(parsed: DataFrame) -> DataFrame:
    """Per kept file: its lines and the exact sum of line amounts rounded to cents."""
    zero = F.lit(0).cast("decimal(38,2)")
    value = F.aggregate(
        "lines", zero, lambda acc, ln: (acc + net_amount(ln["Quantity"], ln["UnitPrice"])).cast("decimal(38,2)")
    )
    return parsed.where("kept").select(
        "file", "ExternalOrderNo", F.size("lines").cast("bigint").alias("lines"), value.alias("order_value")
    )


def dropped_unknown_buyers(parsed: DataFrame, customers: DataFrame) -> DataFrame:
    """Header rows whose buyer code is NULL or matches no customer code (exact)."""
    h = headers_of(parsed).select("file", "ExternalOrderNo", "BuyerCode")
    codes = customers.select(F.col("CustomerCode").alias("BuyerCode"))
    return h.join(codes, "BuyerCode", "left_anti").select("file", "ExternalOrderNo", "BuyerCode")


def placeholder_names(headers: DataFrame) -> DataFrame:
    """``(CustomerCode, new_name)``: the placeholder each party code would get."""
    buyers = headers.where(F.col("BuyerCode").isNotNull()).select(F.col("BuyerCode").alias("CustomerCode")).distinct()
    suppliers = (
        headers.where(F.col("SupplierCode").isNotNull())
        .select(F.col("SupplierCode").alias("CustomerCode"))
        .distinct()
        .join(buyers, "CustomerCode", "left_anti")
    )
    return buyers.select("CustomerCode", F.concat(F.lit("Buyer "), "CustomerCode").alias("new_name")).unionByName(
        suppliers.select("CustomerCode", F.concat(F.lit("Supplier "), "CustomerCode").alias("new_name"))
    )


def placeholder_overwrites(parsed: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers whose current name a placeholder-masters load would overwrite."""
    names = placeholder_names(headers_of(parsed))
    return customers.join(names, "CustomerCode", "inner").where(F.col("CustomerName") != F.col("new_name")).select(
        "CustomerID", "CustomerCode", "CustomerName", "new_name"
    )


def _differs(a: Column, b: Column) -> Column:
    """True unless both values are equal and non-NULL."""
    return ~F.coalesce(a == b, F.lit(False))


def resent_order_conflicts(parsed: DataFrame, orders: DataFrame, order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per kept file resending a loaded order: date change, changed lines and added lines."""
    rows = parsed.where("kept").withColumn("_row", F.monotonically_increasing_id())
    loaded_orders = rows_matching(orders.select("ExternalOrderNo", "OrderID", F.col("OrderDate").alias("_date")), rows, ["ExternalOrderNo"])
    resent = rows.join(loaded_orders, "ExternalOrderNo", "inner")
    lines = resent.select("_row", "OrderID", F.inline("lines"))
    loaded_lines = rows_matching(order_lines, resent, ["OrderID"]).join(
        products.select("ProductID", F.col("SKU").alias("_sku")), "ProductID", "left"
    ).select(
        "OrderID", "LineNo", "_sku", F.col("Quantity").alias("_q"), F.col("UnitPrice").alias("_p"),
        F.lit(True).alias("_loaded"),
    )
    compared = lines.join(loaded_lines, ["OrderID", "LineNo"], "left")
    loaded = F.coalesce(F.col("_loaded"), F.lit(False))
    changed = _differs(F.col("SKU"), F.col("_sku")) | _differs(F.col("Quantity"), F.col("_q")) | _differs(
        F.col("UnitPrice"), F.col("_p")
    )
    per_row = compared.groupBy("_row").agg(
        F.count_if(loaded & changed).alias("lines_changed"),
        F.count_if(~loaded).alias("lines_added"),
    )
    out = resent.join(per_row, "_row", "left").select(
        "file",
        "ExternalOrderNo",
        F.coalesce(F.col("OrderDate") != F.col("_date"), F.lit(True)).alias("date_changed"),
        F.coalesce("lines_changed", F.lit(0)).cast("bigint").alias("lines_changed"),
        F.coalesce("lines_added", F.lit(0)).cast("bigint").alias("lines_added"),
    )
    return out


def orphan_flat_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Distinct flat lines whose order number heads no header (an empty number matches nothing)."""
    keys = headers.where(F.col("ExternalOrderNo") != "").select("ExternalOrderNo").distinct()
    orphans = lines.join(keys, "ExternalOrderNo", "left_anti")
    cols = ["ExternalOrderNo", "LineNo", "SKU", "Quantity", "UnitPrice"]
    return orphans.groupBy(*cols).agg(F.count(F.lit(1)).alias("rows"))


def _staged_edi(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    h = headers_of(parsed).select(
        "file", "ExternalOrderNo",
        *[empty_to_null(F.col(c)).alias(c) if c != "OrderDate" else F.col(c) for c in ["OrderDate", "BuyerCode", "SupplierCode", "Currency"]],
    )
    ln = lines_of(parsed).select(
        "file", "ExternalOrderNo", "ordinal", "LineNo", empty_to_null(F.col("SKU")).alias("SKU"), "Quantity", "UnitPrice"
    )
    return h, ln


def edi_required(parsed: DataFrame) -> DataFrame:
    """Header and line rows with a missing required staging value: (file, ExternalOrderNo, ordinal, column)."""
    h, ln = _staged_edi(parsed)
    hv = check_not_null(h.withColumn("ordinal", F.lit(None).cast("int")), ["ExternalOrderNo", "OrderDate", "BuyerCode"], ["file", "ExternalOrderNo", "ordinal"])
    lv = check_not_null(ln, ["ExternalOrderNo", "LineNo", "SKU", "Quantity"], ["file", "ExternalOrderNo", "ordinal"])
    return hv.unionByName(lv)


def edi_widths(parsed: DataFrame) -> DataFrame:
    """Extracted values wider than staging allows: (file, ExternalOrderNo, ordinal, column, length)."""
    h, ln = _staged_edi(parsed)
    hv = check_length(
        h.withColumn("ordinal", F.lit(None).cast("int")),
        {"ExternalOrderNo": 64, "BuyerCode": 50, "SupplierCode": 50, "Currency": 3},
        ["file", "ExternalOrderNo", "ordinal"],
    )
    lv = check_length(ln, {"ExternalOrderNo": 64, "SKU": 64}, ["file", "ExternalOrderNo", "ordinal"])
    return hv.unionByName(lv)


def edi_unique_keys(parsed: DataFrame) -> DataFrame:
    """Order numbers and (order, LineNo) keys occurring in more than one extracted row."""
    h, ln = _staged_edi(parsed)
    orders = check_unique(h, ["ExternalOrderNo"]).select(
        F.lit("order").alias("kind"), "ExternalOrderNo", F.lit(None).cast("int").alias("LineNo"), "rows"
    )
    lines = check_unique(ln, ["ExternalOrderNo", "LineNo"]).select(F.lit("line").alias("kind"), "ExternalOrderNo", "LineNo", "rows")
    return orders.unionByName(lines)


# Reference SQL for DuckDB over the flat files registered under their table names.
ORPHAN_FLAT_LINES_SQL = """
SELECT l.ExternalOrderNo, l.LineNo, l.SKU, l.Quantity, l.UnitPrice, COUNT(*) AS rows
FROM flat_order_lines l
WHERE NOT EXISTS (
  SELECT 1 FROM flat_order_headers h WHERE h.ExternalOrderNo = l.ExternalOrderNo AND h.ExternalOrderNo <> ''
)
GROUP BY l.ExternalOrderNo, l.LineNo, l.SKU, l.Quantity, l.UnitPrice
"""

STAGED_COUNTS_SQL = """
SELECT (SELECT COUNT(*) FROM flat_order_headers) AS RowsInHeader, (SELECT COUNT(*) FROM flat_order_lines) AS RowsInLine
"""
