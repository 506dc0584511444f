"""EDIFACT ORDERS extraction as Spark column expressions.

Every received file is one row ``(file, text)``.  All per-file work -- cutting
segments, picking the order number, date and parties, grouping QTY and PRI
segments under their LIN -- is done inside that row with array functions, so
extraction is a narrow transformation: no shuffle, no window, no Python.  Only
the distinct party and product lists need a (partially pre-aggregated) shuffle.

Repeated input rows are separate files and give repeated output rows; file
names are never used as a key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions import edi_date, strip_whitespace
from ordermart.functions.scalar import PLAIN_DECIMAL
from ordermart.schemas import DEFAULT_CURRENCY, DEFAULT_UOM, MONEY

# Segment prefixes the order extraction reads (case-sensitive), with the kind
# name each is reported under.
READ_PREFIXES = {
    "BGM+220+": "order",
    "DTM+137:": "date",
    "NAD+BY+": "buyer",
    "NAD+SU+": "supplier",
    "LIN+": "line",
    "QTY+21:": "qty",
    "PRI+AAA:": "price",
}



def _zero() -> Column:
    return F.lit(0).cast(MONEY)


class UnreadableValueError(ValueError):
    """Raised when a date, quantity or price of a message cannot be read."""


def segment_array(text: Column) -> Column:
    """The message's segments in order: cut at every ', trimmed, empties dropped."""
    pieces = F.transform(F.split(text, "'", -1), strip_whitespace)
    return F.filter(pieces, lambda s: s != "")


def _last(arr: Column) -> Column:
    return F.try_element_at(arr, F.lit(-1))


def _value(segment: Column) -> Column:
    """Text after the first ':' up to the next one (or the end)."""
    return F.split_part(segment, F.lit(":"), F.lit(2))


def _element(segment: Column, n: int) -> Column:
    """Element ``n`` (0-based) of a segment: the text between the n-th and next '+'."""
    return F.split_part(segment, F.lit("+"), F.lit(n + 1))


def _party_code(segment: Column) -> Column:
    return F.split_part(_element(segment, 2), F.lit(":"), F.lit(1))


def _measure(text: Column) -> Column:
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast(MONEY))


# The first QTY+21 or PRI+AAA segment after a LIN whose value is no readable decimal number.
_BAD_MEASURE = "'((?:QTY\\+21|PRI\\+AAA):(?![+-]?[0-9]++(?:\\.[0-9]*+)?(?:[:']|\\z))[^']*+)"


def _lines(text: Column) -> Column:
    """One struct per LIN+ segment with its number, SKU and measures.

    ``text`` holds the segments, an apostrophe before each; no segment contains one.
    Cutting it before every ``LIN+`` gives one text per line: the LIN segment followed
    by the segments up to the next LIN.  Each is read as text, in two stages, so the
    work stays linear in the size of the file.
    """
    groups = F.filter(F.split(text, "'(?=LIN\\+)", -1), lambda g: g.startswith("LIN+"))

    def last_value(group: Column, prefix: str) -> Column:
        start = f"'{prefix}"
        return F.when(group.contains(start), F.substring_index(F.substring_index(group, start, -1), "'", 1))

    def measures(group: Column, k: Column) -> Column:
        return F.struct(
            (k + 1).cast("int").alias("ordinal"),
            F.split(F.substring_index(group, "'", 1), "\\+", -1).alias("elements"),
            last_value(group, "QTY+21:").alias("qty"),
            last_value(group, "PRI+AAA:").alias("pri"),
            F.nullif(F.regexp_extract(group, _BAD_MEASURE, 1), F.lit("")).alias("bad"),
        )

    def finish(m: Column) -> Column:
        number = F.get(m["elements"], F.lit(1))
        quantity = F.substring_index(m["qty"], ":", 1).try_cast(MONEY)
        price = F.substring_index(m["pri"], ":", 1).try_cast(MONEY)
        overflow = F.when(m["qty"].isNotNull() & quantity.isNull(), F.concat(F.lit("QTY+21:"), m["qty"])).when(
            m["pri"].isNotNull() & price.isNull(), F.concat(F.lit("PRI+AAA:"), m["pri"])
        )
        return F.struct(
            m["ordinal"].alias("ordinal"),
            F.when(number.rlike("^[0-9]+\\z"), number.try_cast("int")).otherwise(m["ordinal"]).alias("LineNo"),
            F.coalesce(F.substring_index(F.get(m["elements"], F.lit(3)), ":", 1), F.lit("")).alias("SKU"),
            F.coalesce(quantity, _zero()).alias("Quantity"),
            F.coalesce(price, _zero()).alias("UnitPrice"),
            F.coalesce(m["bad"], overflow).alias("bad"),
        )

    return F.transform(F.transform(groups, measures), finish)


def _party(segment: Column, pos: Column) -> Column:
    """Position, role and code of a NAD+BY or NAD+SU segment; NULL for any other."""
    party = F.struct(pos.alias("pos"), F.substring(segment, 5, 2).alias("role"), _party_code(segment).alias("code"))
    return F.when(segment.startswith("NAD+BY+") | segment.startswith("NAD+SU+"), party)


def parse_messages(texts: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Parse every file once into one row of nested order fields.

    Columns: ``file``, any ``keep`` columns, ``segments`` (count),
    ``has_order`` (a BGM+220 segment exists), ``ExternalOrderNo``, ``kept``,
    ``OrderDate``, ``BuyerCode``, ``SupplierCode``, ``parties``
    (array of pos/role/code), ``lines`` (array of line structs),
    ``bad_date`` and ``bad_measure`` (first unreadable segment or NULL).
    """
    same = ["file", *(keep or [])]
    s, dtm, parties = F.col("_segs"), F.col("_dtm"), F.col("_parties")
    # Each step is a projection of its own, so that what the next one uses several times is computed once.
    found = texts.select(*same, segment_array(F.col("text")).alias("_segs")).select(
        *same,
        F.size(s).alias("segments"),
        F.filter(s, lambda x: x.startswith("BGM+220+")).alias("_bgm"),
        F.filter(s, lambda x: x.startswith("DTM+137:")).alias("_dtm"),
        F.filter(F.transform(s, _party), lambda p: p.isNotNull()).alias("_parties"),
        _lines(F.concat(F.lit("'"), F.array_join(s, "'"))).alias("lines"),
    )
    order_no = _element(_last(F.col("_bgm")), 2)
    fields = {
        "segments": F.col("segments"),
        "has_order": F.size("_bgm") > 0,
        "ExternalOrderNo": order_no,
        "kept": F.coalesce(order_no != "", F.lit(False)),
        "OrderDate": edi_date(_value(_last(dtm))),
        "has_date": F.size(dtm) > 0,
        "BuyerCode": _last(F.filter(parties, lambda p: p["role"] == "BY"))["code"],
        "SupplierCode": _last(F.filter(parties, lambda p: p["role"] == "SU"))["code"],
        "parties": parties,
        "lines": F.col("lines"),
        "bad_date": F.try_element_at(F.filter(dtm, lambda x: edi_date(_value(x)).isNull()), F.lit(1)),
        "bad_measure": F.try_element_at(F.filter("lines", lambda ln: ln["bad"].isNotNull()), F.lit(1))["bad"],
    }
    # A one-element generator holds the parsed fields: filters on its output (the
    # unreadable-value check, the kept-file filter) cannot be pushed below it,
    # so the parse is never inlined into a filter and runs once per file.
    read = found.select(*same, *[c.alias(name) for name, c in fields.items()])
    return read.select(*same, F.inline(F.array(F.struct(*fields))))


def fail_on_unreadable(parsed: DataFrame, dates: bool = True, measures: bool = True) -> DataFrame:
    """Make the plan fail, naming file and segment, on any unreadable value.

    The check is a filter over every parsed file (kept or not), so column
    pruning downstream cannot skip it.
    """
    cond = F.lit(True)
    if measures:
        cond = F.when(
            F.col("bad_measure").isNotNull(),
            F.raise_error(F.concat(F.lit("Unreadable quantity or price in file "), F.col("file"),
                                   F.lit(", segment "), F.col("bad_measure"))),
        ).otherwise(cond)
    if dates:
        cond = F.when(
            F.col("bad_date").isNotNull(),
            F.raise_error(F.concat(F.lit("Unreadable order date in file "), F.col("file"),
                                   F.lit(", segment "), F.col("bad_date"))),
        ).otherwise(cond)
    return parsed.where(cond)


def edi_segments(texts: DataFrame) -> DataFrame:
    """``(file, pos, segment)``: every kept segment of every file, in order."""
    return texts.select("file", F.posexplode(segment_array(F.col("text"))).alias("pos", "segment")).select(
        "file", F.col("pos").cast("int").alias("pos"), "segment"
    )


def segment_kind(segment: Column) -> Column:
    """The kind name of a segment the extraction reads, else NULL."""
    kind = F.lit(None).cast("string")
    for prefix, name in reversed(list(READ_PREFIXES.items())):
        kind = F.when(segment.startswith(prefix), F.lit(name)).otherwise(kind)
    return kind


def edi_fields(texts: DataFrame) -> DataFrame:
    """``(file, pos, kind, elements)`` for the seven segment kinds the extraction reads."""
    seg = edi_segments(texts)
    kind = segment_kind(F.col("segment"))
    elements = F.transform(F.split(F.col("segment"), "\\+", -1), lambda e: F.split(e, ":", -1))
    return seg.select("file", "pos", kind.alias("kind"), elements.alias("elements")).where(
        F.col("kind").isNotNull()
    )


def edi_order_no(texts: DataFrame) -> DataFrame:
    """``(file, ExternalOrderNo)`` from the last BGM+220 segment; files without one give no row."""
    return parse_messages(texts).where("has_order").select("file", "ExternalOrderNo")


def edi_order_date(texts: DataFrame) -> DataFrame:
    """``(file, OrderDate)`` from the last DTM+137 segment; fails on any unreadable date."""
    parsed = fail_on_unreadable(parse_messages(texts), dates=True, measures=False)
    return parsed.where("has_date").select("file", "OrderDate")


def edi_parties(texts: DataFrame) -> DataFrame:
    """``(file, pos, role, code)`` for every NAD+BY and NAD+SU segment."""
    parsed = parse_messages(texts)
    return parsed.select("file", F.inline("parties")).select(
        "file", F.col("pos").cast("int").alias("pos"), "role", "code"
    )


def edi_lines(texts: DataFrame) -> DataFrame:
    """``(file, ordinal, LineNo, SKU)`` for every LIN+ segment."""
    return parse_messages(texts).select("file", F.inline("lines")).select("file", "ordinal", "LineNo", "SKU")


def edi_line_measures(texts: DataFrame) -> DataFrame:
    """``(file, ordinal, Quantity, UnitPrice)`` per LIN+; fails on an unreadable value."""
    parsed = fail_on_unreadable(parse_messages(texts), dates=False, measures=True)
    return parsed.select("file", F.inline("lines")).select("file", "ordinal", "Quantity", "UnitPrice")


def headers_of(parsed: DataFrame, *extra: str) -> DataFrame:
    """Staged order headers of kept files from parsed messages."""
    return parsed.where("kept").select(
        "file",
        *extra,
        "ExternalOrderNo",
        "OrderDate",
        "BuyerCode",
        "SupplierCode",
        F.lit(DEFAULT_CURRENCY).alias("Currency"),
    )


def lines_of(parsed: DataFrame, *extra: str) -> DataFrame:
    """Staged order lines of kept files, stamped with the file's order number."""
    return (
        parsed.where("kept")
        .select("file", *extra, "ExternalOrderNo", F.inline("lines"))
        .select("file", *extra, "ordinal", "ExternalOrderNo", "LineNo", "SKU", "Quantity", "UnitPrice")
    )


def party_master_of(parsed: DataFrame) -> DataFrame:
    """Distinct party codes of kept files as staged customers named by their code."""
    codes = parsed.where("kept").select(F.explode("parties.code").alias("CustomerCode")).distinct()
    return codes.select(
        "CustomerCode",
        F.col("CustomerCode").alias("CustomerName"),
        F.lit(None).cast("string").alias("City"),
        F.lit(None).cast("string").alias("Country"),
    )


def product_master_of(parsed: DataFrame) -> DataFrame:
    """Distinct non-empty SKUs of kept files as staged products."""
    skus = parsed.where("kept").select(F.explode("lines.SKU").alias("SKU")).where(F.col("SKU") != "").distinct()
    return skus.select(
        "SKU",
        F.col("SKU").alias("ProductName"),
        F.lit(DEFAULT_UOM).alias("UoM"),
        F.lit(0).cast(MONEY).alias("ListPrice"),
    )


def edi_order_headers(texts: DataFrame) -> DataFrame:
    """One staged header per kept file; fails on an unreadable date in any file."""
    return headers_of(fail_on_unreadable(parse_messages(texts), dates=True, measures=False))


def edi_order_lines(texts: DataFrame) -> DataFrame:
    """Staged lines of kept files; fails on an unreadable quantity or price in any file."""
    return lines_of(fail_on_unreadable(parse_messages(texts), dates=False, measures=True))


def edi_party_master(texts: DataFrame) -> DataFrame:
    return party_master_of(parse_messages(texts))


def edi_product_master(texts: DataFrame) -> DataFrame:
    return product_master_of(parse_messages(texts))


def segment_tag(segment: Column) -> Column:
    """A segment's text before its first '+' or ':' (the whole segment if neither)."""
    return F.regexp_extract(segment, "^([^+:]*)", 1)
