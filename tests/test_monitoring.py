import datetime as dt
import tempfile
from decimal import Decimal

from ordermart import schemas
from ordermart.operators import edi, members, monitoring
from ordermart.plans import edi_flow
from ordermart.sources.edi import edi_scan
from samples import messages, order

OLD = dt.datetime(2024, 1, 1)


def parsed_of(spark, *pairs, keep=()):
    return edi.parse_messages(edi_scan(messages(spark, *pairs), *keep), list(keep))


def test_duplicate_deliveries_compare_bytes(spark):
    base = order().encode()
    rows = [("a.edi", base, OLD), ("b.edi", base, OLD + dt.timedelta(days=1)), ("a.edi", base, OLD),
            ("c.edi", base.replace(b"BY9", b"BY\xff9"), OLD)]
    df = spark.createDataFrame(rows, "file string, content binary, received_at timestamp")
    got = [tuple(r) for r in monitoring.duplicate_deliveries(df).collect()]
    assert got == [("a.edi", 3, 2, OLD, OLD + dt.timedelta(days=1))]


def test_party_role_overlap_counts_files_per_role(spark):
    p = parsed_of(
        spark,
        ("1.edi", order(number="A", buyer="NAD+BY+X::9'NAD+BY+X::9'", supplier="NAD+SU+S::9'")),
        ("2.edi", order(number="B", buyer="NAD+BY+S::9'", supplier="NAD+SU+X::9'")),
        ("3.edi", order(number="C", buyer="NAD+BY+X::9'", supplier="NAD+SU+T::9'")),
        ("4.edi", order(number="", buyer="NAD+BY+T::9'", supplier="NAD+SU+T::9'")),
    )
    got = sorted(tuple(r) for r in monitoring.party_role_overlap(p).collect())
    assert got == [("S", 1, 1), ("X", 2, 1)]


def test_extract_counts_by_arrival_day(spark):
    rows = [
        ("a.edi", order(number="A", lines="LIN+1++S'LIN+2++T'").encode(), dt.datetime(2025, 1, 1, 23, 59)),
        ("a.edi", order(number="A", lines="LIN+1++S'LIN+2++T'").encode(), dt.datetime(2025, 1, 1, 1, 0)),
        ("b.edi", order(number="").encode(), dt.datetime(2025, 1, 1, 5, 0)),
        ("c.edi", order(number="C").encode(), dt.datetime(2025, 1, 2, 0, 0)),
    ]
    df = spark.createDataFrame(rows, "file string, content binary, received_at timestamp")
    p = edi.parse_messages(edi_scan(df, "received_at"), ["received_at"])
    got = sorted(tuple(r) for r in monitoring.extract_counts_by_arrival_day(p).collect())
    assert got == [(dt.date(2025, 1, 1), 3, 2, 4, 1), (dt.date(2025, 1, 2), 1, 1, 1, 1)]


def customers(spark, rows):
    return spark.createDataFrame(rows, schemas.CUSTOMER.schema)


def test_placeholders_and_unknown_buyers(spark):
    dim = customers(spark, [(1, "B1", "Real One", None, None, OLD, None), (2, "S1", "Supplier S1", None, None, OLD, None),
                            (3, "S2", "Real Two", None, None, OLD, None)])
    p = parsed_of(
        spark,
        ("1.edi", order(number="A", buyer="NAD+BY+B1::9'", supplier="NAD+SU+S1::9'")),
        ("2.edi", order(number="B", buyer="NAD+BY+S2::9'", supplier="NAD+SU+B1::9'")),
        ("3.edi", order(number="C", buyer="NAD+BY+b1::9'", supplier="")),
        ("4.edi", order(number="D", buyer="", supplier="")),
    )
    over = sorted(tuple(r) for r in monitoring.placeholder_overwrites(p, dim).collect())
    assert over == [(1, "B1", "Real One", "Buyer B1"), (3, "S2", "Real Two", "Buyer S2")]
    dropped = sorted(tuple(r) for r in monitoring.dropped_unknown_buyers(p, dim).collect())
    assert dropped == sorted([("3.edi", "C", "b1"), ("4.edi", "D", None)])


def test_resent_order_conflicts(spark):
    orders = spark.createDataFrame([(1, "PO1", dt.date(2025, 1, 1), 1, None, "EUR", "RECEIVED", OLD)], schemas.ORDER.schema)
    lines = spark.createDataFrame([(1, 1, 1, 7, Decimal("1"), Decimal("2")), (2, 1, 2, 7, Decimal("1"), None)],
                                  schemas.ORDER_LINE.schema)
    products = spark.createDataFrame([(7, "A", "A", "EA", None, OLD, None)], schemas.PRODUCT.schema)
    p = parsed_of(
        spark,
        ("same.edi", order(number="PO1", date="DTM+137:20250101:102'",
                           lines="LIN+1++A'QTY+21:1'PRI+AAA:2'LIN+2++A'QTY+21:1'PRI+AAA:5'LIN+3++A'")),
        ("moved.edi", order(number="PO1", date="DTM+137:20250202:102'", lines="LIN+1++B'QTY+21:1'PRI+AAA:2'")),
        ("new.edi", order(number="PO9")),
    )
    got = sorted(tuple(r) for r in monitoring.resent_order_conflicts(p, orders, lines, products).collect())
    assert got == [("moved.edi", "PO1", True, 1, 0), ("same.edi", "PO1", False, 1, 1)]


def test_infer_members_against_staging(spark):
    headers = spark.createDataFrame(
        [("A", None, "B1", "S1", None), ("B", None, "B2", "B1", None), ("C", None, None, "S1", None), ("D", None, "B1", None, None)],
        schemas.STG_ORDER_HEADER.schema,
    )
    staged = spark.createDataFrame([("B2", "Known", None, None)], schemas.STG_CUSTOMER.schema)
    buyers = members.infer_buyers(headers, staged)
    assert sorted((r.CustomerCode or "", r.CustomerName) for r in buyers.collect()) == [("", None), ("B1", "Buyer B1")]
    suppliers = members.infer_suppliers(headers, staged, buyers)
    assert [(r.CustomerCode, r.CustomerName) for r in suppliers.collect()] == [("S1", "Supplier S1")]
    lines = spark.createDataFrame([("A", 1, "K1", Decimal("1"), None), ("Z", 1, "K2", Decimal("1"), None),
                                   ("A", 2, "K1", Decimal("1"), None)], schemas.STG_ORDER_LINE.schema)
    products = spark.createDataFrame([("K2", "Known", None, None)], schemas.STG_PRODUCT.schema)
    assert [(r.SKU, r.ProductName, r.UoM) for r in members.infer_products(lines, products).collect()] == [
        ("K1", "Product K1", None)
    ]


def test_edi_checks(spark):
    p = parsed_of(
        spark,
        ("a.edi", order(number="A", buyer="", lines="LIN+1'LIN+1++S'")),
        ("b.edi", order(number="A" * 65, lines="LIN+1++" + "K" * 65 + "'")),
        ("c.edi", order(number="A")),
    )
    def ordinal(r):
        return -1 if r.ordinal is None else r.ordinal

    required = sorted((r.file, ordinal(r), r.column) for r in monitoring.edi_required(p).collect())
    assert required == [("a.edi", -1, "BuyerCode"), ("a.edi", 1, "SKU")]
    widths = sorted((r.file, ordinal(r), r.column, r.length) for r in monitoring.edi_widths(p).collect())
    assert widths == [("b.edi", -1, "ExternalOrderNo", 65), ("b.edi", 1, "ExternalOrderNo", 65), ("b.edi", 1, "SKU", 65)]
    unique = sorted((r.kind, r.ExternalOrderNo, r.LineNo or 0, r.rows) for r in monitoring.edi_unique_keys(p).collect())
    assert unique == [("line", "A", 1, 3), ("order", "A", 0, 2)]


def test_line_reconciliation_statuses(spark):
    before = {
        "Order": spark.createDataFrame([(1, "OLD", dt.date(2025, 1, 1), 1, None, "EUR", "RECEIVED", OLD)], schemas.ORDER.schema),
        "OrderLine": spark.createDataFrame([(1, 1, 1, 1, Decimal("1"), None)], schemas.ORDER_LINE.schema),
    }
    m = messages(
        spark,
        ("old.edi", order(number="OLD", lines="LIN+1++A'LIN+2++A'")),
        ("d1.edi", order(number="DUP", lines="LIN+1++A'")),
        ("d2.edi", order(number="DUP", lines="LIN+1++A'")),
        ("skip.edi", order(number="", lines="LIN+1++A'LIN+2++A'LIN+3++A'")),
    )
    got = sorted(tuple(r) for r in edi_flow.line_reconciliation(before, m).collect())
    assert got == [("added", 1, 1), ("existing", 1, 1), ("set_aside", 2, 1), ("skipped", 3, 0)]
