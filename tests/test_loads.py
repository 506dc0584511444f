import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ordermart import schemas
from ordermart.operators.audit import run_audit
from ordermart.plans import edi_flow
from ordermart.plans.landing import open_warehouse
from ordermart.plans.load import LoadInterrupted, Staging, load_append_only, load_incremental
from ordermart.plans.views import publish_views
from ordermart.sources.warehouse import Warehouse
from samples import ORDERS_1, ORDERS_2, messages, order

T1 = dt.datetime(2025, 2, 1, 12, 0, 0)
T2 = dt.datetime(2025, 2, 2, 12, 0, 0)


def fresh_warehouse(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="wh-", dir=spark.conf.get("spark.checkpoint.dir").rsplit("/", 1)[0]), new=True)


def work_folders(spark):
    """The tables that jobs have left in the checkpoint folder."""
    return sorted(os.listdir(f"{spark.conf.get('spark.checkpoint.dir')}/tables")) if os.path.isdir(f"{spark.conf.get('spark.checkpoint.dir')}/tables") else []


def fact_rows(df):
    cols = ["OrderID", "OrderDate", "BuyerID", "SupplierID", "OrderLineID", "LineNo", "ProductID", "Quantity", "UnitPrice", "NetAmount"]
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def audit(wh):
    return [(r.Status, r.Message) for r in run_audit(wh.read("RunEvent")).orderBy("RunID").collect()]


@pytest.fixture()
def samples(spark):
    return messages(spark, ("ORDERS_1.edi", ORDERS_1), ("ORDERS_2.edi", ORDERS_2))


def test_golden_load_of_the_two_samples(spark, samples):
    wh = fresh_warehouse(spark)
    result = edi_flow.edi_to_warehouse(wh, samples, T1)
    d = dt.date
    assert fact_rows(result.facts) == [
        (1, d(2025, 1, 1), 1, 3, 1, 1, 1, Decimal("5.0000"), Decimal("9.9900"), Decimal("49.95")),
        (1, d(2025, 1, 1), 1, 3, 2, 2, 2, Decimal("2.0000"), Decimal("19.9900"), Decimal("39.98")),
        (2, d(2025, 1, 6), 2, 4, 3, 1, 3, Decimal("3.0000"), Decimal("29.9900"), Decimal("89.97")),
    ]
    customers = sorted((r.CustomerID, r.CustomerCode, r.CustomerName, r.City) for r in wh.read("Customer").collect())
    assert customers == [
        (1, "BY1001", "Buyer BY1001", None),
        (2, "BY1002", "Buyer BY1002", None),
        (3, "SU2001", "Supplier SU2001", None),
        (4, "SU2002", "Supplier SU2002", None),
    ]
    products = sorted((r.ProductID, r.SKU, r.ProductName, r.UoM, r.ListPrice) for r in wh.read("Product").collect())
    assert products == [
        (1, "SKU-100", "Product SKU-100", "EA", None),
        (2, "SKU-200", "Product SKU-200", "EA", None),
        (3, "SKU-300", "Product SKU-300", "EA", None),
    ]
    assert {(r.Currency, r.Status) for r in wh.read("Order").collect()} == {("EUR", "RECEIVED")}
    assert audit(wh) == [("SUCCESS", "Load complete")]
    total = spark.sql("SELECT SUM(NetAmount) AS t FROM vFactSales").first().t
    assert total == Decimal("179.90")


def test_parsed_masters_name_members_by_code(spark, samples):
    wh = fresh_warehouse(spark)
    edi_flow.edi_to_warehouse(wh, samples, T1, masters=edi_flow.PARSED)
    names = {r.CustomerCode: r.CustomerName for r in wh.read("Customer").collect()}
    assert names["BY1001"] == "BY1001" and names["SU2002"] == "SU2002"


def test_reloading_the_same_batch_adds_nothing_and_keeps_ids(spark, samples):
    wh = fresh_warehouse(spark)
    tables = work_folders(spark)
    first = fact_rows(edi_flow.edi_to_warehouse(wh, samples, T1).facts)
    second = fact_rows(edi_flow.edi_to_warehouse(wh, samples, T2).facts)
    assert first == second
    assert wh.read("Customer").count() == 4 and wh.read("Product").count() == 3
    assert {r.UpdatedAt for r in wh.read("Customer").collect()} == {T2}
    assert tables == work_folders(spark)
    assert audit(wh) == [("SUCCESS", "Load complete"), ("SUCCESS", "Load complete")]


def test_resent_order_only_gains_new_lines(spark):
    wh = fresh_warehouse(spark)
    base = order(number="PO7", lines="LIN+1++A'QTY+21:1'PRI+AAA:1'LIN+2++B'QTY+21:2'PRI+AAA:2'")
    edi_flow.edi_to_warehouse(wh, messages(spark, ("a.edi", base)), T1)
    resent = order(number="PO7", date="DTM+137:20250301:102'",
                   lines="LIN+1++A'QTY+21:9'PRI+AAA:9'LIN+3++C'QTY+21:3'PRI+AAA:3'")
    facts = edi_flow.edi_to_warehouse(wh, messages(spark, ("b.edi", resent)), T2).facts
    got = sorted((r.LineNo, r.Quantity, r.OrderDate) for r in facts.collect())
    assert got == [
        (1, Decimal("1.0000"), dt.date(2025, 1, 1)),
        (2, Decimal("2.0000"), dt.date(2025, 1, 1)),
        (3, Decimal("3.0000"), dt.date(2025, 1, 1)),
    ]


def test_new_order_twice_in_a_batch_fails_and_is_audited(spark):
    wh = fresh_warehouse(spark)
    twice = messages(spark, ("a.edi", order(number="PO8")), ("b.edi", order(number="PO8")))
    with pytest.raises(ValueError, match="occurs twice"):
        edi_flow.edi_to_warehouse(wh, twice, T1)
    status, message = audit(wh)[0]
    assert status == "FAILED" and "occurs twice" in message
    assert wh.read("Order").count() == 0 and wh.read("Customer").count() == 0


def test_missing_date_or_sku_fails_before_any_write(spark):
    wh = fresh_warehouse(spark)
    bad = messages(spark, ("a.edi", order(date="DTM+2:20250101:102'")))
    with pytest.raises(ValueError, match="OrderDate"):
        edi_flow.edi_to_warehouse(wh, bad, T1)
    no_sku = messages(spark, ("b.edi", order(lines="LIN+1'QTY+21:1'")))
    with pytest.raises(ValueError, match="SKU"):
        edi_flow.edi_to_warehouse(wh, no_sku, T1)
    assert wh.read("Product").count() == 0 and wh.read("OrderLine").count() == 0


def test_code_used_as_buyer_and_supplier_is_one_buyer(spark):
    wh = fresh_warehouse(spark)
    m = messages(spark, ("a.edi", order(number="P1", buyer="NAD+BY+X1::9'", supplier="NAD+SU+X2::9'")),
                 ("b.edi", order(number="P2", buyer="NAD+BY+X2::9'", supplier="NAD+SU+X1::9'")))
    edi_flow.edi_to_warehouse(wh, m, T1)
    assert sorted((r.CustomerCode, r.CustomerName) for r in wh.read("Customer").collect()) == [
        ("X1", "Buyer X1"), ("X2", "Buyer X2")
    ]


def typed_staging(spark, headers, lines, customers=(), products=()):
    return Staging(
        spark.createDataFrame(list(headers), schemas.STG_ORDER_HEADER.schema),
        spark.createDataFrame(list(lines), schemas.STG_ORDER_LINE.schema),
        spark.createDataFrame(list(customers), schemas.STG_CUSTOMER.schema),
        spark.createDataFrame(list(products), schemas.STG_PRODUCT.schema),
    )


def test_named_customer_gets_placeholder_but_keeps_city(spark):
    wh = fresh_warehouse(spark)
    d = dt.date(2025, 1, 1)
    first = typed_staging(spark, [("A", d, "C1", None, None)], [], customers=[("C1", "Real Name", "Berlin", "DE")])
    load_incremental(wh, first, T1)
    assert [(r.CustomerName, r.City) for r in wh.read("Customer").collect()] == [("Real Name", None)]
    wh.replace("Customer", wh.read("Customer").withColumn("City", F.lit("Berlin")))
    second = typed_staging(spark, [("B", d, "C1", None, None)], [])
    load_incremental(wh, second, T2)
    assert [(r.CustomerName, r.City) for r in wh.read("Customer").collect()] == [("Buyer C1", "Berlin")]


def test_net_amount_rounds_half_away_from_zero_and_null_price_counts_zero(spark):
    wh = fresh_warehouse(spark)
    d = dt.date(2025, 1, 1)
    st = typed_staging(
        spark,
        [("A", d, "C1", None, None)],
        [("A", 1, "S", Decimal("1"), Decimal("1.005")), ("A", 2, "S", Decimal("-1"), Decimal("1.005")),
         ("A", 3, "S", Decimal("1"), None), ("A", 4, "S", Decimal("3"), Decimal("0.145"))],
    )
    facts = load_incremental(wh, st, T1).facts
    assert sorted((r.LineNo, r.NetAmount) for r in facts.collect()) == [
        (1, Decimal("1.01")), (2, Decimal("-1.01")), (3, Decimal("0.00")), (4, Decimal("0.44"))
    ]


def test_unknown_supplier_null_currency_and_orphan_line(spark):
    wh = fresh_warehouse(spark)
    d = dt.date(2025, 1, 1)
    st = typed_staging(spark, [("A", d, "C1", None, None)], [("A", 1, "S", Decimal("1"), Decimal("1")),
                                                             ("NOPE", 1, "S2", Decimal("1"), Decimal("1"))])
    load_incremental(wh, st, T1)
    o = wh.read("Order").first()
    assert (o.SupplierID, o.Currency) == (None, "EUR")
    assert wh.read("OrderLine").count() == 1
    assert sorted(r.SKU for r in wh.read("Product").collect()) == ["S", "S2"]


def test_append_only_mode_keeps_attributes_and_fails_on_rerun(spark):
    wh = fresh_warehouse(spark)
    d = dt.date(2025, 1, 1)
    st = typed_staging(spark, [("A", d, "C1", None, None)], [("A", 1, "S", Decimal("2"), Decimal("1.5"))],
                       customers=[("C1", "Name", "Berlin", "DE")], products=[("S", "Sock", "PR", Decimal("0"))])
    facts = load_append_only(wh, st, T1)
    assert [(r.OrderID, r.NetAmount) for r in facts.collect()] == [(1, Decimal("3.00"))]
    assert [(r.City, r.Country) for r in wh.read("Customer").collect()] == [("Berlin", "DE")]
    o = wh.read("Order").first()
    assert o.Currency is None
    with pytest.raises(ValueError, match="twice"):
        load_append_only(wh, st, T2)
    assert wh.read("Order").count() == 1


def test_stopped_append_only_load_changes_nothing_and_can_be_rerun(spark, samples, monkeypatch):
    wh = fresh_warehouse(spark)
    stage = wh.stage

    def stop_at_lines(table, df):
        if table == "OrderLine":
            raise RuntimeError("stopped")
        return stage(table, df)

    monkeypatch.setattr(wh, "stage", stop_at_lines)
    with pytest.raises(RuntimeError, match="stopped"):
        edi_flow.edi_to_warehouse_append_only(wh, samples, T1)
    assert [wh.read(t).count() for t in ("Customer", "Product", "Order")] == [0, 0, 0]
    monkeypatch.undo()
    edi_flow.edi_to_warehouse_append_only(wh, samples, T1)
    # Another session finds the views by the warehouse's folder.
    reader = spark.newSession()
    open_warehouse(reader, wh.root)
    assert reader.sql("SELECT SUM(NetAmount) AS t FROM vFactSales JOIN vDimCustomer ON BuyerID = CustomerID").first().t == Decimal("179.90")


def test_views_follow_loads_that_other_sessions_run(spark, samples):
    wh = fresh_warehouse(spark)
    publish_views(wh, "default")
    reader = spark.newSession()
    open_warehouse(reader, wh.root)
    names = "SELECT count(*), count(DISTINCT CustomerName), max(ProductName) FROM {0}vFactSales JOIN {0}vDimCustomer ON BuyerID = CustomerID JOIN {0}vDimProduct USING (ProductID)"
    assert tuple(reader.sql(names.format("")).first()) == (0, 0, None)
    facts = edi_flow.edi_to_warehouse(wh, samples, T1).facts
    for where in ("", "default."):
        assert tuple(reader.sql(names.format(where)).first()) == (3, 2, "Product SKU-300")
    assert fact_rows(reader.table("vFactSales")) == fact_rows(facts)
    # A renamed customer replaces the dimension; the old rows must not show up beside the new ones.
    edi_flow.edi_to_warehouse(wh, messages(spark, ("c.edi", order(buyer="NAD+BY+BY1001::9'"))), T2, masters=edi_flow.PARSED)
    assert {r.CustomerCode: r.CustomerName for r in reader.table("vDimCustomer").collect()}["BY1001"] == "BY1001"
    assert reader.table("vDimCustomer").count() == wh.read("Customer").count()


def test_views_over_a_warehouse_based_on_an_outside_folder(spark, scratch):
    product = [(7, "S", "Old", "EA", None, T1, None)]
    spark.createDataFrame(product, schemas.PRODUCT.schema).write.parquet(f"{scratch}/products")
    wh = fresh_warehouse(spark)
    wh.base_on("Product", f"{scratch}/products")
    publish_views(wh)
    reader = spark.newSession()
    open_warehouse(reader, wh.root)
    assert [r.ProductName for r in reader.table("vDimProduct").collect()] == ["Old"]
    wh.replace("Product", wh.read("Product").withColumn("ProductName", F.lit("New")))
    assert [r.ProductName for r in reader.table("vDimProduct").collect()] == ["New"]


def test_append_only_unknown_buyer_fails(spark):
    wh = fresh_warehouse(spark)
    st = typed_staging(spark, [("A", dt.date(2025, 1, 1), "C9", None, None)], [])
    with pytest.raises(ValueError, match="buyer"):
        load_append_only(wh, st, T1)


def test_restart_after_stop_equals_one_run(spark):
    batch = messages(
        spark,
        ("a.edi", order(number="P1", lines="LIN+1++A'QTY+21:1'PRI+AAA:1'")),
        ("b.edi", order(number="P2", buyer="NAD+BY+B2::9'", lines="LIN+1++B'QTY+21:2'PRI+AAA:2'LIN+2++A'QTY+21:1'")),
    )
    whole = fresh_warehouse(spark)
    expected = fact_rows(edi_flow.edi_to_warehouse_quarantine(whole, batch, T1).facts)
    for step in ("dimensions", "orders", "lines"):
        wh = fresh_warehouse(spark)
        with pytest.raises(LoadInterrupted):
            edi_flow.edi_to_warehouse_quarantine(wh, batch, T1, interrupt_after=step)
        assert fact_rows(edi_flow.edi_to_warehouse_quarantine(wh, batch, T1).facts) == expected
        assert [s for s, _ in audit(wh)] == ["STARTED", "SUCCESS"]


def test_quarantine_sets_aside_failing_orders_with_reasons(spark):
    wh = fresh_warehouse(spark)
    long_no = "P" * 70
    batch = messages(
        spark,
        ("ok.edi", order(number="OK1")),
        ("ok.edi", order(number="OK1")),  # exact re-delivery counts once
        ("d1.edi", order(number="DUP")),
        ("d2.edi", order(number="DUP")),
        ("nodate.edi", order(number="ND", date="")),
        ("bad.edi", order(number="BAD", lines="LIN+1++A'QTY+21:1,5'")),
        ("wide.edi", order(number=long_no)),
        ("rep.edi", order(number="REP", lines="LIN+1++A'LIN+1++B'")),
        ("skip.edi", order().replace("BGM+220+PO9+9'", "")),
    )
    result = edi_flow.edi_to_warehouse_quarantine(wh, batch, T1)
    aside = sorted((r.ExternalOrderNo, r.reason, r.files) for r in result.set_aside.collect())
    assert aside == sorted([
        ("DUP", "duplicate", 2), ("ND", "missing", 1), ("BAD", "unreadable", 1), (long_no, "width", 1),
        ("REP", "duplicate", 1),
    ])
    assert [r.ExternalOrderNo for r in wh.read("Order").collect()] == ["OK1"]


def test_run_from_landing_folder_reads_top_level_edi_files_only(spark, scratch):
    from pathlib import Path

    from ordermart.plans.landing import run_from_landing

    landing = Path(scratch) / "in"
    (landing / "2025").mkdir(parents=True)
    (landing / "ORDERS_1.edi").write_text(ORDERS_1)
    (landing / "ORDERS_2.edi").write_text(ORDERS_2)
    (landing / "notes.txt").write_text("not a message")
    (landing / "2025" / "ORDERS_3.edi").write_text(order(number="PO3"))
    facts = run_from_landing(spark, str(landing), f"{scratch}/warehouse", T1)
    assert sorted((r.OrderID, r.LineNo, r.NetAmount) for r in facts.collect()) == [
        (1, 1, Decimal("49.95")), (1, 2, Decimal("39.98")), (2, 1, Decimal("89.97"))
    ]
    assert spark.sql("SELECT COUNT(*) AS n FROM vDimProduct").first().n == 3


def test_one_changed_customer_rewrites_one_part_of_the_dimension(spark):
    wh = fresh_warehouse(spark)
    spark.conf.set("ordermart.dimension.partRows", "8")
    try:
        rows = [(i, f"B{i}", f"Name {i}", "Paris", "FR", T1, None) for i in range(1, 33)]
        wh.append("Customer", spark.createDataFrame(rows, schemas.CUSTOMER.schema))
        publish_views(wh)
        edi_flow.edi_to_warehouse(wh, messages(spark, ("a.edi", order(number="P1", buyer="NAD+BY+B7::9'", supplier=""))), T1)
        before = wh.parts("Customer")[1]
        assert len(before) > 2
        edi_flow.edi_to_warehouse(wh, messages(spark, ("b.edi", order(number="P2", buyer="NAD+BY+B7::9'", supplier=""))), T2)
        after = wh.parts("Customer")[1]
        assert len(set(after.values()) - set(before.values())) == 1 and set(after) == set(before)
    finally:
        spark.conf.unset("ordermart.dimension.partRows")
    got = {r.CustomerCode: (r.CustomerID, r.CustomerName, r.UpdatedAt) for r in wh.read("Customer").collect()}
    assert got == {f"B{i}": (i, "Buyer B7" if i == 7 else f"Name {i}", T2 if i == 7 else None) for i in range(1, 33)}
    reader = spark.newSession()
    open_warehouse(reader, wh.root)
    assert sorted(r.CustomerID for r in reader.table("vDimCustomer").collect()) == list(range(1, 33))
