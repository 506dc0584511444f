import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from ordermart.operators import edi, monitoring
from ordermart.sources.edi import edi_scan
from samples import ORDERS_1, ORDERS_2, messages, one, order, texts


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_sample_headers_and_lines(spark):
    t = texts(spark, ("ORDERS_1.edi", ORDERS_1), ("ORDERS_2.edi", ORDERS_2))
    h = sorted(rows(edi.edi_order_headers(t), "ExternalOrderNo", "OrderDate", "BuyerCode", "SupplierCode", "Currency"))
    assert h == [
        ("PO1001", dt.date(2025, 1, 1), "BY1001", "SU2001", "EUR"),
        ("PO1002", dt.date(2025, 1, 6), "BY1002", "SU2002", "EUR"),
    ]
    lines = sorted(rows(edi.edi_order_lines(t), "ExternalOrderNo", "LineNo", "SKU", "Quantity", "UnitPrice"))
    assert lines == [
        ("PO1001", 1, "SKU-100", Decimal("5.0000"), Decimal("9.9900")),
        ("PO1001", 2, "SKU-200", Decimal("2.0000"), Decimal("19.9900")),
        ("PO1002", 1, "SKU-300", Decimal("3.0000"), Decimal("29.9900")),
    ]
    assert sorted(r.CustomerCode for r in edi.edi_party_master(t).collect()) == ["BY1001", "BY1002", "SU2001", "SU2002"]
    products = edi.edi_product_master(t).collect()
    assert sorted(r.SKU for r in products) == ["SKU-100", "SKU-200", "SKU-300"]
    assert {(r.UoM, r.ListPrice) for r in products} == {("EA", Decimal("0.0000"))}


@pytest.mark.parametrize(
    "sep", ["", "\n", "\r\n", "''", "'  \n"],
)
def test_segment_separators_give_same_result(spark, sep):
    body = ORDERS_1.replace("'\n", "'" + sep) if sep != "''" else ORDERS_1.replace("'\n", "''")
    got = rows(edi.edi_order_lines(one(spark, body)), "LineNo", "SKU", "Quantity")
    assert got == [(1, "SKU-100", Decimal("5.0000")), (2, "SKU-200", Decimal("2.0000"))]


def test_segments_are_trimmed_and_numbered(spark):
    t = one(spark, " UNH+1'\n\n  BGM+220+X+9 '\t'DTM+137:20250101'")
    assert rows(edi.edi_segments(t), "pos", "segment") == [(0, "UNH+1"), (1, "BGM+220+X+9"), (2, "DTM+137:20250101")]


def test_invalid_utf8_bytes_are_dropped(spark):
    # made-up message with a stray 0xFF byte inside the buyer code
    raw = order().encode().replace(b"BY9", b"BY\xff9")
    scanned = edi_scan(messages(spark, ("m.edi", raw)))
    assert "BY9" in scanned.first().text
    assert rows(edi.edi_order_headers(scanned), "BuyerCode") == [("BY9",)]


def test_bom_before_bgm_skips_file_but_not_before_unh(spark):
    glued = order().replace("BGM+", "﻿BGM+")
    leading = "﻿" + order()
    t = texts(spark, ("glued.edi", glued), ("leading.edi", leading))
    assert rows(edi.edi_order_headers(t), "file") == [("leading.edi",)]


@pytest.mark.parametrize("bgm", ["", "BGM+220+'", "BGM+221+X'", "bgm+220+X'"])
def test_files_without_usable_order_number_are_skipped(spark, bgm):
    body = order().replace("BGM+220+PO9+9'", bgm)
    p = edi.parse_messages(one(spark, body))
    assert edi.headers_of(p).count() == 0
    assert edi.lines_of(p).count() == 0
    assert edi.party_master_of(p).count() == 0


def test_order_number_keeps_components(spark):
    t = one(spark, order(number="PO1:A"))
    assert rows(edi.edi_order_no(t), "ExternalOrderNo") == [("PO1:A",)]


def test_two_messages_in_one_file_make_one_header_with_all_lines(spark):
    first = order(number="A1", lines="LIN+1++S1:IN'QTY+21:1'")
    second = order(number="A2", buyer="NAD+BY+BY2::9'", lines="LIN+2++S2:IN'QTY+21:2'")
    t = one(spark, first + second)
    assert rows(edi.edi_order_headers(t), "ExternalOrderNo", "BuyerCode") == [("A2", "BY2")]
    assert rows(edi.edi_order_lines(t), "ExternalOrderNo", "LineNo") == [("A2", 1), ("A2", 2)]


@pytest.mark.parametrize(
    "value,expected",
    [("680101", dt.date(2068, 1, 1)), ("690101", dt.date(1969, 1, 1)), ("20250101", dt.date(2025, 1, 1))],
)
def test_two_digit_year_rule(spark, value, expected):
    t = one(spark, order(date=f"DTM+137:{value}:102'"))
    assert rows(edi.edi_order_date(t), "OrderDate") == [(expected,)]


@pytest.mark.parametrize("value", ["20250230", "202501011200"])
def test_unreadable_date_fails_naming_file_and_segment(spark, value):
    t = texts(spark, ("bad.edi", order(date=f"DTM+137:{value}:102'")))
    with pytest.raises(PySparkException, match="bad.edi"):
        edi.edi_order_headers(t).collect()


def test_unreadable_date_in_skipped_file_still_fails(spark):
    body = order(date="DTM+137:20250230:102'").replace("BGM+220+PO9+9'", "")
    with pytest.raises(PySparkException, match="DTM"):
        edi.edi_order_headers(texts(spark, ("skip.edi", body), ("ok.edi", order()))).collect()


def test_delivery_date_only_gives_null_date(spark):
    t = one(spark, order(date="DTM+2:20250101:102'"))
    assert rows(edi.edi_order_headers(t), "OrderDate") == [(None,)]


def test_parties(spark):
    two_buyers = order(buyer="NAD+BY+B1::9'NAD+BY+B2::9'")
    t = texts(spark, ("a.edi", two_buyers))
    assert rows(edi.edi_order_headers(t), "BuyerCode") == [("B2",)]
    assert sorted(r.CustomerCode for r in edi.edi_party_master(t).collect()) == ["B1", "B2", "SU9"]
    release = texts(spark, ("b.edi", order(buyer="NAD+BY+O?'NEIL::9'")))
    assert rows(edi.edi_order_headers(release), "BuyerCode") == [("O?",)]
    no_supplier = texts(spark, ("c.edi", order(supplier="")))
    assert rows(edi.edi_order_headers(no_supplier), "SupplierCode") == [(None,)]


def test_line_numbers_and_skus(spark):
    lines = "LIN+10++A'LIN+++B'LIN+-1++C'LIN+007++D'LIN+1'"
    got = rows(edi.edi_lines(one(spark, order(lines=lines))), "ordinal", "LineNo", "SKU")
    assert got == [(1, 10, "A"), (2, 2, "B"), (3, 3, "C"), (4, 7, "D"), (5, 1, "")]
    assert sorted(r.SKU for r in edi.edi_product_master(one(spark, order(lines=lines))).collect()) == ["A", "B", "C", "D"]


def test_line_measures(spark):
    lines = (
        "QTY+21:x'"  # before any line: ignored
        "LIN+1++A'"  # no measures: 0 and 0
        "LIN+2++B'QTY+12:4'PRI+AAB:9'"  # other qualifiers: 0 and 0
        "LIN+3++C'QTY+21:1'QTY+21:5:PCE'PRI+AAA:1.2345'"
        "LIN+4++D'QTY+21:-2'PRI+AAA:0'"
    )
    got = rows(edi.edi_line_measures(one(spark, order(lines=lines))), "ordinal", "Quantity", "UnitPrice")
    assert got == [
        (1, Decimal("0.0000"), Decimal("0.0000")),
        (2, Decimal("0.0000"), Decimal("0.0000")),
        (3, Decimal("5.0000"), Decimal("1.2345")),
        (4, Decimal("-2.0000"), Decimal("0.0000")),
    ]


def test_decimal_comma_price_fails_even_if_a_valid_price_follows(spark):
    t = texts(spark, ("comma.edi", order(lines="LIN+1++A'PRI+AAA:9,99'PRI+AAA:9.99'")))
    with pytest.raises(PySparkException, match="PRI\\+AAA:9,99"):
        edi.edi_order_lines(t).collect()


def test_currency_is_always_eur(spark):
    t = one(spark, order().replace("NAD+SU", "CUX+2:USD:9'NAD+SU"))
    assert rows(edi.edi_order_headers(t), "Currency") == [("EUR",)]


def test_repeated_input_rows_give_repeated_output_rows(spark):
    t = texts(spark, ("same.edi", order()), ("same.edi", order()))
    assert edi.edi_order_headers(t).count() == 2
    assert edi.edi_order_lines(t).count() == 2


def test_fields_split_elements_and_components(spark):
    t = one(spark, "NAD+BY+X::9'BGM+220+'FTX+AAI+++note'")
    got = rows(edi.edi_fields(t), "pos", "kind", "elements")
    assert got == [(0, "buyer", [["NAD"], ["BY"], ["X", "", "9"]]), (1, "order", [["BGM"], ["220"], [""]])]


def test_segment_profile_counts_files_per_row(spark):
    t = texts(spark, ("a.edi", "UNH+1'bgm+220+X'BGM+220+Y'FTX+1'FTX+2'"), ("a.edi", "UNH+1'"))
    got = {r.tag: (r.segments, r.files, r.read) for r in monitoring.segment_profile(t).collect()}
    assert got == {"UNH": (2, 2, False), "bgm": (1, 1, False), "BGM": (1, 1, True), "FTX": (2, 1, False)}


def test_staged_order_values_round_each_line(spark):
    t = one(spark, order(lines="LIN+1++A'QTY+21:3'PRI+AAA:0.145'LIN+2++B'QTY+21:1'PRI+AAA:1.005'"))
    p = edi.parse_messages(t)
    assert rows(monitoring.staged_order_values(p), "lines", "order_value") == [(2, Decimal("1.45"))]


def test_extraction_plan_has_no_python_and_no_shuffle(spark):
    t = texts(spark, ("a.edi", ORDERS_1))
    plan = edi.edi_order_lines(t)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan
    assert "BatchEvalPython" not in plan


def test_segments_are_trimmed_of_all_white_space_without_regular_expressions(spark):
    around = "\t\x1f\x85\xa0\u2003\u3000\r\n"
    body = order().replace("'", f"{around}'{around}")
    parsed = edi.parse_messages(one(spark, body))
    assert [s.segment for s in edi.edi_segments(one(spark, body)).collect()] == [s for s in order().split("'") if s]
    assert rows(parsed, "ExternalOrderNo", "OrderDate", "BuyerCode") == [("PO9", dt.date(2025, 1, 1), "BY9")]
    assert "regexp_replace" not in parsed._jdf.queryExecution().optimizedPlan().toString()


def test_received_at_kept_for_late_arrivals(spark):
    m = messages(spark, ("late.edi", order(date="DTM+137:20241201:102'")), ("ok.edi", order(date="DTM+137:20250105:102'")))
    p = edi.parse_messages(edi_scan(m, "received_at"), ["received_at"])
    got = rows(monitoring.late_arrivals(p, 30), "file", "days_late")
    assert got == [("late.edi", 40)]
