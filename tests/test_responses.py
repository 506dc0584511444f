"""Responses to received orders, on small made-up messages."""

import datetime as dt

from ordermart.plans import edi_flow
from ordermart.plans.responses import answer_orders
from ordermart.session import work_dir
from ordermart.sources.warehouse import Warehouse
from samples import messages, order

T1, T2 = dt.datetime(2025, 1, 10, 8), dt.datetime(2025, 2, 3, 23, 30)
LINE = "LIN+1++SKU-1:IN'QTY+21:2'PRI+AAA:3.5'"


def test_each_file_is_answered_by_what_the_warehouse_holds(spark, scratch):
    wh = Warehouse(spark, work_dir(spark, "warehouse"), new=True)
    numbers = ["SAME", "DATE", "BUYER", "NOSUPP", "PRICE", "SKU", "MORE", "LESS"]
    edi_flow.edi_to_warehouse(wh, messages(spark, *[(f"{n}.edi", order(number=n, lines=LINE + "LIN+2++SKU-2'QTY+21:1'")) for n in numbers]), T1)
    two = LINE + "LIN+2++SKU-2'QTY+21:1'"
    sent = {
        "SAME": (order(number="SAME", lines=two), 29),
        "DATE": (order(number="DATE", lines=two, date="DTM+137:20250102:102'"), 4),
        "BUYER": (order(number="BUYER", lines=two, buyer="NAD+BY+OTHER::9'"), 4),
        "NOSUPP": (order(number="NOSUPP", lines=two, supplier=""), 4),
        "PRICE": (order(number="PRICE", lines=two.replace("3.5", "3.6")), 4),
        "SKU": (order(number="SKU", lines=two.replace("SKU-2", "SKU-3")), 4),
        "MORE": (order(number="MORE", lines=two + "LIN+3++SKU-9'"), 29),  # the new line is loaded now
        "LESS": (order(number="LESS", lines=LINE), 29),
        "NEW": (order(number="NEW", supplier="NAD+SU+::9'"), 29),
        "EMPTY": (order(number="EMPTY", lines=""), 29),
        "N?A": (order(number="N?A", buyer="NAD+BY+B?Y::9'"), 29),
        "NOBUYER": (order(number="NOBUYER", buyer=""), 27),
        "BAD": (order(number="BAD", lines="LIN+1++A'QTY+21:1,5'"), 27),
        "DUP": (order(number="DUP"), 27),
    }
    batch = [(f"{n}.edi", text) for n, (text, _) in sent.items()]
    batch += [batch[0], ("again.edi", order(number="DUP")), ("none.edi", order().replace("BGM+220+PO9+9'", ""))]
    got = answer_orders(wh, messages(spark, *batch), T2, f"{scratch}/responses").collect()
    want = {(f"{n}.edi", n, code) for n, (_, code) in sent.items()} | {("again.edi", "DUP", 27)}
    assert {(r.file, r.ExternalOrderNo, r.code) for r in got} == want and len(got) == len(want)
    text = {r.file: r.message for r in got}
    assert text["SAME.edi"] == "UNH+1+ORDRSP:D:96A:UN'BGM+231+SAME+29'DTM+137:20250203:102'RFF+ON:SAME'NAD+BY+BY9::9'UNT+6+1'"
    assert text["N?A.edi"] == "UNH+1+ORDRSP:D:96A:UN'BGM+231+N??A+29'DTM+137:20250203:102'RFF+ON:N??A'NAD+BY+B??Y::9'UNT+6+1'"
    assert text["NOBUYER.edi"] == "UNH+1+ORDRSP:D:96A:UN'BGM+231+NOBUYER+27'DTM+137:20250203:102'RFF+ON:NOBUYER'UNT+5+1'"
    assert wh.read("Quarantine").select("key").distinct().count() == 3


def test_a_price_unknown_in_the_warehouse_differs_from_any_sent(spark, scratch):
    wh = Warehouse(spark, work_dir(spark, "warehouse"), new=True)
    edi_flow.edi_to_warehouse(wh, messages(spark, ("a.edi", order(number="P1"))), T1)
    wh.replace("OrderLine", wh.read("OrderLine").selectExpr("* except (UnitPrice)", "cast(null as decimal(18,4)) UnitPrice"))
    (answer,) = answer_orders(wh, messages(spark, ("b.edi", order(number="P1"))), T2, f"{scratch}/responses").collect()
    assert answer.code == 4
