"""Orders whose header comes a batch late, and the summary that each load keeps current."""

import datetime as dt
from decimal import Decimal
from ordermart.operators.summary import merged
from ordermart.plans import edi_flow
from ordermart.plans.load import start_monthly_summary
from ordermart.session import work_dir
from ordermart.sources.warehouse import Warehouse
from samples import messages, order

AS_OF = dt.datetime(2026, 1, 1)
HEADERS = "ExternalOrderNo string, OrderDate string, BuyerCode string, SupplierCode string, Currency string"
LINES = "ExternalOrderNo string, LineNo string, SKU string, Quantity string, UnitPrice string"


def test_each_load_adds_its_part_to_the_summary(spark):
    line = lambda n, quantity: f"LIN+{n}++A'QTY+21:{quantity}'PRI+AAA:2'"
    file = lambda number, date, buyer, *lines: order(number=number, date=f"DTM+137:{date}:102'", buyer=f"NAD+BY+{buyer}::9'", lines="".join(lines))
    wh = Warehouse(spark, work_dir(spark, "summary"), new=True)
    edi_flow.edi_to_warehouse(wh, messages(spark, ("a", file("P1", "20250105", "B1", line(1, 1))), ("b", file("P2", "20250120", "B2", line(1, 1))),
                                           ("c", file("P5", "20240301", "B5", ""))), AS_OF)
    start_monthly_summary(wh)
    # P1 gains a line, P5 its first one, and P3 and P4 are new; P4 lies more than a year after P5.
    edi_flow.edi_to_warehouse(wh, messages(spark, ("d", file("P1", "20250105", "B1", line(1, 9), line(2, 3))), ("e", file("P5", "20240301", "B5", line(1, 5))),
                                           ("f", file("P3", "20250131", "B1", line(1, 1))), ("g", file("P4", "20250301", "B3", line(1, 1)))), AS_OF)
    got = {r.month.isoformat()[:7]: tuple(r)[2:] for r in merged(wh.read("MonthlySales")).collect()}
    assert got == {
        "2024-03": (1, 1, Decimal("10.00"), 1.0, 1.0),
        "2025-01": (3, 4, Decimal("12.00"), 2.0, 3.0),
        "2025-03": (1, 1, Decimal("2.00"), 1.0, 3.0),
    }
