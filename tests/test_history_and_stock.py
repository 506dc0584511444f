"""Customer history, buyers as ordered, and stock reports against plain models over the loaded tables."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest

from ordermart import jobs
from ordermart.operators import history, stock


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


def rows(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet").collect()


def prefix(text, units):
    while text is not None and len(text.encode("utf-16-le")) > 2 * units:
        text = text[:-1]
    return text


def plain_history(customers, calls):
    made = defaultdict(list)
    for c in customers:
        made[c.CustomerCode].append((c.CreatedAt, (c.CustomerName, c.City, c.Country)))
    for c in sorted(calls, key=lambda c: c.CallID):
        made[c.CustomerCode].append((c.CalledAt, (prefix(c.CustomerName, 200), prefix(c.City, 100), prefix(c.Country, 2))))
    out = {}
    for code, states in made.items():
        at, periods = None, {}
        for called, values in states:
            at = max(at, called) if at else called
            periods[at] = values
        kept = []
        for start, values in sorted(periods.items()):
            if not kept or kept[-1][1] != values:
                kept.append((start, values))
        out[code] = kept
    return out


def test_history_and_buyers_as_ordered(spark, folder, monkeypatch):
    monkeypatch.setattr(history, "CALLS_TOGETHER", 50)
    want = plain_history(rows(spark, folder, "dw_customer"), rows(spark, folder, "customer_upserts"))
    got = defaultdict(list)
    for r in sorted(jobs.customer_history_job(spark, folder).collect(), key=lambda r: (r.CustomerCode, r.valid_from)):
        if got[r.CustomerCode]:
            assert got[r.CustomerCode][-1][2] == r.valid_from
        got[r.CustomerCode].append((r.valid_from, (r.CustomerName, r.City, r.Country), r.valid_to))
    assert {code: [p[:2] for p in periods] for code, periods in got.items()} == want
    assert all(periods[-1][2] is None for periods in got.values()) and max(map(len, got.values())) > 5

    code = {c.CustomerID: c.CustomerCode for c in rows(spark, folder, "dw_customer")}
    ordered = {r.OrderID: r for r in jobs.orders_with_buyer_as_ordered_job(spark, folder).collect()}
    orders = rows(spark, folder, "dw_order")
    assert len(ordered) == len(orders)
    for o in orders:
        midnight = dt.datetime.combine(o.OrderDate, dt.time())
        periods = want[code[o.BuyerID]]
        values = [v for start, v in periods if start <= midnight][-1:] or [periods[0][1]]
        r = ordered[o.OrderID]
        assert (r.CustomerCode, (r.CustomerName, r.City, r.Country)) == (code[o.BuyerID], values[0])


def test_abc_classes(spark, folder, monkeypatch):
    monkeypatch.setattr(stock, "RANKS_TOGETHER", 7)
    sales = defaultdict(Decimal)
    for f in jobs.fact_sales_job(spark, folder).collect():
        sales[f.ProductID] += f.NetAmount
    ranked = sorted((-sales[p.ProductID], p.ProductID) for p in rows(spark, folder, "dw_product"))
    total, held, want = sum(-a for a, _ in ranked if a < 0), Decimal(0), []
    for rank, (below, product) in enumerate(ranked, 1):
        kind = "C" if below >= 0 else "A" if held * 100 < total * 80 else "B" if held * 100 < total * 95 else "C"
        held += max(-below, Decimal(0))
        want.append((product, -below, rank, pytest.approx(float(held / total)), kind))
    got = sorted(jobs.product_abc_classes_job(spark, folder).collect(), key=lambda r: r.rank)
    assert [(r.ProductID, r.net_amount, r.rank, r.cumulative_share, r["class"]) for r in got] == want


def test_forecast_beats_repeating_the_last_known_month(spark, folder):
    demand = defaultdict(float)
    for f in jobs.fact_sales_job(spark, folder).collect():
        demand[f.ProductID, f.OrderDate.replace(day=1)] += float(f.Quantity)
    last = max(month for _, month in demand)
    back = lambda n: dt.date(last.year + (last.month - 1 - n) // 12, (last.month - 1 - n) % 12 + 1, 1)
    got = jobs.product_demand_forecast_job(spark, folder).collect()
    assert {(r.ProductID, r.month) for r in got} == {(p, back(n)) for p, _ in demand for n in range(-3, 3)} and len(got) == 6 * len({p for p, _ in demand})
    tested = [r for r in got if r.month <= last]
    assert all(float(r.quantity) == pytest.approx(demand.get((r.ProductID, r.month), 0)) for r in tested)
    assert all(r.quantity is None for r in got if r.month > last)
    error = sum((float(r.quantity) - r.forecast) ** 2 for r in tested)
    assert error <= sum((float(r.quantity) - demand.get((r.ProductID, back(3)), 0)) ** 2 for r in tested)
