"""Strict runs that succeed, on small clean batches, with exact rows."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from ordermart.operators.checks import raise_if_any
from ordermart.plans import edi_flow
from ordermart.session import work_dir
from ordermart.sources.warehouse import Warehouse
from samples import ORDERS_1, ORDERS_2, messages, order

AS_OF = dt.datetime(2026, 1, 1)
DAY = dt.date(2025, 1, 2)


@pytest.fixture()
def wh(spark):
    return Warehouse(spark, work_dir(spark, "strict"), new=True)


def members(wh):
    return sorted((r.CustomerCode, r.CustomerName, r.City) for r in wh.read("Customer").collect()), sorted((r.SKU, r.ProductName, r.UoM) for r in wh.read("Product").collect())


FLAT_LINES = [
    ("P1", 1, DAY, "B1", "S1", "A", Decimal(2), Decimal("1.5"), Decimal(3)),
    ("P2", 1, DAY, "B1", None, "B", Decimal(-1), None, Decimal(0)),
]


def most_tasks(spark, work):
    """The tasks of the widest stage that ``work`` runs."""
    context, group = spark.sparkContext, f"tasks of {work}"
    context.setJobGroup(group, "")
    try:
        work()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(j).stageIds]
    return max(s.numTasks for s in stages if s)


def test_problems_are_searched_in_all_partitions_at_once(spark):
    clean = spark.range(0, 30, 1, 30).where("id < 0")
    assert most_tasks(spark, lambda: raise_if_any(clean, "Problem")) == 30
    with pytest.raises(ValueError, match="Problem: {'id': 7}"):
        raise_if_any(spark.range(0, 30, 1, 30).where("id > 6"), "Problem")


def test_passing_messages_are_parsed_once(spark):
    batch = messages(spark, ("1.edi", ORDERS_1), ("2.edi", ORDERS_2), ("3.edi", order(date="")))
    passing = edi_flow.passing_messages(batch)
    assert sorted(r.file for r in passing.collect()) == ["1.edi", "2.edi"]
    assert "Generate" not in passing._jdf.queryExecution().optimizedPlan().toString()
