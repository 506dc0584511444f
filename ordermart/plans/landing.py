"""One call from a landing folder of ``*.edi`` files to the warehouse views."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ordermart.plans import edi_flow, views
from ordermart.sources.edi import read_edi_dir
from ordermart.sources.tables import spread
from ordermart.sources.warehouse import Warehouse


def run_from_landing(
    spark: SparkSession,
    landing_dir: str,
    warehouse_root: str,
    as_of: dt.datetime | None = None,
    masters: str = edi_flow.PLACEHOLDER,
    given: tuple[DataFrame, DataFrame] | None = None,
    quarantine: bool = False,
    append_only: bool = False,
) -> DataFrame:
    """Read every ``*.edi`` file directly in ``landing_dir`` and load it into the warehouse.

    Creates the warehouse tables if absent, loads incrementally (strictly, or
    setting failing orders aside with ``quarantine``), registers
    ``vDimCustomer``, ``vDimProduct`` and ``vFactSales`` and returns the fact view.
    ``masters`` is ``"placeholder"`` (the default), ``"parsed"`` or ``"given"``
    with ``given`` = (party master, product master) as text tables. ``append_only``
    is for a first load: members, orders and lines are appended without looking for
    existing ones, and a repeated key fails the load.
    """
    if append_only and (quarantine or masters != edi_flow.PLACEHOLDER):
        raise ValueError("An append-only load takes the members from the messages and sets nothing aside")
    wh = Warehouse(spark, warehouse_root)
    wh.init()
    messages = spread(read_edi_dir(spark, landing_dir))
    if append_only:
        return edi_flow.edi_to_warehouse_append_only(wh, messages, as_of)
    if quarantine:
        return edi_flow.edi_to_warehouse_quarantine(wh, messages, as_of).facts
    return edi_flow.edi_to_warehouse(wh, messages, as_of, masters=masters, given=given).facts


def open_warehouse(spark: SparkSession, warehouse_root: str) -> Warehouse:
    """Open a warehouse by its folder and register its three reporting views in this session.

    Each query on the views sees the latest load, whichever session ran it and whenever it ended.
    """
    wh = Warehouse(spark, warehouse_root)
    if not views.published(wh):
        views.publish_views(wh)
    views.open_views(spark, warehouse_root)
    return wh
