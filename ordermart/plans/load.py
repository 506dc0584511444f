"""Loading a staged batch into the warehouse.

``load_incremental`` is the default mode: placeholders for unstaged members,
name merges into the dimensions, then only new orders and new lines are
appended, so rerunning a batch adds nothing.  ``load_append_only`` is the
second mode: members, orders and lines are appended as they are and any
repeated key fails the load.

Both run every check before the first commit.  The incremental load then commits
dimensions first, orders next, lines last; each is a separate commit, and a rerun
after a stop completes the load because only missing orders and lines are added.
The append-only load commits everything at once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart import schemas
from ordermart.operators.checks import check_length, check_not_null, check_unique, raise_if_any, widths
from ordermart.operators.dimensions import append_members, merge_customer_names, merge_product_names
from ordermart.operators.facts import (
    fact_sales,
    new_order_lines,
    new_orders,
    resolve_line_keys,
    resolve_parties,
    resolve_parties_outer,
    stamp_orders,
)
from ordermart.operators.joins import rows_matching
from ordermart.operators.keys import assign_keys
from ordermart.operators.members import stage_members
from ordermart.operators.summary import summarize
from ordermart.session import Materialized, materialize, utc, work_tables
from ordermart.sources.warehouse import Warehouse, conform_to, part_of, table_spec

Entry = tuple[str, str, str]


@dataclass
class Staging:
    """One batch in the four typed staging tables."""

    headers: DataFrame
    lines: DataFrame
    customers: DataFrame
    products: DataFrame
    rows: dict | None = None

    def materialized(self) -> "Staging":
        """The batch written once to the shared checkpoint folder, lineage cut.

        A load runs many checks, each an action over the batch.  Without this
        every one would recompute (and re-plan) the batch from its source;
        after it each reads a plain scan, and a lost executor costs a re-read,
        not a recomputation.
        """
        written = {name: materialize(df, f"staged-{name}") for name, df in self.tables().items()}
        out = Staging(*[w.df for w in written.values()])
        out.rows = {name: w.rows for name, w in written.items()}
        return out

    def tables(self) -> dict[str, DataFrame]:
        return {
            "OrderHeader": self.headers,
            "OrderLine": self.lines,
            "Customer": self.customers,
            "Product": self.products,
        }


@dataclass
class LoadResult:
    run_id: int
    facts: DataFrame


class LoadInterrupted(RuntimeError):
    """Stands for the job being stopped after a given write (no finish event is logged)."""


def _event_row(wh: Warehouse, run_id: int, at: dt.datetime, status: str, message: str | None) -> DataFrame:
    return wh.spark.createDataFrame([(run_id, at, status, message)], schemas.RUN_EVENT.schema)


def _event(wh: Warehouse, run_id: int, at: dt.datetime, status: str, message: str | None) -> None:
    wh.append("RunEvent", _event_row(wh, run_id, at, status, message))


class Run:
    """One audited run; ``finish`` stages the success event to commit with the last write."""

    def __init__(self, wh: Warehouse, run_id: int, as_of: dt.datetime, success_message: str):
        self.wh, self.run_id, self.as_of, self.message = wh, run_id, as_of, success_message
        self.finished = False

    def success_entry(self) -> tuple[str, str, str]:
        """Stage the SUCCESS event; the caller commits it together with its last write."""
        self.finished = True
        path = self.wh.stage("RunEvent", _event_row(self.wh, self.run_id, self.as_of, "SUCCESS", self.message))
        return ("RunEvent", "append", path)


def audited(wh: Warehouse, as_of: dt.datetime, success_message: str, work, run_id: int | None = None):
    """Run ``work(run)`` as one audited run: STARTED, then SUCCESS or FAILED.

    A failure is logged with its error text and raised again.  ``work`` may
    commit the success event with its own last write (``run.success_entry``).
    """
    run = Run(wh, run_id or wh.next_run_id(), as_of, success_message)
    _event(wh, run.run_id, as_of, "STARTED", None)
    try:
        result = work(run)
    except LoadInterrupted:
        raise
    except Exception as exc:
        _event(wh, run.run_id, as_of, "FAILED", str(exc))
        raise
    if not run.finished:
        _event(wh, run.run_id, as_of, "SUCCESS", success_message)
    return run.run_id, result


def staging_violations(staging: Staging) -> DataFrame:
    """``(table, key, column, problem)`` for every missing required value or over-wide value."""
    parts = []
    for name, df in staging.tables().items():
        spec = schemas.STAGING[name]
        required = [c.name for c in spec.columns if c.required]
        first = spec.columns[0].name
        ids = [F.col(first).cast("string").alias("key")]
        missing = check_not_null(df.select(*ids, *required), required, ["key"])
        wide = check_length(df.select(*ids, *widths(spec)), widths(spec), ["key"])
        parts.append(missing.select(F.lit(name).alias("table"), "key", "column", F.lit("missing").alias("problem")))
        parts.append(wide.select(F.lit(name).alias("table"), "key", "column", F.lit("width").alias("problem")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_staging(staging: Staging) -> None:
    """Required values and widths of all four staging tables, in one pass; raises on a problem."""
    raise_if_any(staging_violations(staging), "Staging check failed")


def _stop(interrupt_after: str | None, step: str) -> None:
    if interrupt_after == step:
        raise LoadInterrupted(f"stopped after {step}")


def merge_dimension(wh: Warehouse, table: str, staged: DataFrame, merge: Callable, as_of: dt.datetime) -> tuple[Materialized, list[Entry]]:
    """Merge staged members into a dimension; returns every row they can match and the entries to commit.

    Rows are dealt to parts by the digest of their key, each about
    ``ordermart.dimension.partRows`` rows (default 1,000,000), and only the parts with a
    staged key are read and written again. A table that is not kept in parts yet, or has
    outgrown them, is written as a whole.
    """
    spec = table_spec(table)
    most = int(wh.spark.conf.get("ordermart.dimension.partRows", None) or 1_000_000)
    size, highest = wh.read(table).agg(F.count(F.lit(1)), F.coalesce(F.max(spec.names[0]), F.lit(0))).first()
    n, folders = wh.parts(table)
    if not n or size > 2 * most * n:
        written, made = wh.stage_parts(table, merge(wh.read(table), staged, as_of, highest), -(-size // most) or 1)
        first, *others = made.values() or [""]
        return written, [(table, "replace", first), *[(table, "append", path) for path in others]]
    hit = range(n)
    if n > 1:
        staged = materialize(staged, "members").df
        hit = [r[0] for r in staged.select(part_of(spec.names[1], n)).distinct().collect()]
    written, made = wh.stage_parts(table, merge(wh.read_parts(table, hit), staged, as_of, highest), n)
    return written, [(table, "remove", folders[k]) for k in hit if k in folders] + [(table, "append", path) for path in made.values()]


def plan_incremental(wh: Warehouse, staging: Staging, as_of: dt.datetime) -> dict[str, list[Entry]]:
    """All changes of an incremental load, checked, as entries to commit; their folders are written already.

    Each new row is written once, with its id, and read back from there by the steps after it.
    """
    check_staging(staging)
    orders_t, lines_t = wh.read("Order"), wh.read("OrderLine")
    h, ln = staging.headers, staging.lines

    # Every code of the batch is staged, so the merged parts hold all that the lookups below need.
    customers_s, products_s = stage_members(h, ln, staging.customers, staging.products)
    customers, customer_entries = merge_dimension(wh, "Customer", customers_s, merge_customer_names, as_of)
    products, product_entries = merge_dimension(wh, "Product", products_s, merge_product_names, as_of)
    # Row counts of the written batch bound its distinct keys, so the
    # broadcast decisions below need no counting pass of their own.
    rows = staging.rows or {}
    header_rows, line_rows = rows.get("OrderHeader"), rows.get("OrderLine")

    resolved = resolve_parties(h, customers.df, customers.rows)
    fresh = materialize(new_orders(resolved, orders_t, header_rows), "new-orders")
    raise_if_any(check_unique(fresh.df, ["ExternalOrderNo"]), "New order number occurs twice")
    keyed = assign_keys(fresh, ["ExternalOrderNo"], "OrderID", wh.max_id("Order", "OrderID"))
    orders = wh.stage_rows("Order", stamp_orders(keyed, as_of))

    resolved_lines = resolve_line_keys(ln, orders_t, products.df, line_rows, orders.df)
    lines = materialize(new_order_lines(resolved_lines, lines_t, line_rows), "new-lines")
    raise_if_any(check_unique(lines.df, ["OrderID", "LineNo"]), "New order line key occurs twice")
    keyed = assign_keys(lines, ["OrderID", "LineNo"], "OrderLineID", wh.max_id("OrderLine", "OrderLineID"))
    return {
        "Customer": customer_entries,
        "Product": product_entries,
        "Order": [("Order", "append", orders.path)],
        "OrderLine": [("OrderLine", "append", wh.stage("OrderLine", keyed))],
    }


def start_monthly_summary(wh: Warehouse) -> None:
    """Store a summary of all facts so far; every later load then adds its own part to it."""
    wh.replace("MonthlySales", summarize(wh.read("OrderLine"), wh.read("Order")))


def summary_entry(wh: Warehouse, lines: str, orders: str) -> list[Entry]:
    """The part of the monthly summary for a folder of staged lines, to commit with them; nothing if no summary is kept.

    ``orders`` is the folder of the orders staged with them. Of the earlier lines, only those of resent orders are looked up, to count no order twice.
    """
    if not wh.exists("MonthlySales"):
        return []
    added, fresh = (conform_to(wh.spark.read.parquet(path), table_spec(t)) for t, path in (("OrderLine", lines), ("Order", orders)))
    resent = materialize(added.select("OrderID").distinct().join(fresh, "OrderID", "left_anti"), "resent")
    orders, counted = fresh, None
    if resent.rows:
        orders = fresh.unionByName(rows_matching(wh.read("Order"), resent.df, ["OrderID"], resent.rows)).dropDuplicates(["OrderID"])
        counted = rows_matching(wh.read("OrderLine").select("OrderID"), resent.df, ["OrderID"], resent.rows).distinct()
    return [("MonthlySales", "append", wh.stage("MonthlySales", summarize(added, orders, counted)))]


def commit_changes(wh: Warehouse, changes: dict[str, list[Entry]], interrupt_after: str | None = None, run=None, also=None) -> None:
    """Dimensions (one commit for both), then orders, then lines with the success event and what ``also`` stages."""
    orders, lines = changes["Order"], changes["OrderLine"]
    wh.commit(changes["Customer"] + changes["Product"])
    _stop(interrupt_after, "dimensions")
    wh.commit(orders)
    _stop(interrupt_after, "orders")
    last = lines + summary_entry(wh, lines[0][2], orders[0][2])
    if run is not None and interrupt_after != "lines":
        last.append(run.success_entry())
        last += also(run.run_id) if also is not None else []
    wh.commit(last)
    _stop(interrupt_after, "lines")


def facts_of(wh: Warehouse) -> DataFrame:
    return fact_sales(wh.read("Order"), wh.read("OrderLine"))


def load_incremental(
    wh: Warehouse,
    staging: Staging | Callable[[], Staging],
    as_of: dt.datetime,
    validate=None,
    interrupt_after: str | None = None,
    write_batch: bool = True,
    also=None,
) -> LoadResult:
    """Merge a staged batch into the warehouse, adding only new orders and lines.

    ``validate`` runs channel-specific checks first (it raises on a problem).
    ``write_batch`` checkpoints the staged batch first; callers whose batch is
    already a short plan over a checkpoint pass False.  ``staging`` may be a
    function that prepares the batch, so that its failure is logged too.  ``also``
    takes the run id and returns further entries for the commit that marks
    success.  Returns the run id and
    the fact view afterwards.
    """
    wh.init()
    as_of = utc(as_of)

    def work(run) -> None:
        with work_tables(wh.spark):
            if validate is not None:
                validate()
            prepared = staging() if callable(staging) else staging
            batch = prepared.materialized() if write_batch else prepared
            commit_changes(wh, plan_incremental(wh, batch, as_of), interrupt_after, run, also)

    run_id, _ = audited(wh, as_of, schemas.MESSAGE_LOAD, work)
    return LoadResult(run_id, facts_of(wh))


def load_append_only(wh: Warehouse, staging: Staging, as_of: dt.datetime) -> DataFrame:
    """Append staged members, orders and lines without existence checks.

    Staged customers and products are appended with all attributes; every
    header becomes an order (unknown codes give NULL ids, a NULL buyer fails);
    every line with a known order and SKU becomes an order line.  Any key that
    would then occur twice fails the load before anything is written.  All four
    tables change in one commit, so a stopped load changes nothing and can be
    run again.  No audit row is written.  Returns the fact view afterwards.
    """
    wh.init()
    as_of = utc(as_of)
    staging = staging.materialized()
    check_staging(staging)
    customers = append_members(wh.read("Customer"), staging.customers, schemas.CUSTOMER, as_of)
    products = append_members(wh.read("Product"), staging.products, schemas.PRODUCT, as_of)

    orders_t, lines_t = wh.read("Order"), wh.read("OrderLine")
    resolved = resolve_parties_outer(staging.headers, customers)
    raise_if_any(resolved.where(F.col("BuyerID").isNull()).select("ExternalOrderNo"), "Order without a known buyer")
    both = orders_t.select("ExternalOrderNo").unionByName(resolved.select("ExternalOrderNo"))
    raise_if_any(check_unique(both, ["ExternalOrderNo"]), "Order number would occur twice")
    fresh = assign_keys(resolved, ["ExternalOrderNo"], "OrderID", wh.max_id("Order", "OrderID"))
    fresh = stamp_orders(fresh, as_of)

    order_ids = orders_t.select("ExternalOrderNo", "OrderID").unionByName(fresh.select("ExternalOrderNo", "OrderID"))
    lines = resolve_line_keys(staging.lines, order_ids, products)
    both_lines = lines_t.select("OrderID", "LineNo").unionByName(lines.select("OrderID", "LineNo"))
    raise_if_any(check_unique(both_lines, ["OrderID", "LineNo"]), "Order line key would occur twice")
    lines = assign_keys(lines, ["OrderID", "LineNo"], "OrderLineID", wh.max_id("OrderLine", "OrderLineID"))

    written = [
        ("Customer", "replace", wh.stage("Customer", customers)),
        ("Product", "replace", wh.stage("Product", products)),
        ("Order", "append", wh.stage("Order", fresh)),
        ("OrderLine", "append", wh.stage("OrderLine", lines)),
    ]
    wh.commit(written + summary_entry(wh, written[3][2], written[2][2]))
    return facts_of(wh)
