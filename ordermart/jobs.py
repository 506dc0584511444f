"""Ready-made jobs over a folder of batch tables.

Each job takes ``(spark, folder)``: ``folder`` holds the batch's Parquet
tables (``edi_messages``, the flat staging files, the master feeds, the
warehouse as already loaded as ``dw_*``, upsert logs and run events).  Jobs
read whole tables and return a DataFrame.  Jobs that load the warehouse
work on a copy-free warehouse based on the ``dw_*`` tables in a fresh folder
below the session's checkpoint directory, so the input stays untouched.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart import schemas
from ordermart.operators import checks, conform, dimensions, edi, facts, history, members, monitoring, reports, stock, summary
from ordermart.operators.audit import run_audit
from ordermart.operators.keys import assign_keys
from ordermart.plans import edi_flow, flat_flow, staging
from ordermart.plans.landing import open_warehouse
from ordermart.plans.load import LoadInterrupted, audited, start_monthly_summary
from ordermart.plans.responses import answer_orders
from ordermart.plans.views import publish_views
from ordermart.session import cut, utc, work_dir
from ordermart.sources.csv import staging_csv_write
from ordermart.sources.edi import edi_scan
from ordermart.sources.tables import read_messages, read_table
from ordermart.sources.warehouse import Warehouse, conform_to, table_spec
from ordermart.streaming import edi_stream, run_log_stream, warehouse_stream

# The run time stamped on rows written by the jobs unless a caller passes one.
AS_OF = dt.datetime(2027, 1, 1, 0, 0, 0)

DW_TABLES = {
    "Customer": "dw_customer",
    "Product": "dw_product",
    "Order": "dw_order",
    "OrderLine": "dw_order_line",
}


# -- inputs --------------------------------------------------------------


def texts(spark: SparkSession, folder: str, *keep: str) -> DataFrame:
    return edi_scan(read_messages(spark, folder), *keep)


def parsed(spark: SparkSession, folder: str, *keep: str) -> DataFrame:
    return edi.parse_messages(texts(spark, folder, *keep), list(keep))


def strict_parsed(spark: SparkSession, folder: str, *keep: str) -> DataFrame:
    return edi.fail_on_unreadable(parsed(spark, folder, *keep))


def shared_parsed(spark: SparkSession, folder: str) -> DataFrame:
    """The strictly parsed batch, checkpointed, for jobs that read it more than once.

    Without the checkpoint each branch of such a plan (keys for a semi join,
    the rows themselves, a second role) would parse every message again.
    """
    return edi_flow.parse_batch(read_messages(spark, folder), strict=True).df


def dw(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return conform_to(read_table(spark, folder, DW_TABLES[table]), table_spec(table))


def flat_texts(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return flat_flow.text_tables(
        read_table(spark, folder, "flat_order_headers"),
        read_table(spark, folder, "flat_order_lines"),
        read_table(spark, folder, "party_master"),
        read_table(spark, folder, "product_master"),
    )


def seeded_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """A new warehouse whose tables start as the folder's ``dw_*`` tables (not copied)."""
    wh = Warehouse(spark, work_dir(spark, "warehouse"), new=True)
    wh.base_on_many({table: f"{folder.rstrip('/')}/{name}.parquet" for table, name in DW_TABLES.items()})
    wh.init()
    return wh


def facts_view(spark: SparkSession, folder: str) -> DataFrame:
    return facts.fact_sales(dw(spark, folder, "Order"), dw(spark, folder, "OrderLine"))


# -- EDI extraction ------------------------------------------------------


def edi_scan_job(spark, folder):
    """Received files as text, invalid UTF-8 bytes dropped."""
    return texts(spark, folder)


def edi_segments_job(spark, folder):
    """Every file's segments in order: (file, pos, segment)."""
    return edi.edi_segments(texts(spark, folder))


def edi_fields_job(spark, folder):
    """The seven segment kinds the extraction reads, split into elements and components."""
    return edi.edi_fields(texts(spark, folder))


def edi_order_no_job(spark, folder):
    """Each file's order number from its last BGM+220 segment."""
    return edi.edi_order_no(texts(spark, folder))


def edi_order_date_job(spark, folder):
    """Each file's order date from its last DTM+137 segment; fails on an unreadable date."""
    return edi.edi_order_date(texts(spark, folder))


def edi_parties_job(spark, folder):
    """Every buyer and supplier party segment with its code."""
    return edi.edi_parties(texts(spark, folder))


def edi_lines_job(spark, folder):
    """Ordinal, line number and SKU of every LIN segment."""
    return edi.edi_lines(texts(spark, folder))


def edi_line_measures_job(spark, folder):
    """Quantity and unit price of every line; fails on an unreadable number."""
    return edi.edi_line_measures(texts(spark, folder))


def edi_order_headers_job(spark, folder):
    """One staged order header per kept file."""
    return edi.edi_order_headers(texts(spark, folder))


def edi_order_lines_job(spark, folder):
    """The staged order lines of kept files."""
    return edi.edi_order_lines(texts(spark, folder))


def edi_party_master_job(spark, folder):
    """Distinct party codes of kept files as staged customers named by their code."""
    return edi.edi_party_master(texts(spark, folder))


def edi_product_master_job(spark, folder):
    """Distinct SKUs of kept files as staged products."""
    return edi.edi_product_master(texts(spark, folder))


def edi_extract_staging_job(spark, folder, now: dt.datetime | None = AS_OF):
    """Extract all messages to four staging CSVs in a fresh folder; returns (orders, lines)."""
    out = work_dir(spark, "staging")
    return staging.edi_extract_staging(read_messages(spark, folder), f"{out}/csv", f"{out}/log", now)


def staging_csv_write_job(spark, folder):
    """Write the extracted staging outputs as CSVs; returns rows per file."""
    out = work_dir(spark, "staging-csv")
    p = strict_parsed(spark, folder).persist()
    try:
        rows = [
            (name, staging_csv_write(df, f"{out}/{name}.csv", schemas.STAGING[name].names))
            for name, df in staging.staging_outputs(p).items()
        ]
    finally:
        p.unpersist()
    return spark.createDataFrame(rows, "table string, rows bigint")


def segment_profile_job(spark, folder):
    """Segment counts, files and read flag per segment tag."""
    return monitoring.segment_profile(texts(spark, folder))


def duplicate_deliveries_job(spark, folder):
    """Contents delivered more than once, compared as bytes."""
    return monitoring.duplicate_deliveries(read_messages(spark, folder))


def late_arrivals_job(spark, folder, days: int = 30):
    """Kept files received more than ``days`` days after their order date."""
    return monitoring.late_arrivals(strict_parsed(spark, folder, "received_at"), days)


def extract_counts_by_arrival_day_job(spark, folder):
    """Files, kept files, lines and orders per UTC arrival day."""
    return monitoring.extract_counts_by_arrival_day(parsed(spark, folder, "received_at"))


def party_role_overlap_job(spark, folder):
    """Codes used both as buyer and as supplier in kept files."""
    return monitoring.party_role_overlap(parsed(spark, folder))


def staged_order_values_job(spark, folder):
    """Each kept file's line count and value before loading."""
    return monitoring.staged_order_values(edi.fail_on_unreadable(parsed(spark, folder)))


def check_required_job(spark, folder):
    """Extracted header and line rows missing a required staging value."""
    return monitoring.edi_required(shared_parsed(spark, folder))


def check_widths_job(spark, folder):
    """Extracted values wider than their staging columns."""
    return monitoring.edi_widths(shared_parsed(spark, folder))


def check_unique_keys_job(spark, folder):
    """Order numbers and (order, line) keys repeated in the extracted batch."""
    return monitoring.edi_unique_keys(shared_parsed(spark, folder))


def dropped_unknown_buyers_job(spark, folder):
    """Extracted orders whose buyer code matches no customer."""
    return monitoring.dropped_unknown_buyers(strict_parsed(spark, folder), dw(spark, folder, "Customer"))


def placeholder_overwrites_job(spark, folder):
    """Customers whose names a placeholder-masters load would overwrite."""
    return monitoring.placeholder_overwrites(shared_parsed(spark, folder), dw(spark, folder, "Customer"))


def resent_order_conflicts_job(spark, folder):
    """For resent orders: date change, ignored line changes and added lines."""
    return monitoring.resent_order_conflicts(
        shared_parsed(spark, folder),
        dw(spark, folder, "Order"),
        dw(spark, folder, "OrderLine"),
        dw(spark, folder, "Product"),
    )


# -- flat files and conformance -----------------------------------------


def conform_flat_headers_job(spark, folder):
    """Flat order headers typed, failed conversions flagged."""
    return conform.conform_types(read_table(spark, folder, "flat_order_headers"), schemas.STG_ORDER_HEADER)


def conform_flat_lines_job(spark, folder):
    """Flat order lines typed, failed conversions flagged."""
    return conform.conform_types(read_table(spark, folder, "flat_order_lines"), schemas.STG_ORDER_LINE)


def conform_party_master_job(spark, folder):
    """The customer master feed with empty text as NULL."""
    return conform.conform_types(read_table(spark, folder, "party_master"), schemas.STG_CUSTOMER, flag=False)


def conform_product_master_job(spark, folder):
    """The product master feed typed, failed conversions flagged."""
    return conform.conform_types(read_table(spark, folder, "product_master"), schemas.STG_PRODUCT)


def apply_order_defaults_job(spark, folder, as_of=AS_OF):
    """Typed flat headers completed with the defaults of omitted columns."""
    typed = conform_flat_headers_job(spark, folder).drop("violations")
    return conform.apply_defaults(typed, ["Currency", "Status", "CreatedAt"], utc(as_of))


def staged_counts_job(spark, folder):
    """Rows of the flat header and line files."""
    return staging.staged_counts(
        read_table(spark, folder, "flat_order_headers"), read_table(spark, folder, "flat_order_lines")
    )


def orphan_flat_lines_job(spark, folder):
    """Flat lines whose order header never arrived."""
    return monitoring.orphan_flat_lines(
        read_table(spark, folder, "flat_order_lines"), read_table(spark, folder, "flat_order_headers")
    )


def staging_validation_report_job(spark, folder):
    """Every row-level problem of the four flat staging tables, also written as a quarantine table."""
    report = flat_flow.validation_report(flat_texts(spark, folder))
    out = f"{work_dir(spark, 'validation')}/report"
    report.write.parquet(out)
    return spark.read.parquet(out)


def staging_load_job(spark, folder):
    """Replace the typed staging tables with the flat files; rows per table."""
    wh = Warehouse(spark, work_dir(spark, "warehouse"), new=True)
    return staging.staging_load(wh, flat_texts(spark, folder))


def infer_buyers_job(spark, folder):
    """Placeholder staged customers for unstaged buyer codes."""
    headers = conform_flat_headers_job(spark, folder)
    customers = conform_party_master_job(spark, folder)
    return members.infer_buyers(headers, customers)


def infer_suppliers_job(spark, folder):
    """Placeholder staged customers for unstaged supplier codes, after buyers."""
    headers = conform_flat_headers_job(spark, folder)
    customers = conform_party_master_job(spark, folder)
    return members.infer_suppliers(headers, customers, members.infer_buyers(headers, customers))


def infer_products_job(spark, folder):
    """Placeholder staged products for unstaged SKUs."""
    lines = conform_flat_lines_job(spark, folder)
    products = conform_product_master_job(spark, folder).drop("violations")
    return members.infer_products(lines, products)


# -- lookups, keys and merges -------------------------------------------


def _edi_headers(spark, folder):
    return edi.headers_of(shared_parsed(spark, folder))


def resolve_parties_job(spark, folder):
    """Extracted headers as orders with buyer and supplier ids; unknown buyers dropped."""
    return facts.resolve_parties(_edi_headers(spark, folder), dw(spark, folder, "Customer"))


def resolve_parties_outer_job(spark, folder):
    """Extracted headers as orders with NULL ids for unknown codes."""
    return facts.resolve_parties_outer(_edi_headers(spark, folder), dw(spark, folder, "Customer"))


def new_orders_job(spark, folder):
    """Resolved orders not yet in the warehouse."""
    return facts.new_orders(resolve_parties_job(spark, folder), dw(spark, folder, "Order"))


def resolve_line_keys_job(spark, folder):
    """Extracted lines with order and product ids."""
    lines = edi.lines_of(shared_parsed(spark, folder))
    return facts.resolve_line_keys(lines, dw(spark, folder, "Order"), dw(spark, folder, "Product"))


def new_order_lines_job(spark, folder):
    """Resolved lines whose (order, line) key is not yet loaded."""
    return facts.new_order_lines(resolve_line_keys_job(spark, folder), dw(spark, folder, "OrderLine"))


def assign_order_ids_job(spark, folder):
    """Ids for new order numbers after the current maximum."""
    numbers = new_orders_job(spark, folder).select("ExternalOrderNo").distinct()
    start = int(dw(spark, folder, "Order").agg(F.max("OrderID")).first()[0] or 0)
    return assign_keys(numbers, ["ExternalOrderNo"], "OrderID", start).select("ExternalOrderNo", "OrderID")


def assign_customer_ids_job(spark, folder):
    """Ids for party codes not yet in the customer dimension."""
    target = dw(spark, folder, "Customer")
    codes = edi.party_master_of(shared_parsed(spark, folder)).select("CustomerCode")
    new = codes.join(target.select("CustomerCode"), "CustomerCode", "left_anti")
    start = int(target.agg(F.max("CustomerID")).first()[0] or 0)
    return assign_keys(new, ["CustomerCode"], "CustomerID", start).select("CustomerCode", "CustomerID")


def merge_customer_names_job(spark, folder, as_of=AS_OF):
    """The customer dimension after merging the parsed party names."""
    staged = edi.party_master_of(shared_parsed(spark, folder))
    return dimensions.merge_customer_names(dw(spark, folder, "Customer"), staged, utc(as_of))


def merge_product_names_job(spark, folder, as_of=AS_OF):
    """The product dimension after merging the parsed product names."""
    staged = edi.product_master_of(shared_parsed(spark, folder))
    return dimensions.merge_product_names(dw(spark, folder, "Product"), staged, utc(as_of))


def append_dimensions_job(spark, folder, as_of=AS_OF):
    """Append the conformed master feeds to both dimensions, in one commit; returns the customer dimension."""
    as_of = utc(as_of)
    wh = seeded_warehouse(spark, folder)
    party = conform.conform_types(read_table(spark, folder, "party_master"), schemas.STG_CUSTOMER, flag=False)
    product = conform.conform_types(read_table(spark, folder, "product_master"), schemas.STG_PRODUCT, flag=False)
    customers = dimensions.append_members(wh.read("Customer"), party, schemas.CUSTOMER, as_of)
    products = dimensions.append_members(wh.read("Product"), product, schemas.PRODUCT, as_of)
    wh.commit([("Customer", "replace", wh.stage("Customer", customers)), ("Product", "replace", wh.stage("Product", products))])
    return wh.read("Customer")


def master_feeds_to_dimensions_job(spark, folder, as_of=AS_OF):
    """Bring both dimensions up to date from the master feeds; all members afterwards."""
    wh = seeded_warehouse(spark, folder)
    flat_flow.refresh_dimensions(wh, read_table(spark, folder, "party_master"), read_table(spark, folder, "product_master"), utc(as_of))
    parts = [
        wh.read(name).withColumnsRenamed({f"{name}ID": "id", code: "code", f"{name}Name": "name"}).withColumn("kind", F.lit(name.lower()))
        for name, code in (("Customer", "CustomerCode"), ("Product", "SKU"))
    ]
    return parts[0].unionByName(parts[1], allowMissingColumns=True).select(
        "kind", "id", "code", "name", "City", "Country", "UoM", "ListPrice", "CreatedAt", "UpdatedAt"
    )


def customer_upsert_batch_job(spark, folder, as_of=AS_OF):
    """Apply the customer upsert log as one audited run; returns the dimension afterwards."""
    as_of = utc(as_of)
    wh = seeded_warehouse(spark, folder)
    calls = read_table(spark, folder, "customer_upserts")

    def work(run):
        staged = wh.stage("Customer", dimensions.upsert_customers(wh.read("Customer"), calls, as_of))
        wh.commit([("Customer", "replace", staged), run.success_entry()])

    audited(wh, as_of, schemas.MESSAGE_CUSTOMER, work)
    return wh.read("Customer")


def product_upsert_batch_job(spark, folder, as_of=AS_OF):
    """Apply the product upsert log as one audited run; returns the dimension afterwards."""
    as_of = utc(as_of)
    wh = seeded_warehouse(spark, folder)
    calls = read_table(spark, folder, "product_upserts")

    def work(run):
        staged = wh.stage("Product", dimensions.upsert_products(wh.read("Product"), calls, as_of))
        wh.commit([("Product", "replace", staged), run.success_entry()])

    audited(wh, as_of, schemas.MESSAGE_PRODUCT, work)
    return wh.read("Product")


# -- warehouse loads -----------------------------------------------------


def warehouse_load_incremental_job(spark, folder, as_of=AS_OF):
    """Strict incremental load of the flat batch; the fact view afterwards."""
    wh = seeded_warehouse(spark, folder)
    return flat_flow.flat_load_incremental(wh, flat_texts(spark, folder), utc(as_of)).facts


def warehouse_load_append_only_job(spark, folder, as_of=AS_OF):
    """Append-only load of the flat batch; the fact view afterwards."""
    wh = seeded_warehouse(spark, folder)
    return flat_flow.flat_load_append_only(wh, flat_texts(spark, folder), utc(as_of))


def flat_to_warehouse_quarantine_job(spark, folder, as_of=AS_OF):
    """Quarantining load of the flat batch; the set-aside rows with reasons."""
    wh = seeded_warehouse(spark, folder)
    set_aside, _ = flat_flow.flat_quarantine(wh, flat_texts(spark, folder), utc(as_of))
    return set_aside


def flat_to_warehouse_facts_job(spark, folder, as_of=AS_OF):
    """Quarantining load of the flat batch; the fact view afterwards."""
    wh = seeded_warehouse(spark, folder)
    return flat_flow.flat_quarantine(wh, flat_texts(spark, folder), utc(as_of))[1].facts


def edi_to_warehouse_clean_job(spark, folder, as_of=AS_OF):
    """Strict EDI load of the files that pass validation; the fact view afterwards."""
    wh = seeded_warehouse(spark, folder)
    return edi_flow.edi_to_warehouse(wh, edi_flow.passing_messages(read_messages(spark, folder)), utc(as_of)).facts


def edi_to_warehouse_append_only_job(spark, folder, as_of=AS_OF):
    """First load of a new warehouse from the EDI files that pass validation; the fact view afterwards."""
    wh = Warehouse(spark, work_dir(spark, "warehouse"), new=True)
    return edi_flow.edi_to_warehouse_append_only(wh, edi_flow.passing_messages(read_messages(spark, folder)), utc(as_of))


def edi_order_responses_job(spark, folder, as_of=AS_OF):
    """Quarantining load of the EDI files; the response message to each file: accepted, changed or rejected."""
    wh = seeded_warehouse(spark, folder)
    return answer_orders(wh, read_messages(spark, folder), utc(as_of), f"{work_dir(spark, 'responses')}/messages")


def bi_views_after_load_job(spark, folder, as_of=AS_OF):
    """The three views joined by a session that opened the warehouse before a quarantining load and took no part in it."""
    wh = seeded_warehouse(spark, folder)
    publish_views(wh)
    reader = spark.newSession()
    open_warehouse(reader, wh.root)
    edi_flow.edi_to_warehouse_quarantine(wh, read_messages(spark, folder), utc(as_of))
    return reports.sales_with_names(*(reader.table(view) for view in ("vFactSales", "vDimCustomer", "vDimProduct")))


def monthly_summary_kept_current_job(spark, folder, as_of=AS_OF):
    """Monthly sales and active buyers, summarised before a quarantining load and kept current by it."""
    wh = seeded_warehouse(spark, folder)
    start_monthly_summary(wh)
    edi_flow.edi_to_warehouse_quarantine(wh, read_messages(spark, folder), utc(as_of))
    return summary.merged(wh.read("MonthlySales"))


def edi_to_warehouse_job(spark, folder, as_of=AS_OF):
    """Strict EDI load with placeholder masters; the fact view afterwards."""
    wh = seeded_warehouse(spark, folder)
    return edi_flow.edi_to_warehouse(wh, read_messages(spark, folder), utc(as_of)).facts


def edi_to_warehouse_parsed_masters_job(spark, folder, as_of=AS_OF):
    """Strict EDI load with the parsed masters; the fact view afterwards."""
    wh = seeded_warehouse(spark, folder)
    return edi_flow.edi_to_warehouse(wh, read_messages(spark, folder), utc(as_of), masters=edi_flow.PARSED).facts


def edi_to_warehouse_given_masters_job(spark, folder, as_of=AS_OF):
    """Strict EDI load with the master feeds; the fact view afterwards."""
    wh = seeded_warehouse(spark, folder)
    given = (read_table(spark, folder, "party_master"), read_table(spark, folder, "product_master"))
    return edi_flow.edi_to_warehouse(wh, read_messages(spark, folder), utc(as_of), masters="given", given=given).facts


def edi_to_warehouse_quarantine_job(spark, folder, as_of=AS_OF):
    """Quarantining EDI load; the set-aside orders with reasons."""
    wh = seeded_warehouse(spark, folder)
    result = edi_flow.edi_to_warehouse_quarantine(wh, read_messages(spark, folder), utc(as_of))
    return wh.read("Quarantine").where(F.col("RunID") == result.run_id).select(
        F.col("key").alias("ExternalOrderNo"), "reason", "files"
    )


def load_reconciliation_job(spark, folder):
    """Extracted lines per status under the quarantining load."""
    before = {t: dw(spark, folder, t) for t in ("Order", "OrderLine")}
    return edi_flow.line_reconciliation(before, read_messages(spark, folder))


def _table_counts(wh: Warehouse) -> dict[str, int]:
    counts = {t: wh.read(t).count() for t in ("Customer", "Product", "Order", "OrderLine")}
    counts["ETLRun"] = wh.read("RunEvent").select("RunID").distinct().count()
    return counts


def warehouse_reload_same_batch_job(spark, folder, first=AS_OF, second=AS_OF + dt.timedelta(days=1)):
    """Run the quarantining load twice; rows each table gained in the second run."""
    wh = seeded_warehouse(spark, folder)
    messages = read_messages(spark, folder)
    edi_flow.edi_to_warehouse_quarantine(wh, messages, utc(first))
    before = _table_counts(wh)
    edi_flow.edi_to_warehouse_quarantine(wh, messages, utc(second))
    after = _table_counts(wh)
    rows = [(t, after[t] - before[t]) for t in ("Customer", "Product", "Order", "OrderLine", "ETLRun")]
    return spark.createDataFrame(rows, "table string, added bigint")


def load_restart_after_stop_job(spark, folder, as_of=AS_OF, stop_after: str = "orders"):
    """Stop the quarantining load after ``stop_after`` was written, rerun it; the fact view afterwards."""
    wh = seeded_warehouse(spark, folder)
    messages = read_messages(spark, folder)
    try:
        edi_flow.edi_to_warehouse_quarantine(wh, messages, utc(as_of), interrupt_after=stop_after)
    except LoadInterrupted:
        pass
    return edi_flow.edi_to_warehouse_quarantine(wh, messages, utc(as_of)).facts


# -- audit ---------------------------------------------------------------


def etl_run_log_job(spark, folder):
    """The audit log, one row per run, from the run events."""
    return run_audit(read_table(spark, folder, "etl_run_events"))


def etl_run_log_stream_job(spark, folder, files_per_trigger: int | None = None):
    """Stream the run events into the audit log until all are taken; the log afterwards."""
    wh = Warehouse(spark, work_dir(spark, "runlog"), new=True)
    q = run_log_stream.start_run_log_stream(
        spark, folder, wh, f"{wh.root}/_checkpoint", files_per_trigger, glob="etl_run_events.parquet"
    )
    q.awaitTermination()
    return run_log_stream.read_log(wh)


def edi_stream_headers_job(spark, folder, files_per_trigger: int | None = None):
    """Stream the received files through extraction; the staged headers afterwards."""
    return edi_stream.streamed_headers(_streamed(spark, folder, files_per_trigger))


def edi_stream_extract_job(spark, folder, files_per_trigger: int | None = None):
    """Stream the received files through extraction; the staged lines afterwards."""
    return edi_stream.streamed_lines(_streamed(spark, folder, files_per_trigger))


def _streamed(spark, folder, files_per_trigger) -> Warehouse:
    wh = Warehouse(spark, work_dir(spark, "edistream"), new=True)
    q = edi_stream.start_edi_stream(
        spark, folder, wh, f"{wh.root}/_checkpoint", files_per_trigger, glob="edi_messages.parquet"
    )
    q.awaitTermination()
    return wh


def lines_by_code(wh: Warehouse) -> DataFrame:
    return reports.lines_by_code(*(wh.read(table) for table in ("Order", "OrderLine", "Customer", "Product")))


def edi_stream_to_warehouse_job(spark, folder, files_per_trigger: int | None = None, as_of=AS_OF):
    """Stream the received files into the warehouse; every order line afterwards, by business key."""
    wh = seeded_warehouse(spark, folder)
    warehouse_stream.start_warehouse_stream(
        spark, folder, wh, f"{wh.root}/_stream", files_per_trigger, glob="edi_messages.parquet", as_of=as_of).awaitTermination()
    return lines_by_code(wh)


# -- views and reports over the loaded warehouse ------------------------


def dim_customer_job(spark, folder):
    """The customer dimension view, registered as vDimCustomer."""
    view = facts.dim_customer(dw(spark, folder, "Customer"))
    view.createOrReplaceTempView("vDimCustomer")
    return view


def dim_product_job(spark, folder):
    """The product dimension view, registered as vDimProduct."""
    view = facts.dim_product(dw(spark, folder, "Product"))
    view.createOrReplaceTempView("vDimProduct")
    return view


def fact_sales_job(spark, folder):
    """The line-grain sales fact view, registered as vFactSales."""
    view = facts_view(spark, folder)
    view.createOrReplaceTempView("vFactSales")
    return view


def order_line_net_amount_job(spark, folder):
    """Net amount of every loaded order line."""
    return facts.order_line_net_amount(dw(spark, folder, "OrderLine"))


def orders_without_lines_job(spark, folder):
    """Loaded orders without lines."""
    return facts.orders_without_lines(dw(spark, folder, "Order"), dw(spark, folder, "OrderLine"))


def check_foreign_keys_job(spark, folder):
    """Warehouse references that point at no parent row."""
    customers, products = dw(spark, folder, "Customer"), dw(spark, folder, "Product")
    orders, lines = dw(spark, folder, "Order"), dw(spark, folder, "OrderLine")
    parts = [
        checks.check_foreign_key(orders, customers, "BuyerID", "CustomerID", "OrderID", "buyer"),
        checks.check_foreign_key(orders, customers, "SupplierID", "CustomerID", "OrderID", "supplier"),
        checks.check_foreign_key(lines, orders, "OrderID", "OrderID", "OrderLineID", "order"),
        checks.check_foreign_key(lines, products, "ProductID", "ProductID", "OrderLineID", "product"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def net_sales_by_buyer_job(spark, folder):
    """Net sales per buyer."""
    return reports.net_sales_by_buyer(facts_view(spark, folder), dw(spark, folder, "Customer"))


def net_sales_by_supplier_job(spark, folder):
    """Net sales per supplier."""
    return reports.net_sales_by_supplier(facts_view(spark, folder), dw(spark, folder, "Customer"))


def net_sales_by_buyer_supplier_job(spark, folder):
    """Net sales per buyer and supplier pair."""
    return reports.net_sales_by_buyer_supplier(facts_view(spark, folder), dw(spark, folder, "Customer"))


def net_sales_by_product_job(spark, folder):
    """Quantity and net sales per product."""
    return reports.net_sales_by_product(facts_view(spark, folder), dw(spark, folder, "Product"))


def top_products_by_net_sales_job(spark, folder, k: int = 10):
    """The ``k`` products with the highest net sales."""
    return reports.top_products_by_net_sales(facts_view(spark, folder), dw(spark, folder, "Product"), k)


def monthly_net_sales_job(spark, folder):
    """Net sales per month of order date and currency."""
    return reports.monthly_net_sales(dw(spark, folder, "Order"), dw(spark, folder, "OrderLine"))


def buyer_retention_by_cohort_job(spark, folder):
    """Buyers who order again, by month of their first order."""
    return reports.buyer_retention_by_cohort(dw(spark, folder, "Order"))


def products_ordered_together_job(spark, folder):
    """Pairs of products with common orders."""
    return reports.products_ordered_together(facts_view(spark, folder), dw(spark, folder, "Product"))


def order_totals_job(spark, folder):
    """Line count, quantity and net amount per order with lines."""
    return reports.order_totals(facts_view(spark, folder), dw(spark, folder, "Order"))


def approx_distinct_buyers_by_month_job(spark, folder):
    """Orders and estimated distinct buyers per month."""
    return reports.approx_distinct_buyers_by_month(dw(spark, folder, "Order"))


def approx_net_amount_quantiles_job(spark, folder):
    """Approximate p50, p90 and p99 of line net amount per month."""
    return reports.approx_net_amount_quantiles(facts_view(spark, folder))



def product_abc_classes_job(spark, folder):
    """Products by their share of net sales, in classes A, B and C."""
    return stock.product_abc_classes(dw(spark, folder, "Product"), facts_view(spark, folder))


def product_demand_forecast_job(spark, folder):
    """Monthly demand of each product: the last three months against their forecast, and the next three."""
    return stock.product_demand_forecast(facts_view(spark, folder))


def customer_history_job(spark, folder):
    """Each customer's name, city and country over time, written as a table."""
    made = history.customer_history(dw(spark, folder, "Customer"), read_table(spark, folder, "customer_upserts"))
    return cut(made, "customer-history")


def orders_with_buyer_as_ordered_job(spark, folder):
    """Every order with its buyer's attributes as of the order date."""
    tables = (dw(spark, folder, table) for table in ("Order", "OrderLine", "Customer"))
    return history.orders_with_buyer_as_ordered(*tables, customer_history_job(spark, folder))
