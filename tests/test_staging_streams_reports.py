import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from ordermart import jobs, schemas
from ordermart.operators import audit, checks, conform, facts, monitoring
from ordermart.operators.edi import lines_of, parse_messages
from ordermart.sources.csv import staging_csv_read, staging_csv_write
from ordermart.sources.warehouse import Warehouse
from ordermart.streaming import run_log_stream
from samples import order


def test_conform_flat_lines_flags_each_failed_conversion(spark):
    raw = spark.createDataFrame(
        [("PO1", "1", "S", "2", "9.99"), ("PO1", "1O", "S", "2,5", "n/a"), ("", "", "", "", ""), ("PO2", "+3", "s ", "1.23456", "-0.5")],
        "ExternalOrderNo string, LineNo string, SKU string, Quantity string, UnitPrice string",
    )
    got = [tuple(r) for r in conform.conform_types(raw, schemas.STG_ORDER_LINE).collect()]
    assert got == [
        ("PO1", 1, "S", Decimal("2.0000"), Decimal("9.9900"), []),
        ("PO1", None, "S", None, None, ["LineNo", "Quantity", "UnitPrice"]),
        (None, None, None, None, None, []),
        ("PO2", 3, "s ", None, Decimal("-0.5000"), ["Quantity"]),
    ]


def test_conform_flat_headers_dates(spark):
    raw = spark.createDataFrame(
        [("A", "2025-02-28", "B", "", "eur"), ("B", "2025-02-31", "B", "S", ""), ("C", "05/01/2026", "B", "S", "EUR")],
        "ExternalOrderNo string, OrderDate string, BuyerCode string, SupplierCode string, Currency string",
    )
    got = [tuple(r) for r in conform.conform_types(raw, schemas.STG_ORDER_HEADER).collect()]
    assert got == [
        ("A", dt.date(2025, 2, 28), "B", None, "eur", []),
        ("B", None, "B", "S", None, ["OrderDate"]),
        ("C", None, "B", "S", "EUR", ["OrderDate"]),
    ]


def test_apply_defaults_only_fills_absent_columns(spark):
    df = spark.createDataFrame([("A", None)], "ExternalOrderNo string, Currency string")
    out = conform.apply_defaults(df, ["Currency", "Status", "CreatedAt"], dt.datetime(2025, 1, 1)).first()
    assert (out.Currency, out.Status, out.CreatedAt) == (None, "RECEIVED", dt.datetime(2025, 1, 1))


def test_csv_round_trip_binds_by_name_and_keeps_text(spark, scratch):
    # made-up line values with quotes, commas, newlines and blanks
    rows = [("PO,1", "1", 'say "hi"', " 2 ", ""), ("PO2", "2", "multi\nline", "", "3.5")]
    df = spark.createDataFrame(rows, "ExternalOrderNo string, LineNo string, SKU string, Quantity string, UnitPrice string")
    path = f"{scratch}/OrderLine.csv"
    shuffled = ["UnitPrice", "SKU", "LineNo", "ExternalOrderNo", "Quantity"]
    assert staging_csv_write(df, path, shuffled) == 2
    back = staging_csv_read(spark, path, schemas.STG_ORDER_LINE.names)
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)
    assert staging_csv_read(spark, f"{scratch}/missing.csv", schemas.STG_ORDER_LINE.names).count() == 0
    header_only = f"{scratch}/header_only.csv"
    os.makedirs(header_only)
    with open(f"{header_only}/part-0.csv", "w") as fh:
        fh.write("ExternalOrderNo,LineNo,SKU,Quantity,UnitPrice\n")
    empty = staging_csv_read(spark, header_only, schemas.STG_ORDER_LINE.names)
    assert empty.count() == 0 and empty.columns == schemas.STG_ORDER_LINE.names


def write_messages(spark, folder, bodies):
    rows = [(f"f{i}.edi", b.encode(), dt.datetime(2025, 1, 1)) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, "file string, content binary, received_at timestamp")
    for i in range(0, len(rows), 2):
        spark.createDataFrame(rows[i:i + 2], df.schema).coalesce(1).write.mode("append").parquet(folder)


def test_run_log_stream_equals_batch_log(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.01"
    wh = Warehouse(spark, f"{scratch}/wh", new=True)
    run_log_stream.start_run_log_stream(
        spark, folder, wh, f"{scratch}/ck", glob="etl_run_events.parquet"
    ).awaitTermination()
    streamed = sorted(tuple(r) for r in run_log_stream.read_log(wh).collect())
    batch = sorted(tuple(r) for r in audit.run_audit(spark.read.parquet(f"{folder}/etl_run_events.parquet")).collect())
    assert streamed == batch


def test_run_log_tie_goes_to_failed_and_unfinished_stays_started(spark):
    t = dt.datetime(2025, 1, 1)
    ev = spark.createDataFrame(
        [(1, t, "STARTED", None), (1, t, "SUCCESS", "ok"), (1, t, "FAILED", "boom"), (1, t, "FAILED", "boom"),
         (2, t, "STARTED", None)],
        schemas.RUN_EVENT.schema,
    )
    got = sorted(tuple(r) for r in audit.run_audit(ev).collect())
    assert got == [(1, t, t, "FAILED", "boom"), (2, t, None, "STARTED", None)]


def duck(folder, tables):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def normalise(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


DW = ("dw_customer", "dw_product", "dw_order", "dw_order_line")

ORACLES = [
    ("order_line_net_amount", facts.ORDER_LINE_NET_AMOUNT_SQL, jobs.order_line_net_amount_job),
    ("orders_without_lines", facts.ORDERS_WITHOUT_LINES_SQL, jobs.orders_without_lines_job),
    ("dim_customer", facts.DIM_CUSTOMER_SQL, jobs.dim_customer_job),
    ("dim_product", facts.DIM_PRODUCT_SQL, jobs.dim_product_job),
    ("check_foreign_keys", checks.CHECK_FOREIGN_KEYS_SQL, jobs.check_foreign_keys_job),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,job", ORACLES, ids=[o[0] for o in ORACLES])
def test_reports_match_duckdb(spark, data_dir, scale, name, sql, job):
    folder = _folder(data_dir, scale)
    want = sorted((tuple(normalise(v) for v in r) for r in duck(folder, DW).execute(sql).fetchall()), key=repr)
    got = sorted((tuple(normalise(v) for v in r) for r in job(spark, folder).collect()), key=repr)
    assert got == want


def _folder(data_dir, scale):
    return f"{data_dir.rstrip('/')}/{scale}"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_flat_and_audit_reports_match_duckdb(spark, data_dir, scale):
    folder = _folder(data_dir, scale)
    con = duck(folder, ("flat_order_headers", "flat_order_lines", "party_master", "etl_run_events"))
    pairs = [
        (monitoring.ORPHAN_FLAT_LINES_SQL, jobs.orphan_flat_lines_job),
        (monitoring.STAGED_COUNTS_SQL, jobs.staged_counts_job),
        (conform.CONFORM_PARTY_MASTER_SQL, jobs.conform_party_master_job),
        (audit.ETL_RUN_LOG_SQL, jobs.etl_run_log_job),
    ]
    for sql, job in pairs:
        want = sorted((tuple(normalise(v) for v in r) for r in con.execute(sql).fetchall()), key=repr)
        got = sorted((tuple(normalise(v) for v in r) for r in job(spark, folder).collect()), key=repr)
        assert got == want, job.__name__


def test_approximate_reports_stay_within_their_bounds(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    est = {r.month: (r.orders, r.buyers_estimate) for r in jobs.approx_distinct_buyers_by_month_job(spark, folder).collect()}
    exact = {r.month: (r.o, r.b) for r in spark.read.parquet(f"{folder}/dw_order.parquet").groupBy(
        F.trunc("OrderDate", "month").alias("month")).agg(F.count(F.lit(1)).alias("o"), F.count_distinct("BuyerID").alias("b")).collect()}
    assert est.keys() == exact.keys()
    for m, (orders, b) in exact.items():
        assert est[m][0] == orders and abs(est[m][1] - b) <= 0.05 * b
    fact = jobs.fact_sales_job(spark, folder).withColumn("month", F.trunc("OrderDate", "month"))
    by_month = {}
    for r in fact.select("month", "NetAmount").collect():
        by_month.setdefault(r.month, []).append(r.NetAmount)
    for r in jobs.approx_net_amount_quantiles_job(spark, folder).collect():
        values = sorted(by_month[r.month])
        n = len(values)
        assert r.lines == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            slack = max(1, int(0.01 * n))
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            assert any(abs(p - target) <= slack for p in positions)


def test_no_python_udfs_in_report_plans(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    for job in (jobs.net_sales_by_buyer_job, jobs.edi_order_lines_job, jobs.segment_profile_job):
        plan = job(spark, folder)._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan

