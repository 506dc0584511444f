import datetime as dt
import random
from decimal import Decimal

import pytest

from ordermart import jobs, schemas
from ordermart.functions import utf16_prefix
from ordermart.operators import keys as key_ops
from ordermart.operators.dimensions import (
    append_members,
    merge_customer_names,
    merge_product_names,
    upsert_customers,
    upsert_products,
)
from ordermart.operators.facts import new_orders
from ordermart.operators.joins import lookup, rows_matching
from ordermart.operators.keys import assign_keys
from ordermart.session import materialize, work_dir
from ordermart.sources.warehouse import Warehouse
from pyspark.sql import functions as F

AS_OF = dt.datetime(2025, 3, 1)
OLD = dt.datetime(2024, 1, 1)


def customers(spark, rows):
    return spark.createDataFrame(rows, schemas.CUSTOMER.schema)


def products(spark, rows):
    return spark.createDataFrame(rows, schemas.PRODUCT.schema)


def by_key(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_merge_customer_names_updates_name_only_and_inserts_after_max(spark):
    target = customers(spark, [(10, "A", "Alpha", "Berlin", "DE", OLD, None), (20, "C", "Gamma", None, None, OLD, None)])
    staged = spark.createDataFrame([("A", "Alpha", "Paris", "FR"), ("B", "Beta", "Rome", "IT"), ("AA", "Ax", None, None)],
                                   schemas.STG_CUSTOMER.schema)
    out = by_key(merge_customer_names(target, staged, AS_OF), "CustomerCode")
    assert out["A"] == {"CustomerID": 10, "CustomerCode": "A", "CustomerName": "Alpha", "City": "Berlin", "Country": "DE",
                        "CreatedAt": OLD, "UpdatedAt": AS_OF}
    assert out["C"]["UpdatedAt"] is None
    assert (out["AA"]["CustomerID"], out["B"]["CustomerID"]) == (21, 22)
    assert (out["B"]["City"], out["B"]["CreatedAt"], out["B"]["UpdatedAt"]) == (None, AS_OF, None)


def test_merge_fails_on_a_code_staged_twice(spark):
    target = customers(spark, [])
    staged = spark.createDataFrame([("A", "x", None, None), ("A", "y", None, None)], schemas.STG_CUSTOMER.schema)
    with pytest.raises(ValueError, match="twice"):
        merge_customer_names(target, staged, AS_OF)


def test_merge_product_names_inserts_ea_and_null_price(spark):
    target = products(spark, [(5, "S1", "Old", "KG", Decimal("1.5"), OLD, None)])
    staged = spark.createDataFrame([("S1", "New", "PC", Decimal("9")), ("S2", "Two", "PC", Decimal("9"))],
                                   schemas.STG_PRODUCT.schema)
    out = by_key(merge_product_names(target, staged, AS_OF), "SKU")
    assert (out["S1"]["ProductName"], out["S1"]["UoM"], out["S1"]["ListPrice"]) == ("New", "KG", Decimal("1.5000"))
    assert (out["S2"]["ProductID"], out["S2"]["UoM"], out["S2"]["ListPrice"]) == (6, "EA", None)


def sequential_customers(target_rows, calls):
    """Brute force: apply each call in CallID order, as the single-call procedure would."""
    dim = {r[1]: list(r) for r in target_rows}
    next_id = max([r[0] for r in target_rows], default=0)
    touched = {}
    for call_id, code, name, city, country in sorted(calls):
        name, city, country = name[:200] if name else name, city[:100] if city else city, country[:2] if country else country
        if code in dim:
            row = dim[code]
            row[2], row[3], row[4], row[6] = name, city, country, AS_OF
        else:
            dim[code] = [None, code, name, city, country, AS_OF, None]
            touched[code] = 0
        if code in touched:
            touched[code] += 1
    for code in sorted(touched):
        next_id += 1
        dim[code][0] = next_id
        dim[code][6] = AS_OF if touched[code] >= 2 else None
    return {k: tuple(v) for k, v in dim.items()}


def test_customer_upserts_equal_calls_applied_in_order(spark):
    rng = random.Random(7)
    target_rows = [(i * 10, f"C{i}", f"Name {i}", "Town", "DE", OLD, None) for i in range(1, 6)]
    calls = []
    for call_id in rng.sample(range(1, 500), 60):
        code = rng.choice([f"C{i}" for i in range(1, 9)] + ["C1"] * 5)
        city = rng.choice([None, "Oslo", "Lyon"])
        country = rng.choice([None, "NO", "FR"])
        calls.append((call_id, code, f"n{call_id}", city, country))
    calls_df = spark.createDataFrame(
        [(c[0], OLD, c[1], c[2], c[3], c[4]) for c in calls],
        "CallID bigint, CalledAt timestamp, CustomerCode string, CustomerName string, City string, Country string",
    )
    got = {r.CustomerCode: tuple(r) for r in upsert_customers(customers(spark, target_rows), calls_df, AS_OF).collect()}
    assert got == sequential_customers(target_rows, calls)


def test_product_upsert_unit_rules(spark):
    target = products(spark, [(1, "KG1", "Flour", "KG", Decimal("2"), OLD, None), (2, "KG2", "Salt", "KG", Decimal("1"), OLD, None)])
    calls = spark.createDataFrame(
        [
            (1, OLD, "KG1", "Flour", None, True, None),  # given NULL: keeps KG, price erased
            (2, OLD, "KG2", "Salt", None, False, Decimal("3")),  # omitted: back to EA
            (3, OLD, "NEW", "New one", None, True, None),  # new, given NULL: EA
            (4, OLD, "NEW", "New two", "BOX", True, Decimal("4")),
            (5, OLD, "NEW", "New three", None, True, Decimal("5")),  # NULL keeps BOX
        ],
        "CallID bigint, CalledAt timestamp, SKU string, ProductName string, UoM string, UoMGiven boolean, ListPrice decimal(18,4)",
    )
    out = by_key(upsert_products(target, calls, AS_OF), "SKU")
    assert (out["KG1"]["UoM"], out["KG1"]["ListPrice"], out["KG1"]["UpdatedAt"]) == ("KG", None, AS_OF)
    assert (out["KG2"]["UoM"], out["KG2"]["ListPrice"]) == ("EA", Decimal("3.0000"))
    assert (out["NEW"]["ProductID"], out["NEW"]["ProductName"], out["NEW"]["UoM"], out["NEW"]["UpdatedAt"]) == (
        3, "New three", "BOX", AS_OF)


def test_utf16_cut_never_splits_a_character(spark):
    # made-up names with characters outside the Basic Multilingual Plane
    df = spark.createDataFrame([("ab\U0001F600c",), ("abc",), (None,), ("\U0001F600\U0001F600",)], "s string")
    got = [r.c for r in df.select(utf16_prefix(df.s, 3).alias("c")).collect()]
    assert got == ["ab", "abc", None, "\U0001F600"]


def test_append_members_fails_on_existing_key_and_missing_unit(spark):
    target = customers(spark, [(1, "A", "Alpha", None, None, OLD, None)])
    staged = spark.createDataFrame([("A", "Again", None, None)], schemas.STG_CUSTOMER.schema)
    with pytest.raises(ValueError, match="twice"):
        append_members(target, staged, schemas.CUSTOMER, AS_OF)
    no_unit = spark.createDataFrame([("S", "Sock", None, None)], schemas.STG_PRODUCT.schema)
    with pytest.raises(ValueError, match="Required"):
        append_members(products(spark, []), no_unit, schemas.PRODUCT, AS_OF)


@pytest.mark.parametrize("small_rows", ["50000", "10"])
def test_assign_keys_equals_global_rank_whatever_the_partitioning(spark, small_rows):
    spark.conf.set("ordermart.keys.smallRows", small_rows)
    try:
        rng = random.Random(3)
        keys = list({f"K{rng.randint(0, 10**6):07d}{rng.choice(['', 'a', 'B'])}" for _ in range(500)})
        expected = {k: 101 + i for i, k in enumerate(sorted(keys, key=lambda s: s.encode()))}
        for parts in (1, 7):
            df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(parts)
            got = {r.k: r.id for r in assign_keys(df, ["k"], "id", 100).collect()}
            assert got == expected
    finally:
        spark.conf.unset("ordermart.keys.smallRows")


def test_assign_keys_on_two_columns(spark):
    df = spark.createDataFrame([(2, 1), (1, 10), (1, 2)], "o bigint, n int")
    got = sorted((r.o, r.n, r.i) for r in assign_keys(df, ["o", "n"], "i", 0).collect())
    assert got == [(1, 2, 1), (1, 10, 2), (2, 1, 3)]


def test_master_feeds_are_appended_to_both_dimensions(spark, scratch):
    tables = {
        "dw_customer": customers(spark, [(1, "A", "Alpha", None, None, OLD, None)]), "dw_product": products(spark, []),
        "dw_order": spark.createDataFrame([], schemas.WAREHOUSE["Order"].schema), "dw_order_line": spark.createDataFrame([], schemas.WAREHOUSE["OrderLine"].schema),
        "party_master": spark.createDataFrame([("B", "Beta", "Oslo", "")], schemas.STG_CUSTOMER.text_schema()),
        "product_master": spark.createDataFrame([("S", "Sock", "PR", "n/a")], schemas.STG_PRODUCT.text_schema()),
    }
    for name, df in tables.items():
        df.write.parquet(f"{scratch}/{name}.parquet")
    got = jobs.append_dimensions_job(spark, scratch, AS_OF)
    assert sorted(tuple(r) for r in got.collect()) == [(1, "A", "Alpha", None, None, OLD, None), (2, "B", "Beta", "Oslo", None, AS_OF, None)]


def scanned_rows(df):
    """Rows that the only scan of an executed plan without exchanges has read."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    assert leaves.size() == 1
    return leaves.head().metrics().apply("numOutputRows").value()


def test_a_few_keys_read_only_the_row_groups_that_can_hold_them(spark):
    wh = Warehouse(spark, work_dir(spark, "bloom"), new=True)
    # The numbers lie in no order, so the smallest and largest of a row group tell nothing.
    numbers = F.concat(F.lit("P"), F.hex(F.xxhash64("id")))
    orders = spark.range(20_000).repartition(20).select(
        F.col("id").alias("OrderID"), numbers.alias("ExternalOrderNo"), F.current_date().alias("OrderDate"), F.lit(1).alias("BuyerID"),
        F.lit(None).alias("SupplierID"), F.lit("EUR").alias("Currency"), F.lit("RECEIVED").alias("Status"), F.current_timestamp().alias("CreatedAt"))
    wh.append("Order", orders)
    batch = wh.read("Order").where("OrderID in (7, 4711)").select("ExternalOrderNo").unionByName(spark.createDataFrame([("none",)], "ExternalOrderNo string"))
    found = rows_matching(wh.read("Order"), batch, ["ExternalOrderNo"], 3)
    assert scanned_rows(found) <= 4_000
    assert sorted(r.OrderID for r in found.collect()) == [7, 4711]


def test_a_key_on_half_of_all_rows_is_spread_over_tasks(spark):
    rows = spark.range(40_000).select("id", F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 1999).cast("string").alias("SKU"))
    table = spark.range(1500).select(F.col("id").cast("string").alias("SKU"), (F.col("id") * 10).alias("ProductID"))
    # Small as they are, these rows must neither be broadcast nor gathered in fewer tasks.
    settings = {"ordermart.broadcast.maxRows": "10", "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        got = lookup(rows.repartition(8), table, "SKU", 1500)
        per_task = sorted(r["count"] for r in got.groupBy(F.spark_partition_id()).count().collect())
        assert per_task[-1] <= 2 * per_task[len(per_task) // 2]
        assert sorted(map(tuple, got.select("id", "ProductID").collect())) == sorted(map(tuple, rows.join(table, "SKU").select("id", "ProductID").collect()))
    finally:
        for name in settings:
            spark.conf.unset(name)


def test_a_first_load_is_not_compared_with_an_empty_table(spark):
    wh = Warehouse(spark, work_dir(spark, "first"), new=True)
    wh.init()
    resolved = spark.range(3).select(F.concat(F.lit("P"), "id").alias("ExternalOrderNo"))
    fresh = new_orders(resolved, wh.read("Order"), 10_000_000)
    assert "Join" not in fresh._jdf.queryExecution().optimizedPlan().toString()
    assert fresh.count() == 3


def test_rows_written_already_are_ranked_without_writing_them_again(spark, monkeypatch):
    written = materialize(spark.range(100).select(F.format_string("K%03d", "id").alias("k")).repartition(7), "given")
    names = []
    monkeypatch.setattr(key_ops, "materialize", lambda df, name, **more: names.append(name) or materialize(df, name, **more))
    spark.conf.set("ordermart.keys.smallRows", "10")
    try:
        got = {r.k: r.id for r in assign_keys(written, ["k"], "id", 0).collect()}
    finally:
        spark.conf.unset("ordermart.keys.smallRows")
    assert got == {f"K{i:03d}": i + 1 for i in range(100)} and names == ["ranked-keys"]


def test_many_rows_find_their_few_keys_in_a_large_table(spark):
    rows = spark.range(100).select("id", (F.col("id") % 3).cast("string").alias("SKU"))
    table = spark.range(50).select(F.col("id").cast("string").alias("SKU"), (F.col("id") * 10).alias("ProductID"))
    spark.conf.set("ordermart.broadcast.maxRows", "10")
    try:
        got = {(r.id, r.ProductID) for r in lookup(rows, table, "SKU", 100).collect()}
    finally:
        spark.conf.unset("ordermart.broadcast.maxRows")
    assert got == {(i, i % 3 * 10) for i in range(100)}
