"""Values at the edge of a rule, and runs that fail before anything is loaded."""

import datetime as dt

import pytest

from ordermart import schemas
from ordermart.functions import decimal_or_null, int_or_null, iso_date_or_null, valid_utf8_text
from ordermart.operators.checks import staging_problems
from ordermart.plans import edi_flow
from ordermart.session import work_dir
from ordermart.sources.edi import distinct_deliveries, read_edi_dir
from ordermart.sources.warehouse import Warehouse
from pyspark.sql import functions as F

AS_OF = dt.datetime(2026, 1, 1)


def test_a_final_newline_is_no_number_and_no_date(spark):
    df = spark.createDataFrame([("5\n", "2025-01-02\n"), ("5", "2025-01-02")], "n string, d string")
    got = df.select(int_or_null(F.col("n")), decimal_or_null(F.col("n")), iso_date_or_null(F.col("d"))).collect()
    assert tuple(got[0]) == (None, None, None) and None not in tuple(got[1])


def test_valid_replacement_character_stays_beside_a_bad_byte(spark):
    # Deliberately corrupted text.
    raw = "a�b\x1a1".encode() + b"\xff" + b"c"
    got = spark.createDataFrame([(bytearray(raw),)], "content binary").select(valid_utf8_text(F.col("content"))).first()[0]
    assert got == "a�b\x1a1c"


def test_empty_landing_folder_gives_no_rows(spark, tmp_path):
    assert read_edi_dir(spark, str(tmp_path)).count() == 0


def test_repeated_deliveries_count_once_and_differing_ones_stay(spark):
    rows = [("a", b"1"), ("a", b"1"), ("b", b"1"), ("b", b"2"), ("c", b"3")]
    got = distinct_deliveries(spark.createDataFrame([(f, bytearray(c)) for f, c in rows], "file string, content binary"))
    assert sorted((r.file, bytes(r.content)) for r in got.collect()) == sorted(set(rows))


def test_line_numbers_that_are_equal_as_numbers_are_duplicates(spark):
    lines = spark.createDataFrame([("P1", "1", "S", "1", "1"), ("P1", "01", "S", "1", "1"), ("P2", "1", "S", "1", "1"),
                                   ("P3", "x", "S", "1", "1"), ("P3", "x", "S", "2", "1"), ("", "1", "S", "1", "1"), ("", "1", "S", "2", "1")],
                                  "ExternalOrderNo string, LineNo string, SKU string, Quantity string, UnitPrice string")
    got = staging_problems(lines, schemas.STAGING["OrderLine"]).collect()
    assert [(r.key, r.value, r.rows) for r in got if r.rule == "duplicate"] == [("P1", "1", 2)]


def test_unreadable_date_leaves_one_failed_run(spark):
    wh = Warehouse(spark, work_dir(spark, "unreadable"), new=True)
    message = "BGM+220+P1'DTM+137:notadate:102'NAD+BY+B1'LIN+1++S1:EN'"
    df = spark.createDataFrame([("f.edi", bytearray(message.encode()))], "file string, content binary")
    with pytest.raises(Exception, match="f.edi"):
        edi_flow.edi_to_warehouse(wh, df, AS_OF)
    assert [r.Status for r in wh.read("RunEvent").orderBy("Status").collect()] == ["FAILED", "STARTED"]
    assert wh.read("Order").count() == 0
