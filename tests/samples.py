"""Two small ORDERS messages in the layout trading partners send, and helpers."""

from pyspark.sql import functions as F

ORDERS_1 = (
    "UNH+PO1001+ORDERS:D:96A:UN'\n"
    "BGM+220+PO1001+9'\n"
    "DTM+137:250101:102'\n"
    "NAD+BY+BY1001::9'\n"
    "NAD+SU+SU2001::9'\n"
    "LIN+1++SKU-100:IN'\n"
    "QTY+21:5'\n"
    "PRI+AAA:9.99'\n"
    "LIN+2++SKU-200:IN'\n"
    "QTY+21:2'\n"
    "PRI+AAA:19.99'\n"
    "UNT+10+PO1001'"
)

ORDERS_2 = (
    "UNH+PO1002+ORDERS:D:96A:UN'\n"
    "BGM+220+PO1002+9'\n"
    "DTM+137:250106:102'\n"
    "NAD+BY+BY1002::9'\n"
    "NAD+SU+SU2002::9'\n"
    "LIN+1++SKU-300:IN'\n"
    "QTY+21:3'\n"
    "PRI+AAA:29.99'\n"
    "UNT+7+PO1002'"
)


def texts(spark, *pairs):
    """A (file, text) frame from (file, text) pairs."""
    return spark.createDataFrame(list(pairs), "file string, text string")


def messages(spark, *pairs):
    """A received-files frame (file, content) from (file, text or bytes) pairs."""
    rows = [(f, t.encode("utf-8") if isinstance(t, str) else t) for f, t in pairs]
    return spark.createDataFrame(rows, "file string, content binary").withColumn(
        "received_at", F.lit("2025-01-10 08:00:00").cast("timestamp")
    )


def one(spark, body):
    """A single-file message frame whose text is ``body``."""
    return texts(spark, ("m.edi", body))


def order(lines="LIN+1++SKU-1:IN'QTY+21:2'PRI+AAA:3.5'", number="PO9", date="DTM+137:20250101:102'",
          buyer="NAD+BY+BY9::9'", supplier="NAD+SU+SU9::9'"):
    return f"UNH+1+ORDERS:D:96A:UN'BGM+220+{number}+9'{date}{buyer}{supplier}{lines}UNT+9+1'"
