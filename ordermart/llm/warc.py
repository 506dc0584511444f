"""Web archives (WARC 1.1): writing pages with segmented records and revisits, and reading payloads back."""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import io
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CRLF = b"\r\n"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
RECORDS = "record_id string, type string, target_uri string, refers_to string, payload_bytes long, payload_digest string, payload binary, problem string"
_SEGMENT = "origin string, segment int, total long, headers string, block binary"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes, size: int) -> bytes:
    """The payload in chunked transfer framing."""
    parts = [payload[i : i + size] for i in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload inside chunked transfer framing."""
    parts, at = [], 0
    while True:
        line = body.index(CRLF, at)
        n = int(body[at:line].split(b";")[0], 16)
        if not n:
            return b"".join(parts)
        if body[line + 2 + n : line + 4 + n] != CRLF:
            raise ValueError("a chunk does not have its stated length")
        parts.append(body[line + 2 : line + 2 + n])
        at = line + 4 + n


def _record(fields: dict[str, object], block: bytes) -> bytes:
    lines = [b"WARC/1.1", *(f"{k}: {v}".encode() for k, v in fields.items()), b"Content-Length: %d" % len(block)]
    return CRLF.join(lines) + CRLF + CRLF + block


def revisits(pages: DataFrame, least: int) -> DataFrame:
    """(id, sha1, refers_to) of pages whose payload another page with a larger id has, for payloads of ``least`` bytes or more."""
    ids = pages.where(F.octet_length("html") >= least).select("id", "sha1")
    original = ids.groupBy("sha1").agg(F.max("id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return ids.join(original, "sha1").where(~F.col("id").eqNullSafe(F.col("refers_to"))).select("id", "sha1", "refers_to").distinct()


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   revisit_from: int = 0, max_block: int = 1 << 14, chunk: int = 1 << 12, written_at: dt.datetime | None = None) -> None:
    """Write a record for each row as compressed archives to the new folder ``path``.

    Of pages with equal payloads of ``revisit_from`` bytes or more, the one with the
    largest id is a response and the others revisit it. Longer blocks than
    ``max_block`` go on in continuation records. A NULL payload is empty; a NULL id
    is the smallest. Rows repeated exactly make equal records.
    """
    html = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"), html.alias("html"), F.sha1(html.cast("binary")).alias("sha1"))
    other = revisits(rows, revisit_from).select(F.col("id").alias("of"), F.col("sha1").alias("of_sha1"), "refers_to")
    joined = rows.join(other, F.col("id").eqNullSafe(F.col("of")) & (F.col("sha1") == F.col("of_sha1")), "left")
    date = (written_at or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def name(page: int | None, sha1: str) -> str:
        return f"<urn:page:{'' if page is None else page}:{sha1}>"

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for page, url, payload, sha1, refers_to, again in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                own = {"WARC-Record-ID": name(page, sha1), "WARC-Date": date}
                fields = own | {"WARC-Target-URI": " ".join((url or "").split()), "Content-Type": "application/http; msgtype=response",
                                "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(sha1)).decode()}
                if again:
                    out.append(_record({"WARC-Type": "revisit"} | fields | {
                        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                        "WARC-Refers-To": name(refers_to, sha1)}, _HTTP + b"Content-Length: %d\r\n\r\n" % len(payload)))
                    continue
                block = _HTTP + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload, chunk)
                if len(block) <= max_block:
                    out.append(_record({"WARC-Type": "response"} | fields, block))
                    continue
                for k, at in enumerate(range(0, len(block), max_block), 1):
                    first = {"WARC-Type": "response"} | fields
                    more = {"WARC-Type": "continuation"} | own | {"WARC-Record-ID": f"{own['WARC-Record-ID'][:-1]}:{k}>", "WARC-Segment-Origin-ID": own["WARC-Record-ID"]}
                    last = {"WARC-Segment-Total-Length": len(block)} if at + max_block >= len(block) else {}
                    out.append(_record((first if k == 1 else more) | {"WARC-Segment-Number": k} | last, block[at : at + max_block]))
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["record"])

    (joined.select("id", "url", F.col("html").cast("binary"), "sha1", "refers_to", F.col("of_sha1").isNotNull()).mapInArrow(records, "record binary")
     .select(F.col("record").cast("string")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", 20_000).text(path))


def _fields(lines: list[bytes]) -> dict[str, str]:
    return {k.decode().lower(): v.strip().decode() for k, _, v in (line.partition(b":") for line in lines if line)}


def _archive_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    while line := stream.readline():
        if line.strip():
            if not line.startswith(b"WARC/"):
                raise ValueError(f"Not the start of a WARC record: {line[:40]!r}")
            lines = []
            while (line := stream.readline()).strip():
                lines.append(line)
            fields = _fields(lines)
            block = stream.read(n := int(fields["content-length"]))
            if len(block) < n:
                raise ValueError(f"The archive ends within record {fields['warc-record-id']}")
            yield fields, block


def _payload(fields: dict[str, str], block: bytes, keep: bool) -> tuple:
    """The row for a whole record."""
    head, _, body = block.partition(CRLF + CRLF)
    http, problem = _fields(head.split(CRLF)[1:]), None
    stated = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    if fields["warc-type"] == "revisit":
        body, size, found = None, int(http.get("content-length", 0)), stated
    else:
        if http.get("transfer-encoding", "").lower() == "chunked":
            body = unchunked(body)
        size, found = len(body), digest(body)
        problem = None if found == stated or not stated else "payload differs from its digest"
    return (fields["warc-record-id"], fields["warc-type"], fields.get("warc-target-uri"), fields.get("warc-refers-to"), size, found, body if keep else None, problem)


def _rows(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    fields = [f.split() for f in schema.split(", ")]
    columns = list(zip(*rows, strict=True)) or [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields, strict=True)], names=[f for f, _ in fields])


def reassembled(segments: list[dict], keep: bool) -> list[tuple]:
    """The records whose first and continuation segments are given, in any order; several if a record was written several times."""
    by_number = defaultdict(list)
    for s in segments:
        by_number[s["segment"]].append(s)
    first = by_number.get(1, [])
    numbers = sorted(by_number)
    block = b"".join(by_number[k][0]["block"] for k in numbers)
    total = by_number[numbers[-1]][0]["total"]
    if not first or numbers != list(range(1, len(numbers) + 1)) or total != len(block):
        return [(segments[0]["origin"], "response", None, None, None, None, None, "segments are missing")]
    return [_payload(_fields(s["headers"].encode().split(CRLF)), block, keep) for s in first]


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """A row for each response and revisit record below ``path``, continuation records joined to their origin.

    Segments are grouped by their origin, put in order and checked against the
    total length; chunked transfer framing is decoded. ``problem`` says why a
    payload is missing or wrong. ``payloads=False`` leaves the payload NULL.
    Archives are read record by record, but each compressed file is one row, so
    keep files below 1 GB.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")

    def parse(segmented: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for content in batch.column(0):
                    rows, size = [], 0
                    for fields, block in _archive_records(gzip.open(io.BytesIO(content.as_buffer()))):
                        if ("warc-segment-number" in fields) != segmented:
                            continue
                        if segmented:
                            total = fields.get("warc-segment-total-length")
                            headers = "\r\n".join(f"{k}: {v}" for k, v in fields.items())
                            rows.append((fields.get("warc-segment-origin-id", fields["warc-record-id"]), int(fields["warc-segment-number"]), total and int(total), headers, block))
                        elif fields["warc-type"] in ("response", "revisit"):
                            rows.append(_payload(fields, block, payloads))
                        size += len(block)
                        if size > 8 << 20:
                            yield _rows(rows, _SEGMENT if segmented else RECORDS)
                            rows, size = [], 0
                    yield _rows(rows, _SEGMENT if segmented else RECORDS)
        return run

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segments in batch.column(0):
                yield _rows(reassembled(segments.as_py(), payloads), RECORDS)

    whole = files.mapInArrow(parse(False), RECORDS)
    segments = files.mapInArrow(parse(True), _SEGMENT).groupBy("origin").agg(F.collect_list(F.struct("*")).alias("segments"))
    return whole.unionByName(segments.select("segments").mapInArrow(join, RECORDS))


def page_of(record_id: Column) -> Column:
    """The page id in a record id that ``write_archives`` made."""
    return F.nullif(F.split_part(record_id, F.lit(":"), F.lit(3)), F.lit("")).cast("long")
