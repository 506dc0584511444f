"""Short digests of documents that stay alike when a part of the text changes."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.repeats import partitions_of
from ordermart.llm.text import Block, blocks

BUCKETS = 256
_CODES = np.random.default_rng(3).integers(0, 1 << 16, (3, 256), dtype=np.uint32)
#: The mean difference of two unrelated quartile codes.
_UNRELATED = 1.25


def _digests(block: Block) -> np.ndarray:
    """For each text a row: the quartile code (0 to 3) of each bucket, then the code of its length."""
    n, size = len(block), np.diff(block.starts)
    data, end = block.data, np.repeat(block.starts[1:], size)
    h = _CODES[0][data[:-2]] * np.uint32(961) + _CODES[1][data[1:-1]] * np.uint32(31) + _CODES[2][data[2:]]
    whole = np.arange(2, len(data)) < end[: max(0, len(data) - 2)]  # no triplet runs on into the next text
    bucket = (h * np.uint32(2654435761)) >> np.uint32(24)
    doc = np.repeat(np.arange(n), size)[: len(h)]
    counts = np.bincount((doc * BUCKETS + bucket)[whole], minlength=n * BUCKETS).reshape(n, BUCKETS)
    edges = np.partition(counts, (BUCKETS // 4, BUCKETS // 2, 3 * BUCKETS // 4), axis=1)[:, [BUCKETS // 4, BUCKETS // 2, 3 * BUCKETS // 4]]
    codes = sum((counts > edges[:, [k]]).astype(np.uint8) for k in range(3))
    return np.hstack([codes, np.minimum(255, np.round(8 * np.log2(size + 1.0)))[:, None].astype(np.uint8)])


def digests(column: pa.Array) -> np.ndarray:
    found = [_digests(b) for b in blocks(column)]
    return np.vstack(found) if found else np.zeros((0, BUCKETS + 1), np.uint8)


def as_hex(codes: np.ndarray) -> list[str]:
    """Two hex digits of length, then four buckets in each further pair."""
    packed = codes[:, 0:-1:4] | codes[:, 1:-1:4] << 2 | codes[:, 2:-1:4] << 4 | codes[:, 3:-1:4] << 6
    return [x.tobytes().hex() for x in np.hstack([codes[:, -1:], packed])]


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """1 for equal digests, about 0 for unrelated ones: the score counts bucket differences and, up to a bound, that of the lengths."""
    a, b = a.astype(np.int16), b.astype(np.int16)
    score = np.abs(a[:, :-1] - b[:, :-1]).sum(axis=1) + np.minimum(np.abs(a[:, -1] - b[:, -1]), BUCKETS // 4)
    return np.maximum(0.0, 1 - score / (_UNRELATED * BUCKETS))


def fingerprint(text: Column) -> Column:
    """The digest of a text column as hex. NULL counts as empty; equal texts have equal digests."""
    return F.arrow_udf(lambda column: pa.array(as_hex(digests(column)), pa.string()), "string")(text)


def in_order_with_next(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, text, extra) sorted by id within partitions of consecutive ids.

    Each partition ends with a row marked ``extra``: the document that follows its
    last one, after the very last the very first. The bounds are ids, one for each
    partition, so only the first document of each range is sent twice.
    """
    parts = partitions_of(docs)
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))).alias("key"), F.col(id_col).cast("long").alias("id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    least, among = rows.agg(F.min("key"), F.percentile_approx("key", [i / parts for i in range(1, parts)] or [0.5], 100 * parts)).first()
    bounds = np.array(sorted({least, *(among or [])}) if least is not None else [0], np.int64)

    def places(keys: pa.Array) -> pa.Array:
        key = keys.to_numpy(zero_copy_only=False)
        part = np.searchsorted(bounds, key, side="right") - 1
        return pa.array([[(p, False), ((p - 1) % len(bounds), True)] if bounds[p] == k else [(p, False)]
                         for k, p in zip(key.tolist(), part.tolist(), strict=True)], pa.list_(pa.struct([("part", pa.int32()), ("extra", pa.bool_())])))

    dealt = rows.select("*", F.inline(F.arrow_udf(places, "array<struct<part int, extra boolean>>")("key")))
    return dealt.repartitionById(parts, "part").sortWithinPartitions("part", "extra", "key", "text").select("id", "text", "extra")


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How well digests tell an edited document from the next one.

    The edited text has its last quarter of characters replaced by the first ones
    of the next document in the order of ids. Rows with equal ids are ordered by
    text; a NULL id comes first; a NULL text is empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, size = [], [], 0

        def compared() -> pa.RecordBatch:
            edited = [x[: len(x) - len(x) // 4] + y[: len(x) // 4] for x, y in zip(texts, texts[1:], strict=False)]
            own, other = digests(pa.array(texts, pa.string())), digests(pa.array(edited, pa.string()))
            return pa.RecordBatch.from_arrays([
                pa.array(ids[:-1], pa.int64()), pa.array(map(len, texts[:-1]), pa.int64()),
                pa.array([hashlib.sha256(x.encode()).hexdigest() for x in edited]), pa.array(as_hex(own[:-1])), pa.array(as_hex(other)),
                pa.array(likeness(own[:-1], other)), pa.array(likeness(own[:-1], own[1:]))], names=names)

        ended = False
        for batch in batches:
            for i, text, extra in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if ended:
                    continue
                ids.append(i)
                texts.append(text)
                size += len(text)
                ended = extra
                if len(texts) > 1 and (ended or size > 4 << 20):
                    yield compared()
                    ids, texts, size = ids[-1:], texts[-1:], len(text)

    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    names = [c.split()[0] for c in schema.split(", ")]
    return in_order_with_next(docs, id_col, text_col).mapInArrow(run, schema)
