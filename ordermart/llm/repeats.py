"""Finding keys that occur more than once in a corpus, without sending one row for each key.

Every batch of documents sends one row of packed arrays to each partition of the
key space. There the keys are sorted, and the positions of repeated ones go back
to their documents. A key that repeats within a batch is sent once, so frequent
keys cost one entry for each batch, not one for each occurrence.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.text import slices

PACKED = "part int, ids binary, rows binary, counts binary, positions binary, keys binary, seen binary"
_PACKED_SCHEMA = pa.schema([("part", pa.int32())] + [(c, pa.binary()) for c in ("ids", "rows", "counts", "positions", "keys", "seen")])
FOR_DOCUMENTS = "part int, rows binary, counts binary, places binary"

Keys = Callable[[pa.RecordBatch], Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]]]


def with_row_id(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` as (id, row_id, text): row_id is a digest of id and text, so rows repeated exactly share it."""
    return docs.select(F.col(id_col).cast("long").alias("id"),
                       F.xxhash64(F.col(id_col), F.col(text_col)).alias("row_id"), F.col(text_col).alias("text"))


def partitions_of(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def first_of_groups(keys: np.ndarray) -> np.ndarray:
    """Of sorted keys: True where a new key begins."""
    new = np.ones(len(keys), bool)
    np.not_equal(keys[1:], keys[:-1], out=new[1:])
    return new


def for_documents(rows: np.ndarray, places: np.ndarray, parts: int) -> pa.RecordBatch:
    """Places found for documents, packed as one row for each partition of the documents."""
    part = rows % parts
    order = np.lexsort((rows, part))
    rows, places, part = rows[order], places[order].astype(np.uint32), part[order]
    runs = np.flatnonzero(first_of_groups(rows)) if len(rows) else np.zeros(0, np.int64)
    each = np.arange(parts + 1)
    by_run, by_place = np.searchsorted(part[runs], each), np.searchsorted(part, each)
    width = places[0].size if len(places) else 1
    return pa.RecordBatch.from_arrays([
        pa.array(each[:-1], pa.int32()), pack(rows[runs], by_run), pack(np.diff(np.append(runs, len(rows))).astype(np.uint32), by_run),
        pack(places.ravel(), by_place * width)], names=["part", "rows", "counts", "places"])


def by_document(packed: DataFrame) -> DataFrame:
    """(row_id, found): one row for each document with all its packed places, from rows of ``for_documents``."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[bytes]] = {}
        for batch in batches:
            for x in batch.to_pylist():
                counts = np.frombuffer(x["counts"], np.uint32)
                if not len(counts):
                    continue
                size = len(x["places"]) // int(counts.sum())
                ends = (np.cumsum(counts, dtype=np.int64) * size).tolist()
                for row, b, e in zip(np.frombuffer(x["rows"], np.int64).tolist(), [0, *ends], ends, strict=False):
                    held.setdefault(row, []).append(x["places"][b:e])
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(list(held), pa.int64()), pa.array([b"".join(v) for v in held.values()], pa.binary())], names=["row_id", "found"])

    return packed.repartitionById(partitions_of(packed), "part").mapInArrow(gather, "row_id long, found binary")


def _not_itself(order: np.ndarray, new: np.ndarray, rows: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """The entries after the first of each group, without the same place of a row repeated exactly."""
    first = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    return order[~new & ((rows[order] != rows[first]) | (positions[order] != positions[first]))]


def pack(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Consecutive slices of an array as binary values."""
    offsets = (starts * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(starts) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def repeated_positions(docs: DataFrame, keys_of: Keys, later_only: bool) -> DataFrame:
    """Where the keys of the documents repeat: (row_id, found), one row for each document that has any.

    ``docs`` has id and row_id and whatever ``keys_of`` reads. For a batch, that
    yields arrays of equal length: the document's index in the batch, the position,
    the 64-bit key. ``later_only`` leaves out the first occurrence of each key, in
    the order of id, row_id, position; otherwise all occurrences are returned.
    """
    parts = partitions_of(docs)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            got = [x for x in keys_of(batch) if len(x[0])]
            if not got:
                continue
            doc, position, key = (np.concatenate([x[i] for x in got]) for i in range(3))
            doc, position = doc.astype(np.int32), position.astype(np.uint32)
            ids = batch.column("id").fill_null(-(1 << 63)).to_numpy(zero_copy_only=False)
            rows = batch.column("row_id").to_numpy(zero_copy_only=False)
            rank = np.empty(len(ids), np.int32)
            rank[np.lexsort((rows, ids))] = np.arange(len(ids), dtype=np.int32)
            place = rank[doc]
            if np.any(place[1:] < place[:-1]):
                order = np.argsort(place, kind="stable")
                doc, position, key = doc[order], position[order], key[order]
            order = np.argsort(key, kind="stable")
            new = first_of_groups(key[order])
            size = np.diff(np.append(np.flatnonzero(new), len(order)))
            # An occurrence after the first of this batch is known to repeat: its partition need not see it.
            first, rest = order[new], order[~new]
            if later_only:
                rest = _not_itself(order, new, rows[doc], position)
            if len(rest):
                # These need no comparison: they pass through, one row for each batch.
                yield pa.RecordBatch.from_arrays([
                    pa.array([int(key[rest[0]] % np.uint64(parts))], pa.int32()), pa.nulls(1, pa.binary()), pa.array([rows[doc[rest]].tobytes()], pa.binary()),
                    pa.nulls(1, pa.binary()), pa.array([position[rest].tobytes()], pa.binary()), pa.nulls(1, pa.binary()), pa.nulls(1, pa.binary())], schema=_PACKED_SCHEMA)
            seen = size > 1
            part = (key[first] % np.uint64(parts)).astype(np.int32)
            order = np.lexsort((first, part)) if parts > 1 else np.argsort(first, kind="stable")
            first, seen, part = first[order], seen[order], part[order]
            bounds = np.searchsorted(part, np.arange(parts + 1))
            columns: list[list] = [[] for _ in range(7)]
            for p in np.flatnonzero(np.diff(bounds)):
                of = first[bounds[p] : bounds[p + 1]]
                starts = np.flatnonzero(first_of_groups(doc[of]))
                d = doc[of[starts]]
                for column, value in zip(columns, (int(p), ids[d], rows[d], np.diff(np.append(starts, len(of))).astype(np.uint32),
                                                   position[of], key[of], np.packbits(seen[bounds[p] : bounds[p + 1]])), strict=True):
                    column.append(value if isinstance(value, int) else value.tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(columns, _PACKED_SCHEMA, strict=True)], schema=_PACKED_SCHEMA)

    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, rows, positions, keys, seen = [], [], [], [], []
        for batch in batches:
            for x in batch.to_pylist():
                if x["keys"] is None:
                    yield for_documents(np.frombuffer(x["rows"], np.int64), np.frombuffer(x["positions"], np.uint32), parts)
                    continue
                n = np.frombuffer(x["counts"], np.uint32)
                ids.append(np.repeat(np.frombuffer(x["ids"], np.int64), n))
                rows.append(np.repeat(np.frombuffer(x["rows"], np.int64), n))
                positions.append(np.frombuffer(x["positions"], np.uint32))
                keys.append(np.frombuffer(x["keys"], np.uint64))
                seen.append(np.unpackbits(np.frombuffer(x["seen"], np.uint8), count=len(keys[-1])).astype(bool))
        if not keys:
            return
        row, position, key, more = map(np.concatenate, (rows, positions, keys, seen))
        order = np.argsort(key, kind="stable")
        new = first_of_groups(key[order])
        starts = np.flatnonzero(new)
        several = np.diff(np.append(starts, len(order))) > 1
        if later_only:
            # Only groups of several need their order; one entry alone is the first of its key.
            inside = order[np.repeat(several, np.diff(np.append(starts, len(order))))]
            order = inside[np.lexsort((position[inside], row[inside], np.concatenate(ids)[inside], key[inside]))]
            hit = _not_itself(order, first_of_groups(key[order]), row, position) if len(order) else order
        else:
            repeated = several | np.logical_or.reduceat(more[order], starts)
            hit = order[np.repeat(repeated, np.diff(np.append(starts, len(order))))]
        if len(hit):
            yield for_documents(row[hit], position[hit], parts)

    packed = docs.mapInArrow(send, PACKED).repartitionById(parts, "part")
    return by_document(packed.mapInArrow(resolve, FOR_DOCUMENTS))


def unpack(found: bytes) -> np.ndarray:
    """The sorted positions found for one document."""
    return np.unique(np.frombuffer(found, np.uint32).astype(np.int64))


BITMAP_BITS = 1 << 22


def bitmap_place(value: Column) -> Column:
    return F.pmod(F.xxhash64(value), F.lit(BITMAP_BITS)).cast("int")


def bitmap_of(df: DataFrame, column: str) -> np.ndarray:
    """A bitmap of fixed size with the places of all values, to leave out most other rows before a shuffle."""
    at = bitmap_place(F.col(column))
    words = df.select(F.shiftright(at, 5).alias("word"), (at % 32).alias("bit")).groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("mask")).toArrow()
    held = np.zeros(BITMAP_BITS // 32, np.uint32)
    held[words.column("word").to_numpy()] = words.column("mask").to_numpy().astype(np.uint32)
    return held


def in_bitmap(held: np.ndarray, places: np.ndarray) -> np.ndarray:
    return (held[places >> 5] >> (places & 31).astype(np.uint32)) & 1 == 1


def with_columns(rows: DataFrame, columns: dict[str, str]) -> DataFrame:
    """The columns of the struct ``doc``, some set to fields of the struct ``new``."""
    fields = rows.schema["doc"].dataType.names
    kept = [F.col(f"new.{columns[c]}").alias(c) if c in columns else F.col(f"doc.`{c}`") for c in fields]
    return rows.select(*kept, *(F.col(f"new.{v}").alias(c) for c, v in columns.items() if c not in fields))
