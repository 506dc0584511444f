"""Exact removal of long repeated byte strings, by sorting the suffixes of a corpus in buckets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm import repeats
from ordermart.llm.repeats import first_of_groups, pack
from ordermart.llm.text import Block, blocks, slices
from ordermart.session import cut

#: Residues modulo 91 whose differences give every residue: for any two places there is a shift below 91 that takes both into the cover.
COVER_PERIOD = 91
COVER = np.array([0, 1, 3, 9, 27, 49, 56, 61, 77, 81])
_ANCHOR = 32  # bytes whose digest decides the bucket of a suffix


def cover_sample(block: Block, length: int) -> np.ndarray:
    """The places of the cover in each text from which ``length`` bytes are left."""
    size = np.diff(block.starts)
    rounds = -(-size // COVER_PERIOD)
    doc = np.repeat(np.arange(len(size)), rounds)
    begin = (np.arange(len(doc)) - np.repeat(np.cumsum(rounds) - rounds, rounds)) * COVER_PERIOD
    at = (begin[:, None] + COVER).ravel()
    doc = np.repeat(doc, len(COVER))
    fits = at + length <= size[doc]
    return at[fits] + block.starts[doc[fits]]


def _short(keys: np.ndarray) -> np.ndarray:
    """The upper five bytes of each key."""
    return np.ascontiguousarray(keys.view(np.uint8).reshape(-1, 8)[:, 3:]).view("V5").ravel()


def _long(raw: bytes) -> np.ndarray:
    keys = np.zeros((len(raw) // 5, 8), np.uint8)
    keys[:, 3:] = np.frombuffer(raw, np.uint8).reshape(-1, 5)
    return keys.view(np.uint64).ravel()


def _alike(docs: DataFrame, length: int) -> DataFrame:
    """row_id of the documents that may hold a string of ``length`` bytes that repeats, and few others.

    Wherever two equal strings begin, both have a cover place at the same shift, and
    the bytes from there on are equal too. So it is enough to compare cover places:
    each sends five bytes, and a key that repeats within a batch is sent once.
    """
    parts, sample = repeats.partitions_of(docs), length - COVER_PERIOD + 1
    names = ["part", "rows", "counts", "keys", "common"]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = []
            for block in blocks(batch.column("text")):
                at = cover_sample(block, sample)
                found.append((block.doc_of(at) + block.first, block.digests(at, at + sample)))
            if not found:
                continue
            doc, key = (np.concatenate([x[i] for x in found]) for i in range(2))
            row_ids = batch.column("row_id").to_numpy()
            order = np.argsort(key)
            new = first_of_groups(key[order]) if len(key) else np.zeros(0, bool)
            starts = np.flatnonzero(new)
            several = np.diff(np.append(starts, len(key))) > 1
            common = key[order[starts[several]]]
            inside = np.repeat(several, np.diff(np.append(starts, len(key))))
            known = np.unique(doc[order[inside]])
            alone = np.sort(order[~inside])
            doc, key = doc[alone], key[alone]
            part = (key % np.uint64(parts)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            doc, key, part = doc[order], key[order], part[order]
            runs = np.flatnonzero(first_of_groups(doc) | first_of_groups(part)) if len(doc) else np.zeros(0, np.int64)
            ids, counts = row_ids[doc[runs]], np.diff(np.append(runs, len(doc))).astype(np.uint32)
            of_common = (common % np.uint64(parts)).astype(np.int32)
            order = np.argsort(of_common, kind="stable")
            each = np.arange(parts + 1)
            by_run, by_key, by_common = np.searchsorted(part[runs], each), np.searchsorted(part, each), np.searchsorted(of_common[order], each)
            yield pa.RecordBatch.from_arrays([
                pa.array(each[:-1], pa.int32()), pack(ids, by_run), pack(counts, by_run), pack(_short(key), by_key),
                pack(_short(common[order]), by_common)], names=names)
            if len(known):
                yield pa.RecordBatch.from_arrays([pa.array([int(known[0]) % parts], pa.int32()), pa.array([row_ids[known].tobytes()], pa.binary()),
                                                  *[pa.nulls(1, pa.binary())] * 3], names=names)

    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, keys, common = [], [], []
        for batch in batches:
            for x in batch.to_pylist():
                ids = np.frombuffer(x["rows"], np.int64)
                if x["keys"] is None:
                    yield repeats.for_documents(ids, np.zeros(len(ids)), parts)
                    continue
                rows.append(np.repeat(ids, np.frombuffer(x["counts"], np.uint32)))
                keys.append(_long(x["keys"]))
                common.append(_long(x["common"]))
        if not keys:
            return
        row, key, often = map(np.concatenate, (rows, keys, common))
        both = np.sort(np.concatenate([key, np.repeat(often, 2)]))
        repeated = np.unique(both[1:][both[1:] == both[:-1]])
        if len(repeated):
            at = np.minimum(np.searchsorted(repeated, key), len(repeated) - 1)
            ids = np.unique(row[repeated[at] == key])
            yield repeats.for_documents(ids, np.zeros(len(ids)), parts)

    found = docs.mapInArrow(send, "part int, rows binary, counts binary, keys binary, common binary").repartitionById(parts, "part")
    return repeats.by_document(found.mapInArrow(resolve, repeats.FOR_DOCUMENTS)).select("row_id")


def _runs(block: Block, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffixes in runs that share a bucket: first, last + 1, and the bucket's key.

    The key is the least digest of ``_ANCHOR`` bytes within the first ``length``
    bytes of a suffix, so equal strings meet in one bucket, and neighbours mostly
    share theirs and are sent as one piece of text.
    """
    n = len(block.data) - length + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),)
    at = np.arange(len(block.data) - _ANCHOR + 1)
    least, width, whole = block.digests(at, at + _ANCHOR), 1, length - _ANCHOR + 1
    while width < whole:
        step = min(width, whole - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    size = np.diff(block.starts)
    inside = np.arange(n) + length <= np.repeat(block.starts[1:], size)[:n]
    new = first_of_groups(least)
    starts = block.starts[:-1]
    new[starts[starts < n]] = True
    edge = np.flatnonzero(new | (inside != np.append(False, inside[:-1])))
    end = np.append(edge[1:], n)
    held = inside[edge]
    return edge[held], end[held], least[edge[held]]


def repeated_ranges(docs: DataFrame, length: int) -> DataFrame:
    """(row_id, found): byte ranges covered by strings of ``length`` bytes that also start elsewhere, as packed begins and ends."""
    parts = repeats.partitions_of(docs)
    held = repeats.bitmap_of(_alike(docs, length), "row_id")
    names = ["part", "row_id", "start", "seen", "piece"]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            batch = batch.filter(pa.array(repeats.in_bitmap(held, batch.column("at").to_numpy())))
            row_ids, sent = batch.column("row_id").to_numpy(), {}
            for block in blocks(batch.column("text")):
                begin, end, bucket = _runs(block, length)
                doc = block.doc_of(begin)
                start = begin - block.starts[doc]
                digest = block.digests(begin, end + length - 1)
                rows = []
                for i, d in enumerate(digest.tolist()):
                    # A piece that came before in this batch repeats as a whole; its text is sent only twice.
                    times = sent[d] = sent.get(d, 0) + 1
                    n = int(end[i] - begin[i]) + length - 1
                    piece = block.data[begin[i] : begin[i] + n].tobytes() if times < 3 else None
                    rows.append((int(bucket[i] % np.uint64(parts)) if times < 3 else i % parts, row_ids[block.first + doc[i]], start[i], n if times > 2 else 0, piece))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True)], names=names)

    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, row_ids, starts = [], [], []
        for batch in batches:
            own = batch.column("piece").is_null()
            known = batch.filter(own)
            if known.num_rows:
                begin = known.column("start").to_numpy()
                yield repeats.for_documents(known.column("row_id").to_numpy(), np.stack([begin, begin + known.column("seen").to_numpy()], axis=1), parts)
            rest = batch.filter(pc.invert(own))
            pieces.append(rest.column("piece"))
            row_ids.append(rest.column("row_id").to_numpy())
            starts.append(rest.column("start").to_numpy())
        if not pieces or not sum(map(len, pieces)):
            return
        row_id, start = np.concatenate(row_ids), np.concatenate(starts)
        digests, places, of = [], [], []
        for block in blocks(pa.concat_arrays(pieces)):
            size = np.diff(block.starts) - length + 1
            doc = np.repeat(np.arange(len(size)), size)
            place = np.arange(len(doc)) - np.repeat(np.cumsum(size) - size, size)
            at = block.starts[doc] + place
            digests.append(block.digests(at, at + length))
            places.append(place.astype(np.uint32))
            of.append((doc + block.first).astype(np.uint32))
        # The bucket's suffixes in order of their first bytes: equal ones are neighbours.
        digest, place, piece = map(np.concatenate, (digests, places, of))
        order = np.argsort(digest)
        new = first_of_groups(digest[order])
        repeated = np.zeros(len(digest), bool)
        repeated[order] = ~new | ~np.append(new[1:], True)
        hit = np.flatnonzero(repeated)
        if not len(hit):
            return
        edge = np.ones(len(hit), bool)
        edge[1:] = (hit[1:] != hit[:-1] + 1) | (piece[hit[1:]] != piece[hit[:-1]])
        first = np.flatnonzero(edge)
        last = np.append(first[1:], len(hit)) - 1
        at = piece[hit[first]]
        begin, end = start[at] + place[hit[first]], start[at] + place[hit[last]] + length
        yield repeats.for_documents(row_id[at], np.stack([begin, end], axis=1), parts)

    marked = docs.select("row_id", "text", repeats.bitmap_place(F.col("row_id")).alias("at"))
    sent = marked.mapInArrow(send, "part int, row_id long, start long, seen long, piece binary").repartitionById(parts, "part")
    return repeats.by_document(sent.mapInArrow(resolve, repeats.FOR_DOCUMENTS))


def merged(found: bytes | None) -> np.ndarray:
    """The maximal ranges, in order, that the given ones cover."""
    pairs = np.frombuffer(found or b"", np.uint32).astype(np.int64).reshape(-1, 2)
    if not len(pairs):
        return pairs
    pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
    reach = np.maximum.accumulate(pairs[:, 1])
    new = np.append(True, pairs[1:, 0] > reach[:-1])
    return np.stack([pairs[new, 0], reach[np.append(np.flatnonzero(new)[1:], len(pairs)) - 1]], axis=1)


def drop_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200) -> DataFrame:
    """Every row as the struct ``doc``, with ``kept`` (the bytes left) and ``removed`` (the ranges cut out).

    Removed is each byte of the UTF-8 text that lies in a string of ``length`` bytes
    that also starts anywhere else, in the same text or another. All occurrences go,
    the first too. NULL counts as empty. Rows repeated exactly repeat each other.
    """
    if length < COVER_PERIOD + _ANCHOR:
        raise ValueError(f"Strings of at least {COVER_PERIOD + _ANCHOR} bytes can be found, not of {length}")

    def shorten(text: pa.Array, found: pa.Array) -> pa.Array:
        kept, removed = [], []
        for x, ranges in zip(text.cast(pa.binary()).to_pylist(), found.to_pylist(), strict=True):
            spans = merged(ranges).tolist()
            ends = [0, *(e for _, e in spans)]
            kept.append(b"".join(x[a:b] for a, b in zip(ends, [*(b for b, _ in spans), len(x)], strict=True)) if spans else x)
            removed.append([{"start": b, "end": e} for b, e in spans])
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed, kind)], ["kept", "removed"])

    found = cut(repeated_ranges(repeats.with_row_id(docs, id_col, text_col), length), "ranges")
    rows = docs.select(F.struct("*").alias("doc"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.xxhash64(F.col(id_col), F.col(text_col)).alias("row_id"))
    held = repeats.bitmap_of(found, "row_id")
    hit = F.arrow_udf(lambda at: pa.array(repeats.in_bitmap(held, at.to_numpy())), "boolean")(repeats.bitmap_place(F.col("row_id")))
    short = F.arrow_udf(shorten, "kept binary, removed array<struct<start long, end long>>")
    # Only texts that may lose something are shuffled to meet their ranges.
    cut_down = rows.where(hit).join(found, "row_id", "left").select("doc", short("text", "found").alias("new")).select("doc", "new.*")
    whole = rows.where(~hit).select("doc", F.col("text").cast("binary").alias("kept"), F.array().cast("array<struct<start long, end long>>").alias("removed"))
    return cut_down.unionByName(whole)
