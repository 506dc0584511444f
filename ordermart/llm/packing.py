"""Packing of tokenized documents into training sequences of a fixed length, by best-two-fit."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ordermart.llm.tokens import byte_bpe
from ordermart.session import cut

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, nth long"


def fill_plan(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Kinds of sequences as (lengths in order, how many such sequences), using up ``counts`` of each length.

    A sequence takes the longest piece left, then again and again the longest that
    fits. If a gap stays, its smallest piece gives way to two that fill the gap
    more tightly. The same choices hold as long as the lengths last, so the plan
    grows with the number of lengths, not of documents.
    """
    left = Counter({n: c for n, c in counts.items() if c > 0})
    there = sum(1 << n for n in left)  # bit n: a piece of length n is left

    def take(n: int) -> None:
        nonlocal there
        left[n] -= 1
        if not left[n]:
            there ^= 1 << n

    def give(n: int, times: int = 1) -> None:
        nonlocal there
        left[n] += times
        there |= 1 << n

    def longest(room: int) -> int:
        return (there & ((1 << (room + 1)) - 1)).bit_length() - 1

    plan = []
    while there:
        held, gap = [], capacity
        while gap and (n := longest(gap)) > 0:
            take(n)
            held.append(n)
            gap -= n
        touched = Counter(held)
        if gap and there:
            room, best = gap + held[-1], (held[-1], 0, 0)
            a = longest(room - 1)
            while a > 0 and 2 * a > best[0] and best[0] < room:
                take(a)
                b = longest(min(a, room - a))
                give(a)
                if b > 0 and a + b > best[0]:
                    best = (a + b, a, b)
                a = longest(a - 1)
            if best[1]:
                give(held.pop())
                for n in best[1:]:
                    take(n)
                    held.append(n)
                touched |= Counter(held)
        # All lengths touched are still there: further sequences would be filled alike.
        used = Counter(held)
        more = min((left[n] - (touched[n] - used[n])) // touched[n] for n in touched)
        if more > 0:
            for n, times in used.items():
                left[n] -= more * times
                if not left[n]:
                    there ^= 1 << n
        plan.append((held, 1 + max(more, 0)))
    return plan


def places(plan: list[tuple[list[int], int]]) -> tuple[np.ndarray, ...]:
    """The plan as arrays (length, rank, sequence, offset): pieces of a length from ``rank`` on go to this sequence and the next ones."""
    rows, ranks, sequence = [], Counter(), 0
    for lengths, times in plan:
        offset = 0
        for n in lengths:
            rows.append((n, ranks[n], sequence, offset))
            ranks[n] += times
            offset += n
        sequence += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return tuple(table.T)


def cut_into_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """A row for each piece of each document: its place in the document, its length and a checksum of its ids.

    Documents longer than ``capacity`` are cut so that all pieces but the first are
    full. ``nth`` counts the earlier pieces of the same length in the partition.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, seen = byte_bpe(tokenizer_path), Counter()
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            doc_ids = batch.column(0).to_pylist()
            rows = []
            for first, ids, bounds in bpe.encode(batch.column(1)):
                raw = memoryview(ids.astype("<u4", copy=False)).cast("B")
                for i, (b, e) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
                    total = e - b + 1
                    start, to, piece = 0, total % capacity or capacity, 0
                    while start < total:
                        crc = zlib.crc32(raw[4 * (b + start) : 4 * min(b + to, e)])
                        if to == total:
                            crc = zlib.crc32(end, crc)
                        rows.append((doc_ids[first + i], piece, start, to - start, crc, seen[to - start]))
                        seen[to - start] += 1
                        start, to, piece = to, to + capacity, piece + 1
            if rows:
                types = (pa.int64(), pa.int32(), *[pa.int64()] * 4)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=[c.split()[0] for c in PIECES.split(", ")])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(run, PIECES)


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every piece of every document with its sequence and its offset there.

    Each text is followed by ``end_id``, so an empty or NULL text is one token.
    Sequences are decided from the counts of each length, at most ``capacity``
    numbers; pieces are then dealt to the places of their length by rank.
    """
    pieces = cut(cut_into_pieces(docs, tokenizer_path, capacity, end_id, id_col, text_col).withColumn("part", F.spark_partition_id()), "pieces")
    counts = pieces.groupBy("part", "length").count()
    plan = fill_plan({r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}, capacity)
    length, rank, sequence, offset = places(plan)
    keys = (length << 44) + rank
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranked = pieces.join(counts.select("part", "length", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before")), ["part", "length"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("rank").to_numpy()
            at = np.searchsorted(keys, (batch.column("length").to_numpy() << 44) + own, side="right") - 1
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sequence[at] + own - rank[at]), pa.array(offset[at])], names=columns)

    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    return ranked.select(*columns[:5], (F.col("before") + F.col("nth")).alias("rank")).mapInArrow(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
