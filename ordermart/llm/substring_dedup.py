"""Removal of passages that an earlier document already holds, by content-defined chunks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm import repeats
from ordermart.llm.text import Block, blocks

WINDOW = 16
_GEAR = np.random.default_rng(16).integers(0, 1 << 16, 256, dtype=np.uint16)


def _largest_of_next(h: np.ndarray, n: int) -> np.ndarray:
    """The maximum of each value and the n - 1 after it."""
    out, width = h.copy(), 1
    while width < n:
        step = min(width, n - width)
        np.maximum(out[:-step], out[step:], out=out[:-step])
        width += step
    return out


def chunk_starts(block: Block, least: int) -> np.ndarray:
    """Where the chunks of the block's texts begin, in order.

    A gear hash of 16 bits depends on the last 16 bytes only. A chunk ends where
    the hash is the largest within ``least`` bytes on either side, so chunks have
    that length at least, about twice as much on average, and an insertion moves
    no boundary further away.
    """
    texts = block.starts[:-1][np.diff(block.starts) > 0]
    h = _GEAR[block.data]
    for step in (1, 2, 4, 8):  # after each step the hash covers twice as many bytes
        h[step:] = h[step:] + (h[:-step] << np.uint16(step))
    around = _largest_of_next(h, least)
    at = np.arange(least, len(h) - least)
    at = at[(h[at] > around[at - least]) & (h[at] >= around[at + 1])]
    doc = block.doc_of(at)
    inside = (at - block.starts[doc] >= least + WINDOW) & (at + least < block.starts[doc + 1])
    return np.union1d(at[inside] + 1, texts)


def removed_ranges(flags: np.ndarray, starts: np.ndarray, ends: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs of flagged neighbours that cover ``least`` bytes or more, as begins and ends."""
    edge = np.diff(np.concatenate([[0], flags.astype(np.int8), [0]]))
    begin, end = starts[np.flatnonzero(edge == 1)], ends[np.flatnonzero(edge == -1) - 1]
    long = end - begin >= least
    return begin[long], end[long]


def cut(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> bytes:
    """The text without the given byte ranges, each narrowed to whole characters."""
    kept, at = [], 0
    for b, e in zip(begin.tolist(), end.tolist(), strict=True):
        while b < e and data[b] & 0xC0 == 0x80:
            b += 1
        while e > b and e < len(data) and data[e] & 0xC0 == 0x80:
            e -= 1
        kept.append(data[at:b].tobytes())
        at = e
    return b"".join([*kept, data[at:].tobytes()])


def drop_repeated_substrings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 24,
                             min_run: int = 80) -> DataFrame:
    """Cut from each text the passages that came before, in the order of ``id_col``.

    Texts are cut into chunks of ``least`` bytes or more at places that their
    content defines. A chunk whose digest occurred before is a repeat, and
    runs of repeats of ``min_run`` bytes or more are removed. The first occurrence
    always stays. Returns every row and column of ``docs`` with the shortened text,
    and ``removed_bytes`` (replacing a column of that name).

    NULL and empty texts stay as they are. A NULL id comes before all others. Rows
    repeated exactly count as one document and are treated alike.
    """

    def chunks(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for block in blocks(batch.column("text")):
            starts = chunk_starts(block, least)
            doc = block.doc_of(starts)
            yield doc + block.first, starts - block.starts[doc], block.digests(starts, np.append(starts[1:], len(block.data)))

    def shorten(text: pa.Array, found: pa.Array) -> pa.Array:
        out, removed = text.to_pylist(), np.zeros(len(text), np.int64)
        for i in np.flatnonzero(found.is_valid().to_numpy(zero_copy_only=False)).tolist():
            (block,) = blocks(text.slice(i, 1))
            starts = chunk_starts(block, least)
            ends = np.append(starts[1:], len(block.data))
            flags = np.isin(starts, repeats.unpack(found[i].as_py()))
            ranges = removed_ranges(flags, starts, ends, min_run)
            if len(ranges[0]):
                kept = cut(block.data, *ranges)
                removed[i] = len(block.data) - len(kept)
                out[i] = kept.decode()
        return pa.StructArray.from_arrays([pa.array(out, pa.string()), pa.array(removed)], ["text", "removed"])

    found = repeats.repeated_positions(repeats.with_row_id(docs, id_col, text_col), chunks, later_only=True)
    short = F.arrow_udf(shorten, "text string, removed long")
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64(F.col(id_col), F.col(text_col)).alias("row_id"))
    joined = rows.join(found, "row_id", "left").select("doc", short(F.col(f"doc.`{text_col}`"), "found").alias("new"))
    return repeats.with_columns(joined, {text_col: "text", "removed_bytes": "removed"})
