"""Removal of lines that came before, in an earlier document or the same one."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm import repeats
from ordermart.llm.text import Block, blocks, mix


def line_keys(block: Block, least_words: int, least_bytes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, position and key of all that is looked up for the lines of a block.

    Lines are counted without blank ones. Position ``2 * n`` stands for line ``n``
    alone, and ``2 * n + 1`` for lines ``n`` and ``n + 1``. A line of fewer words and
    bytes than the least counts only with a neighbour, or as the whole text.
    """
    begin, end = block.words()
    cuts = np.unique(np.concatenate([block.starts[:-1], np.flatnonzero(block.data == 10) + 1]))
    line = np.searchsorted(cuts, begin, side="right") - 1
    first = np.flatnonzero(repeats.first_of_groups(line))
    last = np.append(first[1:], len(begin))[: len(first)]
    after = np.append(cuts[1:], len(block.data))[line[first]]
    digest = block.digests(cuts[line[first]], after - (block.data[after - 1] == 10))
    doc = block.doc_of(begin[first])
    at = np.arange(len(doc)) - np.searchsorted(doc, doc)
    long = (last - first >= least_words) | (end[last - 1] - begin[first] >= least_bytes)
    followed = np.append(doc[1:] == doc[:-1], False)[: len(doc)]
    whole = ~long & ~followed & (at == 0)
    pair = np.flatnonzero(followed & ~(long & np.append(long[1:], True)[: len(doc)]))
    return (np.concatenate([doc[long], doc[whole], doc[pair]]), np.concatenate([2 * at[long], 2 * at[whole], 2 * at[pair] + 1]),
            np.concatenate([digest[long], mix(digest[whole] + np.uint64(1)), mix(mix(digest[pair]) + digest[pair + 1])]))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = 3, least_bytes: int = 24) -> DataFrame:
    """Delete from each text the lines that came before, in the order of ``id_col``.

    A line of ``least_words`` words or ``least_bytes`` bytes goes wherever it occurs
    again. A shorter one, such as a bracket or a heading, goes only where it repeats
    together with the line before or after it, or as the whole text. Blank lines are
    passed over. Every deleted line has an equal one earlier, so the first always stays.
    Returns every row and column of ``docs`` with the shortened text, and
    ``removed_lines`` (replacing a column of that name).

    NULL and empty texts stay as they are. A NULL id comes before all others. Rows
    repeated exactly count as one document.
    """

    def keys(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for block in blocks(batch.column("text")):
            doc, at, key = line_keys(block, least_words, least_bytes)
            yield doc + block.first, at, key

    def shorten(text: pa.Array, found: pa.Array) -> pa.Array:
        out, removed = text.to_pylist(), [0] * len(text)
        for i in np.flatnonzero(found.is_valid().to_numpy(zero_copy_only=False)).tolist():
            split = out[i].split("\n")
            solid = np.array([k for k, x in enumerate(split) if x.strip(" \t\n\v\f\r")])
            at = repeats.unpack(found[i].as_py())
            lines = np.union1d(at // 2, at[at % 2 == 1] // 2 + 1)
            gone = np.zeros(len(split), bool)
            gone[solid[lines]] = True
            # Blank lines between two deleted ones go with them.
            for a, b in zip(lines[:-1], lines[1:], strict=True):
                if b == a + 1:
                    gone[solid[a] : solid[b]] = True
            out[i], removed[i] = "\n".join(x for x, g in zip(split, gone, strict=True) if not g), len(lines)
        return pa.StructArray.from_arrays([pa.array(out, pa.string()), pa.array(removed, pa.int64())], ["text", "removed"])

    found = repeats.repeated_positions(repeats.with_row_id(docs, id_col, text_col), keys, later_only=True)
    short = F.arrow_udf(shorten, "text string, removed long")
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64(F.col(id_col), F.col(text_col)).alias("row_id"))
    joined = rows.join(found, "row_id", "left").select("doc", short(F.col(f"doc.`{text_col}`"), "found").alias("new"))
    return repeats.with_columns(joined, {text_col: "text", "removed_lines": "removed"})
