"""A manifest of a dataset as a hash tree, so that one row can be checked without reading the others.

Each group of rows has a tree of its own, and the group roots form one more tree.
A tree is cut into subtrees of equal height: those over the leaves are built first,
then those over their roots, until one is left. A group of any size so becomes many
rows of bounded size, each built by whichever task holds it.

Within a subtree the digests lie in van Emde Boas order: the upper half of the
levels first, then each lower half, all laid out the same way. A path from leaf to
root so touches few neighbouring stretches, whatever the size of a cache line or page.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.llm.repeats import partitions_of
from ordermart.operators.joins import maybe_broadcast
from ordermart.operators.keys import assign_keys
from ordermart.session import materialize

ARITY = 3
HEIGHT = 6
DOCUMENT = ("doc_id", "source", "lang", "n_chars", "text")
_DIGEST = 64
_STEP = "struct<before string, after string>"


def leaf(*columns: str | Column) -> Column:
    """The digest of some values: each as its length in bytes, a colon and the value, or ``-`` for NULL."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(digest: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    return F.aggregate(proof, digest, lambda x, step: F.sha2(F.concat(step["before"], x, step["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """One digest for all siblings of a proof, in order."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


@lru_cache
def places(levels: int) -> list[np.ndarray]:
    """For each level from the root down: where its nodes lie in a subtree of so many levels."""
    if levels == 1:
        return [np.zeros(1, np.int64)]
    top, bottom = places(levels // 2), places(levels - levels // 2)
    lower = np.arange(ARITY ** len(top))[:, None]
    first, size = sum(map(len, top)), sum(map(len, bottom))
    return top + [(first + lower * size + level).ravel() for level in bottom]


def _height(size: int, most: int) -> int:
    """Levels above the leaves: as many as ``size`` leaves need, and no more than ``most``."""
    height = 0
    while height < most and ARITY**height < size:
        height += 1
    return height


def subtree(leaves: Sequence[bytes], height: int) -> np.ndarray:
    """All digests above and including the leaves, in van Emde Boas order; the root comes first."""
    at = places(height + 1)
    nodes = np.zeros(sum(map(len, at)), f"S{_DIGEST}")
    level = leaves
    nodes[at[height][: len(level)]] = level
    for depth in range(height - 1, -1, -1):
        level = [hashlib.sha256(b"".join(level[i : i + ARITY])).hexdigest().encode() for i in range(0, len(level), ARITY)]
        nodes[at[depth][: len(level)]] = level
    return nodes


def siblings(nodes: np.ndarray, n: int, height: int) -> tuple[np.ndarray, np.ndarray]:
    """For each of the first ``n`` leaves and each level from the leaves up: the digests before and after its own."""
    at, own = places(height + 1), np.arange(n)
    before, after = np.zeros((2, n, height), f"S{_DIGEST * (ARITY - 1)}")
    for k in range(height):
        run = nodes[at[height - k][(own - own % ARITY)[:, None] + np.arange(ARITY)]]
        for j in range(ARITY):
            left, right = own % ARITY > j, own % ARITY < j
            before[left, k] = np.char.add(before[left, k], run[left, j])
            after[right, k] = np.char.add(after[right, k], run[right, j])
        own = own // ARITY
    return before, after


def _grow(nodes: DataFrame, height: int) -> list[DataFrame]:
    """Written subtrees over (tree, size, index, digest, row), layer by layer from the leaves up."""
    width, layers = ARITY**height, []
    row = nodes.schema["row"].dataType.simpleString()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                one = batch.slice(i, 1)
                members = one.column("members").flatten()
                digests = [x.encode() for x in members.field("digest").to_pylist()]
                made = subtree(digests, _height(one.column("size")[0].as_py(), height))
                rows = pa.ListArray.from_arrays(pa.array([0, len(members)], pa.int32()), members.field("row"))
                yield pa.RecordBatch.from_arrays(
                    [*(one.column(c) for c in ("tree", "size", "block")), pa.array([made[0].decode()]), pa.array([made.tobytes()], pa.binary()), rows],
                    names=["tree", "size", "block", "root", "nodes", "rows"])

    while True:
        members = F.sort_array(F.collect_list(F.struct("index", "digest", "row")))
        blocks = nodes.groupBy("tree", "size", F.expr(f"index div {width}").alias("block")).agg(members.alias("members"))
        built = blocks.mapInArrow(build, f"tree long, size long, block long, root string, nodes binary, rows array<{row}>")
        layer = materialize(built, "subtrees", open=F.count_if(F.col("size") > width))
        layers.append(layer.df)
        if not layer.metrics["open"]:
            return layers
        nodes = layer.df.where(F.col("size") > width).select(
            "tree", F.ceil(F.col("size") / width).alias("size"), F.col("block").alias("index"), F.col("root").alias("digest"), F.lit(None).cast(row).alias("row"))


def _roots(layers: list[DataFrame], height: int) -> DataFrame:
    """(tree, root) of every tree."""
    tops = [layer.where(F.col("size") <= ARITY**height).select("tree", "root") for layer in layers]
    return tops[0] if len(tops) == 1 else tops[0].unionByName(_roots(layers[1:], height))


def _prove(layers: list[DataFrame], above: DataFrame, height: int) -> DataFrame:
    """(tree, index, digest, row, proof) of every leaf; ``above`` (tree, proof) leads on from the root of its tree."""
    width = ARITY**height
    row = layers[0].schema["rows"].dataType.elementType.simpleString()

    def climb(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                one = batch.slice(i, 1)
                nodes = np.frombuffer(one.column("nodes")[0].as_buffer(), f"S{_DIGEST}")
                rows, rest = one.column("rows").flatten(), one.column("proof").flatten()
                n, levels = len(rows), _height(one.column("size")[0].as_py(), height)
                parts = []
                for name, own in zip(("before", "after"), siblings(nodes, n, levels), strict=True):
                    more = np.array([x.encode() for x in rest.field(name).to_pylist()], f"S{_DIGEST * (ARITY - 1)}")
                    parts.append(pa.array(np.hstack([own, np.tile(more, (n, 1))]).ravel().tolist(), pa.binary()).cast(pa.string()))
                offsets = pa.array(np.arange(n + 1) * (levels + len(rest)), pa.int32())
                proof = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(parts, names=["before", "after"]))
                first = one.column("block")[0].as_py() * width
                leaves = nodes[places(levels + 1)[levels][:n]]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(n, one.column("tree")[0].as_py())), pa.array(first + np.arange(n)),
                    pa.array(leaves.tolist(), pa.binary()).cast(pa.string()), rows, proof], names=["tree", "index", "digest", "row", "proof"])

    below = None
    for layer in reversed(layers):
        tops = layer.where(F.col("size") <= width).join(above, "tree")
        if below is not None:
            upper = below.select("tree", F.col("index").alias("block"), "proof")
            tops = tops.unionByName(layer.where(F.col("size") > width).join(upper, ["tree", "block"]))
        below = tops.mapInArrow(climb, f"tree long, index long, digest string, row {row}, proof array<{_STEP}>")
    return below


def _indexed(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` (tree, ...) with ``index``, the place from 0 of each row within its tree in that order."""
    dealt = rows.repartitionByRange(partitions_of(rows), "tree", *order).sortWithinPartitions("tree", *order)
    placed = materialize(dealt.withColumns({"part": F.spark_partition_id(), "place": F.monotonically_increasing_id()}), "leaves").df
    each = placed.groupBy("tree", "part").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = each.select("tree", "part", (before - F.col("first")).alias("shift"))
    return placed.join(starts, ["tree", "part"]).withColumn("index", F.col("place") + F.col("shift")).drop("part", "place", "shift")


def manifest(docs: DataFrame, columns: Sequence[str] = DOCUMENT, id_col: str = "doc_id", group_col: str = "source",
             keep: Sequence[str] = (), height: int = HEIGHT) -> DataFrame:
    """(doc_id, leaf, subroot, root, proof, and the columns ``keep``) for every row of ``docs``.

    ``leaf`` is the digest of ``columns``. Within a group, leaves are ordered by id
    (NULL first; equal ids by digest) and every three neighbours are hashed into one
    until one is left, the ``subroot``; a last run may be shorter. The subroots,
    ordered by group (NULL first, then bytewise), lead to ``root`` in the same way.
    ``proof`` holds for each step up the digests before and after one's own, so that
    ``fold(leaf, proof)`` is the root. Rows repeated exactly are leaves of their own.
    An empty table has an empty manifest.
    """
    rows = docs.select(F.col(group_col).alias("group"), F.col(id_col).alias("id"), leaf(*columns).alias("digest"),
                       F.struct(F.col(id_col).alias("id"), *[F.col(c).alias(f"keep_{c}") for c in keep]).alias("row"))
    rows = materialize(rows, "digests").df
    counted = materialize(rows.groupBy("group").agg(F.count(F.lit(1)).alias("size")), "groups")
    groups = materialize(assign_keys(counted.df, ["group"], "tree", -1), "groups")
    numbered = maybe_broadcast(groups.df, rows_at_most=groups.rows)
    in_group = rows.join(numbered.withColumnRenamed("group", "of"), F.col("group").eqNullSafe(F.col("of"))).drop("group", "of")
    layers = _grow(_indexed(in_group, ["id", "digest"]), height)

    tops = _roots(layers, height).select(F.lit(0).cast("long").alias("tree"), F.lit(groups.rows).cast("long").alias("size"), F.col("tree").alias("index"),
                                         F.col("root").alias("digest"), F.struct(F.col("root").alias("subroot")).alias("row"))
    upper = _grow(tops, height)
    nothing = _roots(upper, height).select("tree", "root", F.array().cast(f"array<{_STEP}>").alias("proof"))
    roots = materialize(_prove(upper, nothing.drop("root"), height).select(F.col("index").alias("tree"), "row.subroot", "proof"), "roots")
    whole = nothing.first()

    proven = _prove(layers, maybe_broadcast(roots.df.select("tree", "proof"), rows_at_most=roots.rows), height)
    proven = proven.join(maybe_broadcast(roots.df.select("tree", "subroot"), rows_at_most=roots.rows), "tree")
    return proven.select(F.col("row.id").alias(id_col), F.col("digest").alias("leaf"), "subroot", F.lit(whole and whole.root).cast("string").alias("root"), "proof", *[F.col(f"row.keep_{c}").alias(c) for c in keep])
