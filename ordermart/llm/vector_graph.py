"""Approximate nearest neighbours: a pruned directed graph over each shard of the vectors, searched with a beam.

Vectors are dealt to shards by digest, so each shard is a fair sample of all of them.
A graph grows from a few random edges. Greedy searches through it propose neighbours
for every vector; of these, one is dropped when a kept one is clearly nearer to it than
the vector itself. What stays are near and diverse edges that lead from any vector to
any other in a few steps. Every query searches every shard.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.session import cut, materialize

DEGREE = 24
BEAM = 48
SEARCH_BEAM = 96
STEP = 4
SLACK = 1.2
INDEX = "shard int, node int, ids array<bigint>, vector binary, edges array<int>"


def usable(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector), the components packed as doubles.

    Rows without an id are left out, and so are vectors without a direction: NULL,
    empty or zero ones, and those with a NULL or non-finite component.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("vector")
            data, ends = column.flatten().to_numpy(), np.append(0, np.cumsum(column.value_lengths().to_numpy())).tolist()
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([data[a:b].tobytes() for a, b in zip(ends, ends[1:], strict=False)], pa.binary())], names=["id", "vector"])

    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    given = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    return given.where(F.col("id").isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists("vector", lambda x: x != 0)).mapInArrow(pack, "id long, vector binary")


def distinct_vectors(rows: DataFrame, ids: int) -> DataFrame:
    """(vector, ids) for each different vector of (id, vector), with its ``ids`` smallest ids: no more are ever among so many nearest.

    Copies are counted out within each batch first, so a vector on a third of all rows sends few of them on.
    """

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held: dict[bytes, set[int]] = {}
            for i, vector in zip(batch.column("id").to_pylist(), batch.column("vector").to_pylist(), strict=True):
                held.setdefault(vector, set()).add(i)
            yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary()), pa.array([sorted(x)[:ids] for x in held.values()], pa.list_(pa.int64()))], names=["vector", "ids"])

    some = rows.mapInArrow(gather, "vector binary, ids array<bigint>")
    return some.groupBy("vector").agg(F.slice(F.array_sort(F.array_distinct(F.flatten(F.collect_list("ids")))), 1, ids).alias("ids"))


def unit(vectors: np.ndarray) -> np.ndarray:
    """The vectors' directions, in single precision: enough to walk the graph by."""
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def greedy_search(points: np.ndarray, edges: np.ndarray, wanted: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """For each wanted direction: the nearest ``beam`` nodes found, and all nodes on the way (-1 where there are fewer).

    All searches walk together from node 0. Each step follows the edges of the few
    nearest nodes not yet followed, and ends when the whole beam has been.
    """
    m, rows = len(wanted), np.arange(len(wanted))[:, None]
    seen = np.full((m, len(points)), -1, np.int16)
    found, far, followed = np.full((m, beam), -1), np.full((m, beam), np.inf, np.float32), np.zeros((m, beam), bool)
    found[:, 0], far[:, 0], seen[:, 0] = 0, 1 - wanted @ points[0], 0
    way, turn = [], np.arange(STEP * edges.shape[1], dtype=np.int16)[None]
    while True:
        open_far = np.where(followed | (found < 0), np.inf, far)
        at = np.argpartition(open_far, min(STEP, beam - 1), axis=1)[:, :STEP]
        nodes = np.where(np.isfinite(open_far[rows, at]), found[rows, at], -1)
        if (nodes < 0).all():
            return found, np.hstack(way)
        followed[rows, at] = True
        way.append(nodes)
        near = np.where(nodes[:, :, None] >= 0, edges[nodes], -1).reshape(m, -1)
        fresh = (near >= 0) & (seen[rows, near] < 0)
        # Of one node reached twice in a step, the last entry wins its place and counts.
        r, c = np.nonzero(fresh)
        seen[r, near[r, c]] = turn[0, c]
        fresh[r, c] = seen[r, near[r, c]] == turn[0, c]
        r, c = np.nonzero(fresh)
        new_far = np.full(near.shape, np.inf, np.float32)
        new_far[r, c] = 1 - np.einsum("ij,ij->i", wanted[r], points[near[r, c]])
        all_found, all_far = np.hstack([found, np.where(fresh, near, -1)]), np.hstack([far, new_far])
        best = np.argpartition(all_far, beam - 1, axis=1)[:, :beam]
        found, far = all_found[rows, best], all_far[rows, best]
        followed = np.hstack([followed, np.zeros(near.shape, bool)])[rows, best]


def prune(points: np.ndarray, of: np.ndarray, near: np.ndarray, slack: float, degree: int) -> np.ndarray:
    """Up to ``degree`` edges for each node ``of``, from its candidates ``near`` (-1: none).

    The nearest candidate stays, and others that are ``slack`` times nearer to it than
    to the node go; then the nearest of what is left, and so on.
    """
    out = np.full((len(of), degree), -1)
    for a in range(0, len(of), 256):
        mine, some = of[a : a + 256], near[a : a + 256]
        rows = np.arange(len(mine))
        far = np.where((some >= 0) & (some != mine[:, None]), 1 - np.einsum("ij,ikj->ik", points[mine], points[some]), np.inf)
        order = np.argsort(far, axis=1)
        some, far = np.take_along_axis(some, order, 1), np.take_along_axis(far, order, 1)
        vectors, open_ = points[some], np.isfinite(far)
        for k in range(degree):
            first = open_.argmax(axis=1)
            any_left = open_[rows, first]
            if not any_left.any():
                break
            chosen = some[rows, first]
            out[a + rows[any_left], k] = chosen[any_left]
            apart = 1 - np.einsum("ij,ikj->ik", points[chosen], vectors)
            open_ &= (slack * apart > far) & (some != chosen[:, None])
    return out


def build_graph(vectors: np.ndarray, degree: int = DEGREE, beam: int = BEAM, slack: float = SLACK) -> tuple[np.ndarray, np.ndarray]:
    """(order, edges): the vectors' new order, whose first is near the middle, and up to ``degree`` edges for each."""
    points, random = unit(vectors), np.random.default_rng(len(vectors))
    order = np.arange(len(points))
    middle = int((points @ points.mean(axis=0)).argmax())
    order[[0, middle]] = order[[middle, 0]]
    points = points[order]
    n = len(points)
    edges = np.full((n, degree), -1)
    if n == 1:
        return order, edges
    edges[:, : degree // 4] = random.integers(0, n, (n, degree // 4))
    each = max(32, min(1024, n // 8, (1 << 26) // n))
    for how in (1.0, slack):
        turns = random.permutation(n)
        for a in range(0, n, each):
            of = turns[a : a + each]
            _, way = greedy_search(points, edges, points[of], beam)
            edges[of] = prune(points, of, np.hstack([way, edges[of]]), how, degree)
            # The new edges lead back as well; a node with too many is pruned again.
            back, to = np.repeat(of, degree), edges[of].ravel()
            back, to = back[to >= 0], to[to >= 0]
            far = 1 - np.einsum("ij,ij->i", points[back], points[to])
            by = np.lexsort((far, to))
            back, to = back[by], to[by]
            targets, first, count = np.unique(to, return_index=True, return_counts=True)
            place = np.arange(len(to)) - np.repeat(first, count)
            more = np.full((len(targets), min(int(count.max()), 3 * degree)), -1)
            fits = place < more.shape[1]
            more[np.repeat(np.arange(len(targets)), count)[fits], place[fits]] = back[fits]
            edges[targets] = prune(points, targets, np.hstack([edges[targets], more]), how, degree)
    return order, edges


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def _of_equal_size(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of a partition, apart for each length of vector."""
    held = list(batches)
    if held:
        table = pa.Table.from_batches(held)
        size = np.array([len(x) for x in table.column("vector").to_pylist()])
        for one in np.unique(size):
            yield table.filter(pa.array(size == one))


def build_index(vectors: DataFrame, shard_rows: int = 2000, neighbours: int = 5) -> DataFrame:
    """The written graph over all rows (id, vector): one row for each different vector, with its edges within its shard.

    A shard holds at least about ``shard_rows`` vectors, and more as the input grows
    (with its square root), so that neither a shard nor the number of shards that a
    query has to search grows in proportion.
    """
    distinct = materialize(distinct_vectors(vectors, neighbours + 1), "vectors")
    shards = max(1, round(distinct.rows / max(shard_rows, 16 * math.sqrt(distinct.rows))))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _of_equal_size(batches):
            order, edges = build_graph(_matrix(table.column("vector")))
            table = table.take(pa.array(order))
            columns = {"shard": table.column("shard"), "node": pa.array(np.arange(len(order), dtype=np.int32)), "ids": table.column("ids"),
                       "vector": table.column("vector"), "edges": pa.array(list(edges.astype(np.int32)), pa.list_(pa.int32()))}
            yield from pa.table(columns).combine_chunks().to_batches(max_chunksize=4096)

    dealt = distinct.df.select(F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int").alias("shard"), "vector", "ids")
    return cut(dealt.repartitionById(shards, "shard").mapInArrow(build, INDEX), "graph")


def search(index: DataFrame, queries: DataFrame, neighbours: int = 5, beam: int = SEARCH_BEAM) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``neighbours`` nearest rows found for each query (id, vector).

    Nearness is the cosine in double precision, ties going to the smaller id; a row is
    never its own neighbour. Only vectors of a query's length are compared with it.
    """
    shards = int(index.agg(F.max("shard")).first()[0] or 0) + 1

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _of_equal_size(batches):
            asks = np.array([x is None for x in table.column("node").to_pylist()])
            nodes, asked = table.filter(pa.array(~asks)).sort_by("node"), table.filter(pa.array(asks))
            if not len(nodes) or not len(asked):
                continue
            vectors, wanted = _matrix(nodes.column("vector")), _matrix(asked.column("vector"))
            points, lengths = unit(vectors), np.linalg.norm(vectors, axis=1)
            edges = np.array(nodes.column("edges").to_pylist())
            ids, own = nodes.column("ids").to_pylist(), [x[0] for x in asked.column("ids").to_pylist()]
            each = max(16, min(1024, (1 << 26) // len(points)))
            for a in range(0, len(wanted), each):
                some = wanted[a : a + each]
                found, _ = greedy_search(points, edges, unit(some), beam)
                scores = np.einsum("ikj,ij->ik", vectors[found], some) / (lengths[found] * np.linalg.norm(some, axis=1)[:, None])
                rows = []
                for me, near, score in zip(own[a : a + each], found.tolist(), scores.tolist(), strict=True):
                    all_near = [(-s, i) for x, s in zip(near, score, strict=True) if x >= 0 for i in ids[x] if i != me]
                    rows += zip(repeat(me), sorted(all_near)[:neighbours])
                yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1][1] for r in rows], pa.int64()),
                                                  pa.array([-r[1][0] for r in rows], pa.float64())], names=["query_id", "vec_id", "score"])

    nothing = lambda kind: F.lit(None).cast(kind)
    asked = queries.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), nothing("int").alias("node"),
                           F.array("id").alias("ids"), "vector", nothing("array<int>").alias("edges"))
    near = index.unionByName(asked).repartitionById(shards, "shard").mapInArrow(walk, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.distinct().withColumn("rank", rank).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")
