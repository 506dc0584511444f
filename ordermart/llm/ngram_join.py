"""Documents that share most of their word shingles: an exact Jaccard self-join and its components."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.components import components
from ordermart.llm.repeats import first_of_groups, pack, partitions_of
from ordermart.llm.text import Block, blocks, mix, slices
from ordermart.session import Materialized, cut, materialize

SIGNATURE_BITS = 2048
BUCKET_SHINGLES, BUCKET_TILES = 1 << 22, 1 << 19
_ENTRY = {"nodes": np.int64, "sizes": np.uint32, "counts": np.uint32, "keys": np.dtype("V6"), "ranks": np.uint8}
_PLACES = np.random.default_rng(5).integers(1, 1 << 62, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(block: Block, words: int) -> Iterator[tuple[int, np.ndarray, int]]:
    """For each text with words: its index, its sorted set of shingle digests, and one digest for the whole set."""
    begin, end = block.words(lower=True)
    digests = block.digests(begin, end)
    bounds = np.searchsorted(begin, block.starts)
    rolled = np.zeros(max(0, len(digests) - words + 1), np.uint64)
    for k in range(words):
        rolled += digests[k : k + len(rolled)] * _PLACES[k]
    rolled = mix(rolled)
    for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
        if b - a >= words:
            found = np.unique(rolled[a : b - words + 1])
        elif b > a:
            found = mix(np.array([(digests[a:b] * _PLACES[: b - a]).sum() + np.uint64(b - a)], np.uint64))
        else:
            continue
        yield block.first + i, found, int(mix(np.array([found.sum() + np.uint64(len(found))], np.uint64)).view(np.int64)[0])


def signature(found: np.ndarray) -> bytes:
    """A bitmap with one bit set for each hashed shingle."""
    bits = np.zeros(SIGNATURE_BITS, np.uint8)
    bits[(found % np.uint64(SIGNATURE_BITS)).astype(np.int64)] = 1
    return np.packbits(bits).tobytes()


def most_shared(a: np.ndarray, b: np.ndarray, n: np.ndarray) -> np.ndarray:
    """For rows of bitmaps of ``n`` shingles together: how many they share at most, as each differing bit is a shingle of one set only."""
    return (n - np.bitwise_count(a ^ b).sum(axis=1, dtype=np.int64)) // 2


def linked(a: Column, b: Column, size_a: Column, size_b: Column, percent: int) -> Column:
    """The exact test on two packed sorted arrays of shingles, which may leave out those that no other set has."""

    def test(a: pa.Array, b: pa.Array, total: pa.Array) -> pa.Array:
        out = []
        for x, y, size in zip(a, b, total.to_pylist(), strict=True):
            x, y = (_long(np.frombuffer(side.as_buffer(), np.uint8)) for side in (x, y))
            at = np.searchsorted(y, x)
            shared = int((y[np.minimum(at, len(y) - 1)] == x).sum())
            out.append(100 * shared >= percent * (size - shared))
        return pa.array(out, pa.bool_())

    return F.arrow_udf(test, "boolean")(a, b, size_a + size_b)


def _scan(docs: DataFrame, words: int) -> Materialized:
    """A row for each document (id, node, size), and rows of shingles that repeat within a batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            nodes, sizes, sets = [None] * batch.num_rows, [0] * batch.num_rows, {}
            for block in blocks(batch.column("text")):
                for i, found, node in shingle_sets(block, words):
                    nodes[i], sizes[i], sets[node] = node, len(found), found
            none = pa.nulls(batch.num_rows, pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()), none, none], names=names)
            key = np.sort(np.concatenate(list(sets.values()))) if sets else np.zeros(0, np.uint64)
            starts = np.flatnonzero(first_of_groups(key)) if len(key) else np.zeros(0, np.int64)
            n = np.diff(np.append(starts, len(key)))
            often = n > 2
            if often.any():
                yield pa.RecordBatch.from_arrays([pa.nulls(1, pa.int64())] * 3 + [
                    pa.array([key[starts[often]].tobytes()], pa.binary()), pa.array([n[often].astype(np.int64).tobytes()], pa.binary())], names=names)

    names = ["id", "node", "size", "often", "times"]
    return materialize(docs.mapInArrow(run, "id long, node long, size long, often binary, times binary"), "shingles", shingles=F.coalesce(F.sum("size"), F.lit(0)))


def _frequent(scanned: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` of the most frequent shingles, sorted, with the logarithm of their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(key, np.int64)), pa.array(np.frombuffer(n, np.int64))], names=["key", "n"])

    counts = cut(scanned.where("often is not null").select("often", "times").mapInArrow(run, "key long, n long")
                 .groupBy("key").agg(F.floor(F.log2(F.sum("n"))).cast("int").alias("n")), "frequent")
    least, held = 64, 0
    for row in counts.groupBy("n").count().orderBy(F.desc("n")).collect():
        held += row["count"]
        if held > most:
            break
        least = row["n"]
    table = counts.where(F.col("n") >= least).toArrow()
    key, n = table.column("key").to_numpy().view(np.uint64), table.column("n").to_numpy()
    order = np.argsort(key)
    return key[order], n[order].astype(np.uint8)


def _dealt(rows: DataFrame, parts: int) -> DataFrame:
    """Rows of one ``bucket`` side by side in one task, so that a task holds one bucket at a time."""
    return rows.repartitionById(parts, F.col("bucket") % parts).sortWithinPartitions("bucket")


def _by_bucket(batches: Iterator[pa.RecordBatch], types: dict[str, type]) -> Iterator[list[np.ndarray]]:
    """For each bucket, its packed columns as arrays."""
    rows = (x for batch in batches for x in batch.to_pylist())
    for _, group in groupby(rows, key=lambda x: x["bucket"]):
        group = list(group)
        yield [np.frombuffer(b"".join(x[name] for x in group), t) for name, t in types.items()]


def _packed(bucket: np.ndarray, node: np.ndarray, size: np.ndarray, key: np.ndarray, rank: np.ndarray) -> pa.RecordBatch:
    """One row for each bucket that occurs, with its shingles; a node and its size stand once for all that follow each other.

    The entries of a node must lie side by side.
    """
    order = np.argsort(bucket, kind="stable")
    bucket, node = bucket[order], node[order]
    starts = np.flatnonzero(first_of_groups(bucket))
    runs = np.flatnonzero(first_of_groups(bucket) | first_of_groups(node))
    by_key, by_run = np.append(starts, len(order)), np.append(np.searchsorted(runs, starts), len(runs))
    return pa.RecordBatch.from_arrays([
        pa.array(bucket[starts].astype(np.int32)), pack(node[runs], by_run), pack(size[order[runs]].astype(np.uint32), by_run),
        pack(np.diff(np.append(runs, len(order))).astype(np.uint32), by_run), pack(_short(key[order]), by_key), pack(rank[order], by_key)], names=["bucket", *_ENTRY])


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Node, size, shingle and rank of each entry of ``_packed`` rows, bucket by bucket."""
    for node, size, count, key, rank in _by_bucket(batches, _ENTRY):
        yield np.repeat(node, count), np.repeat(size, count), _long(key), rank


def _short(keys: np.ndarray) -> np.ndarray:
    """The lower six bytes of each digest: two sets of 1,000 shingles mistake one with a chance of 1 in 280 million."""
    return np.ascontiguousarray(keys.view(np.uint8).reshape(-1, 8)[:, :6]).view("V6").ravel()


def _long(keys: np.ndarray) -> np.ndarray:
    keys = keys.view(np.uint8).reshape(-1, 6)
    out = np.zeros((len(keys), 8), np.uint8)
    out[:, :6] = keys
    return out.view(np.uint64).ravel()


def _shared(docs: DataFrame, words: int, percent: int, frequent: tuple[np.ndarray, np.ndarray], buckets: int) -> DataFrame:
    """(node, size, n, signature, rarest, shingles) of the sets of which enough shingles occur in other sets too.

    A set with a link has ``percent`` of its shingles in another one, so all others
    are done with here. ``shingles`` holds the ``n`` shared with any set, sorted: no
    other can be part of an intersection. Of ``rarest``, every linked set has one
    among its own, as all sets are put in the same order. A passage that many texts
    hold comes last in it.
    """
    parts = partitions_of(docs)
    often, times = frequent
    schema = "bucket int, " + ", ".join(f"{c} binary" for c in _ENTRY)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = {node: found for block in blocks(batch.column("text")) for _, found, node in shingle_sets(block, words)}
            if not sets:
                continue
            size = np.array([len(s) for s in sets.values()], np.uint32)
            key, node = np.concatenate(list(sets.values())), np.repeat(np.array(list(sets), np.int64), size)
            rank = np.zeros(len(key), np.uint8)
            if len(often):
                at = np.minimum(np.searchsorted(often, key), len(often) - 1)
                rank = np.where(often[at] == key, 4 * times[at], 0).astype(np.uint8)
            key &= np.uint64((1 << 48) - 1)
            # Frequent shingles are known to be shared. They go with their set, so no task gets all sets of one shingle.
            bucket = np.where(rank > 0, node.view(np.uint64), key) % np.uint64(buckets)
            yield _packed(bucket, node, np.repeat(size, size), key, rank)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for node, size, key, rank in _unpacked(batches):
            order = np.argsort(key, kind="stable")
            starts = np.flatnonzero(first_of_groups(key[order]))
            n = np.diff(np.append(starts, len(key)))
            order = order[np.repeat(n > 1, n) | (rank[order] > 0)]
            order = order[np.lexsort((node[order], key[order]))]
            if not len(order):
                continue
            order = order[first_of_groups(key[order]) | first_of_groups(node[order])]
            starts = np.flatnonzero(first_of_groups(key[order]))
            n = np.diff(np.append(starts, len(order)))
            known = rank[order]
            found = np.where(known > 0, known, np.repeat(4 * np.log2(n), n).astype(np.uint8))
            order, found = order[found > 0], found[found > 0]
            if len(order):
                together = np.argsort(node[order], kind="stable")
                order, found = order[together], found[together]
                yield _packed(node[order].view(np.uint64) % np.uint64(buckets), node[order], size[order], key[order], found)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for node, size, key, rank in _unpacked(batches):
            order = np.lexsort((key, rank, node))
            order = order[first_of_groups(key[order]) | first_of_groups(node[order])]
            node, size, key = node[order], size[order].astype(np.int64), key[order]
            starts = np.flatnonzero(first_of_groups(node))
            ends = np.append(starts[1:], len(node))
            enough = 100 * (ends - starts) >= percent * size[starts]
            least = -(-percent * size[starts] // 100)
            rows = [(int(node[a]), int(size[a]), b - a, signature(key[a:b]), _short(key[a : b - needed + 1]).tobytes(), _short(np.sort(key[a:b])).tobytes())
                    for a, b, needed in zip(starts[enough].tolist(), ends[enough].tolist(), least[enough].tolist(), strict=True)]
            for at in range(0, len(rows), 1000):
                columns = zip(zip(*rows[at : at + 1000], strict=True), [pa.int64()] * 3 + [pa.binary()] * 3, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in columns], names=["node", "size", "n", "signature", "rarest", "shingles"])

    counted = _dealt(docs.mapInArrow(send, schema), parts).mapInArrow(count, schema)
    return _dealt(counted, parts).mapInArrow(gather, "node long, size long, n long, signature binary, rarest binary, shingles binary")


def _bands(size: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The size band of each set, and whether it belongs to the one below too: two sizes close enough for a link share a band."""
    step = np.log(size) / np.log(100 / percent) if percent < 100 else size.astype(float) * 3
    return (step // 3).astype(np.int64), step % 3 < 1.001


def _candidates(sets: DataFrame, percent: int, buckets: int, orders: int) -> DataFrame:
    """Pairs (a, b) of sets that are not connected yet, lie in one tile and may be similar enough by sizes and bitmaps.

    ``sets`` has a column ``root``, equal for connected sets. A tile is the sets of one
    size band with one of their rarest shingles in common. With ``orders``, each set is
    paired with one other for each of so many random orders: of the first sets of its tiles,
    the most similar. This connects most copies, however large their group. With 0, all
    pairs are compared.
    """
    parts = partitions_of(sets)
    entry = {"tiles": np.uint64, "counts": np.int64, "nodes": np.int64, "roots": np.int64, "sizes": np.int64, "numbers": np.int64, "signatures": np.uint64}
    schema = "bucket int, " + ", ".join(f"{c} binary" for c in entry)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, 1000) for whole in batches for at in range(0, whole.num_rows, 1000)):
            rare = [_long(np.frombuffer(x.as_buffer(), np.uint8)) for x in batch.column("rarest")]
            row, key = np.repeat(np.arange(len(rare)), [len(x) for x in rare]), np.concatenate(rare)
            node, root, size, n = (batch.column(c).to_numpy() for c in ("node", "root", "size", "n"))
            band, below = (x[row] for x in _bands(size, percent))
            tile = np.concatenate([mix(key + band.view(np.uint64)), mix(key + band.view(np.uint64) - np.uint64(1))[below]])
            row, bucket = np.concatenate([row, row[below]]), (tile % np.uint64(buckets)).astype(np.int32)
            order = np.lexsort((row, bucket))
            tile, row, bucket = tile[order], row[order], bucket[order]
            # A set is sent once to each bucket, however many of its tiles lie there.
            runs = np.flatnonzero(first_of_groups(bucket) | first_of_groups(row))
            starts = np.flatnonzero(first_of_groups(bucket))
            by_tile, by_run = np.append(starts, len(bucket)), np.append(np.searchsorted(runs, starts), len(runs))
            of = row[runs]
            bits = np.frombuffer(b"".join(batch.column("signature").to_pylist()), f"V{SIGNATURE_BITS // 8}")
            columns = [np.diff(np.append(runs, len(row))), node[of], root[of], size[of], n[of], bits[of]]
            yield pa.RecordBatch.from_arrays([pa.array(bucket[starts]), pack(tile, by_tile), *(pack(c, by_run) for c in columns)], names=["bucket", *entry])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile, count, node, root, size, n, bits in _by_bucket(batches, entry):
            bits = bits.reshape(len(node), -1)
            of = np.repeat(np.arange(len(node)), count)
            for turn in range(1, orders + 1) or (0,):
                order = np.lexsort((mix(node.view(np.uint64) + np.uint64(turn))[of] if turn else size[of], tile))
                sorted_tile, member = tile[order], of[order]
                starts = np.flatnonzero(first_of_groups(sorted_tile))
                members = np.diff(np.append(starts, len(tile)))
                apart = np.repeat(np.minimum.reduceat(root[member], starts) != np.maximum.reduceat(root[member], starts), members)
                if turn:
                    pairs = [(member[apart], np.repeat(member[starts], members)[apart])]
                else:
                    pairs = _neighbours(sorted_tile[apart], member[apart], size, percent)
                for x, y in pairs:
                    fits = (root[x] != root[y]) & (100 * np.minimum(size[x], size[y]) >= percent * np.maximum(size[x], size[y]))
                    x, y = np.divmod(np.unique(x[fits] * len(node) + y[fits]), len(node))
                    for at in range(0, len(x), 1 << 16):
                        a, b = x[at : at + (1 << 16)], y[at : at + (1 << 16)]
                        shared, total = most_shared(bits[a], bits[b], n[a] + n[b]), size[a] + size[b]
                        a, b, score = (v[100 * shared >= percent * (total - shared)] for v in (node[a], node[b], shared / (total - shared)))
                        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(a), turn, np.int32)), pa.array(a), pa.array(b), pa.array(score)], names=["turn", "a", "b", "score"])

    found = _dealt(sets.select("node", "root", "size", "n", "signature", "rarest").mapInArrow(send, schema), parts).mapInArrow(compare, "turn int, a long, b long, score double")
    if orders:
        found = found.groupBy("a", "turn").agg(F.max(F.struct("score", "b")).alias("best")).select("a", "best.b")
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _neighbours(tile: np.ndarray, of: np.ndarray, size: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs within tiles sorted by size: each set meets the next ones until they are too large."""
    at, gap, held, waiting = np.arange(len(tile)), 0, [], 0
    while len(at):
        gap += 1
        at = at[at + gap < len(tile)]
        at = at[(tile[at] == tile[at + gap]) & (100 * size[of[at]] >= percent * size[of[at + gap]])]
        x, y = of[at], of[at + gap]
        held.append((np.minimum(x, y), np.maximum(x, y)))
        waiting += len(at)
        if waiting > 1 << 21 or not len(at):
            yield tuple(np.concatenate(side) for side in zip(*held, strict=True))
            held, waiting = [], 0


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that are similar enough by their exact intersection."""
    side = lambda x: sets.select(F.col("node").alias(x), F.col("size").alias(f"size_{x}"), F.col("shingles").alias(f"set_{x}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    return both.where(linked(F.col("set_a"), F.col("set_b"), F.col("size_a"), F.col("size_b"), percent)).select("a", "b")


def link_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 75,
                   most_frequent: int = 500_000) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of ``docs``.

    Texts link when the Jaccard similarity of their sets of ``words``-word shingles
    is ``percent`` / 100 or more; a component is named by its smallest id. Texts
    with equal sets are one node. Nodes of similar size with a rare shingle in common
    form a tile. First each node is compared with two others of its tiles, which
    connects most groups of copies; then all pairs of a tile that are still apart.
    Sizes and bitmaps rule out most pairs before the exact test.

    NULL and empty texts have no shingles and link with nothing. A NULL id never
    names a component that has others.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    scanned = _scan(rows, words)
    known = scanned.df.where("often is null").select("id", "node", "size")
    parts = partitions_of(docs)
    buckets = parts * -(-max(1, scanned.metrics["shingles"]) // (parts * BUCKET_SHINGLES))
    sets = materialize(_shared(rows, words, percent, _frequent(scanned.df, most_frequent), buckets), "sets", rare=F.coalesce(F.sum(F.octet_length("rarest")) / 6, F.lit(0)))
    # Each bucket gets a set's bitmap once, so few large ones send least.
    buckets = 1 + int(sets.metrics["rare"]) // BUCKET_TILES
    links = roots = None
    for orders in (2, 0) if sets.rows else ():
        apart = sets.df.withColumn("root", F.col("node")) if roots is None else sets.df.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
        found = materialize(_links(_candidates(apart, percent, buckets, orders), sets.df, percent), "links")
        if found.rows:
            links = found.df if links is None else links.union(found.df)
            roots = cut(components(links), "roots")
    named = known.select("id", "size", F.coalesce("node", F.xxhash64("id", F.lit("none"))).alias("node"))
    if roots is not None:
        named = named.join(roots, "node", "left").select("id", "size", F.coalesce("root", "node").alias("node"))
    smallest = named.groupBy("node").agg(F.min("id").alias("component_id"))
    return named.join(smallest, "node").select(F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), "component_id")
