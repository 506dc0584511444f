"""Spelling variants: words that differ by one letter, found through numbered trie nodes.

All words form a trie, and all reversed words another. A word with one letter
skipped is the pair (node of what comes before, node of what comes after); a word
with a letter still to be inserted is such a pair too. Equal pairs are exactly the
words that differ by one replaced, missing or added letter, so two integers stand
for each string that would otherwise be compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.repeats import partitions_of
from ordermart.session import cut, materialize

LETTERS = "A-Za-zÀ-ÿ"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
GAP, SKIP, SKIP_IN_RUN = 0, 1, 2


def word_counts(docs: DataFrame, text_col: str = "text", min_length: int = 6, min_count: int = 5) -> DataFrame:
    """(word, n): maximal runs of letters with A-Z lower-cased, of at least that length and number.

    NULL and empty texts have no words.
    """
    runs = docs.select(F.explode(F.regexp_extract_all(text_col, F.lit(f"[{LETTERS}]{{{min_length},}}"), 0)).alias("run"))
    as_written = runs.groupBy("run").agg(F.count(F.lit(1)).alias("n"))
    return as_written.groupBy(F.translate("run", _UPPER, _LOWER).alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def numbered_nodes(keys: DataFrame, named: bool = False) -> DataFrame:
    """``keys`` (key, ...) with ``nodes``: the trie nodes from the root to the whole key.

    Keys are dealt out in order between some border strings. Nodes on the path to a
    border can have keys on both sides of it, so they are numbered beforehand; every
    other node lies within one part, which numbers it when its first key comes.
    ``named`` adds ``id``, which numbers the keys themselves in code-point order.
    """
    parts = partitions_of(keys)
    some = sorted(r.key for r in keys.select(F.left("key", F.lit(64)).alias("key")).orderBy(F.xxhash64("key"), "key").limit(32 * parts).collect())
    borders = sorted({some[len(some) * k // parts] for k in range(1, parts)}) if some else []
    on_border = {"": 0}
    for border in borders:
        for depth in range(1, len(border) + 1):
            on_border.setdefault(border[:depth], -len(on_border))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = np.array(borders, dtype=object)
        for batch in batches:
            part = np.searchsorted(edges, np.array(batch.column("key").to_pylist(), dtype=object), side="right")
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(part.astype(np.int32))], names=[*batch.schema.names, "part"])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, path, made, rank = None, "", [0], 0, 0
        for batch in batches:
            nodes, ids = [], []
            for key, now in zip(batch.column("key").to_pylist(), batch.column("part").to_pylist(), strict=True):
                if now != part:
                    part, before, path, made, rank = now, "", [0], 0, 0
                same = next((i for i, (a, b) in enumerate(zip(before, key, strict=False)) if a != b), min(len(before), len(key)))
                del path[same + 1 :]
                for depth in range(same + 1, len(key) + 1):
                    node = on_border.get(key[:depth]) if path[-1] <= 0 else None
                    if node is None:
                        made += 1
                        node = (part << 40) + made
                    path.append(node)
                before, rank = key, rank + 1
                nodes.append(path.copy())
                ids.append((part << 40) + rank)
            out = [*batch.columns[:-1], pa.array(nodes, pa.list_(pa.int64()))] + ([pa.array(ids, pa.int64())] if named else [])
            yield pa.RecordBatch.from_arrays(out, names=[*batch.schema.names[:-1], "nodes"] + (["id"] if named else []))

    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in keys.schema)
    dealt = keys.mapInArrow(deal, f"{columns}, part int").repartitionById(parts, "part").sortWithinPartitions("part", "key")
    return dealt.mapInArrow(number, f"{columns}, nodes array<bigint>" + (", id long" if named else ""))


def _pairs(words: DataFrame) -> DataFrame:
    """(before, after, id, n, kind) for every place in each word (id, n, word, prefixes, suffixes).

    ``GAP`` leaves nothing out; ``SKIP`` leaves out the letter at that place. Of equal
    letters side by side only the last counts as missing from another word, so that no
    two words meet twice.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 2000):
                batch = whole.slice(at, 2000)
                prefix, suffix = (batch.column(c).flatten().to_numpy() for c in ("prefixes", "suffixes"))
                size = np.diff(batch.column("prefixes").offsets.to_numpy())
                row = np.repeat(np.arange(len(size)), size)
                start = np.cumsum(size) - size
                place = np.arange(len(prefix))
                rest = 2 * start[row] + size[row] - 1 - place
                letters = np.frombuffer("".join(batch.column("word").to_pylist()).encode("utf-32-le"), np.uint32)
                inside = place - start[row] < size[row] - 1
                letter = (place - row)[inside]
                doubled = np.zeros(len(letter), bool)
                doubled[:-1] = (letters[1:] == letters[:-1]) & (row[inside][1:] == row[inside][:-1])
                rows = np.concatenate([row, row[inside]])
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate([prefix, prefix[inside]])),
                    pa.array(np.concatenate([suffix[rest], suffix[rest[inside] - 1]])),
                    pa.array(batch.column("id").to_numpy()[rows]), pa.array(batch.column("n").to_numpy()[rows]),
                    pa.array(np.concatenate([np.full(len(row), GAP), np.where(doubled, SKIP_IN_RUN, SKIP)]).astype(np.int8)),
                ], names=["before", "after", "id", "n", "kind"])

    return words.select("id", "n", "word", "prefixes", "suffixes").mapInArrow(run, "before long, after long, id long, n long, kind tinyint")


def near_words(words: DataFrame) -> DataFrame:
    """(id, n_near, best): how many words differ by one letter, and the most frequent of them (n, then the first).

    A pair of nodes belongs to at most one whole word and to as many words with a
    letter left out as there are letters, which bounds each group. Only counts and
    the best neighbour leave it.
    """
    member = F.struct("n", (-F.col("id")).alias("order"), "kind")
    groups = _pairs(words).groupBy("before", "after").agg(F.sort_array(F.collect_list(member), asc=False).alias("all")).where(F.size("all") > 1)
    near = lambda x, y: (x.order != y.order) & (((x.kind != GAP) & (y.kind != GAP)) | ((x.kind + y.kind == SKIP) & (x.kind != y.kind)))
    found = groups.select(F.explode(F.transform("all", lambda x: F.struct(
        (-x.order).alias("id"), F.filter("all", lambda y: near(x, y)).alias("near")))).alias("x")).select(
        "x.id", F.size("x.near").alias("n_near"), F.get("x.near", F.lit(0)).alias("best")).where("n_near > 0")
    return found.groupBy("id").agg(F.sum("n_near").alias("n_near"), F.max(F.struct("best.n", "best.order")).alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """(id, root) for every link (id, form), followed to its end; each round doubles the steps taken."""
    up = materialize(forms.select("id", F.col("form").alias("root")), "forms")
    while True:
        above = up.df.select(F.col("id").alias("root"), F.col("root").alias("top"))
        moved = up.df.join(above, "root", "left")
        up = materialize(moved.select("id", F.coalesce("top", "root").alias("root"), F.col("top").isNotNull().alias("moved")), "forms", moves=F.count_if("moved"))
        if not up.metrics["moves"]:
            return up.df.select("id", "root")


def group_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each distinct ``word`` with its count ``n``.

    ``form`` is the most frequent word that differs by exactly one inserted, deleted or
    replaced code point (ties: the first in code-point order), if it occurs at least
    ``times`` times as often; ``root`` is where following the forms ends, and the word
    itself if it has none. NULL and empty words are left out; an empty table gives an
    empty result.
    """
    given = cut(words.where("word <> ''").select(F.col("word").alias("key"), F.col("n").cast("long").alias("n")), "words")
    forward = cut(numbered_nodes(given, named=True), "prefixes").withColumnsRenamed({"key": "word", "nodes": "prefixes"})
    backward = numbered_nodes(forward.select(F.reverse("word").alias("key"), "id")).select("id", F.col("nodes").alias("suffixes"))
    near = near_words(forward.join(backward, "id"))
    known = forward.select("id", "word", "n")
    judged = cut(known.join(near, "id", "left").select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(F.col("best.n") >= times * F.col("n"), F.struct((-F.col("best.order")).alias("id"), "best.n")).alias("form")), "judged")
    linked = judged.where("form is not null").select("id", F.col("form.id").alias("form"))
    spelled = lambda name: known.select(F.col("id").alias(f"{name}_id"), F.col("word").alias(name))
    ends = linked.join(_roots(linked), "id").withColumnsRenamed({"form": "form_id", "root": "root_id"})
    ends = ends.join(spelled("form"), "form_id").join(spelled("root"), "root_id").select("id", F.col("form").alias("form_word"), "root")
    return judged.join(ends, "id", "left").select("word", F.col("form_word").alias("form"), F.coalesce("root", "word").alias("root"),
                                                  "n", F.col("n_near").cast("long").alias("n_near"), F.col("form.n").alias("form_n"))
