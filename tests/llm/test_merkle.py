"""The manifest of hashed documents against a plain tree of lists."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordermart.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree long, root string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def levels_of(level):
    out = [level]
    while len(out[-1]) > 1:
        out.append([digest("".join(out[-1][i : i + 3])) for i in range(0, len(out[-1]), 3)])
    return out


def path(levels, i):
    for level in levels[:-1]:
        run = level[i - i % 3 : i - i % 3 + 3]
        yield "".join(run[: i % 3]), "".join(run[i % 3 + 1 :])
        i //= 3


def expected(rows):
    values = lambda row: "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5])
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(((row[0] is not None, row[0] or 0), digest(values(row)), row[0]))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: levels_of([x[1] for x in sorted(groups[s])]) for s in order}
    top = levels_of([trees[s][-1][0] for s in order])
    for k, s in enumerate(order):
        for i, x in enumerate(sorted(groups[s])):
            yield x[2], x[1], trees[s][-1][0], top[-1][0], [*path(trees[s], i), *path(top, k)]


@pytest.mark.parametrize("height", [1, 2, merkle.HEIGHT])
def test_manifest_equals_a_plain_tree(spark, height):
    rows = [(i * 7 % 101, ("big", "big", "é", None, "")[i % 5], None if i % 4 else "en", i, f"text\n{i}", 1, "clash") for i in range(101)]
    rows += [(500, "alone", None, None, None, None, None), (None, "big", None, None, "x", 1, None), rows[0], (3, "big", "de", 1, "other text", 1, "clash")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = merkle.manifest(docs, height=height, keep=["n_chars", "root"]).collect()
    key = lambda r: (str(r[0]), r[1], str(r[4]))
    found = [(r[0], r[1], r[2], r[3], [tuple(s) for s in r[4]]) for r in got]
    assert sorted(found, key=key) == sorted(expected(rows), key=key)
    assert {r[0]: r[5] for r in got if r[0] == 500} == {500: None}


def test_only_what_was_hashed_leads_to_the_root(spark):
    docs = spark.createDataFrame([(i, "s", "en", 1, f"{i}\n") for i in range(30)], "doc_id long, source string, lang string, n_chars long, text string")
    received = F.when(F.col("doc_id") % 3 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    docs = docs.withColumn("received", merkle.leaf("doc_id", "source", "lang", "n_chars", received))
    proven = merkle.manifest(docs, keep=["received"], height=2)
    got = proven.select("doc_id", merkle.fold(F.col("received"), F.col("proof")) == F.col("root")).collect()
    assert dict(got) == {i: i % 3 != 0 for i in range(30)}


def test_one_document_and_none(spark):
    docs = spark.createDataFrame([(1, "s", None, None, None)], "doc_id long, source string, lang string, n_chars long, text string")
    one = merkle.manifest(docs).select("leaf", "root", "proof", merkle.proof_digest(F.col("proof"))).collect()
    assert one[0][0] == one[0][1] == digest("1:11:s---") and one[0][2] == [] and one[0][3] == digest("")
    assert merkle.manifest(docs.limit(0)).collect() == []


def test_every_node_has_a_place_and_lower_halves_lie_together():
    for levels in range(1, 8):
        at = merkle.places(levels)
        assert [len(x) for x in at] == [3**k for k in range(levels)]
        assert sorted(np.concatenate(at).tolist()) == list(range((3**levels - 1) // 2))
    # Four levels: the upper two take places 0 to 3, and each of nine lower trees the next four.
    assert merkle.places(4)[2].tolist() == list(range(4, 40, 4)) and merkle.places(4)[3][:3].tolist() == [5, 6, 7]
