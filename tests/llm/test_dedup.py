"""Deduplication against brute force, on small made-up texts with NULLs, repeated rows and clashing column names."""

import hashlib
import random
import re
from collections import Counter

import pytest

import corpus_pipeline
from ordermart.llm import line_dedup, ngram_join, substring_dedup, suffix_dedup

SCHEMA = "doc_id long, text string, lang string, row_id long, doc string, removed long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def some_text(rng, n):
    return " ".join("".join(rng.choice("abcdeéßñ") for _ in range(rng.randint(1, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    texts = [some_text(rng, rng.randint(1, 200)) for _ in range(60)]
    passage = some_text(rng, 70)
    texts += [t + "\n" + passage + "\n" + some_text(rng, 30) for t in texts[:10]]
    texts += texts[:5]
    near = texts[20].split()
    texts += [" ".join(near[:-1] + ["x"]), " ".join(["Y"] + near[1:]), texts[3].upper()]
    texts += [None, "", " \n\t", "one", "one", some_text(rng, 9000), "ab " * 300]
    out = [(i, t, None, i % 3, "clash", 1) for i, t in enumerate(texts)]
    return [*out, out[0], out[-2], (None, texts[1], "en", None, None, None)]


@pytest.fixture()
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_suffix_dedup_removes_exactly_the_repeated_strings(docs, rows):
    texts = [(r[0], (r[1] or "").encode()) for r in rows]
    seen = Counter(x[i : i + 200] for _, x in texts for i in range(len(x) - 199))
    want = []
    for doc_id, x in texts:
        gone = bytearray(len(x))
        for i in range(len(x) - 199):
            if seen[x[i : i + 200]] > 1:
                gone[i : i + 200] = b"\1" * 200
        want.append((str(doc_id), hashlib.sha256(bytes(b for b, g in zip(x, gone, strict=True) if not g)).hexdigest()))
    got = suffix_dedup.drop_repeated_strings(docs).select("doc.doc_id", "kept", "removed").collect()
    assert sorted(want) == sorted((str(r.doc_id), hashlib.sha256(r.kept).hexdigest()) for r in got)


def components_by_all_pairs(rows):
    """(id, number of shingles, component) for each row, by comparing every two of them."""
    lower = {i: i + 32 for i in range(65, 91)}

    def shingles(text):
        words = WORD.findall((text or "").translate(lower))
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [(r[0], shingles(r[1])) for r in rows]
    group = list(range(len(sets)))
    for i, (_, a) in enumerate(sets):
        for j, (_, b) in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {}
    for (doc_id, _), g in zip(sets, group, strict=True):
        if doc_id is not None:
            least[g] = min(doc_id, least.get(g, doc_id))
    return sorted(str((d, len(s), least.get(g))) for (d, s), g in zip(sets, group, strict=True))


def test_ngram_components_match_all_pairs(docs, rows):
    assert sorted(str(tuple(r)) for r in ngram_join.link_documents(docs).collect()) == components_by_all_pairs(rows)


def test_ngram_components_of_large_groups_of_edited_copies(spark):
    rng = random.Random(11)
    texts = []
    for edits in (1, 3, 5):
        words = some_text(rng, 160).split()
        for _ in range(40):
            copy = list(words)
            for _ in range(rng.randint(0, edits)):
                copy[rng.randrange(len(copy))] = some_text(rng, 1) + "x"
            texts.append(" ".join(copy))
    passage = some_text(rng, 100)
    texts += [some_text(rng, rng.randint(10, 60)) + " " + passage for _ in range(60)]
    # Of each text a part that has just enough of its shingles, and one that has one too few.
    for n in (4, 12, 36, 100, 400):
        words = some_text(rng, n + 4).split()
        texts += [" ".join(words), " ".join(words[: 3 * n // 4 + 4]), " ".join(words[1 : 3 * n // 4 + 4])]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert sorted(str(tuple(r)) for r in ngram_join.link_documents(docs).collect()) == components_by_all_pairs(rows)


def test_substring_dedup_keeps_first_occurrences(docs, rows):
    got = substring_dedup.drop_repeated_substrings(docs)
    assert got.columns == [*docs.columns, "removed_bytes"]
    by_id = {r.doc_id: r for r in got.where("doc_id is not null").collect()}
    for i in range(10):
        whole, own = rows[60 + i][1], by_id[60 + i]
        # The first part repeats document i, and the passage repeats from the second copy on.
        assert own.removed_bytes > 0 and len(own.text) < len(whole)
        assert own.removed_bytes == len(whole.encode()) - len(own.text.encode())
    assert by_id[20].text == rows[20][1] and by_id[30].removed_bytes == 0
    assert got.where("text is null").count() == 1 and got.count() == len(rows)


def test_chunks_resist_insertions():
    import numpy as np
    import pyarrow as pa

    from ordermart.llm.text import blocks

    text = some_text(random.Random(1), 3000)
    chunks = []
    for t in (text, text[:4000] + "inserted" + text[4000:]):
        (block,) = blocks(pa.array([t]))
        starts = substring_dedup.chunk_starts(block, 24)
        chunks.append(set(block.digests(starts, np.append(starts[1:], len(block.data))).tolist()))
    assert len(chunks[0] - chunks[1]) <= 4


def test_line_dedup_deletes_later_runs_only(spark):
    docs = spark.createDataFrame([
        (1, "a\nb\nc\nd"), (2, "x\na\nb\n\nc\ny"), (3, "a\nz"), (4, "only"), (5, "only"), (6, None), (7, ""), (8, "\n \n"), (8, "\n \n"), (None, "q\nr\ns"), (9, "q\nr\ns\nz")],
        "doc_id long, text string")
    got = {r.doc_id: (r.text, r.removed_lines) for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got == {1: ("a\nb\nc\nd", 0), 2: ("x\ny", 3), 3: ("a\nz", 0), 4: ("only", 0), 5: ("", 1), 6: (None, 0), 7: ("", 0),
                   8: ("\n \n", 0), None: ("q\nr\ns", 0), 9: ("z", 3)}


def test_line_dedup_finds_single_lines_between_new_neighbours(spark, docs, rows):
    notice, plain = "All rights reserved by the owner.", "没有空格的一行文字也算长"
    texts = {1: f"a\n{notice}\nb\n}}", 2: f"c\n{notice}\nd", 3: f"{notice}\ne\n}}", 4: f"{plain}\nf", 5: f"g\n\n{plain}\n\nh\n{plain}",
             6: "k\nl", 7: "l\nm", 8: "k\nl\nm"}
    got = line_dedup.drop_repeated_lines(spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)).collect()
    assert {r.doc_id: (r.text, r.removed_lines) for r in got} == {
        1: (texts[1], 0), 2: ("c\nd", 1), 3: ("e\n}", 1), 4: (texts[4], 0), 5: ("g\n\n\nh", 2), 6: ("k\nl", 0), 7: ("l\nm", 0), 8: ("", 3)}
    # No line of three words or more is left twice, and none is lost.
    left = Counter(x for r in line_dedup.drop_repeated_lines(docs.distinct()).collect() for x in (r.text or "").split("\n") if len(WORD.findall(x)) > 2)
    assert left == Counter({x for r in rows for x in (r[1] or "").split("\n") if len(WORD.findall(x)) > 2})


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    rng = random.Random(3)
    a, b, c, d = (some_text(rng, 60) for _ in range(4))
    rows = [(1, a), (2, a + " x"), (2, b), (3, c), (3, c), (None, d), (None, d), (None, a), (4, " "), (4, " "), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = corpus_pipeline.near_duplicates(spark, docs, "")
    assert got.columns == docs.columns
    assert Counter(map(tuple, got.collect())) == Counter([(1, a), (2, b), (3, c), (None, d), (4, " "), (4, " "), (5, None)])


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert suffix_dedup.drop_repeated_strings(empty).count() == 0
    assert ngram_join.link_documents(empty).count() == 0
    assert substring_dedup.drop_repeated_substrings(empty).count() == 0
    assert line_dedup.drop_repeated_lines(empty).count() == 0
