"""Spelling variants against brute force over every possible edit, on made-up words."""

import random
from collections import Counter

from ordermart.llm import spelling

SCHEMA = "word string, n long, id long, nodes string"


def expected(counts, times=5):
    letters = sorted({c for w in counts for c in w})

    def near(w):
        edits = {w[:i] + w[i + 1 :] for i in range(len(w))}
        edits |= {w[:i] + c + w[j:] for i in range(len(w) + 1) for c in letters for j in (i, i + 1)}
        return [x for x in edits - {w} if x in counts]

    form = {}
    for w in counts:
        best = min(near(w), key=lambda x: (-counts[x], x), default=None)
        form[w] = best if best and counts[best] >= times * counts[w] else None

    def root(w):
        while form[w]:
            w = form[w]
        return w

    return sorted((w, form[w], root(w), n, len(near(w)), counts[form[w]] if form[w] else None) for w, n in counts.items())


def groups(spark, counts, partitions=3):
    rows = [(w, n, 7, "clash") for w, n in counts.items()]
    found = spelling.group_variants(spark.createDataFrame(rows, SCHEMA).repartition(partitions))
    return sorted((tuple(r) for r in found.collect()), key=lambda r: r[0])


def test_variants_equal_brute_force(spark):
    rng = random.Random(3)
    # Few letters, so that many words are near each other and letters are often doubled; two of them beyond ASCII.
    counts = {"".join(rng.choice("abéÿ") for _ in range(rng.randint(1, 7))): rng.choice([1, 5, 5, 25, 130, 700]) for _ in range(900)}
    counts |= {"x" * 5000: 50, "x" * 4999: 5, "x" * 2500 + "y" + "x" * 2499: 9}
    got = groups(spark, counts)
    want = expected({w: n for w, n in counts.items() if len(w) < 100})
    assert [r for r in got if len(r[0]) < 100] == want
    assert max(r[4] for r in want) > 10 and any(r[1] and r[2] != r[1] for r in want)
    long = {len(r[0]): r[1:] for r in got if r[0][:3] == "xxx" and "y" not in r[0]}
    assert long[4999] == ("x" * 5000, "x" * 5000, 5, 2, 50) and long[5000][3] == 2


def test_ties_go_to_the_first_word_in_code_point_order(spark):
    got = {r[0]: r[1] for r in groups(spark, {"word": 1, "words": 9, "ward": 9, "wörd": 9, "sword": 8})}
    assert got == {"word": "ward", "words": None, "ward": None, "wörd": None, "sword": None}


def test_words_of_documents(spark):
    texts = ["Letter LETTER lettér x", None, "", "letter-letter\nÀletter short àletter", "123 letterletter"]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    got = dict(spelling.word_counts(docs, min_count=1).collect())
    assert got == Counter(["letter", "letter", "lettér", "letter", "letter", "Àletter", "àletter", "letterletter"])
    assert dict(spelling.word_counts(docs, min_count=2).collect()) == {"letter": 4}


def test_no_words(spark):
    none = spark.createDataFrame([(None, 5, 1, None), ("", 9, 1, None)], SCHEMA)
    assert spelling.group_variants(none).collect() == []
    assert spelling.group_variants(none.limit(0)).collect() == []
