"""Nearest neighbours against all pairs, on made-up vectors."""

import numpy as np
import pytest

from ordermart.llm import vector_graph

SCHEMA = "vec_id long, embedding array<float>, vector string, id string"


def nearest(spark, rows, wanted, **how):
    table = spark.createDataFrame([(i, v, "clash", "clash") for i, v in rows], SCHEMA).repartition(4)
    vectors = vector_graph.usable(table, "vec_id", "embedding")
    found = vector_graph.search(vector_graph.build_index(vectors, **how), vectors.where(wanted)).collect()
    out = {}
    for r in sorted(found):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def exact(rows, query):
    own = np.array(dict(rows)[query], np.float32).astype(float)
    all_ = [(i, np.array(v, np.float32).astype(float)) for i, v in rows if i != query and len(v) == len(own)]
    scored = [(-float(v @ own / np.linalg.norm(v) / np.linalg.norm(own)), i) for i, v in all_]
    return [(i, -s) for s, i in sorted(scored)[:5]]


def test_recall_over_several_shards(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 24))
    rows = [(i, (centres[i % 40] + 0.3 * rng.normal(size=24)).tolist()) for i in range(3000)]
    got = nearest(spark, rows, "id % 30 = 0", shard_rows=900)
    hits = [i in {x[0] for x in got[q]} for q in range(0, 3000, 30) for i, _ in exact(rows, q)]
    assert len(got) == 100 and np.mean(hits) > 0.95
    for q in (0, 30, 60):
        want = {i: s for i, s in exact(rows, q)}
        assert all(s == pytest.approx(want[i], abs=1e-12) for i, s in got[q] if i in want)


def test_copies_ties_and_unusable_vectors(spark):
    same = [1.0, 2.0, 0.0]
    rows = [(i, same) for i in range(40, 0, -1)] + [(50, [0.0, 0.0, 1.0]), (51, [2.0, 4.0, 0.5]), (60, [1.0, 2.0])]
    bad = [(70, None), (71, [0.0, 0.0, 0.0]), (72, [1.0, None, 0.0]), (73, [1.0, float("nan"), 0.0]), (74, [float("inf"), 0.0, 0.0]), (75, []), (None, same)]
    got = nearest(spark, [*rows, rows[0], *bad], "true")
    assert [i for i, _ in got[3]] == [1, 2, 4, 5, 6] and [i for i, _ in got[40]] == [1, 2, 3, 4, 5]
    assert [i for i, _ in got[51]] == [1, 2, 3, 4, 5] and [i for i, _ in got[50]][0] == 51
    assert set(got) == {*range(1, 41), 50, 51}


def test_fewer_rows_than_asked_for(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 1.0]), (3, [0.0, 1.0])]
    assert [i for i, _ in nearest(spark, rows, "id = 1")[1]] == [2, 3]
    assert nearest(spark, [(1, None)], "true") == {}
