"""Nearest neighbours against all inner products."""

from __future__ import annotations

import numpy as np

from cohortlab.llm.nearest import nearest_neighbours

SCHEMA = "vec_id bigint, embedding array<float>, score string"


def exact(rows, queries, count):
    """All inner products, summed like the search does it."""
    usable = [(i, np.array(v, np.float32).astype(float)) for i, v, _ in rows if v and None not in v and np.isfinite(v).all() and any(v)]
    ids, vectors = np.array([i for i, _ in usable]), np.stack([v for _, v in usable])
    out = {}
    for i, v in usable:
        if i in queries:
            score = (vectors * v).sum(1)
            order = [x for x in np.lexsort((ids, -score)) if ids[x] != i][:count]
            out[i] = [(int(ids[x]), float(score[x])) for x in order]
    return out


def found(spark, rows, queries, count):
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = nearest_neighbours(table, table.where(table.vec_id.isin(queries)), count).orderBy("query_id", "rank").collect()
    lists = {}
    for r in got:
        lists.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(lists[r.query_id])
    return lists


def test_recall_on_unrelated_and_clustered_vectors(spark):
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((6000, 64)) * rng.uniform(0.5, 1.5, (6000, 1))
    vectors[3000:4000] = vectors[:1] + 0.1 * rng.standard_normal((1000, 64))
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    queries = list(range(0, 6000, 60))
    got, true = found(spark, rows, queries, 20), exact(rows, queries, 20)
    assert all(len(got[q]) == 20 for q in queries)
    scores = {q: dict(true[q]) for q in queries}
    hits = sum(scores[q].get(i) == s for q in queries for i, s in got[q])
    assert hits >= 0.9 * 20 * len(queries)


def test_odd_rows_ties_and_short_tables(spark):
    rows = [(i, [1.0, 2.0, 0.5], "copy") for i in range(40, 0, -1)]
    rows += [(50, None, None), (51, [0.0, 0.0, 0.0], ""), (52, [1.0, None, 1.0], ""), (53, [float("nan"), 1.0, 1.0], ""),
             (54, [float("inf"), 1.0, 1.0], ""), (55, [], ""), (56, [-1.0, 0.0, 0.0], "")]
    queries = [1, 30, 50, 51, 52, 53, 54, 55, 56]
    assert found(spark, rows, queries, 5) == exact(rows, queries, 5)
    assert {q: len(v) for q, v in found(spark, rows[-10:], queries, 50).items()} == {1: 3, 56: 3}
    assert found(spark, [], [1], 5) == {}
