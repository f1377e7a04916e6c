"""Hard negatives against a plain search through all scores."""

from __future__ import annotations

import numpy as np

from cohortlab.llm.hard_negatives import follow_tree, hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, score string"


def plain_search(rows, anchors, count=5):
    usable = [(i, np.floor(256 * np.array(v, np.float32).astype(float)).astype(int), c) for i, v, c, _ in rows
              if c is not None and v is not None and None not in v and np.isfinite(v).all()]
    out = []
    for i, v, c in usable:
        if i not in anchors:
            continue
        ranked = sorted((-int(v @ w), j, d) for j, w, d in usable if j != i)
        for p, positive, _ in [r for r in ranked if r[2] == c][:count]:
            near = [r for r in ranked if r[2] != c and -80 * p <= -100 * r[0] <= -100 * p][:count]
            out += [(i, positive, k + 1, j, -p, -n) for k, (n, j, _) in enumerate(near)]
    return sorted(out)


def found(spark, rows, anchors):
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    return sorted(map(tuple, hard_negatives(table, table.where(table.vec_id.isin(anchors))).collect()))


def test_equals_a_plain_search(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((900, 16)) / 4
    vectors[300:600] = vectors[:3].repeat(100, 0) + 0.02 * rng.standard_normal((300, 16))
    vectors[600:640] = vectors[0]
    labels = rng.integers(0, 4, 900)
    rows = [(i, v.tolist(), int(c), "") for i, (v, c) in enumerate(zip(vectors, labels))]
    anchors = list(range(0, 900, 20))
    expected = plain_search(rows, anchors)
    assert len(expected) > 500 and found(spark, rows, anchors) == expected


def test_odd_rows(spark):
    rows = [(1, [1.0, 0.0], 1, ""), (2, [0.9, 0.0], 1, ""), (3, [0.8, 0.1], 2, ""), (4, [0.8, 0.1], 3, ""), (5, [0.8, 0.1], None, ""),
            (6, None, 2, ""), (7, [None, 1.0], 2, ""), (8, [float("nan"), 1.0], 2, ""), (9, [], 2, ""), (10, [-1.0, 0.0], 7, ""),
            (11, [0.9], 2, ""), (12, [0.0, 0.0], 7, "")]
    anchors = list(range(1, 13))
    full = [(i, None if v is None else v + [0.0] * (2 - len(v)), c, s) for i, v, c, s in rows]
    assert found(spark, rows, anchors) == plain_search(full, anchors) != []
    assert found(spark, rows[:0], anchors) == []


def test_bounds_spare_vectors_near_known_ones():
    rng = np.random.default_rng(9)
    vectors = np.round(100 * rng.standard_normal((500, 8)))
    anchors = np.round(vectors[:1] + rng.standard_normal((20, 8)))
    scored = [len(rows) for _, rows, _ in follow_tree(anchors, vectors, lambda _, low, high: (high >= 50_000) & (low <= 60_000))]
    assert scored[0] == 500 and sum(scored[1:]) < 19 * 100
