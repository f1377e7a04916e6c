"""Hard negatives for contrastive training: vectors of another label that score almost as high as a true match.

Anchors that are searched together form a spanning tree of short edges. A vector's score with an
anchor differs from its score with the anchor before it in the tree by at most the edge's length
times the vector's norm. Known scores thus bound the next ones, and only vectors whose bounds
reach into the window that is asked for are scored again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.vectors import first_by_score, is_finite, matrix, search_blocks
from cohortlab.session import materialize

TREE = 1024


def spanning_tree(points: np.ndarray) -> tuple[list[list[int]], np.ndarray]:
    """Children of every point in a minimum spanning tree with root 0, larger subtrees first, and the length of the edge above it."""
    squares, count = (points ** 2).sum(1), len(points)
    length, parent, left = np.full(count, np.inf), np.zeros(count, int), np.ones(count, bool)
    order, node = [], 0
    while True:
        left[node] = False
        order.append(node)
        if len(order) == count:
            break
        away = np.sqrt(np.maximum(squares + squares[node] - 2 * (points @ points[node]), 0))
        nearer = left & (away < length)
        length[nearer], parent[nearer] = away[nearer], node
        node = int(np.argmin(np.where(left, length, np.inf)))
    children, sizes = [[] for _ in order], np.ones(count, int)
    for node in reversed(order[1:]):
        children[parent[node]].append(node)
        sizes[parent[node]] += sizes[node]
    return [sorted(c, key=lambda node: -sizes[node]) for c in children], length


def follow_tree(anchors: np.ndarray, vectors: np.ndarray, wanted: Callable[[int, np.ndarray, np.ndarray], np.ndarray],
                ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For every anchor the vectors that ``wanted(anchor, low, high)`` picks by the bounds of their scores, and the scores.

    Small subtrees come first, so bounds are held for few anchors at a time.
    """
    norms = np.sqrt((vectors ** 2).sum(1))
    children, length = spanning_tree(anchors)
    open_nodes = [(0, np.full(len(vectors), -np.inf), np.full(len(vectors), np.inf))]
    while open_nodes:
        node, low, high = open_nodes.pop()
        if node:
            # One more than the bound makes up for rounding: scores are whole numbers.
            reach = length[node] * norms + 1
            low, high = low - reach, high + reach
        rows = np.flatnonzero(wanted(node, low, high))
        scores = vectors[rows] @ anchors[node]
        low[rows] = high[rows] = scores
        yield node, rows, scores
        open_nodes += [(child, low, high) for child in children[node]]


def trees(batch: pa.Table) -> Iterator[pa.Table]:
    for first in range(0, len(batch), TREE):
        yield batch.slice(first, TREE)


def hard_negatives(table: DataFrame, anchors: DataFrame, count: int = 5, percent: int = 80, scale: int = 256,
                   vec_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """For each anchor's ``count`` best matches of its label, up to ``count`` rows of other labels that score nearly as high.

    A score is the inner product of two vectors after each component x became floor(scale * x); a negative's
    score is between ``percent`` percent of the match's and the match's own. Returns anchor_id, positive_id,
    rank, negative_id, positive_score, negative_score; higher scores come first, ties by smaller id.

    Rows without id, label or vector, or with a null or non-finite component, take no part; shorter vectors count as filled up with
    zeros. Rows with the anchor's id don't match it. Other rows that repeat an id are candidates each; of
    repeated anchors one is searched. Scores are exact while they are below 2 ** 53.
    """
    spark, kind = table.sparkSession, table.schema[vec_id].dataType.simpleString()

    def usable(rows: DataFrame) -> DataFrame:
        parts = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
        # Anchors in order of one projection: near copies share a tree.
        near = F.aggregate(F.transform(parts, lambda x, i: x * F.cos(i * i)), F.lit(0.0), lambda a, b: a + b)
        return (rows.where(F.col(vec_id).isNotNull() & F.col(label).isNotNull() & is_finite(vector))
                .select(F.col(vec_id).alias("id"), parts.alias("vector"), F.col(label).alias("label"), near.alias("near")))

    vectors, asked = usable(table), usable(anchors).dropDuplicates(["id"])
    width = max(part.agg(F.max(F.size("vector"))).first()[0] or 0 for part in (vectors, asked))

    def search_positives(block: pa.Table) -> Callable[[pa.Table], pa.Table]:
        ids, values, labels = block["id"].to_numpy(), matrix(block["vector"], width), block["label"].to_numpy()

        def answer(batch: pa.Table) -> pa.Table:
            found = []
            for name in set(batch["label"].to_pylist()):
                own = np.flatnonzero(labels == name)
                if not len(own):
                    continue
                # The anchor itself may be among them.
                place = max(len(own) - count - 1, 0)

                def wanted(_, low, high):
                    return high >= np.partition(low, place)[place]

                for part in trees(batch.filter(pa.compute.equal(batch["label"], name))):
                    asking = part["id"].to_numpy()
                    for anchor, rows, scores in follow_tree(matrix(part["vector"], width), values[own], wanted):
                        rows, scores = own[rows], scores
                        other = ids[rows] != asking[anchor]
                        rows, scores = rows[other], scores[other]
                        first = np.lexsort((ids[rows], -scores))[:count]
                        found.append((np.repeat(asking[anchor], len(first)), ids[rows[first]], scores[first]))
            columns = [np.concatenate(c) for c in zip(*found)] or [np.empty(0)] * 3
            return pa.table([pa.array(c).cast(t) for c, t in zip(columns, (block["id"].type, block["id"].type, pa.int64()))],
                            ["anchor_id", "positive_id", "score"])

        return answer

    def search_negatives(block: pa.Table) -> Callable[[pa.Table], pa.Table]:
        ids, values, labels = block["id"].to_numpy(), matrix(block["vector"], width), block["label"].to_numpy()

        def answer(batch: pa.Table) -> pa.Table:
            found = []
            for part in trees(batch):
                asking, own = part["id"].to_numpy(), part["label"].to_numpy()
                goals = [[(g["positive_id"], g["score"]) for g in row] for row in part["goals"].to_pylist()]

                def wanted(anchor, low, high):
                    scores = [score for _, score in goals[anchor]]
                    return (100 * high >= percent * min(scores)) & (low <= max(scores)) & (labels != own[anchor])

                for anchor, rows, scores in follow_tree(matrix(part["vector"], width), values, wanted) if len(ids) else ():
                    for positive, goal in goals[anchor]:
                        at = np.flatnonzero((scores <= goal) & (100 * scores >= percent * goal))
                        at = at[np.lexsort((ids[rows[at]], -scores[at]))[:count]]
                        found.append([np.repeat(v, len(at)) for v in (asking[anchor], positive, goal)] + [ids[rows[at]], scores[at]])
            columns = [np.concatenate(c) for c in zip(*found)] or [np.empty(0)] * 5
            same = block["id"].type
            return pa.table([pa.array(c).cast(t) for c, t in zip(columns, (same, same, pa.int64(), same, pa.int64()))],
                            ["anchor_id", "positive_id", "positive_score", "negative_id", "score"])

        return answer

    positives = search_blocks(vectors, asked, search_positives, f"anchor_id {kind}, positive_id {kind}, score bigint")
    goals = (first_by_score(positives, ["anchor_id"], "positive_id", count).groupBy(F.col("anchor_id").alias("id"))
             .agg(F.collect_list(F.struct("positive_id", "score")).alias("goals")))
    asked = materialize(spark, asked.join(goals, "id"), "anchors")
    vectors = vectors.withColumn("goals", F.lit(None).cast(asked.schema["goals"].dataType))
    negatives = search_blocks(vectors, asked.select(vectors.columns), search_negatives,
                              f"anchor_id {kind}, positive_id {kind}, positive_score bigint, negative_id {kind}, score bigint")
    return first_by_score(negatives, ["anchor_id", "positive_id"], "negative_id", count).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", F.col("score").alias("negative_score"))
