"""Nearest neighbours by largest inner product, found by counting collisions of projections.

A block of vectors is projected on ``PROJECTIONS`` random directions, each kept as a sorted array.
Round a query's own projection lies a window in every array. A vector that falls into enough of them is
verified by its exact inner product. The windows first have a fixed width, and the vectors with the most
collisions give a first list. They are then widened to what the last neighbour of that list asks
for: from there on, a closer vector collides too rarely with probability ``MISS`` at most.

Inner products become distances by one more component that gives all vectors the same length.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil, comb
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.vectors import first_by_score, is_finite, matrix, search_blocks

PROJECTIONS = 128
COLLISIONS = ceil(0.8 * PROJECTIONS)
MISS = 0.1
CELLS = 256
FOUND = "query_id {0}, vec_id {0}, score double"


def widening(projections: int, collisions: int, miss: float) -> float:
    """Half a window's width per distance at which a vector has too few collisions with probability ``miss``."""
    low, high = 0.0, 10.0
    for _ in range(40):
        middle = (low + high) / 2
        hit = 2 * NormalDist().cdf(middle) - 1
        short = sum(comb(projections, i) * hit ** i * (1 - hit) ** (projections - i) for i in range(collisions))
        low, high = (low, middle) if short <= miss else (middle, high)
    return high


class ProjectionIndex:
    """Sorted projections of a block of vectors, cut into cells of equal numbers; windows cover whole cells."""

    def __init__(self, vectors: np.ndarray):
        squares = (vectors ** 2).sum(1)
        self.square = squares.max()
        filled = np.column_stack((vectors, np.sqrt(self.square - squares)))
        self.directions = np.random.default_rng(11).standard_normal((filled.shape[1], PROJECTIONS))
        places = filled @ self.directions
        self.borders = np.sort(places, axis=0)[np.arange(1, CELLS) * len(vectors) // CELLS].T.copy()
        self.cells = np.stack([np.searchsorted(b, p, "right") for b, p in zip(self.borders, places.T)]).astype(np.uint8)

    def collisions(self, queries: np.ndarray, width: np.ndarray) -> np.ndarray:
        """In how many arrays each vector (columns) lies within ``width`` of each query (rows)."""
        places = queries @ self.directions[:-1]
        counts = np.zeros((len(queries), self.cells.shape[1]), np.uint8)
        offset, inside = np.empty_like(counts), np.empty(counts.shape, bool)
        for border, cells, place in zip(self.borders, self.cells, places.T):
            first, last = (np.searchsorted(border, place + side, "right").astype(np.uint8)[:, None] for side in (-width, width))
            np.subtract(cells, first, out=offset)
            np.less_equal(offset, last - first, out=inside)
            np.add(counts, inside.view(np.uint8), out=counts)
        return counts


def nearest_in(vectors: np.ndarray, ids: np.ndarray, count: int) -> Callable[[np.ndarray, np.ndarray], list[tuple[np.ndarray, np.ndarray]]]:
    """A search for the ``count`` nearest of a block: for queries and their own ids, the rows found and their scores."""
    index, per_distance = ProjectionIndex(vectors), widening(PROJECTIONS, COLLISIONS, MISS)
    wanted, listed = min(count + 1, len(ids)), min(8 * count, len(ids))

    def choose(query: np.ndarray, own, rows: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # Sums may differ in their last bits by a row's place: the candidates at the border are summed again, all alike.
        border = np.partition(scores, -wanted)[-wanted]
        rows = rows[scores >= border - 1e-9 * (1 + abs(border))]
        rows = rows[ids[rows] != own]
        scores = (vectors[rows] * query).sum(1)
        order = np.lexsort((ids[rows], -scores))[:count]
        return rows[order], scores[order]

    def search(queries: np.ndarray, own: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        lengths = np.sqrt(index.square + (queries ** 2).sum(1))
        counts = index.collisions(queries, lengths / 2 ** 0.5)
        most = np.partition(counts, -listed, axis=1)[:, -listed]
        first = [np.flatnonzero(c >= m) for c, m in zip(counts, most)]
        scores = [vectors[rows] @ query for rows, query in zip(first, queries)]
        last = np.array([np.partition(s, -wanted)[-wanted] for s in scores])
        distance = np.sqrt(np.maximum(lengths ** 2 - 2 * last, 0))
        enough = (index.collisions(queries, per_distance * distance) >= COLLISIONS) & (counts < most[:, None])
        found = []
        for query, name, rows, score, more in zip(queries, own, first, scores, enough):
            more = np.flatnonzero(more)
            found.append(choose(query, name, np.concatenate((rows, more)), np.concatenate((score, vectors[more] @ query))))
        return found

    return search


def nearest_neighbours(table: DataFrame, queries: DataFrame, count: int = 20, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """For each of ``queries`` its ``count`` nearest in ``table``: query_id, rank, vec_id, score.

    Nearest first, ties to the smaller id. Vectors that are null or zero, or have a null or non-finite component, take no part on either
    side; shorter vectors count as filled up with zeros. A row with the query's id is no
    candidate. Repeated rows of the table are candidates each; a repeated query is searched once. The list
    is approximate: at least nine in ten of the true neighbours are expected in it.
    """
    kind = table.schema[vec_id].dataType.simpleString()

    def usable(rows: DataFrame) -> DataFrame:
        return (rows.select(F.col(vec_id).alias("id"), F.col(vector).alias("vector"), F.lit(0).alias("near"))
                .where(F.col("id").isNotNull() & is_finite("vector") & F.exists("vector", lambda x: x != 0)))

    candidates, asked = usable(table), usable(queries).dropDuplicates(["id"])
    width = max(part.agg(F.max(F.size("vector"))).first()[0] or 0 for part in (candidates, asked))

    def search(block: pa.Table) -> Callable[[pa.Table], pa.Table]:
        ids = block["id"].to_numpy()
        look = nearest_in(matrix(block["vector"], width), ids, count) if len(ids) else None

        def answer(batch: pa.Table) -> pa.Table:
            own, queries = batch["id"].to_numpy(), matrix(batch["vector"], width)
            step = max(1, (1 << 18) // max(len(ids), 1))
            found = [f for i in range(0, len(own), step) for f in look(queries[i:i + step], own[i:i + step])] if look else []
            rows, scores = (np.concatenate([f[k] for f in found] or [np.empty(0, (int, float)[k])]) for k in (0, 1))
            asking = np.repeat(own[:len(found)], [len(f[0]) for f in found])
            return pa.table([pa.array(asking, block["id"].type), pa.array(ids[rows], block["id"].type), pa.array(scores)],
                            ["query_id", "vec_id", "score"])

        return answer

    found = search_blocks(candidates, asked, search, FOUND.format(kind))
    return first_by_score(found, ["query_id"], "vec_id", count).select("query_id", "rank", "vec_id", "score")
