"""Exact similarity join of documents on word shingles, by prefix filtering.

Two sets with a Jaccard similarity of at least a threshold must share a shingle among the first few
of each, in any common order. With rare shingles first, few sets meet there. Length,
position in the order and a histogram of each set's shingles rule out most of those that do;
the rest are compared once, by their whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.chunks import arrays, partitions
from cohortlab.llm.links import ENTRIES, link_groups, pack_entries
from cohortlab.llm.text import LOWER, column_bytes, mix, parts, runs, spans, word_hashes, word_starts
from cohortlab.session import materialize

U64 = np.uint64
COUNTERS = 1 << 20
BINS = 256


def shingle_sets(column, words: int) -> Iterator[np.ndarray]:
    """The distinct shingles of every text as ascending fingerprints, letters A-Z in lower case."""
    data, offsets = column_bytes(column)
    for first, last in spans(offsets):
        part = LOWER[data[offsets[first]:offsets[last]]]
        starts, rows = word_starts(part, offsets[first:last + 1] - offsets[first])
        hashes = word_hashes(part, starts)
        shingles = runs(hashes, words)
        for a, b in zip(rows[:-1].tolist(), rows[1:].tolist()):
            if b - a >= words:
                yield np.unique(shingles[a:b - words + 1])
            else:
                yield runs(hashes[a:b], b - a) ^ U64(b - a) if b > a else np.empty(0, U64)


def node_of(shingles: np.ndarray) -> int:
    """One fingerprint for a whole set."""
    return int(mix(np.array([mix(shingles).sum(dtype=U64) + U64(len(shingles)) * U64(0x9E3779B97F4A7C15)]))[0].astype(np.int64))


def histogram(shingles: np.ndarray) -> bytes:
    """Shingles in each of ``BINS`` ranges; the sum of the lesser counts of two sets bounds what they share."""
    return np.bincount((shingles >> U64(56)).astype(np.int64), minlength=BINS).astype("<u4").tobytes()


def shingle_counts(docs: DataFrame, text: str, words: int) -> np.ndarray:
    """How often shingles occur in the corpus, in ``COUNTERS`` shared counters (a fixed 8 MB)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in parts(batches, 0):
            total += np.bincount(np.concatenate([np.empty(0, U64), *shingle_sets(batch.column(0), words)]).astype(np.int64) & COUNTERS - 1,
                                 minlength=COUNTERS)
        blocks = total.reshape(64, -1)
        yield pa.RecordBatch.from_arrays([pa.array(range(64), pa.int32()), pa.array([b.tobytes() for b in blocks], pa.binary())],
                                         ["block", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(arrays(table["counts"], np.int64))
        return pa.table([table["block"][:1], pa.array([total.tobytes()], pa.binary())], ["block", "counts"])

    schema = "block int, counts binary"
    rows = docs.select(text).mapInArrow(count, schema).groupBy("block").applyInArrow(add, schema).orderBy("block").collect()
    return np.concatenate([np.frombuffer(r.counts, np.int64) for r in rows]) if rows else np.zeros(COUNTERS, np.int64)


def link_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents linked by similar shingle sets: doc_id, n_shingles, component_id.

    Two documents are linked when they share at least ``percent`` of all their distinct
    shingles of ``words`` words. A text with fewer words is one shingle; one
    without words has none and is linked with nothing. The component is named by its
    smallest doc_id. A repeated row is linked with its copies; a row without doc_id
    follows texts with an equal set, or has no component.
    """
    spark = docs.sparkSession
    kind = docs.schema[doc_id].dataType.simpleString()
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    buckets = partitions(spark)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches, 1):
            sets = list(shingle_sets(batch.column(1), words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([node_of(s) for s in sets], pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([histogram(s) for s in sets], pa.binary())], ["doc_id", "node", "size", "histogram"])

    members = materialize(spark, texts.mapInArrow(describe, f"doc_id {kind}, node bigint, size bigint, histogram binary"), "shingled")
    counts = shingle_counts(texts, "text", words)

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches, 1, 16 << 20):
            found = {}
            for shingles in shingle_sets(batch.column(1), words):
                size = len(shingles)
                if size and (node := node_of(shingles)) not in found:
                    first = size - -(-size * percent // 100) + 1
                    order = np.lexsort((shingles, counts[shingles.astype(np.int64) & COUNTERS - 1]))[:first]
                    found[node] = shingles[order], size
            if found:
                keys, sizes = zip(*found.values())
                lengths = list(map(len, keys))
                yield pack_entries(mix(np.concatenate(keys)), np.repeat(list(found), lengths),
                                   np.concatenate([np.arange(n) for n in lengths]), np.repeat(sizes, lengths), buckets)

    def may_link(rank_a, size_a, rank_b, size_b):
        shared = -(-percent * (size_a.astype(np.int64) + size_b) // (100 + percent))
        long_enough = 100 * np.minimum(size_a, size_b).astype(np.int64) >= percent * np.maximum(size_a, size_b).astype(np.int64)
        return long_enough & (np.minimum(size_a - rank_a, size_b - rank_b) >= shared)

    def enough(shared: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
        return 100 * shared >= percent * (size_a + size_b - shared)

    def bounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (column_bytes(batch.column(k))[0].view("<u4").reshape(-1, BINS).astype(np.int64) for k in (2, 3))
            keep = enough(np.minimum(a, b).sum(1), a.sum(1), b.sum(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = ([np.frombuffer(v.as_buffer(), U64) for v in batch.column(k)] for k in (2, 3))
            shared = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(a, b)], np.int64)
            keep = enough(shared, np.array([len(x) for x in a], np.int64), np.array([len(y) for y in b], np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    def joined(pairs: DataFrame, contents: DataFrame) -> DataFrame:
        """(a, b, content of a, content of b); the side that may be one centre's is joined last."""
        named = lambda name: contents.select(F.col("node").alias(name), F.col("content").alias(f"of_{name}"))
        return pairs.join(named("b"), "b").join(named("a"), "a").select("a", "b", "of_a", "of_b")

    classes = members.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.min("histogram").alias("content"))
    whole = []

    def similar(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
        known = classes.join(nodes, "node", "left_semi")
        if not whole:
            wanted = texts.join(known.select("node", "doc_id").hint("shuffle_hash"), "doc_id").select("node", "text")

            def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                for batch in parts(batches, 1):
                    packed = [s.tobytes() for s in shingle_sets(batch.column(1), words)]
                    yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], ["node", "content"])

            whole.append(materialize(spark, wanted.mapInArrow(sets, "node bigint, content binary"), "shingle-sets"))
        schema = "a bigint, b bigint"
        return joined(joined(pairs, known).mapInArrow(bounded, schema), whole[0]).mapInArrow(compared, schema)

    roots = link_groups(texts.mapInArrow(prefixes, ENTRIES), may_link, similar)
    placed = (members.select("doc_id", "node", "size").join(roots, "node", "left")
              .select("doc_id", "size", F.coalesce("root", "node").alias("root")))
    names = placed.where("size > 0").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    linked = placed.where("size > 0").join(names, "root").select("doc_id", F.col("size").alias("n_shingles"), "component_id")
    return linked.union(placed.where("size = 0").select("doc_id", "size", "doc_id"))
