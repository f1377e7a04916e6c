"""Linking of similar items: candidates from shared keys, one check per pair, connected components.

Items that share a key form a group. Comparing all pairs of a group would grow
with its square, so each member is first compared with the group's centre. Only pairs that
this leaves in different components are compared after that; no pair that
could be similar is skipped.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.chunks import arrays, bucket_of, partitions
from cohortlab.session import materialize

# Entries of one batch for one bucket: packed arrays of equal length.
ENTRIES = "bucket int, keys binary, nodes binary, ranks binary, sizes binary"
GROUPS = "key bigint, node bigint, rank int, size int, centre bigint, near boolean, members int"
KINDS = (np.uint64, np.int64, np.int32, np.int32)

# May two items be similar, given their (rank, size) in a group? Works on arrays.
Filter = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def pack_entries(keys: np.ndarray, nodes: np.ndarray, ranks: np.ndarray | None, sizes: np.ndarray | None, buckets: int) -> pa.RecordBatch:
    """One row for each bucket that ``keys`` fall in; ranks and sizes that aren't given count as 0."""
    order = np.argsort(keys)
    columns = [None if c is None else c[order].astype(kind) for c, kind in zip((keys, nodes, ranks, sizes), KINDS)]
    edges = np.searchsorted(bucket_of(columns[0], buckets), np.arange(buckets + 1))
    used = np.flatnonzero(np.diff(edges))
    return pa.RecordBatch.from_arrays(
        [pa.array(used, pa.int32()), *(pa.array([None if c is None else c[edges[b]:edges[b + 1]].tobytes() for b in used], pa.binary()) for c in columns)],
        ["bucket", "keys", "nodes", "ranks", "sizes"])


def groups_of(entries: DataFrame, may_link: Filter) -> DataFrame:
    """Members of every key held by two nodes or more, with the group's centre.

    The centre is the member of lowest rank; ``near`` says whether the filter
    lets a member be similar to it.
    """
    def gather(table: pa.Table) -> pa.Table:
        key, node, rank, size = (np.concatenate(arrays(table[n], kind)) for n, kind in zip(("keys", "nodes", "ranks", "sizes"), KINDS))
        rank, size = (c if len(c) else np.zeros(len(key), np.int32) for c in (rank, size))
        # Most keys have one holder, so a plain sort finds the others before members are put in order.
        order = np.argsort(key)
        same = key[order[1:]] == key[order[:-1]]
        order = order[np.concatenate(([False], same)) | np.concatenate((same, [False]))]
        order = order[np.lexsort((node[order], rank[order], key[order]))]
        key, node, rank, size = key[order], node[order], rank[order], size[order]
        new = np.concatenate(([True], (key[1:] != key[:-1]) | (node[1:] != node[:-1])))[:len(key)]
        key, node, rank, size = key[new], node[new], rank[new], size[new]
        starts = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1]))[:len(key)])
        members = np.diff(np.concatenate((starts, [len(key)])))
        first, members = np.repeat(starts, members), np.repeat(members, members)
        near = may_link(rank[first], size[first], rank, size) & (node != node[first])
        keep = members > 1
        return pa.table([pa.array(c[keep]) for c in (key.view(np.int64), node, rank, size, node[first], near, members.astype(np.int32))],
                        ["key", "node", "rank", "size", "centre", "near", "members"])

    return entries.groupBy("bucket").applyInArrow(gather, GROUPS)


def cross_pairs(labelled: DataFrame, may_link: Filter) -> DataFrame:
    """Pairs of a group that lie in different components and that the filter lets through."""
    def compare(table: pa.Table) -> pa.Table:
        key, node, rank, size, root = (table[n].to_numpy() for n in ("key", "node", "rank", "size", "root"))
        order = np.lexsort((root, key))
        key, node, rank, size, root = (c[order] for c in (key, node, rank, size, root))
        starts = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
        found = [np.empty((2, 0), np.int64)]
        for lo, hi in zip(starts, np.concatenate((starts[1:], [len(key)]))):
            borders = np.flatnonzero(np.concatenate(([True], root[lo + 1:hi] != root[lo:hi - 1], [True])))
            largest = np.argmax(np.diff(borders))
            outside = np.ones(hi - lo, bool)
            outside[borders[largest]:borders[largest + 1]] = False
            for x in np.flatnonzero(outside) + lo:
                y = np.arange(lo, hi)
                y = y[(root[lo:hi] != root[x]) & (~outside | (y > x)) & may_link(rank[x], size[x], rank[lo:hi], size[lo:hi])]
                found.append(np.stack((np.full(len(y), node[x]), node[y])))
        a, b = np.concatenate(found, 1)
        pairs = np.unique(np.stack((np.minimum(a, b), np.maximum(a, b))), axis=1)
        return pa.table([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])

    bucket = F.pmod(F.xxhash64("key"), F.lit(partitions(labelled.sparkSession))).alias("bucket")
    return labelled.groupBy(bucket).applyInArrow(compare, "a bigint, b bigint").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) of every linked node; the root is the smallest node of its component.

    Distributed union-find: in each round every node hands its larger
    neighbours, then its smaller ones, to the smallest it knows. Rounds end
    when nothing changes, after about the logarithm of the longest chain.
    """
    spark, state = links.sparkSession, None
    links = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node <> root").distinct()
    while True:
        links = materialize(spark, links, "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return links
        state = now
        both = links.union(links.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("least")).select("node", F.least("node", "least").alias("least"))
        links = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        least = links.groupBy("node").agg(F.min("root").alias("least"))
        rest = links.join(least, "node").where("root <> least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        links = rest.union(least).distinct()


def link_groups(entries: DataFrame, may_link: Filter, similar: Callable[[DataFrame, DataFrame], DataFrame],
                across: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Components (node, root) of all nodes that share a key and are similar.

    ``similar(pairs, nodes)`` gets distinct pairs (a, b) and all nodes that may occur
    in later calls, and returns the pairs that are linked. ``across(members)`` gets the groups
    (key, node, root) that span several components and returns links (a, b) that join all
    components with similar members; without it their pairs are listed for ``similar``.
    """
    spark = entries.sparkSession
    groups = materialize(spark, groups_of(entries, may_link), "groups")
    nodes = groups.select("node").distinct()
    pairs = groups.where("near").select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b")).distinct()
    links = materialize(spark, similar(pairs, nodes), "near-links")
    roots = components(links)
    labelled = (groups.where("members > 2").join(roots, "node", "left")
                .select("key", "node", "rank", "size", F.coalesce("root", "node").alias("root")))
    mixed = labelled.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    spanning = labelled.join(mixed, "key", "left_semi")
    more = across(spanning) if across else similar(cross_pairs(spanning, may_link), nodes)
    return components(links.union(more))
