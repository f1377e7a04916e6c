"""A hash tree over a table of documents: any changed row changes the root, and a short proof ties a row to it.

Rows are the leaves of one tree for each value of a column (a language, say), in order of their
id; the roots of those trees are the leaves of one more. A node is the hash of up to ``FAN`` nodes below it.

The tree is persistent: a changed row gives a new version that holds copies of the row's ancestors and
shares every other node. Trees are worked on in aligned blocks of ``FAN ** levels`` neighbours. One task
hashes a block up to its root, or copies the paths below it; the block roots form
the next, much smaller layer, so that no task ever holds more than a block.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.joins import bounded_broadcast
from cohortlab.llm.token_files import in_order
from cohortlab.session import materialize

FAN = 8
NODES = "tree string, place bigint, size bigint, digest string"
PATHS = "tree string, place bigint, path array<struct<before:string,after:string>>"

# What stands to the left and to the right of a node among the nodes hashed with it, level by level.
Path = list[tuple[str, str]]


def row_digest(values: Sequence[Column]) -> Column:
    """Hash of a row: each value with its length in bytes before it, a null as ``-``."""
    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, values)), 256)


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def levels_of(digests: list[str], size: int, most: int) -> list[list[str]]:
    """The nodes of a block level by level up to its root, ``most`` levels above them or at the top of a tree of ``size`` nodes."""
    levels = [digests]
    while size > 1 and len(levels) <= most:
        below = levels[-1]
        levels.append([digest("".join(below[i:i + FAN])) for i in range(0, len(below), FAN)])
        size = -(-size // FAN)
    return levels


def path_of(levels: list[list[str]], place: int) -> Path:
    path = []
    for nodes in levels[:-1]:
        first = place - place % FAN
        path.append(("".join(nodes[first:place]), "".join(nodes[place + 1:first + FAN])))
        place //= FAN
    return path


def copy_path(leaf: str, path: Path) -> list[str]:
    """The nodes that a version with this leaf doesn't share: the leaf and its new ancestors up to the root."""
    copied = [leaf]
    for before, after in path:
        copied.append(digest(before + copied[-1] + after))
    return copied


def placed(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``place``, the position in their ``tree`` by ``order``, and ``size``, the rows of that tree.

    Rows are sorted in ranges side by side; only one count for each range and tree is summed up.
    """
    part = F.shiftright("row", 33)
    rows = in_order(rows, "tree", *order).withColumn("row", F.monotonically_increasing_id())
    rows = materialize(rows.sparkSession, rows, "ordered-leaves")
    runs = rows.groupBy("tree", part.alias("part")).agg(F.min("row").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = materialize(rows.sparkSession, runs.select(
        "tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size")), "ordered-runs")
    return (rows.withColumn("part", part).join(bounded_broadcast(runs), ["tree", "part"])
            .withColumn("place", F.col("row") + F.col("shift")).drop("row", "part", "shift"))


def block_roots(nodes: DataFrame, levels: int) -> DataFrame:
    """The next layer: one node for each block."""
    width = FAN ** levels

    def hash_block(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        size = table["size"][0].as_py()
        root = levels_of(table["digest"].to_pylist(), size, levels)[-1][0]
        return pa.table({"tree": table["tree"][:1], "place": [table["place"][0].as_py() // width],
                         "size": [-(-size // width)], "digest": [root]})

    block = F.expr(f"place div {width}").alias("block")
    return nodes.select("tree", "place", "size", "digest").groupBy("tree", block).applyInArrow(hash_block, NODES)


def layers_of(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """All layers from ``nodes`` to the one that holds only the trees' roots."""
    layers, size = [nodes], nodes.agg(F.max("size")).first()[0] or 0
    while True:
        layers.append(materialize(nodes.sparkSession, block_roots(layers[-1], levels), "tree-layer"))
        size = -(-size // FAN ** levels)
        if size <= 1:
            return layers


def descend(nodes: DataFrame, above: DataFrame, levels: int, work: Callable[[pa.Table, list[Path]], pa.Table], schema: str) -> DataFrame:
    """``work`` on every block of ``nodes`` with each node's path to the root, given the paths of the layer above."""
    def follow(table: pa.Table, above: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        own = levels_of(table["digest"].to_pylist(), table["size"][0].as_py(), levels)
        rest = [(step["before"], step["after"]) for step in above["path"][0].as_py()]
        return work(table, [path_of(own, i) + rest for i in range(len(table))])

    block = F.expr(f"place div {FAN ** levels}").alias("block")
    return nodes.groupBy("tree", block).cogroup(above.groupBy("tree", "place")).applyInArrow(follow, schema)


def list_paths(table: pa.Table, paths: list[Path]) -> pa.Table:
    steps = [[{"before": before, "after": after} for before, after in path] for path in paths]
    kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
    return pa.table([table["tree"], table["place"], pa.array(steps, kind)], ["tree", "place", "path"])


def paths_below(layers: list[DataFrame], roots: DataFrame, levels: int) -> DataFrame:
    """Paths of the nodes in the lowest of ``layers``, given those of the trees' roots."""
    for layer in reversed(layers[:-1]):
        roots = descend(layer.select(*NODES.replace(",", "").split()[::2]), roots, levels, list_paths, PATHS)
    return roots


def dataset_manifest(docs: DataFrame, fields: Sequence[str], doc_id: str = "doc_id", by: str = "lang",
                     found: Mapping[str, Column] | None = None, levels: int = 4) -> DataFrame:
    """Each row's place in the hash tree, and the version of the tree that the row as ``found`` now would give.

    ``fields`` are hashed in that order; ``found`` has present values of some of them. Returns for each row
    doc_id, leaf, subroot (of its ``by`` tree), root, proof_sha256 (hash of all nodes beside the row's path, from
    the leaf up, left to right), copied (new nodes of its version from leaf to root, null if the row is unchanged),
    folded_root (the root of its version) and verified (is that still the root?).

    Trees stand in the order of ``by`` as text, null first. Rows that repeat a doc_id are leaves
    of their own, in order of their hash; a null doc_id comes first. A table without rows gives none.
    A task works on ``FAN ** levels`` rows at once.
    """
    spark = docs.sparkSession
    kind = docs.schema[doc_id].dataType.simpleString()
    found = found or {}
    same = F.lit(True)
    for name, value in found.items():
        same = same & value.eqNullSafe(F.col(name))
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("="), F.col(by).cast("string")), F.lit("")).alias("tree"), F.col(doc_id).alias("doc_id"),
        row_digest([F.col(name) for name in fields]).alias("digest"),
        F.when(~same, row_digest([found.get(name, F.col(name)) for name in fields])).alias("changed"))
    leaves = placed(materialize(spark, leaves, "leaves"), "doc_id", "digest", "changed")
    layers = layers_of(leaves, levels)

    subroots = layers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    subroots = materialize(spark, placed(subroots, "name"), "subroots")
    upper = layers_of(subroots, levels)
    top = upper[-1].select("tree", "place", F.array().cast(PATHS.split("path ")[1]).alias("path"))
    paths = paths_below(upper, top, levels).join(subroots.select("place", "name", F.col("digest").alias("subroot")), "place")
    # A tree's root meets the other trees' roots on its way up.
    roots = materialize(spark, paths.select(F.col("name").alias("tree"), F.lit(0).cast("bigint").alias("place"), "path", "subroot"), "root-paths")
    above = roots.drop("subroot")
    if len(layers) > 2:
        above = materialize(spark, paths_below(layers[1:], above, levels), "block-paths")

    def prove(table: pa.Table, paths: list[Path]) -> pa.Table:
        leaf, changed = table["digest"].to_pylist(), table["changed"].to_pylist()
        proofs = [digest("".join(before + after for before, after in path)) for path in paths]
        copied = [None if new is None else copy_path(new, path) for new, path in zip(changed, paths)]
        return pa.table([table["tree"], table["doc_id"], table["digest"], pa.array(proofs, pa.string()),
                         pa.array(copied, pa.list_(pa.string())), pa.array([copy_path(leaf[0], paths[0])[-1]] * len(leaf))],
                        ["tree", "doc_id", "leaf", "proof_sha256", "copied", "root"])

    rows = descend(leaves, above, levels, prove, f"tree string, doc_id {kind}, leaf string, proof_sha256 string, copied array<string>, root string")
    folded = F.coalesce(F.element_at("copied", -1), "root")
    return rows.join(bounded_broadcast(roots.select("tree", "subroot")), "tree").select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "copied", folded.alias("folded_root"), (folded == F.col("root")).alias("verified"))
