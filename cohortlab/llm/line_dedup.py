"""Removal of lines that are near-copies of an earlier line anywhere in a corpus.

Lines are compared by their character shingles. MinHash signatures, cut into bands,
propose groups. Most of their members are near-copies of the group's first. What is left of a group may only look
alike (forms that differ in a number, say), so there lines meet by their rarest shingles instead. A bitmap of each
line's shingles rules out most pairs that are not similar, and none that are; the shingle sets
decide on the rest. Of each component of similar lines the first occurrence stays, by document and then by line.
"""

from __future__ import annotations

import sys
from collections.abc import Collection, Iterator, Sequence
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.chunks import partitions
from cohortlab.llm.links import ENTRIES, link_groups, pack_entries
from cohortlab.llm.text import column_bytes, mix, parts, prefix_sums, span_hashes, spans
from cohortlab.session import materialize

U64 = np.uint64
SHINGLE = 5
BANDS, ROWS = 16, 6
# A signature takes the least fingerprint in each of BINS ranges, for each of PASSES ways to deal the shingles out.
PASSES, BINS = 2, 48
WEIGHTS = np.random.default_rng(6).integers(1, 2**63, SHINGLE, dtype=U64) | U64(1)
CELLS = 1024
# Groups with more members are not searched pair by pair for those that may be similar: all count as such.
SMALL_GROUP = 256
MULTIPLIERS = np.random.default_rng(7).integers(1, 2**63, PASSES, dtype=U64) | U64(1)
NONE = np.uint32(2**32 - 1)
BORROWED = np.random.default_rng(8).integers(0, BINS, (200, BINS))


def lines_of(column) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All lines with a visible character: code points of the texts, begins, ends (both trimmed), rows; and their numbers.

    Lines are separated by newlines and numbered within their text from 0.
    """
    texts = [t or "" for t in column.to_pylist()]
    points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), "<u4")
    stops = np.cumsum([len(t) + 1 for t in texts])
    breaks = np.flatnonzero(points == 10)
    row = np.searchsorted(stops, breaks, "right")
    row = np.where(np.isin(breaks, stops - 1), np.searchsorted(stops - 1, breaks), row)
    first = np.concatenate(([True], row[1:] != row[:-1]))[:len(row)]
    number = np.arange(len(row)) - np.maximum.accumulate(np.where(first, np.arange(len(row)), 0))
    visible = np.flatnonzero((points > 32) & (points != 0xA0))
    begins = np.concatenate(([0], breaks[:-1] + 1))[:len(breaks)]
    low, high = np.searchsorted(visible, begins), np.searchsorted(visible, breaks)
    keep = high > low
    return points, visible[low[keep]], visible[high[keep] - 1] + 1, row[keep], number[keep]


@cache
def point_codes() -> np.ndarray:
    """A random number for every code point."""
    return mix(np.arange(sys.maxunicode + 1, dtype=U64) * U64(0x9E3779B97F4A7C15) + U64(1))


def fingerprints(points: np.ndarray) -> np.ndarray:
    """A fingerprint of every ``SHINGLE`` consecutive code points."""
    codes, count = point_codes()[points], len(points) - SHINGLE + 1
    total, weighted = codes[:count].copy(), np.empty(count, U64)
    for k in range(1, SHINGLE):
        total += np.multiply(codes[k:k + count], WEIGHTS[k], out=weighted)
    return total


def shingles_of(points: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of every line's shingles one line after another, and where each line's begin.

    A line shorter than a shingle is one shingle, padded with zeros.
    """
    sizes = np.maximum(ends - begins - SHINGLE + 1, 1)
    starts = np.cumsum(sizes) - sizes
    grams = fingerprints(np.concatenate((points, np.zeros(SHINGLE, points.dtype))))
    at = np.repeat(begins - starts, sizes) + np.arange(sizes.sum())
    out = grams[at]
    for i in np.flatnonzero(ends - begins < SHINGLE):
        short = np.zeros(SHINGLE, points.dtype)
        short[:ends[i] - begins[i]] = points[begins[i]:ends[i]]
        out[starts[i]] = fingerprints(short)[0]
    return out, starts


def joined_points(lines: Collection[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points of all lines, one after another, and where each begins and ends."""
    points = np.frombuffer("\n".join([*lines, ""]).encode("utf-32-le", "surrogatepass"), "<u4")
    sizes = np.fromiter(map(len, lines), np.int64, len(lines))
    ends = np.cumsum(sizes + 1) - 1
    return points, ends - sizes, ends


def are_similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Do two sets share at least ``percent`` of all their shingles?"""
    if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
        return False
    both = np.sort(np.concatenate((x, y)))
    shared = np.count_nonzero(both[1:] == both[:-1])
    return 100 * shared >= percent * (len(x) + len(y) - shared)


def distinct_parts(shingles: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    """Every line's distinct shingles in ascending order."""
    sets = []
    for first, last in zip(starts.tolist(), [*starts[1:].tolist(), len(shingles)]):
        own = np.sort(shingles[first:last])
        sets.append(own[np.concatenate(([True], own[1:] != own[:-1]))])
    return sets


def shingle_sets(lines: set[str]) -> dict[str, np.ndarray]:
    """The distinct shingles of every line, as ascending fingerprints."""
    shingles, starts = shingles_of(*joined_points(lines))
    return dict(zip(lines, distinct_parts(shingles, starts)))


def line_keys(points: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A fingerprint of every line."""
    return span_hashes(prefix_sums(points), begins, ends).view(np.int64)


def signatures(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For every line the least fingerprint in each bin; an empty bin borrows from another, the same for all lines."""
    found = np.full((len(starts), PASSES, BINS), NONE)
    for first, last in spans(np.append(starts, len(shingles)), 1 << 16):
        stop = starts[last] if last < len(starts) else len(shingles)
        lines = np.repeat(np.arange(0, (last - first) * PASSES * BINS, PASSES * BINS), np.diff(np.append(starts[first:last], stop)))
        cells = found[first:last].reshape(-1)
        for k, multiplier in enumerate(MULTIPLIERS):
            hashes = mix(shingles[starts[first]:stop] * multiplier)
            least = hashes.astype(np.uint32)
            hashes >>= U64(32)
            hashes *= U64(BINS)
            hashes >>= U64(32)
            np.minimum.at(cells, hashes.view(np.int64) + (lines + k * BINS), least)
    found = found.reshape(-1, BINS)
    rows, bins = np.nonzero(found == NONE)
    filled = found.copy()
    for source in BORROWED:
        if not len(rows):
            break
        filled[rows, bins] = found[rows, source[bins]]
        empty = filled[rows, bins] == NONE
        rows, bins = rows[empty], bins[empty]
    return filled.reshape(len(starts), -1)


def band_keys(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For every line one fingerprint for each band of its MinHash signature."""
    keys = np.tile(np.arange(1, BANDS + 1, dtype=U64), (len(starts), 1))
    rows = signatures(shingles, starts).reshape(-1, ROWS, BANDS)
    for k in range(ROWS):
        keys = mix(keys * U64(0x9E3779B97F4A7C15) + rows[:, k])
    return keys


def bitmaps(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For every line ``CELLS`` bits, set where one of its shingles falls."""
    cells = np.zeros((len(starts), CELLS), bool)
    cells[np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(shingles)))), shingles & U64(CELLS - 1)] = True
    return np.packbits(cells, axis=1).view(U64)


def may_be_similar(bits_a: np.ndarray, size_a: np.ndarray, bits_b: np.ndarray, size_b: np.ndarray, percent: int) -> np.ndarray:
    """False only for lines that can't share ``percent`` of their shingles.

    Each bit set in one bitmap only stands for a shingle that the lines don't share. Similar
    lines have at most (100 - percent) / percent times as many of those as either has shingles.
    """
    return percent * np.bitwise_count(bits_a ^ bits_b).sum(1, dtype=np.int64) <= (100 - percent) * np.minimum(size_a, size_b).astype(np.int64)


def links_between(sets: list[np.ndarray], roots: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Pairs of similar sets that join all components (``roots``) in which such pairs exist.

    Similar sets share one of their rarest shingles, so sets that have only common ones together aren't compared.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    _, names, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.lexsort((names, times[names], owner))
    names, place = names[order], np.arange(len(names)) - starts[owner]
    rare = np.flatnonzero((place <= sizes[owner] - -(-sizes[owner] * percent // 100)) & (times[names] > 1))
    rare = rare[np.argsort(names[rare], kind="stable")]
    holders = np.split(owner[rare], np.flatnonzero(np.diff(names[rare])) + 1)
    ends, roots, compared, has = starts + sizes, roots.copy(), set(), np.zeros(len(times), bool)
    for held in holders:
        if (roots[held] == roots[held[:1]]).all():
            continue
        for k, x in enumerate(held[:-1].tolist()):
            others = held[k + 1:]
            others = [y for y in others[roots[others] != roots[x]].tolist() if (x, y) not in compared]
            own = names[starts[x]:ends[x]]
            has[own] = True
            for y in others:
                compared.add((x, y))
                shared = int(np.count_nonzero(has[names[starts[y]:ends[y]]]))
                if roots[x] != roots[y] and 100 * shared >= percent * (sizes[x] + sizes[y] - shared):
                    yield x, y
                    roots[roots == roots[y]] = roots[x]
            has[own] = False


def links_in_groups(node: np.ndarray, root: np.ndarray, content: pa.ChunkedArray, borders: np.ndarray, percent: int) -> np.ndarray:
    """Pairs of similar lines that join all components (``root``) in which a group has such pairs.

    Groups follow one another, cut at ``borders``. A line is cut into shingles once, however many groups it is in, and in
    small groups only pairs whose bitmaps allow it are compared.
    """
    nodes, places, line = np.unique(node, return_index=True, return_inverse=True)
    points, begins, ends = joined_points(content.take(pa.array(places)).to_pylist())
    shingles, starts = shingles_of(points, begins, ends)
    bits, size = bitmaps(shingles, starts), np.diff(np.append(starts, len(shingles)))
    sets = distinct_parts(shingles, starts)
    _, root = np.unique(root, return_inverse=True)
    joined, compared, links = np.arange(root.max() + 1), set(), []
    members = np.diff(borders)
    left = np.repeat(borders[1:], members) - np.arange(len(node))
    x, step = np.flatnonzero(np.repeat(members <= SMALL_GROUP, members)), 1
    while len(x := x[left[x] > step]):
        for part in np.array_split(x, len(x) // 100_000 + 1):
            part = part[joined[root[part]] != joined[root[part + step]]]
            a, b = line[part], line[part + step]
            may = may_be_similar(bits[a], size[a], bits[b], size[b], percent)
            for i, j, r, q in zip(*(c[may].tolist() for c in (a, b, root[part], root[part + step]))):
                if joined[r] != joined[q] and (i, j) not in compared:
                    compared.add((i, j))
                    if are_similar(sets[i], sets[j], percent):
                        links.append((i, j))
                        joined[joined == joined[q]] = joined[r]
        step += 1
    for k in np.flatnonzero(members > SMALL_GROUP):
        own = slice(borders[k], borders[k + 1])
        held = line[own]
        links += [(held[i], held[j]) for i, j in links_between([sets[i] for i in held], joined[root[own]], percent)]
    return nodes[np.array(links, np.int64).reshape(-1, 2)]


def remove_similar_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 80,
                         carry: Sequence[str] = ()) -> DataFrame:
    """Keep one line of every group of similar lines: doc_id, text, n_lines, n_removed for each row, and ``carry``.

    Lines are similar when they share at least ``percent`` of all their distinct
    shingles of ``SHINGLE`` characters; white space around a line doesn't count. Groups
    are the components of that relation. Lines without a visible character are
    neither counted nor removed. A null text stays null. Rows with the same
    doc_id count as one document and lose the same lines; rows without doc_id lose none.
    """
    spark = docs.sparkSession
    kind = docs.schema[doc_id].dataType.simpleString()
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    buckets = partitions(spark)

    def list_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches, 1, 1 << 18):
            points, begins, ends, rows, numbers = lines_of(batch.column(1))
            if len(begins):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), pa.array(numbers, pa.int32()),
                     pa.array(line_keys(points, begins, ends))], ["doc_id", "line", "node"])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def entries():
            nodes, first = np.unique(np.concatenate([n for n, _ in held]), return_index=True)
            keys = np.concatenate([k for _, k in held])[first]
            return pack_entries(keys.reshape(-1), np.repeat(nodes, BANDS), None, None, buckets)

        for batch in parts(batches, 1, 1 << 18):
            points, begins, ends, _, _ = lines_of(batch.column(1))
            if not len(begins):
                continue
            nodes, first = np.unique(line_keys(points, begins, ends), return_index=True)
            held.append((nodes, band_keys(*shingles_of(points, begins[first], ends[first]))))
            size += len(nodes)
            if size > 200_000:
                yield entries()
                held, size = [], 0
        if held:
            yield entries()

    places = materialize(spark, texts.where("doc_id is not null").mapInArrow(
        list_lines, f"doc_id {kind}, line int, node bigint"), "lines")
    first = places.groupBy("node").agg(F.min(F.struct("doc_id", "line")).alias("first"), F.count("*").alias("times"))
    first = materialize(spark, first, "first-lines")
    contents = []

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches, 0, 1 << 18):
            nodes, lines = [], []
            for text, wanted in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own = text.split("\n")
                wanted = [w for w in wanted if w["line"] < len(own)]
                nodes += [w["node"] for w in wanted]
                lines += [own[w["line"]].strip() for w in wanted]
            if lines:
                shingles, starts = shingles_of(*joined_points(lines))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(nodes, pa.int64()), pa.array(lines, pa.string()),
                     pa.array([b.tobytes() for b in bitmaps(shingles, starts)], pa.binary()),
                     pa.array(np.diff(np.append(starts, len(shingles))), pa.int32())], ["node", "content", "bits", "size"])

    def bounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits_a, bits_b = (column_bytes(batch.column(k))[0].view(U64).reshape(-1, CELLS // 64) for k in (2, 4))
            keep = may_be_similar(bits_a, batch.column(3).to_numpy(), bits_b, batch.column(5).to_numpy(), percent)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches, 3):
            pairs = list(zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()))
            sets = shingle_sets(set(chain.from_iterable(pairs)))
            keep = [are_similar(sets[x], sets[y], percent) for x, y in pairs]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    def similar(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
        if not contents:
            wanted = (first.join(nodes, "node", "left_semi").select("node", "first.*").groupBy("doc_id")
                      .agg(F.collect_list(F.struct("node", "line")).alias("wanted")))
            # Copies of a row are in one partition after the join, so they go without another shuffle.
            texts_of = texts.join(wanted.hint("shuffle_hash"), "doc_id").dropDuplicates(["doc_id", "text"]).select("text", "wanted")
            lines = texts_of.mapInArrow(fetch, "node bigint, content string, bits binary, size int")
            contents.append(materialize(spark, lines, "compared-lines"))

        def joined(pairs: DataFrame, *columns: str) -> DataFrame:
            named = lambda name: contents[0].select(F.col("node").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in columns))
            return (pairs.join(named("b"), "b").join(named("a"), "a")
                    .select("a", "b", *(f"{c}_{name}" for name in "ab" for c in columns)))

        schema = "a bigint, b bigint"
        return joined(joined(pairs, "bits", "size").mapInArrow(bounded, schema), "content").mapInArrow(compare, schema)

    def open_members(table: pa.Table) -> pa.Table:
        """Members that may be similar to one of another component in their group."""
        table = table.sort_by([("key", "ascending"), ("node", "ascending")])
        key, root, size = table["key"].to_numpy(), table["root"].to_numpy(), table["size"].to_numpy()
        borders = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1], [True])))
        members = np.diff(borders)
        bits = column_bytes(table["bits"])[0].view(U64).reshape(-1, CELLS // 64)
        left = np.repeat(borders[1:], members) - np.arange(len(root))
        keep, step = np.repeat(members > SMALL_GROUP, members), 1
        x = np.flatnonzero(~keep)
        while len(x := x[left[x] > step]):
            for part in np.array_split(x, len(x) // 100_000 + 1):
                part = part[root[part] != root[part + step]]
                part = part[may_be_similar(bits[part], size[part], bits[part + step], size[part + step], percent)]
                keep[part] = keep[part + step] = True
            step += 1
        return table.select(["key", "node", "root"]).filter(pa.array(keep))

    def link_members(table: pa.Table) -> pa.Table:
        table = table.sort_by([("key", "ascending"), ("node", "ascending")])
        key = table["key"].to_numpy()
        borders = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1], [True])))
        sizes = np.concatenate(([0], np.cumsum(pc.binary_length(table["content"]).to_numpy(), dtype=np.int64)))
        links = [np.empty((0, 2), np.int64)]
        for first, last in spans(sizes[borders], 1 << 22):
            part = table.slice(borders[first], borders[last] - borders[first])
            links.append(links_in_groups(part["node"].to_numpy(), part["root"].to_numpy(), part["content"],
                                         borders[first:last + 1] - borders[first], percent))
        a, b = np.concatenate(links).T
        return pa.table([pa.array(a), pa.array(b)], ["a", "b"])

    def across(members: DataFrame) -> DataFrame:
        bucket = F.pmod(F.xxhash64("key"), F.lit(buckets)).alias("bucket")
        sketched = members.select("key", "node", "root").join(contents[0].select("node", "bits", "size"), "node")
        left = sketched.groupBy(bucket).applyInArrow(open_members, "key bigint, node bigint, root bigint")
        return (left.join(contents[0].select("node", "content"), "node").groupBy(bucket)
                .applyInArrow(link_members, "a bigint, b bigint").distinct())

    any_pair = lambda rank_a, size_a, rank_b, size_b: np.ones(np.broadcast(rank_a, rank_b).shape, bool)
    roots = link_groups(texts.mapInArrow(sign, ENTRIES), any_pair, similar, across)

    # Only lines found twice, or similar to others, can lose an occurrence.
    named = first.join(roots, "node", "left").select("node", "first", "times", F.coalesce("root", "node").alias("root"))
    groups = named.groupBy("root").agg(F.min("first").alias("kept"), F.sum("times").alias("times")).where("times > 1")
    losing = named.join(groups.select("root", "kept"), "root").select("node", "kept")
    gone = (places.join(losing, "node").where(F.struct("doc_id", "line") != F.col("kept")).distinct()
            .groupBy("doc_id").agg(F.collect_set("line").alias("gone")))

    def visible(lines):
        return F.filter(lines, lambda line: line.rlike(r"[^\x00-\x20\xA0]"))

    lines = F.split("text", "\n")
    left = F.filter(lines, lambda line, i: ~F.array_contains("gone", i))
    whole = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.struct(F.lit(0), *carry).alias("carried"))
    return (whole.join(gone.hint("shuffle_hash"), "doc_id", "left")
            .select("doc_id", F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")).alias("text"),
                    F.coalesce(F.size(visible(lines)), F.lit(0)).cast("bigint").alias("n_lines"),
                    F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).cast("bigint").alias("n_removed"),
                    *(F.col("carried")[name].alias(name) for name in carry)))
