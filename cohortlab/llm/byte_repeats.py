"""Removal of byte strings that occur more than once in a corpus, by a run-length suffix index.

Every window of ``length`` bytes has an anchor: the short string in it with the
smallest fingerprint. Neighbouring windows with one anchor form a segment, and equal
windows have equal anchors, so only segments with the same anchor need to meet. Segments that are
equal as a whole are settled by fingerprint. The others of an anchor's bucket go
into a Burrows-Wheeler transform. Where its letter stays the same from row to row, a match is the
tail of a longer one, so match lengths are taken at the ends of its runs only. Where one anchor alone has more segments than an index can hold, their windows are compared by fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortlab.llm.chunks import arrays, by_bucket, chunked, partitions, with_answers
from cohortlab.llm.text import column_bytes, mix, prefix_sums, span_hashes, spans

U64 = np.uint64
ANCHOR = 32
PLACE_BITS = 28
REPEATED, WANTED = 1, 2
WHOLE = np.iinfo(np.int32).max

KEYS = "bucket int, chunk int, anchors binary, segments binary, twice binary"
CODES = "chunk int, anchors binary, segments binary, codes binary"
TEXTS = "bucket int, chunk int, anchors binary, segments binary, codes binary, ends binary, bytes binary"
INDEX_BYTES = 1 << 20
SPANS = "chunk int, segments binary, begins binary, ends binary"


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    total = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    before = np.minimum.accumulate(blocks, 1).reshape(-1)
    after = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].reshape(-1)
    return np.minimum(after[:total], before[width - 1:width - 1 + total])


def segments(data: np.ndarray, offsets: np.ndarray, length: int):
    """Segments of all rows: (first byte, end, fingerprint of the anchor, fingerprint of the segment)."""
    if len(data) < length:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, U64), np.empty(0, U64)
    sums = prefix_sums(data)
    grams = span_hashes(sums, slice(0, len(data) - ANCHOR + 1), slice(ANCHOR, None))
    ranked = grams >> U64(PLACE_BITS) << U64(PLACE_BITS) | np.arange(len(grams), dtype=U64)
    anchors = (sliding_least(ranked, length - ANCHOR + 1) & U64((1 << PLACE_BITS) - 1)).astype(np.int32)
    inside = np.zeros(len(anchors) + 1, np.int8)
    fits = np.diff(offsets) >= length
    inside[offsets[:-1][fits]] += 1
    inside[offsets[1:][fits] - length + 1] -= 1
    windows = np.flatnonzero(np.cumsum(inside[:-1], dtype=np.int8))
    if not len(windows):
        return windows, windows, np.empty(0, U64), np.empty(0, U64)
    chosen = anchors[windows]
    first = np.flatnonzero(np.concatenate(([True], (np.diff(windows) != 1) | (np.diff(chosen) != 0))))
    begins = windows[first]
    ends = windows[np.concatenate((first[1:], [len(windows)])) - 1] + length
    # Anchors have the smallest fingerprints; mixed again, they spread over all buckets.
    return begins, ends, mix(grams[chosen[first]]), span_hashes(sums, begins, ends)


def all_segments(column, length: int):
    """For stretches of a text column: first row, bytes, offsets of rows, and their segments."""
    data, offsets = column_bytes(column)
    for first, last in spans(offsets):
        rows = offsets[first:last + 1] - offsets[first]
        part = data[offsets[first]:offsets[last]]
        yield part, rows, segments(part, rows, length)


def suffix_order(data: np.ndarray, left: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """All suffixes of all strings in order, by doubling; ``left`` counts the bytes to the end of each one's string.

    A string that ends comes before its continuations; equal suffixes are in the order of their strings.
    """
    size = len(data)
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    keys = np.ndarray(size, ">u8", padded, strides=(1,)).astype(U64)
    known = np.minimum(left, 7)
    keys &= ~U64(0) << (U64(64) - U64(8) * known.astype(U64))
    keys |= known.astype(U64)
    rank, active, depth = np.zeros(size, np.int32), np.arange(size, dtype=np.int32), 7
    while len(active):
        order = np.argsort(keys)
        active, keys = active[order], keys[order]
        old = rank[active]
        new_key = np.concatenate(([True], keys[1:] != keys[:-1]))
        new_group = np.concatenate(([True], old[1:] != old[:-1])) if depth > 7 else np.arange(size) == 0
        place = np.arange(len(active), dtype=np.int32)
        head = np.maximum.accumulate(np.where(new_key, place, 0))
        rank[active] = old + head - np.maximum.accumulate(np.where(new_group, place, 0))
        tied = ~new_key
        tied[:-1] |= tied[1:]
        active = active[tied]
        further = left[active] > depth
        following = np.where(further, rank[np.minimum(active + depth, size - 1)] + owner[-1] + 1, owner[active])
        keys = rank[active].astype(U64) << U64(32) | following.astype(U64)
        depth *= 2
    ordered = np.empty(size, np.int32)
    ordered[rank] = np.arange(size, dtype=np.int32)
    return ordered


def common_bytes(data: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Length of the match of the strings from ``a`` and ``b``, ``most`` bytes at most; eight bytes a step."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    words = np.ndarray(len(data), "<u8", padded, strides=(1,))
    length, active = np.zeros(len(a), np.int64), np.arange(len(a))
    while len(active):
        differ = words[a[active] + length[active]] ^ words[b[active] + length[active]]
        low = np.where(differ == 0, U64(0), differ & (~differ + U64(1)))
        length[active] += np.where(differ == 0, 8, np.log2(np.maximum(low, U64(1)).astype(np.float64)).astype(np.int64) // 8)
        active = active[(differ == 0) & (length[active] < most[active])]
    return np.minimum(length, most)


def long_matches(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Byte ranges that cover exactly the strings of ``length`` bytes found twice in the strings ending at ``ends``.

    Two neighbouring suffixes with the same letter before them are tails of another
    pair of neighbours, which match for one byte more. So a range is reported only where a run
    of the Burrows-Wheeler transform ends and the next begins, for both suffixes there.
    """
    sizes = np.diff(np.concatenate(([0], ends)))
    owner = np.repeat(np.arange(len(ends), dtype=np.int32), sizes)
    left = (ends[owner] - np.arange(len(data))).astype(np.int32)
    order = suffix_order(data, left, owner)
    before = np.where(np.arange(len(data)) == (ends - sizes)[owner], -1, np.concatenate(([0], data[:-1])).astype(np.int16))[order]
    borders = np.flatnonzero((before[1:] != before[:-1]) | (before[1:] < 0))
    a, b = order[borders], order[borders + 1]
    most = np.minimum(left[a], left[b])
    a, b, most = a[most >= length], b[most >= length], most[most >= length]
    match = common_bytes(data, a, b, most)
    a, b, match = a[match >= length], b[match >= length], match[match >= length]
    return np.concatenate((a, b)).astype(np.int64), np.concatenate((a + match, b + match))


def recurring_windows(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The same ranges as ``long_matches`` covers, from a fingerprint of every window.

    For the segments of one anchor that are too many for an index in memory: a
    string that thousands of documents share, each in surroundings of its own.
    """
    offsets, places, keys = np.concatenate(([0], ends)), [], []
    for first, last in spans(offsets):
        rows = offsets[first:last + 1] - offsets[first]
        left = np.repeat(rows[1:], np.diff(rows)) - np.arange(rows[-1])
        starts = np.flatnonzero(left >= length)
        places.append(starts + offsets[first])
        keys.append(span_hashes(prefix_sums(data[offsets[first]:offsets[last]]), starts, starts + length))
    places, keys = np.concatenate(places), np.concatenate(keys)
    order = np.argsort(keys)
    same = np.concatenate(([False], keys[order][1:] == keys[order][:-1], [False]))
    places = np.sort(places[order[(same[1:] | same[:-1])[:len(order)]]])
    new = np.flatnonzero(np.diff(places) != 1) + 1
    return places[np.concatenate(([0], new))[:len(places)]], places[np.concatenate((new - 1, [-1]))[:len(places)]] + length


def slices_by(anchors: np.ndarray, chosen: np.ndarray, sizes: np.ndarray) -> Iterator[np.ndarray]:
    """The chosen segments in lists of about ``INDEX_BYTES``; those of one anchor are never parted."""
    chosen = chosen[np.argsort(anchors[chosen], kind="stable")]
    borders = np.flatnonzero(np.diff(anchors[chosen])) + 1
    ends = np.cumsum(sizes[chosen])
    first = 0
    while first < len(chosen):
        full = np.searchsorted(ends, (ends[first - 1] if first else 0) + INDEX_BYTES)
        at = np.searchsorted(borders, max(full, first + 1))
        last = int(borders[at]) if at < len(borders) else len(chosen)
        yield chosen[first:last]
        first = last


def packed(columns: list[list[np.ndarray]]) -> list[pa.Array]:
    return [pa.array([c.tobytes() for c in column], pa.binary()) for column in columns]


def remove_repeated_bytes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 200) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts anywhere else in the corpus.

    One row per document: doc_id, kept (the bytes left, which may cut a character),
    n_bytes (before), n_removed and n_spans (maximal removed runs). All copies go, overlapping
    ones and those within one document too. Null and empty texts have no bytes.
    """
    spark = docs.sparkSession
    buckets = partitions(spark)
    texts = chunked(docs, doc_id, text)
    kind = docs.schema[doc_id].dataType.simpleString()

    def distinct(table: pa.Table):
        """One segment for each (anchor, content) of the chunk, with the bytes it lies in; and which occur twice."""
        found = [(anchor, content, begins, ends, np.full(len(begins), i), part)
                 for i, (part, _, (begins, ends, anchor, content)) in enumerate(all_segments(table["text"], length))]
        if not found:
            return [np.empty(0, U64)] * 2 + [np.empty(0, np.int64)] * 3 + [np.empty(0, bool), []]
        anchor, content, begins, ends, where = (np.concatenate(c) for c in list(zip(*found))[:5])
        order = np.lexsort((content, anchor))
        anchor, content = anchor[order], content[order]
        new = np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (content[1:] != content[:-1])))[:len(order)]
        first = np.flatnonzero(new)
        twice = np.diff(np.concatenate((first, [len(order)]))) > 1
        return anchor[first], content[first], *(c[order[first]] for c in (begins, ends, where)), twice, [f[5] for f in found]

    def ask(table: pa.Table) -> pa.Table:
        anchor, content, _, _, _, twice, _ = distinct(table)
        rows = list(by_bucket(anchor, buckets, anchor, content, twice))
        return pa.table([pa.array([r[0] for r in rows], pa.int32()), pa.array([table["chunk"][0].as_py()] * len(rows), pa.int32()),
                         *packed([[r[k] for r in rows] for k in (1, 2, 3)])], ["bucket", "chunk", "anchors", "segments", "twice"])

    def settle(table: pa.Table) -> pa.Table:
        """Which segments occur in full elsewhere; and for anchors with different segments, who sends each of them."""
        per_chunk = arrays(table["anchors"], U64)
        anchor, content = np.concatenate(per_chunk), np.concatenate(arrays(table["segments"], U64))
        twice = np.concatenate(arrays(table["twice"], bool))
        order = np.lexsort((content, anchor))
        a, c = anchor[order], content[order]
        new_anchor = np.concatenate(([True], a[1:] != a[:-1]))
        new = new_anchor | np.concatenate(([True], c[1:] != c[:-1]))
        group, kinds = np.cumsum(new) - 1, np.cumsum(new_anchor) - 1
        repeated = (np.bincount(group) > 1) | (np.bincount(group, twice[order]) > 0)
        codes = np.zeros(len(a), np.uint8)
        codes[order] = np.where(repeated[group], REPEATED, 0) | np.where(new & (np.bincount(kinds, new) > 1)[kinds], WANTED, 0)
        edges = np.cumsum([0] + [len(p) for p in per_chunk])
        rows = [(chunk, *(v[lo:hi][codes[lo:hi] > 0] for v in (anchor, content, codes)))
                for chunk, lo, hi in zip(table["chunk"].to_pylist(), edges[:-1], edges[1:])]
        rows = [r for r in rows if len(r[1])]
        return pa.table([pa.array([r[0] for r in rows], pa.int32()), *packed([[r[k] for r in rows] for k in (1, 2, 3)])],
                        ["chunk", "anchors", "segments", "codes"])

    def send(table: pa.Table, found: pa.Table) -> pa.Table:
        """The wanted segments themselves; segments found elsewhere in full are passed on by name."""
        anchor, content, begins, ends, where, _, parts = distinct(table)
        asked = np.concatenate([np.empty(0, U64), *arrays(found["anchors"], U64)])
        names, codes = (np.concatenate([np.empty(0, t), *arrays(found[n], t)]) for n, t in (("segments", U64), ("codes", np.uint8)))
        order = np.lexsort((names, asked))
        is_asked = np.repeat([0, 1], [len(anchor), len(asked)])
        both = np.lexsort((is_asked, np.concatenate((content, names)), np.concatenate((anchor, asked))))
        place = np.empty(len(both), np.int64)
        place[both] = np.arange(len(both))
        own = np.searchsorted(place[:len(anchor)], place[len(anchor):][order]) - 1
        code = np.zeros(len(anchor), np.uint8)
        code[own] = codes[order]
        rows = []
        for bucket, *columns in by_bucket(anchor, buckets, code, anchor, content, begins, ends, where):
            code_, anchor_, content_, begins_, ends_, where_ = (c[columns[0] > 0] for c in columns)
            if not len(code_):
                continue
            sizes = np.where(code_ & WANTED, ends_ - begins_, 0)
            body = b"".join(parts[w][b:b + s].tobytes() for w, b, s in zip(where_.tolist(), begins_.tolist(), sizes.tolist()) if s)
            rows.append((bucket, anchor_, content_, code_, np.cumsum(sizes), np.frombuffer(body, np.uint8)))
        chunk = table["chunk"][0].as_py() if len(table) else -1
        return pa.table([pa.array([r[0] for r in rows], pa.int32()), pa.array([chunk] * len(rows), pa.int32()),
                         *packed([[r[k] for r in rows] for k in (1, 2, 3, 4, 5)])],
                        ["bucket", "chunk", "anchors", "segments", "codes", "ends", "bytes"])

    def match(table: pa.Table) -> pa.Table:
        """Ranges of each segment that recur: all of it, or what the index of the bucket finds."""
        names, codes = arrays(table["segments"], U64), arrays(table["codes"], np.uint8)
        ends, bodies = arrays(table["ends"], np.int64), arrays(table["bytes"], np.uint8)
        base = np.cumsum([0] + [len(b) for b in bodies])
        name, code = np.concatenate(names), np.concatenate(codes)
        end = np.concatenate([e + at for e, at in zip(ends, base)])
        source = np.repeat(np.arange(len(names)), [len(n) for n in names])
        start, body = np.concatenate(([0], end))[:-1], np.concatenate(bodies)
        found = [np.empty((3, 0), np.int64)]
        for ids in slices_by(np.concatenate(arrays(table["anchors"], U64)), np.flatnonzero(code & WANTED), end - start):
            stops_of = np.cumsum((end - start)[ids])
            find = long_matches if stops_of[-1] <= 2 * INDEX_BYTES else recurring_windows
            begins, stops = find(np.concatenate([body[start[i]:end[i]] for i in ids]), stops_of, length)
            nth = np.searchsorted(stops_of, begins, "right")
            before = (stops_of - (end - start)[ids])[nth]
            found.append(np.stack((ids[nth], begins - before, stops - before)))
        which, begins, stops = np.concatenate(found, 1)
        partly = code[which] & REPEATED == 0
        whole = np.flatnonzero(code & REPEATED)
        segment = np.concatenate((which[partly], whole))
        low = np.concatenate((begins[partly], np.zeros(len(whole), np.int64))).astype(np.int32)
        high = np.concatenate((stops[partly], np.full(len(whole), WHOLE))).astype(np.int32)
        chunks = table["chunk"].to_pylist()
        rows = [(chunk, *(v[source[segment] == i] for v in (name[segment], low, high))) for i, chunk in enumerate(chunks)]
        rows = [r for r in rows if len(r[1])]
        return pa.table([pa.array([r[0] for r in rows], pa.int32()), *packed([[r[k] for r in rows] for k in (1, 2, 3)])],
                        ["chunk", "segments", "begins", "ends"])

    def cut(table: pa.Table, found: pa.Table) -> pa.Table:
        names, low, high = (np.concatenate([np.empty(0, t), *arrays(found[n], t)])
                            for n, t in (("segments", U64), ("begins", np.int32), ("ends", np.int32)))
        order = np.argsort(names)
        names, low, high = names[order], low[order], high[order]
        out, counts = [], []
        for data, rows, (begins, ends, _, content) in all_segments(table["text"], length):
            first, last = np.searchsorted(names, content), np.searchsorted(names, content, "right")
            times = last - first
            which = np.repeat(np.arange(len(content)), times)
            at = np.arange(len(which)) - np.repeat(np.cumsum(times) - times, times) + first[which]
            edges = np.bincount(begins[which] + low[at], minlength=len(data) + 1).astype(np.int64)
            edges -= np.bincount(np.minimum(begins[which] + high[at], ends[which]), minlength=len(data) + 1)
            gone = np.cumsum(edges[:-1]) > 0
            starts = gone.copy()
            starts[1:] &= ~gone[:-1]
            borders = rows[:-1][rows[:-1] < len(data)]
            starts[borders] = gone[borders]
            removed, runs = (np.diff(np.concatenate(([0], np.cumsum(m)))[rows]) for m in (gone, starts))
            left = np.concatenate(([0], np.cumsum(np.diff(rows) - removed)))
            out.append(pa.Array.from_buffers(pa.large_binary(), len(rows) - 1, [None, pa.py_buffer(left), pa.py_buffer(data[~gone])]))
            counts.append((np.diff(rows), removed, runs))
        columns = [np.concatenate([np.empty(0, np.int64), *c]) for c in (zip(*counts) if counts else ((), (), ()))]
        return pa.table([table["doc_id"], pa.chunked_array(out, pa.large_binary()).cast(pa.binary()), *map(pa.array, columns)],
                        ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    codes = texts.groupBy("chunk").applyInArrow(ask, KEYS).groupBy("bucket").applyInArrow(settle, CODES)
    spans_found = with_answers(texts, codes, send, TEXTS).groupBy("bucket").applyInArrow(match, SPANS)
    return with_answers(texts, spans_found, cut, f"doc_id {kind}, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")
