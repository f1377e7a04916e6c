"""Repeated byte strings against a plain count of all windows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np

from cohortlab.llm import queries
from cohortlab.llm.byte_repeats import long_matches, recurring_windows, remove_repeated_bytes, slices_by, suffix_order


def plain_result(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = True
        kept = bytes(b for b, g in zip(d, gone) if not g)
        out.append((len(d), int(gone.sum()), int((gone[1:] < gone[:-1]).sum()), kept))
    return out


def test_suffix_order_and_matches():
    draw = random.Random(3)
    for _ in range(200):
        strings = [bytes(draw.choices(b"ab\0", k=draw.randint(1, 40))) for _ in range(draw.randint(1, 6))]
        ends = np.cumsum([len(s) for s in strings])
        data = np.frombuffer(b"".join(strings), np.uint8)
        owner = np.repeat(np.arange(len(strings)), [len(s) for s in strings])
        plain = sorted(range(len(data)), key=lambda i: (data[i:ends[owner[i]]].tobytes(), owner[i]))
        assert suffix_order(data, ends[owner] - np.arange(len(data)), owner).tolist() == plain
        for length in (3, 9):
            seen = Counter(s[i:i + length] for s in strings for i in range(len(s) - length + 1))
            expected = {e - len(s) + i + k for s, e in zip(strings, ends) for i in range(len(s) - length + 1)
                        if seen[s[i:i + length]] > 1 for k in range(length)}
            for find in (long_matches, recurring_windows):
                assert {k for a, b in zip(*find(data, ends, length)) for k in range(a, b)} == expected


def test_made_up_repeats(table):
    draw = random.Random(6)
    letters = "abcdefghijklmnopqrstuvwxyz é日 "
    for length in (40, 200):
        shared = ["".join(draw.choices(letters, k=length + 90)) for _ in range(5)]
        texts = [None, "", "a" * 1500, "ab " * 900, "x" * (length - 1), "x" * (length - 1)]
        for _ in range(80):
            texts.append("".join(draw.choice(shared)[draw.randint(0, 60):draw.randint(150, 400)] if draw.random() < 0.6
                                 else "".join(draw.choices(letters, k=draw.randint(0, 300))) for _ in range(draw.randint(0, 5))))
        texts += texts[-2:]
        docs = table([(i, t, i) for i, t in enumerate(texts)], "doc_id bigint, text string, bucket int")
        got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_bytes(docs, length=length).collect()}
        assert got == dict(enumerate(plain_result(texts, length)))
    assert remove_repeated_bytes(docs.limit(0)).count() == 0


def test_repeats_in_the_documents(spark, small):
    rows = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect()
    expected = {r.doc_id: (*rest, hashlib.sha256(kept).hexdigest())
                for r, (*rest, kept) in zip(rows, plain_result([r.text for r in rows], 200))}
    got = queries.documents_without_repeated_bytes(spark, small)
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got.collect()} == expected


def test_slices_keep_an_anchor_together():
    draw = np.random.default_rng(4)
    anchors, sizes = draw.integers(0, 40, 5000).astype(np.uint64), draw.integers(200, 900, 5000)
    sizes[anchors == 7] *= 30
    chosen = np.flatnonzero(draw.random(5000) < 0.8)
    slices = list(slices_by(anchors, chosen, sizes))
    assert sorted(np.concatenate(slices)) == chosen.tolist() and len(slices) > 2
    groups = [set(anchors[ids]) for ids in slices]
    assert sum(map(len, groups)) == len(set().union(*groups))
