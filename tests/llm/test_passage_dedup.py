"""Repeated passages against a plain count of all windows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

from cohortlab.llm import queries
from cohortlab.llm.passage_dedup import remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_result(texts, length):
    words = [WORD.findall(t or "") for t in texts]
    seen = Counter(tuple(w[i:i + length]) for w in words for i in range(len(w) - length + 1))
    out = []
    for w in words:
        gone = {i + k for i in range(len(w) - length + 1) if seen[tuple(w[i:i + length])] > 1 for k in range(length)}
        out.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


def test_made_up_repeats(table):
    draw = random.Random(4)
    for length in (5, 8, 35):
        shared = [draw.choices("abcdefgh", k=length + 9) for _ in range(4)]
        texts = [None, "", " \n", "a " * 3 * length, "ß é\x0b日本 " * length]
        for _ in range(60):
            parts = [draw.choice(shared)[draw.randint(0, 12):] if draw.random() < 0.6 else draw.choices("abcdefghijklmnop", k=draw.randint(0, 30))
                     for _ in range(draw.randint(0, 5))]
            texts.append("".join(w + draw.choice([" ", "  ", "\n", " \t"]) for part in parts for w in part))
        texts.append(texts[-1])
        docs = table([(i, t, i) for i, t in enumerate(texts)], "doc_id bigint, text string, chunk int")
        got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in remove_repeated_passages(docs, length=length).collect()}
        assert got == dict(enumerate(plain_result(texts, length)))
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_repeats_in_the_documents(spark, medium):
    rows = spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "text").collect()
    expected = {r.doc_id: (n, gone, hashlib.sha256(text.encode()).hexdigest())
                for r, (n, gone, text) in zip(rows, plain_result([r.text for r in rows], 35))}
    got = queries.documents_without_repeats(spark, medium)
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in got.collect()} == expected
