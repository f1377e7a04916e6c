"""Line deduplication against a comparison of all lines."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from cohortlab.llm import line_dedup
from cohortlab.llm.line_dedup import remove_similar_lines
from tests.llm.test_shingle_join import plain_components


def plain_result(texts):
    """(text, lines, removed) of every document, with the first line of each component kept."""
    lines = {(i, n): line.strip() for i, text in texts.items() for n, line in enumerate((text or "").split("\n")) if line.strip()}
    sets = {line: {line[k:k + 5] for k in range(max(1, len(line) - 4))} for line in set(lines.values())}
    distinct = sorted(sets)
    links = [(a, b) for x, a in enumerate(distinct) for b in distinct[x + 1:]
             if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    roots, kept = plain_components(distinct, links), {}
    for place in sorted(lines):
        kept.setdefault(roots[lines[place]], place)
    out = {}
    for i, text in texts.items():
        parts = list(enumerate((text or "").split("\n")))
        gone = {n for n, _ in parts if (i, n) in lines and kept[roots[lines[i, n]]] != (i, n)}
        out[i] = (None if text is None else "\n".join(p for n, p in parts if n not in gone),
                  sum((i, n) in lines for n, _ in parts), len(gone))
    return out


def test_similar_lines_keep_one(table):
    draw = random.Random(12)
    base = ["".join(draw.choices("abcdefgh é日", k=n)).strip() or "x" for n in (2, 4, 60, 80, 120, 200, 90)]
    texts = {0: None, 1: "", 2: "\n \n", 3: "ab\n ab \nabc", 4: base[2], 5: base[2] + "\n\n  " + base[2]}
    for i in range(10, 90):
        picked = []
        for _ in range(draw.randint(1, 5)):
            line = list(draw.choice(base) if draw.random() < 0.7 else "".join(draw.choices("ijklmnop ", k=70)))
            if draw.random() < 0.5 and len(line) > 50:
                line[draw.randrange(len(line))] = "z"
            picked.append("".join(line))
        texts[i] = "\n".join(picked)
    docs = table([(i, t, i) for i, t in texts.items()], "doc_id bigint, text string, line int")
    got = {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in remove_similar_lines(docs).collect()}
    assert got == plain_result(texts)
    assert remove_similar_lines(docs.limit(0)).count() == 0


def test_one_other_character_in_a_short_line(table):
    line = "The committee met on Tuesday to discuss the new bridge."
    docs = table([(1, line), (2, line.replace("Tuesday", "Tuezday")), (3, "Something else was said about quite another matter.")])
    assert {r.doc_id: r.n_removed for r in remove_similar_lines(docs).collect()} == {1: 0, 2: 1, 3: 0}


def test_rows_that_repeat_or_lack_an_id(table):
    docs = table([(1, "the same line twice"), (1, "the same line twice"), (None, "the same line twice"), (2, "the same line twice\nown")])
    got = sorted(((r.doc_id, r.text) for r in remove_similar_lines(docs).collect()), key=str)
    assert got == [(1, "the same line twice"), (1, "the same line twice"), (2, "own"), (None, "the same line twice")]


def test_lines_of_the_documents(spark, small):
    """Nothing but near-copies goes, and hardly any of them stays."""
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    expected = plain_result(texts)
    got = {r.doc_id: (r.text, r.n_lines, r.n_removed)
           for r in remove_similar_lines(spark.read.parquet(f"{small}/documents.parquet")).collect()}
    assert {i: g[1] for i, g in got.items()} == {i: e[1] for i, e in expected.items()}
    assert sum(got[i] != expected[i] for i in texts) <= 2


def test_lines_that_only_begin_alike_stay(table):
    """Made-up notices with one beginning and a reference of their own; one of them is there twice, with a letter changed."""
    draw = random.Random(4)
    lines = ["Your request was received. Quote this: " + "".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=16)) for _ in range(700)]
    docs = table([*enumerate(lines), (900, lines[5].replace("Your", "Youd"))])
    assert {r.doc_id: r.n_removed for r in remove_similar_lines(docs).collect() if r.n_removed} == {900: 1}


def test_each_pair_is_compared_once_and_only_if_it_may_be_similar(monkeypatch):
    """Two groups hold the same made-up lines: one, an edited copy and two others."""
    draw, compared, plain = random.Random(5), [], line_dedup.are_similar
    first, *others = ("".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=90)) for _ in range(3))
    lines = [first, first[:-1] + "!", *others]
    monkeypatch.setattr(line_dedup, "are_similar", lambda *args: compared.append(args) or plain(*args))
    nodes = np.array([11, 12, 13, 14] * 2)
    links = line_dedup.links_in_groups(nodes, nodes, pa.chunked_array([lines * 2]), np.array([0, 4, 8]), 80)
    assert links.tolist() == [[11, 12]] and len(compared) == 1
