"""Similarity join and components against a comparison of all pairs."""

from __future__ import annotations

import random
import re

from cohortlab.llm import queries
from cohortlab.llm.links import components
from cohortlab.llm.shingle_join import link_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")
CAPITALS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_components(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def plain_result(texts):
    sets = {}
    for i, text in texts.items():
        words = WORD.findall((text or "").translate(CAPITALS))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    holders = {}
    for i, shingles in sets.items():
        for s in shingles:
            holders.setdefault(s, []).append(i)
    pairs = {(a, b) for ids in holders.values() for a in ids for b in ids if a < b}
    links = [(a, b) for a, b in pairs if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    roots = plain_components(texts, links)
    return {i: (len(sets[i]), roots[i]) for i in texts}


def test_components_of_chains_and_stars(spark):
    draw = random.Random(1)
    links = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 540)] + [(7, 7)]
    links += [(draw.randint(1000, 1200), draw.randint(1000, 1200)) for _ in range(150)]
    draw.shuffle(links)
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    expected = plain_components({n for link in links for n in link}, links)
    assert got == {n: r for n, r in expected.items() if n != r}


def test_made_up_copies(table):
    draw = random.Random(9)
    bases = [[f"w{draw.randint(0, 60)}" for _ in range(draw.choice([3, 5, 6, 30, 90]))] for _ in range(12)]
    texts = {0: None, 1: "", 2: " \n", 3: "one two", 4: "One  TWO", 5: "É one two three four five", 6: "é one two three four five"}
    for i in range(10, 260):
        words = list(draw.choice(bases))
        for _ in range(draw.choice([0, 0, 1, 1, 2, 3, 5])):
            words[draw.randrange(len(words))] = f"x{draw.randint(0, 9)}"
        texts[i] = " ".join(words)
    docs = table([(i, t, i) for i, t in texts.items()], "doc_id bigint, text string, node int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in link_documents(docs).collect()}
    assert got == plain_result(texts)
    assert link_documents(docs.limit(0)).count() == 0


def test_links_of_the_documents(spark, medium):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{medium}/documents.parquet").collect()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in queries.near_duplicates(spark, medium).collect()}
    assert got == plain_result(texts)
