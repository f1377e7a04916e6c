"""Quality measurements against a plain Python count."""

from __future__ import annotations

import re
from collections import Counter

from cohortlab.llm import queries
from cohortlab.llm.quality_rules import POLICIES, ablation, mask, passes, quality_ledger

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(8)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(covered))


def test_measures_of_odd_texts(table):
    # Made up for the test.
    texts = [None, "", " \t\n", "one", "a b c d e f g h", "a b c d e f g h " * 2, "a b c d e f g h i " * 3, "a " * 30,
             "x\ny\nx\n\n \nx ", "é 日本 ß\x0bz\x0c# $$ |<>", "nb sp \x1c", "WORDS! " * 25, "w " * 9,
             " ".join(map(str, range(4000))) * 2]
    docs = table([(i, t, "q") for i, t in enumerate(texts)], "doc_id bigint, text string, failures string")
    ledger = quality_ledger(docs)
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in ledger.collect()}
    assert got == {i: measures(t) for i, t in enumerate(texts)}
    assert quality_ledger(docs.limit(0)).count() == 0


def test_measures_and_verdicts_of_the_documents(spark, medium):
    texts = {r[0]: r[1] for r in spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "text").collect()}
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{medium}/labels.parquet").collect()}
    rows = queries.document_quality(spark, medium).collect()
    assert {r.doc_id for r in rows} == set(texts)
    for r in rows:
        n, *rest = measures(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (n, *rest)
        assert r.base_failed == (n < 20 or 100 * rest[3] > 30 * n) and not (r.base_failed and r.kept)
    good = [r for r in rows if labels.get(r.doc_id) == 1 and not r.base_failed]
    bad = [r for r in rows if labels.get(r.doc_id) == 0]
    assert sum(r.kept for r in good) >= 0.99 * len(good) and sum(r.kept for r in bad) <= 0.1 * len(bad)


def test_ablation_counts(table):
    docs = table([(1, "few words"), (2, "good words here " + " ".join(f"w{i:03}" for i in range(40))), (3, "A B")])
    ledger = quality_ledger(docs)
    got = {r.rule: (r.failed, r.only) for r in ablation(ledger, "standard-1").collect()}
    assert got["few_words"] == (2, 1) and got["capitals_only"] == (1, 0) and got["many_symbols"] == (0, 0)
    assert [r.doc_id for r in ledger.where(passes("standard-1")).collect()] == [2]
    assert mask(POLICIES["base-1"]) == 3
