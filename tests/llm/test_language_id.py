"""Language prediction: held-out accuracy and odd texts."""

from __future__ import annotations

import zlib

from cohortlab.llm import queries
from cohortlab.llm.language_id import identify_language, train_language_model


def test_held_out_accuracy(spark, medium):
    truth = {r.doc_id: r for r in spark.read.parquet(f"{medium}/documents.parquet").collect()}
    rows = queries.document_languages(spark, medium).collect()
    assert {r.doc_id for r in rows} == set(truth)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1 for r in rows)
    held = [r.lang_pred == truth[r.doc_id].lang for r in rows if r.held_out and truth[r.doc_id].n_chars >= 40]
    assert len(held) > 150 and sum(held) >= 0.97 * len(held)


def test_odd_rows(table):
    # Made up for the test.
    rows = [(i, f"the cat and the dog number {i} " * 9, "en", 1) for i in range(40)]
    rows += [(100 + i, f"der Hund und die Katze Nummer {i} " * 9, "de", 1) for i in range(40)]
    rows += [(200, None, "en", 1), (201, "", "de", 1), (202, "12 !? €", None, 1), (203, "die Katze und der Hund", None, 1),
             (203, "die Katze und der Hund", None, 1), (204, "the dog and the cat " * 5000, None, 1)]
    docs = table(rows, "doc_id bigint, text string, lang string, readable int")
    model = train_language_model(docs)
    got = [tuple(r) for r in identify_language(docs, model).where("doc_id >= 200").orderBy("doc_id").collect()]
    assert [g[1] for g in got] == ["und", "und", "und", "de", "de", "en"]
    assert [g[2] for g in got[:3]] == [0, 0, 0] and min(g[2] for g in got[3:]) > 0.5
    assert train_language_model(docs.limit(0)) is None
    assert {r.lang_pred for r in identify_language(docs, None).collect()} == {"und"}
