"""The corpus pipeline on made-up documents whose fate is known."""

from __future__ import annotations

import random

import corpus_pipeline
from cohortlab.session import fresh_dir


def test_each_stage_decides_and_the_rest_stays(spark):
    draw = random.Random(20)
    sentence = lambda n=12: " ".join("".join(draw.choices("abcdefghij", k=draw.randint(3, 8))) for _ in range(n)) + "."
    text = lambda: "\n".join(sentence() for _ in range(6))
    item = sentence(30)
    clean = {i: text() for i in range(20)}
    shared = sentence(25)
    docs = dict(clean)
    docs |= {30: None, 31: "too short", 32: " ".join(["again and"] * 60), 33: text().upper(), 34: text().replace(" ", " ### ")}
    docs |= {40: f"{text()}\n{shared}", 41: f"{text()}\n{shared}", 42: clean[3]}
    long = sentence(200).split(" ")
    docs |= {50: " ".join(long), 51: " ".join(long[:150] + ["other"] * 1 + long[151:]), 60: f"{text()}\nand so {item} indeed"}
    root = fresh_dir(spark, "pipeline-test")
    spark.createDataFrame([(i, t, "en", "s", None if t is None else len(t)) for i, t in docs.items()],
                          "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id bigint, text string").write.parquet(f"{root}/benchmark.parquet")

    rows, left = spark.read.parquet(f"{root}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = rows.columns
        rows = stage(spark, rows, root)
        assert rows.columns == columns
        left[name] = {r.doc_id: r.text for r in rows.collect()}
    kept = set(clean) | {40, 41, 50}
    assert set(left["quality rules"]) == kept | {42, 51, 60}
    assert left["line dedup"][40] == docs[40] and left["line dedup"][41] == docs[41].rpartition("\n")[0]
    assert 42 not in left["line dedup"]
    assert set(left["near-duplicate documents"]) == kept | {60}
    assert set(left["benchmark decontamination"]) == kept
    assert all(left["benchmark decontamination"][i] == t for i, t in clean.items())
    assert {r.doc_id for r in corpus_pipeline.run(spark, root).collect()} == kept


def test_line_dedup_keeps_columns_with_clashing_names(spark):
    line = "one long enough line that two documents of this test share"
    rows = spark.createDataFrame([(7, 1, f"{line}\nown words", 3, "a", 0, 70), (8, 2, f"{line}\nother words", 4, "b", 1, 70)],
                                 "n_removed int, doc_id bigint, text string, n_lines int, others string, gone int, n_chars int")
    got = corpus_pipeline.drop_similar_lines(spark, rows, "")
    assert got.columns == rows.columns
    assert sorted(map(tuple, got.collect())) == [(7, 1, f"{line}\nown words", 3, "a", 0, 70), (8, 2, "other words", 4, "b", 1, 11)]


def test_rest_of_a_benchmark_item_is_found(spark):
    """Line dedup takes one line of the item from the second document; the other still gives it away."""
    draw = random.Random(21)
    sentence = lambda n=12: " ".join("".join(draw.choices("abcdefghij", k=draw.randint(3, 8))) for _ in range(n)) + "."
    text = lambda: "\n".join(sentence() for _ in range(6))
    first, second = sentence(20), sentence(4)
    docs = {1: f"{text()}\n{first}", 2: f"{text()}\n{first}\n{second}", 3: text(), 4: f"{text()}\n{first}\n{second}"}
    root = fresh_dir(spark, "pipeline-test")
    rows = spark.createDataFrame(list(docs.items()), "doc_id bigint, text string")
    rows.write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, f"{first} {second}")], "item_id bigint, text string").write.parquet(f"{root}/benchmark.parquet")
    cut = corpus_pipeline.drop_similar_lines(spark, rows, root)
    assert {r.doc_id: r.text for r in cut.collect()}[2] == docs[2].replace(f"{first}\n", "")
    # Document 4 has lost both lines, so nothing of the item is left in it.
    assert {r.doc_id for r in corpus_pipeline.drop_leaks(spark, cut, root).collect()} == {1, 3, 4}


def test_empty_documents(spark):
    root = fresh_dir(spark, "pipeline-test")
    none = spark.createDataFrame([], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    none.write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(f"{root}/benchmark.parquet")
    assert corpus_pipeline.run(spark, root).count() == 0
