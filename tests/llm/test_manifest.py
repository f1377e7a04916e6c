"""The hash tree against one built plainly from the whole table, level by level."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from cohortlab.llm.manifest import dataset_manifest

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars int, digest string"


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf(row):
    values = {"doc_id": row[0], "text": row[1], "lang": row[2], "source": row[3], "n_chars": row[4]}
    return digest("".join("-" if values[f] is None else f"{len(str(values[f]).encode())}:{values[f]}" for f in FIELDS))


def climb(nodes, place):
    """(root, siblings as one text) of the node at ``place``."""
    beside = ""
    while len(nodes) > 1:
        first = place - place % 8
        beside += "".join(nodes[first:place] + nodes[place + 1:first + 8])
        nodes, place = [digest("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)], place // 8
    return nodes[0], beside


def plain_manifest(rows, found):
    trees = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0], leaf(r))):
        trees.setdefault(row[2], []).append(row)
    names = sorted(trees, key=lambda t: (t is not None, (t or "").encode()))
    subroots = [climb([leaf(r) for r in trees[t]], 0)[0] for t in names]
    out = []
    for at, name in enumerate(names):
        leaves = [leaf(r) for r in trees[name]]
        for place, row in enumerate(trees[name]):
            changed = leaves[:place] + [leaf(found(row))] + leaves[place + 1:]
            root, above = climb(subroots, at)
            version = subroots[:at] + [climb(changed, place)[0]] + subroots[at + 1:]
            folded = climb(version, at)[0]
            out.append((row[0], leaves[place], subroots[at], root, digest(climb(leaves, place)[1] + above), folded, folded == root))
    return sorted(out, key=repr)


def lowered(row):
    """The text in lower case where 3 divides the id."""
    return (row[0], row[1].lower() if row[1] and row[0] is not None and row[0] % 3 == 0 else row[1], *row[2:])


def results(rows, spark, levels=4):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = {"text": F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text"))}
    got = dataset_manifest(docs, FIELDS, found=found, levels=levels).drop("copied").collect()
    return sorted(map(tuple, got), key=repr)


def made_up(n, langs):
    return [(i * 7 % 1009, f"Text {i}\nÄ", langs[i * i % len(langs)], None if i % 5 else "web", i, "clash") for i in range(n)]


@pytest.mark.parametrize("levels", [1, 4])
def test_equals_a_plain_tree(spark, levels):
    rows = made_up(600, ["de", "en", "en", None, "en"]) + [(5000, None, "zh", None, None, None), (5001, "", "É", "", 0, None)]
    rows += [(5001, "", "É", "", 0, None), (None, "A", "É", None, 1, None)]
    assert results(rows, spark, levels) == plain_manifest(rows, lowered)


def test_single_rows_and_empty_tables(spark):
    assert results([(3, "Alone", "en", "s", 5, None)], spark) == plain_manifest([(3, "Alone", "en", "s", 5, None)], lowered)
    assert results([], spark) == []


def test_a_version_shares_all_but_one_path(spark):
    rows = made_up(100, ["en"])
    docs = spark.createDataFrame(rows, SCHEMA)
    got = dataset_manifest(docs, FIELDS, found={"text": F.when(F.col("doc_id") == 7, F.lit("x")).otherwise(F.col("text"))})
    changed = got.where("copied is not null").collect()
    assert [r.doc_id for r in changed] == [7]
    assert len(changed[0].copied) == 4 and not changed[0].verified
    assert got.where("verified").count() == 99
