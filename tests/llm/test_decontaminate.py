"""Leak search against a plain edit-distance table."""

from __future__ import annotations

import random

from cohortlab.llm import queries
from cohortlab.llm.decontaminate import Pattern, find_leaks, normal_form


def plain_distance(item, text):
    row = list(range(len(item) + 1))
    best = row[-1]
    for char in text:
        above, row[0] = row[0], 0
        for i, c in enumerate(item, 1):
            above, row[i] = row[i], min(row[i] + 1, row[i - 1] + 1, above + (c != char))
        best = min(best, row[-1])
    return best


def test_bit_parallel_distance_is_the_edit_distance():
    draw = random.Random(5)
    for _ in range(300):
        item = "".join(draw.choices("abc ", k=draw.randint(1, 90)))
        text = "".join(draw.choices("abc ", k=draw.randint(0, 120)))
        assert Pattern(item).closest(text)[0] == plain_distance(item, text)


def test_every_copy_within_the_budget_is_found(spark, table):
    draw = random.Random(8)
    word = lambda: "".join(draw.choices("abcdefgh", k=draw.randint(2, 9)))
    items = [(i, " ".join(word() for _ in range(40))) for i in range(12)] + [(90, None), (91, "short one"), (92, "")]
    docs, expected = [(1000, None), (1001, ""), (1002, "A short one.")], {(1002, 91): 0}
    for n in range(60):
        item, text = items[n % 12]
        chars = list(text.upper() if n % 3 else text)
        for _ in range(n % 26):
            at = draw.randrange(len(chars))
            chars[at] = draw.choice(["", "x", chars[at] + "q"])
        body = " ".join(word() for _ in range(draw.randint(0, 60))) + " -- " + "".join(chars) + "!\n" + word()
        docs.append((n, body))
        for other, text in items[:12]:
            distance = plain_distance(text, normal_form(body))
            if distance <= len(text) // 16:
                expected[n, other] = distance
    rows = table([(i, t, "x") for i, t in docs], "doc_id bigint, text string, item_id string")
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    got = find_leaks(rows, bench, slice_chars=900).collect()
    assert {(r.doc_id, r.item_id): r.distance for r in got} == expected and len(got) == len(expected) > 20
    found = next(r for r in got if r.distance == 0)
    words = normal_form(dict(docs)[found.doc_id]).split(" ")[found.begin_word:found.end_word]
    assert " ".join(words) == items[found.item_id][1]
    assert find_leaks(rows, bench.limit(0)).count() == find_leaks(rows.limit(0), bench).count() == 0


def test_leaks_in_the_documents(spark, medium):
    read = lambda name: spark.read.parquet(f"{medium}/{name}.parquet").collect()
    items = [(r.item_id, normal_form(r.text)) for r in read("benchmark")]
    whole = {(d.doc_id, i) for d in read("documents") for i, t in items if len(t) >= 32 and t in normal_form(d.text)}
    found = {(r.doc_id, r.item_id) for r in queries.benchmark_leaks(spark, medium).collect()}
    assert whole and whole <= found


def test_short_items_match_on_word_borders(spark, table):
    items = [(1, "Is it art?"), (2, "\u4eca\u5929\u5929\u6c14\u5f88\u597d"), (3, "?!"), (4, "Which planet is largest?")]
    docs = [(10, "She asked: is it art? Nobody knew."), (11, "This is it, artists said."), (12, "\u4ed6\u8bf4\u4eca\u5929\u5929\u6c14\u5f88\u597d\u3002"), (13, "?!"),
            (14, "Which planet is largest, do you think?"), (15, "Which planets is largest")]
    got = find_leaks(table(docs), spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(10, 1), (12, 2), (14, 4)]
