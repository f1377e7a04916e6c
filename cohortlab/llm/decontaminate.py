"""Finding test items of a benchmark in training documents, edited copies included.

An item may differ from the text by a number of character edits, its error
budget. Cut into one piece more than the budget, at least one piece of it must
occur unchanged. So all pieces are searched at once, and only places around a
hit are compared with the whole item, by Myers' bit-parallel edit distance. An item too short
for edits must occur as it is, from one word border to another.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from cohortlab.session import fresh_dir

WORDS = re.compile(r"\w+")
# Letters of scripts written without spaces (Thai to Khmer, kana, Han): a word may begin or end at any of them.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff]")


def normal_form(text: str | None) -> str:
    """Lower-case words joined by one space; punctuation and spacing don't count."""
    return " ".join(WORDS.findall((text or "").lower()))


def keeps_part(original: str, begin: int, end: int, text: str | None) -> bool:
    """Does ``text`` still have a line of the ``original`` that holds some of its words from ``begin`` to ``end``?"""
    left, word = set((text or "").split("\n")), 0
    for line in original.split("\n"):
        first, word = word, word + len(WORDS.findall(line.lower()))
        if max(first, begin) < min(word, end) and line in left:
            return True
    return False


def is_border(text: str, at: int) -> bool:
    """May a word begin or end between the characters before and after ``at``?"""
    around = text[max(at - 1, 0):at + 1]
    return at in (0, len(text)) or " " in around or UNSPACED.search(around) is not None


class Pattern:
    """One item, ready for comparison."""

    def __init__(self, text: str):
        self.text, self.size = text, len(text)
        self.places: dict[str, int] = {}
        for i, char in enumerate(text):
            self.places[char] = self.places.get(char, 0) | 1 << i

    def closest(self, text: str) -> tuple[int, int]:
        """(least edit distance to any substring of ``text``, where that substring ends)."""
        everywhere, last = (1 << self.size) - 1, 1 << self.size - 1
        up, down, score, best = everywhere, 0, self.size, (self.size, 0)
        for end, char in enumerate(text, 1):
            same = self.places.get(char, 0)
            level = (((same & up) + up) ^ up) | same
            rise, fall = down | ~(level | up), up & level
            score += bool(rise & last) - bool(fall & last)
            rise, fall, same = rise << 1, fall << 1, same | down
            up, down = (fall | ~(same | rise)) & everywhere, rise & same & everywhere
            if score < best[0]:
                best = score, end
        return best


class ItemSearch:
    """All items of a slice, searched together."""

    def __init__(self, items: list[Row], chars_per_error: int):
        import ahocorasick

        self.items = []
        pieces: dict[str, list[tuple[int, int]]] = {}
        for item_id, text in items:
            budget = len(text) // chars_per_error if len(text) >= 2 * chars_per_error else 0
            cuts = [len(text) * k // (budget + 1) for k in range(budget + 2)]
            for a, b in zip(cuts, cuts[1:]):
                pieces.setdefault(text[a:b], []).append((len(self.items), a))
            self.items.append((item_id, Pattern(text), Pattern(text[::-1]), budget))
        self.pieces = ahocorasick.Automaton()
        for piece, uses in pieces.items():
            self.pieces.add_word(piece, (len(piece), uses))
        self.pieces.make_automaton()

    def matches(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        """(item number, distance, begin, end) of the closest passage for every item within its budget."""
        best: dict[int, tuple[int, int, int]] = {}
        tried = set()
        for end, (size, uses) in self.pieces.iter(text):
            for item, offset in uses:
                _, pattern, backward, budget = self.items[item]
                at = end + 1 - size - offset
                if (item, at // (budget + 1)) in tried or best.get(item, (1,))[0] == 0:
                    continue
                tried.add((item, at // (budget + 1)))
                if not budget:
                    if is_border(text, at) and is_border(text, at + size):
                        best[item] = 0, at, at + size
                    continue
                low = max(0, at - 2 * budget)
                distance, stop = pattern.closest(text[low:at + pattern.size + 2 * budget])
                if distance <= budget and distance < best.get(item, (budget + 1,))[0]:
                    _, length = backward.closest(text[low:low + stop][::-1])
                    best[item] = distance, low + stop - length, low + stop
        for item, found in best.items():
            yield item, *found


def slices(items: DataFrame, most_chars: int) -> Iterator[list[Row]]:
    """The items in lists of at most ``most_chars`` characters (or one item); one list at a time is in memory."""
    held, size = [], 0
    for row in items.toLocalIterator():
        if held and size + len(row[1]) > most_chars:
            yield held
            held, size = [], 0
        held.append((row[0], row[1]))
        size += len(row[1])
    if held:
        yield held


def find_leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
               item_id: str = "item_id", item_text: str = "text", chars_per_error: int = 16,
               slice_chars: int = 4_000_000) -> DataFrame:
    """Every (document, item) pair where the document holds the item within its error budget.

    Columns: doc_id, item_id, distance (character edits), begin_word and end_word
    (the passage, counted in words of letters and digits). Letter case, punctuation
    and spacing don't count. The budget is one edit for ``chars_per_error`` characters, and none for items of
    fewer than twice as many. Items without a word, null ones included, match nothing. Items are broadcast in slices of
    ``slice_chars``; each slice takes one pass over the documents. Documents
    without a match, and null texts, have no row; repeated rows have one each.
    """
    spark = docs.sparkSession
    kinds = docs.schema[doc_id].dataType.simpleString(), benchmark.schema[item_id].dataType.simpleString()
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, distance int, begin_word int, end_word int"
    item_type = to_arrow_type(benchmark.schema[item_id].dataType)
    plain = F.udf(normal_form)
    items = benchmark.select(F.col(item_id).alias("item"), plain(item_text).alias("words")).where(
        "words <> ''")
    path = fresh_dir(spark, "leaks")
    spark.createDataFrame([], schema).write.parquet(path)

    for held in slices(items, slice_chars):
        def search(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            known = ItemSearch(held, chars_per_error)
            for batch in batches:
                rows, found = [], []
                for row, value in enumerate(batch.column(1)):
                    words = normal_form(value.as_py())
                    for item, distance, begin, end in known.matches(words):
                        rows.append(row)
                        found.append((known.items[item][0], distance, words.count(" ", 0, begin + 1),
                                      words.count(" ", 0, end - 1) + 1))
                columns = list(zip(*found)) or [()] * 4
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(columns[0], item_type),
                     *(pa.array(c, pa.int32()) for c in columns[1:])],
                    ["doc_id", "item_id", "distance", "begin_word", "end_word"])

        docs.select(doc_id, text).mapInArrow(search, schema).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)
