"""Removal of word passages that occur more than once in a corpus, found by fixed blocks.

The index holds the non-overlapping blocks of every document. Every window of
a block's width, at every word, probes it. A passage of twice the width less one word
always contains a whole block, so no repeat is missed. Around the blocks that were hit, all
windows of the full length are compared; the runs of those that recur are the maximal repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortlab.llm.chunks import (QUESTIONS, all_keys, among, answers, chunked, partitions, questions, short_form,
                                  with_answers)
from cohortlab.llm.text import WHITE, column_bytes, inside, runs, spans, word_hashes, word_starts


def rows_of_words(column):
    """For stretches of a text column: first row, bytes, word starts, first word of each row, word fingerprints."""
    data, offsets = column_bytes(column)
    for first, last in spans(offsets):
        part = data[offsets[first]:offsets[last]]
        starts, rows = word_starts(part, offsets[first:last + 1] - offsets[first])
        yield first, part, starts, rows, word_hashes(part, starts)


def block_places(rows: np.ndarray, width: int) -> np.ndarray:
    """The words at which the non-overlapping blocks of ``width`` words begin."""
    fits = np.diff(rows) // width
    nth = np.arange(fits.sum()) - np.repeat(np.cumsum(fits) - fits, fits)
    return np.repeat(rows[:-1], fits) + nth * width


def covered(marks: np.ndarray, width: int, total: int) -> np.ndarray:
    """Items that lie in a run of ``width`` items from one of the marked places."""
    edge = np.zeros(total + 1, np.int64)
    edge[marks] += 1
    edge[marks + width] -= 1
    return np.cumsum(edge[:-1]) > 0


def kept_text(data: np.ndarray, starts: np.ndarray, rows: np.ndarray, keep: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Kept words joined by one space, as (bytes, offsets of rows)."""
    gaps = np.concatenate(([0], np.cumsum(WHITE[data])))
    ends = np.concatenate((starts[1:], [len(data)]))[:len(starts)]
    sizes = (ends - starts - (gaps[ends] - gaps[starts]))[keep]
    words = np.concatenate(([0], np.cumsum(keep)))[rows]
    joined = np.ones(len(sizes), np.int64)
    joined[words[:-1][np.diff(words) > 0]] = 0
    ends = np.concatenate(([0], np.cumsum(sizes + joined)))
    out = data[np.repeat(starts[keep] - joined - ends[:-1], sizes + joined) + np.arange(ends[-1])]
    out[ends[:-1][joined == 1]] = 32
    return out, ends[words]


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 35) -> DataFrame:
    """Remove every word covered by ``length`` consecutive words that also start anywhere else in the corpus.

    One row per document: doc_id, text (the words left, joined by one space), n_words
    (before) and n_removed. All copies of a passage go, those within one
    document too. Null and empty texts, and texts shorter than ``length`` words, lose
    nothing; a null text gives an empty one. A repeated row repeats all its passages.
    """
    spark, width = docs.sparkSession, (length + 1) // 2
    buckets = partitions(spark)
    texts = chunked(docs, doc_id, text)
    kind = docs.schema[doc_id].dataType.simpleString()

    def ask_blocks(table: pa.Table) -> pa.Table:
        blocks, probes = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
        for _, _, starts, rows, words in rows_of_words(table["text"]):
            keys, probe = runs(words, width), inside(rows[1:-1], width, len(words))
            places = block_places(rows, width)
            probe[places] = False
            blocks.append(keys[places])
            probes.append(keys[probe])
        return questions(table["chunk"][0].as_py(), np.concatenate(blocks), np.concatenate(probes), buckets, np.uint32)

    def ask_windows(table: pa.Table, found: pa.Table) -> pa.Table:
        hits, windows = all_keys(found), [np.empty(0, np.uint64)]
        for _, _, starts, rows, words in rows_of_words(table["text"]):
            places = block_places(rows, width)
            places = places[among(short_form(runs(words, width)[places], buckets), hits)]
            whole = inside(rows[1:-1], length, len(words))
            near = covered(np.maximum(places - width + 1, 0), width, len(words) + width)[:len(whole)]
            windows.append(runs(words, length)[near & whole])
        chunk = table["chunk"][0].as_py() if len(table) else -1
        return questions(chunk, np.concatenate(windows), np.empty(0, np.uint64), buckets, np.uint64)

    def cut(table: pa.Table, found: pa.Table) -> pa.Table:
        repeated, out, counts = all_keys(found), [], []
        for first, data, starts, rows, words in rows_of_words(table["text"]):
            marks = np.flatnonzero(inside(rows[1:-1], length, len(words)) & among(runs(words, length), repeated))
            gone = covered(marks, length, len(words))
            left, ends = kept_text(data, starts, rows, ~gone)
            out.append(pa.Array.from_buffers(pa.large_string(), len(rows) - 1, [None, pa.py_buffer(ends), pa.py_buffer(left)]))
            counts.append((np.diff(rows), np.diff(np.concatenate(([0], np.cumsum(gone)))[rows])))
        total, removed = (np.concatenate([np.empty(0, np.int64), *c]) for c in (zip(*counts) if counts else ((), ())))
        return pa.table([table["doc_id"], pa.chunked_array(out, pa.large_string()).cast(pa.string()),
                         pa.array(total, pa.int64()), pa.array(removed, pa.int64())], ["doc_id", "text", "n_words", "n_removed"])

    hits = answers(texts.groupBy("chunk").applyInArrow(ask_blocks, QUESTIONS), np.uint32)
    repeats = answers(with_answers(texts, hits, ask_windows, QUESTIONS), np.uint64)
    return with_answers(texts, repeats, cut, f"doc_id {kind}, text string, n_words bigint, n_removed bigint")
