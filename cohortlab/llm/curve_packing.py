"""Packing of documents into fixed-length training sequences, neighbours by content side by side.

Each document becomes a point: its hashed words, projected to a few dimensions.
Documents are put in the order of the points along a Hilbert curve, so texts of
one language or topic, and copies, lie together. The token stream in that order
is cut every ``length`` ids; only the last sequence is not full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.text import column_bytes, parts, spans, word_hashes, word_starts
from cohortlab.llm.token_files import in_order, read_documents, write_tokens
from cohortlab.session import fresh_dir

DIMENSIONS, LEVELS = 4, 12


def points(column) -> np.ndarray:
    """A row of ``DIMENSIONS`` cell numbers for every text; texts without words lie in the middle."""
    data, offsets = column_bytes(column)
    out = []
    for first, last in spans(offsets):
        part, rows = data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        starts, words = word_starts(part, rows)
        hashes = word_hashes(part, starts)
        size = np.maximum(np.diff(words), 1)
        axes = []
        for d in range(DIMENSIONS):
            weight = ((hashes >> np.uint64(16 * d)) & np.uint64(0xFFFF)).astype(np.float64) / 18918.6 - 1.7320
            total = np.concatenate(([0.0], np.cumsum(weight)))
            axes.append(np.diff(total[words]) / size)
        out.append(np.stack(axes, 1))
    means = np.concatenate(out) if out else np.zeros((0, DIMENSIONS))
    return np.minimum((0.5 + 0.5 * np.tanh(4 * means)) * 2**LEVELS, 2**LEVELS - 1).astype(np.int64)


def hilbert_index(cells: np.ndarray, levels: int = LEVELS) -> np.ndarray:
    """Place of every cell along the Hilbert curve through a grid of ``2 ** levels`` cells a side."""
    axes = cells.T.copy()
    dims = len(axes)
    for level in range(levels - 1, 0, -1):
        bit, low = 1 << level, (1 << level) - 1
        for d in range(dims):
            flip = (axes[d] & bit) != 0
            swap = np.where(flip, 0, (axes[0] ^ axes[d]) & low)
            axes[0] ^= np.where(flip, low, swap)
            axes[d] ^= swap
    for d in range(1, dims):
        axes[d] ^= axes[d - 1]
    turn = np.zeros_like(axes[0])
    for level in range(levels - 1, 0, -1):
        turn ^= np.where(axes[-1] & (1 << level), (1 << level) - 1, 0)
    axes ^= turn
    index = np.zeros_like(axes[0])
    for level in range(levels - 1, -1, -1):
        for d in range(dims):
            index = (index << 1) | ((axes[d] >> level) & 1)
    return index


def pack_along_curve(docs: DataFrame, tokenizer: str, end_id: int = 1, length: int = 2048,
                     doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pack every document into sequences of ``length`` ids; one row per piece of a document.

    Columns: doc_id, start (ids of the document before the piece), length,
    doc_tokens, sequence_id, offset (place in the sequence) and ids (the piece,
    little-endian unsigned 32-bit). A null or empty text is its end id alone. Repeated
    rows are packed as often as they occur. An empty table gives no rows.
    """
    spark = docs.sparkSession
    kind = docs.schema[doc_id].dataType.simpleString()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches, 1):
            key = pa.array(hilbert_index(points(batch.column(1))))
            yield pa.RecordBatch.from_arrays([*batch.columns, key], ["doc_id", "text", "place"])

    placed = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        place, f"doc_id {kind}, text string, place bigint")
    path = fresh_dir(spark, "packed-tokens")
    write_tokens(in_order(placed, "place", "doc_id"), "doc_id", "text", path, tokenizer, end_id)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            begin, size = batch.column(1).to_numpy(), batch.column(2).to_numpy()
            pieces = (begin + size - 1) // length - begin // length + 1
            doc = np.repeat(np.arange(len(batch)), pieces)
            nth = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            sequence = begin[doc] // length + nth
            low, high = np.maximum(begin[doc], sequence * length), np.minimum((begin + size)[doc], (sequence + 1) * length)
            data, offsets = column_bytes(batch.column(3))
            ends = np.concatenate(([0], offsets[doc] + (high - begin[doc]) * 4)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(doc)), pa.array(low - begin[doc]), pa.array(high - low),
                 pa.array(size[doc]), pa.array(sequence), pa.array(low - sequence * length),
                 pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data))])],
                ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    return read_documents(spark, path, cut, "start bigint, length bigint, doc_tokens bigint, sequence_id bigint, "
                                            "offset bigint, ids binary")
