"""Token ids of a corpus in bit-packed blocks: written in a chosen order, read back whole or by position.

A token file set is a folder of Parquet files. One row is one block of whole
documents: ``part`` and ``first`` place it in the token stream, ``docs`` and
``lengths`` are its directory, and ``payload`` holds its ids one after another,
each in ``bits`` bits, the fewest that hold every id of the vocabulary. Parquet
statistics on ``part`` and ``first`` let a reader fetch one stretch of the stream
without reading the rest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.llm.text import parts
from cohortlab.llm.tokens import encode_column, load_tokenizer

BLOCK_TOKENS = 1 << 16


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` in ``bits`` bits each, highest bit first, without gaps."""
    raw = ids.astype(">u4").view(np.uint8).reshape(-1, 4)
    if bits % 8 == 0:
        return raw[:, 4 - bits // 8:].tobytes()
    return np.packbits(np.unpackbits(raw, axis=1)[:, 32 - bits:]).tobytes()


def unpack_bits(payload: bytes, bits: int, count: int, start: int = 0) -> np.ndarray:
    """``count`` ids from position ``start`` of a packed payload; touches only their bytes."""
    first = start * bits
    piece = np.frombuffer(payload, np.uint8)[first // 8:(first + count * bits + 7) // 8]
    raw = np.zeros((count, 32), np.uint8) if bits % 8 else np.zeros((count, 4), np.uint8)
    if bits % 8:
        raw[:, 32 - bits:] = np.unpackbits(piece)[first % 8:first % 8 + count * bits].reshape(-1, bits)
        raw = np.packbits(raw, axis=1)
    else:
        raw[:, 4 - bits // 8:] = piece.reshape(-1, bits // 8)
    return raw.reshape(-1).view(">u4").astype("<u4")


def in_order(docs: DataFrame, *order) -> DataFrame:
    """``docs`` range-partitioned and sorted, so that partition numbers follow the order."""
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return docs.repartitionByRange(partitions, *order).sortWithinPartitions(*order)


def write_tokens(ordered: DataFrame, doc_id: str, text: str, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every text of ``ordered`` (see ``in_order``) and write its ids below ``path``.

    Null texts count as empty; each document ends with ``end_id``.
    """
    kind = ordered.schema[doc_id].dataType.simpleString()
    schema = (f"part int, first bigint, tokens bigint, bits int, docs array<{kind}>, "
              "lengths array<bigint>, payload binary")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first = TaskContext.get().partitionId(), 0
        bits = max(load_tokenizer(tokenizer).get_vocab_size() - 1, end_id).bit_length()
        for batch in parts(batches, 1):
            ids, offsets = encode_column(batch.column(1), tokenizer, end_id)
            cuts = np.unique(np.searchsorted(offsets, np.arange(0, offsets[-1] + BLOCK_TOKENS, BLOCK_TOKENS)))
            cuts = np.minimum(cuts, len(batch))
            for a, b in zip(cuts[:-1], cuts[1:]):
                if a == b:
                    continue
                size = int(offsets[b] - offsets[a])
                border = pa.array([0, int(b - a)], pa.int32())
                yield pa.RecordBatch.from_arrays([
                    pa.array([part], pa.int32()), pa.array([first], pa.int64()), pa.array([size], pa.int64()),
                    pa.array([bits], pa.int32()), pa.ListArray.from_arrays(border, batch.column(0).slice(a, b - a)),
                    pa.ListArray.from_arrays(border, pa.array(np.diff(offsets[a:b + 1]))),
                    pa.array([pack_bits(ids[offsets[a]:offsets[b]], bits)], pa.binary()),
                ], ["part", "first", "tokens", "bits", "docs", "lengths", "payload"])
                first += size

    ordered.select(doc_id, text).mapInArrow(encode, schema).write.parquet(path)


def placed_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The blocks with ``start``, their place in the whole stream.

    Only one total per written part is added up in a single task.
    """
    blocks = spark.read.parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("tokens").alias("size"))
    parts = parts.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    return blocks.join(F.broadcast(parts), "part").withColumn("start", F.col("base") + F.col("first"))


def decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The documents of each block: doc_id, start, n_tokens and ids (little-endian unsigned 32-bit)."""
    for batch in batches:
        for row in range(len(batch)):
            start, bits, docs, lengths, payload = (batch.column(k).slice(row, 1) for k in range(5))
            sizes = lengths.flatten().to_numpy()
            ends = np.concatenate(([0], np.cumsum(sizes)))
            ids = unpack_bits(payload[0].as_buffer(), bits[0].as_py(), int(ends[-1]))
            data = pa.Array.from_buffers(pa.binary(), len(sizes), [
                None, pa.py_buffer((ends * 4).astype(np.int32)), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays(
                [docs.flatten(), pa.array(start[0].as_py() + ends[:-1]), pa.array(sizes), data],
                ["doc_id", "start", "n_tokens", "ids"])


def read_documents(spark: SparkSession, path: str, work: Callable = iter,
                   columns: str = "start bigint, n_tokens bigint, ids binary") -> DataFrame:
    """Every document of a token file set, or what ``work`` makes of them.

    ``work`` maps an iterator of batches as ``decode_blocks`` gives them to one of
    batches with doc_id and ``columns``; it runs beside the decoding, a block at a time.
    """
    blocks = placed_blocks(spark, path).select("start", "bits", "docs", "lengths", "payload")
    kind = blocks.schema["docs"].dataType.elementType.simpleString()
    return blocks.mapInArrow(lambda batches: work(decode_blocks(batches)), f"doc_id {kind}, {columns}")


def read_stretch(spark: SparkSession, path: str, start: int, count: int) -> np.ndarray:
    """``count`` ids of the stream from position ``start``: the blocks they lie in, and in those only their bytes."""
    rows = (placed_blocks(spark, path)
            .where((F.col("start") < start + count) & (F.col("start") + F.col("tokens") > start))
            .orderBy("start").select("start", "tokens", "bits", "payload").toLocalIterator())
    out = [np.empty(0, "<u4")]
    for row in rows:
        a, b = max(start, row.start), min(start + count, row.start + row.tokens)
        out.append(unpack_bits(row.payload, row.bits, b - a, a - row.start))
    return np.concatenate(out)
