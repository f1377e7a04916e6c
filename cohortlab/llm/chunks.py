"""Finding what texts share without moving the texts to each other.

Documents are hashed into chunks, small enough to work on in memory. A chunk
asks about fingerprints: each distinct one is sent once, packed with others, to
the bucket it belongs to. There the chunks that hold it meet, and each gets an answer.
A passage that fills a third of the corpus is thus one fingerprint per chunk.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

U64 = np.uint64


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def chunked(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """(chunk, doc_id, text) with two chunks for each shuffle partition, copies of a row in one chunk."""
    number = F.pmod(F.xxhash64(doc_id, text), F.lit(2 * partitions(docs.sparkSession)))
    return docs.select(number.cast("int").alias("chunk"), F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))


def bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket of every 64-bit fingerprint; ascending with the fingerprint."""
    return ((keys >> U64(32)) * U64(buckets) >> U64(32)).astype(np.int64)


def by_bucket(keys: np.ndarray, buckets: int, *columns: np.ndarray) -> Iterator[tuple[int, ...]]:
    """For each bucket with ``keys`` (ascending): its number and its stretch of every column."""
    edges = np.searchsorted(bucket_of(keys, buckets), np.arange(buckets + 1))
    for bucket in np.flatnonzero(np.diff(edges)):
        yield int(bucket), *(column[edges[bucket]:edges[bucket + 1]] for column in columns)


def arrays(column, kind) -> list[np.ndarray]:
    """The numpy arrays packed in a binary column."""
    return [np.frombuffer(value.as_buffer(), kind) if value.is_valid else np.empty(0, kind)
            for chunk in column.chunks for value in chunk]


QUESTIONS = "bucket int, chunk int, asked binary, known binary, others binary"
ANSWERS = "chunk int, keys binary"


def questions(chunk: int, asked: np.ndarray, others: np.ndarray, buckets: int, kind) -> pa.Table:
    """Ask which fingerprints of ``asked`` occur elsewhere too, be it among ``asked`` or ``others``.

    Sent are the lowest bits, as many as ``kind`` has; those found twice in
    the chunk need no other chunk to be answered.
    """
    asked, times = np.unique(asked, return_counts=True)
    others = np.unique(others)
    at = np.minimum(np.searchsorted(others, asked), max(len(others) - 1, 0))
    also = others[at] == asked if len(others) else np.zeros(len(asked), bool)
    drop = np.ones(len(others), bool)
    drop[at[also]] = False
    others, known = others[drop], also | (times > 1)
    rows = {b: [a, None, None] for b, a in by_bucket(asked[~known], buckets, asked[~known])}
    for place, keys in ((1, asked[known]), (2, others)):
        for b, part in by_bucket(keys, buckets, keys):
            rows.setdefault(b, [None, None, None])[place] = part
    packed = [[None if r[k] is None else r[k].astype(kind).tobytes() for r in rows.values()] for k in range(3)]
    return pa.table([pa.array(list(rows), pa.int32()), pa.array([chunk] * len(rows), pa.int32()),
                     *(pa.array(p, pa.binary()) for p in packed)], ["bucket", "chunk", "asked", "known", "others"])


def answers(asked: DataFrame, kind) -> DataFrame:
    """For every chunk the fingerprints it asked about that occur elsewhere (with their bucket, if shortened)."""
    shortened = np.dtype(kind).itemsize < 8

    def meet(table: pa.Table) -> pa.Table:
        bucket, chunks = table["bucket"][0].as_py(), table["chunk"].to_pylist()
        sent, known, others = (arrays(table[name], kind) for name in ("asked", "known", "others"))
        keys, times = np.unique(np.concatenate(sent + known + others), return_counts=True)
        keys = keys[times > 1]
        out = []
        for own, sure in zip(sent, known):
            if len(keys):
                own = own[keys[np.minimum(np.searchsorted(keys, own), len(keys) - 1)] == own]
            found = np.concatenate((own if len(keys) else own[:0], sure)).astype(U64)
            out.append((found | U64(bucket << 32) if shortened else found).tobytes() or None)
        return pa.table([pa.array(chunks, pa.int32()), pa.array(out, pa.binary())], ["chunk", "keys"]).filter(
            pa.array([o is not None for o in out], pa.bool_()))

    return asked.groupBy("bucket").applyInArrow(meet, ANSWERS)


def short_form(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Fingerprints as ``answers`` gives them when only their lowest 32 bits were sent."""
    return bucket_of(keys, buckets).astype(U64) << U64(32) | keys & U64(0xFFFFFFFF)


def among(keys: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Which of ``keys`` are in the ascending array ``found``."""
    if not len(found):
        return np.zeros(len(keys), bool)
    return found[np.minimum(np.searchsorted(found, keys), len(found) - 1)] == keys


def all_keys(table: pa.Table) -> np.ndarray:
    """The fingerprints in the answers to one chunk, ascending."""
    return np.sort(np.concatenate([np.empty(0, U64), *arrays(table["keys"], U64)]))


def with_answers(docs: DataFrame, replies: DataFrame, work: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``work(documents, replies)`` for every chunk."""
    return docs.groupBy("chunk").cogroup(replies.groupBy("chunk")).applyInArrow(work, schema)
