"""Searches of many queries over a table of vectors, block by block.

The vectors are dealt into blocks by a hash of their id. Each block is one task, which first
reads its vectors and then the queries in batches, so that it never holds more than
a block and a batch. What a query finds in all blocks is merged afterwards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 1 << 16
LEAST_BLOCKS = 8

# Called with a block's vectors; returns what is called with each batch of queries.
Search = Callable[[pa.Table], Callable[[pa.Table], pa.Table]]


def is_finite(vector: str) -> Column:
    """Is the vector there, with a finite number in each component?"""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))


def matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of double precision; shorter ones are filled up with zeros."""
    column = column.combine_chunks()
    column = pa.concat_arrays(column.chunks) if isinstance(column, pa.ChunkedArray) else column
    values, sizes = column.flatten().to_numpy(), column.value_lengths().to_numpy()
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = values
    return out


def search_blocks(vectors: DataFrame, queries: DataFrame, search: Search, schema: str) -> DataFrame:
    """Results of ``search`` for all ``queries`` in all blocks of ``vectors``.

    Both have the same columns, first ``id``; queries come in the order of their column ``near``, so
    that those with close values share a batch.
    """
    blocks = max(LEAST_BLOCKS, -(-vectors.count() // BLOCK))
    own = vectors.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), F.lit(False).alias("asks"), *vectors.columns)
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    both = own.union(queries.select(everywhere, F.lit(True).alias("asks"), *vectors.columns))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, answer = [], None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held.append(table.filter(pa.compute.invert(table["asks"])))
            asking = table.filter(table["asks"])
            if len(asking):
                answer = answer or search(pa.concat_tables(held))
                yield from answer(asking).to_batches()

    return both.repartitionById(blocks, "block").sortWithinPartitions("asks", "near", "id").mapInArrow(run, schema)


def first_by_score(found: DataFrame, keys: list[str], other: str, count: int) -> DataFrame:
    """Per ``keys`` the ``count`` rows of highest score, ties to the smaller ``other``, with their ``rank`` from 1."""
    order = Window.partitionBy(*keys).orderBy(F.col("score").desc(), other)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
