"""Token files and curve packing against the tokenizer itself."""

from __future__ import annotations

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortlab.llm import queries
from cohortlab.llm.curve_packing import hilbert_index, pack_along_curve
from cohortlab.llm.text import parts
from cohortlab.llm.token_files import (in_order, pack_bits, read_documents, read_stretch, unpack_bits, write_tokens)
from cohortlab.llm.tokens import KnownPieces, encode_column, load_tokenizer
from cohortlab.session import fresh_dir

# Made up for the tests.
ODD_TEXTS = ["", None, " a  b", "tab\there now", "\n\nfoo bar\n baz ", "I'm you're it's  ", "a b c", "日本 語 x",
             "ΟΔΟΣ Σ ς", "é ́a b", "1 2 33 4,5", "\x1c a \x85 b", "×, ÷. ß.", "word " * 3000]


def checksum(ids) -> int:
    return zlib.crc32(np.asarray(ids, "<u4").tobytes())


def encoded(path, texts, end_id):
    coded = load_tokenizer(path).encode_batch([t or "" for t in texts], add_special_tokens=False)
    return [e.ids + [end_id] for e in coded]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_piecewise_ids_equal_whole_text_ids(tokenizer, name):
    ids, ends = encode_column(pa.array(ODD_TEXTS), tokenizer(name), 2)
    assert [ids[a:b].tolist() for a, b in zip(ends[:-1], ends[1:])] == encoded(tokenizer(name), ODD_TEXTS, 2)


def test_frequent_pieces_stay_known(tokenizer):
    known, often = KnownPieces(tokenizer("word_bpe_49k.json"), most=8), [" the", " documentation"]
    for k in range(6):
        pieces = [f" rare{k}", often[0], f" seldom{k}", often[1], f" odd{k}"]
        before = known.pieces.to_pylist()
        which = known.look_up(pa.array(pieces, pa.large_string()))
        assert k == 0 or set(often) <= set(before) & set(known.pieces.to_pylist()[:len(before)])
        assert len(known.pieces) <= 8 + len(pieces)
        ids = [known.ids[known.ends[n]:known.ends[n + 1]].tolist() for n in which]
        assert ids == [i[:-1] for i in encoded(tokenizer("word_bpe_49k.json"), pieces, 2)]


def test_workers_return_freed_memory():
    def resident():
        return int(Path("/proc/self/statm").read_text().split()[1]) * 4096

    blocks = [b"x" * (2000 + k % 2) for k in range(100_000)]
    # A few that stay keep the allocator from returning the rest by itself.
    kept = blocks[::1000]
    del blocks
    before = resident()
    assert len(list(parts([pa.record_batch({"text": ["a", "b"]})], 0))) == 1
    assert kept and before - resident() > 100_000_000


@pytest.mark.parametrize("bits", [1, 7, 15, 16, 17, 24])
def test_bits_round_trip_and_random_access(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 1001).astype(np.uint32)
    packed = pack_bits(ids, bits)
    assert len(packed) == (len(ids) * bits + 7) // 8
    assert (unpack_bits(packed, bits, len(ids)) == ids).all()
    assert (unpack_bits(packed, bits, 37, 501) == ids[501:538]).all()


def test_token_files_hold_every_document_in_order(spark, table, tokenizer):
    path, file = fresh_dir(spark, "token-test"), tokenizer("word_bpe_49k.json")
    rows = [(7 * i % 101, t) for i, t in enumerate(ODD_TEXTS)] + [(5, "twice"), (5, "twice"), (None, "no id")]
    write_tokens(in_order(table(rows), "doc_id"), "doc_id", "text", path, file, 2)
    got = sorted(read_documents(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((r[0] for r in rows), key=lambda i: (i is not None, i))
    assert [r.start for r in got] == np.cumsum([0] + [r.n_tokens for r in got])[:-1].tolist()
    stream = np.concatenate([np.frombuffer(r.ids, "<u4") for r in got])
    assert sorted(map(checksum, encoded(file, [r[1] for r in rows], 2))) == sorted(checksum(np.frombuffer(r.ids, "<u4")) for r in got)
    assert (read_stretch(spark, path, 11, 500) == stream[11:511]).all()


def test_hilbert_neighbours_touch():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    index = hilbert_index(grid, 3)
    assert sorted(index) == list(range(512))
    path = grid[np.argsort(index)]
    assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def check_packing(pieces, expected, length=2048):
    """Every id once, sequences gapless and full but the last."""
    docs, places = {}, {}
    for r in pieces:
        docs.setdefault(r.doc_id, []).append(r)
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert docs.keys() == expected.keys()
    for doc, ids in expected.items():
        at = 0
        for r in sorted(docs[doc], key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(ids) and r.length > 0
            assert r.ids_crc32 == checksum(ids[at:at + r.length])
            at += r.length
        assert at == len(ids)
    for sequence, spans in places.items():
        at = 0
        for offset, size in sorted(spans):
            assert offset == at
            at += size
        assert at == length or sequence == max(places) and at < length


def test_packing_of_odd_rows(table, tokenizer):
    file = tokenizer("byte_bpe_50k.json")
    rows = [(i, t, "x") for i, t in enumerate(ODD_TEXTS)]
    docs = table(rows, "doc_id bigint, text string, place string")
    pieces = pack_along_curve(docs, file, length=64).withColumn("ids_crc32", F.crc32("ids")).collect()
    check_packing(pieces, dict(enumerate(encoded(file, ODD_TEXTS, 1))), 64)
    assert pack_along_curve(docs.limit(0), file).count() == 0


def test_packing_of_the_documents(spark, small, tokenizer):
    rows = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect()
    expected = dict(zip([r[0] for r in rows], encoded(tokenizer("byte_bpe_50k.json"), [r[1] for r in rows], 1)))
    check_packing(queries.packed_sequences(spark, small).collect(), expected)


def test_token_index_of_the_documents(spark, small, tokenizer):
    rows = sorted(spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect())
    ids = encoded(tokenizer("word_bpe_49k.json"), [r[1] for r in rows], 2)
    starts = np.cumsum([0] + [len(i) for i in ids])
    expected = [(r[0], int(s), len(i), checksum(i)) for r, s, i in zip(rows, starts, ids)]
    assert sorted(map(tuple, queries.token_file_index(spark, small).collect())) == expected
