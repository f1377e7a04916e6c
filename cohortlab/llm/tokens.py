"""Token ids of whole texts, found once for each distinct piece of text in a batch."""

from __future__ import annotations

from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortlab.llm.text import column_bytes, spans

# Bytes that belong to a visible character whatever follows or precedes them:
# printable ASCII, and 0xC3 with its second byte (Latin letters with accents).
VISIBLE = np.zeros(256, bool)
VISIBLE[33:127] = True
LETTER = np.zeros(256, bool)
LETTER[65:91] = LETTER[97:123] = True


@lru_cache(maxsize=4)
def load_tokenizer(path: str):
    """The tokenizer of a ``tokenizers`` JSON file; once per Python worker."""
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


class KnownPieces:
    """Ids of text pieces seen by this Python worker; when there are too many, the half met most often stays.

    Pieces are held in an Arrow array, which is far smaller than a dictionary of strings.
    """

    def __init__(self, path: str, most: int = 600_000):
        self.tokenizer, self.most = load_tokenizer(path), most
        self.pieces = pa.array([], pa.large_string())
        self.ids, self.ends, self.times = np.empty(0, np.uint32), np.zeros(1, np.int64), np.empty(0, np.int32)

    def forget_rare(self) -> None:
        """Keep half of ``most`` pieces; how often they were met counts half from now on."""
        keep = np.sort(np.argsort(-self.times, kind="stable")[:self.most // 2])
        sizes = np.diff(self.ends)
        chosen = np.zeros(len(sizes), bool)
        chosen[keep] = True
        self.ids = self.ids[np.repeat(chosen, sizes)]
        self.ends = np.concatenate(([0], np.cumsum(sizes[keep])))
        self.pieces, self.times = self.pieces.take(pa.array(keep)), self.times[keep] // 2

    def look_up(self, pieces: pa.Array) -> np.ndarray:
        """The number of every one of some distinct pieces; its ids are ``ids[ends[k]:ends[k + 1]]``."""
        if len(self.pieces) > self.most:
            self.forget_rare()
        found = pc.index_in(pieces, self.pieces)
        new = pieces.filter(found.is_null())
        have = len(self.pieces)
        which = found.fill_null(-1).to_numpy().astype(np.int64)
        which[which < 0] = np.arange(have, have + len(new))
        if len(new):
            ids, sizes = [self.ids], []
            # In small lists: what the tokenizer returns for a piece takes far more memory than its ids.
            for k in range(0, len(new), 10_000):
                coded = [e.ids for e in self.tokenizer.encode_batch_fast(new.slice(k, 10_000).to_pylist(), add_special_tokens=False)]
                sizes += map(len, coded)
                ids.append(np.fromiter(chain.from_iterable(coded), np.uint32))
            self.ids, self.pieces = np.concatenate(ids), pa.concat_arrays([self.pieces, new])
            self.ends = np.concatenate((self.ends, self.ends[-1] + np.cumsum(sizes)))
            self.times = np.concatenate((self.times, np.zeros(len(new), np.int32)))
        self.times[which] += 1
        return which


@lru_cache(maxsize=2)
def known_pieces(path: str) -> KnownPieces:
    return KnownPieces(path)


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where a text may be cut without changing its ids, with the end of the data.

    A cut lies before a single space or newline between visible characters, or
    before a comma or full stop after a letter: there every tokenizer that
    splits on white space and punctuation starts a new piece.
    """
    lead = data == 0xC3
    seen = VISIBLE[data]
    before, after = seen.copy(), seen | lead
    before[1:] |= lead[:-1]
    cut = np.zeros(len(data) + 1, bool)
    if len(data) > 2:
        gap = (data[1:-1] == 32) | (data[1:-1] == 10)
        cut[1:-2] = gap & before[:-2] & after[2:]
        letter = LETTER[data]
        letter[1:] |= lead[:-1] & (data[1:] != 0x97) & (data[1:] != 0xB7)
        cut[1:-1] |= ((data[1:] == 44) | (data[1:] == 46)) & letter[:-1]
    cut[offsets] = True
    return np.flatnonzero(cut)


def encode_column(column, path: str, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Ids of every row of a text column as (ids, offsets), with ``end_id`` after each row if given.

    Null and empty texts have no ids but the end id. Equal pieces are encoded
    once, so the cost follows the vocabulary rather than the text.
    """
    data, offsets = column_bytes(column)
    known = known_pieces(path)
    out, counts = [np.empty(0, np.uint32)], [np.zeros(1, np.int64)]
    for first, last in spans(offsets, 8 << 20):
        part, rows = data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        cuts = piece_starts(part, rows) if len(part) else np.zeros(1, np.int64)
        pieces = pa.Array.from_buffers(pa.large_string(), len(cuts) - 1,
                                       [None, pa.py_buffer(cuts), pa.py_buffer(np.ascontiguousarray(part))])
        coded = pieces.dictionary_encode()
        which = known.look_up(coded.dictionary)[coded.indices.to_numpy(zero_copy_only=False)]
        heads = known.ends[which]
        ends = np.concatenate(([0], np.cumsum(known.ends[which + 1] - heads)))
        ids = known.ids[np.repeat(heads - ends[:-1], np.diff(ends)) + np.arange(ends[-1])]
        borders = ends[np.searchsorted(cuts, rows)]
        if end_id is not None:
            ids = np.insert(ids, borders[1:], np.uint32(end_id))
            borders = borders + np.arange(len(borders))
        out.append(ids)
        counts.append(np.diff(borders))
    return np.concatenate(out), np.cumsum(np.concatenate(counts))
