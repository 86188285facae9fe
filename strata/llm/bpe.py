"""Byte-level BPE encoding of whole Arrow batches.

A byte-level BPE tokenizer splits a text into pieces by a fixed pattern and encodes every
piece on its own. Pieces repeat a lot. So the splits of a batch are found with numpy, and
the ``tokenizers`` library encodes each distinct piece once; the ids of all texts are then
gathered from these. The result equals that of encoding each text whole.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

from strata.llm.arrow_text import slices, span_hashes, utf8

#: Distinct pieces that one encoder remembers: about 20 MB. Beyond that it keeps those that came up again.
REMEMBERED = 500_000
#: Bytes of text whose new pieces are learnt together, as each time the table is written anew.
LEARN_BYTES = 1 << 20
#: New pieces given to a tokenizer at once. It returns far larger objects than the ids that are kept.
PIECES_AT_ONCE = 4096

SPACE, LETTER, DIGIT, OTHER = range(4)


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """For each code point: white space, letter, number or anything else."""
    import regex

    classes = np.full(0x110000, OTHER, dtype=np.uint8)
    for first, last in ((0, 0xD800), (0xE000, 0x110000)):
        text = "".join(map(chr, range(first, last)))
        for kind, pattern in ((SPACE, r"\p{White_Space}+"), (LETTER, r"\p{L}+"), (DIGIT, r"\p{N}+")):
            for m in regex.finditer(pattern, text):
                classes[first + m.start() : first + m.end()] = kind
    return classes


def split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions where a piece begins, for the byte-level pattern: contractions, or runs
    of letters, of numbers or of other signs, each with one space before it, or white space."""
    at = np.flatnonzero((data & 0xC0) != 0x80)
    chars = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
    n = len(chars)
    if not n:
        return at
    kind = character_classes()[chars]
    begins = np.zeros(n + 1, dtype=bool)  # first characters of documents
    begins[np.searchsorted(at, offsets)] = True
    run = begins[:-1].copy()
    run[1:] |= kind[1:] != kind[:-1]
    space = kind == SPACE
    after_space = np.zeros(n, dtype=bool)  # a run whose first character follows a plain space
    after_space[1:] = run[1:] & ~space[1:] & ~begins[1:-1] & (chars[:-1] == 0x20)
    starts = run & ~after_space
    # The last white space before a word stands alone, or goes with the word if it is a plain space.
    last = np.flatnonzero(run[1:] & ~space[1:] & space[:-1] & ~begins[1:-1])
    starts[last] = True
    # 's 't 'm 'd 're 've 'll, where the apostrophe begins a piece.
    quotes = np.flatnonzero((chars[:-1] == 0x27) & starts[:-1] & (kind[1:] == LETTER) & ~begins[1:-1])
    if len(quotes):
        one = chars[quotes + 1]
        two = chars[np.minimum(quotes + 2, n - 1)]
        two = np.where((quotes + 2 < n) & ~begins[np.minimum(quotes + 2, n)], two, 0)
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
        starts[quotes[short | long] + 1] = False
        for ends in (quotes[short] + 2, quotes[long] + 3):
            ends = ends[ends < n]
            # What is left of the letters begins a new piece; a space before the next word already does.
            starts[ends[(kind[ends] == LETTER)]] = True
    return at[starts]


def _gathered(ids: np.ndarray, first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``ids`` with these starts and lengths, one after the other, and the offsets between them."""
    total = np.concatenate(([0], np.cumsum(count, dtype=np.int64)))
    at = np.repeat(first - total[:-1], count)
    at += np.arange(total[-1])
    return ids[at], total


class PieceEncoder:
    """Encodes Arrow text columns piece by piece and remembers the ids of pieces it has seen.

    ``split`` finds the pieces' starts and ends in a batch's bytes, ``encode`` gives the ids
    of each of a list of pieces. Most pieces never come up again, so when the memory is full
    only those that did stay. It therefore stays small however much text a process encodes.
    """

    def __init__(self, split: Callable[..., tuple[np.ndarray, np.ndarray]], encode: Callable[[list[str]], list[list[int]]]):
        self._split, self._encode_pieces = split, encode
        self._keys = np.zeros(0, dtype=np.uint64)
        self._first = np.zeros(0, dtype=np.int64)
        self._count = np.zeros(0, dtype=np.int32)
        self._again = np.zeros(0, dtype=bool)
        self._ids = np.zeros(0, dtype=np.uint32)

    def _make_room(self, needed: np.ndarray) -> None:
        """Forget pieces that did not come up again since the last time; if most did, all but the ``needed`` ones."""
        keep = self._again
        if keep.sum() > REMEMBERED // 2:
            keep = np.zeros(len(self._keys), dtype=bool)
            keep[needed] = True
        self._keys, self._count = self._keys[keep], self._count[keep]
        self._ids, total = _gathered(self._ids, self._first[keep], self._count)
        self._first, self._again = total[:-1], np.zeros(len(self._keys), dtype=bool)

    def _learn(self, keys: np.ndarray, pieces: list[str]) -> None:
        """Encode new distinct pieces, whose hashes are ``keys`` in ascending order."""
        counts, ids = [], []
        for k in range(0, len(pieces), PIECES_AT_ONCE):
            found = self._encode_pieces(pieces[k : k + PIECES_AT_ONCE])
            counts.append(np.fromiter(map(len, found), dtype=np.int32, count=len(found)))
            ids.append(np.fromiter((i for x in found for i in x), np.uint32, int(counts[-1].sum())))
        count = np.concatenate(counts)
        first = len(self._ids) + np.cumsum(count, dtype=np.int64) - count
        self._ids = np.concatenate([self._ids, *ids])
        at = np.searchsorted(self._keys, keys)
        self._keys, self._again = np.insert(self._keys, at, keys), np.insert(self._again, at, False)
        self._first, self._count = np.insert(self._first, at, first), np.insert(self._count, at, count)

    def encode_flat(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all documents, one after the other, and the offsets between them."""
        starts, ends = self._split(data, offsets)
        if not len(starts):
            return np.zeros(0, dtype=np.uint32), np.zeros(len(offsets), dtype=np.int64)
        keys, sample, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        place = np.searchsorted(self._keys, keys)
        known = np.zeros(len(keys), dtype=bool)
        inside = place < len(self._keys)
        known[inside] = self._keys[place[inside]] == keys[inside]
        self._again[place[known]] = True
        if not known.all():
            if len(self._keys) + int((~known).sum()) > REMEMBERED:
                self._make_room(place[known])
            raw, new = data.tobytes(), sample[~known]
            self._learn(keys[~known], [raw[a:b].decode("utf-8") for a, b in zip(starts[new].tolist(), ends[new].tolist(), strict=True)])
            place = np.searchsorted(self._keys, keys)
        ids, total = _gathered(self._ids, self._first[place][which], self._count[place][which])
        return ids, total[np.searchsorted(starts, offsets)]

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text, in order; none for a null or empty text."""
        data, offsets = utf8(texts)
        for first, last in slices(offsets, LEARN_BYTES):
            ids, ends = self.encode_flat(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
            for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True):
                yield ids[a:b]


@lru_cache(maxsize=4)
def batch_encoder(path: str) -> PieceEncoder:
    """This process's encoder for a byte-level BPE file of the ``tokenizers`` library.

    A Python worker keeps it from task to task. The names of special tokens in a text are
    ordinary text. Spark runs a worker per core, so the library starts no threads of its own
    (each would hold on to memory), unless the environment says otherwise.
    """
    from tokenizers import Tokenizer

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True

    def split(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = split_points(data, offsets)
        return starts, np.append(starts[1:], len(data))[: len(starts)]

    return PieceEncoder(split, lambda pieces: [x.ids for x in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)])
