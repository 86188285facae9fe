"""Byte-level BPE from a table of merge ranks, with a hierarchical-bitmap queue.

A text is split by the byte-level pattern and every piece is encoded on its own: as long as two
neighbouring tokens join to a token of the vocabulary, the pair of lowest rank joins, the
leftmost first. The pairs wait in one bucket per rank. A bitmap marks the ranks whose bucket
holds something, bitmaps above it mark the words of the one below, and the lowest set bit on
each level leads to the next rank. Tokens form a linked list, so a join touches two neighbours
only, and entries that a join made stale are skipped when their bucket comes up.

One queue serves all new pieces of a batch: pieces don't touch each other, so a whole bucket
joins in a few numpy steps. The steps are bounded by the ranks in use and not by the length
of a piece, also for a text without any white space. Pieces repeat a lot, so a worker
remembers the ids of those it has seen.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.arrow_text import slices, span_hashes, utf8
from strata.llm.bpe import LEARN_BYTES, split_points

#: Bits of one word of a bitmap.
WORD = 256
#: Bytes of text whose new pieces are encoded together.
GROUP_BYTES = 1 << 25
#: Distinct pieces that a worker keeps from one group of texts to the next.
REMEMBERED = 1_000_000


class RankQueue:
    """Buckets of positions, one for each rank; the lowest rank comes first."""

    def __init__(self, ranks: int):
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._levels: list[list[int]] = []
        while not self._levels or len(self._levels[-1]) > 1:
            ranks = -(-ranks // WORD)
            self._levels.append([0] * max(ranks, 1))

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        firsts = np.flatnonzero(np.append(True, ranks[1:] != ranks[:-1])).tolist() if len(ranks) else []
        for first, last, rank in zip(firsts, [*firsts[1:], len(ranks)], ranks[firsts].tolist(), strict=False):
            bucket = self._buckets.setdefault(rank, [])
            bucket.append(positions[first:last])
            if len(bucket) > 1:
                continue
            for level in self._levels:
                rank, bit = divmod(rank, WORD)
                word = level[rank]
                level[rank] = word | 1 << bit
                if word:
                    break

    def pop(self) -> tuple[int, np.ndarray] | None:
        """The lowest rank with its whole bucket, or None if the queue is empty."""
        rank = 0
        for level in reversed(self._levels):
            word = level[rank]
            if not word:
                return None
            rank = rank * WORD + (word & -word).bit_length() - 1
        bucket = self._buckets.pop(rank)
        found = rank, bucket[0] if len(bucket) == 1 else np.concatenate(bucket)
        for level in self._levels:
            rank, bit = divmod(rank, WORD)
            level[rank] ^= 1 << bit
            if level[rank]:
                break
        return found


class MergeTable:
    """Which two tokens join to which: all cuts of every token into two others."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.size = ranks, max(ranks.values()) + 2
        cuts = [
            (left * self.size + right, rank)
            for token, rank in ranks.items()
            for k in range(1, len(token))
            if (left := ranks.get(token[:k])) is not None and (right := ranks.get(token[k:])) is not None
        ]
        cuts.sort()
        self._keys = np.array([k for k, _ in cuts] + [np.iinfo(np.int64).max], dtype=np.int64)
        self._ranks = np.array([r for _, r in cuts] + [-1], dtype=np.int64)
        self._bytes = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)

    def joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair joined, or -1."""
        keys = left * self.size + right
        at = self._keys.searchsorted(keys)
        return np.where(self._keys[at] == keys, self._ranks[at], -1)

    def encode(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces, one after the other, and how many each piece has."""
        # Every piece ends with a token that joins with nothing, so no pair crosses pieces.
        border = self.size - 1
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces)) + 1
        stops = np.cumsum(sizes) - 1
        token = np.append(self._bytes[np.frombuffer(b"\0".join(pieces) + b"\0", dtype=np.uint8)], border)
        token[stops] = border
        n = len(token) - 1
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        pair = np.append(self.joined(token[:-1], token[1:]), -1)
        queue = RankQueue(self.size)
        waiting = np.flatnonzero(pair >= 0)
        queue.push(pair[waiting], waiting)
        while (top := queue.pop()) is not None:
            rank, at = top
            at = at[pair[at] == rank]  # the others are stale: one of their tokens has changed
            if len(at) > 1:
                at = np.sort(at)
                at = at[np.append(True, at[1:] != at[:-1])]
                touching = after[at[:-1]] == at[1:]
                if touching.any():  # as in "aaaa": of such a run, every other pair joins
                    order = np.arange(len(at))
                    run = np.maximum.accumulate(np.where(np.append(True, ~touching), order, 0))
                    at = at[(order - run) % 2 == 0]
            elif not len(at):
                continue
            gone = after[at]
            end = after[gone]
            token[at], token[gone], pair[gone] = rank, -1, -1
            after[at], before[end] = end, at
            left = before[at]
            changed = np.concatenate((at, left[left >= 0]))
            found = self.joined(token[changed], token[after[changed]])
            pair[changed] = found
            live = found >= 0
            if live.any():
                found = found[live]
                if found.min() < rank:
                    raise ValueError("a token of the vocabulary isn't what its own bytes merge to")
                queue.push(found, changed[live])
        kept = np.flatnonzero((token[:-1] >= 0) & (token[:-1] != border))
        ends = np.searchsorted(kept, stops)
        return token[kept], np.diff(ends, prepend=0)


class RankVocabulary:
    """A rank file (a token in base64 and its rank on each line) with its encoder and decoder."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._table = MergeTable(ranks)
        self._tokens: list[bytes | None] = [None] * self._table.size
        for token, rank in ranks.items():
            self._tokens[rank] = token
        self._names = [b"%d" % rank for rank in range(self._table.size)]
        self._forget()

    def _forget(self) -> None:
        self._keys = np.zeros(0, dtype=np.uint64)  # hashes of the pieces seen, in order
        self._first = self._count = np.zeros(0, dtype=np.int64)
        self._ids = np.zeros(0, dtype=np.int32)

    def _learn(self, pieces: dict[int, bytes]) -> None:
        if pieces:
            ids, count = self._table.encode(list(pieces.values()))
            keys = np.concatenate((self._keys, np.fromiter(pieces, np.uint64, len(pieces))))
            order = np.argsort(keys)
            first = np.concatenate((self._first, len(self._ids) + np.cumsum(count) - count))
            self._keys, self._first, self._count = keys[order], first[order], np.concatenate((self._count, count))[order]
            self._ids = np.concatenate((self._ids, ids.astype(np.int32)))

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text; none for a null or empty text."""
        data, offsets = utf8(texts)
        for first, last in slices(offsets, GROUP_BYTES):
            if len(self._keys) > REMEMBERED:
                self._forget()
            yield from self._encode_group(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])

    def _encode_group(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        parts, new = [], {}
        for first, last in slices(offsets, LEARN_BYTES):
            text, borders = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
            starts = split_points(text, borders)
            ends = np.append(starts[1:], len(text))[: len(starts)]
            keys, sample, which = np.unique(span_hashes(text, starts, ends), return_index=True, return_inverse=True)
            parts.append((keys, which.astype(np.int32), np.searchsorted(starts, borders)))
            unseen = ~np.isin(keys, self._keys, assume_unique=True)
            raw, sample = text.tobytes(), sample[unseen]
            pieces = (raw[a:b] for a, b in zip(starts[sample].tolist(), ends[sample].tolist(), strict=True))
            new.update(zip(keys[unseen].tolist(), pieces, strict=True))
        self._learn(new)
        for keys, which, borders in parts:
            place = np.searchsorted(self._keys, keys)[which]
            count = self._count[place]
            total = np.concatenate(([0], np.cumsum(count)))
            ids = self._ids[np.repeat(self._first[place] - total[:-1], count) + np.arange(total[-1])]
            for a, b in zip(total[borders[:-1]].tolist(), total[borders[1:]].tolist(), strict=True):
                yield ids[a:b]

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self._tokens.__getitem__, ids))

    def digest(self, ids: list[int]) -> str:
        """SHA-256 of the ids in decimals, joined by commas."""
        return hashlib.sha256(b",".join(map(self._names.__getitem__, ids))).hexdigest()


@lru_cache(maxsize=2)
def vocabulary(path: str) -> RankVocabulary:
    """This process's copy of a rank file; a Python worker keeps it from task to task."""
    return RankVocabulary(path)


def encode_texts(documents: DataFrame, ranks: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """doc_id and the token ids of every whole text, for the rank file ``ranks``.

    Null and empty texts have no ids. Rows with a null id, and repeated rows, each give a row.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(ranks)
        for batch in batches:
            ids = pa.array(list(words.encode(batch.column(1))), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], names=["doc_id", "ids"])

    return _columns(documents, id_column, text_column).mapInArrow(encode, "doc_id bigint, ids array<int>")


def decode_ids(encoded: DataFrame, ranks: str) -> DataFrame:
    """doc_id and the text of every row of ids. Bytes that are no UTF-8 become replacement signs;
    null ids give a null text, and an id outside the vocabulary is an error."""

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(ranks)
        for batch in batches:
            texts = [None if x is None else words.decode(x).decode("utf-8", "replace") for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id bigint, text string")


def round_trip(documents: DataFrame, ranks: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every whole text, decode the ids, and describe both: doc_id, n_tokens, ids_sha256
    (of the decimal ids joined by commas) and decoded_sha256 (of the decoded bytes).

    A null text counts as empty. Rows with a null id, and repeated rows, each give a row.
    """

    def check(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(ranks)
        for batch in batches:
            counts, ids, texts = [], [], []
            for found in words.encode(batch.column(1)):
                listed = found.tolist()
                counts.append(len(listed))
                ids.append(words.digest(listed))
                texts.append(hashlib.sha256(words.decode(listed)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids, pa.string()), pa.array(texts, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return _columns(documents, id_column, text_column).mapInArrow(check, schema)


def _columns(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return documents.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
