"""Token ids in compressed binary files: an interleaved range asymmetric numeral system.

A file is a row of segments. Each segment holds whole documents, about ``SEGMENT_IDS`` ids,
and stands alone:

    magic "ANS1", header length (uint32), header (zlib), blocks
    header: documents, symbols, blocks, ids (int64 each), then
            document ids (int64), null flags (uint8), ids per document (int64),
            symbols (uint32), their frequencies (uint32, adding up to 2**20),
            words per block (int64), CRC-32 per block (uint32)
    block:  64 lanes' last states (uint64), then its words (uint32)

All blocks of a segment share its frequency table. A block holds up to 65,536 ids, dealt to
64 lanes in turn, and its states and length are the checkpoint from which it decodes by
itself. A segment's blocks are coded side by side in numpy, one step for all lanes.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.bpe import batch_encoder
from strata.llm.scratch import materialize, new_folder

SEGMENT_IDS = 1 << 21
LANES = 64
BLOCK_IDS = 1 << 16
_BITS = 20
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)


def _frequencies(counts: np.ndarray) -> np.ndarray:
    """Positive frequencies in the proportion of ``counts`` that add up to 2**20."""
    total = 1 << _BITS
    if len(counts) > total:
        raise ValueError(f"a segment has {len(counts)} different ids; the table holds {total}")
    spare = total - len(counts)
    out = 1 + (counts.astype(np.float64) / counts.sum() * spare).astype(np.int64)
    out[int(counts.argmax())] += total - int(out.sum())
    return out.astype(np.uint64)


def _encode_blocks(symbols: np.ndarray, freq: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Code rows of symbols (blocks x steps x lanes; -1: no symbol). Returns the states and each row's words."""
    blocks, steps, lanes = symbols.shape
    state = np.full((blocks, lanes), _LOW, dtype=np.uint64)
    words, owners = [], []
    row = np.broadcast_to(np.arange(blocks)[:, None], (blocks, lanes))
    for t in range(steps - 1, -1, -1):
        s = symbols[:, t]
        live = s >= 0
        f = freq[s]
        spill = live & ((state >> np.uint64(63 - _BITS)) >= f)
        # The decoder reads forward, lane by lane, so within a step the words are put down in reverse.
        words.append(state[spill][::-1].astype(np.uint32))
        owners.append(row[spill][::-1])
        state = np.where(spill, state >> _WORD, state)
        quotient = state // f
        state = np.where(live, (quotient << np.uint64(_BITS)) + (state - quotient * f) + start[s], state)
    flat, owner = np.concatenate(words)[::-1], np.concatenate(owners)[::-1]
    order = np.argsort(owner, kind="stable")
    return state, np.split(flat[order], np.cumsum(np.bincount(owner, minlength=blocks))[:-1])


def _decode_blocks(
    state: np.ndarray, words: list[np.ndarray], counts: np.ndarray, freq: np.ndarray, start: np.ndarray
) -> list[np.ndarray]:
    """The symbols of each block; ``counts`` says how many."""
    blocks, lanes = state.shape
    steps = -(-int(counts.max()) // lanes)
    lookup = np.repeat(np.arange(len(freq), dtype=np.uint32), freq.astype(np.int64))
    flat = np.append(np.concatenate(words), np.uint32(0)).astype(np.uint64)
    at = np.cumsum([0, *map(len, words)])[:-1]
    out = np.zeros((blocks, steps, lanes), dtype=np.uint32)
    left, lane = counts.copy(), np.arange(lanes)
    for t in range(steps):
        live = lane[None, :] < left[:, None]
        slot = state & np.uint64((1 << _BITS) - 1)
        s = lookup[slot.astype(np.int64)]
        out[:, t] = s
        state = np.where(live, freq[s] * (state >> np.uint64(_BITS)) + slot - start[s], state)
        read = live & (state < _LOW)
        place = at[:, None] + np.cumsum(read, axis=1) - 1
        state = np.where(read, (state << _WORD) | flat[np.where(read, place, 0)], state)
        at = at + read.sum(axis=1)
        left = left - lanes
    if (state != _LOW).any():  # every lane must end where its encoding began
        raise ValueError("a block's states or words are damaged")
    return [x.reshape(-1)[:n] for x, n in zip(out, counts.tolist(), strict=True)]


def encode_segment(doc_ids: list[int | None], documents: list[np.ndarray]) -> bytes:
    """One segment of a file."""
    ids = np.concatenate([*documents, np.zeros(0, dtype=np.uint32)]).astype(np.uint32)
    symbols, which = np.unique(ids, return_inverse=True)
    freq = _frequencies(np.bincount(which)) if len(ids) else np.zeros(0, dtype=np.uint64)
    start = np.cumsum(freq, dtype=np.uint64) - freq
    states, words, sums = [], [], []
    full = len(ids) // BLOCK_IDS
    for first, last in ((0, full * BLOCK_IDS), (full * BLOCK_IDS, len(ids))):
        if last > first:
            part = which[first:last]
            size = BLOCK_IDS if last == full * BLOCK_IDS else last - first
            steps = -(-size // LANES)
            padded = np.full(-(-(last - first) // size) * steps * LANES, -1, dtype=np.int64)
            padded[: last - first] = part
            state, found = _encode_blocks(padded.reshape(-1, steps, LANES), freq, start)
            states += list(state)
            words += found
            sums += [zlib.crc32(ids[i : i + size].tobytes()) for i in range(first, last, size)]
    header = b"".join((
        struct.pack("<4q", len(documents), len(symbols), len(words), len(ids)),
        np.array([x or 0 for x in doc_ids], dtype="<i8").tobytes(), np.array([x is None for x in doc_ids], dtype="u1").tobytes(),
        np.array([len(x) for x in documents], dtype="<i8").tobytes(), symbols.astype("<u4").tobytes(), freq.astype("<u4").tobytes(),
        np.array([len(x) for x in words], dtype="<i8").tobytes(), np.array(sums, dtype="<u4").tobytes(),
    ))
    header = zlib.compress(header, 1)
    body = b"".join(s.astype("<u8").tobytes() + w.astype("<u4").tobytes() for s, w in zip(states, words, strict=True))
    return b"ANS1" + struct.pack("<I", len(header)) + header + body


def decode_segment(raw: bytes) -> tuple[list[int | None], list[np.ndarray]]:
    """The document ids and token ids of one segment; raises ValueError if a checksum differs."""
    if raw[:4] != b"ANS1":
        raise ValueError("not a token segment")
    size = struct.unpack_from("<I", raw, 4)[0]
    header, at = zlib.decompress(raw[8 : 8 + size]), 32
    documents, symbols, blocks, total = struct.unpack_from("<4q", header)

    def take(kind: str, n: int) -> np.ndarray:
        nonlocal at
        out = np.frombuffer(header, dtype=kind, count=n, offset=at)
        at += out.nbytes
        return out

    doc_ids, missing, lengths = take("<i8", documents), take("u1", documents), take("<i8", documents)
    names, freq = take("<u4", symbols), take("<u4", symbols).astype(np.uint64)
    sizes, sums = take("<i8", blocks), take("<u4", blocks)
    start, place, states, words = np.cumsum(freq, dtype=np.uint64) - freq, 8 + size, [], []
    for n in sizes.tolist():
        states.append(np.frombuffer(raw, dtype="<u8", count=LANES, offset=place))
        words.append(np.frombuffer(raw, dtype="<u4", count=n, offset=place + 8 * LANES))
        place += 8 * LANES + 4 * n
    found: list[np.ndarray] = []
    full = total // BLOCK_IDS
    for first, last, n in ((0, full, BLOCK_IDS), (full, blocks, total - full * BLOCK_IDS)):
        if last > first:
            counts = np.full(last - first, n, dtype=np.int64)
            found += _decode_blocks(np.stack(states[first:last]), words[first:last], counts, freq, start)
    found = [names[x] for x in found]
    if [zlib.crc32(x.astype("<u4").tobytes()) for x in found] != sums.tolist():
        raise ValueError("a block's checksum differs")
    ids = np.concatenate([*found, np.zeros(0, dtype=np.uint32)])
    ends = np.cumsum(lengths)
    return (
        [None if m else int(d) for d, m in zip(doc_ids, missing, strict=True)],
        [ids[a:b] for a, b in zip((ends - lengths).tolist(), ends.tolist(), strict=True)],
    )


def write_token_files(
    documents: DataFrame, folder: str, tokenizer: str, end_id: int = 0, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Write every document's ids in ascending order of id; returns the manifest of segments.

    Each task writes the files of one range of ids under names of its own, so a task that
    runs again leaves its first try unlisted. The manifest (shard, segment, path, at, bytes,
    n_ids) is a table; documents of a null or empty text hold ``end_id`` alone. Rows with a
    null id come first, rows that share an id follow each other, ordered by text.
    """
    docs = documents.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).cast("string").alias("text"))

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        encoder, rows = batch_encoder(tokenizer), []
        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        shard, name = TaskContext.get().partitionId(), f"tokens-{uuid.uuid4().hex}.ans"
        with system.open_output_stream(f"{root}/{name}") as out:
            keys: list[int | None] = []
            held: list[np.ndarray] = []
            size = 0

            def close() -> None:
                raw = encode_segment(keys, held)
                rows.append((shard, len(rows), f"{folder}/{name}", out.tell(), len(raw), size))
                out.write(raw)
                keys.clear()
                held.clear()

            for batch in batches:
                for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1)), strict=True):
                    keys.append(doc_id)
                    held.append(np.append(ids, np.uint32(end_id)))
                    size += len(held[-1])
                    if size >= SEGMENT_IDS:
                        close()
                        size = 0
            if keys:
                close()
        names = ["shard", "segment", "path", "at", "bytes", "n_ids"]
        yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows], schema=pa.schema(
            [("shard", pa.int64()), ("segment", pa.int64()), ("path", pa.string()), ("at", pa.int64()), ("bytes", pa.int64()), ("n_ids", pa.int64())]
        ))

    schema = "shard bigint, segment bigint, path string, at bigint, bytes bigint, n_ids bigint"
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
    return materialize(ordered.mapInArrow(write, schema), "token-manifest")


def read_token_files(manifest: DataFrame, with_ids: bool = False) -> DataFrame:
    """Decode the listed segments in parallel: doc_id, start, n_tokens, ids_crc32 and, if asked for, the ids.

    ``start`` counts the ids of all documents before. Fails on a damaged segment.
    """
    shards = manifest.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    # One row per shard: as many as the write had tasks.
    shards = shards.withColumn("before", F.sum("n").over(Window.orderBy("shard")) - F.col("n")).drop("n")
    inside = Window.partitionBy("shard").orderBy("segment")
    listed = manifest.withColumn("first", F.sum("n_ids").over(inside) - F.col("n_ids")).join(shards, "shard").select(
        "path", "at", "bytes", (F.col("first") + F.col("before")).alias("start")
    )

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        for batch in batches:
            for row in batch.to_pylist():
                system, path = fs.FileSystem.from_uri(row["path"])
                with system.open_input_file(path) as f:
                    keys, documents = decode_segment(f.read_at(row["bytes"], row["at"]))
                sizes = np.array([len(x) for x in documents], dtype=np.int64)
                columns = [
                    pa.array(keys, pa.int64()), pa.array(row["start"] + np.cumsum(sizes) - sizes), pa.array(sizes),
                    pa.array([zlib.crc32(x.astype("<u4").tobytes()) for x in documents], pa.int64()),
                ]
                names = ["doc_id", "start", "n_tokens", "ids_crc32"]
                if with_ids:
                    columns, names = [*columns, pa.array(documents, pa.list_(pa.int64()))], [*names, "ids"]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint" + ", ids array<bigint>" * with_ids
    parts = int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return listed.repartition(parts, "path", "at").mapInArrow(read, schema)


def token_file_digest(documents: DataFrame, tokenizer: str, end_id: int = 0) -> DataFrame:
    """Write all documents to token files in the shared scratch folder and describe what they read back as."""
    folder = new_folder(documents.sparkSession, "token-files")
    return read_token_files(write_token_files(documents, folder, tokenizer, end_id))
