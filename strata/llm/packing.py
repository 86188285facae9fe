"""Pack tokenized documents into fixed-length training sequences by cutting-stock column generation.

Every document is cut into full sequences and one remainder. The remainders' lengths are
counted in classes ``grain`` tokens wide, so the problem that the driver solves has at
most ``length / grain`` rows for any number of documents. A linear program over patterns
(which classes share a sequence) is solved by column generation: the duals price new
patterns, and a knapsack dynamic program finds the best one. Whole multiples of the
patterns are then handed to documents by their rank within a class, all in Spark.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.bpe import batch_encoder
from strata.llm.scratch import materialize

#: Rows that one task ranks at most, whatever the share of a class.
RANKED_ROWS = 50_000


def _best_pattern(prices: np.ndarray, widths: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of widths within the capacity, by dynamic programming."""
    value = np.zeros(capacity + 1)
    pick = np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fits = widths <= room
        gains = np.where(fits, prices + value[np.where(fits, room - widths, 0)], -1.0)
        k = int(gains.argmax())
        if gains[k] > value[room - 1] + 1e-12:
            value[room], pick[room] = gains[k], k
        else:
            value[room] = value[room - 1]
    counts, room = np.zeros(len(widths)), capacity
    while room > 0:
        if pick[room] < 0:
            room -= 1
        else:
            counts[pick[room]] += 1
            room -= int(widths[pick[room]])
    return float(value[capacity]), counts


def _enter(basis: np.ndarray, inverse: np.ndarray, column: np.ndarray, out: int) -> None:
    """Put ``column`` in place of the basis column ``out``."""
    step = (inverse * column).sum(axis=1)
    row = inverse[out] / step[out]
    inverse -= np.outer(step, row)
    inverse[out] = row
    basis[:, out] = column


def _greedy_basis(widths: np.ndarray, need: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """A first solution and its inverse: always the widest pieces that are left, until one width is used up."""
    alone = (capacity // widths).astype(np.float64)
    basis, inverse, left = np.diag(alone), np.diag(1 / alone), need.copy()
    for _ in widths:
        column, room = np.zeros(len(widths)), capacity
        for k in np.flatnonzero(left > 0)[::-1].tolist():
            column[k], room = room // widths[k], room % widths[k]
        used = column > 0
        ratios = np.where(used, left / np.where(used, column, 1), np.inf)
        out = int(ratios.argmin())
        left = np.where(used, np.maximum(left - ratios[out] * column, 1e-9), left)
        left[out] = 0
        _enter(basis, inverse, column, out)
    return basis, inverse


def cutting_patterns(demand: dict[int, int], capacity: int, gap: float = 1e-3, columns: int = 4) -> list[tuple[int, dict[int, int]]]:
    """Patterns as (copies, {width: count}) that together hold exactly ``demand`` {width: count}.

    Columns are added until the program's value is within ``gap`` of a proven lower bound, or
    ``columns`` of them were tried for each width.
    The linear program's solution is rounded down; what is left, at most about one sequence
    per width, is packed first-fit by falling width.
    """
    widths = np.array(sorted(w for w, n in demand.items() if n > 0), dtype=np.int64)
    if not len(widths):
        return []
    need = np.array([demand[int(w)] for w in widths], dtype=np.float64)
    m = len(widths)
    basis, inverse = _greedy_basis(widths, need, capacity)
    # No pattern is worth more than 1 at these prices, so they bound the program from below. Pricing
    # halfway between them and the duals keeps the new columns from swinging.
    center = widths / capacity
    bound = float((need * center).sum())
    for _ in range(columns * m):
        amounts, duals = np.maximum((inverse * need).sum(axis=1), 0), inverse.sum(axis=0)
        for share in (0.5, 0.75, 0.9, 1.0):
            middle = center + share * (duals - center)
            value, column = _best_pattern(middle, widths, capacity)
            if (need * middle).sum() / value > bound:
                center, bound = middle / value, float((need * middle).sum() / value)
            if (duals * column).sum() > 1 + 1e-7:
                break
        if (duals * column).sum() <= 1 + 1e-7 or amounts.sum() <= bound * (1 + gap):
            break
        step = (inverse * column).sum(axis=1)
        ratios = np.where(step > 1e-9, amounts / np.where(step > 1e-9, step, 1), np.inf)
        _enter(basis, inverse, column, int(ratios.argmin()))
    amounts, left = (inverse * need).sum(axis=1), need.astype(np.int64)
    patterns = []
    for copies, column in zip(np.floor(amounts + 1e-6).astype(np.int64), basis.T.astype(np.int64), strict=True):
        copies = min([int(copies), *(left[column > 0] // column[column > 0]).tolist()])
        if copies > 0:
            left -= copies * column
            patterns.append((copies, {int(w): int(c) for w, c in zip(widths, column, strict=True) if c}))
    bins: list[tuple[int, dict[int, int]]] = []
    for w, n in sorted(zip(widths.tolist(), left.tolist(), strict=True), reverse=True):
        for i, (room, held) in enumerate(bins):
            take = min(n, room // w)
            if take:
                bins[i] = (room - take * w, held | {w: take})
                n -= take
        while n:
            take = min(n, capacity // w)
            bins.append((capacity - take * w, {w: take}))
            n -= take
    return patterns + [(1, held) for _, held in bins]


def _pieces(docs: DataFrame, tokenizer: str, end_id: int, length: int) -> DataFrame:
    """Each document's full sequences and its remainder, with a checksum of the ids in each."""

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = batch_encoder(tokenizer)
        for batch in batches:
            rows: list[tuple[int, int, int, int, int]] = []
            for at, ids in enumerate(encoder.encode(batch.column(1))):
                raw, total = np.append(ids, end_id).astype("<u4").tobytes(), len(ids) + 1
                rows += [
                    (at, start, min(length, total - start), zlib.crc32(raw[4 * start : 4 * (start + length)]), total)
                    for start in range(0, total, length)
                ]
            doc, *columns = np.array(rows, dtype=np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(doc)), *map(pa.array, columns)],
                names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"],
            )

    return docs.mapInArrow(build, "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint")


def _ranked(pieces: DataFrame, rows: int) -> DataFrame:
    """``pieces`` with their rank within their width, from 0. A width may hold any share of the rows."""
    order = ["doc_id", "start", "length", "ids_crc32"]
    salted = pieces.withColumn("salt", F.expr(f"pmod(xxhash64(doc_id, start), {-(-rows // RANKED_ROWS)})"))
    before = (
        salted.groupBy("width", "salt").agg(F.count("*").alias("n"))
        .withColumn("before", F.sum("n").over(Window.partitionBy("width").orderBy("salt")) - F.col("n")).drop("n")
    )
    return (
        salted.withColumn("rank", F.row_number().over(Window.partitionBy("width", "salt").orderBy(*order)) - 1)
        .join(before, ["width", "salt"]).withColumn("rank", F.col("rank") + F.col("before")).drop("salt", "before")
    )


def pack_documents(
    documents: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1, grain: int = 8,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """One row per piece of a document: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset.

    ``tokenizer`` is the path of a byte-level BPE file. Each document's ids end with
    ``end_id``; a null or empty text is that id alone. ``start`` counts the document's ids
    before the piece, ``offset`` those before it in its sequence, without gaps. Sequences
    are numbered from 0 and hold at most ``length`` ids; rounding to ``grain`` leaves a few
    ids of padding in each. Equal rows are packed once per occurrence, an empty table gives
    an empty table, a null id is kept, other columns are ignored.
    """
    docs = documents.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    pieces = materialize(_pieces(docs, tokenizer, end_id, length), "pieces")
    pieces = pieces.withColumn("width", F.expr(f"(length + {grain - 1}) div {grain}"))
    demand = {r["width"]: r["count"] for r in pieces.groupBy("width").count().collect()}
    slots, used, sequence = [], dict.fromkeys(demand, 0), 0
    for copies, held in cutting_patterns(demand, length // grain):
        for width, each in held.items():
            slots.append((width, used[width], used[width] + copies * each, each, sequence))
            used[width] += copies * each
        sequence += copies
    plan = documents.sparkSession.createDataFrame(slots, "width bigint, low bigint, high bigint, each bigint, base bigint")
    # At most a few rows for each pair of a pattern and a width: bounded by length / grain, not by the data.
    placed = _ranked(pieces, max(1, sum(demand.values()))).join(F.broadcast(plan), "width").where("rank >= low and rank < high")
    placed = placed.withColumn("sequence_id", F.expr("base + (rank - low) div each"))
    inside = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "start", "ids_crc32", "rank")
    return placed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
        (F.sum("length").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("length")).alias("offset"),
    )
