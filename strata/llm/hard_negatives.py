"""Hard negatives: rows of another label that score close to, but safely below, an anchor's positives.

Scores are inner products of integer vectors, so they are exact. Candidates come from pruning
by length and coordinates. Rows are sorted by length into buckets, and a bucket holds each
coordinate of its unit vectors as a sorted list. From an anchor's direction and the range of
scores asked for follows a range of feasible values in each coordinate. The ranges of the
anchor's largest coordinates are looked up in the lists and intersected, and only the rows
left are scored.

Anchors lie in files of bounded size. Each task takes its buckets past all of them, so neither
side has to fit into memory. A first pass over one row in sixteen finds scores that the best
rows must reach at least; with these, the pass over all rows has little to return.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.scratch import materialize

#: Coordinates in which an anchor's feasible ranges are looked up: its largest ones.
FOCUS = 4
#: Bytes of anchors' vectors in one file.
ANCHOR_BYTES = 1 << 24
#: The first pass sees one row in so many.
FIRST_PASS = 16

_LEAST, _MOST = -(1 << 63), (1 << 63) - 1
_SLACK = 1e-9  # for rounding in angles


class Bucket:
    """Rows of similar length, with a sorted list of each coordinate."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors.astype(np.float64)
        lengths = np.sqrt((self.vectors**2).sum(axis=1))
        self._units = self.vectors / np.where(lengths > 0, lengths, 1)[:, None]
        self._rows = np.argsort(self._units, axis=0).T.copy()
        self._values = np.take_along_axis(self._units, self._rows.T, axis=0).T.copy()
        self._zeros = np.flatnonzero(lengths == 0)
        self.longest, self._shortest = lengths.max(), lengths[lengths > 0].min(initial=np.inf)

    def candidates(self, vector: np.ndarray, length: float, low: int, high: int) -> np.ndarray:
        """Rows whose inner product with ``vector`` may lie between ``low`` and ``high``."""
        if length == 0 or self.longest == 0:
            return np.arange(len(self.ids))
        least = low / (length * (self.longest if low > 0 else self._shortest))
        most = high / (length * (self._shortest if high > 0 else self.longest))
        if least > 1 + _SLACK or most < -1 - _SLACK:
            return self._zeros
        near, far = np.arccos(np.clip((most + _SLACK, least - _SLACK), -1, 1))
        focus = np.argsort(-np.abs(vector), kind="stable")[:FOCUS]
        angle = np.arccos(np.clip(vector[focus] / length, -1, 1))
        # The angle between a row and a coordinate's axis differs from the anchor's by at most that between row and anchor.
        top = np.where((near <= angle) & (angle <= far), 1, np.maximum(np.cos(angle - near), np.cos(angle - far))) + _SLACK
        bottom = np.where((near <= np.pi - angle) & (np.pi - angle <= far), -1, np.minimum(np.cos(angle + near), np.cos(angle + far))) - _SLACK
        spans = [self._values[f].searchsorted((a, b)) for f, a, b in zip(focus, bottom, top, strict=True)]
        first = int(np.argmin([b - a for a, b in spans]))
        rows = self._rows[focus[first], slice(*spans[first])]
        for k, f in enumerate(focus):
            if k != first:
                values = self._units[rows, f]
                rows = rows[(values >= bottom[k]) & (values <= top[k])]
        return np.concatenate((rows, self._zeros)) if len(self._zeros) else rows

    def scores(self, rows: np.ndarray, vector: np.ndarray, length: float) -> np.ndarray:
        """Exact inner products. No sum exceeds the product of the lengths, and doubles hold integers up to 2**53."""
        if length * self.longest < 1 << 52:
            return (self.vectors[rows] @ vector).astype(np.int64)
        exact = [sum(int(a) * int(b) for a, b in zip(row, vector, strict=True)) for row in self.vectors[rows]]
        return np.array([min(max(x, _LEAST), _MOST) for x in exact], dtype=np.int64)


def best_rows(bucket: Bucket, anchor: dict, same: bool, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each of the anchor's score ranges, the ids and scores of its ``k`` best rows in the bucket."""
    vector = np.array(anchor["vector"], dtype=np.float64)
    length = float(np.sqrt((vector**2).sum()))
    rows = bucket.candidates(vector, length, min(anchor["lows"]), max(anchor["highs"]))
    own = bucket.labels[rows] == anchor["label"]
    rows = rows[own & (bucket.ids[rows] != anchor["id"]) if same else ~own]
    if not len(rows):
        return
    ids, scores = bucket.ids[rows], bucket.scores(rows, vector, length)
    for number, (low, high) in enumerate(zip(anchor["lows"], anchor["highs"], strict=True)):
        inside = np.flatnonzero((scores >= low) & (scores <= high))
        if len(inside):
            inside = inside[np.lexsort((ids[inside], -scores[inside]))[:k]]
            yield number, ids[inside], scores[inside]


_FOUND = "anchor bigint, number int, id bigint, score bigint"


def _search(rows: DataFrame, asked: DataFrame, same: bool, k: int) -> DataFrame:
    """The ``k`` best rows of each anchor and score range: anchor, number (of the range), id, score, rank."""
    files = asked.inputFiles()

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        for batch in batches:  # sorted by length, so a batch is a bucket
            if not batch.num_rows:
                continue
            ids, labels = (batch.column(c).to_numpy(zero_copy_only=False) for c in (0, 1))
            bucket = Bucket(ids, labels, batch.column(2).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1))
            for name in files:
                system, path = fs.FileSystem.from_uri(name)
                found = []
                for part in pq.ParquetFile(system.open_input_file(path)).iter_batches(1024):
                    found += [(a["anchor"], *best) for a in part.to_pylist() for best in best_rows(bucket, a, same, k)]
                if found:
                    sizes = [len(x) for _, _, x, _ in found]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.repeat([a for a, *_ in found], sizes), pa.int64()), pa.array(np.repeat([n for _, n, *_ in found], sizes), pa.int32()),
                        pa.array(np.concatenate([i for *_, i, _ in found])), pa.array(np.concatenate([s for *_, s in found])),
                    ], names=["anchor", "number", "id", "score"])

    best = Window.partitionBy("anchor", "number").orderBy(F.desc("score"), "id")
    found = rows.select("id", "label", "vector").mapInArrow(search, _FOUND)
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def _best(rows: DataFrame, asked: DataFrame, same: bool, k: int, files: int, name: str) -> DataFrame:
    """As ``_search``, with a first pass that raises the lower ends of the ranges."""
    asked = materialize(asked.repartition(files), f"{name}-asked")
    first = _search(rows.where(F.expr(f"pmod(xxhash64(id), {FIRST_PASS}) = 0")), asked, same, k).where(F.col("rank") == k)
    first = first.groupBy("anchor").agg(F.map_from_entries(F.collect_list(F.struct("number", "score"))).alias("reached"))
    raised = F.expr("transform(lows, (x, i) -> greatest(x, coalesce(reached[i], x)))")
    asked = asked.join(first, "anchor", "left").withColumn("lows", raised).drop("reached")
    return materialize(_search(rows, materialize(asked.repartition(files), f"{name}-raised"), same, k), name)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, percent: tuple[int, int] = (30, 90), scale: int = 256,
    id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
) -> DataFrame:
    """For each anchor and each of its best ``positives`` rows of the same label, the best ``negatives``
    rows of other labels that score between the two percentages of the positive's score.

    A component x counts as floor(scale * x). Returns anchor_id, positive_id, rank (from 1),
    negative_id, positive_score and negative_score; ties go to the smaller id. Rows without an id
    or label, and vectors that are null or hold a null or non-finite component, take no part.
    An anchor's own id is never its positive. Repeated rows count once each, as do repeated anchors.
    Shorter vectors count as filled up with zeros, and scores beyond a long as its limits. A positive below zero has no negatives, and an
    anchor without positives has no rows.
    """
    spark = vectors.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = vectors.select(
        F.col(id_column).cast("bigint").alias("id"), F.col(label_column).cast("bigint").alias("label"),
        F.col(vector_column).cast("array<double>").alias("vector"), is_anchor.alias("is_anchor"),
    ).where("id is not null and label is not null and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    width = max(rows.agg(F.max(F.size("vector"))).first()[0] or 0, 1)
    rows = rows.withColumn("vector", F.expr(f"transform(concat(vector, array_repeat(0D, {width} - size(vector))), x -> floor({scale} * x))"))
    rows = rows.withColumn("length", F.expr("aggregate(vector, 0D, (s, x) -> s + double(x) * x)"))
    rows = materialize(rows.repartitionByRange(parts, "length", "id").sortWithinPartitions("length", "id"), "rows-by-length")
    anchors = materialize(rows.where("is_anchor").select(F.monotonically_increasing_id().alias("anchor"), "id", "label", "vector"), "anchors")
    files = max(1, -(-anchors.count() * width * 8 // ANCHOR_BYTES))
    everything = anchors.withColumns({"lows": F.array(F.lit(_LEAST)), "highs": F.array(F.lit(_MOST))})
    close = _best(rows, everything, True, positives, files, "positives").where("score >= 0")
    low, high = percent
    ranges = close.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("rank", "id", "score"))).alias("close")).select(
        "anchor", F.expr(f"transform(close, x -> bigint(ceil({low} * cast(x.score as decimal(19, 0)) / 100)))").alias("lows"),
        F.expr(f"transform(close, x -> bigint(floor({high} * cast(x.score as decimal(19, 0)) / 100)))").alias("highs"),
    )
    found = _best(rows, anchors.join(ranges, "anchor"), False, negatives, files, "negatives")
    close = close.select("anchor", (F.col("rank") - 1).alias("number"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(close, ["anchor", "number"]).join(anchors.select("anchor", F.col("id").alias("anchor_id")), "anchor").select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
