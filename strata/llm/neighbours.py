"""Approximate nearest neighbours by inner product, from low-dimensional stable projections.

Vectors are projected on a few random Gaussian directions, and each block of rows keeps a
kd-tree over its projections. A query walks the tree's leaves by rising projected distance
and verifies their original vectors. Projected squared distances over true ones follow a
chi-square law; the walk ends when a nearer neighbour in the leaves left would be too unlikely.

Inner products become distances by one more coordinate that gives all vectors the length of
the longest.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.scratch import materialize

DIRECTIONS = 8
LEAF_ROWS = 64
#: Rows of a block, and queries of a group, on average: what one task holds at once.
BLOCK_ROWS = 16_384
GROUP_QUERIES = 1_024


def chi_square_quantile(p: float, degrees: int = DIRECTIONS) -> float:
    """Where the chi-square distribution with an even number of degrees reaches ``p``."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        x = (low + high) / 2
        reached = 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(degrees // 2))
        low, high = (x, high) if reached < p else (low, x)
    return low


def kd_leaves(points: np.ndarray, leaf: int = LEAF_ROWS) -> list[np.ndarray]:
    """Row numbers by leaf: halves along the widest side until a leaf is small enough."""
    todo, leaves = [np.arange(len(points))], []
    while todo:
        rows = todo.pop()
        if len(rows) <= leaf:
            leaves.append(rows)
        else:
            side = int(np.ptp(points[rows], axis=0).argmax())
            order = np.argpartition(points[rows, side], len(rows) // 2)
            todo += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]]
    return leaves


def search_block(
    queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, longest: float, k: int, sureness: float
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query, the ids and inner products of its nearest rows in one block, itself left out."""
    directions = np.random.default_rng(7).standard_normal((vectors.shape[1] + 1, DIRECTIONS))
    rest = np.sqrt(np.maximum(1 - (vectors**2).sum(axis=1) / longest**2, 0))
    points = np.hstack([vectors / longest, rest[:, None]]) @ directions
    leaves = kd_leaves(points)
    low = np.array([points[x].min(axis=0) for x in leaves])
    high = np.array([points[x].max(axis=0) for x in leaves])
    lengths = np.sqrt((queries**2).sum(axis=1))
    asked = (queries / lengths[:, None]) @ directions[:-1]
    limit = chi_square_quantile(sureness)
    for q in range(len(queries)):
        near = (np.maximum(np.maximum(low - asked[q], asked[q] - high), 0) ** 2).sum(axis=1)
        order = np.argsort(near, kind="stable")
        found_ids, found = np.zeros(0, dtype=np.int64), np.zeros(0)
        at, step = 0, 4
        while at < len(order):
            if len(found) == k:
                # Squared distance to the k-th neighbour so far, between vectors of length 1.
                worst = max(2 - 2 * found[-1] / (lengths[q] * longest), 0)
                if near[order[at]] > limit * worst:
                    break
            rows = np.concatenate([leaves[i] for i in order[at : at + step]])
            rows = rows[ids[rows] != query_ids[q]]
            found_ids = np.concatenate([found_ids, ids[rows]])
            found = np.concatenate([found, (vectors[rows] * queries[q]).sum(axis=1)])
            best = np.lexsort((found_ids, -found))[:k]
            found_ids, found = found_ids[best], found[best]
            at, step = at + step, step * 2
        yield int(query_ids[q]), found_ids, found


def _packed(rows: DataFrame, parts: int, key: str) -> DataFrame:
    """``parts`` groups of rows by a hash of their id, each as one row of plain arrays."""

    def pack(table: pa.Table) -> pa.Table:
        vectors = table.column("vector").combine_chunks()
        return pa.table({
            key: table.column(key).slice(0, 1), "ids": pa.array([table.column("id").to_numpy().astype("<i8").tobytes()], pa.binary()),
            "vectors": pa.array([vectors.flatten().to_numpy(zero_copy_only=False).astype("<f8").tobytes()], pa.binary()),
        })

    salted = rows.withColumn(key, F.expr(f"pmod(xxhash64(id), {parts})"))
    return salted.groupBy(key).applyInArrow(pack, f"{key} bigint, ids binary, vectors binary")


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, sureness: float = 0.95,
    id_column: str = "vec_id", vector_column: str = "embedding",
) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product with each row of ``queries``.

    Returns query_id, rank (from 1), vec_id and score, ties by the smaller id; a row with the
    query's own id is no neighbour. Fewer rows than ``k`` give as many as there are. Rows
    without an id and vectors that are null, empty, zero, or hold a null or non-finite
    component take no part, nor do those of another length than the most common one.
    Repeated rows count once each. ``sureness`` is the chi-square level at which a search ends.
    """
    spark = vectors.sparkSession

    def usable(df: DataFrame) -> DataFrame:
        rows = df.select(F.col(id_column).cast("bigint").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
        good = "forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(vector, x -> x != 0)"
        return rows.where("id is not null").where(good)

    rows = usable(vectors).withColumn("size", F.size("vector"))
    shape = rows.groupBy("size").agg(
        F.count("*").alias("n"), F.max(F.expr("aggregate(vector, 0D, (s, x) -> s + x * x)")).alias("square")
    ).orderBy(F.desc("n"), "size").first()
    schema = "query_id bigint, vec_id bigint, score double"
    if shape is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    size, longest = shape["size"], math.sqrt(shape["square"])
    asked = usable(queries).where(F.size("vector") == size)
    blocks = -(-shape["n"] // BLOCK_ROWS)
    packed = _packed(rows.where(F.col("size") == size).drop("size"), blocks, "block")
    groups = materialize(_packed(asked, max(1, -(-asked.count() // GROUP_QUERIES)), "group"), "queries")
    # Each group of queries goes to each block once, as the stated query set against all rows.
    sent = groups.select(F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                query_ids, asked_for, ids, held = (batch.column(c)[row].as_py() for c in range(4))
                found = list(search_block(
                    np.frombuffer(asked_for).reshape(-1, size), np.frombuffer(query_ids, dtype="<i8"),
                    np.frombuffer(held).reshape(-1, size), np.frombuffer(ids, dtype="<i8"), longest, k, sureness,
                ))
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat([q for q, _, _ in found], [len(i) for _, i, _ in found]).astype(np.int64)),
                    pa.array(np.concatenate([i for _, i, _ in found])), pa.array(np.concatenate([s for _, _, s in found])),
                ], names=["query_id", "vec_id", "score"])

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pairs = sent.join(packed, "block").select("query_ids", "queries", "ids", "vectors").repartition(parts)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        pairs.mapInArrow(search, schema).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
