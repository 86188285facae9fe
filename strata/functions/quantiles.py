"""Exact order statistics of a column without a global sort.

Spark's exact ``percentile`` merges every value into one buffer, and a global
``row_number`` runs in one partition. Instead, values are first counted per distinct
value (a partial aggregate, so a value repeated in a third of all rows costs one row
per task). When the distinct values are few enough, one ordered running sum over them
finds every requested position. Otherwise the candidates are narrowed by histogram:
approximate quantiles split the distinct values into buckets, exact per-bucket counts
locate the bucket holding the position, and the search repeats inside it. Only bucket
totals and the answers reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Most distinct values searched with a single ordered running sum.
DIRECT_LIMIT = 1_000_000
# Buckets per narrowing pass.
BUCKETS = 64


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Distinct non-NULL values of ``col`` as ``v`` with their row counts ``c``."""
    return df.select(F.col(col).alias("v")).where(F.col("v").isNotNull()).groupBy("v").agg(
        F.count(F.lit(1)).alias("c")
    )


def _direct(vc: DataFrame, positions: list[int]) -> dict[int, object]:
    """Positions found by one running sum over a bounded set of distinct values."""
    w = Window.orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = vc.withColumn("cum", F.sum("c").over(w))
    aggs = [F.min(F.when(F.col("cum") > p, F.col("v"))).alias(f"p{i}") for i, p in enumerate(positions)]
    row = cum.agg(*aggs).first()
    return {p: row[f"p{i}"] for i, p in enumerate(positions)}


def _locate(vc: DataFrame, pos: int) -> object:
    """The value at zero-based ``pos`` among the rows counted in ``vc`` (v, c).

    Values are dealt into ranges until the one that holds the position is small. Values
    are distinct, so every pass narrows the range, whatever their spread.
    """
    while vc.count() > DIRECT_LIMIT:
        ranges = (
            vc.repartitionByRange(BUCKETS, "v").groupBy(F.spark_partition_id().alias("part"))
            .agg(F.sum("c").alias("rows"), F.min("v").alias("lo"), F.max("v").alias("hi")).collect()
        )
        for r in sorted(ranges, key=lambda r: r["lo"]):
            if pos < r["rows"]:
                break
            pos -= r["rows"]
        if r["lo"] == r["hi"]:
            return r["lo"]
        vc = vc.where(F.col("v").between(F.lit(r["lo"]), F.lit(r["hi"])))
    return _direct(vc, [pos])[pos]


def order_statistics(df: DataFrame, col: str, positions) -> tuple[int, dict[int, object]]:
    """(n, {position: value}) for zero-based positions in the ascending sorted non-NULL
    values of ``col``, repeats included. ``positions`` is a list, or a function of n
    returning one. Positions outside [0, n) map to None."""
    vc = value_counts(df, col).cache()
    try:
        totals = vc.agg(F.count(F.lit(1)).alias("nd"), F.sum("c").alias("n")).first()
        n = int(totals["n"] or 0)
        nd = int(totals["nd"] or 0)
        if callable(positions):
            positions = positions(n)
        wanted = sorted({p for p in positions if 0 <= p < n})
        found: dict[int, object] = {}
        if wanted:
            if nd <= DIRECT_LIMIT:
                found = _direct(vc, wanted)
            else:
                found = {p: _locate(vc, p) for p in wanted}
        return n, {p: found.get(p) for p in positions}
    finally:
        vc.unpersist()


def multi_order_statistics(
    df: DataFrame, columns: dict[str, str], positions, value_type: str = "decimal(38,2)"
) -> dict[str, tuple[int, dict[int, object]]]:
    """``order_statistics`` for several columns in one pass over ``df``.

    Values are stacked as (metric, v) in ``value_type`` (which must hold every column
    exactly), counted per distinct value once, and the positions of every metric whose
    distinct values are few enough are found by one running sum partitioned by metric.
    Other metrics fall back to the narrowing search. ``positions`` maps n to a list.
    """
    pairs = [F.struct(F.lit(m).alias("m"), F.col(c).cast(value_type).alias("v")) for m, c in columns.items()]
    long = df.select(F.explode(F.array(*pairs)).alias("p")).select("p.m", "p.v").where(F.col("v").isNotNull())
    vc = long.groupBy("m", "v").agg(F.count(F.lit(1)).alias("c")).cache()
    try:
        stats = {r["m"]: (int(r["n"]), int(r["nd"])) for r in vc.groupBy("m").agg(
            F.sum("c").alias("n"), F.count(F.lit(1)).alias("nd")
        ).collect()}
        out: dict[str, tuple[int, dict[int, object]]] = {}
        direct: dict[str, list[int]] = {}
        for m in columns:
            n, nd = stats.get(m, (0, 0))
            wanted = sorted({p for p in positions(n) if 0 <= p < n})
            out[m] = (n, {p: None for p in positions(n)})
            if not wanted:
                continue
            if nd <= DIRECT_LIMIT:
                direct[m] = wanted
            else:
                single = vc.where(F.col("m") == m).select("v", "c")
                out[m][1].update({p: _locate(single, p) for p in wanted})
        if direct:
            w = Window.partitionBy("m").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
            cum = vc.where(F.col("m").isin(list(direct))).withColumn("cum", F.sum("c").over(w))
            aggs = [
                F.min(F.when((F.col("m") == m) & (F.col("cum") > p), F.col("v"))).alias(f"{i}_{j}")
                for i, (m, ps) in enumerate(direct.items())
                for j, p in enumerate(ps)
            ]
            row = cum.agg(*aggs).first()
            for i, (m, ps) in enumerate(direct.items()):
                for j, p in enumerate(ps):
                    out[m][1][p] = row[f"{i}_{j}"]
        return out
    finally:
        vc.unpersist()
