"""RFM scoring of buying customers.

Recency (days since the last order), frequency (orders) and monetary value (lifetime
spend) are each cut at exact quartile positions floor(n x p), zero-based, of the
ascending values, and scored 1-4 against those cuts (recency reversed). The cuts are
three scalars per metric found by distributed order statistics; scoring is then a
plain projection over the customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import multi_order_statistics, ntz_lit, order_statistics

QUARTILES = (0.25, 0.5, 0.75)
# (metric, dim_customers column) in output order.
RFM_METRICS = [("recency", "days_since_last_order"), ("frequency", "total_orders"), ("monetary", "lifetime_spend")]
NULL_RECENCY = 9999


def buyers(dim_customers: DataFrame) -> DataFrame:
    """Customers with at least one order, narrowed to the columns scoring reads."""
    return dim_customers.where(F.col("total_orders") > 0).select(
        "customer_id", *[col for _, col in RFM_METRICS]
    )


def quartile_cuts(df: DataFrame, col: str) -> tuple[int, list]:
    """(n, [cut1, cut2, cut3]) of a column's non-NULL values; cuts None when n is 0."""

    def positions(n: int) -> list[int]:
        return [int(n * p) for p in QUARTILES]

    n, vals = order_statistics(df, col, positions)
    if n == 0:
        return 0, [None, None, None]
    return n, [vals[int(n * p)] for p in QUARTILES]


def _typed_cut(value, col: str):
    """A cut found on the stacked decimal values, back in the column's own kind."""
    if value is None or col == "lifetime_spend":
        return value
    return int(value)


def rfm_cuts(dim_customers: DataFrame) -> dict[str, tuple[int, list]]:
    """Cuts of recency, frequency and monetary value over buying customers.

    The three metrics are stacked and counted per distinct value in one aggregation,
    and all nine positions are found in one pass, so the customer dimension is read
    once. Recency NULLs are left out of its list.
    """

    def positions(n: int) -> list[int]:
        return [int(n * p) for p in QUARTILES]

    found = multi_order_statistics(buyers(dim_customers), dict(RFM_METRICS), positions)
    out = {}
    for m, col in RFM_METRICS:
        n, vals = found[m]
        out[m] = (n, [None] * 3) if n == 0 else (n, [_typed_cut(vals[int(n * p)], col) for p in QUARTILES])
    return out


def rfm_quartile_cuts(dim_customers: DataFrame, cuts: dict | None = None) -> DataFrame:
    """One row per metric with n and its three cut values."""
    cuts = cuts or rfm_cuts(dim_customers)
    spark = dim_customers.sparkSession
    rows = [
        (m, cuts[m][0], *[None if v is None else float(v) for v in cuts[m][1]]) for m, _ in RFM_METRICS
    ]
    return spark.createDataFrame(rows, "metric string, n bigint, cut1 double, cut2 double, cut3 double")


def score(value, cuts: list, reverse: bool = False) -> F.Column:
    """1-4 against the cuts (4-1 when reversed); 2 when the metric has no values."""
    if cuts[0] is None:
        return F.lit(2)
    s = ["4", "3", "2", "1"] if reverse else ["1", "2", "3", "4"]
    return (
        F.when(value <= F.lit(cuts[0]), int(s[0]))
        .when(value <= F.lit(cuts[1]), int(s[1]))
        .when(value <= F.lit(cuts[2]), int(s[2]))
        .otherwise(int(s[3]))
    )


def rfm_segment(total) -> F.Column:
    """Segment by the sum of the three scores."""
    return (
        F.when(total >= 11, "CHAMPION")
        .when(total >= 8, "LOYAL")
        .when(total >= 5, "AT_RISK")
        .otherwise("HIBERNATING")
    )


def rfm_scores(dim_customers: DataFrame, scored_at, cuts: dict | None = None) -> DataFrame:
    """Scores and segment for each buying customer."""
    cuts = cuts or rfm_cuts(dim_customers)
    recency = F.coalesce(F.col("days_since_last_order"), F.lit(NULL_RECENCY))
    r = score(recency, cuts["recency"][1], reverse=True).cast("int")
    f = score(F.col("total_orders"), cuts["frequency"][1]).cast("int")
    m = score(F.col("lifetime_spend"), cuts["monetary"][1]).cast("int")
    return buyers(dim_customers).select(
        "customer_id",
        r.alias("recency_score"),
        f.alias("frequency_score"),
        m.alias("monetary_score"),
        rfm_segment(r + f + m).alias("rfm_segment"),
        ntz_lit(scored_at).alias("scored_at"),
    )


def rfm_segments(scores: DataFrame) -> DataFrame:
    """Customers and mean scores per segment."""
    return scores.groupBy("rfm_segment").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.avg("recency_score").alias("avg_r"),
        F.avg("frequency_score").alias("avg_f"),
        F.avg("monetary_score").alias("avg_m"),
    )
