"""Anomaly rules over Silver and the anomaly log they feed.

Three rules flag records: order totals outside the interquartile fences, order lines
discounted by more than half, and long-standing customers gone quiet. Each rule yields
(table_name, record_id, anomaly_type, details); ``anomaly_flags`` stamps them with a
run-stable id and a detection time.
"""

from __future__ import annotations

from datetime import date
from decimal import ROUND_HALF_EVEN, Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import int_text, ntz_lit, order_statistics
from strata.functions.copies import expand_counts

FLAG_COLUMNS = ["table_name", "record_id", "anomaly_type", "details"]
LOG_COLUMNS = ["anomaly_id", *FLAG_COLUMNS, "detected_at"]
ANOMALY_TYPES = ["AMOUNT_OUTLIER", "HIGH_DISCOUNT", "DORMANT_CUSTOMER"]


def _empty_flags(df: DataFrame) -> DataFrame:
    return df.sparkSession.createDataFrame([], "table_name string, record_id string, anomaly_type string, details string")


def iqr_fences(stg_orders: DataFrame, k: float = 1.5) -> tuple[int, Decimal | None, Decimal | None]:
    """(n, lo, hi): exact interpolated quartiles of total_amount and the fences around them."""
    probs = (Decimal("0.25"), Decimal("0.75"))

    def picks_for(n: int) -> dict:
        return {p: (int((n - 1) * p), (n - 1) * p - int((n - 1) * p)) for p in probs}

    def positions(n: int) -> list[int]:
        return sorted({x for b, _ in picks_for(n).values() for x in (b, min(b + 1, n - 1))})

    n, vals = order_statistics(stg_orders, "total_amount", positions)
    if n == 0:
        return 0, None, None
    picks = picks_for(n)
    quartiles = []
    for p in probs:
        base, frac = picks[p]
        lo_v = Decimal(vals[base])
        hi_v = Decimal(vals[min(base + 1, n - 1)])
        quartiles.append(lo_v + (hi_v - lo_v) * frac)
    q1, q3 = quartiles
    iqr = q3 - q1
    kk = Decimal(str(k))
    return n, q1 - kk * iqr, q3 + kk * iqr


def _money_text(x: Decimal) -> str:
    return str(x.quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN))


def amount_outliers(stg_orders: DataFrame, k: float = 1.5) -> DataFrame:
    """Orders whose total lies strictly outside [q1 - k*iqr, q3 + k*iqr]."""
    n, lo, hi = iqr_fences(stg_orders, k)
    if n == 0:
        return _empty_flags(stg_orders)
    amount = F.col("total_amount")
    bounds = f" outside IQR bounds [${_money_text(lo)}, ${_money_text(hi)}]"
    return stg_orders.where((amount < F.lit(lo)) | (amount > F.lit(hi))).select(
        F.lit("STG_ORDERS").alias("table_name"),
        int_text("order_id").alias("record_id"),
        F.lit("AMOUNT_OUTLIER").alias("anomaly_type"),
        F.concat(F.lit("Amount $"), amount.cast("decimal(38,2)").cast("string"), F.lit(bounds)).alias("details"),
    )


def high_discounts(stg_order_items: DataFrame, threshold: float = 50.0) -> DataFrame:
    """Order lines whose discount percentage exceeds the threshold (50 by default)."""
    pct = F.col("discount_pct")
    limit = f"{threshold:g}"
    return stg_order_items.where(pct > threshold).select(
        F.lit("STG_ORDER_ITEMS").alias("table_name"),
        int_text("order_item_id").alias("record_id"),
        F.lit("HIGH_DISCOUNT").alias("anomaly_type"),
        F.concat(
            F.lit("Discount "),
            pct.cast("decimal(38,2)").cast("string"),
            F.lit(f"% exceeds {limit}% threshold (order_item_id="),
            int_text("order_item_id"),
            F.lit(")"),
        ).alias("details"),
    )


def dormant_customers(
    stg_customers: DataFrame, stg_orders: DataFrame, as_of: date, tenure_days: int = 365, quiet_days: int = 90
) -> DataFrame:
    """Customers older than a year with no dated order in the last 90 days."""
    last = stg_orders.groupBy("customer_id").agg(F.max("order_date").alias("last_order"))
    j = stg_customers.where(F.col("customer_tenure_days") > tenure_days).join(last, "customer_id", "left")
    quiet = F.col("last_order").isNull() | (F.datediff(F.lit(as_of), F.col("last_order")) > quiet_days)
    return j.where(quiet).select(
        F.lit("STG_CUSTOMERS").alias("table_name"),
        int_text("customer_id").alias("record_id"),
        F.lit("DORMANT_CUSTOMER").alias("anomaly_type"),
        F.lit(f"Tenure >{tenure_days} days with no orders in last {quiet_days} days").alias("details"),
    )


def anomaly_rows(silver: dict[str, DataFrame], as_of: date) -> DataFrame:
    """The union of the three rules over the Silver tables."""
    return (
        amount_outliers(silver["stg_orders"])
        .unionByName(high_discounts(silver["stg_order_items"]))
        .unionByName(dormant_customers(silver["stg_customers"], silver["stg_orders"], as_of))
    )


def stamp_flags(flags: DataFrame, run_id: str, detected_at) -> DataFrame:
    """Add a run-stable id and the detection time to flag rows.

    Identical flags (a repeated customer row) are counted, then expanded back with a
    copy number 0..n-1 in bounded chunks; the id hashes the run, the flag and that
    number, so a retried run yields the same ids and no group lands in one task.
    """
    counted = flags.groupBy(*FLAG_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    numbered = expand_counts(counted, "_n", "_k")
    key = F.concat_ws("|", F.lit(run_id), *[F.coalesce(F.col(c), F.lit("")) for c in FLAG_COLUMNS], F.col("_k").cast("string"))
    return numbered.select(
        F.sha2(key, 256).alias("anomaly_id"), *FLAG_COLUMNS, ntz_lit(detected_at).alias("detected_at")
    )


def anomaly_summary(log: DataFrame) -> DataFrame:
    """Flags per type and table, with the log's total, dormant and outlier counts on each row."""
    totals = log.agg(
        F.count(F.lit(1)).alias("total_flags"),
        F.count_if(F.col("anomaly_type") == "DORMANT_CUSTOMER").alias("dormant_flags"),
        F.count_if(F.col("anomaly_type") == "AMOUNT_OUTLIER").alias("outlier_flags"),
    )
    groups = log.groupBy("anomaly_type", "table_name").agg(F.count(F.lit(1)).alias("flag_count"))
    return groups.crossJoin(totals).select(
        "anomaly_type", "table_name", "flag_count", "total_flags", "dormant_flags", "outlier_flags"
    )


def anomaly_timeline(log: DataFrame) -> DataFrame:
    """Flags per detection date and type."""
    return log.groupBy(F.to_date("detected_at").alias("detected_date"), "anomaly_type").agg(
        F.count(F.lit(1)).alias("flag_count")
    )


def anomaly_details(log: DataFrame, types: list[str] | None = None, k: int = 500) -> DataFrame:
    """The newest k flags of the chosen types (a top-k report)."""
    chosen = log.where(F.col("anomaly_type").isin(types or ANOMALY_TYPES))
    return chosen.orderBy(
        F.col("detected_at").desc(), "anomaly_type", "table_name", "record_id", "details"
    ).limit(k).select("record_id", "anomaly_type", "table_name", "details", "detected_at")
