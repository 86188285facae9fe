"""Order-grain rollups of the Silver child tables.

Each rolls a child table up to one row per order id before any join, so joining
them to the order header never fans out. The aggregations are partial (map-side)
first, and their output is hash-partitioned by order_id, which the header join reuses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _sum_if(cond, value) -> F.Column:
    return F.coalesce(F.sum(F.when(cond, value)), F.lit(0))


def sorted_distinct_join(c: str) -> F.Column:
    """Distinct non-NULL values sorted by code point and joined with ', ' ('' if none)."""
    return F.array_join(F.array_sort(F.collect_set(c)), ", ")


def order_item_rollup(stg_order_items: DataFrame) -> DataFrame:
    """Per order: line count, units, totals, discount, margin, distinct products."""
    return stg_order_items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_item_count"),
        F.sum("quantity").cast("bigint").alias("total_units"),
        F.sum("line_total").cast("decimal(38,2)").alias("items_total"),
        F.sum("discount").cast("decimal(38,2)").alias("total_discount"),
        F.sum("item_margin").cast("decimal(38,2)").alias("total_item_margin"),
        F.countDistinct("product_id").alias("unique_products"),
        F.avg("discount_pct").alias("avg_discount_pct"),
        F.count_if(F.col("is_discounted")).alias("discounted_line_items"),
    )


def order_payment_rollup(stg_payments: DataFrame) -> DataFrame:
    """Per order: attempts, amounts paid, refunded and failed, methods and groups used."""
    amount = F.col("amount")
    status = F.col("status")
    return stg_payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payment_count"),
        _sum_if(status == "COMPLETED", amount).cast("decimal(38,2)").alias("amount_paid"),
        _sum_if(status == "REFUNDED", amount).cast("decimal(38,2)").alias("amount_refunded"),
        _sum_if(status == "FAILED", amount).cast("decimal(38,2)").alias("amount_failed"),
        sorted_distinct_join("payment_method").alias("payment_methods"),
        sorted_distinct_join("payment_method_group").alias("payment_method_groups"),
    )


# Speed classes from fastest to slowest, for the severity ordering of the slowest speed.
SPEED_SEVERITY = ["SAME_DAY", "FAST", "STANDARD", "SLOW", "PENDING"]


def order_shipment_rollup(stg_shipments: DataFrame, by_severity: bool = False) -> DataFrame:
    """Per order: first ship, last delivery, greatest status and speed, mean days, delay.

    The slowest speed is the greatest class name in code-point order (so STANDARD beats
    SLOW); with ``by_severity`` it is the slowest class in SPEED_SEVERITY order instead.
    """
    if by_severity:
        rank = F.array_position(F.array(*[F.lit(s) for s in SPEED_SEVERITY]), F.col("shipping_speed"))
        slowest = F.max(F.when(rank > 0, F.struct(rank.alias("r"), F.col("shipping_speed").alias("s"))))["s"]
    else:
        slowest = F.max("shipping_speed")
    return stg_shipments.groupBy("order_id").agg(
        F.min("ship_date").alias("first_ship_date"),
        F.max("delivery_date").alias("last_delivery_date"),
        F.max("status").alias("shipment_status"),
        F.avg("delivery_days").cast("double").alias("avg_delivery_days"),
        F.coalesce(F.bool_or("is_delayed"), F.lit(False)).alias("has_delayed_shipment"),
        slowest.alias("slowest_shipping_speed"),
    )
