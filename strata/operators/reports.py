"""Business reports over the Gold tables, each one lazy DataFrame.

Reports that roll up an earlier summary keep its unweighted means of means on
purpose: each group weighs the same regardless of size. Ordered reports sort with an
explicit tie-break so their output is deterministic; top-k reports are planned as a
bounded ``TakeOrderedAndProject``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import div_round, mean_of


def _count() -> F.Column:
    return F.count(F.lit(1))


def kpi_totals(dim_customers: DataFrame, dim_products: DataFrame, fact_sales: DataFrame) -> DataFrame:
    """Customers, products, orders, revenue, mean order value and units."""
    c = dim_customers.agg(_count().alias("total_customers"))
    p = dim_products.agg(_count().alias("total_products"))
    s = fact_sales.agg(
        _count().alias("total_orders"),
        F.sum("order_total").cast("decimal(38,2)").alias("total_revenue"),
        mean_of(F.sum("order_total"), F.count("order_total")).alias("avg_order_value"),
        F.sum("total_units").cast("bigint").alias("total_units_sold"),
    )
    return c.crossJoin(p).crossJoin(s)


def daily_sales(fact_sales: DataFrame) -> DataFrame:
    """Per order date: orders, customers, gross and cash-net revenue, status revenue,
    channel orders, units and discount."""
    total = F.col("order_total")
    st = F.col("order_status")
    ch = F.col("channel")

    def rev(s: str):
        return F.coalesce(F.sum(F.when(st == s, total)), F.lit(0)).cast("decimal(38,2)")

    return fact_sales.groupBy(F.col("order_date").alias("revenue_date")).agg(
        _count().alias("total_orders"),
        F.countDistinct("customer_id").alias("unique_customers"),
        F.sum(total).cast("decimal(38,2)").alias("gross_revenue"),
        F.sum("net_revenue").cast("decimal(38,2)").alias("net_revenue"),
        mean_of(F.sum(total), F.count(total)).alias("avg_order_value"),
        rev("COMPLETED").alias("completed_revenue"),
        rev("CANCELLED").alias("cancelled_revenue"),
        rev("RETURNED").alias("returned_revenue"),
        F.count_if(ch == "web").alias("web_orders"),
        F.count_if(ch == "mobile").alias("mobile_orders"),
        F.count_if(ch == "in-store").alias("instore_orders"),
        F.count_if(ch == "phone").alias("phone_orders"),
        F.sum("total_units").cast("bigint").alias("total_units_sold"),
        F.sum("total_discount").cast("decimal(38,2)").alias("total_discount"),
    )


def revenue_kpis(fact_daily_revenue: DataFrame) -> DataFrame:
    """Total revenue and orders, summed daily customers, and revenue per order."""
    agg = fact_daily_revenue.agg(
        F.sum("gross_revenue").cast("decimal(38,2)").alias("total_revenue"),
        F.sum("total_orders").cast("bigint").alias("total_orders"),
        F.sum("unique_customers").cast("bigint").alias("customer_days"),
    )
    return agg.select(
        "total_revenue",
        "total_orders",
        "customer_days",
        F.when(
            F.col("total_orders") > 0,
            F.round(F.col("total_revenue").cast("decimal(20,4)") / F.col("total_orders").cast("decimal(20,4)"), 2),
        )
        .cast("decimal(38,2)")
        .alias("avg_order_value"),
    )


def daily_revenue_trend(fact_daily_revenue: DataFrame) -> DataFrame:
    """Gross revenue per day in date order, the NULL date last."""
    return fact_daily_revenue.select("revenue_date", "gross_revenue").orderBy(F.col("revenue_date").asc_nulls_last())


def monthly_status_revenue(stg_orders: DataFrame, statuses: list[str] | None = None) -> DataFrame:
    """Revenue per calendar month and cleaned status.

    With ``statuses``, only those statuses are reported, and every month that has
    orders gets a row for each of them, zero-filled.
    """
    month = F.trunc("order_date", "month").alias("month")
    if statuses is None:
        return stg_orders.groupBy(month, "status").agg(F.sum("total_amount").cast("decimal(38,2)").alias("revenue"))
    sums = [
        F.coalesce(F.sum(F.when(F.col("status") == s, F.col("total_amount"))), F.lit(0)).cast("decimal(38,2)").alias(s)
        for s in statuses
    ]
    wide = stg_orders.groupBy(month).agg(*sums)
    return wide.unpivot("month", statuses, "status", "revenue")


# The four sales channels reported when the channel mix is fixed.
CHANNELS = ["web", "mobile", "in-store", "phone"]


def channel_mix(stg_orders: DataFrame, fixed: bool = False) -> DataFrame:
    """Orders per observed channel value, or per each of the four channels (zero-filled)."""
    if not fixed:
        return stg_orders.groupBy("channel").agg(_count().alias("order_count"))
    wide = stg_orders.agg(*[F.count_if(F.col("channel") == c).alias(c) for c in CHANNELS])
    return wide.unpivot([], CHANNELS, "channel", "order_count")


def orders_vs_customers(fact_daily_revenue: DataFrame) -> DataFrame:
    """Daily order and customer counts in long form."""
    return fact_daily_revenue.select(
        "revenue_date",
        F.inline(
            F.array(
                F.struct(F.lit("TOTAL_ORDERS").alias("metric"), F.col("total_orders").alias("value")),
                F.struct(F.lit("UNIQUE_CUSTOMERS").alias("metric"), F.col("unique_customers").alias("value")),
            )
        ),
    )


def customer_kpis(dim_customers: DataFrame) -> DataFrame:
    """Customers, mean lifetime spend and mean order value (non-buyers included)."""
    return dim_customers.agg(
        _count().alias("total_customers"),
        div_round(F.sum("lifetime_spend"), F.count("lifetime_spend"), 2).alias("avg_lifetime_spend"),
        F.round(F.avg("avg_order_value"), 2).alias("avg_order_value"),
    )


def segment_tier_summary(dim_customers: DataFrame) -> DataFrame:
    """Customers, orders, spend and means per segment and loyalty tier."""
    g = dim_customers.groupBy("segment", "loyalty_tier").agg(
        _count().alias("customer_count"),
        F.sum("total_orders").cast("bigint").alias("total_orders"),
        F.sum("lifetime_spend").cast("decimal(38,2)").alias("total_spend"),
        F.avg("avg_order_value").alias("avg_aov"),
        F.avg("cancellation_rate").alias("avg_cancel_rate"),
    )
    return g.select(
        "*",
        div_round("total_spend", "customer_count", 2).alias("avg_spend"),
        div_round("total_orders", "customer_count", 1).alias("avg_orders"),
    )


def segment_spend(dim_customers: DataFrame) -> DataFrame:
    """Spend and customers per segment, largest spend first."""
    return (
        dim_customers.groupBy("segment")
        .agg(F.sum("lifetime_spend").cast("decimal(38,2)").alias("total_spend"), _count().alias("customer_count"))
        .orderBy(F.col("total_spend").desc(), F.col("segment").asc_nulls_last())
    )


def loyalty_distribution(dim_customers: DataFrame) -> DataFrame:
    """Customers per loyalty tier."""
    return dim_customers.groupBy("loyalty_tier").agg(_count().alias("customer_count"))


def segment_detail(summary: DataFrame) -> DataFrame:
    """Segment-and-tier summary rolled up to segments, with unweighted means of tier means."""
    return summary.groupBy("segment").agg(
        F.sum("customer_count").cast("bigint").alias("customer_count"),
        F.sum("total_orders").cast("bigint").alias("total_orders"),
        F.sum("total_spend").cast("decimal(38,2)").alias("total_spend"),
        F.avg("avg_aov").alias("avg_aov"),
        F.avg("avg_cancel_rate").alias("avg_cancel_rate"),
    )


def product_kpis(dim_products: DataFrame) -> DataFrame:
    """Products, mean list price and low-stock products."""
    return dim_products.agg(
        _count().alias("total_products"),
        F.when(
            F.count("unit_price") > 0,
            F.round(F.sum("unit_price").cast("decimal(20,4)") / F.count("unit_price").cast("decimal(20,4)"), 2),
        )
        .cast("decimal(38,2)")
        .alias("avg_price"),
        F.count_if("is_low_stock").alias("low_stock_count"),
    )


def top_products(dim_products: DataFrame, k: int = 15) -> DataFrame:
    """The k products with the highest revenue (a top-k report)."""
    order = [F.col("total_revenue").desc(), "product_id", "unit_price", "stock_quantity"]
    cols = [
        "product_id", "product_name", "category", "brand", "price_tier", "sales_tier", "total_revenue",
        "total_units_sold", "orders_with_product", "margin_pct", "profit_margin", "stock_quantity",
        "is_low_stock", "days_of_stock_remaining",
    ]
    top = dim_products.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *cols)


def category_revenue(dim_products: DataFrame) -> DataFrame:
    """Revenue per category, largest first."""
    return (
        dim_products.groupBy("category")
        .agg(F.sum("total_revenue").cast("decimal(38,2)").alias("revenue"))
        .orderBy(F.col("revenue").desc(), F.col("category").asc_nulls_last())
    )


def low_stock(dim_products: DataFrame, below: int = 10) -> DataFrame:
    """Products with stock under the threshold, lowest stock first."""
    return (
        dim_products.where(F.col("stock_quantity") < below)
        .select("product_id", "product_name", "category", "brand", "stock_quantity", "total_units_sold")
        .orderBy("stock_quantity", "product_id")
    )


def shipment_summary(fact_shipment_performance: DataFrame) -> DataFrame:
    """Shipments and timing per carrier, status and speed class."""
    return fact_shipment_performance.groupBy("carrier", "shipment_status", "shipping_speed").agg(
        _count().alias("shipment_count"),
        F.avg("delivery_days").alias("avg_delivery_days"),
        F.avg("days_order_to_ship").alias("avg_days_to_ship"),
        F.count_if("is_delayed").alias("delayed_count"),
        F.count_if("is_delivered").alias("delivered_count"),
    )


def carrier_performance(summary: DataFrame) -> DataFrame:
    """Shipment summary rolled up to carriers with an on-time percentage (can be negative)."""
    g = summary.groupBy("carrier").agg(
        F.sum("shipment_count").cast("bigint").alias("shipment_count"),
        F.sum("delivered_count").cast("bigint").alias("delivered_count"),
        F.sum("delayed_count").cast("bigint").alias("delayed_count"),
        F.avg("avg_delivery_days").alias("avg_delivery_days"),
    )
    return g.select(
        "*",
        (
            (F.col("delivered_count") - F.col("delayed_count")).cast("double")
            / F.greatest(F.col("delivered_count"), F.lit(1)).cast("double")
            * 100
        ).alias("on_time_pct"),
    )


def speed_distribution(fact_shipment_performance: DataFrame) -> DataFrame:
    """Shipments per speed class."""
    return fact_shipment_performance.groupBy("shipping_speed").agg(_count().alias("shipment_count"))


def operations_kpis(stg_shipments: DataFrame, fact_payment_summary: DataFrame) -> DataFrame:
    """Delivered shipments, on-time rate, mean delivery days and mean payment success."""
    s = stg_shipments.where(F.col("delivery_date").isNotNull()).agg(
        _count().alias("total_shipments"),
        F.count_if(F.col("is_delivered") & ~F.col("is_delayed")).alias("_on_time"),
        F.sum("delivery_days").alias("_days"),
        F.count("delivery_days").alias("_n_days"),
    )
    p = fact_payment_summary.agg(F.avg("payment_success_rate").alias("_success"))
    return s.crossJoin(p).select(
        "total_shipments",
        div_round(F.col("_on_time") * 100, "total_shipments", 1).alias("on_time_rate"),
        div_round("_days", "_n_days", 1).alias("avg_delivery_days"),
        F.round("_success", 1).alias("success_rate"),
    )


def payment_outcomes(fact_payment_summary: DataFrame) -> DataFrame:
    """Orders and payment sums per outcome, with mean success rate."""
    g = fact_payment_summary.groupBy("payment_outcome").agg(
        _count().alias("order_count"),
        F.sum("total_amount_completed").cast("decimal(38,2)").alias("total_completed"),
        F.sum("total_amount_refunded").cast("decimal(38,2)").alias("total_refunded"),
        F.sum("total_amount_failed").cast("decimal(38,2)").alias("total_failed"),
        F.avg("payment_success_rate").alias("avg_success_rate"),
    )
    return g.select("*", div_round("total_completed", "order_count", 2).alias("avg_completed"))


def payment_health(outcomes: DataFrame) -> DataFrame:
    """Grand totals over outcomes and the unweighted mean of their success rates."""
    return outcomes.agg(
        F.sum("order_count").cast("bigint").alias("order_count"),
        F.sum("total_completed").cast("decimal(38,2)").alias("total_completed"),
        F.sum("total_refunded").cast("decimal(38,2)").alias("total_refunded"),
        F.sum("total_failed").cast("decimal(38,2)").alias("total_failed"),
        F.avg("avg_success_rate").alias("avg_success_rate"),
    )


def layer_row_counts(history: DataFrame, latest_only: bool = True) -> DataFrame:
    """Row counts by layer and table from the newest run of the run history (or all runs)."""
    rows = history
    if latest_only:
        newest = history.agg(F.max(F.struct("run_timestamp", "run_id")).alias("m")).select(
            F.col("m.run_id").alias("_run")
        )
        rows = history.join(F.broadcast(newest), history["run_id"] == newest["_run"], "left_semi")
    return rows.select("layer", "table_name", "row_count", "run_timestamp").orderBy("layer", "table_name", "run_timestamp")


def customer_retention(stg_orders: DataFrame) -> DataFrame:
    """Monthly cohorts of customers by first order: how many order again in later months, and what they spend."""
    month = F.trunc("order_date", "month").alias("month")
    orders = stg_orders.where("order_date is not null").select("customer_id", "order_id", month, "total_amount")
    cohorts = orders.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    size = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_customers"))
    month_no = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    active = orders.join(cohorts, "customer_id").groupBy("cohort_month", month_no.cast("int").alias("month_no")).agg(
        F.count_distinct("customer_id").alias("active_customers"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("total_amount").cast("decimal(38,2)").alias("revenue"),
    )
    return active.join(size, "cohort_month").select(
        "cohort_month", "month_no", "cohort_customers", "active_customers",
        div_round(F.col("active_customers") * 100, F.col("cohort_customers"), 2).alias("retention_pct"),
        "orders", "revenue",
    )
