"""Gold star schema: three dimensions and four facts built from Silver.

Children are always aggregated to the join key before they are joined, so joins
never fan out on the aggregated side. Repeated keys in Silver are kept (the gates
report them), so a repeated order or customer row repeats its Gold row too.
Count-distinct measures are computed in two aggregation levels (per order, then per
group) instead of several DISTINCT aggregates, which Spark would plan as an
``Expand`` that multiplies the input rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import days_between, div_round, mean_of, zero_if_null
from strata.operators.silver import Layer
from strata.operators.rollups import (
    order_item_rollup,
    order_payment_rollup,
    order_shipment_rollup,
    sorted_distinct_join,
)

GOLD_TABLES = [
    "dim_customers",
    "dim_products",
    "dim_dates",
    "fact_sales",
    "fact_daily_revenue",
    "fact_payment_summary",
    "fact_shipment_performance",
]

LOYALTY_TIERS = ["PLATINUM", "GOLD", "SILVER", "BRONZE"]
PAYMENT_OUTCOMES = ["CLEAN", "RECOVERED", "ALL_FAILED", "REFUNDED", "NO_PAYMENT"]


def _sum_if(cond, value) -> F.Column:
    return F.coalesce(F.sum(F.when(cond, value)), F.lit(0))


def loyalty_tier(orders, spend) -> F.Column:
    """Tier by lifetime orders and spend; the first rule met wins."""
    return (
        F.when((orders >= 10) & (spend >= 50000), "PLATINUM")
        .when((orders >= 5) & (spend >= 20000), "GOLD")
        .when((orders >= 2) & (spend >= 5000), "SILVER")
        .otherwise("BRONZE")
    )


def customer_order_stats(stg_orders: DataFrame, as_of: date) -> DataFrame:
    """Lifetime order behaviour per customer id, over orders of every status."""
    per_order = stg_orders.groupBy("customer_id", "order_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("total_amount").alias("spend"),
        F.bool_or(F.col("status") == "COMPLETED").alias("completed"),
        F.bool_or(F.col("status") == "CANCELLED").alias("cancelled"),
        F.bool_or(F.col("status") == "RETURNED").alias("returned"),
        F.count_if("is_high_value").alias("high_value"),
        F.count_if("is_weekend_order").alias("weekend"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
    )
    stats = per_order.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("spend").alias("lifetime_spend"),
        F.sum("rows").alias("order_rows"),
        F.count_if(F.coalesce("completed", F.lit(False))).alias("completed_orders"),
        F.count_if(F.coalesce("cancelled", F.lit(False))).alias("cancelled_orders"),
        F.count_if(F.coalesce("returned", F.lit(False))).alias("returned_orders"),
        F.sum("high_value").alias("high_value_order_count"),
        F.sum("weekend").alias("weekend_order_count"),
        F.min("first_date").alias("first_order_date"),
        F.max("last_date").alias("last_order_date"),
    )
    return stats.withColumn(
        "avg_order_value", mean_of("lifetime_spend", "order_rows")
    ).withColumn("days_since_last_order", F.datediff(F.lit(as_of), F.col("last_order_date")))


def preferred_channels(stg_orders: DataFrame) -> DataFrame:
    """The channel with most order rows per customer; ties go to the smallest, NULL last.

    A plain aggregate: the minimum of (-rows, channel is NULL, channel) picks the
    winner without a window, so the hot customer is combined map-side.
    """
    counts = stg_orders.groupBy("customer_id", "channel").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("customer_id").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("channel").isNull().alias("nul"), "channel")).alias("b")
    )
    return best.select("customer_id", F.col("b.channel").alias("preferred_channel"))


def customer_payment_stats(stg_orders: DataFrame, stg_payments: DataFrame) -> DataFrame:
    """Completed and refunded amounts per customer, over payments paired with orders.

    Payments are summed per order first; each order row then carries its order's sums,
    which equals summing over every (order row, payment row) pair.
    """
    per_order = stg_payments.groupBy("order_id").agg(
        _sum_if(F.col("status") == "COMPLETED", F.col("amount")).alias("paid"),
        _sum_if(F.col("status") == "REFUNDED", F.col("amount")).alias("refunded"),
    )
    return (
        stg_orders.select("order_id", "customer_id")
        .join(per_order, "order_id")
        .groupBy("customer_id")
        .agg(F.sum("paid").alias("total_paid"), F.sum("refunded").alias("total_refunded"))
    )


def dim_customers(
    stg_customers: DataFrame, stg_orders: DataFrame, stg_payments: DataFrame, as_of: date
) -> DataFrame:
    """Customer dimension: Silver customer with lifetime behaviour and a loyalty tier."""
    stats = customer_order_stats(stg_orders, as_of)
    joined = (
        stg_customers.join(stats, "customer_id", "left")
        .join(preferred_channels(stg_orders), "customer_id", "left")
        .join(customer_payment_stats(stg_orders, stg_payments), "customer_id", "left")
    )
    total = zero_if_null("total_orders", "bigint")
    spend = zero_if_null("lifetime_spend").cast("decimal(38,2)")
    cancelled = zero_if_null("cancelled_orders", "bigint")
    tenure = F.col("customer_tenure_days")
    span = F.datediff(F.col("last_order_date"), F.col("first_order_date"))
    paid = zero_if_null("total_paid").cast("decimal(38,2)")
    refunded = zero_if_null("total_refunded").cast("decimal(38,2)")
    return joined.select(
        "customer_id",
        "first_name",
        "last_name",
        "full_name",
        "email",
        "email_domain",
        "city",
        "state",
        "zip_code",
        "segment",
        F.col("created_at").alias("customer_since"),
        "customer_tenure_days",
        "is_active",
        total.alias("total_orders"),
        spend.alias("lifetime_spend"),
        zero_if_null("avg_order_value", "double").alias("avg_order_value"),
        "first_order_date",
        "last_order_date",
        F.col("days_since_last_order").cast("int").alias("days_since_last_order"),
        zero_if_null("completed_orders", "bigint").alias("completed_orders"),
        cancelled.alias("cancelled_orders"),
        zero_if_null("returned_orders", "bigint").alias("returned_orders"),
        zero_if_null("high_value_order_count", "bigint").alias("high_value_order_count"),
        zero_if_null("weekend_order_count", "bigint").alias("weekend_order_count"),
        F.when(total > 0, div_round(cancelled * 100, total, 2)).otherwise(0.0).alias("cancellation_rate"),
        F.when((total > 1) & (span > 0), div_round(span, total - 1, 1)).alias("avg_days_between_orders"),
        F.when(tenure > 0, div_round(total * 30, tenure, 2)).otherwise(0.0).alias("orders_per_month"),
        "preferred_channel",
        paid.alias("total_paid"),
        refunded.alias("total_refunded"),
        (paid - refunded).cast("decimal(38,2)").alias("net_paid"),
        loyalty_tier(total, spend).alias("loyalty_tier"),
    )


def order_day_rows(stg_orders: DataFrame) -> DataFrame:
    """Per order id: how many Silver order rows it has, how many RETURNED, and its dates."""
    return stg_orders.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.count_if(F.col("status") == "RETURNED").alias("returned_rows"),
        F.min("order_date").alias("min_date"),
        F.max("order_date").alias("max_date"),
    )


def dim_products(stg_products: DataFrame, stg_order_items: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Product dimension: Silver product with sales, margin, returns, stock cover and tier.

    Sales are (line, order row) pairs. Orders are first reduced to one row per order id
    carrying its row count, so the join is many-to-one and each line's contribution is
    weighted by that count instead of being duplicated. Orders per product are counted
    apart: beside the sums, Spark would keep all sums for each (product, order) in memory.
    """
    orders = order_day_rows(stg_orders)
    lines = stg_order_items.select(
        "order_id", "product_id", "quantity", "unit_price", "discount", "discount_pct",
        "line_total", "item_margin", "is_discounted",
    ).join(orders, "order_id")
    w = F.col("order_rows")
    sales = lines.groupBy("product_id").agg(
        F.sum(F.col("quantity") * w).alias("units"),
        F.sum(F.col("line_total") * w).alias("revenue"),
        F.sum(F.col("item_margin") * w).alias("margin"),
        F.sum(w).alias("pairs"),
        F.sum(F.col("unit_price") * w).alias("price_sum"),
        F.sum(F.col("discount") * w).alias("discount_sum"),
        F.sum(F.col("discount_pct") * w).alias("discount_pct_sum"),
        F.sum(F.when(F.col("is_discounted"), F.col("quantity") * w).otherwise(0)).alias("disc_units"),
        F.sum(F.col("line_total") * F.col("returned_rows")).alias("returned"),
        F.min("min_date").alias("first_sold_date"),
        F.max("max_date").alias("last_sold_date"),
    )
    orders_with = lines.groupBy("product_id").agg(F.countDistinct("order_id").alias("orders"))
    j = stg_products.join(sales.join(orders_with, "product_id"), "product_id", "left")
    units = zero_if_null("units", "bigint")
    revenue = zero_if_null("revenue").cast("decimal(38,2)")
    span = zero_if_null(F.datediff("last_sold_date", "first_sold_date"), "int")
    stock = F.col("stock_quantity")
    return j.select(
        "product_id",
        "product_name",
        "category",
        "subcategory",
        "brand",
        "unit_price",
        "cost_price",
        "profit_margin",
        "margin_pct",
        "price_tier",
        "stock_quantity",
        "is_low_stock",
        units.alias("total_units_sold"),
        revenue.alias("total_revenue"),
        zero_if_null("margin").cast("decimal(38,2)").alias("total_margin"),
        zero_if_null("orders", "bigint").alias("orders_with_product"),
        zero_if_null(mean_of("price_sum", "pairs"), "double").alias("avg_selling_price"),
        zero_if_null(mean_of("discount_sum", "pairs"), "double").alias("avg_discount"),
        zero_if_null(F.col("discount_pct_sum") / F.col("pairs"), "double").alias("avg_discount_pct"),
        zero_if_null("disc_units", "bigint").alias("discounted_units"),
        zero_if_null(div_round("units", "orders", 2), "double").alias("avg_units_per_order"),
        "first_sold_date",
        "last_sold_date",
        span.alias("selling_span_days"),
        zero_if_null("returned").cast("decimal(38,2)").alias("returned_revenue"),
        F.when((units > 0) & (stock > 0), div_round(units, stock, 2)).otherwise(0.0).alias("inventory_turnover"),
        F.when((units > 0) & (span > 0), div_round(stock * span, units, 0)).alias("days_of_stock_remaining"),
        F.when(revenue > 50000, "TOP_SELLER")
        .when(revenue > 10000, "STRONG")
        .when(revenue > 0, "ACTIVE")
        .otherwise("NO_SALES")
        .alias("sales_tier"),
    )


def fiscal_quarter(month) -> F.Column:
    """Fiscal quarter of a calendar month; the fiscal year starts in April."""
    return (
        F.when(month.between(4, 6), "FQ1")
        .when(month.between(7, 9), "FQ2")
        .when(month.between(10, 12), "FQ3")
        .otherwise("FQ4")
    )


def dim_dates(stg_orders: DataFrame, max_days: int | None = None) -> DataFrame:
    """Gap-free calendar from the first to the last order date.

    The bounds come from one global min/max aggregate; the days are generated by
    ``sequence`` and exploded, so no table of dates is read or collected.
    ``max_days`` keeps only the first that many days (1500 reproduces the legacy cap).
    """
    bounds = stg_orders.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi")).where(
        F.col("lo").isNotNull()
    )
    hi = F.col("hi")
    if max_days is not None:
        hi = F.least(hi, F.date_add(F.col("lo"), max_days - 1))
    days = bounds.select(F.explode(F.sequence(F.col("lo"), hi)).alias("d"))
    d = F.col("d")
    month = F.month(d)
    quarter = F.quarter(d)
    return days.select(
        d.alias("date_key"),
        d.alias("full_date"),
        (F.dayofweek(d) - 1).alias("day_of_week"),
        F.dayname(d).alias("day_name"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
        F.dayofmonth(d).alias("day_of_month"),
        F.weekofyear(d).alias("week_of_year"),
        month.alias("month_num"),
        F.monthname(d).alias("month_name"),
        quarter.alias("quarter_num"),
        F.concat(F.lit("Q"), quarter.cast("string")).alias("quarter_name"),
        F.year(d).alias("year_num"),
        fiscal_quarter(month).alias("fiscal_quarter"),
        F.trunc(d, "month").alias("first_day_of_month"),
        F.last_day(d).alias("last_day_of_month"),
    )


def orders_with_customers(stg_orders: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Silver orders with their customer's name, segment, state and activity, and whether they ordered again.

    The customer side is put together first: a single join on customer_id is one that adaptive
    execution can split when one customer has a large share of the orders.
    """
    repeat = stg_orders.groupBy("customer_id").agg((F.min("order_id") < F.max("order_id")).alias("is_repeat_customer"))
    customers = stg_customers.select(
        "customer_id",
        F.col("full_name").alias("customer_name"),
        F.col("segment").alias("customer_segment"),
        F.col("state").alias("customer_state"),
        F.col("is_active").alias("is_active_customer"),
    )
    return stg_orders.join(customers.join(repeat, "customer_id", "full"), "customer_id", "left")


def fact_sales(
    stg_orders: DataFrame,
    stg_customers: DataFrame,
    stg_order_items: DataFrame,
    stg_payments: DataFrame,
    stg_shipments: DataFrame,
    known_orders: DataFrame | None = None,
) -> DataFrame:
    """Order-grain sales fact: header, customer context and the three child rollups.

    Customers are joined to the narrow header, and the rollups after that, so the wide rows are
    not shuffled again. ``known_orders`` is ``orders_with_customers``, if at hand.
    """
    orders = orders_with_customers(stg_orders, stg_customers) if known_orders is None else known_orders
    j = (
        orders.join(order_item_rollup(stg_order_items), "order_id", "left")
        .join(order_payment_rollup(stg_payments), "order_id", "left")
        .join(order_shipment_rollup(stg_shipments), "order_id", "left")
    )
    paid = zero_if_null("amount_paid").cast("decimal(38,2)")
    refunded = zero_if_null("amount_refunded").cast("decimal(38,2)")
    net = (paid - refunded).cast("decimal(38,2)")
    d = F.col("order_date")
    return j.select(
        "order_id",
        "customer_id",
        "customer_name",
        "customer_segment",
        "customer_state",
        "is_active_customer",
        "order_date",
        F.col("status").alias("order_status"),
        "channel",
        F.col("total_amount").alias("order_total"),
        "is_high_value",
        "is_weekend_order",
        "order_day_of_week",
        zero_if_null("line_item_count", "bigint").alias("line_item_count"),
        zero_if_null("total_units", "bigint").alias("total_units"),
        zero_if_null("items_total").cast("decimal(38,2)").alias("items_total"),
        zero_if_null("total_discount").cast("decimal(38,2)").alias("total_discount"),
        zero_if_null("total_item_margin").cast("decimal(38,2)").alias("total_item_margin"),
        zero_if_null("unique_products", "bigint").alias("unique_products"),
        zero_if_null("avg_discount_pct", "double").alias("avg_discount_pct"),
        zero_if_null("discounted_line_items", "bigint").alias("discounted_line_items"),
        zero_if_null("payment_count", "bigint").alias("payment_count"),
        paid.alias("amount_paid"),
        refunded.alias("amount_refunded"),
        zero_if_null("amount_failed").cast("decimal(38,2)").alias("amount_failed"),
        "payment_methods",
        "payment_method_groups",
        net.alias("net_revenue"),
        (net > 0).alias("is_profitable"),
        "first_ship_date",
        "last_delivery_date",
        "shipment_status",
        "avg_delivery_days",
        F.coalesce("has_delayed_shipment", F.lit(False)).alias("has_delayed_shipment"),
        "slowest_shipping_speed",
        days_between(d, "first_ship_date").alias("days_to_ship"),
        days_between(d, "last_delivery_date").alias("days_to_deliver"),
        F.coalesce("is_repeat_customer", F.lit(False)).alias("is_repeat_customer"),
        F.trunc(d, "month").alias("order_month"),
        F.trunc(d, "quarter").alias("order_quarter"),
        F.year(d).alias("order_year"),
    )


def fact_daily_revenue(stg_orders: DataFrame, stg_order_items: DataFrame) -> DataFrame:
    """Daily revenue: order counts, revenue by status and channel, and item totals.

    One row per order date (NULL forms its own row). Item totals join on the date,
    so the NULL-date row has item totals of 0.
    """
    amount = F.col("total_amount")
    ch = F.col("channel")
    per_order = stg_orders.groupBy("order_date", "order_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(amount).alias("gross"),
        F.min(amount).alias("lo"),
        F.max(amount).alias("hi"),
        F.count_if("is_high_value").alias("hv"),
        F.count_if("is_weekend_order").alias("we"),
        _sum_if(F.col("status") == "COMPLETED", amount).alias("completed"),
        _sum_if(F.col("status") == "CANCELLED", amount).alias("cancelled"),
        _sum_if(F.col("status") == "RETURNED", amount).alias("returned"),
        F.bool_or(ch == "web").alias("web"),
        F.bool_or(ch == "mobile").alias("mobile"),
        F.bool_or(ch == "in-store").alias("instore"),
        F.bool_or(ch == "phone").alias("phone"),
    )
    daily = per_order.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("gross").alias("gross_revenue"),
        F.sum("rows").alias("rows"),
        F.min("lo").alias("min_order_value"),
        F.max("hi").alias("max_order_value"),
        F.sum("hv").alias("high_value_orders"),
        F.sum("we").alias("weekend_orders"),
        F.sum("completed").alias("completed_revenue"),
        F.sum("cancelled").alias("cancelled_revenue"),
        F.sum("returned").alias("returned_revenue"),
        F.count_if(F.coalesce("web", F.lit(False))).alias("web_orders"),
        F.count_if(F.coalesce("mobile", F.lit(False))).alias("mobile_orders"),
        F.count_if(F.coalesce("instore", F.lit(False))).alias("instore_orders"),
        F.count_if(F.coalesce("phone", F.lit(False))).alias("phone_orders"),
    )
    customers = stg_orders.groupBy("order_date").agg(F.countDistinct("customer_id").alias("unique_customers"))
    day_rows = stg_orders.where(F.col("order_date").isNotNull()).groupBy("order_id", "order_date").agg(
        F.count(F.lit(1)).alias("n")
    )
    n = F.col("n")
    lines = stg_order_items.select("order_id", "product_id", "quantity", "discount", "line_total", "item_margin").join(
        day_rows, "order_id"
    )
    sums = lines.groupBy("order_date").agg(
        F.sum(F.col("quantity") * n).alias("units"),
        F.sum(F.col("discount") * n).alias("disc"),
        F.sum(F.col("line_total") * n).alias("line_rev"),
        F.sum(F.col("item_margin") * n).alias("margin"),
    )
    # Counted apart: beside the sums, Spark would shuffle all sums for each (date, product).
    products = lines.groupBy("order_date").agg(F.countDistinct("product_id").alias("products"))
    items = sums.join(products, "order_date")
    j = daily.join(customers, daily["order_date"].eqNullSafe(customers["order_date"]), "left").drop(
        customers["order_date"]
    )
    j = j.join(items, "order_date", "left")
    gross = F.col("gross_revenue").cast("decimal(38,2)")
    return j.select(
        F.col("order_date").alias("revenue_date"),
        F.col("total_orders").cast("bigint").alias("total_orders"),
        F.col("unique_customers").cast("bigint").alias("unique_customers"),
        gross.alias("gross_revenue"),
        mean_of("gross_revenue", "rows").alias("avg_order_value"),
        F.col("min_order_value").cast("decimal(12,2)").alias("min_order_value"),
        F.col("max_order_value").cast("decimal(12,2)").alias("max_order_value"),
        F.col("high_value_orders").cast("bigint").alias("high_value_orders"),
        F.col("weekend_orders").cast("bigint").alias("weekend_orders"),
        F.col("completed_revenue").cast("decimal(38,2)").alias("completed_revenue"),
        F.col("cancelled_revenue").cast("decimal(38,2)").alias("cancelled_revenue"),
        F.col("returned_revenue").cast("decimal(38,2)").alias("returned_revenue"),
        (F.col("gross_revenue") - F.col("cancelled_revenue") - F.col("returned_revenue"))
        .cast("decimal(38,2)")
        .alias("net_revenue"),
        F.col("web_orders").cast("bigint").alias("web_orders"),
        F.col("mobile_orders").cast("bigint").alias("mobile_orders"),
        F.col("instore_orders").cast("bigint").alias("instore_orders"),
        F.col("phone_orders").cast("bigint").alias("phone_orders"),
        zero_if_null("units", "bigint").alias("total_units_sold"),
        zero_if_null("disc").cast("decimal(38,2)").alias("total_discount"),
        zero_if_null("line_rev").cast("decimal(38,2)").alias("total_line_revenue"),
        zero_if_null("margin").cast("decimal(38,2)").alias("total_item_margin"),
        zero_if_null("products", "bigint").alias("unique_products_sold"),
    )


def payment_outcome(completed, failed, refunded) -> F.Column:
    """Outcome of an order's attempts; the first rule met wins, attempt order ignored."""
    return (
        F.when((failed > 0) & (completed > 0), "RECOVERED")
        .when(failed > 0, "ALL_FAILED")
        .when(refunded > 0, "REFUNDED")
        .when(completed > 0, "CLEAN")
        .otherwise("NO_PAYMENT")
    )


def fact_payment_summary(stg_orders: DataFrame, stg_payments: DataFrame) -> DataFrame:
    """Per-order payment fact: attempts, amounts by status, success rate, outcome."""
    status = F.col("status")
    amount = F.col("amount")
    per_order = stg_payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(status == "COMPLETED").alias("completed"),
        F.count_if(status == "FAILED").alias("failed"),
        F.count_if(status == "REFUNDED").alias("refunded"),
        F.count_if(status == "PENDING").alias("pending"),
        F.sum(amount).alias("amt"),
        _sum_if(status == "COMPLETED", amount).alias("amt_completed"),
        _sum_if(status == "FAILED", amount).alias("amt_failed"),
        _sum_if(status == "REFUNDED", amount).alias("amt_refunded"),
        sorted_distinct_join("payment_method").alias("payment_methods_used"),
        sorted_distinct_join("payment_method_group").alias("payment_groups_used"),
        F.min("payment_date").alias("first_payment_date"),
        F.max("payment_date").alias("last_payment_date"),
    )
    j = stg_orders.join(per_order, "order_id", "left")
    attempts = zero_if_null("attempts", "bigint")
    completed = zero_if_null("completed", "bigint")
    failed = zero_if_null("failed", "bigint")
    refunded = zero_if_null("refunded", "bigint")
    return j.select(
        "order_id",
        "customer_id",
        "order_date",
        F.col("status").alias("order_status"),
        "channel",
        F.col("total_amount").alias("order_total"),
        attempts.alias("total_payment_attempts"),
        completed.alias("completed_payments"),
        failed.alias("failed_payments"),
        refunded.alias("refunded_payments"),
        zero_if_null("pending", "bigint").alias("pending_payments"),
        zero_if_null("amt").cast("decimal(38,2)").alias("total_amount_attempted"),
        zero_if_null("amt_completed").cast("decimal(38,2)").alias("total_amount_completed"),
        zero_if_null("amt_failed").cast("decimal(38,2)").alias("total_amount_failed"),
        zero_if_null("amt_refunded").cast("decimal(38,2)").alias("total_amount_refunded"),
        F.when(attempts > 0, div_round(completed * 100, attempts, 2)).otherwise(0.0).alias("payment_success_rate"),
        "payment_methods_used",
        "payment_groups_used",
        "first_payment_date",
        "last_payment_date",
        payment_outcome(completed, failed, refunded).alias("payment_outcome"),
    )


def fact_shipment_performance(
    stg_shipments: DataFrame, stg_orders: DataFrame, stg_customers: DataFrame, known_orders: DataFrame | None = None
) -> DataFrame:
    """Per-shipment fact with the order's value and channel and the customer's segment.

    ``known_orders`` is ``orders_with_customers``, if at hand.
    """
    if known_orders is None:
        customers = stg_customers.select(
            "customer_id", F.col("segment").alias("customer_segment"), F.col("state").alias("customer_state")
        )
        known_orders = stg_orders.join(customers, "customer_id", "left")
    orders = known_orders.select(
        "order_id",
        "customer_id",
        "customer_segment",
        "customer_state",
        F.col("channel").alias("order_channel"),
        F.col("total_amount").alias("order_value"),
        F.col("is_high_value").alias("is_high_value_order"),
        "order_date",
    )
    j = stg_shipments.join(orders, "order_id")
    return j.select(
        "shipment_id",
        "order_id",
        "customer_id",
        "customer_segment",
        "customer_state",
        "order_channel",
        "order_value",
        "is_high_value_order",
        "order_date",
        "ship_date",
        "delivery_date",
        "carrier",
        F.col("status").alias("shipment_status"),
        "tracking_number",
        "delivery_days",
        "is_delayed",
        "is_delivered",
        "shipping_speed",
        days_between("order_date", "ship_date").alias("days_order_to_ship"),
        days_between("order_date", "delivery_date").alias("days_order_to_delivery"),
        F.trunc(F.to_date("ship_date"), "month").alias("ship_month"),
        F.year("ship_date").alias("ship_year"),
    )


#: Silver tables that Gold joins by order, and the columns of each that no Gold table reads.
ORDER_TABLES = {
    "stg_orders": ["days_since_order"],
    "stg_order_items": ["order_item_id"],
    "stg_payments": ["payment_id", "is_successful", "days_to_payment"],
    "stg_shipments": [],
}
KNOWN_ORDERS = "orders_with_customers"
#: Orders, with their lines, payments and shipments, that are kept in one partition before more are made.
ORDERS_KEPT_TOGETHER = 50_000


@contextmanager
def kept_by_order(silver: dict[str, DataFrame]) -> Iterator[dict[str, DataFrame]]:
    """The Silver tables for building several Gold tables, those with orders dealt out by order id once.

    Each is shuffled and sorted by order_id on first use and kept on the executors' disks, so the Gold
    tables join and group by order without shuffling it again. The copies are released at the end.
    Adaptive execution can't merge their partitions, so a small layer gets no more than it needs.
    """
    kept = dict(silver.items())
    spark = kept["stg_orders"].sparkSession
    needed = max(kept["stg_orders"].count() // ORDERS_KEPT_TOGETHER + 1, spark.sparkContext.defaultParallelism)
    parts = min(needed, int(spark.conf.get("spark.sql.shuffle.partitions")))

    def keep(table: DataFrame) -> DataFrame:
        return table.repartition(parts, "order_id").sortWithinPartitions("order_id").persist(StorageLevel.DISK_ONLY)

    made = {name: keep(kept[name].drop(*unused)) for name, unused in ORDER_TABLES.items()}
    try:
        made[KNOWN_ORDERS] = keep(orders_with_customers(made["stg_orders"], kept["stg_customers"]))
        yield kept | made
    finally:
        for table in made.values():
            table.unpersist()


def build_gold(silver: dict[str, DataFrame], as_of: date, max_days: int | None = None) -> Layer:
    """All seven Gold models from the six Silver tables, keyed by table name (built on use)."""
    s = silver
    known = s.get(KNOWN_ORDERS)
    return Layer(
        {
            "dim_customers": lambda: dim_customers(s["stg_customers"], s["stg_orders"], s["stg_payments"], as_of),
            "dim_products": lambda: dim_products(s["stg_products"], s["stg_order_items"], s["stg_orders"]),
            "dim_dates": lambda: dim_dates(s["stg_orders"], max_days),
            "fact_sales": lambda: fact_sales(
                s["stg_orders"], s["stg_customers"], s["stg_order_items"], s["stg_payments"], s["stg_shipments"], known
            ),
            "fact_daily_revenue": lambda: fact_daily_revenue(s["stg_orders"], s["stg_order_items"]),
            "fact_payment_summary": lambda: fact_payment_summary(s["stg_orders"], s["stg_payments"]),
            "fact_shipment_performance": lambda: fact_shipment_performance(
                s["stg_shipments"], s["stg_orders"], s["stg_customers"], known
            ),
        }
    )
