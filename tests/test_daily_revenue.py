"""Daily revenue and the sales fact on small hand-built rows, made up for the tests."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from strata.operators import gold, silver
from strata.sources.tables import ddl

AS_OF = date(2025, 1, 1)
MONDAY, SATURDAY = date(2024, 12, 2), date(2024, 12, 7)


def _daily(spark):
    orders = spark.createDataFrame(
        [(1, 1, MONDAY, "COMPLETED", "web", Decimal(100)), (2, 1, MONDAY, "CANCELLED", "mobile", Decimal(30)),
         (3, 2, None, "COMPLETED", "web", Decimal(20)), (4, 2, SATURDAY, "RETURNED", "phone", Decimal(6000))], ddl("orders"))
    items = spark.createDataFrame(
        [(100, 1, 7, 2, Decimal(50), None), (101, 3, 7, 1, Decimal(20), None), (102, 1, 8, 1, Decimal(10), Decimal(1))],
        ddl("order_items"))
    products = spark.createDataFrame([(7, "Pan", "home", "kitchen", "Acme", Decimal(50), Decimal(20), 30)], ddl("products"))
    return gold.fact_daily_revenue(silver.stg_orders(orders, AS_OF), silver.stg_order_items(items, products))


def test_daily_revenue_of_each_day(spark):
    rows = {r.revenue_date: r for r in _daily(spark).collect()}
    assert set(rows) == {MONDAY, SATURDAY, None}
    day = rows[MONDAY]
    assert (day.total_orders, day.unique_customers, day.web_orders, day.mobile_orders, day.phone_orders) == (2, 1, 1, 1, 0)
    assert (day.gross_revenue, day.completed_revenue, day.cancelled_revenue, day.returned_revenue, day.net_revenue) == (130, 100, 30, 0, 100)
    assert (day.avg_order_value, day.min_order_value, day.max_order_value) == (65, 30, 100)
    assert (day.total_units_sold, day.total_discount, day.total_line_revenue, day.total_item_margin) == (3, 1, 109, 69)
    assert (day.unique_products_sold, day.high_value_orders, day.weekend_orders) == (2, 0, 0)
    weekend = rows[SATURDAY]
    assert (weekend.high_value_orders, weekend.weekend_orders, weekend.net_revenue, weekend.total_units_sold) == (1, 1, 0, 0)
    undated = rows[None]
    assert (undated.total_orders, undated.gross_revenue, undated.total_units_sold) == (1, 20, 0)


def test_a_customer_with_a_third_of_all_orders_is_split(spark):
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32KB", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    before = {k: spark.conf.get(k) for k in conf}
    orders = spark.range(30_000).select(
        F.col("id").alias("order_id"), F.expr("if(id % 3 = 0, 1, id)").alias("customer_id"), F.lit(MONDAY).alias("order_date"),
        F.lit("COMPLETED").alias("status"), F.lit("web").alias("sales_channel"), F.lit(10).cast("decimal(12,2)").alias("total_amount"))
    orders = spark.createDataFrame([], ddl("orders")).unionByName(orders, allowMissingColumns=True)
    empty = {e: spark.createDataFrame([], ddl(e)) for e in ("order_items", "products", "payments", "shipments")}
    customers = spark.createDataFrame([(1, "Ann", "Lee", "ann@x.com", "555", "Oslo", "no", "1", "VIP", datetime(2020, 1, 1))], ddl("customers"))
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        sales = gold.fact_sales(
            silver.stg_orders(orders, AS_OF), silver.stg_customers(customers, AS_OF),
            silver.stg_order_items(empty["order_items"], empty["products"]),
            silver.stg_payments(empty["payments"], orders), silver.stg_shipments(empty["shipments"]))
        rows = sales.collect()
        plan = sales._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(rows) == 30_000
    assert sum(r.is_repeat_customer for r in rows) == sum(r.customer_id == 1 for r in rows) > 9_999
    assert {r.customer_name for r in rows if r.customer_id == 1} != {None}
    assert "skew=true" in plan
