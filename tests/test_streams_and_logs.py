"""Rows delivered from file and folder tables, column tags of streamed feeds, the change feed's scans, and logs of runs without rows."""

from __future__ import annotations

from strata.operators.changes import change_feed
from strata.sources.warehouse import Warehouse

ORDERS = "order_id bigint, customer_id bigint, order_date date, status string, sales_channel string, total_amount decimal(12,2)"


def test_log_of_a_run_without_rows(spark, scratch):
    warehouse = Warehouse(spark, scratch)
    rows = spark.range(3).selectExpr("id", "'x' kind")
    warehouse.append_log(rows.where("id < 0"), "flags", "run-a")
    assert warehouse.read_log("flags", "run-a").columns == ["id", "kind"]
    assert warehouse.read_log("flags", "run-a").count() == 0
    warehouse.append_log(rows, "flags", "run-b")
    warehouse.append_log(rows.where("id < 0"), "flags", "run-b")
    assert warehouse.read_log("flags").count() == 0


def test_change_feed_reads_each_snapshot_once(spark, scratch):
    for name, amount in (("old", 1), ("new", 2)):
        spark.range(50).selectExpr("nullif(id, 7) order_id", f"id % 5 * {amount} amount").write.parquet(f"{scratch}/{name}")
    feed = change_feed(spark.read.parquet(f"{scratch}/old"), spark.read.parquet(f"{scratch}/new"))
    rows = feed.collect()
    assert len(rows) == 80 and sum(r.is_update for r in rows) == 78
    plan = feed._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("FileScan") == 2 and "ReusedExchange" in plan
