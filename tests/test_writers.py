"""Writers: versioned publishing, gated runs, idempotent logs and snapshots.

The small Bronze tables built here are made up for the tests.
"""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from strata.context import RunContext
from strata.plans import refresh
from strata.sources.tables import Bronze, ddl, load_bronze
from strata.sources.warehouse import Warehouse

CTX = RunContext()


def clean_bronze(spark) -> Bronze:
    """A tiny, internally consistent set of feeds that passes every gate."""
    return Bronze(
        customers=spark.createDataFrame(
            [(1, "Ann", "Lee", "ann@x.com", "555", "Oslo", "no", "1", "VIP", datetime(2020, 1, 1)),
             (2, "Bo", "Ek", "bo@y.com", "556", "Rome", "it", "2", "NEW", datetime(2024, 6, 1))], ddl("customers")),
        orders=spark.createDataFrame(
            [(10, 1, date(2024, 12, 1), "COMPLETED", "web", Decimal("100.00")),
             (11, 2, date(2024, 12, 3), "SHIPPED", "mobile", Decimal("50.00"))], ddl("orders")),
        order_items=spark.createDataFrame(
            [(100, 10, 7, 2, Decimal("50.00"), None), (101, 11, 7, 1, Decimal("50.00"), Decimal("5.00"))],
            ddl("order_items")),
        products=spark.createDataFrame([(7, "Pan", "home", "kitchen", "Acme", Decimal("50.00"), Decimal("20.00"), 30)],
                                       ddl("products")),
        payments=spark.createDataFrame(
            [(1000, 10, "paypal", Decimal("100.00"), date(2024, 12, 1), "COMPLETED"),
             (1001, 11, "credit_card", Decimal("50.00"), date(2024, 12, 3), "COMPLETED")], ddl("payments")),
        shipments=spark.createDataFrame(
            [(5000, 10, "ups", "T1", datetime(2024, 12, 2, 9), datetime(2024, 12, 4, 9), "DELIVERED"),
             (5001, 11, "dhl", "T2", datetime(2024, 12, 4, 9), None, "IN_TRANSIT")], ddl("shipments")),
    )


def test_publish_is_versioned_and_reruns_are_identical(spark, scratch):
    wh = Warehouse(spark, scratch, register=False)
    b = clean_bronze(spark)
    first = {r["table_name"]: r["row_count"] for r in refresh.silver_refresh(wh, b, CTX).collect()}
    p1 = wh.current_path("silver", "stg_orders")
    snap1 = sorted(wh.read("silver", "stg_orders").collect())
    second = {r["table_name"]: r["row_count"] for r in refresh.silver_refresh(wh, b, CTX).collect()}
    p2 = wh.current_path("silver", "stg_orders")
    assert first == second and p1 != p2
    assert sorted(spark.read.parquet(p1).collect()) == snap1 == sorted(wh.read("silver", "stg_orders").collect())


def test_gated_run_passes_on_clean_feeds(spark, scratch):
    wh = Warehouse(spark, scratch, register=False)
    steps = {r["step_name"]: r["status"] for r in refresh.gated_refresh(wh, clean_bronze(spark), CTX).collect()}
    assert steps == {
        "gate_1": "PASSED", "profile": "DONE", "silver": "DONE", "anomalies": "DONE",
        "gate_2": "PASSED", "gold": "DONE", "enrich": "DONE", "gate_3": "PASSED",
    }
    assert wh.read("gold", "fact_sales").count() == 2
    assert wh.read("gold", "customer_rfm_scores").count() == 2
    assert wh.read_log(refresh.RUN_SUMMARY_LOG, CTX.run_id).count() == 20


def test_failed_gate_leaves_published_tables(spark, scratch, data_root):
    wh = Warehouse(spark, scratch, register=False)
    refresh.silver_refresh(wh, clean_bronze(spark), CTX)
    before = wh.current_path("silver", "stg_orders")
    dirty = load_bronze(spark, f"{data_root}/odd")
    steps = {r["step_name"]: r["status"] for r in refresh.gated_refresh(wh, dirty, CTX).collect()}
    assert steps["gate_1"] == "FAILED" and steps["profile"] == "DONE"
    assert all(steps[s] == "SKIPPED" for s in ("silver", "anomalies", "gate_2", "gold", "enrich", "gate_3"))
    assert wh.current_path("silver", "stg_orders") == before
    assert wh.read("gold", "fact_sales") is None


def test_anomaly_log_idempotent_within_a_run(spark, scratch, data_root):
    wh = Warehouse(spark, scratch, register=False)
    b = load_bronze(spark, f"{data_root}/odd")
    from strata.operators import silver

    s = silver.build_silver(b, CTX.as_of)
    first = refresh.flag_anomalies(wh, s, CTX).count()
    again = refresh.flag_anomalies(wh, s, CTX)
    ids = again.select("anomaly_id").distinct().count()
    assert again.count() == first == ids
    other = RunContext(run_id="run-second")
    refresh.flag_anomalies(wh, s, other)
    assert wh.read_log(refresh.ANOMALY_LOG).count() == 2 * first


def test_rfm_snapshot_replaced_and_empty_without_buyers(spark, scratch):
    wh = Warehouse(spark, scratch, register=False)
    from strata.operators import gold, silver

    s = silver.build_silver(clean_bronze(spark), CTX.as_of)
    dim = gold.build_gold(s, CTX.as_of)["dim_customers"]
    assert refresh.score_customers(wh, dim, CTX).count() == 2
    assert refresh.score_customers(wh, dim.where(F.lit(False)), CTX).count() == 0


def test_watch_and_refresh_runs_only_on_new_data(spark, scratch):
    from strata.streaming.pipeline_trigger import watch_and_refresh

    b = clean_bronze(spark)
    folders = {}
    for e, df in b.tables().items():
        df.coalesce(1).write.parquet(f"{scratch}/bronze/{e}")
        folders[e] = (f"{scratch}/bronze/{e}", "*.parquet")
    wh_root, cp = f"{scratch}/wh", f"{scratch}/cp"

    def runs():
        log = Warehouse(spark, wh_root).read_log(refresh.GATE_LOG)
        return 0 if log is None else log.select("run_id").distinct().count()

    watch_and_refresh(spark, folders, wh_root, cp, processing_time=None).awaitTermination()
    assert runs() == 1
    assert Warehouse(spark, wh_root).read("gold", "fact_sales").count() == 2
    watch_and_refresh(spark, folders, wh_root, cp, processing_time=None).awaitTermination()
    assert runs() == 1
    more = spark.createDataFrame([(12, 1, date(2024, 12, 5), "COMPLETED", "web", Decimal("10.00"))], ddl("orders"))
    more.coalesce(1).write.mode("append").parquet(folders["orders"][0])
    watch_and_refresh(spark, folders, wh_root, cp, processing_time=None).awaitTermination()
    assert runs() == 2
    assert Warehouse(spark, wh_root).read("gold", "fact_sales").count() == 3


def test_failed_gate_two_publishes_silver_but_not_gold(spark, scratch):
    wh = Warehouse(spark, scratch)
    b = clean_bronze(spark)
    orphan = spark.createDataFrame([(12, 99, date(2024, 12, 5), "COMPLETED", "web", Decimal("10.00"))], ddl("orders"))
    dirty = Bronze(**{**b.tables(), "orders": b.orders.unionByName(orphan)})
    steps = {r["step_name"]: r["status"] for r in refresh.gated_refresh(wh, dirty, CTX).collect()}
    assert steps["gate_1"] == "PASSED" and steps["silver"] == "DONE" and steps["anomalies"] == "DONE"
    assert steps["gate_2"] == "FAILED"
    assert all(steps[s] == "SKIPPED" for s in ("gold", "enrich", "gate_3"))
    assert wh.read("silver", "stg_orders").count() == 3
    assert wh.read("gold", "fact_sales") is None
