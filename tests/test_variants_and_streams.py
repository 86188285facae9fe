"""Report variants and library streams over folders the tests write.

All rows here are made up for the tests.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from strata.operators import reports


def _orders(spark):
    return spark.createDataFrame(
        [
            (1, 1, date(2024, 1, 5), "COMPLETED", "web", Decimal("10.00")),
            (2, 1, date(2024, 1, 9), "PENDING", "phone", Decimal("5.00")),
            (3, 1, date(2024, 2, 1), "RETURNED", "web", Decimal("7.00")),
        ],
        "order_id bigint, customer_id bigint, order_date date, status string, channel string, total_amount decimal(12,2)",
    )


def test_fixed_status_months_are_zero_filled(spark):
    out = reports.monthly_status_revenue(_orders(spark), ["COMPLETED", "CANCELLED", "RETURNED"]).collect()
    got = {(r["month"], r["status"]): r["revenue"] for r in out}
    assert len(got) == 6
    assert got[(date(2024, 1, 1), "COMPLETED")] == Decimal("10.00")
    assert got[(date(2024, 1, 1), "RETURNED")] == Decimal("0.00")
    assert got[(date(2024, 2, 1), "RETURNED")] == Decimal("7.00")


def test_fixed_channel_mix(spark):
    got = {r["channel"]: r["order_count"] for r in reports.channel_mix(_orders(spark), fixed=True).collect()}
    assert got == {"web": 2, "mobile": 0, "in-store": 0, "phone": 1}


def test_slowest_speed_orderings(spark):
    from datetime import datetime

    from strata.operators import rollups

    rows = [(1, 1, "ups", "t", datetime(2024, 1, 1), None, "x", None, False, False, s) for s in ("SLOW", "STANDARD", "FAST")]
    df = spark.createDataFrame(
        rows,
        "shipment_id bigint, order_id bigint, carrier string, tracking_number string, ship_date timestamp_ntz, "
        "delivery_date timestamp_ntz, status string, delivery_days int, is_delayed boolean, is_delivered boolean, "
        "shipping_speed string",
    )
    assert rollups.order_shipment_rollup(df).first()["slowest_shipping_speed"] == "STANDARD"
    assert rollups.order_shipment_rollup(df, by_severity=True).first()["slowest_shipping_speed"] == "SLOW"


def test_table_freshness_from_files(spark, scratch):
    from datetime import datetime

    from strata.operators import checks

    spark.range(3).write.parquet(f"{scratch}/t")
    row = checks.freshness(spark.read.parquet(f"{scratch}/t"), datetime(2100, 1, 1)).first()
    assert row["last_change"] is not None and row["freshness_seconds"] > 0
    stamped = spark.createDataFrame([(datetime(2024, 1, 1, 0, 0, 0),)], "t timestamp_ntz")
    assert checks.freshness(stamped, datetime(2024, 1, 1, 0, 1, 30), "t").first()["freshness_seconds"] == 90


def test_command_line_runs_a_job(spark, data_root, scratch):
    from strata.__main__ import job_names, main

    assert "fact_sales" in job_names() and "gated_refresh" in job_names()
    assert main(["kpi_totals", f"{data_root}/sf0.001", f"{scratch}/kpi"]) == 0
    assert spark.read.parquet(f"{scratch}/kpi").count() == 1
    assert main(["no_such_job", f"{data_root}/sf0.001"]) == 2
