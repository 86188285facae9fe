"""What changed over time, on hand-built rows."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from strata.context import RunContext
from strata.operators.history import merge_order_states, null_hotspots, order_states, order_versions, quality_incidents, row_history
from strata.operators.reports import customer_retention
from strata.plans.refresh import merge_order_history
from strata.sources.warehouse import Warehouse


def test_row_change_skips_unreadable_runs(spark):
    rows = [("a", 1, 10), ("b", 2, -1), ("c", 3, 25), ("d", 3, 20)]
    runs = spark.createDataFrame(rows, "run_id string, t int, row_count bigint").selectExpr(
        "run_id", "'GOLD' layer", "'T' table_name", "row_count", "timestamp_ntz'2024-01-01' + make_dt_interval(t) run_timestamp"
    )
    assert {r.run_id: r.row_change for r in row_history(runs).collect()} == {"a": None, "b": None, "c": 15, "d": -5}


def test_hotspots_take_the_greatest_percentage_of_all_runs(spark):
    rows = [
        ("r1", "T", "A", "40.5", 1), ("r2", "T", "A", "40.5", 2), ("r2", "T", "A", "40.5", 2), ("r3", "T", "A", "7", 3),
        ("r1", "T", "B", "n/a", 1), ("r1", "T", "C", "0.00", 1), ("r1", "S", "D", "40.5", 1), ("r1", "S", "E", None, 1),
    ]
    log = spark.createDataFrame(rows, "profile_run_id string, table_name string, column_name string, metric_value string, t int").selectExpr(
        "*", "'NULL_PCT' metric", "timestamp_ntz'2024-01-01' + make_dt_interval(t) profiled_at"
    )
    found = [(r.rank, r.column_name, r.null_pct, r.profile_run_id, r.runs_with_nulls) for r in null_hotspots(log).collect()]
    assert found == [(1, "D", 40.5, "r1", 1), (2, "A", 40.5, "r2", 3)]


def test_incidents_are_unbroken_spells_of_failures(spark):
    values = [(1, 0), (2, 3), (2, 0), (3, 5), (3, 5), (4, None), (5, 0), (6, 0), (7, 1)]
    rows = [(datetime(2024, 1, day), "S", "T", "NULL_COUNT", "ID", v) for day, v in values]
    rows += [(datetime(2024, 1, 1), "S", "T", "ROW_COUNT", "", 9), (datetime(2024, 1, 1), "S", "U", "NULL_COUNT", "ID", 0)]
    log = spark.createDataFrame(
        rows, "measurement_time timestamp_ntz, table_schema string, table_name string, metric_name string, argument_names string, value bigint"
    )
    found = sorted(tuple(r)[4:] for r in quality_incidents(log).collect())
    day = {n: datetime(2024, 1, n) for n in range(1, 8)}
    assert found == [(day[2], day[3], day[5], 2, 5), (day[7], day[7], None, 1, 1)]


def test_order_versions_and_merging_by_batch(spark):
    d = date(2024, 1, 1)
    sent = [(1, "new", 1), (1, " NEW ", 2), (1, "paid", 4), (1, "new", 5), (2, None, 1), (2, None, 3), (3, "paid", 5), (3, "paid", 5)]
    feed = spark.createDataFrame(
        [(o, 7, d, s, "Web", Decimal("1.00"), b) for o, s, b in sent],
        "order_id bigint, customer_id bigint, order_date date, status string, sales_channel string, total_amount decimal(12,2), batch_no bigint",
    )
    states = order_states(feed)
    at_once = sorted(map(tuple, order_versions(states).collect()))
    brief = [(r[0], r[1], r[4], r[7], r[8], r[9]) for r in at_once]
    assert brief == [
        (1, 1, "NEW", 1, 4, False), (1, 2, "PAID", 4, 5, False), (1, 3, "NEW", 5, None, True), (2, 1, None, 1, None, True), (3, 1, "PAID", 5, None, True),
    ]
    merged = order_versions(states.where("batch_no = 1"))
    for batch in range(2, 6):
        merged = merge_order_states(merged, states.where(f"batch_no = {batch}"))
    assert sorted(map(tuple, merged.collect())) == at_once


def test_published_order_history_takes_new_batches_late_rows_and_nothing_twice(spark, scratch):
    sent = [(1, "NEW", 1), (2, "NEW", 1), (1, "PAID", 2), (2, "NEW", 2), (1, "NEW", 3), (3, "PAID", 3), (2, "PAID", None)]
    states = spark.createDataFrame(
        [(o, 7, None, s, "web", Decimal("1.00"), b) for o, s, b in sent],
        "order_id bigint, customer_id bigint, order_date date, status string, channel string, total_amount decimal(12,2), batch_no bigint",
    )
    wh, ctx = Warehouse(spark, scratch), RunContext()
    late = (states.batch_no == 2) & (states.order_id == 1)
    for part in ("batch_no = 1", "batch_no < 3", ~late & states.batch_no.isNotNull(), states.batch_no.isNotNull(), "true"):
        rows = states.where(part)
        expected = sorted(map(str, order_versions(rows).collect()))
        assert sorted(map(str, merge_order_history(wh, rows, ctx).collect())) == expected
    path = wh.current_path("silver", "order_history")
    merge_order_history(wh, states, ctx)
    assert wh.current_path("silver", "order_history") == path


def test_retention_by_first_order_month(spark):
    rows = [(1, 10, date(2023, 12, 5)), (1, 11, date(2024, 2, 1)), (1, 11, date(2024, 2, 1)), (2, 12, date(2023, 12, 31)), (3, 13, date(2024, 2, 9)), (3, 14, None)]
    orders = spark.createDataFrame([(c, o, t, Decimal("2.50")) for c, o, t in rows], "customer_id bigint, order_id bigint, order_date date, total_amount decimal(12,2)")
    december, february = date(2023, 12, 1), date(2024, 2, 1)
    assert sorted(map(tuple, customer_retention(orders).collect())) == [
        (december, 0, 2, 2, 100.0, 2, Decimal("5.00")), (december, 2, 2, 1, 50.0, 1, Decimal("5.00")), (february, 0, 1, 1, 100.0, 1, Decimal("2.50")),
    ]
