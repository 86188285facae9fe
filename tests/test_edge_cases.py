"""Hand-built edge cases for thresholds, NULL paths and tie rules.

All rows here are made up for the tests.
"""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from strata.operators import anomalies, changes, checks, gold, profiling, scoring, silver
from strata.sources.tables import ddl

AS_OF = date(2025, 1, 1)


def _orders(spark, rows):
    return spark.createDataFrame(rows, ddl("orders"))


def _lines(spark, texts, path="landing/x/orders.csv"):
    rows = [(path, datetime(2024, 1, 1), i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "file_path string, arrived_at timestamp_ntz, line_number bigint, line_text string")


def test_stg_customers_rules(spark):
    rows = [
        (1, " Ann ", None, " A@X.COM ", None, None, " ny ", None, " vip\t", datetime(2024, 1, 2, 23, 0)),
        (2, "Bo", "Li", "nodomain", None, None, None, None, None, datetime(2024, 1, 1)),
        (3, "Cy", "Do", "c@d.e", None, None, None, None, None, datetime(2023, 12, 31)),
        (4, "Di", "Ek", "d@e.f", None, None, None, None, None, None),
        (5, "Ed", "Fo", None, None, None, None, None, None, None),
    ]
    out = {r["customer_id"]: r for r in silver.stg_customers(spark.createDataFrame(rows, ddl("customers")), AS_OF).collect()}
    assert sorted(out) == [1, 2, 3, 4]
    assert out[1]["full_name"] is None and out[1]["email"] == "a@x.com" and out[1]["email_domain"] == "x.com"
    assert out[1]["segment"] == "VIP\t" and out[1]["state"] == "NY"
    assert out[2]["email_domain"] == ""
    assert (out[1]["customer_tenure_days"], out[1]["is_active"]) == (365, True)
    assert (out[3]["customer_tenure_days"], out[3]["is_active"]) == (367, False)
    assert (out[4]["customer_tenure_days"], out[4]["is_active"]) == (None, False)


def test_stg_orders_totals(spark):
    rows = [(i, 1, date(2024, 1, 6), " shipped ", " Web ", Decimal(t) if t is not None else None)
            for i, t in enumerate(["5000.00", "5000.01", "0", "-0.01", None])]
    rows.append((9, 1, None, None, None, Decimal("1")))
    out = {r["order_id"]: r for r in silver.stg_orders(_orders(spark, rows), AS_OF).collect()}
    assert sorted(out) == [0, 1, 2, 9]
    assert [out[i]["is_high_value"] for i in (0, 1, 2)] == [False, True, False]
    assert out[0]["status"] == "SHIPPED" and out[0]["channel"] == "web"
    assert out[0]["order_day_of_week"] == "Sat" and out[0]["is_weekend_order"]
    assert out[9]["is_weekend_order"] is False and out[9]["days_since_order"] is None


def test_order_item_line_math(spark):
    items = spark.createDataFrame(
        [(1, 10, 7, 2, Decimal("10.00"), Decimal("5.00")), (2, 10, 99, 1, Decimal("0.00"), None)], ddl("order_items")
    )
    products = spark.createDataFrame([(7, "p", "c", "s", "b", Decimal("20"), Decimal("2.50"), 5)], ddl("products"))
    out = {r["order_item_id"]: r for r in silver.stg_order_items(items, products).collect()}
    assert out[1]["line_total"] == Decimal("15.00") and out[1]["discount_pct"] == 25.0
    assert out[1]["item_margin"] == Decimal("10.00") and out[1]["is_discounted"]
    assert out[2]["discount"] == Decimal("0.00") and out[2]["discount_pct"] == 0.0


def test_price_tiers(spark):
    rows = [(i, "n", "c", "s", "b", Decimal(p), Decimal("0"), 1) for i, p in enumerate(["199.99", "200", "500", "800", "0"])]
    out = {r["product_id"]: r["price_tier"] for r in silver.stg_products(spark.createDataFrame(rows, ddl("products"))).collect()}
    assert out == {0: "BUDGET", 1: "MID_RANGE", 2: "PREMIUM", 3: "LUXURY"}


def test_shipping_speed(spark):
    base = datetime(2024, 1, 10, 12, 0)
    from datetime import timedelta

    rows = [(i, 1, "ups", "t", base, base + timedelta(days=d) if d is not None else None, "DELIVERED")
            for i, d in enumerate([-1, 1, 3, 7, 8, None])]
    rows.append((9, 1, "ups", "t", datetime(2024, 1, 1, 23, 59), datetime(2024, 1, 2, 0, 1), "DELIVERED"))
    out = {r["shipment_id"]: r for r in silver.stg_shipments(spark.createDataFrame(rows, ddl("shipments"))).collect()}
    assert [out[i]["shipping_speed"] for i in range(6)] == ["SAME_DAY", "SAME_DAY", "FAST", "STANDARD", "SLOW", "PENDING"]
    assert out[9]["delivery_days"] == 1 and out[4]["is_delayed"] and not out[5]["is_delayed"]


def test_dim_customers_paths(spark):
    customers = spark.createDataFrame(
        [(1, "A", "B", "a@b.c", None, None, None, None, "NEW", datetime(2023, 1, 1)),
         (2, "C", "D", "c@d.e", None, None, None, None, "VIP", datetime(2023, 1, 1))], ddl("customers"))
    orders = _orders(spark, [
        (10, 2, date(2024, 5, 1), "COMPLETED", "web", Decimal("10")),
        (11, 2, date(2024, 5, 1), "CANCELLED", "mobile", Decimal("20")),
    ])
    s_c = silver.stg_customers(customers, AS_OF)
    s_o = silver.stg_orders(orders, AS_OF)
    s_p = silver.stg_payments(spark.createDataFrame([], ddl("payments")), orders)
    out = {r["customer_id"]: r for r in gold.dim_customers(s_c, s_o, s_p, AS_OF).collect()}
    assert out[1]["total_orders"] == 0 and out[1]["loyalty_tier"] == "BRONZE" and out[1]["lifetime_spend"] == 0
    assert out[1]["first_order_date"] is None
    assert out[2]["avg_days_between_orders"] is None
    assert out[2]["preferred_channel"] == "mobile"
    assert out[2]["cancellation_rate"] == 50.0


def test_fact_sales_no_fanout(spark):
    orders = _orders(spark, [(1, 1, date(2024, 1, 1), "COMPLETED", "web", Decimal("30"))])
    customers = spark.createDataFrame([(1, "A", "B", "a@b.c", None, None, None, None, "NEW", datetime(2020, 1, 1))], ddl("customers"))
    items = spark.createDataFrame(
        [(1, 1, 7, 1, Decimal("10"), None), (2, 1, 8, 2, Decimal("10"), None)], ddl("order_items"))
    products = spark.createDataFrame([], ddl("products"))
    pays = spark.createDataFrame(
        [(1, 1, "paypal", Decimal("30"), date(2024, 1, 1), "COMPLETED"),
         (2, 1, "gift_card", Decimal("5"), date(2024, 1, 2), "REFUNDED")], ddl("payments"))
    ships = spark.createDataFrame(
        [(1, 1, "ups", "t", datetime(2024, 1, 2), datetime(2024, 1, 20), "DELIVERED"),
         (2, 1, "ups", "t", datetime(2024, 1, 2), datetime(2024, 1, 7), "DELIVERED")], ddl("shipments"))
    s_o = silver.stg_orders(orders, AS_OF)
    rows = gold.fact_sales(
        s_o, silver.stg_customers(customers, AS_OF), silver.stg_order_items(items, products),
        silver.stg_payments(pays, orders), silver.stg_shipments(ships),
    ).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r["line_item_count"] == 2 and r["total_units"] == 3 and r["payment_count"] == 2
    assert r["net_revenue"] == Decimal("25.00") and r["payment_methods"] == "gift_card, paypal"
    assert r["slowest_shipping_speed"] == "STANDARD" and r["has_delayed_shipment"]


def test_payment_outcomes(spark):
    orders = _orders(spark, [(i, 1, date(2024, 1, 1), "COMPLETED", "web", Decimal("1")) for i in (1, 2, 3)])
    pays = spark.createDataFrame([
        (1, 1, "paypal", Decimal("1"), None, "FAILED"), (2, 1, "paypal", Decimal("1"), None, "REFUNDED"),
        (3, 2, "paypal", Decimal("1"), None, "COMPLETED"), (4, 2, "paypal", Decimal("1"), None, "REFUNDED"),
        (5, 3, None, Decimal("1"), None, "PENDING"),
    ], ddl("payments"))
    s_o = silver.stg_orders(orders, AS_OF)
    out = {r["order_id"]: r for r in gold.fact_payment_summary(s_o, silver.stg_payments(pays, orders)).collect()}
    assert [out[i]["payment_outcome"] for i in (1, 2, 3)] == ["ALL_FAILED", "REFUNDED", "NO_PAYMENT"]
    assert out[3]["payment_methods_used"] == ""


def test_duplicate_forms_and_profile_distinct(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (None,), (None,)], "k bigint")
    row = df.agg(checks.gate_surplus("k").alias("g"), checks.monitor_surplus("k").alias("m")).first()
    assert (row["g"], row["m"]) == (4, 2)
    keys = {(r["key_value"], r["occurrences"]) for r in checks.duplicate_key_values(df, "k").collect()}
    assert keys == {(1, 3), (None, 2)}
    prof = {(r["column_name"], r["metric"]): r["metric_value"] for r in profiling.profile_table(df, "t", "r", datetime(2024, 1, 1)).collect()}
    assert prof[("K", "DISTINCT_COUNT")] == "2" and prof[("K", "NULL_PCT")] == "40.0" and prof[("*", "ROW_COUNT")] == "5"


def test_null_pct_text(spark):
    df = spark.createDataFrame([(1, 8), (1, 3), (0, 0), (1, 400)], "n bigint, r bigint")
    got = [r[0] for r in df.select(profiling.pct_text(F.col("n"), F.col("r"))).collect()]
    assert got == ["12.5", "33.33", "0.0", "0.25"]


def test_amount_outliers_fences(spark):
    rows = [(i, 1, date(2024, 1, 1), "COMPLETED", "web", Decimal(v)) for i, v in enumerate(["1", "2", "3", "4", "100"])]
    out = anomalies.amount_outliers(silver.stg_orders(_orders(spark, rows), AS_OF)).collect()
    assert [r["record_id"] for r in out] == ["4"]
    assert out[0]["details"] == "Amount $100.00 outside IQR bounds [$-1.00, $7.00]"
    assert anomalies.amount_outliers(silver.stg_orders(_orders(spark, []), AS_OF)).count() == 0


def test_dormancy_boundary(spark):
    customers = spark.createDataFrame(
        [(i, "A", "B", f"{i}@x.y", None, None, None, None, None, datetime(2020, 1, 1)) for i in (1, 2, 3)], ddl("customers"))
    orders = _orders(spark, [
        (1, 1, date(2024, 10, 3), "COMPLETED", "web", Decimal("1")),
        (2, 2, date(2024, 10, 2), "COMPLETED", "web", Decimal("1")),
    ])
    out = anomalies.dormant_customers(silver.stg_customers(customers, AS_OF), silver.stg_orders(orders, AS_OF), AS_OF)
    assert sorted(r["record_id"] for r in out.collect()) == ["2", "3"]


def test_quartile_cuts_and_scores(spark):
    df = spark.createDataFrame([(v,) for v in (1, 2, 3, 4)], "x bigint")
    n, cuts = scoring.quartile_cuts(df, "x")
    assert (n, cuts) == (4, [2, 3, 4])
    scored = [r[0] for r in df.select(scoring.score(F.col("x"), cuts)).collect()]
    assert sorted(scored) == [1, 1, 2, 3]
    same = spark.createDataFrame([(5,)] * 4, "x bigint")
    _, c2 = scoring.quartile_cuts(same, "x")
    assert {r[0] for r in same.select(scoring.score(F.col("x"), c2)).collect()} == {1}
    assert {r[0] for r in same.select(scoring.score(F.col("x"), c2, reverse=True)).collect()} == {4}


def test_change_feed_replays_to_new(spark):
    cols = ddl("orders")
    old = spark.createDataFrame([
        (1, 1, None, "PENDING", "web", Decimal("1")), (1, 1, None, "PENDING", "web", Decimal("1")),
        (2, 1, None, "PENDING", "web", Decimal("1")), (None, None, None, None, None, None)], cols)
    new = spark.createDataFrame([
        (1, 1, None, "PENDING", "web", Decimal("1")), (2, 1, None, "SHIPPED", "web", Decimal("1")),
        (3, 1, None, "PENDING", "web", Decimal("1")), (None, None, None, None, None, None),
        (None, None, None, None, None, None)], cols)
    feed = changes.change_feed(old, new)
    rows = feed.collect()
    ins = spark.createDataFrame([r[2:] for r in rows if r["action"] == "INSERT"], cols)
    dels = spark.createDataFrame([r[2:] for r in rows if r["action"] == "DELETE"], cols)
    replay = old.exceptAll(dels).unionByName(ins)
    assert replay.exceptAll(new).count() == 0 and new.exceptAll(replay).count() == 0
    flags = {(r["action"], r["order_id"], r["status"]): r["is_update"] for r in rows}
    assert flags[("INSERT", 2, "SHIPPED")] and flags[("DELETE", 2, "PENDING")]
    assert flags[("DELETE", 1, "PENDING")] is False and flags[("INSERT", None, None)] is False
    pc = changes.pending_changes(feed).first()
    assert (pc["inserts"], pc["deletes"], pc["updated_keys"], pc["has_changes"]) == (3, 2, 1, True)
    empty = changes.pending_changes(changes.change_feed(new, new)).first()
    assert (empty["inserts"], empty["deletes"], empty["has_changes"]) == (0, 0, False)


@pytest.mark.parametrize("direct_limit", [1_000_000, 7])
def test_order_statistics_brute_force(spark, monkeypatch, direct_limit):
    import random

    from strata.functions import quantiles

    monkeypatch.setattr(quantiles, "DIRECT_LIMIT", direct_limit)
    rnd = random.Random(7)
    values = [rnd.randint(-50, 50) for _ in range(400)] + [3] * 300 + [None] * 5
    df = spark.createDataFrame([(v,) for v in values], "x bigint")
    ordered = sorted(v for v in values if v is not None)
    positions = [0, 1, 99, 250, 399, 500, len(ordered) - 1, len(ordered)]
    n, got = quantiles.order_statistics(df, "x", positions)
    assert n == len(ordered)
    for p in positions:
        assert got[p] == (ordered[p] if p < n else None)


def test_expand_counts_splits_hot_groups(spark):
    from strata.functions.copies import expand_counts

    df = spark.createDataFrame([("a", 25), ("b", 1), ("c", 0)], "k string, n bigint")
    out = expand_counts(df, "n", chunk=7).collect()
    got = sorted((r["k"], r["_copy"]) for r in out)
    assert got == sorted([("a", i) for i in range(25)] + [("b", 0)])


def test_multi_order_statistics_matches_single(spark, monkeypatch):
    import random

    from strata.functions import quantiles

    rnd = random.Random(3)
    rows = [(rnd.randint(0, 40), rnd.choice([None, rnd.randint(-5, 5)]), Decimal(rnd.randint(0, 999)) / 100) for _ in range(300)]
    df = spark.createDataFrame(rows, "a bigint, b bigint, c decimal(10,2)")

    def positions(n):
        return [0, n // 4, n // 2, n - 1]

    for limit in (1_000_000, 5):
        monkeypatch.setattr(quantiles, "DIRECT_LIMIT", limit)
        multi = quantiles.multi_order_statistics(df, {"a": "a", "b": "b", "c": "c"}, positions)
        for col in "abc":
            n, single = quantiles.order_statistics(df, col, positions)
            assert multi[col][0] == n
            assert {p: (None if v is None else Decimal(v)) for p, v in multi[col][1].items()} == {
                p: (None if v is None else Decimal(v)) for p, v in single.items()
            }
