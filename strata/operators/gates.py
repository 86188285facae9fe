"""Promotion gates between the layers and their verdicts.

A gate is a list of numbered checks over one layer; each check yields a count and
passes at 0. Every check is evaluated even when earlier ones fail. The verdict turns
a gate's check rows into one pass/fail row with a message; only that one-row verdict
is needed on the driver to decide whether the next layer is built.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.checks import (
    BRONZE_KEYS,
    check_rows,
    key_summary,
    null_count,
    one_row,
    orphan_count,
    row_count,
)
from strata.operators.gold import LOYALTY_TIERS, PAYMENT_OUTCOMES

CHECK_FIELDS = ["gate", "check_no", "check_name", "value", "passed"]

PASS_MESSAGES = {
    1: "GATE 1 PASSED: Bronze data validated for Silver promotion",
    2: "GATE 2 PASSED: Silver data validated for Gold promotion",
    3: "GATE 3 PASSED: Gold data certified for analytics consumption",
}


def _rows(gate: int, checks: list[tuple[str, F.Column]]) -> list[tuple]:
    return [
        (F.lit(gate).cast("int"), F.lit(i + 1).cast("int"), name, value.cast("bigint"), value == 0)
        for i, (name, value) in enumerate(checks)
    ]


def _empty_count(names: list[str]) -> F.Column:
    return reduce(lambda a, b: a + b, [(F.col(n) == 0).cast("bigint") for n in names])


def gate_bronze(bronze: dict[str, DataFrame]) -> DataFrame:
    """Gate 1: NULL keys, empty feeds and duplicated keys in Bronze."""
    required = {"orders": ["order_id", "customer_id"], "customers": ["customer_id", "email"], "products": ["product_id"]}
    frames = [
        key_summary(df, BRONZE_KEYS[t], required[t], t) if t in required else row_count(df, f"n_{t}")
        for t, df in bronze.items()
    ]
    checks = [
        ("null_order_keys", F.col("null_orders")),
        ("null_customer_keys", F.col("null_customers")),
        ("empty_tables", _empty_count([f"n_{t}" for t in bronze])),
        ("duplicate_order_ids", F.col("dup_orders")),
        ("duplicate_customer_ids", F.col("dup_customers")),
        ("duplicate_product_ids", F.col("dup_products")),
    ]
    return check_rows(one_row(frames), _rows(1, checks), CHECK_FIELDS)


def gate_silver(silver: dict[str, DataFrame]) -> DataFrame:
    """Gate 2: orphans, NULL order fields, negative totals and empty tables in Silver."""
    o = silver["stg_orders"]
    frames = [row_count(df, f"n_{t}") for t, df in silver.items() if t != "stg_orders"] + [
        orphan_count(o, silver["stg_customers"], "customer_id", "customer_id", "orph_o", with_null=True),
        orphan_count(silver["stg_order_items"], o, "order_id", "order_id", "orph_i", with_null=True),
        orphan_count(silver["stg_payments"], o, "order_id", "order_id", "orph_p", with_null=True),
        o.agg(
            F.count(F.lit(1)).alias("n_stg_orders"),
            null_count(["order_id", "customer_id", "order_date"]).alias("null_fields"),
            F.count_if(F.col("total_amount") < 0).alias("neg"),
        ),
    ]
    checks = [
        ("orphan_orders", F.col("orph_o")),
        ("orphan_order_items", F.col("orph_i")),
        ("orphan_payments", F.col("orph_p")),
        ("null_order_fields", F.col("null_fields")),
        ("negative_totals", F.col("neg")),
        ("empty_tables", _empty_count([f"n_{t}" for t in silver])),
    ]
    return check_rows(one_row(frames), _rows(2, checks), CHECK_FIELDS)


def gate_gold(silver: dict[str, DataFrame], gold: dict[str, DataFrame]) -> DataFrame:
    """Gate 3: row parity with Silver, empty tables, NULL keys and tier domains in Gold."""
    frames = [
        row_count(silver["stg_orders"], "s_orders"),
        row_count(silver["stg_customers"], "s_customers"),
        row_count(silver["stg_products"], "s_products"),
        row_count(silver["stg_shipments"], "s_shipments"),
        gold["fact_sales"].agg(
            F.count(F.lit(1)).alias("g_sales"), F.count_if(F.col("order_id").isNull()).alias("null_sales")
        ),
        gold["dim_customers"].agg(
            F.count(F.lit(1)).alias("g_customers"),
            F.count_if(F.col("loyalty_tier").isNotNull() & ~F.col("loyalty_tier").isin(LOYALTY_TIERS)).alias(
                "bad_tiers"
            ),
        ),
        row_count(gold["dim_products"], "g_products"),
        row_count(gold["dim_dates"], "g_dates"),
        gold["fact_shipment_performance"].agg(
            F.count(F.lit(1)).alias("g_shipments"),
            F.count_if(F.col("shipment_id").isNull()).alias("null_shipments"),
        ),
        gold["fact_payment_summary"].agg(
            F.count(F.lit(1)).alias("g_payments"),
            F.count_if(F.col("order_id").isNull()).alias("null_payments"),
            F.count_if(
                F.col("payment_outcome").isNotNull() & ~F.col("payment_outcome").isin(PAYMENT_OUTCOMES)
            ).alias("bad_outcomes"),
        ),
        gold["fact_daily_revenue"].agg(
            F.count(F.lit(1)).alias("g_daily"), F.count_if(F.col("revenue_date").isNull()).alias("null_dates")
        ),
    ]
    c = F.col
    checks = [
        ("sales_parity", c("g_sales") - c("s_orders")),
        ("customers_parity", c("g_customers") - c("s_customers")),
        ("products_parity", c("g_products") - c("s_products")),
        ("dates_empty", (c("g_dates") == 0).cast("bigint")),
        ("shipments_parity", c("g_shipments") - c("s_shipments")),
        ("payments_parity", c("g_payments") - c("s_orders")),
        ("daily_revenue_empty", (c("g_daily") == 0).cast("bigint")),
        ("null_sales_keys", c("null_sales")),
        ("null_shipment_keys", c("null_shipments")),
        ("null_payment_keys", c("null_payments")),
        ("null_revenue_dates", c("null_dates")),
        ("invalid_loyalty_tiers", c("bad_tiers")),
        ("invalid_payment_outcomes", c("bad_outcomes")),
        ("core_empty", _empty_count(["g_sales", "g_customers", "g_products"])),
    ]
    return check_rows(one_row(frames), _rows(3, checks), CHECK_FIELDS)


def gate_verdicts(
    checks: DataFrame, pass_messages: dict[int, str] = PASS_MESSAGES, with_count: bool = True
) -> DataFrame:
    """One verdict per gate: passed flag, failure count and message.

    A failing message lists one note per failed check, in check order, after
    'GATE n FAILED (k checks): ' (or 'GATE n FAILED: ' when ``with_count`` is off).
    """
    note = F.concat(F.col("check_name"), F.lit("="), F.col("value").cast("string"))
    failed = F.array_sort(F.collect_list(F.when(~F.col("passed"), F.struct(F.col("check_no"), note.alias("note")))))
    g = checks.groupBy("gate").agg(
        F.count_if(~F.col("passed")).cast("int").alias("failures"), failed.alias("notes")
    )
    pass_msg = F.element_at(F.create_map(*[x for k, v in pass_messages.items() for x in (F.lit(k), F.lit(v))]), F.col("gate"))
    head = [F.lit("GATE "), F.col("gate").cast("string")]
    if with_count:
        head += [F.lit(" FAILED ("), F.col("failures").cast("string"), F.lit(" checks): ")]
    else:
        head += [F.lit(" FAILED: ")]
    fail_msg = F.concat(*head, F.array_join(F.transform("notes", lambda s: s["note"]), "; "))
    return g.select(
        F.col("gate").cast("int").alias("gate"),
        (F.col("failures") == 0).alias("passed"),
        "failures",
        F.when(F.col("failures") == 0, pass_msg).otherwise(fail_msg).alias("verdict"),
    )


# The declarative deployment's lighter gate profile: its checks and verdict wording.
DECLARATIVE_PASS_MESSAGES = {
    1: "GATE 1 PASSED: All Bronze tables valid",
    2: "GATE 2 PASSED: Silver data integrity verified",
    3: "GATE 3 PASSED: Gold data certified",
}


def declarative_gate_bronze(bronze: dict[str, DataFrame]) -> DataFrame:
    """Gate 1, declarative profile: six emptiness checks, NULL and surplus customer and
    order keys (surplus = rows minus distinct non-NULL keys)."""
    frames = [row_count(df, f"n_{t}") for t, df in bronze.items()] + [
        bronze["customers"].agg(
            F.count_if(F.col("customer_id").isNull()).alias("null_c"),
            (F.count(F.lit(1)) - F.countDistinct("customer_id")).alias("dup_c"),
        ),
        bronze["orders"].agg(
            F.count_if(F.col("order_id").isNull()).alias("null_o"),
            (F.count(F.lit(1)) - F.countDistinct("order_id")).alias("dup_o"),
        ),
    ]
    checks = [(f"{t}_empty", (F.col(f"n_{t}") == 0).cast("bigint")) for t in bronze] + [
        ("customers_null_keys", F.col("null_c")),
        ("orders_null_keys", F.col("null_o")),
        ("customers_duplicate_keys", F.col("dup_c")),
        ("orders_duplicate_keys", F.col("dup_o")),
    ]
    return check_rows(one_row(frames), _rows(1, checks), CHECK_FIELDS)


def declarative_gate_silver(silver: dict[str, DataFrame]) -> DataFrame:
    """Gate 2, declarative profile: three reference checks (NULL keys match nothing) and
    negative totals."""
    o, i = silver["stg_orders"], silver["stg_order_items"]
    frames = [
        orphan_count(o, silver["stg_customers"], "customer_id", "customer_id", "o_c", with_null=True),
        orphan_count(i, o, "order_id", "order_id", "i_o", with_null=True),
        orphan_count(i, silver["stg_products"], "product_id", "product_id", "i_p", with_null=True),
        o.agg(F.count_if(F.col("total_amount") < 0).alias("neg")),
    ]
    checks = [
        ("orders_invalid_customer", F.col("o_c")),
        ("order_items_invalid_order", F.col("i_o")),
        ("order_items_invalid_product", F.col("i_p")),
        ("orders_negative_amounts", F.col("neg")),
    ]
    return check_rows(one_row(frames), _rows(2, checks), CHECK_FIELDS)


def declarative_gate_gold(gold: dict[str, DataFrame]) -> DataFrame:
    """Gate 3, declarative profile: three core tables non-empty, no NULL customer keys."""
    frames = [
        gold["dim_customers"].agg(
            F.count(F.lit(1)).alias("n_c"), F.count_if(F.col("customer_id").isNull()).alias("null_c")
        ),
        row_count(gold["dim_products"], "n_p"),
        row_count(gold["fact_sales"], "n_s"),
    ]
    checks = [
        ("dim_customers_empty", (F.col("n_c") == 0).cast("bigint")),
        ("dim_products_empty", (F.col("n_p") == 0).cast("bigint")),
        ("fact_sales_empty", (F.col("n_s") == 0).cast("bigint")),
        ("dim_customers_null_keys", F.col("null_c")),
    ]
    return check_rows(one_row(frames), _rows(3, checks), CHECK_FIELDS)


def declarative_gate_verdicts(checks: DataFrame) -> DataFrame:
    """Verdicts in the declarative wording: 'GATE n FAILED: ' and the failed checks,
    without a failure count."""
    return gate_verdicts(checks, DECLARATIVE_PASS_MESSAGES, with_count=False)
