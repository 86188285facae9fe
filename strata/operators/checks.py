"""Data-quality checks: NULL keys, duplicate keys, orphans, domains, row counts, parity.

Every table is scanned by one fused aggregate that yields all of its counts; the
one-row results are then combined and reshaped into check rows. Duplicate and orphan
checks are grouped or anti-joined on the key, so they are distributed and a hot key
is combined map-side before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import ntz_lit
from strata.functions.frames import side_by_side, union_all

# Keys of the six Bronze feeds, in feed order.
BRONZE_KEYS = {
    "customers": "customer_id",
    "orders": "order_id",
    "order_items": "order_item_id",
    "products": "product_id",
    "payments": "payment_id",
    "shipments": "shipment_id",
}

# (child table, child column, parent table, parent column) of the Bronze references.
BRONZE_RELATIONS = [
    ("orders", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("payments", "order_id", "orders", "order_id"),
    ("shipments", "order_id", "orders", "order_id"),
]

# Allowed values of Silver columns: (table, column, domain).
SILVER_DOMAINS = [
    ("stg_customers", "segment", ["REGULAR", "VIP", "NEW", "PREMIUM"]),
    ("stg_orders", "status", ["SHIPPED", "CANCELLED", "COMPLETED", "PENDING", "RETURNED"]),
    ("stg_payments", "status", ["COMPLETED", "FAILED", "REFUNDED", "PENDING"]),
    ("stg_payments", "payment_method_group", ["CARD", "DIGITAL", "GIFT_CARD", "OTHER"]),
    ("stg_shipments", "status", ["IN_TRANSIT", "DELIVERED", "RETURNED", "OUT_FOR_DELIVERY"]),
    ("stg_shipments", "shipping_speed", ["SAME_DAY", "FAST", "STANDARD", "SLOW", "PENDING"]),
    ("stg_products", "price_tier", ["BUDGET", "MID_RANGE", "PREMIUM", "LUXURY"]),
]


def any_null(cols: list[str]) -> Column:
    """True when any of ``cols`` is NULL."""
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def null_count(cols: list[str]) -> Column:
    """Aggregate: rows where any listed column is NULL."""
    return F.count_if(any_null(cols))


def negative_count(col: str) -> Column:
    """Aggregate: rows whose value is below 0 (zero and NULL pass)."""
    return F.count_if(F.col(col) < 0)


def gate_surplus(key: str) -> Column:
    """Aggregate: rows minus distinct non-NULL keys, so every NULL-key row counts."""
    return F.count(F.lit(1)) - F.countDistinct(key)


def monitor_surplus(key: str) -> Column:
    """Aggregate: rows with a non-NULL key minus distinct non-NULL keys."""
    return F.count(key) - F.countDistinct(key)


def one_row(frames: list[DataFrame]) -> DataFrame:
    """Combine one-row aggregates side by side (each input has exactly one row)."""
    return side_by_side(frames)


def check_rows(metrics: DataFrame, rows: list[tuple[str, ...]], fields: list[str]) -> DataFrame:
    """Reshape one wide row into check rows.

    ``rows`` holds one tuple per output row; each element is either a literal (str,
    int, bool) or a Column over ``metrics``. ``fields`` names the output columns.
    """
    structs = []
    for r in rows:
        parts = [(v if isinstance(v, Column) else F.lit(v)).alias(f) for v, f in zip(r, fields)]
        structs.append(F.struct(*parts))
    return metrics.select(F.inline(F.array(*structs)))


def duplicate_key_values(df: DataFrame, key: str) -> DataFrame:
    """Key values (NULL counting as one value) seen in more than one row, with counts."""
    return (
        df.groupBy(F.col(key).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def key_summary(df: DataFrame, key: str, required: list[str], name: str) -> DataFrame:
    """One row from one grouping by ``key``: all rows (``n_<name>``), those with a NULL in a required
    column (``null_<name>``), and key values, NULL as one, found more than once (``dup_<name>``)."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"), null_count(required).alias("_nulls"))
    return per_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).alias(f"n_{name}"), F.coalesce(F.sum("_nulls"), F.lit(0)).alias(f"null_{name}"),
        F.count_if(F.col("_rows") > 1).alias(f"dup_{name}"),
    )


def orphan_rows(
    child: DataFrame, parent: DataFrame, child_col: str, parent_col: str, with_null: bool = False
) -> DataFrame:
    """Child rows whose key matches no parent row; NULL keys only when ``with_null``.

    Parent keys are de-duplicated first; the anti join then shuffles both sides on the
    key (or broadcasts the parent keys when adaptive execution finds them small), and
    adaptive skew handling splits a hot child key.
    """
    keys = parent.select(F.col(parent_col).alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
    kept = child if with_null else child.where(F.col(child_col).isNotNull())
    return kept.join(keys, kept[child_col] == keys["_pk"], "left_anti")


def orphan_count(
    child: DataFrame, parent: DataFrame, child_col: str, parent_col: str, alias: str, with_null: bool = False
) -> DataFrame:
    """One row: the number of orphan child rows."""
    return orphan_rows(child, parent, child_col, parent_col, with_null).agg(F.count(F.lit(1)).alias(alias))


def freshness(df: DataFrame, now, time_col: str | None = None) -> DataFrame:
    """One row: whole seconds from a file-backed table's last change to ``now``.

    The last change is the newest file modification time (Spark's ``_metadata``
    column), or the greatest value of ``time_col`` when one is given.
    """
    last = F.col(time_col) if time_col else F.col("_metadata.file_modification_time").cast("timestamp_ntz")
    return df.agg(F.max(last).alias("last_change")).select(
        "last_change",
        F.timestamp_diff("SECOND", F.col("last_change"), ntz_lit(now)).cast("bigint").alias("freshness_seconds"),
    )


def row_count(df: DataFrame, alias: str) -> DataFrame:
    """One row: the table's row count."""
    return df.agg(F.count(F.lit(1)).alias(alias))


# Bronze checks ------------------------------------------------------------------------

def bronze_row_counts(bronze: dict[str, DataFrame]) -> DataFrame:
    """Rows of each Bronze table and whether it is empty."""
    metrics = one_row([row_count(df, f"n_{t}") for t, df in bronze.items()])
    rows = [(t, F.col(f"n_{t}"), F.col(f"n_{t}") == 0) for t in bronze]
    return check_rows(metrics, rows, ["table_name", "row_count", "is_empty"])


NULL_KEY_CHECKS = [
    ("null_order_keys", "orders", ["order_id", "customer_id"]),
    ("null_customer_keys", "customers", ["customer_id", "email"]),
    ("null_product_id", "products", ["product_id"]),
    ("null_item_order_id", "order_items", ["order_id"]),
    ("null_payment_order_id", "payments", ["order_id"]),
    ("null_shipment_order_id", "shipments", ["order_id"]),
]


def null_key_counts(bronze: dict[str, DataFrame]) -> DataFrame:
    """Rows missing required key columns, per check, with a pass flag."""
    frames = [bronze[t].agg(null_count(cols).alias(name)) for name, t, cols in NULL_KEY_CHECKS]
    rows = [
        (name, t, ", ".join(cols), F.col(name), F.col(name) == 0) for name, t, cols in NULL_KEY_CHECKS
    ]
    return check_rows(one_row(frames), rows, ["check_name", "table_name", "columns", "value", "passed"])


def duplicate_keys(bronze: dict[str, DataFrame]) -> DataFrame:
    """Key values that occur more than once in orders, customers and products."""
    parts = [
        duplicate_key_values(bronze[t], BRONZE_KEYS[t]).select(
            F.lit(t).alias("table_name"), F.col("key_value").cast("bigint"), "occurrences"
        )
        for t in ("orders", "customers", "products")
    ]
    return union_all(parts)


def duplicate_counts(bronze: dict[str, DataFrame]) -> DataFrame:
    """Surplus rows per Bronze key in the gate form and the monitor form."""
    frames = [
        df.agg(gate_surplus(BRONZE_KEYS[t]).alias(f"g_{t}"), monitor_surplus(BRONZE_KEYS[t]).alias(f"m_{t}"))
        for t, df in bronze.items()
    ]
    rows = [(t, BRONZE_KEYS[t], F.col(f"g_{t}"), F.col(f"m_{t}")) for t in bronze]
    return check_rows(one_row(frames), rows, ["table_name", "key_column", "gate_surplus", "monitor_surplus"])


def negative_amounts(bronze: dict[str, DataFrame]) -> DataFrame:
    """Rows with a negative money amount in orders and payments."""
    metrics = one_row(
        [
            bronze["orders"].agg(negative_count("total_amount").alias("o")),
            bronze["payments"].agg(negative_count("amount").alias("p")),
        ]
    )
    rows = [
        ("orders", "total_amount", F.col("o"), F.col("o") == 0),
        ("payments", "amount", F.col("p"), F.col("p") == 0),
    ]
    return check_rows(metrics, rows, ["table_name", "column_name", "value", "passed"])


def orphan_counts(bronze: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose parent is missing, with NULL keys skipped and counted."""
    frames = []
    rows = []
    for i, (child, col, parent, pcol) in enumerate(BRONZE_RELATIONS):
        frames.append(orphan_count(bronze[child], bronze[parent], col, pcol, f"o{i}"))
        frames.append(bronze[child].agg(F.count_if(F.col(col).isNull()).alias(f"n{i}")))
        rows.append((child, col, parent, F.col(f"o{i}"), F.col(f"o{i}") + F.col(f"n{i}")))
    return check_rows(
        one_row(frames),
        rows,
        ["child_table", "child_column", "parent_table", "orphans_skip_null", "orphans_with_null"],
    )


# Each expectation: (name, table, kind, column); kinds are null, duplicate, negative, orphan.
BRONZE_EXPECTATIONS = [
    ("NO_NULL_CUSTOMER_IDS", "customers", "null", "customer_id"),
    ("NO_NULL_ORDER_IDS", "orders", "null", "order_id"),
    ("NO_NULL_ORDER_ITEM_IDS", "order_items", "null", "order_item_id"),
    ("NO_NULL_PRODUCT_IDS", "products", "null", "product_id"),
    ("NO_NULL_PAYMENT_IDS", "payments", "null", "payment_id"),
    ("NO_NULL_SHIPMENT_IDS", "shipments", "null", "shipment_id"),
    ("NO_DUPLICATE_CUSTOMER_IDS", "customers", "duplicate", "customer_id"),
    ("NO_DUPLICATE_ORDER_IDS", "orders", "duplicate", "order_id"),
    ("NO_DUPLICATE_ORDER_ITEM_IDS", "order_items", "duplicate", "order_item_id"),
    ("NO_DUPLICATE_PRODUCT_IDS", "products", "duplicate", "product_id"),
    ("NO_DUPLICATE_SHIPMENT_IDS", "shipments", "duplicate", "shipment_id"),
    ("ALL_AMOUNTS_POSITIVE", "orders", "negative", "total_amount"),
    ("ALL_PAYMENT_AMOUNTS_POSITIVE", "payments", "negative", "amount"),
    ("ALL_ORDERS_HAVE_CUSTOMERS", "orders", "orphan", "customer_id"),
]


def bronze_expectations(bronze: dict[str, DataFrame]) -> DataFrame:
    """The fourteen named zero-valued expectations on the Bronze tables."""
    per_table: dict[str, list[Column]] = {}
    frames = []
    rows = []
    for i, (name, table, kind, col) in enumerate(BRONZE_EXPECTATIONS):
        alias = f"e{i}"
        if kind == "null":
            per_table.setdefault(table, []).append(F.count_if(F.col(col).isNull()).alias(alias))
        elif kind == "duplicate":
            per_table.setdefault(table, []).append(monitor_surplus(col).alias(alias))
        elif kind == "negative":
            per_table.setdefault(table, []).append(negative_count(col).alias(alias))
        else:
            frames.append(orphan_count(bronze[table], bronze["customers"], col, "customer_id", alias))
        rows.append((name, table, F.col(alias), F.col(alias) == 0))
    frames += [bronze[t].agg(*aggs) for t, aggs in per_table.items()]
    return check_rows(one_row(frames), rows, ["expectation_name", "table_name", "value", "passed"])


def accepted_values(silver: dict[str, DataFrame], domains=SILVER_DOMAINS) -> DataFrame:
    """Silver values outside their allowed domains, with row counts per bad value."""
    parts = []
    for table, col, values in domains:
        df = silver[table]
        parts.append(
            df.where(F.col(col).isNotNull() & ~F.col(col).isin(values))
            .groupBy(F.col(col).alias("bad_value"))
            .agg(F.count(F.lit(1)).alias("bad_rows"))
            .select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "bad_value", "bad_rows")
        )
    return union_all(parts)


# (Gold table, Silver table) pairs expected to match one to one.
PARITY_PAIRS = [
    ("fact_sales", "stg_orders"),
    ("dim_customers", "stg_customers"),
    ("dim_products", "stg_products"),
    ("fact_shipment_performance", "stg_shipments"),
    ("fact_payment_summary", "stg_orders"),
]


def row_parity(silver: dict[str, DataFrame], gold: dict[str, DataFrame]) -> DataFrame:
    """Row counts of Gold tables against the Silver tables they should match."""
    needed_gold = sorted({g for g, _ in PARITY_PAIRS})
    needed_silver = sorted({s for _, s in PARITY_PAIRS})
    metrics = one_row(
        [row_count(gold[g], f"g_{g}") for g in needed_gold] + [row_count(silver[s], f"s_{s}") for s in needed_silver]
    )
    rows = [
        (g, s, F.col(f"g_{g}"), F.col(f"s_{s}"), F.col(f"g_{g}") == F.col(f"s_{s}")) for g, s in PARITY_PAIRS
    ]
    return check_rows(metrics, rows, ["gold_table", "silver_table", "gold_rows", "silver_rows", "passed"])
