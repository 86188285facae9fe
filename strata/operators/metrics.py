"""Quality monitors: metric bindings evaluated on tables, and their history.

A binding names a table, a metric and its argument columns. Bindings are
configuration (a few dozen rows), so they are read to the driver to shape the plan:
each bound table is scanned once by one aggregate holding all of its metrics, and the
results are joined back to the bindings. Measurements are data and stay distributed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import ntz_lit
from strata.operators.checks import monitor_surplus, one_row, orphan_count

# Metrics that count violating rows: 0 passes.
VIOLATION_METRICS = ["NULL_COUNT", "DUPLICATE_COUNT", "DMF_POSITIVE_AMOUNTS", "DMF_ORDERS_CUSTOMER_FK"]

# Tables whose bindings the metric inventory lists: (schema, table).
MONITORED_TABLES = [
    ("BRONZE", "CUSTOMERS"),
    ("BRONZE", "ORDERS"),
    ("BRONZE", "PRODUCTS"),
    ("BRONZE", "ORDER_ITEMS"),
    ("BRONZE", "PAYMENTS"),
    ("BRONZE", "SHIPMENTS"),
    ("SILVER", "STG_CUSTOMERS"),
    ("SILVER", "STG_ORDERS"),
    ("SILVER", "STG_PRODUCTS"),
    ("GOLD", "DIM_CUSTOMERS"),
    ("GOLD", "DIM_PRODUCTS"),
    ("GOLD", "FACT_SALES"),
]

HISTORY_COLUMNS = ["measurement_time", "table_schema", "table_name", "metric_name", "argument_names", "value"]


def table_key(schema: str, name: str) -> str:
    """Name of a bound table in the layered table map: bronze_x, stg_x, dim_x, fact_x."""
    s, n = schema.upper(), name.lower()
    return f"bronze_{n}" if s == "BRONZE" else n


def _first_arg(args: str) -> str:
    return args.split(",")[0].strip().lower()


def measure(
    tables: dict[str, DataFrame],
    bindings: DataFrame,
    now,
    freshness: DataFrame | None = None,
    customers_key: str = "bronze_customers",
) -> DataFrame:
    """Evaluate every STARTED binding; one history row per binding.

    ``tables`` maps ``table_key`` names to DataFrames. ``freshness`` holds
    (entity, freshness_seconds) per Bronze feed for the FRESHNESS metric.
    """
    started = bindings.where(F.col("schedule_status") == "STARTED")
    plan = [r.asDict() for r in started.select(
        "table_schema", "ref_entity_name", "metric_name", "ref_arguments"
    ).distinct().collect()]
    frames = []
    values = []
    per_table: dict[str, list] = {}
    for i, b in enumerate(sorted(plan, key=lambda r: tuple(str(v) for v in r.values()))):
        key = table_key(b["table_schema"], b["ref_entity_name"])
        metric = b["metric_name"]
        arg = _first_arg(b["ref_arguments"] or "")
        alias = f"m{i}"
        df = tables.get(key)
        if metric == "FRESHNESS":
            entity = b["ref_entity_name"].lower() if b["table_schema"].upper() == "BRONZE" else None
            if freshness is not None and entity is not None:
                frames.append(
                    freshness.where(F.col("entity") == entity).agg(F.max("freshness_seconds").alias(alias))
                )
            else:
                frames.append(one_row_null(tables, alias))
        elif df is None:
            frames.append(one_row_null(tables, alias))
        elif metric == "NULL_COUNT":
            per_table.setdefault(key, []).append(F.count_if(F.col(arg).isNull()).alias(alias))
        elif metric == "DUPLICATE_COUNT":
            per_table.setdefault(key, []).append(monitor_surplus(arg).alias(alias))
        elif metric == "ROW_COUNT":
            per_table.setdefault(key, []).append(F.count(F.lit(1)).alias(alias))
        elif metric == "DMF_POSITIVE_AMOUNTS":
            per_table.setdefault(key, []).append(F.count_if(F.col(arg) < 0).alias(alias))
        elif metric == "DMF_ORDERS_CUSTOMER_FK":
            frames.append(orphan_count(df, tables[customers_key], "customer_id", "customer_id", alias))
        else:
            frames.append(one_row_null(tables, alias))
        values.append((b, alias))
    frames += [tables[k].agg(*aggs) for k, aggs in per_table.items()]
    if not values:
        return started.select(
            ntz_lit(now).alias("measurement_time"),
            "table_schema",
            F.col("ref_entity_name").alias("table_name"),
            "metric_name",
            F.col("ref_arguments").alias("argument_names"),
            F.lit(None).cast("bigint").alias("value"),
        ).where(F.lit(False))
    wide = one_row(frames)
    structs = [
        F.struct(
            F.lit(b["table_schema"]).alias("table_schema"),
            F.lit(b["ref_entity_name"]).alias("table_name"),
            F.lit(b["metric_name"]).alias("metric_name"),
            F.lit(b["ref_arguments"]).alias("argument_names"),
            F.col(alias).cast("bigint").alias("value"),
        )
        for b, alias in values
    ]
    measured = wide.select(F.inline(F.array(*structs)))
    # One row per STARTED binding row (repeated bindings repeat their measurement).
    keys = ["table_schema", "table_name", "metric_name", "argument_names"]
    bound = started.select(
        "table_schema",
        F.col("ref_entity_name").alias("table_name"),
        "metric_name",
        F.col("ref_arguments").alias("argument_names"),
    )
    return bound.join(measured, keys).select(
        ntz_lit(now).alias("measurement_time"), *keys, "value"
    )


def one_row_null(tables: dict[str, DataFrame], alias: str) -> DataFrame:
    """A one-row frame holding a NULL measurement."""
    any_df = next(iter(tables.values()))
    return any_df.sparkSession.range(1).select(F.lit(None).cast("bigint").alias(alias))


def metric_status(metric, value) -> F.Column:
    """Display status of a measurement by metric kind; NULL value gives NULL."""
    v = value.cast("string")
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(metric.isin(VIOLATION_METRICS), F.when(value == 0, "PASS").otherwise(F.concat(F.lit("FAIL ("), v, F.lit(")"))))
        .when(metric == "ROW_COUNT", F.when(value > 0, "OK").otherwise("EMPTY"))
        .when(metric == "FRESHNESS", F.concat(v, F.lit("s ago")))
        .otherwise(v)
    )


def latest_metric_status(history: DataFrame) -> DataFrame:
    """Newest measurement per table, metric and arguments, with a display status.

    The newest row is the maximum of (measurement_time, value) with NULL values lowest,
    taken as an aggregate so it combines map-side instead of sorting each group.
    """
    keys = ["table_schema", "table_name", "metric_name", "argument_names"]
    latest = history.groupBy(*keys).agg(
        F.max(F.struct("measurement_time", "value")).alias("m")
    )
    return latest.select(
        *keys,
        F.col("m.value").alias("value"),
        metric_status(F.col("metric_name"), F.col("m.value")).alias("status"),
        F.col("m.measurement_time").alias("measurement_time"),
    )


def quality_scorecard(history: DataFrame) -> DataFrame:
    """Passing and failing latest statuses, and all history rows."""
    status = latest_metric_status(history).agg(
        F.count_if(F.col("status").startswith("PASS") | F.col("status").startswith("OK")).alias("passing"),
        F.count_if(F.col("status").startswith("FAIL")).alias("failing"),
    )
    total = history.agg(F.count(F.lit(1)).alias("total_results"))
    return status.crossJoin(total).select(
        F.col("passing").cast("bigint"), F.col("failing").cast("bigint"), "total_results"
    )


def metric_trend(history: DataFrame, metric: str = "NULL_COUNT") -> DataFrame:
    """One metric's history, labelled schema.table, in time order."""
    label = F.concat(F.col("table_schema"), F.lit("."), F.col("table_name"))
    return (
        history.where(F.col("metric_name") == metric)
        .select("measurement_time", label.alias("label"), "argument_names", "value")
        .orderBy("measurement_time", "label")
    )


def metric_inventory(bindings: DataFrame, monitored=MONITORED_TABLES) -> DataFrame:
    """Bindings on the monitored tables."""
    cond = reduce(
        lambda a, b: a | b,
        [(F.col("table_schema") == s) & (F.col("ref_entity_name") == t) for s, t in monitored],
    )
    return bindings.where(cond).select(
        "table_schema", "ref_entity_name", "metric_name", "ref_arguments", "schedule", "schedule_status"
    )
