"""What changed over time: run logs, data-quality incidents and the versions of orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import clean_lower, clean_upper

#: Metrics that count faults, so that any value above 0 is a failure.
FAULT_METRICS = ["NULL_COUNT", "DUPLICATE_COUNT", "DMF_POSITIVE_AMOUNTS", "DMF_ORDERS_CUSTOMER_FK"]

#: What makes a version of an order.
ORDER_STATE = ["customer_id", "order_date", "status", "channel", "total_amount"]

#: The row count of a table that a run could not read.
UNREADABLE = -1


def row_history(runs: DataFrame) -> DataFrame:
    """Every row of the run log with ``row_change``: the growth since the nearest earlier run
    that could read the table. NULL where this run could not, or no earlier one could."""
    earlier = Window.partitionBy("layer", "table_name").orderBy("run_timestamp", "run_id").rowsBetween(Window.unboundedPreceding, -1)
    readable = F.when(F.col("row_count") != UNREADABLE, F.col("row_count"))
    return runs.select(
        "run_id", "layer", "table_name", "row_count",
        (readable - F.last(readable, ignorenulls=True).over(earlier)).alias("row_change"), "run_timestamp",
    )


def null_hotspots(profiles: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` columns with the highest NULL percentage in any profiling run, and the newest run that measured it."""
    measured = profiles.where("metric = 'NULL_PCT'").where(F.col("metric_value").rlike(r"^[0-9]+(\.[0-9]+)?\z")).withColumn(
        "null_pct", F.col("metric_value").cast("double")
    )
    top = F.max(F.struct("null_pct", "profiled_at", "profile_run_id"))
    columns = (
        measured.where("null_pct > 0").groupBy("table_name", "column_name")
        .agg(top.alias("top"), F.count_distinct("profile_run_id").alias("runs_with_nulls"))
        .select("table_name", "column_name", "top.*", "runs_with_nulls")
    )
    order = [F.desc("null_pct"), "table_name", "column_name"]
    return columns.orderBy(*order).limit(k).select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "table_name", "column_name", "null_pct", "profile_run_id", "profiled_at", "runs_with_nulls",
    )


def quality_incidents(measurements: DataFrame, metrics: list[str] = FAULT_METRICS) -> DataFrame:
    """One row per unbroken spell of failing measurements of a check, with the time it recovered.

    Measurements of one series at one time count once, with their greatest value.
    """
    series = ["table_schema", "table_name", "metric_name", "argument_names"]
    once = (
        measurements.where(F.col("metric_name").isin(metrics) & F.col("value").isNotNull())
        .groupBy(*series, "measurement_time").agg(F.max("value").alias("value"))
    )
    # Each passing measurement opens a spell, which holds it and the failures up to the next one.
    in_time = Window.partitionBy(*series).orderBy("measurement_time")
    failed, at = F.col("value") != 0, F.col("measurement_time")
    spells = (
        once.withColumn("spell", F.count_if(~failed).over(in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy(*series, "spell").agg(
            F.min(F.when(~failed, at)).alias("passed_at"), F.min(F.when(failed, at)).alias("started_at"),
            F.max(F.when(failed, at)).alias("last_failed_at"), F.count_if(failed).alias("failed_measurements"),
            F.max(F.when(failed, F.col("value"))).alias("worst_value"),
        )
    )
    recovered = F.lead("passed_at").over(Window.partitionBy(*series).orderBy("spell"))
    return spells.withColumn("recovered_at", recovered).where("failed_measurements > 0").select(
        *series, "started_at", "last_failed_at", "recovered_at", "failed_measurements", "worst_value"
    )


def order_states(feed: DataFrame) -> DataFrame:
    """Orders as each batch of the feed sent them, with status and channel normalised."""
    return feed.select(
        "order_id", "customer_id", "order_date", clean_upper("status").alias("status"),
        clean_lower("sales_channel").alias("channel"), "total_amount", "batch_no",
    )


def order_versions(states: DataFrame) -> DataFrame:
    """Every version of each order: a state that differs from the one before, and the batches it was valid for."""
    in_turn = Window.partitionBy("order_id").orderBy("batch_no")
    state = F.struct(*ORDER_STATE)
    changed = states.withColumn("before", F.lag(state).over(in_turn)).where(F.col("before").isNull() | ~F.col("before").eqNullSafe(state))
    until = F.lead("batch_no").over(in_turn)
    return changed.select(
        "order_id", F.row_number().over(in_turn).alias("version_no"), *ORDER_STATE,
        F.col("batch_no").alias("valid_from"), until.alias("valid_to"), until.isNull().alias("is_current"),
    )


def merge_order_states(versions: DataFrame, states: DataFrame) -> DataFrame:
    """The history with the states of later batches merged in.

    A version stands for all equal states that followed it, so this equals building the
    history from all batches at once.
    """
    known = versions.select("order_id", *ORDER_STATE, F.col("valid_from").alias("batch_no"))
    return order_versions(known.unionByName(states))
