"""Layer refreshes and the gated Bronze-to-Gold run.

Silver is built from Bronze and published; Gold is built from the *published* Silver
tables (read back from storage, not recomputed from Bronze), then published. Each
gate is evaluated as a distributed aggregate and only its one-row verdict reaches the
driver, which decides whether the next layer is built. A failed gate leaves the
published tables of later layers as they were.
"""

from __future__ import annotations

from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from strata.context import RunContext
from strata.functions import ntz_lit
from strata.functions.frames import union_all
from strata.operators import anomalies, gates, gold, governance, history, profiling, scoring, silver
from strata.sources.tables import ENTITIES, Bronze, if_present
from strata.sources.warehouse import Warehouse

SUMMARY_TABLES = [
    ("BRONZE", ["CUSTOMERS", "ORDERS", "ORDER_ITEMS", "PRODUCTS", "PAYMENTS", "SHIPMENTS"]),
    ("SILVER", ["STG_CUSTOMERS", "STG_ORDERS", "STG_ORDER_ITEMS", "STG_PRODUCTS", "STG_PAYMENTS", "STG_SHIPMENTS"]),
    (
        "GOLD",
        [
            "DIM_CUSTOMERS", "DIM_PRODUCTS", "DIM_DATES", "FACT_SALES", "FACT_DAILY_REVENUE",
            "FACT_PAYMENT_SUMMARY", "FACT_SHIPMENT_PERFORMANCE", "CUSTOMER_RFM_SCORES",
        ],
    ),
]

# Log names in the warehouse.
PROFILE_LOG = "data_profile_log"
ANOMALY_LOG = "anomaly_flags"
RUN_SUMMARY_LOG = "pipeline_run_summary"
METRIC_HISTORY = "metric_results"
RFM_SNAPSHOT = "customer_rfm_scores"
GATE_LOG = "gate_runs"
ORDER_HISTORY = "order_history"
ORDER_BATCHES = "order_history_batches"


def _version(ctx: RunContext) -> str:
    return f"{ctx.run_id}.{datetime.now().strftime('%Y%m%dT%H%M%S%f')}"


def _counts_frame(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    schema = StructType([StructField("table_name", StringType()), StructField("row_count", LongType())])
    return spark.createDataFrame(counts, schema)


def _tagged(df: DataFrame, layer: str, name: str, column_tags: dict | None) -> DataFrame:
    if not column_tags:
        return df
    return governance.with_column_tags(df, column_tags.get((layer.upper(), name.upper()), {}))


def silver_refresh(
    wh: Warehouse, bronze: Bronze, ctx: RunContext, column_tags: dict | None = None
) -> DataFrame:
    """Rebuild and publish the six Silver tables; one (table_name, row_count) row each."""
    models = silver.build_silver(bronze, ctx.as_of)
    frames = {name: _tagged(df, "silver", name, column_tags) for name, df in models.items()}
    return _counts_frame(wh.spark, wh.publish_all(frames, "silver", _version(ctx)))


def published_silver(wh: Warehouse) -> dict[str, DataFrame]:
    return wh.read_layer("silver", silver.SILVER_TABLES)


def published_gold(wh: Warehouse) -> dict[str, DataFrame]:
    return wh.read_layer("gold", gold.GOLD_TABLES)


def gold_refresh(
    wh: Warehouse, ctx: RunContext, silver_tables: dict[str, DataFrame] | None = None, column_tags: dict | None = None
) -> DataFrame:
    """Rebuild and publish the seven Gold tables from published Silver."""
    s = silver_tables if silver_tables is not None else published_silver(wh)
    with gold.kept_by_order(s) as shared:
        models = gold.build_gold(shared, ctx.as_of)
        frames = {name: _tagged(df, "gold", name, column_tags) for name, df in models.items()}
        return _counts_frame(wh.spark, wh.publish_all(frames, "gold", _version(ctx)))


def merge_order_history(wh: Warehouse, states: DataFrame, ctx: RunContext) -> DataFrame:
    """Bring the published order history up to date with ``states``, and return it.

    The rows taken per batch are published together with the history, so a run that stops midway leaves
    both as they were. Only batches after the last one taken are merged. If an earlier batch has
    grown since, or rows without a batch number came, the history is built anew from all batches.
    """
    tables = wh.read_layer("silver", [ORDER_HISTORY, ORDER_BATCHES])
    sizes = {r["batch_no"]: r["count"] for r in states.groupBy("batch_no").count().collect()}  # one row per batch
    taken = {r["batch_no"]: r["count"] for r in tables[ORDER_BATCHES].collect()} if tables else {}
    if tables and sizes == taken:
        return tables[ORDER_HISTORY]
    last = max((b for b in taken if b is not None), default=None)
    if last is not None and {b: n for b, n in sizes.items() if b is None or b <= last} == taken:
        versions = history.merge_order_states(tables[ORDER_HISTORY], states.where(F.col("batch_no") > last))
    else:
        versions = history.order_versions(states)
    batches = wh.spark.createDataFrame(list(sizes.items()), "batch_no bigint, count bigint").coalesce(1)
    wh.publish_all({ORDER_HISTORY: versions, ORDER_BATCHES: batches}, "silver", _version(ctx))
    return wh.read("silver", ORDER_HISTORY)


def profile_bronze(wh: Warehouse, bronze: Bronze, ctx: RunContext) -> DataFrame:
    """Profile the Bronze tables, append to the profile log, return this run's rows."""
    tables = {name.upper(): df for name, df in bronze.tables().items()}
    wh.append_log(profiling.profile_tables(tables, ctx.run_id, ctx.now), PROFILE_LOG, ctx.run_id)
    return wh.read_log(PROFILE_LOG, ctx.run_id)


def flag_anomalies(wh: Warehouse, silver_tables: dict[str, DataFrame], ctx: RunContext) -> DataFrame:
    """Run the anomaly rules, append the flags to the anomaly log, return this run's rows."""
    flags = anomalies.stamp_flags(anomalies.anomaly_rows(silver_tables, ctx.as_of), ctx.run_id, ctx.now)
    wh.append_log(flags, ANOMALY_LOG, ctx.run_id)
    return wh.read_log(ANOMALY_LOG, ctx.run_id)


def score_customers(wh: Warehouse, dim_customers: DataFrame, ctx: RunContext) -> DataFrame:
    """Replace the RFM snapshot with fresh scores (empty when nobody bought).

    The buyers' four scoring columns are persisted for the cut searches and the
    scoring pass, then released once the snapshot is written.
    """
    narrow = scoring.buyers(dim_customers).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        cuts = scoring.rfm_cuts(narrow)
        wh.write_snapshot(scoring.rfm_scores(narrow, ctx.now, cuts), RFM_SNAPSHOT, _version(ctx))
    finally:
        narrow.unpersist()
    return wh.read("gold", RFM_SNAPSHOT)


def summary_counts(tables: dict[tuple[str, str], DataFrame | None]) -> list[tuple[str, str, DataFrame | None]]:
    out = []
    for layer, names in SUMMARY_TABLES:
        for n in names:
            out.append((layer, n, tables.get((layer, n))))
    return out


def run_summary_rows(spark: SparkSession, tables: dict[tuple[str, str], DataFrame | None], ctx: RunContext) -> DataFrame:
    """Row count of each of the 20 pipeline tables (-1 when unreadable), as one job."""
    parts = []
    for layer, name, df in summary_counts(tables):
        if df is None:
            part = spark.range(1).select(F.lit(-1).cast("bigint").alias("row_count"))
        else:
            part = df.agg(F.count(F.lit(1)).alias("row_count"))
        parts.append(part.select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count"))
    return union_all(parts).select(
        F.lit(ctx.run_id).alias("run_id"),
        "layer",
        "table_name",
        "row_count",
        ntz_lit(ctx.now).alias("run_timestamp"),
    )


def record_run_summary(wh: Warehouse, tables: dict[tuple[str, str], DataFrame | None], ctx: RunContext) -> DataFrame:
    """Append this run's table row counts to the run history; return them."""
    wh.append_log(run_summary_rows(wh.spark, tables, ctx), RUN_SUMMARY_LOG, ctx.run_id)
    return wh.read_log(RUN_SUMMARY_LOG, ctx.run_id)


def layer_tables(bronze: Bronze, s: dict[str, DataFrame], g: dict[str, DataFrame], rfm: DataFrame | None):
    """Map (LAYER, TABLE) to DataFrames for the run summary; None where an input is missing."""
    out: dict[tuple[str, str], DataFrame | None] = {}
    for e in ENTITIES:
        out[("BRONZE", e.upper())] = if_present(lambda: getattr(bronze, e))
    for layer, tables in (("SILVER", s), ("GOLD", g)):
        for n in tables:
            out[(layer, n.upper())] = if_present(lambda: tables[n])
    out[("GOLD", "CUSTOMER_RFM_SCORES")] = rfm
    return out


def _verdict(checks: DataFrame) -> tuple[bool, str]:
    row = gates.gate_verdicts(checks).first()
    return bool(row["passed"]), row["verdict"]


STEPS = ["gate_1", "profile", "silver", "anomalies", "gate_2", "gold", "enrich", "gate_3"]


def gated_refresh(wh: Warehouse, bronze: Bronze, ctx: RunContext, column_tags: dict | None = None) -> DataFrame:
    """The whole refresh, each layer built only when the gate before it passes.

    Returns one (step_no, step_name, status) row per step; the verdict messages are
    kept in ``verdict``.
    """
    status: dict[str, tuple[str, str | None]] = {}
    ok1, msg1 = _verdict(gates.gate_bronze(bronze.tables()))
    status["gate_1"] = ("PASSED" if ok1 else "FAILED", msg1)
    profile_bronze(wh, bronze, ctx)
    status["profile"] = ("DONE", None)
    if ok1:
        silver_refresh(wh, bronze, ctx, column_tags)
        status["silver"] = ("DONE", None)
        s = published_silver(wh)
        flag_anomalies(wh, s, ctx)
        status["anomalies"] = ("DONE", None)
        ok2, msg2 = _verdict(gates.gate_silver(s))
        status["gate_2"] = ("PASSED" if ok2 else "FAILED", msg2)
        if ok2:
            gold_refresh(wh, ctx, s, column_tags)
            status["gold"] = ("DONE", None)
            g = published_gold(wh)
            rfm = score_customers(wh, g["dim_customers"], ctx)
            record_run_summary(wh, layer_tables(bronze, s, g, rfm), ctx)
            status["enrich"] = ("DONE", None)
            ok3, msg3 = _verdict(gates.gate_gold(s, g))
            status["gate_3"] = ("PASSED" if ok3 else "FAILED", msg3)
    rows = [(i + 1, step, *status.get(step, ("SKIPPED", None))) for i, step in enumerate(STEPS)]
    report = wh.spark.createDataFrame(rows, "step_no int, step_name string, status string, verdict string")
    wh.append_log(report.withColumn("run_id", F.lit(ctx.run_id)), GATE_LOG, ctx.run_id)
    return report.select("step_no", "step_name", "status")
