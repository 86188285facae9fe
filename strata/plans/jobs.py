"""One runnable job per named computation.

Each job takes a session and the folder holding the input tables
(``<folder>/<table>.parquet``), applies the default run context, and returns a
DataFrame. Jobs that write (layer refreshes, logs, snapshots) keep their tables in a
workspace under the cluster's checkpoint folder, keyed by the input folder, and use a
fixed run id, so rerunning a job over the same inputs is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.context import RunContext
from strata.operators import (
    anomalies,
    changes,
    checks,
    gates,
    model_tests,
    gold,
    governance,
    history,
    metrics,
    profiling,
    reports,
    rollups,
    scoring,
    silver,
)
from strata.plans import inventory, refresh
from strata.functions.frames import union_all as union_all_frames
from strata.session import bound_tasks, workspace_for
from strata.sources import landing
from strata.sources.tables import ENTITIES, if_present, load_bronze, read_table
from strata.sources.warehouse import Warehouse
from strata.streaming import ingest, pipeline_trigger

CTX = RunContext()


def _bronze(spark: SparkSession, sf_dir: str):
    return load_bronze(spark, sf_dir)


def _silver(spark: SparkSession, sf_dir: str) -> dict[str, DataFrame]:
    return silver.build_silver(_bronze(spark, sf_dir), CTX.as_of)


def _gold(spark: SparkSession, sf_dir: str) -> dict[str, DataFrame]:
    return gold.build_gold(_silver(spark, sf_dir), CTX.as_of)


def _warehouse(spark: SparkSession, sf_dir: str) -> Warehouse:
    return Warehouse(spark, workspace_for(spark, sf_dir), register=False)


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return read_table(spark, sf_dir, name)


# Silver models ----------------------------------------------------------------------

def stg_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    return silver.stg_customers(_bronze(spark, sf_dir).customers, CTX.as_of)


def stg_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    return silver.stg_orders(_bronze(spark, sf_dir).orders, CTX.as_of)


def stg_order_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    b = _bronze(spark, sf_dir)
    return silver.stg_order_items(b.order_items, b.products)


def stg_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    return silver.stg_products(_bronze(spark, sf_dir).products)


def stg_payments(spark: SparkSession, sf_dir: str) -> DataFrame:
    b = _bronze(spark, sf_dir)
    return silver.stg_payments(b.payments, b.orders)


def stg_shipments(spark: SparkSession, sf_dir: str) -> DataFrame:
    return silver.stg_shipments(_bronze(spark, sf_dir).shipments)


# Rollups and Gold models --------------------------------------------------------------

def order_item_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    return rollups.order_item_rollup(stg_order_items(spark, sf_dir))


def order_payment_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    return rollups.order_payment_rollup(stg_payments(spark, sf_dir))


def order_shipment_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    return rollups.order_shipment_rollup(stg_shipments(spark, sf_dir))


def dim_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    s = _silver(spark, sf_dir)
    return gold.dim_customers(s["stg_customers"], s["stg_orders"], s["stg_payments"], CTX.as_of)


def dim_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    bound_tasks(spark)  # every order line is sorted and hashed
    s = _silver(spark, sf_dir)
    return gold.dim_products(s["stg_products"], s["stg_order_items"], s["stg_orders"])


def dim_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    return gold.dim_dates(stg_orders(spark, sf_dir))


def fact_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    s = _silver(spark, sf_dir)
    return gold.fact_sales(
        s["stg_orders"], s["stg_customers"], s["stg_order_items"], s["stg_payments"], s["stg_shipments"]
    )


def fact_daily_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    s = _silver(spark, sf_dir)
    return gold.fact_daily_revenue(s["stg_orders"], s["stg_order_items"])


def fact_payment_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    s = _silver(spark, sf_dir)
    return gold.fact_payment_summary(s["stg_orders"], s["stg_payments"])


def fact_shipment_performance(spark: SparkSession, sf_dir: str) -> DataFrame:
    s = _silver(spark, sf_dir)
    return gold.fact_shipment_performance(s["stg_shipments"], s["stg_orders"], s["stg_customers"])


# Layer refreshes ------------------------------------------------------------------------

def _column_tags(spark: SparkSession, sf_dir: str):
    return governance.column_tag_map(_table(spark, sf_dir, "tag_assignments"))


def silver_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    return refresh.silver_refresh(
        _warehouse(spark, sf_dir), _bronze(spark, sf_dir), CTX, _column_tags(spark, sf_dir)
    )


def gold_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    wh = _warehouse(spark, sf_dir)
    tags = _column_tags(spark, sf_dir)
    refresh.silver_refresh(wh, _bronze(spark, sf_dir), CTX, tags)
    return refresh.gold_refresh(wh, CTX, None, tags)


def gated_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    return refresh.gated_refresh(
        _warehouse(spark, sf_dir), _bronze(spark, sf_dir), CTX, _column_tags(spark, sf_dir)
    )


# Checks and gates -------------------------------------------------------------------------

def null_key_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return checks.null_key_counts(_bronze(spark, sf_dir).tables())


def duplicate_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    return checks.duplicate_keys(_bronze(spark, sf_dir).tables())


def duplicate_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return checks.duplicate_counts(_bronze(spark, sf_dir).tables())


def bronze_row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return checks.bronze_row_counts(_bronze(spark, sf_dir).tables())


def negative_amounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return checks.negative_amounts(_bronze(spark, sf_dir).tables())


def orphan_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return checks.orphan_counts(_bronze(spark, sf_dir).tables())


def bronze_expectations(spark: SparkSession, sf_dir: str) -> DataFrame:
    return checks.bronze_expectations(_bronze(spark, sf_dir).tables())


def accepted_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    return checks.accepted_values(_silver(spark, sf_dir))


def row_parity(spark: SparkSession, sf_dir: str) -> DataFrame:
    s = _silver(spark, sf_dir)
    return checks.row_parity(s, gold.build_gold(s, CTX.as_of))


def model_contract_tests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Column tests on the six Silver and seven Gold models."""
    s = _silver(spark, sf_dir)
    g = gold.build_gold(s, CTX.as_of)
    return model_tests.model_contract_tests({**dict(s.items()), **dict(g.items())})


def gate_bronze(spark: SparkSession, sf_dir: str) -> DataFrame:
    return gates.gate_bronze(_bronze(spark, sf_dir).tables())


def gate_silver(spark: SparkSession, sf_dir: str) -> DataFrame:
    return gates.gate_silver(_silver(spark, sf_dir))


def gate_gold(spark: SparkSession, sf_dir: str) -> DataFrame:
    s = _silver(spark, sf_dir)
    return gates.gate_gold(s, gold.build_gold(s, CTX.as_of))


def declarative_gate_checks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The three gates in the declarative profile (10, 4 and 4 checks)."""
    b = _bronze(spark, sf_dir)
    s = silver.build_silver(b, CTX.as_of)
    g = gold.build_gold(s, CTX.as_of)
    return union_all_frames(
        [gates.declarative_gate_bronze(b.tables()), gates.declarative_gate_silver(s), gates.declarative_gate_gold(g)]
    )


def declarative_gate_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One verdict per gate of the declarative profile, in its wording."""
    return gates.declarative_gate_verdicts(declarative_gate_checks(spark, sf_dir))


def gate_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    all_checks = gate_bronze(spark, sf_dir).unionByName(gate_silver(spark, sf_dir)).unionByName(gate_gold(spark, sf_dir))
    return gates.gate_verdicts(all_checks)


# Monitors -----------------------------------------------------------------------------------

def _monitored_tables(spark: SparkSession, sf_dir: str) -> dict[str, DataFrame]:
    b = _bronze(spark, sf_dir)
    s = silver.build_silver(b, CTX.as_of)
    g = gold.build_gold(s, CTX.as_of)
    out = {f"bronze_{e}": df for e, df in b.tables().items()}
    out.update(s)
    out.update(g)
    return out


def measure_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    lines = _table(spark, sf_dir, "landing_lines")
    fresh = landing.feed_freshness(lines, CTX.now)
    measured = metrics.measure(
        _monitored_tables(spark, sf_dir), _table(spark, sf_dir, "metric_bindings"), CTX.now, fresh
    )
    wh = _warehouse(spark, sf_dir)
    wh.append_log(measured, refresh.METRIC_HISTORY, CTX.run_id)
    return wh.read_log(refresh.METRIC_HISTORY, CTX.run_id)


def metric_inventory(spark: SparkSession, sf_dir: str) -> DataFrame:
    return metrics.metric_inventory(_table(spark, sf_dir, "metric_bindings"))


def latest_metric_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    return metrics.latest_metric_status(_table(spark, sf_dir, "metric_history"))


def quality_scorecard(spark: SparkSession, sf_dir: str) -> DataFrame:
    return metrics.quality_scorecard(_table(spark, sf_dir, "metric_history"))


def metric_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    return metrics.metric_trend(_table(spark, sf_dir, "metric_history"), "NULL_COUNT")


# Landing files ---------------------------------------------------------------------------------

def route_landing_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    return landing.route_files(_table(spark, sf_dir, "landing_lines"))


def read_orders_csv_strict(spark: SparkSession, sf_dir: str) -> DataFrame:
    return landing.read_feed_lines(_table(spark, sf_dir, "landing_lines"), "orders", lenient=False)


def read_orders_csv_lenient(spark: SparkSession, sf_dir: str) -> DataFrame:
    return landing.read_feed_lines(_table(spark, sf_dir, "landing_lines"), "orders", lenient=True)


def quarantine_landing_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    rows = landing.quarantine_rows(_table(spark, sf_dir, "landing_lines"))
    wh = _warehouse(spark, sf_dir)
    wh.append_log(rows, "quarantine", CTX.run_id)
    return wh.read_log("quarantine", CTX.run_id)


def quarantine_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per feed: data lines, strict-load rejects by reason, reject rate and files hit."""
    return landing.quarantine_summary(_table(spark, sf_dir, "landing_lines"))


def landing_lag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per dated feed: late rows (business date over 30 days before arrival) and lag."""
    return landing.landing_lag(_table(spark, sf_dir, "landing_lines"), 30)


def feed_freshness(spark: SparkSession, sf_dir: str) -> DataFrame:
    return landing.feed_freshness(_table(spark, sf_dir, "landing_lines"), CTX.now)


# Change capture ---------------------------------------------------------------------------------

def orders_change_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    return changes.change_feed(_table(spark, sf_dir, "bronze_orders_prior"), _table(spark, sf_dir, "bronze_orders"))


def pending_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    return changes.pending_changes(orders_change_feed(spark, sf_dir))


# Profiling, anomalies, scoring ------------------------------------------------------------------

def profile_bronze(spark: SparkSession, sf_dir: str) -> DataFrame:
    return refresh.profile_bronze(_warehouse(spark, sf_dir), _bronze(spark, sf_dir), CTX)


def _profile_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The profile log rows one run of ``profile_bronze`` appends (computed, not written)."""
    tables = {name.upper(): df for name, df in _bronze(spark, sf_dir).tables().items()}
    return profiling.profile_tables(tables, CTX.run_id, CTX.now)


def latest_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profiling.latest_profile(_profile_log(spark, sf_dir))


def profile_wide(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profiling.profile_wide(latest_profile(spark, sf_dir))


def null_hotspots(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profiling.null_hotspots(latest_profile(spark, sf_dir), 15)


def amount_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    return anomalies.amount_outliers(stg_orders(spark, sf_dir))


def high_discounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return anomalies.high_discounts(stg_order_items(spark, sf_dir))


def dormant_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    s = _silver(spark, sf_dir)
    return anomalies.dormant_customers(s["stg_customers"], s["stg_orders"], CTX.as_of)


def anomaly_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    return refresh.flag_anomalies(_warehouse(spark, sf_dir), _silver(spark, sf_dir), CTX)


def _anomaly_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The anomaly log rows one run of ``anomaly_flags`` appends (computed, not written)."""
    return anomalies.stamp_flags(anomalies.anomaly_rows(_silver(spark, sf_dir), CTX.as_of), CTX.run_id, CTX.now)


def anomaly_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    return anomalies.anomaly_summary(_anomaly_log(spark, sf_dir))


def anomaly_timeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    return anomalies.anomaly_timeline(_anomaly_log(spark, sf_dir))


def anomaly_details(spark: SparkSession, sf_dir: str) -> DataFrame:
    return anomalies.anomaly_details(_anomaly_log(spark, sf_dir), anomalies.ANOMALY_TYPES, 500)


def rfm_quartile_cuts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return scoring.rfm_quartile_cuts(dim_customers(spark, sf_dir))


def rfm_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    return refresh.score_customers(_warehouse(spark, sf_dir), dim_customers(spark, sf_dir), CTX)


def rfm_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    return scoring.rfm_segments(scoring.rfm_scores(dim_customers(spark, sf_dir), CTX.now))


def _layer_tables(spark: SparkSession, sf_dir: str):
    b = _bronze(spark, sf_dir)
    s = silver.build_silver(b, CTX.as_of)
    g = gold.build_gold(s, CTX.as_of)
    rfm = if_present(lambda: scoring.buyers(g["dim_customers"]))
    return refresh.layer_tables(b, s, g, rfm)


def run_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    return refresh.record_run_summary(_warehouse(spark, sf_dir), _layer_tables(spark, sf_dir), CTX)


def layer_row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.layer_row_counts(refresh.run_summary_rows(spark, _layer_tables(spark, sf_dir), CTX))


# Business reports ----------------------------------------------------------------------------------

def kpi_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    g = _gold(spark, sf_dir)
    return reports.kpi_totals(g["dim_customers"], g["dim_products"], g["fact_sales"])


def daily_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.daily_sales(fact_sales(spark, sf_dir))


def revenue_kpis(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.revenue_kpis(fact_daily_revenue(spark, sf_dir))


def daily_revenue_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.daily_revenue_trend(fact_daily_revenue(spark, sf_dir))


def monthly_status_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.monthly_status_revenue(stg_orders(spark, sf_dir))


def channel_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.channel_mix(stg_orders(spark, sf_dir))


def orders_vs_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.orders_vs_customers(fact_daily_revenue(spark, sf_dir))


def customer_kpis(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.customer_kpis(dim_customers(spark, sf_dir))


def segment_tier_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.segment_tier_summary(dim_customers(spark, sf_dir))


def segment_spend(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.segment_spend(dim_customers(spark, sf_dir))


def loyalty_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.loyalty_distribution(dim_customers(spark, sf_dir))


def segment_detail(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.segment_detail(segment_tier_summary(spark, sf_dir))


def product_kpis(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.product_kpis(dim_products(spark, sf_dir))


def top_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.top_products(dim_products(spark, sf_dir), 15)


def category_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.category_revenue(dim_products(spark, sf_dir))


def low_stock(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.low_stock(dim_products(spark, sf_dir), 10)


def shipment_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.shipment_summary(fact_shipment_performance(spark, sf_dir))


def carrier_performance(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.carrier_performance(shipment_summary(spark, sf_dir))


def speed_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.speed_distribution(fact_shipment_performance(spark, sf_dir))


def operations_kpis(spark: SparkSession, sf_dir: str) -> DataFrame:
    s = _silver(spark, sf_dir)
    return reports.operations_kpis(s["stg_shipments"], gold.fact_payment_summary(s["stg_orders"], s["stg_payments"]))


def payment_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.payment_outcomes(fact_payment_summary(spark, sf_dir))


def payment_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.payment_health(payment_outcomes(spark, sf_dir))


# Governance -------------------------------------------------------------------------------------------

def _assignments(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _table(spark, sf_dir, "tag_assignments")


def tag_references(spark: SparkSession, sf_dir: str) -> DataFrame:
    return governance.tag_references(_assignments(spark, sf_dir))


def tag_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bring the table properties in line with the current table tags, and return these."""
    a = _assignments(spark, sf_dir)
    tags = {(schema.lower(), table.lower()): found for (schema, table), found in governance.table_tag_map(a).items()}
    stored = {("bronze", e): f"{sf_dir}/bronze_{e}.parquet" for e in ENTITIES if if_present(lambda: _table(spark, sf_dir, f"bronze_{e}")) is not None}
    _warehouse(spark, sf_dir).tag_tables(tags, stored)
    return governance.tag_tables(a)


def tag_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    return governance.tag_columns(_assignments(spark, sf_dir))


def tag_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    return governance.tag_coverage(_assignments(spark, sf_dir))


def tag_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    return governance.tag_distribution(_assignments(spark, sf_dir))


def pii_inventory(spark: SparkSession, sf_dir: str) -> DataFrame:
    return governance.pii_inventory(_assignments(spark, sf_dir))


def pii_propagation(spark: SparkSession, sf_dir: str) -> DataFrame:
    return governance.pii_propagation(_assignments(spark, sf_dir))


def _full_run(spark: SparkSession, sf_dir: str) -> dict[tuple[str, str], DataFrame | None]:
    """Run every layer and log once (gates not enforced) and map the maintained tables.

    With a Bronze table missing nothing is rebuilt: the other tables are mapped as last published.
    """
    wh = _warehouse(spark, sf_dir)
    b = _bronze(spark, sf_dir)
    stored = {("BRONZE", e.upper()): if_present(lambda: getattr(b, e)) for e in ENTITIES}
    if any(df is None for df in stored.values()):
        for layer, published in (("SILVER", refresh.published_silver(wh)), ("GOLD", refresh.published_gold(wh))):
            stored |= {(layer, n.upper()): df for n, df in published.items()}
        return stored
    tags = _column_tags(spark, sf_dir)
    refresh.silver_refresh(wh, b, CTX, tags)
    s = refresh.published_silver(wh)
    refresh.gold_refresh(wh, CTX, s, tags)
    g = refresh.published_gold(wh)
    refresh.profile_bronze(wh, b, CTX)
    refresh.flag_anomalies(wh, s, CTX)
    rfm = refresh.score_customers(wh, g["dim_customers"], CTX)
    refresh.record_run_summary(wh, refresh.layer_tables(b, s, g, rfm), CTX)
    out: dict[tuple[str, str], DataFrame | None] = dict(stored)
    out[("BRONZE", "DATA_PROFILE_LOG")] = wh.read_log(refresh.PROFILE_LOG, CTX.run_id)
    out.update({("SILVER", n.upper()): df for n, df in s.items()})
    out[("SILVER", "ANOMALY_FLAGS")] = wh.read_log(refresh.ANOMALY_LOG, CTX.run_id)
    out.update({("GOLD", n.upper()): df for n, df in g.items()})
    out[("GOLD", "CUSTOMER_RFM_SCORES")] = rfm
    out[("GOLD", "PIPELINE_RUN_SUMMARY")] = wh.read_log(refresh.RUN_SUMMARY_LOG, CTX.run_id)
    return out


def table_inventory(spark: SparkSession, sf_dir: str) -> DataFrame:
    return inventory.table_inventory(spark, _full_run(spark, sf_dir))


def layer_consistency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bronze, Silver and Gold counts of the three entities (the inventory's row counts,
    computed from the models without writing them)."""
    t = _layer_tables(spark, sf_dir)
    counts = checks.one_row(
        [
            t[(layer, name)].agg(F.count(F.lit(1)).alias(f"{layer}_{name}"))
            for _, *names in inventory.LAYER_ENTITIES
            for layer, name in zip(("BRONZE", "SILVER", "GOLD"), names)
        ]
    )
    rows = [
        (layer, name, F.col(f"{layer}_{name}"))
        for _, *names in inventory.LAYER_ENTITIES
        for layer, name in zip(("BRONZE", "SILVER", "GOLD"), names)
    ]
    inv = checks.check_rows(counts, rows, ["table_schema", "table_name", "row_count"])
    return inventory.layer_consistency(inv)


def governance_kpis(spark: SparkSession, sf_dir: str) -> DataFrame:
    a = _assignments(spark, sf_dir)
    bindings = _table(spark, sf_dir, "metric_bindings")
    tagged = governance.tag_tables(a).agg(
        F.countDistinct("object_schema", "object_name").alias("tagged_tables")
    )
    total = governance.inventory_tables(spark).agg(F.count(F.lit(1)).alias("total_tables"))
    pii = governance.pii_inventory(a).agg(F.count(F.lit(1)).alias("pii_columns"))
    b = bindings.agg(
        F.count(F.lit(1)).alias("bindings"),
        F.count_if(F.col("schedule_status") == "STARTED").alias("started_bindings"),
    )
    flags = _anomaly_log(spark, sf_dir).agg(F.count(F.lit(1)).alias("anomalies"))
    return checks.one_row([tagged, total, pii, b, flags]).select(
        *[F.col(c).cast("bigint").alias(c) for c in
          ["tagged_tables", "total_tables", "pii_columns", "bindings", "started_bindings", "anomalies"]]
    )


def layer_row_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Row counts per layer and table for every recorded run, with the growth since the run before."""
    return history.row_history(spark.read.parquet(f"{sf_dir}/run_history.parquet"))


def quality_incidents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """When each data-quality check broke and recovered."""
    return history.quality_incidents(_table(spark, sf_dir, "metric_history"))


def order_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the batches of the feed not yet taken into the history of orders, and return it."""
    states = history.order_states(spark.read.parquet(f"{sf_dir}/feed_orders.parquet"))
    return refresh.merge_order_history(_warehouse(spark, sf_dir), states, CTX)


def customer_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly customer cohorts: who orders again, and for how much."""
    return reports.customer_retention(stg_orders(spark, sf_dir))


def null_hotspots_all_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The columns with the highest NULL percentage in any recorded profiling run."""
    return history.null_hotspots(spark.read.parquet(f"{sf_dir}/profile_history.parquet"))


# Streams ------------------------------------------------------------------------------------------------

def appended_order_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deliver the rows of Bronze orders downstream once each, from a checkpointed stream."""
    base = f"{workspace_for(spark, sf_dir)}/streams"
    return ingest.deliver_rows(
        spark, sf_dir, "bronze_orders.parquet", "orders", f"{base}/delivered/orders", f"{base}/checkpoints/delivered_orders"
    )


def change_triggered_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the load batches not yet taken, one gated refresh each; the steps of all runs so far."""
    base = f"{workspace_for(spark, sf_dir)}/load-batches"
    wh = Warehouse(spark, f"{base}/warehouse")
    rows = pipeline_trigger.load_batch_stream(spark, sf_dir)
    pipeline_trigger.run_load_batches(wh, rows, f"{base}/bronze", f"{base}/checkpoint", CTX).awaitTermination()
    return pipeline_trigger.load_batch_runs(wh)
