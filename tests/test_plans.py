"""Plan shape: no Python evaluation, nothing unbounded gathered into one partition,
pruned scans."""

from __future__ import annotations

import pytest

from strata.operators import gold
from strata.plans import jobs

# Jobs that only read; writers are covered by the writer tests.
WRITERS = {
    "silver_refresh", "gold_refresh", "gated_refresh", "measure_metrics", "profile_bronze", "anomaly_flags",
    "rfm_scores", "run_summary", "quarantine_landing_rows", "table_inventory", "tag_tables", "appended_order_rows",
}
MODELS = sorted(
    name
    for name, fn in vars(jobs).items()
    if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == jobs.__name__
    and name not in WRITERS
)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", MODELS)
def test_plans_stay_in_the_jvm_and_distributed(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            # Only one-row partial aggregates may be gathered into a single partition.
            below = lines[i + 1]
            assert "partial_" in below or "HashAggregate(keys=[]" in below, "\n".join(lines[i : i + 3])


def test_scans_are_pruned(spark, data_root):
    plan = _plan(jobs.stg_order_items(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<product_id:bigint,cost_price:decimal(10,2)>" in plan


@pytest.mark.parametrize("name", ["dim_products", "top_products"])
def test_products_keep_no_sums_per_order(spark, data_root, name):
    """Orders per product are counted on bare keys: memory for sums doesn't grow with the lines."""
    plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    keys = [line for line in plan.splitlines() if "HashAggregate(keys=[" in line]
    per_order = [line for line in keys if "product_id" in (k := line.split("functions=")[0]) and "order_id" in k]
    assert per_order and all("functions=[]" in line for line in per_order)


def test_more_lines_mean_more_tasks_not_larger_ones(spark, data_root):
    """Shuffle partitions of the product model are merged up to 8 MiB, whatever the session allowed before."""
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    try:
        spark.conf.set(size, "64m")
        assert len(jobs.top_products(spark, f"{data_root}/sf0.001").collect()) == 15
        assert int(spark.conf.get(size)) == 8 << 20
    finally:
        spark.conf.set(size, before)


def test_gold_tables_share_one_shuffle_by_order(spark, data_root):
    """Tables that are kept by order are joined and grouped by order without another shuffle."""
    with gold.kept_by_order(jobs._silver(spark, f"{data_root}/sf0.001")) as shared:
        facts = gold.build_gold(shared, jobs.CTX.as_of)
        for name in ("fact_sales", "fact_payment_summary", "fact_shipment_performance"):
            facts[name].collect()
            plan = _plan(facts[name]).split("== Initial Plan ==")[0]
            above = [line for line in plan.splitlines() if "Exchange" in line and "REPARTITION_BY_NUM" not in line]
            assert "InMemoryTableScan" in plan and not [line for line in above if "hashpartitioning(order_id" in line], plan


def test_small_layers_are_kept_in_few_partitions(spark, data_root):
    """A small batch of orders is not dealt out to hundreds of nearly empty tasks per Gold table."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "200")
        with gold.kept_by_order(jobs._silver(spark, f"{data_root}/sf0.001")) as shared:
            assert shared["stg_orders"].rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
            sales = gold.build_gold(shared, jobs.CTX.as_of)["fact_sales"]
            sales.collect()
            plan = _plan(sales).split("== Initial Plan ==")[0]
            above = [line for line in plan.splitlines() if "Exchange" in line and "REPARTITION_BY_NUM" not in line]
            assert not [line for line in above if "hashpartitioning(order_id" in line], plan
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
