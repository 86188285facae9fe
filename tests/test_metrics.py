"""Metric bindings evaluated one by one, as a brute-force check of the fused job."""

from __future__ import annotations

from pyspark.sql import functions as F

from strata.context import RunContext
from strata.operators import metrics
from strata.sources.tables import load_bronze, read_table

CTX = RunContext()


def test_no_started_bindings_measures_nothing(spark, data_root):
    folder = f"{data_root}/odd"
    b = load_bronze(spark, folder)
    tables = {f"bronze_{e}": df for e, df in b.tables().items()}
    suspended = read_table(spark, folder, "metric_bindings").withColumn("schedule_status", F.lit("SUSPENDED"))
    out = metrics.measure(tables, suspended, CTX.now)
    assert out.count() == 0
    assert out.columns == metrics.HISTORY_COLUMNS
