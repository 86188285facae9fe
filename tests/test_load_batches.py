"""Load batches taken one by one, across a stop. The failure is made up for the test."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from strata.context import RunContext
from strata.sources.warehouse import Warehouse
from strata.streaming import pipeline_trigger


def test_resumes_without_loss_or_repeats(spark, data_root, tmp_path, monkeypatch):
    folder, base = f"{data_root}/sf0.001", str(tmp_path)
    wh, seen = Warehouse(spark, f"{base}/warehouse"), []

    def refresh(wh, bronze, ctx):
        if len(seen) == 2 and seen[-1] is not None:
            seen.append(None)
            raise RuntimeError("stopped")
        seen.append({name: table.count() for name, table in bronze.tables().items()})
        return wh.spark.createDataFrame([(1, "gate_1", "PASSED")], "step_no int, step_name string, status string")

    def take():
        rows = pipeline_trigger.load_batch_stream(spark, folder)
        pipeline_trigger.run_load_batches(wh, rows, f"{base}/bronze", f"{base}/checkpoint", RunContext()).awaitTermination()

    monkeypatch.setattr(pipeline_trigger, "gated_refresh", refresh)
    with pytest.raises(StreamingQueryException):
        take()
    assert pipeline_trigger.load_batch_runs(wh).count() == 2
    take()
    take()
    feeds = {n: spark.read.parquet(f"{folder}/feed_{n}.parquet") for n in ("customers", "orders", "records")}
    records = feeds["records"].where(F.col("entity").isin("products", "order_items", "payments", "shipments"))
    parts = [feeds["customers"].select("batch_no"), feeds["orders"].select("batch_no"), records.select("batch_no")]
    want = {r[0]: r[1] for r in parts[0].union(parts[1]).union(parts[2]).groupBy("batch_no").count().collect()}
    runs = pipeline_trigger.load_batch_runs(wh).orderBy("batch_no").collect()
    assert [(r.batch_no, r.new_rows) for r in runs] == sorted(want.items()) and len({r.run_id for r in runs}) == len(want)
    assert len(seen) == len(want) + 1 and [sum(x.values()) for x in seen if x][-1] == sum(want.values())
    bronze = pipeline_trigger.read_bronze(spark, f"{base}/bronze")
    items = records.where("entity = 'order_items'").select(F.col("record_id").alias("order_item_id"), "order_id", "product_id", "quantity")
    assert bronze.order_items.select(items.columns).exceptAll(items).isEmpty() and bronze.order_items.count() == items.count()
    assert bronze.products.where("product_id is null").isEmpty()
