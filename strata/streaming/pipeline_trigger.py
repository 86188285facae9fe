"""Run the gated refresh whenever any Bronze feed receives new data.

The six Bronze tables are watched by one streaming query: a file stream per table,
reduced to a marker column and unioned, feeding ``foreachBatch``. A micro-batch exists
only when new files arrived, so idle polls do no work. Each batch runs the gated
Bronze-to-Gold refresh over the whole Bronze tables (late rows are simply part of the
next rebuild, so no watermark applies) under the run id ``batch-<id>``; a retried
batch rewrites the same run's log partitions and publishes equal tables.

Feeds whose rows carry a load batch number are taken batch by batch instead
(``run_load_batches``): each is appended to Bronze and followed by a run of its own.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.context import RunContext
from strata.functions.frames import union_all
from strata.plans.refresh import gated_refresh
from strata.sources.tables import ALL_COLUMNS, BRONZE_COLUMNS, ENTITIES, Bronze, ddl
from strata.sources.warehouse import Warehouse
from strata.streaming.all_feeds import read_bronze, write_delivery
from strata.streaming.ingest import table_row_stream


def read_bronze_folders(spark: SparkSession, folders: dict[str, tuple[str, str]]) -> Bronze:
    """The six Bronze tables from (folder, file glob) per entity."""
    return Bronze(
        **{e: spark.read.schema(ddl(e)).option("pathGlobFilter", folders[e][1]).parquet(folders[e][0]) for e in ENTITIES}
    )


def watch_and_refresh(
    spark: SparkSession,
    folders: dict[str, tuple[str, str]],
    warehouse_root: str,
    checkpoint: str,
    processing_time: str | None = "1 minute",
    column_tags: dict | None = None,
) -> StreamingQuery:
    """Start the watcher; with ``processing_time`` None it handles what has arrived and stops."""
    markers = [table_row_stream(spark, f, g, ddl(e)).select(F.lit(e).alias("entity")) for e, (f, g) in folders.items()]

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        ctx = RunContext.at(datetime.now(), run_id=f"batch-{batch_id}")
        gated_refresh(Warehouse(spark, warehouse_root), read_bronze_folders(spark, folders), ctx, column_tags)

    writer = union_all(markers).writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


#: One row per load batch and step of the run it triggered.
BATCH_LOG = "load_batch_runs"
_BATCH_LOG_COLUMNS = "batch_no bigint, run_id string, new_rows bigint, step_no int, step_name string, status string, sales_rows bigint"


def load_batch_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The feeds ``feed_customers``, ``feed_orders`` and ``feed_records`` as one stream of rows that
    name their Bronze ``table`` and ``batch_no``. Records of other entities are left out."""
    streams = []
    for entity in ("customers", "orders"):
        rows = table_row_stream(spark, folder, f"feed_{entity}.parquet", f"{ddl(entity)}, batch_no bigint")
        streams.append(rows.withColumn("table", F.lit(entity)))
    records = table_row_stream(spark, folder, "feed_records.parquet", spark.read.parquet(f"{folder}/feed_records.parquet").schema)
    kinds = [e for e in ENTITIES if e not in ("customers", "orders")]
    records = records.where(F.col("entity").isin(kinds)).withColumnRenamed("entity", "table")
    keys = {BRONZE_COLUMNS[e][0][0]: e for e in kinds}
    for key, entity in keys.items():
        other = F.col(key) if key in records.columns else F.lit(None)
        records = records.withColumn(key, F.when(F.col("table") == entity, F.col("record_id")).otherwise(other))
    streams.append(records)
    wide = [
        rows.select("batch_no", "table", *((F.col(c) if c in rows.columns else F.lit(None)).cast(t).alias(c) for c, t in ALL_COLUMNS.items()))
        for rows in streams
    ]
    return union_all(wide)


def run_load_batches(
    wh: Warehouse, rows: DataFrame, bronze_root: str, checkpoint: str, ctx: RunContext, processing_time: str | None = None
) -> StreamingQuery:
    """Append each load batch of ``rows`` to Bronze, in ascending number, and run the gated refresh after it.

    The run's steps are logged last, and that entry marks the batch as done: after a stop, done batches are
    skipped, and one that was under way replaces its own rows and run. Rows of a number that
    arrive after its run are appended and get a run of their own. Rows without a number come first.
    """

    def take(delivered: DataFrame, delivery: int) -> None:
        counts = delivered.groupBy("batch_no").count().collect()  # one row per load batch
        for number, new_rows in sorted(counts, key=lambda r: (r[0] is not None, r[0])):
            name = f"{number}-{delivery}"
            run_id = f"load-batch-{name}"
            done = wh.read_log(BATCH_LOG, run_id)
            if done is not None and not done.isEmpty():
                continue
            write_delivery(delivered.where(F.col("batch_no").eqNullSafe(F.lit(number))).drop("batch_no"), bronze_root, name)
            steps = gated_refresh(wh, read_bronze(wh.spark, bronze_root), replace(ctx, run_id=run_id))
            sales = wh.read("gold", "fact_sales")
            steps = steps.select(
                F.lit(number).cast("bigint").alias("batch_no"), F.lit(run_id).alias("run_id"), F.lit(new_rows).cast("bigint").alias("new_rows"),
                "step_no", "step_name", "status", F.lit(sales.count() if sales is not None else 0).cast("bigint").alias("sales_rows"),
            )
            wh.append_log(steps, BATCH_LOG, run_id)

    writer = rows.writeStream.foreachBatch(take).option("checkpointLocation", checkpoint)
    return (writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)).start()


def load_batch_runs(wh: Warehouse) -> DataFrame:
    """The steps of all runs that load batches have triggered."""
    found = wh.read_log(BATCH_LOG)
    return wh.spark.createDataFrame([], _BATCH_LOG_COLUMNS) if found is None else found
