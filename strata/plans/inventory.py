"""Inventory of the maintained tables: rows, stored bytes and last change.

Sizes and change times come from the files themselves (Spark's ``_metadata`` column),
aggregated per file and then per table, so no catalog or file listing on the driver
is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.frames import union_all

from strata.operators.governance import INVENTORY_TABLES

INVENTORY_SCHEMA = "table_schema string, table_name string, row_count bigint, bytes bigint, last_altered timestamp_ntz"


def table_stats(df: DataFrame, schema: str, name: str) -> DataFrame:
    """One row: rows, stored bytes and newest file time of a file-backed DataFrame."""
    per_file = df.select(
        F.col("_metadata.file_path").alias("f"),
        F.col("_metadata.file_size").alias("s"),
        F.col("_metadata.file_modification_time").alias("t"),
    ).groupBy("f").agg(F.count(F.lit(1)).alias("n"), F.max("s").alias("s"), F.max("t").alias("t"))
    return per_file.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("bytes"),
        F.max("t").cast("timestamp_ntz").alias("last_altered"),
    ).select(F.lit(schema).alias("table_schema"), F.lit(name).alias("table_name"), "*")


def table_inventory(spark: SparkSession, tables: dict[tuple[str, str], DataFrame | None]) -> DataFrame:
    """Rows, bytes, MiB and last change of each maintained table; absent tables are 0."""
    parts = []
    for schema, names in INVENTORY_TABLES:
        for name in names:
            df = tables.get((schema, name))
            if df is None:
                parts.append(spark.createDataFrame([(schema, name, 0, 0, None)], INVENTORY_SCHEMA))
            else:
                parts.append(table_stats(df, schema, name))
    inv = union_all(parts)
    return inv.select(
        "table_schema",
        "table_name",
        "row_count",
        "bytes",
        F.round(F.col("bytes").cast("decimal(38,4)") / 1048576, 2).cast("double").alias("size_mib"),
        "last_altered",
    )


# Entity -> (Bronze, Silver, Gold) tables compared for consistency.
LAYER_ENTITIES = [
    ("customers", "CUSTOMERS", "STG_CUSTOMERS", "DIM_CUSTOMERS"),
    ("products", "PRODUCTS", "STG_PRODUCTS", "DIM_PRODUCTS"),
    ("orders", "ORDERS", "STG_ORDERS", "FACT_SALES"),
]


def layer_consistency(inventory: DataFrame) -> DataFrame:
    """Bronze, Silver and Gold row counts per entity; 'Yes' when all three are equal."""

    def count_of(schema: str, table: str) -> F.Column:
        return F.max(F.when((F.col("table_schema") == schema) & (F.col("table_name") == table), F.col("row_count")))

    aggs = []
    for entity, b, s, g in LAYER_ENTITIES:
        aggs += [
            count_of("BRONZE", b).alias(f"{entity}_b"),
            count_of("SILVER", s).alias(f"{entity}_s"),
            count_of("GOLD", g).alias(f"{entity}_g"),
        ]
    wide = inventory.agg(*aggs)
    structs = []
    for entity, *_ in LAYER_ENTITIES:
        b, s, g = F.col(f"{entity}_b"), F.col(f"{entity}_s"), F.col(f"{entity}_g")
        structs.append(
            F.struct(
                F.lit(entity).alias("entity"),
                b.alias("bronze_rows"),
                s.alias("silver_rows"),
                g.alias("gold_rows"),
                F.when((b == s) & (s == g), "Yes").otherwise("No").alias("consistent"),
            )
        )
    return wide.select(F.inline(F.array(*structs)))
