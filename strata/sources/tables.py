"""Input tables and their schemas.

Bronze feeds arrive as six typed tables; the monitoring and tagging metadata as three
more. ``load_inputs`` reads them from one folder of Parquet tables named
``<table>.parquet``; nothing here assumes a particular folder.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# The six Bronze feeds: entity name and the Bronze column list in feed (CSV) order.
BRONZE_COLUMNS = {
    "customers": [
        ("customer_id", "bigint"),
        ("first_name", "string"),
        ("last_name", "string"),
        ("email", "string"),
        ("phone", "string"),
        ("city", "string"),
        ("state", "string"),
        ("zip_code", "string"),
        ("segment", "string"),
        ("created_at", "timestamp_ntz"),
    ],
    "orders": [
        ("order_id", "bigint"),
        ("customer_id", "bigint"),
        ("order_date", "date"),
        ("status", "string"),
        ("sales_channel", "string"),
        ("total_amount", "decimal(12,2)"),
    ],
    "order_items": [
        ("order_item_id", "bigint"),
        ("order_id", "bigint"),
        ("product_id", "bigint"),
        ("quantity", "bigint"),
        ("unit_price", "decimal(10,2)"),
        ("discount", "decimal(10,2)"),
    ],
    "products": [
        ("product_id", "bigint"),
        ("product_name", "string"),
        ("category", "string"),
        ("subcategory", "string"),
        ("brand", "string"),
        ("list_price", "decimal(10,2)"),
        ("cost_price", "decimal(10,2)"),
        ("stock_quantity", "bigint"),
    ],
    "payments": [
        ("payment_id", "bigint"),
        ("order_id", "bigint"),
        ("payment_method", "string"),
        ("amount", "decimal(12,2)"),
        ("payment_date", "date"),
        ("status", "string"),
    ],
    "shipments": [
        ("shipment_id", "bigint"),
        ("order_id", "bigint"),
        ("carrier", "string"),
        ("tracking_number", "string"),
        ("ship_date", "timestamp_ntz"),
        ("delivery_date", "timestamp_ntz"),
        ("status", "string"),
    ],
}

ENTITIES = list(BRONZE_COLUMNS)

# Declared schemas of the other input tables.
INPUT_SCHEMAS = {
    "landing_lines": "file_path string, arrived_at timestamp_ntz, line_number bigint, line_text string",
    "metric_bindings": "table_schema string, ref_entity_name string, metric_name string, ref_arguments string, "
    "schedule string, schedule_status string",
    "metric_history": "measurement_time timestamp_ntz, table_schema string, table_name string, metric_name string, "
    "argument_names string, value bigint",
    "tag_assignments": "assigned_at timestamp_ntz, object_schema string, object_name string, column_name string, "
    "tag_name string, tag_value string",
}


#: Every column of any feed, with its type; a name has the same type in all feeds.
ALL_COLUMNS = {name: dtype for columns in BRONZE_COLUMNS.values() for name, dtype in columns}


def ddl(entity: str) -> str:
    """The Bronze schema of a feed as a DDL string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in BRONZE_COLUMNS[entity])


def declared_schema(name: str) -> str | None:
    """The declared schema of an input table, if it has one."""
    if name in INPUT_SCHEMAS:
        return INPUT_SCHEMAS[name]
    for prefix in ("bronze_", ""):
        entity = name[len(prefix):] if name.startswith(prefix) else None
        if entity in BRONZE_COLUMNS:
            return ddl(entity)
    if name == "bronze_orders_prior":
        return ddl("orders")
    return None


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan ``<folder>/<name>.parquet`` with its declared schema (no footer inference)."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    schema = declared_schema(name)
    return spark.read.schema(schema).parquet(path) if schema else spark.read.parquet(path)


@dataclass
class Bronze:
    """The six Bronze feeds."""

    customers: DataFrame
    orders: DataFrame
    order_items: DataFrame
    products: DataFrame
    payments: DataFrame
    shipments: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {e: getattr(self, e) for e in ENTITIES}


class StoredBronze(Bronze):
    """Bronze feeds in a folder, each opened on first use: a job fails only for tables that it reads."""

    def __init__(self, spark: SparkSession, folder: str, prefix: str):
        self._source = spark, folder, prefix

    def __getattr__(self, entity: str) -> DataFrame:
        if entity not in ENTITIES:
            raise AttributeError(entity)
        spark, folder, prefix = self._source
        table = read_table(spark, folder, prefix + entity)
        setattr(self, entity, table)
        return table


def load_bronze(spark: SparkSession, folder: str, prefix: str = "bronze_") -> Bronze:
    """The six Bronze tables, ``<prefix><entity>.parquet`` each."""
    return StoredBronze(spark, folder, prefix)


def if_present(open_table: Callable[[], DataFrame]) -> DataFrame | None:
    """The table, or None if files that it is read from don't exist."""
    try:
        return open_table()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
