"""Change capture between two snapshots of a table, and pending-change counts.

The feed is the bag difference in both directions: a row seen m times in the old
snapshot and n times in the new one yields max(n - m, 0) inserts and max(m - n, 0)
deletes. Both snapshots are tagged -1 / +1 and summed per distinct row (NULLs group
together) with map-side partial aggregation, so a row repeated in a large share of the
table costs one row per task; the surplus is then expanded back into rows in bounded
chunks spread over partitions. A key with both an insert and a delete is an update.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.copies import expand_counts


def change_feed(old: DataFrame | None, new: DataFrame, key: str = "order_id") -> DataFrame:
    """Inserts and deletes turning ``old`` into ``new``, with an ``is_update`` flag."""
    cols = new.columns
    tagged = new.withColumn("_d", F.lit(1))
    if old is not None:
        tagged = tagged.unionByName(old.select(*cols).withColumn("_d", F.lit(-1)))
    net = tagged.groupBy(*cols).agg(F.sum("_d").alias("_net")).where(F.col("_net") != 0)
    surplus = net.select(
        *cols,
        F.when(F.col("_net") > 0, "INSERT").otherwise("DELETE").alias("action"),
        F.abs("_net").alias("_count"),
    )
    feed = expand_counts(surplus, "_count").drop("_copy")
    # Keys are compared as structs, which are never NULL: no filter then reaches the scans of this side
    # only, and both sides read the one difference.
    both = net.groupBy(F.struct(key).alias("_key")).agg((F.bool_or(F.col("_net") > 0) & F.bool_or(F.col("_net") < 0)).alias("_both"))
    out = feed.join(both, F.struct(feed[key]) == both["_key"], "left")
    return out.select(
        "action",
        (F.col(key).isNotNull() & F.coalesce("_both", F.lit(False))).alias("is_update"),
        *cols,
    )


def pending_changes(feed: DataFrame, table_name: str = "ORDERS", key: str = "order_id") -> DataFrame:
    """One row of change counts for a table's feed."""
    return feed.agg(
        F.count_if(F.col("action") == "INSERT").alias("inserts"),
        F.count_if(F.col("action") == "DELETE").alias("deletes"),
        F.countDistinct(F.when(F.col("is_update"), F.col(key))).alias("updated_keys"),
    ).select(
        F.lit(table_name).alias("table_name"),
        F.col("inserts").cast("bigint"),
        F.col("deletes").cast("bigint"),
        F.col("updated_keys").cast("bigint"),
        ((F.col("inserts") + F.col("deletes")) > 0).alias("has_changes"),
    )
