"""Intermediate tables in the folder that all executors share.

A stage whose result several later stages read is written once as Parquet under
``spark.checkpoint.dir`` and read back: its lineage ends there, so a lost executor costs
a re-read of files and never the recomputation of a long chain.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import checkpoint_root

#: Most rows of a narrow table (a few numbers per row) that a join may broadcast: about 32 MB.
BROADCAST_ROWS = 1_000_000

#: Bytes of rows that go to Python at once.
BATCH_BYTES = 4 << 20


def bound_batches(spark: SparkSession, most: int = BATCH_BYTES) -> None:
    """Have the session send rows to Python in batches of at most ``most`` bytes (one row may be longer).
    By default a batch holds 10,000 rows of any length."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(most))


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for one run's files, which Spark deletes when the session's JVM ends."""
    path = f"{checkpoint_root(spark)}/strata/scratch/{name}-{uuid.uuid4().hex}"
    jvm = spark.sparkContext._jvm
    where = jvm.org.apache.hadoop.fs.Path(path)
    where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(where)
    return path


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a scratch table and return the table."""
    spark = df.sparkSession
    path = new_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_side(table: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """``table`` (materialized, narrow rows) with a broadcast hint if it has at most ``most``
    rows; beyond that the join shuffles both sides."""
    return F.broadcast(table) if table.count() <= most else table
