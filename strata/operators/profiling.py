"""Column profiles of the Bronze tables as a long log, and reports over that log.

Each table is profiled by one aggregate: its row count and, per column, NULL count and
exact distinct count. Distinct counts count NULL as one more value. The log is
long-form text: (profile_run_id, table_name, column_name, metric, metric_value,
profiled_at).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import ntz_lit
from strata.functions.frames import union_all

LOG_COLUMNS = ["profile_run_id", "table_name", "column_name", "metric", "metric_value", "profiled_at"]


def pct_text(nulls, rows) -> F.Column:
    """100 x nulls / rows, rounded half-even to 2 places, as the shortest decimal text
    with at least one fractional digit; 0.0 for an empty table."""
    q = F.when(rows > 0, nulls.cast("decimal(20,0)") * 100 / rows.cast("decimal(20,0)")).otherwise(F.lit(0))
    fixed = F.bround(q, 2).cast("decimal(38,2)").cast("string")
    return F.regexp_replace(fixed, "(\\.[0-9])0$", "$1")


def profile_table(df: DataFrame, table: str, run_id: str, profiled_at) -> DataFrame:
    """Profile rows of one table."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        aggs += [F.count_if(F.col(c).isNull()).alias(f"n{i}"), F.countDistinct(c).alias(f"d{i}")]
    wide = df.agg(*aggs)
    rows_c = F.col("_rows")
    entries = [F.struct(F.lit("*").alias("column_name"), F.lit("ROW_COUNT").alias("metric"), rows_c.cast("string").alias("metric_value"))]
    for i, c in enumerate(cols):
        nulls = F.col(f"n{i}")
        distinct = F.col(f"d{i}") + (nulls > 0).cast("bigint")
        name = F.lit(c.upper())
        entries += [
            F.struct(name.alias("column_name"), F.lit("NULL_COUNT").alias("metric"), nulls.cast("string").alias("metric_value")),
            F.struct(name.alias("column_name"), F.lit("NULL_PCT").alias("metric"), pct_text(nulls, rows_c).alias("metric_value")),
            F.struct(name.alias("column_name"), F.lit("DISTINCT_COUNT").alias("metric"), distinct.cast("string").alias("metric_value")),
        ]
    return wide.select(F.inline(F.array(*entries))).select(
        F.lit(run_id).alias("profile_run_id"),
        F.lit(table.upper()).alias("table_name"),
        "column_name",
        "metric",
        "metric_value",
        ntz_lit(profiled_at).alias("profiled_at"),
    )


def profile_tables(tables: dict[str, DataFrame], run_id: str, profiled_at) -> DataFrame:
    """Profile rows of every table, keyed by table name."""
    return union_all([profile_table(df, name, run_id, profiled_at) for name, df in tables.items()])


def newest_run(log: DataFrame, time_col: str, id_col: str) -> DataFrame:
    """One row holding the id of the newest run: greatest time, then greatest id."""
    return log.agg(F.max(F.struct(time_col, id_col)).alias("m")).select(F.col(f"m.{id_col}").alias("_run"))


def latest_profile(log: DataFrame) -> DataFrame:
    """Rows of the newest profiling run."""
    run = newest_run(log, "profiled_at", "profile_run_id")
    return log.join(F.broadcast(run), log["profile_run_id"] == run["_run"], "left_semi").select(
        "table_name", "column_name", "metric", "metric_value"
    )


def profile_wide(latest: DataFrame) -> DataFrame:
    """One row per profiled column with its table's row count and its three metrics."""
    rows = latest.where((F.col("column_name") == "*") & (F.col("metric") == "ROW_COUNT")).groupBy("table_name").agg(
        F.max(F.col("metric_value").try_cast("bigint")).alias("row_count")
    )

    def pick(metric: str, dtype: str):
        return F.max(F.when(F.col("metric") == metric, F.col("metric_value").try_cast(dtype)))

    cols = latest.where(F.col("column_name") != "*").groupBy("table_name", "column_name").agg(
        pick("NULL_COUNT", "bigint").alias("null_count"),
        pick("NULL_PCT", "double").alias("null_pct"),
        pick("DISTINCT_COUNT", "bigint").alias("distinct_count"),
    )
    return cols.join(rows, "table_name", "left").select(
        "table_name", "column_name", "row_count", "null_count", "null_pct", "distinct_count"
    )


def null_hotspots(latest: DataFrame, k: int = 15) -> DataFrame:
    """The k columns with the highest NULL percentage above 0 (a top-k report).

    Pass the newest run's rows for the latest view (k = 15), or the whole profile log
    (with table_name, column_name, metric, metric_value) for the top 20 of all runs.
    """
    pct = F.col("metric_value").try_cast("double")
    top = (
        latest.where((F.col("metric") == "NULL_PCT") & (pct > 0))
        .select("table_name", "column_name", pct.alias("null_pct"))
        .orderBy(F.col("null_pct").desc(), "table_name", "column_name")
        .limit(k)
    )
    return top.select(
        F.row_number()
        .over(Window.orderBy(F.col("null_pct").desc(), "table_name", "column_name"))
        .cast("int")
        .alias("rank"),
        "table_name",
        "column_name",
        "null_pct",
    )
