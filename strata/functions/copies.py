"""Expanding counted rows back into copies without a hot task.

Bag operations (snapshot differences, numbering identical rows) reduce identical rows
to one row with a count, which partial aggregation does cheaply even when one group
of copies holds a large share of all rows. Turning counts back into rows would put a
whole group into one task, so each count is first split into chunks of at most
``chunk`` copies, the chunks are spread over partitions by hash, and only then is
each chunk expanded. Every copy gets a stable index 0..count-1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK = 10_000


def expand_counts(df: DataFrame, count_col: str, index_col: str = "_copy", chunk: int = CHUNK) -> DataFrame:
    """One row per copy: each input row repeated ``count_col`` times, with ``index_col``.

    Rows with a count of 0 or less yield nothing. The output keeps the other columns.
    """
    keep = [c for c in df.columns if c != count_col]
    n = F.col(count_col).cast("bigint")
    chunks = df.where(n > 0).select(
        *keep,
        n.alias("_n"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((n - 1) / chunk).cast("bigint"))).alias("_chunk"),
    )
    spread = chunks.repartition(*[F.col(c) for c in keep], F.col("_chunk"))
    start = F.col("_chunk") * chunk
    size = F.least(F.lit(chunk).cast("bigint"), F.col("_n") - start)
    return spread.select(
        *keep,
        F.explode(F.sequence(start, start + size - 1)).alias(index_col),
    )
