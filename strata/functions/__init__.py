"""Column-level helpers shared by the operators. All stay inside Spark's JVM expressions."""

from strata.functions.columns import (
    clean,
    clean_lower,
    clean_upper,
    days_between,
    div_round,
    int_text,
    mean_of,
    ntz_lit,
    zero_if_null,
)
from strata.functions.quantiles import multi_order_statistics, order_statistics, value_counts

__all__ = [
    "clean",
    "clean_lower",
    "clean_upper",
    "days_between",
    "div_round",
    "int_text",
    "mean_of",
    "multi_order_statistics",
    "ntz_lit",
    "order_statistics",
    "value_counts",
    "zero_if_null",
]
