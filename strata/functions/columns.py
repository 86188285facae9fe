"""Scalar column expressions with the exact semantics the models need.

Text cleaning trims U+0020 spaces only (tabs stay), ratios are computed from exact
decimal numerators and denominators and rounded half away from zero, and day counts
are calendar-day differences.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean(c: str | Column) -> Column:
    """Trim leading and trailing spaces (U+0020 only)."""
    return F.trim(_col(c))


def clean_upper(c: str | Column) -> Column:
    """Trim, then upper-case every Unicode letter."""
    return F.upper(F.trim(_col(c)))


def clean_lower(c: str | Column) -> Column:
    """Trim, then lower-case every Unicode letter."""
    return F.lower(F.trim(_col(c)))


def days_between(start: str | Column, end: str | Column) -> Column:
    """Calendar days from the date of ``start`` to the date of ``end`` (NULL if either is)."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


def div_round(num: str | Column, den: str | Column, places: int) -> Column:
    """``num / den`` rounded half away from zero to ``places``, as a double.

    Both sides are cast to decimal(20,4), so the quotient carries 18 exact places
    before the single rounding step; a zero or NULL denominator gives NULL.
    """
    n = _col(num).cast(DecimalType(20, 4))
    d = _col(den).cast(DecimalType(20, 4))
    q = F.when(d != 0, n / d)
    return F.round(q, places).cast("double")


def mean_of(total: str | Column, count: str | Column) -> Column:
    """Mean as a double from an exact sum and a row count; NULL when the count is 0."""
    c = _col(count)
    return F.when(c > 0, _col(total).cast("double") / c.cast("double"))


def zero_if_null(c: str | Column, dtype: str | None = None) -> Column:
    """Replace NULL by 0, optionally casting to ``dtype``."""
    out = F.coalesce(_col(c), F.lit(0))
    return out.cast(dtype) if dtype else out


def int_text(c: str | Column) -> Column:
    """An integer as plain decimal text."""
    return _col(c).cast("bigint").cast("string")


def ntz_lit(ts) -> Column:
    """A timestamp_ntz literal with the same wall-clock time as ``ts``, whatever the
    session time zone (built from text, so no time-zone conversion applies)."""
    if ts is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(ts.isoformat(sep=" ")).cast("timestamp_ntz")
