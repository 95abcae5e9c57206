"""Column expressions that keep the arithmetic JVM-side and zone-independent."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")
SECONDS_PER_DAY = 86400


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col(ts)) / SECONDS_PER_DAY).cast("int"))


def utc_month(ts) -> Column:
    """'yyyy-MM' of the UTC date of a timestamp."""
    return F.date_format(utc_date(ts), "yyyy-MM")


def nan_to_null(c) -> Column:
    """NaN and NULL are one concept for prices."""
    c = col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def null_if_nan(c) -> Column:
    return F.nanvl(col(c), F.lit(None).cast("double"))


def incr_ratio(closed, prev) -> Column:
    """Ratio of a close to the previous close.

    1 when either close is missing (so also on the first day) and for 0/0;
    x/0 with x != 0 is +inf or -inf by the sign of x.  The division only runs
    on a non-zero divisor, so ANSI mode never raises.
    """
    closed, prev = col(closed), col(prev)
    return (
        F.when(closed.isNull() | prev.isNull(), F.lit(1.0))
        .when(prev == 0, F.when(closed == 0, F.lit(1.0))
              .when(closed > 0, F.lit(INF)).otherwise(F.lit(-INF)))
        .otherwise(closed / prev)
    )


def sort_key(c, ascending: bool) -> Column:
    """Sort key that compares values rounded to 9 places, NULLs last either way."""
    rounded = F.round(col(c), 9)
    return rounded.asc_nulls_last() if ascending else rounded.desc_nulls_last()


def whole_seconds_between(later, earlier) -> Column:
    """floor((later - earlier) in seconds), exact to the microsecond."""
    micros = F.unix_micros(col(later)) - F.unix_micros(col(earlier))
    return F.floor(micros / F.lit(1_000_000)).cast("long")
