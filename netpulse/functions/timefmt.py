"""Time expressions. The session time zone must be UTC (see ``netpulse.session``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def python_time_text(ts: Column) -> Column:
    """Render a timestamp as Python's str(datetime) does, in UTC.

    'yyyy-MM-dd HH:mm:ss', followed by '.' and six digits only when the fraction of a
    second is non-zero; NULL stays NULL.
    """
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    base = F.date_format(ts, "yyyy-MM-dd HH:mm:ss")
    frac = F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))
    return F.when(micros == 0, base).otherwise(F.concat(base, frac))


def utc_day(ts: Column) -> Column:
    return F.to_date(ts)


def utc_hour(ts: Column) -> Column:
    return F.date_trunc("hour", ts)


def seconds_between(start: Column, end: Column) -> Column:
    """end - start in seconds as a double, exact to the microsecond."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)
