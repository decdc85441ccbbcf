"""Keys and calendar/clock columns, all as native Spark expressions.

Nothing here depends on the session time zone: feed times are
``TIMESTAMP_NTZ`` and clock text is built from ``hour``/``minute``/``second``
rather than from zone-aware formatting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(namespace: str, *columns) -> Column:
    """Deterministic surrogate key: md5 of a namespace and the natural key.

    Each value is written as ``<length>:<text>`` and a NULL as ``N``, joined
    by ``|``, so that no two different keys (NULLs included) share an input.
    Keys are stable across runs, so rebuilding a dimension never orphans the
    facts that point at it.
    """
    parts = [F.lit(namespace)]
    for c in columns:
        text = _col(c).cast("string")
        parts.append(F.when(text.isNull(), F.lit("N"))
                     .otherwise(F.concat(F.length(text).cast("string"), F.lit(":"), text)))
    return F.md5(F.concat_ws("|", *parts))


def date_key(d) -> Column:
    """Date as ``yyyyMMdd`` text, e.g. ``20251004``."""
    return F.date_format(_col(d), "yyyyMMdd")


def date_parts(d) -> list[Column]:
    """year, month, day, day_of_year and quarter of a date, as integers."""
    d = _col(d)
    return [F.year(d).alias("year"), F.month(d).alias("month"), F.dayofmonth(d).alias("day"),
            F.dayofyear(d).alias("day_of_year"), F.quarter(d).alias("quarter")]


def time_key(ts) -> Column:
    """UTC time of day as ``HHmmss`` text with leading zeros; fractions dropped."""
    ts = _col(ts)
    return F.format_string("%02d%02d%02d", F.hour(ts), F.minute(ts), F.second(ts))


def time_of_day(ts) -> Column:
    """UTC time of day as ``HH:mm:ss`` text; fractions dropped."""
    ts = _col(ts)
    return F.format_string("%02d:%02d:%02d", F.hour(ts), F.minute(ts), F.second(ts))


def am_pm(hour) -> Column:
    """Lower-case ``am`` before noon, ``pm`` from noon."""
    return F.when(_col(hour) < 12, F.lit("am")).otherwise(F.lit("pm"))


def epoch_micros(ts) -> Column:
    """Microseconds since 1970-01-01 00:00 of a ``TIMESTAMP_NTZ`` value.

    Built from the value's own date and clock fields in exact integer
    arithmetic, so no session time zone (and no daylight-saving gap) can
    shift it.
    """
    ts = _col(ts)
    days = F.unix_date(ts.cast("date")).cast("bigint")
    micros_of_second = (F.extract(F.lit("SECOND"), ts) * F.lit(1_000_000)).cast("bigint")
    return (days * F.lit(86_400_000_000) + F.hour(ts).cast("bigint") * F.lit(3_600_000_000)
            + F.minute(ts).cast("bigint") * F.lit(60_000_000) + micros_of_second)


def whole_hours_between(start, end) -> Column:
    """Whole hours from ``start`` to ``end``, rounded down (towards minus
    infinity), for ``TIMESTAMP_NTZ`` values."""
    micros = epoch_micros(end) - epoch_micros(start)
    return F.floor(micros / F.lit(3_600_000_000)).cast("bigint")
