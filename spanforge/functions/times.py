"""Time arithmetic on epoch microseconds.

Filters and joins work on the raw ``bigint`` microseconds so that predicates
reach the Parquet scan; timestamps are derived for display only.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = _dt.datetime(1970, 1, 1)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(c, d: int) -> Column:
    """Exact floor division of a ``bigint`` by a positive constant, toward minus infinity."""
    c = _col(c)
    return F.call_function("div", c - F.pmod(c, F.lit(d)), F.lit(d))


def trunc_ms_micros(c) -> Column:
    """Epoch microseconds truncated (floored) to the millisecond."""
    c = _col(c)
    return c - F.pmod(c, F.lit(1000))


def timestamp_ms(c) -> Column:
    """Timestamp of epoch microseconds, truncated to the millisecond."""
    return F.timestamp_micros(trunc_ms_micros(c))


def micros_of(value: _dt.datetime) -> int:
    """Epoch microseconds of a naive UTC datetime, computed on the driver."""
    delta = value - _EPOCH
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def ts_literal(value: _dt.datetime) -> Column:
    """A UTC timestamp literal that does not depend on the session time zone."""
    return F.timestamp_micros(F.lit(micros_of(value)))


def date_literal(value: _dt.date) -> Column:
    return F.lit(value.isoformat()).cast("date")


def floor_log2(c) -> Column:
    """Exact ``floor(log2(x))`` of a positive ``bigint``.

    ``log2`` in floating point can round up just below a power of two; the
    result is corrected with integer shifts.
    """
    c = _col(c)
    one = F.lit(1).cast("long")
    b = F.floor(F.log2(c)).cast("int")
    b = F.when(F.call_function("shiftleft", one, b) > c, b - 1).otherwise(b)
    return F.when(
        (b < 62) & (F.call_function("shiftleft", one, b + 1) <= c), b + 1
    ).otherwise(b)
