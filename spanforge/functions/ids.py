"""Identifier formatting.

Span ids are unsigned 64-bit values stored as ``decimal(20,0)``. ``hex`` on a
decimal overflows above 2^63, so the decimal text goes through ``conv``, which
works on the full unsigned range, and is padded to 16 digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hex_span_id(c) -> Column:
    """16 lowercase hex digits of an unsigned 64-bit id held as a decimal."""
    return F.lpad(F.lower(F.conv(_col(c).cast("string"), 10, 16)), 16, "0")


def hex_parent_id(c) -> Column:
    """Like :func:`hex_span_id`, but a parent of 0 (a root) becomes ``''``."""
    c = _col(c)
    return F.when(c == 0, F.lit("")).otherwise(hex_span_id(c))


def hex_trace_id(c) -> Column:
    """Trace id as 32 lowercase hex digits: dashes removed, lower case."""
    return F.lower(F.regexp_replace(_col(c), "-", ""))
