"""W3C ``traceparent`` header parsing as column expressions.

A header is ``version-traceid-parentid-flags``: two, 32, 16 and two lowercase
hex digits joined by ``-``, with no surrounding spaces. Version ``ff`` and
all-zero ids are invalid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TRACEPARENT_PATTERN = r"^([0-9a-f]{2})-([0-9a-f]{32})-([0-9a-f]{16})-([0-9a-f]{2})\z"


def parse_traceparent(c) -> Column:
    """Struct of ``version, trace_hex, parent_hex, flags``; all null when invalid."""
    c = F.col(c) if isinstance(c, str) else c
    part = [F.regexp_extract(c, TRACEPARENT_PATTERN, i) for i in range(1, 5)]
    valid = (
        c.isNotNull()
        & c.rlike(TRACEPARENT_PATTERN)
        & (part[0] != "ff")
        & (part[1] != "0" * 32)
        & (part[2] != "0" * 16)
    )
    names = ["version", "trace_hex", "parent_hex", "flags"]
    return F.struct(
        *[F.when(valid, p).alias(n) for p, n in zip(part, names)]
    )
