"""Repeatable whole-trace sampling.

Each trace id hashes to a uniform number in [0, 1); a trace is kept when that
number is below the sampling probability. The decision depends only on the id
and the probability, so it is the same on every run and partitioning, keeps or
drops whole traces, and is monotone in the probability.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(2**53)


def trace_uniform(c) -> Column:
    """A uniform double in [0, 1) from the top 53 bits of ``xxhash64(id)``."""
    c = F.col(c) if isinstance(c, str) else c
    return F.shiftrightunsigned(F.xxhash64(c), 11).cast("double") / F.lit(_TWO_POW_53)


def keep_trace(c, probability: float) -> Column:
    """True for the traces kept at ``probability``."""
    return trace_uniform(c) < F.lit(float(probability))
