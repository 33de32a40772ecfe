"""Columns that an operator must hand through whatever they are called."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ASIDE = "set_aside"


def beside(docs: DataFrame, aside: list[str], work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``work(docs)`` with the columns ``aside`` out of its way, so that no name can clash.

    They travel as fields of one column and come back unchanged at their old places,
    except where ``work`` adds a column of the same name, which replaces them.
    """
    aside = [c for c in docs.columns if c in aside or c == _ASIDE]
    if not aside:
        return work(docs)
    packed = F.struct(*(F.col(f"`{c}`") for c in aside)).alias(_ASIDE)
    done = work(docs.select(*(c for c in docs.columns if c not in aside), packed))
    made = [c for c in done.columns if c != _ASIDE]
    back = [
        F.col(c) if c in made else F.col(_ASIDE).getField(c).alias(c)
        for c in docs.columns if c in made or c in aside
    ]
    return done.select(*back, *(c for c in made if c not in docs.columns))
