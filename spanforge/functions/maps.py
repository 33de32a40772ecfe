"""Map expressions.

``map_concat`` fails on a duplicate key under the default dedup policy, so an
update first drops the overwritten keys from the left map and then appends the
new entries: the right side wins, every other entry (null values included) is
kept as it was.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def empty_map() -> Column:
    """An empty ``map<string,string>``."""
    return F.create_map().cast("map<string,string>")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def or_empty(m) -> Column:
    """A null map counts as an empty one."""
    return F.coalesce(_col(m), empty_map())


def map_set(m, key: str, value) -> Column:
    """``m`` with ``key`` set to ``value``, replacing any earlier entry."""
    m = _col(m)
    return F.map_concat(
        F.map_filter(m, lambda k, v: k != F.lit(key)),
        F.create_map(F.lit(key), _col(value).cast("string")),
    )


def map_update(m, entries: dict) -> Column:
    """``m`` with every ``key -> value`` of ``entries`` set, the new values winning."""
    keys = list(entries)
    m = _col(m)
    kept = F.map_filter(m, lambda k, v: ~k.isin(keys))
    new = F.create_map(
        *[x for k in keys for x in (F.lit(k), _col(entries[k]).cast("string"))]
    )
    return F.map_concat(kept, new)


def sorted_entries(m) -> Column:
    """Map entries as an array of (key, value) structs sorted by key.

    Maps cannot be grouped or compared; this array can, and two maps with the
    same entries in any order give the same array. A null map stays null.
    """
    return F.array_sort(F.map_entries(_col(m)))


def tag_list(m) -> Column:
    """One ``{'key': k, 'value': v}`` map per entry, sorted by key (trace-viewer tags)."""
    return F.transform(
        sorted_entries(or_empty(m)),
        lambda e: F.create_map(
            F.lit("key"), e["key"], F.lit("value"), e["value"]
        ),
    )
