"""Column expressions used across the jobs. All are built-in Spark functions,
so they run inside whole-stage codegen with no Python evaluation."""

from spanforge.functions.ids import hex_span_id, hex_parent_id, hex_trace_id
from spanforge.functions.maps import map_set, map_update, sorted_entries, tag_list
from spanforge.functions.times import (
    floor_div,
    micros_of,
    timestamp_ms,
    trunc_ms_micros,
)

__all__ = [
    "hex_span_id",
    "hex_parent_id",
    "hex_trace_id",
    "map_set",
    "map_update",
    "sorted_entries",
    "tag_list",
    "floor_div",
    "micros_of",
    "timestamp_ms",
    "trunc_ms_micros",
]
