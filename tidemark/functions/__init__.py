"""Column functions: time parsing, batch labels and repeatable random numbers."""

from tidemark.functions.hashing import seeded_uniform
from tidemark.functions.times import (
    batch_time_from_path,
    floor_to_second,
    format_batch_label,
    parse_batch_label,
    parse_event_time,
)

__all__ = [
    "batch_time_from_path",
    "floor_to_second",
    "format_batch_label",
    "parse_batch_label",
    "parse_event_time",
    "seeded_uniform",
]
