"""Column expressions: parsers, value rewrites and derived attributes."""

from tillstar.functions.parsing import (
    DATE_FORMATS,
    date_or_fail,
    duration_to_time,
    loose_time,
    normalize_id,
    parse_date,
    strict_time,
    strict_time_or_fail,
)
from tillstar.functions.values import (
    LOCATION_RENAMES,
    RAND_PER_DOLLAR,
    calendar_labels,
    composite_id,
    convert_currency,
    date_parts,
    date_smart_key,
    price_band,
    remap_values,
    time_parts,
    time_smart_key,
    total_amount,
)

__all__ = [
    "DATE_FORMATS",
    "LOCATION_RENAMES",
    "RAND_PER_DOLLAR",
    "calendar_labels",
    "composite_id",
    "convert_currency",
    "date_or_fail",
    "date_parts",
    "date_smart_key",
    "duration_to_time",
    "loose_time",
    "normalize_id",
    "parse_date",
    "remap_values",
    "strict_time",
    "strict_time_or_fail",
    "time_parts",
    "time_smart_key",
    "total_amount",
]
