"""Column -> Column functions: text parsing, calendar buckets and geodesy."""
from farebox.functions.parsing import (
    FALSE_TOKENS,
    SRID_WGS84,
    TRUE_TOKENS,
    any_true,
    day_start,
    geojson_kind,
    geojson_point,
    geojson_point_bad,
    iso_day_of_week,
    month_start,
    point_of_kind,
    to_double,
    to_double_bad,
    to_timestamp_bad,
    to_timestamp_ntz,
    week_start,
    yes_no,
    yes_no_bad,
)

__all__ = [
    "FALSE_TOKENS",
    "SRID_WGS84",
    "TRUE_TOKENS",
    "any_true",
    "day_start",
    "geojson_kind",
    "geojson_point",
    "geojson_point_bad",
    "iso_day_of_week",
    "month_start",
    "point_of_kind",
    "to_double",
    "to_double_bad",
    "to_timestamp_bad",
    "to_timestamp_ntz",
    "week_start",
    "yes_no",
    "yes_no_bad",
]
