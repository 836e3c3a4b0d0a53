"""Column expressions used by the jobs; all are built-in Spark expressions."""

from evmart.functions.columns import (
    county_from_label,
    format_key,
    integer_text,
    is_integer_text,
    latitude_from_point,
    longitude_from_point,
    mask_vin,
    scaled_income,
    state_from_label,
    vehicle_label,
    zero_pad,
)

__all__ = [
    "county_from_label",
    "format_key",
    "integer_text",
    "is_integer_text",
    "latitude_from_point",
    "longitude_from_point",
    "mask_vin",
    "scaled_income",
    "state_from_label",
    "vehicle_label",
    "zero_pad",
]
