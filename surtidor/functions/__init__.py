"""Column expressions shared by the jobs; all run inside the JVM."""

from surtidor.functions.geo_time import EARTH_RADIUS_KM, haversine_km, utc_day, whole_seconds_between
from surtidor.functions.parsing import (
    classify_fuel,
    parse_decimal,
    parse_float32,
    parse_lenient_int,
    parse_report_date,
    strip_outer_space,
    to_int32,
)
from surtidor.functions.text import (
    clean_station_name,
    collapse_space,
    name_tokens,
    NON_BLANK_LABEL,
    normalize_product,
    normalize_product_text,
    normalize_region,
    permit_key,
    strip_accents,
)

__all__ = [
    "EARTH_RADIUS_KM",
    "classify_fuel",
    "clean_station_name",
    "collapse_space",
    "haversine_km",
    "name_tokens",
    "NON_BLANK_LABEL",
    "normalize_product",
    "normalize_product_text",
    "normalize_region",
    "parse_decimal",
    "parse_float32",
    "parse_lenient_int",
    "parse_report_date",
    "permit_key",
    "strip_accents",
    "strip_outer_space",
    "to_int32",
    "utc_day",
    "whole_seconds_between",
]
