"""Column helpers: JSON extraction, casts, text cleaning, time and money."""

from fleetlens.functions.columns import (
    boundaries_between,
    clean_text,
    discount,
    flag,
    instant_to_local,
    iso_to_local,
    parse_document,
    period_start,
    round_half_away,
    safe_divide,
    number_as_sent,
    scalar_text,
    to_bigint,
    to_boolean,
    to_date_strict,
    to_double,
    to_eur,
    week_start,
)

__all__ = [
    "boundaries_between",
    "clean_text",
    "discount",
    "flag",
    "instant_to_local",
    "iso_to_local",
    "parse_document",
    "period_start",
    "round_half_away",
    "safe_divide",
    "number_as_sent",
    "scalar_text",
    "to_bigint",
    "to_boolean",
    "to_date_strict",
    "to_double",
    "to_eur",
    "week_start",
]
