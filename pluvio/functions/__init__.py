"""Column expressions shared by the operators (all JVM-side built-ins)."""

from pluvio.functions.columns import (
    ANNUAL,
    MEASURES,
    MONTHS,
    SEASON_MONTHS,
    SEASONS,
    date_to_year,
    nan_to_null,
    round_even,
    safe_corr,
    year_end,
    year_to_date,
)

__all__ = [
    "ANNUAL",
    "MEASURES",
    "MONTHS",
    "SEASONS",
    "SEASON_MONTHS",
    "date_to_year",
    "nan_to_null",
    "round_even",
    "safe_corr",
    "year_end",
    "year_to_date",
]
