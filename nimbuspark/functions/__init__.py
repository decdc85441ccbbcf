"""Column expressions used across the warehouse: keys, calendar and clock parts."""

from nimbuspark.functions.keys import (
    am_pm,
    date_key,
    date_parts,
    epoch_micros,
    surrogate_key,
    time_key,
    time_of_day,
    whole_hours_between,
)

__all__ = [
    "am_pm",
    "date_key",
    "date_parts",
    "epoch_micros",
    "surrogate_key",
    "time_key",
    "time_of_day",
    "whole_hours_between",
]
