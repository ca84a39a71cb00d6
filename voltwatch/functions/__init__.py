"""Column expressions shared by the operators."""

from voltwatch.functions.codes import (
    first_digit_run,
    municipality_code,
    parse_iso_date,
    parse_slash_date,
    zero_pad,
)
from voltwatch.functions.numbers import (
    parse_br_number,
    parse_population_number,
    parse_weather_number,
    whole_number,
)
from voltwatch.functions.text import collapse_ws, fold_spaced, fold_text, fold_text_exact, trim_ws

__all__ = [
    "collapse_ws",
    "first_digit_run",
    "fold_spaced",
    "fold_text",
    "fold_text_exact",
    "municipality_code",
    "parse_br_number",
    "parse_iso_date",
    "parse_population_number",
    "parse_slash_date",
    "parse_weather_number",
    "trim_ws",
    "whole_number",
    "zero_pad",
]
