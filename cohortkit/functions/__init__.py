"""Column expressions.  Every function returns a Catalyst ``Column``; none of
them runs Python per row."""

from cohortkit.functions.text import (
    blank_to_null,
    blank_to_null_all,
    nan_to_null,
    parse_text_date,
    parse_number,
    to_int32,
    parse_int32,
    is_blank,
    site_of,
)
from cohortkit.functions.dates import days_between, years_between, age_years
from cohortkit.functions.logic import (
    if_else,
    in_list,
    case_recode,
    within_window,
    validity_flag,
    regex_detect,
    format_decimal,
    round_half_even,
)

__all__ = [
    "blank_to_null",
    "blank_to_null_all",
    "nan_to_null",
    "parse_text_date",
    "parse_number",
    "to_int32",
    "parse_int32",
    "is_blank",
    "site_of",
    "days_between",
    "years_between",
    "age_years",
    "if_else",
    "in_list",
    "case_recode",
    "within_window",
    "validity_flag",
    "regex_detect",
    "format_decimal",
    "round_half_even",
]
