"""Column -> Column cleaning rules used by the table cleaners."""

from tiffin.functions.cleaning import (
    code_or_default,
    date_or_default,
    decimal_from_text,
    default_if_negative,
    fill_default,
    integer_from_text,
    lower_email,
    normal_form,
    repair_price,
    trim_text,
    upper_code,
    valid_iso_date,
)

__all__ = [
    "code_or_default",
    "date_or_default",
    "decimal_from_text",
    "default_if_negative",
    "fill_default",
    "integer_from_text",
    "lower_email",
    "normal_form",
    "repair_price",
    "trim_text",
    "upper_code",
    "valid_iso_date",
]
