"""Column -> Column expressions: amount parsing and exact price arithmetic."""

from pricepanel.functions.amounts import (
    amount_text,
    convert_currency,
    decimal_comma_value,
    fail_on_zero_rate,
    gross_from_parts,
    impute_gross,
    invert_rate,
    is_decimal_comma,
    is_plain_number,
    parse_amount,
    parse_cell_date,
    parse_failed,
    parse_flag,
    parse_int_strict,
    resolve_currency,
    round_numeric,
    utc_date,
    utc_midnight,
    utc_timestamp,
)

__all__ = [
    "amount_text",
    "convert_currency",
    "decimal_comma_value",
    "fail_on_zero_rate",
    "gross_from_parts",
    "impute_gross",
    "invert_rate",
    "is_decimal_comma",
    "is_plain_number",
    "parse_amount",
    "parse_cell_date",
    "parse_failed",
    "parse_flag",
    "parse_int_strict",
    "resolve_currency",
    "round_numeric",
    "utc_date",
    "utc_midnight",
    "utc_timestamp",
]
