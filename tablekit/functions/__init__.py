"""Column expressions used across the operators and reports."""

from tablekit.functions.scalars import (
    convert,
    decimal_or_null,
    first_item,
    join_text,
    json_fields,
    json_text,
    json_value_sum,
    leading_int,
    log_scale,
    parse_date,
    ratio,
    replace_all,
    split_list,
    tokens,
    weekday_name,
)

__all__ = [
    "convert",
    "decimal_or_null",
    "first_item",
    "join_text",
    "json_fields",
    "json_text",
    "json_value_sum",
    "leading_int",
    "log_scale",
    "parse_date",
    "ratio",
    "replace_all",
    "split_list",
    "tokens",
    "weekday_name",
]
