"""Column expressions shared by the operators; all are built-in Spark functions (no UDFs)."""

from hearthscope.functions.columns import (
    AGE_BANDS,
    MONTH_NUMBERS,
    concat_year_month,
    delay_days,
    device_age,
    flag_when,
    fold_state,
    is_late,
    month_end,
    month_name_to_number,
    months_since,
    parse_year_month,
    path_component,
    release_month,
    release_parts,
    release_year,
    to_whole_decimal,
)

__all__ = [
    "AGE_BANDS",
    "MONTH_NUMBERS",
    "concat_year_month",
    "delay_days",
    "device_age",
    "flag_when",
    "fold_state",
    "is_late",
    "month_end",
    "month_name_to_number",
    "months_since",
    "parse_year_month",
    "path_component",
    "release_month",
    "release_parts",
    "release_year",
    "to_whole_decimal",
]
