"""Column expressions shared by the jobs. All are built-in Spark expressions,
so they run inside whole-stage code generation with no Python worker."""

from tablewright.functions.columns import (
    elapsed,
    full_name,
    mean_money,
    money_ratio,
    parse_count,
    parse_sale_date,
    percent_of,
    same_text_ci,
    split_first,
    split_from_right,
    timestamp_literal,
)

__all__ = [
    "elapsed",
    "full_name",
    "mean_money",
    "money_ratio",
    "parse_count",
    "parse_sale_date",
    "percent_of",
    "same_text_ci",
    "split_first",
    "split_from_right",
    "timestamp_literal",
]
