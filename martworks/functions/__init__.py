"""Column-level functions: mart expressions and feed text conversion."""

from martworks.functions.columns import days_between, full_name, line_total, month_start, seconds_between
from martworks.functions.convert import (
    failed,
    fold_case_and_accents,
    parse_int,
    parse_money,
    parse_timestamp,
)

__all__ = [
    "days_between", "full_name", "line_total", "month_start", "seconds_between",
    "failed", "fold_case_and_accents", "parse_int", "parse_money", "parse_timestamp",
]
