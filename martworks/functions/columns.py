"""Column expressions shared by the mart and its reports.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_name(first: str | Column, last: str | Column) -> Column:
    """First name, one space, last name; NULL when either part is NULL.

    ``concat`` is used on purpose: ``concat_ws`` would skip a NULL part.
    Names are not trimmed.
    """
    return F.concat(F.col(first) if isinstance(first, str) else first, F.lit(" "),
                    F.col(last) if isinstance(last, str) else last)


def line_total(quantity: str | Column, price: str | Column) -> Column:
    """Exact line revenue: quantity times unit price.

    An int times a decimal(10,2) gives decimal(21,2), which cannot overflow.
    """
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(price) if isinstance(price, str) else price
    return q * p


def month_start(ts: str | Column) -> Column:
    """First day of the month of a timestamp, as a date (NULL stays NULL)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(F.to_date(c), "month")


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """``later - earlier`` in seconds with fractions, for zone-less timestamps."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return F.timestamp_diff("MICROSECOND", b, a) / F.lit(1_000_000.0)


def days_between(later: str | Column, earlier: str | Column) -> Column:
    """``later - earlier`` in days with fractions (36 hours is 1.5)."""
    return seconds_between(later, earlier) / F.lit(86_400.0)
