"""Text-to-type conversion for raw feed values.

Each ``parse_*`` function returns a typed column that is NULL where the text is
NULL or does not convert; ``failed`` tells a failed conversion apart from a
NULL input.  Only built-in expressions are used, guarded so that they never
raise under ANSI mode.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from martworks.schema import MONEY, MONEY_MAX

# Accepted timestamp texts: 'YYYY-MM-DD HH:MM:SS', or 'YYYY-MM-DD' meaning midnight.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
DATE_FORMAT = "yyyy-MM-dd"
_TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
_DATE_TEXT = r"^\d{4}-\d{2}-\d{2}$"
# A plain decimal number with optional sign and surrounding spaces; digits on
# either side of the point may be missing, not on both.
_DECIMAL_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$"
# A plain integer with optional sign and surrounding spaces.
_INTEGER_TEXT = r"^\s*[+-]?\d+\s*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(text: str | Column) -> Column:
    """Zone-less timestamp from 'YYYY-MM-DD HH:MM:SS' or 'YYYY-MM-DD'."""
    s = _col(text)
    full = s.rlike(_TIMESTAMP_TEXT) & F.try_to_timestamp(s, F.lit(TIMESTAMP_FORMAT)).isNotNull()
    day = s.rlike(_DATE_TEXT) & F.try_to_timestamp(s, F.lit(DATE_FORMAT)).isNotNull()
    return (F.when(full, F.to_timestamp_ntz(s, F.lit(TIMESTAMP_FORMAT)))
            .when(day, F.to_timestamp_ntz(s, F.lit(DATE_FORMAT))))


def parse_money(text: str | Column) -> Column:
    """decimal(10,2) from plain decimal text; NULL if malformed or above the type's range.

    Further decimals are rounded half up, as a database does on insert.
    """
    s = _col(text)
    value = F.trim(s).try_cast("decimal(20,2)")  # rounds half up
    fits = F.abs(value) <= F.lit(MONEY_MAX).cast(MONEY)
    return F.when(s.rlike(_DECIMAL_TEXT) & fits, value.cast(MONEY))


def parse_int(text: str | Column) -> Column:
    """int from integer text; NULL for words, fractions or values beyond the int range."""
    s = _col(text)
    return F.when(s.rlike(_INTEGER_TEXT), F.trim(s).try_cast("int"))


def failed(text: str | Column, converted: Column) -> Column:
    """True where non-NULL text did not give a value."""
    return _col(text).isNotNull() & converted.isNull()


def fold_case_and_accents(text: str | Column) -> Column:
    """Key under which names equal up to letter case and accents compare equal.

    Canonical decomposition, then combining marks removed, then Unicode case
    folding; spaces are kept.  This is a vectorised Python function, so apply
    it to already aggregated, distinct names rather than to line-level rows.
    The function is defined locally so that it ships to executors by value.
    """

    def fold(values: pd.Series) -> pd.Series:
        def one(v):
            if v is None:
                return None
            bare = "".join(ch for ch in unicodedata.normalize("NFD", v) if not unicodedata.combining(ch))
            return bare.casefold()

        return values.map(one)

    return F.pandas_udf(fold, "string")(_col(text))
