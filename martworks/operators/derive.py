"""Columns a database fills in on insert: defaults and generated values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martworks.schema import MONEY, MONEY_MAX, TableSpec


def apply_defaults(df: DataFrame, spec: TableSpec, as_of: dt.datetime) -> DataFrame:
    """Add each declared column that ``df`` omits, filled with its default.

    A default of ``"now"`` is the single load time ``as_of``; a column without
    a default is added as NULL.  The key is left out: keys are numbered
    (:func:`martworks.operators.keys.assign_keys`), not defaulted.  Columns that ``df`` supplies are never
    changed, so an explicit NULL stays NULL.
    """
    present = {c.lower() for c in df.columns}
    added = {}
    for col in spec.columns:
        if col.name.lower() in present or col.name in spec.generated or col.name == spec.key:
            continue
        if col.default == "now":
            value = ntz_literal(as_of)
        elif col.default is None:
            value = F.lit(None)
        else:
            value = F.lit(col.default)
        added[col.name] = value.cast(col.dtype)
    return df.withColumns(added) if added else df


def ntz_literal(moment: dt.datetime) -> Column:
    """A zone-less timestamp literal, independent of the session time zone."""
    return F.lit(moment.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def generated_total(quantity: str | Column, price: str | Column) -> tuple[Column, Column]:
    """The stored line total and its overflow flag.

    Returns ``(total, overflow)``: total is quantity times unit price as
    decimal(10,2), NULL when it does not fit; overflow is true then.
    """
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(price) if isinstance(price, str) else price
    exact = q * p
    overflow = F.coalesce(F.abs(exact) > F.lit(MONEY_MAX).cast(MONEY), F.lit(False))
    return F.when(~overflow, exact.cast(MONEY)), overflow


def apply_generated(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Compute the spec's generated columns from the other columns.

    A total that overflows its stored type becomes NULL; loaders treat that
    as a rule violation before anything is stored.
    """
    out = df
    for name, expression in spec.generated.items():
        dtype = spec.column(name).dtype
        if name == "total_price":
            total, _ = generated_total("quantity", "price_per_unit")
            out = out.withColumn(name, total)
        else:
            out = out.withColumn(name, F.expr(expression).cast(dtype))
    return out
