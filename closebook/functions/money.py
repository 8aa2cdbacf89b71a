"""Money formatting and variance bands for reports shown to people."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_fixed(c: Column) -> Column:
    """Two decimals, `.` as decimal mark, no grouping, `-` only when negative."""
    return c.cast("decimal(28,2)").cast("string")


def format_currency(c: Column, prefix: str = "Bs. ") -> Column:
    """Local currency display, e.g. `Bs. 1.234.567,89`: `.` groups thousands, `,` marks decimals."""
    grouped = F.format_number(c.cast("decimal(28,2)"), 2)
    return F.when(c.isNotNull(), F.concat(F.lit(prefix), F.translate(grouped, ",.", ".,")))


def variance_band(c: Column, tolerance: str = "0.01") -> Column:
    """`under` at or below −tolerance, `ok` up to +tolerance (inclusive), `over` above it."""
    tol = F.lit(tolerance).cast("decimal(28,2)")
    return F.when(c <= -tol, "under").when(c <= tol, "ok").when(c > tol, "over")
