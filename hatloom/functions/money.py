"""Decimal helpers: exact half-up rounding and typed casts for money and quantities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

QTY = "decimal(18,6)"
MONEY = "decimal(24,6)"
RATE = "decimal(18,9)"


def col_or(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c: str | Column, scale: int, to: str | None = None) -> Column:
    """Round half away from zero to ``scale`` places, optionally casting to ``to``.

    Spark rounds decimals half-up; the value is kept decimal so no binary-float
    error creeps in (``round(1.005, 2)`` is 1.01).
    """
    out = F.round(col_or(c), scale)
    return out.cast(to) if to else out


def nz(c: str | Column) -> Column:
    """NULL counts as zero."""
    return F.coalesce(col_or(c), F.lit(0))
