"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(value: Column, decimals: int) -> Column:
    """Scale by 10**decimals, round to the nearest integer with halves to even,
    scale back: 3.25 -> 3.2 at one decimal (half up would give 3.3)."""
    scale = float(10**decimals)
    return F.rint(value * F.lit(scale)) / F.lit(scale)
