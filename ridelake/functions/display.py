"""Display formats for report tiles: thousands separators, fixed places and currency."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def thousands_text(c: Column) -> Column:
    """An integer with comma thousands separators ('12,345'); null shown as 0."""
    return F.format_number(F.coalesce(c, F.lit(0)), 0)


def fixed_text(c: Column, places: int = 2, suffix: str = "") -> Column:
    """A number to fixed places, rounded half to even, without separators, and a suffix; null shown as 0."""
    return F.concat(F.replace(F.format_number(F.coalesce(c, F.lit(0)), places), F.lit(",")), F.lit(suffix))


def currency_text(c: Column) -> Column:
    """'$1,234.50': a dollar sign and the amount to two places; null shown as 0."""
    return F.concat(F.lit("$"), F.format_number(F.coalesce(c, F.lit(0)), 2))
