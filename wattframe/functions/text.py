"""Text rendering of numbers and driver lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def money_format(x: Column, decimals: int = 2) -> Column:
    """Round half away from zero and group thousands: 1,234,567.89.

    Sums carry float noise from about the eleventh decimal on, which would
    decide ties; the value is settled to 10 decimals to take it away.
    """
    return F.format_number(F.round(F.round(x, 10), decimals), decimals)


def signed_entry(feature: Column, value: Column) -> Column:
    """'feature (+1.23)' or 'feature (-4.56)'."""
    sign = F.when(value >= 0, F.lit("+")).otherwise(F.lit("-"))
    return F.concat(feature, F.lit(" ("), sign, money_format(F.abs(value)),
                    F.lit(")"))
