"""Numeric parsing, validation and formatting."""

import math
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    column = F.col(value) if isinstance(value, str) else value
    return F.when(F.abs(column) < math.inf, column)


def parse_metric(text: Column) -> Column:
    """Parse a logged number or percentage, such as ``2173`` or ``87.5%``. Return null for anything else.

    The percent sign is parsed as an exponent, so ``87.65%`` and ``0.8765`` produce the same double.
    """
    valid_text = F.when(text.rlike(r"\A-?[0-9]+(\.[0-9]+)?%?\z"), text)
    return F.replace(valid_text, F.lit("%"), F.lit("e-2")).cast("double")


def format_percent(numerator: int, denominator: int) -> str:
    """Format a ratio as a percentage, rounded half to even at two decimals and unpadded: ``90.0%``, ``87.65%``."""
    return f"{float(round(Fraction(100 * numerator, denominator), 2))}%"
