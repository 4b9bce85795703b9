"""Locale-independent display formatting for predictions, using half-even rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_currency(amount: Column) -> Column:
    """Format an amount as ``$1,234.50``. A minus sign follows the currency symbol, as in ``$-3.46``."""
    return F.concat(F.lit("$"), F.format_number(amount, 2))


def format_percent(probability: Column) -> Column:
    """Format a probability as a percentage, e.g. 0.125 as ``12.50%``."""
    return F.concat(F.format_number(probability * 100, 2), F.lit("%"))
