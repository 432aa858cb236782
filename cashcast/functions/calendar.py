"""Calendar columns derived from a date."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of_week(c) -> Column:
    """Monday 0 to Sunday 6 (null for a null date)."""
    return F.weekday(_col(c))


def is_weekend(c) -> Column:
    """1 on Saturday and Sunday, else 0 -- also 0 for a null date."""
    return F.when(F.weekday(_col(c)) >= 5, F.lit(1)).otherwise(F.lit(0))


def month_start(c) -> Column:
    """First day of the date's calendar month."""
    return F.trunc(_col(c), "month")
