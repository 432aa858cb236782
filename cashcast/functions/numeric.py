"""Numbers that arrive as text or with NaN markers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cashcast.functions.ids import strip_ws

# A plain decimal number: optional sign, digits, optional fraction.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_text(c) -> Column:
    """Trimmed text read as a double when it is a plain decimal number, else null.

    '5.1%', 'None', 'n/a', '1,200' and '' are all null; '0.052' is 0.052.
    """
    s = strip_ws(c)
    return F.when(s.rlike(DECIMAL_PATTERN), s.cast("double"))


def nan_to_null(c) -> Column:
    """NaN becomes null; other values pass through."""
    x = _col(c)
    return F.when(~F.isnan(x), x)


def valid_amount(c) -> Column:
    """Amount usable in a total: neither null nor NaN (reversals stay)."""
    x = _col(c)
    return x.isNotNull() & ~F.isnan(x)
