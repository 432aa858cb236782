"""Machine identifiers.

Machine ids arrive spelled many ways (' 7 ', 'ATM_000007', 'ATM_7', '7').  The
machine *number* is the canonical join key: surrounding white space removed,
one leading upper-case ``ATM_`` removed, and the remainder read as a decimal
integer of 1 to 18 ASCII digits.  Anything else (lower-case prefixes, junk,
empty text, null) has no number and matches nothing.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefix the switch and the master sheet put in front of machine numbers.
ID_PREFIX = "ATM_"


def strip_ws(c) -> Column:
    """Remove white space at both ends of a string column."""
    return F.regexp_replace(F.col(c) if isinstance(c, str) else c, r"^\s+|\s+$", "")


# The whole rule as one anchored pattern: optional white space, one optional
# prefix, 1 to 18 digits, optional white space.
_NUMBER_PATTERN = r"^\s*(?:" + ID_PREFIX + r")?([0-9]{1,18})\s*$"


def machine_number(c) -> Column:
    """Machine number (bigint) of a raw id column, null when it has none.

    One regex evaluation per row: this runs on every raw transaction row.
    """
    digits = F.regexp_extract(F.col(c) if isinstance(c, str) else c, _NUMBER_PATTERN, 1)
    return F.when(digits != "", digits.cast("bigint"))
