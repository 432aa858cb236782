"""Column-level expressions shared by every job."""

from cashcast.functions.ids import machine_number, strip_ws
from cashcast.functions.numeric import decimal_text, nan_to_null, valid_amount
from cashcast.functions.calendar import day_of_week, is_weekend, month_start

__all__ = [
    "machine_number",
    "strip_ws",
    "decimal_text",
    "nan_to_null",
    "valid_amount",
    "day_of_week",
    "is_weekend",
    "month_start",
]
