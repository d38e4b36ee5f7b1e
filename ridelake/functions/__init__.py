"""Column expressions shared by the operators: lenient parsing, rounding, the trip key and display formats."""

from ridelake.functions.display import currency_text, fixed_text, thousands_text
from ridelake.functions.keys import trip_key
from ridelake.functions.numeric import fixed_point_mean, hundredths, mean, nan_to_null, share
from ridelake.functions.text import lenient_double, lenient_timestamp

__all__ = [
    "currency_text",
    "fixed_point_mean",
    "fixed_text",
    "hundredths",
    "lenient_double",
    "lenient_timestamp",
    "mean",
    "nan_to_null",
    "share",
    "thousands_text",
    "trip_key",
]
