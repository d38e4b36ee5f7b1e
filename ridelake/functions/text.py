"""Lenient parsing of trip values delivered as text.

A value that does not parse becomes null instead of failing the job, as the cleaning rules then drop or keep the row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'YYYY-MM-DD HH:MM:SS', with a space or a 'T' between date and time and an optional fraction of a second.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?\z"

# Plain decimal number text: optional sign, digits with an optional point, or a point and digits.
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)$"


def _trimmed(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def lenient_timestamp(c: Column) -> Column:
    """Text to timestamp_ntz; anything but the ISO layout (or an impossible date) gives null."""
    return F.when(c.rlike(TIMESTAMP_PATTERN), F.regexp_replace(c, "T", " ").try_cast("timestamp_ntz"))


def lenient_double(c: Column) -> Column:
    """Decimal number text to double, ignoring surrounding white space; other text gives null."""
    t = _trimmed(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
