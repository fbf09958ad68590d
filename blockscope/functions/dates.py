"""Measurement times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from blockscope.schema import MEASUREMENT_TIME_FORMAT

# The layout must match exactly: digits in every position, no fraction, no
# zone and no surrounding space.
_EXACT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def measurement_date(text: Column | str) -> Column:
    """The calendar day of a ``yyyy-MM-dd HH:mm:ss`` time, as written.

    Any other layout, and impossible dates such as Feb 30, give NULL rather
    than an error, whatever the session's ANSI setting.
    """
    t = F.col(text) if isinstance(text, str) else text
    parsed = F.try_to_timestamp(t, F.lit(MEASUREMENT_TIME_FORMAT))
    return F.when(t.rlike(_EXACT), F.to_date(parsed))


def has_valid_time(text: Column | str) -> Column:
    """True when ``text`` is an exact, real ``yyyy-MM-dd HH:mm:ss`` time."""
    return measurement_date(text).isNotNull()
