"""Wall-clock event time.

``log_date_time`` is the client's wall clock as text and is never converted
between zones.  Only ``yyyy-MM-dd HH:mm`` with optional ``:ss`` and an
optional fraction counts as a time; anything else (other patterns, empty,
NULL, impossible dates) reads as NULL so the row can be kept or dropped by
the caller.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted wall-clock text: date, space, hour and minute, optional seconds
# and fraction.
WALL_CLOCK_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?$"


def wall_clock_ts(text: Column) -> Column:
    """``timestamp_ntz`` of a wall-clock text, NULL when it does not parse."""
    return F.when(text.rlike(WALL_CLOCK_PATTERN), text.try_cast("timestamp_ntz"))


def wall_clock_date(text: Column) -> Column:
    """``yyyy-MM-dd`` of a wall-clock text, NULL when it does not parse."""
    return F.date_format(wall_clock_ts(text), "yyyy-MM-dd")


def wall_clock_hour(text: Column) -> Column:
    """Two-digit hour ``HH`` of a wall-clock text, NULL when it does not parse."""
    return F.date_format(wall_clock_ts(text), "HH")


def date_text(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM-dd")


def hour_text(ts: Column) -> Column:
    return F.date_format(ts, "HH")
