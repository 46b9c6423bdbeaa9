"""Calendar fields of an event time."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday names, Sunday first, as dayofweek() numbers them 1 to 7.
WEEKDAYS = ["SUN", "MON", "TUE", "WED", "THU", "FRI", "SAT"]


def shifted(ts: Column, shift_days: int = 0, shift_hours: int = 0) -> Column:
    """Event time moved by whole days and hours, in 64-bit arithmetic."""
    out = F.timestamp_add("DAY", F.lit(int(shift_days)).cast("bigint"), ts)
    return F.timestamp_add("HOUR", F.lit(int(shift_hours)).cast("bigint"), out)


def ymd(ts: Column) -> Column:
    return F.date_format(ts, "yyyyMMdd")


def weekday(ts: Column) -> Column:
    return F.element_at(F.array(*[F.lit(d) for d in WEEKDAYS]), F.dayofweek(ts))


def sunday_week_of_year(ts: Column) -> Column:
    """Week number where weeks run Sunday to Saturday.

    A week belongs to the year of its Saturday, so days of a week that ends
    in January are week 1.
    """
    day = F.to_date(ts)
    saturday = F.date_add(day, 7 - F.dayofweek(day))
    return (F.floor((F.dayofyear(saturday) - 1) / 7) + 1).cast("int")
