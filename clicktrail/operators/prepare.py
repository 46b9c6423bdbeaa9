"""Whole-table preparation jobs: pseudonyms, clean names, numeric measures, calendar fields."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.functions import calendar as C
from clicktrail.functions.text import amount, clean_name, has_email, salted_sha512
from clicktrail.functions.time import wall_clock_ts


def pseudonymize(df: DataFrame, columns, salt: str) -> DataFrame:
    """Replace each column with the salted SHA-512 hex digest of its value (NULL stays NULL).

    Equal values give equal digests under one salt, so pseudonymized tables
    still join on those columns.
    """
    out = df
    for c in columns:
        out = out.withColumn(c, salted_sha512(F.col(c), salt))
    return out


def clean_text(df: DataFrame, column: str = "content_name") -> DataFrame:
    """``id``, the text, ``has_email`` and ``clean_name`` for matching and display."""
    return df.select("id", column, has_email(F.col(column)).alias("has_email"),
                     clean_name(F.col(column)).alias("clean_name"))


def coerce_measures(df: DataFrame, column: str = "value") -> DataFrame:
    """``id``, ``event_code``, the raw text and its decimal ``amount`` (0 when unreadable)."""
    return df.select("id", "event_code", column, amount(F.col(column)).alias("amount"))


def with_calendar(df: DataFrame, shift_days: int = 0, shift_hours: int = 0) -> DataFrame:
    """Rows with a parseable event time, with shifted time, ``yyyyMMdd``, weekday and Sunday week."""
    ts = wall_clock_ts(F.col("log_date_time"))
    shifted = C.shifted(ts, shift_days, shift_hours)
    e = df.select("id", shifted.alias("shifted_ts")).where(F.col("shifted_ts").isNotNull())
    return e.select("id", "shifted_ts", C.ymd(F.col("shifted_ts")).alias("ymd"),
                    C.weekday(F.col("shifted_ts")).alias("weekday"),
                    C.sunday_week_of_year(F.col("shifted_ts")).alias("week_of_year"))
