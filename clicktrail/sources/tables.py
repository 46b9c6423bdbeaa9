"""Readers for the event logs and dimension tables.

Tables are Parquet files or folders named after the table under a root
path.  Readers only project and filter, so Catalyst prunes columns (nested
payload fields included) and pushes predicates into the scan.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail import schemas as S
from clicktrail.functions.time import wall_clock_ts


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table under ``root``, bound to its fixed schema when it has one.

    A fixed schema skips schema inference and makes absent fields NULL.
    """
    schema = S.TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(root, name))


def pixel_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "pixel_events")


def ad_clicks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ad_clicks")


def once_per_id(df: DataFrame) -> DataFrame:
    """Keep one row per id: redelivered copies are equal in every field.

    Because copies are whole-row equal, ``distinct`` over the projected
    columns keeps exactly one row per id.  It plans as a hash aggregate (no
    sort) whose shuffle is keyed by the row content, so it stays even.
    """
    return df.distinct()


def page_views(events: DataFrame, dedup: bool = True) -> DataFrame:
    """Page views flattened out of the envelope, one row per id.

    ``dedup=False`` is for streams, which drop repeated ids with bounded
    state before this step.
    """
    pv = events.where(F.col("page_view").isNotNull()).select(
        "id", "log_date_time", "iso_date",
        *[F.col(f"page_view.{f}").alias(f) for f in
          ("p_cid", "catalog_id", "pixel_id", "referrer", "user_agent", "href")],
    )
    return once_per_id(pv) if dedup else pv


def clicks(ad_clicks_df: DataFrame, dedup: bool = True) -> DataFrame:
    """Ad clicks, one row per id."""
    return once_per_id(ad_clicks_df) if dedup else ad_clicks_df


def product_events(events: DataFrame, kinds=None, fields=None, base=("id", "log_date_time"), dedup: bool = True) -> DataFrame:
    """View, cart-add and purchase events as one table with a ``kind`` column, one row per id.

    ``kind`` is the payload name (``view_content``, ``add_to_cart`` or
    ``purchased``).  Only ``base`` envelope columns and the payload
    ``fields`` asked for are read: deduplication keeps every column it is
    given, so the projection is narrowed before it. An event has one payload,
    so one scan serves all kinds.
    """
    kinds = list(kinds or S.PRODUCT_KINDS)
    fields = list(fields or ["p_cid", "pixel_id", "catalog_id", "user_agent", "content_ids",
                             "content_name", "content_category", "value", "currency"])
    rows = events.where(reduce(Column.__or__, [F.col(k).isNotNull() for k in kinds])).select(
        *base, F.coalesce(*[F.when(F.col(k).isNotNull(), F.lit(k)) for k in kinds]).alias("kind"),
        *[F.coalesce(*[F.col(f"{k}.{f}") for k in kinds]).alias(f) for f in fields])
    return once_per_id(rows) if dedup else rows


def with_event_time(df: DataFrame, text_col: str = "log_date_time") -> DataFrame:
    """Add ``event_ts`` (wall-clock timestamp_ntz, NULL when unparseable)."""
    return df.withColumn("event_ts", wall_clock_ts(F.col(text_col)))


def _in_periods(df: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Of a log stored by ``log_date``, only the folders of these days."""
    return df.where(F.col("log_date").between(first_day, last_day)) if "log_date" in df.columns else df


def scan_days(df: DataFrame, first_day: str, last_day: str, text_col: str = "log_date_time") -> DataFrame:
    """Rows whose wall-clock date lies in ``[first_day, last_day]``.

    A log stored by date is read in those days' folders only. The text range
    test is pushed down to the Parquet scan as plain string comparisons; the
    exact parsed date is checked after it.
    """
    df = _in_periods(df, first_day, last_day)
    col = F.col(text_col)
    date = F.to_date(wall_clock_ts(col))
    return df.where((col >= first_day) & (col < last_day + "~")
                    & date.between(F.to_date(F.lit(first_day)), F.to_date(F.lit(last_day))))


def scan_day(df: DataFrame, day: str, text_col: str = "log_date_time") -> DataFrame:
    """Rows of one wall-clock day."""
    return scan_days(df, day, day, text_col)


def scan_hour(df: DataFrame, hour: str, text_col: str = "log_date_time") -> DataFrame:
    """Rows of one wall-clock hour ('yyyy-MM-dd HH'); the prefix test is pushed to the scan."""
    df = _in_periods(df, hour[:10], hour[:10])
    if "log_hour" in df.columns:
        df = df.where(F.col("log_hour").cast("int") == int(hour[11:]))
    col = F.col(text_col)
    ts = wall_clock_ts(col)
    return df.where(col.startswith(hour + ":") & (F.date_format(ts, "yyyy-MM-dd HH") == hour))


CORRUPT_COLUMN = "_corrupt_record"


def ingest_documents(spark: SparkSession, path: str, kind: str = "pixel_events") -> DataFrame:
    """Raw JSON-lines documents bound to a table's fixed schema.

    ``kind`` names the table (``pixel_events`` with its five optional
    payload structs, or ``ad_clicks``).  Absent fields are NULL; lines that
    do not parse keep their text in ``_corrupt_record``.  ``event_ts``,
    ``log_date`` and ``log_hour`` come from the wall-clock time.
    """
    from pyspark.sql import types as T
    schema = T.StructType(S.TABLE_SCHEMAS[kind].fields + [T.StructField(CORRUPT_COLUMN, T.StringType())])
    raw = (spark.read.schema(schema).option("mode", "PERMISSIVE")
           .option("columnNameOfCorruptRecord", CORRUPT_COLUMN).json(path))
    ts = wall_clock_ts(F.col("log_date_time"))
    return raw.select("*", ts.alias("event_ts"), F.date_format(ts, "yyyy-MM-dd").alias("log_date"),
                      F.date_format(ts, "HH").alias("log_hour"))


def scan_processed(spark: SparkSession, table: str, schema, period: str) -> DataFrame:
    """One day ('yyyy-MM-dd') or hour ('yyyy-MM-dd HH') of a date/hour-partitioned table.

    The filter is on the partition columns, so only that period's folders
    are listed and read.
    """
    from clicktrail.sources.sinks import read_period_table
    df = read_period_table(spark, table, schema)
    day, _, hour = period.partition(" ")
    cond = F.col("log_date") == day
    if hour:
        cond = cond & (F.col("log_hour") == hour)
    return df.where(cond)


def scan_trailing_days(df: DataFrame, day: str, n: int, text_col: str = "log_date_time") -> DataFrame:
    """Rows of the ``n`` days ending on ``day`` (n is 1, 3, 7, 14 or 28)."""
    import datetime
    if n not in (1, 3, 7, 14, 28):
        raise ValueError(f"trailing window must be 1, 3, 7, 14 or 28 days, got {n}")
    first = (datetime.date.fromisoformat(day) - datetime.timedelta(days=n - 1)).isoformat()
    return scan_days(df, first, day, text_col)
