"""Storage: period-partitioned folder tables, the clean click table and SQL report delivery.

Folder tables are Parquet partitioned by ``log_date`` (``yyyy-MM-dd``) and
``log_hour`` (``HH``).  Replacing a period writes that period's directory
with Spark's overwrite mode, so every older file of the period goes away
(also hours a rerun no longer has) and other periods are untouched.  This is
repeatable, though not atomic on plain Parquet.
"""

import datetime
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktrail import schemas as S
from clicktrail.functions.time import wall_clock_ts
from clicktrail.session import materialize, new_work_dir

PERIOD_COLUMNS = ["log_date", "log_hour"]
DAY_PATTERN = re.compile(r"^\d{4}-\d{2}-\d{2}$")
HOUR_PATTERN = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}$")
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-supported file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def check_day(day: str) -> str:
    """Reject anything that is not a real ``yyyy-MM-dd`` date."""
    if not isinstance(day, str) or not DAY_PATTERN.match(day):
        raise ValueError(f"malformed day {day!r}; expected yyyy-MM-dd")
    datetime.datetime.strptime(day, "%Y-%m-%d")
    return day


def check_hour(hour: str) -> str:
    """Reject anything that is not a real ``yyyy-MM-dd HH`` hour."""
    if not isinstance(hour, str) or not HOUR_PATTERN.match(hour):
        raise ValueError(f"malformed hour {hour!r}; expected 'yyyy-MM-dd HH'")
    datetime.datetime.strptime(hour, "%Y-%m-%d %H")
    return hour


def with_period(df: DataFrame, text_col: str = "log_date_time") -> DataFrame:
    """Add ``log_date`` and ``log_hour`` from the wall-clock text (NULL when unparseable)."""
    ts = wall_clock_ts(F.col(text_col))
    return df.withColumn("log_date", F.date_format(ts, "yyyy-MM-dd")).withColumn("log_hour", F.date_format(ts, "HH"))


def _period_schema(schema: T.StructType) -> T.StructType:
    fields = [f for f in schema.fields if f.name not in PERIOD_COLUMNS]
    return T.StructType(fields + [T.StructField(c, T.StringType()) for c in PERIOD_COLUMNS])


def append_new(df: DataFrame, table: str, schema: T.StructType, keys: list[str],
               partitions: list[str] = PERIOD_COLUMNS) -> None:
    """Append the rows of ``df`` whose ``keys`` its partitions of ``table`` don't hold yet, each once.

    However old a row is, it is stored; a repeat is known from the stored rows,
    so no state has to remember it. NULL keys are equal to each other. Only the
    periods of ``df`` are read, and each is written by few tasks, so the table
    doesn't fill up with small files.
    """
    new = materialize(df.dropDuplicates([*keys, *partitions]))
    if path_exists(df.sparkSession, table):
        stored = df.sparkSession.read.schema(schema).option("basePath", table).parquet(table)
        # Literal values, of which a calendar has few, keep the other folders from being read.
        first = partitions[0]
        present = [row[0] for row in new.select(first).distinct().collect()]
        stored = stored.where(F.col(first).isin([v for v in present if v is not None]) | F.col(first).isNull()).alias("s")
        same = F.lit(True)
        for c in [*keys, *partitions]:
            same = same & F.col(f"n.{c}").eqNullSafe(F.col(f"s.{c}"))
        new = new.alias("n").join(stored, same, "left_anti")
    new.hint("rebalance", *partitions).write.mode("append").partitionBy(*partitions).parquet(table)


def read_period_table(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """A period-partitioned table read back with ``log_date`` and ``log_hour`` kept as text."""
    return spark.read.schema(_period_schema(schema)).option("basePath", table).parquet(table)


def write_day(df: DataFrame, table: str, day: str) -> None:
    """Replace day ``day`` of ``table`` with the rows of ``df`` (which must all be of that day)."""
    check_day(day)
    out = df.drop(*[c for c in PERIOD_COLUMNS if c in df.columns])
    hour = F.date_format(wall_clock_ts(F.col("log_date_time")), "HH")
    (out.withColumn("log_hour", hour).hint("rebalance", "log_hour")
     .write.mode("overwrite").partitionBy("log_hour").parquet(f"{table}/log_date={day}"))


def write_hour(df: DataFrame, table: str, hour: str) -> None:
    """Replace hour ``hour`` ('yyyy-MM-dd HH') of ``table``; creates the table on first write."""
    check_hour(hour)
    day, hh = hour.split(" ")
    out = df.drop(*[c for c in PERIOD_COLUMNS if c in df.columns])
    out.write.mode("overwrite").parquet(f"{table}/log_date={day}/log_hour={hh}")


def write_hours(df: DataFrame, table: str) -> None:
    """Replace, in one job, every hour present in ``df`` (rows need ``log_date``/``log_hour``).

    Dynamic partition overwrite replaces exactly the hours that have rows
    and leaves all other hours of the table as they were.
    """
    (df.hint("rebalance", *PERIOD_COLUMNS).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*PERIOD_COLUMNS).parquet(table))


# --- touch table -------------------------------------------------------------------

def store_touches_by_day(touches: DataFrame, table: str, days, parallel: int = 4) -> None:
    """Replace each of ``days`` in the touch table with that day's touches.

    Days are independent folders, so up to ``parallel`` day writes run as
    concurrent Spark jobs (a backfill keeps the cluster busy).
    """
    from concurrent.futures import ThreadPoolExecutor
    days = list(days)
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(days) or 1))) as pool:
        for f in [pool.submit(write_day, touches.where(F.col("process_date") == d), table, d) for d in days]:
            f.result()


def read_touches(spark: SparkSession, table: str) -> DataFrame:
    return read_period_table(spark, table, S.TOUCH_SCHEMA)


def present_days(touches: DataFrame) -> list[str]:
    """Distinct non-NULL dates (a calendar-bounded handful) to plan per-day writes."""
    rows = touches.where(F.col("process_date").isNotNull()).select("process_date").distinct().collect()
    return sorted(r[0] for r in rows)


def replace_day_partition_job(spark: SparkSession, root: str) -> DataFrame:
    """Write every day of the classified touches once, then the first day again; read back."""
    from clicktrail.jobs import Tables
    touches = materialize(Tables(spark, root).touches())
    table = new_work_dir(spark, "touches-by-day") + "/touches"
    days = present_days(touches)
    store_touches_by_day(touches, table, days)
    if days:
        store_touches_by_day(touches, table, days[:1])
    return read_touches(spark, table)


def replace_hour_partition_job(spark: SparkSession, root: str) -> DataFrame:
    """Write every hour of the classified touches once (one job), then one hour again; read back."""
    from clicktrail.jobs import Tables
    touches = materialize(with_period(Tables(spark, root).touches()).where(F.col("log_date").isNotNull()))
    table = new_work_dir(spark, "touches-by-hour") + "/touches"
    write_hours(touches, table)
    first = touches.agg(F.min(F.concat_ws(" ", "log_date", "log_hour")).alias("h")).first()["h"]
    if first:
        day, hh = first.split(" ")
        write_hour(touches.where((F.col("log_date") == day) & (F.col("log_hour") == hh)), table, first)
    return read_touches(spark, table)


# --- clean click table ----------------------------------------------------------------

QUARANTINE_REASON_TIME = "log_date_time is not wall-clock yyyy-MM-dd HH:mm[:ss[.f]]"
QUARANTINE_REASON_CORRUPT = "record does not fit the click schema"
CORRUPT_COLUMN = "_corrupt_record"


def read_raw_clicks(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw click records bound to the fixed flat schema; absent fields are NULL.

    For JSON-lines exports, lines that do not parse keep their text in
    ``_corrupt_record``.
    """
    if fmt == "json":
        schema = T.StructType(S.AD_CLICK_SCHEMA.fields + [T.StructField(CORRUPT_COLUMN, T.StringType())])
        return (spark.read.schema(schema).option("mode", "PERMISSIVE")
                .option("columnNameOfCorruptRecord", CORRUPT_COLUMN).json(path))
    return spark.read.schema(S.AD_CLICK_SCHEMA).format(fmt).load(path)


def split_clicks(raw: DataFrame):
    """(clean, quarantine): clean rows get ``event_ts``, ``log_date``, ``log_hour``."""
    ts = wall_clock_ts(F.col("log_date_time"))
    corrupt = F.col(CORRUPT_COLUMN).isNotNull() if CORRUPT_COLUMN in raw.columns else F.lit(False)
    reason = (F.when(corrupt, F.lit(QUARANTINE_REASON_CORRUPT))
              .when(ts.isNull(), F.lit(QUARANTINE_REASON_TIME)))
    tagged = raw.withColumn("reason", reason)
    clean = (tagged.where(F.col("reason").isNull())
             .select(*S.AD_CLICK_COLUMNS, ts.alias("event_ts"),
                     F.date_format(ts, "yyyy-MM-dd").alias("log_date"), F.date_format(ts, "HH").alias("log_hour")))
    text = F.col(CORRUPT_COLUMN) if CORRUPT_COLUMN in raw.columns else F.lit(None).cast("string")
    record = F.coalesce(text, F.when(F.col("id").isNull(), F.to_json(F.struct(*S.AD_CLICK_COLUMNS))))
    quarantine = tagged.where(F.col("reason").isNotNull()).select(*S.AD_CLICK_COLUMNS, record.alias("record"), "reason")
    return clean, quarantine


CLEAN_CLICK_SCHEMA = T.StructType(S.AD_CLICK_SCHEMA.fields + [T.StructField("event_ts", T.TimestampNTZType())])
QUARANTINE_SCHEMA = T.StructType(S.AD_CLICK_SCHEMA.fields + [T.StructField(c, T.StringType()) for c in ("record", "reason")])


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The quarantine table (empty when no bad row was ever written)."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], QUARANTINE_SCHEMA)
    return spark.read.schema(QUARANTINE_SCHEMA).option("basePath", path).parquet(path)


def ingest_clicks(spark: SparkSession, raw: DataFrame, table: str, quarantine_table: str) -> None:
    """Store raw clicks by date and hour, one row per id, merging with what the periods hold.

    Rows already stored for the periods this batch touches are merged with
    the batch and deduplicated by id before those periods are rewritten, so
    a rerun or a late redelivery never duplicates or drops rows.  Bad rows
    are added to the quarantine table, by reason and once per id; those
    without an id are told apart by their text, which is kept in ``record``.
    """
    clean, bad = split_clicks(raw)
    clean = clean.dropDuplicates(["id"])
    merged = clean
    if path_exists(spark, table):
        periods = clean.select(*PERIOD_COLUMNS).distinct()
        stored = read_period_table(spark, table, CLEAN_CLICK_SCHEMA).join(periods, PERIOD_COLUMNS, "left_semi")
        merged = clean.unionByName(stored.select(*clean.columns)).dropDuplicates(["id"])
    write_hours(materialize(merged), table)
    append_new(bad, quarantine_table, QUARANTINE_SCHEMA, ["id", "record"], ["reason"])


def ingest_ad_clicks_job(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the whole click log into a fresh clean table and read it back."""
    from clicktrail.sources.tables import table_path
    base = new_work_dir(spark, "clicks-ingest")
    raw = read_raw_clicks(spark, table_path(root, "ad_clicks"))
    ingest_clicks(spark, raw, f"{base}/clicks", f"{base}/quarantine")
    out = read_period_table(spark, f"{base}/clicks", CLEAN_CLICK_SCHEMA)
    return out.select(*S.AD_CLICK_COLUMNS, "event_ts", *PERIOD_COLUMNS)


# --- SQL report delivery -------------------------------------------------------------------

def append_report(df: DataFrame, url: str, table: str, properties: dict | None = None,
                  batch_size: int = 1000) -> None:
    """Append a finished report to a SQL table over JDBC in batches; creates the table when absent.

    Existing rows stay; nothing is updated or deleted. Text columns of a new
    table have the database's type for text of any length, so that later
    reports fit as well.
    """
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.format("jdbc").mode("append").option("url", url).option("dbtable", table).options(**props).save()


def read_report(spark: SparkSession, url: str, table: str, schema: T.StructType, properties: dict | None = None) -> DataFrame:
    """A whole SQL table with the column names and types of ``schema``, however the database writes them.

    Filters stay with Spark, as some databases can't compare long text.
    """
    back = read_sql_table(spark, url, table, {**(properties or {}), "pushDownPredicate": "false"})
    return back.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_sql_table(spark: SparkSession, url: str, table: str | None = None, properties: dict | None = None,
                   query: str | None = None) -> DataFrame:
    """A SQL table (``table``) or the result of a subquery (``query``) over JDBC.

    Pass ``partitionColumn``, ``lowerBound``, ``upperBound`` and
    ``numPartitions`` in ``properties`` to read a large table in parallel.
    """
    reader = spark.read.format("jdbc").option("url", url).options(**(properties or {}))
    reader = reader.option("query", query) if query is not None else reader.option("dbtable", table)
    return reader.load()


EMBEDDED_DRIVER = "org.apache.derby.iapi.jdbc.AutoloadedDriver"


def own_database(name: str) -> str:
    """The url of a new database in this process's memory.

    Only this JVM sees it, so it serves local sessions; a cluster passes the
    url of a shared database instead.
    """
    import uuid
    return f"jdbc:derby:memory:{name}_{uuid.uuid4().hex[:12]};create=true"


def append_report_sql_job(spark: SparkSession, root: str) -> DataFrame:
    """Append the daily link report to a table of a new database in memory and read it back."""
    from clicktrail.jobs import link_report_daily
    report = link_report_daily(spark, root)
    url, props = own_database("report"), {"driver": EMBEDDED_DRIVER}
    append_report(report, url, "LINK_REPORT_DAILY", props)
    return read_report(spark, url, "LINK_REPORT_DAILY", report.schema, props)


def scan_jdbc(spark: SparkSession, options: dict, table_or_query: str) -> DataFrame:
    """Read a SQL table, or a subquery when the text starts with SELECT, with the given JDBC options."""
    opts = dict(options)
    url = opts.pop("url")
    if table_or_query.lstrip().lower().startswith("select"):
        return read_sql_table(spark, url, properties=opts, query=table_or_query)
    return read_sql_table(spark, url, table_or_query, properties=opts)


def write_jdbc(df: DataFrame, options: dict, table: str) -> None:
    """Append a report to a SQL table with the given JDBC options (``url`` and driver settings)."""
    opts = dict(options)
    url = opts.pop("url")
    append_report(df, url, table, opts)
