"""Scheduled runs: hourly classification and reports, the daily run, rebuilding a day.

A store is one folder holding the touch table and every output table, each
partitioned by its period.  Runs replace exactly their period in each table,
so rerunning a period changes nothing, and they raise on any failure.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail import schemas as S
from clicktrail.functions.time import wall_clock_ts
from clicktrail.functions.traffic import device_type
from clicktrail.operators import attribution as A
from clicktrail.operators import commerce as C
from clicktrail.operators import links as L
from clicktrail.operators import regions as G
from clicktrail.operators import touches as TO
from clicktrail.operators import traffic_reports as TR
from clicktrail.operators import visitors as V
from clicktrail.session import materialize, new_work_dir
from clicktrail.sources import sinks as K
from clicktrail.sources import tables as TB

# Days of touch history the last-click attribution looks back.
ATTRIBUTION_DAYS = 28
# Days of history retention rows cover.
RETENTION_DAYS = 28


def _shift(day: str, days: int) -> str:
    return (datetime.date.fromisoformat(day) + datetime.timedelta(days=days)).isoformat()


def previous_hour(now: datetime.datetime | None = None) -> str:
    now = now or datetime.datetime.now()
    return (now - datetime.timedelta(hours=1)).strftime("%Y-%m-%d %H")


def yesterday(today: datetime.date | None = None) -> str:
    return ((today or datetime.date.today()) - datetime.timedelta(days=1)).isoformat()


def write_period(df: DataFrame, table: str, **period: str) -> None:
    """Replace one period (e.g. ``report_date='2026-03-01'``) of an output table."""
    path = table + "".join(f"/{k}={v}" for k, v in period.items())
    df.drop(*period.keys()).write.mode("overwrite").parquet(path)


def read_output(spark: SparkSession, table: str, **period: str) -> DataFrame:
    """An output table's rows of one period, partition columns restored as text."""
    path = table + "".join(f"/{k}={v}" for k, v in period.items())
    df = spark.read.parquet(path)
    return df.select(*[F.lit(v).alias(k) for k, v in period.items()], *df.columns)


class Store:
    """Folder layout of one deployment's tables."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def __getattr__(self, name: str) -> str:
        return f"{self.path}/{name}"


# --- hourly --------------------------------------------------------------------------------

def hourly_run(spark: SparkSession, root: str, store: str, hour: str | None = None) -> DataFrame:
    """Classify one hour, replace it in the touch table, and write its link and region reports.

    ``hour`` is 'yyyy-MM-dd HH' (default: the previous hour).  Returns the
    hour's link report rows as stored.
    """
    from clicktrail.jobs import Tables
    hour = K.check_hour(hour or previous_hour())
    day, hh = hour.split(" ")
    t, st = Tables(spark, root), Store(store)
    views = TB.page_views(TB.scan_hour(t.pixel_events, hour))
    clicks = TB.clicks(TB.scan_hour(t.ad_clicks, hour))
    K.write_hour(TO.classify_touches(views, clicks, t.channels()), st.touches, hour)

    stored = K.read_touches(spark, st.touches).where((F.col("log_date") == day) & (F.col("log_hour") == hh))
    link = L.link_report(stored.drop(*K.PERIOD_COLUMNS), t.sites(), hourly=True)
    write_period(link, st.link_report_hourly, report_date=day, report_hour=hh)
    write_period(G.region_report(clicks, t.bands()), st.region_report, report_date=day, report_hour=hh)
    return read_output(spark, st.link_report_hourly, report_date=day, report_hour=hh).select(*link.columns)


# --- late rows -------------------------------------------------------------------------------

# The logs' wall clock is this far ahead of UTC.
CLOCK_AHEAD_HOURS = 9
# How long after its end an hour is run.
RUN_DELAY_MINUTES = 10
REPORT_HOUR = ["report_date", "report_hour"]


def seen_in_time(received: str, delay_minutes: int = RUN_DELAY_MINUTES) -> F.Column:
    """Whether a row had been received when its hour was run; NULL without a readable time."""
    start = F.date_trunc("hour", wall_clock_ts(F.col("log_date_time"))).cast("timestamp_ntz")
    end = F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), start) + (1 - CLOCK_AHEAD_HOURS) * 3600
    return F.unix_micros(received) < (end + delay_minutes * 60) * 1_000_000


def write_report_hours(report: DataFrame, table: str) -> None:
    """Replace every hour that is present in ``report``."""
    (report.hint("rebalance", *REPORT_HOUR).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*REPORT_HOUR).parquet(table))


def restate_late_hours(spark: SparkSession, root: str, store: str, delay_minutes: int = RUN_DELAY_MINUTES) -> DataFrame:
    """Bring the touches and link reports of hours up to date that got rows after their run.

    Returns the report rows whose counts changed, with what had been published
    (0 for rows that are new). Only late rows are classified, and only hours
    that lack some of them are read and written again; running this twice
    changes nothing more.
    """
    from clicktrail.jobs import Tables
    t, st = Tables(spark, root), Store(store)
    late_views = t.pixel_events.where(~seen_in_time("iso_date", delay_minutes))
    late_clicks = t.ad_clicks.where(~seen_in_time("iso_date_time", delay_minutes))
    late = K.with_period(TO.classify_touches(TB.page_views(late_views), TB.clicks(late_clicks), t.channels()))
    stored = K.read_touches(spark, st.touches)
    missing = materialize(late.join(stored.select("ids", "conversion_rawdata_type_code", *K.PERIOD_COLUMNS),
                                    ["ids", "conversion_rawdata_type_code", *K.PERIOD_COLUMNS], "left_anti"))
    hours = missing.select(*K.PERIOD_COLUMNS).distinct()
    touches = materialize(stored.join(hours, K.PERIOD_COLUMNS, "left_semi").unionByName(missing))
    K.write_hours(touches, st.touches)

    report = materialize(L.link_report(touches.drop(*K.PERIOD_COLUMNS), t.sites(), hourly=True))
    published = spark.read.schema(report.schema).option("basePath", st.link_report_hourly).parquet(st.link_report_hourly)
    published = materialize(published.join(hours.toDF(*REPORT_HOUR), REPORT_HOUR, "left_semi"))
    write_report_hours(report, st.link_report_hourly)

    keys = [*REPORT_HOUR, "web_id", *S.LINK_KEY]
    same = F.lit(True)
    for c in keys:
        same = same & F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}"))
    counts = [(F.coalesce(f"old.{c}", F.lit(0)), F.col(f"new.{c}")) for c in L.REPORT_COUNTS]
    changed = F.lit(False)
    for before, after in counts:
        changed = changed | (before != after)
    pairs = [column for c, (before, after) in zip(L.REPORT_COUNTS, counts, strict=True) for column in (before.alias(f"published_{c}"), after.alias(c))]
    return report.alias("new").join(published.alias("old"), same, "left").where(changed).select(*(f"new.{c}" for c in keys), *pairs)


# --- reports to and from a SQL database ----------------------------------------------------------

def run_reports_sql(spark: SparkSession, root: str, options: dict, first_day: str | None = None, last_day: str | None = None) -> None:
    """Append the link and region reports of a range of days to a SQL database that also holds the dimensions.

    ``options`` are JDBC options (``url`` and driver settings). The event logs
    are read from ``root``, every dimension from the database's table of that
    name. Without days, all days present are reported. Rows that the tables
    ``link_report_hourly``, ``link_report_daily`` and ``region_report`` hold stay.
    """
    from clicktrail.jobs import Tables

    class WithSqlDimensions(Tables):
        def __getattr__(self, name):
            if name not in S.DIMENSION_SCHEMAS:
                return super().__getattr__(name)
            rest = {k: v for k, v in options.items() if k != "url"}
            return K.read_report(spark, options["url"], name, S.DIMENSION_SCHEMAS[name], rest)

    days = [K.check_day(day) for day in (first_day, last_day) if day is not None]
    t = WithSqlDimensions(spark, root)
    events, ad_clicks = t.pixel_events, t.ad_clicks
    if days:
        events, ad_clicks = (TB.scan_days(log, first_day or "0001-01-01", last_day or "9999-12-31") for log in (events, ad_clicks))
    clicks = TB.clicks(ad_clicks)
    touches = materialize(TO.classify_touches(TB.page_views(events), clicks, t.channels()).select(*L.TOUCH_COLUMNS))
    K.write_jdbc(L.link_report(touches, t.sites(), hourly=True), options, "link_report_hourly")
    K.write_jdbc(L.link_report(touches, t.sites()), options, "link_report_daily")
    K.write_jdbc(G.region_report(clicks, t.bands()), options, "region_report")


# --- rebuild a day ---------------------------------------------------------------------------

def rebuild_day(spark: SparkSession, root: str, store: str, day: str) -> DataFrame:
    """Reclassify one whole day, replace its touches and rewrite both link reports for it."""
    from clicktrail.jobs import Tables
    day = K.check_day(day)
    t, st = Tables(spark, root), Store(store)
    views = TB.page_views(TB.scan_day(t.pixel_events, day))
    clicks = TB.clicks(TB.scan_day(t.ad_clicks, day))
    K.write_day(TO.classify_touches(views, clicks, t.channels()), st.touches, day)

    stored = K.read_touches(spark, st.touches).where(F.col("log_date") == day).drop(*K.PERIOD_COLUMNS)
    write_period(L.link_report(stored, t.sites()), st.link_report_daily, report_date=day)
    hourly = L.link_report(stored, t.sites(), hourly=True)
    (hourly.drop("report_date").hint("rebalance", "report_hour").write.mode("overwrite")
     .partitionBy("report_hour").parquet(f"{st.link_report_hourly}/report_date={day}"))
    return stored.select(*S.TOUCH_COLUMNS)


# --- daily ----------------------------------------------------------------------------------------

def _view_sources_from_touches(views: DataFrame, touches: DataFrame) -> DataFrame:
    """Page views with the highest-coded stored touch of each view as ``source``."""
    src = (touches.where(F.col("conversion_rawdata_type_code") != S.CLICK)
           .groupBy("ids").agg(F.max(F.struct("conversion_rawdata_type_code", *S.LINK_KEY)).alias("source")))
    return (views.join(src, views["id"] == src["ids"], "left").drop("ids")
            .withColumn("device_type_code", device_type(F.col("user_agent"))))


def _segments(spark: SparkSession, t, st: Store, first_day: str, last_day: str, visitors: DataFrame | None = None) -> DataFrame:
    """Segments of visits from the events of some days and their stored touches (of all visitors by default)."""
    events = TB.scan_days(t.pixel_events, first_day, last_day)
    touches = K.read_touches(spark, st.touches).where(F.col("log_date").between(first_day, last_day))
    found = V.visit_events(_view_sources_from_touches(TB.page_views(events), touches), TB.product_events(events))
    return V.session_segments(found if visitors is None else found.join(visitors, V.VISITOR, "left_semi"))


def _start_date() -> F.Column:
    return F.date_format("seg_first", "yyyy-MM-dd")


def _open_after(day: str) -> F.Column:
    """Whether a visit may go on after midnight."""
    return F.col("seg_last") >= F.lit(f"{_shift(day, 1)} 00:00:00").cast("timestamp_ntz") - F.expr(f"INTERVAL {V.SESSION_GAP_MINUTES} MINUTES")


def _follow(spark: SparkSession, t, st: Store, visits: DataFrame, day: str) -> DataFrame:
    """Visits known up to ``day`` with what the log already holds of their later days (when a past day is run)."""
    done, going = visits.where(~_open_after(day)), visits.where(_open_after(day))
    while not going.isEmpty():
        day = _shift(day, 1)
        more = V.visits(_segments(spark, t, st, day, day, going.select(*V.VISITOR).distinct()).unionByName(going))
        same = materialize(more.join(going.select(*V.VISITOR, "seg_first"), [*V.VISITOR, "seg_first"], "left_semi").select(*visits.columns))
        done, going = done.unionByName(same.where(~_open_after(day))), same.where(_open_after(day))
    return done


def _start_from_history(spark: SparkSession, t, st: Store, day: str) -> None:
    """Store all visits up to ``day``, those still open and the lifetime snapshot, in one pass (first run of a store)."""
    visits = materialize(V.visits(_segments(spark, t, st, "0001-01-01", day)))
    (visits.withColumn("start_date", _start_date()).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("start_date").parquet(st.visits))
    write_period(V.user_totals(V.user_activity(V.visit_facts(visits))), st.user_totals, snapshot_date=day)
    write_period(visits.where(_open_after(day)), st.open_visits, through_date=day)


def carry_visits(spark: SparkSession, root: str, store: str, day: str) -> list[str]:
    """Add a day's events to the store's visits; returns the earlier days on which continued visits began.

    Visits that were open at the midnight before come from the table
    ``open_visits``, so no earlier events are read again. A visit counts on the
    day it began: there it is replaced, in the lifetime snapshots since then too.
    """
    from clicktrail.jobs import Tables
    t, st = Tables(spark, root), Store(store)
    before = _shift(day, -1)
    if not K.path_exists(spark, f"{st.open_visits}/through_date={before}"):
        _start_from_history(spark, t, st, before)
    carried = spark.read.parquet(f"{st.open_visits}/through_date={before}")
    known = materialize(V.visits(_segments(spark, t, st, day, day).unionByName(carried)))
    write_period(known.where(_open_after(day)), st.open_visits, through_date=day)
    visits = _follow(spark, t, st, known, day)
    write_period(visits.where(_start_date() == day), st.visits, start_date=day)

    continued = materialize(visits.where((_start_date() < day) & (F.col("seg_last") >= F.lit(f"{day} 00:00:00").cast("timestamp_ntz"))))
    days = sorted(r[0] for r in continued.select(_start_date()).distinct().collect())
    visit = [*V.VISITOR, "seg_first"]
    for began in days:
        after = continued.where(_start_date() == began)
        stored = materialize(spark.read.parquet(f"{st.visits}/start_date={began}"))
        write_period(stored.join(after, visit, "left_anti").unionByName(after), st.visits, start_date=began)
        activity = [V.user_activity(V.visit_facts(rows)) for rows in (stored.join(after, visit, "left_semi"), after)]
        date = began
        while date < day:
            path = f"{st.user_totals}/snapshot_date={date}"
            if K.path_exists(spark, path):
                write_period(materialize(V.correct_user_totals(spark.read.parquet(path), *activity)), st.user_totals, snapshot_date=date)
            date = _shift(date, 1)
    return days


def store_user_totals(spark: SparkSession, activity_table: str, table: str) -> DataFrame | None:
    """Write the lifetime snapshot of every day from the first to the last with activity; returns the last.

    Each day reads the snapshot before it and its own activity, and writes a
    folder of its own. A day without activity carries the snapshot forward.
    None if there is no activity at all.
    """
    activity = spark.read.parquet(activity_table)
    activity = activity.withColumn("activity_date", F.col("activity_date").cast("string"))
    span = activity.agg(F.min("activity_date").alias("first"), F.max("activity_date").alias("last")).first()
    day, previous = span["first"], None
    while day is not None and day <= span["last"]:
        write_period(V.advance_user_totals(previous, activity.where(F.col("activity_date") == day)), table, snapshot_date=day)
        previous = spark.read.parquet(f"{table}/snapshot_date={day}")
        day = _shift(day, 1)
    return previous


def _retention_for_day(activity_day: DataFrame, snapshot: DataFrame, day: str) -> DataFrame:
    """Retention rows whose cohort date plus offset is ``day``."""
    lo = _shift(day, -RETENTION_DAYS)
    cohorts = snapshot.where(F.col("first_date").between(lo, day)).select(
        "pixel_id", "p_cid", F.col("first_date").alias("cohort_date"))
    sizes = cohorts.groupBy("pixel_id", "cohort_date").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = activity_day.select("pixel_id", "p_cid").distinct().join(cohorts, ["pixel_id", "p_cid"])
    returning = active.groupBy("pixel_id", "cohort_date").agg(F.count(F.lit(1)).alias("returning"))
    return (returning.join(sizes, ["pixel_id", "cohort_date"])
            .select("pixel_id", "cohort_date",
                    F.datediff(F.to_date(F.lit(day)), F.to_date("cohort_date")).cast("int").alias("day_offset"),
                    "cohort_size", "returning", (F.col("returning") / F.col("cohort_size")).alias("rate")))


def _report_visitors(spark: SparkSession, st: Store, day: str) -> None:
    """Write the reports on a day's stored visitor activity."""
    activity = read_output(spark, st.user_activity_daily, activity_date=day)
    snapshot = spark.read.parquet(f"{st.user_totals}/snapshot_date={day}")
    new = activity.join(snapshot.where(F.col("first_date") == day), V.VISITOR, "left_semi")
    write_period(new, st.new_users, activity_date=day)
    new = read_output(spark, st.new_users, activity_date=day)
    write_period(V.user_report(activity), st.user_report, activity_date=day)
    write_period(V.user_channel_report(activity), st.user_channel_report, activity_date=day)
    write_period(V.user_report(new), st.new_user_report, activity_date=day)
    write_period(V.user_channel_report(new), st.new_user_channel_report, activity_date=day)
    write_period(V.duration_report(V.visit_facts(spark.read.parquet(f"{st.visits}/start_date={day}"))), st.duration_report, activity_date=day)
    write_period(_retention_for_day(activity, snapshot, day), st.retention_report, activity_date=day)


def visitor_outputs(spark: SparkSession, root: str, store: str, day: str) -> None:
    """Write one day's visitor activity, lifetime snapshot, new visitors and the reports on them.

    Earlier days are written again if visits that began on them went on.
    """
    st = Store(store)
    earlier = carry_visits(spark, root, store, day)
    for date in [d for d in earlier if K.path_exists(spark, f"{st.user_activity_daily}/activity_date={d}")] + [day]:
        activity = V.user_activity(V.visit_facts(spark.read.parquet(f"{st.visits}/start_date={date}")))
        write_period(activity, st.user_activity_daily, activity_date=date)
        if date == day:
            previous = spark.read.parquet(f"{st.user_totals}/snapshot_date={_shift(day, -1)}")
            today = read_output(spark, st.user_activity_daily, activity_date=day)
            write_period(V.advance_user_totals(previous, today), st.user_totals, snapshot_date=day)
        _report_visitors(spark, st, date)


def daily_run(spark: SparkSession, root: str, store: str, day: str | None = None) -> DataFrame:
    """Write one day's link report and every visitor, product and attribution output.

    Reads the day's stored touches (from the hourly runs), the day's events, 28
    days of touches for attribution, and what the run before left: the lifetime
    snapshot and the visits still open (both built in one pass on a store's
    first run). Returns the day's link report rows as stored.
    """
    from clicktrail.jobs import Tables
    day = K.check_day(day or yesterday())
    t, st = Tables(spark, root), Store(store)
    all_touches = K.read_touches(spark, st.touches)
    touches = all_touches.where(F.col("log_date") == day).drop(*K.PERIOD_COLUMNS)

    write_period(L.link_report(touches, t.sites()), st.link_report_daily, report_date=day)

    catalog = C.catalog_records(TB.scan_days(t.pixel_events, _shift(day, -27), day))
    write_period(C.product_feed(catalog, day, 28), st.product_feed, feed_date=day)
    products_28 = TB.product_events(TB.scan_days(t.pixel_events, _shift(day, -27), day))
    write_period(C.product_audience(products_28, day, 28), st.product_audience, audience_date=day)
    products_day = TB.product_events(TB.scan_day(t.pixel_events, day))
    write_period(C.product_ranking(products_day), st.product_ranking, activity_date=day)

    visitor_outputs(spark, root, store, day)

    window = all_touches.where(F.col("log_date").between(_shift(day, -ATTRIBUTION_DAYS), day)).drop(
        *K.PERIOD_COLUMNS)
    purchases = TB.product_events(TB.scan_day(t.pixel_events, day), kinds=["purchased"],
                                  fields=["p_cid", "pixel_id", "content_ids", "value", "currency"])
    attributed = A.attribute_purchases(purchases, window)
    write_period(A.last_click_report(attributed), st.last_click_report, purchase_date=day)
    write_period(TR.keyword_report(touches), st.keyword_report, process_date=day)
    write_period(TR.referrer_report(touches), st.referrer_report, process_date=day)

    codes = TR.discover_codes(touches, t.dim_media, t.dim_channel, t.dim_campaign)
    if K.path_exists(spark, st.codes):
        codes = codes.join(spark.read.parquet(st.codes).where(F.col("recorded_date") != day).select("kind", "code"), ["kind", "code"], "left_anti")
    write_period(codes, st.codes, recorded_date=day)

    report = read_output(spark, st.link_report_daily, report_date=day)
    return report.select(*L.link_report(touches, t.sites()).columns)


# --- entry points over a fresh store -----------------------------------------------------------

def _last_hour(df: DataFrame) -> str | None:
    latest = df.agg(F.max(wall_clock_ts(F.col("log_date_time"))).alias("m")).first()["m"]
    return latest.strftime("%Y-%m-%d %H") if latest else None


def hourly_run_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the hourly job for the latest hour of ad clicks into a fresh store."""
    from clicktrail.jobs import Tables
    hour = _last_hour(Tables(spark, root).ad_clicks)
    return hourly_run(spark, root, new_work_dir(spark, "store"), hour)


def restate_late_hours_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish every hour in a fresh store from the rows its run could see, then restate the hours with late rows."""
    from clicktrail.jobs import Tables
    t, st = Tables(spark, root), Store(new_work_dir(spark, "store"))
    seen = materialize(K.with_period(t.touches().where(seen_in_time("iso_date"))))
    K.write_hours(seen, st.touches)
    write_report_hours(L.link_report(seen.drop(*K.PERIOD_COLUMNS), t.sites(), hourly=True), st.link_report_hourly)
    return restate_late_hours(spark, root, st.path)


def run_reports_sql_job(spark: SparkSession, root: str) -> DataFrame:
    """Load the dimensions into a new database in memory, run all days, and read the hourly link report back."""
    url, props = K.own_database("reports"), {"driver": K.EMBEDDED_DRIVER}
    for name in ("dim_web", "dim_user_web", "dim_channel", "dim_channel_utm", "dim_region_mobile_ip"):
        K.append_report(TB.read_table(spark, root, name), url, name, props)
    run_reports_sql(spark, root, {"url": url, **props})
    return K.read_report(spark, url, "link_report_hourly", L.HOURLY_REPORT_SCHEMA, props)


def rebuild_day_job(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the latest day of ad clicks into a fresh store; returns that day's touches."""
    from clicktrail.jobs import Tables
    hour = _last_hour(Tables(spark, root).ad_clicks)
    day = hour.split(" ")[0] if hour else yesterday()
    return rebuild_day(spark, root, new_work_dir(spark, "store"), day)


def daily_run_job(spark: SparkSession, root: str) -> DataFrame:
    """Store every hour's touches (as the hourly runs do), then run the daily job for the latest day."""
    from clicktrail.jobs import Tables
    t = Tables(spark, root)
    store = Store(new_work_dir(spark, "store"))
    touches = K.with_period(t.touches()).where(F.col("log_date").isNotNull())
    K.write_hours(touches, store.touches)
    hour = _last_hour(t.ad_clicks)
    day = hour.split(" ")[0] if hour else yesterday()
    return daily_run(spark, root, store.path, day)


def _all_user_totals(spark: SparkSession, root: str):
    """Daily activity and a lifetime snapshot for each day in a fresh store: activity, last snapshot and the snapshots' folder."""
    from clicktrail.jobs import Tables
    store = Store(new_work_dir(spark, "store"))
    activity = Tables(spark, root).activity()
    activity.write.partitionBy("activity_date").parquet(store.user_activity_daily)
    last = store_user_totals(spark, store.user_activity_daily, store.user_totals)
    return activity, last, store.user_totals


def user_totals_job(spark: SparkSession, root: str) -> DataFrame:
    """Store daily activity and a lifetime snapshot for each day in a fresh store; returns the last snapshot."""
    activity, last, _ = _all_user_totals(spark, root)
    return V.user_totals(activity.limit(0)) if last is None else last


def visitor_base_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Growth of each pixel's visitor base, read from a fresh store's snapshot of every day."""
    activity, last, table = _all_user_totals(spark, root)
    snapshots = V.user_totals(activity.limit(0)).withColumn("snapshot_date", F.lit("")) if last is None else spark.read.parquet(table)
    return V.visitor_base_report(snapshots.withColumn("snapshot_date", F.col("snapshot_date").cast("string")))
