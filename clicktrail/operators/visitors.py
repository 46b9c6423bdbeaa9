"""Visits and visitor activity.

A visitor is a pixel and its client id (``p_cid``).  A session is a run of
the visitor's events with no gap over 30 minutes.

Sessionization is skew-safe: instead of one window over a visitor's whole
history (one task for a crawler holding a large share of all rows), events
are ordered inside (visitor, hour) buckets and cut into segments at gaps;
each segment is pre-aggregated, and only the segment rows (a few per active
hour) are ordered per visitor to stitch segments into sessions.  There is
no join, and event rows are shuffled once.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail import schemas as S
from clicktrail.functions.text import amount
from clicktrail.functions.time import wall_clock_ts
from clicktrail.functions.traffic import device_type

VISITOR = ["pixel_id", "p_cid"]
SESSION_GAP_MINUTES = 30
FUNNEL = [("page_view", "page_views"), ("view_content", "view_contents"),
          ("add_to_cart", "add_to_carts"), ("purchased", "purchases")]
VALUES = [("view_content", "view_content_value"), ("add_to_cart", "add_to_cart_value"),
          ("purchased", "purchased_value")]
COUNT_COLUMNS = ["sessions", "bounces", "duration", "page_views", "view_contents",
                 "add_to_carts", "purchases"]
VALUE_COLUMNS = [v for _, v in VALUES]
# Lower bounds, in seconds, of the visit-length buckets.
DURATION_BUCKETS = [0, 10, 30, 60, 180, 600, 1800]


def visit_events(views_with_source: DataFrame, products: DataFrame) -> DataFrame:
    """Page views (with their traffic source) and product events of known visitors.

    Output: ``id``, ``kind``, ``pixel_id``, ``p_cid``, ``event_ts``,
    ``device_type_code``, ``amount`` (money of a product event, 0 when
    unreadable) and ``source`` (NULL except on page views that are touches).
    """
    pv = views_with_source.select(
        "id", F.lit("page_view").alias("kind"), *VISITOR,
        wall_clock_ts(F.col("log_date_time")).alias("event_ts"),
        "device_type_code", F.lit(0).cast(S.MONEY).alias("amount"), "source")
    src_type = views_with_source.schema["source"].dataType
    pr = products.select(
        "id", "kind", *VISITOR, wall_clock_ts(F.col("log_date_time")).alias("event_ts"),
        device_type(F.col("user_agent")).alias("device_type_code"), amount(F.col("value")).alias("amount"),
        F.lit(None).cast(src_type).alias("source"))
    return (pv.unionByName(pr)
            .where(F.col("pixel_id").isNotNull() & F.col("p_cid").isNotNull() & F.col("event_ts").isNotNull()))


def _segment_aggs():
    """Partial aggregates of a run of events; merged again per session."""
    src = F.col("source")
    first_source = F.min(F.when(src.isNotNull(), F.struct(
        F.col("event_ts").alias("ts"), _type_rank(src["conversion_rawdata_type_code"]).alias("r"),
        F.col("id").alias("id"), src.alias("s"))))
    return [
        F.min("event_ts").alias("seg_first"),
        F.max("event_ts").alias("seg_last"),
        F.count(F.lit(1)).alias("events"),
        *[F.count(F.when(F.col("kind") == k, 1)).alias(name) for k, name in FUNNEL],
        F.min(F.struct("event_ts", "id", "device_type_code")).alias("first_event"),
        first_source.alias("first_source"),
        *[F.sum(F.when(F.col("kind") == k, F.col("amount"))).alias(name) for k, name in VALUES],
    ]


def session_segments(events: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Runs of a visitor's events inside one hour with no gap over ``gap_minutes``.

    Events are shuffled once, by (visitor, hour), and ordered inside that
    bucket; each segment is pre-aggregated, so only one row per segment
    leaves the bucket.
    """
    bucket = [*VISITOR, "_hb"]
    e = events.withColumn("_hb", F.date_trunc("hour", F.col("event_ts")))
    in_bucket = Window.partitionBy(*bucket).orderBy("event_ts", "id")
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    prev = F.lag("event_ts").over(in_bucket)
    e = e.withColumn("_cut", F.when(prev.isNull() | ((F.col("event_ts") - prev) > gap), 1).otherwise(0))
    e = e.withColumn("_seg", F.sum("_cut").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)))
    return e.groupBy(*bucket, "_seg").agg(*_segment_aggs()).drop("_hb", "_seg")


def sessionize_segments(segments: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Give each segment the start of its session.

    A segment continues the visitor's previous segment when its first event
    is at most ``gap_minutes`` after that segment's last event.  The window
    holds one row per segment, at most a few per active hour of a visitor.
    """
    w = Window.partitionBy(*VISITOR).orderBy("seg_first")
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    prev_last = F.lag("seg_last").over(w)
    s = segments.withColumn("_new", prev_last.isNull() | ((F.col("seg_first") - prev_last) > gap))
    return s.withColumn("session_start", F.last(F.when(F.col("_new"), F.col("seg_first")), ignorenulls=True)
                        .over(w.rowsBetween(Window.unboundedPreceding, 0))).drop("_new")


def _type_rank(code):
    """Negated number of a type code, so that a higher code sorts first."""
    return -F.substring(code, 4, 3).cast("int")


def visits(segments: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """The segments of each session merged into one, which can later be merged with further segments."""
    seg = sessionize_segments(segments, gap_minutes)
    return seg.groupBy(*VISITOR, "session_start").agg(
        F.min("seg_first").alias("seg_first"), F.max("seg_last").alias("seg_last"),
        *[F.sum(c).cast("bigint").alias(c) for c in ["events", *[n for _, n in FUNNEL]]],
        F.min("first_event").alias("first_event"), F.min("first_source").alias("first_source"),
        *[F.sum(name).cast(segments.schema[name].dataType).alias(name) for _, name in VALUES]).drop("session_start")


def visit_facts(merged: DataFrame) -> DataFrame:
    """One row per visit with counts, duration, device, traffic source and money sums."""
    s = F.col("first_source.s")
    none = F.col("first_source").isNull()
    return merged.select(
        *VISITOR, F.col("seg_first").alias("session_start"), F.col("seg_last").alias("session_end"),
        F.timestamp_diff("SECOND", F.col("seg_first"), F.col("seg_last")).alias("duration"),
        "events", *[n for _, n in FUNNEL],
        F.when(F.col("events") == 1, 1).otherwise(0).cast("bigint").alias("bounce"),
        F.col("first_event.device_type_code").alias("device_type_code"),
        F.when(none, F.lit(S.DIRECT)).otherwise(s["conversion_rawdata_type_code"])
        .alias("conversion_rawdata_type_code"),
        *[F.when(none, F.lit(S.DIRECT_CHANNEL if c == "channel_id" else "")).otherwise(s[c]).alias(c)
          for c in S.LINK_KEY],
        *[F.coalesce(name, F.lit(0)).cast(S.MONEY).alias(name) for name in VALUE_COLUMNS],
    )


def session_facts(events: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """:func:`visit_facts` of events.

    A gap over ``gap_minutes`` between consecutive events of a visitor
    starts a new session; a gap of exactly that long continues it.
    """
    return visit_facts(visits(session_segments(events, gap_minutes), gap_minutes))


SESSION_COLUMNS = [*VISITOR, "session_start", "session_end", "duration", "events", "page_views",
                   "view_contents", "add_to_carts", "purchases", "bounce", "device_type_code",
                   "conversion_rawdata_type_code", *S.LINK_KEY]


def sessions(facts: DataFrame) -> DataFrame:
    return facts.select(*SESSION_COLUMNS)


def _sums(cols):
    out = []
    for c in cols:
        if c in VALUE_COLUMNS:
            out.append(F.coalesce(F.sum(c), F.lit(0)).cast(S.MONEY).alias(c))
        else:
            out.append(F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c))
    return out


def user_activity(facts: DataFrame, hourly: bool = False) -> DataFrame:
    """Per period of session start, visitor, device and source: sessions and sums.

    A session crossing midnight (or the hour) counts wholly on its start.
    """
    period = [F.date_format("session_start", "yyyy-MM-dd").alias("activity_date")]
    if hourly:
        period.append(F.date_format("session_start", "HH").alias("activity_hour"))
    keys = [*VISITOR, "device_type_code", "conversion_rawdata_type_code", *S.LINK_KEY]
    f = facts.select(*period, *keys, F.lit(1).alias("sessions"), F.col("bounce").alias("bounces"),
                     "duration", *[n for _, n in FUNNEL], *VALUE_COLUMNS)
    pk = ["activity_date", "activity_hour"] if hourly else ["activity_date"]
    return f.groupBy(*pk, *keys).agg(*_sums([*COUNT_COLUMNS, *VALUE_COLUMNS]))


TOTAL_COLUMNS = ["page_views", "view_contents", "add_to_carts", "purchases"]


def user_totals(activity: DataFrame) -> DataFrame:
    """Lifetime funnel counts, revenue and first and last active dates per visitor."""
    return activity.groupBy(*VISITOR).agg(
        *_sums(TOTAL_COLUMNS),
        F.coalesce(F.sum("purchased_value"), F.lit(0)).cast(S.MONEY).alias("revenue"),
        F.min("activity_date").alias("first_date"), F.max("activity_date").alias("last_date"))


def _add_totals(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.unionByName(b.select(*a.columns)).groupBy(*VISITOR).agg(
        *_sums(TOTAL_COLUMNS),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(S.MONEY).alias("revenue"),
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"))


def advance_user_totals(previous: DataFrame | None, day_activity: DataFrame) -> DataFrame:
    """Next day's snapshot: the previous snapshot plus one day of activity."""
    today = user_totals(day_activity)
    return today if previous is None else _add_totals(today, previous)


def correct_user_totals(totals: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """A snapshot in which the activity ``before`` is replaced by ``after``, of the same visitors and days."""
    sums = [*TOTAL_COLUMNS, "revenue"]
    taken = user_totals(before)
    taken = taken.select(*((-F.col(c)).alias(c) if c in sums else c for c in taken.columns))
    return _add_totals(_add_totals(totals, taken), user_totals(after))


def visitor_base_report(snapshots: DataFrame) -> DataFrame:
    """Per ``snapshot_date`` and pixel of the lifetime snapshots: all, new, active and buying visitors, and revenue."""
    on = F.col("snapshot_date")
    return snapshots.groupBy("snapshot_date", "pixel_id").agg(
        F.count(F.lit(1)).alias("visitors"), F.count(F.when(F.col("first_date") == on, 1)).alias("new_visitors"),
        F.count(F.when(F.col("last_date") == on, 1)).alias("active_visitors"),
        F.count(F.when(F.col("purchases") > 0, 1)).alias("buyers"), F.sum("revenue").cast(S.MONEY).alias("revenue"))


def new_users(activity: DataFrame) -> DataFrame:
    """Activity rows on each visitor's first day over all of the input."""
    first = F.min("activity_date").over(Window.partitionBy(*VISITOR))
    return (activity.withColumn("_first", first).where(F.col("activity_date") == F.col("_first"))
            .where(F.col("pixel_id").isNotNull() & F.col("p_cid").isNotNull()).select(*activity.columns))


def visitor_report(activity: DataFrame, keys) -> DataFrame:
    """Distinct visitors and summed activity per date, pixel and ``keys``."""
    return activity.groupBy("activity_date", "pixel_id", *keys).agg(
        F.count_distinct("p_cid").alias("visitors"), *_sums([*COUNT_COLUMNS, *VALUE_COLUMNS]))


def user_report(activity: DataFrame) -> DataFrame:
    return visitor_report(activity, ["device_type_code"])


def user_channel_report(activity: DataFrame) -> DataFrame:
    return visitor_report(activity, S.LINK_KEY)


def duration_bucket(duration):
    out = F.lit(DURATION_BUCKETS[0])
    for b in DURATION_BUCKETS[1:]:
        out = F.when(duration >= b, F.lit(b)).otherwise(out)
    return out.cast("int")


def duration_report(sessions_df: DataFrame) -> DataFrame:
    """Sessions and visitors per day, pixel and visit-length bucket."""
    s = sessions_df.select(F.date_format("session_start", "yyyy-MM-dd").alias("activity_date"), *VISITOR,
                           duration_bucket(F.col("duration")).alias("bucket_seconds"))
    return s.groupBy("activity_date", "pixel_id", "bucket_seconds").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_distinct("p_cid").alias("visitors"))


def retention_report(activity: DataFrame, days: int = 28) -> DataFrame:
    """Per pixel, first-seen date and day offset 0..days: cohort size, returning visitors, rate."""
    active_days = activity.select(*VISITOR, "activity_date").distinct()
    cohort = active_days.groupBy(*VISITOR).agg(F.min("activity_date").alias("cohort_date"))
    sizes = cohort.groupBy("pixel_id", "cohort_date").agg(F.count(F.lit(1)).alias("cohort_size"))
    offsets = (active_days.join(cohort, VISITOR)
               .withColumn("day_offset", F.datediff(F.to_date("activity_date"), F.to_date("cohort_date")))
               .where(F.col("day_offset").between(0, days)))
    returning = offsets.groupBy("pixel_id", "cohort_date", "day_offset").agg(
        F.count(F.lit(1)).alias("returning"))
    return (returning.join(sizes, ["pixel_id", "cohort_date"])
            .select("pixel_id", "cohort_date", F.col("day_offset").cast("int").alias("day_offset"),
                    "cohort_size", "returning",
                    (F.col("returning") / F.col("cohort_size")).cast("double").alias("rate")))


def funnel_report(activity: DataFrame) -> DataFrame:
    """Daily distinct visitors per pixel at each funnel stage, and those who bought.

    A visitor counts at a stage when any of that day's activity rows has an
    event of it; stages are not required to be reached in order.
    """
    v = activity.groupBy("activity_date", "pixel_id", "p_cid").agg(
        *[F.max(F.col(c) > 0).alias(c) for c in ["page_views", "view_contents", "add_to_carts", "purchases"]])
    return v.groupBy("activity_date", "pixel_id").agg(
        F.count(F.lit(1)).alias("visitors"),
        *[F.count(F.when(F.col(c), 1)).alias(f"{c}_visitors")
          for c in ["page_views", "view_contents", "add_to_carts", "purchases"]])
