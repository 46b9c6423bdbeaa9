"""Structured Streaming versions of ingestion, classification and recent inflow.

Sources are the event and click tables read as file streams in stored
order; sinks are file sinks with a checkpoint, which makes each stream
exactly-once across stops and restarts.  Stored touches and clicks are
compared by id with what their periods already hold, so rows of any age are
stored once; the inflow windows drop repeats with watermark-bounded state.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktrail import schemas as S
from clicktrail.functions.time import wall_clock_ts
from clicktrail.operators import touches as TO
from clicktrail.session import new_work_dir
from clicktrail.sources import sinks as K
from clicktrail.sources import tables as TB

WINDOW = "5 minutes"
LATENESS = "10 minutes"
# Files read in one micro-batch. Each batch has fixed costs (state, commits, a look at the target table), so their
# number follows the volume of data and not the number of files.
BATCH_BYTES = 256 << 20


def stream_table(spark: SparkSession, root: str, name: str, schema: T.StructType,
                 files_per_batch: int | None = None) -> DataFrame:
    """A table under ``root`` read as a file stream, oldest files first.

    A micro-batch takes ``BATCH_BYTES`` of files, at least one, or ``files_per_batch`` files.
    """
    path = TB.table_path(root, name)
    glob = path[:-1] + "[" + path[-1] + "]"
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.schema(schema).option(*limit).option("latestFirst", "false").parquet(glob)


def drop_repeats(stream: DataFrame, time_col: str, horizon: str) -> DataFrame:
    """Drop repeated ids across micro-batches; state lives for ``horizon`` past ``time_col``.

    Copies are equal in every field, so they share ``time_col``.
    """
    return stream.withWatermark(time_col, horizon).dropDuplicatesWithinWatermark(["id"])


def with_event_time(stream: DataFrame) -> DataFrame:
    """Add ``event_time`` (wall clock as a timestamp) and keep rows that have one."""
    return (stream.withColumn("event_time", wall_clock_ts(F.col("log_date_time")).cast("timestamp"))
            .where(F.col("event_time").isNotNull()))


def _run(writer, checkpoint: str) -> None:
    """Run a stream until the sources are drained (available-now trigger), raising on failure."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


# --- touches -------------------------------------------------------------------------------------

def touch_stream(events: DataFrame, ad_clicks: DataFrame, channels: DataFrame) -> DataFrame:
    """Classified touches of the page-view and click streams (static dimensions), repeats included."""
    return TO.view_touches(TB.page_views(events, dedup=False), channels).unionByName(TO.click_touches(ad_clicks))


def timed_touch_stream(events: DataFrame, ad_clicks: DataFrame, channels: DataFrame) -> DataFrame:
    """Touches with ``event_time``; repeats dropped under the event-time watermark (allowed lateness)."""
    ev = drop_repeats(with_event_time(events), "event_time", LATENESS)
    ck = drop_repeats(with_event_time(ad_clicks), "event_time", LATENESS)
    pv = ev.where(F.col("page_view").isNotNull()).select(
        "id", "log_date_time", "iso_date", "event_time",
        *[F.col(f"page_view.{f}").alias(f) for f in
          ("p_cid", "catalog_id", "pixel_id", "referrer", "user_agent", "href")])
    return TO.view_touches(pv, channels, keep=["event_time"]).unionByName(
        TO.click_touches(ck, keep=["event_time"]))


def stream_touches(spark: SparkSession, root: str, table: str, checkpoint: str) -> None:
    """Append newly arrived touches to the touch table, partitioned by date and hour."""
    from clicktrail.jobs import Tables
    t = Tables(spark, root)
    touches = K.with_period(touch_stream(stream_table(spark, root, "pixel_events", S.PIXEL_EVENT_SCHEMA),
                                         stream_table(spark, root, "ad_clicks", S.AD_CLICK_SCHEMA),
                                         t.channels()))
    schema = T.StructType([*S.TOUCH_SCHEMA.fields, *(T.StructField(c, T.StringType()) for c in K.PERIOD_COLUMNS)])
    keys = ["ids", "conversion_rawdata_type_code"]
    _run(touches.writeStream.foreachBatch(lambda batch, _: K.append_new(batch, table, schema, keys)), checkpoint)


def stream_touches_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream both tables into a fresh touch table, restart once from the checkpoint, read back."""
    base = new_work_dir(spark, "stream-touches")
    for _ in range(2):
        stream_touches(spark, root, f"{base}/touches", f"{base}/checkpoint")
    return K.read_touches(spark, f"{base}/touches").select(*S.TOUCH_COLUMNS)


# --- inflow windows ------------------------------------------------------------------------------------

INFLOW_SCHEMA = ("window_start timestamp_ntz, window_end timestamp_ntz, pixel_id string, channel_id string, "
                 "click bigint, unique_click bigint")
# From the last row to the closing mark: its window, the allowed lateness, and a little more.
MARK_AFTER = datetime.timedelta(minutes=5 + 10 + 1)


def _inflow_rows(touches: DataFrame) -> DataFrame:
    """Non-landing touches with a blank channel as '' (``event_time`` added when missing)."""
    ch = F.col("channel_id")
    if "event_time" not in touches.columns:
        touches = with_event_time(touches)
    return (touches.where(F.col("conversion_rawdata_type_code") != S.LANDING)
            .withColumn("channel_id", F.when(ch.isNull() | (F.trim(ch) == ""), F.lit("")).otherwise(ch)))


def windowed_inflow(rows: DataFrame) -> DataFrame:
    """Touches and distinct visitors per tumbling window, pixel and channel.

    Distinct visitors are counted in two steps (per visitor, then per
    group), which a stream supports with bounded, watermark-evicted state.
    """
    per_visitor = rows.groupBy(F.window("event_time", WINDOW).alias("w"), "pixel_id", "channel_id", "p_cid").agg(
        F.count("p_cid").alias("n"))
    per_group = per_visitor.groupBy("w", "pixel_id", "channel_id").agg(
        F.sum("n").cast("bigint").alias("click"), F.count("p_cid").alias("unique_click"))
    return per_group.select(F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                            F.col("w.end").cast("timestamp_ntz").alias("window_end"),
                            "pixel_id", "channel_id", "click", "unique_click")


def _followed_by_marks(spark: SparkSession, root: str, name: str, schema: T.StructType, marks: str) -> DataFrame:
    """A table's stream together with the closing marks written to ``marks``."""
    folder = f"{marks}/{name}"
    if not K.path_exists(spark, folder):
        spark.createDataFrame([], schema).write.parquet(folder)
    return stream_table(spark, root, name, schema).unionByName(spark.readStream.schema(schema).parquet(folder))


def close_windows(spark: SparkSession, root: str, marks: str) -> None:
    """Mark the end of both streams: the next run closes every window that has rows by now.

    A mark is a row without visitor or pixel, late enough to move the watermark
    past the last window. Rows that arrive afterwards count as late up to it.
    """
    texts = TB.pixel_events(spark, root).select("log_date_time").union(TB.ad_clicks(spark, root).select("log_date_time"))
    latest = texts.agg(F.max(wall_clock_ts(F.col("log_date_time"))).alias("latest")).first()["latest"]
    if latest is None:
        return
    time = (latest + MARK_AFTER).strftime("%Y-%m-%d %H:%M:%S")
    for name, schema in (("pixel_events", S.PIXEL_EVENT_SCHEMA), ("ad_clicks", S.AD_CLICK_SCHEMA)):
        mark = {"id": f"closing {time}", "log_date_time": time, "page_view": {}}
        row = tuple(mark.get(c) for c in schema.names)
        spark.createDataFrame([row], schema).write.mode("append").parquet(f"{marks}/{name}")


def stream_inflow(spark: SparkSession, root: str, table: str, checkpoint: str, marks: str) -> None:
    """Read what is new in both tables and emit each 5-minute window once, when it closes."""
    from clicktrail.jobs import Tables
    t = Tables(spark, root)
    touches = timed_touch_stream(_followed_by_marks(spark, root, "pixel_events", S.PIXEL_EVENT_SCHEMA, marks),
                                 _followed_by_marks(spark, root, "ad_clicks", S.AD_CLICK_SCHEMA, marks), t.channels())
    _run(windowed_inflow(_inflow_rows(touches))
         .writeStream.format("parquet").outputMode("append").option("path", table), checkpoint)


def stream_inflow_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream both tables to their end, then restart from the checkpoint to close the last windows."""
    base = new_work_dir(spark, "stream-inflow")
    folders = f"{base}/windows", f"{base}/checkpoint", f"{base}/marks"
    stream_inflow(spark, root, *folders)
    close_windows(spark, root, folders[2])
    stream_inflow(spark, root, *folders)
    return spark.read.schema(INFLOW_SCHEMA).parquet(folders[0])


# --- click ingestion -----------------------------------------------------------------------------------

def stream_ingest_ad_clicks(spark: SparkSession, root: str, table: str, quarantine: str, checkpoint: str) -> None:
    """Continuously store clean clicks by date and hour and quarantine bad ones, once per id."""
    schema = T.StructType([*K.CLEAN_CLICK_SCHEMA.fields, *(T.StructField(c, T.StringType()) for c in K.PERIOD_COLUMNS)])

    def store(batch, _):
        clean, bad = K.split_clicks(batch)
        K.append_new(clean, table, schema, ["id"])
        K.append_new(bad, quarantine, K.QUARANTINE_SCHEMA, ["id", "record"], ["reason"])

    clicks = stream_table(spark, root, "ad_clicks", S.AD_CLICK_SCHEMA)
    _run(clicks.writeStream.foreachBatch(store), checkpoint)


def stream_ingest_ad_clicks_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream the click log into a fresh clean table, restart once, and read the table back."""
    base = new_work_dir(spark, "stream-clicks")
    for _ in range(2):
        stream_ingest_ad_clicks(spark, root, f"{base}/clicks", f"{base}/quarantine", f"{base}/checkpoint")
    out = K.read_period_table(spark, f"{base}/clicks", K.CLEAN_CLICK_SCHEMA)
    return out.select(*S.AD_CLICK_COLUMNS, "event_ts", *K.PERIOD_COLUMNS)
