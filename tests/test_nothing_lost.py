"""Raw rows and long values survive ingestion, streams and SQL delivery, whatever their age or size."""

import datetime as dt

from pyspark.sql import functions as F

from clicktrail import schemas as S
from clicktrail.session import new_work_dir
from clicktrail.sources import sinks as K
from clicktrail.streaming import streams


def _clicks(spark, *rows):
    """Click rows from (id, wall-clock text, receipt day) with all other fields NULL."""
    data = [tuple({"id": i, "log_date_time": t, "iso_date_time": dt.datetime(2026, 3, d)}.get(c) for c in S.AD_CLICK_COLUMNS)
            for i, t, d in rows]
    return spark.createDataFrame(data, S.AD_CLICK_SCHEMA)


def test_quarantine_keeps_rows_of_all_batches(spark):
    base = new_work_dir(spark, "quarantine")
    for batch in (["a"], ["z"], ["a", "b"]):
        K.ingest_clicks(spark, _clicks(spark, *((i, "no time", 1) for i in batch)), f"{base}/clicks", f"{base}/bad")
    assert sorted(r.id for r in K.read_quarantine(spark, f"{base}/bad").collect()) == ["a", "b", "z"]


def test_every_corrupt_line_keeps_its_text(spark):
    base = new_work_dir(spark, "corrupt")
    lines = ["{broken one", "not json at all", "[1, 2"]  # made up for the test
    spark.createDataFrame([(x,) for x in lines], "value string").write.text(f"{base}/raw")
    for _ in range(2):
        K.ingest_clicks(spark, K.read_raw_clicks(spark, f"{base}/raw", "json"), f"{base}/clicks", f"{base}/bad")
    assert sorted(r.record for r in K.read_quarantine(spark, f"{base}/bad").collect()) == sorted(lines)


def test_stream_stores_old_rows_and_knows_repeats_after_a_restart(spark):
    base = new_work_dir(spark, "old")
    batches = [[("new", "2026-03-20 10:00:00", 20)], [("old", "2026-03-10 10:00:00", 10), ("new", "2026-03-20 10:00:00", 20)]]
    for batch in batches:
        _clicks(spark, *batch).write.mode("append").parquet(f"{base}/ad_clicks.parquet")
        streams.stream_ingest_ad_clicks(spark, base, f"{base}/clicks", f"{base}/bad", f"{base}/checkpoint")
    stored = K.read_period_table(spark, f"{base}/clicks", K.CLEAN_CLICK_SCHEMA)
    assert sorted(r.id for r in stored.collect()) == ["new", "old"]


def test_long_text_reaches_a_database_whole(spark):
    df = spark.range(1).select(F.repeat(F.lit("x"), 1100).alias("long"), F.lit("y").alias("short"), F.repeat(F.lit("x"), 40000).alias("huge"))
    url, props = K.own_database("wide"), {"driver": K.EMBEDDED_DRIVER}
    for rows in (df.withColumn("huge", F.lit("z")), df):
        K.append_report(rows, url, "texts", props)
    assert {len(r.huge) for r in K.read_report(spark, url, "texts", df.schema, props).collect()} == {1, 40000}
    assert df.collect()[0] in K.read_report(spark, url, "texts", df.schema, props).collect()
