"""Streams over tables split into several files, with a restart between arrivals."""

from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from clicktrail import jobs
from clicktrail.session import new_work_dir
from clicktrail.sources import sinks as K
from clicktrail.sources.tables import table_path
from clicktrail.streaming import streams
from sqlcheck import multiset

DIMS = ["dim_web", "dim_user_web", "dim_channel", "dim_channel_utm", "dim_media", "dim_campaign",
        "dim_region_mobile_ip", "dim_pixel"]


def _same(a, b):
    cols = list(a.columns)
    return multiset([r.asDict() for r in a.collect()], cols) == multiset([r.asDict() for r in b.select(*cols).collect()], cols)


@pytest.fixture(scope="module")
def split_root(spark, small):
    """A copy of the smallest tables whose event logs are three files each, in receipt order.

    Every tenth click and event is repeated in the next file, as a redelivery would be.
    """
    root = new_work_dir(spark, "split")
    for name in DIMS:
        spark.read.parquet(table_path(small, name)).write.parquet(table_path(root, name))
    parts = {}
    for name, ts in [("pixel_events", "iso_date"), ("ad_clicks", "iso_date_time")]:
        df = spark.read.parquet(table_path(small, name))
        ranked = df.withColumn("_n", F.ntile(3).over(Window.orderBy(ts, "id")))
        again = ranked.where((F.crc32("id") % 10 == 0) & (F.col("_n") < 3)).withColumn("_n", F.col("_n") + 1)
        parts[name] = ranked.unionByName(again)
    return root, parts


def _write_part(parts, root, n):
    for name, df in parts.items():
        df.where(F.col("_n") == n).drop("_n").coalesce(1).write.mode("append").parquet(table_path(root, name))


def test_touches_stream_across_batches_and_restart(spark, split_root):
    root, parts = split_root
    base = new_work_dir(spark, "st")
    _write_part(parts, root, 1)
    _write_part(parts, root, 2)
    streams.stream_touches(spark, root, f"{base}/touches", f"{base}/ck")
    _write_part(parts, root, 3)
    streams.stream_touches(spark, root, f"{base}/touches", f"{base}/ck")
    streams.stream_touches(spark, root, f"{base}/touches", f"{base}/ck")
    stored = K.read_touches(spark, f"{base}/touches").drop("log_date", "log_hour")
    assert _same(jobs.classify_touches(spark, root), stored)


def test_click_stream_across_batches_and_restart(spark, split_root):
    root, _ = split_root
    base = new_work_dir(spark, "sc")
    for _ in range(2):
        streams.stream_ingest_ad_clicks(spark, root, f"{base}/clicks", f"{base}/q", f"{base}/ck")
    out = K.read_period_table(spark, f"{base}/clicks", K.CLEAN_CLICK_SCHEMA)
    assert out.count() == out.select("id").distinct().count()
    assert _same(K.ingest_ad_clicks_job(spark, root), out)


def _batches(checkpoint):
    return len([p for p in Path(checkpoint, "commits").iterdir() if p.name.isdigit()])


def test_batches_follow_the_volume_and_periods_stay_in_few_files(spark, small, tmp_path, monkeypatch):
    spark.read.parquet(table_path(small, "ad_clicks")).repartition(6).write.parquet(table_path(str(tmp_path), "ad_clicks"))
    want = K.ingest_ad_clicks_job(spark, small)
    for name, size, batches in (("large", streams.BATCH_BYTES, 1), ("small", 1, 6)):
        monkeypatch.setattr(streams, "BATCH_BYTES", size)
        folders = [f"{tmp_path}/{name}/{x}" for x in ("clicks", "quarantine", "checkpoint")]
        streams.stream_ingest_ad_clicks(spark, str(tmp_path), *folders)
        assert _batches(folders[2]) == batches
        assert _same(want, K.read_period_table(spark, folders[0], K.CLEAN_CLICK_SCHEMA))
        for hour in Path(folders[0]).glob("*/*"):
            assert len(list(hour.glob("*.parquet"))) <= batches


def test_inflow_stream_reads_many_files_in_few_batches(spark, small, tmp_path):
    for name in DIMS:
        (tmp_path / f"{name}.parquet").symlink_to(table_path(small, name))
    for name in ("pixel_events", "ad_clicks"):
        spark.read.parquet(table_path(small, name)).repartition(5).write.parquet(table_path(str(tmp_path), name))
    folders = [f"{tmp_path}/out/{x}" for x in ("windows", "checkpoint", "marks")]
    streams.stream_inflow(spark, str(tmp_path), *folders)
    # One with all rows, and one that closes windows.
    assert _batches(folders[1]) <= 2


def test_touch_stream_reads_many_files_in_one_batch(spark, small, tmp_path):
    for name in DIMS:
        (tmp_path / f"{name}.parquet").symlink_to(table_path(small, name))
    for name in ("pixel_events", "ad_clicks"):
        spark.read.parquet(table_path(small, name)).repartition(5).write.parquet(table_path(str(tmp_path), name))
    streams.stream_touches(spark, str(tmp_path), f"{tmp_path}/out/touches", f"{tmp_path}/out/checkpoint")
    assert _batches(f"{tmp_path}/out/checkpoint") == 1
    assert _same(jobs.classify_touches(spark, small), K.read_touches(spark, f"{tmp_path}/out/touches").drop("log_date", "log_hour"))
