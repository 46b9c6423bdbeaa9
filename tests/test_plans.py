"""Physical plans: JVM-only expressions, one event scan, pushdown and pruning."""

import pytest
from pyspark.sql import functions as F

from clicktrail import jobs
from clicktrail.operators import touches
from clicktrail.schemas import TOUCH_SCHEMA
from clicktrail.session import new_work_dir
from clicktrail.sources import sinks as K
from clicktrail.sources import tables as TB

PLAN_JOBS = ["classify_touches", "link_report_daily", "link_report_hourly", "region_report", "sessions",
             "user_activity_daily", "attribute_purchases", "product_feed", "product_ranking", "retention_report",
             "keyword_report", "discover_codes"]


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_no_python_evaluation(spark, small, name):
    p = plan(getattr(jobs, name)(spark, small))
    assert "EvalPython" not in p and "PythonUDF" not in p and "FlatMapGroupsInPandas" not in p


def test_classification_scans_page_views_once(spark, small):
    t = jobs.Tables(spark, small)
    p = plan(t.touches())
    assert p.count("page_view:struct") == 1
    assert p.count("FileScan parquet") - p.count("dim_") >= 2


def test_region_report_has_no_nested_loop(spark, small):
    assert "NestedLoop" not in plan(jobs.region_report(spark, small))
    assert "NestedLoop" not in plan(jobs.region_report_compat(spark, small))


def test_day_and_hour_scans_push_filters(spark, small):
    t = jobs.Tables(spark, small)
    day = TB.scan_day(t.ad_clicks, "2026-03-10").select("id")
    p = day._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(log_date_time), GreaterThanOrEqual(log_date_time,2026-03-10)" in p
    hour = TB.scan_hour(t.ad_clicks, "2026-03-10 09").select("id")
    assert "StringStartsWith(log_date_time,2026-03-10 09:)" in plan(hour)


def test_processed_period_scan_prunes_partitions(spark, small):
    table = new_work_dir(spark, "prune") + "/touches"
    K.write_hours(K.with_period(jobs.classify_touches(spark, small)).where(F.col("log_date").isNotNull()), table)
    df = TB.scan_processed(spark, table, TOUCH_SCHEMA, "2026-03-10 09")
    p = plan(df)
    assert "PartitionFilters: [isnotnull(log_date" in p and "(log_hour" in p
    assert df.count() == df.where("log_date = '2026-03-10' and log_hour = '09'").count()


def test_column_pruning_into_payload(spark, small):
    p = plan(jobs.purchase_items(spark, small))
    assert "ReadSchema: struct<id:string,log_date_time:string,purchased:struct<p_cid" in p
    assert "href" not in p.split("ReadSchema")[1].split("\n")[0]


def test_utm_lookup_does_not_shuffle_page_views(spark, small):
    t = jobs.Tables(spark, small)
    views = TB.page_views(t.pixel_events, dedup=False)
    p = plan(touches.view_touches(views, t.channels()))
    assert "BroadcastHashJoin" in p and "SortMergeJoin" not in p and "hashpartitioning" not in p
