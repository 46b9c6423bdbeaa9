"""Period tables, click ingestion and SQL delivery."""


import pytest
from pyspark.sql import functions as F

from clicktrail import jobs
from clicktrail.schemas import TOUCH_COLUMNS
from clicktrail.session import materialize, new_work_dir
from clicktrail.sources import sinks as K
from sqlcheck import multiset


def _same(a, b):
    cols = list(a.columns)
    return multiset([r.asDict() for r in a.collect()], cols) == multiset([r.asDict() for r in b.select(*cols).collect()], cols)


@pytest.fixture(scope="module")
def touches(spark, small):
    return materialize(jobs.Tables(spark, small).touches())


def test_replace_day_removes_stale_hours_and_keeps_other_days(spark, touches):
    table = new_work_dir(spark, "t") + "/touches"
    days = K.present_days(touches)
    K.store_touches_by_day(touches, table, days[:2])
    first, second = days[0], days[1]
    # Rewrite the first day with only its first hour: other hours of that day must disappear.
    one_hour = K.with_period(touches).where((F.col("process_date") == first) & (F.col("log_hour") == "00"))
    K.write_day(one_hour.drop("log_date", "log_hour"), table, first)
    back = K.read_touches(spark, table)
    assert {r.log_hour for r in back.where(F.col("log_date") == first).collect()} <= {"00"}
    assert _same(touches.where(F.col("process_date") == second),
                 back.where(F.col("log_date") == second).select(*TOUCH_COLUMNS))
    K.write_day(touches.where(F.col("process_date") == first), table, first)
    K.write_day(touches.where(F.col("process_date") == first), table, first)
    back = K.read_touches(spark, table).select(*TOUCH_COLUMNS)
    assert _same(touches.where(F.col("process_date").isin(first, second)), back)


def test_replace_hour_creates_and_replaces(spark, touches):
    table = new_work_dir(spark, "h") + "/touches"
    timed = K.with_period(touches).where(F.col("log_date").isNotNull())
    K.write_hours(timed, table)
    K.write_hours(timed, table)
    assert _same(timed.drop("log_date", "log_hour"), K.read_touches(spark, table).select(*TOUCH_COLUMNS))
    with pytest.raises(ValueError):
        K.write_hour(timed, table, "2026-03-01 7")


def test_ingest_is_idempotent_and_quarantines(spark, small, data_root):
    import os
    base = new_work_dir(spark, "ing")
    raw = K.read_raw_clicks(spark, os.path.join(data_root, "sf0.001", "ad_clicks.parquet"))
    K.ingest_clicks(spark, raw, f"{base}/clicks", f"{base}/q")
    first = K.read_period_table(spark, f"{base}/clicks", K.CLEAN_CLICK_SCHEMA).count()
    K.ingest_clicks(spark, raw, f"{base}/clicks", f"{base}/q")
    again = K.read_period_table(spark, f"{base}/clicks", K.CLEAN_CLICK_SCHEMA)
    assert first == again.count() == again.select("id").distinct().count()
    quarantined = K.read_quarantine(spark, f"{base}/q")
    good = {r.id for r in again.select("id").collect()}
    bad = {r.id for r in quarantined.select("id").collect()}
    assert not (good & bad)
    assert len(good) + len(bad) == raw.select("id").distinct().count()


def test_ingest_reads_json_lines_with_corrupt_records(spark):
    import json
    import os
    base = new_work_dir(spark, "json")
    path = os.path.join(base, "clicks.json")
    rows = [{"id": "c1", "log_date_time": "2026-03-01 10:00:00", "p_cid": "v"},
            {"id": "c2", "log_date_time": "2026/03/01 10:00:00"}]
    with open(path, "w") as f:
        for r in rows:
            f.write(json.dumps(r) + "\n")
        f.write("{not json\n")  # a broken line, made up for the test
    clean, bad = K.split_clicks(K.read_raw_clicks(spark, path, fmt="json"))
    assert [r.id for r in clean.collect()] == ["c1"] and clean.collect()[0].web_id is None
    assert sorted(r.reason for r in bad.collect()) == sorted([K.QUARANTINE_REASON_TIME, K.QUARANTINE_REASON_CORRUPT])


def test_sql_delivery_appends(spark):
    import uuid
    df = spark.createDataFrame([("2026-03-01", "w", 1, 2)], "report_date string, web_id string, impression int, click bigint")
    url = f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": K.EMBEDDED_DRIVER}
    K.append_report(df, url, "R", props)
    K.append_report(df, url, "R", props)
    back = [{k.lower(): v for k, v in r.asDict().items()} for r in K.read_sql_table(spark, url, "R", props).collect()]
    assert len(back) == 2 and back[0]["click"] == 2 and back[1]["web_id"] == "w"


def test_ingest_documents_binds_nested_schema(spark):
    import json
    import os
    base = new_work_dir(spark, "docs")
    path = os.path.join(base, "events.json")
    docs = [{"id": "e1", "event_code": "PAGE_VIEW", "log_date_time": "2026-03-01 10:00:00",
             "page_view": {"p_cid": "v", "href": "https://shop.example.com/"}}]
    with open(path, "w") as f:
        f.write(json.dumps(docs[0]) + "\n")
        f.write("[broken\n")  # a broken line, made up for the test
    from clicktrail.sources.tables import ingest_documents, page_views
    df = ingest_documents(spark, path, "pixel_events")
    rows = sorted(df.collect(), key=lambda r: r.id or "")
    assert rows[0]._corrupt_record is not None and rows[1].page_view.pixel_id is None
    assert rows[1].log_date == "2026-03-01" and rows[1].log_hour == "10"
    assert [r.id for r in page_views(df.where("_corrupt_record is null")).collect()] == ["e1"]


def test_scan_processed_reads_one_period(spark, touches):
    table = new_work_dir(spark, "sp") + "/touches"
    timed = K.with_period(touches).where(F.col("log_date").isNotNull())
    K.write_hours(timed, table)
    from clicktrail.schemas import TOUCH_SCHEMA
    from clicktrail.sources.tables import scan_processed
    r = timed.select("log_date", "log_hour").first()
    got = scan_processed(spark, table, TOUCH_SCHEMA, f"{r.log_date} {r.log_hour}")
    want = timed.where((F.col("log_date") == r.log_date) & (F.col("log_hour") == r.log_hour))
    assert got.count() == want.count() > 0
    assert scan_processed(spark, table, TOUCH_SCHEMA, r.log_date).count() == \
        timed.where(F.col("log_date") == r.log_date).count()


def test_later_reports_may_have_longer_text(spark):
    url, props = K.own_database("test"), {"driver": K.EMBEDDED_DRIVER}
    texts = ["short", "", None, "긴 글 " * 20_000, "x" * 40_000]
    for text in texts:
        K.append_report(spark.createDataFrame([(text, 1)], "Name string, n int"), url, "report", props)
    back = K.read_report(spark, url, "report", spark.createDataFrame([], "name string, n int").schema, props)
    assert sorted((r.name for r in back.collect()), key=str) == sorted(texts, key=str)
