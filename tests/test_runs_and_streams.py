"""Scheduled runs and streams equal the batch queries they stand for."""

from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F

from clicktrail import jobs
from clicktrail.operators import links, visitors
from clicktrail.plans import runs
from clicktrail.session import new_work_dir
from clicktrail.sources import sinks, tables
from clicktrail.streaming import streams
from sqlcheck import multiset


def _same(a, b):
    cols = list(a.columns)
    return multiset([r.asDict() for r in a.collect()], cols) == multiset([r.asDict() for r in b.select(*cols).collect()], cols)


def test_malformed_periods_are_rejected(spark, small):
    store = new_work_dir(spark, "bad")
    for bad in ["2026-3-01 10", "2026-03-01", "2026-03-32 10", "x"]:
        with pytest.raises(ValueError):
            runs.hourly_run(spark, small, store, bad)
    with pytest.raises(ValueError):
        runs.rebuild_day(spark, small, store, "2026-02-30")
    with pytest.raises(ValueError):
        runs.daily_run(spark, small, store, "03/01/2026")


def test_hourly_run_equals_hourly_report(spark, small):
    store = new_work_dir(spark, "hr")
    report = jobs.link_report_hourly(spark, small)
    busiest = (report.groupBy("report_date", "report_hour").count().orderBy(F.desc("count"), "report_date")
               .first())
    hour = f"{busiest.report_date} {busiest.report_hour}"
    want = report.where((F.col("report_date") == busiest.report_date) & (F.col("report_hour") == busiest.report_hour))
    assert _same(want, runs.hourly_run(spark, small, store, hour))
    assert _same(want, runs.hourly_run(spark, small, store, hour))


def test_rebuild_day_equals_touches_of_day(spark, small):
    day = "2026-03-10"
    out = runs.rebuild_day(spark, small, new_work_dir(spark, "rb"), day)
    want = jobs.classify_touches(spark, small).where(F.col("process_date") == day)
    assert _same(want, out)


def test_daily_run_equals_daily_report(spark, small):
    out = runs.daily_run_job(spark, small)
    day = out.select("report_date").first()[0]
    want = jobs.link_report_daily(spark, small).where(F.col("report_date") == day)
    assert _same(want, out)


def test_next_daily_run_completes_a_long_visit(spark, small, tmp_path):
    # The visit is made up: three days, a page every 20 minutes.
    first, full = tmp_path / "first", tmp_path / "full"
    events = spark.read.parquet(f"{small}/pixel_events.parquet")
    page = events.where("page_view.p_cid IS NOT NULL AND page_view.pixel_id IS NOT NULL").limit(1)
    visit = (page.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(215))))
             .withColumn("id", F.concat(F.lit("visit-"), "k"))
             .withColumn("page_view", F.col("page_view").withField("p_cid", F.lit("walker")))
             .withColumn("log_date_time", F.expr("date_format(timestamp'2026-03-10 12:00:00' + make_interval(0, 0, 0, 0, 0, 20 * k), 'yyyy-MM-dd HH:mm:ss')"))
             .drop("k"))
    both = events.unionByName(visit)
    for root, rows in ((first, both.where("log_date_time < '2026-03-11'")), (full, both)):
        root.mkdir()
        for table in Path(small).glob("*.parquet"):
            if table.stem != "pixel_events":
                (root / table.name).symlink_to(table)
        rows.write.parquet(f"{root}/pixel_events.parquet")
    store = new_work_dir(spark, "long")
    touches = sinks.with_period(jobs.Tables(spark, str(full)).touches()).where("log_date IS NOT NULL")
    sinks.write_hours(touches, f"{store}/touches")
    runs.visitor_outputs(spark, str(first), store, "2026-03-10")

    def pages():
        stored = runs.read_output(spark, f"{store}/user_activity_daily", activity_date="2026-03-10")
        return stored, stored.where("p_cid = 'walker'").agg(F.sum("page_views")).first()[0]

    assert pages()[1] == 36
    for _ in range(2):
        runs.daily_run(spark, str(full), store, "2026-03-11")
        stored, count = pages()
        assert count == 216
    activity = jobs.user_activity_daily(spark, str(full))
    assert _same(activity.where("activity_date = '2026-03-10'"), stored)
    totals = spark.read.parquet(f"{store}/user_totals/snapshot_date=2026-03-11")
    assert _same(visitors.user_totals(activity.where("activity_date <= '2026-03-11'")), totals)

    # Day by day, each run sees only what has happened by then.
    store = new_work_dir(spark, "daily")
    sinks.write_hours(touches, f"{store}/touches")
    days = [f"2026-03-{d}" for d in range(10, 14)]
    for day, count in zip(days, (36, 108, 180, 216)):
        so_far = tmp_path / day
        so_far.mkdir()
        for table in first.iterdir():
            if table.stem != "pixel_events":
                (so_far / table.name).symlink_to(table)
        both.where(F.col("log_date_time") < runs._shift(day, 1)).write.parquet(f"{so_far}/pixel_events.parquet")
        runs.visitor_outputs(spark, str(so_far), store, day)
        assert pages()[1] == count
    activity = jobs.user_activity_daily(spark, str(so_far)).cache()
    for day in days:
        assert _same(activity.where(F.col("activity_date") == day), runs.read_output(spark, f"{store}/user_activity_daily", activity_date=day))
        assert _same(visitors.user_totals(activity.where(F.col("activity_date") <= day)), spark.read.parquet(f"{store}/user_totals/snapshot_date={day}"))
        new = visitors.new_users(activity).where(F.col("activity_date") == day)
        assert _same(new, runs.read_output(spark, f"{store}/new_users", activity_date=day))


def test_stored_lifetime_snapshots_equal_one_pass(spark, small):
    assert _same(jobs.user_totals(spark, small), runs.user_totals_job(spark, small))


def test_stream_touches_equal_batch_after_restart(spark, small):
    assert _same(jobs.classify_touches(spark, small), streams.stream_touches_job(spark, small))


def test_stream_clicks_equal_batch_ingest(spark, small):
    from clicktrail.sources.sinks import ingest_ad_clicks_job
    assert _same(ingest_ad_clicks_job(spark, small), streams.stream_ingest_ad_clicks_job(spark, small))


def _counts(windows):
    return {(r.window_start, r.pixel_id, r.channel_id): (r.click, r.unique_click) for r in windows.collect()}


def test_stream_inflow_of_one_delivery_is_exact(spark, small):
    exact = _counts(streams.windowed_inflow(streams._inflow_rows(jobs.Tables(spark, small).touches())))
    assert _counts(streams.stream_inflow_job(spark, small)) == exact


def test_stream_inflow_counts_all_rows_on_time(spark, small, tmp_path):
    # Several deliveries, so the watermark moves on in between and late rows may be left out.
    on_time = set()
    for table in Path(small).glob("*.parquet"):
        if table.stem not in ("pixel_events", "ad_clicks"):
            (tmp_path / table.name).symlink_to(table)
            continue
        rows = pd.read_parquet(table)
        times = pd.to_datetime(rows.log_date_time, format="ISO8601", errors="coerce")
        before = times.cummax().ffill().shift()
        on_time |= set(rows.id[~(times < before - pd.Timedelta(minutes=10))])
        log = spark.read.parquet(str(table)).coalesce(1).withColumn("_row", F.monotonically_increasing_id())
        for k in range(4):
            log.where(F.col("_row").between(k * len(rows) // 4, (k + 1) * len(rows) // 4 - 1)).drop("_row").write.mode("append").parquet(f"{tmp_path}/{table.name}")
    touches = jobs.Tables(spark, small).touches()
    got = _counts(streams.stream_inflow_job(spark, str(tmp_path)))
    most = _counts(streams.windowed_inflow(streams._inflow_rows(touches)))
    least = _counts(streams.windowed_inflow(streams._inflow_rows(touches.where(F.col("ids").isin(list(on_time))))))
    assert least and got.keys() <= most.keys() and least.keys() <= got.keys()
    assert all(a <= b for k in got for a, b in zip(got[k], most[k]))
    assert all(a <= b for k in least for a, b in zip(least[k], got[k]))


def test_only_hours_with_late_rows_are_written_again(spark, small):
    st = runs.Store(new_work_dir(spark, "late"))
    t = jobs.Tables(spark, small)
    everything = sinks.with_period(t.touches()).where("log_date IS NOT NULL").cache()
    seen = everything.where(runs.seen_in_time("iso_date"))
    sinks.write_hours(seen, st.touches)
    runs.write_report_hours(links.link_report(seen.drop("log_date", "log_hour"), t.sites(), hourly=True), st.link_report_hourly)

    def files():
        return {str(p.relative_to(st.path)) for p in Path(st.path).rglob("*.parquet")}

    def folders(names):
        return {name.split("=", 1)[1].rsplit("/", 1)[0] for name in names}

    before = files()
    changes = runs.restate_late_hours(spark, small, st.path).collect()
    late = {f"{r.log_date}/log_hour={r.log_hour}" for r in everything.where(~runs.seen_in_time("iso_date")).collect()}
    touched = {f for f in folders(before ^ files()) if "log_hour" in f}
    assert changes and touched == late
    assert all(r[f"published_{c}"] <= r[c] for r in changes for c in links.REPORT_COUNTS)
    assert _same(everything, sinks.read_touches(spark, st.touches))
    after = files()
    assert runs.restate_late_hours(spark, small, st.path).count() == 0 and files() == after


def test_sql_reports_of_some_days_are_appended(spark, small):
    url, props = sinks.own_database("test"), {"driver": sinks.EMBEDDED_DRIVER}
    for name in ("dim_web", "dim_user_web", "dim_channel", "dim_channel_utm", "dim_region_mobile_ip"):
        sinks.append_report(tables.read_table(spark, small, name), url, name, props)
    for days in (("2026-03-03", "2026-03-04"), ("2026-03-05", "2026-03-05")):
        runs.run_reports_sql(spark, small, {"url": url, **props}, *days)
    for name in ("link_report_hourly", "link_report_daily", "region_report"):
        want = getattr(jobs, name)(spark, small)
        assert _same(want.where("report_date BETWEEN '2026-03-03' AND '2026-03-05'"), sinks.read_report(spark, url, name, want.schema, props))
    with pytest.raises(ValueError):
        runs.run_reports_sql(spark, small, {"url": url, **props}, "2026-3-5")
