"""Sessions and visitor reports against a plain-Python sessionizer."""

import datetime as dt
from collections import defaultdict

import pytest

from clicktrail import jobs
from clicktrail.operators import touches as TO
from clicktrail.operators import visitors as V

GAP = dt.timedelta(minutes=30)
EVENT_DDL = ("id string, kind string, pixel_id string, p_cid string, event_ts timestamp_ntz, "
             "device_type_code string, amount decimal(18,2), "
             "source struct<conversion_rawdata_type_code:string, media_id:string, channel_id:string, "
             "products_id:string, campaign_id:string, link_id:string>")


def brute_sessions(rows):
    """Sessions by sorting each visitor's events and cutting at gaps over 30 minutes."""
    by_visitor = defaultdict(list)
    for r in rows:
        by_visitor[(r["pixel_id"], r["p_cid"])].append(r)
    out = {}
    for key, evs in by_visitor.items():
        evs.sort(key=lambda r: (r["event_ts"], r["id"]))
        cur = []
        for e in evs:
            if cur and e["event_ts"] - cur[-1]["event_ts"] > GAP:
                out[(*key, cur[0]["event_ts"])] = cur
                cur = []
            cur.append(e)
        out[(*key, cur[0]["event_ts"])] = cur
    result = {}
    for k, evs in out.items():
        srcs = [e for e in evs if e["source"] is not None]
        srcs.sort(key=lambda e: (e["event_ts"], -int(e["source"]["conversion_rawdata_type_code"][3:]), e["id"]))
        src = srcs[0]["source"] if srcs else None
        result[k] = {
            "session_end": evs[-1]["event_ts"],
            "events": len(evs),
            "page_views": sum(e["kind"] == "page_view" for e in evs),
            "purchases": sum(e["kind"] == "purchased" for e in evs),
            "device_type_code": evs[0]["device_type_code"],
            "type": src["conversion_rawdata_type_code"] if src else "CRT002",
            "channel_id": src["channel_id"] if src else "chn_direct",
            "duration": int((evs[-1]["event_ts"] - evs[0]["event_ts"]).total_seconds()),
            "purchased_value": sum((e["amount"] for e in evs if e["kind"] == "purchased"), start=0),
        }
    return result


def spark_sessions(facts):
    return {(r.pixel_id, r.p_cid, r.session_start): {
        "session_end": r.session_end, "events": r.events, "page_views": r.page_views, "purchases": r.purchases,
        "device_type_code": r.device_type_code, "type": r.conversion_rawdata_type_code,
        "channel_id": r.channel_id, "duration": r.duration, "purchased_value": r.purchased_value}
        for r in facts.collect()}


def test_sessions_match_brute_force_on_real_rows(spark, small):
    t = jobs.Tables(spark, small)
    events = V.visit_events(TO.view_sources(t.views(), t.channels()), t.products())
    rows = [r.asDict(recursive=True) for r in events.collect()]
    assert spark_sessions(V.session_facts(events)) == brute_sessions(rows)


def _ev(spark, specs):
    base = dt.datetime(2026, 3, 1, 9, 0, 0)
    data = []
    for i, (minutes, kind, src) in enumerate(specs):
        data.append((f"e{i:03d}", kind, "px", "v", base + dt.timedelta(minutes=minutes), "PMC002",
                     None, None if src is None else (src, "", "c_" + src, "", "", "")))
    return spark.createDataFrame(data, EVENT_DDL)


def test_gap_of_exactly_thirty_minutes_continues(spark):
    # 09:00, 09:30 (exactly 30 min later: same session), then 10:00:01 (over 30 min: new session).
    specs = [(0, "page_view", None), (30, "page_view", None), (60.02, "page_view", None)]
    got = sorted(((r.session_start.hour, r.session_start.minute), r.events)
                 for r in V.session_facts(_ev(spark, specs)).collect())
    assert got == [((9, 0), 2), ((10, 0), 1)]


def test_session_spanning_many_hours_and_midnight(spark):
    # One event every 20 minutes for 30 hours: a single session across hour buckets and midnight.
    specs = [(20 * i, "page_view", None) for i in range(90)]
    facts = V.session_facts(_ev(spark, specs)).collect()
    assert len(facts) == 1 and facts[0].events == 90 and facts[0].duration == 20 * 89 * 60
    daily = V.user_activity(V.session_facts(_ev(spark, specs))).collect()
    assert [(r.activity_date, r.sessions) for r in daily] == [("2026-03-01", 1)]


def test_source_is_earliest_touch_with_highest_type_on_ties(spark):
    specs = [(0, "view_content", None), (1, "page_view", "CRT003"), (1, "page_view", "CRT005"),
             (2, "page_view", "CRT001")]
    r = V.session_facts(_ev(spark, specs)).collect()[0]
    assert (r.conversion_rawdata_type_code, r.channel_id, r.bounce) == ("CRT005", "c_CRT005", 0)


def test_no_touch_is_direct_and_bounce(spark):
    r = V.session_facts(_ev(spark, [(0, "page_view", None)])).collect()[0]
    assert (r.conversion_rawdata_type_code, r.channel_id, r.media_id, r.bounce) == ("CRT002", "chn_direct", "", 1)


@pytest.fixture(scope="module")
def activity(spark, small):
    return jobs.Tables(spark, small).activity().cache()


def test_reports_laws(activity):
    users = V.user_report(activity).collect()
    assert all(r.visitors <= r.sessions and r.bounces <= r.sessions for r in users)
    totals = V.user_totals(activity).collect()
    assert all(r.first_date <= r.last_date for r in totals)


def test_totals_day_by_day_equal_one_pass(activity):
    days = sorted(r[0] for r in activity.select("activity_date").distinct().collect())
    snap = None
    for d in days[:6]:
        snap = V.advance_user_totals(snap, activity.where(f"activity_date = '{d}'"))
    one = V.user_totals(activity.where(f"activity_date <= '{days[5]}'"))
    key = lambda r: (r.pixel_id, r.p_cid)
    assert sorted(snap.collect(), key=key) == sorted(one.collect(), key=key)


def test_new_users_are_first_days(activity):
    new = V.new_users(activity)
    firsts = {(r.pixel_id, r.p_cid): r.d for r in activity.groupBy("pixel_id", "p_cid")
              .agg({"activity_date": "min"}).withColumnRenamed("min(activity_date)", "d").collect()}
    assert all(r.activity_date == firsts[(r.pixel_id, r.p_cid)] for r in new.collect())
    assert new.select("pixel_id", "p_cid").distinct().count() == len(firsts)


def test_retention_offset_zero_is_whole_cohort(activity):
    rows = V.retention_report(activity).collect()
    assert all(r.returning <= r.cohort_size for r in rows)
    zero = [r for r in rows if r.day_offset == 0]
    assert zero and all(r.returning == r.cohort_size and r.rate == 1.0 for r in zero)


def test_duration_buckets(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(d,) for d in [0, 9, 10, 29, 30, 600, 1799, 1800, 99999]], "d long")
    got = [r[0] for r in df.select(V.duration_bucket(F.col("d"))).collect()]
    assert got == [0, 0, 10, 10, 30, 600, 600, 1800, 1800]
