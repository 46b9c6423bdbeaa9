"""Single classification and report steps used on their own."""

from clicktrail.operators import dimensions as D
from clicktrail.operators import links as L
from clicktrail.operators import touches as TO
from clicktrail.sources import sinks as K
from clicktrail.sources import tables as TB
from helpers import DEFAULT_HREF, click, landing, sites, touches, views


def test_url_steps(spark):
    v = views(spark, [("a", "https://s.example.com/p?linkId=lnk_1&mediaId=m&uuId=t&mediaId=z",
                       "https://search.naver.com/s?utm_source=n&query=%EC%8B%A0"),
                      ("b", DEFAULT_HREF, "https://m.facebook.com/x"),
                      ("c", DEFAULT_HREF, "https://www.example.com/")])
    r = {x.id: x for x in TO.with_link_params(TO.with_utm_params(v)).collect()}
    assert (r["a"].link_id, r["a"].media_id, r["a"].token, r["a"].utm_source) == ("lnk_1", "m", "t", "n")
    assert sorted(x.id for x in TO.external_referrals(v).collect()) == ["a", "b"]
    assert [x.id for x in TO.exclude_search_portals(v).collect()] == ["b", "c"]
    media = {x.id: x.media_id for x in TO.with_media(v).collect()}
    assert media == {"a": "mda_naver", "b": "mda_facebook", "c": ""}
    assert {x.id: x.keyword for x in TO.with_search_keyword(v).collect()}["a"] == "신"
    assert {x.id: x.device_type_code for x in TO.with_device(v).collect()}["a"] == "PMC001"
    assert TO.search_touches(v).count() == 0
    assert [x.ids for x in TO.landing_touches(v).collect()] == ["a"]
    assert [x.ids for x in TO.referral_touches(v).collect()] == ["b"]


def test_report_steps(spark):
    t = touches(spark, [click(utm_content="t1"), landing(utm_content="t1"), click(pixel_id="px_9", utm_content="t2")])
    combined = L.combine_link_metrics(L.inflow_counts(t), L.landing_counts(t))
    assert sorted((r.pixel_id, r.click, r.click_and_pageview) for r in combined.collect()) == [
        ("px_0", 1, 1), ("px_9", 1, 0)]
    assert [r.web_id for r in L.attach_site(combined, sites(spark)).collect()] == ["web_0"]
    assert L.link_report_daily(t, sites(spark)).count() == 1


def test_active_dimension(spark):
    df = spark.createDataFrame([("m1", "a", "Y", "N"), ("m2", "b", "N", "N"), ("m3", "c", "Y", "Y")],
                               "media_id string, media_name string, use_yn string, del_yn string")
    got = D.active_dimension(df, {"media_id": "id", "media_name": "name"}).collect()
    assert [(r.id, r.name) for r in got] == [("m1", "a")]


def test_trailing_days_and_jdbc_names(spark, small):
    from clicktrail import jobs
    import uuid
    clicks = jobs.Tables(spark, small).ad_clicks
    week = TB.scan_trailing_days(clicks, "2026-03-10", 7).collect()
    assert week and all("2026-03-04" <= r.log_date_time[:10] <= "2026-03-10" for r in week)
    opts = {"url": f"jdbc:derby:memory:s{uuid.uuid4().hex[:8]};create=true", "driver": K.EMBEDDED_DRIVER}
    df = spark.createDataFrame([("a", 1)], "k string, n int")
    K.write_jdbc(df, opts, "T")
    assert K.scan_jdbc(spark, opts, "T").count() == 1
    assert K.scan_jdbc(spark, opts, 'SELECT * FROM T WHERE "n" = 1').count() == 1
