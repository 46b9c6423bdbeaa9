"""Classification rules on hand-made page views and clicks."""

import pytest

from clicktrail import schemas as S
from clicktrail.operators import touches as TO
from helpers import DEFAULT_HREF, rows, views

D = DEFAULT_HREF
CASES = [
    ("v1", "https://shop.example.com/p?linkId=lnk_1&mediaId=m1&uuId=t1", ""),
    ("v2", D, ""),
    ("v3", D, None),
    ("v4", D, "https://www.example.com/"),
    ("v5", D, "https://m.facebook.com/x"),
    ("v6", D, "https://blog.naver.com/x"),
    ("v7", D, "https://search.naver.com/s?query=red+%EC%8B%A0%EB%B0%9C&x=1"),
    ("v8", D, "https://search.daum.net/s?q=bag"),
    ("v9", D, "https://www.google.com/search?q=hat"),
    ("v10", D, "https://search.naver.com/s?query=new&oquery=old"),
    ("v11", D, "https://search.naver.com/s?a=1&b=2"),
    ("v12", D, "https://shop.example.com/?utm_medium=email&utm_source=news&utm_campaign=spring"),
    ("v13", D, "https://nutmeg.example.org/"),
    ("v14", "https://shop.example.com/p?linkId=lnkX", "https://a.example.org/?utm_source=x"),
    ("v15", "https://shop.example.com/p?linkId=lnk", ""),
    ("v16", "https://shop.co.kr/", "https://news.co.kr/"),
    ("v17", D, "https://search.naver.com/s?query=%zz"),
    ("v18", "https://shop.example.com/a b?linkId=lnk_1", ""),
    ("v19", None, ""),
    ("v20", "https://shop.example.com/?utm_source=x", ""),
    ("v21", D, "   "),
]

EXPECTED_TYPES = {
    "v1": ["CRT001"], "v2": ["CRT002"], "v3": [], "v4": [], "v5": ["CRT003"], "v6": ["CRT003"],
    "v7": ["CRT005"], "v8": ["CRT005"], "v9": ["CRT003", "CRT005"], "v10": ["CRT005"],
    "v11": ["CRT005"], "v12": ["CRT004"], "v13": ["CRT004"], "v14": ["CRT001", "CRT004"],
    "v15": [], "v16": [], "v17": [], "v18": ["CRT001"], "v19": [], "v20": ["CRT002"],
    "v21": ["CRT002"],
}


@pytest.fixture(scope="module")
def channels(spark):
    cols = ["web_id", "catalog_id", "channel_id", "utm_medium", "utm_source", "utm_term",
            "utm_content", "utm_campaign"]
    data = [("web_0", "cat_0", "chn_mail", "email", "news", "", "", "spring"),
            ("web_4", "cat_0", "chn_mail", "email", "news", "", "", "spring"),
            ("web_9", "cat_9", "chn_other", "email", "news", "", "", "spring")]
    return spark.createDataFrame(data, cols)


@pytest.fixture(scope="module")
def touches(spark, channels):
    return TO.view_touches(views(spark, CASES), channels).cache()


def test_types_per_view(touches):
    got = {}
    for r in touches.select("ids", "conversion_rawdata_type_code").collect():
        got.setdefault(r[0], []).append(r[1])
    for vid, want in EXPECTED_TYPES.items():
        assert sorted(got.get(vid, [])) == want, vid


def _one(touches, vid, code):
    found = [r for r in touches.where(f"ids = '{vid}' and conversion_rawdata_type_code = '{code}'").collect()]
    assert len(found) == 1
    return found[0]


def test_landing_fields(touches):
    r = _one(touches, "v1", "CRT001")
    assert (r.link_id, r.media_id, r.utm_content, r.href, r.channel_id) == ("lnk_1", "m1", "t1", "", "")
    bad = _one(touches, "v18", "CRT001")
    assert (bad.link_id, bad.media_id, bad.utm_content) == ("", "", "")


def test_direct_and_referral_fields(touches):
    assert _one(touches, "v2", "CRT002").channel_id == S.DIRECT_CHANNEL
    r = _one(touches, "v5", "CRT003")
    assert (r.media_id, r.channel_id, r.href) == ("mda_facebook", "chn_referral", DEFAULT_HREF)
    assert _one(touches, "v6", "CRT003").media_id == "mda_naver"
    assert _one(touches, "v9", "CRT003").media_id == ""


def test_search_keywords(touches):
    assert _one(touches, "v7", "CRT005").utm_term == "red 신발"
    assert _one(touches, "v7", "CRT005").media_id == "mda_naver"
    assert _one(touches, "v8", "CRT005").utm_term == "bag"
    assert _one(touches, "v8", "CRT005").media_id == "mda_daum"
    assert _one(touches, "v9", "CRT005").utm_term == ""
    assert _one(touches, "v9", "CRT005").media_id == "mda_google"
    assert _one(touches, "v10", "CRT005").utm_term == "old"
    assert _one(touches, "v11", "CRT005").utm_term == "https://search.naver.com/s?a=1"


def test_utm_lookup_is_per_tenant(touches):
    r = _one(touches, "v12", "CRT004")
    assert (r.channel_id, r.utm_medium, r.utm_source, r.utm_campaign, r.utm_term) == (
        "chn_mail", "email", "news", "spring", "")
    r = _one(touches, "v13", "CRT004")
    assert (r.channel_id, r.utm_medium, r.utm_source) == ("", "", "")


def test_utm_lookup_compat_repeats(spark, channels):
    out = TO.utm_touches_compat(views(spark, CASES), channels)
    got = sorted(r.channel_id for r in out.where("ids = 'v12'").collect())
    assert got == ["chn_mail", "chn_mail", "chn_other"]
    assert [r.channel_id for r in out.where("ids = 'v13'").collect()] == [""]


def test_union_equals_single_rules(spark, channels, touches):
    v = views(spark, CASES)
    parts = None
    for code in ["CRT001", "CRT002", "CRT003", "CRT004", "CRT005"]:
        p = TO.view_touches(v, channels, [code])
        parts = p if parts is None else parts.unionByName(p)
    assert rows(parts) == rows(touches)


def test_null_user_agent_and_bad_time(spark, channels):
    v = views(spark, [("x1", D, "", {"user_agent": None, "log_date_time": "2026/03/01 10:00:00"}),
                      ("x2", D, "", {"user_agent": "Windows Phone 10", "log_date_time": "2026-03-01 10:00"})])
    got = {r.ids: (r.device_type_code, r.process_date) for r in TO.view_touches(v, channels).collect()}
    assert got == {"x1": ("PMC002", None), "x2": ("PMC001", "2026-03-01")}


def test_click_touches(spark):
    cols = ["id", "media_id", "channel_id", "products_id", "campaign_id", "link_id", "p_cid", "uu_id",
            "user_agent", "pixel_id", "catalog_id", "log_date_time", "iso_date_time"]
    import datetime as dt
    data = [("c1", None, "ch", None, "cp", "lnk_1", None, None, "Android", "px", "ct",
             "2026-03-01 23:59:59.5", dt.datetime(2026, 3, 1))]
    ddl = ", ".join(f"{c} {'timestamp' if c == 'iso_date_time' else 'string'}" for c in cols)
    df = spark.createDataFrame(data, ddl)
    out = TO.click_touches(df).collect()[0]
    assert out.conversion_rawdata_type_code == "CRT006"
    assert (out.media_id, out.channel_id, out.products_id, out.link_id) == ("", "ch", "", "lnk_1")
    assert out.utm_content is None and out.href == "" and out.referrer == ""
    assert (out.device_type_code, out.process_date) == ("PMC001", "2026-03-01")
    assert list(TO.click_touches(df).columns) == S.TOUCH_COLUMNS
