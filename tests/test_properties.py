"""Properties of the classification over generated URLs (made up for the test)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from clicktrail.operators import touches as TO
from helpers import views
from sqlcheck import multiset

PIECES = ["https://", "http://", "HTTPS://", "shop.example.com", "www.google.com", "search.naver.com",
          "search.daum.net", "m.facebook.com", "news.co.kr", "a_b.example", "/p", "/s", "?", "&", "#",
          "linkId=lnk", "linkId=lnk_1", "mediaId=m", "uuId=t", "utm_source=x", "utm_medium=y", "query=",
          "q=", "%EC%8B%A0", "%zz", "%", "+", " ", "|", "신발", "nutmeg", ":8080", "@", ".", ""]

url = st.one_of(st.none(), st.lists(st.sampled_from(PIECES), max_size=8).map("".join))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(url, url), min_size=1, max_size=25))
def test_one_pass_equals_single_rules_and_never_fails(spark, pairs):
    v = views(spark, [(f"v{i}", href, ref) for i, (href, ref) in enumerate(pairs)])
    whole = TO.view_touches(v, None, ["CRT001", "CRT002", "CRT003", "CRT005"]).collect()
    parts = []
    for code in ["CRT001", "CRT002", "CRT003", "CRT005"]:
        parts += TO.view_touches(v, None, [code]).collect()
    cols = list(whole[0].asDict()) if whole else []
    assert multiset([r.asDict() for r in whole], cols) == multiset([r.asDict() for r in parts], cols)
    per_view = {}
    for r in whole:
        per_view.setdefault(r.ids, set()).add(r.conversion_rawdata_type_code)
    for codes in per_view.values():
        assert not ({"CRT002", "CRT003"} <= codes) and not ({"CRT002", "CRT005"} <= codes)
        assert len(codes) <= 2
