"""Traffic-source rules as column expressions.

The rule lists are ordered data: the first substring that matches wins.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clicktrail import schemas as S

# User-agent substrings (case-sensitive) that mark a mobile device.
MOBILE_AGENTS = ["iPhone", "Android", "Windows Phone"]

# Referral media: substring of the whole referrer -> media id, first match wins.
REFERRAL_MEDIA = [
    ("naver.c", "mda_naver"),
    ("daum.net", "mda_daum"),
    ("facebook.c", "mda_facebook"),
    ("instagram.c", "mda_instagram"),
    ("twitter.c", "mda_twitter"),
]

# Search media: substring of the whole referrer -> media id; Google otherwise.
SEARCH_MEDIA = [
    ("naver.c", "mda_naver"),
    ("daum.net", "mda_daum"),
]
SEARCH_MEDIA_DEFAULT = "mda_google"

# Search portals: a referrer host containing "search" and one of these.
SEARCH_PORTALS = ["naver.c", "daum.net", "google.c"]

# Keyword parameter per portal, in rule order.
SEARCH_KEYWORD_PARAMS = [("naver.c", "query="), ("daum.net", "q=")]

LANDING_TAG = "linkId=lnk"


def device_type(user_agent: Column) -> Column:
    """PMC001 for a mobile agent, PMC002 for anything else, NULL included."""
    cond = F.lit(False)
    for s in MOBILE_AGENTS:
        cond = cond | F.coalesce(user_agent.contains(s), F.lit(False))
    return F.when(cond, F.lit(S.MOBILE)).otherwise(F.lit(S.OTHER_DEVICE))


def first_match(text: Column, rules, default: Column) -> Column:
    """Media id of the first rule whose substring occurs in ``text``."""
    out = default
    for needle, value in reversed(rules):
        out = F.when(F.coalesce(text.contains(needle), F.lit(False)), F.lit(value)).otherwise(out)
    return out


def is_search_portal_host(host: Column) -> Column:
    """Host contains 'search' together with a portal name (NULL-safe: False)."""
    portal = F.lit(False)
    for p in SEARCH_PORTALS:
        portal = portal | host.contains(p)
    return F.coalesce(host.contains("search") & portal, F.lit(False))


def is_search_host(host: Column) -> Column:
    """Google, or a Naver or Daum host containing 'search'."""
    naver_daum = host.contains("naver.c") | host.contains("daum.net")
    return F.coalesce(host.contains("google.c") | (host.contains("search") & naver_daum), F.lit(False))


def search_keyword(referrer: Column) -> Column:
    """Decoded keyword of a search referrer; '' when absent or malformed.

    For Naver the text after the last ``query=`` (the whole referrer when
    there is none), for Daum after the last ``q=``, cut at the first ``&``.
    """
    out = F.lit("")
    for needle, param in reversed(SEARCH_KEYWORD_PARAMS):
        raw = F.substring_index(F.substring_index(referrer, param, -1), "&", 1)
        out = F.when(referrer.contains(needle), F.coalesce(F.try_url_decode(raw), F.lit(""))).otherwise(out)
    return out
