"""Traffic classification: page views and ad clicks to touch rows.

A touch is one classified arrival with 21 columns (``schemas.TOUCH_COLUMNS``).
Page views are classified by five rules that overlap and leave gaps, so one
view yields zero, one or two touches:

* CRT001 landing  - ``href`` carries an ad-link tag (``linkId=lnk`` and one
  more character); link key and click token come from the query string.
* CRT002 direct   - empty or all-space referrer, untagged ``href``.
* CRT003 referral - another site (last two host labels differ), referrer
  without ``utm``, untagged, not a search portal.
* CRT004 utm      - referrer contains ``utm``; its UTM values are resolved to
  the tenant's registered channel.
* CRT005 search   - as referral, but from Google or a Naver/Daum search host;
  the decoded keyword goes to ``utm_term``.

Every ad click is a CRT006 touch.  All rules are evaluated in one pass over
the page views and the matching ones are exploded, so the event log is
scanned once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail import schemas as S
from clicktrail.functions import traffic as R
from clicktrail.functions.time import wall_clock_date
from clicktrail.functions.url import url_host, url_param, url_site
from clicktrail.session import written

# Query parameters of a landing URL that carry the link key and the click token.
LINK_PARAMS = [("media_id", "mediaId"), ("channel_id", "channelId"),
               ("products_id", "productsId"), ("campaign_id", "campaignId"),
               ("link_id", "linkId")]
TOKEN_PARAM = "uuId"

_PER_TYPE = [*S.LINK_KEY, *S.UTM_FIELDS, "href", "referrer"]


def _empty() -> Column:
    return F.lit("")


def _view_features(views: DataFrame) -> DataFrame:
    """Columns every rule needs, computed once per page view."""
    views = views.select("*", url_host(F.col("referrer")).alias("_ref_host"),
                         url_site(F.col("href")).alias("_href_site"))
    href, ref = F.col("href"), F.col("referrer")
    ref_host = F.col("_ref_host")
    ref_site = F.substring_index(ref_host, ".", -2)
    href_site = F.col("_href_site")
    tagged = F.coalesce(href.contains(R.LANDING_TAG), F.lit(False))
    organic = (
        ref_site.isNotNull() & href_site.isNotNull() & (ref_site != href_site)
        & (F.trim(ref) != "") & ~ref.contains("utm") & ~tagged
    )
    return views.select(
        "*",
        wall_clock_date(F.col("log_date_time")).alias("process_date"),
        R.device_type(F.col("user_agent")).alias("device_type_code"),
        F.coalesce(href.like(f"%{R.LANDING_TAG}_%"), F.lit(False)).alias("_is_landing"),
        F.coalesce(ref.isNotNull() & (F.trim(ref) == "") & href.isNotNull() & ~tagged,
                   F.lit(False)).alias("_is_direct"),
        F.coalesce(organic, F.lit(False)).alias("_organic"),
        R.is_search_portal_host(ref_host).alias("_portal"),
        R.is_search_host(ref_host).alias("_search_host"),
        F.coalesce(ref.contains("utm"), F.lit(False)).alias("_is_utm"),
    )


def _utm_values(df: DataFrame) -> DataFrame:
    """UTM values of the referrer, only for views whose referrer contains 'utm'."""
    ref = F.col("referrer")
    return df.select("*", *[
        F.when(F.col("_is_utm"), url_param(ref, c)).alias(c) for c in S.UTM_FIELDS
    ])


def utm_channel_lookup(channels: DataFrame) -> DataFrame:
    """One channel per UTM values and catalog: the smallest channel id.

    Joining on the catalog keeps a tenant's views on its own channels, and
    taking one channel per key keeps one touch per view.
    """
    return (channels.groupBy(*S.UTM_FIELDS, "catalog_id")
            .agg(F.min("channel_id").alias("lk_channel_id")))


def _with_utm_channel(df: DataFrame, channels: DataFrame) -> DataFrame:
    lookup = utm_channel_lookup(channels).select(
        *[F.col(c).alias(f"lk_{c}") for c in S.UTM_FIELDS],
        F.col("catalog_id").alias("lk_catalog_id"), "lk_channel_id")
    cond = F.col("catalog_id").eqNullSafe(F.col("lk_catalog_id"))
    for c in S.UTM_FIELDS:
        cond = cond & (F.col(c) == F.col(f"lk_{c}"))
    joined = df.join(written(lookup, "utm-channels"), cond, "left")
    return joined.drop(*[f"lk_{c}" for c in S.UTM_FIELDS], "lk_catalog_id")


def _touch(type_code: str, values: dict) -> Column:
    """The per-type part of a touch as a struct; unset fields are ''."""
    fields = [F.lit(type_code).alias("conversion_rawdata_type_code")]
    for c in _PER_TYPE:
        fields.append(values.get(c, _empty()).alias(c))
    return F.struct(*fields)


def _landing():
    vals = {c: url_param(F.col("href"), p) for c, p in LINK_PARAMS}
    vals["utm_content"] = url_param(F.col("href"), TOKEN_PARAM)
    vals["referrer"] = F.col("referrer")
    return F.col("_is_landing"), _touch(S.LANDING, vals)


def _direct():
    vals = {"channel_id": F.lit(S.DIRECT_CHANNEL), "href": F.col("href"), "referrer": F.col("referrer")}
    return F.col("_is_direct"), _touch(S.DIRECT, vals)


def _referral():
    vals = {"media_id": R.first_match(F.col("referrer"), R.REFERRAL_MEDIA, _empty()),
            "channel_id": F.lit(S.REFERRAL_CHANNEL),
            "href": F.col("href"), "referrer": F.col("referrer")}
    return F.col("_organic") & ~F.col("_portal"), _touch(S.REFERRAL, vals)


def _utm():
    vals = {c: F.col(c) for c in S.UTM_FIELDS}
    vals["channel_id"] = F.coalesce(F.col("lk_channel_id"), _empty())
    vals["href"], vals["referrer"] = F.col("href"), F.col("referrer")
    return F.col("_is_utm"), _touch(S.UTM, vals)


def _search():
    vals = {"media_id": R.first_match(F.col("referrer"), R.SEARCH_MEDIA, F.lit(R.SEARCH_MEDIA_DEFAULT)),
            "channel_id": F.lit(S.SEARCH_CHANNEL),
            "utm_term": R.search_keyword(F.col("referrer")),
            "href": F.col("href"), "referrer": F.col("referrer")}
    return F.col("_organic") & F.col("_search_host"), _touch(S.SEARCH, vals)


_VIEW_RULES = {S.LANDING: _landing, S.DIRECT: _direct, S.REFERRAL: _referral,
               S.UTM: _utm, S.SEARCH: _search}


def _project(df: DataFrame, touch: str = "t", keep=()) -> DataFrame:
    cols = []
    for c in S.TOUCH_COLUMNS:
        if c == "conversion_rawdata_type_code" or c in _PER_TYPE:
            cols.append(F.col(f"{touch}.{c}").alias(c))
        elif c == "ids":
            cols.append(F.col("id").alias("ids"))
        else:
            cols.append(F.col(c))
    return df.select(*cols, *keep)


def _utm_values_with_channel(views: DataFrame, channels: DataFrame | None) -> DataFrame:
    df = _utm_values(_view_features(views))
    if channels is None:
        return df.withColumn("lk_channel_id", F.lit(None).cast("string"))
    return _with_utm_channel(df, channels)


def view_touches(views: DataFrame, channels: DataFrame | None, types=None, keep=()) -> DataFrame:
    """Touches of deduplicated page views for the given type codes (all five by default).

    One pass: every rule is evaluated on each view and the matching ones are
    exploded.  ``channels`` is :func:`channel_dimension`'s output, needed for
    CRT004 only.  Columns named in ``keep`` are carried through unchanged.
    """
    types = list(types or _VIEW_RULES)
    df = _utm_values_with_channel(views, channels if S.UTM in types else None)
    rules = [_VIEW_RULES[t]() for t in types]
    if len(rules) == 1:
        cond, touch = rules[0]
        return _project(df.where(cond).select("*", touch.alias("t")), keep=keep)
    matches = F.filter(F.array(*[F.when(c, t) for c, t in rules]), lambda x: x.isNotNull())
    return _project(df.select("*", F.explode(matches).alias("t")), keep=keep)


def click_touches(clicks: DataFrame, keep=()) -> DataFrame:
    """Every deduplicated ad click as a CRT006 touch carrying its link key and token."""
    vals = {c: F.coalesce(F.col(c), _empty()) for c in S.LINK_KEY}
    vals["utm_content"] = F.col("uu_id")
    return clicks.select(
        wall_clock_date(F.col("log_date_time")).alias("process_date"),
        "pixel_id", "catalog_id", "p_cid",
        F.lit(S.CLICK).alias("conversion_rawdata_type_code"),
        R.device_type(F.col("user_agent")).alias("device_type_code"),
        *[vals.get(c, _empty()).alias(c) for c in [*S.LINK_KEY, *S.UTM_FIELDS]],
        F.col("id").alias("ids"), _empty().alias("href"), _empty().alias("referrer"),
        "log_date_time", F.col("iso_date_time").alias("iso_date"), *keep,
    )


def classify_touches(views: DataFrame, clicks: DataFrame, channels: DataFrame) -> DataFrame:
    """All touches: the five page-view rules in one pass, plus every click."""
    return view_touches(views, channels).unionByName(click_touches(clicks))


def utm_touches_compat(views: DataFrame, channels: DataFrame) -> DataFrame:
    """CRT004 touches joined to every channel row with equal UTM values.

    Ignores the tenant, so a view repeats once per matching channel row (and
    once per site of the channel's owner); with no match it keeps one row
    with channel ''.
    """
    df = _utm_values(_view_features(views)).where(F.col("_is_utm"))
    ch = channels.select(*[F.col(c).alias(f"lk_{c}") for c in S.UTM_FIELDS],
                         F.col("channel_id").alias("lk_channel_id"))
    cond = None
    for c in S.UTM_FIELDS:
        eq = F.col(c) == F.col(f"lk_{c}")
        cond = eq if cond is None else cond & eq
    joined = df.join(written(ch, "utm-channels"), cond, "left")
    _, touch = _utm()
    return _project(joined.select("*", touch.alias("t")))


def classify_touches_compat(views: DataFrame, clicks: DataFrame, channels: DataFrame) -> DataFrame:
    """Touches with the tenant-blind, row-multiplying UTM lookup; other types as usual."""
    others = [S.LANDING, S.DIRECT, S.REFERRAL, S.SEARCH]
    return (view_touches(views, None, others)
            .unionByName(utm_touches_compat(views, channels))
            .unionByName(click_touches(clicks)))


def view_sources(views: DataFrame, channels: DataFrame) -> DataFrame:
    """Page views with ``source``: the highest-coded touch the view yields, or NULL.

    Computed in the same pass as the classification, so visit-level jobs can
    credit a view's traffic source without joining touches back by id.
    ``source`` holds the type code and the link key.
    """
    df = _utm_values_with_channel(views, channels)
    rules = [_VIEW_RULES[t]() for t in _VIEW_RULES]
    matches = F.filter(F.array(*[F.when(c, t) for c, t in rules]), lambda x: x.isNotNull())
    best = F.array_max(matches)
    source = F.when(best.isNotNull(), F.struct(
        best["conversion_rawdata_type_code"].alias("conversion_rawdata_type_code"),
        *[best[c].alias(c) for c in S.LINK_KEY]))
    return df.select(*views.columns, "process_date", "device_type_code", source.alias("source"))


# --- single steps, for use on their own ------------------------------------------------------------

def with_device(df: DataFrame, agent: str = "user_agent") -> DataFrame:
    """Add ``device_type_code`` from the user agent."""
    return df.withColumn("device_type_code", R.device_type(F.col(agent)))


def with_link_params(views: DataFrame) -> DataFrame:
    """Add the link key and ``token`` read from the query string of ``href`` ('' when missing)."""
    out = views
    for c, p in LINK_PARAMS:
        out = out.withColumn(c, url_param(F.col("href"), p))
    return out.withColumn("token", url_param(F.col("href"), TOKEN_PARAM))


def with_utm_params(views: DataFrame) -> DataFrame:
    """Add the five UTM values read from the referrer's query string ('' when missing)."""
    out = views
    for c in S.UTM_FIELDS:
        out = out.withColumn(c, url_param(F.col("referrer"), c))
    return out


def external_referrals(views: DataFrame) -> DataFrame:
    """Views whose referrer site (last two host labels) differs from the page's; NULL sites drop the row."""
    ref_site, href_site = url_site(F.col("referrer")), url_site(F.col("href"))
    return views.where(ref_site.isNotNull() & href_site.isNotNull() & (ref_site != href_site))


def with_media(views: DataFrame, search: bool = False) -> DataFrame:
    """Add ``media_id`` from the referrer: referral rules, or search rules with Google as default."""
    if search:
        media = R.first_match(F.col("referrer"), R.SEARCH_MEDIA, F.lit(R.SEARCH_MEDIA_DEFAULT))
    else:
        media = R.first_match(F.col("referrer"), R.REFERRAL_MEDIA, _empty())
    return views.withColumn("media_id", media)


def with_search_keyword(views: DataFrame) -> DataFrame:
    """Add ``keyword``: the decoded search term of a Naver or Daum referrer, else ''."""
    return views.withColumn("keyword", R.search_keyword(F.col("referrer")))


def exclude_search_portals(views: DataFrame) -> DataFrame:
    """Drop views whose referrer host is a search portal (contains 'search' and a portal name)."""
    return views.where(~R.is_search_portal_host(url_host(F.col("referrer"))))


def lookup_utm_channel(views: DataFrame, channels: DataFrame) -> DataFrame:
    """Add ``channel_id`` of the tenant's channel with the referrer's UTM values ('' when none)."""
    df = _with_utm_channel(with_utm_params(views), channels)
    return df.withColumn("channel_id", F.coalesce(F.col("lk_channel_id"), _empty())).drop("lk_channel_id")


def landing_touches(views: DataFrame) -> DataFrame:
    """CRT001 touches: landings from a tagged ad link."""
    return view_touches(views, None, [S.LANDING])


def direct_touches(views: DataFrame) -> DataFrame:
    """CRT002 touches: no referrer and no ad tag."""
    return view_touches(views, None, [S.DIRECT])


def referral_touches(views: DataFrame) -> DataFrame:
    """CRT003 touches: another site that is not a search portal."""
    return view_touches(views, None, [S.REFERRAL])


def utm_touches(views: DataFrame, channels: DataFrame) -> DataFrame:
    """CRT004 touches: referrer with UTM tags, resolved to the tenant's channel."""
    return view_touches(views, channels, [S.UTM])


def search_touches(views: DataFrame) -> DataFrame:
    """CRT005 touches: from a search portal, with the decoded keyword."""
    return view_touches(views, None, [S.SEARCH])
