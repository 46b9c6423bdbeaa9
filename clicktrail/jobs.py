"""Table-level jobs: each takes a session and the folder holding the tables.

Every function here reads the raw tables under ``root`` (Parquet, one file
or folder per table: ``pixel_events``, ``ad_clicks`` and the ``dim_*``
dimensions), runs one job over all of it and returns the result DataFrame
without collecting it.  They are the entry points a scheduler or notebook
calls; the DataFrame-level building blocks live in ``clicktrail.operators``.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.functions.time import wall_clock_ts
from clicktrail.operators import attribution as A
from clicktrail.operators import commerce as C
from clicktrail.operators import dimensions as D
from clicktrail.operators import links as L
from clicktrail.operators import prepare as P
from clicktrail.operators import regions as G
from clicktrail.operators import touches as TO
from clicktrail.operators import traffic_reports as TR
from clicktrail.operators import visitors as V
from clicktrail.session import materialize
from clicktrail.sources import tables as TB

# Salt used by the pseudonymization job unless the caller passes one.
DEFAULT_SALT = "clicktrail"


class Tables:
    """Lazy readers for the tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def __getattr__(self, name: str) -> DataFrame:
        return TB.read_table(self.spark, self.root, name)

    def views(self) -> DataFrame:
        return TB.page_views(self.pixel_events)

    def clicks(self) -> DataFrame:
        return TB.clicks(self.ad_clicks)

    def channels(self) -> DataFrame:
        return D.channel_dimension(self.dim_web, self.dim_user_web, self.dim_channel, self.dim_channel_utm)

    def sites(self) -> DataFrame:
        return D.active_sites(self.dim_web)

    def bands(self) -> DataFrame:
        return D.active_bands(self.dim_region_mobile_ip)

    def touches(self) -> DataFrame:
        return TO.classify_touches(self.views(), self.clicks(), self.channels())

    def stored_touches(self) -> DataFrame:
        """What link reports read of the touches, classified once and kept in the shared
        folder (as reports read the stored touch table in production)."""
        return materialize(self.touches().select(*L.TOUCH_COLUMNS))

    def products(self) -> DataFrame:
        return TB.product_events(self.pixel_events)

    def purchases(self) -> DataFrame:
        return TB.product_events(self.pixel_events, kinds=["purchased"],
                                 fields=["p_cid", "pixel_id", "content_ids", "value", "currency",
                                         "products_price"])

    def session_facts(self) -> DataFrame:
        views = TO.view_sources(self.views(), self.channels())
        return V.session_facts(V.visit_events(views, self.products()))

    def activity(self, hourly: bool = False) -> DataFrame:
        return V.user_activity(self.session_facts(), hourly)

    def attributed(self) -> DataFrame:
        return A.attribute_purchases(self.purchases(), self.touches())


# --- dimensions -------------------------------------------------------------

def active_sites(spark: SparkSession, root: str) -> DataFrame:
    """Sites reports are attributed to: active, with a usable pixel id."""
    return Tables(spark, root).sites()


def channel_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Active sites with the saved UTM channels and campaigns of their owners."""
    return Tables(spark, root).channels()


# --- classification ---------------------------------------------------------

def classify_touches(spark: SparkSession, root: str) -> DataFrame:
    """Every page view and ad click labelled with its traffic-source types."""
    return Tables(spark, root).touches()


def classify_touches_compat(spark: SparkSession, root: str) -> DataFrame:
    """Touches with the historical tenant-blind UTM lookup that repeats rows."""
    t = Tables(spark, root)
    return TO.classify_touches_compat(t.views(), t.clicks(), t.channels())


def _view_type(spark, root, code, channels=False):
    t = Tables(spark, root)
    return TO.view_touches(t.views(), t.channels() if channels else None, [code])


def landing_touches(spark: SparkSession, root: str) -> DataFrame:
    """Page views landing from a tagged ad link (CRT001)."""
    return _view_type(spark, root, "CRT001")


def direct_touches(spark: SparkSession, root: str) -> DataFrame:
    """Page views with no referrer and no ad tag (CRT002)."""
    return _view_type(spark, root, "CRT002")


def referral_touches(spark: SparkSession, root: str) -> DataFrame:
    """Page views referred by another site that is not a search portal (CRT003)."""
    return _view_type(spark, root, "CRT003")


def utm_touches(spark: SparkSession, root: str) -> DataFrame:
    """Page views whose referrer carries UTM tags, resolved to the tenant's channel (CRT004)."""
    return _view_type(spark, root, "CRT004", channels=True)


def search_touches(spark: SparkSession, root: str) -> DataFrame:
    """Page views from a search portal with the decoded keyword (CRT005)."""
    return _view_type(spark, root, "CRT005")


def click_touches(spark: SparkSession, root: str) -> DataFrame:
    """Every ad-link click as a touch (CRT006)."""
    return TO.click_touches(Tables(spark, root).clicks())


def touch_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Touches and distinct visitors per date and traffic type."""
    return L.touch_type_counts(Tables(spark, root).touches())


# --- link reports -------------------------------------------------------------

def match_click_landings(spark: SparkSession, root: str) -> DataFrame:
    """Every click paired with the landings that carry its token on the same day, pixel and link."""
    return L.match_click_landings(Tables(spark, root).stored_touches())


def inflow_counts(spark: SparkSession, root: str) -> DataFrame:
    """Daily arrivals and distinct visitors per pixel and link key."""
    return L.inflow_counts(Tables(spark, root).touches())


def landing_counts(spark: SparkSession, root: str) -> DataFrame:
    """Daily click-to-landing pair counts per pixel and link key."""
    return L.landing_counts(Tables(spark, root).stored_touches())


def link_report_daily(spark: SparkSession, root: str) -> DataFrame:
    """The daily ad-link report per site and link key."""
    t = Tables(spark, root)
    return L.link_report(t.stored_touches(), t.sites())


def link_report_hourly(spark: SparkSession, root: str) -> DataFrame:
    """The hourly ad-link report; clicks pair with landings of the same hour."""
    t = Tables(spark, root)
    return L.link_report(t.stored_touches(), t.sites(), hourly=True)


def link_report_daily_compat(spark: SparkSession, root: str) -> DataFrame:
    """The daily link report with the historical join that ignores media."""
    t = Tables(spark, root)
    return L.link_report(t.stored_touches(), t.sites(), compat=True)


def link_report_hourly_compat(spark: SparkSession, root: str) -> DataFrame:
    """The hourly link report with the historical media- and hour-blind join."""
    t = Tables(spark, root)
    return L.link_report(t.stored_touches(), t.sites(), hourly=True, compat=True)


def link_report_daily_approx(spark: SparkSession, root: str) -> DataFrame:
    """The daily link report with HyperLogLog estimates of the distinct counts."""
    t = Tables(spark, root)
    return L.link_report(t.stored_touches(), t.sites(), approx=True)


# --- region reports -------------------------------------------------------------

def lookup_carrier(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct click with the carrier band its address falls in, if any."""
    t = Tables(spark, root)
    return G.lookup_carrier(t.clicks().select("id", "http_remote_address"), t.bands())


def exclude_carriers(spark: SparkSession, root: str) -> DataFrame:
    """Distinct clicks from fixed-line addresses (in no carrier band)."""
    t = Tables(spark, root)
    return G.exclude_carriers(t.clicks(), t.bands())


def region_report(spark: SparkSession, root: str) -> DataFrame:
    """Hourly clicks and visitors per site, link key and region; carriers as regions."""
    t = Tables(spark, root)
    return G.region_report(t.clicks(), t.bands())


def region_report_compat(spark: SparkSession, root: str) -> DataFrame:
    """The historical region report, counting a click once per matching band."""
    t = Tables(spark, root)
    return G.region_report_compat(t.clicks(), t.bands())


def region_report_fixed_line(spark: SparkSession, root: str) -> DataFrame:
    """The hourly region report over fixed-line clicks only."""
    t = Tables(spark, root)
    return G.region_report_fixed_line(t.clicks(), t.bands())


# --- visitors -----------------------------------------------------------------

def sessions(spark: SparkSession, root: str) -> DataFrame:
    """Visits split by 30 minutes of inactivity, with counts, duration, device and source."""
    return V.sessions(Tables(spark, root).session_facts())


def user_activity_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily per-visitor activity by device and traffic source."""
    return Tables(spark, root).activity()


def user_activity_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Hourly per-visitor activity by device and traffic source."""
    return Tables(spark, root).activity(hourly=True)


def user_totals(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime funnel counts, revenue and first and last dates per visitor."""
    return V.user_totals(Tables(spark, root).activity())


def new_users(spark: SparkSession, root: str) -> DataFrame:
    """Activity of visitors on the first day they were seen."""
    return V.new_users(Tables(spark, root).activity())


def user_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily visitors and activity per pixel and device."""
    return V.user_report(Tables(spark, root).activity())


def user_channel_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily visitors and activity per pixel and traffic-source link key."""
    return V.user_channel_report(Tables(spark, root).activity())


def new_user_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily new visitors and first-day activity per pixel and device."""
    return V.user_report(V.new_users(Tables(spark, root).activity()))


def new_user_channel_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily new visitors and first-day activity per pixel and link key."""
    return V.user_channel_report(V.new_users(Tables(spark, root).activity()))


def duration_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily distribution of visit lengths per pixel."""
    return V.duration_report(Tables(spark, root).session_facts())


def retention_report(spark: SparkSession, root: str) -> DataFrame:
    """Returning visitors 0 to 28 days after their first-seen day."""
    return V.retention_report(Tables(spark, root).activity())


# --- products -------------------------------------------------------------------

def product_feed(spark: SparkSession, root: str, end_day: str | None = None, n: int = 28) -> DataFrame:
    """Latest catalog record per product over the trailing days (default: 28 up to the last date)."""
    catalog = C.catalog_records(Tables(spark, root).pixel_events)
    end_day = end_day or C.last_date(C.feed_rows(catalog))
    return C.product_feed(catalog, end_day, n)


def purchase_items(spark: SparkSession, root: str) -> DataFrame:
    """One row per product line of every purchase, with its positional price."""
    return C.purchase_items(Tables(spark, root).purchases())


def product_ranking(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Daily top products per pixel by views, cart adds and purchases."""
    return C.product_ranking(Tables(spark, root).products(), k)


def product_audience(spark: SparkSession, root: str, end_day: str | None = None, n: int = 28) -> DataFrame:
    """Per visitor and product: funnel counts over trailing days and latest details."""
    t = Tables(spark, root)
    products = t.products()
    end_day = end_day or C.last_date(C.audience_lines(TB.product_events(t.pixel_events, dedup=False)))
    return C.product_audience(products, end_day, n)


def abandoned_carts(spark: SparkSession, root: str, end_day: str | None = None, n: int = 28) -> DataFrame:
    """Products left in visitors' carts over the trailing days, with what an ad for them needs."""
    t = Tables(spark, root)
    end_day = end_day or C.last_date(C.audience_lines(TB.product_events(t.pixel_events, dedup=False)))
    return C.abandoned_carts(t.products(), C.product_feed(C.catalog_records(t.pixel_events), end_day, n), end_day, n)


def product_recommendations(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """For each product, the products that its buyers most often buy too."""
    return C.product_recommendations(Tables(spark, root).purchases(), k)


def category_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily product activity per pixel and category levels."""
    return C.category_report(Tables(spark, root).products())


def event_amount_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily money of product views, cart adds and purchases per pixel and currency."""
    return C.event_amount_report(Tables(spark, root).products())


def user_purchase_history(spark: SparkSession, root: str) -> DataFrame:
    """Per-visitor order history per pixel and currency."""
    return C.user_purchase_history(Tables(spark, root).purchases())


def days_since_last_order(spark: SparkSession, root: str, as_of_day: str | None = None) -> DataFrame:
    """Days from each buyer's last order to ``as_of_day`` (default: the last purchase date)."""
    purchases = Tables(spark, root).purchases()
    as_of_day = as_of_day or C.last_date(purchases.withColumn("event_ts", wall_clock_ts(F.col("log_date_time"))))
    return C.days_since_last_order(purchases, as_of_day)


# --- attribution ------------------------------------------------------------------

def attribute_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Each purchase credited to the last non-direct touch within 28 days, else direct."""
    return Tables(spark, root).attributed()


def last_click_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily orders and revenue per pixel, link key and currency under last-click attribution."""
    return A.last_click_report(Tables(spark, root).attributed())


def conversion_paths(spark: SparkSession, root: str) -> DataFrame:
    """Which sequences of channels lead to purchases, with their orders and revenue."""
    t = Tables(spark, root)
    return A.conversion_paths(t.purchases(), t.touches())


def top_revenue_channels(spark: SparkSession, root: str) -> DataFrame:
    """The ten channels with the most attributed revenue per pixel and currency."""
    return A.top_revenue_channels(Tables(spark, root).attributed())


def ecomm_report_web(spark: SparkSession, root: str) -> DataFrame:
    """Per-site daily orders, buyers and revenue, in total and ad-attributed."""
    t = Tables(spark, root)
    return A.ecomm_report_web(t.attributed(), t.sites())


# --- traffic reports ----------------------------------------------------------------

def keyword_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily search keywords per pixel and portal."""
    return TR.keyword_report(Tables(spark, root).touches())


def referrer_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily referring hosts and paths per pixel and medium."""
    return TR.referrer_report(Tables(spark, root).touches())


def discover_codes(spark: SparkSession, root: str) -> DataFrame:
    """Media, channel and campaign codes in traffic but missing from the dimensions."""
    t = Tables(spark, root)
    return TR.discover_codes(t.touches(), t.dim_media, t.dim_channel, t.dim_campaign)


def utm_campaign_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily UTM arrivals per pixel and UTM source, medium and campaign, with the resolved channel."""
    return TR.utm_campaign_report(Tables(spark, root).touches())


def funnel_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily distinct visitors per pixel at each funnel stage (page, product view, cart, purchase)."""
    return V.funnel_report(Tables(spark, root).activity())


def recent_inflow(spark: SparkSession, root: str, end: str | None = None, minutes: int = 5) -> DataFrame:
    """Arrivals per pixel and channel in the last ``minutes`` before ``end``.

    ``end`` defaults to the minute after the latest touch, so the window
    covers the newest data.
    """
    t = Tables(spark, root)
    touches = t.touches()
    if end is None:
        # Repeats don't change the latest time, so they needn't be removed first.
        repeated = TO.classify_touches(TB.page_views(t.pixel_events, dedup=False), TB.clicks(t.ad_clicks, dedup=False), t.channels())
        latest = repeated.agg(F.max(wall_clock_ts(F.col("log_date_time"))).alias("m")).first()["m"]
        if latest is None:
            end = "1970-01-01 00:00"
        else:
            end = (latest.replace(second=0, microsecond=0) + datetime.timedelta(minutes=1)
                   ).strftime("%Y-%m-%d %H:%M")
    return TR.recent_inflow(touches, end, minutes)


# --- preparation ----------------------------------------------------------------------

def pseudonymize_ids(spark: SparkSession, root: str, salt: str = DEFAULT_SALT) -> DataFrame:
    """The click log with visitor ids replaced by salted SHA-512 digests (every row kept)."""
    return P.pseudonymize(Tables(spark, root).ad_clicks, ["p_cid"], salt)


def clean_text(spark: SparkSession, root: str) -> DataFrame:
    """Product names of product views cleaned, with an e-mail flag."""
    views = TB.product_events(Tables(spark, root).pixel_events, kinds=["view_content"], fields=["content_name"],
                              base=("id",))
    return P.clean_text(views)


def coerce_measures(spark: SparkSession, root: str) -> DataFrame:
    """Text prices of product events as decimals (0 when unreadable)."""
    return P.coerce_measures(TB.product_events(Tables(spark, root).pixel_events, fields=["value"],
                                               base=("id", "event_code")))


def with_calendar(spark: SparkSession, root: str, shift_days: int = 0, shift_hours: int = 0) -> DataFrame:
    """Pixel events with shifted time, yyyyMMdd, weekday and Sunday-based week of year."""
    events = TB.once_per_id(Tables(spark, root).pixel_events.select("id", "log_date_time"))
    return P.with_calendar(events, shift_days, shift_hours)
