"""Column names and codes shared by the jobs."""

from pyspark.sql import types as T

# Traffic-source type codes carried in conversion_rawdata_type_code.
LANDING = "CRT001"   # page view landing from a tagged ad link
DIRECT = "CRT002"    # no referrer, no tag
REFERRAL = "CRT003"  # another site that is not a search portal
UTM = "CRT004"       # referrer carries utm tags
SEARCH = "CRT005"    # search portal
CLICK = "CRT006"     # ad-link click logged by the redirect server

# Device codes.
MOBILE = "PMC001"
OTHER_DEVICE = "PMC002"

DIRECT_CHANNEL = "chn_direct"
REFERRAL_CHANNEL = "chn_referral"
SEARCH_CHANNEL = "chn_search"

LINK_KEY = ["media_id", "channel_id", "products_id", "campaign_id", "link_id"]
UTM_FIELDS = ["utm_medium", "utm_source", "utm_campaign", "utm_term", "utm_content"]

TOUCH_COLUMNS = [
    "process_date", "pixel_id", "catalog_id", "p_cid",
    "conversion_rawdata_type_code", "device_type_code",
    *LINK_KEY, *UTM_FIELDS,
    "ids", "href", "referrer", "log_date_time", "iso_date",
]

TOUCH_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in TOUCH_COLUMNS[:-1]]
    + [T.StructField("iso_date", T.TimestampType())]
)

PAGE_VIEW_FIELDS = ["p_ec", "p_cid", "catalog_id", "pixel_id", "referrer",
                    "user_agent", "platform", "href"]
PRODUCT_FIELDS = PAGE_VIEW_FIELDS + ["content_ids", "content_name", "content_category",
                                     "content_type", "value", "currency"]
PURCHASE_FIELDS = PRODUCT_FIELDS + ["products_price"]
CATALOG_FIELDS = ["p_ec", "p_cid", "catalog_id", "pixel_id", "availability", "description",
                  "image_link", "link", "product_type", "content_ids", "content_name",
                  "content_category", "brand", "content_type", "value", "currency"]


def _struct(fields):
    return T.StructType([T.StructField(f, T.StringType()) for f in fields])


PIXEL_EVENT_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("source_type_code", T.StringType()),
    T.StructField("event_code", T.StringType()),
    T.StructField("log_date_time", T.StringType()),
    T.StructField("iso_date", T.TimestampType()),
    T.StructField("page_view", _struct(PAGE_VIEW_FIELDS)),
    T.StructField("view_content", _struct(PRODUCT_FIELDS)),
    T.StructField("add_to_cart", _struct(PRODUCT_FIELDS)),
    T.StructField("purchased", _struct(PURCHASE_FIELDS)),
    T.StructField("catalog", _struct(CATALOG_FIELDS)),
])

AD_CLICK_COLUMNS = [
    "id", "web_id", "media_id", "channel_id", "products_id", "campaign_id", "link_id",
    "p_cid", "uu_id", "user_agent", "http_remote_address", "adset", "ad", "period",
    "pixel_id", "catalog_id", "landing_url", "referrer", "is_retargeting",
    "log_date_time", "iso_date_time", "region_sid",
]

AD_CLICK_SCHEMA = T.StructType([
    T.StructField(c, T.TimestampType() if c == "iso_date_time" else T.StringType())
    for c in AD_CLICK_COLUMNS
])

# Payload struct of each product event kind, in funnel order.
PRODUCT_KINDS = {
    "view_content": "VIEW_CONTENT",
    "add_to_cart": "ADD_TO_CART",
    "purchased": "PURCHASED",
}

MONEY = T.DecimalType(18, 2)


def _text_table(*columns):
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


# Stored schemas of the dimension tables; every column is text.
DIMENSION_SCHEMAS = {
    "dim_pixel": _text_table("pixel_id", "catalog_id", "pixel_name", "use_yn", "del_yn"),
    "dim_web": _text_table("web_id", "pixel_id", "catalog_id", "web_name", "web_url", "use_yn", "del_yn"),
    "dim_user_web": _text_table("user_id", "web_id", "use_yn", "del_yn"),
    "dim_channel": _text_table("channel_id", "regist_id", "channel_name", "save_type_code", "utm_medium",
                               "utm_source", "utm_term", "utm_content", "use_yn", "del_yn"),
    "dim_channel_utm": _text_table("channel_id", "utm_campaign", "use_yn", "del_yn"),
    "dim_media": _text_table("media_id", "media_name", "use_yn", "del_yn"),
    "dim_campaign": _text_table("campaign_id", "campaign_name", "use_yn", "del_yn"),
    "dim_region_mobile_ip": _text_table("ip_band", "company", "network_type", "use_yn", "del_yn"),
}

TABLE_SCHEMAS = {"pixel_events": PIXEL_EVENT_SCHEMA, "ad_clicks": AD_CLICK_SCHEMA, **DIMENSION_SCHEMAS}
