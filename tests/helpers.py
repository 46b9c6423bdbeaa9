"""Builders of small input tables for tests."""

import datetime as dt

from pyspark.sql import types as T

VIEW_COLUMNS = ["id", "log_date_time", "iso_date", "p_cid", "catalog_id", "pixel_id",
                "referrer", "user_agent", "href"]
VIEW_SCHEMA = T.StructType([
    T.StructField(c, T.TimestampType() if c == "iso_date" else T.StringType()) for c in VIEW_COLUMNS
])
DEFAULT_HREF = "https://shop.example.com/p"
ISO = dt.datetime(2026, 3, 1, 0, 0, 0)


def views(spark, specs):
    """Page views from (id, href, referrer[, extra dict]) tuples."""
    data = []
    for spec in specs:
        vid, href, ref = spec[:3]
        extra = spec[3] if len(spec) > 3 else {}
        row = {"id": vid, "log_date_time": "2026-03-01 10:00:00", "iso_date": ISO, "p_cid": "v1",
               "catalog_id": "cat_0", "pixel_id": "px_0", "referrer": ref,
               "user_agent": "Mozilla (iPhone)", "href": href}
        row.update(extra)
        data.append(tuple(row[c] for c in VIEW_COLUMNS))
    return spark.createDataFrame(data, VIEW_SCHEMA)


def touches(spark, specs):
    """Touch rows from dicts; unspecified columns take report-friendly defaults."""
    from clicktrail.schemas import TOUCH_COLUMNS, TOUCH_SCHEMA
    base = {c: "" for c in TOUCH_COLUMNS}
    base.update({"process_date": "2026-03-01", "pixel_id": "px_0", "catalog_id": "cat_0",
                 "p_cid": "a", "device_type_code": "PMC002", "media_id": "m1",
                 "channel_id": "c1", "products_id": "p1", "campaign_id": "k1", "link_id": "lnk_1",
                 "log_date_time": "2026-03-01 10:00:00", "iso_date": ISO})
    data = []
    for i, spec in enumerate(specs):
        row = dict(base, ids=f"t{i}")
        row.update(spec)
        data.append(tuple(row[c] for c in TOUCH_COLUMNS))
    return spark.createDataFrame(data, TOUCH_SCHEMA)


def click(**kw):
    return dict({"conversion_rawdata_type_code": "CRT006"}, **kw)


def landing(**kw):
    return dict({"conversion_rawdata_type_code": "CRT001"}, **kw)


def sites(spark, pairs=(("web_0", "px_0"),)):
    return spark.createDataFrame([(w, p, "cat_0") for w, p in pairs], "web_id string, pixel_id string, catalog_id string")


def rows(df, *cols):
    """Sorted tuples of the given columns, for order-free comparison."""
    cols = cols or df.columns
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)
