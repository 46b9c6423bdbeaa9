"""Ad-link reports: arrivals, click-to-landing matches and the link reports.

Grouping keys are the period (date, and hour for the hourly report), the
pixel and the link key (media, channel, products, campaign, link ids).

* inflow: touches of every type except landings; ``click`` counts touches
  with a visitor, ``unique_click`` distinct visitors.
* landing: a click (CRT006) matches the landings (CRT001) with the same
  period, pixel, link key and token.  Landings are first counted per token,
  so the join is many-to-one and reloaded or token-less landings never fan
  out into pairs.
* report: inflow, left-joined to landing counts, attached to the active
  sites of the pixel.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktrail import schemas as S
from clicktrail.functions.time import wall_clock_hour

REPORT_COUNTS = ["click", "unique_click", "click_and_pageview", "unique_click_and_pageview"]
HOURLY_REPORT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("report_date", "report_hour", "web_id", *S.LINK_KEY)]
    + [T.StructField(c, T.IntegerType()) for c in ("impression", "reach")] + [T.StructField(c, T.LongType()) for c in REPORT_COUNTS])

# What the link reports read of a touch.
TOUCH_COLUMNS = ["process_date", "log_date_time", "conversion_rawdata_type_code", "pixel_id", *S.LINK_KEY,
                 "utm_content", "ids", "p_cid"]

# Binary logarithm of a full sketch's registers: a relative standard deviation below 1%.
SKETCH_BITS = 14


def _distinct(column: str, approx: bool) -> Column:
    """Distinct values of a column, exact or estimated.

    An estimate's sketch grows with the values of its group, so the many small
    groups of a report take few bytes each; it is never above the number of rows.
    """
    if not approx:
        return F.count_distinct(column)
    value = F.when(F.col(column).isNotNull(), F.xxhash64(column))
    return F.least(F.hll_sketch_estimate(F.hll_sketch_agg(value, SKETCH_BITS)), F.count(column))


def report_touches(touches: DataFrame, hourly: bool = False) -> DataFrame:
    """Touches ready for reporting: dated rows only, blank channels as ''."""
    ch = F.col("channel_id")
    out = (touches.where(F.col("process_date").isNotNull())
           .withColumn("channel_id", F.when(ch.isNull() | (F.trim(ch) == ""), F.lit("")).otherwise(ch))
           .withColumn("report_date", F.col("process_date")))
    if hourly:
        out = out.withColumn("report_hour", wall_clock_hour(F.col("log_date_time")))
    return out


def _period(hourly: bool):
    return ["report_date", "report_hour"] if hourly else ["report_date"]


def inflow_counts(touches: DataFrame, hourly: bool = False, approx: bool = False) -> DataFrame:
    """Arrivals per period, pixel and link key from every touch type but landings."""
    keys = [*_period(hourly), "pixel_id", *S.LINK_KEY]
    t = report_touches(touches, hourly).where(F.col("conversion_rawdata_type_code") != S.LANDING)
    return t.groupBy(*keys).agg(F.count("p_cid").alias("click"), _distinct("p_cid", approx).alias("unique_click"))


def _clicks_and_landings(touches: DataFrame, hourly: bool):
    t = report_touches(touches, hourly)
    matchable = F.col("pixel_id").isNotNull() & F.col("utm_content").isNotNull()
    keys = [*_period(hourly), "pixel_id", *S.LINK_KEY]
    clicks = (t.where((F.col("conversion_rawdata_type_code") == S.CLICK) & matchable)
              .select(*keys, F.col("utm_content").alias("token"),
                      F.col("ids").alias("click_ids"), F.col("p_cid").alias("click_p_cid")))
    landings = (t.where((F.col("conversion_rawdata_type_code") == S.LANDING) & matchable)
                .select(*keys, F.col("utm_content").alias("token"), F.col("ids").alias("landing_ids")))
    return clicks, landings


def match_click_landings(touches: DataFrame, hourly: bool = False) -> DataFrame:
    """Every (click, landing) pair sharing period, pixel, link key and token.

    NULL tokens never match; empty tokens match each other; visitors and
    time order are not compared, so a reloaded landing pairs twice.
    """
    clicks, landings = _clicks_and_landings(touches, hourly)
    keys = [*_period(hourly), "pixel_id", *S.LINK_KEY, "token"]
    return (clicks.join(landings, keys)
            .select(*_period(hourly), "click_ids", "landing_ids", "pixel_id", *S.LINK_KEY,
                    "token", "click_p_cid"))


def landing_counts(touches: DataFrame, hourly: bool = False, match_hour: bool | None = None,
                   approx: bool = False) -> DataFrame:
    """Pair counts per period, pixel and link key of the click.

    ``click_and_pageview`` counts pairs whose click has a visitor;
    ``unique_click_and_pageview`` counts distinct click visitors.
    ``match_hour=False`` with ``hourly=True`` pairs clicks with landings of
    any hour of the day but still groups by the click's hour.
    """
    if match_hour is None:
        match_hour = hourly
    clicks, _ = _clicks_and_landings(touches, hourly)
    _, landings = _clicks_and_landings(touches, hourly and match_hour)
    tok_keys = [*_period(hourly and match_hour), "pixel_id", *S.LINK_KEY, "token"]
    per_token = landings.groupBy(*tok_keys).agg(F.count(F.lit(1)).alias("landings"))
    pairs = clicks.join(per_token, tok_keys)
    return (pairs.groupBy(*_period(hourly), "pixel_id", *S.LINK_KEY)
            .agg(F.coalesce(F.sum(F.when(F.col("click_p_cid").isNotNull(), F.col("landings"))),
                            F.lit(0)).cast("bigint").alias("click_and_pageview"),
                 _distinct("click_p_cid", approx).alias("unique_click_and_pageview")))


def link_report(touches: DataFrame, sites: DataFrame, hourly: bool = False, compat: bool = False,
                approx: bool = False) -> DataFrame:
    """The link report per period, site and link key.

    ``sites`` is :func:`active_sites`'s output.  ``compat=True`` reproduces
    the historical join that ignores media (and, hourly, the hour) when
    attaching landing counts, which repeats rows.
    """
    period = _period(hourly)
    inflow = inflow_counts(touches, hourly, approx)
    landed = landing_counts(touches, hourly, match_hour=hourly and not compat, approx=approx)
    if compat:
        on = ["report_date", "pixel_id", "channel_id", "products_id", "campaign_id", "link_id"]
        landed = landed.select(*on, "click_and_pageview", "unique_click_and_pageview")
    else:
        on = [*period, "pixel_id", *S.LINK_KEY]
    joined = inflow.join(landed, on, "left")
    site = sites.select("pixel_id", "web_id")
    return (joined.join(site, "pixel_id")
            .select(*period, "web_id", *S.LINK_KEY,
                    F.lit(0).cast("int").alias("impression"), F.lit(0).cast("int").alias("reach"),
                    "click", "unique_click",
                    F.coalesce(F.col("click_and_pageview"), F.lit(0)).cast("bigint").alias("click_and_pageview"),
                    F.coalesce(F.col("unique_click_and_pageview"), F.lit(0)).cast("bigint")
                    .alias("unique_click_and_pageview")))


def touch_type_counts(touches: DataFrame) -> DataFrame:
    """Touches and distinct visitors per date and type (volume check)."""
    return (touches.groupBy("process_date", "conversion_rawdata_type_code")
            .agg(F.count(F.lit(1)).alias("touches"), F.count_distinct("p_cid").alias("visitors")))


def combine_link_metrics(inflow: DataFrame, landed: DataFrame, hourly: bool = False) -> DataFrame:
    """Inflow counts left-joined to landing counts on period, pixel and link key; missing counts are 0."""
    keys = [*_period(hourly), "pixel_id", *S.LINK_KEY]
    j = inflow.join(landed, keys, "left")
    return j.select(*keys, "click", "unique_click",
                    F.coalesce(F.col("click_and_pageview"), F.lit(0)).cast("bigint").alias("click_and_pageview"),
                    F.coalesce(F.col("unique_click_and_pageview"), F.lit(0)).cast("bigint")
                    .alias("unique_click_and_pageview"))


def attach_site(df: DataFrame, sites: DataFrame) -> DataFrame:
    """Rows paired with every active site of their pixel (none when the pixel has no active site)."""
    return df.join(sites.select("pixel_id", "web_id"), "pixel_id")


def link_report_daily(touches: DataFrame, sites: DataFrame) -> DataFrame:
    """The daily link report per site and link key."""
    return link_report(touches, sites)


def link_report_hourly(touches: DataFrame, sites: DataFrame) -> DataFrame:
    """The hourly link report; clicks pair with landings of the same hour."""
    return link_report(touches, sites, hourly=True)
