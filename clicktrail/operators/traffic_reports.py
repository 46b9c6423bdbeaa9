"""Reports over classified touches: keywords, referrers, unknown codes, recent inflow."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail import schemas as S
from clicktrail.functions.time import wall_clock_ts
from clicktrail.functions.url import url_host, url_path


def keyword_report(touches: DataFrame) -> DataFrame:
    """Search touches and distinct visitors per date, pixel, portal and keyword."""
    t = touches.where((F.col("conversion_rawdata_type_code") == S.SEARCH) & F.col("process_date").isNotNull()
                      & (F.col("utm_term") != ""))
    return t.groupBy("process_date", "pixel_id", "media_id", F.col("utm_term").alias("keyword")).agg(
        F.count(F.lit(1)).alias("touches"), F.count_distinct("p_cid").alias("visitors"))


def referrer_report(touches: DataFrame) -> DataFrame:
    """Referral touches and distinct visitors per date, pixel, medium, referrer host and path."""
    t = touches.where((F.col("conversion_rawdata_type_code") == S.REFERRAL) & F.col("process_date").isNotNull())
    t = t.select("*", url_host(F.col("referrer")).alias("referrer_host"),
                 F.coalesce(url_path(F.col("referrer")), F.lit("")).alias("referrer_path"))
    return t.groupBy("process_date", "pixel_id", "media_id", "referrer_host", "referrer_path").agg(
        F.count(F.lit(1)).alias("touches"), F.count_distinct("p_cid").alias("visitors"))


CODE_KINDS = [("media", "media_id"), ("channel", "channel_id"), ("campaign", "campaign_id")]


def discover_codes(touches: DataFrame, media: DataFrame, channel: DataFrame, campaign: DataFrame) -> DataFrame:
    """Media, channel and campaign codes used in touches but absent from the dimensions.

    Codes are counted first (one row per kind and code), so only that small
    table meets the dimensions.  Dimension rows count whatever their flags.
    """
    t = touches.where(F.col("process_date").isNotNull())
    pairs = F.array(*[F.struct(F.lit(k).alias("kind"), F.col(c).alias("code")) for k, c in CODE_KINDS])
    used = (t.select("process_date", F.inline(pairs))
            .where(F.col("code").isNotNull() & (F.col("code") != ""))
            .groupBy("kind", "code").agg(F.min("process_date").alias("first_seen_date"),
                                         F.count(F.lit(1)).alias("touches")))
    known = (media.select(F.lit("media").alias("kind"), F.col("media_id").alias("code"))
             .unionByName(channel.select(F.lit("channel").alias("kind"), F.col("channel_id").alias("code")))
             .unionByName(campaign.select(F.lit("campaign").alias("kind"), F.col("campaign_id").alias("code")))
             .where(F.col("code").isNotNull()).distinct())
    return used.join(known, ["kind", "code"], "left_anti")


def recent_inflow(touches: DataFrame, end: str, minutes: int = 5) -> DataFrame:
    """Arrivals per pixel and channel with event time in ``[end - minutes, end)``.

    ``end`` is a wall-clock minute ``yyyy-MM-dd HH:mm``; the range may cross
    midnight.  Landings are excluded as in the link reports.
    """
    end_ts = F.lit(end).try_cast("timestamp_ntz")
    start_ts = F.timestamp_add("MINUTE", F.lit(-int(minutes)), end_ts)
    ts = wall_clock_ts(F.col("log_date_time"))
    ch = F.col("channel_id")
    t = (touches.where(F.col("conversion_rawdata_type_code") != S.LANDING)
         .where((ts >= start_ts) & (ts < end_ts))
         .withColumn("channel_id", F.when(ch.isNull() | (F.trim(ch) == ""), F.lit("")).otherwise(ch)))
    return t.groupBy("pixel_id", "channel_id").agg(
        F.count("p_cid").alias("click"), F.count_distinct("p_cid").alias("unique_click")).select(
        start_ts.alias("window_start"), end_ts.alias("window_end"), "pixel_id", "channel_id", "click",
        "unique_click")


def utm_campaign_report(touches: DataFrame) -> DataFrame:
    """Daily UTM arrivals per pixel, UTM source, medium and campaign, and the channel they resolved to.

    A channel of '' marks UTM values no registered channel of the tenant
    matches, which is where tagging mistakes show up.
    """
    t = touches.where((F.col("conversion_rawdata_type_code") == S.UTM) & F.col("process_date").isNotNull())
    return t.groupBy("process_date", "pixel_id", "utm_source", "utm_medium", "utm_campaign", "channel_id").agg(
        F.count(F.lit(1)).alias("touches"), F.count_distinct("p_cid").alias("visitors"))
