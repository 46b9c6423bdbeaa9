"""Last-click attribution of purchases and revenue reports.

Each purchase is credited to the visitor's latest non-direct touch at or
before it within a lookback window.  This is an as-of join done without
pairing purchases with touches: touches and purchases are ordered together
inside (visitor, hour) buckets, and the latest touch of earlier hours is
carried forward over one summary row per bucket.  Work per task is bounded
by a visitor's events in one hour, however active the visitor is.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail import schemas as S
from clicktrail.functions.text import amount
from clicktrail.functions.time import wall_clock_ts
from clicktrail.session import materialize

VISITOR = ["pixel_id", "p_cid"]
LOOKBACK_DAYS = 28

ATTRIBUTION_COLUMNS = ["purchase_id", "purchase_date", "pixel_id", "p_cid", "touch_ids",
                       "conversion_rawdata_type_code", *S.LINK_KEY, "revenue", "currency"]


def attribute_purchases(purchases: DataFrame, touches: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """One row per purchase with the credited touch (or direct) and its revenue.

    ``purchases``: purchase payload rows (``id``, ``pixel_id``, ``p_cid``,
    ``value``, ``currency``, ``log_date_time``), one per id.  ``touches``:
    classified touches.  Candidates are touches of any type but direct with
    the same visitor, at or before the purchase and at most ``days`` days
    earlier; the latest wins, ties to the highest type code, then greatest id.
    """
    touch = F.struct(
        F.col("event_ts").alias("ts"), F.col("conversion_rawdata_type_code").alias("type"),
        F.col("ids").alias("ids"), *[F.col(c) for c in S.LINK_KEY])
    t = (touches.where(F.col("conversion_rawdata_type_code") != S.DIRECT)
         .withColumn("event_ts", wall_clock_ts(F.col("log_date_time")))
         .where(F.col("pixel_id").isNotNull() & F.col("p_cid").isNotNull() & F.col("event_ts").isNotNull())
         .select(*VISITOR, "event_ts", F.lit(0).alias("_kind"), touch.alias("touch"),
                 F.lit(None).cast("string").alias("purchase_id"), F.lit(None).cast("string").alias("value"),
                 F.lit(None).cast("string").alias("currency")))
    p = (purchases.withColumn("event_ts", wall_clock_ts(F.col("log_date_time")))
         .where(F.col("pixel_id").isNotNull() & F.col("p_cid").isNotNull() & F.col("event_ts").isNotNull())
         .select(*VISITOR, "event_ts", F.lit(1).alias("_kind"), F.lit(None).cast(t.schema["touch"].dataType)
                 .alias("touch"), F.col("id").alias("purchase_id"), "value", "currency"))
    t = t.join(p.select(*VISITOR).distinct(), VISITOR, "left_semi")
    bucket = [*VISITOR, "_hb"]
    u = materialize(t.unionByName(p).withColumn("_hb", F.date_trunc("hour", F.col("event_ts"))))

    in_bucket = (Window.partitionBy(*bucket)
                 .orderBy("event_ts", "_kind", F.col("touch.type"), F.col("touch.ids"))
                 .rowsBetween(Window.unboundedPreceding, 0))
    u = u.withColumn("_same_hour", F.last("touch", ignorenulls=True).over(in_bucket))
    bought = u.where(F.col("_kind") == 1)

    across = Window.partitionBy(*VISITOR).orderBy("_hb").rowsBetween(Window.unboundedPreceding, -1)
    prior = (u.groupBy(*bucket).agg(F.max("touch").alias("_last"))
             .withColumn("_prior", F.last("_last", ignorenulls=True).over(across)).drop("_last"))
    j = bought.join(prior, bucket)
    cand = F.coalesce(F.col("_same_hour"), F.col("_prior"))
    in_window = cand["ts"] >= F.col("event_ts") - F.expr(f"INTERVAL {int(days) * 24} HOURS")
    j = j.withColumn("_c", F.when(cand.isNotNull() & in_window, cand))
    none = F.col("_c").isNull()
    return j.select(
        "purchase_id", F.date_format("event_ts", "yyyy-MM-dd").alias("purchase_date"), *VISITOR,
        F.col("_c.ids").alias("touch_ids"),
        F.when(none, F.lit(S.DIRECT)).otherwise(F.col("_c.type")).alias("conversion_rawdata_type_code"),
        *[F.when(none, F.lit(S.DIRECT_CHANNEL if c == "channel_id" else "")).otherwise(F.col(f"_c.{c}")).alias(c)
          for c in S.LINK_KEY],
        amount(F.col("value")).alias("revenue"), "currency")


def conversion_paths(purchases: DataFrame, touches: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Orders and revenue per pixel, path of channels and currency.

    A purchase's path lists the channels of all touches that
    :func:`attribute_purchases` considers for it, from the earliest to the
    latest, joined by '>'; neighbouring equal channels are one step, a touch
    without a channel is an empty one. Purchases without touches are direct.

    Touches shrink to runs of one channel inside (visitor, hour) buckets, and
    runs to one list a visitor and day. A purchase meets at most ``days`` + 1 of
    those lists, however many touches its visitor has.
    """
    known = F.col("pixel_id").isNotNull() & F.col("p_cid").isNotNull() & F.col("event_ts").isNotNull()
    event_ts = wall_clock_ts(F.col("log_date_time")).alias("event_ts")
    orders = purchases.select("id", *VISITOR, event_ts, amount(F.col("value")).alias("revenue"), "currency").where(known)
    t = (touches.where(F.col("conversion_rawdata_type_code") != S.DIRECT)
         .select(*VISITOR, event_ts, F.col("conversion_rawdata_type_code").alias("type"), "ids", F.coalesce("channel_id", F.lit("")).alias("channel"))
         .where(known).join(orders.select(*VISITOR).distinct(), VISITOR, "left_semi").withColumn("hour", F.date_trunc("hour", "event_ts")))
    in_hour = Window.partitionBy(*VISITOR, "hour").orderBy("event_ts", "type", "ids")
    before = F.lag("channel").over(in_hour)
    t = t.withColumn("new", F.when(before.isNull() | (before != F.col("channel")), 1).otherwise(0)).withColumn("run", F.sum("new").over(in_hour))
    runs = t.groupBy(*VISITOR, "hour", "run").agg(F.min("event_ts").alias("first"), F.max("event_ts").alias("last"), F.min("channel").alias("channel"))
    daily = runs.groupBy(*VISITOR, F.to_date("hour").alias("day")).agg(F.sort_array(F.collect_list(F.struct("hour", "run", "first", "last", "channel"))).alias("runs"))

    earliest = F.col("event_ts") - F.expr(f"INTERVAL {int(days) * 24} HOURS")
    window = orders.select("id", *VISITOR, "event_ts", earliest.alias("earliest"), F.explode(F.sequence(F.to_date(earliest), F.to_date("event_ts"))).alias("day"))
    near = F.filter("runs", lambda r: (r["last"] >= F.col("earliest")) & (r["first"] <= F.col("event_ts")))
    pieces = window.join(daily, [*VISITOR, "day"]).select("id", "day", F.transform(near, lambda r: r["channel"]).alias("channels"))
    paths = pieces.groupBy("id").agg(F.flatten(F.sort_array(F.collect_list(F.struct("day", "channels")))["channels"]).alias("all"))
    steps = F.filter("all", lambda c, i: (i == 0) | (c != F.get("all", i - 1)))
    paths = paths.select("id", steps.alias("path")).where(F.size("path") > 0)
    path = F.coalesce("path", F.array(F.lit(S.DIRECT_CHANNEL)))
    return (orders.join(paths, "id", "left").select("pixel_id", F.array_join(path, ">").alias("path"), "currency", F.size(path).alias("steps"), "revenue")
            .groupBy("pixel_id", "path", "currency", "steps")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("revenue").cast(S.MONEY).alias("revenue")))


def last_click_report(attributed: DataFrame) -> DataFrame:
    """Orders and revenue per purchase date, pixel, link key and currency."""
    return attributed.groupBy("purchase_date", "pixel_id", *S.LINK_KEY, "currency").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("revenue").cast(S.MONEY).alias("revenue"))


def top_revenue_channels(attributed: DataFrame, k: int = 10) -> DataFrame:
    """Per pixel and currency, the ``k`` channels with the most attributed revenue.

    Ranks are dense over revenue descending (ties share a rank); the window
    holds one row per channel of a pixel, bounded by its registered channels.
    """
    g = attributed.groupBy("pixel_id", "currency", "channel_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("revenue").cast(S.MONEY).alias("revenue"),
        F.count_distinct("p_cid").alias("buyers"))
    w = Window.partitionBy("pixel_id", "currency").orderBy(F.col("revenue").desc())
    return g.withColumn("revenue_rank", F.dense_rank().over(w).cast("int")).where(F.col("revenue_rank") <= k)


def ecomm_report_web(attributed: DataFrame, sites: DataFrame) -> DataFrame:
    """Per purchase date, site and currency: orders, buyers and revenue, in total and ad-attributed.

    A pixel with two active sites reports under both; pixels without an
    active site are left out.
    """
    attributed_order = F.col("conversion_rawdata_type_code") != S.DIRECT
    g = attributed.groupBy("purchase_date", "pixel_id", "currency").agg(
        F.count(F.lit(1)).alias("orders"), F.count_distinct("p_cid").alias("buyers"),
        F.sum("revenue").cast(S.MONEY).alias("revenue"),
        F.count(F.when(attributed_order, 1)).alias("attributed_orders"),
        F.coalesce(F.sum(F.when(attributed_order, F.col("revenue"))), F.lit(0)).cast(S.MONEY)
        .alias("attributed_revenue"))
    site = sites.select("pixel_id", "web_id")
    return g.join(site, "pixel_id").select("purchase_date", "web_id", "pixel_id", "currency", "orders",
                                           "buyers", "revenue", "attributed_orders", "attributed_revenue")
