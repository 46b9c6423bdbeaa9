"""Product feed, purchase lines, product rankings and audiences.

Latest-record lookups (feed, audience details) use ``max`` over a struct
whose first fields are the ordering key, which Spark aggregates partially
on the map side, so a popular product or heavy visitor never gathers its
rows in one task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail import schemas as S
from clicktrail.functions.text import amount, price_or_null
from clicktrail.functions.time import wall_clock_ts
from clicktrail.sources.tables import once_per_id

# Trailing windows, in days, the feed and audience jobs accept.
TRAILING_DAYS = (1, 3, 7, 14, 28)

FEED_FIELDS = ["availability", "description", "image_link", "link", "product_type", "content_name",
               "content_category", "brand", "content_type", "value", "currency"]
KIND_COUNTS = [("view_content", "view_content"), ("add_to_cart", "add_to_cart"), ("purchased", "purchased")]


def _check_days(n: int) -> int:
    if n not in TRAILING_DAYS:
        raise ValueError(f"trailing window must be one of {TRAILING_DAYS}, got {n}")
    return n


def in_trailing_days(date_col, end_day: str, n: int):
    """``date_col`` within the ``n`` days ending on ``end_day`` (inclusive)."""
    end = F.to_date(F.lit(end_day))
    return F.to_date(date_col).between(F.date_sub(end, _check_days(n) - 1), end)


def catalog_records(events: DataFrame) -> DataFrame:
    """Catalog payloads, one row per id, with ``event_ts``."""
    c = events.where(F.col("catalog").isNotNull()).select(
        "id", "log_date_time", *[F.col(f"catalog.{f}").alias(f) for f in
                                 ["catalog_id", "pixel_id", "content_ids", *FEED_FIELDS]])
    return once_per_id(c).withColumn("event_ts", wall_clock_ts(F.col("log_date_time")))


def last_date(df: DataFrame, ts_col: str = "event_ts") -> str | None:
    """The latest ``yyyy-MM-dd`` present (one scalar aggregate)."""
    return df.agg(F.date_format(F.max(ts_col), "yyyy-MM-dd").alias("d")).first()["d"]


def feed_rows(catalog: DataFrame) -> DataFrame:
    """Catalog records usable for the feed: catalog, product and a parseable time."""
    return catalog.where(F.col("catalog_id").isNotNull() & F.col("content_ids").isNotNull()
                         & F.col("event_ts").isNotNull())


def product_feed(catalog: DataFrame, end_day: str, n: int = 28) -> DataFrame:
    """Latest record per catalog and product (``content_ids`` text) in the trailing window."""
    c = feed_rows(catalog).where(in_trailing_days(F.col("event_ts"), end_day, n))
    latest = F.max(F.struct("event_ts", "id", "pixel_id", "log_date_time", *FEED_FIELDS)).alias("r")
    g = c.groupBy("catalog_id", F.col("content_ids").alias("content_id")).agg(latest)
    return g.select("catalog_id", "content_id", F.col("r.pixel_id").alias("pixel_id"),
                    F.col("r.log_date_time").alias("log_date_time"),
                    F.date_format("r.event_ts", "HH").alias("hour"),
                    *[F.col(f"r.{f}").alias(f) for f in FEED_FIELDS])


def purchase_items(purchases: DataFrame) -> DataFrame:
    """One row per product line of each purchase, priced from the same position."""
    p = purchases.where(F.col("content_ids").isNotNull())
    lines = p.select("id", "pixel_id", "p_cid", "currency", "log_date_time",
                     F.split("products_price", ",").alias("_prices"),
                     F.posexplode(F.split("content_ids", ",")).alias("_pos", "_cid"))
    price_text = F.trim(F.try_element_at(F.col("_prices"), F.col("_pos") + 1))
    return lines.select("id", (F.col("_pos") + 1).cast("int").alias("position"), "pixel_id", "p_cid",
                        F.trim(F.col("_cid")).alias("content_id"), price_or_null(price_text).alias("price"),
                        "currency", "log_date_time")


def product_lines(products: DataFrame) -> DataFrame:
    """Product events exploded to one row per listed product id (empty ids dropped)."""
    e = products.withColumn("event_ts", wall_clock_ts(F.col("log_date_time")))
    e = e.where(F.col("pixel_id").isNotNull() & F.col("event_ts").isNotNull())
    e = e.select("*", F.explode(F.split("content_ids", ",")).alias("_cid"))
    return e.withColumn("content_id", F.trim("_cid")).where(F.col("content_id") != "").drop("_cid")


def _kind_counts():
    return [F.count(F.when(F.col("kind") == k, 1)).alias(name) for k, name in KIND_COUNTS]


def product_ranking(products: DataFrame, k: int = 10) -> DataFrame:
    """Daily view, cart-add and purchase counts per product with their ranks per pixel.

    Ranks are descending with ties sharing a rank (zero counts ranked too);
    products with any rank up to ``k`` are kept.  The ranking window holds
    the distinct products of one pixel and day, bounded by its catalog.
    """
    lines = product_lines(products).withColumn("activity_date", F.date_format("event_ts", "yyyy-MM-dd"))
    counts = lines.groupBy("activity_date", "pixel_id", "content_id").agg(*_kind_counts())
    w = Window.partitionBy("activity_date", "pixel_id")
    ranked = counts.select("*", *[F.rank().over(w.orderBy(F.col(name).desc())).cast("int").alias(f"{name}_rank")
                                  for _, name in KIND_COUNTS])
    keep = (F.col("view_content_rank") <= k) | (F.col("add_to_cart_rank") <= k) | (F.col("purchased_rank") <= k)
    return ranked.where(keep)


def audience_lines(products: DataFrame) -> DataFrame:
    """Product lines of known visitors."""
    return product_lines(products).where(F.col("p_cid").isNotNull())


def product_audience(products: DataFrame, end_day: str, n: int = 28) -> DataFrame:
    """Per visitor and product over the trailing days: counts by kind and latest details."""
    lines = audience_lines(products).where(in_trailing_days(F.col("event_ts"), end_day, n))
    latest = F.max(F.struct("event_ts", "id", "content_name", "content_category", "value")).alias("r")
    g = lines.groupBy("pixel_id", "p_cid", "content_id").agg(*_kind_counts(), latest)
    return g.select("pixel_id", "p_cid", "content_id", *[name for _, name in KIND_COUNTS],
                    F.col("r.content_name").alias("content_name"),
                    F.col("r.content_category").alias("content_category"),
                    F.col("r.value").alias("price"))


def abandoned_carts(products: DataFrame, feed: DataFrame, end_day: str, n: int = 28) -> DataFrame:
    """Products that visitors put in the cart in the trailing days and haven't bought since.

    Name and price are those of the latest cart add; availability and links
    come from ``feed`` (a ``product_feed`` of the same days), NULL if the
    product isn't in it.
    """
    lines = audience_lines(products).where(in_trailing_days(F.col("event_ts"), end_day, n))
    added = F.struct("event_ts", "id", "catalog_id", "content_name", "value")
    carts = (lines.groupBy("pixel_id", "p_cid", "content_id")
             .agg(F.max(F.when(F.col("kind") == "add_to_cart", added)).alias("a"),
                  F.max(F.when(F.col("kind") == "purchased", F.col("event_ts"))).alias("bought"))
             .where("a IS NOT NULL AND (bought IS NULL OR bought < a.event_ts)")
             .select("pixel_id", "p_cid", "content_id", F.col("a.event_ts").alias("last_add_to_cart"),
                     "a.catalog_id", "a.content_name", F.col("a.value").alias("price")))
    details = feed.select("catalog_id", "content_id", "availability", "link", "image_link")
    return carts.join(details, ["catalog_id", "content_id"], "left").select(
        "pixel_id", "p_cid", "content_id", "last_add_to_cart", "content_name", "price", "availability", "link", "image_link")


def product_recommendations(purchases: DataFrame, k: int = 10) -> DataFrame:
    """For each product, the ``k`` products that most of its buyers bought too; ties share a rank.

    A visitor counts once per product. Each pair of a buyer's products is made
    once and counted before it is turned round, so rows grow with the distinct
    products of a buyer, not with the number of purchases.
    """
    bought = (purchases.where(F.col("pixel_id").isNotNull() & F.col("p_cid").isNotNull())
              .select("pixel_id", "p_cid", F.explode(F.split("content_ids", ",")).alias("product"))
              .select("pixel_id", "p_cid", F.trim("product").alias("content_id")).where("content_id <> ''").distinct())
    buyers = bought.groupBy("pixel_id", "content_id").agg(F.count(F.lit(1)).alias("buyers"))
    other = bought.withColumnRenamed("content_id", "companion_id")
    pairs = (bought.join(other, ["pixel_id", "p_cid"]).where("content_id < companion_id")
             .groupBy("pixel_id", "content_id", "companion_id").agg(F.count(F.lit(1)).alias("common_buyers")))
    turned = F.explode(F.array(F.struct("content_id", "companion_id"),
                               F.struct(F.col("companion_id").alias("content_id"), F.col("content_id").alias("companion_id"))))
    both = pairs.select("pixel_id", turned.alias("pair"), "common_buyers").select("pixel_id", "pair.*", "common_buyers")
    rank = F.rank().over(Window.partitionBy("pixel_id", "content_id").orderBy(F.col("common_buyers").desc()))
    best = both.withColumn("companion_rank", rank.cast("int")).where(F.col("companion_rank") <= k)
    return best.join(buyers, ["pixel_id", "content_id"]).select(
        "pixel_id", "content_id", "companion_id", "buyers", "common_buyers",
        (F.col("common_buyers") / F.col("buyers")).alias("confidence"), "companion_rank")


def category_levels(category):
    """First and second level of a ``>``- or ``/``-separated category path."""
    parts = F.split(F.regexp_replace(category, r"\s*[>/]\s*", ">"), ">")
    return F.trim(F.try_element_at(parts, F.lit(1))), F.trim(F.try_element_at(parts, F.lit(2)))


def category_report(products: DataFrame) -> DataFrame:
    """Daily product activity per pixel and category, with first and second category levels.

    One row per date, pixel and full category text (NULL kept as its own
    group): product views, cart adds and purchases (events), distinct
    visitors, and the money of each kind.
    """
    e = products.withColumn("event_ts", wall_clock_ts(F.col("log_date_time")))
    e = e.where(F.col("pixel_id").isNotNull() & F.col("event_ts").isNotNull())
    lvl1, lvl2 = category_levels(F.col("content_category"))
    e = e.select("*", F.date_format("event_ts", "yyyy-MM-dd").alias("activity_date"),
                 lvl1.alias("category_level1"), lvl2.alias("category_level2"),
                 amount(F.col("value")).alias("amount"))
    return e.groupBy("activity_date", "pixel_id", "content_category", "category_level1",
                     "category_level2").agg(
        *_kind_counts(), F.count_distinct("p_cid").alias("visitors"),
        *[F.coalesce(F.sum(F.when(F.col("kind") == kk, F.col("amount"))), F.lit(0)).cast(S.MONEY)
          .alias(f"{name}_amount") for kk, name in KIND_COUNTS])


def event_amount_report(products: DataFrame) -> DataFrame:
    """Daily money of product views, cart adds and purchases per pixel and currency.

    Amounts are read as in ``coerce_measures`` (unreadable is 0) and never
    converted between currencies; a NULL currency is its own group.
    """
    e = products.withColumn("event_ts", wall_clock_ts(F.col("log_date_time")))
    e = e.where(F.col("pixel_id").isNotNull() & F.col("event_ts").isNotNull())
    e = e.select("*", F.date_format("event_ts", "yyyy-MM-dd").alias("activity_date"),
                 amount(F.col("value")).alias("amount"))
    return e.groupBy("activity_date", "pixel_id", "currency").agg(
        *_kind_counts(),
        *[F.coalesce(F.sum(F.when(F.col("kind") == kk, F.col("amount"))), F.lit(0)).cast(S.MONEY)
          .alias(f"{name}_amount") for kk, name in KIND_COUNTS])


def user_purchase_history(purchases: DataFrame) -> DataFrame:
    """Per pixel and visitor: orders, items, revenue per currency, first and last order.

    Purchases need a pixel, a visitor and a parseable time.  Revenue is the
    purchase value read as in ``coerce_measures``; currencies stay apart.
    """
    p = purchases.withColumn("event_ts", wall_clock_ts(F.col("log_date_time")))
    p = p.where(F.col("pixel_id").isNotNull() & F.col("p_cid").isNotNull() & F.col("event_ts").isNotNull())
    items = F.when(F.col("content_ids").isNull(), 0).otherwise(F.size(F.split("content_ids", ",")))
    return p.groupBy("pixel_id", "p_cid", "currency").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(items).cast("bigint").alias("items"),
        F.coalesce(F.sum(amount(F.col("value"))), F.lit(0)).cast(S.MONEY).alias("revenue"),
        F.min("event_ts").alias("first_order_ts"), F.max("event_ts").alias("last_order_ts"),
        F.date_format(F.max("event_ts"), "yyyy-MM-dd").alias("last_order_date"))


def days_since_last_order(purchases: DataFrame, as_of_day: str) -> DataFrame:
    """Per purchasing visitor: last order date and whole days from it to ``as_of_day``.

    Orders after ``as_of_day`` are ignored, so the job can be rerun for any
    past day.
    """
    p = purchases.withColumn("event_ts", wall_clock_ts(F.col("log_date_time")))
    p = p.where(F.col("pixel_id").isNotNull() & F.col("p_cid").isNotNull() & F.col("event_ts").isNotNull()
                & (F.to_date("event_ts") <= F.to_date(F.lit(as_of_day))))
    g = p.groupBy("pixel_id", "p_cid").agg(F.max("event_ts").alias("last_order_ts"),
                                           F.count(F.lit(1)).alias("orders"))
    return g.select("pixel_id", "p_cid", F.lit(as_of_day).alias("as_of_date"),
                    F.date_format("last_order_ts", "yyyy-MM-dd").alias("last_order_date"),
                    F.datediff(F.to_date(F.lit(as_of_day)), F.to_date("last_order_ts")).alias("days_since_last_order"),
                    "orders")
