"""Dimension tables: active rows, sites, UTM channels, carrier bands.

Dimensions are small SQL tables that change slowly.  Spark broadcasts them in
joins if their measured size allows it; dimensions that are derived by joins
are written first, so that they have a measured size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def is_active(prefix: str = "") -> F.Column:
    """``use_yn = 'Y' and del_yn = 'N'`` (NULL flags are not active)."""
    return F.coalesce(
        (F.col(f"{prefix}use_yn") == "Y") & (F.col(f"{prefix}del_yn") == "N"), F.lit(False)
    )


def active(df: DataFrame) -> DataFrame:
    return df.where(is_active())


def active_sites(web: DataFrame) -> DataFrame:
    """Active sites whose pixel id is neither NULL nor blank; sites sharing a pixel are all kept."""
    return (web.where(is_active() & (F.trim(F.col("pixel_id")) != ""))
               .select("web_id", "pixel_id", "catalog_id"))


def channel_dimension(web: DataFrame, user_web: DataFrame, channel: DataFrame,
                      channel_utm: DataFrame) -> DataFrame:
    """Each active site with the saved UTM channels and campaigns its owners registered.

    Site to owner on ``web_id``, owner to channel on ``user_id = regist_id``
    (saved channels only, ``STC001``), channel to campaign on ``channel_id``;
    all four rows active.  NULL UTM values become ''.
    """
    w = active(web).select("web_id", "catalog_id")
    uw = active(user_web).select("user_id", "web_id")
    ch = (active(channel).where(F.col("save_type_code") == "STC001")
          .select("channel_id", F.col("regist_id").alias("user_id"),
                  *[F.coalesce(F.col(c), F.lit("")).alias(c)
                    for c in ("utm_medium", "utm_source", "utm_term", "utm_content")]))
    cu = active(channel_utm).select("channel_id",
                                    F.coalesce(F.col("utm_campaign"), F.lit("")).alias("utm_campaign"))
    return (w.join(uw, "web_id").join(ch, "user_id").join(cu, "channel_id")
             .select("web_id", "catalog_id", "channel_id", "utm_medium", "utm_source",
                     "utm_term", "utm_content", "utm_campaign"))


def active_bands(bands: DataFrame) -> DataFrame:
    """Active carrier IP bands (``ip_band``, ``company``, ``network_type``), one row per band and company."""
    return (active(bands).select("ip_band", "company", "network_type")
            .dropDuplicates(["ip_band", "company"]))


def active_dimension(df: DataFrame, columns) -> DataFrame:
    """Active rows of a dimension with the given columns (a dict renames them)."""
    if isinstance(columns, dict):
        return active(df).select(*[F.col(k).alias(v) for k, v in columns.items()])
    return active(df).select(*columns)
