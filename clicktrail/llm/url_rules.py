"""Judge urls by host and path rules with a sort-merge range join.

Hosts are written from the top-level domain down (``org.example.blog.``), so a
rule's host and all its subdomains are one interval of sorted keys. Urls and
rules are cut into the same key ranges, a rule into every range it reaches, and
each range is sorted and swept once with a stack of the rules whose intervals
are open. A key that many urls share is spread over several ranges.
"""

from bisect import bisect_left, bisect_right

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SAMPLED_KEYS = 50_000
RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """A url's host in lower case and its path; both empty for null or without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, url.substr(F.instr(url, "://") + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """Labels from the top-level domain down, each followed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), "."), F.lit("."))


def _sweep(batches):
    """Verdict of each url of a sorted range, from the open rules' stack."""
    stack, part = [], None
    for batch in batches:
        rows = []
        for now, key, is_url, page, host, path, verdict in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if now != part:
                stack, part = [], now
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if not is_url:
                if not stack or stack[-1][0] != key:
                    stack.append((key, {}))
                stack[-1][1].setdefault(path, (host + path, verdict))
                continue
            best = ("", None)
            for _, paths in reversed(stack):
                sizes = {len(p) for p in paths} if len(paths) > 8 else None
                fits = ([path[:n] for n in sizes if path[:n] in paths and n <= len(path)] if sizes
                        else [p for p in paths if path.startswith(p)])
                if fits:
                    best = max(best, paths[max(fits, key=len)], key=lambda x: len(x[0]))
            rows.append((page, host, path, best[0] or None, best[1]))
        if rows:
            page, *rest = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(page, batch.schema.field("page").type)] + [pa.array(c, pa.string()) for c in rest],
                ["page", "host", "path", "rule", "verdict"])


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", id_column: str = "page_id") -> DataFrame:
    """Id, host, path, rule and verdict of every url of ``pages``.

    ``rules`` have host, path and verdict. A rule fits its host and all
    subdomains where the url's path starts with the rule's. The longest rule
    wins (of two as long, that of the longer host); equal rules with different
    verdicts: the alphabetically first. Without a rule the verdict is
    ``default``. Null urls have an empty host and path. Rules with a null take
    no part; repeated pages are judged each time.
    """
    spark = pages.sparkSession
    host, path = host_and_path(F.col("url"))
    urls = pages.select(F.col(id_column).alias("page"), host.alias("host"), path.alias("path"))
    urls = urls.withColumn("key", host_key(F.col("host")))
    rules = (rules.dropna(subset=["host", "path", "verdict"]).groupBy("host", "path").agg(F.min("verdict").alias("verdict"))
             .withColumn("key", host_key(F.col("host"))))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    total = urls.count()
    chosen = urls.where(F.pmod(F.xxhash64("page", "path"), F.lit(1_000_000)) < int(1e6 * min(1, SAMPLED_KEYS / max(total, 1))) + 1)
    keys = sorted(r[0] for r in chosen.select("key").collect())
    bounds = [keys[len(keys) * k // parts] for k in range(1, parts)] if keys else []

    def ranges(batches):
        for batch in batches:
            hashes = batch.column("spread").to_pylist()
            part = []
            for key, spread in zip(batch.column("key").to_pylist(), hashes, strict=True):
                low, high = bisect_left(bounds, key), bisect_right(bounds, key)
                part.append(low + spread % (high - low + 1))
            yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), *batch.columns[:-1]],
                                             ["part", *batch.schema.names[:-1]])

    def reach(batches):
        for batch in batches:
            part = [list(range(bisect_left(bounds, key), bisect_right(bounds, key + "\U0010ffff") + 1))
                    for key in batch.column("key").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(part, pa.list_(pa.int32())), *batch.columns], ["parts", *batch.schema.names])

    plain = T.StructType([T.StructField("key", T.StringType()), T.StructField("is_url", T.BooleanType()),
                          urls.schema["page"], *(T.StructField(c, T.StringType()) for c in ("host", "path", "verdict"))])
    urls = (urls.select("key", F.lit(True).alias("is_url"), "page", "host", "path", F.lit(None).cast("string").alias("verdict"),
                        F.xxhash64("page", "path").alias("spread"))
            .mapInArrow(ranges, T.StructType([T.StructField("part", T.IntegerType()), *plain.fields])))
    reaching = (rules.select("key", F.lit(False).alias("is_url"), F.lit(None).cast(urls.schema["page"].dataType).alias("page"),
                             "host", "path", "verdict")
                .mapInArrow(reach, T.StructType([T.StructField("parts", T.ArrayType(T.IntegerType())), *plain.fields]))
                .select(F.explode("parts").alias("part"), *plain.names))
    swept = (urls.union(reaching).repartition(parts, "part").sortWithinPartitions("part", "key", "is_url", "path")
             .mapInArrow(_sweep, T.StructType([urls.schema["page"], *(T.StructField(c, T.StringType())
                                                                      for c in ("host", "path", "rule", "verdict"))])))
    return swept.select(F.col("page").alias(id_column), "host", "path", "rule",
                        F.coalesce("verdict", F.lit(default)).alias("verdict"))


def url_verdicts(spark, root: str) -> DataFrame:
    """Judge every crawled page's url by the standing rules."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(spark.read.parquet(f"{root}/pages.parquet"), rules)
