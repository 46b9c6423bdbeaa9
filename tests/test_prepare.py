"""Pseudonyms, text cleaning, measures and calendar fields."""

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from clicktrail import jobs
from clicktrail.functions.text import amount, clean_name, has_email
from clicktrail.operators import prepare as P


def test_pseudonyms_match_hashlib_and_join(spark, small):
    out = jobs.pseudonymize_ids(spark, small, salt="s1")
    raw = jobs.Tables(spark, small).ad_clicks
    assert out.count() == raw.count()
    pairs = raw.select("id", "p_cid").collect()
    hashed = {r.id: r.p_cid for r in out.select("id", "p_cid").collect()}
    for r in pairs:
        want = None if r.p_cid is None else hashlib.sha512(("s1" + r.p_cid).encode("utf-8")).hexdigest()
        assert hashed[r.id] == want
    other = {r.p_cid for r in jobs.pseudonymize_ids(spark, small, salt="s2").collect() if r.p_cid}
    assert not (other & {v for v in hashed.values() if v})


def test_clean_name_and_email(spark):
    # Product names below are made up for the test.
    df = spark.createDataFrame([("ｆｕｌｌ  width!!  신발",), ("mail me: a_b@c.kr now",), (None,), ("a\t\tb",)], "n string")
    got = [(r[0], r[1]) for r in df.select(clean_name(F.col("n")), has_email(F.col("n"))).collect()]
    assert got == [(" width 신발", False), ("mail me a b c kr now", True), (None, False), ("a b", False)]


def test_amounts(spark):
    df = spark.createDataFrame([("12900",), ("12900.00",), (" 12900 ",), ("12,900",), ("",), ("N/A",), ("NaN",),
                                (None,), ("1.005",)], "v string")
    got = [str(r[0]) for r in df.select(amount(F.col("v"))).collect()]
    assert got == ["12900.00", "12900.00", "12900.00", "0.00", "0.00", "0.00", "0.00", "0.00", "1.01"]


def test_calendar(spark):
    df = spark.createDataFrame([("e1", "2026-03-01 10:00"), ("e2", "2025-12-28 23:00:00"), ("e3", "bad")],
                               "id string, log_date_time string")
    out = {r.id: r for r in P.with_calendar(df).collect()}
    assert set(out) == {"e1", "e2"}
    assert (out["e1"].ymd, out["e1"].weekday, out["e1"].week_of_year) == ("20260301", "SUN", 10)
    # Sunday 2025-12-28 starts a week that ends on Saturday 2026-01-03: week 1.
    assert (out["e2"].weekday, out["e2"].week_of_year) == ("SUN", 1)
    shifted = {r.id: r for r in P.with_calendar(df, shift_days=1, shift_hours=600).collect()}
    assert shifted["e1"].shifted_ts == dt.datetime(2026, 3, 27, 10, 0)
    big = P.with_calendar(df, shift_hours=2**31 - 1).select(F.year("shifted_ts").alias("y")).collect()
    assert all(r.y > 200000 for r in big)
