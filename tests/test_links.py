"""Link reports on hand-made touches."""

from clicktrail.operators import links as L
from helpers import click, landing, rows, sites, touches

COUNTS = ["click", "unique_click", "click_and_pageview", "unique_click_and_pageview"]


def counts(df, *keys):
    return sorted(tuple(r[c] for c in [*keys, *COUNTS]) for r in df.collect())


def daily(spark, specs, compat=False, hourly=False):
    return L.link_report(touches(spark, specs), sites(spark), hourly=hourly, compat=compat)


def test_reload_counts_each_landing(spark):
    specs = [click(p_cid="a", utm_content="t1"), click(p_cid="b", utm_content="t2"),
             landing(utm_content="t1"), landing(utm_content="t1"), landing(utm_content="t1")]
    assert counts(daily(spark, specs)) == [(2, 2, 3, 1)]
    assert counts(daily(spark, specs, compat=True)) == [(2, 2, 3, 1)]


def test_null_visitor(spark):
    specs = [click(p_cid=None, utm_content="t1"), landing(p_cid=None, utm_content="t1")]
    assert counts(daily(spark, specs)) == [(0, 0, 0, 0)]


def test_null_token_never_matches(spark):
    specs = [click(utm_content=None), landing(utm_content="")]
    assert counts(daily(spark, specs)) == [(1, 1, 0, 0)]


def test_empty_tokens_match_each_other(spark):
    specs = [click(p_cid="a", utm_content=""), click(p_cid="b", utm_content=""),
             landing(utm_content=""), landing(utm_content="")]
    assert counts(daily(spark, specs)) == [(2, 2, 4, 2)]
    pairs = L.match_click_landings(touches(spark, specs))
    assert pairs.count() == 4


def test_orphan_landing_gives_no_row(spark):
    assert daily(spark, [landing(utm_content="t1")]).count() == 0


def test_two_media(spark):
    specs = [click(media_id="m1", p_cid="a", utm_content="t1"), click(media_id="m2", p_cid="b", utm_content="t2"),
             landing(media_id="m1", utm_content="t1")]
    assert counts(daily(spark, specs), "media_id") == [("m1", 1, 1, 1, 1), ("m2", 1, 1, 0, 0)]
    assert counts(daily(spark, specs, compat=True), "media_id") == [("m1", 1, 1, 1, 1), ("m2", 1, 1, 1, 1)]


def test_two_hours(spark):
    specs = [click(utm_content="t1", log_date_time="2026-03-01 10:00:00"),
             landing(utm_content="t1", log_date_time="2026-03-01 10:01:30"),
             click(utm_content="t2", log_date_time="2026-03-01 11:00:00"),
             landing(utm_content="t2", log_date_time="2026-03-01 11:01:30")]
    assert counts(daily(spark, specs, hourly=True), "report_hour") == [("10", 1, 1, 1, 1), ("11", 1, 1, 1, 1)]
    assert counts(daily(spark, specs, hourly=True, compat=True), "report_hour") == [
        ("10", 1, 1, 1, 1), ("10", 1, 1, 1, 1), ("11", 1, 1, 1, 1), ("11", 1, 1, 1, 1)]


def test_hour_edge(spark):
    specs = [click(utm_content="t1", log_date_time="2026-03-01 10:59:59"),
             landing(utm_content="t1", log_date_time="2026-03-01 11:00:00")]
    assert counts(daily(spark, specs, hourly=True), "report_hour") == [("10", 1, 1, 0, 0)]
    assert counts(daily(spark, specs, hourly=True, compat=True), "report_hour") == [("10", 1, 1, 1, 1)]


def test_sites_multiply_and_filter(spark):
    specs = [click(utm_content="t1"), click(pixel_id="px_9", utm_content="t2")]
    out = L.link_report(touches(spark, specs), sites(spark, [("web_0", "px_0"), ("web_4", "px_0")]))
    assert sorted(r.web_id for r in out.collect()) == ["web_0", "web_4"]


def test_inflow_excludes_landings_and_blank_channels(spark):
    specs = [click(channel_id=None), click(channel_id="  ", p_cid="b"), landing(),
             dict(conversion_rawdata_type_code="CRT002", channel_id="chn_direct", media_id="", products_id="",
                  campaign_id="", link_id=""),
             click(process_date=None)]
    out = L.inflow_counts(touches(spark, specs))
    got = sorted((r.channel_id, r.click, r.unique_click) for r in out.collect())
    assert got == [("", 2, 2), ("chn_direct", 1, 1)]


def test_approx_matches_exact_on_small_groups(spark):
    specs = [click(p_cid=f"v{i % 7}", utm_content=f"t{i}") for i in range(40)]
    specs += [landing(utm_content=f"t{i}") for i in range(0, 40, 3)]
    exact = counts(daily(spark, specs))
    approx = counts(L.link_report(touches(spark, specs), sites(spark), approx=True))
    assert exact == approx


def test_daily_equals_union_of_days(spark):
    specs = [click(utm_content="t1"), landing(utm_content="t1"),
             click(utm_content="t2", process_date="2026-03-02", log_date_time="2026-03-02 01:00:00"),
             landing(utm_content="t2", process_date="2026-03-02", log_date_time="2026-03-02 01:00:00")]
    t = touches(spark, specs)
    whole = counts(L.link_report(t, sites(spark)), "report_date")
    parts = []
    for d in ["2026-03-01", "2026-03-02"]:
        parts += counts(L.link_report(t.where(f"process_date = '{d}'"), sites(spark)), "report_date")
    assert whole == sorted(parts)


def test_hourly_report_equals_one_hour_runs(spark, small):
    from pyspark.sql import functions as F
    from clicktrail import jobs
    from clicktrail.sources.sinks import with_period
    t = jobs.Tables(spark, small)
    touches = with_period(t.touches()).cache()
    day = "2026-03-10"
    whole = counts(L.link_report(touches.where(F.col("log_date") == day), t.sites(), hourly=True),
                   "report_hour", "web_id", "link_id")
    parts = []
    for hh in sorted(r[0] for r in touches.where(F.col("log_date") == day).select("log_hour").distinct().collect()):
        one = touches.where((F.col("log_date") == day) & (F.col("log_hour") == hh))
        parts += counts(L.link_report(one, t.sites(), hourly=True), "report_hour", "web_id", "link_id")
    assert whole and whole == sorted(parts)


def test_estimates_of_hundreds_of_visitors_are_exact(spark):
    # A group's sketch holds its values one by one until it is large.
    specs = [click(p_cid=f"v{i % 700}", utm_content="t") for i in range(900)] + [click(p_cid=None), click(p_cid="")]
    assert rows(L.inflow_counts(touches(spark, specs), approx=True), "click", "unique_click") == [(901, 701)]
