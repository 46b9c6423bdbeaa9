"""Last-click attribution against a brute-force search over candidate touches."""

import datetime as dt

from clicktrail import jobs
from clicktrail.functions.time import wall_clock_ts
from clicktrail.operators import attribution as A
from pyspark.sql import functions as F

WINDOW = dt.timedelta(hours=28 * 24)


def brute_force(purchases, touches):
    cands = {}
    for t in touches:
        if t["conversion_rawdata_type_code"] == "CRT002" or t["ts"] is None:
            continue
        cands.setdefault((t["pixel_id"], t["p_cid"]), []).append(t)
    out = {}
    for p in purchases:
        if p["pixel_id"] is None or p["p_cid"] is None or p["ts"] is None:
            continue
        best = None
        for t in cands.get((p["pixel_id"], p["p_cid"]), []):
            if p["ts"] - WINDOW <= t["ts"] <= p["ts"]:
                k = (t["ts"], t["conversion_rawdata_type_code"], t["ids"])
                if best is None or k > best[0]:
                    best = (k, t)
        t = best[1] if best else None
        out[p["id"]] = (t["ids"] if t else None, t["conversion_rawdata_type_code"] if t else "CRT002",
                        t["channel_id"] if t else "chn_direct")
    return out


def test_attribution_matches_brute_force(spark, small):
    t = jobs.Tables(spark, small)
    touches = t.touches().withColumn("ts", wall_clock_ts(F.col("log_date_time"))).cache()
    purchases = t.purchases().withColumn("ts", wall_clock_ts(F.col("log_date_time"))).cache()
    got = {r.purchase_id: (r.touch_ids, r.conversion_rawdata_type_code, r.channel_id)
           for r in A.attribute_purchases(purchases.drop("ts"), touches.drop("ts")).collect()}
    want = brute_force([r.asDict() for r in purchases.collect()], [r.asDict() for r in touches.collect()])
    assert got == want


def _touch(spark, specs):
    from helpers import touches
    return touches(spark, specs)


def test_window_edges_and_ties(spark):
    from helpers import touches
    tt = touches(spark, [
        dict(ids="old", conversion_rawdata_type_code="CRT003", p_cid="v", log_date_time="2026-02-01 10:00:00"),
        dict(ids="edge", conversion_rawdata_type_code="CRT003", p_cid="v", log_date_time="2026-02-01 12:00:00"),
        dict(ids="a", conversion_rawdata_type_code="CRT003", p_cid="w", log_date_time="2026-03-01 11:59:00"),
        dict(ids="b", conversion_rawdata_type_code="CRT005", p_cid="w", log_date_time="2026-03-01 11:59:00"),
        dict(ids="same", conversion_rawdata_type_code="CRT004", p_cid="x", log_date_time="2026-03-01 12:00:00"),
        dict(ids="after", conversion_rawdata_type_code="CRT004", p_cid="y", log_date_time="2026-03-01 12:00:01"),
        dict(ids="direct", conversion_rawdata_type_code="CRT002", p_cid="z", log_date_time="2026-03-01 11:00:00"),
    ])
    ddl = "id string, pixel_id string, p_cid string, value string, currency string, log_date_time string"
    purchases = spark.createDataFrame([
        ("p_v", "px_0", "v", "1,000", "KRW", "2026-03-01 12:00:00"),
        ("p_w", "px_0", "w", "100", "KRW", "2026-03-01 12:00:00"),
        ("p_x", "px_0", "x", " 5 ", "KRW", "2026-03-01 12:00:00"),
        ("p_y", "px_0", "y", None, "KRW", "2026-03-01 12:00:00"),
        ("p_z", "px_0", "z", "7", None, "2026-03-01 12:00:00"),
    ], ddl)
    got = {r.purchase_id: (r.touch_ids, r.conversion_rawdata_type_code, str(r.revenue))
           for r in A.attribute_purchases(purchases, tt).collect()}
    assert got == {"p_v": ("edge", "CRT003", "0.00"), "p_w": ("b", "CRT005", "100.00"),
                   "p_x": ("same", "CRT004", "5.00"), "p_y": (None, "CRT002", "0.00"),
                   "p_z": (None, "CRT002", "7.00")}
    report = A.last_click_report(A.attribute_purchases(purchases, tt))
    assert sum(r.orders for r in report.collect()) == 5


def test_last_click_report_conserves_orders_and_revenue(spark, small):
    t = jobs.Tables(spark, small)
    attributed = A.attribute_purchases(t.purchases(), t.touches()).cache()
    report = A.last_click_report(attributed).collect()
    rows = attributed.collect()
    assert sum(r.orders for r in report) == len(rows)
    assert sum(r.revenue for r in report) == sum(r.revenue for r in rows)
    assert len({r.purchase_id for r in rows}) == len(rows)


def test_paths_keep_order_and_drop_repeated_steps(spark):
    from helpers import touches
    tt = touches(spark, [dict(ids=f"t{k}", conversion_rawdata_type_code=code, p_cid="v", channel_id=channel, log_date_time=time) for k, (code, channel, time) in enumerate([
        ("CRT003", "old", "2026-02-01 11:59:59"), ("CRT003", "a", "2026-02-01 12:00:00"), ("CRT003", "a", "2026-02-03 09:00:00"),
        ("CRT002", "direct", "2026-02-03 09:30:00"), ("CRT005", "b", "2026-02-03 09:59:59"), ("CRT005", "b", "2026-02-03 10:00:00"),
        ("CRT004", None, "2026-02-03 10:00:00"), ("CRT006", "a", "2026-03-01 12:00:00"), ("CRT006", "later", "2026-03-01 12:00:01")])])
    ddl = "id string, pixel_id string, p_cid string, value string, currency string, log_date_time string"
    purchases = spark.createDataFrame([("1", "px_0", "v", "5", "KRW", "2026-03-01 12:00:00"), ("2", "px_0", "v", "7", "KRW", "2026-02-01 11:00:00"),
                                       ("3", "px_0", "w", "x", None, "2026-03-01 12:00:00"), ("4", "px_0", None, "1", "KRW", "2026-03-01 12:00:00")], ddl)
    got = {(r.path, r.currency): (r.steps, r.orders, str(r.revenue)) for r in A.conversion_paths(purchases, tt).collect()}
    assert got == {("a>b>>b>a", "KRW"): (5, 1, "5.00"), ("chn_direct", "KRW"): (1, 1, "7.00"), ("chn_direct", None): (1, 1, "0.00")}


def test_paths_conserve_orders_and_revenue(spark, small):
    paths = jobs.conversion_paths(spark, small).collect()
    rows = jobs.attribute_purchases(spark, small).collect()
    assert sum(r.orders for r in paths) == len(rows) and sum(r.revenue for r in paths) == sum(r.revenue for r in rows)
