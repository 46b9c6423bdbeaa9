"""Raw export lines: what is usable, and loads that repeat or come late. All lines are made up for the test."""

import json

from clicktrail.session import new_work_dir
from clicktrail.sources import exports as E
from clicktrail.sources import tables as TB
from clicktrail.sources.sinks import read_period_table

TIME = "2026-03-01 10:00:00"


def lines(spark, *texts, first=0):
    return spark.createDataFrame([(f"l{first + k}", "f", text) for k, text in enumerate(texts)], "line_id string, file_name string, line string")


def event(id, time=TIME, **more):
    return json.dumps({"id": id, "log_date_time": time, **more})


def test_reasons(spark):
    good = event("a")
    cases = {good: None, f" \t{good} ": None, event(7): None, event("a", "2026-03-01 10:00"): None, event("a", unknown=[1, {"b": "]"}]): None,
             good + good: "malformed", f"{good},{good}": "malformed", good + "]": "malformed", good + ",0]": "malformed", f"[{good}]": "malformed",
             good[:-1]: "malformed", "": "malformed", None: "malformed", "7": "malformed", json.dumps(good): "malformed", good + "}": "malformed",
             good.replace('"', "'"): "malformed", "{}": "no_id", event(None): "no_id", event("  "): "no_id",
             event("a", "2026-02-30 10:00:00"): "bad_time", event("a", None): "bad_time", event("a", ""): "bad_time"}
    got = {r.line: r.reason for r in E.read_lines(lines(spark, *cases), E.KEY_SCHEMA).collect()}
    assert got == cases


def test_loads_keep_one_row_per_id_in_its_period(spark):
    table = f"{new_work_dir(spark, 'test')}/pixel_events.parquet"
    first = lines(spark, event("a", page_view={"href": "1", "value": "x"}), event("a", page_view={"href": "2"}), event("b", catalog={"value": 1500}), "{")
    late = lines(spark, event("c", "2026-02-01 09:30:00"), event("a", "2026-03-05 10:00:00"), first=9)
    for batch in (first, first, late, late):
        E.ingest_events(batch, table)
    stored = read_period_table(spark, table, E.STORE_SCHEMA)
    got = {r.id: (r.log_date, r.log_hour, r.href, r.value) for r in E.flat_events(stored).collect()}
    assert stored.count() == 3
    assert got == {"a": ("2026-03-01", "10", "1", None), "b": ("2026-03-01", "10", None, "1500"), "c": ("2026-02-01", "09", None, None)}


def test_runs_read_only_their_periods_folders(spark, capsys):
    root = new_work_dir(spark, "test")
    E.ingest_events(lines(spark, event("a"), event("b", "2026-03-01 11:00:00"), event("c", "2026-03-02 10:00:00")), f"{root}/pixel_events.parquet")
    log = TB.pixel_events(spark, root)
    hour, day = TB.scan_hour(log, "2026-03-01 10"), TB.scan_day(log, "2026-03-01")
    assert [r.id for r in hour.collect()] == ["a"] and sorted(r.id for r in day.collect()) == ["a", "b"]
    assert len(hour.inputFiles()) == 3
    hour.explain("formatted")
    assert "PartitionFilters: [isnotnull(log_date" in capsys.readouterr().out


def test_quarantine_keeps_earlier_lines(spark):
    table = f"{new_work_dir(spark, 'test')}/lines"
    for batch in (lines(spark, "x", "x", event("a")), lines(spark, "x", "x"), lines(spark, "x", first=5)):
        E.quarantine_lines(batch, "pixel_event_lines", table)
    assert sorted(r.line_id for r in spark.read.parquet(table).collect()) == ["l0", "l1", "l5"]


def test_every_line_is_stored_or_quarantined(spark):
    folder = new_work_dir(spark, "test")
    some = lines(spark, event("a"), "cut {", event("b"), event("c", "soon"), "", event(None))
    for _ in range(2):
        E.load_export(some, "pixel_event_lines", f"{folder}/events", f"{folder}/quarantine")
        assert spark.read.parquet(f"{folder}/events").count() == 2
        assert sorted(r.line_id for r in spark.read.parquet(f"{folder}/quarantine").collect()) == ["l1", "l3", "l4", "l5"]
