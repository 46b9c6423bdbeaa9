"""Run a job and the SQL statement of its result (DuckDB) over the same Parquet tables and compare."""

import decimal
import re
from collections import Counter
from pathlib import Path

import duckdb

import clicktrail.operators as ops

SQL_DIR = Path(ops.__file__).resolve().parent
TABLES = ["pixel_events", "ad_clicks", "dim_pixel", "dim_web", "dim_user_web", "dim_channel",
          "dim_channel_utm", "dim_media", "dim_campaign", "dim_region_mobile_ip",
          "pixel_event_lines", "ad_click_lines"]


def sql_names():
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def sql_text(name):
    """A SQL statement with its ``{{name}}`` includes expanded."""
    return expand_sql((SQL_DIR / f"{name}.sql").read_text(), SQL_DIR)


def duck_rows(root, name):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    rel = con.sql(sql_text(name))
    cols = rel.columns
    return cols, [dict(zip(cols, r)) for r in rel.fetchall()]


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v == v else "nan"
    if isinstance(v, float):
        return round(v, 9)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def multiset(rows, cols):
    return Counter(tuple(_norm(r[c]) for c in cols) for r in rows)


def compare(spark_df, root, name):
    cols, expected = duck_rows(root, name)
    assert list(spark_df.columns) == list(cols), (spark_df.columns, cols)
    got = multiset([r.asDict() for r in spark_df.collect()], cols)
    want = multiset(expected, cols)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{name}: {sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}")


def expand_sql(text, folder):
    """Replace each ``{{name}}`` with the query in ``name.sql`` (beside it or under ``includes/``)."""
    def one(match):
        name = match.group(1)
        path = folder / f"{name}.sql"
        if not path.exists():
            path = folder / "includes" / f"{name}.sql"
        return expand_sql(path.read_text(), folder)
    return re.sub(r"\{\{(\w+)\}\}", one, text)
