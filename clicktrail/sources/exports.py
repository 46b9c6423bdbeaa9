"""Raw JSON-lines exports: a pixel event store by date and hour, and a quarantine for unusable lines.

A line is usable if it is exactly one JSON object with an id and a valid
wall-clock time. Every line goes either to the store or to the quarantine.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktrail import schemas as S
from clicktrail.functions.time import wall_clock_ts
from clicktrail.session import materialize, new_work_dir
from clicktrail.sources.sinks import PERIOD_COLUMNS, append_new, path_exists, read_period_table
from clicktrail.sources.tables import read_table

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
KEY_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ("id", "log_date_time")])
STORE_SCHEMA = T.StructType([*S.PIXEL_EVENT_SCHEMA.fields, T.StructField("event_ts", T.TimestampNTZType())])
QUARANTINE_COLUMNS = ["source_table", "line_id", "file_name", "reason", "line"]
QUARANTINE_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in QUARANTINE_COLUMNS])
PAYLOADS = ["page_view", "view_content", "add_to_cart", "purchased", "catalog"]
PAYLOAD_FIELDS = list(dict.fromkeys([*S.PURCHASE_FIELDS, "availability", "description", "image_link", "link", "product_type", "brand"]))


def _one_object(line):
    """Whether a text is exactly one JSON object.

    The parser ignores what follows a finished value. Text that ends the list
    around it early makes both lists equally long, so the two sizes differ by
    one only if the line is a single value.
    """
    alone, followed = (F.size(F.from_json(F.concat(F.lit("["), line, F.lit(end)), "array<string>", STRICT_JSON)) for end in ("]", ",0]"))
    return F.coalesce(line.rlike(r"^\s*\{") & (alone == 1) & (followed == 2), F.lit(False))


def read_lines(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """``lines`` with its ``record`` and the ``reason`` why it is unusable (NULL if it is usable)."""
    record = F.from_json("line", schema, STRICT_JSON)
    no_id = F.coalesce(F.trim("record.id") == "", F.lit(True))
    return lines.withColumn("record", record).withColumn(
        "reason", F.when(~_one_object(F.col("line")), "malformed").when(no_id, "no_id")
        .when(wall_clock_ts(F.col("record.log_date_time")).isNull(), "bad_time"))


def quarantine_lines(lines: DataFrame, source_table: str, table: str) -> None:
    """Add the unusable lines of an export to the quarantine; lines it holds already are not added again."""
    bad = read_lines(lines, KEY_SCHEMA).where("reason IS NOT NULL").withColumn("source_table", F.lit(source_table))
    append_new(bad.select(QUARANTINE_COLUMNS), table, QUARANTINE_SCHEMA, ["line_id"], ["source_table"])


def ingest_events(lines: DataFrame, table: str) -> None:
    """Add the usable events of an export to the store, one row per id.

    Of lines with one id, the smallest ``line_id`` counts; an id that is stored
    already stays as it is, whatever its period. Only the ids of the store are
    read for that. Late rows go to the period they happened in.
    """
    spark = lines.sparkSession
    good = read_lines(lines, S.PIXEL_EVENT_SCHEMA).where("reason IS NULL")
    events = good.groupBy("record.id").agg(F.min_by("record", "line_id").alias("record")).select("record.*")
    if path_exists(spark, table):
        events = events.join(read_period_table(spark, table, STORE_SCHEMA).select("id"), "id", "left_anti")
    ts = wall_clock_ts(F.col("log_date_time"))
    rows = events.select(*S.PIXEL_EVENT_SCHEMA.names, ts.alias("event_ts"), F.date_format(ts, "yyyy-MM-dd").alias("log_date"),
                         F.date_format(ts, "HH").alias("log_hour"))
    materialize(rows).hint("rebalance", *PERIOD_COLUMNS).write.mode("append").partitionBy(*PERIOD_COLUMNS).parquet(table)


def load_export(lines: DataFrame, source_table: str, table: str, quarantine: str) -> None:
    """Put every line of a pixel event export either into the store or into the quarantine."""
    ingest_events(lines, table)
    quarantine_lines(lines, source_table, quarantine)


def flat_events(events: DataFrame) -> DataFrame:
    """Stored events with the fields of their payload as columns, NULL where it has no such field."""
    kind = F.coalesce(*(F.when(F.col(p).isNotNull(), F.lit(p)) for p in PAYLOADS))

    def field(name):
        return F.coalesce(*(F.when(F.col("kind") == p, F.col(f"{p}.{name}")) for p in PAYLOADS if name in events.schema[p].dataType.names))

    return events.withColumn("kind", kind).select(
        "id", "source_type_code", "event_code", "log_date_time", "iso_date", "event_ts", *PERIOD_COLUMNS,
        *(field(name).alias(name) for name in PAYLOAD_FIELDS))


def ingest_pixel_events(spark: SparkSession, root: str) -> DataFrame:
    """Load the pixel event export into a fresh store and read it back with flat payloads.

    Lines that can't be loaded are kept in a quarantine beside it.
    """
    folder = new_work_dir(spark, "events")
    table = f"{folder}/pixel_events.parquet"
    load_export(read_table(spark, root, "pixel_event_lines"), "pixel_event_lines", table, f"{folder}/quarantine")
    return flat_events(read_period_table(spark, table, STORE_SCHEMA))


def quarantine_export_lines(spark: SparkSession, root: str) -> DataFrame:
    """Put the unusable lines of both exports into a fresh quarantine and read it back."""
    table = f"{new_work_dir(spark, 'quarantine')}/lines"
    for name in ("pixel_event_lines", "ad_click_lines"):
        quarantine_lines(read_table(spark, root, name), name, table)
    return spark.read.schema(QUARANTINE_SCHEMA).option("basePath", table).parquet(table).select(QUARANTINE_COLUMNS)
