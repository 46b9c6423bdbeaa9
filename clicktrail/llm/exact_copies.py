"""Find documents whose whole texts are equal, also across later deliveries.

The files of a table are read as a stream into keyed state on disk that never
expires: for each digest of a text, how many rows have it and which row stays,
with that row's file and place in it. A later run with the same checkpoint reads
only new files. Digests only nominate copies: where rows share one, their texts
are compared in full. Only DataFrame functions are used.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.stored import stored
from clicktrail.session import new_work_dir
from clicktrail.sources.tables import read_table
from clicktrail.streaming.streams import stream_table

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Else every partition reserves several megabytes of disk, however small its state.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
FILES_AT_ONCE = 10_000
# A group with more than this share of all rows is joined by broadcast; there are fewer than 1 / share of them.
LARGE_SHARE = 0.001


def sha256(text: Column) -> Column:
    """The 32 bytes of a text's SHA-256."""
    return F.unhex(F.sha2(text, 256))


def _rows(docs: DataFrame, id_column: str, digest: Callable[[Column], Column]) -> DataFrame:
    """Digest and text of each row, and ``place``: its id, file and position there. A null text is an empty one."""
    text = F.coalesce(F.col("text"), F.lit(""))
    place = F.struct(F.col(id_column).alias("id"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    return docs.select(digest(text).alias("digest"), text.alias("text"), place.alias("place"))


def _groups(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"), F.max("place").alias("keep"))


def update_state(rows: DataFrame, checkpoint: str) -> DataFrame:
    """Add a stream of rows to the state under ``checkpoint``; returns all of it: digest, copies, keep."""
    spark = rows.sparkSession
    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    try:
        for name, value in STATE_SETTINGS.items():
            spark.conf.set(name, value)
        (_groups(rows, "digest").writeStream.format("noop").outputMode("update").trigger(availableNow=True)
         .option("checkpointLocation", checkpoint).start().awaitTermination())
        state = spark.read.format("statestore").load(checkpoint)
        return stored(state.select("key.digest", F.col("value.count").alias("copies"), F.col("value.max").alias("keep")), "digests")
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _decide(rows: DataFrame, state: DataFrame) -> DataFrame:
    """Rows with the state of their digest; no group of copies is gathered in one task."""
    total = state.agg(F.sum("copies")).first()[0] or 0
    large = F.col("copies") > total * LARGE_SHARE
    rows = rows.drop("text")
    return (rows.join(F.broadcast(state.where(large)), "digest")
            .unionByName(rows.join(state.where(~large), "digest")))


def find_copies(spark, root: str, table: str = "documents", checkpoint: str | None = None, id_column: str = "doc_id",
                digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """For each row of a table of ``text``: ``keep_id``, ``group_size``, ``kept``, ``digest``, and its ``file`` and ``row``.

    Of equal texts the row with the largest id stays; of rows that share that
    id, one. Rows without an id stay only if no equal text has one. A null text
    equals an empty one; every row counts in ``group_size``. With ``checkpoint``,
    a folder in shared storage, files that an earlier run has seen aren't read
    into the state again. Other columns don't matter.
    """
    docs = read_table(spark, root, table)
    stream = stream_table(spark, root, table, docs.schema, FILES_AT_ONCE)
    state = update_state(_rows(stream, id_column, digest), checkpoint or new_work_dir(spark, "copies"))
    rows = _rows(docs, id_column, digest)
    # Copies are merged before the shuffle, so each task hands on a text once.
    texts = rows.select("digest", "text").distinct()
    mixed = stored(texts.groupBy("digest").count().where("count > 1").select("digest"), "mixed")
    if mixed.isEmpty():
        decided = _decide(rows, state)
    else:
        apart = rows.join(mixed, "digest", "left_semi")
        by_text = apart.join(_groups(apart, "digest", "text"), ["digest", "text"]).drop("text")
        decided = _decide(rows.join(mixed, "digest", "left_anti"), state.join(mixed, "digest", "left_anti")).unionByName(by_text)
    return decided.select(F.col("place.id").alias(id_column), F.col("keep.id").alias("keep_id"), F.col("copies").alias("group_size"),
                          (F.col("place") == F.col("keep")).alias("kept"), "digest", "place.file", "place.row")


def exact_copies(spark, root: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    return find_copies(spark, root).select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
