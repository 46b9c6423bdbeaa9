"""Remove passages of several lines that other documents or places repeat.

A hash over each line and the next finds the pairs of adjacent lines that occur
more than once in the corpus. Texts are cut where pairs that occurred earlier
begin and end, so a passage of two lines or more is found whole wherever it
stands. Only pairs whose text has been compared count as equal.
Only DataFrame functions are used.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.text import free_name


def _repeated_pairs(docs: DataFrame, id_column: str) -> DataFrame:
    """``id_column`` and ``places``: the first lines of pairs whose hash occurs more than once."""
    lines = F.col("lines")
    hashes = F.transform(F.slice(lines, 1, F.size(lines) - 1), lambda line, i: F.xxhash64(line, F.get(lines, i + 1)))
    # The outer form: else Spark tests the list for emptiness right at the scan, where it would build it once more.
    pairs = (docs.where(F.col("text").contains("\n") & F.col(id_column).isNotNull())
             .select(F.col(id_column).alias("doc"), F.split("text", "\n", -1).alias("lines"))
             .select("doc", F.posexplode_outer(hashes).alias("at", "hash")))
    again = pairs.groupBy("hash").count().where("count > 1").select("hash")
    return pairs.join(again, "hash", "left_semi").groupBy(F.col("doc").alias(id_column)).agg(F.collect_set("at").alias("places"))


def remove_repeated_lines(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``docs`` with ``text`` freed of repeated passages, ``n_lines`` and ``n_removed``.

    Two adjacent lines go if the same two occur earlier, by id and then by
    place, without overlapping them; so the first occurrence of every line
    stays. A null text stays null and has no lines; an empty one has one.
    Repeated rows of one id count as one document, and rows without an id are
    left as they are. Columns named ``n_lines`` and ``n_removed`` are replaced.
    """
    docs = docs.drop("n_lines", "n_removed")
    lines = F.col("lines")
    bodies = F.transform("places", lambda at: F.struct(
        F.col("doc"), at.alias("at"), F.concat(F.get(lines, at), F.lit("\n"), F.get(lines, at + 1)).alias("body")))
    # A left join, and ids taken from the list: Spark then moves no filter below it, and this join and the last share one shuffle of the texts.
    likely = (docs.join(_repeated_pairs(docs, id_column), id_column, "left")
              .select(F.col(id_column).alias("doc"), "places", F.when(F.col("places").isNotNull(), F.split("text", "\n", -1)).alias("lines"))
              .select(F.explode_outer(bodies).alias("pair")).select("pair.*").where("doc IS NOT NULL AND body IS NOT NULL")
              .repartition("body"))  # Both uses below then share one shuffle.
    first = (likely.groupBy("body").agg(F.min(F.struct("doc", "at")).alias("first"), F.count("*").alias("copies"))
             .where("copies > 1").drop("copies"))
    gone, lines, kept = (free_name(docs.columns, c) for c in ("gone", "lines", "kept"))
    removed = (likely.join(first, "body").where("doc != first.doc OR at > first.at + 1")
               .groupBy(F.col("doc").alias(id_column)).agg(F.flatten(F.collect_set(F.array("at", F.col("at") + 1))).alias(gone)))
    split = (docs.join(removed, id_column, "left")
             .withColumn(lines, F.when(F.col(gone).isNotNull(), F.split("text", "\n", -1)))
             .withColumn(kept, F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)))
    text = F.when(F.col(gone).isNull(), F.col("text")).otherwise(F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n"))
    count = F.when(F.col("text").isNull(), 0).otherwise(F.length("text") - F.length(F.replace("text", F.lit("\n"))) + 1)
    return split.select(*(text.alias("text") if c == "text" else F.col(c) for c in docs.columns),
                        count.cast("long").alias("n_lines"),
                        F.when(F.col(gone).isNull(), 0).otherwise(F.size(lines) - F.size(kept)).cast("long").alias("n_removed"))


def line_chunk_dedup(spark, root: str) -> DataFrame:
    """Every document's text without multi-line passages that occur earlier in the corpus."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return remove_repeated_lines(docs)
