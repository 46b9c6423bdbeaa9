"""Clean a corpus for language-model training and pack it into sequences.

Stages, each on what the one before it kept: language identification (texts in
no language go), removal of repeated multi-line passages, one document of each
near-duplicate group, removal of passages that an earlier document has, and
packing. ``run`` writes every stage's result as Parquet in the shared folder and
reads it again, so no stage repeats the work of another.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.language import UNKNOWN, held_out, identify, train
from clicktrail.llm.line_dedup import remove_repeated_lines
from clicktrail.llm.near_duplicates import similar_groups
from clicktrail.llm.packing import pack, tokenizer_json
from clicktrail.llm.stored import stored
from clicktrail.llm.substring_dedup import remove_repeated_passages
from clicktrail.session import new_work_dir


def _with_text(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The columns of the documents, with the length of a changed text brought up to date."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(columns) if "n_chars" in columns else docs.select(columns)


def keep_languages(spark, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a text in some language; missing language labels are filled in.

    Without labelled texts to learn from, documents with a letter stay as they are.
    """
    network = train(docs, ~held_out())
    if network is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    known = identify(docs, network).where(F.col("lang_pred") != UNKNOWN)
    return known.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def drop_repeated_lines(spark, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without multi-line passages that occur earlier; those left with nothing go."""
    # Stored first: Spark would move the filter below the cutting of texts and cut them anew for every line.
    return _with_text(stored(remove_repeated_lines(docs), "lines").where("n_removed = 0 OR text <> ''"), docs.columns)


def drop_near_duplicates(spark, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each near-duplicate group."""
    first = similar_groups(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi")


def drop_repeated_passages(spark, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has; those left with nothing go."""
    cut = remove_repeated_passages(docs, layout=True).where("n_removed < n_words")
    return _with_text(cut.withColumn("text", F.when(F.col("n_removed") == 0, F.col("text")).otherwise(F.col("kept"))), docs.columns)


def pack_sequences(spark, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents' token ids with their places in the training sequences."""
    return pack(docs, tokenizer_json())


STAGES = [("language identification", keep_languages), ("line dedup", drop_repeated_lines),
          ("near duplicates", drop_near_duplicates), ("substring dedup", drop_repeated_passages), ("packing", pack_sequences)]


def run(spark, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
