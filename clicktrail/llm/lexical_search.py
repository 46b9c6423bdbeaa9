"""Rank documents by the words they share with given items, exactly and in whole numbers.

The items' terms are dealt to a few owners, rare terms first. A bundle of items
visits the owners in turn for every block of documents: it carries the scores
found so far, each owner adds what its terms contribute, and documents that can
no longer reach the block's best k are left behind. The last step merges the
blocks' lists. Only postings of the items' terms ever leave a document.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.llm.stored import stored
from clicktrail.llm.text import LOWER, slices, text_array, words
from clicktrail.session import materialize
from clicktrail.sources.tables import read_table

K = 10
OWNERS = 4
DOCUMENT_BLOCK = 8192
ITEM_BUNDLE = 5000
# Everything in ASCII but letters and digits parts terms.
BETWEEN_TERMS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
# No term of a document adds as much as its weight times this.
MOST = 1_000_000
SCORES = "block long, item long, doc long, score long"


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """All terms of a slice of texts in order, and each row's range of them."""
    starts, ends, bounds = words(data, offsets, BETWEEN_TERMS)
    at = np.concatenate([[0], np.cumsum(ends - starts)])
    return text_array(LOWER[data[~BETWEEN_TERMS[data]]], at), bounds


def item_terms(items: DataFrame, id_column: str = "item_id") -> DataFrame:
    """``item`` and ``term``: the distinct terms of each item."""
    def run(batches):
        for batch, data, offsets in slices(batches):
            terms, bounds = _terms(data, offsets)
            rows = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
            yield pa.RecordBatch.from_arrays([batch.column("item").take(pa.array(rows)), terms], ["item", "term"])

    texts = items.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("item"), "text")
    return texts.mapInArrow(run, "item long, term string").distinct()


def count_terms(docs: DataFrame, vocabulary: list[str], id_column: str = "doc_id") -> DataFrame:
    """``doc``, ``n`` (its terms with repeats), and ``terms`` and ``counts`` of those in the vocabulary."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches):
        known = pa.array(shared.value, pa.string())
        for batch, data, offsets in slices(batches):
            terms, bounds = _terms(data, offsets)
            found = pc.fill_null(pc.index_in(terms, known), -1).to_numpy()
            row = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
            pairs, counts = np.unique((row * len(known) + found)[found >= 0], return_counts=True)
            ends = np.searchsorted(pairs, np.arange(len(offsets)) * len(known)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(ends, pa.array(v.astype(np.int32))) for v in (pairs % max(len(known), 1), counts)]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(np.diff(bounds), pa.int64()), *lists], ["doc", "n", "terms", "counts"])

    texts = docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("doc"), "text")
    counted = texts.mapInArrow(run, "doc long, n long, terms array<int>, counts array<int>")
    return counted.groupBy("doc").agg(F.max(F.struct("n", "terms", "counts")).alias("all")).select("doc", "all.*")


def _visit(bundle: dict[int, np.ndarray], later: dict[int, int], k: int):
    """What an owner does with a block: add its postings to the scores that the bundle brings.

    ``bundle`` has the owner's terms of each item, ``later`` the most that other owners may still add.
    """
    def visit(key: tuple, scores: pa.Table, postings: pa.Table) -> pa.Table:
        term, doc, value = (postings.column(c).to_numpy() for c in ("term", "doc", "value"))
        item, carried, score = (scores.column(c).to_numpy() for c in ("item", "doc", "score"))
        docs = np.unique(np.concatenate([doc, carried]))
        order = np.argsort(term, kind="stable")
        term, place, value = term[order], np.searchsorted(docs, doc[order]), value[order]
        order = np.argsort(item, kind="stable")
        item, carried, score = item[order], np.searchsorted(docs, carried[order]), score[order]
        found = []
        for name, terms in bundle.items():
            total = np.zeros(len(docs), np.int64)
            mine = slice(*np.searchsorted(item, [name, name + 1]))
            total[carried[mine]] = score[mine]
            for a, b in zip(np.searchsorted(term, terms), np.searchsorted(term, terms, "right"), strict=True):
                total[place[a:b]] += value[a:b]
            left = np.flatnonzero(total)
            if len(left) > k:
                left = left[total[left] + later[name] >= np.partition(total[left], -k)[-k]]
            found.append((np.full(len(left), name), docs[left], total[left]))
        columns = [np.concatenate(c).astype(np.int64) for c in zip(*found, strict=True)]
        return pa.table([np.full(len(columns[0]), key[0].as_py()), *columns], ["block", "item", "doc", "score"])

    return visit


def _rank_bundle(docs: DataFrame, asked: list, k: int, owners: int, id_column: str) -> DataFrame:
    """Scores of each block's best documents for the items of one bundle, given as (item, term)."""
    spark = docs.sparkSession
    vocabulary = sorted({term for _, term in asked})
    counted = stored(count_terms(docs, vocabulary, id_column), "terms").where("n > 0")
    documents, length = counted.agg(F.count("*"), F.sum("n")).first()
    holding = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())

    weights, postings, every = {}, 0, sum(holding.values())
    for term in sorted(holding, key=lambda t: (holding[t], t)):  # Each owner gets about as many postings.
        owner = owners * postings // every
        weights[term] = owner, math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[term] + 1)))
        postings += holding[term]
    number = {term: at for at, term in enumerate(vocabulary)}
    bundle = {}
    for item, term in asked:
        bundle.setdefault(item, []).append(number[term])

    owned = spark.createDataFrame([(t, *w) for t, w in weights.items()], "term int, owner int, weight long")
    blocks = -(-documents // DOCUMENT_BLOCK) or 1
    block = F.pmod(F.xxhash64("doc"), F.lit(blocks)).cast("long")
    value = F.expr(f"weight * ((1000000000L * count) div (1000L * count + 8 * (100 - 90 + ((90 * n * {documents}L) div {length or 1}L))))")
    rows = (counted.select(block.alias("block"), "doc", "n", F.explode(F.arrays_zip("terms", "counts")).alias("p"))
            .select("block", "doc", "n", F.col("p.terms").alias("term"), F.col("p.counts").alias("count"))
            .join(F.broadcast(owned), "term").select("block", "doc", "term", "owner", value.alias("value")))
    scores = spark.createDataFrame([], SCORES)
    for owner in range(owners):
        mine = {item: np.array(sorted(t for t in terms if weights.get(t, (-1,))[0] == owner), int) for item, terms in bundle.items()}
        later = {item: MOST * sum(weights[t][1] for t in terms if t in weights and weights[t][0] > owner) for item, terms in bundle.items()}
        scores = (scores.groupBy("block").cogroup(rows.where(F.col("owner") == owner).groupBy("block"))
                  .applyInArrow(_visit(mine, later, k), SCORES))
    return scores


def rank_documents(docs: DataFrame, items: DataFrame, k: int = K, owners: int = OWNERS, id_column: str = "doc_id",
                   item_column: str = "item_id") -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of each item's ``k`` best documents.

    Terms are runs of ASCII letters, digits and any other characters beyond
    ASCII; only A to Z are lower-cased. Rare terms and short documents count
    more, repeats in a document ever less. Equal scores go to the smaller id;
    documents that share no term aren't listed. Null and empty texts have no
    terms. Rows without an id are left out. Of repeated rows of one document the
    one with most terms counts; an item's repeated rows count as one with all
    their terms. Ids are whole numbers; other columns don't matter.
    """
    terms = materialize(item_terms(items, item_column))
    bundles = -(-terms.select("item").distinct().count() // ITEM_BUNDLE)
    scores = items.sparkSession.createDataFrame([], SCORES)
    for number in range(bundles):
        asked = terms.where(F.pmod(F.xxhash64("item"), F.lit(bundles)) == number).collect()
        if asked:
            scores = scores.unionByName(_rank_bundle(docs, asked, k, owners, id_column))
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc")
    return (scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select(F.col("item").alias(item_column), "rank", F.col("doc").alias(id_column), "score"))


def benchmark_matches(spark, root: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    return rank_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
