"""Exact top-k search by inner product, over whole numbers.

Queries and vectors are dealt into blocks of bounded size and every pair of
blocks is scored by one group: term by term, a query's weight times the term's
postings is added to a dense array of scores. Each block pair keeps its best k
by partition selection, and a last step merges the blocks' lists.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

K = 20
SCALE = 64
QUERY_BLOCK = 2048
VECTOR_BLOCK = 8192
AT_ONCE = 128


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids in ascending order and their vectors, shorter ones filled with zeros."""
    table = table.combine_chunks().sort_by("id")
    ids = table.column("id").to_numpy()
    lists = table.column("terms").combine_chunks()
    sizes = lists.value_lengths().to_numpy()
    result = np.zeros((len(ids), max(sizes, default=0)), np.int64)
    result[np.arange(result.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    return ids, result


def _best(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """The best k vectors of one block for each query of another."""
    names, weights = _matrix(queries)
    ids, values = _matrix(vectors)
    found = [(names[:0], ids[:0], np.zeros(0, np.int64))]
    if len(ids) and len(names):
        terms = min(weights.shape[1], values.shape[1])
        top = float(np.abs(weights).max(initial=0)) * float(np.abs(values).max(initial=0)) * max(terms, 1)
        kind = np.int32 if top < 2 ** 31 else np.int64
        postings = []
        for column in np.ascontiguousarray(values[:, :terms].T.astype(kind)):
            rows = np.flatnonzero(column)
            postings.append((slice(None), column) if 4 * len(rows) > len(column) else (rows, column[rows]))
        for at in range(0, len(names), AT_ONCE):
            query = weights[at:at + AT_ONCE, :terms].astype(kind)
            scores = np.zeros((len(query), len(ids)), kind)
            for term, (rows, weight) in enumerate(postings):
                scores[:, rows] += query[:, term, None] * weight
            own = ids == names[at:at + AT_ONCE, None]
            keep = min(k + int(own.sum(1).max()), len(ids))
            # Ties go to the smaller id: with equal scores, the earlier column has the larger rank.
            if float(np.abs(scores).max()) * len(ids) < 2 ** 62:
                rank = scores.astype(np.int64) * len(ids) + np.arange(len(ids))[::-1]
                best = np.argpartition(rank, len(ids) - keep, 1)[:, len(ids) - keep:]
            else:
                best = np.argsort(-scores, 1, "stable")[:, :keep]
            row = np.repeat(np.arange(len(query)), keep)
            best = best.ravel()
            other = ~own[row, best]
            row, best = row[other], best[other]
            found.append((names[at + row], ids[best], scores[row, best].astype(np.int64)))
    return pa.table([np.concatenate(c) for c in zip(*found, strict=True)], ["query_id", "vec_id", "score"])


def top_k(vectors: DataFrame, is_query: Column, k: int = K, id_column: str = "vec_id",
          vector_column: str = "embedding", scale: int = SCALE) -> DataFrame:
    """The ``k`` best other rows of ``vectors`` for each row where ``is_query`` holds.

    A component x counts as floor(scale * x) and missing ones as 0. Returns
    query_id, rank (from 1), vec_id and score; equal scores go to the smaller
    id. Vectors that are null or hold null or non-finite components take no
    part, nor do rows without an id. Rows with the query's own id are not its
    results; a repeated row takes a place each time.
    """
    finite = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.where(F.col(vector_column).isNotNull() & finite & F.col(id_column).isNotNull())
            .select(F.col(id_column).cast("long").alias("id"), is_query.alias("asks"),
                    F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale)).alias("terms")))
    total, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks, query_blocks = -(-total // VECTOR_BLOCK) or 1, -(-asking // QUERY_BLOCK) or 1

    def every(count):
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def block(count):
        return F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")

    queries = rows.where("asks").select("id", "terms", block(query_blocks).alias("q"), every(blocks).alias("v"))
    others = rows.select("id", "terms", block(blocks).alias("v"), every(query_blocks).alias("q"))
    best = (queries.groupBy("q", "v").cogroup(others.groupBy("q", "v"))
            .applyInArrow(lambda a, b: _best(a, b, k), "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark, root: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    return top_k(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
