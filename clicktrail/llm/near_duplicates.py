"""Group documents whose sets of word 5-grams have a Jaccard similarity of 0.75 or more.

Each set is sorted rare-first: 5-grams that a count sketch over the corpus has
seen once, then seldom, then often. Two similar sets share a 5-gram within the
first quarter of both, so only these prefixes are joined, and of them only
5-grams that occur twice at all. Length, position and a comparison of counts
per hash class (which bounds the overlap behind the prefix) drop most pairs;
the others are verified once each on their whole sets.

Equal sets are one node. Within a group that shares a 5-gram, every set is
first compared with one hub only, the set with the least text of its own. Only
sets that this leaves in different components are then compared with each
other, so a large group of near copies isn't expanded into all its pairs, yet
no link between components is lost.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktrail.llm.components import connected_components
from clicktrail.llm.sketch import count_sketch, counter_bits, sketch_batches, text_bytes
from clicktrail.llm.stored import stored
from clicktrail.llm.text import LOWER, Spans, grams, mix, room, slices, value_hashes, whole_texts, words
from clicktrail.session import materialize

SIZE = 5
PERCENT = 75
OFTEN = 32
CLASSES = 16
PREFIX_BITS = 30


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct 5-grams of lower-cased words, in order, and the rows' ranges of them.

    A text of fewer words has its whole sequence as its only member; one without words has none.
    """
    data = LOWER[data]
    starts, ends, bounds = words(data, offsets)
    hashes, (row, left) = Spans(data).of(starts, ends), room(bounds)
    first = np.flatnonzero(left >= SIZE)
    found, rows = [grams(hashes, SIZE)[first]], [row[first]]
    for size in range(1, SIZE):
        short = np.flatnonzero(np.diff(bounds) == size)
        found.append(mix(grams(hashes, size)[bounds[short]] + np.uint64(size)))
        rows.append(short)
    found, rows = np.concatenate(found), np.concatenate(rows)
    order = np.lexsort((found, rows))
    found, rows = found[order], rows[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (rows[1:] != rows[:-1])
    return found[new], np.searchsorted(rows[new], np.arange(len(offsets)))


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values))


def _least(total: Column) -> Column:
    """Whether ``overlap`` of two sets with ``total`` members reaches the similarity."""
    return (100 + PERCENT) * F.col("overlap") >= PERCENT * total


def _steps(expected: float) -> tuple[int, ...]:
    """Counts that part seldom 5-grams from more common ones.

    In a large corpus each counter also holds some other 5-grams. The steps rise
    by their usual number: about half of the 5-grams that occur once then stay
    below the second step, enough to fill a prefix, and repeated ones don't.
    """
    others = round(1.15 * expected / (1 << counter_bits(expected)))
    return tuple(sorted({2, 2 + others, OFTEN + others}))


def _profiles(texts: DataFrame) -> DataFrame:
    """For each document: its set's id and size, counts per hash class, and the prefix's repeated 5-grams with places."""
    expected = text_bytes(texts) / 7
    seen = texts.sparkSession.sparkContext.broadcast(
        count_sketch(texts, lambda d, o: shingle_sets(d, o)[0], expected, _steps(expected)))

    def run(batches):
        for batch, data, offsets in slices(batches):
            sets, bounds = shingle_sets(data, offsets)
            row, _ = room(bounds)
            size = np.diff(bounds)
            total = np.append(np.zeros(1, np.uint64), np.cumsum(mix(sets + np.uint64(7)), dtype=np.uint64))
            name = mix((total[bounds[1:]] - total[bounds[:-1]]) * np.uint64(3) + size.astype(np.uint64)).view(np.int64)
            classes = np.bincount(row * CLASSES + (sets % np.uint64(CLASSES)).astype(np.int64), minlength=CLASSES * len(size))
            often = seen.value.level(sets)
            order = np.argsort(row * 4 + often, kind="stable")
            place = np.arange(len(sets)) - bounds[row]
            first = (place <= (size - -(-PERCENT * size // 100))[row]) & (often[order] > 0)
            kept = np.concatenate([[0], np.cumsum(first)])[bounds]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(name, mask=size == 0), pa.array(size.astype(np.int64)),
                 _lists(classes.astype(np.int32), np.arange(len(size) + 1) * CLASSES),
                 _lists(sets[order][first].view(np.int64), kept), _lists(place[first].astype(np.int32), kept)],
                ["doc", "set", "size", "classes", "grams", "places"])

    return texts.mapInArrow(run, T.StructType([
        texts.schema["doc"], T.StructField("set", T.LongType()), T.StructField("size", T.LongType()),
        T.StructField("classes", T.ArrayType(T.IntegerType())), T.StructField("grams", T.ArrayType(T.LongType())),
        T.StructField("places", T.ArrayType(T.IntegerType()))]))


def _postings(nodes: DataFrame) -> DataFrame:
    """``gram``, ``set``, ``size`` and ``place`` of the prefixes' 5-grams, almost all of which occur in several sets.

    The corpus sketch lets more 5-grams pass that occur once the larger the
    corpus, and all those of exact copies. A second one over the distinct
    sets' prefixes, with counters of its own, keeps most of them out of the joins.
    """
    def grams_of(batches):
        return (mix(batch.column("grams").flatten().to_numpy().view(np.uint64)) for batch in batches)

    number = nodes.agg(F.sum(F.size("grams"))).first()[0] or 0
    seen = nodes.sparkSession.sparkContext.broadcast(
        sketch_batches(nodes.select("grams"), grams_of, number, max_bits=PREFIX_BITS))

    def run(batches):
        for batch in batches:
            row = np.repeat(np.arange(batch.num_rows), batch.column("grams").value_lengths().to_numpy())
            found = batch.column("grams").flatten().to_numpy()
            kept = np.flatnonzero(seen.value(mix(found.view(np.uint64))))
            own = pa.array(row[kept])
            yield pa.RecordBatch.from_arrays(
                [pa.array(found[kept]), batch.column("set").take(own), batch.column("size").take(own),
                 batch.column("places").flatten().take(pa.array(kept))], ["gram", "set", "size", "place"])

    return nodes.select("set", "size", "grams", "places").mapInArrow(run, "gram long, set long, size long, place int")


def _may_link(a: str, b: str) -> Column:
    """Length and position filters for two postings of one 5-gram."""
    n, m, i, j = (F.col(f"{x}.{c}") for c in ("size", "place") for x in (a, b))
    short = (100 * F.least(n, m) >= PERCENT * F.greatest(n, m))
    return short & ((100 + PERCENT) * F.least(n - i, m - j) >= PERCENT * (n + m))


def _verify(pairs: DataFrame, nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the pairs ``a``, ``b`` of sets that are similar enough."""
    sides = [nodes.select(F.col("set").alias(x), F.struct("doc", "size", "classes").alias(f"{x}_node")) for x in "ab"]
    shared = F.aggregate(F.zip_with("a_node.classes", "b_node.classes", lambda x, y: F.least(x, y)), F.lit(0), lambda s, x: s + x)
    likely = materialize(
        pairs.join(sides[0], "a").join(sides[1], "b").withColumn("overlap", shared)
        .where(_least(F.col("a_node.size") + F.col("b_node.size")))
        .select("a", "b", F.col("a_node.doc").alias("a_doc"), F.col("b_node.doc").alias("b_doc")))
    wanted = likely.select(F.col("a_doc").alias("doc")).union(likely.select("b_doc")).distinct()

    # A filter on ids picks the documents at the scan; the joins below drop what it lets through by chance.
    needed = texts.sparkSession.sparkContext.broadcast(
        count_sketch(wanted.select(F.col("doc").cast("string").alias("text")), whole_texts, wanted.count(), (1,)))

    def run(batches):
        picked = (batch.filter(pa.array(needed.value(value_hashes(batch.column("doc"))))) for batch in batches)
        for batch, data, offsets in slices(picked):
            sets, bounds = shingle_sets(data, offsets)
            yield pa.RecordBatch.from_arrays([batch.column("doc"), _lists(sets.view(np.int64), bounds)], ["doc", "members"])

    sets = texts.mapInArrow(run, T.StructType([texts.schema["doc"], T.StructField("members", T.ArrayType(T.LongType()))]))
    a, b = (sets.select(F.col("doc").alias(f"{x}_doc"), F.col("members").alias(f"{x}_set")) for x in "ab")
    return (likely.join(a, "a_doc").join(b, "b_doc").withColumn("overlap", F.size(F.array_intersect("a_set", "b_set")))
            .where(_least(F.size("a_set") + F.size("b_set"))).select("a", "b").distinct())


def similar_groups(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Id, ``n_shingles`` and ``component_id`` of each document.

    ``component_id`` is the smallest id that links lead to, the document's own
    included. A null or blank text has no members and no links. Rows with one
    id are one document and should have one text; rows without an id are left out.
    """
    texts = docs.select(F.col(id_column).alias("doc"), F.col("text")).where(F.col("doc").isNotNull())
    profiles = stored(_profiles(texts), "profiles")
    nodes = stored(profiles.where("set IS NOT NULL").groupBy("set")
                   .agg(F.min(F.struct("doc", "size", "classes", "grams", "places")).alias("x")).select("set", "x.*"), "sets")
    postings = _postings(nodes)
    hubs = (postings.groupBy("gram").agg(F.min(F.struct("place", "set", "size")).alias("h"), F.count(F.lit(1)).alias("sets"))
            .where("sets > 1").select("gram", *(F.col(f"h.{c}").alias(f"hub_{c}") for c in ("set", "size", "place"))))
    postings = stored(postings.join(hubs, "gram"), "postings")
    pairs = (postings.where("set <> hub_set").select(F.struct("set", "size", "place").alias("p"), F.struct(
                 *(F.col(f"hub_{c}").alias(c) for c in ("set", "size", "place"))).alias("h"))
             .where(_may_link("p", "h"))
             .select(F.least("p.set", "h.set").alias("a"), F.greatest("p.set", "h.set").alias("b")).distinct())
    links = materialize(_verify(pairs, nodes, texts))
    labels = connected_components(links)

    own = F.coalesce("label", "set")
    placed = (postings.withColumnRenamed("hub_set", "hub")
              .join(labels.withColumnRenamed("node", "set"), "set", "left").withColumn("label", own)
              .join(labels.select(F.col("node").alias("hub"), F.col("label").alias("hub_label")), "hub", "left")
              .withColumn("apart", F.col("label") != F.coalesce("hub_label", "hub"))
              # Sets of similar size lie in the same class of sizes or in the next.
              .withColumn("scale", F.floor(F.log(F.col("size").cast("double")) / F.log(F.lit(100 / PERCENT))).cast("int")))
    placed = stored(placed.select("gram", "set", "size", "place", "label", "apart", "scale"), "placed")
    mixed = placed.where("apart").select("gram").distinct()
    others = placed.join(mixed, "gram").withColumn("scale", F.explode(F.array(*(F.col("scale") + k for k in (-1, 0, 1)))))
    across = (placed.where("apart").alias("p").join(others.alias("o"), (F.col("p.gram") == F.col("o.gram"))
                                                   & (F.col("p.scale") == F.col("o.scale")) & (F.col("p.label") != F.col("o.label"))
                                                   & (~F.col("o.apart") | (F.col("p.set") < F.col("o.set"))) & _may_link("p", "o"))
              .select(F.least("p.set", "o.set").alias("a"), F.greatest("p.set", "o.set").alias("b")).distinct())
    more = materialize(_verify(across, nodes, texts))
    if not more.isEmpty():
        labels = connected_components(links.union(more))

    named = nodes.select("set", "doc").join(labels.withColumnRenamed("node", "set"), "set", "left").withColumn("label", own)
    first = named.groupBy("label").agg(F.min("doc").alias("component"))
    component = named.join(first, "label").select("set", "component")
    return profiles.select("doc", "set", "size").join(component, "set", "left").select(
        F.col("doc").alias(id_column), F.col("size").alias("n_shingles"), F.coalesce("component", "doc").alias("component_id"))


def near_duplicate_groups(spark, root: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return similar_groups(spark.read.parquet(f"{root}/documents.parquet"))
