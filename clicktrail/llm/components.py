"""Connected components of a graph given as edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``label`` (the component's smallest node) of all nodes of the edges ``a``, ``b``.

    Every pass takes the smallest label among a node's neighbours and then that
    label's own label, so long chains shrink by halves. Labels are checkpointed
    after each pass; no component is ever gathered in one place.
    """
    both = materialize(edges.select("a", "b").union(edges.select("b", "a")).distinct())
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label"))
    while True:
        labels = materialize(labels)
        near = (both.join(labels, both.b == labels.node).groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near")))
        lower = labels.join(near, "node").select("node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        top = lower.select(F.col("node").alias("label"), F.col("label").alias("top"))
        after = materialize(lower.join(top, "label").select("node", "old", F.least("label", "top").alias("label")))
        if after.where("old <> label").isEmpty():
            return after.select("node", "label")
        labels = after.select("node", "label")
