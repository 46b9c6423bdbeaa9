"""Common 5-grams stay out of the joins, also when the counters of the corpus are crowded."""

import random

from clicktrail.llm import near_duplicates, sketch


def test_crowded_counters_keep_common_shingles_out_of_prefixes(spark, monkeypatch):
    # Random words stand for text; each phrase is in 24 texts.
    monkeypatch.setattr(sketch, "MAX_BITS", 18)
    draw = random.Random(5)
    phrases = [" ".join(f"p{k}w{i}" for i in range(5)) for k in range(50)]
    texts = []
    for doc in range(600):
        words = [f"{draw.getrandbits(24):06x}" for _ in range(1200)]
        for k in (doc % 50, (doc // 50 + doc) % 50):
            words[20 * k:20 * k] = phrases[k].split()
        texts.append((doc, " ".join(words)))
    docs = spark.createDataFrame(texts, "doc long, text string").repartition(4)
    shared = near_duplicates._profiles(docs).selectExpr("explode(grams) AS gram").groupBy("gram").count().where("count >= 5").count()
    assert shared <= 2
