"""Training of the language network. All texts are made up for the test."""

import random

import numpy as np
from pyspark.sql import functions as F

from clicktrail.llm import language


def test_copies_of_a_text_count_once(spark):
    rows = [("".join(random.Random(k).choices(("abcde ", "vwxyz ")[k % 2], k=150)), ("aa", "bb")[k % 2]) for k in range(80)]
    once, often = (spark.createDataFrame(r, "text string, lang string") for r in (rows, rows + rows[:6] * 50))
    a, b = (language.train(docs, F.lit(True), rows=20) for docs in (once, often))
    assert all(np.array_equal(x, y) for x, y in zip(a.parameters, b.parameters, strict=True))
