"""Ranked search against a plain scoring of every document. All texts are made up for the test."""

import math
import random
import re
from collections import Counter

import pytest

from clicktrail.llm import lexical_search
from clicktrail.llm.lexical_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, k):
    counts = {i: Counter(terms(t)) for i, t in docs if i is not None}
    size = {i: sum(c.values()) for i, c in counts.items()}
    documents, length = sum(n > 0 for n in size.values()), sum(size.values())
    holding = Counter(t for c in counts.values() for t in c)
    asked = {}
    for i, t in items:
        asked.setdefault(i, set()).update(terms(t))
    out = []
    for item, wanted in asked.items():
        scores = {}
        for i, c in counts.items():
            m = 10 + 90 * size[i] * documents // length if length else 10
            scores[i] = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m))
                            for t in wanted if t in c)
        best = sorted((-s, i) for i, s in scores.items() if s)[:k]
        out += [(item, rank + 1, i, -s) for rank, (s, i) in enumerate(best)]
    return sorted(out)


@pytest.mark.parametrize("owners, block", [(1, 8192), (4, 16)])
def test_scores_equal_a_plain_scoring(spark, monkeypatch, owners, block):
    monkeypatch.setattr(lexical_search, "DOCUMENT_BLOCK", block)
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdeÉé", k=rng.randint(1, 4))) for _ in range(150)]

    def text(n):
        return "".join(w.upper() * (rng.random() < .1) or w + rng.choice([" ", ", ", "-", "\n"]) for w in rng.choices(vocabulary, range(150, 0, -1), k=n))

    docs = [(i, text(rng.randint(1, 60))) for i in range(200)]
    docs += [(200, None), (201, ""), (202, "..."), (203, docs[0][1]), (204, docs[0][1]), (205, text(40_000)), (None, "a b c")]
    items = [(i, text(8)) for i in range(20)] + [(20, None), (21, "nowhere-to-be-found"), (22, vocabulary[0]), (22, vocabulary[1]), (23, docs[0][1])]
    got = rank_documents(spark.createDataFrame([(*d, 1, "own") for d in docs + docs[:3]], "doc_id long, text string, score int, item string").repartition(3),
                         spark.createDataFrame([(*i, 0) for i in items], "item_id long, text string, rank int"), k=5, owners=owners)
    assert sorted(map(tuple, got.collect())) == brute_force(docs, items, 5)


def test_empty_tables_give_no_ranks(spark):
    docs, items = (spark.createDataFrame([], f"{c} long, text string") for c in ("doc_id", "item_id"))
    one = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert rank_documents(docs, items).count() == rank_documents(docs, one).count() == 0
