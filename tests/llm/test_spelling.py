"""Words one letter apart against all pairs. All words are made up for the test."""

import random
import re
from collections import Counter

import pytest

from clicktrail.llm import spelling


def one_apart(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[k + (len(a) >= len(b)):] == b[k + (len(b) >= len(a)):]


def brute_force(texts):
    n = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n, joined = Counter(), n
    for w, c in joined.items():
        n[re.sub("[A-Z]+", lambda m: m[0].lower(), w)] += c
    n = {w: c for w, c in n.items() if len(w) >= 7 and c >= 2}
    near = {w: [v for v in n if one_apart(w, v)] for w in n}
    form = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: v if v and n[v] >= 10 * n[w] else None for w, v in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, str(form[w]), root(w), n[w], len(near[w]), str(form[w] and n[form[w]])) for w in n)


def variants(word, rng, letters):
    k = rng.randrange(len(word))
    return rng.choice([word[:k] + word[k + 1:], word[:k] + rng.choice(letters) + word[k:], word[:k] + rng.choice(letters) + word[k + 1:]])


@pytest.mark.parametrize("long", [48, 9])
def test_neighbours_equal_all_pairs(spark, monkeypatch, long):
    monkeypatch.setattr(spelling, "LONG", long)
    rng = random.Random(long)
    texts = [None, "", "12 . !", "tiny tiny", "Straße-ÉTUDES ÉTUDES; études STRASSES strasses"]
    for letters in ("ab", "abcdefghÀéÿ"):
        for _ in range(12):
            word = "".join(rng.choices(letters, k=rng.randint(6, 13)))
            family = [word] + [variants(word, rng, letters) for _ in range(6)]
            family += [variants(family[1], rng, letters) for _ in range(3)]
            texts += [" ".join([w] * c) for w, c in zip(family, [300, 30, 2, 3, 30, 2, 1, 2, 3, 2])]
    giant = "".join(rng.choices("abé", k=3000))
    texts += [f"{w} {w}" for w in (giant, giant[1:], giant[:-1], giant[:1500] + "z" + giant[1500:], giant[:7] + "z" + giant[8:], giant[:7] + giant[9:])]
    texts += texts[-40:]
    docs = spark.createDataFrame([(t, "own", 0) for t in texts], "text string, word string, n int").repartition(3)
    got = sorted((r.word, str(r.form), r.root, r.n, r.n_near, str(r.form_n)) for r in spelling.spelling_variants(docs).collect())
    assert got == brute_force(texts)


def test_no_texts_have_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
