"""Corpus operators against brute force, on small tables with odd rows. All texts are made up for the test."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicktrail.llm import exact_search, language, line_dedup, near_duplicates, packing, quality, sentencepiece_backend
from clicktrail.llm import substring_dedup, suffix_dedup, url_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, n_removed string, at int"


def _texts():
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefgäé", k=rng.randint(1, 8))) for _ in range(300)]
    passage = " ".join(rng.choices(vocabulary, k=90))

    def prose(n):
        return " ".join(w + rng.choice(["", "", ".", "\n"]) for w in rng.choices(vocabulary, k=n))

    texts = [None, "", " \n\t ", "one", "one", "Two words", "a " * 600, "a " * 603, prose(4000)]
    base = prose(200)
    near = base.split(" ")
    near[50] = "changed"
    texts += [base, base, " ".join(near), base.upper()]
    texts += [prose(40) + " " + passage + " " + prose(30) for _ in range(8)] + [prose(60) for _ in range(20)]
    texts += ["abc\nabc\n", "abc\nabc\n\n", "abc\nabc", "GELDİ. GELDİ, geldi."]
    return dict(enumerate(texts))


@pytest.fixture(scope="module")
def texts():
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "own", None) for i, t in texts.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_passages_of_earlier_documents_go(docs, texts, none):
    first = {}
    for i, text in texts.items():
        w = WORD.findall(text or "")
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k:k + 13]), i)
    got = {r.doc_id: r for r in substring_dedup.remove_repeated_passages(docs).collect()}
    for i, text in texts.items():
        w = WORD.findall(text or "")
        keep = [True] * len(w)
        for k in range(len(w) - 12):
            if first[tuple(w[k:k + 13])] < i:
                keep[k:k + 13] = [False] * 13
        left = " ".join(x for x, y in zip(w, keep, strict=True) if y)
        assert (got[i].n_words, got[i].n_removed, got[i].kept) == (len(w), keep.count(False), left)
    assert substring_dedup.remove_repeated_passages(none).count() == 0
    whole = {r.doc_id: r for r in substring_dedup.remove_repeated_passages(docs, layout=True).collect()}
    assert all(r.kept == (texts[i] or "") for i, r in whole.items() if not r.n_removed)


def test_bytes_that_occur_elsewhere_go(docs, texts, none):
    count = Counter(b[k:k + 400] for t in texts.values() for b in [(t or "").encode()] for k in range(len(b) - 399))
    got = {r.doc_id: r for r in suffix_dedup.remove_repeated_bytes(docs).collect()}
    for i, text in texts.items():
        b = (text or "").encode()
        keep = bytearray(b"\1") * len(b)
        for k in range(len(b) - 399):
            if count[b[k:k + 400]] > 1:
                keep[k:k + 400] = bytes(400)
        left = bytes(x for x, y in zip(b, keep, strict=True) if y)
        runs = len(re.findall(b"\0+", bytes(keep)))
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans, bytes(got[i].kept)) == (len(b), len(b) - len(left), runs, left)
    assert suffix_dedup.remove_repeated_bytes(none).count() == 0


def test_suffix_arrays_find_equals_across_levels():
    rng = np.random.default_rng(0)
    keys = rng.integers(0, 3000, (20, 100, 2)).astype(">u8")
    keys[:, :, 0] %= 3
    family = suffix_dedup.SuffixArrays()
    for batch in keys:
        family.add(np.ascontiguousarray(batch).view("S16").ravel())
    flat = [tuple(k) for k in keys.reshape(-1, 2).tolist()]
    assert family.repeated().tolist() == [Counter(flat)[k] > 1 for k in flat] and len(family.levels) < 8


def test_near_duplicates_equal_all_pairs(docs, texts, none):
    sets = {}
    for i, text in texts.items():
        w = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k:k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
    top = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in range(i):
                if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                    top[i] = top[j] = min(top[i], top[j])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.similar_groups(docs).collect()}
    assert got == {i: (len(sets[i]), top[i]) for i in sets}
    assert near_duplicates.similar_groups(none).count() == 0


def test_repeated_line_passages_go_once(spark):
    block = "\n".join(f"line {k} of a notice" for k in range(40))
    rows = [(1, "x\n" + block + "\ny"), (2, "p\nq\n" + block), (3, None), (4, ""), (5, "alone\nhere"), (None, block)]
    out = {r.doc_id: r for r in line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [out[i].text for i in (1, 3, 4, 5, None)] == [rows[0][1], None, "", "alone\nhere", block]
    assert out[2].n_removed >= 25 and out[2].text.startswith("p\nq") and out[2].n_lines == 42
    assert len(out[2].text.split("\n")) == 42 - out[2].n_removed


def test_short_line_passages_of_earlier_documents_go(spark):
    rng, fresh = random.Random(3), iter(range(10 ** 6))
    passages = [[f"shared {k} {i}" for i in range(size)] for k, size in enumerate([2, 3, 4, 5, 7, 10] * 3)]

    def own():
        return [f"own {next(fresh)}" for _ in range(rng.randint(1, 4))]

    rows = [own() + p + own() for p in passages * 2] + [["x"] * 6, ["y"] * 3, ["shared 0 0", "z", "shared 0 1"], ["", "end", ""], ["end", ""]]
    places = [(i, k) for i, lines in enumerate(rows) for k in range(len(lines) - 1)]
    first, gone = {}, defaultdict(set)
    for i, k in places:
        j, m = first.setdefault(tuple(rows[i][k:k + 2]), (i, k))
        if j < i or k > m + 1:
            gone[i] |= {k, k + 1}
    docs = spark.createDataFrame([(i, "\n".join(lines), "own", None) for i, lines in enumerate(rows)], SCHEMA).repartition(3)
    out = {r.doc_id: r for r in line_dedup.remove_repeated_lines(docs).collect()}
    for i, lines in enumerate(rows):
        left = "\n".join(line for k, line in enumerate(lines) if k not in gone[i])
        assert (out[i].text, out[i].n_lines, out[i].n_removed) == (left, len(lines), len(gone[i]))
    assert all("shared" not in out[i].text for i in range(len(passages), 2 * len(passages)))


def test_packing_keeps_every_id_once(docs, texts, none):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(packing.tokenizer_json())
    rows = packing.pack(docs, packing.tokenizer_json(), size=256).collect()
    pieces, sequences = defaultdict(bytes), defaultdict(int)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start * 4 == len(pieces[r.doc_id])
        pieces[r.doc_id] += bytes(r.ids)
    assert pieces == {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4").tobytes() for i, t in texts.items()}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences[r.sequence_id]
        sequences[r.sequence_id] += r.length
    assert all(n == 256 or n < 256 and n & (n - 1) == 0 for n in sequences.values())
    assert packing.pack(none, packing.tokenizer_json()).count() == 0


def test_sentencepiece_round_trip(docs, texts):
    import os
    from pathlib import Path

    import sentencepiece
    model = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    reference = sentencepiece.SentencePieceProcessor(model_proto=model)
    steps = sentencepiece_backend.decode(sentencepiece_backend.encode(docs, model), model).collect()
    assert sorted(steps, key=repr) == sorted(sentencepiece_backend.encode_and_decode(docs, model).collect(), key=repr)
    for r in steps:
        text = texts[r.doc_id]
        assert r.decoded == text and r.same
        assert text is None or np.frombuffer(r.ids, "<i4").tolist() == reference.encode(text)


def test_quality_counts_and_model(spark, docs, texts):
    for r in quality.judge_quality(docs, None).collect():
        text = texts[r.doc_id] or ""
        w, seen, again = WORD.findall(text), set(), 0
        for line in filter(WORD.search, text.split("\n")):
            again += line in seen
            seen.add(line)
        windows = Counter(tuple(w[k:k + 5]) for k in range(len(w) - 4))
        marked = {j for k in range(len(w) - 4) if windows[tuple(w[k:k + 5])] > 1 for j in range(k, k + 5)}
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(w), sum(map(len, w)), again, len(marked))
        assert r.kept != r.base_failed == (len(w) < 10 or 100 * len(marked) > 20 * len(w))
    rows = [(k, " ".join(random.Random(k).choices(["sun", "rain", "wind", "snow"] if k % 2 else ["buy!!", "$$$", "now", "free"], k=12)), k % 2)
            for k in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.train(table.select("doc_id", "text"), table.where("doc_id < 150").select("doc_id", "quality"))
    scores = {r.doc_id: r.score for r in quality.judge_quality(table, model).collect()}
    assert all((scores[k] > 0.5) == (k % 2 == 1) for k in range(150, 200))


def test_languages_of_held_out_texts(spark):
    letters = {"aa": "abcde ", "bb": "vwxyz ", "cc": "äöüßn "}
    rows = [(k, "".join(random.Random(k).choices(letters[lang], k=150)), lang) for k in range(240) for lang in [list(letters)[k % 3]]]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 34", None)], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language.identify(docs, language.train(docs, F.col("doc_id") < 150)).collect()}
    assert np.mean([found[k].lang_pred == lang for k, _, lang in rows[150:]]) > 0.95
    assert found[900].lang_pred == found[901].lang_pred == "und" and found[901].score == 0


def test_exact_search_equals_sorting(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(0, 0.3, 8).round(1).tolist()) for i in range(60)] + [(60, None), (61, [None, 1.0]), (62, [float("nan")]), (63, [])]
    got = exact_search.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, k=5).collect()
    vectors = {i: np.floor(64 * np.array(v)).astype(int) for i, v in rows[:60]} | {63: np.zeros(8, int)}
    want = [(q, k + 1, i, -s) for q in (0, 20, 40)
            for k, (s, i) in enumerate(sorted((-int(vectors[q] @ v), i) for i, v in vectors.items() if i != q)[:5])]
    assert sorted(map(tuple, got)) == want


def test_longest_url_rule_wins(spark):
    urls = ["http://Blog.Example.org/es/1?x#y", "https://example.org/en/12", "http://example.org/en/2", "ftp://a.com/fr/", "x.org/a",
            "http://org", "http://forg/", None, "http://a.net?b://c.org/", "http://example.org.com/de/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = spark.createDataFrame(url_rules.RULES, "host string, path string, verdict string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules).collect()}
    assert [got[i] for i in range(len(urls))] == [
        ("example.org/es/", "block"), ("example.org/en/1", "block"), ("org/", "allow"), ("com/fr/", "allow"), (None, "allow"),
        (None, "allow"), (None, "allow"), (None, "allow"), (None, "allow"), ("com/de/", "block")]
