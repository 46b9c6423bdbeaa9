"""Equal texts against brute force, with weak digests and later deliveries. All texts are made up for the test."""

import hashlib

from pyspark.sql import functions as F

from clicktrail.llm.exact_copies import find_copies

SCHEMA = "doc_id long, text string, keep_id string, copies int"
TEXTS = [None, "", " ", "a", "a", "A", "b", "a", "long " * 300_000, "long " * 300_000, "é", "é"]
ROWS = [*enumerate(TEXTS), (3, "a"), (7, "a"), (None, "a"), (None, "only"), (None, "only")]


def write(spark, rows, folder, mode="append"):
    spark.createDataFrame([(*r, "own", 1) for r in rows], SCHEMA).coalesce(2).write.mode(mode).parquet(f"{folder}/documents.parquet")


def check(rows, result):
    got = result.collect()
    groups = {}
    for i, text in rows:
        groups.setdefault(hashlib.sha256((text or "").encode()).digest(), []).append(i)
    assert len(got) == len(rows)
    want = sorted((str(i), str(max((j for j in g if j is not None), default=None)), len(g)) for g in groups.values() for i in g)
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size) for r in got) == want
    assert sum(r.kept for r in got) == len(groups) and all(r.doc_id == r.keep_id for r in got if r.kept)


def test_one_row_of_equal_texts_stays(spark, tmp_path):
    write(spark, ROWS, tmp_path)
    check(ROWS, find_copies(spark, str(tmp_path)))


def test_texts_with_one_digest_are_compared_in_full(spark, tmp_path):
    write(spark, ROWS, tmp_path)
    check(ROWS, find_copies(spark, str(tmp_path), digest=lambda text: F.length(text) % 3))


def test_later_files_join_the_stored_state(spark, tmp_path):
    write(spark, ROWS, tmp_path)
    state = str(tmp_path / "state")
    find_copies(spark, str(tmp_path), checkpoint=state)
    more = [(40, "a"), (41, "new"), (-1, "b")]
    write(spark, more, tmp_path)
    check(ROWS + more, find_copies(spark, str(tmp_path), checkpoint=state))


def test_empty_table_has_no_copies(spark, tmp_path):
    write(spark, [], tmp_path)
    assert find_copies(spark, str(tmp_path)).count() == 0
