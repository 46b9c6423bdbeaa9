"""Group words of a corpus that differ by one letter, and find the usual form of each.

Words and their mirror images make a trie, kept as a table of edges. A search
state is a word, a position in it, a node, and no or one edit. As a word's own
path is known, the first edit is tried right where another word branches off, in
the second half of the word (for edits in the first half: of its mirror image).
From there all states follow the edges one letter at a time by joins; those that
follow the edge for the end of their word stand on a neighbour.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.stored import stored
from clicktrail.llm.text import Spans, mix, slices
from clicktrail.session import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LETTERS = r"[A-Za-zÀ-ÿ]+"
LEAST_LETTERS, LEAST_COUNT = 7, 2
# A form is at least so many times as frequent as the word it stands for.
USUAL = 10
# Longer words would need a join for every letter; they are compared by what surrounds each letter.
LONG = 48
END = "."


def count_words(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word`` and ``n``: runs of Latin letters that are long and frequent enough; only A to Z are lower-cased."""
    words = docs.select(F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("word"))
    return (words.where(F.length("word") >= least_letters).groupBy(F.translate("word", UPPER, LOWER).alias("word"))
            .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count))


def _letter(path, at):
    return F.substring(path, at + 1, F.lit(1))


def _step(states: DataFrame, edges: DataFrame) -> DataFrame:
    """States moved along the edge for the next letter of their word; those without one end here."""
    ahead = states.withColumn("letter", _letter(F.col("path"), F.col("at")))
    return ahead.join(edges, ["node", "letter"]).select("path", (F.col("at") + 1).alias("at"), F.concat("node", "letter").alias("node"))


def _near_by_trie(words: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of words that differ by one letter, each in at least one order."""
    both = F.array(F.concat(F.lit(">"), "word", F.lit(END)), F.concat(F.lit("<"), F.reverse("word"), F.lit(END)))
    paths = words.select(F.explode(both).alias("path"), F.length("word").alias("size"))
    # Position k of a path is letter k of the word, from 1; a longer neighbour's half may begin one letter earlier.
    on_path = paths.select("path", "size", F.explode(F.sequence(F.floor((F.col("size") - 1) / 2).cast("int") + 1, F.col("size") + 1)).alias("at"))
    on_path = on_path.select("path", "size", "at", F.substring("path", F.lit(1), F.col("at")).alias("node"), _letter(F.col("path"), F.col("at")).alias("letter"),
                             _letter(F.col("path"), F.col("at") + 1).alias("next"))
    edges = stored(on_path.select("node", "letter").distinct(), "edges")

    # The edit and the letter after it are one step, as few branches go on with the right letter. A letter less
    # in one word is one more in the other, and of two words that differ in a letter one finds the other.
    branches = on_path.where(F.col("letter") != END).select("node", F.col("letter").alias("other"), F.col("next").alias("then")).distinct()
    # A node has no more branches than pairs of letters, so this side is even enough to be hashed.
    added = F.struct(F.col("letter").alias("then"), (F.col("at") + 1).alias("at"), F.lit(END).alias("above"))
    changed = F.when(F.col("letter") != END, F.struct(F.col("next").alias("then"), (F.col("at") + 2).alias("at"), F.col("letter").alias("above")))
    edits = (on_path.where("at > floor(size / 2)").select("path", "node", "letter", F.explode(F.array(added, changed)).alias("edit"))
             .select("path", "node", "letter", "edit.*"))
    states = (edits.join(branches.hint("shuffle_hash"), ["node", "then"]).where((F.col("letter") != F.col("other")) & (F.col("above") < F.col("other")))
              .select("path", "at", F.concat("node", "other", "then").alias("node")))
    found = []
    while True:
        states = stored(states, "states")
        arrived = F.col("at") == F.length("path")
        found.append(states.where(arrived).select("path", "node"))
        states = states.where(~arrived)
        if states.isEmpty():
            break
        states = _step(states, edges)
    inner = [F.substring(c, F.lit(2), F.length(c) - 2) for c in ("path", "node")]
    forwards = F.col("path").startswith(">")
    return reduce(DataFrame.unionByName, found).select(*(F.when(forwards, w).otherwise(F.reverse(w)).alias(c) for w, c in zip(inner, "ab", strict=True)))


def _near_long_words(words: DataFrame) -> DataFrame:
    """The same for very long words, in work that grows with their letters.

    Words that differ by one letter agree before and after one place, where one
    of them has a letter and the other has another or none.
    """
    def around(batches):
        for batch, data, offsets in slices(batches, "word"):
            spans = Spans(data)
            starts = np.flatnonzero((data & 0xC0) != 0x80)
            for k, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
                cut = np.append(starts[np.searchsorted(starts, a):np.searchsorted(starts, b)], b)
                before = spans.of(np.full(len(cut), a), cut) * np.uint64(3)
                after = spans.of(cut, np.full(len(cut), b))
                keys = np.unique(np.concatenate([mix(before + after), mix(before[:-1] + after[1:])]))
                yield pa.RecordBatch.from_arrays([batch.column("name").take(pa.array(np.full(len(keys), k))), pa.array(keys.view(np.int64))], ["name", "key"])

    named = words.select(F.xxhash64("word").alias("name"), "word")
    keys = materialize(named.mapInArrow(around, "name long, key long"))
    same = keys.join(keys.withColumnRenamed("name", "near"), "key").where("name < near").select("name", "near").distinct()
    pairs = same.join(named.withColumnRenamed("word", "a"), "name").join(named.select(F.col("name").alias("near"), F.col("word").alias("b")), "near")
    return pairs.where(F.levenshtein("a", "b", 1) == 1).select("a", "b")


def near_words(words: DataFrame) -> DataFrame:
    """``word`` and ``near``: all pairs of distinct words that differ by one inserted, deleted or replaced letter, in both orders."""
    size = F.length("word")
    pairs = _near_by_trie(words.where(size <= LONG))
    long = words.where(size >= LONG)
    if not long.isEmpty():
        pairs = pairs.unionByName(_near_long_words(long))
    orders = F.array(*(F.struct(F.col(x).alias("word"), F.col(y).alias("near")) for x, y in ("ab", "ba")))
    return pairs.select(F.explode(orders).alias("pair")).select("pair.*").distinct()


def spelling_variants(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT, usual: int = USUAL) -> DataFrame:
    """The words of all texts with their usual forms: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    A word occurs ``n`` times and has ``n_near`` words near it, one letter away.
    Its ``form`` is the most frequent of them (of equals, the first in
    code-point order), if that is at least ``usual`` times as frequent, else null.
    ``root`` is the last form on the way from form to form. Null texts have no
    words; repeated rows count each time; other columns don't matter.
    """
    words = stored(count_words(docs, least_letters, least_count), "words")
    near = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    is_form = -F.col("best.rank") >= usual * F.col("n")
    judged = stored(words.join(best, "word", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, -F.col("best.rank")).alias("form_n")), "forms")

    roots = judged.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:  # Every pass doubles the steps taken; counts grow along the way, so it ends.
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialize(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return (judged.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
