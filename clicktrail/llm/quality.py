"""Keep documents of good quality: fixed rules on words and lines, then a trained classifier.

The classifier is a logistic regression on hashed words and character 4-grams
(UTF-8 bytes), trained on labelled documents and calibrated on labelled
documents that it wasn't trained on. It scores Arrow batches in whole arrays.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktrail.llm.text import Spans, grams, mix, room, slices, words

TRAINING_ROWS = 2000
BUCKET_BITS = 16
CHARACTERS = 4
REPEAT = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
THRESHOLD = 0.5
SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _per_row(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``marks`` in each row's range."""
    return np.diff(np.concatenate([[0], np.cumsum(marks)])[bounds])


def _seen_before(values: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values equal an earlier one of their row, and which equal any other."""
    keys = mix(values + mix(row.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again, shared = np.zeros((2, len(keys)), bool)
    again[order[1:][same]] = True
    shared[order[1:][same]] = shared[order[:-1][same]] = True
    return again, shared


def text_counts(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """For each text the five ``COUNTS``."""
    starts, ends, bounds = words(data, offsets)
    row, left = room(bounds)
    letters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    characters = letters[ends] - letters[starts]

    spans = Spans(data)
    breaks = np.flatnonzero(data == 10)
    lines = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    lines = lines[lines < len(data)]
    line_row = np.searchsorted(offsets, lines, "right") - 1
    line_ends = np.minimum(np.append(breaks, len(data))[np.searchsorted(breaks, lines)], offsets[1:][line_row])
    filled = np.searchsorted(starts, lines) < np.searchsorted(starts, line_ends)
    lines, line_ends, line_row = lines[filled], line_ends[filled], line_row[filled]
    repeated_lines, _ = _seen_before(spans.of(lines, line_ends), line_row)

    windows = np.flatnonzero(left >= REPEAT)
    _, shared = _seen_before(grams(spans.of(starts, ends), REPEAT)[windows], row[windows])
    edge = np.zeros(len(starts) + REPEAT, np.int64)
    np.add.at(edge, windows[shared], 1)
    np.subtract.at(edge, windows[shared] + REPEAT, 1)
    covered = np.cumsum(edge)[:len(starts)] > 0
    return [np.diff(bounds), _per_row(characters, bounds), _per_row(SYMBOLS[data], offsets),
            np.bincount(line_row[repeated_lines], minlength=len(offsets) - 1), _per_row(covered, bounds)]


def _features(data, offsets):
    """Bucket of each word and of each character n-gram, with the rows' ranges of both."""
    starts, ends, bounds = words(data, offsets)
    spans, shift = Spans(data), np.uint64(64 - BUCKET_BITS)
    inside = room(offsets)[1]
    runs = np.flatnonzero(inside >= CHARACTERS)
    return [((spans.of(starts, ends) >> shift).astype(np.int64), bounds),
            ((spans.every(CHARACTERS)[runs] >> shift).astype(np.int64) + (1 << BUCKET_BITS), np.searchsorted(runs, offsets))]


class QualityModel:
    """Logistic regression on the mean weight of a text's words and of its character n-grams."""

    def __init__(self):
        self.weights = np.zeros(2 << BUCKET_BITS, np.float32)
        self.bias, self.slope, self.shift = 0.0, 1.0, 0.0

    def raw(self, features) -> np.ndarray:
        return self.bias + sum(_per_row(self.weights[b].astype(np.float64), at) / np.maximum(np.diff(at), 1) for b, at in features)

    def probability(self, data, offsets) -> np.ndarray:
        """Calibrated probability that each text is of good quality."""
        return 1 / (1 + np.exp(-np.clip(self.slope * self.raw(_features(data, offsets)) + self.shift, -30, 30)))

    def fit(self, data, offsets, good: np.ndarray, steps: int = 150, rate: float = 0.3) -> "QualityModel":
        """Train on four of five texts and calibrate on the others."""
        features, weights = [], []
        for buckets, at in _features(data, offsets):
            row = np.repeat(np.arange(len(good)), np.diff(at))
            pair, count = np.unique(row << BUCKET_BITS + 1 | buckets, return_counts=True)
            row, buckets = pair >> BUCKET_BITS + 1, pair & (2 << BUCKET_BITS) - 1
            features.append((row, buckets))
            weights.append(count / np.diff(at)[row])
        row, bucket = (np.concatenate(c) for c in zip(*features, strict=True))
        weight = np.concatenate(weights)
        train = np.arange(len(good)) % 5 > 0
        used = train[row]
        learned, speed = np.zeros(len(self.weights)), np.full(len(self.weights), 1e-8)
        bias = np.log((good[train].sum() + 1) / ((~good[train]).sum() + 1))

        def score():
            return bias + np.bincount(row, weight * learned[bucket], len(good))

        for _ in range(steps):
            error = np.where(train, 1 / (1 + np.exp(-np.clip(score(), -30, 30))) - good, 0)
            slope = np.bincount(bucket[used], (weight * error[row])[used], len(learned)) + 1e-4 * learned
            speed += slope * slope
            learned -= rate * slope / np.sqrt(speed)
            bias -= rate * error.mean()
        self.weights, self.bias = learned.astype(np.float32), float(bias)
        held, truth = score()[~train], good[~train]
        for _ in range(300 if 0 < truth.sum() < len(truth) else 0):
            error = 1 / (1 + np.exp(-np.clip(self.slope * held + self.shift, -30, 30))) - truth
            self.slope -= 0.1 * (float(np.mean(error * held)) + 1e-3 * (self.slope - 1))
            self.shift -= 0.1 * (float(np.mean(error)) + 1e-3 * self.shift)
        return self


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", rows: int = TRAINING_ROWS) -> QualityModel | None:
    """Fit a model on about ``rows`` labelled documents, chosen by hash; None without both kinds of label."""
    labels = (labels.where(F.col("quality").isNotNull()).groupBy(F.col(id_column).alias("doc"))
              .agg(F.min("quality").alias("good")))
    counts = labels.agg(F.count_if(F.col("good") == 1), F.count_if(F.col("good") == 0)).first()
    if not all(counts):
        return None
    part = F.when(F.col("good") == 1, rows / 2 / counts[0]).otherwise(rows / 2 / counts[1])
    chosen = labels.where(F.pmod(F.xxhash64("doc"), F.lit(1 << 20)) < part * (1 << 20))
    texts = docs.select(F.col(id_column).alias("doc"), "text").join(F.broadcast(chosen), "doc").orderBy(F.xxhash64("doc"))
    table = texts.select("text", "good").toArrow()
    _, data, offsets = next(slices(table.combine_chunks().to_batches(), limit=1 << 62), (None,) * 3)
    return None if data is None else QualityModel().fit(data, offsets, table.column("good").to_numpy() == 1)


def judge_quality(docs: DataFrame, model: QualityModel | None, id_column: str = "doc_id") -> DataFrame:
    """Counts, ``base_failed``, ``score`` and ``kept`` of each document's whole text.

    A null or blank text has no words and fails the fixed rules. ``kept`` is
    false if those fail, else it says whether the model's probability reaches
    ``THRESHOLD``; without a model all others are kept. Repeated rows are judged
    each time; other columns don't matter.
    """
    texts = docs.select(F.col(id_column).alias("doc"), F.col("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch, data, offsets in slices(batches):
            counts = text_counts(data, offsets)
            failed = (counts[0] < MIN_WORDS) | (100 * counts[4] > MAX_REPEATED_PERCENT * counts[0])
            score = shared.value.probability(data, offsets) if shared.value else np.ones(len(failed))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), *(pa.array(c.astype(np.int64)) for c in counts), pa.array(failed),
                 pa.array(~failed & (score >= THRESHOLD)), pa.array(score.astype(np.float64))],
                ["doc", *COUNTS, "base_failed", "kept", "score"])

    schema = T.StructType([texts.schema["doc"], *(T.StructField(c, T.LongType()) for c in COUNTS),
                           T.StructField("base_failed", T.BooleanType()), T.StructField("kept", T.BooleanType()),
                           T.StructField("score", T.DoubleType())])
    return texts.mapInArrow(run, schema).withColumnRenamed("doc", id_column)


def quality_verdicts(spark, root: str) -> DataFrame:
    """Judge every document by the fixed rules and a model trained on the labelled ones."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return judge_quality(docs, train(docs, spark.read.parquet(f"{root}/labels.parquet")))
