"""Remove byte passages that occur anywhere else in the corpus.

Every byte covered by a ``WINDOW``-byte string that also starts elsewhere goes.
Consecutive windows with the same anchor (the smallest fingerprint of their
runs of ``ANCHOR`` bytes) form a segment. Equal windows have equal anchors, so
only segments whose anchor repeats somewhere are looked at; a count sketch over
the corpus finds them. Copies of a segment are merged before they are shuffled.

The distinct segments are dealt out by anchor. Each task keeps a logarithmic
family of suffix arrays: a new batch of segments gets a sorted array of the
suffixes that start its windows, the array is scanned against each existing
level for equal windows, and levels of about equal size are merged. Suffixes
are ordered by their first bytes and then by a fingerprint of the whole window,
which makes arrays over different texts comparable.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktrail.llm.sketch import count_sketch, text_bytes
from clicktrail.llm.text import Spans, free_name, room, slices, sliding_min, text_array

WINDOW = 400
ANCHOR = 200
LONGEST = 4096
RESULT = T.StructType([T.StructField("n_bytes", T.LongType()), T.StructField("n_removed", T.LongType()),
                       T.StructField("n_spans", T.LongType()), T.StructField("kept", T.BinaryType())])


def _windows(data, offsets):
    """All anchor fingerprints, the anchor of each window by start, and which windows lie in one row."""
    runs = Spans(data).every(ANCHOR)
    anchors = sliding_min(runs, WINDOW - ANCHOR + 1)
    whole = room(offsets)[1][:len(anchors)] >= WINDOW
    return runs, anchors, whole


def _anchors(data, offsets):
    """One fingerprint for each place in the text that is the anchor of some window."""
    runs, anchors, whole = _windows(data, offsets)
    if not whole.any():
        return runs[:0]
    span = WINDOW - ANCHOR + 1
    falling = np.concatenate([np.full(span - 1, ~np.uint64(0)), np.where(whole, ~anchors, ~np.uint64(0)),
                              np.full(span - 1, ~np.uint64(0))])
    return runs[~sliding_min(falling, span) == runs]


def _segments(data, offsets, seen):
    """Start and number of windows of each segment that may repeat, with its anchor and two fingerprints."""
    _, anchors, whole = _windows(data, offsets)
    if not whole.any():
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.int64),) * 3
    change = np.flatnonzero((anchors[1:] != anchors[:-1]) | (whole[1:] != whole[:-1])) + 1
    starts = np.concatenate([[0], change])
    counts = np.diff(np.append(starts, len(anchors)))
    fits = whole[starts] & seen(anchors[starts])
    starts, counts = starts[fits], counts[fits]
    pieces = -(-counts // LONGEST)
    if pieces.sum() > len(pieces):
        step = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        starts, counts = np.repeat(starts, pieces) + step * LONGEST, np.repeat(counts, pieces) - step * LONGEST
        counts = np.minimum(counts, LONGEST)
    ends = starts + counts + WINDOW - 1
    return (starts, counts, anchors[starts].view(np.int64), Spans(data).of(starts, ends).view(np.int64),
            Spans(data, 2).of(starts, ends).view(np.int64))


class SuffixArrays:
    """A logarithmic family of suffix arrays over batches of segments.

    ``add`` takes the suffixes of a new batch as sortable keys and returns their
    numbers; ``repeated`` tells which of all suffixes so far have an equal.
    """

    def __init__(self):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.flags = np.zeros(1 << 16, bool)
        self.size = 0

    def add(self, keys: np.ndarray) -> None:
        numbers = np.arange(self.size, self.size + len(keys))
        self.size += len(keys)
        if self.size > len(self.flags):
            self.flags = np.concatenate([self.flags, np.zeros(max(self.size, len(self.flags)), bool)])
        order = np.argsort(keys, kind="stable")
        keys, numbers = keys[order], numbers[order]
        same = keys[1:] == keys[:-1]
        self.flags[numbers[1:][same]] = self.flags[numbers[:-1][same]] = True
        for old, owners in self.levels:
            at = np.searchsorted(old, keys)
            hit = at < len(old)
            hit[hit] = old[at[hit]] == keys[hit]
            self.flags[numbers[hit]] = self.flags[owners[at[hit]]] = True
        self.levels.append((keys, numbers))
        while len(self.levels) > 1 and 2 * len(self.levels[-1][0]) >= len(self.levels[-2][0]):
            (a, x), (b, y) = self.levels.pop(), self.levels.pop()
            where = np.searchsorted(b, a) + np.arange(len(a))
            keep = np.ones(len(a) + len(b), bool)
            keep[where] = False
            keys, numbers = np.empty(len(keep), a.dtype), np.empty(len(keep), np.int64)
            keys[where], keys[keep], numbers[where], numbers[keep] = a, b, x, y
            self.levels.append((keys, numbers))

    def repeated(self) -> np.ndarray:
        return self.flags[:self.size]


def _suffix_keys(data, offsets):
    """Sortable keys of the suffixes that start a window: their first bytes, then the window's fingerprint."""
    whole = np.flatnonzero(room(offsets)[1] >= WINDOW)
    head = np.zeros(len(data), np.uint64)
    for k in range(8):
        head[:len(data) - k] |= data[k:].astype(np.uint64) << np.uint64(56 - 8 * k)
    keys = np.empty((len(whole), 2), ">u8")
    keys[:, 0] = head[whole]
    keys[:, 1] = Spans(data).every(WINDOW)[whole]
    return keys.view("S16").ravel()


def _match(batches):
    """For each segment, the runs of its windows that occur elsewhere."""
    family, heads, sizes, many = SuffixArrays(), [], [], []
    for batch, data, offsets in slices(batches, "body"):
        family.add(_suffix_keys(data, offsets))
        heads.append(np.stack([batch.column(c).to_numpy() for c in ("one", "two")]))
        many.append(batch.column("copies").to_numpy() > 1)
        sizes.append(np.diff(offsets) - WINDOW + 1)
    if not heads:
        return
    heads, sizes, many = np.concatenate(heads, 1), np.concatenate(sizes), np.concatenate(many)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    row, left = room(bounds)
    hit = family.repeated() | many[row]
    start, end = hit.copy(), hit.copy()
    start[1:] &= ~hit[:-1] | (row[1:] != row[:-1])
    end[:-1] &= ~hit[1:] | (row[1:] != row[:-1])
    start, end = np.flatnonzero(start), np.flatnonzero(end)
    for k in range(0, len(start), 100_000):
        s, e = start[k:k + 100_000], end[k:k + 100_000]
        own = row[s]
        yield pa.RecordBatch.from_arrays(
            [pa.array(heads[0][own]), pa.array(heads[1][own]), pa.array((s - bounds[own]).astype(np.int32)),
             pa.array((e - bounds[own] + WINDOW).astype(np.int32))], ["one", "two", "low", "high"])


def remove_repeated_bytes(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_removed``, ``n_spans`` and the bytes that are ``kept``.

    The text counts as UTF-8 bytes; a cut may split a character, so ``kept`` is
    binary. Columns of these names in ``docs`` are replaced. A null text is
    empty; a text shorter than a window loses nothing. Each row is a place of
    its own, so a repeated row of ``WINDOW`` bytes or more is removed in every
    copy. Rows without an id lose nothing and cause no removal.
    """
    docs = docs.drop(*RESULT.names)
    texts = docs.select(F.col(id_column).alias("doc"), F.col("text")).where(F.col("doc").isNotNull())
    seen = docs.sparkSession.sparkContext.broadcast(count_sketch(texts, _anchors, text_bytes(texts) / 90))

    def bodies(batches):
        for _, data, offsets in slices(batches):
            starts, counts, anchor, one, two = _segments(data, offsets, seen.value)
            _, first, copies = np.unique(one, return_index=True, return_counts=True)
            sizes = counts[first] + WINDOW - 1
            cuts = np.concatenate([[0], np.cumsum(sizes)])
            at = np.arange(cuts[-1]) + np.repeat(starts[first] - cuts[:-1], sizes)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor[first]), pa.array(one[first]), pa.array(two[first]), pa.array(copies),
                 text_array(data[at], cuts, binary=True)], ["anchor", "one", "two", "copies", "body"])

    def places(batches):
        for batch, data, offsets in slices(batches):
            starts, _, _, one, two = _segments(data, offsets, seen.value)
            row = np.searchsorted(offsets, starts, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(one), pa.array(two), batch.column("doc").take(pa.array(row)), pa.array(starts - offsets[row])],
                ["one", "two", "doc", "start"])

    distinct = (texts.mapInArrow(bodies, "anchor long, one long, two long, copies long, body binary")
                .groupBy("anchor", "one", "two").agg(F.sum("copies").alias("copies"), F.first("body").alias("body")))
    matches = distinct.repartition("anchor").mapInArrow(_match, "one long, two long, low int, high int")
    found = texts.mapInArrow(places, T.StructType([
        T.StructField("one", T.LongType()), T.StructField("two", T.LongType()),
        T.StructField("doc", texts.schema["doc"].dataType), T.StructField("start", T.LongType())]))
    spans = free_name(docs.columns, "repeated")
    removed = (found.join(matches, ["one", "two"])
               .groupBy(F.col("doc").alias(id_column))
               .agg(F.collect_list(F.struct((F.col("start") + F.col("low")).alias("low"),
                                            (F.col("start") + F.col("high")).alias("high"))).alias(spans)))
    joined = docs.join(removed, id_column, "left").select(*docs.columns, spans)

    def cut(batches):
        for batch, data, offsets in slices(batches):
            lists = batch.column(spans)
            sizes = np.nan_to_num(lists.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
            base = np.repeat(offsets[:-1], sizes)
            low, high = (c.to_numpy(zero_copy_only=False).astype(np.int64) + base for c in lists.flatten().flatten())
            edge = np.zeros(len(data) + 1, np.int64)
            np.add.at(edge, low, 1)
            np.subtract.at(edge, high, 1)
            gone = np.cumsum(edge)[:-1] > 0
            kept = np.concatenate([[0], np.cumsum(~gone)])[offsets]
            start = gone.copy()
            start[1:] &= ~gone[:-1]
            first = offsets[:-1][np.diff(offsets) > 0]
            start[first] = gone[first]
            runs = np.concatenate([[0], np.cumsum(start)])[offsets]
            size = np.diff(offsets)
            yield pa.RecordBatch.from_arrays(
                batch.columns[:-1] + [pa.array(size), pa.array(size - np.diff(kept)), pa.array(np.diff(runs)),
                                      text_array(data[~gone], kept, binary=True)],
                batch.schema.names[:-1] + RESULT.names)

    return joined.mapInArrow(cut, T.StructType(docs.schema.fields + RESULT.fields))


def suffix_array_dedup(spark, root: str) -> DataFrame:
    """Per document: bytes, bytes and runs removed as repeated strings, and a digest of the rest."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    cut = remove_repeated_bytes(docs)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
