"""Remove word passages that an earlier document already has.

A window is ``WINDOW`` consecutive words. Every word covered by a window that
also occurs in a document with a smaller id goes. Two passes find the windows:
a count sketch over the corpus first estimates, never too low, how often a
window occurs; the second pass then groups only windows estimated to repeat.

To keep the sketch small, a window is counted by its anchor, the smallest
fingerprint among its runs of ``ANCHOR`` words. Equal windows have equal
anchors, so an anchor is seen at least as often as any of its windows.

Windows are grouped in arrays, dealt out by ranges of their fingerprints. Where
a task already holds an earlier document with the same window, the later ones
are settled there, so a passage shared by very many documents isn't shuffled
once for each. The repeats found go back to their documents in arrays as well.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktrail.llm.sketch import count_sketch, text_bytes
from clicktrail.llm.text import Spans, free_name, grams, room, slices, sliding_min, text_array, value_hashes, words

WINDOW = 13
ANCHOR = 7
TOGETHER = 1 << 21
RESULT = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()),
                       T.StructField("kept", T.StringType())])


def _windows(data, offsets):
    """Fingerprints of words, the anchor of each window by first word, and which windows lie in one row."""
    starts, ends, bounds = words(data, offsets)
    hashes = Spans(data).of(starts, ends)
    anchors = sliding_min(grams(hashes, ANCHOR), WINDOW - ANCHOR + 1)
    row, left = room(bounds)
    return hashes, anchors, row, bounds, left[:len(anchors)] >= WINDOW


def _anchors(data, offsets):
    _, anchors, _, _, whole = _windows(data, offsets)
    new = whole.copy()
    new[1:] &= (anchors[1:] != anchors[:-1]) | ~whole[:-1]
    return anchors[new]


def _is_later(window: np.ndarray, doc: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Which windows have an equal in a document with a smaller id, and the documents' ranks."""
    _, rank = np.unique(doc.to_numpy(zero_copy_only=False), return_inverse=True)
    order = np.lexsort((rank, window))
    new = np.ones(len(order), bool)
    new[1:] = window[order][1:] != window[order][:-1]
    first = rank[order][new][np.cumsum(new) - 1]
    later = np.empty(len(order), bool)
    later[order] = rank[order] > first
    return later, rank


def _by_range(found: list, parts: int):
    """Windows as one row of arrays for each range of fingerprints; settled ones come without fingerprint."""
    window, at = (np.concatenate([f[k] for f in found]) for k in (0, 2))
    doc = pa.concat_arrays([f[1] for f in found])
    later, _ = _is_later(window, doc)
    part = ((window >> np.uint64(40)) * np.uint64(parts) >> np.uint64(24)).astype(np.int32)
    for chosen, settled in ((np.flatnonzero(~later), False), (np.flatnonzero(later), True)):
        order = chosen if settled else chosen[np.argsort(part[chosen], kind="stable")]
        own = np.arange(len(order)) >> 16 if settled else part[order]
        start = np.flatnonzero(np.append(True, own[1:] != own[:-1])) if len(order) else order
        cuts = pa.array(np.append(start, len(order)).astype(np.int32))
        empty = pa.array(np.zeros(len(start) + 1, np.int32))
        windows = (pa.ListArray.from_arrays(empty, pa.array([], pa.int64())) if settled
                   else pa.ListArray.from_arrays(cuts, pa.array(window[order].view(np.int64))))
        yield pa.RecordBatch.from_arrays(
            [pa.array(part[order[start]]), windows, pa.ListArray.from_arrays(cuts, doc.take(pa.array(order))),
             pa.ListArray.from_arrays(cuts, pa.array(at[order]))], ["part", "window", "doc", "at"])


def _together(batches, columns: list[str]):
    """The lists of a partition's rows, each column as one array."""
    rows = [batch for batch in batches if batch.num_rows]
    return [pa.concat_arrays([r.column(c).flatten() for r in rows]) for c in columns] if rows else None


def _later(batches, parts: int):
    """Places of windows that an earlier document has, as one row of arrays for each part of the documents."""
    batches = list(batches)
    settled = [b.filter(pa.compute.equal(b.column("window").value_lengths(), 0)) for b in batches]
    other = [b.filter(pa.compute.greater(b.column("window").value_lengths(), 0)) for b in batches]
    for rows in (settled, other):
        found = _together(rows, ["window", "doc", "at"])
        if not found:
            continue
        window, doc, at = found
        if len(window):
            chosen = pa.array(np.flatnonzero(_is_later(window.to_numpy(), doc)[0]))
            doc, at = doc.take(chosen), at.take(chosen)
        part = (value_hashes(doc) % np.uint64(parts)).astype(np.int32)
        order = np.argsort(part, kind="stable")
        start = np.flatnonzero(np.diff(part[order], prepend=-1))
        cuts = pa.array(np.append(start, len(order)).astype(np.int32))
        order = pa.array(order)
        yield pa.RecordBatch.from_arrays([pa.array(part).take(order).take(pa.array(start)), pa.ListArray.from_arrays(cuts, doc.take(order)),
                                          pa.ListArray.from_arrays(cuts, at.take(order))], ["part", "doc", "at"])


def _by_document(batches):
    """One row for each document, with the places of its repeated windows."""
    found = _together(batches, ["doc", "at"])
    if found:
        doc, at = found
        _, rank = np.unique(doc.to_numpy(zero_copy_only=False), return_inverse=True)
        order = np.argsort(rank, kind="stable")
        start = np.flatnonzero(np.diff(rank[order], prepend=-1))
        cuts = pa.array(np.append(start, len(order)).astype(np.int32))
        yield pa.RecordBatch.from_arrays([doc.take(pa.array(order[start])), pa.ListArray.from_arrays(cuts, at.take(pa.array(order)))],
                                         ["doc", "at"])


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", layout: bool = False) -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and the text that is ``kept``.

    ``kept`` has the remaining words joined by one space or, with ``layout``,
    with the white space that followed them. Columns of these names in ``docs``
    are replaced. A null or blank text has no words and keeps an empty text
    (with ``layout``: its blanks). Rows with the same id count as one document;
    rows without an id lose nothing. An empty table gives an empty result.
    """
    docs = docs.drop(*RESULT.names)
    texts = docs.select(F.col(id_column).alias("doc"), F.col("text")).where(F.col("doc").isNotNull())
    seen = docs.sparkSession.sparkContext.broadcast(count_sketch(texts, _anchors, text_bytes(texts) / 25))
    kind = texts.schema["doc"].dataType

    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def candidates(batches):
        found, size = [], 0
        for batch, data, offsets in slices(batches):
            hashes, anchors, row, bounds, whole = _windows(data, offsets)
            at = np.flatnonzero(whole)
            at = at[seen.value(anchors[at])]
            found.append((grams(hashes, WINDOW)[at], batch.column("doc").take(pa.array(row[at])), (at - bounds[row[at]]).astype(np.int32)))
            size += len(at)
            if size > TOGETHER:
                yield from _by_range(found, parts)
                found, size = [], 0
        if size:
            yield from _by_range(found, parts)

    lists = "part int, window array<long>, doc array<{0}>, at array<int>".format(kind.simpleString())
    found = texts.mapInArrow(candidates, lists).repartition("part")
    found = found.mapInArrow(lambda b: _later(b, parts), lists.replace("window array<long>, ", "")).repartition("part")
    late = found.mapInArrow(_by_document, T.StructType([T.StructField("doc", kind), T.StructField("at", T.ArrayType(T.IntegerType()))]))
    spots = free_name(docs.columns, "repeated")
    late = late.withColumnsRenamed({"doc": id_column, "at": spots})
    joined = docs.join(late, id_column, "left").select(*docs.columns, spots)

    def cut(batches):
        for batch, data, offsets in slices(batches):
            starts, ends, bounds = words(data, offsets)
            lists = batch.column(spots)
            at = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            sizes = np.nan_to_num(lists.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
            at += np.repeat(bounds[:-1], sizes)
            covered = np.zeros(len(starts) + 1, np.int64)
            np.add.at(covered, at, 1)
            np.subtract.at(covered, at + WINDOW, 1)
            keep = np.cumsum(covered)[:-1] == 0
            yield _result(batch, data, offsets, starts, ends, bounds, keep, layout)

    schema = T.StructType(docs.schema.fields + RESULT.fields)
    return joined.mapInArrow(cut, schema)


def _result(batch, data, offsets, starts, ends, bounds, keep, layout):
    """The batch without its last column, with counts and the kept text."""
    before = np.concatenate([[0], np.cumsum(keep)])
    kept = before[bounds[1:]] - before[bounds[:-1]]
    row, _ = room(bounds)
    edge = np.zeros(len(data) + 1, np.int32)
    if layout:
        after = np.append(starts[1:], len(data))
        after = np.minimum(after, offsets[1:][row])
        np.add.at(edge, starts[~keep], 1)
        np.subtract.at(edge, after[~keep], 1)
        mask = np.cumsum(edge)[:-1] == 0
    else:
        more = before[1:] < before[bounds[1:]][row]
        data = data.copy()
        data[ends[keep & more]] = 32
        np.add.at(edge, starts[keep], 1)
        np.subtract.at(edge, (ends + more)[keep], 1)
        mask = np.cumsum(edge)[:-1] > 0
    cuts = np.concatenate([[0], np.cumsum(mask)])[offsets]
    counts = np.diff(bounds)
    columns = batch.columns[:-1] + [pa.array(counts), pa.array(counts - kept), text_array(data[mask], cuts)]
    return pa.RecordBatch.from_arrays(columns, batch.schema.names[:-1] + RESULT.names)


def substring_dedup(spark, root: str) -> DataFrame:
    """Per document: words, words removed as repeats of earlier documents, and a digest of the rest."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    cut = remove_repeated_passages(docs)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
