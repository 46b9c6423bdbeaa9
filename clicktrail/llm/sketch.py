"""Count sketches over a whole corpus, merged by Spark and small enough to broadcast.

Every task counts its own fingerprints in one row of counters and hands on the
counters it touched, cut into sections. Spark groups the sections, adds them,
and keeps only the answer to "at least ``threshold`` times?", one bit a counter.
Fingerprints that share a counter can only raise it, so the answer is never a
wrong no. The number of counters follows the corpus up to ``MAX_BITS``; beyond
that more unrepeated fingerprints pass, which costs shuffle but no result.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.text import slices

MAX_BITS = 28
SECTION_BITS = 16
FLUSH = 1 << 22


def _slots(hashes: np.ndarray, bits: int) -> np.ndarray:
    """A counter for each fingerprint, also where only small fingerprints are kept."""
    return (hashes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)


class Seen:
    """Which fingerprints may occur at least as often as each threshold."""

    def __init__(self, bits: int, planes: list[np.ndarray]):
        self.bits, self.planes = bits, planes

    def __call__(self, hashes: np.ndarray, plane: int = 0) -> np.ndarray:
        slot = _slots(hashes, self.bits).astype(np.int64)
        return (self.planes[plane][slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1

    def level(self, hashes: np.ndarray) -> np.ndarray:
        """How many of the thresholds each fingerprint may reach."""
        slot = _slots(hashes, self.bits).astype(np.int64)
        byte, bit = slot >> 3, (slot & 7).astype(np.uint8)
        return sum(((plane[byte] >> bit) & 1 for plane in self.planes), np.zeros(len(slot), np.uint8))


def counter_bits(expected: float, max_bits: int | None = None) -> int:
    """Binary logarithm of the number of counters for about ``expected`` fingerprints: eight for each, up to a limit."""
    return int(np.clip(np.ceil(np.log2(max(expected, 1) * 8)), SECTION_BITS + 2, max_bits or MAX_BITS))


def text_bytes(docs: DataFrame, column: str = "text") -> int:
    """Bytes in a text column."""
    return docs.agg(F.sum(F.octet_length(column))).first()[0] or 0


def text_hashes(hashes: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[np.ndarray]]:
    """The fingerprints that ``hashes(data, offsets)`` finds in the texts of batches."""
    return lambda batches: (hashes(data, offsets) for _, data, offsets in slices(batches))


def count_sketch(docs: DataFrame, hashes: Callable[[np.ndarray, np.ndarray], np.ndarray],
                 expected: float, thresholds: tuple[int, ...] = (2,)) -> Seen:
    """Sketch the fingerprints that ``hashes(data, offsets)`` finds in the ``text`` of all rows."""
    return sketch_batches(docs.select("text"), text_hashes(hashes), expected, thresholds)


def sketch_batches(rows: DataFrame, found_in: Callable[[Iterable[pa.RecordBatch]], Iterator[np.ndarray]],
                   expected: float, thresholds: tuple[int, ...] = (2,), max_bits: int | None = None) -> Seen:
    """Sketch the fingerprints that ``found_in(batches)`` yields for all rows.

    ``expected`` is about how many there are; eight counters are kept for each, at most 2 ** ``max_bits`` (or ``MAX_BITS``).
    """
    bits = counter_bits(expected, max_bits)
    most = max(thresholds)

    def count(batches):
        waiting, size = [], 0

        def sections():
            slots, counts = np.unique(np.concatenate(waiting), return_counts=True)
            slots = np.repeat(slots, np.minimum(counts, most))
            cuts = np.searchsorted(slots, np.arange((1 << bits - SECTION_BITS) + 1, dtype=np.uint32) << SECTION_BITS)
            full = np.flatnonzero(np.diff(cuts))
            low = (slots & 0xFFFF).astype("<u2").view(np.uint8)
            ends = np.append(cuts[full], len(slots)) * 2
            body = pa.Array.from_buffers(pa.binary(), len(full), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(low)])
            return pa.RecordBatch.from_arrays([pa.array(full.astype(np.int32)), body], ["section", "slots"])

        for hashes in found_in(batches):
            found = _slots(hashes, bits).astype(np.uint32)
            waiting.append(found)
            size += len(found)
            if size >= FLUSH:
                yield sections()
                waiting, size = [], 0
        if size:
            yield sections()

    def merge(table: pa.Table) -> pa.Table:
        counts = np.zeros(1 << SECTION_BITS, np.int64)
        for part in table.column("slots").chunks:
            for body in part:
                counts += np.bincount(np.frombuffer(body.as_buffer(), "<u2"), minlength=1 << SECTION_BITS)
        planes = [np.packbits(counts >= t, bitorder="little").tobytes() for t in thresholds]
        return pa.table({"section": table.column("section")[:1].cast(pa.int32()), "planes": pa.array([planes], pa.list_(pa.binary()))})

    merged = (rows.mapInArrow(count, "section int, slots binary")
              .groupBy("section").applyInArrow(merge, "section int, planes array<binary>"))
    planes = [np.zeros(1 << bits - 3, np.uint8) for _ in thresholds]
    width = 1 << SECTION_BITS - 3
    for section, parts in zip(*(c.to_pylist() for c in merged.toArrow().columns), strict=True):
        for plane, part in zip(planes, parts, strict=True):
            plane[section * width:(section + 1) * width] = np.frombuffer(part, np.uint8)
    return Seen(bits, planes)
