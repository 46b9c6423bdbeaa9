"""Vectorised views of a text column: UTF-8 bytes, words and fingerprints.

The Arrow-based operators work on slices of about a megabyte, so their numpy
arrays stay in the processor's cache and their memory is bounded by the slice
or by one document, whichever is larger.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
WHITESPACE = np.zeros(256, bool)
WHITESPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)
_STEP = np.uint64(0xA0761D6478BD642F)
_CODES = {seed: np.random.default_rng(seed).integers(1, 1 << 64, 256, np.uint64) for seed in (1, 2)}
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def slices(batches: Iterable[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows in slices of about ``limit`` bytes of text, with their UTF-8 bytes and row offsets.

    A null text has no bytes; a text longer than the limit is a slice of its own.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        text = pc.fill_null(batch.column(column).cast(pa.large_binary()), b"")
        _, where, body = text.buffers()
        offsets = np.frombuffer(where, np.int64)[text.offset:text.offset + len(text) + 1]
        data = np.frombuffer(body, np.uint8) if body else np.zeros(0, np.uint8)
        start = 0
        while start < len(text):
            stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
            stop = min(stop, len(text))
            yield (batch.slice(start, stop - start), data[offsets[start]:offsets[stop]],
                   offsets[start:stop + 1] - offsets[start])
            start = stop


def text_array(data: np.ndarray, offsets: np.ndarray, binary: bool = False) -> pa.Array:
    """The strings (or binaries) that lie in ``data`` between ``offsets``."""
    kind = pa.large_binary() if binary else pa.large_string()
    array = pa.Array.from_buffers(kind, len(offsets) - 1,
                                  [None, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
                                   pa.py_buffer(np.ascontiguousarray(data))])
    return array.cast(pa.binary() if binary else pa.string())


def words(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = WHITESPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words ``[^\\x20\\x09-\\x0D]+``, and each row's range of words.

    Words never cross rows. Row ``i`` has the words ``bounds[i]`` to ``bounds[i + 1]``.
    ``between`` tells for each byte whether it parts words.
    """
    inside = ~between[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edge = offsets[1:-1]
    edge = edge[(edge > 0) & (edge < len(data))]
    first[edge] = inside[edge]
    last[edge - 1] = inside[edge - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others."""
    values = values ^ (values >> np.uint64(32))
    values *= _MIX
    values ^= values >> np.uint64(29)
    values *= _STEP
    values ^= values >> np.uint64(32)
    return values


def _power(count: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < count:
        size = max(count, 2 * len(_powers[0]), SLICE_BYTES + 1)
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0][:count], _powers[1][:count]


class Spans:
    """Fingerprints of any byte ranges of one buffer, from prefix sums of a polynomial."""

    def __init__(self, data: np.ndarray, seed: int = 1):
        up, self.down = _power(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODES[seed][data] * up[:-1], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Fingerprints of the ranges; equal bytes have equal ones."""
        length = (ends - starts).astype(np.uint64)
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts] + length * _STEP)

    def every(self, length: int) -> np.ndarray:
        """Fingerprints of all ranges of one length, by start."""
        count = max(0, len(self.sums) - length)
        return mix((self.sums[length:] - self.sums[:count]) * self.down[:count])


def whole_texts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A fingerprint of each whole text."""
    return Spans(data).of(offsets[:-1], offsets[1:])


def value_hashes(column: pa.Array) -> np.ndarray:
    """A fingerprint of each value, written as text."""
    batch = pa.RecordBatch.from_arrays([column.cast(pa.string())], ["text"])
    return np.concatenate([np.zeros(0, np.uint64), *(whole_texts(data, offsets) for _, data, offsets in slices([batch]))])


def grams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Fingerprints of all runs of ``size`` consecutive words, by first word."""
    count = max(0, len(hashes) - size + 1)
    total = hashes[:count].copy()
    for k in range(1, size):
        total *= _STEP
        total += hashes[k:k + count]
    return mix(total)


def room(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item: its row, and the number of items from it to the end of its row."""
    counts = np.diff(bounds)
    row = np.repeat(np.arange(len(counts)), counts)
    return row, bounds[1:][row] - np.arange(bounds[-1])


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of each run of ``size`` consecutive values, by its start."""
    count = len(values) - size + 1
    if count <= 0:
        return values[:0]
    blocks = -(-len(values) // size)
    padded = np.full(blocks * size, np.iinfo(values.dtype).max, values.dtype)
    padded[:len(values)] = values
    padded = padded.reshape(blocks, size)
    ahead = np.minimum.accumulate(padded, 1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[size - 1:size - 1 + count])


def free_name(columns: Iterable[str], name: str) -> str:
    """``name``, with underscores added until no column has it."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name += "_"
    return name
