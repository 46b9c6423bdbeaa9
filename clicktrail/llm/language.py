"""Identify languages with a small bidirectional gated recurrent network over bytes.

The network reads a text in spans of ``SPAN`` bytes, once forwards and once
backwards, and labels every byte; a text's probabilities are the means of its
bytes'. It is trained here, in numpy, by backpropagation through time on a
bounded sample of labelled texts.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktrail.llm.text import slices

TRAINING_ROWS = 400
SNIPPETS = 6
SPAN = 64
LEARNED = 32
HIDDEN = 8
UNKNOWN = "und"
SLICE = 1 << 18


class ByteNetwork:
    """Two gated recurrent layers, one for each direction, and a label for every byte.

    Byte 0 pads short spans. ``parameters``: for each direction the gates' share
    of every byte and of the last state; then weights and bias of the labels.
    """

    def __init__(self, languages: list[str], seed: int = 0):
        rng = np.random.default_rng(seed)
        self.languages = languages
        shapes = [(256, 3 * HIDDEN), (3 * HIDDEN, HIDDEN)] * 2 + [(len(languages), 2 * HIDDEN), (len(languages), 1)]
        self.parameters = [rng.normal(0, 0.3, s).astype(np.float32) for s in shapes]

    def _layer(self, spans, table, inner, states, trace=None):
        """Fill in the states after each byte of spans laid out as (position, span).

        A gate is (1 + tanh(x)) / 2. Arrays have one row for each hidden unit.
        """
        state = np.zeros((HIDDEN, spans.shape[1]), np.float32)
        table = np.ascontiguousarray(table.T)
        for byte, after in zip(spans, states, strict=True):
            given, last = np.take(table, byte, 1, mode="clip"), inner @ state
            gates = given[:2 * HIDDEN]
            gates += last[:2 * HIDDEN]
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            keep, reset = gates[:HIDDEN], gates[HIDDEN:]
            new = reset * last[2 * HIDDEN:]
            new += given[2 * HIDDEN:]
            np.tanh(new, out=new)
            if trace is not None:
                trace.append((byte, state, keep, reset, new, last[2 * HIDDEN:]))
            state = state - new
            state *= keep
            state += new
            after[:] = state

    def labels(self, spans, traces=(None, None)):
        """States of both directions and each byte's probabilities, with one row for each unit or language."""
        a, b, c, d, out, bias = self.parameters
        both = np.empty((len(spans), 2 * HIDDEN, spans.shape[1]), np.float32)
        self._layer(spans, a, b, both[:, :HIDDEN], traces[0])
        self._layer(spans[::-1], c, d, both[::-1, HIDDEN:], traces[1])
        chance = np.matmul(out, both)
        chance += bias
        np.exp(chance, out=chance)
        chance /= chance.sum(1, keepdims=True)
        return both, chance

    def gradients(self, spans, truth):
        """Gradients of the mean cross-entropy over all bytes of ``spans``, whose languages are ``truth``."""
        traces = [], []
        both, chance = self.labels(spans, traces)
        real = (spans > 0)[:, None]
        error = (chance - np.eye(len(self.languages), dtype=np.float32)[:, truth]) * real / max(real.sum(), 1)
        found = [np.zeros_like(p) for p in self.parameters]
        found[4] += np.einsum("tln,thn->lh", error, both)
        found[5] += error.sum((0, 2))[:, None]
        back = np.matmul(self.parameters[4].T, error)
        for k, (trace, slope) in enumerate(zip(traces, (back[:, :HIDDEN], back[::-1, HIDDEN:]), strict=True)):
            inner, state_slope = self.parameters[2 * k + 1], 0
            for (byte, state, keep, reset, new, last), own in zip(trace[::-1], slope[::-1], strict=True):
                state_slope = state_slope + own
                into = state_slope * (1 - keep) * (1 - new * new)
                gates = np.concatenate([2 * state_slope * (state - new) * keep * (1 - keep), 2 * into * last * reset * (1 - reset), into])
                np.add.at(found[2 * k], byte, gates.T)
                gates[2 * HIDDEN:] *= reset
                found[2 * k + 1] += gates @ state.T
                state_slope = state_slope * keep + inner.T @ gates
        return found

    def fit(self, spans: np.ndarray, truth: np.ndarray, steps: int = 150, batch: int = 128, rate: float = 0.03, seed: int = 0):
        """Train on the first ``LEARNED`` bytes of spans laid out as (span, position), by Adam."""
        rng = np.random.default_rng(seed)
        means = [np.zeros_like(p) for p in self.parameters]
        squares = [np.zeros_like(p) for p in self.parameters]
        for step in range(1, steps + 1):
            chosen = rng.integers(0, len(truth), batch)
            for p, g, m, s in zip(self.parameters, self.gradients(spans[chosen, :LEARNED].T, truth[chosen]), means, squares, strict=True):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                p -= rate * (1 - step / (steps + 1)) * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
        return self

    def probabilities(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Mean probabilities of each text's bytes; zeros for an empty text."""
        sizes = np.diff(offsets)
        counts = -(-sizes // SPAN)
        row = np.repeat(np.arange(len(sizes)), counts)
        within = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        starts = offsets[:-1][row] + within * SPAN
        at = starts[:, None] + np.arange(SPAN)
        padded = np.append(data, np.zeros(SPAN, np.uint8))
        spans = np.where(at < offsets[1:][row][:, None], padded[at], 0).astype(np.uint8)
        total = np.zeros((len(sizes), len(self.languages)))
        for k in range(0, len(row), 4096):
            part = np.ascontiguousarray(spans[k:k + 4096].T, np.intp)
            chance = np.einsum("tln,tn->nl", self.labels(part)[1], (part > 0).astype(np.float32))
            np.add.at(total, row[k:k + 4096], chance)
        return total / np.maximum(total.sum(1, keepdims=True), 1e-9)


def snippet_spans(texts: list[bytes]) -> np.ndarray:
    """One padded span for each text, as (span, position)."""
    joined = b"".join(t[:SPAN].ljust(SPAN, b"\0") for t in texts)
    return np.frombuffer(joined, np.uint8).reshape(-1, SPAN)


def train(docs: DataFrame, usable: Column, rows: int = TRAINING_ROWS) -> ByteNetwork | None:
    """Fit a network on ``SNIPPETS`` spans, spread over the whole text, of about ``rows`` texts of each language.

    Only rows where ``usable`` holds and that have a text and a language count,
    and copies of a text count once for each language.
    None if there are no such rows.
    """
    docs = docs.where(usable & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("text", "lang")
    counts = dict(docs.groupBy("lang").agg(F.count_distinct(F.xxhash64("text"))).collect())
    if not counts:
        return None
    part = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, rows / n))))[F.col("lang")]
    spread = F.transform(F.sequence(F.lit(0), F.lit(SNIPPETS - 1)), lambda k: F.substring(
        F.col("text"), (k * F.length("text") / SNIPPETS).cast("int") + 1, F.lit(SPAN)))
    chosen = (docs.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < part * (1 << 30)).distinct()
              .select("lang", F.explode(F.array_distinct(spread)).alias("text")).orderBy(F.xxhash64("text", "lang")).collect())
    languages = sorted(counts)
    truth = np.array([languages.index(r.lang) for r in chosen])
    # A language with few texts counts as much as one with many.
    share = np.concatenate([np.resize(np.flatnonzero(truth == k), np.bincount(truth).max()) for k in range(len(languages))])
    return ByteNetwork(languages).fit(snippet_spans([r.text.encode() for r in chosen])[share], truth[share])


def identify(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, its probability.

    The whole text is read. ``und`` and 0 stand for a null text, a text without
    a letter, and all texts if there is no network. Columns of these names are
    replaced; repeated rows are labelled each time.
    """
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(network)
    names = docs.columns

    def run(batches):
        for batch, data, offsets in slices(batches, limit=SLICE):
            letters = batch.column(len(names)).to_numpy(zero_copy_only=False)
            if shared.value is None:
                found, score = [UNKNOWN] * len(letters), np.zeros(len(letters))
            else:
                chance = shared.value.probabilities(data, offsets)
                score = np.where(letters, chance.max(1), 0)
                found = [shared.value.languages[k] if ok else UNKNOWN for k, ok in zip(chance.argmax(1), letters, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, pa.string()), pa.array(score)],
                                             [*names, "lang_pred", "score"])

    schema = T.StructType([*docs.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return docs.select("*", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))).mapInArrow(run, schema)


def held_out() -> Column:
    """Documents that are never learned from: a third, by checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def language_identification(spark, root: str) -> DataFrame:
    """The language of every document, by a network trained on labelled documents outside the held-out third."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    network = train(docs, ~held_out())
    return identify(docs.select("doc_id", held_out().alias("held_out"), "text"), network).drop("text")
