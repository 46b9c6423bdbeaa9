"""Pack tokenized documents into training sequences of one length with almost no padding.

Each task packs its documents online by the sum-of-squares rule: a piece goes
to the fill level that leaves the smallest sum of squared numbers of partially
filled windows per level, tracked in one array. That keeps windows of many fill
levels open, so that most pieces find one they fill exactly. What is still open
at the end is closed by cutting pieces, and the last rest becomes sequences
whose length is a power of two, which need no padding.
"""

import os
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktrail.llm.text import free_name

SEQUENCE = 4096
END_OF_DOCUMENT = 2
REMEMBERED_WORDS = 1_000_000
OPEN_TOKENS = 1 << 24
FIELDS = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class WordTokens(dict):
    """Token ids (little-endian 32-bit) of words, remembered once encoded.

    For tokenizers that split at white space, lower-case the text and encode
    letters apart from punctuation: a word's ids never depend on its neighbours.
    Lower-casing "İ" leaves a combining dot, which counts as punctuation.
    """

    def __init__(self, tokenizer):
        self.encode = tokenizer.encode
        super().__init__({"": b""})

    def __missing__(self, word: str) -> bytes:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
            self[""] = b""
        if len(word) > 1 and word[-1] in ".," and word[-2].isalpha() and word[-2] < "ɐ" and word[-2] != "İ":
            ids = self[word[:-1]] + self[word[-1]]
        elif word.isascii() and word.isalpha() and not word.islower():
            ids = self[word.lower()]
        else:
            ids = np.array(self.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = ids
        return ids

    def text(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" "))) if text else b""


_tokens: dict[int, WordTokens] = {}


def word_tokens(model: str) -> WordTokens:
    """This process's word memory for a tokenizer given as JSON."""
    key = hash(model)
    if key not in _tokens:
        from tokenizers import Tokenizer
        _tokens[key] = WordTokens(Tokenizer.from_str(model))
    return _tokens[key]


class Packer:
    """Sum-of-squares packing of pieces (document number, start, ids) into windows."""

    def __init__(self, size: int):
        self.size = size
        self.counts = np.zeros(size + 1, np.int64)
        self.open: dict[int, list[list]] = defaultdict(list)
        self.held = 0

    def place(self, piece: tuple[int, int, bytes]) -> list | None:
        """Put a piece shorter than a window where it fits best; the window, if that fills it."""
        length = len(piece[2]) // 4
        levels = self.counts[:self.size - length + 1]
        # How the sum of squared counts changes: a window moves up, fills up, or is new.
        change = 2 * (self.counts[length:] - levels) + 2
        change[self.size - length] = 1 - 2 * levels[-1]
        change[levels == 0] = np.iinfo(np.int64).max
        change[0] = 2 * self.counts[length] + 1
        best = len(change) - 1 - int(np.argmin(change[::-1]))
        window = self.open[best].pop() if best else []
        window.append(piece)
        self.held += length
        if best:
            self.counts[best] -= 1
        if best + length == self.size:
            self.held -= self.size
            return window
        self.counts[best + length] += 1
        self.open[best + length].append(window)
        return None

    def close(self) -> list[list]:
        """All open windows' pieces as full sequences and a rest in powers of two."""
        pieces = [p for level in sorted(self.open, reverse=True) for window in self.open[level] for p in window]
        left = sum(len(p[2]) // 4 for p in pieces)
        self.__init__(self.size)
        done, window, space = [], [], 0
        for number, start, ids in pieces:
            while ids:
                if not space:
                    space = self.size if left >= self.size else 1 << left.bit_length() - 1
                    left -= space
                    done.append(window := [])
                window.append((number, start, ids[:4 * space]))
                taken = len(window[-1][2]) // 4
                start, ids, space = start + taken, ids[4 * taken:], space - taken
        return done


def pack(docs: DataFrame, tokenizer_json: str, id_column: str = "doc_id", size: int = SEQUENCE,
         end: int = END_OF_DOCUMENT) -> DataFrame:
    """Pieces of all documents with their place in the packed sequences.

    A document's ids are those of its text, then ``end``; a null or empty text
    has only ``end``. ``ids`` are a piece's ids as little-endian 32-bit numbers,
    ``start`` its first id's place in the document, ``sequence_id`` and
    ``offset`` its place in the packed data. Repeated rows are packed each time;
    an empty table has no pieces. Other columns don't matter.
    """
    texts = docs.select(F.col(id_column).alias("doc"), F.col("text"))
    model = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    last = np.array([end], "<u4").tobytes()

    def run(batches):
        encode = word_tokens(model.value).text
        packer, sequence = Packer(size), TaskContext.get().partitionId() << 40
        names, totals, ready, waiting = [], [], [], 0

        def batch():
            nonlocal sequence
            rows = []
            for window in ready:
                offset = 0
                for number, start, ids in window:
                    rows.append((names[number], start, len(ids) // 4, ids, totals[number], sequence, offset))
                    offset += len(ids) // 4
                sequence += 1
            return pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

        schema = None
        for source in batches:
            schema = schema or pa.schema([("doc", source.schema.field("doc").type), ("start", pa.int64()),
                                          ("length", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()),
                                          ("sequence_id", pa.int64()), ("offset", pa.int64())])
            for name, text in zip(source.column("doc").to_pylist(), source.column("text"), strict=True):
                ids = encode(text.as_py()) + last
                number, total = len(names), len(ids) // 4
                names.append(name)
                totals.append(total)
                whole = total - total % size
                ready += [[(number, at, ids[4 * at:4 * (at + size)])] for at in range(0, whole, size)]
                if whole < total and (full := packer.place((number, whole, ids[4 * whole:]))):
                    ready.append(full)
                waiting += total
                if packer.held > OPEN_TOKENS:
                    ready += packer.close()
                if waiting > OPEN_TOKENS // 4 and ready:
                    yield batch()
                    ready, waiting = [], 0
        ready += packer.close()
        if ready:
            yield batch()

    schema = T.StructType([T.StructField("doc", texts.schema["doc"].dataType)]
                          + T._parse_datatype_string(FIELDS).fields)
    return texts.mapInArrow(run, schema).withColumnRenamed("doc", free_name(schema.names[1:], id_column))


def tokenizer_json(folder: str | None = None) -> str:
    """The word tokenizer of a folder of tokenizers (default: ``TOKENIZER_DIR``)."""
    return Path(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()


def sequence_packing(spark, root: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences, with a checksum of its ids."""
    pieces = pack(spark.read.parquet(f"{root}/documents.parquet"), tokenizer_json())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
