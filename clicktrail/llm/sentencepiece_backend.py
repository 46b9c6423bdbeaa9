"""SentencePiece models on the tokenizers library, for encoding and decoding whole corpora.

The model file is read directly: pieces with scores, model type, byte fallback
and normaliser settings. From them a ``tokenizers`` model is rebuilt (unigram
scores, or merges in order of score), with white space written as the metaspace
mark. Where no piece reaches over a word's end, texts are encoded word by word
and each distinct word once; the ``sentencepiece`` library encodes the same
words, and a difference is reported.
"""

import os
import re
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MARK = "▁"
WORD = re.compile(f"{MARK}+[^{MARK}]*")
INNER_MARK = re.compile(f"[^{MARK}]{MARK}")
REMEMBERED_BYTES = 48 << 20
WORDS_AT_ONCE = 4_000
# What Python keeps for a remembered word besides its letters and ids.
WORD_OVERHEAD = 200
ROWS_AT_ONCE = 100
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER, BYTE = 1, 2, 3, 4, 6


def _fields(message: bytes):
    """Number and value of each field of a protobuf message."""
    at = 0

    def varint():
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        key = varint()
        kind = key & 7
        if kind == 0:
            value = varint()
        else:
            size = varint() if kind == 2 else 8 if kind == 1 else 4
            value = message[at:at + size]
            at += size
        yield key >> 3, value


class Model:
    """A SentencePiece model file: pieces (text, score, type) and settings."""

    def __init__(self, data: bytes):
        self.data, self.pieces = data, []
        trainer, normalizer = {}, {}
        for number, value in _fields(data):
            if number == 1:
                piece = dict(_fields(value))
                self.pieces.append((piece.get(1, b"").decode(), struct.unpack("<f", piece.get(2, bytes(4)))[0],
                                    piece.get(3, NORMAL)))
            elif number == 2:
                trainer = dict(_fields(value))
            elif number == 3:
                normalizer = dict(_fields(value))
        self.kind = trainer.get(3, UNIGRAM)
        self.byte_fallback = bool(trainer.get(35, 0))
        self.charsmap = normalizer.get(2, b"")
        self.prefix = bool(normalizer.get(3, 1))
        self.squeeze = bool(normalizer.get(4, 1))

    def by_word(self) -> bool:
        """Whether a word's ids never depend on its neighbours."""
        return self.kind == BPE and self.prefix and not self.charsmap and not self.squeeze and not any(
            INNER_MARK.search(piece) for piece, _, kind in self.pieces if kind in (NORMAL, USER))

    def merges(self) -> list[tuple[str, str]]:
        """Pairs of pieces that make a piece, best score first."""
        ids = {piece: k for k, (piece, _, kind) in enumerate(self.pieces) if kind in (NORMAL, USER, BYTE)}
        found = [(-score, ids[piece[:cut]], ids[piece[cut:]], piece[:cut], piece[cut:])
                 for piece, score, kind in self.pieces if kind == NORMAL
                 for cut in range(1, len(piece)) if piece[:cut] in ids and piece[cut:] in ids]
        return [pair for *_, a, b in sorted(found) for pair in [(a, b)]]

    def tokenizer(self, normalized: bool = False):
        """The model rebuilt for the tokenizers library; ``normalized`` texts come with marks in place."""
        from tokenizers import Regex, Tokenizer, models, normalizers

        unknown = next((k for k, (_, _, kind) in enumerate(self.pieces) if kind == UNKNOWN), None)
        if self.kind == BPE:
            own = models.BPE({piece: k for k, (piece, _, _) in enumerate(self.pieces)}, self.merges(),
                             unk_token=None if unknown is None else self.pieces[unknown][0], fuse_unk=True,
                             byte_fallback=self.byte_fallback)
        else:
            own = models.Unigram([(piece, score) for piece, score, _ in self.pieces], unknown, self.byte_fallback)
        result = Tokenizer(own)
        if not normalized:
            steps = [normalizers.Precompiled(self.charsmap)] if self.charsmap else []
            if self.squeeze:
                steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
            steps += [normalizers.Prepend(MARK)] if self.prefix else []
            result.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARK)])
        return result


class Encoder:
    """Encodes texts; says of each whether both libraries agree on it."""

    def __init__(self, data: bytes):
        import sentencepiece

        self.model = Model(data)
        self.by_word = self.model.by_word()
        self.tokenizer = self.model.tokenizer(normalized=self.by_word)
        self.reference = sentencepiece.SentencePieceProcessor(model_proto=data)
        # A lone mark ends a text; on its own the library would read it as an empty text.
        self.alone = {MARK: np.array([self.reference.piece_to_id(MARK)], "<i4").tobytes()}
        self.known: dict[str, bytes] = dict(self.alone)
        self.size = 0
        self.differ: set[str] = set()

    def _both(self, texts: list[str], plain: list[str]) -> list[tuple[bytes, bool]]:
        own = [np.array(e.ids, "<i4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        other = [np.array(ids, "<i4").tobytes() for ids in self.reference.encode(plain)]
        return [(a, a == b) for a, b in zip(own, other, strict=True)]

    def encode(self, texts: list[str]) -> tuple[list[bytes], list[bool]]:
        """Ids (little-endian 32-bit) of each text, and whether both libraries found the same."""
        if not self.by_word:
            both = self._both(texts, texts)
            return [ids for ids, _ in both], [same for _, same in both]
        parts = [WORD.findall(MARK + text.replace(" ", MARK)) if text else [] for text in texts]
        if self.size > REMEMBERED_BYTES:
            self.known, self.size = dict(self.alone), 0
        new = list({word for part in parts for word in part if word not in self.known})
        for at in range(0, len(new), WORDS_AT_ONCE):
            some = new[at:at + WORDS_AT_ONCE]
            for word, (ids, same) in zip(some, self._both(some, [word[1:] for word in some]), strict=True):
                self.known[word] = ids
                self.size += 4 * len(word) + len(ids) + WORD_OVERHEAD
                if not same:
                    self.differ.add(word)
        ids = [b"".join(map(self.known.__getitem__, part)) for part in parts]
        return ids, [not self.differ or self.differ.isdisjoint(part) for part in parts]


_encoders: dict[int, Encoder] = {}


DECODED = T.StructField("decoded", T.StringType())


def _slices(batches):
    return (whole.slice(at, ROWS_AT_ONCE) for whole in batches for at in range(0, whole.num_rows, ROWS_AT_ONCE))


def _encoding(docs: DataFrame, model: bytes, id_column: str):
    """Ids and texts of the rows, the function that encodes their batches, and its schema."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        key = hash(shared.value)
        if key not in _encoders:
            _encoders[key] = Encoder(shared.value)
        for batch in _slices(batches):
            texts = batch.column("text").to_pylist()
            ids, same = _encoders[key].encode([t or "" for t in texts])
            ids = [None if t is None else i for t, i in zip(texts, ids, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(ids, pa.binary()), pa.array(same)],
                                             ["doc", "ids", "same"])

    texts = docs.select(F.col(id_column).alias("doc"), F.col("text"))
    return texts, run, [texts.schema["doc"], T.StructField("ids", T.BinaryType()), T.StructField("same", T.BooleanType())]


def _decoding(model: bytes):
    """The function that adds the decoded text to batches with ``ids``."""
    parsed = Model(model)
    pieces = [b"" if kind == CONTROL else bytes([int(piece[3:5], 16)]) if kind == BYTE else
              " ⁇ ".encode() if kind == UNKNOWN else piece.replace(MARK, " ").encode()
              for piece, _, kind in parsed.pieces]
    prefix = int(parsed.prefix)

    def run(batches):
        sizes = np.array([len(p) for p in pieces])
        firsts = np.cumsum(sizes) - sizes
        table = np.frombuffer(b"".join(pieces), np.uint8)
        for batch in _slices(batches):
            texts = []
            for ids in batch.column("ids"):
                if not ids.is_valid:
                    texts.append(None)
                    continue
                ids = np.frombuffer(ids.as_buffer(), "<i4")
                size = sizes[ids]
                ends = np.cumsum(size)
                at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(firsts[ids] - ends + size, size)
                text = table[at].tobytes()
                texts.append(text[prefix:].decode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             [*batch.schema.names, "decoded"])

    return run


def encode(docs: DataFrame, model: bytes, id_column: str = "doc_id") -> DataFrame:
    """Id, ``ids`` (little-endian 32-bit numbers) and ``same`` of each row's whole text.

    ``same`` says that the tokenizers and sentencepiece libraries agree; where
    they don't, the ids are those of tokenizers. A null text has null ids; an empty
    one has none. Repeated rows and other columns don't matter.
    """
    texts, run, fields = _encoding(docs, model, id_column)
    return texts.mapInArrow(run, T.StructType(fields)).withColumnRenamed("doc", id_column)


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """``encoded`` with the ``decoded`` text of its ``ids``; null ids have a null text.

    Control pieces have no text. Bytes that make no valid text become U+FFFD.
    """
    encoded = encoded.drop("decoded")
    return encoded.mapInArrow(_decoding(model), T.StructType([*encoded.schema.fields, DECODED]))


def encode_and_decode(docs: DataFrame, model: bytes, id_column: str = "doc_id") -> DataFrame:
    """What ``decode`` gives for the result of ``encode``, in one pass.

    A task then runs one Python worker instead of two, each with its own libraries and tables.
    """
    texts, to_ids, fields = _encoding(docs, model, id_column)
    to_text = _decoding(model)
    return (texts.mapInArrow(lambda batches: to_text(to_ids(batches)), T.StructType([*fields, DECODED]))
            .withColumnRenamed("doc", id_column))


def sentencepiece_round_trip(spark, root: str, model_path: str | None = None) -> DataFrame:
    """Encode and decode every document: token count, checksums, agreement of both libraries, and the round trip."""
    path = model_path or Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = Path(path).read_bytes()
    docs = spark.read.parquet(f"{root}/documents.parquet")
    out = encode_and_decode(docs, model)
    return out.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"),
                      F.col("same").alias("libraries_agree"), F.sha2("decoded", 256).alias("decoded_sha256"))
