"""Whose ids the encoder returns. The words are made up for the test."""

import os
from pathlib import Path

from clicktrail.llm.sentencepiece_backend import Encoder


class _Other:
    def encode(self, texts):
        return [[0] for _ in texts]


def test_ids_come_from_the_rebuilt_model():
    model = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    right, _ = Encoder(model).encode(["two words"])
    encoder = Encoder(model)
    encoder.reference = _Other()
    assert encoder.encode(["two words"]) == (right, [False])
