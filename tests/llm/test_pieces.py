"""Piece encoding against the sentencepiece library, and its round trip."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import sentencepiece
from made_text import prose

from repairlens.llm.pieces import Decoder, Encoder, Vocabulary, decode_tokens, encode_texts


@pytest.fixture(scope="module")
def model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def odd_texts() -> list[str]:
    rng = random.Random(1)
    texts = ["", " ", "  a  b ", "\n\t x", "a" + " " * 40 + "b", " " * 15, "</s><s> <0x41>", "▁x", "é ﬁ \U0001f600\U0001f600 \x00"]
    texts += ["x" * 3000, "ab" * 700, "日本語の文章" * 40, prose(1, 2000)]
    letters = "aabcdeeinorst   \n.,éß中\U0001f600"
    texts += ["".join(rng.choice(letters) for _ in range(rng.randint(1, 60))) for _ in range(3000)]
    words = ["international", "understanding", "The", "conversation", "ththe", "and", "http://www.example.com/index.html", "1234567"]
    return texts + [rng.choice(["", " ", "  "]).join(rng.sample(words, 4)) for _ in range(300)]


def test_tokens_equal_the_library(model):
    texts = odd_texts()
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    vocabulary = Vocabulary.load(model)
    decoder = Decoder(vocabulary)
    for text, tokens in zip(texts, Encoder(vocabulary).encode(texts), strict=True):
        assert tokens.tolist() == library.encode(text), repr(text[:80])
        assert decoder.decode(tokens) == text.replace("▁", " ")


def test_frames_round_trip(spark, model):
    rows = [(i, t, "x") for i, t in enumerate([*odd_texts()[:20], None]) if t is None or "▁" not in t]
    table = spark.createDataFrame(rows, "id long, text string, tokens string")
    encoded = encode_texts(table, model)
    back = {r.id: r.text for r in decode_tokens(encoded, model).collect()}
    assert back == {i: t or "" for i, t, _ in rows}
    assert encode_texts(table.limit(0), model).count() == 0
    assert all(r.n_tokens == len(r.tokens) for r in encoded.collect())
    assert np.sum([r.n_tokens == 0 for r in encoded.collect()]) == 2
