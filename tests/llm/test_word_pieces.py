"""Subword ids against the tokenizers library. All texts are made up for the tests."""

import os
import random

import numpy as np
import pytest

from lendcast.llm import word_pieces

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PARTS = ["a", "b", "th", "e", " ", "  ", "\n", "'s", "'LL", "1", "23", "é", "é", "J̌", ".", "...", "!'", "\x1c", "\x85",
         "\xa0", "🙂", "\t", "ß", "İ", "Σ", "<|endoftext|>", "<|EndOfText|>", "<|startoftext|>", "漢字", "ق", "́", "qx", "z",
         "‍", "\x00", "</w>", "ﬁ", "Å"]


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(FILE)


def test_encodes_and_decodes_like_the_library(tokenizer, monkeypatch):
    monkeypatch.setattr(word_pieces, "REMEMBERED", 50)
    ours, draw = word_pieces.WordPieces(FILE), random.Random(4)
    for _ in range(5000):
        text = "".join(draw.choices(PARTS, k=draw.randint(0, 25)))
        theirs = tokenizer.encode(text, add_special_tokens=False).ids
        packed = ours.encode(text)
        assert np.frombuffer(packed, "<u4").tolist() == theirs
        assert ours.decode(packed) == tokenizer.decode(theirs, skip_special_tokens=False)


def test_cuts_only_where_no_token_crosses(tokenizer):
    pieces = word_pieces.WordPieces(FILE)
    for token in tokenizer.get_vocab():
        if not token.startswith("<|"):
            assert pieces.fragments(token.removesuffix("</w>")) == [token.removesuffix("</w>")]
    assert len(pieces.fragments("xqzxqzjqx")) > 1


def test_every_row_is_encoded(spark, tokenizer):
    texts = [None, "", " \n ", "word", "a" * 200_000, "é 🙂 .,", "x y " * 50_000, "same text", "same text"]
    docs = spark.createDataFrame([(i, t, "clash", None) for i, t in enumerate(texts)] + [(None, "no id", None, None)],
                                 "doc_id long, text string, ids string, decoded string")
    rows = word_pieces.encode(docs, FILE).collect()
    assert len(rows) == 10
    for row, text in zip(sorted(rows, key=lambda r: (r.doc_id is None, r.doc_id)), [*texts, "no id"]):
        theirs = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert (row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (len(theirs), theirs)
        assert row.decoded == tokenizer.decode(theirs, skip_special_tokens=False)
    assert word_pieces.encode(docs.limit(0), FILE).count() == 0
