"""Subword ids of whole texts, for vocabularies that mark the ends of words.

A merge can only join two bytes that stand side by side in some token. Where two
neighbouring bytes never do, every encoding has a token border, so texts can be cut
there and the fragments encoded alone. White space is in no token, which makes words
the first fragments; a rare pair of bytes inside a word cuts it further. Fragments
repeat, so a worker encodes each frequent one once.
"""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Iterator
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

REMEMBERED = 200_000  # words per worker, and as many from before
REMEMBERED_BYTES = 64  # longest word that is remembered
SLICE = 256  # texts that are turned into ids at a time


class WordPieces(dict):
    """Maps a word (UTF-8) to its ids, packed as little-endian unsigned 32-bit integers."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer, models

        super().__init__()
        self._before: dict[bytes, bytes] = {}
        tokenizer = Tokenizer.from_file(tokenizer_file)
        with open(tokenizer_file, encoding="utf-8") as file:
            model = json.load(file)["model"]
        self._normalizer, self._splitter = tokenizer.normalizer, tokenizer.pre_tokenizer
        self._special = {token.content: i for i, token in tokenizer.get_added_tokens_decoder().items()}
        self._special_pattern = re.compile("(" + "|".join(map(re.escape, self._special)) + ")" if self._special else "(?!)")
        suffix, merges = model["end_of_word_suffix"], [tuple(merge) for merge in model["merges"]]
        self._word_end = models.BPE(model["vocab"], merges, end_of_word_suffix=suffix)
        self._inside = models.BPE(model["vocab"], merges)
        bare = [token.removesuffix(suffix) for token in model["vocab"]]
        self._joined = {token[i:i + 2] for token in bare for i in range(len(token) - 1)}
        self.tokens = [tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())]

    def fragments(self, piece: str) -> list[str]:
        """Cut ``piece`` (one character per byte) between bytes that no token holds side by side."""
        if self._joined.issuperset(map(add, piece, piece[1:])):
            return [piece]
        cuts = [0, *(i for i in range(1, len(piece)) if piece[i - 1:i + 1] not in self._joined), len(piece)]
        return [piece[a:b] for a, b in zip(cuts, cuts[1:])]

    def _ids(self, word: str) -> list[int]:
        ids = []
        for part in self._special_pattern.split(word):
            if part in self._special:
                ids.append(self._special[part])
                continue
            for piece, _ in self._splitter.pre_tokenize_str(self._normalizer.normalize_str(part)):
                *inner, last = self.fragments(piece)
                for fragment in inner:
                    ids += [token.id for token in self._inside.tokenize(fragment)]
                ids += [token.id for token in self._word_end.tokenize(last)]
        return ids

    def __missing__(self, word: bytes) -> bytes:
        packed = self._before.get(word)
        if packed is None:
            ids = self._ids(word.decode())
            packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(word) <= REMEMBERED_BYTES:
            if len(self) >= REMEMBERED:
                self._before = dict(self)
                self.clear()
            self[word] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """Packed ids of ``text``; splitting bytes without an argument cuts at ASCII white space only."""
        return b"".join(map(self.__getitem__, text.encode().split()))

    def decode(self, packed: bytes) -> str:
        """The tokens of ``packed`` ids, joined by blanks."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(packed, "<u4").tolist()))


_loaded: dict[str, WordPieces] = {}


def word_pieces(tokenizer_file: str) -> WordPieces:
    """One encoder per Python worker and file."""
    if tokenizer_file not in _loaded:
        _loaded[tokenizer_file] = WordPieces(tokenizer_file)
    return _loaded[tokenizer_file]


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """doc_id, n_tokens, ids and decoded for each row of ``docs`` (doc_id, text).

    ``ids`` holds four bytes per token (``numpy.frombuffer(ids, "<u4")``); ``decoded`` is
    the text of the tokens joined by blanks, as a tokenizer file without decoder defines it.
    Null texts count as empty: no ids and an empty text. Other columns are not read, rows
    are independent, and an empty table stays empty.
    """
    schema = StructType([docs.schema["doc_id"], StructField("n_tokens", LongType()), StructField("ids", BinaryType()),
                         StructField("decoded", StringType())])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_pieces(tokenizer_file)
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part = batch.slice(at, SLICE)
                ids = [words.encode(text or "") for text in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()),
                     pa.array(map(words.decode, ids), pa.string())], names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(encoded, schema)
