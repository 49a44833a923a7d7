"""Byte-pair encoding of whole texts by a tree of halves, and decoding up the same tree.

A text is halved until its parts are short; parts are encoded alone. Where two
parts meet, the tokens at the seam may be wrong, because the cut split a word.
The join encodes a window around the seam anew and widens it until both its ends
lie where a token must begin whatever else the text holds. Joining is
associative, so parts can be encoded anywhere and in any order.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructType

# Splits text before pairs are merged: contractions, words, numbers, marks and space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PART_CHARS = 2048
PART_IDS = 4096
FIRST_WINDOW = 32
# A blank after a letter, digit or mark always begins a piece of the split pattern.
SURE_START = re.compile(r"(?<=\S) ")


class Codec:
    """Byte-pair codec over a file of ranks (base64 token and rank per line)."""

    def __init__(self, ranks_file: str, part_chars: int = PART_CHARS):
        import tiktoken

        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._pieces = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._part_chars = max(2, part_chars)

    def encode(self, text: str) -> list[int]:
        """Token ids of ``text``; an empty text has none."""
        return self._encode(text, 0, len(text))

    def _encode(self, text: str, start: int, end: int) -> list[int]:
        if end - start <= self._part_chars:
            return self._pieces.encode_ordinary(text[start:end])
        middle = (start + end) // 2
        return self._join(text, start, middle, end, self._encode(text, start, middle), self._encode(text, middle, end))

    def _join(self, text: str, start: int, middle: int, end: int, left: list[int], right: list[int]) -> list[int]:
        """Ids of text[start:end] from those of its halves."""
        low, high, width = start, end, FIRST_WINDOW
        while middle - width > start:
            sure = [m.start() for m in SURE_START.finditer(text, middle - width, middle)]
            if sure:
                low = sure[-1]
                break
            width *= 4
        width = FIRST_WINDOW
        while middle + width < end:
            sure = SURE_START.search(text, middle + 1, middle + width)
            if sure:
                high = sure.start()
                break
            width *= 4
        keep = self._count_from_end(left, len(text[low:middle].encode()))
        drop = self._count_from_start(right, len(text[middle:high].encode()))
        return left[:keep] + self._pieces.encode_ordinary(text[low:high]) + right[drop:]

    def _count_from_end(self, ids: list[int], n_bytes: int) -> int:
        """How many ids remain before the last ``n_bytes`` bytes."""
        at = len(ids)
        while n_bytes > 0:
            at -= 1
            n_bytes -= len(self._pieces.decode_single_token_bytes(ids[at]))
        return at

    def _count_from_start(self, ids: list[int], n_bytes: int) -> int:
        at = 0
        while n_bytes > 0:
            n_bytes -= len(self._pieces.decode_single_token_bytes(ids[at]))
            at += 1
        return at

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that ``ids`` stand for, joined from those of both halves."""
        if len(ids) <= PART_IDS:
            return self._pieces.decode_bytes(ids)
        return self.decode(ids[: len(ids) // 2]) + self.decode(ids[len(ids) // 2:])


_codecs: dict[str, Codec] = {}


def codec(ranks_file: str) -> Codec:
    """One codec per Python worker and file; reading the ranks takes a second."""
    if ranks_file not in _codecs:
        _codecs[ranks_file] = Codec(ranks_file)
    return _codecs[ranks_file]


def encode(docs: DataFrame, ranks_file: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Replace ``text`` by its token ids (array of int) and add ``decoded`` (binary).

    ``decoded`` holds the bytes that the ids decode to, which equal the text's
    UTF-8 bytes. Null texts count as empty and have no ids. All other columns
    stay, but ones already named like the two results are replaced. Rows are
    independent, so repeated rows stay repeated and an empty table stays empty.
    """
    docs = docs.drop(*{ids, "decoded"} - {text})
    others = [f for f in docs.schema.fields if f.name != text]
    schema = StructType(list(others)).add(ids, ArrayType(IntegerType())).add("decoded", BinaryType())

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = codec(ranks_file)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                lists = [of.encode(x or "") for x in part.column(text).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(f.name) for f in others]
                    + [pa.array(lists, pa.list_(pa.int32())), pa.array(map(of.decode, lists), pa.binary())],
                    names=schema.names)

    return docs.mapInArrow(encoded, schema)
