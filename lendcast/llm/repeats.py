"""Stretches of a text that repeat themselves, such as a phrase said over and over.

A run is a stretch of words that equals itself shifted by its period, holds the period
at least twice and can't be extended. They are found with a dictionary of basic factors
(Karp, Miller and Rosenberg, 1972): every stretch of 1, 2, 4, ... words gets a number,
equal for equal words. A run with a period from f to 2f - 1 words starts with a factor of
f words that comes again one period later. The occurrences of a factor within twice its
length form a few arithmetic progressions, and the differences between neighbouring
progressions propose the periods. The same numbers then extend each proposal to both
sides in as many steps as there are factor lengths.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructField, StructType

MIN_WORDS = 12
WORDS_AT_ONCE = 200_000  # short texts are searched together; a longer one alone

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _numbered(places: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places whose key occurs again, by key and place, and the number of each key from 1."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    number = np.cumsum(np.diff(keys, prepend=-1) != 0)
    again = np.bincount(number)[number] > 1
    return places[order[again]], number[again]


def _expanded(first: np.ndarray, step: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All terms of many arithmetic progressions, and which progression each belongs to."""
    of = np.repeat(np.arange(len(size)), size)
    return first[of] + (np.arange(len(of)) - np.repeat(np.cumsum(size) - size, size)) * step[of], of


def _proposals(places: np.ndarray, number: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(place, period) pairs with equal factors of ``width`` words at place and place + period.

    ``places`` are the occurrences of all factors, by factor ``number`` and place. Only periods
    from ``width`` to 2 * width - 1 are proposed; other widths serve the others.
    """
    # Occurrences at most half a width apart are evenly spaced: one progression.
    gap = np.diff(places)
    linked = (np.diff(number) == 0) & (2 * gap <= width)
    heads = np.flatnonzero(np.concatenate([[True], ~linked]))
    tails = np.append(heads[1:], len(places)) - 1
    first, last, factor = places[heads], places[tails], number[heads]
    step = np.where(tails > heads, gap[np.minimum(heads, len(gap) - 1)], 0)
    found = []
    for apart in (1, 2, 3):  # a fourth would start more than two widths later
        a, b = slice(None, -apart), slice(apart, None)
        near = np.flatnonzero((factor[a] == factor[b]) & (first[b] - last[a] < 2 * width))
        a, b = near, near + apart
        least, most = first[b] - last[a], np.minimum(last[b] - first[a], 2 * width - 1)
        by = np.maximum(np.maximum(step[a], step[b]), 1)
        period, of = _expanded(least, by, (most - least) // by + 1)
        place = np.minimum(last[a][of], last[b][of] - period)
        found.append(np.stack([place, period])[:, period >= width])
    place, period = np.concatenate(found, axis=1)
    order = np.lexsort((place, period))
    place, period = place[order], period[order]
    # Proposals of one period whose factors touch belong to the same stretch.
    new = (np.diff(period, prepend=-1) != 0) | (np.diff(place, prepend=-1) > width)
    return place[new], period[new]


def runs(words: np.ndarray, min_words: int = MIN_WORDS) -> np.ndarray:
    """All runs of at least ``min_words`` words, as rows (start, length, period) in that order.

    Equal words have equal numbers in ``words``; a negative number equals none, itself included.
    """
    n = len(words)
    places, number = _numbered(np.flatnonzero(words >= 0), words[words >= 0])
    factors, place, period, width = [], [], [], 1
    while len(places):
        names = np.zeros(n + 1, np.int64)  # 0: found once; the last entry stands for all places outside
        names[places] = number
        factors.append(names)
        found = _proposals(places, number, width)
        place.append(found[0])
        period.append(found[1])
        here = np.flatnonzero(names[:max(0, n - width)])
        here = here[names[here + width] > 0]
        places, number = _numbered(here, names[here] * (n + 1) + names[here + width])
        width *= 2
    if not factors:
        return np.zeros((0, 3), np.int64)
    place, period = np.concatenate(place), np.concatenate(period)
    start, end = place.copy(), place.copy()
    for level in reversed(range(len(factors))):
        names, width = factors[level], 1 << level
        after = names[np.minimum(end, n)]
        end += width * ((after > 0) & (after == names[np.minimum(end + period, n)]))
        before = names[np.maximum(start - width, -1)]
        start -= width * ((before > 0) & (before == names[np.maximum(start + period - width, -1)]))
    length = end + period - start
    found = np.stack([start, length, period])[:, length >= np.maximum(min_words, 2 * period)]
    found = found[:, np.lexsort((found[2], found[1], found[0]))]
    # The same stretch also repeats with multiples of its period; the least one counts.
    new = (np.diff(found[0], prepend=-1) != 0) | (np.diff(found[1], prepend=-1) != 0)
    found = found[:, new]
    return found[:, np.lexsort((found[2], found[0]))].T


def _searched(texts: list[list[bytes]], min_words: int) -> tuple[pa.Array, list[bytes]]:
    """Runs of each text, and each text without the repetitions."""
    number = defaultdict(count().__next__)
    sizes = np.array([len(words) + 1 for words in texts])
    codes = np.full(sizes.sum(), -1)
    starts = np.cumsum(sizes) - sizes
    for start, words in zip(starts.tolist(), texts):
        codes[start:start + len(words)] = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    start, length, period = runs(codes, min_words).T
    of = np.searchsorted(starts, start, "right") - 1
    repeated = np.zeros(len(codes) + 1, np.int64)
    np.add.at(repeated, start + period, 1)
    np.add.at(repeated, start + length, -1)
    kept = np.cumsum(repeated) == 0
    shorter = [b" ".join(words) for words in texts]
    for i in np.unique(of).tolist():
        shorter[i] = b" ".join([w for w, k in zip(texts[i], kept[starts[i]:].tolist()) if k])
    offsets = np.searchsorted(of, np.arange(len(texts) + 1)).astype(np.int32)
    found = pa.StructArray.from_arrays([pa.array(x) for x in (start - starts[of], length, period)], fields=list(RUN))
    return pa.ListArray.from_arrays(pa.array(offsets), found), shorter


def repeated_phrases(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """doc_id, n_words, runs and collapsed for each row of ``docs`` (doc_id, text).

    ``runs`` lists (start, length, period) of every run of at least ``min_words`` words, by
    start and period, counted in words from 0. ``collapsed`` is the text, one blank between
    words, without the words that any run only repeats: all after its first period. Words
    are separated by ASCII white space. Null and blank texts have no words, no runs and an empty
    ``collapsed``. Other columns are not read, rows are independent, and an empty table
    stays empty.
    """
    from pyspark.sql.pandas.types import from_arrow_type

    schema = StructType([docs.schema["doc_id"], StructField("n_words", LongType()),
                         StructField("runs", from_arrow_type(pa.list_(RUN))), StructField("collapsed", StringType())])

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, size, texts = 0, 0, []
            for i, text in enumerate(batch.column("text").to_pylist()):
                texts.append((text or "").encode().split())
                size += len(texts[-1])
                if size >= WORDS_AT_ONCE or i == batch.num_rows - 1:
                    found, shorter = _searched(texts, min_words)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").slice(first, len(texts)), pa.array(map(len, texts), pa.int64()), found,
                         pa.array(shorter, pa.binary()).cast(pa.string())], names=schema.names)
                    first, size, texts = i + 1, 0, []

    return docs.select("doc_id", "text").mapInArrow(searched, schema)
