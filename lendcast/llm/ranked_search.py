"""Best documents for each item of a query table, ranked by whole-number BM25 scores.

Each task indexes its documents in shards. Every posting list of a shard has a sparse
table of range maxima, which names the document with the highest impact within any
interval of documents in two look-ups. The sum of an item's range maxima bounds the score
of every document of an interval. Intervals are taken best first: the document with the
highest single impact is scored and splits the interval in two, until no interval left
can beat the k-th best score. Copies of a text get equal scores, so a shard indexes each
text once.

Corpus-wide frequencies make the shards' scores comparable; the best of their results are
the exact result. Items are sent to the tasks in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendcast.session import new_work_dir

SHARD_BITS = 13
SHARD_TEXTS = 1 << SHARD_BITS
SHARD_WORDS = 4_000_000
BLOCK_TERMS = 1_000_000  # terms of the items that are sent at once
SPLIT_AT_ONCE = 128  # intervals

# Terms are runs of ASCII letters, digits and all characters beyond ASCII; only A-Z are folded.
_FOLDED = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
N_DOCUMENTS, N_WORDS = -1, -2  # rows of the frequencies that count the whole corpus


def terms_of(text: str | None) -> list[bytes]:
    """The terms of ``text`` in order."""
    return (text or "").encode().translate(_FOLDED).split()


class Statistics:
    """Corpus size and the weight of each term of a block."""

    def __init__(self, frequencies: dict[int, int], n_terms: int):
        self.documents, self.words = frequencies.get(N_DOCUMENTS, 0), frequencies.get(N_WORDS, 0)
        self.weights = np.array([math.floor(1000 * math.log((2 * self.documents + 2) / (2 * frequencies.get(t, 0) + 1)))
                                 for t in range(n_terms)], np.int64)

    def impacts(self, term: np.ndarray, times: np.ndarray, length: np.ndarray) -> np.ndarray:
        """What ``times`` occurrences of a term add to the score of a document of ``length`` terms."""
        norm = 100 - 25 + 25 * length * self.documents // self.words
        return self.weights[term] * (1_000_000_000 * times // (1000 * times + 12 * norm))


class Shard:
    """Posting lists of a set of texts with their range maxima."""

    def __init__(self, texts: list[np.ndarray], statistics: Statistics):
        """``texts``: the block's number of each term of a text, in order; -1 for other terms."""
        length = np.array([len(t) for t in texts], np.int64)
        doc, term = np.repeat(np.arange(len(texts)), length), np.concatenate(texts)
        n_terms = len(statistics.weights)
        key, times = np.unique((doc * n_terms + term)[term >= 0], return_counts=True)
        doc, term = key // n_terms, key % n_terms
        impact = statistics.impacts(term, times, length[doc])
        # Texts with the same leading term lie side by side, so that intervals hold texts of a kind.
        order = np.lexsort((impact, doc))
        leading = np.zeros(len(texts), np.int64)
        leading[doc[order]] = term[order]
        self.texts = np.lexsort((length, leading))
        place = np.empty(len(texts), np.int64)
        place[self.texts] = np.arange(len(texts))
        self.keys = term << SHARD_BITS | place[doc]
        order = np.argsort(self.keys)
        self.keys, impact = self.keys[order], impact[order]
        self.starts = np.searchsorted(self.keys, np.arange(n_terms + 1) << SHARD_BITS)
        # maxima[j][i]: the highest of 2**j impacts from posting i, with the place of its text.
        longest = int(np.diff(self.starts).max(initial=0))
        self.maxima = np.zeros((max(1, longest.bit_length()), len(self.keys) + 1), np.int64)
        self.maxima[0, :-1] = impact << SHARD_BITS | self.keys & SHARD_TEXTS - 1
        for j in range(1, len(self.maxima)):
            half = 1 << (j - 1)
            self.maxima[j, :-half] = np.maximum(self.maxima[j - 1, :-half], self.maxima[j - 1, half:])

    def _highest(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Highest impact, with its text, of the postings from ``first`` to before ``end``; 0 if none."""
        size = end - first
        level = np.frexp(np.maximum(size, 1))[1] - 1
        return np.where(size > 0, np.maximum(self.maxima[level, first], self.maxima[level, end - (1 << level)]), 0)

    def top(self, terms: np.ndarray, times: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Texts and scores of the k best texts and all that tie with the last; none below ``least``."""
        first, end = self.starts[terms][None], self.starts[terms + 1][None]
        highest = self._highest(first, end)
        bound = (highest >> SHARD_BITS) @ times
        found, scores, best = [], [], np.zeros(0, np.int64)
        while True:
            open_ = bound >= least
            if not open_.all():
                first, end, highest, bound = first[open_], end[open_], highest[open_], bound[open_]
            if not len(bound):
                break
            taken = np.zeros(len(bound), bool)
            taken[np.argpartition(-bound, SPLIT_AT_ONCE)[:SPLIT_AT_ONCE] if len(bound) > SPLIT_AT_ONCE else slice(None)] = True
            a, b, top = first[taken], end[taken], highest[taken]
            text = top[np.arange(len(top)), ((top >> SHARD_BITS) * times).argmax(axis=1)] & SHARD_TEXTS - 1
            at = np.searchsorted(self.keys, terms << SHARD_BITS | text[:, None])
            held = (at < b) & (self.maxima[0, at] & SHARD_TEXTS - 1 == text[:, None])
            score = np.where(held, self.maxima[0, at] >> SHARD_BITS, 0) @ times
            found.append(text)
            scores.append(score)
            best = np.sort(np.concatenate([best, score]))[-k:]
            if len(best) == k:
                least = max(least, int(best[0]))
            a, b = np.concatenate([a, at + held]), np.concatenate([at, b])
            top = self._highest(a, b)
            first, end = np.concatenate([first[~taken], a]), np.concatenate([end[~taken], b])
            highest, bound = np.concatenate([highest[~taken], top]), np.concatenate([bound[~taken], (top >> SHARD_BITS) @ times])
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        text, score = np.concatenate(found), np.concatenate(scores)
        good = score >= least
        return self.texts[text[good]], score[good]


def _frequencies(docs: DataFrame, numbers) -> dict[int, int]:
    """In how many documents each term of the block occurs, and the size of the corpus."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, n_documents, n_words = numbers.value, 0, 0
        n = np.zeros(len(number), np.int64)
        for batch in batches:
            for text in batch.column("text").to_pylist():
                terms = terms_of(text)
                n_documents += len(terms) > 0
                n_words += len(terms)
                n[[number[t] for t in number.keys() & set(terms)]] += 1
        held = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays(
            [pa.array([N_DOCUMENTS, N_WORDS, *held.tolist()]), pa.array([n_documents, n_words, *n[held].tolist()])],
            names=["term", "n"])

    counted = docs.select("text").mapInArrow(of, "term long, n long")
    return {row.term: row.n for row in counted.groupBy("term").agg(F.sum("n").alias("n")).collect()}


def _best(docs: DataFrame, numbers, items, statistics, k: int) -> DataFrame:
    """The k best documents of each task for each item (place in the block, doc_id, score)."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in items.value]
        ids: dict[str, list[int]] = {}
        texts: list[np.ndarray] = []

        def search() -> None:
            shard = Shard(texts, statistics.value)
            of_text = list(ids.values())
            for i, (terms, times) in enumerate(items.value):
                known, scores = best[i]
                found, score = shard.top(terms, times, k, max(1, int(scores[-1])) if len(scores) == k else 1)
                same = [np.sort(np.array(of_text[t], np.int64))[:k] for t in found.tolist()]
                known = np.concatenate([known, *same])
                scores = np.concatenate([scores, np.repeat(score, [len(x) for x in same])])
                order = np.lexsort((known, -scores))[:k]
                best[i] = known[order], scores[order]
            ids.clear()
            texts.clear()

        n_words, number = 0, numbers.value
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                if text in ids:
                    same = ids[text]
                    same.append(doc_id)
                    if len(same) > 2 * k:  # the k smallest ids are all that can be a result
                        same[:] = sorted(same)[:k]
                    continue
                terms = terms_of(text)
                if not terms:
                    continue
                ids[text] = [doc_id]
                texts.append(np.fromiter((number.get(t, -1) for t in terms), np.int64, len(terms)))
                n_words += len(terms)
                if len(texts) == SHARD_TEXTS or n_words >= SHARD_WORDS:
                    search()
                    n_words = 0
        if texts:
            search()
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(best)), [len(x) for x, _ in best])), pa.array(np.concatenate([x for x, _ in best])),
             pa.array(np.concatenate([x for _, x in best]))], names=["item", "doc_id", "score"])

    return docs.mapInArrow(of, "item long, doc_id long, score long")


def _item_blocks(items: DataFrame) -> Iterator[list[tuple[int | None, list[bytes]]]]:
    """item_id and terms of the items that have terms, in blocks of about BLOCK_TERMS terms."""
    block, n_terms = [], 0
    for row in items.groupBy("item_id").agg(F.array_sort(F.collect_set("text")).alias("texts")).toLocalIterator():
        terms = [t for text in row.texts for t in terms_of(text)]
        if terms:
            block.append((row.item_id, terms))
            n_terms += len(terms)
        if n_terms >= BLOCK_TERMS:
            yield block
            block, n_terms = [], 0
    if block:
        yield block


def best_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """item_id, rank (from 1), doc_id and score of the k best documents for each item.

    ``docs`` (doc_id, text) are searched by all terms of each item's text (``items``: item_id,
    text), a repeated term counting as often as it occurs. Documents with score 0 are no
    result, so items may have fewer than k, and those without terms have none. Ties go to the
    smaller doc_id. Null texts are empty. Rows without doc_id are left out; rows that repeat a
    doc_id are documents of their own. An item_id that comes with several different texts is
    searched by all of them together; null is an item_id like any other. Other columns are not
    read. Empty tables give no rows.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    path, written = new_work_dir(spark, "ranked"), 0
    for block in _item_blocks(items.select(F.col("item_id").cast("long"), "text")):
        number = {term: i for i, term in enumerate(dict.fromkeys(t for _, terms in block for t in terms))}
        counted = [np.unique([number[t] for t in terms], return_counts=True) for _, terms in block]
        numbers, coded = spark.sparkContext.broadcast(number), spark.sparkContext.broadcast(counted)
        statistics = spark.sparkContext.broadcast(Statistics(_frequencies(docs, numbers), len(number)))
        names = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(block)], "item long, item_id long")
        _best(docs, numbers, coded, statistics, k).join(F.broadcast(names), "item").drop("item") \
            .write.parquet(f"{path}/block={written}")
        written += 1
        for sent in (numbers, coded, statistics):
            sent.destroy()
    if not written:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return spark.read.parquet(path).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k) \
        .select("item_id", "rank", "doc_id", "score")
