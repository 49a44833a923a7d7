"""Exact BM25 top-k search of many queries over all documents.

Documents stay where they are read. Each task indexes its documents in shards. A few
hundred common terms make up most of the postings; their scores are kept as a table of
terms by documents, so that one matrix product adds them up for many queries at once.
The other terms have postings. These sums are in single precision: they only tell which
documents may be among the k best, and those are scored in full.

One part of the documents is searched first. Its k-th best scores go to the search of
the others, whose shards return only what beats them. Term frequencies over the whole
corpus make the shards' scores comparable, so the best of their results are exact.

Queries are sent in blocks of bounded size, one pass over the documents each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendcast.llm.word_hashes import text_hashes
from lendcast.session import new_work_dir

K1, B = 1.2, 0.75
SHARD_DOCUMENTS = 8192
COMMON_TERMS = 512  # terms of a shard that are kept as a table of all its documents: 16 MB
QUERIES_AT_ONCE = 128
FIRST_PART = 8  # one document in so many is searched first
NEAR = 1 - 1e-3  # room for the rounding of single-precision sums
SLACK = 1 - 1e-9  # room for rounding where full scores are compared
QUERY_BLOCK_TERMS = 8_000_000  # terms of all queries that are sent at once


class Index:
    """Documents of one shard by the terms of a block of queries: a table of common terms, postings of the others."""

    def __init__(self, ids: list[int], lengths: list[int], terms: list[np.ndarray], times: list[np.ndarray],
                 weights: np.ndarray, mean_length: float):
        self.ids = np.array(ids, np.int64)
        self.repeated = len(ids) - len(np.unique(self.ids))
        self.doc_starts = np.concatenate([[0], np.cumsum([len(t) for t in terms])])
        docs = np.repeat(np.arange(len(ids)), np.diff(self.doc_starts))
        self.terms, n = np.concatenate(terms), np.concatenate(times).astype(np.float64)
        self.term_scores = weights[self.terms] * n * (K1 + 1) / (n + K1 * (1 - B + B * np.array(lengths)[docs] / mean_length))
        held_by = np.bincount(self.terms, minlength=len(weights))
        common = np.argsort(-held_by, kind="stable")[:COMMON_TERMS]
        self.row = np.full(len(weights), -1, np.int32)
        self.row[common] = np.arange(len(common))
        rows = self.row[self.terms]
        self.table = np.zeros((len(common), len(ids)), np.float32)
        self.table[rows[rows >= 0], docs[rows >= 0]] = self.term_scores[rows >= 0]
        rare = np.flatnonzero(rows < 0)
        rare = rare[np.argsort(self.terms[rare], kind="stable")]
        self.docs, self.scores = docs[rare].astype(np.int32), self.term_scores[rare]
        held_by[common] = 0
        self.starts = np.concatenate([[0], np.cumsum(held_by)])
        self.asked = np.zeros(len(weights), bool)

    @staticmethod
    def _ranges(starts: np.ndarray, items: np.ndarray) -> np.ndarray:
        """All places from starts[i] to starts[i + 1] for each item i."""
        first, size = starts[items], starts[items + 1] - starts[items]
        return np.repeat(first - np.concatenate([[0], np.cumsum(size)[:-1]]), size) + np.arange(size.sum())

    def _full_scores(self, terms: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Scores of ``docs`` for ``terms``, added up in the same order everywhere."""
        places = self._ranges(self.doc_starts, docs)
        owner = np.repeat(np.arange(len(docs)), self.doc_starts[docs + 1] - self.doc_starts[docs])
        self.asked[terms] = True
        held = self.asked[self.terms[places]]
        self.asked[terms] = False
        return np.bincount(owner[held], self.term_scores[places[held]], len(docs))

    def top(self, queries: list[np.ndarray], k: int, least: list[float]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Per query, ids and scores of the k best documents that reach its ``least`` score; ties go to the smaller id."""
        for first in range(0, len(queries), QUERIES_AT_ONCE):
            some = queries[first:first + QUERIES_AT_ONCE]
            asked = np.zeros((len(some), len(self.table)), np.float32)
            for terms, marks in zip(some, asked):
                rows = self.row[terms]
                marks[rows[rows >= 0]] = 1
            for terms, sums, bar in zip(some, asked @ self.table, least[first:first + QUERIES_AT_ONCE]):
                yield self._best(terms, sums, k, bar)

    def _best(self, terms: np.ndarray, sums: np.ndarray, k: int, least: float) -> tuple[np.ndarray, np.ndarray]:
        """The k best documents, given what the common terms add to each one's score."""
        places = self._ranges(self.starts, terms[self.row[terms] < 0])
        near = sums + np.bincount(self.docs[places], self.scores[places], len(self.ids))
        enough, bar = k + self.repeated, least
        if not least and len(near) > enough:
            bar = np.partition(near, -enough)[-enough]
        found = np.flatnonzero(near >= max(bar * NEAR, 1e-300))
        scores = self._full_scores(terms, found)
        order = np.lexsort((self.ids[found], -scores))
        order = order[np.sort(np.unique(self.ids[found][order], return_index=True)[1])][:k]
        order = order[scores[order] >= least * SLACK]
        return self.ids[found[order]], scores[order]


def _counted(text: str | None) -> tuple[np.ndarray, np.ndarray, int]:
    words = text_hashes(text or "")
    return *np.unique(words, return_counts=True), len(words)


def _known(vocabulary: np.ndarray, terms: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``vocabulary`` of the terms it holds, and their counts."""
    at = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
    held = vocabulary[at] == terms
    return at[held], times[held]


def _frequencies(docs: DataFrame, vocabulary) -> np.ndarray:
    """Number of documents that hold each term of a query block."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(len(vocabulary.value), np.int64)
        for batch in batches:
            for text in batch.column("text").to_pylist():
                terms, times, _ = _counted(text)
                n[_known(vocabulary.value, terms, times)[0]] += 1
        held = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(n[held])], names=["term", "n"])

    found = docs.select("text").mapInArrow(of, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    frequencies = np.zeros(len(vocabulary.value))
    frequencies[found["term"]] = found["n"]
    return frequencies


def _searched(docs: DataFrame, queries, vocabulary, weights, mean_length: float, k: int, least) -> DataFrame:
    """The k best documents of each shard for each query of the block, if they reach the query's ``least`` score."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard: tuple[list, list, list, list] = ([], [], [], [])

        def results() -> pa.RecordBatch:
            index = Index(*shard, weights.value, mean_length)
            best = index.top([terms for _, terms in queries.value], k, [least.value.get(query, 0.0) for query, _ in queries.value])
            found = [(query, *rows) for (query, _), rows in zip(queries.value, best)]
            for part in shard:
                part.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(np.repeat([q for q, _, _ in found], [len(x) for _, x, _ in found]).astype(np.int64)),
                 pa.array(np.concatenate([x for _, x, _ in found])), pa.array(np.concatenate([x for _, _, x in found]))],
                names=["query_id", "doc_id", "score"])

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                terms, times, length = _counted(text)
                for part, x in zip(shard, (doc_id, length, *_known(vocabulary.value, terms, times))):
                    part.append(x)
                if len(shard[0]) == SHARD_DOCUMENTS:
                    yield results()
        if shard[0]:
            yield results()

    return docs.select("doc_id", "text").mapInArrow(of, "query_id long, doc_id long, score double")


def top_k(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """query_id, rank (from 1), doc_id and score of the k best documents for each query.

    ``docs`` (doc_id, text) are searched by all distinct words of each query's text
    (``queries``: query_id, text). Rows without id are left out. Documents that share
    no word with a query are no result, so queries may have fewer than k, and those
    without words none. Ties go to the smaller doc_id. Empty tables give no rows.
    Rows of ``queries`` with the same id are one query of all their words. Of rows of
    ``docs`` with the same id, the one with the highest score counts.
    """
    spark = docs.sparkSession
    send = spark.sparkContext.broadcast
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    queries = queries.select(F.col("query_id").cast("long"), "text").where("query_id is not null") \
        .groupBy("query_id").agg(F.concat_ws(" ", F.collect_set("text")).alias("text"))
    size = docs.agg(F.count(F.lit(1)), F.avg(F.size(F.array_remove(F.split(F.coalesce("text", F.lit("")), r"[\x00-\x20]+"), "")))).first()
    first = F.pmod(F.xxhash64("doc_id"), F.lit(FIRST_PART)) == 0
    path, block, n_terms, blocks = new_work_dir(spark, "found"), [], 0, 0

    def search() -> None:
        nonlocal block, n_terms, blocks
        vocabulary = np.unique(np.concatenate([terms for _, terms in block]))
        sent = send(vocabulary)
        n = _frequencies(docs, sent)
        weights = send(np.log1p((size[0] - n + 0.5) / (n + 0.5)))
        coded = send([(query, np.searchsorted(vocabulary, terms).astype(np.int32)) for query, terms in block])
        least = send({})
        fewer = max(1, docs.rdd.getNumPartitions() // FIRST_PART)  # so that shards of the first part are full, too
        for part, some in enumerate((docs.where(first).coalesce(fewer), docs.where(~first))):
            place = f"{path}/block={blocks}/part={part}"
            _searched(some, coded, sent, weights, size[1], k, least).write.parquet(place)
            if part == 0:
                least.destroy()
                known = ranked(spark.read.parquet(place)).where(F.col("rank") == k)
                least = send({r.query_id: r.score for r in known.collect()})  # one number per query of the block
        for variable in (sent, weights, coded, least):
            variable.destroy()
        block, n_terms, blocks = [], 0, blocks + 1

    def ranked(found: DataFrame) -> DataFrame:
        best = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
        return found.groupBy("query_id", "doc_id").agg(F.max("score").alias("score")) \
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

    for row in queries.toLocalIterator():
        terms = np.unique(text_hashes(row.text or ""))
        if len(terms):
            block.append((row.query_id, terms))
            n_terms += len(terms)
        if n_terms >= QUERY_BLOCK_TERMS:
            search()
    if block and size[0]:
        search()
    if not blocks:
        return spark.createDataFrame([], "query_id long, rank int, doc_id long, score double")
    return ranked(spark.read.parquet(path)).select("query_id", "rank", "doc_id", "score")
