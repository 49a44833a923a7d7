"""Repeated phrases against a search of all places and periods. All texts are made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendcast.llm import jobs, repeats


def plain(words, least):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(least, 2 * period):
                found.setdefault((start, length), period)
            start = max(end, start + 1)
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("seed", range(40))
def test_finds_all_runs(seed):
    draw = random.Random(seed)
    for _ in range(50):
        n = draw.randint(0, 70)
        words = [draw.randrange(draw.choice([1, 2, 3, 5])) for _ in range(n)]
        if n and draw.random() < 0.6:
            first, period = draw.randrange(n), draw.randint(1, 12)
            words[first:] = [words[first:][i % min(period, n - first)] for i in range(n - first)]
        least = draw.choice([1, 2, 7, 12])
        assert list(map(tuple, repeats.runs(np.array(words, np.int64), least).tolist())) == plain(words, least)


def test_long_repetitions():
    assert repeats.runs(np.tile(np.arange(1000), 300)).tolist() == [[0, 300_000, 1000]]
    assert repeats.runs(np.zeros(300_000, np.int64)).tolist() == [[0, 300_000, 1]]
    assert repeats.runs(np.arange(300_000)).tolist() == []


def test_phrases_of_odd_texts(spark, monkeypatch):
    monkeypatch.setattr(repeats, "WORDS_AT_ONCE", 30)
    said = "so it goes " * 5 + "on\xa0and on"
    texts = [None, "", " \t\n", "one", said, said, "la " * 20 + "end", " ".join(map(str, range(100)))]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)] + [(None, said, None, None)],
                                 "doc_id long, text string, runs string, collapsed string")
    rows = {r.doc_id: r for r in repeats.repeated_phrases(docs.coalesce(1)).collect()}
    assert [rows[i].n_words for i in range(8)] == [0, 0, 0, 1, 17, 17, 21, 100]
    assert [[tuple(x) for x in rows[i].runs] for i in (0, 1, 2, 3, 7)] == [[]] * 5
    for i in (4, 5, None):
        assert [tuple(x) for x in rows[i].runs] == [(0, 15, 3)] and rows[i].collapsed == "so it goes on\xa0and on"
    assert rows[6].collapsed == "la end" and rows[0].collapsed == "" and rows[7].collapsed == texts[7]
    assert repeats.repeated_phrases(docs.limit(0)).count() == 0


def test_report_names_the_longest_run(spark):
    # Two runs of 12 words; the first one counts.
    docs = spark.createDataFrame([(1, "a b " * 6 + "c " + "d " * 12), (2, None)], "doc_id long, text string")
    first, none = jobs.phrase_report(docs).orderBy("doc_id").collect()
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (2, 0, 12, 2, 6000)
    assert (none.n_runs, none.start, none.length, none.period, none.exponent_milli) == (0, None, None, None, None)
    lines, short = spark.range(1).select(F.sha2(F.lit("0,12,2\n13,12,1\n"), 256), F.sha2(F.lit("a b c d"), 256)).first()
    assert (first.runs_sha256, first.collapsed_sha256) == (lines, short)
