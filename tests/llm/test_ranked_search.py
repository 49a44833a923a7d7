"""Ranking documents for query items against a plain computation. All texts are made up for the tests."""

import collections
import math
import random
import re

import numpy as np
import pytest

from lendcast.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m.group().lower(), t) for t in TERM.findall(text or "")]


def plain(docs, items, k):
    counted = {i: (collections.Counter(terms(t)), len(terms(t))) for i, t in docs}
    n_docs, n_words = sum(n > 0 for _, n in counted.values()), sum(n for _, n in counted.values())
    held = collections.Counter(t for c, _ in counted.values() for t in c)
    rows = []
    for item, text in items:
        scores = []
        for doc_id, (times, n) in counted.items():
            score = 0
            for t in terms(text):
                if times[t]:
                    norm = 75 + 25 * n * n_docs // n_words
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
                    score += weight * (10**9 * times[t] // (1000 * times[t] + 12 * norm))
            if score:
                scores.append((-score, doc_id))
        rows += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows, key=str)


def rows(found):
    return sorted(map(tuple, found.collect()), key=str)


@pytest.mark.parametrize("shard_words", [ranked_search.SHARD_WORDS, 300])
def test_ranks_like_the_plain_computation(spark, monkeypatch, shard_words):
    monkeypatch.setattr(ranked_search, "SHARD_WORDS", shard_words)
    draw = random.Random(5)
    words = ["Ab", "ab", "b1", "é", "É", "x_y", "kilo", "lima-mike", "🙂", "\x1c", "nul\x00nul"] + [f"w{i}" for i in range(60)]
    text = lambda n: " ".join(words[min(int(draw.paretovariate(0.5)) - 1, len(words) - 1)] for _ in range(n))
    docs = [(i, text(draw.randint(0, 60))) for i in range(300)]
    docs += [(300, None), (301, ""), (302, "?!"), (303, "kilo " * 3000)] + [(400 + i, docs[7][1]) for i in range(50)]
    items = [(i, text(draw.randint(1, 30))) for i in range(12)] + [(20, None), (21, "..."), (22, "unheard-of"), (23, docs[7][1])]
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    found = ranked_search.best_documents(table, spark.createDataFrame(items, "item_id long, text string"), 5)
    assert rows(found) == plain(docs, items, 5)


@pytest.mark.parametrize("at_once", [1, 3, 128])
def test_a_shard_returns_the_best_and_all_ties(monkeypatch, at_once):
    monkeypatch.setattr(ranked_search, "SPLIT_AT_ONCE", at_once)
    draw = random.Random(2)
    texts = [np.array(draw.choices(range(-1, 9), k=draw.randint(1, 30))) for _ in range(200)]
    frequencies = {t: sum(t in x for x in texts) for t in range(9)}
    statistics = ranked_search.Statistics(frequencies | {-1: 200, -2: sum(map(len, texts))}, 9)
    shard = ranked_search.Shard(texts, statistics)
    for _ in range(50):
        wanted, times = np.unique(draw.choices(range(9), k=6), return_counts=True)
        every = {}
        for i, x in enumerate(texts):
            held, n = np.unique(x[np.isin(x, wanted)], return_counts=True)
            impact = statistics.impacts(held, n, np.full(len(held), len(x)))
            every[i] = int(sum(v * times[wanted == t][0] for t, v in zip(held, impact)))
        least = max(1, sorted(every.values())[-4])
        found = dict(zip(*(x.tolist() for x in shard.top(wanted, times, 4, 1))))
        assert found == {i: score for i, score in every.items() if score >= least}


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, "alfa bravo", "x"), (1, "alfa bravo", "x"), (None, "alfa", "x"), (2, "alfa alfa", None)],
                                 "doc_id long, text string, score string")
    items = spark.createDataFrame([(None, "bravo", 1), (7, "alfa", 1), (7, "alfa", 2), (7, "bravo", 3)],
                                  "item_id long, text string, rank int")
    found = [r[:3] for r in rows(ranked_search.best_documents(docs, items))]
    assert found == [(7, 1, 1), (7, 2, 1), (7, 3, 2), (None, 1, 1), (None, 2, 1)]
    assert ranked_search.best_documents(docs.limit(0), items).count() == 0
    assert ranked_search.best_documents(docs, items.limit(0)).count() == 0
