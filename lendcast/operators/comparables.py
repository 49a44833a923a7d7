"""Past titles closest in subject to upcoming ones.

Many titles carry the same set of headings, and only the first few of each set can be
among the closest. So distinct sets are compared, not titles.

Common headings give every set a great many others that share one. Such pairs are counted
in memory, block by block, and only the best of a block are passed on.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendcast.functions.parse import key_id
from lendcast.functions.text import headings
from lendcast.session import reuse

BLOCK_SETS = 20_000  # heading sets of either side that one task compares at a time


def heading_sets(titles: DataFrame) -> DataFrame:
    """(item_bibnum, set_id, headings): all headings of a title's rows, sorted; titles without headings are left out."""
    single = titles.select("item_bibnum", "item_subjects").distinct().select(
        "item_bibnum", F.explode(headings(F.col("item_subjects"))).alias("heading"))
    sets = single.groupBy("item_bibnum").agg(F.array_sort(F.collect_set("heading")).alias("headings"))
    return sets.select("item_bibnum", key_id("headings").alias("set_id"), "headings")


def _closest_of_block(wanted: pa.Table, held: pa.Table, top: int) -> pa.Table:
    """The ``top`` held sets most similar to each wanted one; ties go to the set with the lowest title number."""
    single = lambda sets: (sets["headings"].combine_chunks().flatten().to_numpy(), np.array([len(x) for x in sets["headings"]], int))
    (values, sizes), (held_values, held_sizes) = single(wanted), single(held)
    lowest, known = held["lowest"].to_numpy(), np.unique(values)
    # Per wanted heading the held sets that have it.
    owners = np.repeat(np.arange(len(held_sizes)), held_sizes)[order := np.argsort(held_values, kind="stable")]
    starts, ends = (np.searchsorted(held_values[order], known, side) for side in ("left", "right"))
    found = []
    for i, codes in enumerate(np.split(np.searchsorted(known, values), np.cumsum(sizes)[:-1])):
        shared = np.bincount(np.concatenate([owners[starts[c]:ends[c]] for c in codes]), minlength=len(held_sizes))
        at = np.flatnonzero(shared)
        similarity = shared[at] / (sizes[i] + held_sizes[at] - shared[at])
        if len(at) > top:
            near = similarity >= np.partition(similarity, -top)[-top]
            at, similarity = at[near], similarity[near]
        best = np.lexsort((lowest[at], -similarity))[:top]
        found.append((np.full(len(best), i), at[best], similarity[best]))
    rows, others, similarity = (np.concatenate(x) for x in zip(*found))
    return pa.table({"wanted": wanted["set_id"].take(pa.array(rows)), "held": held["set_id"].take(pa.array(others)),
                     "lowest": lowest[others], "similarity": similarity})


def _similar_sets(releases: DataFrame, past: DataFrame, top: int) -> DataFrame:
    """(wanted, held, similarity): the ``top`` past heading sets most similar to each set of the releases."""
    hashed = F.transform("headings", lambda heading: F.xxhash64(heading)).alias("headings")
    wanted = reuse(releases.select("set_id", hashed).distinct())
    held = reuse(past.groupBy("set_id", hashed).agg(F.min("item_bibnum").alias("lowest")))
    n_wanted, n_held = (max(1, math.ceil(sets.count() / BLOCK_SETS)) for sets in (wanted, held))
    block = lambda n: F.pmod(F.xxhash64("set_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    wanted = wanted.select("*", block(n_wanted).alias("w"), every(n_held).alias("h"))
    held = held.select("*", block(n_held).alias("h"), every(n_wanted).alias("w"))

    def compared(left: pa.Table, right: pa.Table) -> pa.Table:
        if left.num_rows and right.num_rows:
            return _closest_of_block(left, right, top)
        return pa.table({"wanted": left["set_id"][:0], "held": left["set_id"][:0],
                         "lowest": pa.array([], pa.int64()), "similarity": pa.array([], pa.float64())})

    best = Window.partitionBy("wanted").orderBy(F.desc("similarity"), "lowest")
    return wanted.groupBy("w", "h").cogroup(held.groupBy("w", "h")) \
        .applyInArrow(compared, "wanted string, held string, lowest long, similarity double") \
        .withColumn("_n", F.row_number().over(best)).where(F.col("_n") <= top).select("wanted", "held", "similarity")


def closest_titles(releases: DataFrame, past: DataFrame, top: int = 5) -> DataFrame:
    """(item_bibnum, similar_rank, similar_bibnum, similarity): the ``top`` past titles of each release.

    Both tables come from ``heading_sets``. Similarity is the share of headings in common
    among those of either title; ties go to the smaller title number.
    """
    in_set = Window.partitionBy("held").orderBy("similar_bibnum")
    first = past.select(F.col("set_id").alias("held"), F.col("item_bibnum").alias("similar_bibnum")) \
        .withColumn("_n", F.row_number().over(in_set)).where(F.col("_n") <= top).drop("_n")
    closest = Window.partitionBy("wanted").orderBy(F.desc("similarity"), "similar_bibnum")
    ranked = _similar_sets(releases, past, top).join(first, "held").withColumn("similar_rank", F.row_number().over(closest)).where(F.col("similar_rank") <= top)
    return releases.select("item_bibnum", F.col("set_id").alias("wanted")).join(ranked, "wanted") \
        .select("item_bibnum", "similar_rank", "similar_bibnum", "similarity")
