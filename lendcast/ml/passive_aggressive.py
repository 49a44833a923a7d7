"""Passive-aggressive regression (PA-I, epsilon-insensitive) trained in parallel shards.

PA-I is an online rule: for each row in order, with prediction p and loss
l = max(0, |y - p| - epsilon), the weights move by
sign(y - p) * min(C, l / |x|^2) * x. Rows are split into a fixed number of
shards by title number; each shard runs the rule over its rows from the
current weights, and the pass ends with the row-count-weighted mean of the
shard weights (parameter mixing). A shard is sorted by Spark and read in batches
that carry the weights along, so it may be larger than a worker's memory. The shard count is a parameter, never the
partition count, so results do not depend on how Spark splits the data.

Features are the one-hot indicators of a fixed vocabulary plus a constant
intercept feature; the weight vector is small and travels inside the task
closure.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendcast.ml.encoding import CATEGORICALS
from lendcast.ml.linear import INTERCEPT

ORDER = ["first_checkout", "item_bibnum", "item_type", "item_collection", "item_title", "item_subjects"]


def feature_names(vocab: dict[str, list[str]], cols: list[str] = CATEGORICALS) -> list[str]:
    """Indicator names in vocabulary order, then the intercept."""
    return [f"{c}={v}" for c in cols for v in vocab[c]] + [INTERCEPT]


def encode(rows: DataFrame, vocab: dict[str, list[str]], cols: list[str] = CATEGORICALS) -> DataFrame:
    """Attach the index of each categorical's indicator (-1 when unseen or null)."""
    out = rows
    offset = 0
    for c in cols:
        mapping = F.create_map(*[x for i, v in enumerate(vocab[c]) for x in (F.lit(v), F.lit(offset + i))]) \
            if vocab[c] else None
        idx = F.coalesce(mapping[F.col(c)], F.lit(-1)) if mapping is not None else F.lit(-1)
        out = out.withColumn(f"_i_{c}", idx.cast("int"))
        offset += len(vocab[c])
    return out


def fit_pass(rows: DataFrame, weights: np.ndarray, cols: list[str], shards: int,
             c_param: float = 1.0, epsilon: float = 0.1) -> np.ndarray:
    """One parallel pass: every shard from ``weights``, then the row-weighted mean of shard weights."""
    w0 = np.asarray(weights, dtype=float)
    read = ["_shard", "label", *(f"_i_{c}" for c in cols)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, w, n = None, w0.tolist(), 0

        def learned() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(range(len(w))), pa.array(w), pa.array([n] * len(w))], names=["feature_index", "weight", "n"])

        for batch in batches:
            for of, label, *active in zip(*(batch.column(c).to_pylist() for c in read)):
                if of != shard:
                    if n:
                        yield learned()
                    shard, w, n = of, w0.tolist(), 0
                active = [i for i in active if i >= 0] + [len(w) - 1]
                miss = label - sum(w[i] for i in active)
                loss = abs(miss) - epsilon
                if loss > 0:
                    step = math.copysign(min(c_param, loss / len(active)), miss)
                    for i in active:
                        w[i] += step
                n += 1
        if n:
            yield learned()

    sharded = rows.withColumn("_shard", F.coalesce(F.pmod(F.col("item_bibnum"), F.lit(shards)), F.lit(0)))
    ordered = sharded.repartition(shards, "_shard").sortWithinPartitions("_shard", *ORDER).select(*read)
    per_shard = ordered.mapInArrow(run, "feature_index long, weight double, n long")
    mixed = per_shard.groupBy("feature_index").agg(
        (F.sum(F.col("weight") * F.col("n")) / F.sum("n")).alias("weight")).collect()
    out = w0.copy()
    for r in mixed:
        out[int(r["feature_index"])] = r["weight"]
    return out


def fit(rows: DataFrame, vocab: dict[str, list[str]], shards: int = 8, passes: int = 1,
        c_param: float = 1.0, epsilon: float = 0.1, cols: list[str] = CATEGORICALS,
        start: np.ndarray | None = None) -> np.ndarray:
    """Fit PA-I in ``shards`` shards over ``passes`` passes; returns the weight vector."""
    encoded = encode(rows, vocab, cols)
    w = np.zeros(len(feature_names(vocab, cols))) if start is None else np.asarray(start, dtype=float)
    for _ in range(passes):
        w = fit_pass(encoded, w, cols, shards, c_param, epsilon)
    return w


def weights_frame(spark: SparkSession, vocab: dict[str, list[str]], w: np.ndarray,
                  cols: list[str] = CATEGORICALS) -> DataFrame:
    """The weight vector as (feature, weight) rows."""
    return spark.createDataFrame(
        [(n, float(x)) for n, x in zip(feature_names(vocab, cols), w)], "feature string, weight double")
