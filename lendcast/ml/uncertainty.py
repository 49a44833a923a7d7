"""How sure a held-out R² is: a bootstrap in one pass over the predictions.

In a resample each row counts as often as chance has it, about Poisson(1) times for any
large table. Rows draw their counts from their own key, so the result does not depend on
how Spark splits the data, and only a few sums per resample leave each task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESAMPLES = 8000  # the share of resamples beyond a bound is then within 0.006 of its true value
ROWS_AT_ONCE = 256


def resampled_sums(rows: DataFrame, predictions: list[str], key: list[str], resamples: int = RESAMPLES) -> tuple[np.ndarray, np.ndarray]:
    """Per resample and model the squared error, and per resample the squares around the mean label.

    The first resample is the data as it is. ``rows`` holds ``label`` and a column per model.
    """
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((3 + len(predictions), resamples + 1))
        for batch in batches:
            seeds = batch.column("seed").to_pylist()
            label, *models = (batch.column(c).to_numpy() for c in ("label", *predictions))
            parts = np.stack([np.ones(len(label)), label, label ** 2, *((label - p) ** 2 for p in models)])
            for at in range(0, len(seeds), ROWS_AT_ONCE):
                some = seeds[at:at + ROWS_AT_ONCE]
                times = np.ones((len(some), resamples + 1))
                for i, seed in enumerate(some):
                    times[i, 1:] = np.random.default_rng(seed & (1 << 64) - 1).poisson(1.0, resamples)
                sums += parts[:, at:at + ROWS_AT_ONCE] @ times
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.arange(len(sums)), resamples + 1)),
                                          pa.array(np.tile(np.arange(resamples + 1), len(sums))), pa.array(sums.ravel())],
                                         names=["part", "resample", "total"])

    # Labels near zero keep the squares exact enough.
    middle = rows.agg(F.avg("label")).first()[0] or 0.0
    shifted = rows.select(F.xxhash64(*key).alias("seed"), *((F.col(c).cast("double") - middle).alias(c) for c in ("label", *predictions)))
    drawn = shifted.mapInArrow(of, "part long, resample long, total double").groupBy("part", "resample").agg(F.sum("total").alias("total"))
    table = drawn.toArrow()
    sums = np.zeros((3 + len(predictions), resamples + 1))
    sums[table["part"].to_numpy(), table["resample"].to_numpy()] = table["total"].to_numpy()
    n, y, squares, *errors = sums
    return np.array(errors), squares - y ** 2 / np.maximum(n, 1)


def r2_intervals(rows: DataFrame, predictions: list[str], key: list[str], against: str, resamples: int = RESAMPLES) -> DataFrame:
    """(model, r2, r2_low, r2_high, share_above_<against>) for each prediction column.

    The bounds enclose 95 % of the resamples; those whose labels are all equal are left out. All
    values are null when the labels of ``rows`` are all equal or there are no rows.
    """
    errors, spread = resampled_sums(rows, predictions, key, resamples)
    defined = spread > 1e-9 * max(spread[0], 1e-9)
    share = f"share_above_{against}"
    schema = f"model string, r2 double, r2_low double, r2_high double, {share} double"
    if not defined[0]:
        return rows.sparkSession.createDataFrame([(model, None, None, None, None) for model in predictions], schema)
    r2 = 1 - errors[:, defined] / spread[defined]
    other = r2[predictions.index(against), 1:]
    return rows.sparkSession.createDataFrame(
        [(model, float(values[0]), *map(float, np.quantile(values[1:], [0.025, 0.975])), float((values[1:] > other).mean()))
         for model, values in zip(predictions, r2)], schema)
